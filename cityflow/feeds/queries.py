"""Predefined queries that flatten responses and report on data quality without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityflow import feeds
from cityflow.feeds import responses
from cityflow.operators.relational import lists_as_text
from cityflow.sources import landing
from cityflow.sources.catalog import ARCHIVE_RESPONSES, FEED_RESPONSES
from cityflow.sources.scratch import scratch_path
from cityflow.sources.warehouse import read_table


def _normalize(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    records_df = responses.normalize(read_table(spark, data_dir, FEED_RESPONSES), feed)
    return records_df.select("batch_id", *feed.table.columns)


def normalize_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten well-formed weather responses to one row per city and hour, before quality checks."""
    return _normalize(spark, data_dir, feeds.WEATHER)


def normalize_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten well-formed air responses to hourly rows per pollutant, before quality checks."""
    return _normalize(spark, data_dir, feeds.AIR_QUALITY)


def normalize_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten well-formed news responses to one row per article with a URL and a title."""
    return _normalize(spark, data_dir, feeds.NEWS)


def normalize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first country in each well-formed countries response, before quality checks."""
    return lists_as_text(_normalize(spark, data_dir, feeds.COUNTRIES))


def normalize_bikepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten well-formed bike responses to one row per station, before quality checks."""
    return _normalize(spark, data_dir, feeds.BIKEPOINTS)


def normalize_bank_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten well-formed holiday responses by division and event, before quality checks."""
    return _normalize(spark, data_dir, feeds.BANK_HOLIDAYS)


def normalize_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten well-formed crime responses to one row per incident, before quality checks."""
    return _normalize(spark, data_dir, feeds.CRIME)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks on each well-formed daily response, as a dry run of the load."""
    daily_df = read_table(spark, data_dir, FEED_RESPONSES)
    return lists_as_text(responses.quality_report(daily_df, feeds.DAILY_FEEDS), "; ")


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily quality checks, which backfills skip, on the archive responses."""
    archive_df = read_table(spark, data_dir, ARCHIVE_RESPONSES)
    return lists_as_text(
        responses.quality_report(archive_df, feeds.ARCHIVE_FEEDS), "; "
    )


def scan_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each response to a file in a landing directory and return the file manifest."""
    landing_dir = scratch_path(spark, "landing")
    landing.land_responses(read_table(spark, data_dir, FEED_RESPONSES), landing_dir)
    return landing.build_manifest(landing.read_landed(spark, landing_dir))
