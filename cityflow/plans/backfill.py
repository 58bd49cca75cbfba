"""Backfill missing historical data from the providers' archives.

A backfill only inserts new keys. It does not apply quality rules, write to the run log or rebuild
marts. A response is skipped if it failed or any of its records has an incomplete key.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, lit

from cityflow.feeds import AIR_QUALITY_ARCHIVE, CRIME, WEATHER_ARCHIVE, Feed
from cityflow.feeds.responses import has_complete_keys, parse_responses, explode_records
from cityflow.functions.dates import utc_date
from cityflow.operators import merge
from cityflow.operators.relational import union_all
from cityflow.session import run_concurrently
from cityflow.sources.scratch import materialize
from cityflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def fill_weather(
    warehouse: Warehouse, archive: DataFrame, start: date, end: date
) -> DataFrame:
    """Backfill hourly observations from ``start`` through ``end``, keeping existing forecasts."""
    in_period = utc_date("forecast_date").between(start, end)
    parsed = _parse(archive, WEATHER_ARCHIVE)
    return _backfill_feed(
        warehouse, WEATHER_ARCHIVE, parsed, in_period, merge.first_response
    )


def fill_air_quality(
    warehouse: Warehouse, archive: DataFrame, past_days: int
) -> DataFrame:
    """Backfill readings for each request date and the ``past_days`` days before it."""
    in_period = datediff(utc_date("ingested_at"), utc_date("measured_at")).between(
        0, past_days
    )
    parsed = _parse(archive, AIR_QUALITY_ARCHIVE)
    return _backfill_feed(
        warehouse, AIR_QUALITY_ARCHIVE, parsed, in_period, merge.first_response
    )


def fill_crime(
    warehouse: Warehouse, archive: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Backfill incidents for the ``YYYY-MM`` months in one batch; warn about unavailable months."""
    parsed = _parse(archive.filter(col("request_month").isin(list(months))), CRIME)
    available = parsed.filter("is_usable").select("request_month").distinct().collect()
    if skipped := sorted(set(months) - {row.request_month for row in available}):
        logger.warning(
            "Skipping crime months without a usable response: %s", ", ".join(skipped)
        )
    return _backfill_feed(warehouse, CRIME, parsed, lit(True), merge.every_copy)


def run_backfills(
    warehouse: Warehouse,
    archive: DataFrame,
    weather_start: date,
    weather_end: date,
    air_quality_days: int,
    crime_months: Sequence[str],
) -> DataFrame:
    """Run the three backfills concurrently and return a report with one row per table."""
    backfills = [
        partial(fill_weather, start=weather_start, end=weather_end),
        partial(fill_air_quality, past_days=air_quality_days),
        partial(fill_crime, months=crime_months),
    ]
    reports = run_concurrently(
        warehouse.spark, lambda job: job(warehouse, archive), backfills
    )
    return union_all(reports)


def _parse(archive: DataFrame, feed: Feed) -> DataFrame:
    parsed = parse_responses(archive, [feed]).withColumn(
        "is_usable", has_complete_keys(feed)
    )
    return materialize(parsed.drop("payload"))


def _backfill_feed(
    warehouse: Warehouse,
    feed: Feed,
    parsed: DataFrame,
    in_period: Column,
    dedup: merge.DedupStrategy,
) -> DataFrame:
    """Insert new records within the period and return a lazily evaluated one-row report."""
    table = warehouse.table(feed.table)
    fetched = explode_records(parsed, feed, col("is_usable")).filter(in_period)
    inserted = merge.insert_new_records(table, fetched, dedup)
    metric_inputs = {
        "rows_fetched": fetched,
        "rows_inserted": inserted,
        "rows_after": table.read(),
    }
    report = parsed.select(
        lit(feed.table.name).alias("table_name"),
        count("*").alias("responses"),
        count_if(~col("is_usable")).alias("responses_skipped"),
    )
    return report.withColumns(
        {name: df.select(count("*")).scalar() for name, df in metric_inputs.items()}
    )
