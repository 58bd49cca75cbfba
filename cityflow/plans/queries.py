"""Dry runs of the batch jobs: each runs on a scratch copy and leaves ``data_dir`` unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cityflow import defaults, feeds
from cityflow.models.build import build_metric_marts, build_models
from cityflow.models.safety_overview import HEADLINE_COLUMNS, MART_SAFETY_OVERVIEW
from cityflow.operators.relational import lists_as_text
from cityflow.plans import (
    backfill,
    constraints,
    corrections,
    layout,
    monitored,
    quarantine,
)
from cityflow.plans.daily import run_daily_job
from cityflow.plans.ingest import load_responses
from cityflow.plans.restatements import restate_marts
from cityflow.session import run_concurrently
from cityflow.sources.catalog import (
    ARCHIVE_RESPONSES,
    FEED_RESPONSES,
    INGEST_RUNS,
    RAW_AIR_QUALITY,
    RAW_BANK_HOLIDAYS,
    RAW_BIKEPOINTS,
    RAW_CRIME,
    RAW_TABLES,
    RAW_WEATHER,
    REPAIRED_RESPONSES,
)
from cityflow.sources.scratch import scratch_scope
from cityflow.sources.warehouse import Warehouse


def _ingest(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    source = Warehouse.open(spark, data_dir)
    sandbox = source.trial_copy([feed.table])
    with scratch_scope(spark):
        load_responses(sandbox, source.read(FEED_RESPONSES), [feed])
    return sandbox.read(feed.table)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new (city, hour) records from accepted responses and return the weather table."""
    return _ingest(spark, data_dir, feeds.WEATHER)


def ingest_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new readings from accepted responses and return the air-quality table."""
    return _ingest(spark, data_dir, feeds.AIR_QUALITY)


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert articles with new URLs and return the news table."""
    return _ingest(spark, data_dir, feeds.NEWS)


def ingest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each country from its latest accepted response and return the countries table."""
    return lists_as_text(_ingest(spark, data_dir, feeds.COUNTRIES))


def ingest_bikepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new daily snapshots from accepted responses and return the bike-station table."""
    return _ingest(spark, data_dir, feeds.BIKEPOINTS)


def ingest_bank_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new holidays from the redelivered calendars and return the holiday table."""
    return _ingest(spark, data_dir, feeds.BANK_HOLIDAYS)


def ingest_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new incidents from accepted responses and return the crime table."""
    return _ingest(spark, data_dir, feeds.CRIME)


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven feeds and return the resulting run log, excluding IDs and timestamps."""
    source = Warehouse.open(spark, data_dir)
    sandbox = source.trial_copy(RAW_TABLES)
    with scratch_scope(spark):
        columns = load_responses(sandbox, source.read(FEED_RESPONSES)).columns
    return lists_as_text(sandbox.read(INGEST_RUNS).select(*columns), "; ")


def daily_load_and_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF_AFTER_LOAD
) -> DataFrame:
    """Run the full daily job and return the resulting safety mart."""
    source = Warehouse.open(spark, data_dir)
    sandbox = source.trial_copy(RAW_TABLES)
    with scratch_scope(spark):
        run = run_daily_job(sandbox, source.read(FEED_RESPONSES), as_of)
    if run.mart_error:
        raise run.mart_error
    if not run.marts_rebuilt:
        # The previous day's marts would normally still exist, but a fresh copy has none.
        build_models(source, sandbox, as_of)
    return sandbox.read(MART_SAFETY_OVERVIEW).select(*HEADLINE_COLUMNS)


def backfill_weather(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.WEATHER_BACKFILL_START,
    end: date = defaults.WEATHER_BACKFILL_END,
) -> DataFrame:
    """Backfill gaps in a date range from archived observations and return the weather table."""
    source = Warehouse.open(spark, data_dir)
    sandbox = source.trial_copy([RAW_WEATHER])
    with scratch_scope(spark):
        backfill.fill_weather(sandbox, source.read(ARCHIVE_RESPONSES), start, end)
    return sandbox.read(RAW_WEATHER)


def backfill_air_quality(
    spark: SparkSession, data_dir: str, past_days: int = defaults.AIR_BACKFILL_DAYS
) -> DataFrame:
    """Backfill the last ``past_days`` days from the archive and return the air-quality table."""
    source = Warehouse.open(spark, data_dir)
    sandbox = source.trial_copy([RAW_AIR_QUALITY])
    with scratch_scope(spark):
        backfill.fill_air_quality(sandbox, source.read(ARCHIVE_RESPONSES), past_days)
    return sandbox.read(RAW_AIR_QUALITY)


def backfill_crime(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] = defaults.CRIME_BACKFILL_MONTHS,
) -> DataFrame:
    """Backfill the given months, skipping unpublished ones, and return the crime table."""
    source = Warehouse.open(spark, data_dir)
    sandbox = source.trial_copy([RAW_CRIME])
    with scratch_scope(spark):
        backfill.fill_crime(sandbox, source.read(ARCHIVE_RESPONSES), months)
    return sandbox.read(RAW_CRIME)


def _backfill_all(source: Warehouse, sandbox: Warehouse) -> DataFrame:
    return backfill.run_backfills(
        sandbox,
        source.read(ARCHIVE_RESPONSES),
        defaults.WEATHER_BACKFILL_START,
        defaults.WEATHER_BACKFILL_END,
        defaults.AIR_BACKFILL_DAYS,
        defaults.CRIME_BACKFILL_MONTHS,
    )


def backfill_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weather, air-quality and crime backfills and summarize the inserts per table."""
    source = Warehouse.open(spark, data_dir)
    return _backfill_all(
        source, source.trial_copy([RAW_WEATHER, RAW_AIR_QUALITY, RAW_CRIME])
    )


def mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the three backfills to the marts and return the revised or added metrics."""
    source = Warehouse.open(spark, data_dir)
    tables = [
        RAW_WEATHER,
        RAW_AIR_QUALITY,
        RAW_CRIME,
        RAW_BIKEPOINTS,
        RAW_BANK_HOLIDAYS,
    ]
    sandbox = source.trial_copy(tables)
    with scratch_scope(spark):
        build_metric_marts(sandbox)
        return restate_marts(
            sandbox, "backfill", lambda: _backfill_all(source, sandbox)
        )


def merge_crime_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each new incident exactly once and return the inserted rows."""
    source = Warehouse.open(spark, data_dir)
    sandbox = source.trial_copy([RAW_CRIME])
    return corrections.insert_deduplicated_crime(sandbox, source.read(FEED_RESPONSES))


def upsert_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace hourly forecasts with matching archived observations and return the weather table."""
    source = Warehouse.open(spark, data_dir)
    sandbox = source.trial_copy([RAW_WEATHER])
    with scratch_scope(spark):
        corrections.replace_forecasts(sandbox, source.read(ARCHIVE_RESPONSES))
    return sandbox.read(RAW_WEATHER)


def upsert_crime_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the provider's revised incidents and return the action taken for each."""
    source = Warehouse.open(spark, data_dir)
    sandbox = source.trial_copy([RAW_CRIME])
    return corrections.revise_crime_outcomes(sandbox, source.read(FEED_RESPONSES))


def _build_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    sandbox = Warehouse.scratch(spark)
    with scratch_scope(spark):
        quarantine.quarantine(
            sandbox, Warehouse.open(spark, data_dir).read(FEED_RESPONSES)
        )
    return sandbox.read(quarantine.DEAD_LETTERS)


def quarantine_rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected responses to a dead-letter table and return the rejection reasons."""
    return quarantine.list_reasons(_build_dead_letters(spark, data_dir))


def dead_letter_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dead letter's failure cause, the failing field and whether it is retryable."""
    return quarantine.list_causes(_build_dead_letters(spark, data_dir))


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds, replay the repaired dead letters and return the outcome of each replay."""
    source = Warehouse.open(spark, data_dir)
    sandbox = source.trial_copy(RAW_TABLES)
    responses = source.read(FEED_RESPONSES)
    with scratch_scope(spark):
        steps = [load_responses, quarantine.quarantine]
        run_concurrently(spark, lambda step: step(sandbox, responses), steps)
        quarantine.replay_repairs(sandbox, source.read(REPAIRED_RESPONSES))
    return lists_as_text(quarantine.list_replays(sandbox), "; ")


def load_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds, raise alerts and return daily run and row counts per table."""
    source = Warehouse.open(spark, data_dir)
    sandbox = source.trial_copy(RAW_TABLES)
    with scratch_scope(spark):
        return monitored.load_and_monitor(sandbox, source.read(FEED_RESPONSES))


def enforce_raw_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid and duplicate raw rows and count them by table and day."""
    sandbox = Warehouse.open(spark, data_dir).trial_copy(RAW_TABLES)
    with scratch_scope(spark):
        return constraints.enforce_constraints(sandbox)


def cluster_raw_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the air-quality table clustered by city and pollutant and summarize its layout."""
    table = layout.cluster_air_quality(
        Warehouse.open(spark, data_dir), Warehouse.scratch(spark)
    )
    return layout.describe_clusters(table)
