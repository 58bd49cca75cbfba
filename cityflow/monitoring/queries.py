"""Predefined monitoring queries on the tables in ``data_dir``."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from cityflow import defaults
from cityflow.feeds import INSERT_ONLY_FEEDS
from cityflow.monitoring import errors, payloads, revisions, runs, tables
from cityflow.sources.catalog import (
    FEED_RESPONSES,
    FUNCTION_LOGS,
    INGEST_RUNS,
    RAW_AIR_QUALITY,
    RAW_WEATHER,
)
from cityflow.sources.warehouse import Warehouse, read_table


def error_counts(
    spark: SparkSession, data_dir: str, window: timedelta = errors.ERROR_WINDOW
) -> DataFrame:
    """Count errors in the stored logs by loader and time window."""
    return errors.error_counts(read_table(spark, data_dir, FUNCTION_LOGS), window)


def error_alerts(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = errors.ERROR_WINDOW,
    threshold: int = 0,
) -> DataFrame:
    """Write an alert for each window above the error threshold, notifying at most once an hour."""
    logs = read_table(spark, data_dir, FUNCTION_LOGS)
    return errors.write_alerts(Warehouse.scratch(spark), logs, window, threshold)


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run outcomes, row counts and durations by feed and day."""
    return runs.daily_health(read_table(spark, data_dir, INGEST_RUNS))


def violation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the runs and values that violated each data quality rule."""
    return runs.violation_breakdown(read_table(spark, data_dir, INGEST_RUNS))


def run_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily volume, flagging days under half or over twice the baseline."""
    return runs.volume_anomalies(read_table(spark, data_dir, INGEST_RUNS))


def reconcile_runs_with_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged inserts with stored row counts to detect backfills and unlogged runs."""
    raw = Warehouse.open(spark, data_dir)
    insert_only_specs = [feed.table for feed in INSERT_ONLY_FEEDS]
    volumes = tables.ingestion_volume(raw, insert_only_specs)
    return runs.reconcile_row_counts(
        raw.read(INGEST_RUNS), volumes, [spec.name for spec in insert_only_specs]
    )


def ingestion_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by raw table and ingestion date, newest date first."""
    volumes = tables.ingestion_volume(Warehouse.open(spark, data_dir))
    return volumes.orderBy(desc("ingest_date"), "table_name")


def audit_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule violations and duplicate keys in the raw tables that validation missed."""
    return tables.audit(Warehouse.open(spark, data_dir))


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Report the time since each source's last load, flagging it as stale after one day."""
    return tables.freshness(Warehouse.open(spark, data_dir), as_of)


def hourly_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly weather and air quality series that could be backfilled."""
    raw = Warehouse.open(spark, data_dir)
    return tables.coverage_gaps(raw.read(RAW_WEATHER), raw.read(RAW_AIR_QUALITY))


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive date ranges needed to backfill the hourly gaps, by city and site."""
    return tables.backfill_requests(hourly_coverage_gaps(spark, data_dir))


def ignored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the provider revisions ignored by insert-only loads, for each stored column."""
    raw = Warehouse.open(spark, data_dir)
    return revisions.ignored_revisions(raw, raw.read(FEED_RESPONSES))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each provider's payload fields with their null and missing counts."""
    return payloads.field_drift(read_table(spark, data_dir, FEED_RESPONSES))
