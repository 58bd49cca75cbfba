"""Dry runs of the streaming jobs that replay stored tables into a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityflow.models.city_conditions import MART_CITY_CONDITIONS
from cityflow.monitoring.errors import ERROR_COUNTS
from cityflow.monitoring.tables import key_volume
from cityflow.operators.relational import lists_as_text
from cityflow.sources.catalog import (
    FEED_RESPONSES,
    FUNCTION_LOGS,
    INGEST_RUNS,
    RAW_AIR_QUALITY,
    RAW_BIKEPOINTS,
    RAW_TABLES,
    RAW_WEATHER,
)
from cityflow.sources.warehouse import Warehouse
from cityflow.streaming import errors, failed_runs, loads
from cityflow.streaming.incidents import ERROR_INCIDENTS
from cityflow.streaming.replay import replay


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all feeds from a response stream and return daily row and key counts per table."""
    source = Warehouse.open(spark, data_dir)
    target = source.trial_copy(RAW_TABLES)
    replay(loads.start_ingest, source, [FEED_RESPONSES], target)
    return key_volume(target)


def stream_city_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weather and air quality data and return the city-conditions mart."""
    source = Warehouse.open(spark, data_dir)
    target = Warehouse.scratch(spark)
    replay(loads.start_city_conditions, source, [RAW_WEATHER, RAW_AIR_QUALITY], target)
    return lists_as_text(target.read(MART_CITY_CONDITIONS))


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the station snapshots and return each station's current status."""
    source = Warehouse.open(spark, data_dir)
    target = Warehouse.scratch(spark)
    replay(loads.start_station_status, source, [RAW_BIKEPOINTS], target)
    return target.read(loads.STATION_STATUS)


def stream_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and return error counts per loader and five-minute window."""
    source = Warehouse.open(spark, data_dir)
    target = Warehouse.scratch(spark)
    replay(errors.start_error_counts, source, [FUNCTION_LOGS], target)
    return target.read(ERROR_COUNTS)


def stream_throttled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and return the notifications, throttled to one per loader per hour."""
    source = Warehouse.open(spark, data_dir)
    target = Warehouse.scratch(spark)
    replay(errors.start_notifications, source, [FUNCTION_LOGS], target)
    return target.read(errors.NOTIFICATIONS)


def stream_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and return each loader's errors sessionized into incidents."""
    source = Warehouse.open(spark, data_dir)
    target = Warehouse.scratch(spark)
    replay(errors.start_incidents, source, [FUNCTION_LOGS], target)
    return target.read(ERROR_INCIDENTS).drop("increment")


def stream_failed_run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the runs and logs and return rejected and failed runs with their error messages."""
    source = Warehouse.open(spark, data_dir)
    target = Warehouse.scratch(spark)
    replay(
        failed_runs.start_failed_run_errors,
        source,
        [INGEST_RUNS, FUNCTION_LOGS],
        target,
    )
    return failed_runs.failed_runs_with_errors(target)
