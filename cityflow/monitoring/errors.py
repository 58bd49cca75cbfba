"""Windowed error counts and alerts from the loader logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from cityflow.functions.dates import hour_number, micros
from cityflow.sources.table import TableSpec, by_day
from cityflow.sources.warehouse import Warehouse

# Platform log labels that identify errors and entries written by a loader.
ERROR_SEVERITY = "ERROR"
LOADER_RESOURCE_TYPE = "cloud_run_revision"
LOADER_MANAGED_BY = "cloudfunctions"

ERROR_WINDOW = timedelta(minutes=5)
INCIDENT_GAP = timedelta(minutes=30)

ERROR_COUNTS = TableSpec(
    "error_counts",
    {
        "function_name": "string",
        "window_start": "timestamp",
        "window_end": "timestamp",
        "error_count": "bigint",
    },
    required=("window_start",),
    key=("function_name", "window_start"),
    partitioning=by_day("window_start", named="date"),
)

ERROR_ALERTS = TableSpec(
    "error_alerts", {**ERROR_COUNTS.columns, "notified": "boolean"}
)


def filter_loader_errors(logs: DataFrame) -> DataFrame:
    """Filter batch or streaming logs to loader errors."""
    return logs.filter(
        (col("severity") == ERROR_SEVERITY)
        & (col("resource_type") == LOADER_RESOURCE_TYPE)
        & (col("managed_by") == LOADER_MANAGED_BY)
    )


def error_counts(logs: DataFrame, window: timedelta = ERROR_WINDOW) -> DataFrame:
    """Count errors per loader in tumbling event-time windows, for batch or streaming logs."""
    windows = F.window("ts", f"{micros(window)} microseconds")
    counts = filter_loader_errors(logs).groupBy("function_name", windows).count()
    return counts.select("function_name", "window.*", "count").toDF(
        *ERROR_COUNTS.columns
    )


def alerts(counts: DataFrame, threshold: int = 0) -> DataFrame:
    """Return ``error_counts`` above ``threshold``; only the first per clock hour is ``notified``."""
    breaches = counts.filter(col("error_count") > threshold).withColumns(
        {
            "hour": hour_number("window_start"),
            "turn": struct("window_start", isnull("function_name"), "function_name"),
        }
    )
    first_per_hour = breaches.groupBy("hour").agg(F.min("turn").alias("first_turn"))
    notified = col("turn") == col("first_turn")
    return breaches.join(first_per_hour, "hour").select(
        *counts.columns, notified.alias("notified")
    )


def write_alerts(
    target: Warehouse,
    logs: DataFrame,
    window: timedelta = ERROR_WINDOW,
    threshold: int = 0,
) -> DataFrame:
    """Overwrite ``error_alerts`` with the alerts from ``logs`` and return the written data."""
    table = target.table(ERROR_ALERTS)
    table.replace(alerts(error_counts(logs, window), threshold))
    return table.read()
