"""The daily load with monitoring: alerts on loader errors and row count reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from cityflow.feeds import INSERT_ONLY_FEEDS
from cityflow.feeds.responses import FAILED, REJECTED
from cityflow.functions.dates import utc_date
from cityflow.monitoring import errors
from cityflow.monitoring.tables import ingestion_volume
from cityflow.plans import run_log
from cityflow.plans.ingest import load_responses
from cityflow.sources import journal
from cityflow.sources.catalog import FUNCTION_LOGS, INGEST_RUNS
from cityflow.sources.table import TableSpec
from cityflow.sources.warehouse import Warehouse

# Counts of existing rows that no logged run accounted for when monitoring began.
BASELINE_ROW_COUNTS = TableSpec(
    "opening_balance",
    {"table_name": "string", "run_date": "date", "row_count": "bigint"},
)

_DAY_KEY = ["table_name", "run_date"]
_INSERT_ONLY_TABLES = [feed.table for feed in INSERT_ONLY_FEEDS]


def load_and_monitor(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Load all feeds, write alerts from the loader logs, and return the ``daily_load_summary``."""
    baseline = warehouse.table(BASELINE_ROW_COUNTS)
    journal.recover_interrupted_changes(baseline)
    if not warehouse.has(BASELINE_ROW_COUNTS):
        run_log.recover_interrupted_loads(warehouse)
        logged = _daily_runs(warehouse).select(*_DAY_KEY, "logged_rows")
        journal.apply(
            journal.prepare_rewrite(baseline, _row_count_deltas(warehouse, logged))
        )
    load_responses(warehouse, responses)
    errors.write_alerts(warehouse, warehouse.read(FUNCTION_LOGS))
    return daily_load_summary(warehouse)


def daily_load_summary(warehouse: Warehouse) -> DataFrame:
    """Summarize run outcomes, errors, alerts and inserted rows for each table and day with runs.

    ``gained_rows`` is the raw table's row count minus its baseline. It equals ``logged_rows``
    unless something other than a load has modified the table, and is null for tables that are
    upserted.
    """
    row_deltas = _row_count_deltas(warehouse, warehouse.read(BASELINE_ROW_COUNTS))
    loader_day_key = ["function_name", "run_date"]
    error_counts = (
        errors.filter_loader_errors(warehouse.read(FUNCTION_LOGS))
        .groupBy("function_name", utc_date("ts").alias("run_date"))
        .agg(count("*").alias("errors"))
    )
    alerts = (
        warehouse.read(errors.ERROR_ALERTS)
        .groupBy("function_name", utc_date("window_start").alias("run_date"))
        .agg(
            count("*").alias("alerts"),
            count_if("notified").alias("notifications"),
            F.min("window_start").alias("first_alert_at"),
        )
    )
    is_insert_only = col("table_name").isin([spec.name for spec in _INSERT_ONLY_TABLES])
    runs = _daily_runs(warehouse)
    return (
        runs.withColumn("function_name", run_log.loader_name(col("table_name")))
        .join(row_deltas, _DAY_KEY, "left")
        .join(error_counts, loader_day_key, "left")
        .join(alerts, loader_day_key, "left")
        .select(
            *runs.columns,
            when(is_insert_only, zeroifnull("row_count")).alias("gained_rows"),
            *(
                zeroifnull(name).alias(name)
                for name in ("errors", "alerts", "notifications")
            ),
            "first_alert_at",
        )
    )


def _daily_runs(warehouse: Warehouse) -> DataFrame:
    runs = warehouse.read(INGEST_RUNS)
    return runs.groupBy("table_name", utc_date("started_at").alias("run_date")).agg(
        count("*").alias("runs"),
        count_if(col("status") == REJECTED).alias("rejected"),
        count_if(col("status") == FAILED).alias("failed"),
        zeroifnull(F.sum("rows_inserted")).alias("logged_rows"),
    )


def _row_count_deltas(warehouse: Warehouse, counts: DataFrame) -> DataFrame:
    """Return each insert-only table's row count per ingestion day, minus the given counts."""
    actual = ingestion_volume(warehouse, _INSERT_ONLY_TABLES).toDF(
        *BASELINE_ROW_COUNTS.columns
    )
    negated = counts.toDF(*BASELINE_ROW_COUNTS.columns).withColumn(
        "row_count", -col("row_count")
    )
    return (
        actual.union(negated)
        .groupBy(*_DAY_KEY)
        .agg(F.sum("row_count").alias("row_count"))
    )
