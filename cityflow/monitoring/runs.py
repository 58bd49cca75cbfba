"""Monitoring reports built from the run log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lead,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from cityflow.feeds.responses import FAILED, REJECTED, SUCCESS
from cityflow.functions.dates import MICROS_PER_SECOND, micros_between, utc_date
from cityflow.operators.median import exact_median
from cityflow.operators.quality import InRange, NotNull

BASELINE_DAYS = 7

# Violation messages start with the column name and violation count, e.g. "value: 2 null(s)".
_MESSAGE_PATTERN = r"\A([^:]+): (\d+)"


def _with_run_date(runs: DataFrame) -> DataFrame:
    return runs.withColumn("run_date", utc_date("started_at"))


def _total(column: str) -> Column:
    return coalesce(F.sum(column), lit(0)).alias(column)


def daily_health(runs: DataFrame) -> DataFrame:
    """Summarize run statuses, row counts and durations per table and day."""
    group_cols = ["table_name", "run_date"]
    timed_runs = _with_run_date(runs).withColumn(
        "micros", micros_between("started_at", "finished_at")
    )
    success_count = count_if(col("status") == SUCCESS)
    totals = timed_runs.groupBy(*group_cols).agg(
        count("*").alias("runs"),
        success_count.alias("succeeded"),
        count_if(col("status") == REJECTED).alias("rejected"),
        count_if(col("status") == FAILED).alias("failed"),
        (success_count / count("*") * 100).alias("success_pct"),
        *map(_total, ("rows_extracted", "rows_inserted", "duplicate_keys")),
        F.max("micros").alias("longest"),
    )
    medians = exact_median(
        timed_runs, group_cols, "micros", bucket_width=MICROS_PER_SECOND
    )
    duration_cols = {
        "median_seconds": col("median") / MICROS_PER_SECOND,
        "max_seconds": col("longest") / MICROS_PER_SECOND,
    }
    return (
        totals.join(medians, group_cols, "left")
        .withColumns(duration_cols)
        .drop("median", "longest")
    )


def violation_breakdown(runs: DataFrame) -> DataFrame:
    """Count affected runs and invalid values per quality rule by parsing the logged messages."""
    messages_by_kind = (
        struct(lit(kind).alias("rule"), col(f"{kind}_violations").alias("messages"))
        for kind in (NotNull.kind, InRange.kind)
    )
    messages = (
        runs.select(
            "table_name", "run_id", "started_at", inline(array(*messages_by_kind))
        )
        .withColumn("message", explode("messages"))
        .filter(col("message").rlike(_MESSAGE_PATTERN))
    )
    column_name = regexp_extract("message", _MESSAGE_PATTERN, 1).alias("column_name")
    return messages.groupBy("table_name", "rule", column_name).agg(
        count_distinct("run_id").alias("runs"),
        F.sum(regexp_extract("message", _MESSAGE_PATTERN, 2).try_cast("bigint")).alias(
            "bad_values"
        ),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )


def volume_anomalies(runs: DataFrame) -> DataFrame:
    """Compare daily inserted rows with the prior week's median. Days without runs count as 0."""
    date_window = Window.partitionBy("table_name").orderBy("run_date")
    active_days = (
        _with_run_date(runs)
        .groupBy("table_name", "run_date")
        .agg(_total("rows_inserted"))
        .withColumn(
            "silent_until", coalesce(lead("run_date").over(date_window) - 1, "run_date")
        )
    )
    inserted_or_zero = when(
        col("date") == col("run_date"), col("rows_inserted")
    ).otherwise(0)
    all_days = (
        active_days.withColumn("date", explode(sequence("run_date", "silent_until")))
        .select("table_name", "date", inserted_or_zero)
        .toDF("table_name", "run_date", "rows_inserted")
    )
    baseline_window = date_window.rowsBetween(-BASELINE_DAYS, -1)
    sorted_counts = sort_array(collect_list("rows_inserted").over(baseline_window))
    median = when(
        size(sorted_counts) == BASELINE_DAYS, get(sorted_counts, BASELINE_DAYS // 2)
    )
    row_count = col("rows_inserted")
    baseline = col("baseline")
    verdict = (
        when(baseline.isNull(), "unknown")
        .when(row_count * 2 < baseline, "low")
        .when(row_count > baseline * 2, "high")
        .otherwise("normal")
    )
    return all_days.withColumn("baseline", median).withColumn("verdict", verdict)


def reconcile_row_counts(
    runs: DataFrame, volumes: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    """Reconcile the daily insert counts logged by successful runs with the stored row counts.

    ``volumes`` is the ``ingestion_volume`` output for the given tables, which must be insert-only.
    """
    logged_counts = (
        runs.filter(
            (col("status") == SUCCESS) & col("table_name").isin(list(table_names))
        )
        .groupBy("table_name", utc_date("started_at").alias("load_date"))
        .agg(
            count("*").alias("successful_runs"),
            F.sum("rows_inserted").alias("logged_rows"),
        )
    )
    stored_counts = volumes.withColumnsRenamed(
        {"ingest_date": "load_date", "row_count": "stored_rows"}
    )
    difference = col("stored_rows") - col("logged_rows")
    verdict = when(difference > 0, "unlogged_rows").when(difference < 0, "missing_rows")
    daily_counts = logged_counts.join(
        stored_counts, ["table_name", "load_date"], "full"
    ).fillna(0)
    return daily_counts.withColumns(
        {"difference": difference, "verdict": verdict.otherwise("match")}
    )
