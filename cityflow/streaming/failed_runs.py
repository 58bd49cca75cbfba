"""Join the error log stream to the stream of rejected and failed runs.

A log entry can arrive arbitrarily late, so no watermark could safely evict the state of a
stream-stream join. Instead, each micro-batch is joined to the history within its match window.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit
from pyspark.sql.streaming import StreamingQuery

from cityflow.feeds.responses import FAILED, REJECTED
from cityflow.functions.dates import micros, micros_between, add_duration
from cityflow.monitoring.errors import ERROR_SEVERITY
from cityflow.operators import merge
from cityflow.operators.relational import get_column_bounds, union_all
from cityflow.sources.table import TableSpec, by_month
from cityflow.sources.warehouse import Warehouse
from cityflow.streaming.runner import Increment, start_with_history

# An error matches its run only if it was logged within this interval after the run started.
MATCH_WINDOW = timedelta(minutes=5)

_RUN_COLUMNS = {
    "run_id": "string",
    "table_name": "string",
    "status": "string",
    "started_at": "timestamp",
}
_ERROR_COLUMNS = {
    "run_id": "string",
    "log_id": "bigint",
    "ts": "timestamp",
    "message": "string",
}

FAILED_RUNS = TableSpec(
    "failed_runs",
    _RUN_COLUMNS,
    key=("started_at", "run_id"),
    partitioning=by_month("started_at", "month"),
)
FAILED_RUN_ERRORS = TableSpec("failed_run_errors", _RUN_COLUMNS | _ERROR_COLUMNS)


def start_failed_run_errors(
    warehouse: Warehouse,
    runs: DataFrame,
    logs: DataFrame,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each error of a rejected or failed run exactly once, as soon as both have arrived."""
    target_table = warehouse.table(FAILED_RUN_ERRORS)

    def join_errors_to_runs(batch: Increment) -> None:
        new_runs, new_errors = _split_runs_and_errors(batch.arrived)
        all_runs, all_errors = _split_runs_and_errors(_history_in_match_window(batch))
        merge.insert_new_records(
            warehouse.table(FAILED_RUNS), new_runs, merge.only_copy
        )

        bounds = _match_window_bounds(batch.arrived)
        candidates = new_runs.join(
            all_errors.filter(col("ts").between(*bounds)), "run_id"
        ).union(
            all_runs.filter(col("started_at").between(*bounds)).join(
                new_errors, "run_id"
            )
        )
        matches = candidates.filter(
            micros_between("started_at", "ts").between(0, micros(MATCH_WINDOW))
        )
        existing_matches = target_table.read().filter(col("ts").between(*bounds))
        target_table.append(
            matches.distinct().join(existing_matches, "log_id", "left_anti")
        )

    failed_runs = runs.filter(col("status").isin(REJECTED, FAILED))
    errors = logs.filter(
        (col("severity") == ERROR_SEVERITY) & col("run_id").isNotNull()
    )
    events = union_all(
        [failed_runs.select(*_RUN_COLUMNS), errors.select(*_ERROR_COLUMNS)]
    )
    event_id = coalesce(col("log_id").cast("string"), concat(lit("run "), "run_id"))
    key = {"time": coalesce("started_at", "ts"), "event": event_id}
    events = events.withColumns(key)
    return start_with_history(
        FAILED_RUN_ERRORS.name,
        events,
        tuple(key),
        warehouse,
        join_errors_to_runs,
        every,
    )


def _split_runs_and_errors(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_run = col("log_id").isNull()
    return events.filter(is_run).select(*_RUN_COLUMNS), events.filter(~is_run).select(
        *_ERROR_COLUMNS
    )


def _history_in_match_window(batch: Increment) -> DataFrame:
    """Read the daily history partitions that may contain matches for the new runs and errors."""
    bounds = array(
        add_duration("time", -MATCH_WINDOW), add_duration("time", MATCH_WINDOW)
    )
    bounds = batch.arrived.select(explode(bounds).alias("time"))
    history = batch.history
    return history.read_partitions(history.spec.partitioning.values_in(bounds))


def _match_window_bounds(events: DataFrame) -> tuple[Column, Column]:
    """Return the earliest and latest event time that could match any of these runs or errors."""
    min_time, max_time = get_column_bounds(events.select("time"))["time"]
    return add_duration(min_time, -MATCH_WINDOW), add_duration(max_time, MATCH_WINDOW)


def failed_runs_with_errors(warehouse: Warehouse) -> DataFrame:
    """Return rejected and failed runs, one row per error so far, with nulls for unmatched runs."""
    matches = warehouse.read(FAILED_RUN_ERRORS)
    matched_ids = matches.select("run_id").distinct()
    return union_all(
        [matches, warehouse.read(FAILED_RUNS).join(matched_ids, "run_id", "left_anti")]
    )
