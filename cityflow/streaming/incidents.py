"""Incrementally sessionize errors into incidents, one micro-batch at a time.

New errors are aggregated into time slots, which are then merged with adjacent existing incidents.
To count distinct runs, one representative error is stored for each run in an incident.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cityflow.functions.dates import micros, micros_between, add_duration, slot_number
from cityflow.operators import merge
from cityflow.operators.relational import (
    get_column_bounds,
    join_null_safe,
    prefilter_by_keys,
    union_all,
)
from cityflow.operators.skew import join_lookup
from cityflow.sources.journal import recover_interrupted_changes
from cityflow.sources.scratch import materialize
from cityflow.sources.table import TableSpec, by_month
from cityflow.sources.warehouse import Warehouse

ERROR_INCIDENTS = TableSpec(
    "error_incidents",
    {
        "function_name": "string",
        "first_error_at": "timestamp",
        "last_error_at": "timestamp",
        "errors": "bigint",
        "runs_affected": "bigint",
        "increment": "bigint",
    },
    required=("first_error_at",),
    key=("function_name", "first_error_at"),
    partitioning=by_month("first_error_at", named="month"),
)

INCIDENT_RUNS = TableSpec(
    "error_incident_runs",
    {
        "function_name": "string",
        "run_id": "string",
        "ts": "timestamp",
        "log_id": "bigint",
        "increment": "bigint",
    },
    key=("ts", "log_id"),
    partitioning=by_month("ts", named="month"),
)

_INCIDENT_KEY = list(ERROR_INCIDENTS.key)


def extend_incidents(
    warehouse: Warehouse, new_errors: DataFrame, batch_id: int, gap: timedelta
) -> None:
    """Merge previously unseen errors into the incidents table. Idempotent per ``batch_id``."""
    incidents_table = warehouse.table(ERROR_INCIDENTS)
    runs_table = warehouse.table(INCIDENT_RUNS)
    recover_interrupted_changes(incidents_table)
    min_ts, max_ts = get_column_bounds(new_errors.select("ts"))["ts"]
    candidates = incidents_table.read().filter(
        (col("last_error_at") >= add_duration(min_ts, -gap))
        & (col("first_error_at") <= add_duration(max_ts, gap))
    )
    if not candidates.filter(col("increment") == batch_id).isEmpty():
        return

    merged = materialize(_merge_incidents(candidates, new_errors, gap))
    known_runs = runs_table.read().filter(col("increment") < batch_id)
    runs = materialize(
        _assign_runs_to_incidents(
            merged, new_errors.filter("run_id IS NOT NULL"), known_runs, gap
        )
    )
    new_runs = runs.filter("is_new").select("function_name", "run_id", "first.*")
    batch_metadata = {"increment": lit(batch_id)}
    merge.insert_new_records(
        runs_table, new_runs.withColumns(batch_metadata), merge.only_copy
    )

    counts = count("*").alias("seen"), count_if("is_new").alias("unseen")
    run_count_sql = (
        "if(size(replaced) > 1, coalesce(seen, 0), runs_affected + coalesce(unseen, 0))"
    )
    updates = join_null_safe(
        merged, runs.groupBy(_INCIDENT_KEY).agg(*counts), _INCIDENT_KEY, "left"
    )
    updates = materialize(
        updates.withColumns(batch_metadata | {"runs_affected": expr(run_count_sql)})
    )
    replaced_keys = merged.select(
        "function_name", explode("replaced").alias("first_error_at")
    )
    merge.upsert(incidents_table, updates, obsolete=replaced_keys)


def _merge_incidents(
    existing_incidents: DataFrame, new_errors: DataFrame, gap: timedelta
) -> DataFrame:
    """Return incidents with new errors; ``replaced`` lists the start times of those they supersede.

    Errors in the same slot are always less than ``gap`` apart, so the per-loader window can run
    over pre-aggregated slots instead of individual errors.
    """
    slots = new_errors.groupBy(
        "function_name", slot_number("ts", gap).alias("slot")
    ).agg(
        F.min("ts").alias("first_error_at"),
        F.max("ts").alias("last_error_at"),
        count("*").alias("errors"),
    )
    window = Window.partitionBy("function_name").orderBy("first_error_at", "slot")
    previous_end = F.max("last_error_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all([existing_incidents, slots])
        .withColumn(
            "is_apart", micros_between(previous_end, "first_error_at") > micros(gap)
        )
        .withColumn("number", count_if("is_apart").over(window))
        .groupBy("function_name", "number")
        .agg(
            F.min("first_error_at").alias("first_error_at"),
            F.max("last_error_at").alias("last_error_at"),
            F.sum("errors").alias("errors"),
            zeroifnull(F.sum("runs_affected")).alias("runs_affected"),
            collect_list(when(isnull("slot"), col("first_error_at"))).alias("replaced"),
            count("slot").alias("new_slots"),
        )
        .filter("new_slots > 0")
    )


def _assign_runs_to_incidents(
    merged: DataFrame, new_errors: DataFrame, known_runs: DataFrame, gap: timedelta
) -> DataFrame:
    """Return each incident's runs with new errors, or all its runs if it combines existing incidents."""

    def get_runs_in_range(incidents: DataFrame) -> DataFrame:
        bounds = get_column_bounds(incidents.select("first_error_at", "last_error_at"))
        time_range = bounds["first_error_at"][0], bounds["last_error_at"][1]
        return known_runs.filter(col("ts").between(*time_range))

    candidate_runs = prefilter_by_keys(
        get_runs_in_range(merged), new_errors, ["run_id"]
    )
    errors = union_all(
        [
            new_errors,
            candidate_runs,
            get_runs_in_range(merged.filter("size(replaced) > 1")),
        ]
    )
    slot_range = sequence(
        slot_number("first_error_at", gap), slot_number("last_error_at", gap)
    )
    incident_slots = merged.select(*_INCIDENT_KEY, explode(slot_range).alias("slot"))
    errors = errors.withColumn("slot", slot_number("ts", gap))
    errors = join_lookup(errors, incident_slots, ["function_name", "slot"], ["log_id"])
    return errors.groupBy(*_INCIDENT_KEY, "run_id").agg(
        (count("increment") == 0).alias("is_new"),
        F.min(struct("ts", "log_id")).alias("first"),
    )
