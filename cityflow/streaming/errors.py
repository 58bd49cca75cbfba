"""Streaming jobs over the loader logs: error counts, throttled notifications and incidents.

Log entries can be redelivered or arrive days late. Late entries are never dropped. Each micro-batch
is computed from its own entries and aggregated state, without reprocessing earlier entries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from cityflow.functions.dates import micros, micros_between
from cityflow.monitoring import errors
from cityflow.operators import merge
from cityflow.operators.relational import join_null_safe, union_all
from cityflow.operators.skew import join_lookup
from cityflow.operators.throttle import throttle
from cityflow.sources.scratch import materialize
from cityflow.sources.table import TableSpec, by_column, by_month
from cityflow.sources.warehouse import Warehouse
from cityflow.streaming.incidents import ERROR_INCIDENTS, extend_incidents
from cityflow.streaming.runner import Increment, start_upserts, start_with_history

QUIET_PERIOD = timedelta(hours=1)

_LOADER_KEY = ["function_name"]

NOTIFICATIONS = TableSpec(
    "notifications",
    {
        "function_name": "string",
        "log_id": "bigint",
        "notified_at": "timestamp",
        "error_ts": "timestamp",
        "suppressed_before": "bigint",
    },
    key=("notified_at", "log_id"),
    partitioning=by_month("notified_at", named="month"),
)

# Each loader's last notification time and the number of errors suppressed since. Micro-batches
# alternate between two ``side`` partitions, so a retry can still read the previous batch's state.
THROTTLE_STATE = TableSpec(
    "throttle_state",
    {"function_name": "string", "last_sent": "timestamp", "suppressed": "bigint"},
    partitioning=by_column("side", "int"),
)


def start_error_counts(
    warehouse: Warehouse,
    logs: DataFrame,
    window: timedelta = errors.ERROR_WINDOW,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the ``error_counts`` table; late entries are counted in their event-time window.

    The state is one counter per loader and window. To evict old windows, at the cost of dropping
    entries that arrive after eviction, pass ``logs`` with a watermark on ``ts``.
    """
    return start_upserts(
        errors.ERROR_COUNTS, errors.error_counts(logs, window), warehouse, every
    )


def start_notifications(
    warehouse: Warehouse,
    logs: DataFrame,
    quiet: timedelta = QUIET_PERIOD,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append error notifications, throttled to one per loader within the quiet period.

    Within a micro-batch, entries are ordered by ``received_at`` and ``log_id``. A late entry counts
    as suppressed if a newer entry already triggered a notification in an earlier batch.
    """
    state_table = warehouse.table(THROTTLE_STATE)

    def write_notifications(batch: Increment) -> None:
        previous_state = state_table.read_partitions([(batch.number + 1) % 2])
        entries = join_lookup(
            batch.arrived, previous_state, _LOADER_KEY, ["log_id"], "left"
        )
        is_suppressed = micros_between("last_sent", "received_at") < micros(quiet)
        eligible = entries.filter(isnull("last_sent") | ~is_suppressed).select(
            batch.arrived.columns
        )
        to_notify = throttle(eligible, _LOADER_KEY, "received_at", "log_id", quiet)

        # A loader's first new notification also counts all errors suppressed since its last one.
        backlog = entries.groupBy(_LOADER_KEY).agg(
            F.min(when(is_suppressed, None).otherwise(col("received_at"))).alias(
                "received_at"
            ),
            (zeroifnull(F.max("suppressed")) + count_if(is_suppressed)).alias("held"),
        )
        notifications = materialize(
            join_null_safe(to_notify, backlog, [*_LOADER_KEY, "received_at"], "left")
            .withColumn(
                "suppressed_before", col("suppressed_before") + zeroifnull("held")
            )
            .withColumnsRenamed({"received_at": "notified_at", "ts": "error_ts"})
        )
        merge.insert_new_records(
            warehouse.table(NOTIFICATIONS), notifications, merge.only_copy
        )

        error_deltas = batch.arrived.selectExpr(*_LOADER_KEY, "1L AS suppressed")
        sent_deltas = notifications.selectExpr(
            *_LOADER_KEY,
            "notified_at AS last_sent",
            "-1 - suppressed_before AS suppressed",
        )
        aggs = F.max("last_sent").alias("last_sent"), F.sum("suppressed").alias(
            "suppressed"
        )
        new_state = (
            union_all([previous_state, error_deltas, sent_deltas])
            .groupBy(_LOADER_KEY)
            .agg(*aggs)
        )
        state_table.replace_partition(batch.number % 2, new_state)

    entries = errors.filter_loader_errors(logs).select(
        *_LOADER_KEY, "log_id", "ts", "received_at"
    )
    key = "received_at", "log_id"
    return start_with_history(
        NOTIFICATIONS.name, entries, key, warehouse, write_notifications, every
    )


def start_incidents(
    warehouse: Warehouse,
    logs: DataFrame,
    gap: timedelta = errors.INCIDENT_GAP,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the ``error_incidents`` table; a late entry can merge two incidents into one."""

    def update_incidents(batch: Increment) -> None:
        extend_incidents(warehouse, batch.arrived, batch.number, gap)

    entries = errors.filter_loader_errors(logs).select(
        *_LOADER_KEY, "log_id", "ts", "run_id"
    )
    key = "ts", "log_id"
    return start_with_history(
        ERROR_INCIDENTS.name, entries, key, warehouse, update_incidents, every
    )
