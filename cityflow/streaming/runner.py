"""Start streaming queries that write micro-batches to warehouse tables.

``every`` is the trigger interval. If it is None, the query processes all available data and stops,
which suits scheduled runs. Each query resumes from its named checkpoint in the warehouse. Spark
retries an unfinished micro-batch after a restart, so batch handlers must be idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from cityflow.operators import merge
from cityflow.sources.scratch import materialize, scratch_scope
from cityflow.sources.table import Table, TableSpec, by_day
from cityflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Increment:
    """A deduplicated micro-batch: ``arrived`` holds its new events, ``history`` all events so far."""

    number: int
    arrived: DataFrame
    history: Table


def start_stream(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    batch_handler: Callable[[DataFrame, int], object],
    every: timedelta | None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch's new rows or updated aggregates, and its ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.checkpoint_path(name))
        .foreachBatch(process_batch)
    )
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{every.total_seconds()} seconds").start()


def start_upserts(
    spec: TableSpec, aggregate: DataFrame, warehouse: Warehouse, every: timedelta | None
) -> StreamingQuery:
    """Sync a streaming aggregate to a table by upserting each micro-batch's updated rows."""

    def upsert_batch(updates: DataFrame, _: int) -> None:
        merge.upsert(warehouse.table(spec), materialize(updates, warehouse.spark))

    return start_stream(spec.name, aggregate, warehouse, upsert_batch, every)


def start_with_history(
    name: str,
    events: DataFrame,
    key: tuple[str, ...],
    warehouse: Warehouse,
    batch_handler: Callable[[Increment], object],
    every: timedelta | None,
) -> StreamingQuery:
    """Insert each micro-batch's new events into ``<name>_history``, then call ``batch_handler``.

    Use this for jobs that must deduplicate or look up events of any age. Streaming state would grow
    without bound; with a table, each micro-batch reads only the daily partitions it needs.

    Args:
        key: non-null columns that uniquely identify an event. The first must be its timestamp.
    """
    columns = dict(events.dtypes) | {"increment": "bigint"}
    spec = TableSpec(
        f"{name}_history", columns, key=key, partitioning=by_day(key[0], "date")
    )
    history_table = warehouse.table(spec)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        df = materialize(
            df.distinct().withColumn("increment", lit(batch_id)), warehouse.spark
        )
        merge.insert_new_records(history_table, df, merge.only_copy)
        # Read back from the history table so that a retried batch gets the same events.
        history_df = history_table.read_partitions(spec.partitioning.values_in(df))
        new_events = history_df.filter(col("increment") == batch_id).select(
            events.columns
        )
        batch_handler(Increment(batch_id, materialize(new_events), history_table))

    return start_stream(name, events, warehouse, process_batch, every)
