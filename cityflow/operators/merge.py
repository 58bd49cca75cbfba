"""Idempotent keyed merges into Parquet tables, safe to retry after an interruption at any point.

Records from many responses are merged at once, with the same result as merging the responses
sequentially in ``(ingested_at, batch_id)`` order. A ``DedupStrategy`` selects which records to
keep for each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit

from cityflow.operators.ranking import first_rows
from cityflow.operators.relational import (
    broadcast_if_small,
    isin_null_safe,
    join_null_safe,
    force_shuffle_join,
    prefilter_by_keys,
    filter_by_batch_bounds,
)
from cityflow.sources import journal
from cityflow.sources.scratch import materialize, register_scope_cleanup
from cityflow.sources.table import Partitioning, Table

DedupStrategy = Callable[[DataFrame, Sequence[str]], DataFrame]

_RESPONSE_ORDER = ("ingested_at", "batch_id")
_RECORD_ORDER = (*_RESPONSE_ORDER, "position")


def first_response(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep all records for each key from the earliest response that contains it."""
    return first_rows(records, key, _RESPONSE_ORDER, with_ties=True)


def first_copy(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the first record from the earliest response."""
    return first_rows(records, key, _RECORD_ORDER)


def last_copy(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last record from the latest response."""
    return first_rows(records, key, [desc(column) for column in _RECORD_ORDER])


def every_copy(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep all records, including duplicates, as if they came from a single response."""
    return records


def only_copy(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Skip deduplication for records whose keys are known to be unique."""
    return records


def insert_new_records(
    table: Table, records: DataFrame, dedup: DedupStrategy = first_response
) -> DataFrame:
    """Append and return the records selected by ``dedup`` whose keys are not yet in the table.

    Existing rows never change, so a retry adds exactly what an interrupted run missed. Key columns
    must not be null. ``records`` is read more than once; materialize it if it is expensive.
    """
    change = prepare_insert(table, records, dedup)
    change.publish()
    register_scope_cleanup(change.folder)
    return change.rows


def prepare_insert(
    table: Table, records: DataFrame, dedup: DedupStrategy = first_response
) -> journal.Change:
    """Stage the change for ``insert_new_records`` without publishing it.

    Shuffle size scales with the incoming records rather than the table: existing keys are
    prefiltered during the scan, leaving only the matching keys and a few false positives.
    """
    journal.recover_interrupted_changes(table)
    spec, key = table.spec, list(table.spec.key)
    if not table.exists():
        return journal.prepare_append(table, dedup(records, key))
    incoming_keys = records.select(
        *(col(name).cast(spec.columns[name]) for name in key)
    )
    if spec.partitioning and spec.partitioning.source in key:
        existing = table.read_partitions(spec.partitioning.values_in(incoming_keys))
    else:
        existing = table.read()
    existing_keys = prefilter_by_keys(
        existing.select(key), incoming_keys, key
    ).distinct()
    if dedup is every_copy:
        # Hot keys aren't deduplicated here, and Spark only splits a skewed join between two scans.
        existing_keys = broadcast_if_small(materialize(existing_keys))
    else:
        existing_keys = force_shuffle_join(existing_keys)
    return journal.prepare_append(
        table, dedup(records, key).join(existing_keys, key, "left_anti")
    )


def upsert(table: Table, rows: DataFrame, obsolete: DataFrame | None = None) -> None:
    """Upsert ``rows``, replacing all existing rows with the same key. Key matching is null-safe.

    Existing rows with a key in ``obsolete`` are also deleted. Only affected partitions are
    rewritten. The inputs are read several times; materialize them if they are expensive.
    """
    if change := prepare_upsert(table, rows, obsolete):
        journal.apply(change)


def prepare_upsert(
    table: Table, rows: DataFrame, obsolete: DataFrame | None = None
) -> journal.Change | None:
    """Stage an ``upsert`` without publishing it. Return None if there is nothing to write."""
    journal.recover_interrupted_changes(table)
    spec, existing = table.spec, table.scan()
    keys = rows.select(*spec.key)
    if obsolete is not None:
        keys = keys.union(obsolete.select(*spec.key))
    lookup = broadcast_if_small(keys)

    affected_partitions = {}
    if spec.partitioning:
        removed_rows = keys
        if spec.partitioning.source not in spec.key:
            non_null_key_cols = [name for name in spec.key if name in spec.required]
            candidates = filter_by_batch_bounds(existing, keys, non_null_key_cols)
            removed_rows = join_null_safe(candidates, lookup, spec.key, "left_semi")
        affected_partitions = _affected_partitions(
            spec.partitioning, rows, removed_rows
        )
        if not affected_partitions:
            return None
        existing = existing.filter(
            isin_null_safe(col(spec.partitioning.column), affected_partitions)
        )
    elif _have_same_rows(
        join_null_safe(existing, lookup, spec.key, "left_semi"), spec.conform(rows)
    ):
        return None
    retained_rows = join_null_safe(existing, lookup, spec.key, "left_anti")
    merged_rows = retained_rows.select(*spec.columns).union(rows.select(*spec.columns))
    delete_only_partitions = [
        value for value, has_inserts in affected_partitions.items() if not has_inserts
    ]
    return journal.prepare_rewrite(table, merged_rows, delete_only_partitions)


def _have_same_rows(old: DataFrame, new: DataFrame) -> bool:
    signed = old.withColumn("_sign", lit(-1)).union(new.withColumn("_sign", lit(1)))
    return (
        signed.groupBy(old.columns)
        .agg(F.sum("_sign").alias("_net"))
        .filter("_net <> 0")
        .isEmpty()
    )


def _affected_partitions(
    partitioning: Partitioning, added_rows: DataFrame, removed_rows: DataFrame
) -> dict[object, bool]:
    """Map each affected partition value to whether any rows are added to that partition."""
    changes = added_rows.select(partitioning.value(), lit(True).alias("gains")).union(
        removed_rows.select(partitioning.value(), lit(False))
    )
    return dict(changes.groupBy(partitioning.column).agg(bool_or("gains")).collect())
