"""Enforce quality rules and key uniqueness on the raw tables.

Backfills bypass the rules, and a merge inserts all duplicates of a new key. This job moves the
resulting invalid and duplicate rows to each raw table's quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from cityflow.feeds import DAILY_FEEDS, Feed
from cityflow.monitoring.tables import audit
from cityflow.operators.ranking import first_rows
from cityflow.operators.relational import broadcast_if_small, union_all
from cityflow.session import run_concurrently
from cityflow.sources import journal
from cityflow.sources.scratch import materialize
from cityflow.sources.table import TableSpec
from cityflow.sources.warehouse import Warehouse

DUPLICATE = "duplicate key"


@cache
def quarantine_of(spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec for a raw table: its columns plus ``reasons``."""
    columns = {**spec.columns, "reasons": "array<string>"}
    return replace(
        spec, name=f"{spec.name}_quarantine", columns=columns, required=("reasons",)
    )


def enforce_constraints(
    warehouse: Warehouse, feeds: Sequence[Feed] = DAILY_FEEDS
) -> DataFrame:
    """Quarantine invalid and duplicate rows, keeping the earliest valid row for each key.

    Only affected partitions are rewritten. The tables are then audited, and any violation raises.
    Returns counts of remaining and cumulatively removed rows by table and ingestion day.
    """

    def clean_and_audit(feed: Feed) -> DataFrame:
        _clean_table(warehouse, feed)
        if violations := audit(warehouse, [feed]).filter("violations > 0").collect():
            raise RuntimeError(
                f"{feed.table.name} still breaks its constraints: {violations}"
            )
        return _summarize_cleanup(warehouse, feed.table)

    return union_all(run_concurrently(warehouse.spark, clean_and_audit, feeds))


def _clean_table(warehouse: Warehouse, feed: Feed) -> None:
    spec, key = feed.table, list(feed.table.key)
    table = warehouse.table(spec)
    quarantine = warehouse.table(quarantine_of(spec))
    journal.recover_interrupted_changes(table)
    reasons = [
        when(expr(rule.broken_by(rule.column)), f"{rule.column}: {rule.complaint}")
        for rule in feed.rules
    ]
    is_valid = coalesce(*reasons).isNull()
    existing = table.read()
    invalid = existing.filter(~is_valid).withColumn(
        "reasons", array_compact(array(*reasons))
    )

    # Find duplicate keys first, so that only their rows need a full comparison.
    valid = existing.filter(is_valid)
    duplicate_keys = valid.groupBy(key).count().filter("count > 1").select(key)
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys))
    candidates = materialize(
        valid.join(duplicate_keys, key, "left_semi").select(*spec.columns)
    )
    deduplicated = first_rows(
        candidates, key, ["ingested_at", *feed.payload_columns, "_source"]
    )
    duplicates = candidates.exceptAll(deduplicated).withColumn(
        "reasons", lit([DUPLICATE])
    )
    removed = materialize(invalid.union(duplicates))
    if not (days := spec.partitioning.values_in(removed)):
        return

    # A run interrupted before its rewrite may have already quarantined some or all of these rows.
    quarantine.append(removed.exceptAll(quarantine.read_partitions(days)))
    unique_rows = (
        table.read_partitions(days)
        .filter(is_valid)
        .join(duplicate_keys, key, "left_anti")
    )
    cleaned = union_all(
        [unique_rows, deduplicated.filter(spec.partitioning.value().isin(days))]
    )
    journal.apply(journal.prepare_rewrite(table, cleaned, shrinking=days))


def _summarize_cleanup(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    rows = union_all([warehouse.read(spec), warehouse.read(quarantine_of(spec))])
    is_duplicate = array_contains("reasons", DUPLICATE)
    return rows.groupBy(
        lit(spec.name).alias("table_name"), spec.partitioning.value()
    ).agg(
        count("*").alias("rows_before"),
        count_if(~is_duplicate).alias("invalid_rows"),
        count_if(is_duplicate).alias("duplicate_rows"),
        count_if(isnull("reasons")).alias("rows_after"),
    )
