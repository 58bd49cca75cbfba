"""Store responses that did not load in a dead-letter table, and replay their repairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from cityflow.feeds import DAILY_FEEDS, Feed
from cityflow.feeds.causes import is_retryable, with_failure_causes
from cityflow.feeds.responses import FAILED, HTTP_OK, check_responses, is_accepted
from cityflow.operators import merge
from cityflow.operators.quality import VIOLATION_TYPE
from cityflow.operators.ranking import first_rows
from cityflow.operators.relational import force_shuffle_join
from cityflow.plans.ingest import load_responses
from cityflow.sources.catalog import FEED_RESPONSES, INGEST_RUNS
from cityflow.sources.journal import recover_interrupted_changes
from cityflow.sources.scratch import materialize
from cityflow.sources.table import TableSpec, by_day
from cityflow.sources.warehouse import Warehouse

# Diagnostics from a dead letter's latest load attempt. A success status marks it as resolved.
_DIAGNOSTIC_COLUMNS = {
    "repair_id": "bigint",
    "status": "string",
    "reasons": f"array<{VIOLATION_TYPE}>",
    "cause": "string",
    "field": "string",
    "retryable": "boolean",
    "detail": "string",
}

DEAD_LETTERS = TableSpec(
    "dead_letters",
    {**FEED_RESPONSES.columns, "first_status": "string", **_DIAGNOSTIC_COLUMNS},
    required=(*FEED_RESPONSES.required, "first_status", "status", "reasons"),
    key=FEED_RESPONSES.key,
    partitioning=by_day("ingested_at", named="ingest_date"),
)


def dead_letters(
    responses: DataFrame, feeds: Sequence[Feed] = DAILY_FEEDS
) -> DataFrame:
    """Return the failed and rejected responses, unchanged, with their validation results."""
    diagnostics = struct("status", "violations", "fault")
    # Use a generator rather than a filter; see ``explode_records`` for the reason.
    failure_columns = inline(when(~is_accepted(), array(diagnostics)))
    return check_responses(responses, feeds).select(
        *FEED_RESPONSES.columns, failure_columns
    )


def quarantine(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Insert the ``dead_letters`` not already in the table and return the inserted rows."""
    first_attempt = {
        "first_status": col("status"),
        "repair_id": lit(None).cast("bigint"),
    }
    entries = _with_diagnostics(dead_letters(responses)).withColumns(first_attempt)
    entries = materialize(DEAD_LETTERS.conform(entries))
    return merge.insert_new_records(
        warehouse.table(DEAD_LETTERS), entries, merge.only_copy
    )


def replay_repairs(warehouse: Warehouse, repairs: DataFrame) -> None:
    """Load the latest repair for each unresolved dead letter, unless it was already attempted.

    Each entry keeps its original response, takes the repair's diagnostics, and is resolved if the
    repair passes. Entries are updated last, so the next run completes an interrupted replay.
    """
    table = warehouse.table(DEAD_LETTERS)
    recover_interrupted_changes(table)
    unresolved = table.read().filter(~is_accepted())
    latest = first_rows(repairs, ["batch_id"], [desc("repaired_at"), desc("repair_id")])
    pending = unresolved.select(
        "batch_id", "feed", "ingested_at", col("repair_id").alias("tried")
    )
    repaired = pending.join(force_shuffle_join(latest), "batch_id").filter(
        "NOT repair_id <=> tried"
    )
    if (repaired := materialize(repaired)).isEmpty():
        return
    load_responses(warehouse, repaired)
    diagnostics = _with_diagnostics(check_responses(repaired, DAILY_FEEDS)).select(
        "batch_id", *_DIAGNOSTIC_COLUMNS
    )
    updated = unresolved.drop(*_DIAGNOSTIC_COLUMNS).join(
        force_shuffle_join(diagnostics), "batch_id"
    )
    merge.upsert(table, materialize(updated))


def list_reasons(entries: DataFrame) -> DataFrame:
    """Return one row per dead letter and failure reason."""
    return entries.select("batch_id", "feed", inline("reasons")).drop("message")


def list_causes(entries: DataFrame) -> DataFrame:
    """Return each failed response's cause, the affected field, and whether it is retryable."""
    columns = "batch_id", "feed", "http_status", "cause", "field", "retryable", "detail"
    return entries.filter(col("status") == FAILED).select(*columns)


def list_replays(warehouse: Warehouse) -> DataFrame:
    """Return each dead letter with its latest repair's logged run, or as ``unrepaired`` if none."""
    entries = warehouse.read(DEAD_LETTERS).select(
        "batch_id", "feed", "first_status", "repair_id"
    )
    runs = force_shuffle_join(warehouse.read(INGEST_RUNS))
    return entries.join(runs, ["batch_id", "repair_id"], "left").select(
        *entries.columns,
        coalesce("status", lit("unrepaired")).alias("status"),
        *(zeroifnull(name).alias(name) for name in ("rows_extracted", "rows_inserted")),
        coalesce("null_violations", array()).alias("null_violations"),
        coalesce("range_violations", array()).alias("range_violations"),
    )


def _with_diagnostics(validated: DataFrame) -> DataFrame:
    with_causes = with_failure_causes(validated, DAILY_FEEDS)
    return with_causes.withColumns(
        {"reasons": _failure_reasons(), "retryable": is_retryable()}
    )


def _failure_reasons() -> Column:
    failure = struct(
        when(col("http_status") == HTTP_OK, "malformed")
        .otherwise("http")
        .alias("reason"),
        lit("*").alias("column_name"),
        lit(0).alias("bad_records"),
        lit(None).alias("lowest"),
        lit(None).alias("highest"),
        col("cause").alias("message"),
    )
    failure_reasons = array(failure.cast(VIOLATION_TYPE))
    return when(col("status") == FAILED, failure_reasons).otherwise(col("violations"))
