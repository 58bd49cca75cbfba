"""Insert-only merges and upserts, including retries after an interruption."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from cityflow.operators import merge
from cityflow.sources.scratch import scratch_scope
from cityflow.sources.table import Table, TableSpec, by_day
from tests.support import (
    at,
    fail_writes_to,
    create_df,
    list_partition_files,
    collect_sorted_rows,
)

ITEMS_SPEC = TableSpec(
    "items",
    {"item": "bigint", "value": "string", "ingested_at": "timestamp"},
    required=("item",),
    key=("item",),
    partitioning=by_day("ingested_at", named="day"),
)


def records(spark, *rows):
    """Build a DataFrame from ``(day, batch_id, item, value)`` tuples, numbered in input order."""
    return create_df(
        spark,
        "position int, ingested_at timestamp, batch_id bigint, item bigint, value string",
        [
            (position, at(f"2026-01-{day:02}"), *rest)
            for position, (day, *rest) in enumerate(rows)
        ],
    )


@pytest.fixture
def table(spark, warehouse) -> Table:
    table = warehouse.table(ITEMS_SPEC)
    seed_rows = [
        (1, 0, 1, "old"),
        (2, 0, 1, "copy"),
        (2, 0, 2, "stays"),
        (3, 0, 3, "far"),
    ]
    table.append(records(spark, *seed_rows))
    return table


@pytest.mark.parametrize(
    ("choose", "inserted"),
    [
        (merge.first_response, ["b", "c"]),
        (merge.first_copy, ["c"]),
        (merge.last_copy, ["late"]),
        (merge.every_copy, ["b", "c", "late", "retry"]),
    ],
)
def test_insert_applies_dedup_strategy_and_skips_existing_keys(
    spark, table, choose, inserted
):
    initial_rows = collect_sorted_rows(table.read(), "item", "value")
    new_rows = [(6, 1, 9, "late"), (5, 3, 9, "retry"), (5, 2, 9, "c"), (5, 2, 9, "b")]
    batch_df = records(spark, *new_rows, (5, 2, 1, "changed"))
    expected = [(9, value) for value in inserted]
    assert (
        collect_sorted_rows(
            merge.insert_new_records(table, batch_df, choose), "item", "value"
        )
        == expected
    )
    assert merge.insert_new_records(table, batch_df, choose).isEmpty()
    assert collect_sorted_rows(table.read(), "item", "value") == initial_rows + expected


def test_insert_retry_after_partial_write_preserves_duplicate_rows(
    spark, table, monkeypatch
):
    original_append = Table.append

    def append_one_row_then_fail(self, df):
        original_append(self, df.filter("item = 8").limit(1))
        raise InterruptedError

    batch_df = records(spark, (5, 1, 8, "twin"), (5, 1, 8, "twin"), (5, 1, 9, "other"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_one_row_then_fail)
        merge.insert_new_records(table, batch_df)
    merge.insert_new_records(table, batch_df)
    assert collect_sorted_rows(table.read().filter("item > 3")) == collect_sorted_rows(
        batch_df, *ITEMS_SPEC.columns
    )


def test_completed_merge_cleans_up_pending_files(spark, table):
    with scratch_scope(spark):
        merge.insert_new_records(table, records(spark, (5, 1, 8, "new")))
        merge.upsert(table, records(spark, (6, 2, 8, "newer")))
    assert not any(Path(f"{table.path}.pending").iterdir())


def test_insert_rejects_table_missing_expected_partitioning(spark, warehouse):
    table = warehouse.table(ITEMS_SPEC)
    records(spark, (1, 0, 1, "old")).write.parquet(table.path)
    with pytest.raises(ValueError, match="not partitioned"):
        merge.insert_new_records(table, records(spark, (5, 1, 8, "new")))


def test_merging_empty_batch_is_noop(spark, table):
    initial_rows = collect_sorted_rows(table.read())
    merge.insert_new_records(table, records(spark))
    merge.upsert(table, records(spark))
    assert collect_sorted_rows(table.read()) == initial_rows


UPDATES = [(5, 1, 1, None), (5, 1, 4, "new")]
EXPECTED_UPSERTED_ROWS = [(1, None), (2, "stays"), (3, "far"), (4, "new")]


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(spark, table):
    unaffected_files = list_partition_files(table)["day=2026-01-03"]
    for _ in range(2):
        merge.upsert(table, records(spark, *UPDATES))
        assert (
            collect_sorted_rows(table.read(), "item", "value") == EXPECTED_UPSERTED_ROWS
        )
    assert list_partition_files(table)["day=2026-01-03"] == unaffected_files


def test_upsert_recovers_from_interrupted_overwrite(spark, table, monkeypatch):
    def truncate_partition_then_fail(self, df):
        self.replace_partition("2026-01-02", df.filter("false"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", truncate_partition_then_fail)
        merge.upsert(table, records(spark, *UPDATES))
    assert (2, "stays") not in collect_sorted_rows(table.read(), "item", "value")

    merge.upsert(table, records(spark, *UPDATES))
    assert collect_sorted_rows(table.read(), "item", "value") == EXPECTED_UPSERTED_ROWS

    merge.upsert(table, records(spark, (5, 2, 4, "newer")))
    merge.insert_new_records(table, records(spark))
    assert collect_sorted_rows(table.read(), "item", "value") == [
        *EXPECTED_UPSERTED_ROWS[:3],
        (4, "newer"),
    ]


def test_upsert_skips_rewrite_when_no_rows_change(spark, warehouse):
    table = warehouse.table(replace(ITEMS_SPEC, partitioning=None))
    merge.upsert(table, records(spark, *UPDATES))
    with fail_writes_to(table.spec):
        merge.upsert(table, records(spark, UPDATES[0]))
