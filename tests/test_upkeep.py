"""Tests for maintenance jobs that rewrite stored data, including recovery after interruption."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, concat_ws, lit, sha2

from cityflow import feeds
from cityflow.models.build import build_metric_marts
from cityflow.models.safety_overview import MART_SAFETY_OVERVIEW
from cityflow.plans import backfill, constraints, layout
from cityflow.plans.ingest import load_responses
from cityflow.plans.restatements import restate_marts
from cityflow.sources.catalog import (
    ARCHIVE_RESPONSES,
    FEED_RESPONSES,
    INGEST_RUNS,
    RAW_COUNTRIES,
    RAW_CRIME,
)
from tests.payloads import incident, weather
from tests.support import (
    at,
    fail_writes_to,
    list_partition_files,
    make_response,
    collect_sorted_rows,
    create_df_from_spec,
)


def append_crime_rows(warehouse, *rows):
    """Append ``(day and hour, crime_id, category)`` rows."""
    columns = "ingested_at", "crime_id", "category", "month"
    records = [
        dict(zip(columns, (at(f"2026-01-0{time}"), *rest, "2025-11")))
        for time, *rest in rows
    ]
    warehouse.table(RAW_CRIME).append(
        create_df_from_spec(warehouse.spark, RAW_CRIME, records)
    )


def test_resumed_compaction_rewrites_only_fragmented_partitions_and_keeps_new_rows(
    warehouse,
):
    table = warehouse.table(RAW_CRIME)
    append_crime_rows(warehouse, ("1T06", 1, None), ("2T06", 2, None))
    append_crime_rows(warehouse, ("2T07", 3, None), ("2T07", 3, None))
    original_files = list_partition_files(table)["ingest_date=2026-01-01"]
    with fail_writes_to(RAW_CRIME), pytest.raises(InterruptedError):
        layout.compact(table)
    append_crime_rows(warehouse, ("2T08", 4, None))
    assert collect_sorted_rows(layout.compact_and_verify(warehouse, [RAW_CRIME])) == [
        ("raw_crime", date(2026, 1, 1), 1, 1, 1, False, 1, 1, 1, 0),
        ("raw_crime", date(2026, 1, 2), 3, 2, 1, True, 4, 4, 3, 0),
    ]
    assert list_partition_files(table)["ingest_date=2026-01-01"] == original_files
    assert layout.compact(table) == []


def test_compaction_derives_file_count_from_partition_size(warehouse):
    table = warehouse.table(RAW_CRIME)
    for offset in range(4):
        append_crime_rows(
            warehouse,
            *(("1T06", crime_id, "arson") for crime_id in range(offset, 400, 4)),
        )
    partition_bytes = sum(
        file.stat().st_size for file in Path(table.path).glob("*/*.parquet")
    )
    assert layout.compact(table, target_bytes=partition_bytes // 4 + 1) == []
    assert layout.compact(table, target_bytes=partition_bytes // 2 + 1) == [
        date(2026, 1, 1)
    ]
    assert len(list_partition_files(table)["ingest_date=2026-01-01"]) == 2
    assert collect_sorted_rows(table.read(), "crime_id") == [
        (crime_id,) for crime_id in range(400)
    ]


def append_large_partition(table, num_batches=4, batch_size=3_000):
    """Append wide rows to the 2026-01-02 partition and return its size in bytes.

    The synthetic persistent IDs are hashes, which compress poorly.
    """
    template_df = create_df_from_spec(
        table.spark, RAW_CRIME, [{"ingested_at": at("2026-01-02T06")}]
    )
    persistent_id = concat(
        *(sha2(concat_ws("-", "id", lit(salt)), 512) for salt in range(4))
    )
    for start_id in range(0, num_batches * batch_size, batch_size):
        batch_df = table.spark.range(start_id, start_id + batch_size).crossJoin(
            template_df
        )
        table.append(
            batch_df.withColumns(
                {"crime_id": col("id"), "persistent_id": persistent_id}
            )
        )
    return sum(file.stat().st_size for file in Path(table.path).glob("*-02/*.parquet"))


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.mark.parametrize("files", [1, 2])
def test_large_partition_is_compacted_and_verified_without_full_shuffle(
    spark, warehouse, files
):
    partition_bytes = append_large_partition(warehouse.table(RAW_CRIME))
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert collect_sorted_rows(
        layout.compact_and_verify(warehouse, [RAW_CRIME], partition_bytes // files + 1)
    ) == [("raw_crime", date(2026, 1, 2), 1, 4, files, True, 12_000, 12_000, 12_000, 0)]
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < partition_bytes / 4


@pytest.mark.parametrize("after_writing", [False, True])
def test_interrupted_compaction_of_mixed_size_partitions_keeps_all_rows(
    warehouse, after_writing
):
    table = warehouse.table(RAW_CRIME)
    append_large_partition(table)
    append_crime_rows(warehouse, ("1T06", -1, None), ("3T06", -2, None))
    append_crime_rows(warehouse, ("1T07", -3, None), ("3T07", -4, None))
    with fail_writes_to(RAW_CRIME, after_writing), pytest.raises(InterruptedError):
        layout.compact(table)
    append_crime_rows(warehouse, ("1T08", -5, None), ("2T08", -6, None))
    assert layout.compact(table) == [date(2026, 1, 1), date(2026, 1, 2)]
    assert collect_sorted_rows(table.read(), "crime_id") == [
        (crime_id,) for crime_id in range(-6, 12_000)
    ]


def test_distinct_row_count_handles_hash_collisions(warehouse, monkeypatch):
    monkeypatch.setattr(
        layout, "_row_digest", lambda _: (col("crime_id") % 2).alias("digest")
    )
    append_crime_rows(warehouse, ("1T06", 1, None), ("1T06", 1, ""), ("1T06", 2, None))
    append_crime_rows(warehouse, ("1T06", 1, None), ("1T06", 3, None))
    report_df = layout.compact_and_verify(warehouse, [RAW_CRIME])
    assert collect_sorted_rows(
        report_df, "rows_after", "distinct_rows", "rows_changed"
    ) == [(5, 4, 0)]


def test_verification_reports_missing_duplicated_and_modified_rows(
    spark, warehouse, monkeypatch
):
    before_after_pairs = [
        ([{}], []),
        ([{}], [{}, {}]),
        ([{"capital": "a"}], [{"country_name": "a"}]),
        ([{"capital": ""}], [{"capital": None}]),
        ([{"languages": ["a"]}], [{"currencies": ["a"]}]),
        ([{"languages": ["a", None]}], [{"languages": [None, "a"]}]),
    ]

    def create_countries_df(version):
        rows = [
            {"ingested_at": at(f"2026-01-0{day}"), **row}
            for day, versions in enumerate(before_after_pairs, 1)
            for row in versions[version]
        ]
        return create_df_from_spec(spark, RAW_COUNTRIES, rows)

    warehouse.table(RAW_COUNTRIES).append(create_countries_df(0))
    monkeypatch.setattr(
        layout, "compact", lambda table, _: table.replace(create_countries_df(1))
    )
    report_df = layout.compact_and_verify(warehouse, [RAW_COUNTRIES])
    assert [row[6:] for row in collect_sorted_rows(report_df)] == [
        (1, 0, 0, 1),
        (1, 2, 1, 1),
        *[(1, 1, 1, 2)] * 4,
    ]


def test_resumed_compaction_keeps_runs_logged_after_interruption(spark, warehouse):
    def load_batch(batch_id):
        responses_df = create_df_from_spec(
            spark, FEED_RESPONSES, [make_response(batch_id, "crime", [])]
        )
        load_responses(warehouse, responses_df, [feeds.CRIME])

    load_batch(1)
    load_batch(2)
    with fail_writes_to(INGEST_RUNS), pytest.raises(InterruptedError):
        layout.compact(warehouse.table(INGEST_RUNS))
    load_batch(3)
    layout.compact(warehouse.table(INGEST_RUNS))
    assert collect_sorted_rows(warehouse.read(INGEST_RUNS), "batch_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_constraints_keep_earliest_valid_row_and_quarantine_others_once(warehouse):
    invalid_rows = [("1T06", 1, None)] * 2
    valid_rows = [("2T06", 1, "arson")] * 2
    append_crime_rows(
        warehouse,
        *invalid_rows,
        *valid_rows,
        ("3T06", 1, "fraud"),
        ("4T06", 2, "fraud"),
    )
    original_files = list_partition_files(warehouse.table(RAW_CRIME))[
        "ingest_date=2026-01-04"
    ]
    quarantine_spec = constraints.quarantine_of(RAW_CRIME)
    for failing_spec, after_writing in ((quarantine_spec, True), (RAW_CRIME, False)):
        with fail_writes_to(failing_spec, after_writing), pytest.raises(
            InterruptedError
        ):
            constraints.enforce_constraints(warehouse, [feeds.CRIME])
    assert collect_sorted_rows(
        constraints.enforce_constraints(warehouse, [feeds.CRIME])
    ) == [
        ("raw_crime", date(2026, 1, 1), 2, 2, 0, 0),
        ("raw_crime", date(2026, 1, 2), 2, 0, 1, 1),
        ("raw_crime", date(2026, 1, 3), 1, 0, 1, 0),
        ("raw_crime", date(2026, 1, 4), 1, 0, 0, 1),
    ]
    retained_rows = collect_sorted_rows(
        warehouse.read(RAW_CRIME), "crime_id", "category"
    )
    assert retained_rows == [(1, "arson"), (2, "fraud")]
    assert collect_sorted_rows(
        warehouse.read(quarantine_spec), "category", "reasons"
    ) == [
        ("arson", ["duplicate key"]),
        ("fraud", ["duplicate key"]),
        *[(None, ["category: null(s)"])] * 2,
    ]
    assert (
        list_partition_files(warehouse.table(RAW_CRIME))["ingest_date=2026-01-04"]
        == original_files
    )


def test_resumed_restatement_compares_against_originally_published_values(
    spark, warehouse
):
    append_crime_rows(warehouse, ("1T06", 1, None))
    build_metric_marts(warehouse)
    late_incidents = [incident(2, "fined", category=None, month="2025-11")]
    rows = [
        make_response(1, "crime", late_incidents, request_month="2025-11"),
        make_response(
            2, "weather", weather(["2026-02-01T00:00"], temperature_2m=[None])
        ),
    ]
    archive_df = create_df_from_spec(spark, ARCHIVE_RESPONSES, rows)
    day = date(2026, 2, 1)

    def run_backfill():
        backfill.run_backfills(warehouse, archive_df, day, day, 0, ["2025-11"])

    with fail_writes_to(MART_SAFETY_OVERVIEW, after_writing=True), pytest.raises(
        InterruptedError
    ):
        restate_marts(warehouse, "winter", run_backfill)
    conditions_key = ("mart_city_conditions", day)
    safety_key = ("mart_safety_overview", date(2025, 11, 1))
    assert collect_sorted_rows(restate_marts(warehouse, "winter", run_backfill)) == [
        (*conditions_key, None, "avg_temperature_celsius", "added", None, None),
        (*conditions_key, None, "max_windspeed_kmh", "added", None, 10.0),
        (*conditions_key, None, "parameters_measured", "added", None, 0.0),
        (*safety_key, None, "incident_count", "revised", 1.0, 2.0),
        (*safety_key, None, "resolution_rate_pct", "revised", 0.0, 50.0),
        (*safety_key, None, "resolved_count", "revised", 0.0, 1.0),
    ]
    assert restate_marts(warehouse, "spring", lambda: None).isEmpty()
