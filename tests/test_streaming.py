"""Tests for streaming jobs with late data, redelivered rows and mid-batch failures."""

from __future__ import annotations

import random
from datetime import date, timedelta
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cityflow import feeds
from cityflow.cli import main
from cityflow.models.city_conditions import MART_CITY_CONDITIONS
from cityflow.monitoring.errors import ERROR_COUNTS, INCIDENT_GAP
from cityflow.sources.catalog import (
    FEED_RESPONSES,
    FUNCTION_LOGS,
    INGEST_RUNS,
    RAW_AIR_QUALITY,
    RAW_BIKEPOINTS,
    RAW_CRIME,
    RAW_WEATHER,
)
from cityflow.sources.warehouse import Warehouse
from cityflow.streaming import errors, failed_runs, loads
from cityflow.streaming.incidents import ERROR_INCIDENTS, extend_incidents
from cityflow.streaming.replay import replay, split_by_time
from tests.payloads import incident
from tests.support import (
    at,
    corrupt_parquet_pages,
    fail_writes_to,
    create_df,
    make_loader_error,
    make_response,
    collect_sorted_rows,
    create_df_from_spec,
)


def run_stream_with_restart(warehouse, start, output_spec, first_batch, second_batch):
    """Process two micro-batches, each a dict mapping table specs to rows.

    The query fails in the second batch, just after writing ``output_spec``, and is restarted.
    """

    def process_available():
        streams = (warehouse.table(spec).read_stream() for spec in first_batch)
        start(warehouse, *streams).awaitTermination()

    append_increment(warehouse, first_batch)
    process_available()
    append_increment(warehouse, second_batch)
    with fail_writes_to(output_spec, after_writing=True), pytest.raises(
        StreamingQueryException
    ):
        process_available()
    process_available()


def append_increment(warehouse, rows_by_table):
    for spec, rows in rows_by_table.items():
        warehouse.table(spec).append(create_df_from_spec(warehouse.spark, spec, rows))


def make_timestamp(time):
    return at(f"2026-01-31T{time}")


def error(log_id, event_time, received=None, **columns):
    timestamps = {
        "ts": make_timestamp(event_time),
        "received_at": make_timestamp(received or event_time),
    }
    return make_loader_error(log_id=log_id, **timestamps, **columns)


def test_ingest_skips_existing_keys_and_logs_every_response(warehouse):
    def start(warehouse, responses_df):
        return loads.start_ingest(warehouse, responses_df, [feeds.CRIME])

    first_rows = [
        make_response(1, "crime", [incident(1)]),
        make_response(2, "crime", None),
    ]
    second_rows = [
        make_response(3, "crime", [incident(1, "revised"), incident(2), incident(2)])
    ]
    batches = {FEED_RESPONSES: first_rows}, {FEED_RESPONSES: second_rows}
    run_stream_with_restart(warehouse, start, RAW_CRIME, *batches)
    stored_rows = collect_sorted_rows(
        warehouse.read(RAW_CRIME), "crime_id", "outcome_status"
    )
    assert stored_rows == [(1, None), (2, None), (2, None)]
    run_columns = (
        "batch_id",
        "status",
        "rows_extracted",
        "rows_inserted",
        "duplicate_keys",
    )
    logged_runs = collect_sorted_rows(warehouse.read(INGEST_RUNS), *run_columns)
    assert logged_runs == [
        (1, "success", 1, 1, 0),
        (2, "failed", 0, 0, 0),
        (3, "success", 3, 2, 1),
    ]


def test_backlog_ingest_keeps_earliest_record_regardless_of_batching(spark, warehouse):
    for batch_id, day in ((1, "2026-03-09"), (2, "2026-03-08")):
        response = make_response(
            batch_id, "crime", [incident(1, day)], ingested_at=at(day)
        )
        append_increment(warehouse, {FEED_RESPONSES: [response]})
    start = partial(loads.start_ingest, feeds=[feeds.CRIME])
    replay_warehouse = Warehouse.scratch(spark)
    replay(start, warehouse, [FEED_RESPONSES], replay_warehouse)
    main(["stream", warehouse.root, "ingest"], spark)
    for target in (warehouse, replay_warehouse):
        assert collect_sorted_rows(target.read(RAW_CRIME), "outcome_status") == [
            ("2026-03-08",)
        ]


def test_late_rows_update_affected_mart_dates(warehouse):
    def make_forecast(day, temperature):
        return {"forecast_date": at(f"2025-01-0{day}"), "temperature_2m": temperature}

    def make_reading(day, parameter):
        return {
            "measured_at": at(f"2025-01-0{day}"),
            "parameter": parameter,
            "value": 1.0,
        }

    first_batch = {
        RAW_WEATHER: [make_forecast(1, 1.0), make_forecast(2, 5.0)],
        RAW_AIR_QUALITY: [make_reading(3, "o3")],
    }
    second_batch = {
        RAW_WEATHER: [make_forecast(1, 2.0), make_forecast(3, None)],
        RAW_AIR_QUALITY: [make_reading(2, "no2"), make_reading(4, "o3")],
    }
    run_stream_with_restart(
        warehouse,
        loads.start_city_conditions,
        MART_CITY_CONDITIONS,
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(warehouse.read(MART_CITY_CONDITIONS)) == [
        (date(2025, 1, 1), 1.5, None, []),
        (date(2025, 1, 2), 5.0, None, ["no2"]),
        (date(2025, 1, 3), None, None, ["o3"]),
    ]


def test_older_snapshot_does_not_overwrite_newer_snapshot(warehouse):
    def make_snapshot(station_id, day, bikes):
        snapshot_date = date(2026, 1, day)
        return {
            "station_id": station_id,
            "snapshot_date": snapshot_date,
            "nb_bikes": bikes,
            "nb_docks": 4,
        }

    first_batch = {
        RAW_BIKEPOINTS: [make_snapshot("a", 5, 0), make_snapshot("b", 5, None)]
    }
    second_batch = {
        RAW_BIKEPOINTS: [make_snapshot("a", 2, 3), make_snapshot("a", 5, None)]
    }
    run_stream_with_restart(
        warehouse,
        loads.start_station_status,
        loads.STATION_STATUS,
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(warehouse.read(loads.STATION_STATUS)) == [
        ("a", date(2026, 1, 5), None, 0, 4, 0.0, date(2026, 1, 2)),
        ("b", date(2026, 1, 5), None, None, 4, None, None),
    ]


def test_late_and_redelivered_errors_count_in_event_time_window(warehouse):
    first_batch = {FUNCTION_LOGS: [error(1, "00:04:59"), error(2, "00:05:00")]}
    second_batch = {
        FUNCTION_LOGS: [error(2, "00:05:00"), error(3, "00:00", received="23:00")]
    }
    run_stream_with_restart(
        warehouse, errors.start_error_counts, ERROR_COUNTS, first_batch, second_batch
    )
    assert collect_sorted_rows(warehouse.read(ERROR_COUNTS)) == [
        (None, make_timestamp("00:00"), make_timestamp("00:05"), 2),
        (None, make_timestamp("00:05"), make_timestamp("00:10"), 2),
    ]


def test_notification_cooldown_persists_across_batches(warehouse):
    first_rows = [error(1, "01:10"), error(2, "01:10"), error(3, "01:50")]
    second_rows = [
        error(3, "01:50"),
        error(4, "01:55", function_name="other"),
        error(5, "02:09:59"),
        error(6, "00:00", received="02:10"),
        error(7, "05:00"),
    ]
    batches = {FUNCTION_LOGS: first_rows}, {FUNCTION_LOGS: second_rows}
    run_stream_with_restart(
        warehouse, errors.start_notifications, errors.NOTIFICATIONS, *batches
    )
    assert collect_sorted_rows(warehouse.read(errors.NOTIFICATIONS)) == [
        ("other", 4, make_timestamp("01:55"), make_timestamp("01:55"), 0),
        (None, 1, make_timestamp("01:10"), make_timestamp("01:10"), 0),
        (None, 6, make_timestamp("02:10"), make_timestamp("00:00"), 3),
        (None, 7, make_timestamp("05:00"), make_timestamp("05:00"), 0),
    ]


def test_late_error_merges_incidents_across_month_boundary(warehouse):
    next_month_error = error(3, "23:59", run_id="b") | {"ts": at("2026-02-01T00:10")}
    first_rows = [error(1, "08:00"), error(2, "23:10", run_id="a"), next_month_error]
    second_rows = [next_month_error, error(4, "23:40", received="23:59", run_id="a")]
    batches = {FUNCTION_LOGS: first_rows}, {FUNCTION_LOGS: second_rows}
    run_stream_with_restart(
        warehouse, errors.start_incidents, ERROR_INCIDENTS, *batches
    )
    assert collect_sorted_rows(warehouse.read(ERROR_INCIDENTS).drop("increment")) == [
        (None, make_timestamp("08:00"), make_timestamp("08:00"), 1, 0),
        (None, make_timestamp("23:10"), at("2026-02-01T00:10"), 3, 2),
    ]


def test_incremental_incidents_are_independent_of_arrival_order(spark, warehouse):
    rng, gap = random.Random(7), INCIDENT_GAP
    intervals = rng.choices(
        [gap / 6, gap, gap + timedelta(microseconds=1)], [8, 3, 1], k=300
    )
    timestamps = list(accumulate(intervals, initial=make_timestamp("00:00")))
    entries = [
        (None, i, ts, rng.choice([None, *"abcdef"])) for i, ts in enumerate(timestamps)
    ]
    boundaries = [
        0,
        *(i + 1 for i, interval in enumerate(intervals) if interval > gap),
        len(entries),
    ]
    expected = [
        (
            None,
            timestamps[lo],
            timestamps[hi - 1],
            hi - lo,
            len({entry[3] for entry in entries[lo:hi]} - {None}),
        )
        for lo, hi in pairwise(boundaries)
    ]
    rng.shuffle(entries)
    schema = "function_name string, log_id bigint, ts timestamp, run_id string"
    for batch_id in (0, 1, 1, 2):
        extend_incidents(
            warehouse, create_df(spark, schema, entries[batch_id::3]), batch_id, gap
        )
    assert (
        collect_sorted_rows(warehouse.read(ERROR_INCIDENTS).drop("increment"))
        == expected
    )


@pytest.mark.parametrize("start", [errors.start_notifications, errors.start_incidents])
def test_sustained_errors_do_not_trigger_history_rescan(warehouse, start):
    for batch_id in range(2):
        minutes = range(150 * batch_id, 150 * (batch_id + 1))
        error_rows = [
            error(n, f"{n // 60:02}:{n % 60:02}", run_id=f"{n % 200}") for n in minutes
        ]
        append_increment(warehouse, {FUNCTION_LOGS: error_rows})
        start(
            warehouse, warehouse.table(FUNCTION_LOGS).read_stream()
        ).awaitTermination()
        for file in Path(warehouse.root).glob("*_history.parquet/*/*.parquet"):
            corrupt_parquet_pages(file)
    if start is errors.start_incidents:
        assert collect_sorted_rows(
            warehouse.read(ERROR_INCIDENTS), "errors", "runs_affected"
        ) == [(300, 200)]
    else:
        notifications = collect_sorted_rows(
            warehouse.read(errors.NOTIFICATIONS), "log_id", "suppressed_before"
        )
        assert notifications == [(0, 0), (60, 59), (120, 59), (180, 59), (240, 59)]


def test_errors_join_to_runs_regardless_of_arrival_order(warehouse):
    def make_run(run_id, status):
        return {
            "run_id": run_id,
            "status": status,
            "started_at": make_timestamp("06:00"),
        }

    first_batch = {
        INGEST_RUNS: [
            make_run("a", "failed"),
            make_run("fine", "success"),
            make_run("quiet", "warning"),
        ],
        FUNCTION_LOGS: [error(1, "06:00", run_id="a"), error(2, "06:01", run_id="b")],
    }
    second_batch = {
        INGEST_RUNS: [make_run("b", "warning")],
        FUNCTION_LOGS: [
            error(1, "06:00", run_id="a"),
            error(3, "06:05", received="23:00", run_id="a"),
            error(4, "06:05:01", run_id="quiet"),
            error(5, "06:01", run_id="fine"),
        ],
    }
    start = failed_runs.start_failed_run_errors
    output_spec = failed_runs.FAILED_RUN_ERRORS
    run_stream_with_restart(warehouse, start, output_spec, first_batch, second_batch)
    matches = collect_sorted_rows(
        failed_runs.failed_runs_with_errors(warehouse), "run_id", "log_id"
    )
    assert matches == [("a", 1), ("a", 3), ("b", 2), ("quiet", None)]


def test_stream_with_trigger_interval_stays_active_on_initially_empty_source(warehouse):
    snapshots_df = warehouse.table(RAW_BIKEPOINTS).read_stream()
    query = loads.start_station_status(
        warehouse, snapshots_df, every=timedelta(seconds=0.2)
    )
    try:
        append_increment(
            warehouse, {RAW_BIKEPOINTS: [{"station_id": "a", "nb_docks": 4}]}
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read(loads.STATION_STATUS), "station_id") == [
        ("a",)
    ]


def test_replay_delivers_each_row_once_in_order(spark):
    timestamps = [
        make_timestamp(f"{hour:02}:00") for hour in (1, 2, 3, 3, 3, 4, 5, 6, 7)
    ]
    batches = split_by_time(
        create_df(spark, "time timestamp", [(ts,) for ts in timestamps]), "time"
    )
    assert len(batches) == 3
    assert [
        ts for batch_df in batches for (ts,) in collect_sorted_rows(batch_df)
    ] == timestamps
