"""Test batch job writes, reporting and failure recovery."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from uuid import UUID

import pytest

from cityflow import feeds
from cityflow.models import build
from cityflow.models.safety_overview import MART_SAFETY_OVERVIEW
from cityflow.monitoring.queries import reconcile_runs_with_tables
from cityflow.plans import backfill, corrections, quarantine
from cityflow.plans.daily import run_daily_job
from cityflow.plans.ingest import load_responses
from cityflow.sources.catalog import (
    ARCHIVE_RESPONSES,
    FEED_RESPONSES,
    FUNCTION_LOGS,
    INGEST_RUNS,
    RAW_AIR_QUALITY,
    RAW_COUNTRIES,
    RAW_CRIME,
    RAW_NEWS,
    RAW_WEATHER,
)
from cityflow.sources.journal import Change
from tests import payloads
from tests.payloads import article, country, incident
from tests.support import (
    at,
    fail_writes_to,
    list_partition_files,
    make_response,
    collect_sorted_rows,
    create_df_from_spec,
)

AS_OF = at("2026-03-09")


@pytest.fixture
def mixed(spark):
    """Return valid, rejected, failed, empty and resent crime responses, plus one news response."""
    rows = [
        make_response(1, "crime", [incident(1), incident(2), incident(2, "fined")]),
        make_response(2, "crime", [incident(3), incident(4, month=None)]),
        make_response(3, "crime", None, http_status=None),
        make_response(4, "crime", []),
        make_response(5, "crime", [incident(1, "revised"), incident(3)]),
        make_response(6, "news", {"articles": [article()]}),
    ]
    return create_df_from_spec(spark, FEED_RESPONSES, rows)


LOADED_CRIME = [(1, None), (2, "fined"), (2, None), (3, None)]


def read_crime_rows(warehouse):
    return collect_sorted_rows(warehouse.read(RAW_CRIME), "crime_id", "outcome_status")


def test_each_response_is_loaded_or_rejected_atomically_and_logged(warehouse, mixed):
    results_df = load_responses(warehouse, mixed, [feeds.CRIME])
    assert read_crime_rows(warehouse) == LOADED_CRIME
    assert warehouse.read(RAW_NEWS).isEmpty()
    assert collect_sorted_rows(results_df) == [
        (1, "raw_crime", "success", 3, 3, 1, True, [], []),
        (2, "raw_crime", "warning", 2, 0, 0, False, ["month: 1 null(s)"], []),
        (3, "raw_crime", "failed", 0, 0, 0, True, [], []),
        (4, "raw_crime", "success", 0, 0, 0, True, [], []),
        (5, "raw_crime", "success", 2, 1, 0, True, [], []),
    ]
    run_log = warehouse.table(INGEST_RUNS)
    assert collect_sorted_rows(
        run_log.read(), *results_df.columns
    ) == collect_sorted_rows(results_df)
    runs = collect_sorted_rows(run_log.read(), "run_id", "started_at", "finished_at")
    assert len({UUID(run_id) for run_id, _, _ in runs}) == 5
    assert all(started_at <= finished_at for _, started_at, finished_at in runs)
    assert list(list_partition_files(run_log)) == [f"run_date={runs[0][1].date()}"]


def test_run_log_write_failure_does_not_fail_load(warehouse, mixed, caplog):
    Path(warehouse.table(INGEST_RUNS).path).write_text(
        "a file where the folder should be"
    )
    assert load_responses(warehouse, mixed, [feeds.CRIME]).count() == 5
    assert read_crime_rows(warehouse) == LOADED_CRIME
    assert "run log" in caplog.text


def test_unlogged_runs_are_logged_on_retry_with_original_counts(warehouse, mixed):
    with fail_writes_to(INGEST_RUNS):
        original_results = collect_sorted_rows(
            load_responses(warehouse, mixed, [feeds.CRIME])
        )
        load_responses(warehouse, mixed, [feeds.CRIME])
    assert (
        collect_sorted_rows(load_responses(warehouse, mixed, [feeds.CRIME]))
        == original_results
    )
    assert warehouse.read(INGEST_RUNS).count() == 5
    assert warehouse.read(FUNCTION_LOGS).count() == 2


def test_load_failure_before_publish_commits_nothing(warehouse, mixed, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(Change, "publish", lambda _: 1 / 0)
        load_responses(warehouse, mixed, [feeds.CRIME])
    load_responses(warehouse, mixed.filter("batch_id = 5"), [feeds.CRIME])
    assert collect_sorted_rows(
        warehouse.read(INGEST_RUNS), "batch_id", "rows_inserted"
    ) == [(5, 2)]
    assert read_crime_rows(warehouse) == [(1, "revised"), (3, None)]


def test_feed_failure_is_isolated_and_rerun_completes_load(spark, warehouse, mixed):
    selected_feeds = [feeds.NEWS, feeds.CRIME]
    with fail_writes_to(RAW_NEWS), pytest.raises(ExceptionGroup, match="news"):
        load_responses(warehouse, mixed, selected_feeds)
    assert read_crime_rows(warehouse) == LOADED_CRIME
    insert_counts = [(1, 3), (2, 0), (3, 0), (4, 0), (5, 1)]
    assert (
        collect_sorted_rows(warehouse.read(INGEST_RUNS), "batch_id", "rows_inserted")
        == insert_counts
    )

    results_df = load_responses(warehouse, mixed, selected_feeds)
    assert collect_sorted_rows(results_df, "batch_id", "rows_inserted") == [
        *insert_counts,
        (6, 1),
    ]
    assert collect_sorted_rows(
        warehouse.read(INGEST_RUNS), *results_df.columns
    ) == collect_sorted_rows(results_df)
    assert read_crime_rows(warehouse) == LOADED_CRIME
    assert (
        collect_sorted_rows(
            reconcile_runs_with_tables(spark, warehouse.root), "verdict"
        )
        == [("match",)] * 2
    )


def test_country_upsert_keeps_last_loaded_row_despite_nulls_and_older_timestamp(
    spark, warehouse
):
    existing_row = {
        "country_code": "GB",
        "population": 1,
        "ingested_at": at("2027-01-01"),
    }
    warehouse.table(RAW_COUNTRIES).append(
        create_df_from_spec(spark, RAW_COUNTRIES, [existing_row])
    )
    rows = [
        make_response(
            1,
            "countries",
            [country(currencies={"GBP": {}})],
            ingested_at=at("2026-03-09"),
        ),
        make_response(2, "countries", [country(population=2)]),
        make_response(
            3, "countries", [country(name=None)], ingested_at=at("2026-03-10")
        ),
    ]
    responses_df = create_df_from_spec(spark, FEED_RESPONSES, rows)
    results_df = load_responses(warehouse, responses_df, [feeds.COUNTRIES])
    assert collect_sorted_rows(results_df, "batch_id", "rows_inserted") == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]
    assert collect_sorted_rows(
        warehouse.read(RAW_COUNTRIES), "population", "currencies"
    ) == [(None, ["GBP"])]


def test_daily_job_rebuilds_marts_only_after_crime_load_and_tolerates_mart_failure(
    spark, warehouse, mixed
):
    run = run_daily_job(warehouse, mixed.filter("batch_id IN (2, 3, 6)"), AS_OF)
    assert not run.marts_rebuilt
    assert spark.table("stg_news").count() == 1
    assert all(warehouse.read(spec).isEmpty() for spec in build.MARTS)

    with fail_writes_to(MART_SAFETY_OVERVIEW):
        run = run_daily_job(warehouse, mixed, AS_OF)
    assert run.mart_error
    assert read_crime_rows(warehouse) == LOADED_CRIME

    assert run_daily_job(warehouse, mixed, AS_OF).marts_rebuilt
    assert collect_sorted_rows(
        warehouse.read(MART_SAFETY_OVERVIEW), "incident_count"
    ) == [(4,)]


def test_dead_letters_are_stored_once_and_unchanged(warehouse, mixed):
    assert quarantine.quarantine(warehouse, mixed).count() == 2
    assert quarantine.quarantine(warehouse, mixed).isEmpty()
    dead_letters_df = warehouse.read(quarantine.DEAD_LETTERS)
    assert collect_sorted_rows(dead_letters_df, *mixed.columns) == collect_sorted_rows(
        mixed.filter("batch_id IN (2, 3)")
    )
    assert collect_sorted_rows(quarantine.list_reasons(dead_letters_df)) == [
        (2, "crime", "null", "month", 1, None, None),
        (3, "crime", "http", "*", 0, None, None),
    ]


def test_revise_crime_outcomes_upserts_rows_and_reports_changes(
    spark, warehouse, mixed
):
    existing_rows = [{"crime_id": 1}, {"crime_id": 1}, {"crime_id": 3}, {"crime_id": 8}]
    warehouse.table(RAW_CRIME).append(
        create_df_from_spec(spark, RAW_CRIME, existing_rows)
    )
    revisions_df = corrections.revise_crime_outcomes(warehouse, mixed)
    assert collect_sorted_rows(revisions_df, "crime_id", "rows_replaced", "action") == [
        (1, 2, "outcome_changed"),
        (2, 0, "inserted"),
        (3, 1, "outcome_same"),
    ]
    assert read_crime_rows(warehouse) == [
        (1, "revised"),
        (2, "fined"),
        (3, None),
        (8, None),
    ]


def test_weather_backfill_fills_gaps_in_date_range_without_quality_checks(
    spark, warehouse
):
    forecast = {
        "location_city": "Ashby",
        "forecast_date": at("2026-02-01"),
        "temperature_2m": 9.0,
    }
    warehouse.table(RAW_WEATHER).append(
        create_df_from_spec(spark, RAW_WEATHER, [forecast])
    )
    hours = [
        "2026-01-31T23:00",
        "2026-02-01T00:00",
        "2026-02-02T23:00",
        "2026-02-03T00:00",
    ]
    rows = [
        make_response(1, "weather", payloads.weather([None, "2026-02-02T05:00"])),
        make_response(
            2, "weather", payloads.weather(hours, temperature_2m=[1, 2, -99.9, 4])
        ),
    ]
    archive_df = create_df_from_spec(spark, ARCHIVE_RESPONSES, rows)
    report_df = backfill.fill_weather(
        warehouse, archive_df, date(2026, 2, 1), date(2026, 2, 2)
    )
    assert collect_sorted_rows(report_df) == [("raw_weather", 2, 1, 2, 1, 2)]
    assert collect_sorted_rows(warehouse.read(RAW_WEATHER), "temperature_2m") == [
        (-99.9,),
        (9.0,),
    ]
    assert warehouse.read(INGEST_RUNS).isEmpty()


def test_air_quality_backfill_lookback_is_relative_to_request_date(spark, warehouse):
    hours = [
        "2026-03-05T23:00",
        "2026-03-06T00:00",
        "2026-03-08T23:00",
        "2026-03-09T00:00",
    ]
    rows = [make_response(1, "air_quality", payloads.air(hours))]
    archive_df = create_df_from_spec(spark, ARCHIVE_RESPONSES, rows)
    backfill.fill_air_quality(warehouse, archive_df, past_days=2)
    timestamps_df = warehouse.read(RAW_AIR_QUALITY).select("measured_at").distinct()
    assert collect_sorted_rows(timestamps_df) == [(at(hour),) for hour in hours[1:3]]


def test_crime_backfill_loads_single_batch_and_warns_of_missing_months(
    spark, warehouse, caplog
):
    rows = [
        make_response(
            1, "crime", [incident(1, category=None)], request_month="2025-11"
        ),
        make_response(2, "crime", [incident(1)], request_month="2025-11"),
        make_response(
            3, "crime", [incident(2), incident(None)], request_month="2025-11"
        ),
        make_response(4, "crime", "", request_month="2025-12", http_status=404),
        make_response(5, "crime", [incident(3)], request_month="2025-10"),
    ]
    archive_df = create_df_from_spec(spark, ARCHIVE_RESPONSES, rows)
    report_df = backfill.fill_crime(
        warehouse, archive_df, ["2025-11", "2025-12", "2026-01"]
    )
    assert collect_sorted_rows(report_df) == [("raw_crime", 4, 2, 2, 2, 2)]
    assert "2025-12, 2026-01" in caplog.text
