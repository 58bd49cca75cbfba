"""Test failure causes, alerts and replays for responses that fail to load, using synthetic data."""

from __future__ import annotations

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DataType

from cityflow.feeds import DAILY_FEEDS
from cityflow.monitoring.errors import ERROR_ALERTS
from cityflow.plans import quarantine, queries
from cityflow.plans.ingest import load_responses
from cityflow.plans.monitored import load_and_monitor
from cityflow.sources.catalog import (
    FEED_RESPONSES,
    FUNCTION_LOGS,
    INGEST_RUNS,
    INPUT_TABLES,
    RAW_COUNTRIES,
    RAW_CRIME,
    REPAIRED_RESPONSES,
)
from tests.payloads import (
    air,
    article,
    country,
    matches_schema,
    holiday,
    incident,
    station,
    weather,
)
from tests.support import (
    at,
    fail_writes_to,
    make_response,
    collect_sorted_rows,
    create_df_from_spec,
)


def test_reports_first_failure_cause_for_each_response(spark, warehouse):
    valid_body = json.dumps([incident(1)])
    cases = [
        ("crime", None, {"http_status": None}, "no_answer", None, True),
        ("crime", valid_body, {"http_status": 500}, "http_error", None, True),
        ("crime", "<html>", {"http_status": 429}, "http_error", None, False),
        ("air_quality", air(), {"location_id": None}, "no_location", None, False),
        (
            "air_quality",
            air(["soon"]),
            {"location_id": None},
            "bad_value",
            "time",
            False,
        ),
    ]
    payload_cases = [
        ("crime", None, "not_json", None),
        ("crime", valid_body + '],"x":[1', "not_json", None),
        ("crime", valid_body + '],"closed":true}<html>', "not_json", None),
        ("crime", " null\n", "wrong_shape", None),
        ("crime", [incident(1, month=202601)], "wrong_shape", None),
        ("weather", weather([20260308], weathercode=None), "wrong_shape", None),
        ("bikepoints", [station(("NbBikes", {"n": 1}))], "wrong_shape", None),
        (
            "bank_holidays",
            {"wales": {"events": [holiday(bunting="no")]}},
            "wrong_shape",
            None,
        ),
        ("weather", {}, "missing_field", "hourly"),
        ("weather", {"hourly": {}}, "missing_field", "time"),
        ("air_quality", air(pm10=[], ozone=None, pm2_5=None), "missing_field", "pm2_5"),
        (
            "weather",
            weather(["soon"], windspeed_10m=[]),
            "short_array",
            "windspeed_10m",
        ),
        (
            "news",
            {"articles": [article(publishedAt="today")]},
            "bad_value",
            "publishedAt",
        ),
        (
            "crime",
            [incident(1, location={"longitude": "west"})],
            "bad_value",
            "longitude",
        ),
        ("countries", [], "no_country", None),
    ]
    cases += [
        (feed, body, {}, cause, field, False)
        for feed, body, cause, field in payload_cases
    ]
    rows = [
        make_response(n, feed, body, **columns)
        for n, (feed, body, columns, *_) in enumerate(cases)
    ]
    rows += [make_response(90, "crime", valid_body), make_response(91, "crime", [None])]
    quarantine.quarantine(warehouse, create_df_from_spec(spark, FEED_RESPONSES, rows))
    actual = collect_sorted_rows(
        quarantine.list_causes(warehouse.read(quarantine.DEAD_LETTERS))
    )
    assert [row[3:6] for row in actual] == [case[3:] for case in cases]
    assert all(detail for *_, detail in actual)


def test_replay_uses_only_latest_repair_and_is_idempotent_after_failure(
    spark, warehouse
):
    def make_repair(repair_id, batch_id, day, body):
        fields = {"repaired_at": at(f"2026-03-{day}"), "payload": json.dumps(body)}
        return {
            "repair_id": repair_id,
            "batch_id": batch_id,
            "http_status": 200,
            **fields,
        }

    rows = [
        make_response(n, "crime", None, ingested_at=at("2026-03-01")) for n in (1, 2, 3)
    ]
    rows += [
        make_response(4, "crime", [incident(1)]),
        make_response(5, "countries", [country(name=None)]),
    ]
    rows += [
        make_response(
            6, "countries", [country(population=1)], ingested_at=at("2026-03-09")
        )
    ]
    responses_df = create_df_from_spec(spark, FEED_RESPONSES, rows)
    repairs = [
        make_repair(10, 1, 17, [incident(1), incident(2), incident(2)]),
        make_repair(11, 1, 16, [incident(3)]),
        make_repair(12, 2, 16, [incident(4)]),
        make_repair(13, 2, 16, [incident(4), incident(5, month=None)]),
        make_repair(14, 4, 16, [incident(6)]),
        make_repair(15, 5, 16, [country(population=2)]),
        make_repair(16, 99, 16, [incident(7)]),
    ]

    def load_and_replay():
        load_responses(warehouse, responses_df)
        quarantine.quarantine(warehouse, responses_df)
        quarantine.replay_repairs(
            warehouse, create_df_from_spec(spark, REPAIRED_RESPONSES, repairs)
        )

    quarantine.quarantine(warehouse, responses_df)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(quarantine.merge, "upsert", lambda *_: 1 / 0)
        load_and_replay()
    load_and_replay()

    assert collect_sorted_rows(quarantine.list_replays(warehouse)) == [
        (1, "crime", "failed", 10, "success", 3, 2, [], []),
        (2, "crime", "failed", 13, "warning", 2, 0, ["month: 1 null(s)"], []),
        (3, "crime", "failed", None, "unrepaired", 0, 0, [], []),
        (5, "countries", "warning", 15, "success", 1, 1, [], []),
    ]
    assert collect_sorted_rows(warehouse.read(RAW_CRIME), "crime_id") == [
        (1,),
        (2,),
        (2,),
    ]
    assert collect_sorted_rows(warehouse.read(RAW_COUNTRIES), "population") == [(2,)]
    assert warehouse.read(INGEST_RUNS).count() == 6 + 3
    reasons_df = quarantine.list_reasons(warehouse.read(quarantine.DEAD_LETTERS))
    assert collect_sorted_rows(reasons_df, "batch_id", "reason") == [
        (2, "null"),
        (3, "malformed"),
    ]


def get_parse_failure_reason(row: dict) -> str | None:
    """Return a response's HTTP, JSON or schema failure cause using Python's parser, or None."""
    feed = next(feed for feed in DAILY_FEEDS if feed.name == row["feed"])
    if row["http_status"] != 200:
        return "http_error" if row["http_status"] else "no_answer"
    try:
        body = json.loads(row["payload"] or "", parse_constant=int)
    except ValueError:
        return "not_json"
    return (
        None
        if matches_schema(body, DataType.fromDDL(feed.body_type), feed)
        else "wrong_shape"
    )


def test_sample_failure_causes_match_reference_parser(spark, data_root):
    rows = pq.read_table(data_root / "sf0.01/feed_responses.parquet").to_pylist()
    expected = {
        row["batch_id"]: cause
        for row in rows
        if (cause := get_parse_failure_reason(row))
    }
    causes_df = queries.dead_letter_causes(spark, str(data_root / "sf0.01"))
    unparseable_df = causes_df.filter(
        "cause IN ('no_answer', 'http_error', 'not_json', 'wrong_shape')"
    )
    assert (
        dict(collect_sorted_rows(unparseable_df, "batch_id", "cause")) == expected != {}
    )


def test_unsuccessful_runs_raise_alerts_and_summary_is_stable_across_retries(
    spark, warehouse
):
    existing_rows = [{"crime_id": 1, "ingested_at": at("2026-03-08")}]
    warehouse.table(RAW_CRIME).append(
        create_df_from_spec(spark, RAW_CRIME, existing_rows)
    )
    rows = [
        make_response(1, "crime", [incident(1), incident(2), incident(2)]),
        make_response(
            2, "crime", [incident(None)], ingested_at=at("2026-03-08T06:04:59")
        ),
        make_response(
            3, "crime", None, ingested_at=at("2026-03-08T07:05"), http_status=503
        ),
        make_response(4, "air_quality", {}),
    ]
    responses_df = create_df_from_spec(spark, FEED_RESPONSES, rows)
    for failing_table in (RAW_CRIME, ERROR_ALERTS):
        with fail_writes_to(failing_table, True), pytest.raises(
            (ExceptionGroup, InterruptedError)
        ):
            load_and_monitor(warehouse, responses_df)
    assert collect_sorted_rows(load_and_monitor(warehouse, responses_df)) == [
        (
            "raw_air_quality",
            date(2026, 3, 8),
            1,
            0,
            1,
            0,
            0,
            1,
            1,
            1,
            at("2026-03-08T06:00"),
        ),
        ("raw_crime", date(2026, 3, 8), 3, 1, 1, 2, 2, 2, 2, 1, at("2026-03-08T06:00")),
    ]
    errors_df = warehouse.read(FUNCTION_LOGS).join(
        warehouse.read(INGEST_RUNS), "run_id"
    )
    assert collect_sorted_rows(errors_df, "batch_id", "function_name", "message") == [
        (2, "extract-crime", "crime_id: 1 null(s)"),
        (3, "extract-crime", "the provider answered HTTP 503"),
        (4, "extract-air-quality", "hourly is absent"),
    ]
