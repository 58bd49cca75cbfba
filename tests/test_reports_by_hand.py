"""Test reports against small hand-computed cases with ties, nulls, boundaries and duplicates."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from cityflow.registry import discover_queries
from cityflow.sources.catalog import INPUT_TABLES
from tests import payloads
from tests.payloads import incident
from tests.support import (
    assert_same_rows,
    at,
    make_response,
    collect_sorted_rows,
    create_arrow_table_from_spec,
)

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that writes the given tables, runs a query and returns its sorted rows."""

    def run_query(name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        for spec in (spec for spec in INPUT_TABLES if spec.name in tables):
            pq.write_table(
                create_arrow_table_from_spec(spec, tables[spec.name]),
                tmp_path / f"{spec.name}.parquet",
            )
        return collect_sorted_rows(
            discover_queries()[name](spark, str(tmp_path)), *columns
        )

    return run_query


def rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def hour(offset: int):
    """Return the timestamp ``offset`` hours after the start of Sunday, 1 March 2026."""
    return at("2026-03-01") + timedelta(hours=offset)


def day(day_of_month: int) -> date:
    return date(2026, 3, day_of_month)


def test_weather_labels(run):
    labels = {
        0: "Clear sky",
        1: "Mainly clear",
        2: "Partly cloudy",
        3: "Overcast",
        45: "Fog",
    }
    labels |= {61: "Rain", 71: "Snow", 80: "Rain showers", 95: "Thunderstorm"}
    labels |= dict.fromkeys([-1, 51, 2**32, None], "Unknown")
    rows = [{"weathercode": code} for code in labels]
    actual = run("stg_weather", "weathercode", "weather_description", raw_weather=rows)
    assert dict(actual) == labels


def test_daily_conditions_ignore_invalid_values_per_column(run):
    weather = rows_to_dicts(
        "forecast_date temperature_2m windspeed_10m",
        *[(hour(0), 60.0, 300.1)] * 2,
        (hour(1), -30.0, None),
        (hour(23), -50.1, 7.0),
    )
    air = rows_to_dicts(
        "measured_at location_id parameter value",
        (hour(24), 1, "pm25", 0.0),
        (hour(25), 2, "pm25", 10_000.0),
        (hour(25), 3, "PM10", 5.0),
        (hour(25), 4, "o3", -1.0),
        (hour(48), 1, "o3", None),
    )
    assert run(
        "daily_conditions_by_city", raw_weather=weather, raw_air_quality=air
    ) == [
        ("x", day(1), 3, 0, 30.0, -30.0, 60.0, 7.0, None, None, None, None),
        ("x", day(2), 0, 3, None, None, None, None, None, 5_000.0, None, None),
    ]


def test_weather_mix_deduplicates_hours_by_max_weather_code(run):
    codes = [(-1, 0), (0, 3), (0, 61), (0, None), (1, 61), (1, 61), (2, None), (3, 63)]
    weather = rows_to_dicts(
        "forecast_date weathercode", *((hour(n), code) for n, code in codes)
    )
    assert run("weather_mix_by_month", raw_weather=weather) == [
        ("x", FEBRUARY, "Clear sky", 1, 100.0),
        ("x", MARCH, "Rain", 2, 50.0),
        ("x", MARCH, "Unknown", 2, 50.0),
    ]


def test_correlation_requires_three_hours_and_nonzero_variance(run):
    winds = [(0, 1.0), (1, 2.0), (2, 2.0), (2, 4.0), (3, 301.0)]
    weather = [(hour(n), 0.1, wind) for n, wind in winds]
    levels = [
        ("no2", 0, 1.0),
        ("no2", 1, 2.0),
        ("no2", 1, 4.0),
        ("no2", 2, 2.0),
        ("no2", 3, 9.0),
    ]
    air = [
        (pollutant, hour(n), value)
        for pollutant, n, value in [*levels, ("o3", 0, 1.0), ("o3", 1, 2.0)]
    ]
    actual = run(
        "weather_air_correlation",
        raw_weather=rows_to_dicts(
            "forecast_date temperature_2m windspeed_10m", *weather
        ),
        raw_air_quality=rows_to_dicts("parameter measured_at value", *air),
    )
    assert_same_rows(actual, [("x", "no2", 3, 0.5, None), ("x", "o3", 2, None, None)])


def test_forecast_error_uses_mean_of_valid_observations(run):
    forecasts = rows_to_dicts(
        "location_city ingested_at forecast_date temperature_2m _source",
        ("Ashby", hour(23), hour(24), 8.0, "open-meteo"),
        ("Ashby", hour(0), hour(24), 4.0, "open-meteo"),
        ("Ashby", hour(48), hour(24), 5.0, "open-meteo"),
        ("Ashby", hour(0), hour(24), 9.0, "open-meteo-archive"),
        ("Ashby", hour(0), hour(25), 9.0, "open-meteo"),
    )
    observations = payloads.weather(
        ["2026-03-02T00:00"] * 3, temperature_2m=[4, 6, -99.9]
    )
    archive = [make_response(1, "weather", observations)]
    actual = run(
        "forecast_error_by_lead", raw_weather=forecasts, archive_responses=archive
    )
    assert actual == [
        ("Ashby", -1, 1, 0.0, 0.0, 0.0),
        ("Ashby", 1, 2, 1.0, 2.0, math.sqrt(5)),
    ]


def test_stations_tied_on_empty_days_have_equal_rank(run):
    snapshots = rows_to_dicts(
        "station_id snapshot_date nb_bikes nb_empty_docks nb_docks",
        *[("a", day(1), 0, 4, 4)] * 2,
        ("a", day(1), 6, 0, 4),
        ("b", day(2), 0, None, 4),
        ("c", day(1), None, None, 4),
        ("c", day(2), 0, 0, 0),
    )
    assert run("station_monthly_availability", raw_bikepoints=snapshots) == [
        ("a", MARCH, 1, 1, 1, 50.0, 1),
        ("b", MARCH, 1, 1, 0, 0.0, 1),
        ("c", MARCH, 1, 0, 0, None, 3),
    ]


def test_empty_streak_ends_on_nonzero_or_missing_bike_count(run):
    counts = [
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, 0),
        (5, None),
        (6, 0),
        (7, 0),
        (8, None),
    ]
    rows = rows_to_dicts(
        "snapshot_date nb_bikes nb_docks", *((day(n), bikes, 9) for n, bikes in counts)
    )
    assert run("station_empty_streaks", raw_bikepoints=rows) == [
        ("x", day(1), day(2), 2, False),
        ("x", day(6), day(7), 2, True),
    ]


def test_change_history_adds_version_for_reverted_values_but_not_missing_days(run):
    states = [
        (1, "Quay", 9),
        (3, "Quay", 9),
        (3, "Arch", 10),
        (4, None, 5),
        (5, "quay", 9),
    ]
    states = [
        (day(n), name, docks, 52.0, 0.5) for n, name, docks in [*states, (6, "Quay", 9)]
    ]
    rows = rows_to_dicts("snapshot_date station_name nb_docks lat lon", *states)
    assert run("station_change_history", raw_bikepoints=rows) == [
        ("x", 1, "Quay", 52.0, 0.5, 9, day(1), day(5), 2),
        ("x", 2, "quay", 52.0, 0.5, 9, day(5), day(6), 1),
        ("x", 3, "Quay", 52.0, 0.5, 9, day(6), None, 1),
    ]


def test_day_is_wet_at_25_percent_wet_hours_and_holiday_overrides_weekend(run):
    counts = [
        (day(n), bikes, 4) for n, bikes in [(1, 0), (1, 4), (2, 1), (7, 2), (7, None)]
    ]
    codes = [(0, 51), (1, 50), (2, 0), (3, 0), (4, None), (24, 95), *[(25, 3)] * 4]
    holidays = [*[("england-and-wales", "2026-03-01")] * 2, ("scotland", "2026-03-02")]
    assert run(
        "occupancy_by_day_type_and_weather",
        raw_bikepoints=rows_to_dicts("snapshot_date nb_bikes nb_docks", *counts),
        raw_weather=rows_to_dicts(
            "forecast_date weathercode", *((hour(n), code) for n, code in codes)
        ),
        raw_bank_holidays=rows_to_dicts("division holiday_date", *holidays),
    ) == [
        ("holiday", "wet", 1, 2, 50.0, 50.0),
        ("weekday", "dry", 1, 1, 25.0, 0.0),
        ("weekend", "unknown", 1, 1, 50.0, 0.0),
    ]


def test_station_day_conditions_are_point_in_time_correct(run):
    latitudes = [(1, 51.5), (2, 51.5), (2, 51.9), (3, 51.5), (4, 51.5), (5, 0.0)]
    snapshots = [(day(n), lat, -0.001, 1, 4) for n, lat in latitudes]
    crime = rows_to_dicts(
        "ingested_at month category lat lon",
        *[(hour(47), "2026-01", "bicycle-theft", 51.501, -0.002)] * 2,
        (hour(48), "2026-01", None, 51.501, -0.002),
        (hour(48), "2025-12", None, 51.501, -0.002),
        (hour(72), "2026-02", None, 51.501, -0.002),
        (hour(0), "2026-02", None, 51.501, 0.002),
    )
    weather = [
        (hour(23), hour(0), 3.0),
        (hour(24), hour(1), 9.0),
        (hour(0), hour(2), 61.0),
    ]
    air = [(hour(24), hour(24), "pm25", 2.0), (hour(72), hour(48), "pm25", 2.0)]
    holidays = [(hour(30), "england-and-wales", f"2026-03-0{n}") for n in (1, 2, 2)]
    actual = run(
        "station_day_conditions",
        raw_bikepoints=rows_to_dicts(
            "snapshot_date lat lon nb_bikes nb_docks", *snapshots
        ),
        raw_weather=rows_to_dicts("ingested_at forecast_date temperature_2m", *weather),
        raw_air_quality=rows_to_dicts("ingested_at measured_at parameter value", *air),
        raw_bank_holidays=rows_to_dicts("ingested_at division holiday_date", *holidays),
        raw_crime=crime,
    )
    assert actual == [
        ("x", day(1), 0.25, 3.0, None, False, None, None, None),
        ("x", day(2), 0.25, None, 2.0, True, "2026-01", 2, 2),
        ("x", day(3), 0.25, None, None, False, "2026-01", 3, 2),
        ("x", day(4), 0.25, None, None, False, "2026-02", 1, 0),
        ("x", day(5), 0.25, None, None, False, None, None, None),
    ]


def test_latest_articles_keep_duplicates_and_sort_nulls_last(run):
    news = rows_to_dicts(
        "article_id title published_at",
        ("a", "undated", None),
        ("c", None, hour(0)),
        ("c", "Z", hour(0)),
        *[("b", "twice", hour(0))] * 2,
        ("d", "future", at("2099-01-01")),
    )
    titles = ["future", "twice", "twice", "Z", None, "undated"]
    assert run("latest_articles", "position", "title", raw_news=news) == list(
        enumerate(titles, 1)
    )
    assert len(run("latest_articles", raw_news=news * 4)) == 20


def test_weeks_start_on_monday_and_tied_publishers_have_equal_rank(run):
    articles = [
        ("a", "Post", 23),
        *[("b", "Post", 24)] * 2,
        ("c", None, 25),
        ("d", "Sun", 26),
    ]
    articles = [
        (article_id, publisher, hour(n))
        for article_id, publisher, n in [*articles, ("e", "Sun", 30)]
    ]
    news = rows_to_dicts(
        "article_id source_name published_at", *articles, ("f", "Sun", None)
    )
    assert run("news_weekly_publishers", raw_news=news) == [
        (date(2026, 2, 23), "Post", 1, 100.0, 1, hour(23)),
        (day(2), "Post", 1, 25.0, 2, hour(24)),
        (day(2), "Sun", 2, 50.0, 1, hour(30)),
        (day(2), None, 1, 25.0, 2, hour(25)),
    ]


def test_terms_are_ranked_by_week_over_week_increase(run):
    news = rows_to_dicts(
        "article_id title published_at",
        ("a", "Tram tram", hour(0)),
        *[("b", "TRAM-café's 24hour", hour(24))] * 2,
        ("c", "Café day", hour(25)),
        ("d", "tram", hour(24 * 15)),
    )
    assert run("news_weekly_terms", raw_news=news) == [
        (date(2026, 2, 23), 1, "tram", 1, 0),
        (day(2), 1, "café", 2, 0),
        (day(2), 2, "hour", 1, 0),
        (day(2), 3, "tram", 1, 1),
        (day(16), 1, "tram", 1, 0),
    ]


def test_crime_trend_treats_missing_month_as_zero(run):
    crime = rows_to_dicts(
        "crime_id category month",
        *[(1, "arson", "2026-01")] * 2,
        *((crime_id, "arson", "2026-03") for crime_id in (2, 3)),
        *((crime_id, "fraud", "2026-02") for crime_id in (4, 5, 6, 7)),
        *((crime_id, "fraud", "2026-03") for crime_id in (8, 9)),
        (10, None, "2026-03"),
        (11, "arson", "2026-3"),
    )
    assert run("crime_monthly_trend", raw_crime=crime) == [
        (JANUARY, "arson", 1, 100.0, 0, None, 1 / 3),
        (FEBRUARY, "fraud", 4, 100.0, 0, None, 4 / 3),
        (MARCH, "arson", 2, 50.0, 0, None, 1.0),
        (MARCH, "fraud", 2, 50.0, 4, -50.0, 2.0),
    ]


def test_top_theft_streets_limits_to_ten_and_breaks_ties_by_name(run):
    thefts = [(1, "z", None), (1, "z", ""), (2, "z", None), (3, None, None)]
    thefts += [
        (crime_id, street, None) for crime_id, street in enumerate("abcdefghijK", 10)
    ]
    thefts = [(*theft, "bicycle-theft", "2026-01") for theft in thefts]
    crime = rows_to_dicts("crime_id street_name outcome_status category month", *thefts)
    tied_rows = [
        (JANUARY, rank, street, 1, 1) for rank, street in enumerate("Kabcdefgh", 2)
    ]
    assert run("top_theft_streets", raw_crime=crime) == [
        (JANUARY, 1, "z", 2, 1),
        *tied_rows,
    ]


def test_outcome_transitions_use_max_crime_id_per_case_and_month(run):
    crime = rows_to_dicts(
        "persistent_id month crime_id outcome_status",
        ("a", "2025-11", 1, "fined"),
        ("a", "2025-11", 2, None),
        ("a", "2026-02", 3, None),
        ("a", "2026-02", 3, ""),
        ("a", "2026-03", 4, ""),
        ("b", "2025-11", 5, None),
        ("b", "2025-12", 6, ""),
        *(("", month, 7, "fined") for month in ("2025-11", "2025-12")),
    )
    actual = run("crime_outcome_transitions", raw_crime=crime)
    assert actual == [("", "", 1, 1, 1.0), (None, "", 2, 2, 2.0)]


def test_zones_round_down_west_of_the_meridian(run):
    crime = rows_to_dicts(
        "lat lon month category outcome_status",
        *[(51.5, -0.001, "2026-03", "bicycle-theft", "")] * 2,
        (51.5, 0.001, "2026-03", "Bicycle-Theft", None),
        (52.1, 0.001, "2026-03", None, None),
    )
    counts = [
        ("a", day(1), 1),
        ("a", day(2), 2),
        ("b", day(1), None),
        ("c", FEBRUARY, 4),
    ]
    counts = [(*row, 4, 51.504, -0.005) for row in counts]
    snapshots = rows_to_dicts(
        "station_id snapshot_date nb_bikes nb_docks lat lon", *counts
    )
    assert run("safety_by_zone", raw_crime=crime, raw_bikepoints=snapshots) == [
        (10_300, -1, MARCH, 2, 2, 2, 2, 37.5),
        (10_300, 0, MARCH, 1, 0, 0, 0, None),
    ]


def test_run_health_reports_median_duration_of_finished_runs(run):
    end_times = [hour(0) + timedelta(seconds=seconds) for seconds in (0.5, 1, 2, 60)]
    runs = rows_to_dicts(
        "started_at finished_at status rows_inserted",
        *zip(
            [hour(0)] * 4,
            end_times,
            ["success", "warning", "failed", "Success"],
            [3, None, 0, 1],
        ),
        (hour(23), None, None, None),
        (hour(24), None, "success", None),
    )
    assert run("run_health_daily", ingest_runs=runs) == [
        ("x", day(1), 5, 1, 1, 1, 20.0, 0, 4, 0, 1.5, 60.0),
        ("x", day(2), 1, 1, 0, 0, 100.0, 0, 0, 0, None, None),
    ]


def test_violation_breakdown_ignores_malformed_messages(run):
    runs = rows_to_dicts(
        "run_id started_at null_violations range_violations",
        (
            "a",
            hour(0),
            ["lat: 2 null(s)", "lat: 2 null(s)", None, "lat:  1", "a:b: 1"],
            [],
        ),
        (
            "b",
            hour(5),
            ["lat: 01 null(s)"],
            ["lat: 3 value(s) outside [51.0, 52.0]", "lat"],
        ),
    )
    assert run("violation_breakdown", ingest_runs=runs) == [
        ("x", "null", "lat", 2, 5, hour(0), hour(5)),
        ("x", "range", "lat", 1, 3, hour(5), hour(5)),
    ]


def test_normal_volume_bounds_are_inclusive_and_day_without_runs_is_low(run):
    volumes = {**dict.fromkeys(range(7), 10), 7: 5, 8: 20, 10: 21}
    runs = rows_to_dicts(
        "started_at rows_inserted",
        *((hour(24 * n), row_count) for n, row_count in volumes.items()),
    )
    assert run("run_volume_anomalies", ingest_runs=runs)[6:] == [
        ("x", day(7), 10, None, "unknown"),
        ("x", day(8), 5, 10, "normal"),
        ("x", day(9), 20, 10, "normal"),
        ("x", day(10), 0, 10, "low"),
        ("x", day(11), 21, 10, "high"),
    ]


def test_field_drift_counts_valid_objects_alongside_malformed_elements(run):
    responses = [
        make_response(1, "crime", [{"id": 1, "new": None}, 5, '{"id": 2}', None, {}]),
        make_response(2, "crime", '[{"id": 3, "id": 4}]'),
        make_response(3, "crime", [{"id": 5}], http_status=500),
        make_response(4, "crime", {"id": 6}),
        make_response(
            5, "bank_holidays", {"version": "2", "wales": {"events": [{"title": "A"}]}}
        ),
    ]
    columns = "feed", "field", "objects", "null_objects", "missing_objects"
    assert run("payload_field_drift", *columns, feed_responses=responses) == [
        ("bank_holidays", "title", 1, 0, 0),
        ("crime", "id", 2, 0, 1),
        ("crime", "new", 1, 1, 2),
    ]


def test_revision_is_reported_when_latest_value_matches_no_stored_row(run):
    stored_rows = [
        (crime_id, "mugging", outcome)
        for crime_id, outcome in [(1, None), (1, "fined"), (2, None)]
    ]
    responses = [
        make_response(1, "crime", [incident(1, "jailed"), incident(3, "jailed")]),
        make_response(2, "crime", [incident(1, "fined"), incident(2, "fined")]),
    ]
    crime = rows_to_dicts("crime_id category outcome_status", *stored_rows)
    actual = run("ignored_revisions", raw_crime=crime, feed_responses=responses)
    revisions = [row[1:] for row in actual if row[0] == "raw_crime" and row[3]]
    assert revisions == [("month", 2, 2), ("outcome_status", 2, 1)]


def test_ingestion_volume_and_model_test_failure_reports(run):
    crime = rows_to_dicts(
        "ingested_at crime_id category month",
        *[(hour(23), 1, None, "soon")] * 2,
        (hour(24), -2, "", "2026-01"),
        (hour(24), -2, "arson", None),
    )
    holidays = rows_to_dicts("ingested_at holiday_date", (hour(0), "2026-02-30"))
    assert run("ingestion_volume", raw_crime=crime, raw_bank_holidays=holidays) == [
        ("raw_bank_holidays", day(1), 1),
        ("raw_crime", day(1), 2),
        ("raw_crime", day(2), 2),
    ]
    expected_nulls = (
        [("category", 1)] * 2 + [("month_date", -2)] + [("month_date", 1)] * 2
    )
    assert run("not_null_failures", "column_name", "crime_id") == expected_nulls
    expected_duplicates = [
        ("stg_crime", "crime_id", *row) for row in [("-2", 2, 2), ("1", 2, 1)]
    ]
    assert run("unique_failures") == expected_duplicates

    results = run("model_tests")
    assert len({result[:3] for result in results}) == len(results) == 19
    assert [result for result in results if result[3:] != (0, True)] == [
        ("mart_safety_overview", "month_date", "not_null", 2, False),
        ("stg_bank_holidays", "holiday_date", "not_null", 1, False),
        ("stg_crime", "crime_id", "unique", 2, False),
    ]
