"""Test payload normalization and response-level validation for each feed."""

from __future__ import annotations

from datetime import date

import pytest

from cityflow import feeds
from cityflow.feeds.responses import check_responses, normalize, quality_report
from cityflow.sources.catalog import FEED_RESPONSES
from tests import payloads
from tests.payloads import article, country, holiday, incident, station
from tests.support import at, make_response, collect_sorted_rows, create_df_from_spec


def create_responses_df(spark, feed, *bodies, **columns):
    rows = [
        make_response(batch_id, feed.name, body, **columns)
        for batch_id, body in enumerate(bodies)
    ]
    return create_df_from_spec(spark, FEED_RESPONSES, rows)


def records(spark, feed, body, *columns):
    """Normalize one response and return the selected columns of its records in payload order."""
    normalized_df = normalize(create_responses_df(spark, feed, body), feed)
    return [row[1:] for row in collect_sorted_rows(normalized_df, "position", *columns)]


def get_response_statuses(spark, feed, *bodies, **columns):
    checked_df = check_responses(
        create_responses_df(spark, feed, *bodies, **columns), [feed]
    )
    return [
        status for _, status in collect_sorted_rows(checked_df, "batch_id", "status")
    ]


def test_weather_aligns_values_with_timestamps_and_ignores_extra_values(spark):
    body = payloads.weather(temperature_2m=[1, None, 99.0])
    assert records(
        spark, feeds.WEATHER, body, "forecast_date", "temperature_2m", "_source"
    ) == [
        (at("2026-03-08T00:00"), 1.0, "open-meteo"),
        (at("2026-03-08T01:00"), None, "open-meteo"),
    ]


def test_air_quality_unpivots_to_four_readings_per_hour(spark):
    body = payloads.air(pm10=[10, 11, 12], ozone=[40, None])
    actual = records(
        spark, feeds.AIR_QUALITY, body, "measured_at", "parameter", "value"
    )
    assert {(time.hour, name): value for time, name, value in actual} == {
        **{(0, "pm10"): 10, (0, "pm25"): 2, (0, "no2"): 3, (0, "o3"): 40},
        **{(1, "pm10"): 11, (1, "pm25"): 2, (1, "no2"): 3, (1, "o3"): None},
    }


def test_only_archive_feed_allows_missing_pollutant(spark):
    body = payloads.air()
    del body["hourly"]["pm10"]
    assert get_response_statuses(spark, feeds.AIR_QUALITY, body) == ["failed"]
    actual = records(spark, feeds.AIR_QUALITY_ARCHIVE, body, "parameter", "value")
    assert actual[:3] == [("pm10", None), ("pm10", None), ("pm25", 2.0)]
    assert get_response_statuses(
        spark, feeds.AIR_QUALITY_ARCHIVE, payloads.air(pm10=[1])
    ) == ["failed"]


def test_news_drops_articles_without_url_or_title(spark):
    invalid_articles = [
        article(title=""),
        article(title=None, publishedAt="never"),
        article(url=""),
        None,
    ]
    body = {"articles": [*invalid_articles, article(title=" ", source=None)]}
    assert records(spark, feeds.NEWS, body, "article_id", "title", "source_name") == [
        ("cd69b81ea00cc2798797293cbc92d643", " ", None)
    ]


def test_countries_use_first_entry_and_preserve_document_order(spark):
    body = [
        country(capital=[], languages={"z": "Z", "n": None, "a": "A"}),
        country(cca2="FR"),
    ]
    columns = ["country_code", "capital", "languages", "currencies"]
    assert records(spark, feeds.COUNTRIES, body, *columns) == [
        ("GB", "", ["Z", "A"], [])
    ]


def test_bike_counts_use_first_matching_property(spark):
    body = [
        station(("NbBikes", "007")),
        station(("NbBikes", 12)),
        station(("NbBikes", "x"), ("NbBikes", "5")),
        station(("nbbikes", "5")),
        station(additionalProperties=None),
    ]
    actual = records(spark, feeds.BIKEPOINTS, body, "nb_bikes", "snapshot_date")
    assert actual == [(bikes, date(2026, 3, 8)) for bikes in (7, 12, None, None, None)]


def test_overflowing_count_is_null_and_still_fails_range_check(spark):
    overflow_value = "9" * 25
    bodies = [
        [station((key, overflow_value))]
        for key in ("NbEmptyDocks", "NbBikes", "NbDocks")
    ]
    bodies.append([station(("NbBikes", int(overflow_value)), ("NbEmptyDocks", 12.0))])
    rows = [
        make_response(batch_id, "bikepoints", body)
        for batch_id, body in enumerate(bodies)
    ]
    responses_df = create_df_from_spec(spark, FEED_RESPONSES, rows)
    counts_df = (
        normalize(responses_df, feeds.BIKEPOINTS)
        .select("nb_empty_docks", "nb_bikes")
        .distinct()
    )
    assert collect_sorted_rows(counts_df) == [(None, None)]
    statuses = collect_sorted_rows(
        check_responses(responses_df, [feeds.BIKEPOINTS]), "batch_id", "status"
    )
    assert statuses == list(enumerate(["success", "warning", "warning", "warning"]))


def test_holidays_distinguish_missing_bunting_from_null(spark):
    events = [
        holiday(notes=""),
        holiday(bunting=None, notes=" "),
        holiday(bunting=True),
    ]
    body = {"wales": {}, "north": None, "scotland": {"events": events}}
    assert records(
        spark, feeds.BANK_HOLIDAYS, body, "division", "bunting", "notes"
    ) == [
        ("scotland", False, None),
        ("scotland", None, " "),
        ("scotland", True, None),
    ]


def test_crime_flattens_nested_and_missing_objects(spark):
    location = {"latitude": "51.5", "longitude": "-0.1", "street": {"name": "Mill Row"}}
    body = [
        incident(1, "", location=location, persistent_id="a"),
        incident(2, persistent_id=""),
    ]
    columns = ["lat", "lon", "street_name", "persistent_id", "outcome_status"]
    assert records(spark, feeds.CRIME, body, *columns) == [
        (51.5, -0.1, "Mill Row", "a", ""),
        (None, None, None, None, None),
    ]


MALFORMED_BODIES = {
    feeds.WEATHER: [
        {},
        {"hourly": {"temperature_2m": [1]}},
        payloads.weather(temperature_2m=[1]),
        payloads.weather(weathercode=None),
        payloads.weather(windspeed_10m=[1, "n/a"]),
        payloads.weather(["yesterday"]),
    ],
    feeds.AIR_QUALITY: [[], {"hourly": {}}, payloads.air(["soon"])],
    feeds.NEWS: [
        [],
        {"articles": {}},
        {"articles": [article(publishedAt="not dated")]},
    ],
    feeds.COUNTRIES: [[], country(), [country(population="many")]],
    feeds.BIKEPOINTS: [{"message": "busy"}, [station(lat="51.5")]],
    feeds.BANK_HOLIDAYS: [
        {"message": "busy"},
        {"wales": {"events": [holiday(bunting="yes")]}},
    ],
    feeds.CRIME: [
        incident(1),
        [incident("1")],
        [incident(1, location={"latitude": "unknown"})],
    ],
}


@pytest.mark.parametrize("feed", MALFORMED_BODIES, ids=lambda feed: feed.name)
def test_malformed_responses_fail(spark, feed):
    # Synthetic, intentionally malformed response bodies.
    bodies = [
        *MALFORMED_BODIES[feed],
        None,
        "",
        "null",
        "<html>busy</html>",
        '{"hourly": {"ti',
    ]
    assert get_response_statuses(spark, feed, *bodies) == ["failed"] * len(bodies)


def test_invalid_request_metadata_causes_failure_or_warning(spark):
    assert get_response_statuses(spark, feeds.CRIME, [], http_status=503) == ["failed"]
    assert get_response_statuses(spark, feeds.CRIME, [], http_status=None) == ["failed"]
    assert get_response_statuses(
        spark, feeds.AIR_QUALITY, payloads.air(), location_id=None
    ) == ["failed"]
    assert get_response_statuses(
        spark, feeds.WEATHER, payloads.weather(), location_city=None
    ) == ["warning"]


def test_responses_without_records_pass(spark):
    empty_bodies = {
        "weather": payloads.weather([]),
        "news": {},
        "bank_holidays": {},
        "crime": [],
    }
    rows = [
        make_response(batch_id, *entry)
        for batch_id, entry in enumerate(empty_bodies.items())
    ]
    report_df = quality_report(
        create_df_from_spec(spark, FEED_RESPONSES, rows), feeds.DAILY_FEEDS
    )
    assert (
        collect_sorted_rows(report_df, "passed", "total_records", "duplicate_keys")
        == [(True, 0, 0)] * 4
    )


def test_quality_report_lists_violations_in_rule_order_and_allows_duplicates(spark):
    hour = payloads.HOURS[0]
    invalid_body = payloads.weather(
        [hour, hour, None, None],
        temperature_2m=[-50, 60, 60.1, None],
        weathercode=[-1, 0, 99, 100],
    )
    responses_df = create_responses_df(
        spark, feeds.WEATHER, invalid_body, payloads.weather([hour] * 3)
    )
    null_violations = ["forecast_date: 2 null(s)", "temperature_2m: 1 null(s)"]
    range_violations = [
        "temperature_2m: 1 value(s) outside [-50.0, 60.0]",
        "weathercode: 2 value(s) outside [0.0, 99.0]",
    ]
    assert collect_sorted_rows(quality_report(responses_df, [feeds.WEATHER])) == [
        (0, "weather", False, 4, null_violations, range_violations, 2),
        (1, "weather", True, 3, [], [], 2),
    ]
