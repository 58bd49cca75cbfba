"""Hand-computed monitoring tests, using parameters that the registered queries do not cover."""

from __future__ import annotations

from datetime import date, timedelta

from cityflow.monitoring import errors, tables
from cityflow.sources.catalog import FUNCTION_LOGS, RAW_AIR_QUALITY, RAW_WEATHER
from tests.support import (
    at,
    make_loader_error,
    collect_sorted_rows,
    create_df_from_spec,
)


def test_alerts_use_custom_window_and_threshold_and_notify_once_per_hour(
    spark, warehouse
):
    error_minutes = {None: [0, 9, 60, 61], "weather": [1, 2, 10, 50, 51], "air": [3]}
    start = at("2026-01-01")
    entries = [
        make_loader_error(ts=start + timedelta(minutes=minute), function_name=name)
        for name in error_minutes
        for minute in error_minutes[name]
    ]
    logs_df = create_df_from_spec(spark, FUNCTION_LOGS, entries)
    alerts_df = errors.write_alerts(
        warehouse, logs_df, timedelta(minutes=10), threshold=1
    )
    assert collect_sorted_rows(
        alerts_df, "window_start", "function_name", "notified"
    ) == [
        (at("2026-01-01T00:00"), "weather", True),
        (at("2026-01-01T00:00"), None, False),
        (at("2026-01-01T00:50"), "weather", False),
        (at("2026-01-01T01:00"), None, True),
    ]


def test_source_is_stale_only_when_max_age_is_exceeded(spark, warehouse):
    load_times = {"on time": at("2026-01-01T06:00"), "late": at("2026-01-01T05:59:59")}
    rows = [
        {"location_city": city, "ingested_at": time}
        for city, time in load_times.items()
    ]
    warehouse.table(RAW_WEATHER).append(create_df_from_spec(spark, RAW_WEATHER, rows))
    freshness_df = tables.freshness(
        warehouse, at("2026-01-01T08:00"), timedelta(hours=2)
    )
    assert collect_sorted_rows(freshness_df, "source_key", "is_stale") == [
        ("late", True),
        ("on time", False),
    ]


def test_backfill_requests_merge_gaps_across_pollutants_and_adjacent_days(spark):
    hours_by_pollutant = {
        "no2": ["01T10", "01T12"],
        "o3": ["01T23", "02T03"],
        "pm10": ["04T00", "04T02"],
    }
    rows = [
        {"parameter": pollutant, "measured_at": at(f"2026-01-{hour}:00"), "value": 1.0}
        for pollutant in hours_by_pollutant
        for hour in hours_by_pollutant[pollutant]
    ]
    weather_df = create_df_from_spec(spark, RAW_WEATHER, [])
    air_df = create_df_from_spec(spark, RAW_AIR_QUALITY, rows)
    requests_df = tables.backfill_requests(tables.coverage_gaps(weather_df, air_df))
    assert collect_sorted_rows(
        requests_df, "start_date", "end_date", "missing_readings"
    ) == [
        (date(2026, 1, 1), date(2026, 1, 2), 4),
        (date(2026, 1, 4), date(2026, 1, 4), 1),
    ]
