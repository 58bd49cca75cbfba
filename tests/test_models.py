"""Test the staging views and marts against hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from cityflow.models import build, incremental, staging
from cityflow.models.city_conditions import (
    city_conditions,
    conditions_from_aggregates,
    daily_aggregates,
)
from cityflow.models.news_enriched import news_enriched
from cityflow.models.safety_overview import MART_SAFETY_OVERVIEW
from cityflow.operators import merge
from cityflow.sources.catalog import (
    RAW_AIR_QUALITY,
    RAW_BANK_HOLIDAYS,
    RAW_BIKEPOINTS,
    RAW_COUNTRIES,
    RAW_CRIME,
    RAW_NEWS,
    RAW_WEATHER,
)
from tests.support import (
    at,
    fail_writes_to,
    list_partition_files,
    collect_sorted_rows,
    create_df_from_spec,
)

AS_OF = at("2026-03-08")
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


def test_staging_drops_invalid_sensor_readings(spark):
    readings = [{"value": value} for value in (-1.0, 0.0, None, float("nan"))]
    staged_df = staging.air_quality(
        create_df_from_spec(spark, RAW_AIR_QUALITY, readings)
    )
    assert collect_sorted_rows(staged_df, "value") == [(0.0,)]


def running_city_conditions(weather, air):
    return conditions_from_aggregates(daily_aggregates(weather, air))


@pytest.mark.parametrize("mart", [city_conditions, running_city_conditions])
def test_city_conditions_round_exact_halves_away_from_zero(spark, mart):
    temperatures = {
        1: [0.1, 0.7, 0.1, 11.6],
        2: [-1.005, None],
        3: [None],
        4: [1e300, 1e300],
    }
    weather = [
        {
            "forecast_date": at(f"2026-01-0{day}"),
            "temperature_2m": value,
            "windspeed_10m": 2.345,
        }
        for day, values in temperatures.items()
        for value in values
    ]
    air = [
        {"measured_at": at(f"2026-01-0{day}"), "parameter": pollutant, "value": 1.0}
        for day, pollutant in [(1, "pm10"), (1, "no2"), (1, "pm10"), (9, "o3")]
    ]
    daily_df = mart(
        staging.weather(create_df_from_spec(spark, RAW_WEATHER, weather)),
        staging.air_quality(create_df_from_spec(spark, RAW_AIR_QUALITY, air)),
    )
    assert collect_sorted_rows(daily_df) == [
        (date(2026, 1, 1), 3.13, 2.35, ["no2", "pm10"]),
        (date(2026, 1, 2), -1.01, 2.35, []),
        (date(2026, 1, 3), None, 2.35, []),
        (date(2026, 1, 4), 1e300, 2.35, []),
    ]


def test_news_mart_keeps_old_articles_by_default_and_requires_matching_country(spark):
    times = [at("2026-03-01"), at("2026-02-28T23:59:59"), at("2030-01-01"), None]
    articles = [
        {"article_id": article_id, "published_at": time}
        for article_id, time in zip("abcd", times)
    ]
    news_df = staging.news(create_df_from_spec(spark, RAW_NEWS, articles), AS_OF)
    countries_df = create_df_from_spec(spark, RAW_COUNTRIES, [{"country_code": "GB"}])

    flags = collect_sorted_rows(
        news_enriched(news_df, countries_df), "article_id", "is_recent"
    )
    assert flags == [("a", True), ("b", False), ("c", True), ("d", None)]
    assert news_enriched(news_df, countries_df, recent_only=True).count() == 2
    assert news_enriched(news_df, countries_df, "FR").isEmpty()


def append_rows(warehouse, spec, day, rows):
    timestamped_rows = [row | {"ingested_at": at(f"2026-01-{day:02}")} for row in rows]
    warehouse.table(spec).append(
        create_df_from_spec(warehouse.spark, spec, timestamped_rows)
    )


def make_station_snapshot(station_id, bikes, docks):
    return {
        "snapshot_date": MAY,
        "station_id": station_id,
        "nb_bikes": bikes,
        "nb_docks": docks,
    }


def holiday(division, day):
    return {"division": division, "holiday_date": day}


@pytest.fixture
def safety_data(warehouse):
    """Seed the warehouse with three daily loads, the last of which has no rows for June."""
    theft = {"month": "2025-05", "category": "bicycle-theft"}
    append_rows(
        warehouse, RAW_CRIME, 1, [theft, theft, {"month": "2025-06"}, {"month": "soon"}]
    )
    append_rows(
        warehouse,
        RAW_BIKEPOINTS,
        1,
        [make_station_snapshot("a", 1, 10), make_station_snapshot("c", 5, 0)],
    )
    append_rows(warehouse, RAW_BANK_HOLIDAYS, 1, [holiday("scotland", "2025-06-02")])
    append_rows(
        warehouse, RAW_CRIME, 2, [theft | {"outcome_status": ""}, {"month": None}]
    )
    append_rows(
        warehouse,
        RAW_BIKEPOINTS,
        3,
        [make_station_snapshot("b", 4, 20), make_station_snapshot("a", None, 15)],
    )
    holidays = [
        holiday("england-and-wales", day)
        for day in ("2025-05-05", "2025-05-26", "never")
    ]
    append_rows(warehouse, RAW_BANK_HOLIDAYS, 3, holidays)
    return warehouse


EXPECTED_SAFETY_MART = [
    (MAY, "bicycle-theft", 3, 1, 3, 33.3, 2, 3.0, 15.0, 15.0, True),
    (JUNE, None, 1, 0, 0, 0.0, None, None, None, None, False),
    (None, None, 2, 0, 0, 0.0, None, None, None, None, False),
]


def test_build_overwrites_safety_mart_and_registers_views(spark, safety_data):
    stale_df = create_df_from_spec(
        spark, MART_SAFETY_OVERVIEW, [{"month_date": date(2020, 1, 1)}]
    )
    safety_data.table(MART_SAFETY_OVERVIEW).append(stale_df)
    build.build_models(safety_data, safety_data, AS_OF)
    assert (
        collect_sorted_rows(safety_data.read(MART_SAFETY_OVERVIEW))
        == EXPECTED_SAFETY_MART
    )
    assert spark.sql("SELECT * FROM stg_crime WHERE is_bicycle_theft").count() == 3


def test_incremental_update_recovers_from_failure_and_rewrites_only_affected_months(
    safety_data,
):
    mart = safety_data.table(MART_SAFETY_OVERVIEW)

    def update(cutoff=None):
        incremental.update_safety_overview(safety_data, safety_data, cutoff)

    update(at("2026-01-02"))
    june_files = list_partition_files(mart)["month_date=2025-06-01"]
    with fail_writes_to(incremental.SAFETY_PROGRESS), pytest.raises(InterruptedError):
        update(at("2026-01-03"))
    update(at("2026-01-03"))
    update()
    assert collect_sorted_rows(mart.read()) == EXPECTED_SAFETY_MART
    assert list_partition_files(mart)["month_date=2025-06-01"] == june_files

    files = list_partition_files(mart)
    update()
    assert list_partition_files(mart) == files


def test_incremental_update_handles_tied_timestamps_late_data_and_partition_moves(
    spark, warehouse
):
    def update_and_get_counts():
        incremental.update_safety_overview(warehouse, warehouse)
        return collect_sorted_rows(mart.read(), "month_date", "incident_count")

    mart = warehouse.table(MART_SAFETY_OVERVIEW)
    append_rows(
        warehouse,
        RAW_CRIME,
        5,
        [{"month": "2025-05"}, {"month": "2025-06"}, {"crime_id": 9}],
    )
    assert update_and_get_counts() == [(MAY, 1), (JUNE, 1), (None, 1)]
    june_files = list_partition_files(mart)["month_date=2025-06-01"]
    for day in (5, 2):
        append_rows(warehouse, RAW_CRIME, day, [{"month": "2025-05"}])
    updates_df = create_df_from_spec(
        spark, RAW_CRIME, [{"crime_id": 9, "month": "2025-05"}]
    )
    merge.upsert(warehouse.table(RAW_CRIME), updates_df)
    assert update_and_get_counts() == [(MAY, 4), (JUNE, 1)]
    assert list_partition_files(mart)["month_date=2025-06-01"] == june_files
