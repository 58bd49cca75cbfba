"""Staging views: raw tables with descriptive column names, parsed dates and derived flags."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnan,
    lit,
    try_divide,
    try_element_at,
)

from cityflow.defaults import HOME_DIVISION
from cityflow.functions.dates import timestamp_literal, parse_date, parse_month
from cityflow.functions.text import null_if_empty, strip_white_space
from cityflow.sources import catalog
from cityflow.sources.warehouse import Warehouse

# The WMO weather codes that have a label on the dashboard.
WEATHER_LABELS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    61: "Rain",
    71: "Snow",
    80: "Rain showers",
    95: "Thunderstorm",
}
UNKNOWN_WEATHER = "Unknown"
RECENT_NEWS_WINDOW = timedelta(days=7)
BICYCLE_THEFT = "bicycle-theft"


def weather_description(code: Column) -> Column:
    """Map a weather code to its label, or to ``Unknown`` if the code is unmapped or null."""
    labels = create_map(
        *(lit(part) for entry in WEATHER_LABELS.items() for part in entry)
    )
    label = try_element_at(labels.cast("map<bigint, string>"), code)
    return coalesce(label, lit(UNKNOWN_WEATHER))


def weather(raw: DataFrame) -> DataFrame:
    """Rename weather columns to include their units and add a label for each weather code."""
    renamed = raw.withColumnsRenamed(
        {
            "temperature_2m": "temperature_celsius",
            "windspeed_10m": "windspeed_kmh",
            "forecast_date": "forecast_at",
        }
    )
    return renamed.withColumn(
        "weather_description", weather_description(col("weathercode"))
    )


def air_quality(raw: DataFrame) -> DataFrame:
    """Filter out sensor errors, which appear as negative, null or NaN values."""
    return raw.filter((col("value") >= 0) & ~isnan("value"))


def news(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Flag articles as recent if published no earlier than seven days before ``as_of``."""
    return raw.withColumn(
        "is_recent",
        col("published_at") >= timestamp_literal(as_of - RECENT_NEWS_WINDOW),
    )


def countries(raw: DataFrame) -> DataFrame:
    """Cast country population and area to numeric types."""
    return raw.withColumns(
        {
            "population": col("population").cast("bigint"),
            "area_km2": col("area_km2").cast("double"),
        }
    )


def bikepoints(raw: DataFrame) -> DataFrame:
    """Keep snapshots of stations with docks and add occupancy (bikes per dock, can exceed 1)."""
    in_service = raw.filter(col("nb_docks") > 0)
    return in_service.withColumn("occupancy_rate", try_divide("nb_bikes", "nb_docks"))


def bank_holidays(raw: DataFrame) -> DataFrame:
    """Parse holiday dates, trim notes and flag holidays in the home division."""
    return raw.withColumns(
        {
            "holiday_date": parse_date(col("holiday_date")),
            "notes": null_if_empty(strip_white_space(col("notes"))),
            "is_england_wales": col("division") == HOME_DIVISION,
        }
    )


def crime(raw: DataFrame) -> DataFrame:
    """Parse each incident's month and add flags. Any recorded outcome counts as resolved."""
    return raw.select(
        *(column for column in raw.columns if column != "_source"),
        parse_month(col("month")).alias("month_date"),
        "_source",
        col("outcome_status").isNotNull().alias("is_resolved"),
        (col("category") == BICYCLE_THEFT).alias("is_bicycle_theft"),
    )


def home_holidays(holidays: DataFrame) -> DataFrame:
    """Return the home division's distinct ``holiday_date`` values from the staged holidays."""
    return (
        holidays.filter("is_england_wales").select("holiday_date").dropna().distinct()
    )


def staging_views(raw: Warehouse, as_of: datetime) -> dict[str, DataFrame]:
    """Return all seven staging views of a warehouse, keyed by name."""
    return {
        "stg_weather": weather(raw.read(catalog.RAW_WEATHER)),
        "stg_air_quality": air_quality(raw.read(catalog.RAW_AIR_QUALITY)),
        "stg_news": news(raw.read(catalog.RAW_NEWS), as_of),
        "stg_countries": countries(raw.read(catalog.RAW_COUNTRIES)),
        "stg_bikepoints": bikepoints(raw.read(catalog.RAW_BIKEPOINTS)),
        "stg_bank_holidays": bank_holidays(raw.read(catalog.RAW_BANK_HOLIDAYS)),
        "stg_crime": crime(raw.read(catalog.RAW_CRIME)),
    }
