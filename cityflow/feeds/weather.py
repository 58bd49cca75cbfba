"""Hourly weather feed: parallel arrays of timestamps and measures, one response per city."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql.functions import col, transform

from cityflow.feeds.feed import (
    ValidationCheck,
    Feed,
    truncate_to_times,
    build_record_batch,
    repeat_for_each,
    hourly_validation_checks,
)
from cityflow.functions.dates import parse_instant
from cityflow.operators.quality import InRange, not_null
from cityflow.sources.catalog import RAW_WEATHER

# Plausible ranges for temperature (degrees Celsius), wind speed (km/h) and WMO weather codes.
TEMPERATURE_RANGE = InRange("temperature_2m", -50, 60)
WINDSPEED_RANGE = InRange("windspeed_10m", 0, 300)
WEATHERCODE_RANGE = InRange("weathercode", 0, 99)

_MEASURES = ("temperature_2m", "windspeed_10m", "weathercode")


def _flatten(body: Column) -> Column:
    hourly = body["hourly"]
    times = body["hourly"]["time"]
    return build_record_batch(
        location_city=repeat_for_each(times, col("location_city")),
        forecast_date=transform(times, parse_instant),
        **{measure: truncate_to_times(hourly[measure], times) for measure in _MEASURES},
    )


def _validation_checks(body: Column, records: Column) -> Iterator[ValidationCheck]:
    return hourly_validation_checks(body["hourly"], _MEASURES, records["forecast_date"])


WEATHER = Feed(
    name="weather",
    table=RAW_WEATHER,
    source="open-meteo",
    body_type="""struct<hourly: struct<
        time: array<string>,
        temperature_2m: array<double>,
        windspeed_10m: array<double>,
        weathercode: array<bigint>>>""",
    any_value_in=("time",),
    flatten=_flatten,
    faults=_validation_checks,
    rules=(
        *not_null("forecast_date", "location_city", "temperature_2m"),
        TEMPERATURE_RANGE,
        WINDSPEED_RANGE,
        WEATHERCODE_RANGE,
    ),
)

WEATHER_ARCHIVE = replace(WEATHER, source="open-meteo-archive")
