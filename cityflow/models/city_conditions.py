"""The city-conditions mart: daily mean temperature, peak wind speed and measured pollutants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    sort_array,
)

from cityflow.functions.dates import utc_date
from cityflow.functions.numbers import exact_sum, magnitude, rounded_mean
from cityflow.operators.relational import union_all
from cityflow.sources.table import TableSpec, by_column

MART_CITY_CONDITIONS = TableSpec(
    "mart_city_conditions",
    {
        "date": "date",
        "avg_temperature_celsius": "double",
        "max_windspeed_kmh": "double",
        "parameters_measured": "array<string>",
    },
    key=("date",),
    partitioning=by_column("date", "date"),
)

# Partial aggregates by date and temperature magnitude.
DAILY_AGGREGATES = TableSpec(
    "city_condition_tallies",
    {
        "date": "date",
        "magnitude": "int",
        "weather_rows": "bigint",
        "temperatures": "bigint",
        "temperature_total": "decimal(38, 0)",
        "peak_wind": "double",
        "parameters": "array<string>",
    },
    key=("date", "magnitude"),
)


def _aggregate_readings(
    readings: DataFrame, event_time: Column, *extra_aggs: Column
) -> DataFrame:
    return readings.groupBy(
        utc_date(event_time).alias("date"), magnitude("temperature_celsius")
    ).agg(
        count("forecast_at").alias("weather_rows"),
        count("temperature_celsius").alias("temperatures"),
        exact_sum("temperature_celsius").alias("temperature_total"),
        F.max("windspeed_kmh").alias("peak_wind"),
        *extra_aggs,
    )


def _weather_measures() -> list[Column]:
    return [
        rounded_mean("temperature_total", "temperatures", 2).alias(
            "avg_temperature_celsius"
        ),
        F.round(F.max("peak_wind"), 2).alias("max_windspeed_kmh"),
    ]


def daily_weather(weather: DataFrame) -> DataFrame:
    """Compute the mean temperature and peak wind speed per UTC date across all cities."""
    return (
        _aggregate_readings(weather, col("forecast_at"))
        .groupBy("date")
        .agg(*_weather_measures())
    )


def daily_air_quality(air: DataFrame) -> DataFrame:
    """Return the sorted list of pollutants measured on each UTC date."""
    daily_parameters = air.select(
        utc_date("measured_at").alias("date"), "parameter"
    ).distinct()
    sorted_parameters = sort_array(collect_set("parameter"))
    return daily_parameters.groupBy("date").agg(
        sorted_parameters.alias("parameters_measured")
    )


def city_conditions(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Build the mart from staged weather and air quality: one row per date with weather data."""
    daily = daily_weather(weather).join(daily_air_quality(air), "date", "left")
    return daily.withColumn(
        "parameters_measured", coalesce("parameters_measured", array())
    )


def daily_aggregates(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Combine both staged sources in a single aggregation that a streaming query can maintain."""
    readings = union_all(
        [
            weather.select("forecast_at", "temperature_celsius", "windspeed_kmh"),
            air.select("measured_at", "parameter"),
        ]
    )
    event_time = coalesce("forecast_at", "measured_at")
    return _aggregate_readings(
        readings, event_time, collect_set("parameter").alias("parameters")
    )


def conditions_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Build the mart from the output of ``daily_aggregates``."""
    parameters = sort_array(array_distinct(flatten(collect_list("parameters"))))
    daily = aggregates.groupBy("date").agg(
        *_weather_measures(),
        parameters.alias("parameters_measured"),
        F.sum("weather_rows").alias("weather_rows"),
    )
    return daily.filter(col("weather_rows") > 0).drop("weather_rows")
