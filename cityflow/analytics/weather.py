"""Reports on city weather and its correlation with air quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    datediff,
    pmod,
    sqrt,
    stddev_pop,
    try_divide,
    unix_micros,
    when,
)

from cityflow.feeds.air_quality import CONCENTRATION_RANGE, PARAMETERS
from cityflow.feeds.weather import TEMPERATURE_RANGE, WEATHER, WINDSPEED_RANGE
from cityflow.functions.dates import MICROS_PER_HOUR, hour_number, month_start, utc_date
from cityflow.functions.numbers import count_distinct_small
from cityflow.models.staging import weather_description
from cityflow.operators.relational import broadcast_if_small, force_shuffle_join
from cityflow.sources.scratch import materialize

MIN_CORRELATION_HOURS = 3

# Means of identical readings can differ due to floating-point error, so a series whose range
# is within this tolerance is treated as constant.
_EPSILON = 1e-9


def compute_daily_conditions(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Compute daily weather and mean pollutant levels by city, excluding out-of-range values."""
    valid_readings = air.filter(CONCENTRATION_RANGE.is_met())
    daily_air = valid_readings.groupBy(
        "location_city", utc_date("measured_at").alias("date")
    ).agg(
        count_distinct("location_id").alias("air_sites"),
        *(
            avg(when(col("parameter") == pollutant, col("value"))).alias(
                f"avg_{pollutant}"
            )
            for pollutant in PARAMETERS.values()
        ),
    )
    leading_cols = ["location_city", "date", "weather_hours", "air_sites"]
    daily_stats = _aggregate_daily_weather(weather).join(
        daily_air, ["location_city", "date"], "full"
    )
    daily_stats = daily_stats.fillna(0, ["weather_hours", "air_sites"])
    return daily_stats.select(
        *leading_cols,
        *(name for name in daily_stats.columns if name not in leading_cols),
    )


def _aggregate_daily_weather(weather: DataFrame) -> DataFrame:
    """Aggregate weather by city and date.

    The first stage also groups by offset within the hour, so distinct timestamps can be counted
    by hour of day alone. For hourly data this shuffles one row per day, whereas
    ``count_distinct`` would shuffle one per hour.
    """
    temperature = TEMPERATURE_RANGE.valid_value()
    offset_micros = pmod(unix_micros("forecast_date"), MICROS_PER_HOUR)
    hour_of_day = pmod(hour_number("forecast_date"), 24)
    date = utc_date("forecast_date").alias("date")
    partial_aggs = weather.groupBy("location_city", date, offset_micros).agg(
        count_distinct_small(hour_of_day).alias("times"),
        F.sum(temperature).alias("total"),
        count(temperature).alias("readings"),
        F.min(temperature).alias("lowest"),
        F.max(temperature).alias("highest"),
        F.max(WINDSPEED_RANGE.valid_value()).alias("wind"),
    )
    return partial_aggs.groupBy("location_city", "date").agg(
        F.sum("times").alias("weather_hours"),
        try_divide(F.sum("total"), F.sum("readings")).alias("avg_temperature_celsius"),
        F.min("lowest").alias("min_temperature_celsius"),
        F.max("highest").alias("max_temperature_celsius"),
        F.max("wind").alias("max_windspeed_kmh"),
    )


def compute_monthly_weather_shares(weather: DataFrame) -> DataFrame:
    """Compute each weather type's share by city and month, using the highest WMO code per hour."""
    max_code = F.max("weathercode").alias("code")
    hourly_codes = weather.groupBy("location_city", "forecast_date").agg(max_code)
    hours_by_type = hourly_codes.groupBy(
        "location_city",
        month_start(utc_date("forecast_date")).alias("month_date"),
        weather_description(col("code")).alias("weather_description"),
    ).agg(count("*").alias("hours"))
    monthly_total = F.sum("hours").over(
        Window.partitionBy("location_city", "month_date")
    )
    return hours_by_type.withColumn("share_pct", col("hours") / monthly_total * 100)


def compute_air_correlation(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Compute Pearson correlations of hourly pollutant levels with wind and temperature by city."""
    hourly_weather = (
        weather.filter(TEMPERATURE_RANGE.is_met() & WINDSPEED_RANGE.is_met())
        .groupBy("location_city", col("forecast_date").alias("measured_at"))
        .agg(
            avg("temperature_2m").alias("temperature"),
            avg("windspeed_10m").alias("wind"),
        )
    )
    hourly_air = (
        air.filter(CONCENTRATION_RANGE.is_met())
        .groupBy("location_city", "measured_at", "parameter")
        .agg(avg("value").alias("level"))
    )

    def has_variance(col_name: str) -> Column:
        return F.max(col_name) - F.min(col_name) > _EPSILON

    def compute_correlation(col_name: str) -> Column:
        # Spark's built-in ``corr`` raises on a constant series in ANSI mode.
        stddev_product = stddev_pop("level") * stddev_pop(col_name)
        pearson = try_divide(covar_pop("level", col_name), stddev_product)
        is_defined = (
            (count("*") >= MIN_CORRELATION_HOURS)
            & has_variance("level")
            & has_variance(col_name)
        )
        return when(is_defined, pearson).alias(f"{col_name}_correlation")

    paired_readings = hourly_air.join(
        force_shuffle_join(hourly_weather), ["location_city", "measured_at"]
    )
    return paired_readings.groupBy("location_city", "parameter").agg(
        count("*").alias("hours"),
        compute_correlation("wind"),
        compute_correlation("temperature"),
    )


def compute_forecast_errors(weather: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE of stored temperature forecasts by city and lead time in days."""
    join_keys = ["location_city", "forecast_date"]
    forecasts = weather.filter(
        (col("_source") == WEATHER.source) & TEMPERATURE_RANGE.is_met()
    )
    actuals = materialize(
        observations.filter(TEMPERATURE_RANGE.is_met())
        .groupBy(*join_keys)
        .agg(avg("temperature_2m").alias("observed"))
    )
    lead_days = datediff(utc_date("forecast_date"), utc_date("ingested_at")).cast(
        "bigint"
    )
    error = col("temperature_2m") - col("observed")
    return (
        forecasts.join(broadcast_if_small(actuals), join_keys)
        .groupBy("location_city", lead_days.alias("lead_days"))
        .agg(
            count("*").alias("forecasts"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )
