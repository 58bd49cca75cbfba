"""Air quality reports. Readings outside the valid concentration range are excluded."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx

from cityflow.feeds.air_quality import CONCENTRATION_RANGE
from cityflow.functions.dates import hour_number, hour_start, month_start, utc_date
from cityflow.operators import series

PM25_PARAMETER = "pm25"
PERCENTILE_FRACTIONS = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_rolling_24h_stats(air: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour count, mean and max at each reading, per site and pollutant."""
    series_keys = ["location_id", "parameter"]
    readings = (
        air.filter(CONCENTRATION_RANGE.is_met())
        .groupBy(*series_keys, "measured_at")
        .agg(avg("value").alias("value"))
    )
    window_duration = timedelta(hours=24)
    rolling_stats = series.with_trailing_stats(
        readings, series_keys, "measured_at", "value", window_duration
    )
    return rolling_stats.toDF(*readings.columns, "readings_24h", "mean_24h", "max_24h")


def find_pollution_episodes(
    air: DataFrame, threshold: float = 25.0, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive clock hours in which a site's peak PM2.5 exceeds ``threshold``."""
    exceedance_hours = (
        air.filter((col("parameter") == PM25_PARAMETER) & CONCENTRATION_RANGE.is_met())
        .filter(col("value") > threshold)
        .groupBy("location_id", hour_number("measured_at").alias("hour"))
        .agg(F.max("value").alias("level"))
    )
    agg_exprs = (F.max("level").alias("peak_value"), avg("level").alias("mean_value"))
    episodes = series.runs(exceedance_hours, ["location_id"], "hour", *agg_exprs)
    return episodes.filter(col("length") >= min_hours).select(
        "location_id",
        hour_start(col("first")).alias("first_hour"),
        hour_start(col("last")).alias("last_hour"),
        col("length").alias("hours"),
        "peak_value",
        "mean_value",
    )


def compute_monthly_percentiles(air: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles by city, pollutant and month using mergeable quantile sketches."""
    month = month_start(utc_date("measured_at")).alias("month_date")
    percentiles = percentile_approx(
        "value", list(PERCENTILE_FRACTIONS.values()), round(1 / rank_error)
    )
    return (
        air.filter(CONCENTRATION_RANGE.is_met())
        .groupBy("location_city", "parameter", month)
        .agg(
            count("*").alias("readings"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(PERCENTILE_FRACTIONS)
            ),
        )
    )
