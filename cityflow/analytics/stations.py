"""Bike station time series reports. Windows are partitioned by station, with one row per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    day,
    every,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from cityflow.feeds.bikepoints import SERVICE_AREA
from cityflow.functions.dates import is_weekend, month_start, utc_date
from cityflow.functions.numbers import count_distinct_small
from cityflow.models import staging
from cityflow.operators import series
from cityflow.operators.ranking import with_rank_and_total

# WMO codes at or above MIN_WET_WEATHER_CODE indicate precipitation. A day is classified as wet
# if at least WET_DAY_SHARE of its readings have such a code.
MIN_WET_WEATHER_CODE = 51
WET_DAY_SHARE = 0.25


def compute_monthly_availability(snapshots: DataFrame) -> DataFrame:
    """Compute mean occupancy and empty/full day counts by station and month."""

    def count_days_where(condition: Column) -> Column:
        return count_distinct_small(when(condition, day("snapshot_date")))

    monthly_stats = (
        staging.bikepoints(snapshots)
        .groupBy("station_id", month_start("snapshot_date").alias("month_date"))
        .agg(
            count_days_where(lit(True)).alias("days_seen"),
            count_days_where(col("nb_bikes") == 0).alias("empty_days"),
            count_days_where(col("nb_empty_docks") == 0).alias("full_days"),
            (avg("occupancy_rate") * 100).alias("avg_occupancy_pct"),
        )
    )
    ranked = with_rank_and_total(monthly_stats, ["month_date"], "empty_days")
    return ranked.select(*monthly_stats.columns, col("rank").alias("empty_rank"))


def find_empty_streaks(snapshots: DataFrame, min_days: int = 2) -> DataFrame:
    """Find runs of consecutive dates on which all of a station's snapshots show zero bikes."""
    station_days = (
        staging.bikepoints(snapshots)
        .dropna(subset=["nb_bikes"])
        .groupBy("station_id", unix_date("snapshot_date").alias("day"))
        .agg(every(col("nb_bikes") == 0).alias("is_empty"))
        .withColumn("latest_day", F.max("day").over(Window.partitionBy("station_id")))
    )
    is_ongoing = (F.max("day") == F.max("latest_day")).alias("ongoing")
    streaks = series.runs(
        station_days.filter("is_empty"), ["station_id"], "day", is_ongoing
    )
    return streaks.filter(col("length") >= min_days).select(
        "station_id",
        date_from_unix_date("first").alias("first_date"),
        date_from_unix_date("last").alias("last_date"),
        col("length").alias("days"),
        "ongoing",
    )


def build_change_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name, coordinates and capacity."""
    station_days = (
        staging.bikepoints(snapshots)
        .filter(col("station_name").isNotNull() & SERVICE_AREA.holds_position())
        .groupBy("station_id", "snapshot_date")
        .agg(F.min(struct("nb_docks", "station_name", "lat", "lon")).alias("state"))
    )
    station_window = Window.partitionBy("station_id").orderBy("snapshot_date")
    flagged_days = station_days.withColumns(
        {
            "is_change": ~col("state").eqNullSafe(lag("state").over(station_window)),
            "day_number": row_number().over(station_window),
            "end_number": count("*").over(Window.partitionBy("station_id")) + 1,
        }
    )
    next_change = coalesce(lead("day_number").over(station_window), "end_number")
    return flagged_days.filter("is_change").select(
        "station_id",
        row_number().over(station_window).cast("bigint").alias("version"),
        "state.station_name",
        "state.lat",
        "state.lon",
        "state.nb_docks",
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(station_window).alias("valid_to"),
        (next_change - col("day_number")).alias("days_seen"),
    )


def compute_occupancy_by_conditions(
    snapshots: DataFrame, holidays: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate bike availability by day type (holiday, weekend, weekday) and wet/dry weather."""
    daily_occupancy = (
        staging.bikepoints(snapshots)
        .dropna(subset=["nb_bikes"])
        .groupBy(col("snapshot_date").alias("date"))
        .agg(
            count("*").alias("rows"),
            F.sum("occupancy_rate").alias("occupancy"),
            count_if(col("nb_bikes") == 0).alias("empty_rows"),
        )
    )
    wet_share = count_if(col("weathercode") >= MIN_WET_WEATHER_CODE) / count("*")
    daily_weather = (
        weather.dropna(subset=["weathercode"])
        .groupBy(utc_date("forecast_date").alias("date"))
        .agg(when(wet_share >= WET_DAY_SHARE, "wet").otherwise("dry").alias("weather"))
    )
    holiday_dates = staging.home_holidays(staging.bank_holidays(holidays))
    day_type = (
        when(col("holiday_date").isNotNull(), "holiday")
        .when(is_weekend("date"), "weekend")
        .otherwise("weekday")
    )
    return (
        daily_occupancy.join(daily_weather, "date", "left")
        .join(holiday_dates, col("date") == col("holiday_date"), "left")
        .fillna({"weather": "unknown"})
        .groupBy(day_type.alias("day_type"), "weather")
        .agg(
            count("*").alias("days"),
            F.sum("rows").alias("snapshots"),
            (F.sum("occupancy") / F.sum("rows") * 100).alias("avg_occupancy_pct"),
            (F.sum("empty_rows") / F.sum("rows") * 100).alias("empty_pct"),
        )
    )
