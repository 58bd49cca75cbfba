"""Daily point-in-time station features for analysing bike demand without look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, struct, when

from cityflow.feeds.air_quality import CONCENTRATION_RANGE
from cityflow.feeds.bikepoints import SERVICE_AREA
from cityflow.feeds.weather import TEMPERATURE_RANGE
from cityflow.functions.dates import utc_date
from cityflow.functions.geo import grid_cell_id, grid_index
from cityflow.models import staging
from cityflow.operators.relational import (
    broadcast_if_small,
    force_shuffle_join,
    union_all,
)
from cityflow.session import run_concurrently
from cityflow.sources.scratch import materialize

_DATE_COLUMN = "snapshot_date"


def build_point_in_time_features(
    snapshots: DataFrame,
    weather: DataFrame,
    air: DataFrame,
    holidays: DataFrame,
    crime: DataFrame,
    zones_per_degree: int = 200,
) -> DataFrame:
    """Join daily station occupancy with weather, air quality, holiday and crime features.

    Features for a date use only rows ingested on or before it. Crime counts cover the latest
    month with data for the station's grid zone as of that date.
    """
    zone_id = grid_cell_id(
        *(grid_index(col_name, zones_per_degree) for col_name in ("lat", "lon"))
    )
    location = when(
        SERVICE_AREA.holds_position(), struct("lat", "lon", zone_id.alias("zone"))
    )
    station_days = (
        staging.bikepoints(snapshots)
        .groupBy("station_id", _DATE_COLUMN)
        .agg(
            avg("occupancy_rate").alias("occupancy"),
            F.min(location)["zone"].alias("zone"),
        )
    )
    daily_features = _build_daily_features(weather, air, holidays)
    station_days, daily_features = run_concurrently(
        snapshots.sparkSession, materialize, [station_days, daily_features]
    )
    incidents = staging.crime(crime.filter(SERVICE_AREA.holds_position())).withColumn(
        "zone", zone_id
    )
    crime_features = _get_latest_month_as_of(
        incidents, station_days.select("zone", _DATE_COLUMN).dropna()
    )
    return (
        station_days.join(broadcast_if_small(daily_features), _DATE_COLUMN, "left")
        .join(force_shuffle_join(crime_features), ["zone", _DATE_COLUMN], "left")
        .fillna({"is_holiday": False})
        .select(
            "station_id",
            _DATE_COLUMN,
            "occupancy",
            "temperature",
            "pm25",
            "is_holiday",
            "known.*",
        )
    )


def _build_daily_features(
    weather: DataFrame, air: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute the mean temperature, mean PM2.5 and holiday flag for each date."""
    pm25_readings = air.filter(
        (col("parameter") == "pm25") & CONCENTRATION_RANGE.is_met()
    )
    bank_holidays = staging.bank_holidays(holidays).filter("is_england_wales")
    feature_inputs = union_all(
        [
            weather.filter(TEMPERATURE_RANGE.is_met()).withColumn(
                _DATE_COLUMN, utc_date("forecast_date")
            ),
            pm25_readings.withColumn(_DATE_COLUMN, utc_date("measured_at")),
            bank_holidays.withColumnRenamed("holiday_date", _DATE_COLUMN),
        ]
    )
    return (
        feature_inputs.filter(utc_date("ingested_at") <= col(_DATE_COLUMN))
        .groupBy(_DATE_COLUMN)
        .agg(
            avg("temperature_2m").alias("temperature"),
            avg("value").alias("pm25"),
            bool_or("is_england_wales").alias("is_holiday"),
        )
    )


def _get_latest_month_as_of(incidents: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """As-of join each zone and date in ``lookup_keys`` to the latest month's crime totals.

    Totals are returned in the ``known`` struct. Incidents are pre-aggregated by zone, month and
    ingestion date, so window partition size does not depend on incident volume.
    """
    ingested_counts = (
        incidents.filter(col("month_date").isNotNull())
        .groupBy("zone", "month", utc_date("ingested_at").alias(_DATE_COLUMN))
        .agg(count("*").alias("all"), count_if("is_bicycle_theft").alias("thefts"))
    )
    cumulative_window = Window.partitionBy("zone", "month").orderBy(_DATE_COLUMN)
    running_totals = struct(
        col("month").alias("crime_month"),
        F.sum("all").over(cumulative_window).alias("incidents"),
        F.sum("thefts").over(cumulative_window).alias("bicycle_thefts"),
    )
    timeline = union_all(
        [
            ingested_counts.select(
                "zone", _DATE_COLUMN, running_totals.alias("totals")
            ),
            lookup_keys.distinct(),
        ]
    )
    # Structs compare by month first and totals never decrease within a month, so the running
    # max gives the latest month's current totals.
    latest_totals = F.max("totals").over(
        Window.partitionBy("zone").orderBy(_DATE_COLUMN)
    )
    return (
        timeline.withColumn("known", latest_totals)
        .filter("totals IS NULL")
        .drop("totals")
    )
