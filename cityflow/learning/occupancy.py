"""Station occupancy models: next-day forecasting and clustering by weekly usage pattern."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lag,
    least,
    lit,
    weekday,
    when,
)

from cityflow.functions.dates import is_weekend
from cityflow.learning.fitting import feature_vector, fit_kmeans, fit_linear
from cityflow.models import staging
from cityflow.sources.scratch import materialize

_WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday")
_WEEKEND = ("saturday", "sunday")


def _filter_valid_snapshots(snapshots: DataFrame) -> DataFrame:
    return staging.bikepoints(snapshots).filter(
        col("nb_bikes").between(0, col("nb_docks"))
    )


def forecast(
    snapshots: DataFrame, holidays: DataFrame, train_before: date
) -> DataFrame:
    """Forecast each station's occupancy one observation ahead, starting at ``train_before``.

    Each station has separate means for working and non-working days and reverts to them gradually.
    A single regression across all stations learns how much of the previous deviation persists.
    """
    history = materialize(_history(snapshots, holidays))
    is_training = col("snapshot_date") < train_before
    features = [col(name) for name in ("usual", "last_deviation", "baseline", "recent")]
    predicted = fit_linear(
        history.filter(is_training), features, col("actual"), col("baseline")
    )
    return history.filter(~is_training).select(
        "station_id",
        "snapshot_date",
        "actual",
        "baseline",
        least(greatest(predicted, lit(0.0)), lit(1.0)).alias("predicted"),
    )


def _history(snapshots: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build daily lag features from prior days only, dropping each station's first day."""
    daily_occupancy = (
        _filter_valid_snapshots(snapshots)
        .groupBy("station_id", "snapshot_date")
        .agg(avg("occupancy_rate").alias("actual"))
        .join(
            staging.home_holidays(staging.bank_holidays(holidays)),
            col("snapshot_date") == col("holiday_date"),
            "left",
        )
    )
    station_window = Window.partitionBy("station_id").orderBy("snapshot_date")
    prior_days_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    actual = col("actual")
    is_day_off = is_weekend("snapshot_date") | col("holiday_date").isNotNull()
    day_off_mean = avg(when(is_day_off, actual)).over(prior_days_window)
    workday_mean = avg(when(~is_day_off, actual)).over(prior_days_window)
    features_df = daily_occupancy.select(
        "station_id",
        "snapshot_date",
        actual,
        lag(actual).over(station_window).alias("baseline"),
        avg(actual).over(station_window.rowsBetween(-7, -1)).alias("recent"),
        coalesce(when(is_day_off, day_off_mean), workday_mean, day_off_mean).alias(
            "usual"
        ),
    )
    last_deviation = coalesce(lag(actual - col("usual")).over(station_window), lit(0.0))
    return features_df.withColumn("last_deviation", last_deviation).dropna(
        subset=["baseline"]
    )


def cluster_by_usage(snapshots: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster stations by mean occupancy per day of week, excluding those missing any day."""
    days = (*_WEEKDAYS, *_WEEKEND)
    day_of_week = weekday("snapshot_date")
    means = (
        avg(when(day_of_week == day_index, col("occupancy_rate"))).alias(day)
        for day_index, day in enumerate(days)
    )
    profiles = materialize(
        _filter_valid_snapshots(snapshots).groupBy("station_id").agg(*means).dropna()
    )
    stations = profiles.select(
        "station_id",
        (sum(map(col, _WEEKDAYS)) / len(_WEEKDAYS)).alias("weekday_occupancy"),
        (sum(map(col, _WEEKEND)) / len(_WEEKEND)).alias("weekend_occupancy"),
        feature_vector(days),
    )
    if stations.isEmpty():
        return stations.drop("features").withColumn("cluster", lit(0))
    model = fit_kmeans(stations, num_clusters, attempts=4, max_steps=100)
    return (
        model.transform(stations)
        .drop("features")
        .withColumnRenamed("prediction", "cluster")
    )
