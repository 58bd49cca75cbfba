"""Query entry points that train a model on the tables in ``data_dir`` and return predictions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cityflow import defaults
from cityflow.learning import fine_particles, occupancy, outcomes, topics
from cityflow.sources.catalog import (
    RAW_AIR_QUALITY,
    RAW_BANK_HOLIDAYS,
    RAW_BIKEPOINTS,
    RAW_CRIME,
    RAW_NEWS,
    RAW_WEATHER,
)
from cityflow.sources.warehouse import Warehouse, read_table


def forecast_station_occupancy(
    spark: SparkSession,
    data_dir: str,
    train_before: date = defaults.OCCUPANCY_TRAINING_END,
) -> DataFrame:
    """Return each station's predicted occupancy alongside the actual and previous values."""
    warehouse = Warehouse.open(spark, data_dir)
    return occupancy.forecast(
        warehouse.read(RAW_BIKEPOINTS), warehouse.read(RAW_BANK_HOLIDAYS), train_before
    )


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station to one of four clusters based on its weekly occupancy profile."""
    return occupancy.cluster_by_usage(read_table(spark, data_dir, RAW_BIKEPOINTS))


def estimate_missing_pm25(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = defaults.PM25_TRAINING_END,
) -> DataFrame:
    """Estimate PM2.5 for missing, invalid and holdout readings."""
    warehouse = Warehouse.open(spark, data_dir)
    return fine_particles.estimate(
        warehouse.read(RAW_AIR_QUALITY), warehouse.read(RAW_WEATHER), train_before
    )


def predict_crime_outcome(
    spark: SparkSession,
    data_dir: str,
    train_before_month: str = defaults.OUTCOME_TRAINING_END,
) -> DataFrame:
    """Return each recent incident's probability of a recorded outcome and its actual label."""
    return outcomes.predict(read_table(spark, data_dir, RAW_CRIME), train_before_month)


def news_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article with its assigned topic."""
    return topics.assign_topics(read_table(spark, data_dir, RAW_NEWS))
