"""Estimation of fine particulate matter (PM2.5) from other pollutants and weather data."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expm1, greatest, lit, log1p, when

from cityflow.feeds.air_quality import CONCENTRATION_RANGE, PARAMETERS
from cityflow.feeds.weather import TEMPERATURE_RANGE, WINDSPEED_RANGE
from cityflow.functions.dates import timestamp_literal
from cityflow.learning.fitting import fit_linear
from cityflow.operators.relational import force_shuffle_join
from cityflow.sources.scratch import materialize

# Typical urban PM2.5/PM10 ratio, used only as a fallback when there is no training data.
_DEFAULT_PM25_RATIO = 0.6


def estimate(
    air_quality: DataFrame, weather: DataFrame, train_before: datetime
) -> DataFrame:
    """Estimate PM2.5 for every sample with a PM10 reading, excluding the training set.

    Samples without a valid PM2.5 reading have the role ``filled``. Samples with one, at or after
    ``train_before``, form the ``holdout`` set for evaluation. Concentrations are log-transformed
    so that outliers don't dominate the regression.
    """
    samples = materialize(_build_samples(air_quality, weather))
    observed = col("pm25")
    is_training = observed.isNotNull() & (
        col("measured_at") < timestamp_literal(train_before)
    )
    nullable_features = [log1p("no2"), log1p("o3"), col("temperature"), col("wind")]
    features = [
        log1p("pm10"),
        *chain.from_iterable(map(_with_missing_flag, nullable_features)),
    ]
    fallback = log1p("pm10") + math.log(_DEFAULT_PM25_RATIO)
    log_estimate = fit_linear(
        samples.filter(is_training), features, log1p(observed), fallback
    )
    return samples.filter(~is_training).select(
        "location_id",
        "measured_at",
        when(observed.isNull(), "filled").otherwise("holdout").alias("role"),
        observed.alias("observed"),
        greatest(expm1(log_estimate), lit(0.0)).alias("estimate"),
    )


def _with_missing_flag(value: Column) -> tuple[Column, Column]:
    """Impute nulls with 0 and add a missing indicator so the model can learn an offset for them."""
    return coalesce(value, lit(0.0)), value.isNull().cast("double")


def _build_samples(air_quality: DataFrame, weather: DataFrame) -> DataFrame:
    """Build one row per site and timestamp with a PM10 reading, left-joined to city weather."""
    pollutant_means = (
        avg(when(col("parameter") == name, col("value"))).alias(name)
        for name in PARAMETERS.values()
    )
    samples = (
        air_quality.filter(CONCENTRATION_RANGE.is_met())
        .groupBy("location_id", "measured_at")
        .agg(F.min("location_city").alias("location_city"), *pollutant_means)
        .filter(col("pm10").isNotNull())
    )
    city_weather = weather.groupBy(
        "location_city", col("forecast_date").alias("measured_at")
    ).agg(
        avg(TEMPERATURE_RANGE.valid_value()).alias("temperature"),
        avg(WINDSPEED_RANGE.valid_value()).alias("wind"),
    )
    return samples.join(
        force_shuffle_join(city_weather), ["location_city", "measured_at"], "left"
    )
