"""Predefined queries for the staging views and marts. Marts are written to scratch space."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from cityflow import defaults
from cityflow.models import build, expectations, incremental, staging
from cityflow.models import city_conditions as conditions
from cityflow.models import safety_overview as safety
from cityflow.models.news_enriched import MART_NEWS_ENRICHED, news_enriched
from cityflow.operators.quality import rows_with_nulls
from cityflow.operators.relational import lists_as_text
from cityflow.sources import catalog
from cityflow.sources.warehouse import Warehouse, read_table


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather data with descriptive column names and a label for each weather code."""
    return staging.weather(read_table(spark, data_dir, catalog.RAW_WEATHER))


def stg_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return air quality readings, excluding sensor errors."""
    return staging.air_quality(read_table(spark, data_dir, catalog.RAW_AIR_QUALITY))


def stg_news(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return all articles, flagging those published in the last seven days."""
    return staging.news(read_table(spark, data_dir, catalog.RAW_NEWS), as_of)


def stg_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country attributes, with languages and currencies as comma-separated strings."""
    return lists_as_text(
        staging.countries(read_table(spark, data_dir, catalog.RAW_COUNTRIES))
    )


def stg_bikepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of stations that have docks, with their occupancy rate."""
    return staging.bikepoints(read_table(spark, data_dir, catalog.RAW_BIKEPOINTS))


def stg_bank_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holidays with parsed dates, trimmed notes and a flag for the home division."""
    return staging.bank_holidays(read_table(spark, data_dir, catalog.RAW_BANK_HOLIDAYS))


def stg_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents with the month parsed as a date, plus outcome and bicycle theft flags."""
    return staging.crime(read_table(spark, data_dir, catalog.RAW_CRIME))


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean temperature and peak wind speed."""
    return conditions.daily_weather(stg_weather(spark, data_dir))


def daily_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pollutants measured each day, including days without weather data."""
    return lists_as_text(conditions.daily_air_quality(stg_air_quality(spark, data_dir)))


def monthly_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents, outcomes and bicycle thefts by month and category."""
    return safety.monthly_crime(safety.crime_tallies(stg_crime(spark, data_dir)))


def monthly_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stations, bikes, docks and occupancy by month, even months without crime data."""
    return safety.monthly_bikes(safety.station_tallies(stg_bikepoints(spark, data_dir)))


def mart_city_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily city-conditions mart and read it back."""
    weather = stg_weather(spark, data_dir)
    air = stg_air_quality(spark, data_dir)
    df = conditions.city_conditions(weather, air)
    mart = build.write_mart(
        Warehouse.scratch(spark), conditions.MART_CITY_CONDITIONS, df
    )
    return lists_as_text(mart)


def mart_news_enriched(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = defaults.AS_OF,
    country_code: str = defaults.HOME_COUNTRY,
) -> DataFrame:
    """Write the news mart and read it back, newest article first."""
    countries = staging.countries(read_table(spark, data_dir, catalog.RAW_COUNTRIES))
    df = news_enriched(stg_news(spark, data_dir, as_of), countries, country_code)
    mart = build.write_mart(Warehouse.scratch(spark), MART_NEWS_ENRICHED, df)
    return mart.orderBy(desc_nulls_last("published_at"), "article_id")


def mart_safety_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly safety mart and read it back."""
    df = safety.safety_overview(
        stg_crime(spark, data_dir),
        stg_bikepoints(spark, data_dir),
        stg_bank_holidays(spark, data_dir),
    )
    return build.write_mart(Warehouse.scratch(spark), safety.MART_SAFETY_OVERVIEW, df)


def incremental_safety_overview(
    spark: SparkSession,
    data_dir: str,
    update_times: Sequence[datetime] = defaults.MART_UPDATE_TIMES,
) -> DataFrame:
    """Update the safety mart once per ingestion cutoff, then once more for the remaining rows."""
    raw = Warehouse.open(spark, data_dir)
    target = Warehouse.scratch(spark)
    for ingested_before in (*update_times, None):
        incremental.update_safety_overview(raw, target, ingested_before)
    return target.read(safety.MART_SAFETY_OVERVIEW).select(*safety.HEADLINE_COLUMNS)


def refresh_marts(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Register the seven staging views, rebuild the three marts and report their row counts."""
    models = build.build_models(
        Warehouse.open(spark, data_dir), Warehouse.scratch(spark), as_of
    )
    return build.count_model_rows(models)


def model_tests(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Build the models and return the result of each declared test."""
    models = build.build_models(
        Warehouse.open(spark, data_dir), Warehouse.scratch(spark), as_of
    )
    return expectations.run_model_tests(models)


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged incidents missing an id, category or valid month, one row per null column."""
    failures = rows_with_nulls(
        stg_crime(spark, data_dir), ["crime_id", "category", "month_date"]
    )
    return failures.select(
        "column_name", "crime_id", "category", "month", "street_name", "ingested_at"
    )


def unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that fail the staging views' uniqueness tests, with their row counts."""
    views = staging.staging_views(Warehouse.open(spark, data_dir), defaults.AS_OF)
    return expectations.find_duplicate_keys(views)
