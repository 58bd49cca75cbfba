"""Query entry points that run the dashboard reports against the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityflow.analytics import air, crime, news, places, station_days, stations, weather
from cityflow.feeds import WEATHER_ARCHIVE
from cityflow.feeds.responses import normalize
from cityflow.sources.catalog import (
    ARCHIVE_RESPONSES,
    RAW_AIR_QUALITY,
    RAW_BANK_HOLIDAYS,
    RAW_BIKEPOINTS,
    RAW_CRIME,
    RAW_NEWS,
    RAW_WEATHER,
)
from cityflow.sources.warehouse import Warehouse, read_table


def daily_conditions_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather and mean pollutant concentrations by city."""
    warehouse = Warehouse.open(spark, data_dir)
    return weather.compute_daily_conditions(
        warehouse.read(RAW_WEATHER), warehouse.read(RAW_AIR_QUALITY)
    )


def weather_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours and share of each weather type by city and month."""
    return weather.compute_monthly_weather_shares(
        read_table(spark, data_dir, RAW_WEATHER)
    )


def weather_air_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pollutant's correlation with wind speed and temperature, by city."""
    warehouse = Warehouse.open(spark, data_dir)
    return weather.compute_air_correlation(
        warehouse.read(RAW_WEATHER), warehouse.read(RAW_AIR_QUALITY)
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored forecasts with archived observations, by city and lead time in days."""
    warehouse = Warehouse.open(spark, data_dir)
    observations = normalize(warehouse.read(ARCHIVE_RESPONSES), WEATHER_ARCHIVE)
    return weather.compute_forecast_errors(warehouse.read(RAW_WEATHER), observations)


def air_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the rolling 24-hour mean and max for its site and pollutant."""
    return air.compute_rolling_24h_stats(read_table(spark, data_dir, RAW_AIR_QUALITY))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of three or more consecutive hours with PM2.5 above 25 ug/m^3 at a site."""
    return air.find_pollution_episodes(read_table(spark, data_dir, RAW_AIR_QUALITY))


def approx_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 95th and 99th percentiles by city, pollutant and month."""
    return air.compute_monthly_percentiles(read_table(spark, data_dir, RAW_AIR_QUALITY))


def latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently published articles."""
    return news.latest(read_table(spark, data_dir, RAW_NEWS))


def news_weekly_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's weekly article count, share and rank."""
    return news.rank_weekly_publishers(read_table(spark, data_dir, RAW_NEWS))


def news_weekly_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 trending headline terms per week."""
    return news.find_trending_terms(read_table(spark, data_dir, RAW_NEWS))


def station_monthly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly occupancy and empty/full day counts per station, ranked by empty days."""
    return stations.compute_monthly_availability(
        read_table(spark, data_dir, RAW_BIKEPOINTS)
    )


def station_empty_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of two or more consecutive days on which a station had no bikes."""
    return stations.find_empty_streaks(read_table(spark, data_dir, RAW_BIKEPOINTS))


def station_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Type 2 slowly changing dimension of stations from the daily snapshots."""
    return stations.build_change_history(read_table(spark, data_dir, RAW_BIKEPOINTS))


def occupancy_by_day_type_and_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bike availability by day type and wet or dry weather."""
    warehouse = Warehouse.open(spark, data_dir)
    return stations.compute_occupancy_by_conditions(
        warehouse.read(RAW_BIKEPOINTS),
        warehouse.read(RAW_BANK_HOLIDAYS),
        warehouse.read(RAW_WEATHER),
    )


def station_day_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time weather, air quality, holiday and crime features per station and day."""
    tables = RAW_BIKEPOINTS, RAW_WEATHER, RAW_AIR_QUALITY, RAW_BANK_HOLIDAYS, RAW_CRIME
    return station_days.build_point_in_time_features(
        *map(Warehouse.open(spark, data_dir).read, tables)
    )


def crime_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month trend for each crime category."""
    return crime.compute_monthly_trend(read_table(spark, data_dir, RAW_CRIME))


def top_theft_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 streets with the most bicycle thefts per month."""
    return crime.top_theft_streets(read_table(spark, data_dir, RAW_CRIME))


def crime_outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean elapsed months for each transition between case outcomes."""
    return crime.compute_outcome_transitions(read_table(spark, data_dir, RAW_CRIME))


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct case and street counts over a cube of month and category."""
    return crime.distinct_cases(read_table(spark, data_dir, RAW_CRIME))


def approx_busiest_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for streets with about 0.1% or more of a category's incidents."""
    return crime.find_busiest_streets(read_table(spark, data_dir, RAW_CRIME))


def safety_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly crime and bike supply per 1/200-degree grid zone."""
    warehouse = Warehouse.open(spark, data_dir)
    return places.safety_by_zone(
        warehouse.read(RAW_CRIME), warehouse.read(RAW_BIKEPOINTS)
    )


def thefts_near_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents and bicycle thefts within 250 metres of each station."""
    warehouse = Warehouse.open(spark, data_dir)
    return places.summarize_crime_near_stations(
        warehouse.read(RAW_BIKEPOINTS), warehouse.read(RAW_CRIME)
    )


def rebalancing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest well-stocked station within 500 metres for each empty station and date."""
    return places.find_rebalancing_candidates(
        read_table(spark, data_dir, RAW_BIKEPOINTS)
    )


def station_walk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station to a cluster by linking stations up to 150 metres apart."""
    return places.cluster_stations_by_distance(
        read_table(spark, data_dir, RAW_BIKEPOINTS)
    )


def theft_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected regions of grid cells that each have at least 10 bicycle thefts."""
    return places.find_theft_hotspots(read_table(spark, data_dir, RAW_CRIME))
