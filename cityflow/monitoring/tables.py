"""Monitoring reports for the raw tables: volume, freshness, gaps and rule violations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff, lit

from cityflow.feeds import DAILY_FEEDS, Feed
from cityflow.functions import dates
from cityflow.models import staging
from cityflow.operators import quality, series
from cityflow.operators.relational import union_all
from cityflow.sources import catalog
from cityflow.sources.table import TableSpec
from cityflow.sources.warehouse import Warehouse

# Tables loaded once a day per source, mapped to the column that identifies the source.
SOURCE_COLUMNS = {
    catalog.RAW_WEATHER: "location_city",
    catalog.RAW_AIR_QUALITY: "location_id",
    catalog.RAW_BIKEPOINTS: "station_id",
    catalog.RAW_COUNTRIES: "country_code",
}


def _table_name(spec: TableSpec) -> Column:
    return lit(spec.name).alias("table_name")


def _ingest_date() -> Column:
    return dates.utc_date("ingested_at").alias("ingest_date")


def ingestion_volume(
    raw: Warehouse, specs: Sequence[TableSpec] = catalog.RAW_TABLES
) -> DataFrame:
    """Count stored rows per table and ingestion date."""
    ingested_rows = union_all(
        raw.read(spec).select(_table_name(spec), "ingested_at") for spec in specs
    )
    return ingested_rows.groupBy("table_name", _ingest_date()).agg(
        count("*").alias("row_count")
    )


def key_volume(
    raw: Warehouse, specs: Sequence[TableSpec] = catalog.RAW_TABLES
) -> DataFrame:
    """Count stored rows and distinct merge keys per table and ingestion date."""
    return union_all(
        raw.read(spec)
        .groupBy(_table_name(spec), _ingest_date())
        .agg(
            count("*").alias("row_count"),
            count_distinct(*spec.key).alias("distinct_keys"),
        )
        for spec in specs
    )


def audit(raw: Warehouse, feeds: Sequence[Feed] = DAILY_FEEDS) -> DataFrame:
    """Check each feed's full table for quality rule violations and duplicate merge keys."""

    def audit_feed(feed: Feed) -> DataFrame:
        df = raw.read(feed.table)
        duplicate_counts = quality.count_duplicate_keys(df, feed.table.key)
        results = quality.count_violations(df, feed.rules).union(duplicate_counts)
        return results.select(_table_name(feed.table), "*")

    return union_all(map(audit_feed, feeds))


def freshness(
    raw: Warehouse, as_of: datetime, stale_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Report the last load time and staleness of each city, air quality site, station and country."""
    daily_loads = union_all(
        raw.read(spec)
        .groupBy(_table_name(spec), col(column).alias("source_key"), _ingest_date())
        .agg(F.max("ingested_at").alias("ingested_at"))
        .withColumn("source_key", col("source_key").cast("string"))
        for spec, column in SOURCE_COLUMNS.items()
    )
    sources = daily_loads.groupBy("table_name", "source_key").agg(
        F.max("ingested_at").alias("last_ingested_at"), count("*").alias("load_days")
    )
    age = dates.micros_between("last_ingested_at", dates.timestamp_literal(as_of))
    return sources.withColumns(
        {
            "age_hours": age / dates.MICROS_PER_HOUR,
            "is_stale": age > dates.micros(stale_after),
        }
    )


def coverage_gaps(weather: DataFrame, air_quality: DataFrame) -> DataFrame:
    """Find ranges of missing hours in each city's temperatures and each site's pollutant readings."""
    temperatures = weather.filter(col("temperature_2m").isNotNull()).select(
        _table_name(catalog.RAW_WEATHER),
        col("location_city").alias("source_key"),
        lit("temperature_2m").alias("measure"),
        dates.hour_number("forecast_date").alias("hour"),
    )
    readings = staging.air_quality(air_quality).select(
        _table_name(catalog.RAW_AIR_QUALITY),
        col("location_id").cast("string").alias("source_key"),
        col("parameter").alias("measure"),
        dates.hour_number("measured_at").alias("hour"),
    )
    series_cols = ["table_name", "source_key", "measure"]
    return series.find_gaps(temperatures.union(readings), series_cols, "hour").select(
        *series_cols,
        dates.hour_start(col("first")).alias("first_missing"),
        dates.hour_start(col("last")).alias("last_missing"),
        col("length").alias("missing_hours"),
    )


def backfill_requests(gaps: DataFrame) -> DataFrame:
    """Merge each source's ``coverage_gaps`` into the fewest date ranges that exclude complete days.

    An archive request returns whole days and all of a source's measures at once, so gaps on the
    same or adjacent days share one request.
    """
    source_cols = ["table_name", "source_key"]
    intervals = gaps.groupBy(
        *source_cols, dates.utc_date("first_missing").alias("start_date")
    ).agg(
        F.max(dates.utc_date("last_missing")).alias("end_date"),
        F.sum("missing_hours").alias("missing_readings"),
    )
    date_window = Window.partitionBy(*source_cols).orderBy("start_date")
    previous_max_end = F.max("end_date").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("is_apart", datediff("start_date", previous_max_end) > 1)
        .withColumn("request", count_if("is_apart").over(date_window))
        .groupBy(*source_cols, "request")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("missing_readings").alias("missing_readings"),
        )
        .drop("request")
    )
