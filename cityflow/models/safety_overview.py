"""The safety mart: monthly crime by category, joined with bike availability and bank holidays.

It is built in two steps. Each source is first reduced to partial aggregates (``*_tallies``), which
can be merged across any partitioning of its rows. The mart is then derived from those aggregates
alone, so full and incremental builds share the same logic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, try_divide

from cityflow.functions.dates import month_start, parse_month
from cityflow.sources.table import TableSpec, by_column

MART_SAFETY_OVERVIEW = TableSpec(
    "mart_safety_overview",
    {
        "month_date": "date",
        "crime_category": "string",
        "incident_count": "bigint",
        "resolved_count": "bigint",
        "bicycle_theft_count": "bigint",
        "resolution_rate_pct": "double",
        "total_stations": "bigint",
        "total_bikes_available": "double",
        "total_capacity": "double",
        "avg_occupancy_pct": "double",
        "has_bank_holiday": "boolean",
    },
    key=("month_date", "crime_category"),
    partitioning=by_column("month_date", "date"),
)

# Summary columns returned by the jobs that maintain the mart.
HEADLINE_COLUMNS = (
    "month_date",
    "crime_category",
    "incident_count",
    "resolved_count",
    "total_stations",
    "avg_occupancy_pct",
    "has_bank_holiday",
)


def crime_tallies(crime: DataFrame, *split: Column) -> DataFrame:
    """Count staged incidents by month and category, parsing the month only once per group."""
    counts = crime.groupBy(*split, "month", "category").agg(
        count("*").alias("incidents"),
        count_if("is_resolved").alias("resolved"),
        count_if("is_bicycle_theft").alias("bicycle_thefts"),
    )
    return counts.withColumn("month_date", parse_month(col("month"))).drop("month")


def station_tallies(snapshots: DataFrame, *split: Column) -> DataFrame:
    """Aggregate staged snapshots into counts and sums by month and station."""
    month = month_start("snapshot_date").alias("month_date")
    return snapshots.groupBy(*split, month, "station_id").agg(
        count("*").alias("snapshots"),
        count("nb_bikes").alias("snapshots_with_bikes"),
        F.sum(col("nb_bikes").cast("double")).alias("bikes"),
        F.sum(col("nb_docks").cast("double")).alias("docks"),
        F.sum("occupancy_rate").alias("occupancy"),
    )


def holiday_tallies(holidays: DataFrame, *split: Column) -> DataFrame:
    """Return the distinct months that have a staged holiday in the home division."""
    home_holidays = holidays.filter(
        col("is_england_wales") & col("holiday_date").isNotNull()
    )
    return home_holidays.select(
        *split, month_start("holiday_date").alias("month_date")
    ).distinct()


def monthly_crime(aggregates: DataFrame) -> DataFrame:
    """Sum incidents, outcomes and bicycle thefts from ``crime_tallies`` by month and category."""
    return aggregates.groupBy("month_date", "category").agg(
        F.sum("incidents").alias("incident_count"),
        F.sum("resolved").alias("resolved_count"),
        F.sum("bicycle_thefts").alias("bicycle_theft_count"),
        F.round(F.sum("resolved") / F.sum("incidents") * 100, 1).alias(
            "resolution_rate_pct"
        ),
    )


def monthly_bikes(aggregates: DataFrame) -> DataFrame:
    """Compute monthly bike availability from ``station_tallies``.

    The bike and capacity totals are actually means per snapshot; the dashboard relies on the names.
    """
    non_null_count = F.sum("snapshots_with_bikes")
    return aggregates.groupBy("month_date").agg(
        count_distinct("station_id").alias("total_stations"),
        F.round(try_divide(F.sum("bikes"), non_null_count)).alias(
            "total_bikes_available"
        ),
        F.round(F.sum("docks") / F.sum("snapshots")).alias("total_capacity"),
        F.round(try_divide(F.sum("occupancy"), non_null_count) * 100, 1).alias(
            "avg_occupancy_pct"
        ),
    )


def overview_from_aggregates(
    crime: DataFrame, stations: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build the mart from partial aggregates: one row per month and category with incidents."""
    holiday_months = holidays.select(
        "month_date", lit(True).alias("has_bank_holiday")
    ).distinct()
    return (
        monthly_crime(crime)
        .withColumnRenamed("category", "crime_category")
        .join(monthly_bikes(stations), "month_date", "left")
        .join(holiday_months, "month_date", "left")
        .fillna({"has_bank_holiday": False})
    )


def safety_overview(
    crime: DataFrame, snapshots: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build the mart from staged crime, bike snapshots and holidays."""
    return overview_from_aggregates(
        crime_tallies(crime), station_tallies(snapshots), holiday_tallies(holidays)
    )
