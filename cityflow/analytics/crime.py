"""Crime reports by month, street and case."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cityflow.functions.dates import month_number
from cityflow.models import staging
from cityflow.operators.ranking import top_rows

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14


def _get_dated_incidents(crime: DataFrame) -> DataFrame:
    return staging.crime(crime).filter(col("month_date").isNotNull())


def compute_monthly_trend(crime: DataFrame) -> DataFrame:
    """Count distinct incidents by month and category.

    Includes the share of the monthly total, month-over-month change and three-month rolling mean.
    """
    monthly_counts = (
        _get_dated_incidents(crime)
        .filter(col("category").isNotNull())
        .groupBy("month_date", "category")
        .agg(count_distinct("crime_id").alias("incidents"))
    )
    incidents = col("incidents")
    category_window = Window.partitionBy("category").orderBy(month_number("month_date"))
    prev_incidents = coalesce(
        F.sum(incidents).over(category_window.rangeBetween(-1, -1)), lit(0)
    )
    return monthly_counts.withColumns(
        {
            "share_pct": incidents
            / F.sum(incidents).over(Window.partitionBy("month_date"))
            * 100,
            "previous_incidents": prev_incidents,
            "change_pct": try_divide(incidents - prev_incidents, prev_incidents) * 100,
            "mean_3_months": F.sum(incidents).over(category_window.rangeBetween(-2, 0))
            / 3,
        }
    )


def top_theft_streets(crime: DataFrame, limit: int = 10) -> DataFrame:
    """Return the streets with the most bicycle thefts per month, with their unresolved counts."""
    thefts = (
        _get_dated_incidents(crime)
        .filter(col("is_bicycle_theft") & col("street_name").isNotNull())
        .groupBy("month_date", "street_name", "crime_id")
        .agg(bool_or("is_resolved").alias("is_resolved"))
    )
    street_counts = thefts.groupBy("month_date", "street_name").agg(
        count("*").alias("thefts"), count_if(~col("is_resolved")).alias("unresolved")
    )
    top_streets = top_rows(
        street_counts, ["month_date"], [desc("thefts"), "street_name"], limit
    )
    return top_streets.select(
        "month_date", "position", "street_name", "thefts", "unresolved"
    )


def compute_outcome_transitions(crime: DataFrame) -> DataFrame:
    """Aggregate outcome transitions between the successive months in which each case appears."""
    monthly_outcomes = (
        _get_dated_incidents(crime)
        .filter(col("persistent_id") != "")
        .groupBy("persistent_id", month_number("month_date").alias("month"))
        .agg(
            F.max(struct("crime_id", "outcome_status"))["outcome_status"].alias(
                "from_outcome"
            )
        )
    )
    case_window = Window.partitionBy("persistent_id").orderBy("month")
    transitions = monthly_outcomes.withColumns(
        {
            "to_outcome": lead("from_outcome").over(case_window),
            "months_between": lead("month").over(case_window) - col("month"),
        }
    )
    return (
        transitions.filter(col("months_between").isNotNull())
        .groupBy("from_outcome", "to_outcome")
        .agg(
            count("*").alias("transitions"),
            count_distinct("persistent_id").alias("cases"),
            avg("months_between").alias("avg_months_between"),
        )
    )


def distinct_cases(crime: DataFrame) -> DataFrame:
    """Estimate distinct case and street counts over a cube of month and category.

    HyperLogLog sketches are built once at the finest grain, then merged for the coarser levels.
    """

    def build_hll_sketch(col_name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
        return hll_sketch_agg(hashed, _SKETCH_BITS)

    sketches = (
        crime.filter(col("month").isNotNull() & col("category").isNotNull())
        .groupBy("month", "category")
        .agg(
            count("*").alias("rows"),
            build_hll_sketch("persistent_id").alias("cases"),
            build_hll_sketch("street_name").alias("streets"),
        )
    )
    estimates = sketches.cube("month", "category").agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("cases")).alias("distinct_cases"),
        hll_sketch_estimate(hll_union_agg("streets")).alias("distinct_streets"),
    )
    has_month = col("month").isNotNull()
    has_category = col("category").isNotNull()
    grouping_level = (
        when(has_month & has_category, "month_category")
        .when(has_month, "month")
        .when(has_category, "category")
        .otherwise("all")
    )
    return estimates.select(grouping_level.alias("level"), "*")


def find_busiest_streets(crime: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find streets with at least ``min_share`` of a category's rows using a frequent-items sketch.

    Only fixed-size sketches are shuffled, regardless of street cardinality. A sketch tracking
    n items has an error under 3.5 / n of the row count, and n is chosen to keep that error below
    ``min_share / 4``. As a result there are no false negatives, and no street with a share below
    ``min_share / 2`` is returned.
    """
    max_items_tracked = math.ceil(14 / min_share)
    k = math.ceil(2 / min_share)
    top_k = call_function(
        "approx_top_k", col("street_name"), lit(k), lit(max_items_tracked)
    )
    category_stats = (
        crime.filter(col("category").isNotNull() & col("street_name").isNotNull())
        .groupBy("category")
        .agg(count("*").alias("category_rows"), top_k.alias("streets"))
    )
    street_counts = category_stats.select(
        "category",
        "category_rows",
        inline("streets").alias("street_name", "estimated_rows"),
    )
    heavy_hitters = street_counts.filter(
        col("estimated_rows") >= col("category_rows") * min_share * 0.75
    )
    return heavy_hitters.select(
        "category", "street_name", "category_rows", "estimated_rows"
    )
