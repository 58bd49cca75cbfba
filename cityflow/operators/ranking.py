"""Per-group ranking and top-N operators that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, row_number

from cityflow.operators.relational import broadcast_if_small
from cityflow.sources.scratch import materialize

Order = Sequence[Column | str]


def top_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based ``position``.

    Spark applies the limit in every map task before the shuffle, so a skewed group shuffles at
    most ``limit`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_n = df.withColumn("position", position).filter(col("position") <= limit)
    return top_n.withColumn("position", col("position").cast("bigint"))


def first_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, with_ties: bool = False
) -> DataFrame:
    """Return the first row of each group, optionally including ties. Scales like ``top_rows``."""
    rank = F.rank() if with_ties else row_number()
    ranked = df.withColumn(
        "_place", rank.over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(col("_place") == 1).drop("_place")


def with_rank_and_total(
    df: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Add ``rank`` by descending ``count_col`` (ties share a rank) and its sum as ``group_total``.

    Both are computed per group from a histogram of the counts. Non-negative integers that sum to n
    have at most sqrt(2n) + 1 distinct values, so the histogram stays small even for large groups.
    The group columns and the count must not be null.
    """
    df = materialize(df)
    histogram = df.groupBy(*group_cols, count_col).agg(count("*").alias("members"))
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = histogram.select(
        *group_cols,
        count_col,
        (coalesce(F.sum("members").over(preceding_window), lit(0)) + 1).alias("rank"),
        F.sum(col(count_col) * col("members")).over(group_window).alias("group_total"),
    )
    return df.join(broadcast_if_small(materialize(ranks)), [*group_cols, count_col])
