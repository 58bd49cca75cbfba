"""Exact median that, unlike Spark's ``median``, avoids collecting a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, floor

from cityflow.operators.relational import broadcast_if_small
from cityflow.sources.scratch import materialize


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bucket_width: int
) -> DataFrame:
    """Compute the ``median`` of an integer column per group, omitting all-null groups.

    A histogram locates the bucket containing each of the two middle values, and only that
    bucket's distinct values (at most ``bucket_width``) are sorted. Choose a width near the square
    root of the value range. The group columns must not be null.
    """
    values = df.dropna(subset=[value_col]).select(
        *group_cols, value_col, floor(col(value_col) / bucket_width).alias("bucket")
    )
    group_window = Window.partitionBy(*group_cols)
    histogram = (
        values.groupBy(*group_cols, "bucket")
        .count()
        .withColumns(
            {
                "total": F.sum("count").over(group_window),
                "before": F.sum("count").over(group_window.orderBy("bucket"))
                - col("count"),
            }
        )
    )
    middle_ranks = expr(
        "sequence((total + 1) DIV 2 - before, total DIV 2 + 1 - before)"
    )
    median_buckets = materialize(
        histogram.withColumn("rank", explode(middle_ranks))
        .filter(col("rank").between(1, col("count")))
        .select(*group_cols, "bucket", "rank")
    )

    rank_key = [*group_cols, "bucket", "rank"]
    median_bucket_values = values.join(
        broadcast_if_small(median_buckets), [*group_cols, "bucket"]
    )
    candidates = median_bucket_values.groupBy(*rank_key, value_col).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*rank_key).orderBy(value_col)
    )
    middle_values = (
        candidates.withColumn("reached", cumulative_count)
        .filter(col("reached") >= col("rank"))
        .groupBy(*rank_key)
        .agg(F.min(value_col).alias("middle"))
    )
    return middle_values.groupBy(*group_cols).agg(avg("middle").alias("median"))
