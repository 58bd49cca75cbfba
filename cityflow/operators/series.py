"""Consecutive runs, gaps and trailing windows over time series.

No window partition holds the input rows of an entire series. Each holds either one row per hour,
day or time slot, which is bounded by the calendar, or the rows of two adjacent slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    pmod,
    shiftright,
    unix_micros,
    when,
)

from cityflow.functions.dates import micros, slot_number


def runs(
    df: DataFrame, series_cols: Sequence[str], step_col: str, *aggregations: Column
) -> DataFrame:
    """Find maximal runs of consecutive ``step_col`` values (gaps and islands).

    Returns ``first``, ``last``, ``length`` and the ``aggregations`` for each run.
    ``df`` must have one row per series and step.
    """
    row_number = F.row_number().over(Window.partitionBy(*series_cols).orderBy(step_col))
    grouped = df.withColumn("_run", col(step_col) - row_number).groupBy(
        *series_cols, "_run"
    )
    return grouped.agg(
        F.min(step_col).alias("first"),
        F.max(step_col).alias("last"),
        F.count("*").alias("length"),
        *aggregations,
    ).drop("_run")


def find_gaps(df: DataFrame, series_cols: Sequence[str], step_col: str) -> DataFrame:
    """Return ``first``, ``last`` and ``length`` for each range of missing steps within a series.

    Observed steps are packed into 64-bit bitmaps before the shuffle. Only the steps that start or
    end a consecutive run within a bitmap are unpacked again.
    """
    bitmaps = df.groupBy(*series_cols, shiftright(step_col, 6).alias("word")).agg(
        expr(f"bit_or(shiftleft(1L, int(`{step_col}` & 63)))").alias("covered")
    )
    boundaries = (
        bitmaps.withColumn("bit", expr("explode(sequence(0, 63))"))
        .selectExpr(
            *series_cols,
            "word * 64 + bit AS step",
            "getbit(covered & ~shiftleft(covered, 1), bit) = 1 AS starts",
            "getbit(covered & ~shiftrightunsigned(covered, 1), bit) = 1 AS ends",
        )
        .filter("starts OR ends")
        .withColumn(
            "previous",
            lag("step").over(Window.partitionBy(*series_cols).orderBy("step")),
        )
    )
    return boundaries.filter("starts AND step > previous + 1").selectExpr(
        *series_cols,
        "previous + 1 AS first",
        "step - 1 AS last",
        "step - previous - 1 AS length",
    )


def with_trailing_stats(
    df: DataFrame,
    series_cols: Sequence[str],
    time_col: str,
    value_col: str,
    span: timedelta,
) -> DataFrame:
    """Add each series' rolling ``count``, ``mean`` and ``max`` over ``(time_col - span, time_col]``.

    Time is bucketed into slots of length ``span``. A row's window covers its own slot up to the row,
    plus the previous slot after the same offset. Both are running aggregates, so the cost per row is
    constant regardless of density, whereas a sliding frame would rescan every row in the frame.
    """
    current_slot_value = when(~col("_is_lent"), col(value_col))
    previous_slot_value = when(col("_is_lent"), col(value_col))
    bucketed = df.withColumn("_is_lent", explode(lit([False, True]))).withColumns(
        {
            "_slot": slot_number(time_col, span) + col("_is_lent").cast("int"),
            "_offset": pmod(unix_micros(time_col), micros(span)),
        }
    )
    slot_window = Window.partitionBy(*series_cols, "_slot")
    prefix_window = slot_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = slot_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    count = F.count(current_slot_value).over(prefix_window) + F.count(
        previous_slot_value
    ).over(suffix_window)
    total = F.sum(current_slot_value).over(prefix_window) + coalesce(
        F.sum(previous_slot_value).over(suffix_window), lit(0)
    )
    max_value = greatest(
        F.max(current_slot_value).over(prefix_window),
        F.max(previous_slot_value).over(suffix_window),
    )
    stats = {"count": count, "mean": total / count, "max": max_value}
    return (
        bucketed.withColumns(stats).filter(~col("_is_lent")).select(*df.columns, *stats)
    )
