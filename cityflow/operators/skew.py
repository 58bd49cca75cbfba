"""Skew-resistant joins and running sums for data where one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from cityflow.operators.relational import join_null_safe
from cityflow.session import shuffle_partitions
from cityflow.sources.scratch import materialize

MAX_LOOKUP_ROWS = 100_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a narrow, materialized lookup table, broadcasting it if small and salting otherwise."""
    if lookup.count() <= MAX_LOOKUP_ROWS:
        return join_null_safe(rows, broadcast(lookup), on, how)
    return salted_join(rows, lookup, on, spread_by, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Run a null-safe inner or left join, salting hot keys to spread them across tasks.

    A key is hot if it has more rows than the average shuffle partition. There are therefore
    fewer hot keys than partitions, and only those keys are broadcast.

    Args:
        rows: the skewed side. It is read three times, so it should be materialized.
        spread_by: columns of ``rows`` hashed to derive the salt. They should vary within a key.
        strategy: the join hint for the salted lookup.
    """
    rows_per_partition = max(
        1, math.ceil(rows.count() / shuffle_partitions(rows.sparkSession))
    )
    salt_counts = rows.groupBy(*on).agg(
        ceil(count("*") / rows_per_partition).alias("_salts")
    )
    hot_keys = broadcast(materialize(salt_counts.filter("_salts > 1")))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(df, hot_keys, on, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted = add_salt(rows, pmod(xxhash64(*spread_by), num_salts))
    replicated = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(salted, replicated.hint(strategy), [*on, "_salt"], how).drop(
        "_salt"
    )


def with_exclusive_running_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the running sum of ``value`` within each group, excluding the current row.

    A value of 1 gives zero-based row numbers. To avoid sending a whole group to one task, rows are
    range-partitioned and each partition is offset by the total of the preceding ones. ``order_by``
    should have no ties, and ``rows`` should be cheap to read twice.
    """
    partitioned = rows.repartitionByRange(*group_by, *order_by)
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    keys = [*group_by, "_range"]

    def prefix_sum(
        col: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum(col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    totals = partitioned.groupBy(*keys).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        *keys, prefix_sum(F.col("_total"), group_by, ["_range"]).alias("_carried")
    )
    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets = broadcast(offsets.filter("_carried IS NOT NULL"))
    local_sums = partitioned.withColumn(
        name, zeroifnull(prefix_sum(value, keys, order_by))
    )
    local_sums = join_null_safe(local_sums, offsets, keys, "left")
    running_sum = F.col(name) + zeroifnull("_carried")
    return local_sums.withColumn(name, running_sum).drop("_range", "_carried")
