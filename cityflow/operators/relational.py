"""Helpers for DataFrame joins, unions and filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    col,
    date_from_unix_date,
    expr,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

MAX_BROADCAST_ROWS = 500_000
# Bloom filter size in 64-bit words. The false positive rate is about 1% at ten million keys
# and increases beyond that.
_BLOOM_FILTER_WORDS = 2**21

_TO_NUMBER = {"timestamp": unix_micros, "date": unix_date}
_FROM_NUMBER = {"timestamp": timestamp_micros, "date": date_from_unix_date}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join if ``df`` has at most ``max_rows`` rows, otherwise a shuffle join.

    ``df`` should be narrow and materialized.
    """
    return broadcast(df) if df.count() <= max_rows else force_shuffle_join(df)


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which shuffles both sides.

    Spark estimates a join input's size from its files. Hourly series compress to a few bytes per
    row, so Spark could mistake many millions of rows for a table small enough to broadcast.
    """
    return df.hint("merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from the left side only."""
    aliases = {column: f"_right_{column}" for column in on}
    conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def isin_null_safe(column: Column, values: Iterable[object]) -> Column:
    """Like ``isin``, but ``None`` in ``values`` matches null."""
    values = list(values)
    is_in = column.isin([value for value in values if value is not None])
    return is_in | column.isNull() if None in values else is_in


def get_column_bounds(df: DataFrame) -> dict[str, tuple[Column, Column]]:
    """Return each column's min and max as literals suitable for Parquet predicate pushdown.

    Dates and timestamps are collected as numbers to avoid Python's local time zone conversion.
    """
    if not df.columns:
        return {}
    types = dict(df.dtypes)
    numeric_cols = (_TO_NUMBER.get(types[name], col)(name) for name in types)
    min_max_row = df.agg(
        *(array(F.min(column), F.max(column)) for column in numeric_cols)
    ).first()
    bounds = {}
    for name, (min_value, max_value) in zip(types, min_max_row):
        restore_type = _FROM_NUMBER.get(types[name], lit)
        bounds[name] = restore_type(lit(min_value)), restore_type(lit(max_value))
    return bounds


def filter_by_batch_bounds(
    df: DataFrame, batch: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the batch's min/max range in each temporal or numeric column of ``columns``.

    Rows outside these bounds cannot match the batch. The filters are pushed down to the Parquet
    scan, so a daily batch is compared with a few overlapping row groups instead of the full history.
    String columns are skipped because names and hashes don't increase over time.
    """
    range_cols = [
        name
        for name, data_type in batch.select(*columns).dtypes
        if data_type != "string"
    ]
    for column, (min_value, max_value) in get_column_bounds(
        batch.select(range_cols)
    ).items():
        df = df.filter(col(column).between(min_value, max_value))
    return df


def prefilter_by_keys(df: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Filter ``df`` to the batch's keys without shuffling it, allowing a few false positives.

    The keys are broadcast as a Bloom filter whose size is independent of the key count. Only its
    non-zero words are sent. The key columns must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    word_index = expr(f"pmod({key_hash}, {_BLOOM_FILTER_WORDS})")
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48, 56)
    )
    mask = expr(" | ".join(bits))
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return filter_by_batch_bounds(df, batch, key).join(
        broadcast(bloom_filter), might_contain, "left_semi"
    )


def lists_as_text(df: DataFrame, separator: str = ",") -> DataFrame:
    """Convert string arrays to delimited strings for consumers that only support flat columns."""
    array_cols = [name for name, data_type in df.dtypes if data_type == "array<string>"]
    return df.withColumns({name: array_join(name, separator) for name in array_cols})
