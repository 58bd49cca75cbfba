"""Shared helpers for embedding operators: vector cleaning, matrices, sort keys and tiling."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

# Tolerance in radians, well above the rounding error of arccos for a cosine near 1.
ANGLE_MARGIN = 1e-6


def deduplicate_vectors(
    df: DataFrame, id_column: str, vector_column: str, **extra_columns: Column
) -> DataFrame:
    """Return one row per non-null bigint ``id``, with its ``vector`` and any extra columns.

    A vector with a null, NaN or infinite component becomes null. For duplicate ids, the row with
    the greatest vector is kept.
    """
    is_invalid = exists(
        vector_column, lambda x: x.isNull() | ~(F.abs(x) < float("inf"))
    )
    vector = when(~is_invalid, col(vector_column)).alias("vector")
    values = struct(
        vector, *(column.alias(name) for name, column in extra_columns.items())
    )
    df = df.select(col(id_column).cast("bigint").alias("id"), values.alias("values"))
    df = df.filter("id IS NOT NULL").groupBy("id").agg(F.max("values").alias("values"))
    return df.select("id", "values.*")


def to_matrices(*columns: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each vector column to a matrix of doubles, zero-padded to a common width."""
    column_lengths = [np.asarray(pc.list_value_length(column)) for column in columns]
    width = max(lengths.max(initial=1) for lengths in column_lengths)
    padded = [np.zeros((len(lengths), width)) for lengths in column_lengths]
    for matrix, lengths, column in zip(padded, column_lengths, columns):
        matrix[np.arange(width) < lengths[:, None]] = np.asarray(
            pc.list_flatten(column)
        )
    return padded


def to_normalized_matrices(*columns: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert the columns with ``to_matrices`` and L2-normalize every non-zero row."""
    tiny = np.finfo(float).tiny
    # Divide by the largest component first so that the squared norm cannot overflow or underflow.
    scaled = (
        m / np.abs(m).max(1, keepdims=True, initial=tiny) for m in to_matrices(*columns)
    )
    return [m / np.linalg.norm(m, axis=1, keepdims=True).clip(tiny) for m in scaled]


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def quantize_vector() -> Column:
    """Quantize ``vector`` to int8, with an upper bound on the angular error as ``slack``."""

    @arrow_udf("vector array<tinyint>, slack float")
    def quantize_to_int8(vectors: pa.Array) -> pa.Array:
        [normalized] = to_normalized_matrices(vectors)
        quantized = np.rint(127 * normalized / np.abs(normalized).max(1, keepdims=True))
        error_bound = (
            cosines_to_angles(
                (normalized * quantized).sum(1) / np.linalg.norm(quantized, axis=1)
            )
            + ANGLE_MARGIN
        )
        int8_vectors = pa.FixedSizeListArray.from_arrays(
            quantized.astype(np.int8).ravel(), quantized.shape[1]
        )
        fields = [
            int8_vectors.cast(pa.list_(pa.int8())),
            error_bound.astype(np.float32),
        ]
        return pa.StructArray.from_arrays(fields, ["vector", "slack"])

    return quantize_to_int8.asNondeterministic()("vector")


def projection_keys(passes: int, seed: int) -> Column:
    """Compute a 64-bit random-hyperplane LSH key of ``vector`` for each pass."""

    @arrow_udf("array<bigint>")
    def compute_sort_keys(vectors: pa.Array) -> pa.Array:
        [normalized] = to_normalized_matrices(vectors)
        # Sample the hyperplanes dimension by dimension so they match across batches of any width.
        planes = np.random.default_rng(seed).standard_normal(
            (normalized.shape[1], passes, 64)
        )
        sign_bits = [
            np.packbits(normalized @ planes[:, i] > 0, axis=1) for i in range(passes)
        ]
        keys = np.hstack(sign_bits).view(">i8").astype(np.int64)
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), passes).cast(
            pa.list_(pa.int64())
        )

    return compute_sort_keys.asNondeterministic()("vector")


def compare_by_tiles(
    left: DataFrame,
    num_left_tiles: Column,
    right: DataFrame,
    num_right_tiles: Column,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Hash-partition both sides into tiles by ``id`` and ``compare`` every left/right tile pair.

    Tile counts may vary between the groups defined by the ``within`` columns. A tile can be empty.
    """

    def assign_tile_id(num_tiles: Column) -> Column:
        return pmod(xxhash64("id"), num_tiles).cast("int")

    def explode_tile_ids(num_tiles: Column) -> Column:
        return explode(sequence(lit(0), (num_tiles - 1).cast("int")))

    left = left.withColumn("left", assign_tile_id(num_left_tiles)).withColumn(
        "right", explode_tile_ids(num_right_tiles)
    )
    right = right.withColumn("left", explode_tile_ids(num_left_tiles)).withColumn(
        "right", assign_tile_id(num_right_tiles)
    )
    # Re-alias the right side to avoid ambiguous columns when both sides come from the same table.
    right = right.toDF(*right.columns)
    group_keys = [*within, "left", "right"]
    return (
        left.groupBy(*group_keys)
        .cogroup(right.groupBy(*group_keys))
        .applyInArrow(compare, schema)
    )
