"""Multi-pass sorted-neighbourhood matching, without shuffling the full vectors on every pass.

Each pass sorts quantized vectors, with one byte per dimension. Their angular error is known, so
they are enough to accept or reject nearly every pair. Full-precision vectors are fetched only for
ambiguous pairs and for windows that cross a partition boundary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    posexplode,
    spark_partition_id,
)

from cityflow.llm.vectors import (
    quantize_vector,
    projection_keys,
    to_normalized_matrices,
)
from cityflow.operators.components import union_edges
from cityflow.sources.scratch import materialize

_WINDOWS_PER_BLOCK = 16
_EDGE_SCHEMA = "a bigint, b bigint"
# A scan emits both edges and unresolved rows, the latter with their position in their partition.
_UNRESOLVED_COLUMNS = ["id", "range", "position"]
_RESULT_SCHEMA = pa.schema(dict.fromkeys(["a", "b", *_UNRESOLVED_COLUMNS], pa.int64()))


def find_window_edges(
    vectors: DataFrame, threshold: float, window: int, passes: int, seed: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as the matching pairs of all windows.

    Connectivity doesn't depend on how Spark partitions the sorted rows.

    Args:
        vectors: materialized rows with a unique ``id``, a ``label`` and a non-zero ``vector``.
    """
    keys = projection_keys(passes, seed).alias("keys")
    quantized = materialize(
        vectors.select("id", "label", keys, quantize_vector().alias("copy"))
    )
    quantized = quantized.select(
        "id", "label", "copy.*", posexplode("keys").alias("pass", "key")
    )
    sort_keys = ["pass", "label", "key", "id"]
    partitioned = (
        quantized.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("pass", "key")
    )
    partitioned = partitioned.withColumn("range", spark_partition_id().cast("bigint"))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _scan_quantized_vectors(batches, threshold, window):
            result = pa.concat_tables(
                [_RESULT_SCHEMA.empty_table(), rows], promote_options="default"
            )
            yield from result.to_batches()

    def verify_block(block: pa.Table) -> pa.Table:
        return _compare_within_window(
            block.sort_by("position"), window, threshold, threshold
        )[0]

    scanned = partitioned.mapInArrow(
        scan_partition, ", ".join(f"{name} bigint" for name in _RESULT_SCHEMA.names)
    )
    scanned = materialize(scanned)
    blocks = _in_blocks(
        scanned.filter("id IS NOT NULL").select(_UNRESOLVED_COLUMNS), window
    ).join(vectors, "id")
    verified = blocks.groupBy("block").applyInArrow(verify_block, _EDGE_SCHEMA)
    return scanned.filter("id IS NULL").select("a", "b").union(verified)


def _scan_quantized_vectors(
    batches: Iterator[pa.RecordBatch], threshold: float, window: int
) -> Iterator[pa.Table]:
    """Yield the confirmed edges and unresolved rows of a sorted partition of quantized vectors."""
    max_angle = math.acos(threshold)
    offset = 0
    tail = []
    for batch in batches:
        batch = batch.append_column(
            "position", pa.array(np.arange(offset, offset + len(batch)))
        )
        offset += len(batch)
        rows = pa.Table.from_batches([*tail, batch])
        max_error = 2 * float(rows["slack"].to_numpy().max())
        match_threshold = (
            math.cos(max_angle - max_error) if max_error < max_angle else math.inf
        )
        edges, is_ambiguous = _compare_within_window(
            rows, window, match_threshold, math.cos(min(max_angle + max_error, math.pi))
        )
        yield edges
        yield rows.select(_UNRESOLVED_COLUMNS).filter(
            is_ambiguous | (rows["position"].to_numpy() < window)
        )
        tail = rows[-window:].to_batches()
    if tail:
        yield pa.Table.from_batches(tail).select(_UNRESOLVED_COLUMNS)


def _compare_within_window(
    rows: pa.Table, window: int, match_threshold: float, candidate_threshold: float
) -> tuple[pa.Table, np.ndarray]:
    """Compare rows, sorted by ``position``, with same-label rows up to ``window`` positions later.

    Returns:
        Edges connecting the pairs with a cosine similarity of at least ``match_threshold``, and a
        mask of the rows that could gain more connections at ``candidate_threshold``.
    """
    [unit_vectors] = to_normalized_matrices(rows["vector"])
    labels = np.asarray(rows["label"].combine_chunks().dictionary_encode().indices)
    positions = rows["position"].to_numpy()
    ids, node_indices = np.unique(rows["id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(ids))
    is_ambiguous = np.zeros(len(rows), bool)
    for start in range(0, len(rows), window):
        cosines = (
            unit_vectors[start : start + window]
            @ unit_vectors[start : start + 2 * window].T
        )
        candidates = np.nonzero(cosines >= candidate_threshold)
        a, b = start + np.array(candidates)
        is_eligible = (
            (a < b) & (positions[b] <= positions[a] + window) & (labels[a] == labels[b])
        )
        a = a[is_eligible]
        b = b[is_eligible]
        is_match = cosines[candidates][is_eligible] >= match_threshold
        roots = union_edges(roots, node_indices[a[is_match]], node_indices[b[is_match]])
        is_disconnected = roots[node_indices[a]] != roots[node_indices[b]]
        is_ambiguous[a[is_disconnected]] = is_ambiguous[b[is_disconnected]] = True
    is_non_root = ids[roots] != ids
    return pa.table({"a": ids[roots][is_non_root], "b": ids[is_non_root]}), is_ambiguous


def _in_blocks(open_rows: DataFrame, window: int) -> DataFrame:
    """Convert per-partition positions to global ones and assign the rows to overlapping blocks."""
    # A range's last row is always unresolved, so its position gives the range's size.
    # There is only one range per shuffle partition.
    sizes = open_rows.groupBy("range").agg((F.max("position") + 1).alias("size"))
    offset = F.sum("size").over(Window.orderBy("range")) - col("size")
    offsets = broadcast(sizes.select("range", offset.alias("first")))
    rows = open_rows.distinct().join(offsets, "range")
    rows = rows.selectExpr("id", "first + position AS position")
    # Each block overlaps the next by one window, so that no window is truncated.
    block_size = window * _WINDOWS_PER_BLOCK
    blocks = expr(
        f"sequence(greatest(position - {window}, 0) DIV {block_size}, position DIV {block_size})"
    )
    return rows.withColumn("block", explode(blocks))
