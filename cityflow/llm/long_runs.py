"""Exact tiled comparison of vectors that share a key prefix but don't fit in a sliding window.

A run is the set of vectors with the same label and key prefix in a pass. When vectors cluster in
one direction, some runs are far longer than the label's size suggests, and a sliding window covers
few of their pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cityflow.llm.vectors import projection_keys, to_normalized_matrices
from cityflow.operators.components import union_edges
from cityflow.operators.relational import force_shuffle_join
from cityflow.operators.skew import join_lookup
from cityflow.sources.scratch import materialize

_RUN_KEYS = ["label", "pass", "prefix"]
# Index of an extra pass that treats each label as a single run.
_WHOLE_LABEL = 0


def find_long_run_members(
    vectors: DataFrame,
    components: DataFrame,
    window: int,
    passes: int,
    prefix_bits: int,
    seed: int,
) -> DataFrame:
    """Return each vector's ``id`` and ``component``, once per run that still needs comparing.

    Args:
        vectors: materialized rows with a unique ``id``, a ``label`` and a non-zero ``vector``.
        components: the ``component`` of each ``id`` that already has an edge.
        prefix_bits: the key prefix length, from 1 to 64.
    """
    prefixes = transform("keys", lambda key: shiftrightunsigned(key, 64 - prefix_bits))
    keyed = vectors.select("id", "label", projection_keys(passes, seed).alias("keys"))
    keyed = keyed.select("id", "label", array_prepend(prefixes, 0).alias("prefixes"))
    keyed = materialize(keyed.join(force_shuffle_join(components), "id", "left"))
    rows = keyed.select("*", posexplode("prefixes").alias("pass", "prefix")).drop(
        "prefixes"
    )
    return materialize(
        join_lookup(rows, materialize(_find_long_runs(rows, window)), _RUN_KEYS, ["id"])
    )


def find_run_edges(
    members: DataFrame, vectors: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all matching pairs in each run."""
    in_dominant = (col("crowd_size") > 0) & col("component").eqNullSafe(col("crowd"))
    non_dominant_tiles = ceil((col("size") - col("crowd_size")) / tile_rows)
    dominant_tiles = ceil(col("crowd_size") / tile_rows)
    id_hash = xxhash64("id")
    tile = when(in_dominant, non_dominant_tiles + pmod(id_hash, dominant_tiles))
    tile = tile.otherwise(pmod(id_hash, non_dominant_tiles))
    # The dominant component is already connected, so skip pairs of its tiles (numbered last).
    paired_tiles = when(in_dominant, non_dominant_tiles).otherwise(
        non_dominant_tiles + dominant_tiles
    )
    rows = force_shuffle_join(members).join(
        force_shuffle_join(vectors.select("id", "vector")), "id"
    )
    rows = rows.select(
        *(*_RUN_KEYS, "vector", tile.alias("tile")),
        coalesce("component", "id").alias("node"),
        explode(sequence(lit(0), paired_tiles - 1)).alias("other"),
    )
    pair_keys = {"first": least("tile", "other"), "second": greatest("tile", "other")}

    def find_edges(tile_pair: pa.Table) -> pa.Table:
        return _connect_tiles(tile_pair, threshold)

    tile_pairs = (
        rows.withColumns(pair_keys).drop("other").groupBy(*_RUN_KEYS, *pair_keys)
    )
    return tile_pairs.applyInArrow(find_edges, "a bigint, b bigint")


def _find_long_runs(rows: DataFrame, window: int) -> DataFrame:
    """Return the runs that exceed a window and aren't yet one component, with their ``size``.

    ``crowd`` is a run's dominant component: its largest, if that alone exceeds a window. If a
    label's long runs have more pairs in total than the label itself, they are replaced by a single
    run over the whole label.
    """
    component_sizes = rows.groupBy(*_RUN_KEYS, "component").count()
    large_component_size = when(
        col("component").isNotNull() & (col("count") > window), col("count")
    )
    runs = component_sizes.groupBy(_RUN_KEYS).agg(
        F.sum("count").alias("size"),
        zeroifnull(F.max(large_component_size)).alias("crowd_size"),
        max_by("component", large_component_size).alias("crowd"),
    )
    runs = runs.filter((col("size") > window + 1) & (col("crowd_size") < col("size")))
    pairs = col("size") ** 2 - col("crowd_size") ** 2
    is_whole_label = col("pass") == _WHOLE_LABEL
    pairs_saved = F.sum(when(is_whole_label, -pairs).otherwise(pairs)).over(
        Window.partitionBy("label")
    )
    return (
        runs.withColumn("saved", pairs_saved)
        .filter(is_whole_label == (col("saved") >= 0))
        .drop("saved")
    )


def _connect_tiles(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Return edges connecting the matching nodes of two tiles, which may be the same tile."""
    [unit_vectors] = to_normalized_matrices(tile_pair["vector"])
    nodes, node_indices = np.unique(tile_pair["node"].to_numpy(), return_inverse=True)
    left, right = (
        tile_pair["tile"].to_numpy() == tile_pair[side].to_numpy()
        for side in ("first", "second")
    )
    left_nodes = node_indices[left]
    right_nodes = node_indices[right]
    a, b = np.nonzero(
        (unit_vectors[left] @ unit_vectors[right].T >= threshold)
        & (left_nodes[:, None] != right_nodes)
    )
    roots = nodes[union_edges(np.arange(len(nodes)), left_nodes[a], right_nodes[b])]
    return pa.table({"a": roots[roots != nodes], "b": nodes[roots != nodes]})
