"""Exact link counts (node degrees) for the vectors within each connected component.

Angles obey the triangle inequality, so most comparisons in a large component can be pruned:

- Vectors within half the threshold angle of the centroid (the component's core) are all linked.
- The rest are partitioned into tiles of nearby vectors, each with a bounding cone. If two cones
  are entirely within or beyond the threshold angle, the link counts follow from the tile sizes.

Only tile pairs that straddle the threshold need pairwise vector comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cityflow.llm.vectors import (
    ANGLE_MARGIN,
    cosines_to_angles,
    compare_by_tiles,
    projection_keys,
    to_normalized_matrices,
)
from cityflow.operators.relational import force_shuffle_join, union_all
from cityflow.operators.skew import join_lookup, salted_join, with_exclusive_running_sum
from cityflow.session import shuffle_partitions
from cityflow.sources.scratch import materialize

_CENTROID_SAMPLE_SIZE = 32
_TILE_KEYS = ["component", "tile"]
_LINK_COUNT_SCHEMA = "id bigint, links bigint"
_CONE_SCHEMA = "component bigint, id bigint, axis array<double>, radius double, rows bigint, in_core boolean"


def count_links(members: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Return each ``id``, its ``component`` and its number of ``links`` at or above the threshold.

    Args:
        members: materialized rows with a unique ``id``, a ``component`` and a non-zero ``vector``.
        threshold: the minimum cosine similarity for a link.
        tile_rows: the maximum number of vectors per tile; a task compares two tiles at a time.
    """
    members = materialize(_with_core_flag(members, threshold))
    counts = count("*").alias("size"), count_if("in_core").alias("core")
    sizes = materialize(members.groupBy("component").agg(*counts))
    members = join_lookup(members, sizes, ["component"], ["id"])
    has_non_core = col("core") < col("size")
    is_large = col("size") > tile_rows

    def count_within_tile(tile: pa.Table) -> pa.Table:
        return _count_links_between_tiles(tile, tile, threshold)

    small_components = members.filter(has_non_core & ~is_large).select(
        "component", "id", "vector"
    )
    links = small_components.groupBy("component").applyInArrow(
        count_within_tile, _LINK_COUNT_SCHEMA
    )
    if not sizes.filter(has_non_core & is_large).isEmpty():
        tiled = assign_tiles(members.filter(has_non_core & is_large), tile_rows)
        pairs = classify_tile_pairs(tiled, threshold, tile_rows)
        pairwise_links = _count_unresolved_links(tiled, pairs, threshold, tile_rows)
        links = union_all(
            [links, _count_guaranteed_links(tiled, pairs), pairwise_links]
        )
    members = members.join(
        links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    total = when(has_non_core, zeroifnull("links")).otherwise(col("size") - 1)
    return members.select("id", "component", total.alias("links"))


def assign_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Add a ``tile`` column that partitions each component into groups of similar vectors."""
    keyed = materialize(members.withColumn("key", projection_keys(passes=1, seed=0)[0]))
    ranked = with_exclusive_running_sum(
        keyed, "place", lit(1), ["component"], ["in_core", "key", "id"]
    )
    return materialize(
        ranked.withColumn("tile", expr(f"place DIV {tile_rows}")).drop("key")
    )


def classify_tile_pairs(
    tiled: DataFrame, threshold: float, cones_at_once: int
) -> DataFrame:
    """Use bounding cones to find each tile's guaranteed links and unresolved tile pairs.

    Each row has a ``tile`` and either a number of ``links`` guaranteed for all of its vectors, or
    an ``other`` tile (``other >= tile``) with which it still needs pairwise comparison.
    """
    max_angle = math.acos(threshold)

    def classify_cones(left: pa.Table, right: pa.Table) -> pa.Table:
        left_axes, right_axes = to_normalized_matrices(left["axis"], right["axis"])
        axis_angles = cosines_to_angles(left_axes @ right_axes.T)
        margin = (
            np.add.outer(left["radius"].to_numpy(), right["radius"].to_numpy())
            + ANGLE_MARGIN
        )
        left_ids = left["id"].to_numpy()
        right_ids = right["id"].to_numpy()
        is_ordered = left_ids[:, None] <= right_ids
        is_distinct = left_ids[:, None] != right_ids
        both_in_core = np.outer(left["in_core"].to_numpy(), right["in_core"].to_numpy())
        fully_linked = is_ordered & (both_in_core | (axis_angles + margin < max_angle))
        left_idx, right_idx = np.nonzero(
            is_ordered & ~fully_linked & (axis_angles - margin <= max_angle)
        )
        left_links = fully_linked @ right["rows"].to_numpy() - (
            fully_linked & ~is_distinct
        ).sum(1)
        links = [left_links, left["rows"].to_numpy() @ (fully_linked & is_distinct)]
        guaranteed = pa.table(
            {
                "tile": np.concatenate([left_ids, right_ids]),
                "links": np.concatenate(links),
            }
        )
        unresolved = pa.table(
            {"tile": left_ids[left_idx], "other": right_ids[right_idx]}
        )
        result = pa.concat_tables([guaranteed, unresolved], promote_options="default")
        component = (left if len(left) else right)["component"][0]
        return result.append_column("component", pa.repeat(component, len(result)))

    cones = materialize(
        tiled.groupBy(_TILE_KEYS).applyInArrow(_compute_bounding_cone, _CONE_SCHEMA)
    )
    blocks = cones.groupBy("component").agg(
        ceil(count("*") / cones_at_once).alias("blocks")
    )
    cones = join_lookup(cones, materialize(blocks), ["component"], ["id"])
    blocks = col("blocks")
    schema = "tile bigint, links bigint, other bigint, component bigint"
    pairs = compare_by_tiles(
        cones, blocks, cones, blocks, classify_cones, schema, within=["component"]
    )
    return materialize(pairs.filter("links > 0 OR other IS NOT NULL"))


def _compute_bounding_cone(tile: pa.Table) -> pa.Table:
    """Compute the cone around a tile's mean direction that contains all of its vectors."""
    [unit_vectors] = to_normalized_matrices(tile["vector"])
    vector_sum = unit_vectors.sum(0)
    norm = np.linalg.norm(vector_sum)
    axis = vector_sum / norm if norm > ANGLE_MARGIN else unit_vectors[0]
    cone = {
        "axis": [axis],
        "radius": [cosines_to_angles(unit_vectors @ axis).max()],
        "rows": [len(tile)],
    }
    cone["in_core"] = [tile["in_core"].to_numpy().all()]
    return pa.table(
        {"component": tile["component"][:1], "id": tile["tile"][:1], **cone}
    )


def _count_guaranteed_links(tiled: DataFrame, pairs: DataFrame) -> DataFrame:
    links_per_tile = (
        pairs.filter("links > 0").groupBy(_TILE_KEYS).agg(F.sum("links").alias("links"))
    )
    return tiled.join(force_shuffle_join(links_per_tile), _TILE_KEYS).select(
        "id", "links"
    )


def _count_unresolved_links(
    tiled: DataFrame, pairs: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Count links pairwise for the tile pairs that the bounding cones could not resolve."""
    # A tile with a wide cone pairs with all others, so salt the join to spread it across tasks.
    num_salts = min(tile_rows, shuffle_partitions(tiled.sparkSession))
    vectors = tiled.select(
        *_TILE_KEYS, "id", "vector", (col("place") % num_salts).alias("strand")
    )
    pairs = pairs.filter("other IS NOT NULL").drop("links")
    pairs = pairs.withColumn("strand", explode(sequence(lit(0), lit(num_salts - 1))))

    def join_vectors(tile_column: str) -> DataFrame:
        tile_vectors = vectors.withColumnRenamed("tile", tile_column)
        replicated = tile_vectors.join(
            force_shuffle_join(pairs), ["component", tile_column, "strand"]
        )
        return replicated.toDF(*replicated.columns)

    def count_pair_links(left: pa.Table, right: pa.Table) -> pa.Table:
        return _count_links_between_tiles(left, right, threshold)

    left, right = (
        join_vectors(column).groupBy(*_TILE_KEYS, "other")
        for column in ("tile", "other")
    )
    return left.cogroup(right).applyInArrow(count_pair_links, _LINK_COUNT_SCHEMA)


def _count_links_between_tiles(
    left: pa.Table, right: pa.Table, threshold: float
) -> pa.Table:
    """Count each vector's links to the opposite tile. Both sides may be the same tile."""
    left_vectors, right_vectors = to_normalized_matrices(
        left["vector"], right["vector"]
    )
    ids = left["id"].to_numpy()
    other_ids = right["id"].to_numpy()
    is_linked = (left_vectors @ right_vectors.T >= threshold) & (
        ids[:, None] != other_ids
    )
    links = is_linked.sum(1)
    if ids.min() != other_ids.min():
        ids = np.concatenate([ids, other_ids])
        links = np.concatenate([links, is_linked.sum(0)])
    return pa.table({"id": ids[links > 0], "links": links[links > 0]})


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Flag members within half the threshold angle of their component's centroid as ``in_core``.

    The centroid doesn't affect the link counts, and a small sample estimates it well enough to
    prune comparisons.
    """

    @arrow_udf("boolean")
    def in_core(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        cosines = np.multiply(*to_normalized_matrices(vectors, centroids)).sum(1)
        return pa.array(
            cosines_to_angles(cosines) < math.acos(threshold) / 2 - ANGLE_MARGIN
        )

    def add_vectors(acc: Column, vector: Column) -> Column:
        return zip_with(acc, vector, lambda a, b: zeroifnull(a) + zeroifnull(b))

    sample_rank = row_number().over(
        Window.partitionBy("component").orderBy(xxhash64("id"))
    )
    sample = members.withColumn("lot", sample_rank).filter(
        col("lot") <= _CENTROID_SAMPLE_SIZE
    )
    centroid = aggregate(
        collect_list("vector"), array().cast("array<double>"), add_vectors
    )
    centroids = materialize(sample.groupBy("component").agg(centroid.alias("centre")))
    members = salted_join(members, centroids, ["component"], ["id"])
    return members.withColumn("in_core", in_core("vector", "centre")).drop("centre")
