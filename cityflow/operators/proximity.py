"""Exact distance queries between two point sets, without enumerating all neighbouring pairs.

A hierarchical grid divides the area into cells as wide as the search radius, each cell into 8 x 8
tiles, and each tile into 8 x 8 subtiles. Each *origin* (query point) is first compared with the
tiles in its nine surrounding cells, where a tile aggregates all *sites* (target points) in it.
Tiles entirely inside or outside the radius are resolved immediately, and only the rest are
expanded. A join key therefore matches at most 64 tiles, or the sites of one subtile, and a dense
cluster of any size is counted in one step.

Origins and sites must have ``lat`` and ``lon`` columns and one row per position, so aggregate
duplicate positions first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, struct, when

from cityflow.functions.geo import (
    METRES_PER_DEGREE,
    BoundingBox,
    grid_cell_id,
    distance_m,
    grid_index,
)
from cityflow.operators.components import connected_components
from cityflow.operators.relational import union_all
from cityflow.sources.scratch import materialize

# Number of times the tile side length is halved at each level.
_HALVINGS_PER_LEVEL = 3
_TILE_LEVELS = 2

# Pad cells and tiles slightly so that rounding errors can't exclude a site.
_MARGIN = 1.001
_TOLERANCE_M = 1e-6


@dataclass(frozen=True)
class SearchRadius:
    """An inclusive search radius and the bounding box that contains all positions."""

    radius_m: float
    area: BoundingBox

    def tile_of(self, lat: str, lon: str, halvings: int = 0) -> Column:
        """Return a position's cell ID, or its tile ID with the cell side halved ``halvings`` times."""
        side_m = self.radius_m * _MARGIN / 2**halvings
        return grid_cell_id(
            grid_index(lat, METRES_PER_DEGREE / side_m),
            grid_index(lon, self.area.narrowest_degree_m / side_m),
        )


def sum_within_radius(
    origins: DataFrame, sites: DataFrame, radius: SearchRadius, counts: Sequence[str]
) -> DataFrame:
    """Sum ``counts`` over the sites within each origin's radius, omitting origins with no match."""
    matches = _join_within_radius(origins, sites, radius, counts)
    return matches.groupBy("lat", "lon").agg(
        *(F.sum(name).alias(name) for name in counts)
    )


def nearest_within_radius(
    origins: DataFrame, sites: DataFrame, radius: SearchRadius, on: Sequence[str] = ()
) -> DataFrame:
    """Find each origin's nearest site within the radius that matches the ``on`` columns, if any.

    The result includes ``distance_m`` and the remaining site columns, which also break ties.
    """
    origin_key = [*on, "lat", "lon"]
    attribute_cols = [name for name in sites.columns if name not in origin_key]
    distance = _distance_to_site()
    lower_bound = col("distance_m") - col("spread_m")
    upper_bound = col("distance_m") + col("spread_m")

    def join_level(candidates: DataFrame, level_df: DataFrame) -> DataFrame:
        pairs = candidates.join(level_df, [*on, "parent"]).withColumn(
            "distance_m", distance
        )
        return pairs.filter(lower_bound <= radius.radius_m)

    *tile_levels, leaf_sites = _build_tile_levels(sites, radius, on, counts=())
    candidates = _with_neighbor_cells(origins.select(*origin_key), radius)
    for tiles in tile_levels:
        candidates = (
            join_level(candidates, tiles)
            .withColumn(
                "best", F.min(upper_bound).over(Window.partitionBy(*origin_key))
            )
            .filter(lower_bound <= col("best"))
            .select(*origin_key, col("tile").alias("parent"))
        )
    nearest = F.min(struct("distance_m", *attribute_cols)).alias("nearest")
    return (
        join_level(candidates, leaf_sites)
        .groupBy(*origin_key)
        .agg(nearest)
        .select(*origin_key, "nearest.*")
    )


def cluster_sites(sites: DataFrame, radius: SearchRadius, count_col: str) -> DataFrame:
    """Cluster sites by single linkage, connecting any two within the radius of each other.

    Returns each position with its cluster ID (``group``) and the sum of ``count_col`` over all
    sites within the radius, including itself (``in_reach``). All sites in a cell quadrant are within
    the radius of each other, so quadrants serve as graph nodes and the area bounds the graph size.
    """
    distortion = radius.area.widest_degree_m / radius.area.narrowest_degree_m
    if math.hypot(1, distortion) * _MARGIN > 2:
        raise ValueError("The area spans too many degrees of latitude for one grid.")
    matches = _join_within_radius(
        sites.select("lat", "lon"), sites, radius, [count_col]
    ).withColumns(
        {
            "a": radius.tile_of("lat", "lon", 1),
            "b": radius.tile_of("site_lat", "site_lon", 1),
        }
    )
    edges = materialize(
        matches.groupBy("lat", "lon", "a", "b").agg(F.sum(count_col).alias(count_col))
    )
    clusters = connected_components(edges.select("a", "b")).toDF("a", "group")
    positions = edges.groupBy("lat", "lon", "a").agg(F.sum(count_col).alias("in_reach"))
    return positions.join(clusters, "a").drop("a")


def _join_within_radius(
    origins: DataFrame, sites: DataFrame, radius: SearchRadius, counts: Sequence[str]
) -> DataFrame:
    """Join each origin to tiles and individual sites covering exactly the sites within its radius."""
    slack_m = radius.radius_m - _distance_to_site()
    candidates = _with_neighbor_cells(origins.select("lat", "lon"), radius)
    columns = ["lat", "lon", "site_lat", "site_lon", *counts]
    *tile_levels, leaf_sites = _build_tile_levels(sites, radius, (), counts)
    contained_tiles = []
    for tiles in tile_levels:
        pairs = candidates.join(tiles, "parent").filter(slack_m >= -col("spread_m"))
        is_contained = (slack_m >= col("spread_m")).alias("is_whole")
        pairs = materialize(pairs.select(*columns, "tile", is_contained))
        contained_tiles.append(pairs.filter("is_whole").select(columns))
        candidates = pairs.filter("NOT is_whole").select(
            "lat", "lon", col("tile").alias("parent")
        )
    boundary_sites = candidates.join(leaf_sites, "parent").filter(slack_m >= 0)
    return union_all([*contained_tiles, boundary_sites.select(columns)])


def _with_neighbor_cells(origins: DataFrame, radius: SearchRadius) -> DataFrame:
    offsets = [grid_cell_id(y, x) for y in (-1, 0, 1) for x in (-1, 0, 1)]
    exploded = origins.withColumn("parent", explode(lit(offsets)))
    return exploded.withColumn("parent", radius.tile_of("lat", "lon") + col("parent"))


def _build_tile_levels(
    sites: DataFrame, radius: SearchRadius, on: Sequence[str], counts: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the grid levels from coarsest to finest: tiles, subtiles, then individual sites.

    Each row represents sites within ``spread_m`` of its centre and references its ``parent`` tile.
    """
    centre = col("site_lat"), col("site_lon")
    corner_distances = (
        distance_m(*centre, col(edge), col("west")) for edge in ("south", "north")
    )
    bounding_radius = when(
        col("sites") > 1, greatest(*corner_distances) * _MARGIN + _TOLERANCE_M
    ).otherwise(0.0)
    aggregations = [
        count("*").alias("sites"),
        F.min("lat").alias("south"),
        F.max("lat").alias("north"),
        F.min("lon").alias("west"),
        ((F.min("lat") + F.max("lat")) / 2).alias("site_lat"),
        ((F.min("lon") + F.max("lon")) / 2).alias("site_lon"),
        *(F.sum(name).alias(name) for name in counts),
    ]

    parent = radius.tile_of("lat", "lon")
    for level in range(1, _TILE_LEVELS + 1):
        tile = radius.tile_of("lat", "lon", level * _HALVINGS_PER_LEVEL)
        tiles = sites.groupBy(*on, parent.alias("parent"), tile.alias("tile")).agg(
            *aggregations
        )
        yield tiles.withColumn("spread_m", bounding_radius)
        parent = tile
    leaf_sites = sites.withColumns(
        {"parent": parent, "tile": parent, "spread_m": lit(0.0)}
    )
    yield leaf_sites.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"})


def _distance_to_site() -> Column:
    return distance_m(col("lat"), col("lon"), col("site_lat"), col("site_lon"))
