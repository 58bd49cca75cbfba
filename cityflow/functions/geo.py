"""Geospatial helpers: bounding boxes, great-circle distances and grid cells."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, floor, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box in degrees. It must not include a pole or cross the antimeridian."""

    south: float
    north: float
    west: float
    east: float

    def holds_position(self) -> Column:
        """Return whether a row's ``lat`` and ``lon`` are within the bounds, inclusive."""
        return col("lat").between(self.south, self.north) & col("lon").between(
            self.west, self.east
        )

    @property
    def narrowest_degree_m(self) -> float:
        """Metres per degree of longitude at the edge nearest a pole."""
        return METRES_PER_DEGREE * math.cos(math.radians(max(-self.south, self.north)))

    @property
    def widest_degree_m(self) -> float:
        """Metres per degree of longitude at the latitude nearest the equator."""
        return METRES_PER_DEGREE * math.cos(
            math.radians(max(self.south, -self.north, 0.0))
        )


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_M * asin(sqrt(haversine))


def grid_index(column: str, cells_per_degree: float) -> Column:
    """Return the grid row or column index of a coordinate, counted from zero degrees."""
    return floor(col(column) * cells_per_degree)


def grid_cell_id(y: Column | int, x: Column | int) -> Column | int:
    """Pack grid indices into a bigint ID. IDs sort like ``(y, x)`` and add component-wise."""
    return y * 2**32 + x
