"""Geospatial reports on crime, bike supply and station proximity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    min_by,
    struct,
    unix_date,
)

from cityflow.feeds.bikepoints import BIKES_RANGE, SERVICE_AREA
from cityflow.functions.dates import month_start
from cityflow.functions.geo import grid_cell_id, grid_index
from cityflow.models import staging
from cityflow.operators.components import connected_components
from cityflow.operators.proximity import (
    SearchRadius,
    cluster_sites,
    nearest_within_radius,
    sum_within_radius,
)
from cityflow.operators.relational import force_shuffle_join
from cityflow.operators.skew import join_lookup
from cityflow.session import run_concurrently
from cityflow.sources.scratch import materialize

_COORDINATE_COLUMNS = ["lat", "lon"]


def _filter_to_service_area(df: DataFrame) -> DataFrame:
    return df.filter(SERVICE_AREA.holds_position())


def _get_latest_stations(snapshots: DataFrame) -> DataFrame:
    """Return each station's latest coordinates and dock count, breaking ties by lowest value."""
    date_desc_key = -unix_date("snapshot_date")
    latest_state = F.min(struct(date_desc_key, "lat", "lon", "nb_docks")).alias(
        "current"
    )
    stations = (
        _filter_to_service_area(snapshots).groupBy("station_id").agg(latest_state)
    )
    return stations.select(
        "station_id", "current.lat", "current.lon", "current.nb_docks"
    )


def safety_by_zone(
    crime: DataFrame, snapshots: DataFrame, zones_per_degree: int = 200
) -> DataFrame:
    """Aggregate crime by grid zone and month, joined with station counts and mean occupancy."""
    zone_cols = [
        grid_index("lat", zones_per_degree).alias("zone_y"),
        grid_index("lon", zones_per_degree).alias("zone_x"),
    ]
    incident_counts = (
        staging.crime(_filter_to_service_area(crime))
        .filter(col("month_date").isNotNull())
        .groupBy(*zone_cols, "month_date")
        .agg(
            count("*").alias("incident_count"),
            count_if("is_resolved").alias("resolved_count"),
            count_if("is_bicycle_theft").alias("bicycle_theft_count"),
        )
    )
    bike_supply = (
        staging.bikepoints(_filter_to_service_area(snapshots))
        .groupBy(*zone_cols, month_start("snapshot_date").alias("month_date"))
        .agg(
            count_distinct("station_id").alias("total_stations"),
            (avg("occupancy_rate") * 100).alias("avg_occupancy_pct"),
        )
    )
    zone_stats = incident_counts.join(
        bike_supply, ["zone_y", "zone_x", "month_date"], "left"
    )
    return zone_stats.fillna({"total_stations": 0})


def summarize_crime_near_stations(
    snapshots: DataFrame, crime: DataFrame, radius_m: float = 250
) -> DataFrame:
    """Count incidents and bicycle thefts within ``radius_m`` of each station.

    Includes the distance to the nearest bicycle theft within that radius.
    """
    search_radius = SearchRadius(radius_m, SERVICE_AREA)
    crime_locations = (
        staging.crime(_filter_to_service_area(crime))
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(
            count("*").alias("incidents"),
            count_if("is_bicycle_theft").alias("bicycle_thefts"),
        )
    )
    stations, crime_locations = run_concurrently(
        crime.sparkSession,
        materialize,
        [_get_latest_stations(snapshots), crime_locations],
    )
    origins = stations.select(*_COORDINATE_COLUMNS).distinct()
    count_cols = ["incidents", "bicycle_thefts"]
    theft_locations = crime_locations.filter(col("bicycle_thefts") > 0).select(
        *_COORDINATE_COLUMNS
    )
    return (
        stations.join(
            sum_within_radius(origins, crime_locations, search_radius, count_cols),
            _COORDINATE_COLUMNS,
            "left",
        )
        .join(
            nearest_within_radius(origins, theft_locations, search_radius),
            _COORDINATE_COLUMNS,
            "left",
        )
        .fillna(0, count_cols)
        .select(
            "station_id",
            *_COORDINATE_COLUMNS,
            *count_cols,
            col("distance_m").alias("nearest_theft_m"),
        )
    )


def find_rebalancing_candidates(
    snapshots: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Find the nearest donor within ``radius_m`` for each empty station and date.

    A donor is a station that was at least half full on the same date.
    """
    bikes_desc_key = (-col("nb_bikes")).alias("precedence")
    peak_state = F.min(struct(bikes_desc_key, "nb_docks", "lat", "lon", "nb_bikes"))
    station_days = (
        staging.bikepoints(_filter_to_service_area(snapshots))
        .filter(BIKES_RANGE.is_met())
        .groupBy("snapshot_date", "station_id")
        .agg(peak_state.alias("state"))
        .select("snapshot_date", "station_id", "state.*")
    )
    is_empty = col("nb_bikes") == 0
    is_stocked = col("nb_bikes") * 2 >= col("nb_docks")
    station_days = force_shuffle_join(
        materialize(station_days.filter(is_empty | is_stocked))
    )

    join_keys = ["snapshot_date", *_COORDINATE_COLUMNS]
    donor = struct(
        col("station_id").alias("donor_station_id"),
        col("nb_bikes").alias("donor_bikes"),
    )
    donors = (
        station_days.filter(is_stocked)
        .groupBy(*join_keys)
        .agg(F.min(donor).alias("donor"))
    )
    empty_stations = station_days.filter(is_empty).select("station_id", *join_keys)
    origins = empty_stations.select(*join_keys).distinct()
    nearest_donors = nearest_within_radius(
        origins, donors, SearchRadius(radius_m, SERVICE_AREA), on=["snapshot_date"]
    )
    return empty_stations.join(nearest_donors, join_keys, "left").select(
        "snapshot_date", "station_id", "donor.*", "distance_m"
    )


def cluster_stations_by_distance(
    snapshots: DataFrame, radius_m: float = 150
) -> DataFrame:
    """Cluster stations into connected components and count each station's neighbours.

    Two stations are neighbours if they are within ``radius_m`` of each other.
    """
    stations = materialize(_get_latest_stations(staging.bikepoints(snapshots)))
    locations = stations.groupBy(*_COORDINATE_COLUMNS).agg(count("*").alias("stations"))
    cluster_labels = cluster_sites(
        locations, SearchRadius(radius_m, SERVICE_AREA), "stations"
    )
    members = materialize(stations.join(cluster_labels, _COORDINATE_COLUMNS))
    cluster_stats = members.groupBy("group").agg(
        F.min("station_id").alias("cluster_id"),
        count("*").alias("cluster_stations"),
        F.sum("nb_docks").alias("cluster_docks"),
    )
    return join_lookup(
        members, materialize(cluster_stats), ["group"], ["station_id"]
    ).select(
        "station_id",
        "cluster_id",
        "cluster_stations",
        "cluster_docks",
        (col("in_reach") - 1).alias("neighbours"),
    )


def find_theft_hotspots(
    crime: DataFrame, cells_per_degree: int = 1000, min_thefts: int = 10
) -> DataFrame:
    """Find connected regions of grid cells that each have at least ``min_thefts`` bicycle thefts.

    Cells are adjacent if they share a side or a corner (8-connectivity).
    """
    hotspot_cells = materialize(
        staging.crime(_filter_to_service_area(crime))
        .filter("is_bicycle_theft")
        .groupBy(
            grid_index("lat", cells_per_degree).alias("y"),
            grid_index("lon", cells_per_degree).alias("x"),
        )
        .agg(count_distinct("crime_id").alias("thefts"))
        .filter(col("thefts") >= min_thefts)
        .withColumn("node", grid_cell_id(col("y"), col("x")))
    )
    # Self-loops keep isolated cells in the graph. Only four of the eight directions are needed,
    # because the neighbouring cells generate the edges for the other four.
    offsets = [
        grid_cell_id(dy, dx) for dy, dx in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
    ]
    nodes = hotspot_cells.select("node")
    neighbour = explode(array(*(col("node") + offset for offset in offsets)))
    edges = (
        nodes.select("node", neighbour)
        .toDF("a", "b")
        .join(nodes.toDF("b"), "b", "semi")
    )
    regions = hotspot_cells.join(connected_components(edges), "node").groupBy(
        "component"
    )
    return regions.agg(
        F.min("y").alias("anchor_y"),
        min_by("x", "node").alias("anchor_x"),
        count("*").alias("cells"),
        F.sum("thefts").alias("thefts"),
        F.max("thefts").alias("peak_thefts"),
    ).drop("component")
