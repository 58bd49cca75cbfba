"""Test generic operators against brute-force results on random data with skew, ties and nulls."""

from __future__ import annotations

import math
import random
import re
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from cityflow.analytics.places import cluster_stations_by_distance
from cityflow.functions.geo import EARTH_RADIUS_M, BoundingBox
from cityflow.operators import proximity, quality, series, skew
from cityflow.operators.components import connected_components
from cityflow.operators.median import exact_median
from cityflow.operators.ranking import with_rank_and_total
from cityflow.operators.throttle import throttle
from cityflow.session import session_defaults
from cityflow.sources.catalog import RAW_BIKEPOINTS
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    create_df_from_spec,
)

START = at("2026-01-01")
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)
SEARCH_RADIUS = proximity.SearchRadius(
    150, BoundingBox(south=51, north=52, west=-1, east=0.5)
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def rng():
    return random.Random(20260308)


def reference_connected_components(edges):
    """Map each node to the smallest node in its component using depth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack.extend(neighbours[node])
    return labels


def reference_distance_metres(a, b):
    """Compute great-circle distance from chord length, independently of the library's formula."""

    def to_unit_vector(position):
        lat, lon = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)
    )


def generate_positions(rng, count):
    """Generate positions on both sides of the prime meridian, from metres to kilometres apart."""
    spreads = rng.choices([0.02, 0.002, 0.00003], k=count)
    return [
        (51.97 + rng.uniform(-spread, spread), rng.uniform(-spread, spread))
        for spread in spreads
    ]


def test_sum_within_radius(spark, rng):
    origins = generate_positions(rng, 300)
    sites = [
        (*position, rng.randint(1, 9)) for position in generate_positions(rng, 900)
    ]
    totals_df = proximity.sum_within_radius(
        create_df(spark, "lat double, lon double", origins),
        create_df(spark, "lat double, lon double, weight bigint", sites),
        SEARCH_RADIUS,
        ["weight"],
    )
    sums = {
        a: sum(
            site[2] for site in sites if reference_distance_metres(a, site[:2]) <= 150
        )
        for a in origins
    }
    expected = [(*origin, total) for origin, total in sums.items() if total]
    assert sorted(collect_sorted_rows(totals_df)) == sorted(expected)


def test_nearest_within_radius(spark, rng):
    origins = [
        (rng.randrange(2), *position) for position in generate_positions(rng, 300)
    ]
    sites = [
        (rng.randrange(2), *position, site_id)
        for site_id, position in enumerate(generate_positions(rng, 900))
    ]
    origins.append((0, 51.2, 0.0))
    sites += [(0, 51.2, 0.001, 2000), (0, 51.2, -0.001, 2001)]
    nearest_df = proximity.nearest_within_radius(
        create_df(spark, "day int, lat double, lon double", origins),
        create_df(spark, "day int, lat double, lon double, name int", sites),
        SEARCH_RADIUS,
        on=["day"],
    )
    nearest_sites = {
        a: min(
            (reference_distance_metres(a[1:], b[1:3]), b[3])
            for b in sites
            if b[0] == a[0]
        )
        for a in origins
    }
    expected = [
        (*origin, *nearest)
        for origin, nearest in nearest_sites.items()
        if nearest[0] <= 150
    ]
    assert sorted(collect_sorted_rows(nearest_df)) == [
        pytest.approx(row, abs=1e-6) for row in sorted(expected)
    ]


def test_cluster_sites(spark, rng):
    sites = generate_positions(rng, 600)
    clusters_df = proximity.cluster_sites(
        create_df(
            spark, "lat double, lon double, size bigint", [(*site, 1) for site in sites]
        ),
        SEARCH_RADIUS,
        "size",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(clusters_df, "lat", "lon", "group", "in_reach")
    }
    neighbours = {
        a: [b for b in sites if reference_distance_metres(a, b) <= 150] for a in sites
    }
    labels = reference_connected_components(
        (a, b) for a in sites for b in neighbours[a]
    )
    assert [actual[site][1] for site in sites] == [
        len(neighbours[site]) for site in sites
    ]
    label_pairs = {(actual[site][0], labels[site]) for site in sites}
    assert (
        len(label_pairs)
        == len(set(labels.values()))
        == len({group for group, _ in label_pairs})
        > 20
    )


def test_connected_components_across_arrow_batches(spark, rng):
    chain = rng.sample(range(-3000, 3000), 3000)
    star = [(9000, leaf) for leaf in range(8000, 8500)]
    random_edges = [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(600)
    ]
    edges = [*pairwise(chain), *star, *star, *random_edges, (7000, 7000)]
    with session_defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        components_df = connected_components(
            create_df(spark, "a bigint, b bigint", edges)
        )
    assert collect_sorted_rows(components_df) == sorted(
        reference_connected_components(edges).items()
    )


def test_exact_median(spark, rng):
    groups = {
        size: [rng.randint(-300, 300) for _ in range(size)]
        for size in (1, 2, 3, 50, 501)
    }
    groups |= {-1: [7] * 40, -2: [9, 10], -3: [0, 5, 5, 6, 6, 1000]}
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = create_df(spark, "name int, value bigint", [*rows, (0, None)])
    medians_df = exact_median(df, ["name"], "value", bucket_width=10)
    assert dict(collect_sorted_rows(medians_df)) == {
        name: statistics.median(groups[name]) for name in groups
    }


def test_rank_and_total_assigns_equal_rank_to_ties(spark, rng):
    rows = [(rng.randrange(3), rng.randrange(12)) for _ in range(200)]
    ranked_df = with_rank_and_total(
        create_df(spark, "team int, score bigint", rows), ["team"], "score"
    )
    scores = {
        team: [score for other, score in rows if other == team] for team in range(3)
    }
    assert collect_sorted_rows(ranked_df) == sorted(
        (
            team,
            score,
            1 + sum(other > score for other in scores[team]),
            sum(scores[team]),
        )
        for team, score in rows
    )


def test_runs_and_gaps(spark, rng):
    steps = sorted(
        {*rng.sample(range(-200, 200), 300), *range(256, 448), 511, 513, 5000}
    )
    steps_df = create_df(
        spark, "name string, step bigint", [("a", step) for step in steps]
    )
    gap_bounds = [(low, high) for low, high in pairwise(steps) if high > low + 1]

    gaps_df = series.find_gaps(steps_df.union(steps_df), ["name"], "step")
    assert collect_sorted_rows(gaps_df) == [
        ("a", low + 1, high - 1, high - low - 1) for low, high in gap_bounds
    ]

    run_bounds = [steps[0], *(step for pair in gap_bounds for step in pair), steps[-1]]
    expected_runs = [
        ("a", first, last, last - first + 1)
        for first, last in zip(run_bounds[::2], run_bounds[1::2])
    ]
    assert collect_sorted_rows(series.runs(steps_df, ["name"], "step")) == expected_runs


def test_trailing_window_excludes_lower_bound(spark, rng):
    times = (
        START + rng.randrange(400) * HOUR + rng.randrange(2) * MICROSECOND
        for _ in range(500)
    )
    levels = {time: rng.uniform(-5, 5) for time in times}
    readings = [(1, *reading) for reading in levels.items()]
    df = create_df(spark, "name int, time timestamp, level double", readings)
    expected = []
    for time in sorted(levels):
        window = [
            level for other, level in levels.items() if time - 3 * HOUR < other <= time
        ]
        expected.append((time, len(window), statistics.mean(window), max(window)))
    stats_df = series.with_trailing_stats(df, ["name"], "time", "level", 3 * HOUR)
    assert_same_rows(
        collect_sorted_rows(stats_df, "time", "count", "mean", "max"), expected
    )


def test_salted_join_spreads_hot_key_across_partitions_and_preserves_rows(spark):
    rows = [(None if row_id % 2 else row_id % 100, row_id) for row_id in range(2_000)]
    names = {None: "hot", 2: "cold", 7: "unused"}
    skewed_df = create_df(spark, "key int, id int", rows)
    lookup_df = create_df(spark, "key int, name string", names.items())
    with session_defaults(spark, NO_COALESCE_CONF):
        joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
        actual = collect_sorted_rows(
            joined_df.selectExpr("id", "name", "spark_partition_id()")
        )
    assert [row[:2] for row in actual] == [
        (row_id, names.get(key)) for key, row_id in rows
    ]
    assert len({partition_id for _, name, partition_id in actual if name == "hot"}) > 1


def test_exclusive_running_sum_across_range_partitions(spark, rng):
    rows = [
        (row_id, rng.choice([None, "a", "a", "b"]), rng.randrange(5))
        for row_id in range(500)
    ]
    df = create_df(
        spark, "id int, name string, size bigint", rng.sample(rows, len(rows))
    )
    with session_defaults(spark, NO_COALESCE_CONF):
        actual = collect_sorted_rows(
            skew.with_exclusive_running_sum(df, "before", col("size"), ["name"], ["id"])
        )
    prefix_sums = (
        sum(size for _, name, size in rows[: row[0]] if name == row[1]) for row in rows
    )
    assert actual == [(*row, total) for row, total in zip(rows, prefix_sums)]


def test_single_large_station_cluster_uses_salted_shuffles(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 0)
    stations = [
        {"station_id": f"{i:03}", "lat": 51.2 + i / 1_000, "lon": 0.0, "nb_docks": 2}
        for i in range(300)
    ]
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clusters_df = cluster_stations_by_distance(
            create_df_from_spec(spark, RAW_BIKEPOINTS, stations)
        )
        shuffles = re.findall(
            "Exchange hashpartitioning.*", get_physical_plan(clusters_df)
        )
        actual = collect_sorted_rows(
            clusters_df, "cluster_id", "cluster_stations", "cluster_docks"
        )
    assert shuffles and all("_salt" in shuffle for shuffle in shuffles)
    assert actual == [("000", 300, 600)] * 300


@pytest.mark.parametrize(
    "quiet", [timedelta(seconds=3), timedelta(seconds=0.35)], ids=str
)
def test_throttle(spark, rng, quiet):
    names = rng.choices(["dense", "sparse", None], weights=[30, 1, 3], k=2000)
    times = (START + timedelta(milliseconds=10 * rng.randrange(9000)) for _ in names)
    events = sorted(zip(times, range(len(names)), names))
    last_sent = {}
    suppressed = defaultdict(int)
    expected = []
    for time, event_id, name in events:
        if name in last_sent and time < last_sent[name] + quiet:
            suppressed[name] += 1
        else:
            expected.append((time, event_id, name, suppressed.pop(name, 0)))
            last_sent[name] = time
    df = create_df(spark, "time timestamp, number bigint, name string", events)
    assert_same_rows(
        collect_sorted_rows(throttle(df, ["name"], "time", "number", quiet)), expected
    )


def test_quality_checks_treat_nan_as_out_of_range_and_null_keys_as_equal(spark):
    df = create_df(
        spark, "site int, level double", [(1, None), (1, None), (2, math.nan), (3, 5.0)]
    )
    rules = [quality.NotNull("level"), quality.InRange("level", 0, 5)]
    assert collect_sorted_rows(quality.count_violations(df, rules)) == [
        ("null", "level", 2, 4),
        ("range", "level", 1, 4),
    ]
    duplicates_df = quality.count_duplicate_keys(df, ["site", "level"])
    assert collect_sorted_rows(duplicates_df) == [("duplicate_key", "*", 1, 4)]
