"""Tests for top-k search and embedding deduplication against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from cityflow.llm import neighbour_windows, queries
from cityflow.llm.embedding_dedup import (
    required_passes,
    prefix_bits,
    group_similar_vectors,
)
from cityflow.llm.link_counts import count_links, assign_tiles, classify_tile_pairs
from cityflow.llm.top_k import SortedLists, top_k_inner_products
from cityflow.llm.vectors import projection_keys
from cityflow.session import shuffle_partitions
from tests.llm.support import (
    assert_matches_duckdb,
    many_small_tasks,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def embeddings(spark, rows):
    schema = "vec_id bigint, embedding array<double>, label int"
    return with_conflicting_columns(
        create_df(spark, schema, rows), "vector", "score", "rank", "n_links"
    )


def brute_force_top_k(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    hits = []
    for query_id in query_ids:
        candidate_ids = (vec_id for vec_id in quantized if vec_id != query_id)
        scores = sorted(
            (-sum(map(int.__mul__, quantized[query_id], quantized[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("seed", range(30))
def test_threshold_algorithm_is_exact_with_ties(seed):
    rng = np.random.default_rng(seed)
    shapes = (200, 1 + seed % 4), (1 + seed % 3, 1 + seed % 4)
    vectors, query_vectors = (rng.integers(-2, 3, shape) * 1.0 for shape in shapes)
    _, top_indices = SortedLists(vectors).best(
        query_vectors, 5, np.full(len(query_vectors), -1)
    )
    assert (
        top_indices == np.argsort(-query_vectors @ vectors.T, kind="stable")[:, :5]
    ).all()


def test_threshold_algorithm_stops_early_for_sparse_query():
    vectors = np.floor(256 * np.random.default_rng(0).normal(size=(20_000, 16)))
    index = SortedLists(vectors)
    query = np.array([[300.0, -200.0, *[0] * 14]])
    _, top_indices = index.best(query, 5, np.array([-1]))
    assert (top_indices == np.argsort(-query @ vectors.T, kind="stable")[:, :5]).all()
    assert index.scores_computed < 2_000


def test_top_k_handles_edge_case_vectors_across_tiles(spark):
    rng = np.random.default_rng(1)
    valid_vectors = [*rng.normal(size=(60, 3)).tolist(), *[[0.5, 0.5, 0.5]] * 30]
    valid_vectors = dict(
        enumerate(
            [[0.0] * 3, [], [-0.001], [3e6, 1.0, 1.0, 2.0], [3e6, 0.01], *valid_vectors]
        )
    )
    rows = [
        *valid_vectors.items(),
        (7, valid_vectors[7]),
        (None, [9.0] * 3),
        *enumerate(INVALID_VECTORS, 1_000),
    ]
    vectors_df = embeddings(spark, rows)
    with many_small_tasks(spark):
        actual = collect_sorted_rows(
            top_k_inner_products(vectors_df, vectors_df, 5, tile_rows=25)
        )
    assert actual == brute_force_top_k(valid_vectors, valid_vectors, 5)


def test_top_k_handles_few_or_no_candidates(spark):
    vectors_df = embeddings(spark, [(0, [1.0]), (1, [-1.0])])
    actual = collect_sorted_rows(top_k_inner_products(vectors_df, vectors_df, 5))
    assert actual == [(0, 1, 1, -65536), (1, 1, 0, -65536)]
    assert (
        top_k_inner_products(vectors_df, vectors_df, 5, skip_own_id=False).count() == 4
    )
    assert top_k_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []


def test_nearest_vectors_match_sql_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_df = queries.nearest_vectors(spark, str(data_dir))
    assert_matches_duckdb(
        result_df, queries.NEAREST_VECTORS_SQL, data_dir, "embeddings"
    )


def test_components_and_link_counts_match_brute_force_when_clusters_exceed_window(
    spark,
):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(300, 24))
    clusters = [
        rng.normal(*mean_and_std, (150, 24))
        for mean_and_std in zip(base_vectors, (0.05, 0.25))
    ]
    vectors = np.vstack(
        [base_vectors, base_vectors[:200] + rng.normal(0, 0.35, (200, 24)), *clusters]
    )
    labels = (rng.random(len(vectors)) < 0.15) * 1
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = brute_force_components(
        range(len(unit_vectors)), lambda a, b: adjacency[a, b]
    )

    vectors_df = embeddings(
        spark, list(zip(components, vectors.tolist(), labels.tolist()))
    )
    with many_small_tasks(spark):
        actual = group_similar_vectors(
            vectors_df, 0.93, label_column="label", window=16, tile_rows=40
        )
        actual = collect_sorted_rows(actual)
    assert actual == [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]
    assert 50 < adjacency[2:200].sum() < 198


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(
    rng, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each unit vector, generate a random unit vector with the given cosine similarity."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * unit_vectors).sum(1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def generate_vector_cluster(rng, size: int, mean_cosine: float) -> np.ndarray:
    """Generate 64-dimensional unit vectors clustered around a random direction."""
    direction = unit(rng.normal(size=(1, 64)))
    return generate_vectors_at_cosine(
        rng, direction.repeat(size, 0), math.sqrt(mean_cosine)
    )


def compute_component_ids(spark, vectors: np.ndarray, **options) -> np.ndarray:
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    components_df = group_similar_vectors(spark.createDataFrame(table), 0.93, **options)
    return components_df.toArrow().sort_by("vec_id")["component_id"].to_numpy()


def test_meets_recall_target_for_large_cluster_within_one_label(spark):
    rng = np.random.default_rng(6)
    vectors = generate_vector_cluster(rng, 27_000, 0.8)
    component_ids = compute_component_ids(
        spark,
        np.vstack([vectors, generate_vectors_at_cosine(rng, vectors[:3_000], 0.935)]),
    )
    assert (component_ids[:3_000] == component_ids[-3_000:]).mean() >= 0.999


def test_finds_similar_pairs_with_shared_hash_prefix_in_and_near_dense_clusters(spark):
    rng = np.random.default_rng(7)
    dense_cluster = generate_vector_cluster(rng, 200, 0.87)
    near_duplicates = generate_vector_cluster(rng, 200, 0.97)
    neighbours = generate_vectors_at_cosine(
        rng, np.vstack([dense_cluster[:50], near_duplicates[:50]]), 0.935
    )
    unit_vectors = np.vstack(
        [
            dense_cluster,
            near_duplicates,
            neighbours,
            generate_vector_cluster(rng, 1_500, 0),
        ]
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    expected = brute_force_components(
        range(len(unit_vectors)), lambda a, b: adjacency[a, b]
    )
    component_ids = compute_component_ids(spark, unit_vectors, window=4, tile_rows=40)
    assert all(
        expected[component_id] == expected[vec_id]
        for vec_id, component_id in enumerate(component_ids)
    )

    keys = projection_keys(required_passes(len(unit_vectors), 4, 0.93, 0.999), seed=0)
    keys_df = spark.createDataFrame(pa.table({"vector": list(unit_vectors)})).select(
        keys
    )
    prefixes = np.array(keys_df.toArrow()[0].to_pylist()) >> 64 - prefix_bits(
        len(unit_vectors), 4
    )
    a, b = np.nonzero(np.triu(adjacency, 1))
    has_shared_prefix = (prefixes[a] == prefixes[b]).any(1)
    assert has_shared_prefix.mean() >= 0.999
    assert (component_ids[a] == component_ids[b])[has_shared_prefix].all()


def test_pairs_near_threshold_are_verified_at_full_precision(spark):
    rng, rows = np.random.default_rng(4), []
    for pair_id in range(200):
        first, orthogonal = np.linalg.qr(rng.normal(size=(24, 2)))[0].T
        cosine = 0.93 + (1e-9 if pair_id % 2 else -1e-9)
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_id, first.tolist(), pair_id),
            (2 * pair_id + 1, second.tolist(), pair_id),
        ]
    with many_small_tasks(spark):
        result_df = group_similar_vectors(
            embeddings(spark, rows), 0.93, label_column="label", window=2
        )
        assert collect_sorted_rows(result_df, "vec_id", "n_links") == [
            (vec_id, pair_id % 2) for vec_id, _, pair_id in rows
        ]


def test_windows_span_partitions_and_fetch_only_boundary_vectors(spark, monkeypatch):
    directions = np.random.default_rng(5).normal(size=(333, 24)).tolist()
    rows = [
        (vec_id, str(vec_id // 3), directions[vec_id // 3]) for vec_id in range(999)
    ]
    vectors_df = create_df(spark, "id bigint, label string, vector array<double>", rows)
    fetched_counts = []
    original_in_blocks = neighbour_windows._in_blocks

    def spy_in_blocks(unresolved_df, window):
        fetched_counts.append(unresolved_df.count())
        return original_in_blocks(unresolved_df, window)

    monkeypatch.setattr(neighbour_windows, "_in_blocks", spy_in_blocks)
    with many_small_tasks(spark):
        edges_df = neighbour_windows.find_window_edges(
            vectors_df, 0.93, window=1, passes=1, seed=0
        )
        edges = set(collect_sorted_rows(edges_df))
    components = brute_force_components(range(999), lambda a, b: (a, b) in edges)
    assert components == {vec_id: vec_id - vec_id % 3 for vec_id in range(999)}
    assert 2 < fetched_counts[0] <= 2 * shuffle_partitions(spark)


def make_unit_circle_vectors(degrees: np.ndarray) -> np.ndarray:
    return np.column_stack([np.cos(np.radians(degrees)), np.sin(np.radians(degrees))])


def create_single_component_df(spark, vectors: np.ndarray):
    rows = [
        (vec_id, 0, vector, False) for vec_id, vector in enumerate(vectors.tolist())
    ]
    return create_df(
        spark,
        "id bigint, component bigint, vector array<double>, in_core boolean",
        rows,
    )


def test_counts_links_of_duplicate_clusters_without_pairwise_comparison(spark):
    # Adjacent clusters are linked but the outer two are not, and a core holds at most one cluster.
    members_df = create_single_component_df(
        spark, make_unit_circle_vectors(np.tile([0, 20, 40], 200))
    )
    tile_pairs_df = classify_tile_pairs(
        assign_tiles(members_df, 20), 0.93, cones_at_once=8
    )
    assert tile_pairs_df.filter("other IS NOT NULL").isEmpty()
    link_counts = sorted(
        total for _, total in tile_pairs_df.groupBy("tile").sum("links").collect()
    )
    assert link_counts == [399] * 20 + [599] * 10


def test_link_counts_match_brute_force_on_unit_circle_with_duplicates(spark):
    degrees = [
        *np.random.default_rng(3).uniform(0, 360, 300),
        *[10] * 95,
        *[25] * 70,
        *[190] * 45,
    ]
    unit_vectors = make_unit_circle_vectors(np.array(degrees))
    actual = collect_sorted_rows(
        count_links(
            create_single_component_df(spark, unit_vectors).drop("in_core"),
            0.93,
            tile_rows=16,
        )
    )
    assert actual == [
        (vec_id, 0, n - 1)
        for vec_id, n in enumerate((unit_vectors @ unit_vectors.T >= 0.93).sum(1))
    ]


def test_invalid_zero_and_unlabelled_vectors_have_no_links(spark):
    singletons = [(vector, 1) for vector in [*INVALID_VECTORS, [], [0.0, 0.0]] * 2] + [
        ([1.0, 1.0], None)
    ] * 2
    rows = [(vec_id, *row) for vec_id, row in enumerate(singletons)]
    rows += [
        (50, [1e200, 1e200], 1),
        *[(51, [1e-200, 1e-200, 0.0], 1)] * 2,
        (52, [1.0, 1.0], 2),
    ]
    vectors_df = embeddings(spark, [*rows, (None, [1.0, 1.0], 1)])
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))]
    expected += [(50, 1, 50, True), (51, 1, 50, False), (52, 0, 52, True)]
    assert (
        collect_sorted_rows(
            group_similar_vectors(vectors_df, 0.93, label_column="label")
        )
        == expected
    )
    assert group_similar_vectors(vectors_df.limit(0), 0.93).collect() == []


def test_required_passes_increase_with_vector_count_at_fixed_recall():
    pass_counts = [
        required_passes(num_vectors, 512, 0.93, 0.999)
        for num_vectors in (500, 5_000, 5_000_000)
    ]
    assert 1 == pass_counts[0] < pass_counts[1] < pass_counts[2] < 50
