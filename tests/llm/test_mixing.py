"""Tests for source quotas, min-cost flow (checked by brute force) and document sampling."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from cityflow.llm import queries
from cityflow.llm.mixing import mix_sources, repeating_weights
from cityflow.llm.quotas import (
    COST_STEPS_PER_EPOCH,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    many_small_tasks,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def run_mix_sources(spark, rows, weights, partitions=2, **options):
    docs_df = create_df(
        spark, "doc_id bigint, sources array<string>, size bigint", rows
    )
    docs_df = with_conflicting_columns(docs_df, "drawn_for", "source").repartition(
        partitions
    )
    return mix_sources(docs_df, col("sources"), col("size"), weights, **options)


def test_excess_is_redistributed_until_all_shares_are_within_caps():
    shares = allocate_capped_shares(
        120, {"a": 3, "b": 1, None: 2}, {"a": 10, "b": 500, None: 60, "c": 9}
    )
    assert shares == {"a": 10, "b": 50, None: 60, "c": 0}
    assert allocate_capped_shares(100, {"a": 1, "b": 1}, {"a": 0, "b": 30}) == {
        "a": 0,
        "b": 30,
    }


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3
    )
    sizes = {pattern: rng.randint(1, 3) for pattern in patterns}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]
    quotas = {source: rng.randint(0, 4) for _, source in arcs}

    def score_flow(amounts) -> tuple[int, int]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if inflow - Counter(quotas) or any(
            outflow[key] > 2 * sizes[key] for key in sizes
        ):
            return -1, 0
        flow_units = (
            (key, unit) for key in sizes for unit in range(1, outflow[key] + 1)
        )
        return outflow.total(), sum(
            -unit * COST_STEPS_PER_EPOCH // sizes[key] for key, unit in flow_units
        )

    flow = solve_min_cost_flow(sizes, quotas, max_epochs=2)
    best_score = max(
        map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert score_flow([flow[arc] for arc in arcs]) == best_score


def test_shared_documents_are_assigned_to_avoid_upsampling(spark):
    memberships = (
        [["web"]] * 600
        + [["web", "law"], ["law", "web", "law"]] * 150
        + [["law"]] * 100
    )
    rows = [(doc_id, sources, 10) for doc_id, sources in enumerate(memberships)]
    mix = run_mix_sources(spark, rows, {"web": 1, "law": 1}, volume=0.8)
    assert collect_sorted_rows(mix.sources) == [
        ("law", 4_000, 4_000.0, 4_000),
        ("web", 9_000, 4_000.0, 4_000),
    ]
    assignments = collect_sorted_rows(mix.documents(), "doc_id", "drawn_for")
    assert [sources for _, sources in assignments[600:]] == [["law"]] * 400
    assert Counter(tuple(sources) for _, sources in assignments[:600]) == {
        ("web",): 400,
        (): 200,
    }
    with many_small_tasks(spark):
        repartitioned_mix = run_mix_sources(
            spark, rows[::-1], {"web": 1, "law": 1}, partitions=7, volume=0.8
        )
        assert (
            collect_sorted_rows(repartitioned_mix.documents(), "doc_id", "drawn_for")
            == assignments
        )
    reseeded_mix = run_mix_sources(
        spark, rows, {"web": 1, "law": 1}, volume=0.8, seed=1
    )
    assert (
        collect_sorted_rows(reseeded_mix.documents(), "doc_id", "drawn_for")
        != assignments
    )


def test_handles_nulls_duplicates_and_empty_sources(spark):
    rows = [
        (1, None, 5),
        (2, [], 5),
        (None, [None], 5),
        *[(3, ["a"], 5)] * 2,
        (4, ["b"], None),
    ]
    mix = run_mix_sources(spark, rows, repeating_weights(1), volume=3, max_epochs=2)
    assert collect_sorted_rows(mix.sources) == [
        ("a", 10, 20.0, 20),
        ("b", 0, 0.0, 0),
        (None, 15, 30.0, 30),
    ]
    assert Counter(row.doc_id for row in mix.copies().collect()) == {
        1: 2,
        2: 2,
        None: 2,
        3: 4,
    }
    assert_preserves_conflicting_columns(mix.copies())
    assert run_mix_sources(spark, [], {}).copies().collect() == []
    with pytest.raises(ValueError, match="combinations of sources"):
        run_mix_sources(spark, rows, {}, max_patterns=2)


def test_sample_source_totals_are_within_half_a_document_of_target(spark, data_root):
    data_dir = data_root / "sf0.01"
    mix_pdf = queries.source_mix(spark, str(data_dir)).toPandas()
    docs = read_sample_rows(data_dir, "documents")
    sizes = {row["doc_id"]: len(row["text"].encode().split()) for row in docs}
    assert dict(zip(mix_pdf["doc_id"], mix_pdf["size"])) == sizes
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()
    aggregations = {
        "size": "max",
        "taken": "sum",
        "target": "first",
        "source_size": "first",
    }
    source_stats = mix_pdf.groupby("source").agg(aggregations)
    assert source_stats["target"].sum() == pytest.approx(1.5 * sum(sizes.values()))
    assert (source_stats["target"] <= 2 * source_stats["source_size"]).all()
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2 + 1
    ).all()
