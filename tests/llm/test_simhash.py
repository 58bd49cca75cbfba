"""Tests for SimHash near-duplicate grouping, checked against all-pairs fingerprint comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from cityflow.llm import queries, simhash
from cityflow.llm.golay import FuzzyKeys
from cityflow.operators import skew
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    documents,
    many_small_tasks,
    reference_simhash,
    generate_random_text,
    read_sample_rows,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def to_signed_int64(values) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def flip_random_bits(rng: random.Random, value: int, num_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def expected_groups(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = brute_force_components(
        list(texts), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    )


def test_words_within_two_bits_share_a_golay_codeword():
    keys = FuzzyKeys(4)
    flip_masks = np.array(
        [0, *(1 << a | 1 << b for a, b in combinations(range(23), 2))]
    )
    for word in random.Random(0).sample(range(2**23), 300):
        rows, indices = keys.nearby_codewords(word ^ flip_masks)
        assert set(np.bincount(rows)) <= {1, 6}
        assert set(rows[np.isin(indices, indices[rows == 0])]) == set(
            range(len(flip_masks))
        )


@pytest.mark.parametrize("distance", range(9))
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = random.Random(distance)
    keys = FuzzyKeys(distance)
    for _ in range(300):
        fingerprint = rng.getrandbits(64)
        pair = fingerprint, flip_random_bits(rng, fingerprint, distance)
        assert np.intersect1d(
            *(keys.of(to_signed_int64([value]))[0] for value in pair)
        ).size


def test_tiling_skewed_keys_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_ROWS_AT_ONCE", 500)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(20)]
    fingerprints = {
        flip_random_bits(rng, centres[0], rng.randint(1, 5)) for _ in range(150)
    }
    fingerprints |= {
        flip_random_bits(rng, centre, num_bits)
        for centre in centres
        for num_bits in (0, 4, 5)
    }
    nodes = to_signed_int64(list(fingerprints)).tolist()
    with many_small_tasks(spark):
        fingerprints_df = create_df(
            spark, "fingerprint bigint", [(node,) for node in nodes]
        )
        edges = set(
            collect_sorted_rows(
                simhash.find_fingerprint_edges(fingerprints_df, 4, tile_rows=12)
            )
        )
    components = brute_force_components(sorted(nodes), lambda a, b: (a, b) in edges)
    assert components == brute_force_components(
        nodes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4
    )


def test_edge_case_groups_match_brute_force_without_broadcast_lookup(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 0)
    long_text = generate_random_text(random.Random(2), 70_000)
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "oNE\n",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a b c d e",
        long_text,
    ]
    texts += [long_text + " and a tail", *["the same old text again"] * 40]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "fingerprint", "component_id"
    )
    assert collect_sorted_rows(
        simhash.group_near_duplicates(docs_df)
    ) == expected_groups(dict(enumerate(texts)))


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (1, "b"),
        (3, "c"),
        (None, "c"),
        (None, "d"),
        (None, "d"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", [*rows, (4, None)])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "a"),
        (1, "b"),
        (3, "c"),
        (4, None),
        (None, "d"),
    ]
    assert_preserves_conflicting_columns(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).collect() == []


def test_sample_document_groups_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }
    assert collect_sorted_rows(
        queries.text_duplicates(spark, str(data_dir))
    ) == expected_groups(texts)
