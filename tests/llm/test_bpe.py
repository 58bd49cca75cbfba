"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import hashlib
import random
import struct
from array import array
from itertools import product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat_ws, lit

from cityflow.llm import bpe, queries
from cityflow.llm.settings import load_vocabulary
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    collect_sorted_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows

TEXT_STRATEGY = st.text(
    " \n\t\r\x00\x1c\x85\xa0'sltrveaAéß1２.!—語😀\u0301", max_size=40
)


def build_tiktoken_encoding(words: bpe.Vocabulary) -> tiktoken.Encoding:
    kwargs = {
        "pat_str": words.pattern,
        "mergeable_ranks": words.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **kwargs)


@pytest.fixture(scope="module")
def words():
    return load_vocabulary()


@pytest.fixture(scope="module")
def encoder(words):
    return bpe.PrefixEncoder(words.ranks, words.pattern)


@pytest.fixture(scope="module")
def expected(words):
    return build_tiktoken_encoding(words).encode_ordinary


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(front=TEXT_STRATEGY, old=TEXT_STRATEGY, new=TEXT_STRATEGY, back=TEXT_STRATEGY)
def test_incremental_encoding_matches_full_encoding(
    encoder, expected, front, old, new, back
):
    before = front + old + back
    after = front + new + back
    last_tokens = list(array("i", encoder.revise(before, "", None)[1]))
    assert encoder.revise(after, before, last_tokens) == encoder.revise(after, "", None)
    assert encoder.revise(after, before, last_tokens)[0] == encoder.encode(after)
    assert list(array("i", encoder.encode(after))) == expected(after)


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_random_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for length in (2, 3, 4)
        for letters in product(b"abc", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 60)
    vocab = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    encoder = bpe.PrefixEncoder(vocab.ranks, vocab.pattern)
    reference_encoder = build_tiktoken_encoding(vocab)
    for _ in range(200):
        text = "".join(rng.choices("aabc", k=rng.randint(1, 30)))
        assert list(
            array("i", encoder.encode(text))
        ) == reference_encoder.encode_ordinary(text)


def test_append_encodes_only_new_bytes(words):
    encoder = bpe.PrefixEncoder(words.ranks, words.pattern)
    text = "so " + "ha" * 5_000
    last_tokens = list(array("i", encoder.revise(text, "", None)[1]))
    new_byte_counts = []
    original_extend = encoder.extend
    encoder.extend = lambda piece, cached: new_byte_counts.append(
        len(piece) - len(cached)
    ) or original_extend(piece, cached)
    encoder.revise(text + "ho", text, last_tokens)
    assert sum(new_byte_counts) == 2


def test_edge_case_texts_round_trip(spark, words, expected):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "a" * 50_000,
        " " * 3_000 + "x",
        "Größe 語😀\x00" * 20_000,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts + texts[:3]))
    result_df = bpe.decode(bpe.encode(docs_df, words), words)
    assert collect_sorted_by_id(result_df, "token_ids") == [
        expected(text or "") for text in texts + texts[:3]
    ]
    assert collect_sorted_by_id(result_df, "decoded") == [
        (text or "").encode() for text in texts + texts[:3]
    ]
    single_pass = bpe.encode_and_decode(docs_df, words).toArrow().sort_by("doc_id")
    assert single_pass.columns == result_df.toArrow().sort_by("doc_id").columns
    assert "Exchange" not in get_physical_plan(result_df)
    assert_preserves_conflicting_columns(result_df)
    assert bpe.decode(bpe.encode(docs_df.limit(0), words), words).collect() == []


def test_unknown_ids_decode_to_null(spark, words):
    valid_id = words.ranks[b"a"]
    rows = list(
        enumerate(
            [
                [valid_id],
                None,
                [],
                [valid_id, None],
                [10**6],
                [-1],
                [valid_id, valid_id],
            ]
        )
    )
    encoded_df = create_df(spark, "doc_id bigint, token_ids array<int>", rows)
    decoded_df = bpe.decode(encoded_df.coalesce(1), words)
    assert collect_sorted_by_id(decoded_df, "decoded") == [
        b"a",
        None,
        b"",
        None,
        None,
        None,
        b"aa",
    ]


def test_reencodes_edited_text_from_stored_last_tokens(spark, words, expected):
    stored_df = bpe.revise(documents(spark, ["The harbo", "it is  ", None]), words)
    edited_df = stored_df.withColumn("edited", concat_ws("", "text", lit("ur")))
    reencoded_df = bpe.revise(
        edited_df, words, "edited", earlier=("text", "last_tokens")
    )
    assert collect_sorted_by_id(reencoded_df, "token_ids") == list(
        map(expected, ["The harbour", "it is  ur", "ur"])
    )


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_sample_document_digests_match_tiktoken(spark, data_root, expected):
    def build_expected_row(doc_id: int, text: str, **_) -> tuple:
        ids = expected(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    data_dir = data_root / "sf0.01"
    expected_rows = sorted(
        build_expected_row(**row) for row in read_sample_rows(data_dir, "documents")
    )
    assert (
        collect_sorted_rows(queries.token_round_trip(spark, str(data_dir)))
        == expected_rows
    )
