"""Byte-level BPE encoding and decoding, using dynamic programming over byte prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair, re-encoded on its own,
yields the same two tokens. Each prefix of a pre-tokenized piece therefore has exactly one valid
last token, which can be derived from those of the shorter prefixes. Backtracking through this
last-token table gives the encoding. Appending bytes only adds entries to the table, and an edit
only changes nearby entries.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from cityflow.llm.columns import pack_row, unpack_row
from cityflow.llm.tasks import cache_per_worker, use_small_batches

# Pre-tokenizes text into independently encoded pieces: contractions, words, numbers, and runs of
# punctuation or whitespace. Unicode letter classes depend on the installed ``regex`` version.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHED_LENGTH = 64
_MAX_SPLIT_LENGTH = 150_000
# Unseen words usually share a prefix with an earlier word, so they can extend its cached table.
_PREFIX_BYTES = 6
_NO_CANDIDATE = (-1, b"")


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to IDs (also their merge ranks) and a pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> Vocabulary:
        """Load one base64 token and rank per line. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        entries = map(bytes.split, filter(None, lines))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, without truncation or special tokens.

    Null and empty texts produce no tokens. Runtime is linear in the text length, even for a single
    long word. All rows and other columns are preserved, and no shuffle is required.
    """
    use_small_batches(docs.sparkSession)
    encoder = cache_per_worker(
        docs.sparkSession, PrefixEncoder, vocabulary.ranks, vocabulary.pattern
    )

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return _unpack_int_lists(
            [encoder().encode(text or "") for text in texts.to_pylist()]
        )

    return docs.withColumn("token_ids", encode_udf.asNondeterministic()(text_column))


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each array of token IDs into a binary ``decoded`` column.

    The result is null if the array is null or contains a null or unknown ID. It is binary rather
    than a string because a token sequence can end in the middle of a multi-byte character.
    """
    use_small_batches(docs.sparkSession)
    token_arrays = cache_per_worker(docs.sparkSession, _token_arrays, vocabulary.ranks)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(id_lists, *token_arrays())

    return docs.withColumn("decoded", decode_udf(ids_column))


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    *,
    as_bytes: bool = False,
) -> DataFrame:
    """Run ``encode`` and ``decode`` for round-trip validation, in one Python worker instead of two.

    Args:
        as_bytes: whether to return ``token_ids`` as packed little-endian uint32 values, a common
            format for training data files, instead of an array.
    """
    use_small_batches(docs.sparkSession)
    encoder = cache_per_worker(
        docs.sparkSession, PrefixEncoder, vocabulary.ranks, vocabulary.pattern
    )
    token_arrays = cache_per_worker(docs.sparkSession, _token_arrays, vocabulary.ranks)

    @arrow_udf(f"token_ids {'binary' if as_bytes else 'array<int>'}, decoded binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        id_lists = _unpack_int_lists(
            [encoder().encode(text.as_py() or "") for text in texts]
        )
        decoded = _decode_token_ids(id_lists, *token_arrays())
        if as_bytes:
            id_lists = pa.array(
                [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists]
            )
        return pa.StructArray.from_arrays([id_lists, decoded], ["token_ids", "decoded"])

    packed = pack_row(docs, both=round_trip_udf.asNondeterministic()(text_column))
    return unpack_row(
        packed, token_ids=col("both.token_ids"), decoded=col("both.decoded")
    )


def revise(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    earlier: tuple[str, str] | None = None,
) -> DataFrame:
    """Incrementally encode edited texts, adding ``token_ids`` and the ``last_tokens`` table.

    Args:
        earlier: the columns holding the previous version of the text and its ``last_tokens``.
            If given, only entries between the first and last change are recomputed. Rows where
            these columns are null or have mismatched lengths are encoded from scratch.
    """
    use_small_batches(docs.sparkSession)
    encoder = cache_per_worker(
        docs.sparkSession, PrefixEncoder, vocabulary.ranks, vocabulary.pattern
    )

    @arrow_udf("token_ids array<int>, last_tokens array<int>")
    def reencode_udf(
        texts: pa.Array, old_texts: pa.Array, old_tables: pa.Array
    ) -> pa.Array:
        rows = zip(
            texts.fill_null("").to_pylist(),
            old_texts.fill_null("").to_pylist(),
            old_tables,
        )
        results = [
            encoder().revise(new, old, table.as_py()) for new, old, table in rows
        ]
        field_arrays = [
            _unpack_int_lists(packed_lists) for packed_lists in zip(*results)
        ]
        return pa.StructArray.from_arrays(field_arrays, ["token_ids", "last_tokens"])

    old_columns = earlier or (lit(""), lit(None).cast("array<int>"))
    packed = pack_row(
        docs, new=reencode_udf.asNondeterministic()(text_column, *old_columns)
    )
    return unpack_row(
        packed, token_ids=col("new.token_ids"), last_tokens=col("new.last_tokens")
    )


class _BoundedCache(dict):
    """A size-bounded memoization cache with faster lookups than ``lru_cache``."""

    def __init__(
        self, compute: Callable, should_cache: Callable[..., bool] = lambda _: True
    ) -> None:
        self._compute = compute
        self._is_kept = should_cache

    def __missing__(self, key: object) -> object:
        value = self._compute(key)
        if self._is_kept(key):
            self[key] = value
        if len(self) > _MAX_CACHE_ENTRIES:
            # Frequent keys tend to be inserted early, so evict the newest half.
            for _ in range(_MAX_CACHE_ENTRIES // 2):
                self.popitem()
        return value


class PrefixEncoder:
    """A BPE encoder for individual texts that caches encoded pieces and token pair checks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._longest = max(map(len, ranks))
        self._pieces = regex.compile(pattern)
        self._packed_ids = _BoundedCache(
            self._encode_piece, lambda text: len(text) <= _MAX_CACHED_LENGTH
        )
        self._openings = _BoundedCache(lambda prefix: tuple(self.extend(prefix, [])))
        self._is_valid_pair = _BoundedCache(self._survives_merging)
        self._guesses: dict[int, tuple[int, bytes]] = {}

    def encode(self, text: str) -> bytes:
        """Encode text and return its token IDs as packed 32-bit integers."""
        if len(text) <= _MAX_SPLIT_LENGTH:
            pieces = self._pieces.findall(text, concurrent=False)
            return b"".join(map(self._packed_ids.__getitem__, pieces))
        ids = bytearray()
        for piece in self._pieces.finditer(text):
            ids += self._packed_ids[piece[0]]
        return bytes(ids)

    def revise(
        self, text: str, old_text: str, old_table: list[int] | None
    ) -> tuple[bytes, bytes]:
        """Return the packed token IDs and last-token table, reusing a previous version's table."""
        if old_table is None or len(old_table) != len(old_text.encode()):
            old_text, old_table = "", []
        new, old = (
            list(map(str.encode, self._pieces.findall(version)))
            for version in (text, old_text)
        )
        prefix_len = len(os.path.commonprefix([new, old]))
        suffix_len = len(
            os.path.commonprefix([new[prefix_len:][::-1], old[prefix_len:][::-1]])
        )
        suffix_offset = len(old_table) - sum(map(len, new))
        ids, table = array("i"), array("i")
        for index, piece in enumerate(new):
            start, num_reused = len(table), 0
            if index >= len(new) - suffix_len:
                start = start + suffix_offset
                num_reused = len(piece)
            elif index <= prefix_len and index < len(old):
                num_reused = len(os.path.commonprefix([piece, old[index]]))
            last_tokens = self.extend(piece, old_table[start : start + num_reused])
            ids.extend(self._read_back(piece, last_tokens))
            table.extend(last_tokens)
        return ids.tobytes(), table.tobytes()

    def extend(self, piece: bytes, last_tokens: list[int]) -> list[int]:
        """Extend a partial last-token table in place to cover every prefix of ``piece``.

        Exactly one token is valid at each position, so candidate order doesn't affect the result.
        The most recent match for the same previous token and next byte is tried first.
        """
        candidate_cache = self._guesses
        is_valid_pair = self._is_valid_pair
        token = last_tokens[-1] if last_tokens else -1
        for end, byte in enumerate(piece[len(last_tokens) :], len(last_tokens) + 1):
            cache_key = token << 8 | byte
            token, token_bytes = candidate_cache.get(cache_key, _NO_CANDIDATE)
            if not (
                token_bytes
                and piece.endswith(token_bytes, 1, end)
                and is_valid_pair[last_tokens[-len(token_bytes)] << 32 | token]
            ):
                if len(candidate_cache) > _MAX_CACHE_ENTRIES:
                    candidate_cache.clear()
                token = self._valid_last_token(piece, last_tokens)
                candidate_cache[cache_key] = token, self._spellings[token]
            last_tokens.append(token)
        return last_tokens

    def _valid_last_token(self, piece: bytes, last_tokens: list[int]) -> int:
        """Find the last token of the shortest prefix not yet covered by ``last_tokens``."""
        end = len(last_tokens) + 1
        for start in reversed(range(max(1, end - self._longest), end)):
            token = self._ranks.get(piece[start:end])
            if (
                token is not None
                and self._is_valid_pair[last_tokens[start - 1] << 32 | token]
            ):
                return token
        return self._ranks[piece[:end]]

    def _encode_piece(self, text: str) -> bytes:
        piece = text.encode()
        last_tokens = self.extend(piece, list(self._openings[piece[:_PREFIX_BYTES]]))
        return array("i", self._read_back(piece, last_tokens)).tobytes()

    def _read_back(self, piece: bytes, last_tokens: list[int]) -> list[int]:
        # By convention, a piece in the vocabulary is a single token, even if no merges produce it.
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids = []
        end = len(piece)
        id_to_bytes = self._spellings
        while end:
            ids.append(token := last_tokens[end - 1])
            end -= len(id_to_bytes[token])
        return ids[::-1]

    def _survives_merging(self, packed_pair: int) -> bool:
        """Return whether running BPE on a token pair's bytes yields the same two tokens.

        ``packed_pair`` holds the two token IDs in its high and low 32 bits.
        """
        expected = [self._spellings[token] for token in divmod(packed_pair, 2**32)]
        parts = [bytes([byte]) for byte in b"".join(expected)]
        while ranks := [self._ranks.get(a + b, math.inf) for a, b in pairwise(parts)]:
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == expected


def _token_arrays(ranks: dict[bytes, int]) -> tuple[pa.Array, pa.Array]:
    return pa.array(ranks.values(), pa.int32()), pa.array(ranks.keys(), pa.binary())


def _decode_token_ids(
    id_lists: pa.Array, vocab_ids: pa.Array, vocab_bytes: pa.Array
) -> pa.Array:
    parts = vocab_bytes.take(pc.index_in(id_lists.values, vocab_ids))
    return pc.binary_join(
        pa.ListArray.from_arrays(id_lists.offsets, parts, mask=id_lists.is_null()), b""
    )


def _unpack_int_lists(packed_lists: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, packed_lists)]) // 4
    values = np.frombuffer(b"".join(packed_lists), np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
