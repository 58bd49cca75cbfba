"""Feature hashing of words and word prefixes, which act as stems shared by inflected forms."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

STEM_LENGTHS = (4, 5, 6)

# Process text in chunks so that working memory doesn't grow with its length.
_CHUNK_PATTERN = re.compile(r".{1,200000}\w{0,1000}", re.DOTALL)
_MAX_CHUNK_LENGTH = 201_000
# Odd multipliers: the polynomial hash base and the constant for the final bit mixing.
_BASE = 0x9E3779B97F4A7C15
_MIXER = 0xBF58476D1CE4E5B9


class TermHasher:
    """Vectorized term hasher based on prefix sums of a polynomial rolling hash."""

    def __init__(self) -> None:
        self._powers = np.cumprod(np.full(_MAX_CHUNK_LENGTH, _BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(_MAX_CHUNK_LENGTH, pow(_BASE, -1, 2**64), np.uint64)
        )

    def rates(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct 31-bit term hashes in ascending order, and their rates.

        A rate is the square root of the term frequency per 100 words. Shorter texts are treated
        as 100 words long, so that one word in a headline doesn't outweigh whole paragraphs.
        """
        word_count, hashes = 0, [np.empty(0, np.int32)]
        for chunk in _CHUNK_PATTERN.finditer((text or "").lower()):
            word_hashes, *stem_hashes = self._hashes(chunk[0])
            word_count += len(word_hashes)
            hashes += [word_hashes, *stem_hashes]
        terms, counts = np.unique(np.concatenate(hashes), return_counts=True)
        return terms, np.sqrt(counts * (100 / max(word_count, 100)), dtype=np.float32)

    def _hashes(self, text: str) -> Iterator[np.ndarray]:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_alnum = np.strings.isalnum(code_points.view("<U1"))
        boundaries = np.flatnonzero(np.diff(is_alnum, prepend=False, append=False))
        word_starts = boundaries[::2]
        word_ends = boundaries[1::2]
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * self._powers[: len(code_points)], out=prefix_sums[1:])

        def hash_spans(starts: np.ndarray, ends: np.ndarray, salt: int) -> np.ndarray:
            value = (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[
                starts
            ] + np.uint64(salt << 40)
            return ((value ^ (value >> 29)) * np.uint64(_MIXER) >> 33).astype(np.int32)

        yield hash_spans(word_starts, word_ends, 0)
        for length in STEM_LENGTHS:
            stem_starts = word_starts[word_ends - word_starts >= length]
            yield hash_spans(stem_starts, stem_starts + length, length)
