"""Blocking keys for near-duplicate 64-bit fingerprints, based on the (23, 12) Golay code.

The code is perfect: every 23-bit word decodes to a unique codeword within Hamming distance 3. A
word and its 23 one-bit neighbours decode to either one or six codewords. Two words within distance
2 have a neighbour in common, and therefore share one of these codewords.

Each fingerprint is split into three segments. However the differing bits of two close fingerprints
are distributed, at least one segment has two or fewer. Keys are built from such segments, using
the raw bits for an exact match and the index of a nearby codeword for a fuzzy match.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

MAX_DISTANCE = 8

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code. A codeword's index is its top 12 bits.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS = 23, 11

# Bit errors tolerated in a segment that is matched exactly, decoded, or omitted from the key.
_EXACT, _FUZZY, _UNUSED = 0, 2, _WORD_BITS
# Key layouts, ordered from lowest to highest collision rate between unrelated fingerprints.
_LAYOUTS = (
    (_EXACT, _UNUSED, _UNUSED),
    (_UNUSED, _EXACT, _UNUSED),
    (_FUZZY, _UNUSED, _EXACT),
    (_UNUSED, _FUZZY, _EXACT),
    (_FUZZY, _FUZZY, _UNUSED),
    (_FUZZY, _UNUSED, _UNUSED),
    (_UNUSED, _FUZZY, _UNUSED),
    (_UNUSED, _UNUSED, _FUZZY),
)


class FuzzyKeys:
    """Generates keys such that fingerprints within Hamming ``distance`` share at least one."""

    def __init__(self, distance: int) -> None:
        if not 0 <= distance <= MAX_DISTANCE:
            raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE} bits.")
        error_splits = (errors for errors in product(range(distance + 1), repeat=3))
        required_layouts = {
            _first_layout_for(errors)
            for errors in error_splits
            if sum(errors) == distance
        }
        self._layouts = sorted(required_layouts)
        self._steps = _build_flip_mask_table()

    def of(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of all blocking keys and their source fingerprints."""
        bits = fingerprints.view(np.uint64)
        segments = [
            (bits >> shift) % 2**_WORD_BITS for shift in range(0, 64, _WORD_BITS)
        ]
        all_keys, all_source_rows = [], []
        for layout_id, layout in enumerate(self._layouts):
            keys = np.full(len(bits), layout_id)
            source_rows = np.arange(len(bits))
            for mode, segment in zip(layout, segments):
                words = segment[source_rows].astype(np.int64)
                if mode == _EXACT:
                    keys = keys << _WORD_BITS | words
                elif mode == _FUZZY:
                    rows, indices = self.nearby_codewords(words)
                    keys = keys[rows] << _WORD_BITS | indices
                    source_rows = source_rows[rows]
            all_keys.append(keys)
            all_source_rows.append(source_rows)
        return np.concatenate(all_keys), fingerprints[np.concatenate(all_source_rows)]

    def nearby_codewords(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode each word and its one-bit neighbours; return (word indices, codeword indices)."""
        masks = self._steps[_compute_syndromes(words)]
        rows, cols = np.nonzero(masks >= 0)
        return rows, (words[rows] ^ masks[rows, cols]) >> _CHECK_BITS


def _first_layout_for(errors: tuple[int, ...]) -> tuple[int, ...]:
    return next(layout for layout in _LAYOUTS if all(map(int.__le__, errors, layout)))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after polynomial division by the generator."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_flip_mask_table() -> np.ndarray:
    """Build a lookup from syndrome to the XOR masks that give nearby codewords, padded with -1."""
    single_bits = [1 << bit for bit in range(_WORD_BITS)]
    errors = np.array(
        [sum(bits) for n in range(4) for bits in combinations(single_bits, n)]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    flips = np.array([0, *single_bits])
    masks = np.sort(flips ^ errors[_compute_syndromes(errors[:, None] ^ flips)])
    masks[:, 1:][masks[:, 1:] == masks[:, :-1]] = -1
    return np.sort(masks)[:, -6:]
