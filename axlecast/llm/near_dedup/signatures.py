"""Shingle sets and min-max hash signatures (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity,
and the same holds for the maximum. Using both gives two unbiased samples per hash evaluation. The samples are
negatively correlated, so their mean has lower variance than the mean of two independent minima.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from axlecast.llm.common.batches import (
    hash_words,
    mix_splitmix64,
    lengths_to_offsets,
    split_words,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct ``width``-word shingles of each text as sorted 64-bit hashes.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words, text_indices = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never cross into the next text and short texts still fill one window.
    word_counts = np.bincount(text_indices, minlength=len(texts))
    offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * (width - 1)] = hash_words(
        words
    )
    shingles = _hash_rows(np.lib.stride_tricks.sliding_window_view(padded, width))
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _deduplicate_values(shingles[start : start + count])
        for start, count in zip(offsets.tolist(), shingle_counts.tolist())
    ]


@dataclass(frozen=True)
class MinMaxHasher:
    """Computes LSH signatures of ``bands * rows`` values from half as many permutations.

    Two sets with Jaccard similarity J collide in no band with probability (1 - J ** rows) ** bands. With the
    defaults, this false negative rate is 6e-9 at J = 0.85 and 5e-6 at J = 0.8.
    """

    bands: int = 40
    rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bands % 2:
            raise ValueError(
                "Half of the bands hold minima and half maxima, so their number must be even"
            )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per non-empty set: its minimum under each permutation, followed by its maxima."""
        num_permutations = self.bands * self.rows // 2
        multipliers, xor_masks = np.random.default_rng(self.seed).integers(
            2**32, size=(2, num_permutations), dtype=np.uint32
        )
        elements = np.concatenate(shingle_sets).astype(np.uint32)
        offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
        extrema = np.empty((2, num_permutations, len(shingle_sets)), np.uint32)
        permuted = np.empty_like(elements)
        for multiplier, xor_mask, minima, maxima in zip(
            multipliers | 1, xor_masks, *extrema
        ):
            np.bitwise_xor(elements, xor_mask, out=permuted)
            permuted *= multiplier
            np.minimum.reduceat(permuted, offsets, out=minima)
            np.maximum.reduceat(permuted, offsets, out=maxima)
        return extrema.reshape(2 * num_permutations, -1).T

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per non-empty set, with an LSH bucket key for each band of its signature."""
        if not shingle_sets:
            return np.empty((0, self.bands), np.int64)
        band_values = (
            self.signatures(shingle_sets).reshape(-1, self.rows).astype(np.uint64)
        )
        return _hash_rows(band_values).view(np.int64).reshape(
            -1, self.bands
        ) + np.arange(self.bands)


def _hash_rows(matrix: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(matrix), np.uint64)
    for column in matrix.T:
        hashes *= _ODD_MULTIPLIER
        hashes += column
    return mix_splitmix64(hashes)


def _deduplicate_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first_occurrence = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first_occurrence[1:])
    return values[is_first_occurrence]
