"""Shingling, MinHash LSH banding, odd sketches, and similarity comparison within a bounded block.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd sketches",
2014) is a bitmap in which each MinHash value flips one bit. Values shared by two sets cancel out in the XOR of
their sketches, so its population count reflects only the few that differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from policyloom.llm.words import LOWERCASE_TABLE, ngram_hashes, mix64, split_words

NUM_PERMUTATIONS = 320
SKETCH_BITS = 1024
# Probability that a pair exactly at the threshold shares no band. It drops quickly above the threshold.
MISS_PROBABILITY = 1e-6
# A candidate is rejected if its sketch estimate is this many standard deviations below the threshold.
SKETCH_MARGIN = 6
SHINGLES_PER_CHUNK = 512

_MULTIPLIERS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | 1
_PERMUTATIONS = (_MULTIPLIERS >> 32).astype(np.uint32) | 1


@dataclass(frozen=True)
class SimilarityRule:
    """Near-duplicate criterion: a Jaccard similarity of at least `percent` between sets of `width`-word shingles."""

    percent: int
    width: int

    def __post_init__(self) -> None:
        if not (30 <= self.percent <= 100 and self.width >= 1):
            raise ValueError(
                "percent must be from 30 to 100, and a shingle must have a word"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes. Texts under `width` words have one, or none if blank."""
        words = split_words(texts, LOWERCASE_TABLE)
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, self.width)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.width:
                yield ngram_hashes(hashes[start:end], max(end - start, 1))
            else:
                sorted_shingles = np.sort(shingles[start : end - self.width + 1])
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]

    def banding(self) -> tuple[int, int]:
        """Return the number of bands and rows per band, using the longest bands that satisfy `MISS_PROBABILITY`."""
        return next(
            (num_bands, rows_per_band)
            for rows_per_band in range(NUM_PERMUTATIONS, 0, -1)
            for num_bands in range(1, NUM_PERMUTATIONS // rows_per_band + 1)
            if (1 - (self.percent / 100) ** rows_per_band) ** num_bands
            <= MISS_PROBABILITY
        )

    def least_estimate(self) -> float:
        """Return the minimum sketch estimate a pair needs to qualify for exact comparison."""
        threshold = self.percent / 100
        flip_rate = 4 * NUM_PERMUTATIONS * (1 - threshold) / SKETCH_BITS
        collision_variance = (
            SKETCH_BITS
            * (math.exp(2 * flip_rate) - 1 - 2 * flip_rate)
            / (4 * NUM_PERMUTATIONS) ** 2
        )
        return threshold - SKETCH_MARGIN * math.sqrt(
            threshold * (1 - threshold) / NUM_PERMUTATIONS + collision_variance
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def merged_labels(
        self,
        labels: np.ndarray,
        bands: np.ndarray,
        sketches: np.ndarray,
        shingle_sets: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Assign matching sets the label of the earliest one. Sets that already share a label are not compared.

        Pairs that share a band are candidates. They are filtered by sketch estimate, then verified on the full sets.
        """
        _, first_indices, inverse = np.unique(
            labels, return_index=True, return_inverse=True
        )
        roots = first_indices[inverse]
        min_estimate = self.least_estimate()
        for i in range(len(roots) - 1):
            candidates = i + np.flatnonzero(roots[i:] != roots[i])
            candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
            estimates = estimated_similarity(sketches[candidates], sketches[i])
            ranked_indices = np.argsort(-estimates)[
                : np.count_nonzero(estimates >= min_estimate)
            ]
            for j in candidates[ranked_indices].tolist():
                if roots[j] != roots[i] and self.holds(
                    shingle_sets[i], shingle_sets[j]
                ):
                    low, high = sorted((roots[i], roots[j]))
                    roots[roots == high] = low
        return labels[roots]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature using `NUM_PERMUTATIONS` permutations of the odd 32-bit integers."""
    values = (shingles.astype(np.uint32) | 1)[:, None]
    signature = np.full(NUM_PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), SHINGLES_PER_CHUNK):
        np.minimum(
            signature,
            (values[start : start + SHINGLES_PER_CHUNK] * _PERMUTATIONS).min(axis=0),
            out=signature,
        )
    return signature


def band_keys(signatures: np.ndarray, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Compute one hash per LSH band for each MinHash signature."""
    return (
        (signatures * _MULTIPLIERS)[:, : num_bands * rows_per_band]
        .reshape(-1, num_bands, rows_per_band)
        .sum(axis=2)
    )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Compute the parity bitmap of each MinHash signature, stored as 64-bit words."""
    bit_positions = mix64(signatures + _MULTIPLIERS) % SKETCH_BITS
    sketches = np.zeros((len(signatures), SKETCH_BITS // 64), np.uint64)
    row_indices = np.arange(len(signatures))
    for positions in bit_positions.T:
        sketches[row_indices, positions >> 6] ^= 1 << (positions & 63)
    return sketches


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    hamming_distance = np.minimum(
        np.bitwise_count(left ^ right).sum(axis=-1), SKETCH_BITS // 2 - 1
    )
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log1p(
        -2.0 * hamming_distance / SKETCH_BITS
    )
