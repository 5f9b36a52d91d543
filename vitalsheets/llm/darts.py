"""Weighted shingle sets, their exact similarity, and DartMinHash signatures (Christiani, 2020)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalsheets.llm.arrays import (
    GOLDEN_GAMMA,
    hash_strings,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    splitmix64,
    split_words,
)

# Maps each shingle's frequency in a text to a positive weight.
Weighting = Callable[[np.ndarray], np.ndarray]

# A key packs the shingle hash into its low bits and the text index into its high bits.
_HASH_BITS = 50
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(14)])
_POISSON_STEPS = (_POISSON_CDF * 2.0**64).astype(np.uint64)


class ShingleSets(NamedTuple):
    """Weighted shingle sets for a batch of texts, sorted by key. Every set is non-empty."""

    keys: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def shingles(self) -> np.ndarray:
        return self.keys & ((1 << _HASH_BITS) - 1)

    @property
    def totals(self) -> np.ndarray:
        return self.sum_by_text(self.weights)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1])


def by_count(counts: np.ndarray) -> np.ndarray:
    """Weight each shingle by its frequency."""
    return counts.astype(np.float64)


def build_shingle_sets(
    texts: pa.Array, width: int, weighting: Weighting = by_count
) -> ShingleSets:
    """Build shingles of ``width`` lower-cased words. A shorter or empty text yields one shingle."""
    if len(texts) > 1 << (64 - _HASH_BITS):
        raise ValueError("too many texts at once")
    words = split_words(
        texts, lambda data: (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    vocab_hashes = hash_strings(pc.utf8_lower(words.vocabulary))
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = vocab_hashes[
        words.entries
    ]
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + word_hashes[i : i + padded_offsets[-1]]
        )

    sizes = np.diff(padded_offsets) - width + 1
    shingles = splitmix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], sizes)]
    ) >> (64 - _HASH_BITS)
    keys = np.sort(segment_ids(sizes).view(np.uint64) << _HASH_BITS | shingles)
    runs = run_offsets(keys)
    return ShingleSets(
        keys[runs[:-1]],
        weighting(np.diff(runs)),
        np.searchsorted(runs, lengths_to_offsets(sizes)),
    )


def paired_similarity(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Compute the weighted Jaccard similarity of the left and right texts at each index."""
    indices = np.minimum(np.searchsorted(right.keys, left.keys), len(right.keys) - 1)
    right_weights = np.where(
        right.keys[indices] == left.keys, right.weights[indices], 0
    )
    intersection = left.sum_by_text(np.minimum(left.weights, right_weights))
    return intersection / (left.totals + right.totals - intersection)


def similarity_to_all(
    sets: ShingleSets, query_indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the weighted Jaccard similarity of each query text to every text."""
    unique_shingles, columns = np.unique(sets.shingles, return_inverse=True)
    totals = sets.totals
    query_weights = np.zeros(len(unique_shingles))
    for i in query_indices:
        span = slice(*sets.offsets[i : i + 2])
        query_weights[columns[span]] = sets.weights[span]
        intersection = sets.sum_by_text(
            np.minimum(query_weights[columns], sets.weights)
        )
        query_weights[columns[span]] = 0
        yield intersection / (totals + totals[i] - intersection)


def dart_signatures(sets: ShingleSets, size: int) -> np.ndarray:
    """Compute each text's signature: the minimum dart rank in each of ``size`` coordinates.

    Each shingle has a weight-rank plane divided into unit regions. A region contains a Poisson(1)
    number of darts, whose positions and coordinates are derived from the region's hash, so all
    texts share the same darts. A dart hits a text if it lies below the shingle's weight in that
    text. Two texts match in a coordinate with probability equal to their weighted Jaccard
    similarity.

    Regions are scanned in ascending rank order until every coordinate is hit. This takes about
    ``size * log(size)`` darts plus one per shingle, instead of ``size`` hashes per shingle.
    """
    n_levels = np.ceil(sets.weights).astype(np.int64)
    level = concat_ranges(0, n_levels)
    strip_hashes = splitmix64(
        np.repeat(sets.shingles, n_levels) + level.view(np.uint64) * GOLDEN_GAMMA
    )
    heights = (
        np.minimum(np.repeat(sets.weights, n_levels) - level, 1) * 2**16
    ).astype(np.uint64)
    strip_offsets = lengths_to_offsets(n_levels)[sets.offsets]
    stride = np.ceil(size * (math.log(size) + 2) / sets.totals).astype(np.int64)

    sentinel = np.iinfo(np.uint64).max
    min_ranks = np.full((len(stride), size), sentinel, np.uint64)
    pending, iteration = np.arange(len(stride)), 0
    while pending.size:
        n_strips = np.diff(strip_offsets)[pending]
        n_ranks = np.repeat(stride[pending], n_strips)
        strip_ids = np.repeat(concat_ranges(strip_offsets[pending], n_strips), n_ranks)
        rank = concat_ranges(iteration * n_ranks, n_ranks).view(np.uint64)
        row_start = np.repeat(pending * size, n_strips * stride[pending])
        region_hashes = splitmix64(strip_hashes[strip_ids] + rank * GOLDEN_GAMMA)
        active = np.arange(len(region_hashes))
        for threshold in _POISSON_STEPS:
            active = active[region_hashes[active] >= threshold]
            darts = splitmix64(region_hashes[active] + threshold)
            is_hit = (darts & 0xFFFF) < heights[strip_ids[active]]
            darts, region = darts[is_hit], active[is_hit]
            coordinate = ((darts >> 16 & 0xFFFF) * size >> 16).view(np.int64)
            np.minimum.at(
                min_ranks.ravel(),
                row_start[region] + coordinate,
                rank[region] << 32 | darts >> 32,
            )
        pending = pending[(min_ranks[pending] == sentinel).any(axis=1)]
        iteration = iteration + 1
    return min_ranks


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding the hash with the band index."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for coordinates in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = splitmix64(keys + coordinates)
    return keys.view(np.int64)
