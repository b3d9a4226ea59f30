"""Weighted MinHash signatures of word shingles, based on Christiani, "DartMinHash" (2020).

Hashing defines an infinite sequence of pseudorandom points (*darts*) shared by all texts. Each dart
has an element, a height and a rank, and *hits* a text if the element's weight in that text exceeds
the height. Each signature coordinate is the lowest-ranked hit among the darts assigned to it, so
two texts match on it with probability equal to their weighted Jaccard similarity. Only low-ranked
darts for a text's own elements are generated, about k·ln(k) for k coordinates, instead of
hashing every element k times.
"""

import math
from typing import NamedTuple

import numpy as np

from tradekeel.llm import arrays

# Shingle hashes are truncated to leave the high bits for the text's index within the chunk.
_ELEMENT_BITS = 48
_NO_HIT = np.iinfo(np.uint64).max
# Poisson(1) CDF of the number of darts in a unit-area cell, scaled by 2^32.
_POISSON_CDF = (
    np.cumsum([2**32 / math.e / math.factorial(n) for n in range(12)])
).astype(np.uint64)


class WeightedSets(NamedTuple):
    """Set ``i`` has the distinct ``elements[bounds[i]:bounds[i + 1]]``, and is never empty."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def masses(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.bounds[:-1])


def build_shingle_sets(texts: arrays.PackedTexts, shingle_size: int) -> WeightedSets:
    """Build each text's weighted set of word shingles. Short or empty texts yield one shingle.

    A shingle that occurs n times has weight 1 + ln(n), so repeated phrases don't dominate.
    """
    words = arrays.split_words(texts)
    word_counts = np.diff(words.bounds)
    if len(word_counts) > 1 << 64 - _ELEMENT_BITS:
        raise ValueError("Too many texts for one chunk.")
    shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
    padded_bounds = arrays.lengths_to_bounds(shingle_counts + shingle_size - 1)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[arrays.concat_ranges(padded_bounds[:-1], word_counts)] = words.hashes
    hashes = arrays.hash_grams(padded, shingle_size)[
        arrays.concat_ranges(padded_bounds[:-1], shingle_counts)
    ]
    text_ids = np.repeat(
        np.arange(len(shingle_counts), dtype=np.uint64), shingle_counts
    )
    packed_keys = np.sort(text_ids << _ELEMENT_BITS | hashes >> 64 - _ELEMENT_BITS)
    run_starts = np.flatnonzero(arrays.is_run_start(packed_keys))
    return WeightedSets(
        packed_keys[run_starts] & (1 << _ELEMENT_BITS) - 1,
        1 + np.log(np.diff(run_starts, append=len(packed_keys))),
        np.searchsorted(run_starts, arrays.lengths_to_bounds(shingle_counts)),
    )


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return one signature per set: the minimum hit rank for each of ``num_hashes`` coordinates.

    Each element's region is split into strips of unit weight, and each strip into cells spanning
    one unit of rank. A set's rank range is extended until every coordinate has a hit.
    """
    strip_counts = np.ceil(sets.weights).astype(np.int64)
    levels = arrays.concat_ranges(0, strip_counts)
    strip_seeds = _derive_seeds(np.repeat(sets.elements, strip_counts), levels)
    heights = np.repeat(sets.weights, strip_counts) - levels
    bounds = arrays.lengths_to_bounds(strip_counts)[sets.bounds]
    rank_steps = np.ceil(
        num_hashes * (math.log(num_hashes) + 1) / sets.masses()
    ).astype(np.int64)

    signatures = np.full((len(rank_steps), num_hashes), _NO_HIT)
    pending, iteration = np.arange(len(rank_steps)), 0
    while len(pending):
        set_ids = np.repeat(pending, rank_steps[pending])
        cell_ranks = arrays.concat_ranges(
            iteration * rank_steps[pending], rank_steps[pending]
        )
        strips_per_set = np.diff(bounds)[set_ids]
        strip_ids = arrays.concat_ranges(bounds[set_ids], strips_per_set)
        set_ids = np.repeat(set_ids, strips_per_set)
        cell_ranks = np.repeat(cell_ranks, strips_per_set)
        cell_seeds = _derive_seeds(strip_seeds[strip_ids], cell_ranks)

        dart_counts = np.searchsorted(_POISSON_CDF, cell_seeds >> 32)
        cell_ids = np.repeat(np.arange(len(cell_seeds)), dart_counts)
        # From the lowest bits up, a dart's hash encodes its height, coordinate and rank.
        darts = _derive_seeds(
            cell_seeds[cell_ids], arrays.concat_ranges(0, dart_counts)
        )
        is_hit = (darts & 0xFFFF) < heights[strip_ids[cell_ids]] * 0x10000
        cell_ids = cell_ids[is_hit]
        darts = darts[is_hit] >> 16
        coordinates = ((darts & 0xFFFF) * num_hashes >> 16).view(np.int64)
        dart_ranks = cell_ranks[cell_ids].view(np.uint64) << 48 | darts
        np.minimum.at(
            signatures.ravel(), set_ids[cell_ids] * num_hashes + coordinates, dart_ranks
        )
        pending = pending[(signatures[pending] == _NO_HIT).any(axis=1)]
        iteration = iteration + 1
    return signatures


def compute_lsh_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return each signature's LSH buckets by hashing each band's index and coordinates."""
    buckets = np.arange(num_bands, dtype=np.uint64)
    for row in range(signatures.shape[1] // num_bands):
        buckets = _derive_seeds(
            buckets, signatures[:, row * num_bands : (row + 1) * num_bands]
        )
    return buckets.view(np.int64)


def _derive_seeds(seeds: np.ndarray, values: np.ndarray) -> np.ndarray:
    return arrays.mix(seeds + (values.astype(np.uint64) + 1) * arrays.GOLDEN_GAMMA)
