"""Weighted MinHash signatures by dart throwing (Christiani, "DartMinHash", 2020).

Each element has a weight-rank plane on which hashing generates darts as a Poisson process. A dart
hits a weighted set if it falls below the set's weight for that element. Each dart maps to one
signature coordinate, which keeps the hit with the minimum rank. Two sets then match in a coordinate
with probability equal to their weighted Jaccard similarity, and a signature of `k` coordinates
needs about `k log k` darts, rather than `k` hashes per element.

The planes are tiled with unit regions, which suits weights that are counts or of similar magnitude.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chatledger.llm.words import (
    GOLDEN_RATIO_64,
    WordOffsets,
    expand_counts,
    hash_ngrams,
    mix64,
)

_NO_DART = np.iinfo(np.uint64).max
_RANK_BITS = 40
_ELEMENT_BITS = 48
# Poisson(1) CDF scaled to uint64. A region whose hash is at least entry n has more than n darts.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(14)]) * 2.0**64
).astype(np.uint64)


class WeightedSets(NamedTuple):
    """A batch of `size` sparse sets, where `elements[i]` has weight `weights[i]` in set `owners[i]`."""

    size: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owners, self.weights, self.size)

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split weights into unit cells and return each cell's set, hash and covered fraction."""
        entry_idx, level = expand_counts(np.ceil(self.weights).astype(np.int64))
        hashes = mix64(
            self.elements[entry_idx] + level.view(np.uint64) * GOLDEN_RATIO_64
        )
        return (
            self.owners[entry_idx],
            hashes,
            np.minimum(self.weights[entry_idx] - level, 1),
        )


def count_shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Count the shingles of `width` words in each text, for up to 65,536 texts.

    A non-empty text with fewer than `width` words counts as a single shingle.
    """
    words = WordOffsets(texts)
    padded_lengths = np.maximum(words.counts, width)
    offsets = np.cumsum(padded_lengths) - padded_lengths
    padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    row, position = expand_counts(words.counts)
    padded_hashes[offsets[row] + position] = words.hashes()
    row, position = expand_counts(
        np.where(words.counts > 0, padded_lengths - width + 1, 0)
    )
    shingles = hash_ngrams(padded_hashes, width)[offsets[row] + position] >> (
        64 - _ELEMENT_BITS
    )
    entries, counts = np.unique(
        row.view(np.uint64) << _ELEMENT_BITS | shingles, return_counts=True
    )
    set_ids = (entries >> _ELEMENT_BITS).view(np.int64)
    return WeightedSets(len(texts), set_ids, entries & (1 << _ELEMENT_BITS) - 1, counts)


def compute_dart_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return the minimum dart rank for each set and coordinate. The rank also identifies the dart."""
    signatures = np.full((sets.size, num_hashes), _NO_DART, np.uint64)
    set_ids, cells, coverage = sets.cells()
    target_darts = num_hashes * (math.log(num_hashes) + 1)
    strip_counts = np.ceil(target_darts / sets.totals()[set_ids]).astype(np.int64)
    iteration = 0
    while len(set_ids):
        cell, strip = expand_counts(strip_counts)
        strip = (strip + iteration * strip_counts[cell]).view(np.uint64)
        _throw_darts(
            signatures,
            mix64(cells[cell] + strip * GOLDEN_RATIO_64),
            strip,
            set_ids[cell],
            coverage[cell],
        )
        is_incomplete = (signatures == _NO_DART).any(axis=1)[set_ids]
        set_ids, cells, coverage, strip_counts = (
            array[is_incomplete] for array in (set_ids, cells, coverage, strip_counts)
        )
        iteration += 1
    return signatures


def _throw_darts(
    signatures: np.ndarray,
    region_hashes: np.ndarray,
    strips: np.ndarray,
    set_ids: np.ndarray,
    coverage: np.ndarray,
) -> None:
    """Generate all darts in the given regions and update the minimum ranks in `signatures`."""
    num_hashes = signatures.shape[1]
    has_partial_cells = (coverage < 1).any()
    active_idx = np.arange(len(region_hashes))
    for threshold in _POISSON_CDF:
        remaining_idx = np.flatnonzero(region_hashes >= threshold)
        active_idx = active_idx[remaining_idx]
        region_hashes = region_hashes[remaining_idx]
        darts = mix64(region_hashes + threshold)
        hit_idx = active_idx
        if has_partial_cells:
            is_hit = mix64(darts) / 2.0**64 < coverage[hit_idx]
            darts, hit_idx = darts[is_hit], hit_idx[is_hit]
        coordinate = ((darts >> _RANK_BITS) * num_hashes >> (64 - _RANK_BITS)).view(
            np.int64
        )
        ranks = strips[hit_idx] << _RANK_BITS | darts & (1 << _RANK_BITS) - 1
        np.minimum.at(
            signatures.ravel(), set_ids[hit_idx] * num_hashes + coordinate, ranks
        )
