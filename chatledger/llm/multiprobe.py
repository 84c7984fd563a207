"""Multi-probe locality-sensitive hashing (LSH) with p-stable hash functions.

Each hash function quantizes a Gaussian projection into slots (Datar et al., 2004), and a bucket is
a tuple of slots. A query also probes buckets whose slots differ from its own by at most one, in
order of how likely they are to contain a neighbour (Lv et al., "Multi-Probe LSH", VLDB 2007).
"""

from dataclasses import dataclass, replace
from heapq import heappop, heappush
from typing import Self

import numpy as np

from chatledger.llm.words import expand_counts

NUM_TABLES = 32
PROBES_PER_TABLE = 128
HASH_COUNTS = (1, 4, 8, 12, 16, 20, 24)
# Slot width, as a multiple of the search radius.
SLOT_WIDTH = 4.0
_MIN_RADIUS = 1e-3
# A logistic function with this slope approximates the standard normal CDF.
_NORMAL_SLOPE = 1.702


@dataclass(frozen=True)
class HashFamily:
    """LSH parameters, indexed by table and hash function, and the number of probes per query."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    table_keys: np.ndarray
    perturbations: np.ndarray
    probes: int

    @classmethod
    def draw(cls, dimensions: int, num_hashes: int, radius: float, seed: int) -> Self:
        """Sample a hash family for neighbours within about `radius`, with the maximum probe count."""
        rng = np.random.default_rng([seed, num_hashes])
        perturbations = _build_perturbation_sets(num_hashes)
        return cls(
            rng.standard_normal((NUM_TABLES, num_hashes, dimensions))
            / (SLOT_WIDTH * radius),
            rng.random((NUM_TABLES, num_hashes)),
            rng.integers(-(2**63), 2**63, (NUM_TABLES, num_hashes)),
            rng.integers(-(2**63), 2**63, NUM_TABLES),
            perturbations,
            NUM_TABLES * perturbations.shape[1],
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key per table. Keys are linear in the slots, modulo 2 ** 64."""
        tables = zip(self.directions, self.shifts, self.multipliers, self.table_keys)
        return np.stack(
            [
                np.floor(unit_vectors @ directions.T + shifts).astype(np.int64)
                @ multipliers
                + key
                for directions, shifts, multipliers, key in tables
            ]
        )

    def probe_sequence(self, unit_vector: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe across all tables, by descending success probability."""
        slots, slot_offsets = np.divmod(self.directions @ unit_vector + self.shifts, 1)
        base_keys = (slots.astype(np.int64) * self.multipliers).sum(
            axis=1
        ) + self.table_keys
        boundary_distances = np.concatenate((slot_offsets, 1 - slot_offsets), axis=1)
        crossing_probs = 1 / (
            1 + np.exp(_NORMAL_SLOPE * SLOT_WIDTH * boundary_distances)
        )
        same_slot_log_probs = np.log(1 - sum(np.split(crossing_probs, 2, axis=1)))
        costs = np.tile(same_slot_log_probs, 2) - np.log(crossing_probs)
        key_deltas = np.concatenate((-self.multipliers, self.multipliers), axis=1)

        order = np.argsort(boundary_distances, axis=1)
        scores = (
            np.take_along_axis(costs, order, 1) @ self.perturbations
            - same_slot_log_probs.sum(1)[:, None]
        )
        keys = (
            np.take_along_axis(key_deltas, order, 1) @ self.perturbations
            + base_keys[:, None]
        )
        return keys.ravel()[np.argsort(scores, axis=None)[: self.probes]]


class HashTables:
    """An LSH index over unit vectors, stored as a single sorted array of bucket keys."""

    def __init__(self, family: HashFamily, unit_vectors: np.ndarray) -> None:
        keys = family.buckets(unit_vectors).ravel()
        order = np.argsort(keys)
        self._family = family
        self._size = len(unit_vectors)
        self._keys = keys[order]
        self._rows = order % len(unit_vectors)

    def candidates(self, unit_vector: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct row indices found in the probed buckets of all tables."""
        probe_keys = np.sort(self._family.probe_sequence(unit_vector))
        starts = np.searchsorted(self._keys, probe_keys)
        probe_indices, offsets = expand_counts(
            np.searchsorted(self._keys, probe_keys, "right") - starts
        )
        is_candidate = np.zeros(self._size, bool)
        is_candidate[self._rows[starts[probe_indices] + offsets]] = True
        return np.flatnonzero(is_candidate)


def fit_hash_family(
    queries: np.ndarray,
    neighbours: list[np.ndarray],
    recall: float,
    shard_rows: int,
    seed: int,
) -> HashFamily:
    """Return the lowest-cost hash family that reaches the target `recall` on unit-length queries."""
    distances = [
        np.linalg.norm(vectors - query, axis=1)
        for query, vectors in zip(queries, neighbours)
    ]
    radius = max(np.quantile(np.concatenate(distances), recall), _MIN_RADIUS)
    trials = []
    for num_hashes in HASH_COUNTS:
        family = HashFamily.draw(queries.shape[1], num_hashes, radius, seed)
        required_probes = np.hstack(
            [_count_required_probes(family, *pair) for pair in zip(queries, neighbours)]
        )
        num_probes = int(np.quantile(required_probes, recall, method="higher"))
        if num_probes > family.probes and trials:
            break
        family = replace(family, probes=max(num_probes, NUM_TABLES))
        tables = HashTables(family, queries)
        selectivity = np.mean(
            [len(tables.candidates(query)) - 1 for query in queries]
        ) / len(queries)
        trials.append((family.probes + selectivity * shard_rows, num_hashes, family))
    return min(trials)[-1]


def _count_required_probes(
    family: HashFamily, query: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Count the probes needed to find each neighbour; a miss counts as the total plus one."""
    probe_keys = family.probe_sequence(query)
    order = np.argsort(probe_keys)
    neighbour_keys = family.buckets(neighbours)
    positions = order[
        np.minimum(
            np.searchsorted(probe_keys, neighbour_keys, sorter=order), len(order) - 1
        )
    ]
    return (
        np.where(probe_keys[positions] == neighbour_keys, positions, len(order)).min(
            axis=0
        )
        + 1
    )


def _build_perturbation_sets(num_hashes: int) -> np.ndarray:
    """Return the sets of slot boundaries most likely to be crossed, as columns of a 0/1 matrix.

    Boundaries are ranked by distance, so the sets can be precomputed independently of the query.
    The `n`-th nearest and `n`-th farthest belong to the same slot and cannot both be crossed.
    """
    num_boundaries = 2 * num_hashes
    sets, heap = [()], [(1, (0,))]
    while heap and len(sets) < PROBES_PER_TABLE:
        _, perturbation = heappop(heap)
        if not any(
            num_boundaries - 1 - boundary in perturbation for boundary in perturbation
        ):
            sets.append(perturbation)
        if (next_boundary := perturbation[-1] + 1) < num_boundaries:
            for successor in (
                (*perturbation[:-1], next_boundary),
                (*perturbation, next_boundary),
            ):
                heappush(
                    heap,
                    (sum((boundary + 1) ** 2 for boundary in successor), successor),
                )
    return np.array(
        [
            [boundary in perturbation for perturbation in sets]
            for boundary in range(num_boundaries)
        ],
        int,
    )
