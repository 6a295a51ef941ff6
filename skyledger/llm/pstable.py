"""P-stable locality-sensitive hashing (LSH) with query-directed multi-probing.

Each hash quantises a Gaussian projection into slots (Datar et al., 2004), and a table's bucket is a
tuple of such slots. A neighbour outside the query's bucket is most likely in an adjacent slot,
across the boundary closest to the query. Perturbed buckets are therefore probed in order of their
expected squared distance to the query (Lv et al., "Multi-probe LSH", 2007).
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np

from skyledger.llm.arrays import hash_multipliers

# Search space for `tune`. Widths assume unit-length vectors.
_HASH_COUNTS = (2, 4, 6, 9, 12, 16, 22)
_BUCKET_WIDTHS = (0.25, 0.5, 1.0, 2.0, 3.0, 5.0)
_MAX_PROBES = 512

# Sending and looking up one probe takes about as long as scoring this many candidates.
_PROBE_COST = 16


@dataclass(frozen=True)
class HashFamily:
    """LSH tables of `hashes` projections each, where a query checks `probes` buckets per table."""

    dimensions: int
    tables: int
    hashes: int
    width: float
    probes: int
    seed: int = 0

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket id in every table. Bucket ids are unique across tables."""
        return self._numbers(np.floor(self._project(points))).view(np.int64)

    def probe_sequences(self, points: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each point and table, ordered by expected distance."""
        slots, boundary_order = self._edges(points)
        hash_deltas = np.concatenate([-self._places, self._places])[boundary_order]
        crossed = (self._perturbations >> np.arange(2 * self.hashes)[:, None]) & 1
        return (
            self._numbers(slots)[..., None] + hash_deltas @ crossed.astype(np.uint64)
        ).view(np.int64)

    def turns(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Count the probes each query needs to find its point, per table (infinity if not found)."""
        slots, boundary_order = self._edges(queries)
        slot_deltas = np.floor(self._project(points)) - slots
        crossed = np.concatenate([slot_deltas == -1, slot_deltas == 1], axis=-1)
        masks = np.take_along_axis(crossed, boundary_order, -1) @ (
            1 << np.arange(2 * self.hashes)
        )
        order = np.argsort(self._perturbations)
        probe_idx = order.take(
            np.searchsorted(self._perturbations[order], masks), mode="clip"
        )
        found = (self._perturbations[probe_idx] == masks) & (
            np.abs(slot_deltas) <= 1
        ).all(axis=-1)
        return np.where(found, probe_idx + 1, np.inf)

    def _project(self, points: np.ndarray) -> np.ndarray:
        directions, offsets = self._lines
        projections = points @ directions / self.width + offsets
        return projections.reshape(len(points), self.tables, self.hashes)

    def _edges(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's slots and their boundary indices (lower, then upper), nearest first."""
        slots, fractions = np.divmod(self._project(points), 1)
        return slots, np.argsort(
            np.concatenate([fractions, 1 - fractions], axis=-1), kind="stable"
        )

    def _numbers(self, slots: np.ndarray) -> np.ndarray:
        unsigned_slots = slots.astype(np.int64).view(np.uint64)
        return unsigned_slots @ self._places + hash_multipliers(self.tables, seed=5)

    @cached_property
    def _places(self) -> np.ndarray:
        return hash_multipliers(self.hashes, seed=4)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.RandomState(self.seed)
        n_projections = self.tables * self.hashes
        return rng.standard_normal((self.dimensions, n_projections)), rng.random_sample(
            n_projections
        )

    @cached_property
    def _perturbations(self) -> np.ndarray:
        """Perturbation sets as bit masks over boundary ranks, ordered by expected distance."""
        m = self.hashes
        sq_distances = [j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
        sq_distances += [1 - j / (m + 1) + sq_distances[j - 1] for j in range(m, 0, -1)]
        masks = [0]
        heap = [(sq_distances[0], (0,))] if m else []
        while heap and len(masks) < self.probes:
            _, ranks = heapq.heappop(heap)
            if not any(2 * m - 1 - rank in ranks for rank in ranks):
                masks.append(sum(1 << rank for rank in ranks))
            for prefix in (ranks[:-1], ranks) if ranks[-1] + 1 < 2 * m else ():
                successor = (*prefix, ranks[-1] + 1)
                heapq.heappush(
                    heap, (sum(sq_distances[rank] for rank in successor), successor)
                )
        return np.array(masks)


def single_bucket_family(dimensions: int) -> HashFamily:
    """Return a family that hashes everything into one bucket, giving an exact brute-force search."""
    return HashFamily(dimensions, tables=1, hashes=0, width=1.0, probes=1)


def tune(
    queries: np.ndarray,
    neighbours: np.ndarray,
    random_points: np.ndarray,
    *,
    n_points: int,
    tables: int,
    recall: float,
    seed: int,
) -> HashFamily:
    """Grid search for the family with the lowest expected cost that reaches `recall` on a sample.

    Corresponding matrix rows contain a query, one of its true neighbours and a random point.
    """
    candidates = []
    for hashes, width in product(_HASH_COUNTS, _BUCKET_WIDTHS):
        family = HashFamily(queries.shape[1], tables, hashes, width, _MAX_PROBES, seed)
        required_probes = np.sort(family.turns(queries, neighbours).min(axis=1))
        probes = required_probes[int(np.ceil(recall * len(required_probes))) - 1]
        if np.isfinite(probes):
            selectivity = (family.turns(queries, random_points) <= probes).mean()
            cost = probes * _PROBE_COST + selectivity * n_points
            candidates.append((cost, replace(family, probes=int(probes))))
    fallback = 0, single_bucket_family(queries.shape[1])
    return min(candidates, key=lambda candidate: candidate[0], default=fallback)[1]
