"""Euclidean locality-sensitive hashing (Datar et al., 2004) with multi-probe (Lv et al., 2007).

Each hash projects a vector onto a Gaussian direction and quantizes it into fixed-width slots. A
table combines several hashes into a bucket id. A near neighbour outside the query's bucket most
likely lies across the slot boundaries closest to the query, so those buckets are probed next.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The slot width, as a multiple of the typical distance to the k-th nearest neighbour.
WIDTH_IN_RADII = 3
MAX_HASHES = 48
_MAX_SLOT = 2.0**62


class HashTables(NamedTuple):
    """LSH parameters, with arrays indexed by table and then by hash function.

    A bucket id is the table's base plus the dot product of the slots and the multipliers.
    """

    directions: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    bases: np.ndarray
    probes: int

    @classmethod
    def draw(
        cls, tables: int, hashes: int, dimension: int, width: float, probes: int
    ) -> HashTables:
        rng = np.random.default_rng(hashes)
        return cls(
            rng.standard_normal((tables, hashes, dimension)) / width,
            rng.random((tables, hashes)),
            rng.integers(1 << 63, size=(tables, hashes)),
            rng.integers(1 << 63, size=tables),
            probes,
        )

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bucket in each table, and its fractional position in each slot."""
        projections = np.tensordot(vectors, self.directions, (1, 2)) + self.offsets
        projections = np.nan_to_num(projections).clip(-_MAX_SLOT, _MAX_SLOT)
        slots = np.floor(projections)
        buckets = self.bases + (slots.astype(np.int64) * self.multipliers).sum(axis=2)
        return buckets, projections - slots

    def probe_sequences(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each vector and table, in priority order.

        A perturbation shifts each slot by -1, 0 or 1, and its score is the sum of squared distances
        to the boundaries it crosses. Scores are additive, so pruning to the lowest-scoring
        perturbations after each hash still yields exactly the best overall.
        """
        base_buckets, fractions = self.locate(vectors)
        buckets, scores = base_buckets[..., None], np.zeros((*base_buckets.shape, 1))
        for hash_idx in range(fractions.shape[2]):
            frac = fractions[:, :, hash_idx, None]
            step = self.multipliers[:, hash_idx, None]
            buckets = np.concatenate([buckets, buckets - step, buckets + step], axis=2)
            scores = np.concatenate(
                [scores, scores + frac**2, scores + (1 - frac) ** 2], axis=2
            )
            best_idx = np.argsort(scores, axis=2, kind="stable")[..., : self.probes]
            buckets, scores = (
                np.take_along_axis(arr, best_idx, 2) for arr in (buckets, scores)
            )
        return buckets


def tune_tables(
    queries: np.ndarray,
    neighbours: np.ndarray,
    tables: int,
    max_probes: int,
    recall: float,
) -> HashTables:
    """Return the most selective tables that reach `recall` on the given pairs within `max_probes`.

    More hashes give smaller buckets but require more probes. If no configuration reaches the target
    recall, as with a tiny dataset, the result has a single bucket.
    """
    dimension = queries.shape[1]
    best = HashTables.draw(1, 0, dimension, 1.0, 1)
    distances = np.linalg.norm(queries - neighbours, axis=1)
    if not distances.any():
        return best
    width = WIDTH_IN_RADII * np.quantile(distances[distances > 0], 0.9)
    for hashes in range(2, MAX_HASHES + 1, 2):
        candidate = HashTables.draw(tables, hashes, dimension, width, max_probes)
        unique_queries, inverse_idx = np.unique(queries, axis=0, return_inverse=True)
        probed_buckets = candidate.probe_sequences(unique_queries)[inverse_idx]
        hits = (probed_buckets == candidate.locate(neighbours)[0][..., None]).any(
            axis=1
        )
        meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
        if not meets_recall.any():
            break
        best = candidate._replace(probes=int(meets_recall.argmax()) + 1)
    return best
