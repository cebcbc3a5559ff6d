"""Locality-sensitive hashing (LSH) of unit vectors into cells of the E8 lattice.

E8 is the set of 8-dimensional points whose coordinates are all integers or all half-integers and
have an even sum. Its Voronoi cells are more spherical than cubes, so fewer pairs of nearby vectors
are split by a cell boundary.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

RANK = 8
# The zero offset, followed by the offsets from a lattice point to its 240 nearest neighbours.
NEIGHBOUR_OFFSETS = np.array(
    [(0,) * RANK]
    + [
        offset
        for offset in product((-1, 0, 1), repeat=RANK)
        if sum(map(abs, offset)) == 2
    ]
    + [offset for offset in product((-0.5, 0.5), repeat=RANK) if sum(offset) % 2 == 0]
)


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row (Conway and Sloane, 1982)."""
    integer = _nearest_even(points)
    half_integer = _nearest_even(points - 0.5) + 0.5
    int_sq_dist, half_sq_dist = (
        np.square(points - candidate).sum(-1) for candidate in (integer, half_integer)
    )
    return np.where((int_sq_dist <= half_sq_dist)[..., None], integer, half_integer)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Round all coordinates; on an odd sum, round the one with the largest error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    max_error_mask = np.arange(RANK) == np.abs(error).argmax(-1, keepdims=True)
    parity = rounded.sum(-1, keepdims=True) % 2
    return rounded + parity * max_error_mask * np.where(error > 0, 1, -1)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` tables, each keyed by ``blocks`` random projections to E8.

    Each vector probes ``probes`` cells: its own and the nearest neighbouring ones. Projections
    are divided by ``width`` times the distance between two vectors at the cosine threshold. The
    defaults give over 99% recall for pairs at the threshold, and higher recall for closer pairs.
    """

    tables: int = 6
    blocks: int = 2
    probes: int = 6
    width: float = 7.0
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return cell keys indexed by vector, table and probe. Probe 0 is the vector's own cell."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        scale = self.width * max(math.sqrt(2 - 2 * threshold), 1e-3)
        keys = np.zeros((len(unit_vectors), self.tables, 1), np.int64)
        keys += rng.integers(2**63, size=(self.tables, 1))
        costs = np.zeros(keys.shape)
        for _ in range(self.blocks):
            projection = (
                rng.normal(size=(unit_vectors.shape[1], self.tables * RANK)) / scale
            )
            multipliers = rng.integers(2**63, size=(self.tables, 1, RANK))
            points = (unit_vectors @ projection).reshape(-1, self.tables, RANK)
            neighbours, block_costs = self._nearest_cells(points)
            block_keys = ((2 * neighbours).astype(np.int64) * multipliers).sum(-1)
            keys = _pairwise_sums(keys, block_keys)
            costs = _pairwise_sums(costs, block_costs)
            top_k = np.argsort(costs, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys, top_k, -1)
            costs = np.take_along_axis(costs, top_k, -1)
        return keys

    def _nearest_cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lattice points, nearest first, and their squared distances minus the minimum."""
        nearest = nearest_point(points)
        costs = np.maximum(
            np.square(NEIGHBOUR_OFFSETS).sum(1)
            - 2 * (points - nearest) @ NEIGHBOUR_OFFSETS.T,
            0,
        )
        top_k = np.argsort(costs, kind="stable")[..., : self.probes]
        return nearest[..., None, :] + NEIGHBOUR_OFFSETS[top_k], np.take_along_axis(
            costs, top_k, -1
        )


def _pairwise_sums(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[..., :, None] + b[..., None, :]).reshape(*a.shape[:-1], -1)
