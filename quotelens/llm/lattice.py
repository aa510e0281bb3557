"""Hash unit vectors to cells of the E8 lattice, the densest sphere packing in 8 dimensions."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from quotelens.llm.arrays import hash_uint64

# Inputs and projections are quantised to these grids so that all sums below are exact. Every task
# then hashes a vector to the same cells, regardless of the summation order in matrix products.
_VECTOR_GRID = 2.0**-20
_PROJECTION_GRID = 2.0**-10
_TIE_STEP = 2.0**-44

_VECTORS_PER_BATCH = 128


def _minimal_vectors() -> np.ndarray:
    basis = np.eye(8)
    signs = list(product((1, -1), repeat=2))
    integer_vectors = [
        a * basis[i] + b * basis[j]
        for i, j in combinations(range(8), 2)
        for a, b in signs
    ]
    half_integer_vectors = [
        point for point in product((0.5, -0.5), repeat=8) if sum(point) % 2 == 0
    ]
    return np.array([*integer_vectors, *half_integer_vectors])


# The 240 offsets from a lattice point to the points whose Voronoi cells share a face with its own.
NEIGHBOUR_STEPS = _minimal_vectors()


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row (Conway and Sloane, 1982).

    E8 is the union of the integer points with an even sum and those points shifted by one half.
    """
    integer = _nearest_even_points(points)
    half_integer = _nearest_even_points(points - 0.5) + 0.5
    is_integer_nearer = (
        (2 * points - integer - half_integer) * (integer - half_integer)
    ).sum(axis=1) >= 0
    return np.where(is_integer_nearer[:, None], integer, half_integer)


def _nearest_even_points(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_axes = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_axes] += np.where(
        points[odd_rows, max_error_axes] >= rounded[odd_rows, max_error_axes], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe locality-sensitive hashing (LSH) on the E8 lattice.

    Each hash table projects a vector to ``n_blocks`` blocks of 8 dimensions and decodes each block.
    Two vectors at the target distance lie about ``spread`` lattice units apart along each projected
    axis. In addition to its home cell, which contains it, a vector probes the ``n_probes`` nearest
    neighbouring cells. At cosine similarity 0.98, the defaults give a recall of 0.61 per table and
    0.9999 across all tables; unrelated vectors share a home cell with probability below 1e-7.
    More blocks lower that collision rate further but require more tables.
    """

    n_tables: int = 10
    n_blocks: int = 3
    n_probes: int = 4
    spread: float = 0.1
    seed: int = 0

    def cells(
        self, unit_vectors: np.ndarray, groups: np.ndarray, target_distance: float
    ) -> np.ndarray:
        """Return keys indexed by vector, table and probe, home cell first. Groups share no keys."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        projected_dim = self.n_tables * self.n_blocks * 8
        projection = (
            rng.standard_normal((unit_vectors.shape[1], projected_dim))
            * self.spread
            / target_distance
        )
        projection = _snap_to_grid(projection, _PROJECTION_GRID)
        shift = _snap_to_grid(rng.uniform(0, 2, projected_dim), _PROJECTION_GRID)
        coefficients = rng.integers(-(2**63), 2**63, (self.n_tables, self.n_blocks, 8))
        table_salts = rng.integers(-(2**63), 2**63, (self.n_tables, 1))
        batches = np.array_split(
            _snap_to_grid(unit_vectors, _VECTOR_GRID),
            len(unit_vectors) // _VECTORS_PER_BATCH + 1,
        )
        keys = np.concatenate(
            [self._keys(batch @ projection + shift, coefficients) for batch in batches]
        )
        return hash_uint64(
            (keys + table_salts + groups[:, None, None]).view(np.uint64)
        ).view(np.int64)

    def _keys(self, projected: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Compute the home and probe cell keys.

        Keys are linear in the doubled coordinates, so each neighbour offset adds a constant.
        """
        points = projected.reshape(-1, 8)
        lattice_points = nearest_lattice_points(points)
        doubled_coords = (
            (2 * lattice_points).astype(np.int64).reshape(-1, *coefficients.shape)
        )
        home_keys = (doubled_coords * coefficients).sum(axis=(2, 3))[:, :, None]
        key_deltas = (coefficients @ (2 * NEIGHBOUR_STEPS.T).astype(np.int64)).reshape(
            self.n_tables, -1
        )

        probe_costs = ((lattice_points - points) @ NEIGHBOUR_STEPS.T).reshape(
            -1, *key_deltas.shape
        )
        probe_costs += _TIE_STEP * np.arange(key_deltas.shape[1])
        probe_indices = np.argpartition(probe_costs, self.n_probes, axis=2)[
            :, :, : self.n_probes
        ]
        probe_keys = (
            home_keys + key_deltas[np.arange(self.n_tables)[:, None], probe_indices]
        )
        return np.concatenate([home_keys, probe_keys], axis=2)


def _snap_to_grid(values: np.ndarray, step: float) -> np.ndarray:
    return np.rint(values / step) * step
