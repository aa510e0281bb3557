"""A kd-tree for low-dimensional points: top levels partition a table, the rest are task-local."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdCells:
    """The splits of a complete kd-tree in level order. Node n has children 2n + 1 and 2n + 2."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> KdCells:
        """Fit ``depth`` levels to a sample, splitting each node at the median of its widest axis."""
        partitions = [sample]
        axes = np.zeros(2**depth - 1, int)
        split_values = np.zeros(2**depth - 1)
        for node in range(len(split_values)):
            if len(node_points := partitions[node]):
                axes[node] = np.ptp(node_points, axis=0).argmax()
                split_values[node] = np.median(node_points[:, axes[node]])
            is_above = node_points[:, axes[node]] > split_values[node]
            partitions += [node_points[~is_above], node_points[is_above]]
        return cls(axes, split_values)

    @property
    def n_cells(self) -> int:
        """Number of leaf cells in the tree."""
        return len(self.cuts) + 1

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        nodes = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self.cuts).bit_length()):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.cuts)


def find_cells_within_radius(
    box_min: np.ndarray,
    box_max: np.ndarray,
    queries: np.ndarray,
    squared_radii: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, cell) indices for boxes within each query's squared radius, sorted by query."""
    if len(box_min) == 1:
        query_indices = np.arange(len(queries))
        cells = np.zeros(len(queries), np.int64)
    else:
        parent_boxes = np.minimum(box_min[::2], box_min[1::2]), np.maximum(
            box_max[::2], box_max[1::2]
        )
        query_indices, cells = find_cells_within_radius(
            *parent_boxes, queries, squared_radii
        )
        query_indices = np.repeat(query_indices, 2)
        cells = (2 * cells[:, None] + [0, 1]).ravel()
    deltas = np.maximum(
        np.maximum(
            box_min[cells] - queries[query_indices],
            queries[query_indices] - box_max[cells],
        ),
        0,
    )
    squared_distances = np.einsum("ij,ij->i", deltas, deltas)
    in_radius = (squared_distances <= squared_radii[query_indices]) & (
        squared_distances < np.inf
    )
    return query_indices[in_radius], cells[in_radius]


class KdTree:
    """A kd-tree split at the median of the widest axis, with up to ``leaf_size`` points per leaf."""

    def __init__(
        self, points: np.ndarray, leaf_size: int, rows: np.ndarray | None = None
    ) -> None:
        rows = np.arange(len(points)) if rows is None else rows
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self.children: list[KdTree] = []
        if len(points) <= leaf_size:
            self.rows, self.points = rows, points
            return
        sort_order = np.argsort(
            points[:, np.argmax(self.high - self.low)], kind="stable"
        )
        for child_indices in np.array_split(sort_order, 2):
            self.children.append(
                KdTree(points[child_indices], leaf_size, rows[child_indices])
            )

    def leaves_within(
        self, queries: np.ndarray, squared_radii: np.ndarray, query_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Visit the leaves whose box is within the squared radius of a query in ``query_indices``.

        Yields the matching query indices, the leaf's rows and their pairwise squared distances.
        """
        active_queries = queries[query_indices]
        deltas = active_queries - np.clip(active_queries, self.low, self.high)
        in_radius = (
            np.einsum("ij,ij->i", deltas, deltas) <= squared_radii[query_indices]
        )
        if not in_radius.any():
            return
        for child in self.children:
            yield from child.leaves_within(
                queries, squared_radii, query_indices[in_radius]
            )
        if not self.children:
            active_queries = active_queries[in_radius]
            squared_norm_sums = (active_queries**2).sum(axis=1)[:, None] + (
                self.points**2
            ).sum(axis=1)
            yield query_indices[
                in_radius
            ], self.rows, squared_norm_sums - 2 * active_queries @ self.points.T
