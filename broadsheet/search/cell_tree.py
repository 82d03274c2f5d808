"""A vector partitioner that supports safe partition pruning at query time.

Like a range partitioner, it is fitted to a bounded sample. Cells are the leaves of a complete
binary tree in heap order: node ``n`` has the children ``2n`` and ``2n + 1``, and the root is 1.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from broadsheet.search.tiles import meets_threshold, positions_within_groups

_NORM_TOLERANCE = 1e-6

# Parallel arrays of query indices and the cells they probe.
CellProbes = tuple[np.ndarray, np.ndarray]


def compute_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute each vector's L2 norm, avoiding underflow and overflow from squaring."""
    return np.hypot.reduce(vectors, axis=1, initial=0.0)


def to_direction_and_norm(vectors: np.ndarray) -> np.ndarray:
    """Normalize each vector and append its original norm as the last column."""
    norms = compute_norms(vectors)[:, None]
    return np.hstack([vectors / np.where(norms > 0, norms, 1.0), norms])


@dataclass(frozen=True)
class CellTree:
    """A k-d tree whose median splits partition points into ``2 ** depth`` similar-sized cells."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> CellTree:
        """Fit the tree, splitting by direction except on the rightmost path, which prefers norm.

        High-norm vectors yield most top dot products, so grouping them lets queries prune most
        other cells.
        """
        axes = np.zeros(2**depth, np.int64)
        split_values = np.zeros(2**depth)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points):
                norms = points[:, -1]
                is_rightmost = node & (node + 1) == 0
                split_by_norm = (
                    is_rightmost and np.ptp(norms) > _NORM_TOLERANCE * norms.max()
                )
                axes[node] = (
                    -1 if split_by_norm else points[:, :-1].var(axis=0).argmax()
                )
                split_values[node] = np.median(points[:, axes[node]])
            right_mask = points[:, axes[node]] > split_values[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~right_mask],
                points[right_mask],
            )
        return cls(depth, axes, split_values)

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        """Return the cell id of each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - 2**self.depth


@dataclass(frozen=True)
class CellBounds:
    """Bounding boxes of the candidates in each node's subtree."""

    depth: int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(
        cls, depth: int, cells: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> CellBounds:
        """Build the internal nodes' bounding boxes bottom-up from the non-empty ``cells``."""
        lows = np.full((2 ** (depth + 1), low.shape[1]), np.inf)
        highs = -lows
        lows[2**depth + cells], highs[2**depth + cells] = low, high
        for level in reversed(range(depth)):
            nodes = np.arange(2**level, 2 ** (level + 1))
            lows[nodes] = np.minimum(lows[2 * nodes], lows[2 * nodes + 1])
            highs[nodes] = np.maximum(highs[2 * nodes], highs[2 * nodes + 1])
        return cls(depth, lows, highs)

    def most_promising(self, points: np.ndarray, n_cells: int) -> CellProbes:
        """Select up to ``n_cells`` cells per query using beam search."""

        def select_beam(query_idx: np.ndarray, upper_bounds: np.ndarray) -> np.ndarray:
            order = np.lexsort((-upper_bounds, query_idx))
            return order[positions_within_groups(query_idx[order]) < n_cells]

        return self._descend(points, select_beam)

    def reaching(self, points: np.ndarray, thresholds: np.ndarray) -> CellProbes:
        """Return all cells whose score upper bound meets the query's threshold."""
        return self._descend(
            points,
            lambda query_idx, upper_bounds: meets_threshold(
                upper_bounds, thresholds[query_idx]
            ),
        )

    def _descend(
        self,
        points: np.ndarray,
        select_nodes: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> CellProbes:
        query_idx = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            query_idx = np.tile(query_idx, 2)
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            non_empty = self.high[nodes, -1] >= 0
            query_idx = query_idx[non_empty]
            nodes = nodes[non_empty]
            selected = select_nodes(query_idx, self._ceilings(points[query_idx], nodes))
            query_idx = query_idx[selected]
            nodes = nodes[selected]
        return query_idx, nodes - 2**self.depth

    def _ceilings(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute dot product upper bounds: unit vectors at distance d have cosine 1 - d**2 / 2."""
        low, high = self.low[nodes], self.high[nodes]
        offsets = (points - np.clip(points, low, high))[:, :-1]
        cosines = 1 - np.square(offsets).sum(axis=1) / 2
        return points[:, -1] * cosines * np.where(cosines > 0, high[:, -1], low[:, -1])
