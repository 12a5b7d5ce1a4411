"""A balanced, array-backed kd-tree with incremental nearest-neighbour search."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np


def box_distances(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return the squared distance from a point to each bounding box."""
    deltas = point - np.clip(point, low, high)
    return np.einsum("ij,ij->i", deltas, deltas)


class KdTree:
    """Splits points at the median of the highest-variance axis until each leaf has at most `leaf_size` points.

    Requires at least one point and `leaf_size` >= 2.
    """

    def __init__(self, points: np.ndarray, leaf_size: float):
        self._splits: list[tuple[np.ndarray, np.ndarray]] = []
        leaves = [np.arange(len(points))]
        for _ in range(max(0, math.ceil(math.log2(len(points) / leaf_size)))):
            axes = [points[leaf].var(axis=0).argmax() for leaf in leaves]
            sorted_leaves = (
                leaf[points[leaf, axis].argsort(kind="stable")]
                for leaf, axis in zip(leaves, axes)
            )
            leaves = [
                child for leaf in sorted_leaves for child in np.array_split(leaf, 2)
            ]
            self._splits.append(
                (
                    np.array(axes),
                    points[[right_child[0] for right_child in leaves[1::2]], axes],
                )
            )

        # Pad all leaves to the size of the first. Padding gets a NaN distance, so searches never return it.
        self._rows = np.array([np.resize(leaf, len(leaves[0])) for leaf in leaves])
        self._points = points[self._rows]
        is_padding = np.arange(len(leaves[0])) >= np.array(
            [[len(leaf)] for leaf in leaves]
        )
        self._squares = np.where(is_padding, np.nan, (self._points**2).sum(axis=2))
        self._low, self._high = self._points.min(axis=1), self._points.max(axis=1)

    def locator(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps points to leaf indices. It captures only the splits, not the tree's points."""
        splits = self._splits

        def find_leaves(points: np.ndarray) -> np.ndarray:
            node = np.zeros(len(points), np.int64)
            for axes, thresholds in splits:
                node = 2 * node + (
                    points[np.arange(len(points)), axes[node]] >= thresholds[node]
                )
            return node

        return find_leaves

    def nearest_first(
        self, query: np.ndarray, radius_sq: Callable[[], float], batch_size: int
    ) -> Iterator[np.ndarray]:
        """Yield row indices of points within the search radius, nearest first, in batches of up to `batch_size`.

        `radius_sq` returns the squared radius, which may shrink between batches. Leaves are visited nearest first
        in increasingly large groups, and a point is yielded once no unvisited leaf can contain a closer one.
        """
        lower_bounds = box_distances(self._low, self._high, query)
        unvisited, step = lower_bounds.argsort(), 4
        rows = np.zeros(0, np.int64)
        distances = np.zeros(0)
        while (
            unvisited := unvisited[lower_bounds[unvisited] <= radius_sq()]
        ).size or rows.size:
            leaves = unvisited[:step]
            unvisited = unvisited[step:]
            step = step * 8
            new_distances = (
                self._squares[leaves]
                - self._points[leaves] @ (2 * query)
                + query @ query
            )
            rows = np.append(rows, self._rows[leaves])
            distances = np.append(distances, new_distances)
            in_radius = np.flatnonzero(distances <= radius_sq())
            order = in_radius[distances[in_radius].argsort()]
            rows, distances = rows[order], distances[order]
            next_bound = lower_bounds[unvisited[0]] if unvisited.size else np.inf
            while num_ready := min(
                batch_size,
                distances.searchsorted(min(next_bound, radius_sq()), "right"),
            ):
                yield rows[:num_ready]
                rows = rows[num_ready:]
                distances = distances[num_ready:]
