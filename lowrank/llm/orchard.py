"""Orchard's exact nearest-centroid search (1991), vectorised over a block of integer vectors.

By the triangle inequality, a centroid that is more than twice as far from the current centroid as the
vector is cannot be nearer to the vector. Each centroid therefore keeps a neighbour list sorted by
ascending distance. A search scans the current centroid's list, switches to the start of another's list as
soon as that centroid is closer, never evaluates a centroid twice, and stops at the first entry *strictly*
beyond twice the current distance. An entry at exactly twice the distance can tie, and ties are broken by
the smaller index.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

from lowrank.linalg.axes import squared_norms

# float64 arithmetic is exact for a vector whose components and minimum squared distance are below this limit.
MAX_EXACT_IN_DOUBLES = 2.0**50


def to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert integral values to arbitrary-precision Python integers."""
    return np.frompyfunc(int, 1, 1)(values)


class NearestCentroids(NamedTuple):
    """The nearest centroid, squared distance and number of centroids evaluated for each vector."""

    cluster: np.ndarray
    distance: np.ndarray
    n_measured: np.ndarray


class NeighbourLists:
    """Sorted neighbour lists for k centroids, using 10·k² bytes. Arithmetic uses the dtype of ``centroids``."""

    def __init__(self, centroids: np.ndarray):
        self._centroids = centroids
        self._between = np.stack(
            [squared_norms(centroids - centroid) for centroid in centroids]
        )
        self._neighbours = np.argsort(self._between, axis=1, kind="stable").astype(
            np.int16
        )
        self._between.sort(axis=1)

    def search(
        self, points: np.ndarray, initial_clusters: np.ndarray
    ) -> NearestCentroids:
        """Find each point's nearest centroid, advancing all searches by one list entry per iteration.

        ``initial_clusters`` affects the cost of the search but never the nearest centroid found.
        """
        n_centroids = len(self._centroids)
        current = initial_clusters.astype(np.int32)
        distance = squared_norms(self._centroids[current] - points)
        position = np.zeros(len(points), np.int64)
        active = np.arange(len(points))
        visited = np.zeros((len(points), n_centroids), bool)
        visited[active, current] = True
        while len(active):
            flat_indices = current[active] * n_centroids + position[active]
            within_bound = self._between.take(flat_indices) <= 4 * distance[active]
            active = active[within_bound]
            candidates = self._neighbours.take(flat_indices[within_bound])
            position[active] += 1

            is_new = ~visited[active, candidates]
            rows = active[is_new]
            candidates = candidates[is_new]
            visited[rows, candidates] = True
            diffs = self._centroids.take(candidates, axis=0)
            diffs -= points.take(rows, axis=0)
            new_dist = np.vecdot(diffs, diffs)
            is_better = (new_dist < distance[rows]) | (
                (new_dist == distance[rows]) & (candidates < current[rows])
            )
            improved = rows[is_better]
            current[improved], distance[improved], position[improved] = (
                candidates[is_better],
                new_dist[is_better],
                0,
            )
            active = active[position[active] < n_centroids]
        return NearestCentroids(current, distance, visited.sum(axis=1, dtype=np.int32))


class ExactSearch:
    """Searches in float64, falling back to Python integers for the rare vectors that would lose precision."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        rounded = centroids.astype(np.float64)
        self._quick_lists = NeighbourLists(rounded)
        self._direction = np.linalg.svd(
            rounded - rounded.mean(axis=0), full_matrices=False
        ).Vh[0]
        projections = rounded @ self._direction
        self._along = np.argsort(projections)
        self._borders = (
            projections[self._along[1:]] + projections[self._along[:-1]]
        ) / 2

    @cached_property
    def _exact_lists(self) -> NeighbourLists:
        return NeighbourLists(to_python_ints(self.centroids))

    def nearest(self, points: np.ndarray) -> NearestCentroids:
        """Return each point's nearest centroid. Squared distances are 64-bit integers, or -1 on overflow.

        Each search starts from the nearest centroid along the centroids' first principal component.
        """
        result = self._quick_lists.search(
            points,
            self._along[np.searchsorted(self._borders, points @ self._direction)],
        )
        needs_exact = (
            np.maximum(result.distance, np.abs(points).max(axis=1))
            >= MAX_EXACT_IN_DOUBLES
        )
        result = result._replace(
            distance=np.where(needs_exact, -1, result.distance).astype(np.int64)
        )
        if needs_exact.any():
            exact = self._exact_lists.search(
                to_python_ints(points[needs_exact]), result.cluster[needs_exact]
            )
            result.cluster[needs_exact] = exact.cluster
            result.distance[needs_exact] = np.where(
                exact.distance < 2**63, exact.distance, -1
            )
        return result
