"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_ITERATIONS = 12


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product. Fine for ranking, but loses some precision."""
    return (
        np.einsum("ij,ij->i", left, left)[:, None]
        - 2 * left @ right.T
        + np.einsum("ij,ij->i", right, right)
    )


def _run_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm. Duplicate points always share a cluster, so there may be fewer clusters than requested."""
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(LLOYD_ITERATIONS):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        clusters = [
            points[assignments == cluster_id]
            for cluster_id in np.flatnonzero(np.bincount(assignments))
        ]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with nodes numbered breadth-first from the root, 0. Nodes without `children` are leaves."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def grow(
        cls, points: np.ndarray, branching_factor: int, leaf_size: int, seed: int
    ) -> KMeansTree:
        rng = np.random.default_rng(seed)
        queue = deque([points])
        centroids = [np.zeros(points.shape[1])]
        children = []
        while queue:
            node_points = queue.popleft()
            num_clusters = min(
                branching_factor, math.ceil(len(node_points) / leaf_size)
            )
            clusters = (
                _run_kmeans(node_points, num_clusters, rng) if num_clusters > 1 else []
            )
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(centroids), len(centroids) + len(clusters)))
            centroids += [cluster.mean(axis=0) for cluster in clusters]
            queue += clusters
        return cls(np.array(centroids), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                nearest = squared_distances(
                    points[rows], self.centres[children.start : children.stop]
                ).argmin(axis=1)
                stack += [
                    (children[child], rows[nearest == child])
                    for child in np.flatnonzero(np.bincount(nearest))
                ]
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue. The next descent starts
        from the nearest centroid in that queue.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                distances = np.square(
                    self.centres[children.start : children.stop] - query
                ).sum(axis=1)
                (_, node), *siblings = sorted(zip(distances.tolist(), children))
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node
