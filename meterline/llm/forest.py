"""A random projection forest, fitted on a sample, that assigns vectors to leaves and ranks leaves for a query.

Trees are complete and stored in heap order: node 1 is the root, and node n has children 2n and 2n + 1.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from meterline.llm.vectors import normalize_rows


@dataclass(frozen=True)
class Forest:
    """Random projection trees whose nodes each store a unit direction and the sample's median projection onto it.

    Vectors are scaled by the sample's maximum norm and augmented with one coordinate that equalizes their norms.
    This reduces maximum inner product search to nearest neighbour search (Bachrach et al., RecSys 2014).
    """

    directions: np.ndarray
    medians: np.ndarray
    radius: float

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Fit data-dependent splits by projecting each node's vectors onto the line through a random pair of them."""
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(trees, 2**depth, sample.shape[1] + 1))
        forest = cls(
            directions,
            np.zeros((trees, 2**depth)),
            float(np.hypot.reduce(np.abs(sample), axis=1).max()),
        )
        points = forest._lifted(sample)
        for tree in range(trees):
            rows_by_node = {1: np.arange(len(points))}
            for node in range(1, 2**depth):
                rows = rows_by_node.pop(node)
                direction = directions[tree, node]
                if (
                    len(rows) > 1
                    and (
                        difference := np.subtract(
                            *points[rng.choice(rows, 2, replace=False)]
                        )
                    ).any()
                ):
                    direction[:] = difference
                direction[:] = normalize_rows(direction[None])[0]
                projections = points[rows] @ direction
                median = forest.medians[tree, node] = (
                    np.median(projections) if len(rows) else 0.0
                )
                rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                    rows[projections <= median],
                    rows[projections > median],
                )
        return forest

    @property
    def leaves_per_tree(self) -> int:
        return self.medians.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID in each tree. Leaf IDs are unique across the forest."""
        points, leaves = self._lifted(vectors), []
        for tree, (directions, medians) in enumerate(
            zip(self.directions, self.medians)
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(self.leaves_per_tree.bit_length() - 1):
                nodes = 2 * nodes + (
                    np.einsum("ij,ij->i", points, directions[nodes]) > medians[nodes]
                )
            leaves.append(nodes + (tree - 1) * self.leaves_per_tree)
        return np.column_stack(leaves)

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf IDs of all trees in best-first order.

        A single priority queue holds the unexplored nodes of all trees. A node's priority is the sum of squared
        distances from the query to the splitting hyperplanes crossed to reach it.
        """
        point = np.append(normalize_rows(query[None])[0], 0.0)
        queue = [(0.0, tree, 1) for tree in range(len(self.medians))]
        num_leaves = self.leaves_per_tree
        while queue:
            cost, tree, node = heapq.heappop(queue)
            directions = self.directions[tree]
            medians = self.medians[tree]
            while node < num_leaves:
                margin = float(directions[node].dot(point) - medians[node])
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * num_leaves

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))]
        )


def choose_tree_depth(num_rows: int, sample_size: int) -> int:
    """Choose a depth giving about ``2 * sqrt(num_rows)`` rows per leaf, capped so each leaf gets some sample rows."""
    return max(
        1,
        min(
            round(math.log2(math.sqrt(num_rows) / 2)),
            int(math.log2(max(sample_size / 8, 1))),
        ),
    )
