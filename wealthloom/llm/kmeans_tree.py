"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
import math
from dataclasses import dataclass

import numpy as np

from wealthloom.llm.kmeans import k_means, nearest_centres


@dataclass(frozen=True)
class KMeansTree:
    """An array-backed tree with root 0. Node n's children are ``range(bounds[n], bounds[n + 1])``.

    ``reach`` is the expected margin by which a node's best vector outscores its centre for a
    unit-norm query. It lets the search expand a high-variance node before the leaves of a
    low-variance one, and find large-norm vectors even when their centre is not the nearest.
    """

    centres: np.ndarray
    reach: np.ndarray
    bounds: list[int]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        branching: int,
        leaf_size: int,
        population_size: int = 0,
    ) -> "KMeansTree":
        """Split a non-empty sample with k-means until each leaf is small or holds only duplicates.

        If ``population_size`` exceeds the sample size, ``reach`` grows accordingly. Up to a ratio
        of four, ``leaf_size`` is divided by the ratio; above that, subtrees handle further splits.
        """
        weight = max(population_size / len(sample), 1)
        if weight <= 4:
            leaf_size = math.ceil(leaf_size / weight)
        node_rows = [np.arange(len(sample))]
        centres = [sample.mean(axis=0)]
        reach = []
        bounds = [1]
        for rows, centre in zip(node_rows, centres):
            # Cluster the residuals so that very close vectors stay numerically distinguishable.
            residuals = sample[rows] - centre
            reach.append(
                np.sqrt(2 * np.log(weight * len(rows)) * (residuals**2).mean())
            )
            if len(rows) > leaf_size:
                child_centres = centre + k_means(
                    residuals, min(branching, -(-len(rows) // leaf_size))
                )
                labels = nearest_centres(residuals, child_centres - centre)
                if len(unique_labels := np.unique(labels)) > 1:
                    node_rows += [rows[labels == label] for label in unique_labels]
                    centres += list(child_centres[unique_labels])
            bounds.append(len(node_rows))
        return cls(np.array(centres), np.array(reach), bounds)

    @property
    def leaves(self) -> list[int]:
        """The ids of all leaf nodes."""
        return [node for node in range(len(self.reach)) if not self.children(node)]

    def children(self, node: int) -> range:
        """Return the ids of a node's children, or an empty range for a leaf."""
        return range(self.bounds[node], self.bounds[node + 1])

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest centre."""
        leaf_ids = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaf_ids[rows], centre = node, self.centres[node]
            if children := self.children(node):
                nearest = nearest_centres(
                    vectors[rows] - centre, self.centres[children] - centre
                )
                stack += [
                    (children[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray, num_probes: int) -> list[tuple[float, int]]:
        """Return the first ``num_probes`` leaves found by best-bin-first search.

        Each result is ``(priority, leaf)``, where the priority is the negated expected best score.
        """
        priorities = (
            -self.centres @ query - self.reach * np.linalg.norm(query)
        ).tolist()
        heap, leaves = [(priorities[0], 0)], []
        while heap and len(leaves) < num_probes:
            priority, node = heapq.heappop(heap)
            if not (children := self.children(node)):
                leaves.append((priority, node))
            for child in children:
                heapq.heappush(heap, (priorities[child], child))
        return leaves
