"""Random-projection forest construction and best-first leaf traversal."""

import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

_CALIBRATION_QUERIES = 200


@dataclass(frozen=True)
class ProjectionForest:
    """A forest of complete binary trees: node 1 is the root, and node n has children 2n and 2n + 1.

    Attributes:
        normals: The unit normal of the split hyperplane, per tree and internal node.
        offsets: The split threshold, per tree and internal node. Larger projections go right.
        sample_counts: The number of sample vectors, per tree and leaf.
    """

    normals: np.ndarray
    offsets: np.ndarray
    sample_counts: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, leaf_rows: int, seed: int) -> Self:
        """Fit a forest on ``sample`` with a target leaf size of ``leaf_rows``.

        Each node is split at the median projection onto the line through two of its vectors.
        """
        rng = np.random.default_rng(seed)
        n_leaves = 1 << (max(len(sample) // leaf_rows, 1).bit_length() - 1)
        normals = np.zeros((trees, n_leaves, sample.shape[1]))
        offsets = np.zeros((trees, n_leaves))
        counts = np.zeros((trees, n_leaves), dtype=int)
        for tree in range(trees):
            rows_by_node = {1: np.arange(len(sample))}
            for node in range(1, n_leaves):
                rows = rows_by_node.pop(node)
                normals[tree, node] = _sample_split_direction(sample, rows, rng)
                projections = sample[rows] @ normals[tree, node]
                offsets[tree, node] = np.median(projections) if len(rows) else 0.0
                right_mask = projections > offsets[tree, node]
                rows_by_node |= {
                    2 * node: rows[~right_mask],
                    2 * node + 1: rows[right_mask],
                }
            counts[tree] = [len(rows) for rows in rows_by_node.values()]
        return cls(normals, offsets, counts)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf in every tree. Leaf IDs are unique across the forest."""
        n_trees, n_leaves = self.offsets.shape
        leaves = np.empty((len(vectors), n_trees), dtype=np.int32)
        for tree in range(n_trees):
            nodes = np.ones(len(vectors), dtype=int)
            for _ in range(n_leaves.bit_length() - 1):
                projections = np.einsum("ij,ij->i", vectors, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.offsets[tree, nodes])
            leaves[:, tree] = tree * n_leaves + nodes - n_leaves
        return leaves

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, using one priority queue shared by all trees.

        A branch's cost is the sum of squared distances to the hyperplanes crossed to reach it.
        """
        n_trees, n_leaves = self.offsets.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = float(
                    query @ self.normals[tree, node] - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree * n_leaves + node - n_leaves

    def probe(self, query: np.ndarray, min_leaves: int, min_rows: int) -> list[int]:
        """Return the best ``min_leaves`` leaves, plus enough to ensure ``min_rows`` distinct rows."""
        n_trees, n_leaves = self.offsets.shape
        probed_leaves, rows_per_tree = [], [0] * n_trees
        for leaf in self.nearest_leaves(query):
            probed_leaves.append(leaf)
            rows_per_tree[leaf // n_leaves] += self.sample_counts.flat[leaf]
            if len(probed_leaves) >= min_leaves and max(rows_per_tree) >= min_rows:
                break
        return probed_leaves

    def leaves_for_recall(self, sample: np.ndarray, k: int, recall: float) -> int:
        """Estimate how many leaves to probe to reach ``recall`` on the ``k`` nearest neighbours.

        Ground truth is computed by brute force on the sample. In the full dataset, neighbours are
        closer and so easier to find. Clustered vectors need few leaves; uniform ones need many.
        """
        leaf_assignments = self.leaves_of(sample)
        probe_counts = []
        squared_norms = np.einsum("ij,ij->i", sample, sample)
        for query in sample[:_CALIBRATION_QUERIES]:
            nearest = np.argsort(squared_norms - 2 * (sample @ query))[1 : k + 1]
            remaining = [set(leaves) for leaves in leaf_assignments[nearest].tolist()]
            for n_probes, leaf in zip(itertools.count(1), self.nearest_leaves(query)):
                probe_counts += [n_probes for leaves in remaining if leaf in leaves]
                if not (
                    remaining := [leaves for leaves in remaining if leaf not in leaves]
                ):
                    break
        return max(
            int(np.quantile(probe_counts or [1], recall, method="higher")),
            len(self.offsets),
        )


def _sample_split_direction(
    sample: np.ndarray, rows: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    direction = np.subtract(*sample[rng.choice(rows, 2)]) if len(rows) else 0.0
    if not 0 < np.linalg.norm(direction) < np.inf:
        direction = rng.normal(size=sample.shape[1])
    return direction / np.linalg.norm(direction)
