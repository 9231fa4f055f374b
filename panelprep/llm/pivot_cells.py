"""Coarse index over the M-trees: cells around pivots, whose covering radii let a query prune whole shards."""

from typing import NamedTuple

import numpy as np

from panelprep.llm import arrays
from panelprep.llm.metric_tree import DISTANCE_TOLERANCE

KMEANS_ITERATIONS = 4


class PivotCells(NamedTuple):
    """Cells of vectors, where ``radii`` bounds the distance to each cell's pivot and ``norms`` that to the origin.

    Cell ``c`` is stored as the trees from ``tree_bounds[c]`` to ``tree_bounds[c + 1]``.
    """

    pivots: np.ndarray
    radii: np.ndarray
    norms: np.ndarray
    tree_bounds: np.ndarray

    def first_trees(self, queries: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return one tree per query, chosen by salt from the non-empty cell with the highest-scoring pivot."""
        tree_counts = np.diff(self.tree_bounds)
        cells = np.where(tree_counts > 0, queries @ self.pivots.T, -np.inf).argmax(
            axis=1
        )
        return self.tree_bounds[cells] + salts % tree_counts[cells]

    def reaching(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, tree) pairs whose cell may contain a vector that meets the query's minimum score."""
        query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
        upper_bounds = np.minimum(
            queries @ self.pivots.T + query_norms * self.radii, query_norms * self.norms
        )
        margin = DISTANCE_TOLERANCE * query_norms * (self.norms + self.radii)
        rows, cells = np.nonzero(upper_bounds + margin >= min_scores[:, None])
        tree_counts = np.diff(self.tree_bounds)[cells]
        return np.repeat(rows, tree_counts), arrays.ranges(
            self.tree_bounds[cells], tree_counts
        )


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Compute ``n_pivots`` centroids of a sample using k-means++ seeding and a few iterations of Lloyd's algorithm."""
    rng = np.random.default_rng(0)
    sq_norms = np.einsum("ij,ij->i", sample, sample)
    pivots = np.zeros((n_pivots, sample.shape[1]))
    min_sq_dists = np.full(len(sample), 4 * sq_norms.max(initial=0))
    for pivot in pivots if len(sample) else ():
        pivot[:] = sample[np.argmax(min_sq_dists / rng.exponential(size=len(sample)))]
        min_sq_dists = np.minimum(
            min_sq_dists, sq_norms - 2 * (sample @ pivot) + pivot @ pivot
        )
    for _ in range(KMEANS_ITERATIONS):
        cells = assign_nearest_pivots(sample, pivots)
        sums = np.zeros_like(pivots)
        np.add.at(sums, cells, sample)
        sizes = np.bincount(cells, minlength=n_pivots)[:, None]
        pivots = np.where(sizes > 0, sums / np.maximum(sizes, 1), pivots)
    return pivots


def assign_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the index of the nearest pivot for each vector."""
    half_sq_norms = (pivots**2).sum(axis=1) / 2
    batches = np.array_split(vectors, len(vectors) * len(pivots) // 2**20 + 1)
    return np.concatenate(
        [(batch @ pivots.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )
