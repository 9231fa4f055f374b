"""Per-shard M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search.

The inner product is not a metric, so vectors are mapped onto the unit sphere: each is divided by the largest norm and
given an extra component that brings it to unit length. Queries are normalized and get 0 for that component. A higher
inner product then corresponds to a smaller Euclidean distance.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from panelprep.llm.arrays import lengths_to_bounds, positions_within_runs, ranges

PAGE_CAPACITY = 64
# Bounds are widened by more than any distance rounding error, so that rounding never prunes a valid result.
DISTANCE_TOLERANCE = 1e-6


class SearchResults(NamedTuple):
    """Results sorted by query and rank, with the number of distance computations performed."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray
    computed: int


@dataclass
class MetricTree:
    """An M-tree stored as flat entry arrays. Page ``p`` starts at ``page_bounds[p]``, and the last page is the root.

    A leaf entry's ``target`` is a vector id. A routing entry's ``target`` is a child page whose subtree lies within
    ``radius`` of the entry. ``parent_distance`` is the distance from an entry to the routing entry for its page.
    """

    page_bounds: np.ndarray
    is_leaf: np.ndarray
    vectors: np.ndarray
    target: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray

    @classmethod
    def load(
        cls, ids: np.ndarray, vectors: np.ndarray, capacity: int = PAGE_CAPACITY
    ) -> "MetricTree":
        """Bulk-load a balanced tree from the leaves up."""
        norms = _norms(vectors)
        max_norm = norms.max() or 1.0
        points = np.column_stack(
            [vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]
        )
        rows = np.arange(len(ids))
        targets = ids
        radii = np.zeros(len(ids))
        pages, leaf_count = [], None
        while len(rows) > capacity:
            routing_entries = []
            for indices in _split_into_pages(
                points[rows], np.arange(len(rows)), capacity
            ):
                members = points[rows[indices]]
                centre = np.argmax(members @ members.mean(axis=0))
                distances = _norms(members - members[centre])
                routing_entries.append(
                    (
                        rows[indices[centre]],
                        len(pages),
                        (distances + radii[indices]).max(),
                    )
                )
                pages.append(
                    (rows[indices], targets[indices], radii[indices], distances)
                )
            leaf_count = leaf_count or len(pages)
            rows, targets, radii = map(np.array, zip(*routing_entries))
        pages.append((rows, targets, radii, np.zeros(len(rows))))
        rows, *fields = map(np.concatenate, zip(*pages))
        is_leaf = np.arange(len(pages)) < (leaf_count or 1)
        return cls(
            lengths_to_bounds([len(page[0]) for page in pages]),
            is_leaf,
            vectors[rows],
            *fields,
        )

    @cached_property
    def _largest_norm(self) -> float:
        return _norms(self.vectors).max()

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
        min_scores: np.ndarray | float = -np.inf,
    ) -> SearchResults:
        """Return each query's top ``k`` inner products, skipping its id in ``excluded_ids``. Smaller ids win ties.

        Each query runs a best-first search with its own page queue, and all queries advance in one vectorized step.
        Results below a query's value in ``min_scores`` may be omitted.
        """
        scale = _norms(queries) * self._largest_norm
        if queries.dtype.kind == "i" and scale.max() >= 2.0**63:
            raise OverflowError(
                "Inner products of these vectors may not fit in 64 bits"
            )
        scale[scale == 0] = 1
        queue = np.full((len(queries), len(self.is_leaf)), np.inf)
        queue[:, -1] = 0
        query_parent_distance = np.zeros_like(queue)
        search_radius = (
            np.sqrt(np.maximum(2 - 2 * min_scores / scale, 0)) + DISTANCE_TOLERANCE
        )
        top_k = [
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, queries.dtype),
            np.empty(0),
        ]
        n_distances = 0

        while len(active := np.flatnonzero(queue.min(axis=1) < search_radius)):
            page = queue[active].argmin(axis=1)
            queue[active, page] = np.inf
            sizes = self.page_bounds[page + 1] - self.page_bounds[page]
            query, page, entry = (
                np.repeat(active, sizes),
                np.repeat(page, sizes),
                ranges(self.page_bounds[page], sizes),
            )

            # Apply the triangle inequality to stored distances to prune entries without reading their vectors.
            lower_bound = (
                np.abs(query_parent_distance[query, page] - self.parent_distance[entry])
                - self.radius[entry]
            )
            is_candidate = lower_bound < search_radius[query]
            query, entry, in_leaf = (
                query[is_candidate],
                entry[is_candidate],
                self.is_leaf[page[is_candidate]],
            )
            target, score = self.target[entry], np.einsum(
                "ij,ij->i", queries[query], self.vectors[entry]
            )
            distance = np.sqrt(np.maximum(2 - 2 * (score / scale[query]), 0))
            n_distances += len(entry)

            child_indices = query[~in_leaf], target[~in_leaf]
            queue[child_indices], query_parent_distance[child_indices] = (
                distance - self.radius[entry]
            )[~in_leaf], distance[~in_leaf]

            is_match = in_leaf & (distance < search_radius[query])
            if excluded_ids is not None:
                is_match &= target != excluded_ids[query]
            top_k = [
                np.concatenate([old, new[is_match]])
                for old, new in zip(top_k, (query, target, score, distance))
            ]
            order = np.lexsort((top_k[1], -top_k[2], top_k[0]))
            rank = positions_within_runs(top_k[0][order])
            search_radius[top_k[0][order[rank == k - 1]]] = (
                top_k[3][order[rank == k - 1]] + DISTANCE_TOLERANCE
            )
            top_k = [field[order[rank < k]] for field in top_k]
        return SearchResults(*top_k[:3], n_distances)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64, copy=False), axis=1)


def _split_into_pages(
    points: np.ndarray, indices: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Recursively bisect ``indices`` into full pages by projecting onto the line between two distant points."""
    if len(indices) <= capacity:
        return [indices]
    members = points[indices]
    pivot_a = members[np.argmin(members @ members[0])]
    pivot_b = members[np.argmin(members @ pivot_a)]
    sorted_indices = indices[np.argsort(members @ (pivot_a - pivot_b))]
    mid = (len(indices) + capacity - 1) // capacity // 2 * capacity
    return _split_into_pages(
        points, sorted_indices[:mid], capacity
    ) + _split_into_pages(points, sorted_indices[mid:], capacity)
