"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011).

Examples are partitioned into blocks. Most terms have short posting lists, which are scored exhaustively. The longest
lists hold most of the postings, so each stores its maximum weight per block. The dot product of the query weights
with those maxima, plus the block's best short-list score, is an upper bound on the score of any example in the block.
A block's long lists are read only if that bound reaches the current k-th best score.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from panelprep.llm.arrays import (
    lengths_to_bounds,
    positions_within_runs,
    ranges,
    row_sums,
    find_run_bounds,
)

BLOCK_SIZE = 64
LONG_POSTING_LIST_THRESHOLD = 768
# Target size of a query batch, counted as score matrix cells plus short-list postings.
CELLS_PER_BATCH = 1_000_000
# Round scores so that ties do not depend on floating-point summation order.
ROUNDING_DIGITS = 12
_SCORE_TOLERANCE = 10.0 ** (1 - ROUNDING_DIGITS)


class SparseRows(NamedTuple):
    """Sparse vectors with positive weights in CSR format; row ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entries of the selected rows as parallel arrays of indices into ``rows``, terms and weights."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        entries = ranges(self.bounds[rows], lengths)
        return (
            np.repeat(np.arange(len(rows)), lengths),
            self.terms[entries],
            self.weights[entries],
        )


class Neighbours(NamedTuple):
    """Matches sorted by query and then by descending score, plus the number of blocks scored to find them."""

    query: np.ndarray
    example: np.ndarray
    score: np.ndarray
    scored_blocks: int


class BlockMaxIndex:
    """A block-max inverted index over ``examples``, whose term IDs must be less than ``term_count``.

    Examples with the same ``groups`` value share blocks. Grouping similar examples lowers the other blocks' upper bounds.
    """

    def __init__(
        self,
        examples: SparseRows,
        term_count: int,
        block_size: int = BLOCK_SIZE,
        num_long_lists: int = LONG_POSTING_LIST_THRESHOLD,
        groups: np.ndarray | None = None,
    ) -> None:
        num_examples = len(examples.bounds) - 1
        self._examples = (
            np.arange(num_examples)
            if groups is None
            else np.argsort(groups, kind="stable")
        )
        self._shape = (num_examples // block_size + 1, block_size)
        positions, terms, weights = examples.take(self._examples)
        term_order = np.argsort(terms, kind="stable")
        lengths = np.bincount(terms, minlength=term_count)
        self._lists = SparseRows(
            positions[term_order].astype(np.int32),
            weights[term_order],
            lengths_to_bounds(lengths),
        )
        self._long_terms = np.argsort(-lengths, kind="stable")[:num_long_lists].copy()

    def nearest(self, queries: SparseRows, k: int) -> Neighbours:
        """Return each query's top ``k`` examples by positive dot product, breaking ties by lowest example index."""
        non_empty_rows = np.flatnonzero(np.diff(queries.bounds))
        lengths = (
            self._lists.bounds[queries.terms + 1] - self._lists.bounds[queries.terms]
        )
        posting_counts = row_sums(
            lengths * (self._long[0][queries.terms] < 0), queries.bounds
        )[non_empty_rows]
        batches = np.split(
            non_empty_rows,
            find_run_bounds(
                np.cumsum(posting_counts + len(self._examples)) // CELLS_PER_BATCH
            )[1:-1],
        )
        *fields, scored_blocks = zip(
            *(self._search(queries, rows, k) for rows in batches)
        )
        return Neighbours(*map(np.concatenate, fields), sum(scored_blocks))

    @cached_property
    def _long(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each term's long-list ID (-1 for short lists), the long-list weights by block, and the block maxima."""
        long_list_ids = np.full(len(self._lists.bounds) - 1, -1, np.int32)
        long_list_ids[self._long_terms] = np.arange(len(self._long_terms))
        list_idx, positions, weights = self._lists.take(self._long_terms)
        blocks = np.zeros((self._shape[0], len(self._long_terms), self._shape[1]))
        blocks[positions // self._shape[1], list_idx, positions % self._shape[1]] = (
            weights
        )
        return long_list_ids, blocks, blocks.max(axis=2).T

    def _search(self, queries: SparseRows, rows: np.ndarray, k: int) -> Neighbours:
        (long_list_ids, blocks, block_maxima), width = (
            self._long,
            self._shape[0] * self._shape[1],
        )
        query_idx, terms, weights = queries.take(rows)
        is_long = long_list_ids[terms] >= 0
        long_weights = np.zeros((len(rows), len(block_maxima)))
        long_weights[query_idx[is_long], long_list_ids[terms[is_long]]] = weights[
            is_long
        ]

        query_idx = query_idx[~is_long]
        terms = terms[~is_long]
        weights = weights[~is_long]
        lengths = self._lists.bounds[terms + 1] - self._lists.bounds[terms]
        postings = ranges(self._lists.bounds[terms], lengths)
        flat_indices = (
            np.repeat(query_idx * width, lengths) + self._lists.terms[postings]
        )
        partial_scores = np.bincount(
            flat_indices,
            np.repeat(weights, lengths) * self._lists.weights[postings],
            len(rows) * width,
        )
        scores = partial_scores.astype(float, copy=False).reshape(
            len(rows), *self._shape
        )
        best_scores = scores.max(axis=2)
        upper_bounds = best_scores + long_weights @ block_maxima

        def meets_threshold(values: np.ndarray) -> np.ndarray:
            """Flag values that could be in the top k, using the k-th highest per-block best score as a lower bound."""
            threshold = (
                np.sort(best_scores, axis=1)[:, -k, None] if k <= len(blocks) else 0
            )
            return values >= np.maximum(threshold - _SCORE_TOLERANCE, _SCORE_TOLERANCE)

        def score_blocks(mask: np.ndarray) -> int:
            for block in np.flatnonzero(mask.any(axis=0)):
                active = np.flatnonzero(mask[:, block])
                scores[active, block] = full_scores = (
                    scores[active, block] + long_weights[active] @ blocks[block]
                )
                best_scores[active, block] = full_scores.max(axis=1)
            return np.count_nonzero(mask)

        initial_candidates = meets_threshold(best_scores)
        scored_blocks = score_blocks(initial_candidates) + score_blocks(
            meets_threshold(upper_bounds) & ~initial_candidates
        )
        scores = scores.reshape(len(rows), width)
        row, position = np.nonzero(meets_threshold(scores))
        example = self._examples[position]
        score = scores[row, position].round(ROUNDING_DIGITS)
        order = np.lexsort((example, -score, row))
        order = order[positions_within_runs(row[order]) < k]
        return Neighbours(rows[row[order]], example[order], score[order], scored_blocks)
