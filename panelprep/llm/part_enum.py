"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Sufficiently similar sets in the same size band differ in at most k features. The feature domain is partitioned into
more than k / 2 groups, so some group contains at most one difference. Each group is split into three parts, and each
subset of two parts yields a signature: the hash of the set's features in those parts. One subset excludes that
difference, so the two sets share its signature.

This implementation uses twice the required number of groups. Similar sets then share a known minimum number of
signatures rather than just one, which filters out most sets that merely have a passage in common.
"""

from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from panelprep.llm.arrays import (
    GOLDEN,
    lengths_to_bounds,
    mix64,
    ranges,
    row_sums,
    bounds_to_row_indices,
)

PARTS = 3
SUBSETS = list(combinations(range(PARTS), PARTS - 1))
MAX_SIGNATURES_CHANGED_PER_DIFF = PARTS - 1
# Without extra groups, all features of a very small set would often hash to the same part.
EXTRA_GROUPS = 8


class Signatures(NamedTuple):
    """``values[bounds[i]:bounds[i + 1]]`` are the signatures of set ``row[i]`` in the size band ``band[i]``.

    A similar set shares at least ``needed[i]`` of them, provided the larger of the two sets belongs to that band.
    """

    values: np.ndarray
    bounds: np.ndarray
    row: np.ndarray
    band: np.ndarray
    needed: np.ndarray

    def with_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures and the row index of the set each belongs to."""
        return self.values, self.row[bounds_to_row_indices(self.bounds)]


def compute_signatures(
    features: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> Signatures:
    """Compute the signatures of sets of 64-bit hashes, for a Jaccard similarity of at least ``threshold``.

    Band b covers set sizes with bit length b. Each set gets signatures for its own band and for the bands of any
    larger sets it could match.
    """
    numer, denom = threshold.as_integer_ratio()
    sizes = np.diff(bounds)
    band_counts = np.where(
        sizes > 0, _bit_lengths(sizes * denom // numer) - _bit_lengths(sizes) + 1, 0
    )
    row = np.repeat(np.arange(len(sizes)), band_counts)
    band = ranges(_bit_lengths(sizes), band_counts)
    size, max_size = sizes[row], (1 << band) - 1
    max_diffs = (
        (size + np.minimum(max_size, size * denom // numer))
        * (denom - numer)
        // (denom + numer)
    )
    n_groups = 2 * max_size * (denom - numer) // (denom + numer) + EXTRA_GROUPS
    group_bounds = lengths_to_bounds(n_groups)

    row_features = features[ranges(bounds[row], size)]
    part_indices = (row_features >> 33).astype(np.int64) * np.repeat(
        n_groups * PARTS, size
    ) >> 31
    part_hashes = np.zeros((group_bounds[-1], PARTS), np.uint64)
    np.add.at(
        part_hashes.reshape(-1),
        np.repeat(group_bounds[:-1] * PARTS, size) + part_indices,
        row_features,
    )
    projections = np.stack(
        [sum(part_hashes[:, i] for i in subset) for subset in SUBSETS], axis=1
    ).reshape(-1)

    # Unrelated sets share the signatures of subsets that are empty in both. Similar sets need those signatures only
    # if the differences can change all their others, in which case that is true of both sets.
    nonempty_parts = sum((part_hashes[:, i] != 0).astype(np.int8) for i in range(PARTS))
    keep_empty = row_sums(np.minimum(nonempty_parts, 2), group_bounds) <= max_diffs
    selected = np.flatnonzero(
        (projections != 0) | np.repeat(keep_empty, n_groups * len(SUBSETS))
    )
    subset_ids = ranges(band << 40, n_groups * len(SUBSETS))[selected].astype(np.uint64)
    signature_bounds = np.searchsorted(selected, group_bounds * len(SUBSETS))
    min_matches = np.where(
        keep_empty,
        1,
        np.maximum(
            np.diff(signature_bounds) - MAX_SIGNATURES_CHANGED_PER_DIFF * max_diffs, 1
        ),
    )
    return Signatures(
        mix64(projections[selected] + subset_ids * GOLDEN),
        signature_bounds,
        row,
        band,
        min_matches,
    )


def _bit_lengths(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)
