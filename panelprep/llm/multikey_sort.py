"""Count frequent prefixes of suffixes using multikey quicksort (Bentley and Sedgewick, 1997).

Only pointers are reordered. Each partition is split three ways around a pivot, using the symbol at its current depth.
The less-than and greater-than partitions stay at that depth. The equal partition shares a longer prefix, whose count
is the partition's size, and advances by one symbol. Partitions with too few suffixes to contain a frequent prefix are
pruned. All active partitions are split in one vectorized step.
"""

from typing import NamedTuple

import numpy as np

from panelprep.llm import arrays

# Sentinel that terminates every suffix.
END = -1
_SMALLER, _EQUAL, _LARGER = range(3)


class Prefixes(NamedTuple):
    """Frequent prefixes, each with a pointer to one occurrence, its length in symbols, and its count."""

    pointers: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def find_frequent_prefixes(
    symbols: np.ndarray,
    pointers: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
    min_count: int,
) -> Prefixes:
    """Return the prefixes of up to ``max_depth`` symbols that occur at least ``min_count`` times within a partition.

    ``pointers`` are indices into ``symbols``, and ``weights`` gives the number of identical suffixes each represents.
    The pointers start out in consecutive, non-empty partitions of the given ``sizes``.
    """
    depths = np.zeros(len(sizes), np.int32)
    results = []
    rng = np.random.default_rng(0)
    # A cursor is a pointer plus the depth of its partition.
    cursors = pointers.astype(np.int32)
    while len(sizes):
        starts = arrays.lengths_to_bounds(sizes)[:-1]
        keys = symbols[cursors]
        pivots = np.sort(
            keys[starts + rng.integers(sizes, size=(3, len(sizes)))], axis=0
        )[1]
        pivot_per_key = np.repeat(pivots, sizes)
        partitions = []
        for side, mask in (
            (_SMALLER, keys < pivot_per_key),
            (_EQUAL, keys == pivot_per_key),
            (_LARGER, keys > pivot_per_key),
        ):
            indices = np.flatnonzero(mask)
            bounds = np.append(np.searchsorted(indices, starts), len(indices))
            counts = arrays.row_sums(weights[indices], bounds)
            lengths = np.diff(bounds)
            is_active = counts >= min_count
            depth_step = side == _EQUAL
            if depth_step:
                is_active &= pivots != END
                prefix_pointers = (
                    cursors[indices[bounds[:-1][is_active]]] - depths[is_active]
                )
                results.append(
                    (prefix_pointers, depths[is_active] + 1, counts[is_active])
                )
                is_active &= depths + 1 < max_depth
            indices = indices[np.repeat(is_active, lengths)]
            partitions.append(
                (
                    cursors[indices] + depth_step,
                    weights[indices],
                    lengths[is_active],
                    depths[is_active] + depth_step,
                )
            )
        cursors, weights, sizes, depths = map(np.concatenate, zip(*partitions))
    return (
        Prefixes(*map(np.concatenate, zip(*results)))
        if results
        else Prefixes(pointers[:0], depths, weights[:0])
    )
