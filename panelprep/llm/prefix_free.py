"""Prefix-free parsing (Boucher et al., "Prefix-free parsing for building big BWTs", 2019).

Whether a window of bytes is a trigger depends only on its content. A phrase runs from one trigger to the end of the
next, so no phrase suffix longer than a window is a proper prefix of another. Two suffixes of the text can therefore be
compared by their phrase suffixes, with ties broken by the rest of the parse. Only the dictionary of distinct phrases
and the parse have to be sorted, and both are small when the text is repetitive.

A window is a trigger if its minimum four-byte rolling hash is at its first or last position. Unlike testing the hash
against a modulus, this bounds the distance between triggers, and therefore the phrase length.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from panelprep.llm.arrays import (
    rolling_hashes,
    bounds_to_row_indices,
    find_run_bounds,
    sliding_minimum,
)

HASHED_BYTES = 4


class PrefixFreeParse(NamedTuple):
    """The phrases of a batch of texts, in order. An ``inner`` phrase begins and ends with a trigger."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    inner: np.ndarray


def trigger_width(length: int) -> int:
    """Return the largest window size for which every string of ``length`` bytes contains a complete inner phrase."""
    return (length + 1 + 2 * HASHED_BYTES) // 3


def parse_phrases(data: np.ndarray, bounds: np.ndarray, window: int) -> PrefixFreeParse:
    """Split each text into phrases that overlap by ``window`` bytes."""
    hashes = rolling_hashes(data.astype(np.uint32), HASHED_BYTES)
    minima = sliding_minimum(hashes, window - HASHED_BYTES + 1)
    is_trigger = np.zeros(len(data) + 1, bool)
    is_trigger[: len(minima)] = (minima == hashes[: len(minima)]) | (
        minima == hashes[window - HASHED_BYTES :]
    )
    cross_boundary_starts = bounds[1:, None] - np.arange(1, window)
    is_trigger[cross_boundary_starts[cross_boundary_starts >= 0]] = False

    is_start = is_trigger.copy()
    is_start[bounds] = True
    starts = np.flatnonzero(is_start[:-1])
    rows = bounds_to_row_indices(np.searchsorted(starts, bounds))
    next_starts = np.append(starts[1:], len(data))[: len(starts)]
    text_ends = bounds[rows + 1]
    return PrefixFreeParse(
        starts,
        np.minimum(next_starts + window, text_ends),
        rows,
        is_trigger[starts] & (next_starts < text_ends),
    )


def argsort_suffixes(
    data: np.ndarray, bounds: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    """Return the indices that sort the suffixes at ``positions``. Each suffix stops at the end of its own text."""
    phrases = parse_phrases(data, bounds, window)
    phrase_ranks, dictionary = _rank_strings(data, phrases.starts, phrases.ends)
    phrase_indices = np.searchsorted(phrases.starts, positions, "right") - 1

    # Deduplicate suffixes by mapping each to the same offset in the dictionary's copy of its phrase.
    entries = dictionary[phrase_ranks[phrase_indices]]
    canonical_positions = (
        positions - phrases.starts[phrase_indices] + phrases.starts[entries]
    )
    suffix_ends = np.zeros(len(data), np.int64)
    suffix_ends[canonical_positions] = phrases.ends[entries]
    suffix_starts = np.flatnonzero(suffix_ends)
    suffix_ranks = np.zeros(len(data), np.int64)
    suffix_ranks[suffix_starts] = _rank_strings(
        data, suffix_starts, suffix_ends[suffix_starts]
    )[0]

    next_parse_ranks = _shift_ranks(
        _rank_parse_suffixes(phrase_ranks, phrases.rows), phrases.rows, 1
    )
    return np.argsort(
        suffix_ranks[canonical_positions] * (len(phrase_ranks) + 1)
        + next_parse_ranks[phrase_indices]
    )


def extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a matrix of the ``width`` bytes at each start offset, zero-padded past the end of the data."""
    return sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]


def _rank_strings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense lexicographic rank of each short span, and the index of one representative span per rank."""
    lengths = ends - starts
    width = int(lengths.max(initial=0)) + 4
    padded = extract_byte_windows(data, starts, width)
    padded *= np.tri(width, k=-1, dtype=np.uint8)[lengths]
    # Append the length to distinguish padding from zero bytes in the text.
    padded[:, -4:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    return _rank(padded.view(f"S{width}").reshape(-1))


def _rank_parse_suffixes(ranks: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of the parse by prefix doubling."""
    step = 1
    max_length = np.diff(find_run_bounds(rows)).max(initial=0)
    while step < max_length:
        ranks = _rank(ranks * (len(ranks) + 1) + _shift_ranks(ranks, rows, step))[0]
        step *= 2
    return ranks


def _shift_ranks(ranks: np.ndarray, rows: np.ndarray, step: int) -> np.ndarray:
    """Return 1 plus the rank ``step`` phrases ahead, or 0 past the end of the text."""
    shifted = np.zeros_like(ranks)
    shifted[:-step] = np.where(rows[step:] == rows[:-step], ranks[step:] + 1, 0)
    return shifted


def _rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    bounds = find_run_bounds(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = bounds_to_row_indices(bounds)
    return ranks, order[bounds[:-1]]
