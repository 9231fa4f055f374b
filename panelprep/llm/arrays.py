"""NumPy views of Arrow columns, and hashing over them, for use inside tasks.

A column of strings or lists is handled flat: all ``values`` in one array, and ``bounds`` such that row ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Spans up to this many bytes are hashed eight bytes at a time, all together; longer ones one by one.
SHORT_SPAN_LENGTH = 40

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

RaggedArray = tuple[np.ndarray, np.ndarray]


def flat(
    strings: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
) -> RaggedArray:
    """The ``(values, bounds)`` of a string or binary column. Null is empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, content = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    values = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat`."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A list column with the given rows."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows that have these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The total of each row of integers or flags."""
    return np.diff(lengths_to_bounds(values)[bounds])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def take_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
    """The given spans of ``values`` as rows."""
    return values[ranges(starts, ends - starts)], lengths_to_bounds(ends - starts)


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which all ``keys`` stay the same."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def positions_within_runs(key: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on, starting afresh wherever ``key`` changes."""
    return ranges(0, np.diff(find_run_bounds(key)))


def lookup_indices(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each value stands in ``known``, or -1."""
    return pc.index_in(values, pa.array(known)).fill_null(-1).to_numpy()


def distinct_per_row(values: np.ndarray, bounds: np.ndarray) -> RaggedArray:
    """Each row's distinct values in ascending order. ``values`` is reordered in place."""
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    firsts = find_run_bounds(values, bounds_to_row_indices(bounds))[:-1]
    return values[firsts], np.searchsorted(firsts, bounds)


def find_word_spans(
    in_word: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts and ends of the runs of ``in_word`` within each row, and the bounds of each row's runs."""
    continued = np.zeros(len(in_word) + 1, bool)
    continued[1:-1] = in_word[1:] & in_word[:-1]
    continued[bounds] = False
    starts = np.flatnonzero(in_word & ~continued[:-1])
    return (
        starts,
        np.flatnonzero(in_word & ~continued[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space or one of the controls from tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return data | (data - ord("A") < 26).view(np.uint8) << 5


def spans_to_binary_array(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Spans of bytes that ascend and don't overlap, as a binary column."""
    spans_and_gaps = to_binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return spans_and_gaps.take(np.arange(0, 2 * len(starts), 2))


def numbered(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The number of each value among the distinct ones, and those, in the order in which they first occur."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into 64 bits."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _FIRST_MIXER
    values ^= values >> 27
    values *= _SECOND_MIXER
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    lengths = ends - starts
    eight_bytes_at = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN
        ^ eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, SHORT_SPAN_LENGTH, 8):
        left = lengths[longer] - done
        hashes[longer] = mix64(
            hashes[longer]
            ^ eight_bytes_at[starts[longer] + done]
            & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        )
        longer = longer[left > 8]
    hashes[longer] = [
        xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]]) for span in longer
    ]
    return hashes


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The polynomial hash of every ``width`` consecutive values, in their unsigned type. High bits are the best."""
    modulus = 256**values.itemsize
    hashes, covered = values, 1
    for doubled_plus_one in map(int, f"{width:b}"[1:]):
        hashes = hashes[:-covered] * pow(GOLDEN, covered, modulus) + hashes[covered:]
        covered *= 2
        if doubled_plus_one:
            hashes = hashes[:-1] * (GOLDEN % modulus) + values[covered:]
            covered += 1
    return hashes * (GOLDEN % modulus)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
