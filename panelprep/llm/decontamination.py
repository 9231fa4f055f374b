"""Detect and remove benchmark contamination in training documents.

Texts are compared by word: ASCII letters are lowercased, and non-alphanumeric ASCII characters are delimiters. The
sliding windows (word n-grams) of the benchmark items are stored in a broadcast hash set. Each task hashes every window
of its documents, probes the set, and verifies each hit word by word, so hash collisions cause no false positives. The
corpus isn't shuffled.

The benchmark size is measured first. If it exceeds ``max_index_bytes``, the benchmark is split into partitions of that
size, each requiring its own pass over the corpus; only the hits are kept between passes.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from panelprep.llm import arrays
from panelprep.llm.corpus import row_key
from panelprep.llm.tasks import save, ship_code, slice_batches

WINDOW_WORDS = 10
# Maximum text size of one benchmark partition. Its index is about ten times larger.
MAX_INDEX_BYTES = 8 << 20
# Longer items are split into overlapping segments of this many windows, so no single item overflows a partition.
WINDOWS_PER_SEGMENT = 4_096
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_IS_WORD_BYTE = np.array([code >= 0x80 or chr(code).isalnum() for code in range(256)])
_SPANS = "array<struct<start: long, end: long>>"
_ITEMS = "array<string>"
# The hash set's prefilter has a false positive rate of about 1 / 2**_FILTER_SPARSITY.
_FILTER_SPARSITY = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Match each row against a ``benchmark`` of ``(item_id, text)`` and return ``(doc_id, n_words, spans, items)``.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. ``spans`` holds the maximal
    runs of words covered by matching windows, as 0-based ``(start, end)`` word offsets with an exclusive end.
    ``items`` holds the ids of the matched items, as sorted strings.

    Null, empty and delimiter-only texts have no words in either input, and an empty benchmark matches nothing. Rows
    with null or duplicate ids are each scanned. Duplicate item ids are listed once; null ones match but aren't listed.
    """
    scanned = _scan_documents(
        docs.select("doc_id", "text"), benchmark, window, max_index_bytes
    )
    doc_id = col("row.doc_id").cast("long").alias("doc_id")
    return scanned.select(doc_id, "found.n_words", "found.spans", "found.items")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_share: float = 0.0,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Keep the rows of ``docs`` in which :func:`find_contamination` flags at most ``max_share`` of the words."""
    is_clean = count_covered_words(col("found.spans")) <= max_share * col(
        "found.n_words"
    )
    return (
        _scan_documents(docs, benchmark, window, max_index_bytes)
        .where(is_clean)
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Remove each contaminated span, from its first word through its last. All rows are kept, and nulls stay null."""
    scanned = _scan_documents(docs, benchmark, window, max_index_bytes, cut=True)
    clean_text = when(
        F.size("found.spans") > 0, col("found.kept").cast("string")
    ).otherwise(col("row.text"))
    return scanned.select(col("row").withField("text", clean_text).alias("row")).select(
        "row.*"
    )


def count_covered_words(spans: Column) -> Column:
    """Return the total number of words in ``spans``."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


class Words(NamedTuple):
    """Normalized words of a text column, stored as spans of ``data``, with their ``bounds`` per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        data, bounds = arrays.flat(texts)
        return cls(
            arrays.lower_ascii(data),
            *arrays.find_word_spans(_IS_WORD_BYTE[data], bounds),
        )

    def hashes(self) -> np.ndarray:
        return arrays.hash_spans(self.data, self.starts, self.ends)

    def values(self) -> pa.Array:
        return arrays.spans_to_binary_array(self.data, self.starts, self.ends)


class _WindowSet:
    """Distinct windows of one width, sorted by hash, each with one position and all the items that contain it."""

    def __init__(
        self,
        hashes: np.ndarray,
        words: np.ndarray,
        positions: np.ndarray,
        items: np.ndarray,
    ) -> None:
        order = np.lexsort((items, *words, hashes))
        order = order[arrays.find_run_bounds(items[order], *words[:, order])[:-1]]
        self.items = items[order]
        self.item_bounds = arrays.find_run_bounds(*words[:, order])
        unique_idx = order[self.item_bounds[:-1]]
        self.hashes = hashes[unique_idx]
        self.places = positions[unique_idx]
        self._shift = 64 - len(unique_idx).bit_length() - _FILTER_SPARSITY
        self._filter = np.zeros(2 ** (64 - self._shift), bool)
        self._filter[self.hashes >> self._shift] = True

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``hashes`` and the window index for every hash match."""
        filter_hits = np.flatnonzero(
            self._filter[(hashes >> self._shift).view(np.int64)]
        )
        starts, ends = (
            np.searchsorted(self.hashes, hashes[filter_hits], side)
            for side in ("left", "right")
        )
        return np.repeat(filter_hits, ends - starts), arrays.ranges(
            starts, ends - starts
        )


class WindowIndex:
    """An index of the windows in a table of ``(item_id, text)``, with one hash set per window width."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words.of(items["text"])
        self._words, self._vocabulary = arrays.numbered(words.values())
        self._item_ids = items["item_id"].combine_chunks()
        lengths = np.diff(words.bounds)
        hashes = words.hashes()
        widths = np.minimum(lengths, window)
        self._sets = {}
        for width in np.unique(widths[widths > 0]).tolist():
            item_idx = np.flatnonzero(widths == width)
            positions = arrays.ranges(
                words.bounds[item_idx], lengths[item_idx] - width + 1
            )
            window_words = self._words[np.arange(width)[:, None] + positions]
            window_items = np.repeat(item_idx, lengths[item_idx] - width + 1)
            self._sets[width] = _WindowSet(
                arrays.rolling_hashes(hashes, width)[positions],
                window_words,
                positions,
                window_items,
            )

    def hits(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
        """Yield, per width, the start and end word offsets of verified matches, and paired row indices and item ids."""
        hashes = words.hashes()
        for width, window_set in self._sets.items():
            positions, windows = window_set.candidates(
                arrays.rolling_hashes(hashes, width)
            )
            if not len(positions):
                continue
            rows = np.searchsorted(words.bounds, positions, "right") - 1
            matches = np.flatnonzero(positions + width <= words.bounds[rows + 1])
            values = words.values()
            for offset in range(width):
                expected = self._vocabulary.take(
                    self._words[window_set.places[windows[matches]] + offset]
                )
                matches = matches[
                    pc.equal(
                        values.take(positions[matches] + offset), expected
                    ).to_numpy(zero_copy_only=False)
                ]
            rows, windows = np.divmod(
                np.unique(rows[matches] * len(window_set.places) + windows[matches]),
                len(window_set.places),
            )
            counts = (
                window_set.item_bounds[windows + 1] - window_set.item_bounds[windows]
            )
            items = window_set.items[
                arrays.ranges(window_set.item_bounds[windows], counts)
            ]
            yield positions[matches], positions[matches] + width, np.repeat(
                rows, counts
            ), self._item_ids.take(items)


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    max_index_bytes: int,
    cut: bool = False,
) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct, with its benchmark matches in ``found``."""
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    spark = docs.sparkSession
    ship_code(spark)

    def broadcast_index(partition: DataFrame) -> Broadcast:
        return spark.sparkContext.broadcast(WindowIndex(partition.toArrow(), window))

    def find_hits(partition: DataFrame) -> DataFrame:
        index = broadcast_index(partition)
        scanned = keyed_rows.withColumns(null_hit_cols).select(
            "key", _match_windows(index, False).alias("found")
        )
        hits = save(
            scanned.select("key", "found.spans", "found.items")
            .where("size(spans) > 0")
            .distinct(),
            "hits",
        )
        index.destroy()
        return hits

    *prior_partitions, last_partition = _parts(benchmark, window, max_index_bytes)
    keyed_rows = docs.select(row_key().alias("key"), struct("*").alias("row"))
    null_hit_cols = {"spans": lit(None).cast(_SPANS), "items": lit(None).cast(_ITEMS)}
    if prior_partitions:
        agg_exprs = (flatten(collect_list(name)).alias(name) for name in null_hit_cols)
        hits = (
            reduce(DataFrame.union, map(find_hits, prior_partitions))
            .groupBy("key")
            .agg(*agg_exprs)
        )
        keyed_rows = keyed_rows.join(hits.hint("merge"), "key", "left")
    else:
        keyed_rows = keyed_rows.withColumns(null_hit_cols)
    return keyed_rows.select(
        "row", _match_windows(broadcast_index(last_partition), cut).alias("found")
    )


def _parts(benchmark: DataFrame, window: int, max_index_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct ``(item_id, text)`` segments so each partition fits in ``max_index_bytes``.

    A partition can exceed the limit only by the size of its largest segment.
    """
    words = array_remove(split(col("text").cast("string"), SEPARATOR_PATTERN), "")
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), words.alias("words")
    )
    starts = sequence(
        lit(1), greatest(F.size("words") - window + 1, lit(1)), lit(WINDOWS_PER_SEGMENT)
    )
    texts = transform(
        starts,
        lambda pos: array_join(
            F.slice("words", pos, WINDOWS_PER_SEGMENT + window - 1), " "
        ),
    )
    segments = (
        items.where("size(words) > 0")
        .select("item_id", explode(texts).alias("text"))
        .distinct()
    )
    size = octet_length("text") + zeroifnull(octet_length("item_id"))

    partition_count = 1
    while True:
        partition_id = pmod(xxhash64("item_id", "text"), lit(partition_count))
        sizes = segments.groupBy(partition_id).agg(
            (F.sum(size) - F.max(size)).alias("size")
        )
        if (max_size := sizes.agg(F.max("size")).first()[0] or 0) <= max_index_bytes:
            return [segments.where(partition_id == i) for i in range(partition_count)]
        partition_count = math.ceil(partition_count * max_size / max_index_bytes)


def _match_windows(index: Broadcast, cut: bool) -> Column:
    """Match ``row.text`` against ``index`` and merge in the ``spans`` and ``items`` columns from earlier passes."""

    @arrow_udf(f"n_words long, spans {_SPANS}, items {_ITEMS}, kept binary")
    def scan_windows(texts: pa.Array, spans: pa.Array, items: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "spans": spans, "items": items})
        return pa.concat_arrays(
            [
                _scan_batch(part, index.value, cut)
                for part in slice_batches([batch], "text")
            ]
        )

    return scan_windows(col("row.text").cast("string"), "spans", "items")


def _scan_batch(batch: pa.RecordBatch, index: WindowIndex, cut: bool) -> pa.StructArray:
    words = Words.of(batch["text"])
    prior_spans, offsets = (
        batch["spans"].flatten(),
        words.bounds[batch["spans"].value_parent_indices().to_numpy()],
    )
    prior_hits = (
        *(prior_spans.field(name).to_numpy() + offsets for name in ("start", "end")),
        batch["items"].value_parent_indices().to_numpy(),
        batch["items"].flatten(),
    )
    starts, ends, rows, items = zip(prior_hits, *index.hits(words))

    start_counts, end_counts = (
        np.bincount(np.concatenate(pos), minlength=len(words.starts) + 1)
        for pos in (starts, ends)
    )
    starts, ends, span_bounds = arrays.find_word_spans(
        np.cumsum(start_counts - end_counts)[:-1] > 0, words.bounds
    )
    offsets = words.bounds[arrays.bounds_to_row_indices(span_bounds)]
    spans = pa.StructArray.from_arrays(
        [starts - offsets, ends - offsets], ["start", "end"]
    )

    matched_items = pa.table(
        {"row": np.concatenate(rows), "item": pa.concat_arrays(items)}
    ).drop_null()
    matched_items = matched_items.group_by(
        ["row", "item"], use_threads=False
    ).aggregate([])
    matched_items = matched_items.sort_by([("row", "ascending"), ("item", "ascending")])
    item_bounds = np.searchsorted(
        matched_items["row"].to_numpy(), np.arange(len(batch) + 1)
    )
    fields = {
        "n_words": np.diff(words.bounds),
        "spans": arrays.to_list_array(spans, span_bounds),
        "items": arrays.to_list_array(
            matched_items["item"].combine_chunks(), item_bounds
        ),
        "kept": (
            _without(batch["text"], words.starts[starts], words.ends[ends - 1])
            if cut
            else pa.nulls(len(batch))
        ),
    }
    fields["kept"] = fields["kept"].cast(pa.binary())
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _without(texts: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    data, bounds = arrays.flat(texts)
    keep_mask = np.ones(len(data), bool)
    keep_mask[arrays.ranges(starts, ends - starts)] = False
    return arrays.to_binary_array(
        data[keep_mask], arrays.lengths_to_bounds(arrays.row_sums(keep_mask, bounds))
    )
