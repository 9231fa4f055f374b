"""Suffix-array deduplication: remove every passage that also occurs in an earlier document.

1. Deduplicate identical texts. All but the first occurrence have their entire text removed.
2. Parse the corpus into prefix-free phrases. A substring can be repeated only if all of its phrases are, which
   narrows the search to the repetitive regions of each text.
3. Shard the suffixes that start in those regions by anchor, the minimum rolling hash of their leading bytes, so
   suffixes with the same prefix are co-located. Consecutive suffixes with the same anchor are shuffled together as
   one text segment (see ``_Stretches``).
4. Sort each shard's suffixes using the suffix arrays of its dictionary and its parse. Within each group that shares
   a prefix, remove those bytes from all but the earliest document.
5. Handle skew from hot anchors, which have too many segments for one shard. These anchors are stored in a lookup
   table and their segments are salted across several shards. The earliest occurrences in each of those shards are
   then reshuffled by their full prefix for a second pass.

Hashes are only used to find candidates. Removal is decided by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from panelprep.functions.columns import evaluate_once
from panelprep.llm import arrays, prefix_free
from panelprep.llm.corpus import (
    deduplicate_texts,
    select_id_and_text,
    to_keyed_rows,
    row_key,
)
from panelprep.llm.shared_keys import is_shared, find_shared_keys
from panelprep.llm.tasks import (
    Columns,
    map_partitions,
    map_shards,
    map_slices,
    save,
    saved_alone,
    compute_shard_count,
    slice_batches,
    total,
)
from panelprep.operators.joins import lookup_join

PASSAGE_BYTES = 50
SHORTEST_PASSAGE = 8
REGION_BYTES_PER_SHARD = 1_000_000
SUFFIXES_PER_STRETCH = 256
# An anchor with about this many segments is hot. The sampling rate is set to sample about HOT_EVIDENCE of them.
HOT_STRETCHES = 2_000
HOT_EVIDENCE = 20

_LAST_ID = np.iinfo(np.int64).max
_STRETCH = "node long, doc_id long, start int, end int, text binary"


def find_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` for each row: the removed UTF-8 byte spans and the remaining bytes.

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs in a document with a smaller id.
    Substrings are matched against the original input and never cross documents. ``spans`` are maximal, sorted and
    end-exclusive. Null, empty and short texts are unchanged. Repeats within a text or between rows with the same id
    are ignored, and null ids sort last. Each text is parsed in full by a single task, which needs up to 100 times
    the text's size in memory.
    """
    remaining_bytes = evaluate_once(
        col("row.text").cast("binary"), lambda data: _without(data, col("spans"))
    )
    return _with_repeated_spans(select_id_and_text(docs), length).select(
        "row.doc_id", "n_bytes", "spans", remaining_bytes.alias("kept")
    )


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Return ``docs`` with the spans found by :func:`find_repeated_passages` removed from ``text``.

    Partially covered characters are removed entirely. All rows are kept, even if empty, and null text stays null.
    """
    remaining_text = evaluate_once(
        col("row.text").cast("string").cast("binary"), _remove_span_characters
    ).cast("string")
    return (
        _with_repeated_spans(docs, length)
        .select(col("row").withField("text", remaining_text).alias("row"))
        .select("row.*")
    )


def _remove_span_characters(data: Column) -> Column:
    """Remove every UTF-8 character of ``data`` that overlaps a span in the ``spans`` column."""

    def align_to_char_boundary(position: Column, step: int) -> Column:
        def is_continuation(steps: int) -> Column:
            return substring(data, position + steps * step + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )

        return position + step * when(~is_continuation(0), 0).when(
            ~is_continuation(1), 1
        ).when(~is_continuation(2), 2).otherwise(3)

    def expand_span(span: Column) -> Column:
        return struct(
            align_to_char_boundary(span.start, -1).alias("start"),
            align_to_char_boundary(span.end, 1).alias("end"),
        )

    return _without(data, transform("spans", expand_span))


def _without(data: Column, spans: Column) -> Column:
    """Remove the sorted byte ``spans`` from ``data``, which is read once per span and so must already be evaluated."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    # array_join copies bytes without UTF-8 validation and, unlike a fold, runs in linear time.
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return when(data.isNotNull(), array_join(gaps, "").cast("binary"))


def _with_repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    if length < SHORTEST_PASSAGE:
        raise ValueError(
            f"A passage needs at least {SHORTEST_PASSAGE} bytes, not {length}"
        )
    n_bytes = coalesce(octet_length("row.text"), lit(0))
    # Exact duplicates of an earlier text have no match in the join, so their span defaults to the whole text.
    full_text_spans = array(struct(lit(0).alias("start"), n_bytes.alias("end")))
    spans = coalesce(
        "spans", F.filter(full_text_spans, lambda span: span.end >= length)
    )
    rows = to_keyed_rows(docs).join(
        _spans_of_first_copies(docs, length).hint("merge"), "key", "left"
    )
    return rows.select(
        "row", n_bytes.cast("long").alias("n_bytes"), spans.alias("spans")
    )


@saved_alone
def _spans_of_first_copies(docs: DataFrame, length: int) -> DataFrame:
    texts = deduplicate_texts(docs.where(octet_length("text") >= length))
    regions = _repetitive_regions(texts, length)
    shards = compute_shard_count(
        docs.sparkSession, total(regions, "n_bytes"), REGION_BYTES_PER_SHARD
    )

    def find_removals(segments: DataFrame) -> DataFrame:
        return map_shards(
            segments, partial(_find_spans_to_remove, length=length), _STRETCH
        )

    def collect_spans_by_node(rows: pa.Table) -> Columns:
        nodes, starts, ends = _merge_spans(
            *(rows[name].to_numpy() for name in ("node", "start", "end"))
        )
        bounds = arrays.find_run_bounds(nodes)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return {
            "node": nodes[bounds[:-1]],
            "spans": arrays.to_list_array(spans, bounds),
        }

    hot_anchors = _hot_anchors(regions, length)
    salt = zeroifnull(pmod(xxhash64("node", "start"), "pieces"))
    salted_cols = {
        "shard": (col("shard") + salt) % shards,
        "is_spread": col("pieces").isNotNull(),
    }
    segments = lookup_join(
        _assign_segments_to_shards(regions, length, shards),
        hot_anchors,
        ["anchor"],
        "left",
    )
    removals = find_removals(segments.withColumns(salted_cols).drop("anchor", "pieces"))
    if not hot_anchors.isEmpty():
        first_pass = save(removals, "first-deal")
        reshard_cols = {
            "shard": pmod(xxhash64("text"), lit(shards)),
            "is_spread": lit(False),
        }
        removals = first_pass.where("text IS NULL").union(
            find_removals(
                first_pass.where("text IS NOT NULL").withColumns(reshard_cols)
            )
        )
    removals = removals.select(
        "node", "start", "end", pmod(xxhash64("node"), lit(shards)).alias("shard")
    )
    spans = map_shards(
        removals,
        collect_spans_by_node,
        "node long, spans array<struct<start: int, end: int>>",
    )
    first_occurrences = texts.select(
        "node", row_key(col("digest"), "first_id").alias("key")
    )
    return first_occurrences.join(spans.hint("merge"), "node", "left").select(
        "key", coalesce("spans", array()).alias("spans")
    )


@saved_alone
def _repetitive_regions(texts: DataFrame, length: int) -> DataFrame:
    """Find each text's maximal regions of at least ``length`` bytes that contain no phrase unique to that text."""
    window = prefix_free.trigger_width(length)

    def parse_inner_phrases(
        data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        starts, ends, rows, is_inner = prefix_free.parse_phrases(data, bounds, window)
        starts, ends = starts[is_inner], ends[is_inner]
        return starts, ends, rows[is_inner], arrays.hash_spans(data, starts, ends)

    def extract_phrase_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        _, _, rows, hashes = parse_inner_phrases(*arrays.flat(batch["text"]))
        hashes, bounds = arrays.distinct_per_row(
            hashes, np.searchsorted(rows, np.arange(len(batch) + 1))
        )
        return hashes, arrays.bounds_to_row_indices(bounds)

    def extract_regions(batch: pa.RecordBatch) -> Columns:
        data, bounds = arrays.flat(batch["text"])
        starts, ends, rows, hashes = parse_inner_phrases(data, bounds)
        is_unique = ~is_shared(hashes, rows, batch["shared"])
        phrase_bounds = np.searchsorted(rows[is_unique], np.arange(len(batch) + 1))
        region_starts = np.insert(
            starts[is_unique] + 1, phrase_bounds[:-1], bounds[:-1]
        )
        region_ends = np.insert(ends[is_unique] - 1, phrase_bounds[1:], bounds[1:])
        region_starts, region_ends = (
            region_starts[region_ends - region_starts >= length],
            region_ends[region_ends - region_starts >= length],
        )
        region_rows = np.searchsorted(bounds, region_starts, "right") - 1
        return {
            "node": batch["node"].take(region_rows),
            "doc_id": batch["first_id"].fill_null(_LAST_ID).take(region_rows),
            "start": region_starts - bounds[region_rows],
            "n_bytes": region_ends - region_starts,
            "text": arrays.to_binary_array(
                *arrays.take_spans(data, region_starts, region_ends)
            ),
        }

    phrase_count = total(texts, "n_bytes") * 2 / (window - prefix_free.HASHED_BYTES + 1)
    shared_hashes = save(
        find_shared_keys(texts, "text", extract_phrase_hashes, phrase_count), "shared"
    )
    candidates = texts.select("node", "first_id", "text").join(
        shared_hashes.hint("merge"), "node"
    )
    return map_slices(
        candidates,
        extract_regions,
        "node long, doc_id long, start int, n_bytes int, text binary",
    )


class _Stretches(NamedTuple):
    """Text segments, each with its source node, document id and byte offsets."""

    node: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: pa.Array

    def where(self, mask: np.ndarray) -> "_Stretches":
        return _Stretches(*(field[mask] for field in self[:-1]), self.text.filter(mask))

    def repeat_earlier_ones(self) -> np.ndarray:
        """Return a mask of the segments that duplicate a segment from an earlier document."""
        text_codes = self.text.dictionary_encode().indices.to_numpy()
        min_doc_ids = np.full(len(text_codes), _LAST_ID)
        np.minimum.at(min_doc_ids, text_codes, self.doc_id)
        return self.doc_id > min_doc_ids[text_codes]


def _split_regions(
    regions: pa.RecordBatch, length: int
) -> tuple[_Stretches, np.ndarray]:
    """Split regions into segments and return the segments with their anchors."""
    data, bounds = arrays.flat(regions["text"])
    data_u64 = data.astype(np.uint64)
    anchor_bytes = length // 3
    counts = np.diff(bounds) - length + 1
    suffixes = arrays.ranges(bounds[:-1], counts)
    anchors = arrays.sliding_minimum(
        arrays.rolling_hashes(data_u64, anchor_bytes), length - anchor_bytes + 1
    )[suffixes]

    rows = np.repeat(np.arange(len(regions)), counts)
    runs = arrays.find_run_bounds(
        anchors, rows, (suffixes - bounds[rows]) // SUFFIXES_PER_STRETCH
    )
    starts, ends, rows = (
        suffixes[runs[:-1]],
        suffixes[runs[1:] - 1] + length,
        rows[runs[:-1]],
    )
    nodes, doc_ids, offsets = (
        regions[name].to_numpy()[rows] for name in ("node", "doc_id", "start")
    )
    text = arrays.to_binary_array(*arrays.take_spans(data, starts, ends))
    shift = offsets - bounds[rows]
    return (
        _Stretches(nodes, doc_ids, starts + shift, ends + shift, text),
        anchors[runs[:-1]],
    )


def _hot_anchors(regions: DataFrame, length: int) -> DataFrame:
    """Find skewed anchors, e.g. from a widely quoted passage, and the number of salt buckets (``pieces``) for each."""
    sample_interval = max(HOT_STRETCHES // HOT_EVIDENCE, 1)

    def sample_anchors(batch: pa.RecordBatch) -> Columns:
        segments, anchors = _split_regions(batch, length)
        is_sampled = (
            arrays.mix64(arrays.mix64(segments.node) + segments.start.astype(np.uint64))
            % sample_interval
            == 0
        )
        return {
            "anchor": anchors[is_sampled & ~segments.repeat_earlier_ones()].view(
                np.int64
            )
        }

    counts = (
        map_slices(regions, sample_anchors, "anchor long").groupBy("anchor").count()
    )
    n_buckets = floor(col("count") * sample_interval / HOT_STRETCHES) + 1
    return save(
        counts.select("anchor", n_buckets.alias("pieces")).where("pieces > 1"),
        "hot-anchors",
    )


def _assign_segments_to_shards(
    regions: DataFrame, length: int, shards: int
) -> DataFrame:
    """Assign segments to shards by anchor. Known duplicates are emitted with null text and sharded by node instead."""

    def with_shards(segments: _Stretches, anchors: np.ndarray) -> Columns:
        return {
            "shard": arrays.mix64(anchors) % shards,
            "anchor": anchors.view(np.int64),
            **segments._asdict(),
        }

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            segments, anchors = _split_regions(batch, length)
            is_duplicate = segments.repeat_earlier_ones()
            yield with_shards(segments.where(~is_duplicate), anchors[~is_duplicate])
            nodes, starts, ends = _merge_spans(
                segments.node[is_duplicate],
                segments.start[is_duplicate],
                segments.end[is_duplicate],
            )
            duplicates = _Stretches(
                nodes,
                np.zeros_like(nodes),
                starts,
                ends,
                pa.nulls(len(nodes), pa.binary()),
            )
            yield with_shards(duplicates, arrays.mix64(~nodes))

    return map_partitions(regions, shard_batches, f"shard int, anchor long, {_STRETCH}")


def _find_spans_to_remove(rows: pa.Table, length: int) -> Columns:
    """Return a shard's duplicate spans with null text, and its unresolved spans with their text for a second pass."""
    fields = (
        rows[name].to_numpy().astype(np.int64) for name in _Stretches._fields[:-1]
    )
    all_segments = _Stretches(*fields, rows["text"].combine_chunks().fill_null(b""))
    is_duplicate = (
        rows["text"].is_null().to_numpy() | all_segments.repeat_earlier_ones()
    )
    segments = all_segments.where(~is_duplicate)

    data, bounds = arrays.flat(segments.text)
    counts = np.diff(bounds) - length + 1
    suffixes = arrays.ranges(bounds[:-1], counts)
    suffix_rows = np.repeat(np.arange(len(counts)), counts)
    order = prefix_free.argsort_suffixes(
        data, bounds, suffixes, prefix_free.trigger_width(length)
    )
    suffixes = suffixes[order]
    suffix_rows = suffix_rows[order]
    group_bounds = arrays.find_run_bounds(
        prefix_free.extract_byte_windows(data, suffixes, length)
        .view(f"S{length}")
        .reshape(-1)
    )
    doc_ids = segments.doc_id[suffix_rows]
    is_repeat_start = np.zeros(len(data), bool)
    is_repeat_start[suffixes] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_bounds[:-1]), np.diff(group_bounds)
    )

    run_starts, run_ends, segment_run_bounds = arrays.find_word_spans(
        is_repeat_start, bounds
    )
    run_rows = arrays.bounds_to_row_indices(segment_run_bounds)
    shift = segments.start[run_rows] - bounds[run_rows]
    is_unresolved = (
        rows["is_spread"].to_numpy()[~is_duplicate][suffix_rows]
        & ~is_repeat_start[suffixes]
    )
    suffixes = suffixes[is_unresolved]
    suffix_rows = suffix_rows[is_unresolved]
    starts = suffixes + segments.start[suffix_rows] - bounds[suffix_rows]
    prefixes = arrays.to_binary_array(
        *arrays.take_spans(data, suffixes, suffixes + length)
    )
    source_rows = np.concatenate(
        [
            np.flatnonzero(is_duplicate),
            np.flatnonzero(~is_duplicate)[np.append(run_rows, suffix_rows)],
        ]
    )
    return {
        "node": all_segments.node[source_rows],
        "doc_id": all_segments.doc_id[source_rows],
        "start": np.concatenate(
            [all_segments.start[is_duplicate], run_starts + shift, starts]
        ),
        "end": np.concatenate(
            [
                all_segments.end[is_duplicate],
                run_ends + shift + length - 1,
                starts + length,
            ]
        ),
        "text": pa.concat_arrays(
            [pa.nulls(len(source_rows) - len(suffix_rows), prefixes.type), prefixes]
        ),
    }


def _merge_spans(
    nodes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each node's spans and merge those that are adjacent or overlapping."""
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    packed_starts = np.sort(node_indices << 32 | starts)
    packed_ends = np.sort(node_indices << 32 | ends)
    is_gap = np.ones(len(packed_starts) + 1, bool)
    is_gap[1:-1] = packed_starts[1:] > packed_ends[:-1]
    packed_starts = packed_starts[is_gap[:-1]]
    packed_ends = packed_ends[is_gap[1:]]
    return (
        unique_nodes[packed_starts >> 32],
        packed_starts.astype(np.int32),
        packed_ends.astype(np.int32),
    )
