"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), stored and queried as one sharded table.

Each n-gram is keyed by a 61-bit hash of its model and tokens, which also determines its shard, so no global vocabulary
is needed. Every n-gram in the training text has entries for its count and for its successor statistics as a context.

Sentences are grouped into blocks of bounded size, one per row. Each block sends one count or lookup per distinct
n-gram, which prevents frequent n-grams from becoming hot keys. The table is bucketed by shard, so only lookup requests
and responses are shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from panelprep.llm import arrays
from panelprep.llm.packets import (
    PACKET,
    Exchange,
    packets_to_columns,
    iter_decoded_packets,
    decode_packets,
)
from panelprep.llm.tasks import (
    Columns,
    ShardedTable,
    map_partitions,
    map_shard_pairs,
    map_shards,
    save,
    saved_alone,
)

# Sentence start and end markers, and their hashes.
_START, _END = range(2)
_MARKS = arrays.mix64(np.array([1, 2]))
# Size of each training pass relative to the previous one. Passes shrink because the growing table uses up disk space.
PASS_SHRINKAGE = 0.82
# A pass covers only some of each block's windows, so a task buffers about this many before counting and sending them.
WINDOWS_PER_SEND = 250_000

# Packet kinds. A gram holds a partial count, a model and tokens in reverse order. An entry is a key-value pair, and
# values with the same key are summed. A key is a hash with a tag in its lowest bits.
_GRAMS, _PARTIAL_ENTRIES, _ENTRIES, _QUESTIONS = range(4)
# Tag 0 holds an n-gram's count. Tags 1 to 3 hold its number of successors with counts of 1, 2 and 3+, and tag 4 holds
# the total count of the 3+ group. For a (model, size) hash, tags 1 to 4 hold the counts of counts for that n-gram size.
_TAGS, _TAG_MASK = 5, np.uint64(7)
# Up to this vocabulary size most windows are duplicates, so it is worth deduplicating them first.
_SMALL_VOCABULARY = 4_096


class Sentences(NamedTuple):
    """Sequences of ``tokens``, stored as indices into a ``vocabulary`` of hashes, each with a model hash in ``models``.

    A model's lowest order is interpolated with a uniform distribution over ``alphabet`` tokens. If ``alphabet`` is 0,
    the distribution covers the distinct training tokens plus one out-of-vocabulary token.
    """

    tokens: np.ndarray
    vocabulary: np.ndarray
    bounds: np.ndarray
    models: np.ndarray
    alphabet: int = 0


class _Padded(NamedTuple):
    """Sentences padded with ``order`` start markers and one end marker each."""

    tokens: np.ndarray
    vocabulary: np.ndarray
    bounds: np.ndarray
    models: np.ndarray
    order: int

    @classmethod
    def of(cls, sentences: Sentences, order: int) -> "_Padded":
        bounds = arrays.lengths_to_bounds(np.diff(sentences.bounds) + order + 1)
        tokens = np.full(bounds[-1], _START)
        is_token = np.ones(bounds[-1], bool)
        is_token[bounds[:-1, None] + np.arange(-1, order)] = False
        tokens[is_token], tokens[bounds[1:] - 1] = sentences.tokens + 2, _END
        return cls(
            tokens,
            np.append(_MARKS, sentences.vocabulary),
            bounds,
            sentences.models,
            order,
        )

    def windows(self, positions: np.ndarray) -> np.ndarray:
        """Return one column per position, holding its model and its last ``order`` tokens in reverse order."""
        windows = np.empty((1 + self.order, len(positions)), np.uint64)
        windows[0] = np.repeat(self.models, np.diff(self.bounds))[positions]
        for lag, row in enumerate(windows[1:]):
            row[:] = self.vocabulary[self.tokens[positions - lag]]
        return windows

    def kinds_of_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return representative window positions and an inverse index mapping each position to its representative."""
        positions = np.arange(len(self.tokens))
        vocab_size = len(self.vocabulary)
        model_ids, distinct = arrays.numbered(self.models)
        if (
            vocab_size > _SMALL_VOCABULARY
            or len(distinct) * vocab_size**self.order >= 2**63
        ):
            return positions, positions
        codes = np.repeat(model_ids.astype(np.int64), np.diff(self.bounds))
        for lag in range(self.order):
            codes = codes * vocab_size + np.roll(self.tokens, lag)
        window_ids, distinct = arrays.numbered(codes)
        representatives = np.empty(len(distinct), np.intp)
        representatives[window_ids] = positions
        return representatives, window_ids


@dataclass(frozen=True)
class KneserNey:
    """Kneser-Ney models of a given ``order``. ``read(block)`` returns the sentence sets in a single-row table.

    ``exchange`` routes packets to the table's shards, and ``counting`` to the shards that aggregate a training pass.
    Counting shards exchange packets all-to-all, so use no more of them than a pass needs.
    """

    order: int
    read: Callable[[pa.Table | pa.RecordBatch], list[Sentences]]
    exchange: Exchange
    counting: Exchange

    def __post_init__(self) -> None:
        if self.order < 1:
            raise ValueError(f"The order must be at least 1, not {self.order}")

    def fit(self, blocks: DataFrame, table: ShardedTable, passes: int = 1) -> None:
        """Write the entries for all n-grams to ``table``. Lower orders count distinct preceding tokens.

        An n-gram shares its second-to-last token with all its lower-order suffixes except the unigram. Counting is
        partitioned into ``passes`` by that token, so only part of the intermediate counts is on disk at a time.
        """

        def run_stage(
            packets: DataFrame, stage_fn: Callable[[pa.Table], Columns]
        ) -> DataFrame:
            shuffled = self.counting.deliver(packets.where(col("kind") != _ENTRIES))
            return save(
                map_shards(shuffled, stage_fn, PACKET), "counts", compression="none"
            )

        def write_entries(stage_outputs: list[DataFrame]) -> None:
            table.append(
                self.exchange.deliver(
                    reduce(DataFrame.union, stage_outputs).where(
                        col("kind") == _ENTRIES
                    )
                )
            )

        @saved_alone
        def run_training_pass(
            blocks: DataFrame, turn: tuple[float, float]
        ) -> DataFrame:
            stages = [
                *(
                    partial(self._shorten, size=size)
                    for size in range(self.order, 1, -1)
                ),
                self._gather,
            ]
            partial_counts = map_partitions(
                blocks, partial(self._count, turn=turn), PACKET
            )
            _, *stage_outputs = accumulate(stages, run_stage, initial=partial_counts)
            write_entries(stage_outputs)
            return stage_outputs[-1].where(col("kind") == _GRAMS)

        unigrams = reduce(
            DataFrame.union,
            [
                run_training_pass(blocks, turn)
                for turn in pairwise(training_pass_boundaries(passes))
            ],
        )
        _, *stage_outputs = accumulate(
            [partial(self._shorten, size=1), self._gather], run_stage, initial=unigrams
        )
        write_entries(stage_outputs)

    def score(
        self,
        blocks: DataFrame,
        table: ShardedTable,
        report: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Return ``report(block, perplexities)`` for each block, passing one perplexity array per sentence set.

        The end-of-sentence marker counts as a token. A sentence whose model had no training text scores NaN.
        """

        def score_shard(shard_blocks: pa.Table, packets: pa.Table) -> Columns:
            responses = decode_packets(packets, 3)
            reports = []
            for block in _rows([shard_blocks]):
                slots, values = responses[1:].compress(
                    responses[0] == block["block"][0].as_py(), axis=1
                )
                reports.append(
                    report(
                        block,
                        _LookupRequest(self.read(block), self.order).perplexities(
                            slots, values
                        ),
                    )
                )
            return packets_to_columns(*reports)

        block_id = monotonically_increasing_id()
        shard_id = pmod(
            spark_partition_id() + F.hash(col("block") % 2**33).cast("long"),
            lit(self.exchange.shards),
        )
        sharded_blocks = save(
            blocks.withColumn("block", block_id).withColumn("shard", shard_id), "blocks"
        )
        requests = self.exchange.deliver(
            map_partitions(sharded_blocks, self._ask, PACKET)
        )
        responses = self.exchange.deliver(
            table.map_with(requests, self._answer, PACKET)
        )
        return map_shard_pairs(sharded_blocks, responses, score_shard, schema)

    def _send(self, hashes: np.ndarray, *fields: np.ndarray, kind: int) -> pa.Table:
        """Range-partition by hash to keep the deltas between sorted hashes small. Gram packets omit the hash."""
        exchange = (
            self.counting if kind in (_GRAMS, _PARTIAL_ENTRIES) else self.exchange
        )
        shard_ids = (hashes >> 32) * exchange.shards >> 32
        return exchange.send(
            shard_ids, fields if kind == _GRAMS else [hashes, *fields], kind
        )

    def _count(
        self, batches: Iterator[pa.RecordBatch], turn: tuple[float, float]
    ) -> Iterator[Columns]:
        def select_pass_windows(sentences: Sentences) -> np.ndarray:
            text = _Padded.of(sentences, self.order)
            hash_fractions = text.vocabulary.astype(np.uint16) / 2**16
            in_pass = np.roll(
                ((hash_fractions >= turn[0]) & (hash_fractions < turn[1]))[text.tokens],
                int(self.order > 1),
            )
            return text.windows(np.flatnonzero(in_pass & (text.tokens != _START)))

        def build_count_packets(windows: list[np.ndarray]) -> Columns:
            return packets_to_columns(
                self._send(*_count_windows(np.hstack(windows)), kind=_GRAMS)
            )

        buffer, n_buffered = [], 0
        for block in _rows(batches):
            buffer.append(np.hstack([*map(select_pass_windows, self.read(block))]))
            if (n_buffered := n_buffered + buffer[-1].shape[1]) >= WINDOWS_PER_SEND:
                yield build_count_packets(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield build_count_packets(buffer)

    def _shorten(self, packets: pa.Table, size: int) -> Columns:
        """Finalize the counts for one n-gram size and emit their contributions to contexts and the next lower order."""
        partial_counts, *windows = decode_packets(packets, 2 + size, _GRAMS)
        hashes, counts, *windows = _count_windows(windows, partial_counts)
        return packets_to_columns(
            self._send(hashes, counts, kind=_ENTRIES),
            self._send(*_aggregate_contexts(packets), kind=_ENTRIES),
            self._send(*_build_partial_entries(counts, windows), kind=_PARTIAL_ENTRIES),
            *(
                [self._send(*_count_windows(windows[:-1]), kind=_GRAMS)]
                if size > 1
                else []
            ),
        )

    def _gather(self, packets: pa.Table) -> Columns:
        """Finalize the context entries and sum the partial unigram counts."""
        partial_counts, *windows = decode_packets(packets, 3, _GRAMS)
        unigrams = self._send(*_count_windows(windows, partial_counts), kind=_GRAMS)
        return packets_to_columns(
            self._send(*_aggregate_contexts(packets), kind=_ENTRIES), unigrams
        )

    def _ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _rows(batches):
            lookup_hashes = _LookupRequest(self.read(block), self.order).wanted
            sender_fields = (
                np.full_like(lookup_hashes, block[name][0].as_py())
                for name in ("shard", "block")
            )
            yield packets_to_columns(
                self._send(
                    lookup_hashes,
                    *sender_fields,
                    np.arange(len(lookup_hashes), dtype=np.uint64),
                    kind=_QUESTIONS,
                )
            )

    def _answer(self, stored_packets: pa.Table, requests: pa.Table) -> Columns:
        """Look up the requested hashes and return the values found, keyed by block, request index and tag."""
        lookup_hashes, *routing_fields = decode_packets(requests, 4, _QUESTIONS)
        # A pass requests few of the entries, and most of its lookups miss. Prefilter before sorting and searching.
        prefilter = _build_hash_prefilter(lookup_hashes)
        entries = (
            chunk.take(prefilter(chunk[0]), axis=1)
            for chunk in iter_decoded_packets(stored_packets, _ENTRIES)
        )
        keys, values = np.hstack([np.empty((2, 0), np.uint64), *entries])
        sort_indices = np.argsort(keys, kind="stable")
        stored_hashes = keys[sort_indices] & ~_TAG_MASK
        bounds = arrays.find_run_bounds(stored_hashes)
        stored_hashes = np.append(stored_hashes[bounds[:-1]], np.uint64(2**64 - 1))
        request_indices = _build_hash_prefilter(stored_hashes)(lookup_hashes)
        positions = np.searchsorted(stored_hashes, lookup_hashes[request_indices])
        hits = np.flatnonzero(
            stored_hashes[positions] == lookup_hashes[request_indices]
        )
        request_indices, positions = request_indices[hits], positions[hits]
        starts = bounds[positions]
        ends = bounds[positions + 1]
        request_indices, entry_indices = (
            np.repeat(request_indices, ends - starts),
            sort_indices[arrays.ranges(starts, ends - starts)],
        )
        shard_ids, block_ids, ordinals = (
            field[request_indices] for field in routing_fields
        )
        slots = ordinals * _TAGS + (keys[entry_indices] & _TAG_MASK)
        return packets_to_columns(
            self.exchange.send(shard_ids, [block_ids, slots, values[entry_indices]])
        )


class _LookupRequest:
    """A block's deduplicated, roughly sorted lookup hashes (``wanted``) and the state needed to score the responses."""

    def __init__(self, sentence_sets: list[Sentences], order: int) -> None:
        self._parts, hashes = [], []
        for sentences in sentence_sets:
            text, (models, model_ids) = _Padded.of(sentences, order), np.unique(
                sentences.models, return_inverse=True
            )
            positions, window_ids = text.kinds_of_windows()
            hashes += [
                models,
                *(_hash_ngram_size(models, size) for size in range(1, order + 1)),
            ]
            hashes += list(_iter_ngram_hashes(text.windows(positions)))[1:]
            self._parts.append(
                (text, model_ids, positions, window_ids, sentences.alphabet)
            )
        self._ends = np.cumsum([len(chunk) for chunk in hashes])
        hashes = np.concatenate(hashes) & ~_TAG_MASK
        # Sorting values is much faster than argsort, so pack the indices into the lowest bits.
        index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
        self._order = (
            np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
            & index_mask
        ).view(np.int64)
        hashes = hashes[self._order]
        self._is_new = np.append(True, hashes[1:] != hashes[:-1])
        self.wanted = hashes[self._is_new]

    def perplexities(self, slots: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
        stats = np.bincount(
            slots.view(np.int64), values.view(np.int64), len(self.wanted) * _TAGS
        ).reshape(-1, _TAGS)
        ordinals = np.empty_like(self._order)
        ordinals[self._order] = np.cumsum(self._is_new) - 1
        row_indices = iter(np.split(ordinals, self._ends))
        return [
            _compute_perplexities(*part, stats, row_indices) for part in self._parts
        ]


def training_pass_boundaries(passes: int) -> list[float]:
    """Return the cumulative fraction of tokens counted before each training pass and after the last one."""
    return [
        (1 - PASS_SHRINKAGE**i) / (1 - PASS_SHRINKAGE**passes)
        for i in range(passes + 1)
    ]


def _build_hash_prefilter(hashes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a filter that returns the indices of all keys matching ``hashes``, plus a few false positives."""
    bitmap = np.zeros(4 << len(hashes).bit_length(), bool)

    def to_bitmap_indices(keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) >> int(_TAG_MASK).bit_length() & len(bitmap) - 1

    bitmap[to_bitmap_indices(hashes)] = True
    return lambda keys: np.flatnonzero(bitmap.take(to_bitmap_indices(keys)))


def _compute_perplexities(
    text: _Padded,
    model: np.ndarray,
    positions: np.ndarray,
    window_ids: np.ndarray,
    alphabet_size: int,
    stats: np.ndarray,
    row_indices: Iterator[np.ndarray],
) -> np.ndarray:
    """Compute the perplexity of each sentence.

    ``row_indices`` yields indices into ``stats``: first for the models, then for each size's counts of counts, and
    finally for the n-grams of each size.
    """
    model_rows = next(row_indices)
    discounts = [
        _estimate_discounts(stats[next(row_indices), 1:]) for _ in range(text.order)
    ]
    window_models = np.repeat(model, np.diff(text.bounds))[positions]
    prev_window_ids = window_ids[positions - 1]
    probabilities = 1 / (
        alphabet_size or stats[model_rows, 1:4].sum(axis=1)[window_models] + 1
    )
    context_rows = model_rows[window_models]
    for discount in discounts:
        ngram_rows, (context_counts, n1, n2, n3_plus, n3_plus_total) = (
            next(row_indices),
            stats.take(context_rows, axis=0).T,
        )
        total = n1 + 2 * n2 + n3_plus_total
        # Successor statistics aren't stored for singleton contexts, and unseen contexts back off to the lower order.
        lacks_stats = total == 0
        counts = stats[:, 0][ngram_rows]
        counts_of_counts = (n1 + (lacks_stats & (context_counts > 0)), n2, n3_plus)
        backoff_mass = sum(
            (d[window_models] * n for d, n in zip(discount.T[1:], counts_of_counts)),
            lacks_stats & (context_counts == 0),
        )
        discounted_counts = (
            counts
            - discount.reshape(-1)[
                4 * window_models + np.minimum(counts, 3).astype(np.intp)
            ]
        )
        probabilities = (discounted_counts + backoff_mass * probabilities) / (
            total + lacks_stats
        )
        context_rows = ngram_rows[prev_window_ids]

    log_probs = np.log(
        probabilities,
        where=text.tokens[positions] != _START,
        out=np.zeros(len(positions)),
    )[window_ids]
    perplexities = np.exp(
        -np.add.reduceat(log_probs, text.bounds[:-1])
        / (np.diff(text.bounds) - text.order)
    )
    return np.where(stats[model_rows[model], 0] > 0, perplexities, np.nan)


def _estimate_discounts(having: np.ndarray) -> np.ndarray:
    """Estimate each model's discounts for counts of 0, 1, 2 and 3+ from its number of n-grams with counts 1 to 4.

    Fall back to half the count when there are too few n-grams for a valid estimate.
    """
    counts, (n1, n2) = np.arange(1, 4), having.T[:2, :, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        estimates = (
            counts - (counts + 1) * n1 / (n1 + 2 * n2) * having[:, 1:] / having[:, :-1]
        )
    return np.insert(
        np.where((estimates > 0) & (estimates < counts), estimates, counts / 2),
        0,
        0,
        axis=1,
    )


def _build_partial_entries(
    counts: np.ndarray, windows: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Build the partial entries that distinct n-grams contribute to their context and per-size statistics.

    Keys that aren't counted as n-grams themselves get a placeholder count, which only ensures their entries are stored.
    """
    models, _, *context_tokens = windows
    context_hashes = _hash_full_ngram([models, *context_tokens])
    size_hashes = _hash_ngram_size(models, len(context_tokens) + 1) & ~_TAG_MASK
    placeholder_keys = (
        context_hashes[context_tokens[0] == _MARKS[_START]]
        if context_tokens
        else context_hashes
    )
    tagged_keys = [
        context_hashes | np.minimum(counts, 3),
        placeholder_keys,
        (size_hashes | counts)[counts <= 4],
        pc.unique(size_hashes),
    ]
    keys, values = np.unique(np.concatenate(tagged_keys), return_counts=True)
    totals = _sum_by_key(context_hashes[counts > 2] | 4, counts[counts > 2])
    return tuple(
        np.insert(existing, np.searchsorted(keys, totals[0]), new)
        for existing, new in zip((keys, values), totals)
    )


def _aggregate_contexts(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sum the partial entries by key, dropping singleton contexts (followed only once), which are the majority."""
    keys, values = _sum_by_key(*decode_packets(packets, 2, _PARTIAL_ENTRIES))
    n_tags = np.diff(arrays.find_run_bounds(keys & ~_TAG_MASK))
    is_needed = np.repeat(n_tags > 1, n_tags) | (keys & _TAG_MASK != 1) | (values > 1)
    return keys[is_needed], values[is_needed]


def _count_windows(
    windows: np.ndarray | list[np.ndarray], partial_counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Deduplicate windows and return their hashes in ascending order, their counts, and their model and token rows."""
    hashes = _hash_full_ngram(windows)
    sort_indices = np.argsort(hashes)
    bounds = arrays.find_run_bounds(hashes[sort_indices])
    counts = (
        np.diff(bounds).view(np.uint64)
        if partial_counts is None
        else _sum_runs(partial_counts[sort_indices], bounds)
    )
    representatives = sort_indices[bounds[:-1]]
    return hashes[representatives], counts, *(row[representatives] for row in windows)


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sort_indices = np.argsort(keys)
    bounds = arrays.find_run_bounds(keys[sort_indices])
    return keys[sort_indices[bounds[:-1]]], _sum_runs(values[sort_indices], bounds)


def _sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return arrays.row_sums(values.view(np.int64), bounds).view(np.uint64)


def _iter_ngram_hashes(windows: np.ndarray | list[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the hashes of the model and the last n tokens, for each n starting at 0."""
    return accumulate(windows, lambda acc, tokens: arrays.mix64(acc ^ tokens))


def _hash_full_ngram(windows: np.ndarray | list[np.ndarray]) -> np.ndarray:
    *_, full_hashes = _iter_ngram_hashes(windows)
    return full_hashes & ~_TAG_MASK


def _hash_ngram_size(models: np.ndarray, size: int) -> np.ndarray:
    return models + (size * arrays.GOLDEN) % 2**64


def _rows(batches: Iterator[pa.RecordBatch] | list[pa.Table]) -> Iterator:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
