"""Collocation mining: find phrases whose words occur together far more often than separately.

Every word starts a suffix, truncated at the end of its segment or at the maximum phrase length. Suffixes are sharded
by a routing key made of their leading words, so all occurrences of a phrase land in one shard, where a multikey
quicksort counts them.

Sharding on a common word would cause skew, so the routing key extends through the first uncommon word, and each
shorter prefix is emitted as a separate suffix. Identical suffixes in a buffer are pre-aggregated into one weighted
record, so a very frequent phrase doesn't become a hot key. Words are compared as text; hashes only select the shard.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from panelprep.llm import arrays
from panelprep.llm.multikey_sort import END, find_frequent_prefixes
from panelprep.llm.tasks import (
    Columns,
    map_partitions,
    map_shards,
    save,
    saved_alone,
    compute_shard_count,
    slice_batches,
)
from panelprep.operators.joins import lookup_join

MAX_WORDS = 3
MIN_COUNT = 10
ABSORBING_PERCENT = 50
SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
# Delimiters that end a segment, and delimiters that only end a word.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_ENDS = b" \t"

BYTES_PER_BUFFER = 4 << 20
BYTES_PER_SHARD = 6 << 20
# A word is common if it accounts for at least this fraction of a shard's suffixes.
COMMON_SHARE = 0.2
# Hash bits used to index the common-word bitmap. A false positive only lengthens a routing key.
BITMAP_BITS = 24
# Each bucket in the multi-stage top-N per language merges the results of this many buckets from the previous stage.
FAN_IN = 8

_ENDS_PIECE = np.isin(range(256), list(PIECE_ENDS))
_IN_WORD = ~np.isin(range(256), list(PIECE_ENDS + WORD_ENDS))
_PACKET = "shard int, lang string, route int, suffixes binary, weights binary"


@saved_alone
def mine_collocations(
    docs: DataFrame,
    top: int | None = None,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    absorbing_percent: int = ABSORBING_PERCENT,
) -> DataFrame:
    """Score the multi-word phrases from :func:`count_phrases` and return ``(lang, phrase, a, l, r, n, score)``.

    ``a`` is the phrase count and ``n`` the language's total word count. Each split into two parts with counts ``l``
    and ``r`` scores exactly floor(1,000,000 * a * a / (l * r)). The minimum score is used, with ties broken by the
    earliest split. A phrase is dropped if a longer one contains it and has at least ``absorbing_percent`` of its count.

    If ``top`` is set, keep that many per language, with a 1-based ``rank`` by descending score and count, then phrase.
    """
    counts = count_phrases(docs, max_words, min_count)
    phrases = counts.where("words > 1").select(
        "lang", "phrase", "words", col("count").alias("a")
    )
    length = col("words")
    words = split("phrase", " ")

    spans = [
        (start, size)
        for size in range(2, max_words)
        for start in range(max_words - size + 1)
    ]
    subphrase_cols = (
        when(
            (start + size <= length) & (size < length), _join_words(words, start, size)
        )
        for start, size in spans
    )
    subphrases = phrases.select(
        "lang",
        explode(array_compact(array(*subphrase_cols).cast("array<string>"))),
        "a",
    )
    parent_counts = subphrases.groupBy("lang", col("col").alias("phrase")).agg(
        F.max("a").alias("longer")
    )
    is_subsumed = 100 * col("longer") >= absorbing_percent * col("a")
    candidates = phrases.join(
        parent_counts.hint("merge"), ["lang", "phrase"], "left"
    ).where(~coalesce(is_subsumed, lit(False)))

    split_pos = col("cut")
    splits = candidates.select(
        "lang",
        "phrase",
        "words",
        "a",
        explode(sequence(lit(1), length - 1)).alias("cut"),
    )
    for name, part in (
        ("l", _join_words(words, 0, split_pos)),
        ("r", _join_words(words, split_pos, length)),
    ):
        part_counts = counts.select(
            "lang", col("phrase").alias("part"), col("count").alias(name)
        )
        splits = lookup_join(
            save(splits, "cuts").withColumn("part", part), part_counts, ["lang", "part"]
        ).drop("part")
    score = expr(
        f"(a::decimal(38, 0) * a * {SCORE_SCALE}) DIV (l::decimal(38, 0) * r)"
    ).alias("score")
    min_scores = splits.groupBy("lang", "phrase", "a").agg(
        F.min(struct(score, "cut", "l", "r")).alias("lowest")
    )
    scored = save(
        min_scores.select(
            "lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score"
        ),
        "scored",
    )

    ranked = scored if top is None else save(_top_n_per_language(scored, top), "ranked")
    lang_totals = save(
        counts.where("words = 0").select("lang", col("count").alias("n")), "sizes"
    )
    output_cols = [
        "lang",
        *(["rank"] * (top is not None)),
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]
    return lookup_join(ranked, lang_totals, ["lang"]).select(*output_cols)


@saved_alone
def count_phrases(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return ``(lang, phrase, words, count)`` for n-grams of up to ``max_words`` words with a count >= ``min_count``.

    ASCII letters are lowercased. Phrases never cross a ``PIECE_ENDS`` delimiter, their words are joined by a single
    space, and overlapping occurrences are counted. The empty phrase holds the total word count of its language.

    A null or missing ``lang`` defaults to ``und``. Null and empty texts have no words, duplicate rows are each
    counted, ids and other columns are ignored, and languages with no words are omitted.
    """
    if max_words < 1 or min_count < 1:
        raise ValueError("A phrase needs at least one word and one occurrence")
    spark = docs.sparkSession
    lang = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    texts = docs.select(
        coalesce(lang, lit(UNKNOWN_LANGUAGE)).alias("lang"), col("text").cast("string")
    )
    shards = compute_shard_count(
        spark, texts.agg(F.sum(octet_length("text"))).first()[0] or 0, BYTES_PER_SHARD
    )
    lang_totals, bitmap = _compute_word_stats(texts, COMMON_SHARE / shards)
    bitmap_broadcast = spark.sparkContext.broadcast(bitmap)

    def route_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", BYTES_PER_BUFFER):
            yield _build_suffix_packets(
                _Pieces.of(batch), bitmap_broadcast.value, max_words, shards
            )

    def count_shard(packets: pa.Table) -> Columns:
        return _count_shard(packets, max_words, min_count)

    schema = "lang string, phrase binary, words int, count long"
    phrase_counts = map_shards(
        map_partitions(texts, route_suffixes, _PACKET), count_shard, schema
    )
    phrase_counts = phrase_counts.withColumn("phrase", col("phrase").cast("string"))
    return phrase_counts.union(lang_totals.select("lang", lit(""), lit(0), "count"))


class _Pieces(NamedTuple):
    """Dictionary-encoded words of a batch, each with its language and the number of words ``left`` in its segment."""

    words: np.ndarray
    left: np.ndarray
    langs: np.ndarray
    vocabulary: pa.Array
    languages: pa.Array

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Pieces":
        data, text_bounds = arrays.flat(batch["text"])
        starts, ends, bounds = arrays.find_word_spans(_IN_WORD[data], text_bounds)
        word_ids, vocabulary = arrays.numbered(
            arrays.spans_to_binary_array(arrays.lower_ascii(data), starts, ends)
        )
        segment_bounds = np.sort(
            np.append(
                bounds, np.searchsorted(starts, np.flatnonzero(_ENDS_PIECE[data]))
            )
        )
        remaining = np.repeat(segment_bounds[1:], np.diff(segment_bounds)) - np.arange(
            len(word_ids)
        )
        lang_ids, languages = arrays.numbered(batch["lang"])
        return cls(
            word_ids,
            remaining,
            np.repeat(lang_ids, np.diff(bounds)),
            vocabulary,
            languages,
        )

    def word_hashes(self) -> np.ndarray:
        """Return the hash of each word in the vocabulary."""
        data, bounds = arrays.flat(self.vocabulary)
        return arrays.hash_spans(data, bounds[:-1], bounds[1:])


def _compute_word_stats(
    texts: DataFrame, min_share: float
) -> tuple[DataFrame, np.ndarray]:
    """Return the word ``count`` per language and a bitmap of words making up at least ``min_share`` of the corpus.

    Each buffer reports only the bits that reach half the threshold locally, so the undercount is at most half of it.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", BYTES_PER_BUFFER):
            data, bounds = arrays.flat(batch["text"])
            starts, ends, bounds = arrays.find_word_spans(_IN_WORD[data], bounds)
            hashes = arrays.hash_spans(arrays.lower_ascii(data), starts, ends)
            bits, counts = np.unique(
                (hashes >> (64 - BITMAP_BITS)).astype(np.int32), return_counts=True
            )
            heavy_hitters = np.flatnonzero(counts >= min_share / 2 * len(hashes))
            yield {
                "lang": pa.nulls(len(heavy_hitters)),
                "bit": bits[heavy_hitters],
                "count": counts[heavy_hitters],
            }
            yield {
                "lang": batch["lang"],
                "bit": pa.nulls(len(batch)),
                "count": np.diff(bounds),
            }

    partial_counts = map_partitions(
        texts, count_words, "lang string, bit int, count long"
    )
    totals = save(
        partial_counts.groupBy("lang", "bit").agg(F.sum("count").alias("count")),
        "census",
    )
    lang_totals = totals.where("bit IS NULL AND count > 0")
    heavy_hitters = totals.where(
        col("bit").isNotNull()
        & (col("count") >= min_share / 2 * lang_totals.agg(F.sum("count")).scalar())
    )
    bitmap_bytes = (
        heavy_hitters.groupBy(expr("bit DIV 8"))
        .agg(expr("bit_or(shiftleft(1, bit % 8))"))
        .toArrow()
    )
    bitmap = np.zeros(2**BITMAP_BITS // 8, np.uint8)
    bitmap[bitmap_bytes[0].to_numpy()] = bitmap_bytes[1].to_numpy()
    return lang_totals, bitmap


def _build_suffix_packets(
    segments: _Pieces, common: np.ndarray, max_words: int, shards: int
) -> Columns:
    """Build one packet per shard, language and routing key length. Words end in a space and suffixes in a newline."""
    if not len(segments.words):
        return {}
    hashes = segments.word_hashes()
    bits = (hashes >> (64 - BITMAP_BITS)).astype(np.int32)
    is_common = common[bits >> 3] >> (bits & 7) & 1 > 0

    # For each suffix that is still long enough, track its current prefix id and its routing key's length and hash.
    positions, prefix_ids, emitted = np.arange(len(segments.words)), segments.langs, []
    key_lengths, key_hashes, extend_key = (
        np.zeros(len(positions), np.int32),
        np.zeros(len(positions), np.uint64),
        True,
    )
    for size in range(1, max_words + 1):
        last_words = segments.words[positions + size - 1]
        prefix_ids, distinct_prefixes = arrays.numbered(
            prefix_ids.astype(np.int64) * len(hashes) + last_words
        )
        key_lengths, key_hashes = key_lengths + extend_key, np.where(
            extend_key, arrays.mix64(key_hashes ^ hashes[last_words]), key_hashes
        )
        extend_key, has_next = extend_key & is_common[last_words], (
            segments.left[positions] > size
        ) & (size < max_words)

        to_emit = np.flatnonzero(extend_key | ~has_next)
        unique_idx = np.empty(len(distinct_prefixes), np.int64)
        unique_idx[prefix_ids[to_emit]] = to_emit
        weights = np.bincount(prefix_ids[to_emit], minlength=len(distinct_prefixes))
        unique_idx = unique_idx[weights > 0]
        weights = weights[weights > 0]
        emitted.append(
            (
                positions[unique_idx],
                np.full(len(unique_idx), size),
                key_lengths[unique_idx],
                key_hashes[unique_idx] % shards,
                weights,
            )
        )
        positions, prefix_ids, key_lengths, key_hashes, extend_key = (
            field[has_next]
            for field in (positions, prefix_ids, key_lengths, key_hashes, extend_key)
        )

    positions, sizes, key_lengths, shard_ids, weights = map(
        np.concatenate, zip(*emitted)
    )
    packet_ids = (
        (
            shard_ids.astype(np.int64) * len(segments.languages)
            + segments.langs[positions]
        )
        * max_words
        + key_lengths
        - 1
    )
    order = np.argsort(
        packet_ids.astype(np.min_scalar_type(packet_ids.max())), kind="stable"
    )
    bounds, positions, sizes = (
        arrays.find_run_bounds(packet_ids[order]),
        positions[order],
        sizes[order],
    )

    data, word_bounds = arrays.flat(segments.vocabulary)
    delimited = np.append(
        np.insert(data, word_bounds[1:], ord(" ")), np.uint8(ord("\n"))
    )
    symbol_table = arrays.to_binary_array(
        delimited, np.append(word_bounds + np.arange(len(word_bounds)), len(delimited))
    )
    symbol_bounds = arrays.lengths_to_bounds(sizes + 1)
    symbols = np.append(segments.words, np.int32(0))[
        arrays.ranges(positions, sizes + 1)
    ]
    symbols[symbol_bounds[1:] - 1] = len(hashes)
    payload, byte_bounds = arrays.flat(symbol_table.take(symbols))
    return {
        "shard": shard_ids[order[bounds[:-1]]].astype(np.int32),
        "lang": segments.languages.take(segments.langs[positions[bounds[:-1]]]),
        "route": key_lengths[order[bounds[:-1]]],
        "suffixes": arrays.to_binary_array(payload, byte_bounds[symbol_bounds[bounds]]),
        "weights": arrays.to_binary_array(weights[order].astype(np.int32), bounds),
    }


def _count_shard(packets: pa.Table, max_words: int, min_count: int) -> Columns:
    """Count a shard's frequent phrases. Those shorter than their routing key have partial counts and are skipped."""
    packets = packets.sort_by([("lang", "ascending"), ("route", "ascending")])
    data, _ = arrays.flat(packets["suffixes"])
    weights, packet_bounds = arrays.flat(packets["weights"], np.int32)
    byte_bounds = np.append(
        0, np.flatnonzero((data == ord(" ")) | (data == ord("\n"))) + 1
    )
    symbols, _ = arrays.numbered(arrays.to_binary_array(data, byte_bounds))
    symbols = np.where(symbols == symbols[-1], END, symbols)
    pointers = np.append(0, np.flatnonzero(symbols == END)[:-1] + 1)

    key_lengths = packets["route"].to_numpy()
    group_bounds = packet_bounds[
        arrays.find_run_bounds(
            arrays.numbered(packets["lang"].combine_chunks())[0], key_lengths
        )
    ]
    prefixes = find_frequent_prefixes(
        symbols, pointers, weights, np.diff(group_bounds), max_words, min_count
    )
    packet_idx = (
        np.searchsorted(pointers[packet_bounds[:-1]], prefixes.pointers, "right") - 1
    )
    is_complete = prefixes.lengths >= key_lengths[packet_idx]
    starts, lengths, counts = (field[is_complete] for field in prefixes)
    phrases = arrays.to_binary_array(
        *arrays.take_spans(data, byte_bounds[starts], byte_bounds[starts + lengths] - 1)
    )
    return {
        "lang": packets["lang"].take(packet_idx[is_complete]),
        "phrase": phrases,
        "words": lengths,
        "count": counts,
    }


def _join_words(words: Column, start: Column | int, size: Column | int) -> Column:
    return array_join(F.slice(words, start + 1, size), " ")


def _top_n_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Return each language's ``top`` rows with their ``rank``. Ranks in stages so no task sorts a whole language."""
    order = (desc("score"), desc("a"), "phrase")
    row_count = scored.count()
    bucket_counts = [1]
    while bucket_counts[-1] * FAN_IN * max(top, 1) < row_count:
        bucket_counts.append(bucket_counts[-1] * FAN_IN)
    for bucket_count in reversed(bucket_counts):
        window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(bucket_count))
        ).orderBy(*order)
        scored = scored.withColumn("rank", row_number().over(window)).where(
            col("rank") <= top
        )
    return scored.withColumn("rank", col("rank").cast("long"))
