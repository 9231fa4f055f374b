"""Quality classifier based on a document's perplexity under n-gram models of trusted text in its language.

There are two scores. The first model counts all word n-grams in the trusted text, however rare, so it measures
whether the wording is familiar. The second replaces each word with its shape: how it begins and ends, and its length.
Consecutive repeats of a word get their own tokens. This model measures whether a text is structured like prose.

A fifth of the trusted texts are held out from training, to estimate the perplexity of unseen high-quality text. A
language's threshold for each score is a multiple of a high quantile of the held-out perplexities.

The n-grams of a corpus are several times its size, so they are counted and scored in multiple passes. Each pass
rereads the source and leaves only its result on disk.
"""

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from panelprep.llm import arrays
from panelprep.llm.corpus import (
    DIGEST_BYTES,
    select_id_and_text,
    to_keyed_rows,
    row_key,
)
from panelprep.llm.kneser_ney import KneserNey, Sentences, training_pass_boundaries
from panelprep.llm.packets import Exchange, pack, unpack
from panelprep.llm.tasks import (
    Columns,
    map_partitions,
    save,
    saved_alone,
    compute_shard_count,
    sharded_table,
    slice_batches,
)
from panelprep.operators.joins import with_join_hint, lookup_join
from panelprep.operators.quantiles import quantiles
from panelprep.workspace import scratch_scope

ORDER = 3
QUANTILE = 0.99
TOLERANCE = 2.0
HELD_OUT_ONE_IN = 5
# The number of possible shapes. The threshold check discounts one word with probability 1 / SHAPES.
SHAPES = 2**15

WORDS_PER_BLOCK = 250_000
WORDS_PER_SHARD = 750_000
WORDS_PER_COUNTING_SHARD = 400_000
# Each pass processes a fixed fraction of the words, unless that would fall below this minimum.
MIN_WORDS_PER_PASS = 8_000_000
TRAINING_PASSES, SCORING_PASSES = 7, 8

# Token id layout: repeated-word tokens, then shape tokens.
_FIRST_REPEAT = 3
_COUNTED_REPEATS = 8
_FIRST_SHAPE = 16
_LENGTH_STEPS = np.array([2, 5, 16])
_BYTES_PER_WORD = 6
_DOCUMENT = "doc_id long, lang string, row_key binary, n_words long"
_LIMITS = {"perplexity": "threshold", "shape_perplexity": "shape_threshold"}


def _build_byte_class_table(*classes: str) -> np.ndarray:
    """Build a lookup table from byte to 1-based class id. Lowercase letters and all other bytes map to 0."""
    table = np.zeros(256, np.int16)
    for class_id, chars in enumerate(classes, 1):
        table[list(chars.encode())] = class_id
    return table


_OPENING = _build_byte_class_table(
    string.ascii_uppercase, string.digits, string.punctuation
)
_CLOSING = _build_byte_class_table(
    string.ascii_uppercase, string.digits, *string.punctuation
)
_SHAPE_HASHES = arrays.mix64(np.arange(_FIRST_SHAPE + 4**3 * (_CLOSING.max() + 1)))


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = ORDER,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``(doc_id, lang, n_words, perplexity, threshold, keep, shape_perplexity, shape_threshold)`` per row.

    ``trusted`` lists known-good ``doc_id``s. A document is kept if its word and shape perplexities are each at most
    ``tolerance`` times the ``quantile`` of its language's held-out trusted documents. One unexpected word is discounted
    first; otherwise a single name could cause a short text to be rejected.

    Null, empty and blank texts are rejected, with a null perplexity. A null or missing ``lang`` is treated as the
    language ``''``. If a language lacks trusted text for a model or a threshold, it can't be evaluated and its
    documents are kept. Rows with null or duplicate ids are scored separately, and ``trusted`` is deduplicated. Each
    text is scored in a single task, which needs about 400 bytes per word.
    """
    return _ratings(docs, trusted, order, quantile, tolerance).drop("row_key")


def drop_low_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = ORDER,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` marks as ``keep``."""
    rejected = _ratings(docs, trusted, order, quantile, tolerance).where("NOT keep")
    rejected = rejected.select(col("row_key").alias("key"))
    return (
        to_keyed_rows(docs).join(rejected.hint("merge"), "key", "anti").select("row.*")
    )


@saved_alone
def _ratings(
    docs: DataFrame, trusted: DataFrame, order: int, quantile: float, tolerance: float
) -> DataFrame:
    lang = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    texts = select_id_and_text(docs, coalesce(lang, lit("")).alias("lang")).withColumn(
        "row_key", row_key()
    )
    trusted_ids = with_join_hint(trusted.select(col("doc_id").cast("long")).distinct())
    # Split by text hash, so that duplicates of a held-out document can't leak into the training set.
    is_held_out = crc32(substring("row_key", 1, DIGEST_BYTES)) % HELD_OUT_ONE_IN == 0
    training = texts.where(~is_held_out & col("text").rlike(r"\S")).join(
        trusted_ids, "doc_id", "semi"
    )
    scored = _perplexities(texts, training, order)
    held_out = save(
        scored.where(is_held_out)
        .join(trusted_ids, "doc_id", "semi")
        .select("lang", *_LIMITS),
        "held-out",
    )

    with_thresholds = scored
    keep = col("n_words") > 0
    for score_col, threshold_col in _LIMITS.items():
        lang_quantiles = quantiles(held_out, score_col, ["lang"], {"high": quantile})
        thresholds = save(
            lang_quantiles.select(
                "lang", (col("high") * tolerance).alias(threshold_col)
            ),
            "thresholds",
        )
        with_thresholds = lookup_join(with_thresholds, thresholds, ["lang"], "left")
        adjusted_score = col(score_col) / F.pow(float(SHAPES), 1 / (col("n_words") + 1))
        keep &= coalesce(adjusted_score <= col(threshold_col), lit(True))
    return with_thresholds.withColumn("keep", keep).select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        "threshold",
        "keep",
        "shape_perplexity",
        "shape_threshold",
        "row_key",
    )


@saved_alone
def _perplexities(texts: DataFrame, training: DataFrame, order: int) -> DataFrame:
    """Return the ``_DOCUMENT`` columns and both perplexities for each row of ``texts``."""

    def compute_pass_count(n_words: float, max_passes: int) -> int:
        return min(max(math.ceil(n_words / MIN_WORDS_PER_PASS), 1), max_passes)

    def estimate_counting_shards(n_words: float) -> int:
        cores = texts.sparkSession.sparkContext.defaultParallelism
        return cores * max(1, math.ceil(n_words / WORDS_PER_COUNTING_SHARD / cores))

    @saved_alone
    def score_subset(subset: DataFrame) -> DataFrame:
        return model.score(
            _build_blocks(subset),
            table,
            _attach_perplexities,
            f"{_DOCUMENT}, perplexity double, shape_perplexity double",
        )

    n_words = (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) / _BYTES_PER_WORD
    scoring_passes = compute_pass_count(n_words, SCORING_PASSES)
    with sharded_table(texts.sparkSession) as table:
        with scratch_scope():
            blocks = save(_build_blocks(training), "trusted")
            n_training_words = (
                blocks.select(explode("docs.n_words")).agg(F.sum("col")).first()[0] or 0
            )
            n_shards = compute_shard_count(
                texts.sparkSession,
                max(n_training_words, n_words / scoring_passes),
                WORDS_PER_SHARD,
            )
            training_passes = compute_pass_count(n_training_words, TRAINING_PASSES)
            n_counting_shards = min(
                n_shards,
                estimate_counting_shards(
                    n_training_words * training_pass_boundaries(training_passes)[1]
                ),
            )
            model = KneserNey(
                order,
                _get_block_sentences,
                Exchange.to(n_shards),
                Exchange.to(n_counting_shards),
            )
            model.fit(blocks, table, training_passes)
        pass_index = pmod(xxhash64("doc_id", octet_length("text")), lit(scoring_passes))
        return reduce(
            DataFrame.union,
            [score_subset(texts.where(pass_index == i)) for i in range(scoring_passes)],
        )


def _build_blocks(texts: DataFrame) -> DataFrame:
    """Batch texts into rows of about ``WORDS_PER_BLOCK`` words: ``docs``, and ``words`` as ``vocabulary`` indices."""
    target_size = WORDS_PER_BLOCK

    def encode_block(parts: list[tuple]) -> Columns:
        docs, hashes, shapes = zip(*parts)
        word_ids, vocabulary = arrays.numbered(np.concatenate(hashes))
        vocab_shapes = np.empty(len(vocabulary), np.int16)
        vocab_shapes[word_ids] = np.concatenate(shapes)
        docs = arrays.to_list_array(
            pa.concat_arrays(docs), np.array([0, sum(map(len, docs))])
        )
        return {
            "docs": docs,
            "words": [pack([word_ids])],
            "vocabulary": [pack([vocabulary.to_numpy(), vocab_shapes])],
        }

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        parts, size = [], 0
        for batch in slice_batches(batches, "text"):
            hashes, shapes, bounds = tokenize_words(batch["text"])
            docs = batch.drop_columns(["text"]).append_column(
                "n_words", pa.array(np.diff(bounds))
            )
            parts.append((docs.to_struct_array(), hashes, shapes))
            if (size := size + len(hashes) + len(batch)) >= target_size:
                yield encode_block(parts)
                parts, size = [], 0
        if parts:
            yield encode_block(parts)

    schema = f"docs array<struct<{_DOCUMENT}>>, words binary, vocabulary binary"
    return map_partitions(
        texts.select("doc_id", "lang", "row_key", "text"), iter_blocks, schema
    )


def tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts on whitespace and return the word hashes, word shapes and per-text bounds."""
    data, bounds = arrays.flat(texts)
    starts, ends, bounds = arrays.find_word_spans(~arrays.is_whitespace(data), bounds)
    shapes = (
        _OPENING[data[starts]] * 4 + _OPENING[data[np.minimum(starts + 1, ends - 1)]]
    )
    shapes = shapes * 4 + sum(
        (ends - starts >= step).view(np.int8) for step in _LENGTH_STEPS
    )
    shapes = shapes * (_CLOSING.max() + 1) + _CLOSING[data[ends - 1]]
    return arrays.hash_spans(data, starts, ends), _FIRST_SHAPE + shapes, bounds


def _get_block_documents(block: pa.Table | pa.RecordBatch) -> pa.Table:
    return pa.Table.from_struct_array(block["docs"][0].values)


def _get_block_sentences(block: pa.Table | pa.RecordBatch) -> list[Sentences]:
    """Decode a block's documents into word sequences and shape sequences."""
    docs, (hashes, shapes) = _get_block_documents(block), unpack(
        block["vocabulary"][0].as_py()
    )
    word_ids = unpack(block["words"][0].as_py())[0].view(np.int64)
    lengths = docs["n_words"].to_numpy()
    repeat_indices = np.setdiff1d(
        np.flatnonzero(word_ids[1:] == word_ids[:-1]) + 1,
        arrays.lengths_to_bounds(lengths),
    )
    repeat_counts = (
        arrays.positions_within_runs(repeat_indices - np.arange(len(repeat_indices)))
        + 1
    )
    shapes = shapes.view(np.int64)[word_ids]
    shapes[repeat_indices] = _FIRST_REPEAT + np.minimum(repeat_counts, _COUNTED_REPEATS)

    lang_bytes, bounds = arrays.flat(docs["lang"])
    lang_hashes = arrays.hash_spans(lang_bytes, bounds[:-1], bounds[1:])
    bounds = arrays.lengths_to_bounds(lengths)
    return [
        Sentences(word_ids, hashes, bounds, arrays.mix64(~lang_hashes)),
        Sentences(
            shapes, _SHAPE_HASHES, bounds, arrays.mix64(~lang_hashes - 1), SHAPES
        ),
    ]


def _attach_perplexities(block: pa.Table, perplexities: list[np.ndarray]) -> pa.Table:
    docs = _get_block_documents(block)
    for name, scores in zip(_LIMITS, perplexities):
        docs = docs.append_column(
            name,
            pa.array(scores, mask=np.isnan(scores) | (docs["n_words"].to_numpy() == 0)),
        )
    return docs
