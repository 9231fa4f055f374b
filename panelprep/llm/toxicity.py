"""Score toxicity from the k nearest labelled examples, using exact TF-IDF cosine similarity.

Every word in the examples is a term, with its inverse document frequency computed over the whole corpus. A few words
can make a long text toxic, so plain TF-IDF would only retrieve examples on the same topic. Each term's weight is
therefore boosted by its strength: how likely it is to make a text toxic by itself. The nearest examples vote,
weighted by inverse distance. Isotonic regression on the examples' leave-one-out votes calibrates each vote into a
probability.

The examples are a sample of the labelled texts, capped by ``max_examples`` and ``max_example_bytes`` to bound the data
collected and broadcast. Only the example texts are shuffled, never the rest of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from panelprep.llm import arrays
from panelprep.llm.block_max import BlockMaxIndex, Neighbours, SparseRows
from panelprep.llm.corpus import select_id_and_text, text_digest
from panelprep.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    save,
    saved_alone,
    slice_batches,
)
from panelprep.workspace import create_local_dataframe

NUM_NEIGHBOURS = 15
MAX_EXAMPLES = 6_000
MAX_EXAMPLE_BYTES = 32 << 20
# Extra weight for a term of strength 1, as a multiple of a harmless term's weight.
TERM_STRENGTH_BOOST = 300
# Prior odds that a word is abusive, and the fraction of texts containing an abusive word that are toxic.
ABUSIVE_ODDS, ABUSIVE_RATE = 1e-4, 0.9
# Pseudocount of clean examples added to every term, so that a few toxic examples can't inflate its strength.
PRIOR_CLEAN_EXAMPLES = 3
STRENGTH_ITERATIONS = 20
# Minimum strength for a term to be reported as evidence.
MIN_EVIDENCE_STRENGTH = 0.3
# Added to each cosine distance, so that one identical example doesn't dominate the vote.
DISTANCE_FLOOR = 0.1

_IS_WORD_BYTE = np.array([code >= 0x80 or chr(code).isalnum() for code in range(256)])
_SCORES_SCHEMA = (
    "doc_id long, score double, terms array<string>,"
    " neighbours array<struct<example_id: long, toxic: int, similarity: double>>"
)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = NUM_NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> DataFrame:
    """Train on ``labels`` of ``(doc_id, toxic)`` and return ``(doc_id, score, terms, neighbours)`` for each row.

    ``score`` estimates the probability of label 1 from the text alone. It is explained by the text's high-strength
    ``terms`` and its ``k`` nearest examples as ``(example_id, toxic, similarity)``, with ties broken by smallest id. If
    either limit is exceeded, examples are sampled by hash; they are never truncated.

    A text that shares no word with any example, such as a null or empty one, has no neighbours and is scored as if all
    its neighbours were clean. Without examples every score is 0. Null labels are ignored, an id or text with both
    labels is toxic, and examples are deduplicated by text. Rows with null or duplicate ids are scored independently.
    """
    texts = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    examples = _examples(texts, labels, max_examples, max_example_bytes)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        _Model.fit(examples, texts)
    )

    def compute_leave_one_out_votes(batch: pa.RecordBatch) -> Columns:
        model = broadcast_model.value
        neighbours = model.index.nearest(
            model.vectors(_Words.of(batch["text"]).counts(model.vocabulary)), k + 1
        )
        non_self = np.flatnonzero(
            neighbours.example != batch["number"].to_numpy()[neighbours.query]
        )
        non_self = non_self[
            arrays.positions_within_runs(neighbours.query[non_self]) < k
        ]
        votes = _compute_weighted_votes(
            Neighbours(*(field[non_self] for field in neighbours[:3]), 0),
            model.labels,
            len(batch),
        )
        return {"vote": votes, "toxic": batch["toxic"]}

    def score_batch(batch: pa.RecordBatch) -> Columns:
        model = broadcast_model.value
        words = _Words.of(batch["text"])
        neighbours = model.index.nearest(
            model.vectors(words.counts(model.vocabulary)), k
        )
        evidence = pa.StructArray.from_arrays(
            [
                model.example_ids[neighbours.example],
                model.labels[neighbours.example],
                neighbours.score,
            ],
            ["example_id", "toxic", "similarity"],
        )
        return {
            "doc_id": batch["doc_id"],
            "score": np.interp(
                _compute_weighted_votes(neighbours, model.labels, len(batch)),
                *calibration_curve,
            ),
            "terms": words.among(model.telling),
            "neighbours": arrays.to_list_array(
                evidence, np.searchsorted(neighbours.query, np.arange(len(batch) + 1))
            ),
        }

    example_votes = map_slices(
        examples, compute_leave_one_out_votes, "vote double, toxic int"
    ).toArrow()
    calibration_curve = fit_isotonic_curve(
        example_votes["vote"].to_numpy(), example_votes["toxic"].to_numpy()
    )
    return map_slices(texts, score_batch, _SCORES_SCHEMA)


def estimate_term_strengths(
    examples: SparseRows, labels: np.ndarray, term_count: int
) -> np.ndarray:
    """Return each term's strength in [0, 1]: its posterior probability of being abusive times sqrt(noisy-OR weight).

    The noisy-OR model is fitted by expectation maximisation, attributing each toxic example to its terms in proportion
    to their weights. Words that only co-occur with the real cause, as in a toxic text with many near-duplicates,
    therefore keep a low strength.
    """
    rows = arrays.bounds_to_row_indices(examples.bounds)
    base_rate = min((labels.sum() + 1) / (len(labels) + 2), 0.5)
    rows, terms = rows[labels[rows] > 0], examples.terms[labels[rows] > 0]
    doc_freq, toxic_freq = (
        np.bincount(term_ids, minlength=term_count)
        for term_ids in (examples.terms, terms)
    )
    log_likelihood_ratio = toxic_freq * np.log(ABUSIVE_RATE / base_rate) + (
        doc_freq - toxic_freq
    ) * np.log((1 - ABUSIVE_RATE) / (1 - base_rate))
    weights = toxic_freq / (doc_freq + PRIOR_CLEAN_EXAMPLES)
    for _ in range(STRENGTH_ITERATIONS):
        toxic_prob = -np.expm1(np.bincount(rows, np.log1p(-weights[terms])))
        weights = np.bincount(terms, weights[terms] / toxic_prob[rows], term_count) / (
            doc_freq + PRIOR_CLEAN_EXAMPLES
        )
    return (
        (1 + np.tanh((np.log(ABUSIVE_ODDS) + log_likelihood_ratio) / 2))
        / 2
        * np.sqrt(weights)
    )


def fit_isotonic_curve(
    votes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to the labels with the pool adjacent violators algorithm and return its points."""
    unique_votes, vote_indices = np.unique(votes, return_inverse=True)
    pools: list[np.ndarray] = []
    for positives, size in zip(
        np.bincount(vote_indices, labels), np.bincount(vote_indices)
    ):
        pools.append(np.array([positives, size, 1]))
        while (
            len(pools) > 1
            and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]
        ):
            pools.append(pools.pop() + pools.pop())
    if not pools:
        return np.zeros(1), np.zeros(1)
    positives, sizes, widths = np.transpose(pools)
    return unique_votes, np.repeat(positives / sizes, widths.astype(np.int64))


class _Words(NamedTuple):
    """Lowercased tokens for a batch of texts, stored as spans of ``data`` with per-text offsets in ``bounds``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        """Tokenize ``texts``, splitting on ASCII, Latin-1 and Unicode general punctuation."""
        data, bounds = arrays.flat(pc.utf8_lower(texts))
        in_word = _IS_WORD_BYTE[data]
        latin_punct_starts = np.flatnonzero(data == 0xC2)
        symbol_starts = np.flatnonzero(data == 0xE2)
        in_word[latin_punct_starts[:, None] + np.arange(2)] = False
        in_word[symbol_starts[data[symbol_starts + 1] <= 0x81, None] + np.arange(3)] = (
            False
        )
        starts, ends, bounds = arrays.find_word_spans(in_word, bounds)
        return cls(data, starts, ends, bounds, arrays.hash_spans(data, starts, ends))

    def counts(self, vocabulary: pd.Index) -> SparseRows:
        """Return per-text term frequencies for the words whose hash is in ``vocabulary``."""
        terms = vocabulary.get_indexer(self.hashes)
        pairs, counts = np.unique(
            (arrays.bounds_to_row_indices(self.bounds) << 32 | terms)[terms >= 0],
            return_counts=True,
        )
        return SparseRows(
            pairs.astype(np.int32),
            counts,
            np.searchsorted(pairs >> 32, np.arange(len(self.bounds))),
        )

    def among(self, term_hashes: pd.Index) -> pa.Array:
        """Return each text's distinct words whose hash is in ``term_hashes``, in the order of that index."""
        terms = term_hashes.get_indexer(self.hashes)
        matches = np.flatnonzero(terms >= 0)
        rows = np.searchsorted(self.bounds, matches, "right") - 1
        _, first_indices = np.unique(rows << 32 | terms[matches], return_index=True)
        words = arrays.spans_to_binary_array(
            self.data, self.starts[matches], self.ends[matches]
        ).take(first_indices)
        return arrays.to_list_array(
            words, np.searchsorted(rows[first_indices], np.arange(len(self.bounds)))
        )


@dataclass
class _Model:
    vocabulary: pd.Index
    weights: np.ndarray
    telling: pd.Index
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, corpus: DataFrame) -> "_Model":
        def count_terms(batch: pa.RecordBatch) -> Columns:
            words = _Words.of(batch["text"])
            batch_vocabulary = pd.Index(words.hashes).unique()
            terms, counts, bounds = words.counts(batch_vocabulary)
            term_columns = {
                "hashes": batch_vocabulary.to_numpy()[terms],
                "counts": counts.astype(np.int32),
            }
            passthrough = {name: batch[name] for name in ("number", "doc_id", "toxic")}
            return passthrough | {
                name: arrays.to_binary_array(values, bounds)
                for name, values in term_columns.items()
            }

        features = map_slices(
            examples,
            count_terms,
            "number int, doc_id long, toxic int, hashes binary, counts binary",
        )
        features = features.toArrow().sort_by("number")
        (hashes, bounds), labels = (
            arrays.flat(features["hashes"], np.uint64),
            features["toxic"].to_numpy(),
        )
        terms, vocabulary = pd.Index(hashes).factorize()
        counts = SparseRows(terms, arrays.flat(features["counts"], np.int32)[0], bounds)

        strengths = estimate_term_strengths(counts, labels, len(vocabulary))
        weights = _compute_idf(corpus, vocabulary) * (
            1 + TERM_STRENGTH_BOOST * strengths
        )
        evidence_terms = np.argsort(-strengths, kind="stable")[
            : np.count_nonzero(strengths >= MIN_EVIDENCE_STRENGTH)
        ]
        # Group examples by label and most frequent term, since such groups are mostly in a single language.
        top_terms = np.zeros(len(labels), np.int64)
        np.maximum.at(
            top_terms,
            arrays.bounds_to_row_indices(bounds),
            counts.weights.astype(np.int64) << 32 | terms,
        )
        index = BlockMaxIndex(
            _to_unit_vectors(counts, weights),
            len(vocabulary),
            groups=top_terms % 2**32 * 2 + labels,
        )
        return cls(
            vocabulary,
            weights,
            vocabulary[evidence_terms],
            index,
            features["doc_id"].to_numpy(),
            labels,
        )

    def vectors(self, counts: SparseRows) -> SparseRows:
        return _to_unit_vectors(counts, self.weights)


def _compute_weighted_votes(
    neighbours: Neighbours, labels: np.ndarray, num_queries: int
) -> np.ndarray:
    """Return each query's weighted fraction of toxic neighbours, smoothed by one clean example at maximum distance."""
    weights = 1 / (1 - neighbours.score + DISTANCE_FLOOR)
    toxic_weight = np.bincount(
        neighbours.query, weights * labels[neighbours.example], num_queries
    )
    return toxic_weight / (
        np.bincount(neighbours.query, weights, num_queries) + 1 / (1 + DISTANCE_FLOOR)
    )


def _to_unit_vectors(counts: SparseRows, term_weights: np.ndarray) -> SparseRows:
    weights = (1 + np.log(counts.weights)) * term_weights[counts.terms]
    rows = arrays.bounds_to_row_indices(counts.bounds)
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    )


def _compute_idf(corpus: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    broadcast_vocabulary = corpus.sparkSession.sparkContext.broadcast(vocabulary)

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freq = np.zeros(len(broadcast_vocabulary.value), np.int64)
        for batch in slice_batches(batches, "text"):
            np.add.at(
                doc_freq,
                _Words.of(batch["text"]).counts(broadcast_vocabulary.value).terms,
                1,
            )
        yield {"term": np.flatnonzero(doc_freq), "having": doc_freq[doc_freq > 0]}

    partial_counts = map_partitions(
        corpus.select("text"), count_doc_frequencies, "term int, having long"
    )
    terms, doc_freq = (
        column.to_numpy()
        for column in partial_counts.groupBy("term").sum("having").toArrow().columns
    )
    broadcast_vocabulary.destroy()
    return 1 + np.log(
        (1 + corpus.count()) / (1 + np.bincount(terms, doc_freq, len(vocabulary)))
    )


@saved_alone
def _examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return ``(number, doc_id, toxic, text)`` for a deduplicated sample of labelled texts, numbered in id order."""
    labelled = labels.select(
        col("doc_id").cast("long"),
        (col("toxic").cast("int") > 0).cast("int").alias("toxic"),
    )
    labelled = labelled.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = (
        labelled.join(texts.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    by_digest = texts.join(broadcast(sample), "doc_id").groupBy(
        text_digest().alias("digest")
    )
    examples = by_digest.agg(F.min("doc_id"), F.max("toxic"), any_value("text"))
    examples = save(examples.toDF("digest", "doc_id", "toxic", "text"), "examples")

    # One id can map to multiple texts, so apply the example limit again.
    selected = []
    sizes = examples.select("digest", "doc_id", octet_length("text"))
    for digest, doc_id, size in sizes.orderBy("digest").take(max_examples):
        if size <= max_bytes:
            selected.append((doc_id, digest))
            max_bytes -= size
    numbered_digests = enumerate(digest for _, digest in sorted(selected))
    row_numbers = create_local_dataframe(
        texts.sparkSession, numbered_digests, "number int, digest binary"
    )
    return examples.join(broadcast(row_numbers), "digest").drop("digest")
