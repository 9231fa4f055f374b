"""Tests for the Kneser-Ney language model and the quality classifier."""

import random
import string
from hashlib import sha256
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from panelprep.llm import arrays, kneser_ney, packets, quality, queries
from panelprep.llm.corpus import DIGEST_BYTES
from panelprep.llm.quality import (
    HELD_OUT_ONE_IN,
    SHAPES,
    drop_low_quality,
    score_quality,
)
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    to_multiset,
    generate_text,
    words,
)


def generate_token_lists(count, seed):
    rng = random.Random(seed)
    return [
        [3 + int(rng.paretovariate(0.7)) % 90 for _ in range(rng.randrange(30))]
        for _ in range(count)
    ]


def test_reference_model_probabilities_sum_to_one():
    model = brute_force.KneserNey(
        generate_token_lists(40, seed=0), 3, possible_tokens=100
    )
    for context in [(1, 1), (4, 4), (99, 4), (99, 99)]:
        assert sum(
            model.probability((*context, token)) for token in range(100)
        ) == pytest.approx(1)


def shapes_of(text):
    def get_char_class(byte):
        char_classes = (string.ascii_uppercase, string.digits, string.punctuation)
        return next((chars for chars in char_classes if chr(byte) in chars), "")

    for word, run in groupby(text.encode().split()):
        suffix_feature = (
            word[-1]
            if get_char_class(word[-1]) == string.punctuation
            else get_char_class(word[-1])
        )
        yield get_char_class(word[0]), get_char_class(word[:2][-1]), sum(
            len(word) >= cutoff for cutoff in (2, 5, 16)
        ), suffix_feature
        yield from (("again", min(repeats, 8)) for repeats in range(1, len(list(run))))


def reference_ratings(rows, trusted_ids, order):
    """Yield the expected quality ratings for ``(doc_id, text, lang)`` rows.

    Every text must contain at least one word, and every language must have held-out trusted text.
    """
    for lang in {row[2] for row in rows}:
        texts = {doc_id: text for doc_id, text, doc_lang in rows if doc_lang == lang}
        folds = {
            doc_id: crc32(sha256(texts[doc_id].encode()).digest()[:DIGEST_BYTES])
            % HELD_OUT_ONE_IN
            for doc_id in texts
        }
        model_scores = []
        for tokenize, vocab_size in (
            (lambda text: text.encode().split(), None),
            (shapes_of, SHAPES),
        ):
            sentences = {doc_id: list(tokenize(text)) for doc_id, text in texts.items()}
            train_sentences = [
                sentences[doc_id]
                for doc_id in texts.keys() & trusted_ids
                if folds[doc_id]
            ]
            model = brute_force.KneserNey(
                train_sentences,
                order,
                vocab_size or len(set().union(*train_sentences)) + 2,
            )
            perplexities = {
                doc_id: model.perplexity(sentence)
                for doc_id, sentence in sentences.items()
            }
            model_scores.append(
                (
                    perplexities,
                    2
                    * np.quantile(
                        [
                            perplexities[doc_id]
                            for doc_id in texts.keys() & trusted_ids
                            if not folds[doc_id]
                        ],
                        0.99,
                    ),
                )
            )
        for doc_id, text in texts.items():
            n_words, score_pairs = len(text.encode().split()), [
                (perplexities[doc_id], float(threshold))
                for perplexities, threshold in model_scores
            ]
            keep = all(
                score / SHAPES ** (1 / (n_words + 1)) <= threshold
                for score, threshold in score_pairs
            )
            yield doc_id, lang, n_words, *score_pairs[0], keep, *score_pairs[1]


@pytest.mark.parametrize("order, fan_out", [(1, 2), (2, 1_024), (4, 1_024)])
def test_multi_pass_scoring_matches_reference_across_orders_and_fan_outs(
    documents, frame, monkeypatch, order, fan_out
):
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)
    for name, value in {
        "MIN_WORDS_PER_PASS": 1,
        "TRAINING_PASSES": 2,
        "SCORING_PASSES": 2,
    }.items():
        monkeypatch.setattr(quality, name, value)
    rows = [
        *(
            (seed, generate_text(60, seed), "en" if seed % 3 else "")
            for seed in range(90)
        ),
        (90, "no NO no no! " * 9, ""),
    ]
    ratings_df = score_quality(
        documents(rows), frame("doc_id long", *zip(range(80))), order
    )
    assert_rows_equal(ratings_df, reference_ratings(rows, set(range(80)), order))


def test_training_packet_count_scales_with_pass_size_not_blocks_or_table_shards(
    monkeypatch,
):
    def read_sentences(block):
        tokens = np.random.default_rng(block["seed"][0].as_py()).integers(0, 500, 200)
        return [
            kneser_ney.Sentences(
                tokens,
                arrays.mix64(np.arange(3, 503)),
                np.array([0, 200]),
                np.ones(1, np.uint64),
            )
        ]

    model = kneser_ney.KneserNey(
        3, read_sentences, packets.Exchange.to(64), packets.Exchange.to(4)
    )
    for windows_per_send, expected_sends in ((100_000, 1), (2_000, 3)):
        monkeypatch.setattr(kneser_ney, "WINDOWS_PER_SEND", windows_per_send)
        sent_packets = pa.concat_tables(
            map(pa.table, model._count([pa.table({"seed": range(25)})], turn=(0, 1)))
        )
        assert len(sent_packets) == 4 * expected_sends
        assert packets.decode_packets(sent_packets, 5)[0].sum() == 25 * 201


def test_hash_prefilter_matches_all_tagged_keys_with_few_false_positives():
    hashes = arrays.mix64(np.arange(20_000)) & ~np.uint64(7)
    matched_indices = kneser_ney._build_hash_prefilter(hashes[:1_000])(
        hashes | np.arange(20_000, dtype=np.uint64) % 5
    )
    assert matched_indices[:1_000].tolist() == list(range(1_000))
    assert len(matched_indices) < 1_000 + 19_000 / 4
    assert not len(kneser_ney._build_hash_prefilter(hashes[:0])(hashes))


def test_report_uses_full_trusted_vocabulary(spark, samples):
    rows = (
        queries.read_table(spark, samples, "documents")
        .select("doc_id", "text", "lang")
        .collect()
    )
    trusted_ids = {
        doc_id for (doc_id,) in queries.read_trusted_ids(spark, samples).collect()
    }
    assert_rows_equal(
        queries.quality_ratings(spark, samples),
        reference_ratings(rows, trusted_ids, order=3),
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("panelprep_shards")
    ]


def test_rejects_out_of_vocabulary_words_with_known_shape(documents, frame):
    # Synthetic phrases and gibberish. All words are rare and have the same word shape.
    rng = random.Random(0)
    phrases = [
        " ".join("".join(rng.choices("abcdefghij", k=8)) for _ in range(10))
        for _ in range(210)
    ]
    texts = [
        *(" ".join(rng.choices(phrases[:200], k=10)) for _ in range(201)),
        " ".join(phrases[200:]),
    ]
    ratings_df = score_quality(
        documents(enumerate(texts)), frame("doc_id long", *zip(range(200)))
    )
    assert [row.doc_id for row in ratings_df.where("NOT keep").collect()] == [201]


def test_drops_low_quality_documents_and_scores_edge_case_rows(documents, frame):
    # Synthetic low-quality text.
    low_quality_texts = [
        "!! ".join(words(80, 1)).upper(),
        " | ".join(words(80, 2)),
        "the " * 80,
        "%%% ".join(words(80, 3)),
    ]
    clean_rows = [(seed, generate_text(120, seed)) for seed in range(100, 220)]
    unknown_lang_rows = [
        (300, low_quality_texts[0], None),
        (301, low_quality_texts[1], "xx"),
    ]
    docs_df = documents(
        [
            *clean_rows,
            *unknown_lang_rows,
            *enumerate(low_quality_texts, 400),
            (500, "Bace difo the Ramu."),
            *EDGE_CASE_ROWS,
        ]
    )
    trusted_df = frame("doc_id long", *zip([*range(100, 200), 100, 1, 2, None, 999]))

    ratings = score_quality(docs_df, trusted_df).collect()
    assert len(ratings) == docs_df.count()
    rejected_ids = {row.doc_id for row in ratings if not row.keep}
    assert {1, 2, 3, 400, 401, 402, 403} <= rejected_ids
    assert not rejected_ids & {*range(100, 220), 300, 301, 500, 6, 7, 2**62}
    assert {row.doc_id for row in ratings if row.perplexity is None} == {
        1,
        2,
        3,
        None,
        300,
        301,
    }

    filtered_df = drop_low_quality(docs_df, trusted_df)
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in ratings if row.keep
    )
    assert_extra_columns_preserved(filtered_df, docs_df)


def test_handles_empty_input_without_lang_column(documents):
    assert score_quality(documents([]).drop("lang"), documents([])).isEmpty()


def test_held_out_predictions_match_labels(spark, samples):
    docs_df, labels_df = (
        queries.read_table(spark, samples, name) for name in ("documents", "labels")
    )
    ratings_df = score_quality(
        docs_df, labels_df.where("quality = 1 AND doc_id % 3 > 0")
    )
    held_out_df = ratings_df.join(labels_df, "doc_id").where(
        "quality = 0 OR doc_id % 3 = 0"
    )
    keep_rates = dict(
        held_out_df.selectExpr("quality", "int(keep) AS keep")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rates[1] > 0.97
    assert keep_rates[0] < 0.1
