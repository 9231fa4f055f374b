"""Tests for prefix-free parsing and repeated passage removal."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from panelprep.llm import arrays, prefix_free, queries, repeated_passages
from panelprep.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    to_multiset,
    generate_text,
)


def generate_overlapping_texts(count, alphabet, seed):
    """Generate texts that mix random characters with substrings of earlier texts."""
    rng, texts = random.Random(seed), [""]
    for _ in range(count):
        sources = [
            rng.choice(texts)[rng.randrange(90) :] for _ in range(rng.randint(0, 5))
        ]
        texts.append(
            "".join(
                text[: rng.randint(30, 90)] + "".join(rng.choices(alphabet, k=9))
                for text in sources
            )
        )
    return texts


def found(docs_df, length=50):
    rows = find_repeated_passages(docs_df, length).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@pytest.mark.parametrize("alphabet", ["a", "a\0", "abcdé "])
@pytest.mark.parametrize("window", [5, 8, 19])
def test_prefix_free_suffix_order_matches_naive_sort(alphabet, window):
    texts = [
        text.encode() for text in generate_overlapping_texts(30, alphabet, seed=window)
    ]
    suffixes = [text[offset:] for text in texts for offset in range(len(text))]
    suffix_array = prefix_free.argsort_suffixes(
        *arrays.flat(pa.array(texts)), np.arange(len(suffixes)), window
    )
    assert [suffixes[i] for i in suffix_array] == sorted(suffixes)


@pytest.mark.parametrize("length", [8, 9, 10, 49, 50, 51])
def test_every_substring_of_given_length_contains_an_inner_phrase(length):
    data, bounds = arrays.flat(pa.array([generate_text(5_000, seed=0) + "ab" * 99]))
    starts, ends, _, inner = prefix_free.parse_phrases(
        data, bounds, prefix_free.trigger_width(length)
    )
    substring_starts = np.arange(len(data) - length + 1)
    assert (
        ends[inner][np.searchsorted(starts[inner], substring_starts)]
        <= substring_starts + length
    ).all()


@pytest.mark.parametrize(
    "alphabet, length", [("ab", 50), ("abcdefgé語 ", 50), ("abcdef", 8)]
)
def test_overlapping_text_deduplication_matches_brute_force(
    documents, alphabet, length
):
    rows = list(
        zip(
            random.Random(0).sample(range(999), 301),
            generate_overlapping_texts(300, alphabet, seed=length),
        )
    )
    assert found(documents(rows), length) == to_multiset(
        brute_force.repeated_passages(rows, length)
    )


def test_finds_common_passage_when_hot_anchors_are_split(documents, monkeypatch):
    captured_anchors = []
    original_hot_anchors = repeated_passages._hot_anchors
    monkeypatch.setattr(repeated_passages, "HOT_STRETCHES", 20)

    def capture_hot_anchors(*args):
        anchors_df = original_hot_anchors(*args)
        captured_anchors.append(anchors_df.collect())
        return anchors_df

    monkeypatch.setattr(repeated_passages, "_hot_anchors", capture_hot_anchors)
    rows = [
        (
            seed,
            f"{generate_text(9, seed)} {generate_text(60, seed=-1)} {generate_text(9, seed + 999)}",
        )
        for seed in range(2, 400)
    ]
    rows += [
        (
            seed,
            generate_text(9, seed)
            + " is it" * (seed % 40)
            + generate_text(9, seed + 999),
        )
        for seed in range(400, 600)
    ]
    assert found(documents(rows)) == to_multiset(brute_force.repeated_passages(rows))
    assert len(captured_anchors[0]) > 0


def test_detects_hot_anchor_occurring_once_per_partition(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "HOT_STRETCHES", 6)
    passage_expr = "cast(concat(md5('a'), left(md5('b'), 18)) AS binary) AS text"
    regions_df = spark.range(6, numPartitions=6).selectExpr(
        "id AS node", "id AS doc_id", "0 AS start", passage_expr
    )
    assert repeated_passages._hot_anchors(regions_df, 50).count() == 1


def test_removes_50_byte_repeats_and_keeps_49_byte_repeats(documents):
    text = "".join(random.Random(0).choices("abcdefgh", k=50))
    cleaned_df = remove_repeated_passages(
        documents([(1, text + text), (2, f"<{text}>"), (3, f"({text[:49]})")])
    )
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        [(1, text + text), (2, "<>"), (3, f"({text[:49]})")]
    )


def test_removes_entire_multibyte_character_on_partial_match(documents):
    # In UTF-8, "é" and "©" share their last byte; "語" and "誠" share their first two bytes.
    text = generate_text(20, seed=0)
    cleaned_df = remove_repeated_passages(
        documents([(1, f"é{text}語"), (2, f"x©{text}誠y")])
    )
    assert cleaned_df.where("doc_id = 2").first().text == "xy"


def test_handles_edge_case_rows(documents):
    docs_df = documents(EDGE_CASE_ROWS)
    assert found(docs_df) == to_multiset(brute_force.repeated_passages(EDGE_CASE_ROWS))
    cleaned_df = remove_repeated_passages(docs_df)
    assert to_multiset(
        cleaned_df.where("text IS NULL OR text = ''").select("doc_id", "text")
    ) == to_multiset([(1, None), (2, ""), (7, ""), (10, ""), (None, ""), (None, None)])
    assert_extra_columns_preserved(cleaned_df, docs_df)
    assert not found(documents([]))


def test_report_matches_brute_force(spark, samples, sample_rows):
    assert to_multiset(queries.repeated_passages(spark, samples)) == to_multiset(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force.repeated_passages(
            sample_rows
        )
    )
