"""Tests for multikey quicksort, phrase counting and collocation mining."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelprep.llm import collocations, queries
from panelprep.llm.collocations import count_phrases, mine_collocations
from panelprep.llm.multikey_sort import END, find_frequent_prefixes
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, to_multiset, words


def generate_repetitive_text(seed):
    """Generate text from a small vocabulary and every separator, so that phrases repeat and scores tie."""
    parts = [
        "Of ",
        "the ",
        "new ",
        "YORK ",
        "É\t",
        "é  ",
        "\U0001f600 ",
        "￮ ",
        "x-y ",
        *".,;:!?\n\x0b\x0c\r",
    ]
    return "".join(
        random.Random(seed).choices(parts, [30, 30, *[9] * 7, *[1] * 10], k=400)
    )


ROWS = [
    *((*row, "en") for row in EDGE_CASE_ROWS),
    *(
        (seed, generate_repetitive_text(seed), lang)
        for seed, lang in enumerate([None, "und", "", "a b\n"] * 4)
    ),
    *[(50, "ha " * 30 + "; ￮ a; \U0001f600 b; one two three four", "xx")] * 10,
    (51, None, "silent"),
]


@settings(max_examples=100)
@given(
    st.lists(st.integers(END, 3), max_size=200), st.integers(1, 4), st.integers(1, 6)
)
def test_frequent_prefix_counts_match_brute_force(text, max_depth, min_count):
    symbols = np.array([*text, END], np.int32)
    pointers = np.arange(len(symbols))
    weights, expected = pointers % 3 + 1, Counter()
    for start, weight in zip(pointers, weights):
        prefixes = (
            tuple(symbols[start : start + size]) for size in range(1, max_depth + 1)
        )
        expected.update({prefix: weight for prefix in prefixes if END not in prefix})
    result = find_frequent_prefixes(
        symbols, pointers, weights, np.array([len(pointers)]), max_depth, min_count
    )
    actual = to_multiset(
        (tuple(symbols[start : start + size]), count)
        for start, size, count in zip(*result)
    )
    assert actual == to_multiset(
        item for item in expected.items() if item[1] >= min_count
    )


def test_phrase_counts_are_independent_of_sharding(documents, monkeypatch):
    monkeypatch.setattr(collocations, "BYTES_PER_SHARD", 20_000)
    counts = brute_force.phrase_counts(ROWS, max_words=4).items()
    expected = [
        (lang, " ".join(ngram), len(ngram), count)
        for (lang, ngram), count in counts
        if count >= 3 or not ngram
    ]
    assert to_multiset(
        count_phrases(documents(ROWS), max_words=4, min_count=3)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "top, max_words, min_count", [(2_000, 3, 10), (5, 4, 2), (50, 2, 4)]
)
def test_edge_case_rows_match_brute_force(
    request, documents, top, max_words, min_count
):
    if max_words == 4:
        request.getfixturevalue("as_if_large")
    actual = mine_collocations(documents(ROWS), top, max_words, min_count)
    assert to_multiset(actual) == to_multiset(
        brute_force.rank_collocations(ROWS, top, max_words, min_count)
    )


def test_frequent_bigram_does_not_skew_shards(frame):
    text = " ".join(f"of the {word}{i}" for i, word in enumerate(words(9_000, seed=1)))
    _, common = collocations._compute_word_stats(
        frame("lang string, text string", ("en", text)), collocations.COMMON_SHARE / 20
    )
    segments = collocations._Pieces.of(
        pa.record_batch({"lang": ["en"], "text": [text]})
    )
    packets = collocations._build_suffix_packets(
        segments, common, max_words=3, shards=20
    )
    shard_sizes = np.bincount(
        packets["shard"], [len(suffixes.as_py()) for suffixes in packets["suffixes"]]
    )
    assert shard_sizes.max() < 1.3 * shard_sizes.mean()


def test_products_beyond_64_bits_are_exact(frame, monkeypatch):
    count = 3_999_999_999_999
    left = 4_000_000_000_000
    right = 4_000_000_000_001
    rows = [
        ("en", "", 0, left + right),
        ("en", "a", 1, left),
        ("en", "b", 1, right),
        ("en", "a b", 2, count),
    ]
    counts = frame("lang string, phrase string, words int, count long", *rows)
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    assert to_multiset(mine_collocations(counts)) == to_multiset(
        [("en", "a b", count, left, right, left + right, 999_999)]
    )


def test_empty_input_and_missing_lang_column(documents, frame):
    assert mine_collocations(documents([]), top=5).isEmpty()
    counts = count_phrases(frame("text string", ("a a",)), min_count=2)
    assert to_multiset(counts) == to_multiset([("und", "", 0, 2), ("und", "a", 1, 2)])


def test_top_collocations_match_brute_force(spark, samples):
    rows = (
        queries.read_table(spark, samples, "documents")
        .select("doc_id", "text", "lang")
        .collect()
    )
    assert to_multiset(queries.top_collocations(spark, samples)) == to_multiset(
        brute_force.rank_collocations(rows, 2_000)
    )
