"""Tests for Order MinHash fingerprints."""

from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from panelprep.llm import order_minhash
from panelprep.llm.order_minhash import (
    OrderMinHash,
    compare_texts,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.compare import get_physical_plan
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, to_multiset, generate_text


@pytest.fixture
def alike(frame):
    def compute_similarities(hasher, text, *others):
        pairs = frame(
            "one string, other string",
            *((hasher.of_text(text), hasher.of_text(other)) for other in others),
        )
        return [
            row[0]
            for row in pairs.select(
                fingerprint_similarity(col("one"), col("other"))
            ).collect()
        ]

    return compute_similarities


def exact_collision_probability(left, right, k, picks):
    """Return the fraction of rankings of the occurrence-indexed k-mers for which both texts select the same tuple."""

    def index_kmers(text):
        kmers = [text[i : i + k] for i in range(len(text) - k + 1)]
        return [(kmer, kmers[:i].count(kmer)) for i, kmer in enumerate(kmers)]

    def sketch(elements, ranking):
        smallest = sorted(elements, key=ranking.index)[:picks]
        return [element for element in elements if element in smallest]

    left, right = index_kmers(left), index_kmers(right)
    outcomes = Counter(
        sketch(left, ranking) == sketch(right, ranking)
        for ranking in permutations({*left, *right})
    )
    return outcomes[True] / outcomes.total()


@pytest.mark.parametrize(
    "one, other, k, picks",
    [
        ("abcdef", "defabc", 1, 2),
        ("aaaab", "abbbb", 1, 2),
        ("abababc", "cababab", 2, 3),
        ("abcdef", "abcdxf", 2, 1),
    ],
)
def test_similarity_approximates_exact_collision_probability(
    alike, one, other, k, picks
):
    estimate = alike(OrderMinHash(k, picks, slots=4_000), one, other)
    assert estimate == pytest.approx(
        [exact_collision_probability(one, other, k, picks)], abs=0.03
    )


def test_similarity_decreases_with_edits_reordering_and_repetition(alike):
    text = generate_text(2_000, seed=0)
    half = len(text) // 2
    versions = (
        text,
        text[:-200],
        text[half:] + text[:half],
        text + text,
        generate_text(2_000, seed=1),
    )
    identical, truncated, swapped, doubled, unrelated = alike(
        OrderMinHash(slots=512), text, *versions
    )
    assert 1 == identical > truncated > 0.9 > 0.6 > swapped > doubled > 0.1 > unrelated


def test_batched_ranking_produces_same_fingerprint(monkeypatch):
    expected = OrderMinHash().of_text(generate_text(300, seed=0))
    monkeypatch.setattr(order_minhash, "RANKS_AT_ONCE", 100)
    assert OrderMinHash().of_text(generate_text(300, seed=0)) == expected


def test_edge_case_rows(documents):
    expected = [
        (doc_id, OrderMinHash().of_text(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(compute_fingerprints(documents(EDGE_CASE_ROWS))) == to_multiset(
        expected
    )
    assert len({fingerprint for _, fingerprint in expected}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert compute_fingerprints(documents([])).isEmpty()


def test_compare_texts_matches_brute_force(frame):
    def build_expected_row(text, draft):
        left, right = (
            brute_force.order_minhash(value or "") for value in (text, draft)
        )
        return (
            text,
            draft,
            left,
            right,
            sum(left[i : i + 8] == right[i : i + 8] for i in range(0, 512, 8)) / 64,
        )

    rows = [
        (None, ""),
        ("語😀é", None),
        ("ab" * 90, "ab" * 70),
        *[(generate_text(90, 0), generate_text(90, 0)[40:] + " more")] * 2,
    ]
    actual = compare_texts(frame("text string, draft string", *rows), ["draft"])
    assert to_multiset(actual) == to_multiset(build_expected_row(*row) for row in rows)
    assert get_physical_plan(actual).count("order_minhash(") == 1
