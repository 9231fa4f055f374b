"""Tests for PartEnum signatures and near-duplicate grouping."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from panelprep.llm import jaccard_join, part_enum, queries, queries_sql
from panelprep.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import assert_matches_sql
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    to_multiset,
    words,
)


def numbered(texts):
    ids = random.Random(0).sample(range(10_000), len(texts))
    return [(doc_id, " ".join(text)) for doc_id, text in zip(ids, texts)]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 10), Fraction(1)])
@pytest.mark.parametrize("domain", [2**64, 2**60])
def test_sets_at_threshold_share_required_signatures(threshold, domain):
    """The smaller domain concentrates all features in a few partitions, simulating worst-case hash skew."""
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 150)] * 5:
        features = rng.integers(1, domain, union_size, dtype=np.uint64)
        differences = int(union_size * (1 - threshold))
        missing = rng.integers(0, differences + 1)
        left = features[missing:]
        right = features[: union_size - differences + missing]
        signatures = part_enum.compute_signatures(
            np.append(left, right), np.cumsum([0, len(left), len(right)]), threshold
        )
        indices = np.flatnonzero(
            signatures.band == max(len(left), len(right)).bit_length()
        )
        left_sigs, right_sigs = (
            set(signatures.values[signatures.bounds[i] : signatures.bounds[i + 1]])
            for i in indices
        )
        assert len(left_sigs & right_sigs) >= signatures.needed[indices].max() >= 1


@pytest.mark.parametrize("threshold, width", [(0.8, 5), (0.6, 1)])
def test_edit_chains_near_threshold_match_brute_force(documents, threshold, width):
    rng, texts = random.Random(1), []
    for base_seed in range(12):
        versions = [words(rng.choice([6, 12, 40, 70, 150]), seed=base_seed)]
        for step in range(25):
            text = list(rng.choice(versions))
            for _ in range(rng.randint(1, 1 + len(text) // 25)):
                start = rng.randrange(len(text) + 1)
                text[start : start + rng.randint(0, 2)] = words(
                    rng.randint(0, 2), seed=step % 4
                )
            versions.append(text)
        texts += versions
    rows = numbered(texts)
    expected = brute_force.near_duplicate_groups(rows, Fraction(str(threshold)), width)
    assert to_multiset(
        find_near_duplicate_groups(documents(rows), threshold, width)
    ) == to_multiset(expected)


def test_later_pivots_find_remaining_edges(documents, monkeypatch, as_if_large):
    monkeypatch.setattr(jaccard_join, "TILE", 2)
    monkeypatch.setattr(jaccard_join, "PIVOT_GROWTH", 3)
    rng = random.Random(2)
    blocks = [words(30, seed) for seed in range(9)]
    rows = numbered(
        [words(170, seed=99) + sum(rng.sample(blocks, 3), []) for _ in range(40)]
    )
    expected = brute_force.near_duplicate_groups(rows)
    assert 5 < len({component for *_, component in expected}) < 40
    assert to_multiset(find_near_duplicate_groups(documents(rows))) == to_multiset(
        expected
    )


def test_salted_pivot_join_splits_skewed_bucket_into_balanced_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 100)
    members = spark.range(600).selectExpr("7 AS bucket", "600 AS crowd", "id AS node")
    pairs = jaccard_join._salted_pivot_join(
        members, members.limit(256).withColumnRenamed("node", "lane"), lit(256)
    )
    tile_sizes = [
        size for _, _, size in pairs.groupBy("row", "column").count().collect()
    ]
    assert (
        sum(tile_sizes) == pairs.select("node", "lane").distinct().count() == 600 * 256
    )
    assert max(tile_sizes) < 1.2 * 100**2


def test_similarity_threshold_is_inclusive(documents):
    text = [f"w{i}" for i in range(14)]
    other = [f"v{i}" for i in range(23)]
    rows = [
        (doc_id, " ".join(tokens))
        for doc_id, tokens in enumerate([text, text[:12], other, other[:19]])
    ]
    assert to_multiset(find_near_duplicate_groups(documents(rows))) == to_multiset(
        [(0, 10, 0), (1, 8, 0), (2, 19, 2), (3, 15, 3)]
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs compared in each pass."""
    counts = []
    original_similar = jaccard_join._similar

    def record_pair_count(pairs, *args):
        counts.append(pairs.count())
        return original_similar(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_similar", record_pair_count)
    return counts


def test_variants_just_below_threshold_avoid_all_pairs_comparison(documents, compared):
    rng, base = random.Random(3), words(150, seed=1)
    edits = (
        {i: f"edit{rng.randrange(8)}" for i in rng.sample(range(150), 4)}
        for _ in range(500)
    )
    rows = numbered(
        [base, *([edit.get(i, word) for i, word in enumerate(base)] for edit in edits)]
    )
    assert to_multiset(find_near_duplicate_groups(documents(rows))) == to_multiset(
        brute_force.near_duplicate_groups(rows)
    )
    assert sum(compared) < 4 * 500


def test_near_duplicates_and_shared_passages_avoid_all_pairs_comparison(
    documents, compared
):
    base = words(200, seed=1)
    passage = words(70, seed=2)
    near_duplicates = [
        [*base[: i % 200], f"edit{i}", *base[i % 200 + 1 :]] for i in range(600)
    ]
    rows = numbered(
        near_duplicates + [passage + words(30, seed) for seed in range(10, 610)]
    )
    assert (
        find_near_duplicate_groups(documents(rows))
        .select("component_id")
        .distinct()
        .count()
        == 601
    )
    assert sum(compared) < 2 * 600


def test_edge_case_rows(documents):
    docs = documents(EDGE_CASE_ROWS)
    assert to_multiset(find_near_duplicate_groups(docs)) == to_multiset(
        brute_force.near_duplicate_groups(EDGE_CASE_ROWS)
    )
    deduped = drop_near_duplicates(docs)
    assert to_multiset(deduped.select("doc_id")) == to_multiset(
        zip([1, 2, 3, 4, 6, 6, None, None, -8, 9, 10, 2**62])
    )
    assert_extra_columns_preserved(deduped, docs)


def test_empty_input_and_invalid_threshold(documents):
    assert find_near_duplicate_groups(documents([])).isEmpty()
    with pytest.raises(ValueError, match="similarity"):
        find_near_duplicate_groups(documents([]), 0)


def test_near_duplicates_query_matches_sql(spark, samples):
    assert_matches_sql(
        queries.near_duplicates(spark, samples), queries_sql.NEAR_DUPLICATES, samples
    )
