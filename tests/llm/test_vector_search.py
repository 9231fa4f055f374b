"""Tests for exact top-k vector search over M-trees."""

import math

import numpy as np
import pytest

from panelprep.llm import queries, queries_sql, vector_search
from panelprep.llm.metric_tree import MetricTree
from panelprep.llm.vector_search import build_index, search
from tests.compare import assert_matches_sql
from tests.llm.made_up import to_multiset


def brute_force_top_k(rows, query_rows, k):
    def rank_neighbours(query_id, query):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]

    return [hit for query_row in query_rows for hit in rank_neighbours(*query_row)]


@pytest.mark.parametrize(
    "spread, dimensions, capacity",
    [(1, 3, 2), (3, 2, 4), (200, 4, 8), (50, 40, 64), (0, 2, 3)],
)
def test_tree_search_matches_brute_force(spread, dimensions, capacity):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (700, dimensions))
    ids = rng.permutation(700)
    hits = MetricTree.load(ids, vectors, capacity).search(vectors[:25], 5, ids[:25])
    rows = list(zip(ids.tolist(), vectors.tolist()))
    assert list(zip(hits.vec_id, hits.score)) == [
        hit[2:] for hit in brute_force_top_k(rows, rows[:25], 5)
    ]


def test_precomputed_distances_prune_most_comparisons_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(40, 8))[rng.integers(0, 40, 8_000)]
        + rng.normal(size=(8_000, 8)) / 20
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = MetricTree.load(np.arange(8_000), vectors, 16).search(vectors[:50], 5)
    assert (
        hits.vec_id.tolist()
        == np.argsort(-vectors[:50] @ vectors.T)[:, :5].reshape(-1).tolist()
    )
    assert hits.computed < 0.1 * 50 * 8_000


def test_merges_top_k_across_shards_and_query_blocks(frame, monkeypatch):
    monkeypatch.setattr(vector_search, "COMPONENTS_PER_SHARD", 60)
    rows = list(enumerate(np.random.default_rng(1).integers(-4, 5, (150, 3)).tolist()))
    vectors_df = frame("vec_id long, embedding array<long>", *rows)
    assert to_multiset(
        search(build_index(vectors_df, 4), vectors_df.where("vec_id < 50"), 3)
    ) == to_multiset(brute_force_top_k(rows, rows[:50], 3))


def test_search_prunes_shards_of_other_clusters(frame, monkeypatch):
    monkeypatch.setattr(vector_search, "SAMPLED_PER_PIVOT", 8)
    monkeypatch.setattr(vector_search, "COMPONENTS_PER_SHARD", 1_500)
    visit_counts = []
    search_trees = vector_search._hits
    monkeypatch.setattr(
        vector_search,
        "_hits",
        lambda *args: visit_counts.append(args[0].count()) or search_trees(*args),
    )
    matrix = 200 * np.eye(8, dtype=int)[np.arange(3_000) % 8] + np.random.default_rng(
        0
    ).integers(-9, 10, (3_000, 8))
    rows = list(enumerate(matrix.tolist()))
    vectors_df = frame("vec_id long, embedding array<long>", *rows)
    index = build_index(vectors_df)
    assert to_multiset(
        search(index, vectors_df.where("vec_id < 40"), 5)
    ) == to_multiset(brute_force_top_k(rows, rows[:40], 5))
    assert sum(visit_counts) < 0.25 * 40 * index.cells.tree_bounds[-1]


def test_raises_when_scores_overflow_64_bits():
    vectors = np.array([[2**40, 1], [1, 1]])
    with pytest.raises(OverflowError, match="64 bits"):
        MetricTree.load(np.arange(2), vectors).search(vectors, 1)


def test_handles_edge_case_vectors(frame):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (3, [3.0]),
        (3, [0.0, -1.0]),
        (4, []),
        (5, [0.0, 0.0]),
    ]
    invalid_rows = [
        (None, [9.0, 9.0]),
        (6, None),
        (7, [None, 9.0]),
        (8, [math.nan, 9.0]),
        (9, [9.0, -math.inf]),
    ]
    rows = [(*row, "x", "y") for row in valid_rows + valid_rows[:1] + invalid_rows]
    vectors_df = frame(
        "vec_id long, embedding array<float>, score string, shard string", *rows
    )
    index = build_index(vectors_df)
    assert to_multiset(search(index, vectors_df, 10)) == to_multiset(
        brute_force_top_k(valid_rows + valid_rows[:1], valid_rows, 10)
    )
    assert search(index, vectors_df.limit(0), 3).isEmpty()
    assert search(build_index(vectors_df.limit(0)), vectors_df, 3).isEmpty()


def test_report_matches_reference_sql(spark, samples):
    assert_matches_sql(
        queries.nearest_embeddings(spark, samples),
        queries_sql.NEAREST_EMBEDDINGS,
        samples,
    )
