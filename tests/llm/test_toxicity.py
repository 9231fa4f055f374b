"""Tests for the block-max index and toxicity scoring."""

import random

import numpy as np
import pytest

from panelprep.llm import arrays, queries
from panelprep.llm.block_max import BlockMaxIndex, SparseRows
from panelprep.llm.toxicity import fit_isotonic_curve, score_toxicity
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, to_multiset, generate_text

# Synthetic words that stand in for real insults.
INSULTS = ["grobnik", "snärf", "blatherwick", "zunk"]


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        terms,
        matrix[rows, terms],
        arrays.lengths_to_bounds(np.count_nonzero(matrix, axis=1)),
    )


@pytest.fixture(scope="module")
def labelled():
    """Return document rows and their labels. Every fourth document is toxic."""
    rng = random.Random(0)
    doc_ids = range(100, 260)
    rows = [
        (
            doc_id,
            " ".join(
                [
                    generate_text(80, doc_id),
                    *rng.sample(INSULTS, 0 if doc_id % 4 else 2),
                ]
            ),
        )
        for doc_id in doc_ids
    ]
    return rows, [(doc_id, int(doc_id % 4 == 0)) for doc_id in doc_ids]


@pytest.mark.parametrize(
    "density, block_size, long_lists, skips",
    [
        (0.02, 4, 10, True),
        (0.3, 2, 30, True),
        (0.3, 16, 0, True),
        (0.3, 16, 60, False),
        (0.3, 200, 30, False),
    ],
)
def test_block_max_search_matches_brute_force(density, block_size, long_lists, skips):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (1_200, 60)) * (rng.random((1_200, 60)) < density) / 4
    example_vectors = matrix[:400]
    query_vectors = matrix[400:]
    hits = BlockMaxIndex(
        to_sparse_rows(example_vectors), 60, block_size, long_lists
    ).nearest(to_sparse_rows(query_vectors), 5)
    scores = query_vectors @ example_vectors.T
    top_k = enumerate(np.argsort(-scores, kind="stable")[:, :5])
    expected = [
        (query, i, scores[query, i])
        for query, indices in top_k
        for i in indices
        if scores[query, i] > 0
    ]
    assert list(zip(*hits[:3])) == expected
    assert (
        hits.scored_blocks
        < scores.reshape(len(query_vectors), -1, block_size).any(axis=2).sum()
    ) == skips


def test_isotonic_calibration_pools_adjacent_violators():
    levels, rates = fit_isotonic_curve(
        np.array([0, 0, 0.2, 0.5, 0.5, 0.9]), np.array([0, 0, 1, 0, 1, 1])
    )
    assert levels.tolist() == [0, 0.2, 0.5, 0.9]
    assert rates == pytest.approx([0, 2 / 3, 2 / 3, 1])


def test_scores_unseen_and_edge_case_rows_with_evidence(documents, frame, labelled):
    rows, labels = labelled
    docs_df = documents(
        [*rows, (500, f"{generate_text(3_000, seed=5)} «SNÄRF»—zunk!"), *EDGE_CASE_ROWS]
    )
    edge_case_labels = [(None, 1), (7, None), (1, 0), (100, 0), (100, 1), (999, 1)]
    scores_df = score_toxicity(
        docs_df, frame("doc_id long, toxic int", *labels, *edge_case_labels), k=5
    )
    assert to_multiset(scores_df.select("doc_id")) == to_multiset(
        docs_df.select("doc_id")
    )
    assert {row.doc_id for row in scores_df.where("score > 0").collect()} == {
        500,
        *range(100, 260, 4),
    }
    toxic_row = scores_df.where("doc_id = 500").first()
    assert toxic_row.score > 0.9
    assert sorted(toxic_row.terms) == ["snärf", "zunk"]
    assert len(toxic_row.neighbours) == 5
    nearest = toxic_row.neighbours[0]
    assert (nearest.toxic, nearest.similarity) == (1, pytest.approx(1, abs=0.01))
    assert {"snärf", "zunk"} <= set(dict(rows)[nearest.example_id].split())


def test_neighbours_and_scores_match_brute_force(documents, frame, labelled):
    rows, labels = labelled
    # Texts with the same words tie on similarity. The insult "vorplak" appears only in documents 7, 601 and 602.
    extra_texts = {
        9: "the mu mu, ba",
        3: "Ba the mu mu",
        5: "mu ba mu the",
        600: "mu the",
        7: f"{generate_text(80, 7)} vorplak",
    }
    texts = (
        dict(rows)
        | extra_texts
        | {601: extra_texts[7], 602: "Vorplak!", 603: "unheard"}
    )
    labels = dict(labels) | {9: 0, 3: 0, 5: 0, 7: 1}

    def compute_weighted_vote(neighbours):
        weights = [1 / (1.1 - cosine) for _, _, cosine in neighbours[:5]]
        return sum(
            weight * toxic for weight, (_, toxic, _) in zip(weights, neighbours)
        ) / (sum(weights) + 1 / 1.1)

    neighbours_by_id = brute_force.find_nearest_neighbors(texts, labels, k=6)
    leave_one_out_votes = [
        compute_weighted_vote(
            [hit for hit in neighbours_by_id[doc_id] if hit[0] != doc_id]
        )
        for doc_id in labels
    ]
    curve = fit_isotonic_curve(
        np.array(leave_one_out_votes), np.array(list(labels.values()))
    )
    scores_df = score_toxicity(
        documents(texts.items()), frame("doc_id long, toxic int", *labels.items()), k=5
    )
    expected = [
        (
            doc_id,
            float(np.interp(compute_weighted_vote(neighbours), *curve)),
            [hit[0] for hit in neighbours[:5]],
            [hit[2] for hit in neighbours[:5]],
        )
        for doc_id, neighbours in neighbours_by_id.items()
    ]
    assert_rows_equal(
        scores_df.select(
            "doc_id", "score", "neighbours.example_id", "neighbours.similarity"
        ),
        expected,
    )
    assert [example_id for example_id, _, _ in neighbours_by_id[600][:3]] == [3, 5, 9]
    assert (
        neighbours_by_id[601][0],
        neighbours_by_id[602][0][0],
        neighbours_by_id[603],
    ) == ((7, 1, 1), 7, [])


@pytest.mark.parametrize("bound", [{"max_examples": 30}, {"max_example_bytes": 14_000}])
def test_respects_example_count_and_byte_limits(documents, frame, labelled, bound):
    rows, labels = labelled
    scores = score_toxicity(
        documents(rows), frame("doc_id long, toxic int", *labels), k=99, **bound
    ).collect()
    assert len(scores) == len(rows)
    assert (
        25
        < len({example.example_id for row in scores for example in row.neighbours})
        <= 30
    )


def test_handles_empty_labels_and_empty_input(documents, frame):
    empty_labels_df = frame("doc_id long, toxic int")
    assert {
        row.score
        for row in score_toxicity(documents(EDGE_CASE_ROWS), empty_labels_df).collect()
    } == {0}
    assert score_toxicity(documents([]), empty_labels_df).isEmpty()


def test_held_out_recall_and_precision(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    confusion_matrix = to_multiset(
        held_out_df.join(
            queries.read_table(spark, data_dir, "labels"), "doc_id"
        ).select("toxic", "predicted")
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
