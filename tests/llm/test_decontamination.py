"""Tests for detecting and removing benchmark contamination."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from panelprep.llm import decontamination, queries
from panelprep.llm.decontamination import (
    WindowIndex,
    Words,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.compare import get_physical_plan
from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    to_multiset,
    generate_text,
)

# Synthetic benchmark. Items 2 and 10 are duplicates, and two texts share id 3.
BENCHMARK_ITEMS = [
    (2, generate_text(30, seed=20)),
    (10, generate_text(30, seed=20)),
    (3, "Seven times eight?"),
    (3, "ÉCOLE 42"),
    (4, "word"),
    (None, generate_text(12, seed=21)),
    (5, None),
    (6, " ... "),
    (7, LONG_TEXT[500_000:560_000]),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (
        20,
        f"{generate_text(40, seed=22)} {generate_text(30, seed=20).encode().upper().decode().replace(' ', ' -- ')} end",
    ),
    (21, "seven times"),
    (22, "eight, SEVEN_times/eight seven times eight; École 42, école 42 words"),
    (23, generate_text(12, seed=21)),
    (24, " ".join(generate_text(30, seed=20).split()[5:14])),
    (25, " ".join(generate_text(30, seed=20).split()[5:15])),
]


def expand_match_spans(matches):
    for row in matches.collect():
        yield row.doc_id, row.n_words, tuple(
            i for span in row.spans for i in range(*span)
        ), tuple(row["items"])


@pytest.fixture(scope="module")
def items(frame):
    return frame(
        "item_id long, text string, spans int",
        *((*item, 0) for item in BENCHMARK_ITEMS),
    )


@pytest.mark.parametrize(
    "window, max_index_bytes", [(10, 10**6), (1, 10**6), (4, 8_000)]
)
def test_edge_case_rows_match_brute_force(documents, items, window, max_index_bytes):
    matches = find_contamination(documents(ROWS), items, window, max_index_bytes)
    assert ("Join" in get_physical_plan(matches)) == (max_index_bytes < 10**6)
    assert to_multiset(expand_match_spans(matches)) == to_multiset(
        brute_force.contamination(ROWS, BENCHMARK_ITEMS, window)
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    index = WindowIndex(
        pa.table({"item_id": ["x", "y"], "text": ["a b c", "d e"]}), window=2
    )
    ((starts, ends, rows, ids),) = index.hits(Words.of(pa.array(["b a d", "e b c"])))
    assert (starts.tolist(), ends.tolist(), rows.tolist(), ids.to_pylist()) == (
        [4],
        [6],
        [1],
        ["x"],
    )


def test_benchmark_partitions_stay_within_size_tolerance(frame):
    benchmark = frame(
        "item_id long, text string",
        *((i, generate_text(40, seed=i)) for i in range(60)),
    )
    partitions = [
        partition.collect()
        for partition in decontamination._parts(benchmark, 10, max_index_bytes=5_000)
    ]
    assert sum(map(len, partitions)) == 60
    assert (
        max(
            sum(len(row.text.encode()) for row in partition) for partition in partitions
        )
        < 5_400
    )


def test_removes_contaminated_spans_or_documents(documents, frame):
    benchmark = frame("item_id string, text string", ("q1", "what is two plus two"))
    texts = [
        "Quiz: WHAT is two, plus two? Föur.",
        "what is two",
        None,
        "",
        "what is two plus two",
    ]
    docs = documents(enumerate(texts))
    cleaned = remove_contaminated_spans(docs, benchmark)
    assert to_multiset(cleaned.select("doc_id", "text")) == to_multiset(
        enumerate(["Quiz: ? Föur.", "what is two", None, "", ""])
    )
    assert_extra_columns_preserved(cleaned, docs)
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        docs.where("doc_id IN (1, 2, 3)")
    )
    assert to_multiset(
        drop_contaminated(docs, benchmark, max_share=0.8)
    ) == to_multiset(docs.where("doc_id < 4"))


def test_empty_tables(documents, items):
    assert find_contamination(documents([]), items).isEmpty()
    assert list(
        expand_match_spans(
            find_contamination(documents([(1, "a word")]), items.limit(0))
        )
    ) == [(1, 2, (), ())]


def test_benchmark_overlaps_match_brute_force_without_shuffle(
    spark, samples, sample_rows
):
    benchmark = (
        queries.read_table(spark, samples, "benchmark")
        .select("item_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in brute_force.contamination(
            sample_rows, benchmark
        )
    ]
    report = queries.benchmark_overlaps(spark, samples)
    assert (
        "Exchange" not in get_physical_plan(report)
        and get_physical_plan(report).count("ArrowEvalPython") == 1
    )
    assert to_multiset(report) == to_multiset(expected) and any(
        row[-1] for row in expected
    )
