"""Tests for document chunking and sequence packing, with bin counts certified against a lower bound."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelprep.llm import queries
from panelprep.llm.encoder import read_tokenizer
from panelprep.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_documents,
    bin_count_lower_bound,
    pack_pieces,
)
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, to_multiset


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(queries.PACKING_TOKENIZER)


def reference_chunks(rows, tokenizer, capacity):
    reference = Tokenizer.from_str(tokenizer)
    for doc_id, text in rows:
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def count_valid_sequences(placements, capacity):
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


def test_optimal_bin_count_is_between_lower_bound_and_best_fit():
    rng = random.Random(0)
    for _ in range(200):
        capacity = rng.randint(1, 30)
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 7))])
        loads = np.bincount(best_fit_decreasing(lengths, capacity), lengths)
        assert loads.max() <= capacity
        assert (
            bin_count_lower_bound(lengths, capacity)
            <= brute_force.min_bin_count(list(lengths), capacity)
            <= len(loads)
        )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.full(30, 34), 100) == 15
    assert bin_count_lower_bound(np.array([70] * 10 + [31] * 9), 100) == 13


def test_best_fit_selects_fullest_bin_with_capacity():
    assert best_fit_decreasing(np.array([1, 5, 7, 4]), 10).tolist() == [1, 1, 0, 1]


def test_cross_partition_exchanges_approach_global_packing(frame):
    lengths = np.random.default_rng(0).integers(1, 101, 1_600)
    placements = pack_pieces(
        frame("length long, offset string", *((int(n), "x") for n in lengths)), 100, 100
    ).collect()
    partitioned_bins = sum(
        best_fit_decreasing(partition, 100).max() + 1
        for partition in np.split(lengths, 16)
    )
    global_bins = best_fit_decreasing(lengths, 100).max() + 1
    assert sorted(row.length for row in placements) == sorted(lengths)
    assert (
        count_valid_sequences(placements, 100) - global_bins
        < (partitioned_bins - global_bins) / 2
    )


def test_spare_bins_reports_gap_to_lower_bound(frame):
    assert {
        row.spare_bins
        for row in pack_pieces(frame("length long", *[(34,)] * 30), 100).collect()
    } == {0}
    suboptimal_case = frame("length long", *zip([4, 4, 3, 3, 3, 3]))
    assert {row.spare_bins for row in pack_pieces(suboptimal_case, 10).collect()} == {1}


def test_edge_case_rows_round_trip_through_packed_sequences(documents, tokenizer):
    chunks = split_documents(
        documents(EDGE_CASE_ROWS), tokenizer, end_id=2, capacity=128
    )
    assert to_multiset(chunks) == to_multiset(
        reference_chunks(EDGE_CASE_ROWS, tokenizer, 128)
    )
    packed = pack_pieces(chunks, 128)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert count_valid_sequences(packed.collect(), 128) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed.collect()
    )
    assert pack_pieces(split_documents(documents([]), tokenizer, end_id=2)).isEmpty()


def test_packed_documents_match_reference_and_are_near_optimal(
    spark, samples, sample_rows, tokenizer
):
    placements = queries.packed_documents(spark, samples).collect()
    expected = reference_chunks(sample_rows, tokenizer, 1024)
    assert to_multiset(row[:5] for row in placements) == to_multiset(
        (*chunk, zlib.crc32(ids)) for *chunk, ids in expected
    )
    assert count_valid_sequences(placements, 1024) <= 1.005 * bin_count_lower_bound(
        np.array([row.length for row in placements]), 1024
    )
