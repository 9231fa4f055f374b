"""Tests for the finite-state automata and spelling variant grouping."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelprep.llm import arrays, queries
from panelprep.llm import spelling_variants as variants
from panelprep.llm.automata import Acceptor, Composition
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, to_multiset


def build_acceptor(*vocabularies):
    words = [word for vocab in vocabularies for word in sorted(vocab)]
    code_points = np.array([ord(char) for word in words for char in word], np.uint32)
    vocab_bounds = arrays.lengths_to_bounds([len(vocab) for vocab in vocabularies])
    return (
        words,
        vocab_bounds[:-1],
        Acceptor.of(
            code_points,
            arrays.lengths_to_bounds([len(word) for word in words]),
            vocab_bounds,
        ),
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.sets(st.text("ab😀", max_size=5), min_size=1, max_size=40),
        min_size=1,
        max_size=3,
    )
)
def test_acceptor_is_minimal_and_composition_accepts_each_one_edit_pair_once(
    vocabularies,
):
    words, vocab_starts, acceptor = build_acceptor(*vocabularies)
    prefixes = [
        (vocab, word[:i])
        for vocab in vocabularies
        for word in vocab
        for i in range(len(word) + 1)
    ]
    suffix_sets = {
        frozenset(w.removeprefix(prefix) for w in vocab if w.startswith(prefix))
        for vocab, prefix in prefixes
    }
    assert len(acceptor.final) == len(suffix_sets)

    pairs = Composition.of(acceptor).accepted_pairs(
        acceptor.initial, vocab_starts, np.full(len(vocabularies), 9)
    )
    expected = (
        sorted(pair)
        for vocab in vocabularies
        for pair in brute_force.find_one_edit_pairs(vocab)
    )
    assert to_multiset(
        sorted((words[left], words[right])) for left, right in pairs.T
    ) == to_multiset(expected)


@pytest.mark.parametrize("min_length, largest", [(1, 10_000), (4, 12)])
def test_each_pair_is_found_in_exactly_one_partition(
    frame, monkeypatch, min_length, largest
):
    monkeypatch.setattr(variants, "MAX_PARTITION_WORDS", largest)
    all_words = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("aß", repeat=length)
    ]
    words = [*random.Random(0).sample(all_words, 350), "語語語語", "語語語😀"]
    words_df = frame("word string", *zip([*words, *words[:9], None]))
    expected = brute_force.find_one_edit_pairs(
        {word for word in words if len(word) >= min_length}
    )
    assert to_multiset(
        map(sorted, variants.near_pairs(words_df, min_length).collect())
    ) == to_multiset(map(sorted, expected))


def test_shared_prefix_and_suffix_do_not_skew_partitions(frame):
    words_df = frame(
        "word string",
        *((f"anti{''.join(stem)}tion",) for stem in product("abcdef", repeat=4)),
    )
    partition_sizes_df = (
        variants._partition_vocabulary(words_df, 7, largest=100)
        .groupBy("partition")
        .count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) <= 100


def test_variant_chains_ties_and_edge_case_rows_match_brute_force(
    documents, either_size
):
    counts = {
        "spelling": 2_000,
        "speling": 200,
        "spelinq": 20,
        "sbelinq": 2,
        "coloured": 20,
        "colouree": 20,
    }
    counts |= {
        "colourex": 2,
        "colourey": 3,
        "ÉLÉPHANT": 2,
        "Éléphant": 30,
        "a" * 2_999: 2,
        "a" * 3_000: 1,
        "once": 1,
    }
    rows = [
        *EDGE_CASE_ROWS,
        *((99, f"{word}-" * count) for word, count in counts.items()),
    ]
    variant_groups = to_multiset(variants.find_spelling_variants(documents(rows)))
    assert variant_groups == to_multiset(
        brute_force.find_variant_groups(
            [w for _, text in rows for w in brute_force.tokenize_words(text)]
        )
    )
    assert ("sbelinq", "spelinq", "spelling", 2, 1, 20) in variant_groups
    assert ("colourex", "coloured", "coloured", 2, 3, 20) in variant_groups


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(documents):
    assert variants.find_spelling_variants(documents([])).isEmpty()
    with pytest.raises(ValueError, match="ratio"):
        variants.find_spelling_variants(documents([]), ratio=1)


def test_sample_corpus_variants_match_brute_force(spark, samples, sample_rows):
    expected = brute_force.find_variant_groups(
        [word for _, text in sample_rows for word in brute_force.tokenize_words(text)]
    )
    assert to_multiset(
        variants.find_spelling_variants(queries.read_table(spark, samples, "documents"))
    ) == to_multiset(expected)
