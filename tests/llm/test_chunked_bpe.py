"""Tests for BPE encoding with chunk reuse, checked against full-text encoding by the ``tokenizers`` library."""

import json
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from panelprep.llm import arrays, queries
from panelprep.llm.chunked_bpe import (
    find_chunk_spans,
    decode_ids,
    encode_texts,
    splice_cached_chunks,
)
from panelprep.llm.encoder import Encoder, read_tokenizer
from tests.llm.made_up import EDGE_CASE_ROWS, to_multiset, generate_text

EDGE_CASE_FRAGMENTS = [
    *" " * 8,
    *"\n\t\r\x0b\x1c\x00\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000.,'!éΣİ語😀\u0301\u1100\u1161",
    "the",
    "ing",
    "Th",
    "'s",
    "'ll",
    "1990",
    "...",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|end",
]
TOKENIZER_VARIANTS = {
    "words": (queries.WORD_TOKENIZER, {}),
    "bytes": (queries.PACKING_TOKENIZER, {}),
    "merges across words": (queries.PACKING_TOKENIZER, {"pre_tokenizer": None}),
    "marks the start": (
        queries.PACKING_TOKENIZER,
        {"normalizer": {"type": "Prepend", "prepend": "x"}},
    ),
}


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(queries.WORD_TOKENIZER)


def reference_tokenize(rows, tokenizer):
    reference = Tokenizer.from_str(tokenizer)
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len(ids), np.array(ids, "<u4").tobytes(), reference.decode(
            ids, skip_special_tokens=False
        )


@pytest.mark.parametrize("variant", TOKENIZER_VARIANTS)
def test_spliced_chunks_match_full_text_encoding(variant):
    name, overrides = TOKENIZER_VARIANTS[variant]
    tokenizer_json = json.dumps(json.loads(read_tokenizer(name)) | overrides)
    rng = random.Random(0)
    encoder = Encoder(tokenizer_json)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(200)))
        for _ in range(300)
    ] + [generate_text(900, seed=0), ""]
    data, offsets = arrays.flat(pa.array(texts))
    starts, ends = find_chunk_spans(data, offsets, 64)
    cached_chunks = encoder.encode(*arrays.take_spans(data, starts, ends))
    ids, id_offsets, reused = splice_cached_chunks(
        encoder, data, offsets, starts, ends, *cached_chunks
    )
    _, _, expected_ids, expected_texts = zip(
        *reference_tokenize(enumerate(texts), tokenizer_json)
    )
    assert tuple(arrays.to_binary_array(ids, id_offsets).to_pylist()) == expected_ids
    assert tuple(encoder.decode(ids, id_offsets).to_pylist()) == expected_texts
    assert reused.sum() > 0 or variant == "marks the start"


def test_shared_passage_is_reused_at_any_offset(documents, tokenizer):
    rows = [
        (
            seed,
            generate_text(seed, seed)
            + generate_text(2_000, seed=0)
            + generate_text(9, seed),
        )
        for seed in range(1, 20)
    ]
    rows.append((0, generate_text(500, seed=99)))
    encoded = encode_texts(documents(rows), tokenizer, decoded=True)
    assert to_multiset(encoded.drop("n_reused")) == to_multiset(
        reference_tokenize(rows, tokenizer)
    )
    assert to_multiset(
        encoded.where("n_reused < 0.7 * n_tokens").select("doc_id", "n_reused")
    ) == to_multiset([(0, 0)])


def test_byte_level_encoding_round_trips(documents):
    tokenizer = read_tokenizer(queries.PACKING_TOKENIZER)
    decoded = decode_ids(encode_texts(documents(EDGE_CASE_ROWS), tokenizer), tokenizer)
    assert to_multiset(decoded) == to_multiset(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_edge_case_rows(documents, tokenizer):
    encoded = encode_texts(
        documents(EDGE_CASE_ROWS), tokenizer, chunk_bytes=64, decoded=True
    )
    assert to_multiset(encoded.drop("n_reused")) == to_multiset(
        reference_tokenize(EDGE_CASE_ROWS, tokenizer)
    )
    assert encode_texts(documents([]), tokenizer).isEmpty()


def test_invalid_utf8_is_read_as_replacement_character(frame, tokenizer):
    # Deliberately invalid UTF-8.
    docs = frame("doc_id long, text binary", (1, b"a \xff b")).withColumn(
        "text", col("text").cast("string")
    )
    encoded = encode_texts(docs, tokenizer, decoded=True)
    assert to_multiset(encoded.drop("n_reused")) == to_multiset(
        reference_tokenize([(1, "a \ufffd b")], tokenizer)
    )


def test_token_digests_match_reference(spark, samples, sample_rows, tokenizer):
    assert to_multiset(
        queries.token_digests(spark, samples).drop("n_reused")
    ) == to_multiset(
        (doc_id, count, sha256(ids).hexdigest(), sha256(decoded.encode()).hexdigest())
        for doc_id, count, ids, decoded in reference_tokenize(sample_rows, tokenizer)
    )
