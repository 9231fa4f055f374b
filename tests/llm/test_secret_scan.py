"""Tests for secret detection using patterns and sliding-window entropy. All credentials here are fake."""

import random
import string
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from panelprep.llm import queries
from panelprep.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    mask_secrets,
    max_window_entropy,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    to_multiset,
)

RANDOM_TOKEN = "q7Zr2LmX9vKp4TbW8cYd3NhJ"


def find_secret_spans_by_id(docs_df, **options):
    return {
        row.doc_id: list(map(tuple, row.spans))
        for row in find_secrets(docs_df, **options).collect()
    }


def test_pattern_spans_match_brute_force(documents):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "AKIA",
        "ABCD1234",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, "deadbeef0123", "😀", "é", "x"], k=60))
        for _ in range(400)
    ]
    texts += ["token=token = abcdefg", "secret=abcdef " * 5_000]
    spans_by_id = find_secret_spans_by_id(documents(enumerate(texts)))
    for doc_id, text in enumerate(texts):
        assert [
            span for span in spans_by_id[doc_id] if span[0] in BASE_KINDS
        ] == brute_force.find_secret_spans(text)


def test_max_window_entropy_matches_brute_force(frame):
    rng = random.Random(0)
    tokens = [
        "".join(rng.choices(string.printable[:size], k=rng.randint(20, 90)))
        for size in range(1, 90)
    ]
    entropy_rows = (
        frame("token string", *zip(tokens))
        .select(max_window_entropy(col("token"), 20))
        .collect()
    )
    assert [row[0] for row in entropy_rows] == pytest.approx(
        [brute_force.peak_entropy(t, 20) for t in tokens], abs=1e-9
    )


def test_detects_high_entropy_tokens_and_ignores_benign_tokens(documents):
    secrets = [
        RANDOM_TOKEN,
        "z" * 60 + RANDOM_TOKEN + "z" * 60,
        "9F3A7C1E5B8D2046AE71C3B9",
        "k3v9x2m7q1z8w4b6n5t0",
    ]
    benign_tokens = [
        "Donaudampfschifffahrtsgesellschaft",
        "3141592653589793238462",
        "3f2a9c1e-7b4d-4e8a-9c06-5d1b7e3a2f48",
        "sha256-" + RANDOM_TOKEN,
        RANDOM_TOKEN + "EXAMPLE",
        "org/Downloads/v2/Quickly_Jump-1984",
        "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
    ]
    docs_df = documents(
        (doc_id, f"😀 {token}.") for doc_id, token in enumerate(secrets + benign_tokens)
    )
    assert [spans for _, spans in sorted(find_secret_spans_by_id(docs_df).items())] == [
        *([("entropy", 2, 2 + len(token))] for token in secrets),
        *([] for _ in benign_tokens),
    ]


def test_detects_random_keys_with_and_without_prefixes(documents):
    rng = random.Random(0)
    prefixes = ["", "sk_", "api-key-", "org/hooks/v2/"]
    keys = [
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=size))
        for size in (20, 32) * 200
    ]
    key_groups = [
        [convert_case(prefix + key) for key in keys]
        for prefix in prefixes
        for convert_case in (str.lower, str.upper)
    ]
    masked_df = mask_secrets(documents(enumerate(map(" ".join, key_groups))), "#")
    assert min(
        row.text.split().count("#") for row in masked_df.collect()
    ) >= 0.95 * len(keys)


def test_masks_embedded_keys_but_not_long_identifiers(documents):
    identifiers = "internationalization2024 docs/annualreport2023summary lib/x86_64-linux-gnu/python3 html5DocumentParserBox"
    docs_df = documents(
        [
            (
                1,
                f"sk_k3v9x2m7q1z8w4b6n5t0 host.test/hooks/k3v9x2m7q1z8w4b6n5t0 {identifiers}",
            )
        ]
    )
    assert mask_secrets(docs_df, "#").first().text == f"# host.# {identifiers}"


def test_allow_listed_word_exempts_only_its_own_segment(documents):
    templates = [
        "test/examples/hooks/{}",
        "id01234567/{}",
        "{}/example",
        "placeholder_{}",
        "sha256-abc-{}",
    ]
    tokens = [
        template.format(key)
        for template in templates
        for key in (RANDOM_TOKEN, "k3v9x2m7q1z8w4b6n5t0")
    ]
    benign_text = f"examples/Downloads/v2/Quickly_Jump-1984 docs/{RANDOM_TOKEN}EXAMPLE sha256-ab/{RANDOM_TOKEN}"
    masked_df = mask_secrets(documents([(1, " ".join([*tokens, benign_text]))]), "#")
    assert masked_df.first().text == "# " * len(tokens) + benign_text


def test_allow_list_does_not_suppress_pattern_matches(documents):
    docs_df = documents([(1, f"{RANDOM_TOKEN} token={RANDOM_TOKEN}")])
    assert find_secret_spans_by_id(docs_df, allow_list=[]) == {
        1: [("entropy", 0, 24), ("assign", 25, 55)]
    }
    assert find_secret_spans_by_id(docs_df, allow_list=["^q7"]) == {
        1: [("assign", 25, 55)]
    }


def test_merges_overlapping_secrets_into_one_mask(documents):
    docs_df = documents(
        [(1, f"é token=x{'0a' * 12}y, 😀 {RANDOM_TOKEN} and {'ab' * 12}")]
    )
    assert mask_secrets(docs_df, "#").first().text == "é #, 😀 # and #"


def test_fully_masks_credential_dump_and_long_blob(documents):
    credential_dump = "".join(
        f"é token={RANDOM_TOKEN}{i} 😀 {RANDOM_TOKEN}{i}\n" for i in range(5_000)
    )
    masked_df = mask_secrets(
        documents([(1, credential_dump), (2, RANDOM_TOKEN * 50_000)]), "#"
    )
    assert dict(masked_df.select("doc_id", "text").collect()) == {
        1: "é # 😀 #\n" * 5_000,
        2: "#",
    }


def test_invalid_utf8_does_not_shift_mask_offsets(frame):
    # The input is intentionally invalid UTF-8.
    docs_df = frame("text binary", (b"\xf0a \xff token=abcdef \xe2b",)).select(
        col("text").cast("string")
    )
    assert mask_secrets(docs_df, "#").first().text == "\ufffda \ufffd # \ufffdb"


def test_handles_edge_case_rows(documents):
    docs_df = documents(EDGE_CASE_ROWS)
    actual = to_multiset(
        (row.doc_id, *row.spans) for row in find_secrets(docs_df).collect()
    )
    assert actual == to_multiset(
        (doc_id, *brute_force.find_secret_spans(text))
        for doc_id, text in EDGE_CASE_ROWS
    )
    masked_df = mask_secrets(docs_df, "#")
    assert to_multiset(masked_df.select("doc_id", "text")) == to_multiset(
        (doc_id, "#" if doc_id in (9, 10) else text) for doc_id, text in EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(masked_df, docs_df)
    assert find_secrets(documents([])).isEmpty()


def test_report_matches_brute_force_without_python_udfs_or_shuffles(
    spark, samples, sample_rows
):
    def summarize_secrets(text):
        spans = brute_force.find_secret_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *(serialized_spans.count(kind) for kind in BASE_KINDS),
            sha256(serialized_spans.encode()).hexdigest(),
        )

    report_df = queries.secret_findings(spark, samples)
    assert to_multiset(report_df.drop("spans")) == to_multiset(
        (doc_id, *summarize_secrets(text)) for doc_id, text in sample_rows
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
