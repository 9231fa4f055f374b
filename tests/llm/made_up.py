"""Synthetic test data and comparison helpers."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "key",
    "row",
    "node",
    "digest",
    "shard",
    "spans",
    "start",
    "length",
    "score",
    "keep",
    "toxic",
    "ids",
    "leads",
    "n_bytes",
    "component_id",
    "sequence_id",
    "fingerprint",
    "a.b",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu né pö ra se ti vo".split()
_COMMON_WORDS = "the of and to a in is".split()


def words(count: int, seed: int) -> list[str]:
    """Generate ``count`` synthetic words, about a third of which are stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: int) -> str:
    """Generate a text of ``word_count`` synthetic words grouped into sentences."""
    rng = random.Random(seed)
    remaining = words(word_count, seed)
    sentences = []
    while remaining:
        sentence = [
            remaining.pop() for _ in range(min(len(remaining), rng.randint(4, 14)))
        ]
        sentences.append(
            " ".join(sentence).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
    return "".join(sentences).strip()


LONG_TEXT = generate_text(200_000, seed=1)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "word"),
    (5, "WORD"),
    (6, generate_text(60, seed=2)),
    (6, generate_text(60, seed=2)),
    (6, generate_text(60, seed=3)),
    (7, generate_text(60, seed=2)),
    (None, generate_text(60, seed=3)),
    (None, generate_text(60, seed=4)),
    (None, None),
    (-8, "語😀é\x00\u00a0" * 40),
    (9, "a" * 3_000),
    (10, "a" * 70),
    (2**62, LONG_TEXT),
]


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_extra_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert set(
        to_multiset(result.select(*(f"`{name}`" for name in COLLIDING_COLUMN_NAMES)))
    ) <= {COLLIDING_COLUMN_NAMES}
