"""Order MinHash fingerprints (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

A text is represented as the set of its k-mers, each tagged with its occurrence number so that repeats count. For each
of many hash functions, the few k-mers with the smallest hashes are selected, sorted by their position in the text and
hashed as a tuple. Two texts match in a slot only if the same k-mers are selected in the same order, so unlike plain
MinHash the fingerprint is also sensitive to reordered passages. No shuffle is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    make_valid_utf8,
    sequence,
    size,
    substring,
)

from panelprep.functions.columns import column
from panelprep.llm import arrays
from panelprep.llm.corpus import select_id_and_text
from panelprep.llm.tasks import ship_code

SLOT_DIGITS = 8
# Number of hash values computed per batch when ranking k-mers, to limit memory use on long texts.
RANKS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprinting scheme with ``slots`` hashes, each covering ``picks`` k-mers of ``k`` code points."""

    k: int = 8
    picks: int = 2
    slots: int = 64

    def of_text(self, text: str) -> str:
        """Return the fingerprint as hex. A text shorter than ``k`` code points, even if empty, is one k-mer."""
        code_points = (
            np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + 1
        )
        if len(code_points) < self.k:
            code_points = np.pad(code_points, (0, self.k - len(code_points)))
        kmers = arrays.rolling_hashes(code_points, self.k) >> 32

        # After sorting by k-mer and then by position, a k-mer's index within its run is its occurrence number.
        sorted_keys = np.sort(kmers << 32 | np.arange(len(kmers), dtype=np.uint64))
        positions = sorted_keys.astype(np.uint32)
        sorted_kmers = sorted_keys >> 32
        hashes = arrays.mix64(
            sorted_kmers << 32
            | arrays.positions_within_runs(sorted_kmers).view(np.uint64)
        )
        selected = self._smallest(hashes.astype(np.uint32), min(self.picks, len(kmers)))

        slot_hashes = np.arange(self.slots, dtype=np.uint64)
        for selected_hashes in hashes[
            np.take_along_axis(selected, np.argsort(positions[selected]), axis=1)
        ].T:
            slot_hashes = arrays.mix64(slot_hashes * arrays.GOLDEN + selected_hashes)
        return slot_hashes.astype(">u4").tobytes().hex()

    def of_column(self, text: Column) -> Column:
        """Apply :meth:`of_text` to a column. Null is treated as empty, and malformed UTF-8 is replaced with U+FFFD."""
        return self.of_columns(text)[0]

    def of_columns(self, *texts: Column) -> Column:
        """Return an array with the :meth:`of_column` result for each column, caching those of recent texts."""
        ship_code(SparkSession.active())

        @arrow_udf("array<string>")
        def order_minhash(*columns: pa.Array) -> pa.Array:
            cached_fingerprint = lru_cache(2 * len(columns))(self.of_text)
            rows = (
                [cached_fingerprint(text.as_py() or "") for text in row]
                for row in zip(*columns)
            )
            return pa.array(rows, pa.list_(pa.string()))

        return order_minhash(*map(make_valid_utf8, texts))

    def _smallest(self, elements: np.ndarray, picks: int) -> np.ndarray:
        """Return the indices of the ``picks`` smallest elements under each slot's permutation."""
        selected = np.empty((self.slots, picks), np.int64)
        batch_size = max(1, RANKS_AT_ONCE // len(elements))
        for start in range(0, self.slots, batch_size):
            ranks = self._multipliers[start : start + batch_size, None] * elements
            for pick in range(picks):
                selected[start : start + batch_size, pick] = min_indices = ranks.argmin(
                    axis=1
                )
                ranks[np.arange(len(ranks)), min_indices] = 2**32 - 1
        return selected

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return arrays.mix64(np.arange(1, self.slots + 1)).astype(np.uint32) | 1


def compute_fingerprints(
    docs: DataFrame, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for each row, including rows with null or duplicate ids.

    Identical texts have identical fingerprints. A null text is treated as empty, and other columns are ignored.
    """
    return select_id_and_text(docs).select(
        "doc_id", scheme.of_column(col("text")).alias("fingerprint")
    )


def compare_texts(
    rows: DataFrame, others: Sequence[str], scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Compare each row's ``text`` with the columns in ``others``, such as an earlier version or a suspected source.

    Adds ``fingerprint`` and, for each compared column, ``<name>_fingerprint`` and ``near_<name>`` (the
    :func:`fingerprint_similarity`). Existing columns with those names are replaced. All rows are preserved, and null
    texts are treated as empty.
    """
    fingerprints = scheme.of_columns(
        *(column(name).cast("string") for name in ("text", *others))
    )
    output_cols = ["fingerprint", *(f"{name}_fingerprint" for name in others)]
    similarities = {
        f"near_{name}": fingerprint_similarity(
            column(output_cols[0]), column(other_col)
        )
        for name, other_col in zip(others, output_cols[1:])
    }
    return rows.withColumns(
        {name: fingerprints[i] for i, name in enumerate(output_cols)}
    ).withColumns(similarities)


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Return the fraction of matching slots in two same-scheme fingerprints: 1 for equal texts, near 0 if unrelated."""
    one, other = one.cast("binary"), other.cast("binary")
    slot_starts = sequence(lit(1), length(one), lit(SLOT_DIGITS))
    matches = F.filter(
        slot_starts,
        lambda pos: substring(one, pos, SLOT_DIGITS)
        == substring(other, pos, SLOT_DIGITS),
    )
    return size(matches) * SLOT_DIGITS / length(other)
