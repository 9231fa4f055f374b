"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

The vocabulary grows with the corpus, so its acceptor is never built on one node. It is partitioned by initial state:
a partition holds words with a common prefix and owns the pairs whose first mismatch falls in a range of positions
after that prefix. Pairs with an earlier mismatch share a suffix and are found in a second, suffix-keyed partition.
Oversized partitions are split by word length, then by bisecting the range until they fit, so every pair belongs to
exactly one partition. Each task minimises the acceptor for its partitions, composes it with the one-edit transducer and
itself, and enumerates the accepted pairs from each initial state.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    floor,
    inline,
    least,
    left,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    right,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from panelprep.llm import arrays
from panelprep.llm.automata import Acceptor, Composition
from panelprep.llm.corpus import select_id_and_text, lower_ascii
from panelprep.llm.tasks import (
    Columns,
    map_shards,
    save,
    saved_alone,
    compute_shard_count,
)
from panelprep.operators.joins import lookup_join

MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10
LETTER = r"[A-Za-zÀ-ÿ]"
WORDS_PER_SHARD = 150_000
# A partition is split when it exceeds twice the average shard size, with the threshold clamped to these bounds.
MAX_PARTITION_WORDS = 30_000
MIN_PARTITION_WORDS = 2_000

_ANYWHERE = 2**31 - 1


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` Latin-1 letters, lowercasing A-Z.

    Null and empty texts produce no rows.
    """
    matches = regexp_extract_all("text", lit(f"{LETTER}{{{min_length:d},}}"), 0)
    words = (
        select_id_and_text(docs)
        .select("doc_id", explode_outer(matches).alias("word"))
        .where("word IS NOT NULL")
    )
    return words.withColumn("word", lower_ascii(col("word")))


def find_spelling_variants(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: float = RATIO,
) -> DataFrame:
    """Apply :func:`group_variants` to the output of :func:`extract_words`. Duplicate rows are counted too."""
    return group_variants(extract_words(docs, min_length), min_length, min_count, ratio)


@saved_alone
def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: float = RATIO,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each ``word`` that meets ``min_length`` and ``min_count``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form`` is its
    most frequent neighbour (ties broken by code point order) if that occurs at least ``ratio`` times as often, and null
    otherwise. ``root`` is the end of the chain of forms. Null words are ignored, and empty input returns no rows.
    """
    if ratio <= 1 or min_length < 1:
        raise ValueError(
            "The ratio must be above 1, and words at least one code point long"
        )
    words = occurrences.select(make_valid_utf8("word").alias("word")).where(
        F.length("word") >= min_length
    )
    vocabulary = save(
        words.groupBy("word").agg(count("*").alias("n")).where(col("n") >= min_count),
        "vocabulary",
    )

    neighbours = _map_pairs(
        vocabulary,
        min_length,
        _find_nearest_words,
        "word string, n_near long, form string, form_n long",
    )
    best = F.min(
        when(
            col("n_near") > 0, struct((-col("form_n")).alias("rank"), "form", "form_n")
        )
    )
    words = vocabulary.unionByName(neighbours, allowMissingColumns=True).groupBy("word")
    words = words.agg(
        F.max("n").alias("n"),
        zeroifnull(F.sum("n_near")).alias("n_near"),
        best.alias("best"),
    )
    accepted = when(col("best.form_n") >= ratio * col("n"), col("best"))
    forms = save(
        words.select(
            "word",
            "n",
            "n_near",
            accepted.form.alias("form"),
            accepted.form_n.alias("form_n"),
        ),
        "forms",
    )

    resolved = _with_roots(forms.where("form IS NOT NULL"))
    resolved = resolved.unionByName(
        forms.where("form IS NULL").withColumn("root", col("word"))
    )
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")


@saved_alone
def near_pairs(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return one ``(word, other)`` row per unordered pair of words at edit distance 1 that both meet ``min_length``."""

    def lookup_pair_words(
        rows: pa.Table, one: np.ndarray, other: np.ndarray
    ) -> Columns:
        return {"word": rows["word"].take(one), "other": rows["word"].take(other)}

    vocabulary = (
        words.select(make_valid_utf8("word").alias("word"))
        .where(F.length("word") >= min_length)
        .distinct()
    )
    return _map_pairs(
        save(vocabulary, "vocabulary"),
        min_length,
        lookup_pair_words,
        "word string, other string",
    )


def _map_pairs(
    vocabulary: DataFrame, min_length: int, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Call ``func(rows, one, other)`` per shard, where ``one`` and ``other`` are the row indices of its word pairs."""

    def process_shard(rows: pa.Table) -> Columns:
        rows = rows.sort_by([(name, "ascending") for name in ("partition", "word")])
        sizes = np.diff(arrays.find_run_bounds(rows["partition"].to_numpy()))
        rows, bounds = rows.filter(
            np.repeat(sizes > 1, sizes)
        ), arrays.lengths_to_bounds(sizes[sizes > 1])
        start, stop, length = (
            rows[name].to_numpy() for name in ("start", "stop", "length")
        )
        text = arrays.flat(rows["word"])[0].tobytes().decode()
        word_lengths = pc.utf8_length(rows["word"]).to_numpy()
        ends = np.cumsum(word_lengths)
        suffixes = arrays.take_spans(
            np.frombuffer(text.encode("utf-32-le"), np.uint32),
            ends - word_lengths + start,
            ends,
        )

        acceptor = Acceptor.of(*suffixes, bounds)
        one, other = Composition.of(acceptor).accepted_pairs(
            acceptor.initial, bounds[:-1], (stop - start)[bounds[:-1]]
        )
        in_partition = (length[one] == 0) | (length[one] == word_lengths[one])
        return func(rows, one[in_partition], other[in_partition])

    num_entries = 2 * vocabulary.count()
    num_shards = compute_shard_count(
        vocabulary.sparkSession, num_entries, WORDS_PER_SHARD
    )
    max_words = min(
        max(2 * num_entries // num_shards, MIN_PARTITION_WORDS), MAX_PARTITION_WORDS
    )
    sharded = _partition_vocabulary(vocabulary, min_length, max_words).withColumn(
        "shard", pmod("partition", lit(num_shards))
    )
    return map_shards(sharded.drop("tail"), process_shard, schema)


def _partition_vocabulary(
    vocabulary: DataFrame, min_length: int, largest: int
) -> DataFrame:
    """Assign each word to its partitions. A partition holds at most ``largest`` words, or one per letter.

    Words in a ``partition`` share their first ``start`` and last ``tail`` code points. It owns the pairs whose first
    mismatch is before ``stop`` and whose longer word has the given ``length`` (0 means any length).
    """

    def assign_partitions(rows: DataFrame, *specs: tuple) -> DataFrame:
        names = ("length", "start", "stop", "tail")
        structs = (
            struct(*(lit(v).cast("int").alias(n) for n, v in zip(names, spec)))
            for spec in specs
        )
        rows = rows.select(*vocabulary.columns, inline(array(*structs))).where(
            "start < stop"
        )
        return rows.withColumn(
            "partition", xxhash64(*names, left("word", "start"), right("word", "tail"))
        )

    def build_length_spec(length: Column) -> tuple:
        return length, start, least(stop, length), length - least(stop, length)

    def choose_split(length_spec: tuple, range_spec: tuple) -> tuple:
        return tuple(
            when(length == 0, by_length).otherwise(by_range)
            for by_length, by_range in zip(length_spec, range_spec)
        )

    length, start, stop, tail, word_length = *map(
        col, ("length", "start", "stop", "tail")
    ), F.length("word")
    prefix_length = min_length // 2
    midpoint = start + floor((stop - start) / 2)
    rows, completed = (
        assign_partitions(
            vocabulary,
            (0, prefix_length, _ANYWHERE, 0),
            (0, 0, prefix_length, min_length - prefix_length),
        ),
        [],
    )
    while True:
        sizes = (
            rows.where((length == 0) | (stop - start > 1)).groupBy("partition").count()
        )
        oversized = save(
            sizes.where(col("count") > largest).select("partition"), "large-partitions"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, rows)
        completed.append(lookup_join(rows, oversized, ["partition"], "anti"))
        split_specs = (
            choose_split(
                build_length_spec(word_length),
                (length, start, midpoint, length - midpoint),
            ),
            choose_split(
                build_length_spec(word_length + 1), (length, midpoint, stop, tail)
            ),
        )
        rows = save(
            assign_partitions(
                lookup_join(rows, oversized, ["partition"], "semi"), *split_specs
            ),
            "split-partitions",
        )


def _find_nearest_words(rows: pa.Table, one: np.ndarray, other: np.ndarray) -> Columns:
    """Return the neighbour count and most frequent neighbour of each word that appears in a pair."""
    words = np.concatenate([one, other])
    neighbours = np.concatenate([other, one])
    counts = rows["n"].to_numpy()
    order = np.lexsort((neighbours, -counts[neighbours], words))
    bounds = arrays.find_run_bounds(words[order])
    words = words[order[bounds[:-1]]]
    best = neighbours[order[bounds[:-1]]]
    word_columns = {"word": rows["word"].take(words), "form": rows["word"].take(best)}
    return {**word_columns, "n_near": np.diff(bounds), "form_n": counts[best]}


def _with_roots(variants: DataFrame) -> DataFrame:
    """Add the ``root`` column by pointer jumping. Chains of forms are short because their counts grow geometrically."""
    df = variants.withColumns({"root": col("form"), "moved": lit(True)})
    while not df.where("moved").isEmpty():
        ancestors = df.select(col("word").alias("root"), col("root").alias("further"))
        updates = {
            "root": coalesce("further", "root"),
            "moved": col("further").isNotNull(),
        }
        df = save(
            lookup_join(df, ancestors, ["root"], "left")
            .withColumns(updates)
            .drop("further"),
            "roots",
        )
    return df.drop("moved")
