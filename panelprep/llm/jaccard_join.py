"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Deduplicate identical texts into one node each.
2. Select nodes that share enough PartEnum signatures with other nodes as candidates. This filters out most nodes.
3. Bucket the candidates by signature. Every similar pair shares at least one bucket.
4. Compare each candidate with the most representative node in its buckets. This connects a group of near duplicates
   at a cost linear in its size.
5. Buckets that still span multiple components hold similar texts that may fall below the threshold. Re-bucket them
   by their rarest shingles, then compare pivots with members of other components until every pair is resolved.

Shingles are compared by their 64-bit hashes.
"""

from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from panelprep.llm import arrays, part_enum
from panelprep.llm.corpus import (
    deduplicate_texts,
    select_id_and_text,
    to_keyed_rows,
    row_key,
    text_digest,
)
from panelprep.llm.shared_keys import is_shared, find_shared_keys
from panelprep.llm.tasks import Columns, map_slices, save, saved_alone, total
from panelprep.operators.components import find_component_roots
from panelprep.operators.joins import lookup_join

SHINGLE_WORDS = 5
SIMILARITY = 0.8
WORD = r"[^\x20\x09-\x0D]+"
# Only used to size shards.
BYTES_PER_SIGNATURE = 5
# Factor by which each pass increases the number of pivots in a bucket that still spans multiple components.
PIVOT_GROWTH = 16
# Approximate number of members, and of pivots, per salted join key.
TILE = 1_000
SKETCH_WORDS = 4


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = SIMILARITY, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per row, labeling each connected component with its smallest id.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its distinct
    sequences of ``width`` words; a shorter document has a single shingle of all its words. Documents are connected
    when their Jaccard similarity is at least ``threshold``. Null, empty and blank texts have no shingles and match
    nothing. Rows with duplicate ids are each evaluated on their own text, and a component whose ids are all null has
    a null id. Each text is shingled in full by one task, which needs up to 100 times the text's size in memory.
    """
    groups = _group_texts(docs, _to_fraction(threshold), width)
    rows = lookup_join(
        save(
            select_id_and_text(docs, text_digest().alias("digest")).drop("text"), "ids"
        ),
        groups,
        ["digest"],
    )
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return rows.select("doc_id", "n_shingles", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, plus all rows without words.

    Rows with the same id and text are deduplicated. See :func:`find_near_duplicate_groups` for the grouping rules.
    """
    groups = _group_texts(docs, _to_fraction(threshold), width)
    canonical_keys = groups.where("leads").select(
        row_key(col("digest"), "component_id").alias("key"), "leads"
    )
    rows = to_keyed_rows(docs).join(canonical_keys.hint("merge"), "key", "left")
    has_words = coalesce(col("row.text").rlike(WORD), lit(False))
    return rows.where(col("leads") | ~has_words).dropDuplicates(["key"]).select("row.*")


def build_shingle_sets(texts: pa.Array, width: int) -> arrays.RaggedArray:
    """Return the distinct shingle hashes of each text."""
    data, bounds = arrays.flat(pc.ascii_lower(texts))
    starts, ends, word_bounds = arrays.find_word_spans(
        ~arrays.is_whitespace(data), bounds
    )
    n_words = np.diff(word_bounds)
    # Zero-pad each text so that a short one still fills a single shingle.
    offsets = word_bounds[:-1] + np.arange(len(texts)) * width
    word_hashes = np.zeros(len(starts) + len(texts) * width, np.uint64)
    word_hashes[arrays.ranges(offsets, n_words)] = arrays.hash_spans(data, starts, ends)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    hashes = arrays.mix64(
        arrays.rolling_hashes(word_hashes, width)[arrays.ranges(offsets, n_shingles)]
    )
    return arrays.distinct_per_row(hashes, arrays.lengths_to_bounds(n_shingles))


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


@saved_alone
def _group_texts(docs: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Return ``(digest, n_shingles, component_id, leads)`` for each distinct text.

    ``leads`` flags the one canonical text in each component.
    """
    nodes = _signed_texts(docs, threshold, width)
    candidates = nodes.where(size("signatures") > 0)
    roots = _find_connected_components(
        _buckets(candidates, threshold),
        candidates.select("node", "shingles"),
        threshold,
    )

    sort_key = struct(col("first_id").isNull(), "first_id", "digest").alias("leader")
    labeled_nodes = nodes.join(roots, "node", "left").select(
        coalesce("root", "node").alias("root"), "first_id", "digest", "n_shingles"
    )
    canonical_texts = save(
        labeled_nodes.groupBy("root").agg(F.min(sort_key).alias("leader")), "leaders"
    )
    return lookup_join(labeled_nodes, canonical_texts, ["root"]).select(
        "digest",
        "n_shingles",
        col("leader.first_id").alias("component_id"),
        (col("leader.digest") == col("digest")).alias("leads"),
    )


@saved_alone
def _signed_texts(docs: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Return each distinct text's shingle count and, for candidates, its shingle set and shared signatures."""

    def extract_signatures(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return part_enum.compute_signatures(
            *build_shingle_sets(batch["text"], width), threshold
        ).with_rows()

    def build_node_columns(batch: pa.RecordBatch) -> Columns:
        hashes, bounds = build_shingle_sets(batch["text"], width)

        def select_sets(row_mask: np.ndarray) -> arrays.RaggedArray:
            return arrays.take_spans(
                hashes, bounds[:-1], np.where(row_mask, bounds[1:], bounds[:-1])
            )

        signatures = part_enum.compute_signatures(
            *select_sets(batch["shared"].is_valid().to_numpy(zero_copy_only=False)),
            threshold,
        )
        shared_mask = is_shared(*signatures.with_rows(), batch["shared"])
        group_indices = arrays.bounds_to_row_indices(signatures.bounds)
        candidate_mask = (
            shared_mask
            & (arrays.row_sums(shared_mask, signatures.bounds) >= signatures.needed)[
                group_indices
            ]
        )
        group_indices = group_indices[candidate_mask]
        fields = [
            signatures.values[candidate_mask].view(np.int64),
            signatures.band[group_indices],
            signatures.needed[group_indices],
        ]
        counts = np.bincount(signatures.row[group_indices], minlength=len(batch))
        candidate_hashes, candidate_bounds = select_sets(counts > 0)
        return {
            **{name: batch[name] for name in ("node", "digest", "first_id")},
            "n_shingles": np.diff(bounds),
            "shingles": arrays.to_binary_array(candidate_hashes, candidate_bounds),
            "signatures": arrays.to_list_array(
                pa.StructArray.from_arrays(fields, ["signature", "band", "needed"]),
                arrays.lengths_to_bounds(counts),
            ),
        }

    texts = deduplicate_texts(docs)
    shared_signatures = find_shared_keys(
        texts, "text", extract_signatures, total(texts, "n_bytes") / BYTES_PER_SIGNATURE
    )
    return map_slices(
        texts.join(save(shared_signatures, "shared").hint("merge"), "node", "left"),
        build_node_columns,
        "node long, digest binary, first_id long, n_shingles long, shingles binary,"
        " signatures array<struct<signature: long, band: long, needed: long>>",
    )


@saved_alone
def _buckets(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(bucket, node, size, common)`` rows such that every pair of similar nodes shares a bucket.

    ``common`` is an upper bound on the number of shingles the node shares with other candidates.
    """

    def extract_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, bounds = arrays.flat(batch["shingles"], np.uint64)
        return hashes, arrays.bounds_to_row_indices(bounds)

    shared_shingles = find_shared_keys(
        candidates, "shingles", extract_shingles, total(candidates, "n_shingles")
    )
    overlaps = shared_shingles.select(
        "node", (octet_length("shared") / 4).cast("long").alias("common")
    )
    sizes = candidates.select("node", col("n_shingles").alias("size")).join(
        overlaps, "node"
    )
    sizes = save(
        sizes.where(
            _meets_jaccard_threshold(
                col("common"), col("size") + col("common"), threshold
            )
        ),
        "sizes",
    )
    entries = candidates.join(sizes, "node", "semi").select(
        "node", inline("signatures")
    )

    # Near duplicates share hundreds of signatures. Merge signatures with identical members into one bucket,
    # weighted by the number of signatures merged.
    signature_stats = entries.groupBy("signature", "band").agg(
        F.count("*").alias("crowd"),
        bit_xor(xxhash64("node")).alias("members"),
        F.min("node").alias("first"),
    )
    by_membership = signature_stats.where(col("crowd") > 1).groupBy(
        "band", "crowd", "members", "first"
    )
    buckets = by_membership.agg(
        F.min("signature").alias("signature"), F.count("*").alias("weight")
    )
    members = entries.join(
        buckets.select("signature", "crowd", "weight").hint("shuffle_hash"), "signature"
    )

    # Prefix filter: similar nodes share `needed` signatures, so they still match on the rarest one as long as each
    # node drops fewer than that many.
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("crowd"), "signature"
    )
    ranked_members = members.join(sizes, "node").withColumn(
        "so_far", F.sum("weight").over(frequency_window)
    )
    return ranked_members.where("so_far >= needed").select(
        col("signature").alias("bucket"), "node", "size", "common"
    )


def _find_connected_components(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(node, root)`` for the connected components formed by similar pairs within buckets."""
    may_match = _meets_jaccard_threshold(
        least("common", "pivot.common"), col("size") + col("pivot.size"), threshold
    )

    # First compare each node only with the most representative node in its buckets. This connects most groups at once.
    pivot_sort_key = struct(
        (1 - col("common") / col("size")).alias("novelty"), "node", "size", "common"
    )
    pivots = save(
        members.groupBy("bucket").agg(F.min(pivot_sort_key).alias("pivot")), "pivots"
    )
    initial_pairs = lookup_join(members, pivots, ["bucket"]).where(
        (col("node") != col("pivot.node")) & may_match
    )
    roots = find_component_roots(
        _similar(
            initial_pairs.groupBy("node").agg(F.min("pivot")["node"]), sets, threshold
        )
    )

    members = _by_rare_shingles(
        sets.join(_in_divided_buckets(members, roots), "node", "semi"), threshold
    )
    for iteration in count(1):
        unresolved = _in_divided_buckets(members, roots)
        if unresolved.isEmpty():
            return roots
        max_pivots = lit(PIVOT_GROWTH**iteration)
        pivot_slot = pmod(xxhash64("node", lit(iteration)), max_pivots)
        pivot_groups = unresolved.where("root != largest").groupBy(
            "bucket", "crowd", pivot_slot.alias("lane")
        )
        pivot = struct("node", "root", "size", "common", "n_sketched", "sketch")
        pivots = save(pivot_groups.agg(F.min(pivot).alias("pivot")), "pivots")
        candidate_pairs = _salted_pivot_join(unresolved, pivots, max_pivots).where(
            (col("root") != col("pivot.root")) & may_match
        )
        candidate_pairs = candidate_pairs.where(
            _meets_jaccard_threshold(
                _sketch_overlap_upper_bound(),
                col("size") + col("pivot.size"),
                threshold,
            )
        )
        pairs = candidate_pairs.select(
            least("node", "pivot.node"), greatest("node", "pivot.node")
        ).distinct()
        edges = _similar(pairs, sets, threshold)
        if not edges.isEmpty():
            roots = find_component_roots(roots.union(edges))
        # Drop the pivots, since each has now been checked against every other member of its bucket.
        members = unresolved.join(
            pivots.select("bucket", "pivot.node"), ["bucket", "node"], "anti"
        ).select(members.columns)


def _salted_pivot_join(
    members: DataFrame, pivots: DataFrame, max_pivots: Column
) -> DataFrame:
    """Join each member to every pivot in its bucket, salting the join key to avoid skew from large buckets."""
    n_row_salts = ceil(col("crowd") / TILE)
    n_column_salts = ceil(least("crowd", max_pivots) / TILE)

    def explode_salts(n_salts: Column) -> Column:
        return explode(sequence(lit(0), n_salts - 1))

    members = members.withColumn("row", pmod(xxhash64("node"), n_row_salts)).withColumn(
        "column", explode_salts(n_column_salts)
    )
    pivots = pivots.withColumn("column", pmod("lane", n_column_salts)).withColumn(
        "row", explode_salts(n_row_salts)
    )
    return members.join(pivots.drop("crowd"), ["bucket", "row", "column"])


@saved_alone
def _in_divided_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Each row includes its ``root``, the bucket size (``crowd``) and the root of the bucket's ``largest`` component.
    """
    labeled_members = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components_by_bucket = (
        labeled_members.groupBy("bucket", "root").count().groupBy("bucket")
    )
    agg_exprs = (
        max_by("root", "count").alias("largest"),
        F.sum("count").alias("crowd"),
        F.count("*").alias("parties"),
    )
    return lookup_join(
        labeled_members,
        save(components_by_bucket.agg(*agg_exprs).where("parties > 1"), "divided"),
        ["bucket"],
    )


@saved_alone
def _by_rare_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build finer buckets than :func:`_buckets`, matching two sets on their rarest shared shingle.

    Such a pair shares no rarer shingle, so ``common`` counts a set's shared shingles from that one onward. Variants
    of a text that are below the threshold therefore share a bucket only if they share an edit, which avoids an
    all-pairs comparison. Each of a node's ``n_sketched`` shared shingles also flips one bit of its ``sketch``.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        hashes, bounds = arrays.flat(batch["shingles"], np.int64)
        row_indices = arrays.bounds_to_row_indices(bounds)
        return {
            "bucket": hashes,
            "node": batch["node"].take(row_indices),
            "size": np.diff(bounds)[row_indices],
        }

    entries = save(
        map_slices(
            sets, explode_shingles, "bucket long, node long, size long", "shingles"
        ),
        "shingles",
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("crowd"), F.min("size").alias("smallest")
    )
    shared = entries.join(
        save(bucket_stats.where("crowd > 1"), "crowds").hint("shuffle_hash"), "bucket"
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("crowd"), "bucket"))
        .cast("long")
    )
    may_match = _meets_jaccard_threshold(
        col("common"), col("size") + greatest("common", "smallest"), threshold
    )
    node_window = Window.partitionBy("node")
    word_index = pmod(shiftright("bucket", 6), lit(SKETCH_WORDS))
    bit_mask = expr("shiftleft(1L, int(bucket & 63))")
    sketch = array(
        *(
            bit_xor(when(word_index == i, bit_mask).otherwise(0)).over(node_window)
            for i in range(SKETCH_WORDS)
        )
    )
    shared = shared.withColumns(
        {
            "common": max_overlap,
            "n_sketched": F.count("*").over(node_window),
            "sketch": sketch,
        }
    )
    return shared.where(may_match).drop("crowd", "smallest")


def _sketch_overlap_upper_bound() -> Column:
    """Return an upper bound on the overlap with the pivot. Each differing sketch bit implies a differing shingle."""
    xor_words = (
        col("sketch")[i].bitwiseXOR(col("pivot.sketch")[i]) for i in range(SKETCH_WORDS)
    )
    return (
        col("n_sketched") + col("pivot.n_sketched") - sum(map(bit_count, xor_words))
    ) / 2


@saved_alone
def _similar(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the node pairs whose shingle sets meet the Jaccard threshold."""

    def compute_overlap(batch: pa.RecordBatch) -> Columns:
        hashes, bounds = arrays.flat(batch["both"], np.uint64)
        _, union_bounds = arrays.distinct_per_row(hashes.copy(), bounds)
        sizes = np.diff(bounds)
        return {
            "node": batch["node"],
            "other": batch["other"],
            "sizes": sizes,
            "common": sizes - np.diff(union_bounds),
        }

    with_sets = pairs.toDF("node", "other").join(sets.hint("merge"), "node")
    with_sets = with_sets.join(
        sets.toDF("other", "other_shingles").hint("merge"), "other"
    )
    concatenated = with_sets.select(
        "node", "other", concat("shingles", "other_shingles").alias("both")
    )
    overlaps = map_slices(
        concatenated,
        compute_overlap,
        "node long, other long, sizes long, common long",
        "both",
    )
    return overlaps.where(
        _meets_jaccard_threshold(col("common"), col("sizes"), threshold)
    ).select("node", "other")


def _meets_jaccard_threshold(
    intersection: Column, size_sum: Column, threshold: Fraction
) -> Column:
    return (
        intersection * threshold.denominator
        >= (size_sum - intersection) * threshold.numerator
    )
