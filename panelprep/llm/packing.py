"""Pack documents into training sequences using best-fit decreasing, with lower bounds on the bin count.

Pieces are hashed into partitions of bounded size, and each partition is packed independently. A bin count is provably
optimal when it equals the lower bound from dual feasible functions. While the overall packing has an optimality gap,
partitions are paired up. A pair with a gap pools and repacks the pieces of its underfilled bins; it can have a gap
even if both partitions are individually optimal. One partition then receives the fullest bins and the other the
emptiest, which are next combined with the emptiest of another pair, so free space can be filled across the corpus.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from panelprep.llm import arrays
from panelprep.llm.corpus import select_id_and_text
from panelprep.llm.encoder import encoder_for
from panelprep.llm.tasks import (
    Columns,
    map_shards,
    map_slices,
    save,
    saved_alone,
    total,
)

SEQUENCE_TOKENS = 1024
PIECES_PER_PARTITION = 50_000
# The Fekete-Schepers functions to try, which round a length down to a multiple of 1/2, 1/3, etc. of the capacity.
ROUNDING_STEPS = range(1, 41)

_PLACEMENT_SCHEMA = "item long, length long, partition int, bin long, offset long, n_bins long, lower_bound long"


def split_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into ``(doc_id, piece, start, length, ids)`` rows.

    Only documents longer than ``capacity`` are split, and only their first piece may be short. A null or empty text
    yields just ``end_id``, and malformed UTF-8 is replaced with U+FFFD. Rows with null or duplicate ids each get their
    own pieces. ``ids`` holds little-endian unsigned 32-bit integers, and ``tokenizer`` is a definition from
    ``read_tokenizer``.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = encoder_for(tokenizer).encode(*arrays.flat(batch["text"]))
        doc_lengths = np.diff(bounds) + 1
        piece_counts = (doc_lengths - 1) // capacity + 1
        rows = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = arrays.ranges(0, piece_counts)
        ends = (doc_lengths[rows] - 1) % capacity + 1 + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        return {
            "doc_id": batch["doc_id"].take(rows),
            "piece": piece_indices,
            "start": ends - lengths,
            "length": lengths,
            "ids": arrays.to_binary_array(
                np.insert(ids, bounds[1:], end_id), arrays.lengths_to_bounds(lengths)
            ),
        }

    texts = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    return map_slices(
        texts,
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_size: int = PIECES_PER_PARTITION,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` in it. ``length`` must be 1 to ``capacity``.

    Also adds ``spare_bins``, an upper bound on the sequences that could be saved in the row's partition, so 0 means
    the partition is optimally packed. Input columns with those three names are replaced and the rest are preserved.
    Duplicate rows are placed separately, equal-length rows are placed in input order, and empty input gives empty
    output.
    """
    indexed = pieces.select(
        monotonically_increasing_id().alias("item"), struct("*").alias("row")
    )
    indexed = save(
        indexed.withColumn("length", col("row.length").cast("long")), "pieces"
    )
    placements = _place(
        indexed.where(~col("length").eqNullSafe(capacity)).drop("row"),
        capacity,
        partition_size,
    )

    # Full-length pieces each get their own sequence with an even id. Packed sequences get the odd ids.
    packed_sequence_id = (
        shiftleft(col("partition").cast("long"), 32) + col("bin")
    ) * 2 + 1
    row = col("row").withField(
        "sequence_id", coalesce(packed_sequence_id, col("item") * 2)
    )
    row = row.withField("offset", coalesce("offset", lit(0)))
    row = row.withField(
        "spare_bins", coalesce(col("n_bins") - col("lower_bound"), lit(0))
    )
    return (
        indexed.join(placements.drop("length"), "item", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces, which must still have ``ids``, into ``(sequence_id, doc_ids, offsets, ids)`` rows."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", "pieces.doc_id", "pieces.offset", concatenated_ids
    ).toDF("sequence_id", "doc_ids", "offsets", "ids")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin, placing items longest first into the fullest bin they fit in."""
    bins = np.empty(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit r of the mask is set if some bin has exactly r free space.
    free_space_mask, n_bins = 0, 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_id
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing."""
    return _dual_bound(np.bincount(lengths, minlength=capacity + 1))


def _dual_bound(counts: np.ndarray) -> int:
    """Compute :func:`bin_count_lower_bound` from a histogram of piece lengths from 0 to the capacity.

    A dual feasible function transforms lengths so that any set that fits in a bin still does, so the transformed total
    also gives a bound. See Fekete and Schepers, "New classes of fast lower bounds for bin packing problems" (2001).
    Each rounding function, and the identity, is combined with every cutoff e: lengths below e count as zero, and
    lengths above capacity - e count as a full bin.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    cutoffs = np.arange(capacity // 2 + 1)
    large_counts = (
        counts.sum() - arrays.lengths_to_bounds(counts)[capacity - cutoffs + 1]
    )

    def compute_bound(values: np.ndarray, scaled_capacity: int) -> int:
        prefix_sums = arrays.lengths_to_bounds(values * counts)
        medium_totals = prefix_sums[capacity - cutoffs + 1] - prefix_sums[cutoffs]
        return int(
            (
                large_counts + (medium_totals + scaled_capacity - 1) // scaled_capacity
            ).max()
        )

    def round_sizes(steps: int) -> np.ndarray:
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        return np.where(remainder == 0, sizes * steps, quotient * capacity)

    return max(
        compute_bound(sizes, capacity),
        *(
            compute_bound(round_sizes(steps), steps * capacity)
            for steps in ROUNDING_STEPS
        ),
    )


@saved_alone
def _place(items: DataFrame, capacity: int, partition_size: int) -> DataFrame:
    # Use a power of two so that every partition can be paired in every repacking round.
    n_partitions = 1 << (max(items.count() - 1, 0) // partition_size).bit_length()

    def pack_partition(rows: pa.Table) -> Columns:
        rows = rows.sort_by("item")
        lengths = rows["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"Every length must be from 1 to {capacity}")
        return _build_placements(
            rows,
            rows["shard"].to_numpy(),
            best_fit_decreasing(lengths, capacity),
            capacity,
        )

    sharded = items.withColumn("shard", pmod(xxhash64("item"), lit(n_partitions)))
    placements = save(map_shards(sharded, pack_partition, _PLACEMENT_SCHEMA), "placed")
    lower_bound = _dual_bound(_length_histogram(placements, capacity))
    for bit in range((n_partitions - 1).bit_length()):
        if (
            total(placements.select("partition", "n_bins").distinct(), "n_bins")
            == lower_bound
        ):
            break
        pairs = placements.withColumn("shard", col("partition").bitwiseAND(~(1 << bit)))
        placements = save(
            map_shards(
                pairs,
                lambda rows: _repack_partition_pair(rows, capacity),
                _PLACEMENT_SCHEMA,
            ),
            "placed",
        )
    return placements


def _length_histogram(items: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in items.groupBy("length").count().collect():
        counts[length] = count
    return counts


def _repack_partition_pair(rows: pa.Table, capacity: int) -> Columns:
    """Repack the underfilled bins of two partitions if there is an optimality gap, then redistribute all bins."""
    rows = rows.sort_by("item")
    lengths = rows["length"].to_numpy()
    partition = rows["partition"].to_numpy().astype(np.int64)
    bins = _renumber_bins(partition << 32 | rows["bin"].to_numpy())
    is_underfilled = np.bincount(bins, lengths) < capacity
    if len(is_underfilled) > bin_count_lower_bound(lengths, capacity):
        repack_mask = is_underfilled[bins]
        repacked = best_fit_decreasing(lengths[repack_mask], capacity)
        if repacked.max() < is_underfilled.sum():
            bins[repack_mask] = len(is_underfilled) + repacked
            bins = _renumber_bins(bins)

    fullest_first = np.argsort(-np.bincount(bins, lengths), kind="stable")
    in_fuller_half = np.empty(len(fullest_first), bool)
    in_fuller_half[fullest_first] = (
        np.cumsum(np.bincount(bins)[fullest_first]) <= len(bins) / 2
    )
    return _build_placements(
        rows,
        np.where(in_fuller_half[bins], partition.max(), partition.min()),
        bins,
        capacity,
    )


def _build_placements(
    rows: pa.Table, partition: np.ndarray, bins: np.ndarray, capacity: int
) -> Columns:
    """Build the placement columns, including each partition's bin count and lower bound."""
    lengths = rows["length"].to_numpy()
    offsets, n_bins, lower_bound = (np.empty(len(rows), np.int64) for _ in range(3))
    by_bin = np.argsort(bins, kind="stable")
    prefix_sums = arrays.lengths_to_bounds(lengths[by_bin])
    offsets[by_bin] = (
        prefix_sums[:-1] - prefix_sums[np.searchsorted(bins[by_bin], bins[by_bin])]
    )
    for mask in (partition == partition_id for partition_id in np.unique(partition)):
        n_bins[mask], lower_bound[mask] = len(
            np.unique(bins[mask])
        ), bin_count_lower_bound(lengths[mask], capacity)
    columns = {
        "partition": partition,
        "bin": bins,
        "offset": offsets,
        "n_bins": n_bins,
        "lower_bound": lower_bound,
    }
    return {"item": rows["item"], "length": lengths, **columns}


def _renumber_bins(bins: np.ndarray) -> np.ndarray:
    return np.unique(bins, return_inverse=True)[1]
