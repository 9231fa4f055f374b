"""Global ordering without shuffling the table into a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from panelprep.functions.columns import quote_identifiers, column
from panelprep.operators.joins import join_group_aggregates
from panelprep.workspace import (
    create_local_dataframe,
    materialize,
    get_shuffle_partitions,
)

BLOCK_COLUMN = "_block"
POSITION_COLUMN = "_place"
# monotonically_increasing_id stores the row number in the lower 33 bits and the partition ID in the upper bits.
POSITIONS_PER_BLOCK = 2**33
# A boundary may be off by up to 1 / QUANTILE_ACCURACY of a block.
QUANTILE_ACCURACY = 100


def compute_quantile_boundaries(
    df: DataFrame, col_name: str, num_partitions: int | None = None
) -> list[float]:
    """Return ascending boundaries that split a numeric column evenly into at most ``num_partitions`` ranges.

    ``num_partitions`` defaults to the number of shuffle partitions.
    """
    num_partitions = num_partitions or get_shuffle_partitions(df.sparkSession)
    lower_bounds = percentile_approx(
        column(col_name),
        [i / num_partitions for i in range(num_partitions)],
        QUANTILE_ACCURACY * num_partitions,
    )
    return sorted(set(df.agg(lower_bounds).first()[0] or []))[1:]


def sort_into_blocks(
    df: DataFrame, order_by: Sequence[str], cuts: Sequence[float] = ()
) -> DataFrame:
    """Sort ascending, nulls last, into evenly sized blocks, at most one per shuffle partition.

    ``BLOCK_COLUMN`` numbers the blocks in order. ``POSITION_COLUMN`` increases globally and is consecutive within
    a block. The result is materialized because recomputing it could produce different block boundaries.

    Spark evaluates ``df`` an extra time to sample it. If that is expensive and the first sort column has few rows per
    value, run :func:`compute_quantile_boundaries` on that column in a cheaper table and pass the result as ``cuts``.
    The boundaries affect only block sizes, never the order.
    """
    return materialize(_with_block_positions(df, order_by, cuts), "sorted")


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str],
    index_col: str,
    by: Sequence[str] = (),
    cuts: Sequence[float] = (),
) -> DataFrame:
    """Prepend a consecutive zero-based row index that restarts in each ``by`` group. Rows sort on ``by`` first.

    See :func:`sort_into_blocks` for ``cuts``. When they are given, nothing is materialized and block sizes are counted
    from the first sort column alone, so ``df`` must be deterministic.
    """
    sort_cols = [*by, *order_by]
    # Collect one count per block to compute each block's starting offset.
    if cuts:
        blocks = _with_block_positions(df, sort_cols, cuts)
        block_sizes = sorted(
            df.groupBy(_find_range_index(column(sort_cols[0]), cuts)).count().collect()
        )
    else:
        blocks = sort_into_blocks(df, sort_cols)
        block_sizes = sorted(blocks.groupBy(BLOCK_COLUMN).count().collect())
    block_starts = accumulate((size for _, size in block_sizes), initial=0)
    offsets = [
        (block, start - block * POSITIONS_PER_BLOCK)
        for (block, _), start in zip(block_sizes, block_starts)
    ]
    offsets_df = broadcast(
        create_local_dataframe(
            df.sparkSession, offsets, f"{BLOCK_COLUMN} int, _shift bigint"
        )
    )
    indexed_df = blocks.join(offsets_df, BLOCK_COLUMN).withColumn(
        index_col, col(POSITION_COLUMN) + col("_shift")
    )
    if by:
        group_starts = indexed_df.groupBy(*quote_identifiers(by)).agg(
            F.min(column(index_col)).alias("_start")
        )
        indexed_df = join_group_aggregates(indexed_df, group_starts, by).withColumn(
            index_col, column(index_col) - col("_start")
        )
    return indexed_df.select(*quote_identifiers([index_col, *df.columns]))


def collect_ordered_chunks(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    array_cols: Mapping[str, str],
    size: int,
) -> DataFrame:
    """Collect each ``by`` group into rows of at most ``size`` ordered values, numbered from 0 in ``chunk``.

    ``array_cols`` maps output array names to source columns; nulls are kept. Concatenating a group's chunks gives
    its full series. No task holds more than one sort block of a group, regardless of the group's size.
    """
    if size < 1:
        raise ValueError(f"A chunk needs room for a value, not {size}")
    projected_df = df.select(
        *quote_identifiers(dict.fromkeys([*by, *order_by, *array_cols.values()]))
    )
    chunks = with_row_index(projected_df, order_by, "_index", by).withColumn(
        "chunk", F.expr(f"_index DIV {size:d}")
    )
    point = struct(
        "_index", *(column(source).alias(name) for name, source in array_cols.items())
    )
    collected_df = chunks.groupBy(*quote_identifiers(by), "chunk").agg(
        sort_array(collect_list(point)).alias("_points")
    )
    return collected_df.select(
        *quote_identifiers(by),
        "chunk",
        *(col("_points")[name].alias(name) for name in array_cols),
    )


def take_first_rows(
    df: DataFrame,
    order_by: Sequence[str],
    num_rows: int = 5,
    index_col: str = "position",
) -> DataFrame:
    """Return the first ``num_rows`` rows in sort order, nulls last, with a zero-based index in ``index_col``."""
    sort_key = [
        expr for key in order_by for expr in (column(key).isNull(), column(key))
    ]
    first_rows = df.orderBy(*sort_key).limit(num_rows)
    sorted_rows = sort_array(
        collect_list(struct(struct(*sort_key).alias("key"), struct("*").alias("row")))
    )
    indexed_df = first_rows.agg(sorted_rows.alias("_rows")).select(
        posexplode("_rows.row").alias(index_col, "_row")
    )
    return indexed_df.select(column(index_col), "_row.*")


def _with_block_positions(
    df: DataFrame, order_by: Sequence[str], cuts: Sequence[float]
) -> DataFrame:
    sort_exprs = [column(name).asc_nulls_last() for name in order_by]
    if cuts:
        partitioned_df = df.repartitionById(
            len(cuts) + 1, _find_range_index(column(order_by[0]), cuts)
        )
    else:
        partitioned_df = df.repartitionByRange(*sort_exprs)
    blocks = partitioned_df.sortWithinPartitions(*sort_exprs)
    return blocks.withColumns(
        {
            BLOCK_COLUMN: spark_partition_id(),
            POSITION_COLUMN: monotonically_increasing_id(),
        }
    )


def _find_range_index(value: Column, cuts: Sequence[float]) -> Column:
    """Count the ascending ``cuts`` that are at most ``value``, using binary search. Null maps to the last range."""
    boundaries = lit(list(cuts))
    steps = lit([2**power for power in reversed(range(len(cuts).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(boundaries, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return when(value.isNull(), len(cuts)).otherwise(aggregate(steps, lit(0), advance))
