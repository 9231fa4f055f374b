"""Deduplication that keeps one complete row per key.

These functions use aggregates rather than windows: partial aggregation runs before the shuffle, so a hot key
shuffles only one row per task. Ties are broken by the remaining columns, which makes the result deterministic.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from panelprep.functions.columns import quote_identifiers


def first_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    **aggregates: Column
) -> DataFrame:
    """Return the row with the smallest ``order_by`` for each key. Null is a valid key, and nulls sort first.

    ``aggregates`` are computed over all rows of each key and add or replace columns.
    """
    return _deduplicate_by_key(frame, keys, order_by, F.min, aggregates)


def last_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    **aggregates: Column
) -> DataFrame:
    """Return the row with the largest ``order_by`` for each key. See :func:`first_per_key` for details."""
    return _deduplicate_by_key(frame, keys, order_by, F.max, aggregates)


def last_per_hashed_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`last_per_key`, but hash-partition the result by ``keys`` alone, matching a bucketed table."""
    aggregated_df = frame.groupBy(*quote_identifiers(keys)).agg(
        F.max(_to_sortable_struct(frame, keys, order_by)).alias("_winner")
    )
    return aggregated_df.select("*", "_winner.*").select(
        *quote_identifiers(frame.columns)
    )


def join_first_per_key(
    frames: Mapping[str, DataFrame], keys: Sequence[str], order_by: str
) -> DataFrame:
    """Full outer join each frame's first row per key, as a struct named after the frame (null if unmatched).

    This deduplicates and joins any number of tables in one shuffle, and duplicate keys cannot cause fan-out.
    """
    struct_dfs = [
        frame.select(
            *quote_identifiers(keys),
            _to_sortable_struct(frame, keys, [order_by]).alias(name)
        )
        for name, frame in frames.items()
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
    )
    return _aggregate_by_key(union_df, keys, {name: F.min(name) for name in frames})


def _to_sortable_struct(
    frame: DataFrame, exclude_cols: Sequence[str], order_by: Sequence[str]
) -> Column:
    tiebreaker_cols = [
        name for name in frame.columns if name not in (*exclude_cols, *order_by)
    ]
    return struct(*quote_identifiers([*order_by, *tiebreaker_cols]))


def _deduplicate_by_key(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    selected_row = agg_func(_to_sortable_struct(frame, [*keys, *aggregates], order_by))
    aggregated_df = _aggregate_by_key(
        frame, keys, {"_winner": selected_row, **aggregates}
    )
    return aggregated_df.select("*", "_winner.*").select(
        *quote_identifiers(dict.fromkeys([*frame.columns, *aggregates]))
    )


def _aggregate_by_key(
    frame: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    # Spark uses sort-based aggregation for structs. A leading hash avoids comparing keys with a common prefix.
    grouped = frame.groupBy(
        xxhash64(*quote_identifiers(keys)).alias("_digest"), *quote_identifiers(keys)
    )
    return grouped.agg(*(expr.alias(name) for name, expr in aggregates.items())).drop(
        "_digest"
    )
