"""Upsert rows into a keyed table and preview the resulting changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, lit, struct, when

from panelprep.functions.columns import quote_identifiers, column
from panelprep.operators.dedup import last_per_key
from panelprep.operators.joins import (
    is_source_small,
    null_safe_join,
    measured_size_fits_broadcast,
)
from panelprep.workspace import materialize


def upsert_rows(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    version: str | None = None,
    keep: str | None = None,
) -> DataFrame:
    """Return the result of upserting ``updates_df`` into ``target_df``, which must have one row per key.

    For each key, the entire row with the highest ``version`` is kept. Ties prefer updates over the target row, then
    the highest ``order_by`` values. The ``keep`` column is absent from ``updates_df`` and retains its target value.
    When a batch with few keys is upserted into a large table, only the matching target rows are shuffled.
    """
    output_cols = quote_identifiers(target_df.columns)
    update_cols = dict.fromkeys(
        [*(name for name in target_df.columns if name != keep), *order_by]
    )
    updates_df = updates_df.select(*quote_identifiers(update_cols))
    precedence = (
        [version, "_incoming", *order_by] if version else ["_incoming", *order_by]
    )
    preserved_aggs = {keep: F.max(column(keep))} if keep else {}

    def merge_latest(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(
            batch_df.withColumn("_incoming", lit(True)), allowMissingColumns=True
        )
        return last_per_key(combined_df, keys, precedence, **preserved_aggs).select(
            *output_cols
        )

    if is_source_small(target_df):
        return merge_latest(target_df, updates_df)
    # A small file may expand into any number of rows, so measure the actual size of the keys.
    updates_df = materialize(
        last_per_key(updates_df, keys, [version, *order_by] if version else order_by),
        "delivery",
    )
    if not measured_size_fits_broadcast(updates_df.select(*quote_identifiers(keys))):
        return merge_latest(target_df, updates_df)
    update_keys = broadcast(updates_df.select(*quote_identifiers(keys)))
    return null_safe_join(target_df, update_keys, keys, "anti").unionByName(
        merge_latest(null_safe_join(target_df, update_keys, keys, "semi"), updates_df)
    )


def describe_changes(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Annotate ``updates_df`` with the ``action`` an upsert would take and the sorted ``changed_columns``.

    Both inputs must have one row per key. Shared columns are compared with null-safe equality.
    """
    compare_cols = sorted(set(target_df.columns) & set(updates_df.columns) - set(keys))
    existing_df = target_df.select(
        *quote_identifiers(keys),
        struct(*quote_identifiers(compare_cols)).alias("_earlier")
    )
    is_new = col("_earlier").isNull()
    changed_cols = (
        when(~column(name).eqNullSafe(col("_earlier")[name]), name)
        for name in compare_cols
    )
    action = (
        when(is_new, "insert")
        .when(col("changed_columns") != "", "update")
        .otherwise("unchanged")
    )
    return (
        null_safe_join(updates_df, existing_df, keys, "left")
        .withColumn(
            "changed_columns", when(is_new, "").otherwise(concat_ws(",", *changed_cols))
        )
        .withColumn("action", action)
        .drop("_earlier")
    )
