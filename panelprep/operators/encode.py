"""Dense and sparse one-hot encoding. Categories are in code point order, none is dropped, and null encodes as zeros."""

import re
from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    first,
    from_json,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from panelprep.functions.columns import ColumnOrName, quote_identifiers, column
from panelprep.operators.joins import lookup_join
from panelprep.operators.ordering import with_row_index


def build_category_index(frame: DataFrame, name: str) -> DataFrame:
    """Return the distinct non-null values of a column with their zero-based ``position``."""
    distinct_df = frame.select(column(name)).distinct().where(column(name).isNotNull())
    return with_row_index(distinct_df, [name], "position")


def with_dummy_array(
    frame: DataFrame, name: str, categories: DataFrame, output: str = "dummies"
) -> DataFrame:
    """Add a one-hot array with one element per row of :func:`build_category_index`. Supports any cardinality."""
    size = categories.count()
    indexed_df = lookup_join(
        frame, categories.withColumnRenamed("position", "_position"), [name], "left"
    )
    position = col("_position").cast("int")
    zero = lit(0)
    one_hot = concat(
        array_repeat(zero, position),
        array(lit(1)),
        array_repeat(zero, size - 1 - position),
    )
    dummies = when(position.isNotNull(), one_hot).otherwise(array_repeat(zero, size))
    return indexed_df.withColumn(output, dummies).drop("_position")


def with_dummy_vector(
    frame: DataFrame, name: str, categories: DataFrame, output: str = "dummies"
) -> DataFrame:
    """Like :func:`with_dummy_array`, but add a Spark ML sparse vector, so row size doesn't grow with cardinality."""
    indexed_df = lookup_join(
        frame, categories.withColumnRenamed("position", "_position"), [name], "left"
    )
    indices = array_compact(array(col("_position").cast("int")))
    return indexed_df.withColumn(
        output, sparse_vector(lit(categories.count()), indices)
    ).drop("_position")


def with_category_indices(
    frame: DataFrame, name: str, categories: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Multi-hot encode the array column ``name``, of any length. ``keys`` must uniquely identify each row.

    Adds ``size``, the row count of :func:`build_category_index`; ``indices``, the sorted positions of the row's
    categories in that index; and ``unseen``, the number not in the index. Duplicates count once; nulls are ignored.
    """
    (category_col,) = set(categories.columns) - {"position"}
    lookup_df = categories.select(
        column(category_col).alias("_category"),
        col("position").cast("int").alias("_position"),
    )
    explode_expr = posexplode_outer(array_distinct(column(name))).alias(
        "_place", "_category"
    )
    # Keep the full row only on its first category, so the other columns pass through the join once.
    exploded_df = frame.select(
        *quote_identifiers(keys), struct("*").alias("_row"), explode_expr
    )
    exploded_df = exploded_df.withColumn(
        "_row", when(zeroifnull("_place") == 0, col("_row"))
    ).drop("_place")
    rows = lookup_join(exploded_df, lookup_df, ["_category"], "left").groupBy(
        *quote_identifiers(keys)
    )
    rows = rows.agg(
        first("_row", ignorenulls=True).alias("_row"),
        sort_array(collect_list("_position")).alias("indices"),
        (count("_category") - count("_position")).cast("int").alias("unseen"),
    )
    return rows.select(
        "_row.*", lit(categories.count()).cast("int").alias("size"), "indices", "unseen"
    )


def sparse_vector(
    size: ColumnOrName = "size", indices: ColumnOrName = "indices"
) -> Column:
    """Build a Spark ML sparse vector with ones at ``indices``, which must be in ascending order."""
    ones = array_repeat(lit(1.0), F.size(column(indices)))
    fields = {
        "type": lit(0),
        "size": column(size),
        "indices": column(indices),
        "values": ones,
    }
    udt_struct = struct(
        struct(*(value.alias(name) for name, value in fields.items())).alias("vector")
    )
    # No built-in function creates a sparse vector. Round-tripping the UDT's struct through JSON avoids a Python UDF.
    return from_json(
        to_json(udt_struct), StructType([StructField("vector", VectorUDT())])
    )["vector"]


def dummy_column_names(name: str, values: Sequence[str]) -> list[str]:
    """Return a column name per category, numbered so that ``Health``, ``health`` and ``health!`` don't collide."""
    pad_width = len(str(len(values)))
    slugs = ("_".join(re.findall("[a-z0-9]+", value.lower())) for value in values)
    return [
        f"{name}_{position:0{pad_width}}_{slug}".rstrip("_")
        for position, slug in enumerate(slugs)
    ]


def with_dummy_columns(
    frame: DataFrame, name: str, categories: DataFrame, max_columns: int | None = None
) -> DataFrame:
    """Add a 0/1 column for each row of :func:`build_category_index`, named by :func:`dummy_column_names`.

    Set ``max_columns`` to raise an error instead of producing a very wide table.
    """
    if max_columns is not None and categories.count() > max_columns:
        raise ValueError(
            f"{name} has over {max_columns} categories, too many for columns; use with_dummy_array"
        )
    values = [
        value
        for _, value in sorted(categories.select("position", column(name)).collect())
    ]
    dummies = (column(name).eqNullSafe(value).cast("int") for value in values)
    return frame.withColumns(dict(zip(dummy_column_names(name, values), dummies)))
