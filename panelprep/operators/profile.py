"""Column profiling. Each profile scans its table once, regardless of the number of columns."""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
    xxhash64,
)

from panelprep.functions.columns import quote_identifiers, column
from panelprep.functions.numbers import percent
from panelprep.operators.reshape import (
    get_raw_cells_and_parser,
    find_year_columns,
    year_label_at,
)
from panelprep.workspace import create_local_dataframe

MAX_NULL_FRACTION = 0.2
# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def aggregate_per_column(
    df: DataFrame,
    col_names: Sequence[str],
    build_aggregates: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with ``column_name``, a one-based ``position`` and the ``build_aggregates`` results."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            *(
                expr.alias(alias)
                for alias, expr in build_aggregates(column(name)).items()
            ),
        )
        for position, name in enumerate(col_names, start=1)
    )
    return df.agg(array(*column_stats).alias("_columns")).select(inline("_columns"))


def null_profile(
    df: DataFrame,
    col_names: Sequence[str],
    max_null_fraction: float = MAX_NULL_FRACTION,
) -> DataFrame:
    """Count nulls per column. ``kept`` is false if the null fraction is strictly above ``max_null_fraction``."""
    row_count = count("*")
    counts = aggregate_per_column(
        df,
        col_names,
        lambda value: {"null_count": row_count - count(value), "_rows": row_count},
    )
    threshold = Fraction(max_null_fraction).limit_denominator(10_000)
    is_within_threshold = (
        col("null_count") * threshold.denominator <= col("_rows") * threshold.numerator
    )
    return counts.withColumns(
        {"null_percent": percent("null_count", "_rows"), "kept": is_within_threshold}
    ).drop("_rows")


def drop_sparse_columns(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Drop the columns whose ``kept`` flag is false in the :func:`null_profile` of ``df``."""
    sparse_cols = {row.column_name for row in profile.where(~col("kept")).collect()}
    return df.select(
        *quote_identifiers(name for name in df.columns if name not in sparse_cols)
    )


def cardinality(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Compute null counts and exact distinct counts per column. Null counts as one distinct value if present."""
    string_values = array(*(column(name).cast("string") for name in col_names))
    value_counts = (
        df.select(posexplode(string_values).alias("_position", "_value"))
        .groupBy("_position", "_value")
        .count()
    )
    # A zero count for every column keeps it in the result when the table is empty.
    zero_counts = create_local_dataframe(
        df.sparkSession,
        [(i, None, 0) for i in range(len(col_names))],
        value_counts.schema,
    )
    null_count = F.sum(when(col("_value").isNull(), col("count")))
    return (
        value_counts.unionByName(zero_counts)
        .groupBy(get(lit(list(col_names)), "_position").alias("column_name"))
        .agg(
            null_count.alias("null_count"),
            percent(null_count, F.sum("count")).alias("null_percent"),
            count_if(col("count") > 0).alias("distinct_values"),
        )
    )


def approx_cardinality(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Count nulls and estimate :func:`cardinality` per column. Only HyperLogLog sketches are shuffled, not values."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        # Hash first because the sketch ignores nulls and empty strings, but not their hashes.
        sketch = hll_sketch_agg(xxhash64(value), SKETCH_BITS)
        return {
            "null_count": count_if(value.isNull()),
            "approx_distinct": hll_sketch_estimate(sketch),
        }

    return aggregate_per_column(df, col_names, build_aggregates).drop("position")


def count_missing_cells(wide_df: DataFrame) -> DataFrame:
    """Count rows, null cells and cells without a valid number for each year column of a wide table."""
    years = list(find_year_columns(wide_df))
    cells, parse_number = get_raw_cells_and_parser(wide_df)
    # Flag cells as true (valid), false (invalid) or null. A placeholder row preserves the years of an empty table.
    validity_flags = transform(
        cells, lambda cell: when(cell.isNotNull(), parse_number(cell).isNotNull())
    )
    placeholder_df = create_local_dataframe(
        wide_df.sparkSession,
        [(0, [None] * len(years))],
        "_rows int, _usable array<boolean>",
    )
    flags_df = placeholder_df.union(wide_df.select(lit(1), validity_flags))
    exploded_df = flags_df.select(
        "_rows", posexplode_outer("_usable").alias("_at", "_flag")
    )
    row_count = F.sum("_rows")
    missing_count = row_count - count_if("_flag")
    return (
        exploded_df.groupBy("_at")
        .agg(
            year_label_at(years, "_at").alias("year"),
            row_count.alias("row_count"),
            (row_count - count("_flag")).alias("null_count"),
            missing_count.alias("missing_count"),
            percent(missing_count, row_count).alias("missing_percent"),
        )
        .drop("_at")
    )
