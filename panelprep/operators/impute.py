"""Missing value imputation and its diagnostics. Null, NaN and infinite values are treated as missing.

A series that spans multiple rows can be any length: it is split into sorted blocks, each block is filled with a
window function, and only the first and last non-missing values of each block are propagated across blocks.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal, TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    inline,
    last,
    lit,
    nullif,
    posexplode_outer,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from panelprep.functions.columns import quote_identifiers, column
from panelprep.functions.numbers import finite
from panelprep.functions.series import (
    fill_forward,
    build_null_mask,
    last_known,
    find_next_non_null,
)
from panelprep.operators.joins import null_safe_join, join_group_aggregates
from panelprep.operators.ordering import BLOCK_COLUMN, POSITION_COLUMN, sort_into_blocks
from panelprep.operators.reshape import Series, year_at, year_label_at
from panelprep.workspace import create_local_dataframe

Direction = Literal["forward", "backward"]
T = TypeVar("T")


def fill_mean(
    df: DataFrame, value_col: str, group_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, imputing missing values with the group mean. Groups with no values stay null."""
    means_df = df.groupBy(*quote_identifiers(group_by)).agg(
        avg(finite(value_col)).alias("_mean")
    )
    filled_df = join_group_aggregates(df, means_df, group_by).withColumn(
        output_col, coalesce(finite(value_col), col("_mean"))
    )
    return filled_df.drop("_mean")


def fill_gaps(
    df: DataFrame,
    value_col: str,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    directions: Sequence[Direction] = ("forward", "backward"),
) -> DataFrame:
    """Add ``output_col``, filling gaps with the nearest value in the group and trying ``directions`` in order.

    ``forward`` uses the previous value and ``backward`` the next. Null group keys form a group of their own.
    """
    is_floating = dict(df.dtypes)[value_col] in ("float", "double")
    blocks_df = sort_into_blocks(df, [*group_by, *order_by]).withColumn(
        "_known", (finite if is_floating else column)(value_col)
    )
    # Collect one row per block: its last non-missing value for forward fill and its first for backward fill.
    observation = when(
        col("_known").isNotNull(),
        struct(POSITION_COLUMN, "_known", *quote_identifiers(group_by)),
    )
    boundaries = (
        blocks_df.groupBy(BLOCK_COLUMN)
        .agg(F.max(observation).alias("forward"), F.min(observation).alias("backward"))
        .collect()
    )

    filled_df = blocks_df.repartitionById(len(boundaries) or 1, BLOCK_COLUMN)
    candidates = []
    for direction in directions:
        boundaries.sort(
            key=lambda boundary: boundary[BLOCK_COLUMN], reverse=direction == "backward"
        )
        fill_values = _previous_non_null(
            [boundary[direction] for boundary in boundaries]
        )
        rows = [
            (boundary[BLOCK_COLUMN], *fill_value[1:])
            for boundary, fill_value in zip(boundaries, fill_values)
            if fill_value
        ]
        schema = blocks_df.select(
            BLOCK_COLUMN,
            col("_known").alias(f"_{direction}"),
            *quote_identifiers(group_by),
        ).schema
        # Include the group columns in the join key so that fill values don't leak across groups.
        filled_df = null_safe_join(
            filled_df,
            broadcast(create_local_dataframe(df.sparkSession, rows, schema)),
            [BLOCK_COLUMN, *group_by],
            "left",
        )
        candidates += [
            _nearest_in_block("_known", group_by, direction),
            col(f"_{direction}"),
        ]
    result_cols = dict.fromkeys([*df.columns, output_col])
    return filled_df.withColumn(output_col, coalesce(*candidates)).select(
        *quote_identifiers(result_cols)
    )


def carry_forward(series: Series) -> DataFrame:
    """Forward-fill a single-measure series and return it in long format, with the ``source_year`` of each value."""
    (measure,) = series.measures
    source_position = last_known(col("_gaps"), col("_position"))
    return _explode_with_null_mask(series).select(
        *quote_identifiers(name for name in series.frame.columns if name != measure),
        year_label_at(series.years, "_position").alias("year"),
        get(measure, source_position).alias(measure),
        year_label_at(series.years, source_position).alias("source_year"),
    )


def fill_backward_across_rows(series: Series, order_by: Sequence[str]) -> DataFrame:
    """Return a single-measure series in long format, forward-filled within rows and then backward-filled across rows.

    Remaining gaps take the next value in (year, ``order_by``) order, which usually comes from another row.
    ``filled_by`` is ``known``, ``forward``, ``backward`` or ``none``. Rows are only sorted before they are exploded.
    """
    (measure,) = series.measures
    blocks_df = sort_into_blocks(series.frame, order_by)
    forward_filled = fill_forward(measure)

    def build_yearly_array(template: str) -> Column:
        return expr(
            f"array({', '.join(template.format(at=i) for i in range(len(series.years)))})"
        )

    # Collect one row per block with its first non-null value for each year. A reverse scan gives the fill values.
    first_values = build_yearly_array(
        f"min_by(_forward[{{at}}], if(_forward[{{at}}] IS NULL, NULL, {POSITION_COLUMN}))"
    )
    boundaries = sorted(
        blocks_df.withColumn("_forward", forward_filled)
        .groupBy(BLOCK_COLUMN)
        .agg(first_values)
        .collect()
    )
    ordered_values = [
        values[i] for i in range(len(series.years)) for _, values in boundaries
    ]
    fill_values = _previous_non_null(ordered_values[::-1])[::-1]
    rows = [
        (block, fill_values[block_index :: len(boundaries)])
        for block_index, (block, _) in enumerate(boundaries)
    ]
    fill_values_df = broadcast(
        create_local_dataframe(
            blocks_df.sparkSession, rows, f"{BLOCK_COLUMN} int, _carried array<double>"
        )
    )

    backward_window = f"PARTITION BY {BLOCK_COLUMN} ORDER BY {POSITION_COLUMN} DESC ROWS UNBOUNDED PRECEDING"
    backward_filled = build_yearly_array(
        f"coalesce(last(_forward[{{at}}], true) OVER ({backward_window}), _carried[{{at}}])"
    )
    filled_df = (
        blocks_df.repartitionById(len(boundaries) or 1, BLOCK_COLUMN)
        .join(fill_values_df, BLOCK_COLUMN)
        .withColumn("_forward", forward_filled)
    )
    filled_df = filled_df.withColumn("_backward", backward_filled).drop(
        BLOCK_COLUMN, POSITION_COLUMN, "_carried"
    )
    filled_by = (
        when(col(measure).isNotNull(), "known")
        .when(col("_forward").isNotNull(), "forward")
        .when(col("_backward").isNotNull(), "backward")
        .otherwise("none")
    )
    long_df = Series(
        filled_df, series.years, (measure, "_forward", "_backward")
    ).to_long()
    return long_df.withColumns(
        {measure: col("_backward"), "filled_by": filled_by}
    ).drop("_forward", "_backward")


def find_gap_runs(series: Series) -> DataFrame:
    """Return the year range, length and kind of each run of consecutive missing values in a single-measure series."""
    (measure,) = series.measures
    num_years = len(series.years)
    start = col("_position")
    null_mask = col("_gaps")
    end = coalesce(
        nullif(find_next_non_null(null_mask, start), lit(-1)), lit(num_years)
    )
    kind = (
        when((start == 0) & (end == num_years), "empty")
        .when(start == 0, "leading")
        .when(end == num_years, "trailing")
        .otherwise("inner")
    )
    run_starts_df = _explode_with_null_mask(series).where(
        col("_cell").isNull() & (last_known(null_mask, start) == start - 1)
    )
    return run_starts_df.select(
        *quote_identifiers(name for name in series.frame.columns if name != measure),
        year_at(series.years, start).alias("first_year"),
        year_at(series.years, end - 1).alias("last_year"),
        (end - start).alias("length"),
        kind.alias("kind"),
    )


def backtest_fills(series: Series) -> DataFrame:
    """Compute leave-one-out relative errors per method and year, imputing each observed non-zero value from its row.

    ``mean`` uses the mean of the row's other values; ``ff_bf`` uses forward fill, falling back to backward fill.
    """
    (measure,) = series.measures
    # Keep the largest-magnitude value out of the sum: subtracting it later could cause catastrophic cancellation.
    sorted_by_magnitude = sort_array(
        transform(array_compact(measure), lambda x: struct(F.abs(x), x.alias("v")))
    )
    row_stats_df = series.frame.select(
        measure, sorted_by_magnitude["v"].alias("_known")
    ).select(
        measure,
        (size("_known") - 1).alias("_others"),
        try_element_at("_known", lit(-1)).alias("_largest"),
        aggregate(
            F.slice(reverse("_known"), 2, len(series.years)),
            lit(0.0),
            lambda acc, x: acc + x,
        ).alias("_rest"),
    )
    actual = col("_cell")
    position = col("_position")
    null_mask = col("_gaps")
    estimates = {
        "mean": (col("_largest") - actual + col("_rest")) / col("_others"),
        "ff_bf": coalesce(
            get(measure, last_known(null_mask, position - 1)),
            get(measure, find_next_non_null(null_mask, position + 1)),
        ),
    }
    errors = {
        method: F.abs(estimate - actual) / F.abs(actual)
        for method, estimate in estimates.items()
    }
    metrics = [
        struct(
            lit(method).alias("method"),
            year_label_at(series.years, position).alias("year"),
            count("*").alias("cells"),
            avg(method).alias("mean_error"),
            F.max(method).alias("max_error"),
        )
        for method in errors
    ]
    exploded_df = _explode_with_null_mask(
        Series(row_stats_df, series.years, series.measures)
    )
    errors_df = exploded_df.where(when(actual != 0, col("_others")) > 0).withColumns(
        errors
    )
    return (
        errors_df.groupBy(position)
        .agg(array(*metrics).alias("_scores"))
        .select(inline("_scores"))
    )


def _explode_with_null_mask(series: Series) -> DataFrame:
    (measure,) = series.measures
    with_mask_df = series.frame.withColumn("_gaps", build_null_mask(measure))
    return with_mask_df.select(
        "*", posexplode_outer(measure).alias("_position", "_cell")
    )


def _nearest_in_block(
    value_col: str, group_by: Sequence[str], direction: Direction
) -> Column:
    # Use an expanding window frame in both directions. A shrinking frame would be rescanned for every row.
    order = asc(POSITION_COLUMN) if direction == "forward" else desc(POSITION_COLUMN)
    window = (
        Window.partitionBy(BLOCK_COLUMN, *quote_identifiers(group_by))
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return last(column(value_col), ignorenulls=True).over(window)


def _previous_non_null(values: Sequence[T | None]) -> list[T | None]:
    """Return the nearest preceding non-None value for each position in ``values``."""
    forward_filled = accumulate(
        [None, *values], lambda acc, value: acc if value is None else value
    )
    return list(forward_filled)[:-1]
