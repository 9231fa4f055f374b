"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. Here a histogram first brackets each
target rank, and further passes split only those brackets until each holds a single value. Every pass is a
partial aggregation, the table is never sorted, and two passes suffice for up to about ten million rows per group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    floor,
    kll_sketch_agg_bigint,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_bigint,
    kll_sketch_get_quantile_double,
    lit,
    log2,
    when,
)
from pyspark.sql.types import LongType

from panelprep.functions.columns import quote_identifiers, column
from panelprep.functions.numbers import finite
from panelprep.operators.joins import lookup_join
from panelprep.workspace import materialize_summary

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The first histogram is logarithmic, so it needs no bounds; fewer than 70,000 buckets cover all doubles.
BANDS_PER_DOUBLING = 16
# Maximum number of buckets a bracket is split into, which also caps the rows per window partition.
FAN_OUT = 250_000
# The KLL sketch is exact up to this many values. Beyond that, rank error is within 0.03% at 99% confidence.
SKETCH_SIZE = 10_000


def quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
    weight: str | None = None,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return one row per group that has values, with the count ``n`` and an exact quantile for each probability.

    Quantile p lies at position p * (n - 1) of the sorted values and is interpolated linearly. Null, NaN and
    infinite values are skipped. ``weight`` names an optional column of frequency weights.
    """
    frequency = column(weight) if weight else lit(1).cast("bigint")
    group_cols = list(by) or ["_whole_table"]
    values_df = (
        df.withColumn("_whole_table", lit(0))
        .select(
            *quote_identifiers(group_cols),
            finite(value_col).alias("_value"),
            frequency.alias("_times"),
        )
        .where(col("_value").isNotNull())
        .withColumn("_band", _band(col("_value")))
    )
    brackets = materialize_summary(
        _build_initial_brackets(values_df, group_cols, probabilities.values()),
        "brackets",
    )
    is_unresolved = col("_low") < col("_high")
    while not brackets.where(is_unresolved).isEmpty():
        refined_brackets = _refine_brackets(
            values_df, brackets.where(is_unresolved), group_cols, fan_out
        )
        brackets = materialize_summary(
            refined_brackets.unionByName(brackets.where(~is_unresolved)), "brackets"
        )

    quantile_exprs = (_interpolate(p).alias(name) for name, p in probabilities.items())
    return brackets.groupBy(*quote_identifiers(by), "n").agg(*quantile_exprs)


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Approximate :func:`quantiles` in one pass with a KLL sketch. Each result is a value observed in the group.

    Bigints keep their type, since casting to double could round them to values that don't occur in the data.
    """
    probability_array = lit([float(p) for p in probabilities.values()])
    if df.schema[value_col].dataType == LongType():
        estimates = kll_sketch_get_quantile_bigint(
            kll_sketch_agg_bigint(column(value_col), sketch_size), probability_array
        )
    else:
        estimates = kll_sketch_get_quantile_double(
            kll_sketch_agg_double(finite(value_col), sketch_size), probability_array
        )
    n = count("*")
    quantile_exprs = (
        when(n > 0, estimates[i]).alias(name) for i, name in enumerate(probabilities)
    )
    grouped = df.where(finite(value_col).isNotNull()).groupBy(*quote_identifiers(by))
    return grouped.agg(n.alias("n"), *quantile_exprs).where(col("n") > 0)


def _band(value: Column) -> Column:
    """Return the logarithmic bucket index, which is monotonically non-decreasing in ``value``."""
    min_exponent = -1074
    magnitude = floor((log2(F.abs(value)) - min_exponent + 1) * BANDS_PER_DOUBLING)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _position(probability: float) -> Column:
    return (col("n") - 1) * float(probability)


def _bucket_aggregates() -> list[Column]:
    return [
        F.sum("_times").alias("_inside"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _filter_buckets_containing_rank(
    buckets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the buckets that bracket their target ``_rank``, given the count of preceding values in ``_below``."""
    contains_rank = col("_rank").between(
        col("_below"), col("_below") + col("_inside") - 1
    )
    state_cols = ["n", "_rank", "_band", "_below", "_inside", "_low", "_high"]
    return buckets.where(contains_rank).select(
        *quote_identifiers(group_cols), *state_cols
    )


def _build_initial_brackets(
    values_df: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    cumulative_window = Window.partitionBy(*quote_identifiers(group_cols)).orderBy(
        "_band"
    )
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = array(
        *(round_fn(_position(p)) for p in probabilities for round_fn in (floor, ceil))
    )
    histogram = values_df.groupBy(*quote_identifiers(group_cols), "_band").agg(
        *_bucket_aggregates()
    )
    cumulative_histogram = histogram.withColumns(
        {
            "n": F.sum("_inside").over(group_window),
            "_below": F.sum("_inside").over(cumulative_window) - col("_inside"),
        }
    )
    return _filter_buckets_containing_rank(
        cumulative_histogram.withColumn("_rank", explode(array_distinct(ranks))),
        group_cols,
    )


def _refine_brackets(
    values_df: DataFrame, brackets: DataFrame, group_cols: Sequence[str], fan_out: int
) -> DataFrame:
    value = col("_value")
    low = col("_low")
    high = col("_high")
    equal_width_bucket = floor((value - low) / (high - low) * (fan_out - 1)).cast(
        "double"
    )
    bucket = (
        when(col("_inside") <= fan_out, value)
        .otherwise(equal_width_bucket)
        .alias("_slot")
    )
    candidates_df = lookup_join(values_df, brackets, [*group_cols, "_band"]).where(
        value.between(low, high)
    )
    buckets = candidates_df.groupBy(
        *quote_identifiers(group_cols), "n", "_rank", "_band", "_below", bucket
    ).agg(*_bucket_aggregates())
    cumulative_count = F.sum("_inside").over(
        Window.partitionBy(*quote_identifiers(group_cols), "_rank").orderBy("_slot")
    )
    return _filter_buckets_containing_rank(
        buckets.withColumn("_below", col("_below") + cumulative_count - col("_inside")),
        group_cols,
    )


def _interpolate(probability: float) -> Column:
    position = _position(probability)
    below, above = (
        F.max(when(col("_rank") == round_fn(position), col("_low")))
        for round_fn in (floor, ceil)
    )
    return below + (above - below) * (position - floor(position))
