"""Outlier detection using Tukey fences, z-scores and Mahalanobis distance.

These operators read their input more than once, so materialize inputs that are expensive to compute.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from panelprep.functions.columns import ColumnOrName, quote_identifiers, column
from panelprep.functions.numbers import finite
from panelprep.operators.joins import lookup_join, join_group_aggregates
from panelprep.operators.quantiles import quantiles
from panelprep.operators.regression import fit_lines_with_rmse
from panelprep.workspace import materialize, materialize_summary

# Tukey's rule: the fences lie this many interquartile ranges outside the quartiles.
TUKEY_IQR_MULTIPLIER = 1.5
OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}
# Maximum distinct values per group that a single task trims in memory, at 16 bytes each.
MAX_TASK_VALUES = 500_000


def with_fences(
    quartiles: DataFrame, iqr_multiplier: float = TUKEY_IQR_MULTIPLIER
) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` to rows that have ``q1`` and ``q3``."""
    margin = iqr_multiplier * (col("q3") - col("q1"))
    return quartiles.withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )


def is_outside_fences(value_col: ColumnOrName) -> Column:
    """Return whether the value is strictly outside its row's fences, or null if the value is missing."""
    return ~finite(value_col).between(col("lower_fence"), col("upper_fence"))


def compute_tukey_fences(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    iqr_multiplier: float = TUKEY_IQR_MULTIPLIER,
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's ``lower_fence`` and ``upper_fence`` from its exact quartiles."""
    fences = with_fences(
        quantiles(df, value_col, by, OUTER_QUARTILES, weight), iqr_multiplier
    )
    return fences.select(*quote_identifiers(by), "lower_fence", "upper_fence")


def tukey_outliers(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    iqr_multiplier: float = TUKEY_IQR_MULTIPLIER,
) -> DataFrame:
    """Return the rows strictly outside their group's fences, with the fence columns added."""
    return join_group_aggregates(
        df, compute_tukey_fences(df, value_col, by, iqr_multiplier), by
    ).where(is_outside_fences(value_col))


def with_outlier_flags(
    df: DataFrame,
    flag_cols: Mapping[str, str],
    by: Sequence[str] = (),
    iqr_multiplier: float = TUKEY_IQR_MULTIPLIER,
) -> DataFrame:
    """Add a flag for each measure in ``flag_cols``, marking values outside its fences. Nulls are not outliers.

    Intersections and differences of the outlier sets can then be expressed as filters on the flags.
    """
    unpivoted_df = df.unpivot(
        quote_identifiers(by), quote_identifiers(flag_cols), "_measure", "_measured"
    )
    fences = compute_tukey_fences(
        unpivoted_df, "_measured", [*by, "_measure"], iqr_multiplier
    )
    bounds = array("lower_fence", "upper_fence")
    bounds_per_measure = (
        F.max(when(col("_measure") == measure, bounds)).alias(flag)
        for measure, flag in flag_cols.items()
    )
    joined_df = join_group_aggregates(
        df, fences.groupBy(*quote_identifiers(by)).agg(*bounds_per_measure), by
    )
    return joined_df.withColumns(
        {
            flag: ~coalesce(
                finite(measure).between(column(flag)[0], column(flag)[1]), lit(True)
            )
            for measure, flag in flag_cols.items()
        }
    )


def compute_box_plot_stats(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    iqr_multiplier: float = TUKEY_IQR_MULTIPLIER,
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count for each group that has values."""
    group_stats = with_fences(quantiles(df, value_col, by), iqr_multiplier)
    inlier_value = when(~is_outside_fences(value_col), column(value_col))
    joined_df = join_group_aggregates(
        df.select(*quote_identifiers([*by, value_col])), group_stats, by
    ).where(col("n") > 0)
    return joined_df.groupBy(*quote_identifiers(by), "n", "q1", "median", "q3").agg(
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        count_if(is_outside_fences(value_col)).alias("outliers"),
    )


def with_z_score(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add the per-group z-score ``z``, using the sample standard deviation. It is null for constant groups."""
    value_col = finite(value_col)
    group_stats = df.groupBy(*quote_identifiers(by)).agg(
        avg(value_col).alias("_mean"),
        when(F.min(value_col) < F.max(value_col), stddev_samp(value_col)).alias(
            "_deviation"
        ),
    )
    z = try_divide(value_col - col("_mean"), col("_deviation"))
    return (
        join_group_aggregates(df, materialize_summary(group_stats, "spread"), by)
        .withColumn("z", z)
        .drop("_mean", "_deviation")
    )


def with_mahalanobis_distance(
    points: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the Mahalanobis ``distance`` from the group mean, using sample covariance. It is null for collinear data."""
    fits = fit_lines_with_rmse(points, x, y, by)
    fit_stats = materialize_summary(
        fits.select(
            *quote_identifiers(by), struct(*fits.columns[len(by) :]).alias("_line")
        ),
        "lines",
    )
    fit = col("_line")
    # x and the residual of y are uncorrelated, so the squared distance is the sum of their standardised squares.
    dx = column(x) - fit["mean_x"]
    residual = column(y) - fit["intercept"] - fit["slope"] * column(x)
    sum_of_squares = try_divide(dx * dx, fit["sxx"]) + try_divide(
        (residual / fit["scatter"]) ** 2, fit["n"]
    )
    distance = sqrt((fit["n"] - 1) * sum_of_squares)
    return (
        join_group_aggregates(points, fit_stats, by)
        .withColumn("distance", distance)
        .drop("_line")
    )


def trim_until_stable(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    iqr_multiplier: float = TUKEY_IQR_MULTIPLIER,
    max_task_values: int = MAX_TASK_VALUES,
) -> DataFrame:
    """Iteratively remove each group's outliers and recompute its fences until no outliers remain.

    Returns ``n_start``, ``n_left``, ``trims`` (the number of iterations that removed values) and the final fences.
    Trimming operates on value counts. Groups with at most ``max_task_values`` distinct values are trimmed entirely
    within one task; larger groups need a distributed pass per iteration.
    """
    if iqr_multiplier < 0.5:
        raise ValueError(
            "With a reach below 0.5 the fences could exclude every value of a group"
        )
    group_cols = quote_identifiers(by)
    raw_counts = df.groupBy(*group_cols, finite(value_col).alias("_value")).agg(
        count("*").alias("_times")
    )
    value_counts = materialize(
        raw_counts.where(col("_value").isNotNull()), "value-counts"
    )
    group_sizes = value_counts.groupBy(*group_cols).agg(
        count("*").alias("_distinct"), F.sum("_times").alias("n_start")
    )
    large_groups = materialize_summary(
        group_sizes.where(col("_distinct") > max_task_values).drop("_distinct"),
        "large-groups",
    )
    if large_groups.isEmpty():
        return _trim_locally(value_counts, by, iqr_multiplier)
    small_group_results = _trim_locally(
        lookup_join(value_counts, large_groups, by, "anti"), by, iqr_multiplier
    )
    return small_group_results.unionByName(
        _trim_distributed(value_counts, large_groups, by, iqr_multiplier)
    )


def _trim_distributed(
    value_counts: DataFrame,
    group_sizes: DataFrame,
    by: Sequence[str],
    iqr_multiplier: float,
) -> DataFrame:
    group_cols = quote_identifiers(by)
    initial_bounds = {"_low": lit(float("-inf")), "_high": lit(float("inf"))}
    active_groups = group_sizes.withColumns(
        {"n_left": col("n_start"), "trims": lit(0), **initial_bounds}
    )
    converged_dfs = []
    while not active_groups.isEmpty():
        remaining_df = lookup_join(value_counts, active_groups, by).where(
            col("_value").between(col("_low"), col("_high"))
        )
        joined_df = join_group_aggregates(
            remaining_df,
            compute_tukey_fences(remaining_df, "_value", by, iqr_multiplier, "_times"),
            by,
        )
        state_cols = ["n_start", "n_left", "trims", "lower_fence", "upper_fence"]
        inlier_stats = (
            joined_df.where(~is_outside_fences("_value"))
            .groupBy(*group_cols, *state_cols)
            .agg(
                F.sum("_times").alias("_kept"),
                F.min("_value").alias("_low"),
                F.max("_value").alias("_high"),
            )
        )
        inlier_stats = materialize_summary(inlier_stats, "trim")
        is_stable = col("_kept") == col("n_left")
        converged_dfs.append(
            inlier_stats.where(is_stable).select(*group_cols, *state_cols)
        )
        trimmed_groups = inlier_stats.where(~is_stable).withColumns(
            {"n_left": col("_kept"), "trims": col("trims") + 1}
        )
        active_groups = trimmed_groups.select(*quote_identifiers(active_groups.columns))
    return reduce(DataFrame.unionByName, converged_dfs)


def _trim_locally(
    value_counts: DataFrame, by: Sequence[str], iqr_multiplier: float
) -> DataFrame:
    probabilities = np.array(list(OUTER_QUARTILES.values()))

    def trim_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("_value")
        values = group["_value"].to_numpy()
        cum_counts = np.concatenate([[0], np.cumsum(group["_times"].to_numpy())])
        # The remaining values are always the slice values[start:stop].
        start, stop, num_trims = 0, len(values), 0
        while True:
            position = cum_counts[start] + probabilities * (
                cum_counts[stop] - cum_counts[start] - 1
            )
            below, above = values[
                np.searchsorted(
                    cum_counts, [np.floor(position), np.ceil(position)], "right"
                )
                - 1
            ]
            q1, q3 = below + (above - below) * (position - np.floor(position))
            lower_fence = q1 - iqr_multiplier * (q3 - q1)
            upper_fence = q3 + iqr_multiplier * (q3 - q1)
            inlier_range = max(start, values.searchsorted(lower_fence)), min(
                stop, values.searchsorted(upper_fence, "right")
            )
            if inlier_range == (start, stop):
                break
            (start, stop), num_trims = inlier_range, num_trims + 1
        stats = {
            "n_start": [cum_counts[-1]],
            "n_left": [cum_counts[stop] - cum_counts[start]],
            "trims": pa.array([num_trims], pa.int32()),
            "lower_fence": [lower_fence],
            "upper_fence": [upper_fence],
        }
        return pa.table({**{key: group[key][:1] for key in by}, **stats})

    stats_ddl = "n_start bigint, n_left bigint, trims int, lower_fence double, upper_fence double"
    schema = StructType(
        [*(value_counts.schema[key] for key in by), *StructType.fromDDL(stats_ddl)]
    )
    return value_counts.groupBy(*quote_identifiers(by)).applyInArrow(trim_group, schema)
