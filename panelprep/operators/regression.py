"""Least squares from centred sums, which Spark aggregates in parallel. Rows with a missing input are skipped."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    count,
    covar_pop,
    element_at,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from panelprep.functions.columns import ColumnOrName, quote_identifiers, column
from panelprep.functions.numbers import finite
from panelprep.operators.joins import null_safe_join, lookup_join, join_group_aggregates
from panelprep.workspace import create_local_dataframe, materialize_summary

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
RELATIVE_TOLERANCE = 1e-13
# Residuals within this fraction of the values' magnitude are rounding errors (4 ULPs of a double).
ROUNDING_TOLERANCE = 4 * 2.0**-52


def regression_sums(
    x: ColumnOrName, y: ColumnOrName, condition: Column | None = None
) -> Column:
    """Aggregate the rows matching ``condition`` into the struct ``(n, mean_x, mean_y, sxx, syy, sxy)``.

    The centred sums of a constant column are exactly 0, so callers can safely compare them with zero.
    """
    is_included = _all_finite(x, y)
    if condition is not None:
        is_included &= condition
    x, y = (when(is_included, column(variable).cast("double")) for variable in (x, y))
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    n = count(x)
    return struct(
        n.alias("n"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        when(x_varies, var_pop(x) * n).otherwise(0.0).alias("sxx"),
        when(y_varies, var_pop(y) * n).otherwise(0.0).alias("syy"),
        when(x_varies & y_varies, covar_pop(x, y) * n).otherwise(0.0).alias("sxy"),
    )


def fit_line_from_sums(sums: Column) -> dict[str, Column]:
    """Compute ``n``, ``slope``, ``intercept`` and ``r2`` from :func:`regression_sums`.

    The fit is null if there are fewer than two distinct x values.
    """
    slope = try_divide(sums["sxy"], sums["sxx"])
    r2 = slope * try_divide(sums["sxy"], sums["syy"])
    return {
        "n": sums["n"],
        "slope": slope,
        "intercept": sums["mean_y"] - slope * sums["mean_x"],
        "r2": r2,
    }


def predict(x: Column | float) -> Column:
    """Return the predicted value at ``x``, using the ``slope`` and ``intercept`` columns."""
    return F.col("intercept") + F.col("slope") * x


def fit_lines(points: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Regress ``y`` on ``x`` per group, returning the columns of :func:`fit_line_from_sums`."""
    sums = points.groupBy(*quote_identifiers(by)).agg(
        regression_sums(x, y).alias("_sums")
    )
    return sums.withColumns(fit_line_from_sums(F.col("_sums"))).drop("_sums")


def fit_lines_with_rmse(
    points: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n``, ``mean_x``, ``sxx``, ``slope``, ``intercept`` and ``scatter`` (the RMSE) per group.

    A single outlier can inflate the sums until the residuals are lost to rounding, so a second pass computes the
    residuals directly and corrects the fit for any remaining trend. ``scatter`` is null if no line can be fitted
    or if the fit is perfect, meaning the residuals are within rounding error.
    """
    initial_fits = materialize_summary(
        fit_lines(points, x, y, by).select(
            *quote_identifiers(by), "slope", "intercept"
        ),
        "lines",
    )
    xy_pairs = points.select(
        *quote_identifiers(by), finite(x).alias("_x"), finite(y).alias("_y")
    )
    magnitude = F.abs("_y") + F.abs(F.col("slope") * F.col("_x"))
    residual = F.col("_y") - coalesce(predict(F.col("_x")), lit(0.0))
    stats = join_group_aggregates(xy_pairs, initial_fits, by).groupBy(
        *quote_identifiers(by), "slope", "intercept"
    )
    stats = stats.agg(
        regression_sums("_x", residual).alias("_sums"),
        sqrt(avg(magnitude * magnitude)).alias("_size"),
    )

    sums = F.col("_sums")
    residual_fit = fit_line_from_sums(sums)
    rmse = sqrt(
        try_divide(F.abs(sums["syy"] - residual_fit["slope"] * sums["sxy"]), sums["n"])
    )
    return stats.select(
        *quote_identifiers(by),
        *(sums[name].alias(name) for name in ("n", "mean_x", "sxx")),
        *(
            (F.col(name) + residual_fit[name]).alias(name)
            for name in ("slope", "intercept")
        ),
        when(rmse > ROUNDING_TOLERANCE * F.col("_size"), rmse).alias("scatter"),
    )


def fit_subsets(
    points: DataFrame, x: str, y: str, subsets: Mapping[str, Column]
) -> DataFrame:
    """Fit one line per named filter condition in a single pass. The ``model`` column holds the name."""
    model_structs = (
        struct(
            lit(name).alias("model"), regression_sums(x, y, condition).alias("_sums")
        )
        for name, condition in subsets.items()
    )
    models = points.agg(array(*model_structs).alias("_fits")).select(inline("_fits"))
    return models.withColumns(fit_line_from_sums(F.col("_sums"))).drop("_sums")


def predict_grid(lines: DataFrame, start: float, stop: float, points: int) -> DataFrame:
    """Evaluate each line on an evenly spaced grid, endpoints included. Adds ``point``, ``x`` and ``predicted``."""
    grid = lines.withColumn("point", explode(sequence(lit(0), lit(points - 1))))
    x = float(start) + F.col("point") * float(stop - start) / max(points - 1, 1)
    return grid.withColumns({"x": x, "predicted": predict(x)})


def leave_one_out(points: DataFrame, x: str, y: str) -> DataFrame:
    """Return each point with finite inputs, with the ``slope`` and ``intercept`` fitted on all other points.

    Each point's contribution is subtracted from the global sums. This loses precision only when the point dominates
    the sums, which requires a min or max of x or y, so the sums excluding each extreme are aggregated directly.
    """
    points = points.where(_all_finite(x, y))
    x, y = column(x), column(y)
    bounds = points.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    extreme_conditions = [
        variable == lit(bound) for variable, bound in zip((x, x, y, y), bounds)
    ]
    sums_without_extremes = array(
        *(regression_sums(x, y, ~condition) for condition in extreme_conditions)
    )
    aggregates = points.agg(
        regression_sums(x, y).alias("_all"), sums_without_extremes.alias("_without")
    )

    loo_sums = _sums_without_point(F.col("_all"), x, y)
    for index, condition in reversed(list(enumerate(extreme_conditions))):
        direct_sums = F.col("_without")[index]
        loo_sums = when(
            condition & (direct_sums["n"] == F.col("_all.n") - 1), direct_sums
        ).otherwise(loo_sums)
    fit = fit_line_from_sums(F.col("_others"))
    with_sums = join_group_aggregates(
        points, materialize_summary(aggregates, "sums"), ()
    ).withColumn("_others", loo_sums)
    return with_sums.select(
        *quote_identifiers(points.columns),
        *(fit[name].alias(name) for name in ("slope", "intercept")),
    )


def fit_trimmed_lines(
    points: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    threshold: float = 3.0,
    max_trims: int = 5,
) -> DataFrame:
    """Iteratively drop outliers whose residual exceeds ``threshold`` times the RMSE and refit, per group.

    Returns ``n_start``, ``n_left``, ``trims`` (the number of iterations that removed points) and the final fit.
    Each iteration scans ``points`` twice, so it should be cheap to read.
    """
    points = points.select(*quote_identifiers([*by, x, y]))
    fit_columns = ("n", "slope", "intercept", "scatter")
    # _fits holds a group's fit history, oldest first. An inlier must be within the threshold of every fit.
    fits = F.col("_fits")
    refit = struct(*fit_columns)
    latest_fit = element_at(fits, -1)
    is_inlier = lit(True)
    for fit in (get(fits, index) for index in range(max_trims)):
        within_threshold = (
            F.abs(column(y) - fit["intercept"] - fit["slope"] * column(x))
            <= threshold * fit["scatter"]
        )
        is_inlier &= coalesce(within_threshold, lit(True))
    updated_fits = (
        when(refit["n"] < latest_fit["n"], array_append(fits, refit))
        .otherwise(fits)
        .alias("_fits")
    )

    history = fit_lines_with_rmse(points, x, y, by).select(
        *quote_identifiers(by), array(refit).alias("_fits")
    )
    history = materialize_summary(history, "lines")
    for iteration in range(1, max_trims + 1):
        refits = fit_lines_with_rmse(
            lookup_join(points, history, by).where(is_inlier), x, y, by
        )
        history = materialize_summary(
            null_safe_join(refits, history, by).select(
                *quote_identifiers(by), updated_fits
            ),
            "lines",
        )
        if history.where(size(fits) > iteration).isEmpty():
            break
    return history.select(
        *quote_identifiers(by),
        fits[0]["n"].alias("n_start"),
        latest_fit["n"].alias("n_left"),
        (size(fits) - 1).alias("trims"),
        latest_fit["slope"].alias("slope"),
        latest_fit["intercept"].alias("intercept"),
    )


def with_fixed_effects_fit(
    points: DataFrame, x: str, y: str, by: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column``, the fitted value of a model with per-group intercepts and a shared slope in ``x``.

    This is equivalent to a regression on ``x`` and one dummy variable per group, for any number of groups.
    """
    sums = materialize_summary(
        points.groupBy(*quote_identifiers(by)).agg(
            regression_sums(x, y).alias("_sums")
        ),
        "group-sums",
    )
    slope = (
        sums.agg(try_divide(F.sum("_sums.sxy"), F.sum("_sums.sxx"))).first()[0] or 0.0
    )
    fitted = F.col("_sums.mean_y") + slope * (column(x) - F.col("_sums.mean_x"))
    return (
        join_group_aggregates(points, sums, by)
        .withColumn(output_column, fitted)
        .drop("_sums")
    )


def fit_multiple_regression(
    points: DataFrame, features: Sequence[str], y: str
) -> DataFrame:
    """Regress ``y`` on ``features``, returning ``(term, coefficient, n)`` for the intercept and each feature.

    Coefficients are null if the solution isn't unique. A single pass computes the covariance matrix, whose size
    depends only on the number of features.
    """
    columns = quote_identifiers([*features, y])
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    n, means, feature_varies, covariances = (
        points.where(_all_finite(*features, y))
        .agg(
            count("*"),
            array(*(avg(name) for name in columns)),
            array(*(F.min(name) < F.max(name) for name in columns[:-1])),
            array(*(covar_pop(columns[row], columns[col]) for row, col in index_pairs)),
        )
        .first()
    )

    coefficients = [None] * len(columns)
    if all(feature_varies):
        cov_matrix = np.empty((len(columns), len(columns)))
        for (row, col), covariance in zip(index_pairs, covariances):
            cov_matrix[row, col] = cov_matrix[col, row] = covariance
        stddevs = np.sqrt(np.diag(cov_matrix)[:-1])
        correlation = cov_matrix[:-1, :-1] / np.outer(stddevs, stddevs)
        if np.linalg.eigvalsh(correlation)[0] > RELATIVE_TOLERANCE:
            weights = (
                np.linalg.solve(correlation, cov_matrix[:-1, -1] / stddevs) / stddevs
            )
            coefficients = [float(means[-1] - weights @ means[:-1]), *weights.tolist()]
    rows = [
        (term, coefficient, n)
        for term, coefficient in zip(["intercept", *features], coefficients)
    ]
    return create_local_dataframe(
        points.sparkSession, rows, "term string, coefficient double, n bigint"
    )


def _all_finite(*values: ColumnOrName) -> Column:
    return reduce(operator.and_, (finite(value).isNotNull() for value in values))


def _sums_without_point(sums: Column, x: Column, y: Column) -> Column:
    n_remaining = sums["n"] - 1
    dx, dy = x - sums["mean_x"], y - sums["mean_y"]
    scale_factor = try_divide(sums["n"], n_remaining)
    return struct(
        n_remaining.alias("n"),
        (sums["mean_x"] - try_divide(dx, n_remaining)).alias("mean_x"),
        (sums["mean_y"] - try_divide(dy, n_remaining)).alias("mean_y"),
        when(sums["sxx"] > 0, sums["sxx"] - scale_factor * dx * dx).alias("sxx"),
        when(sums["syy"] > 0, sums["syy"] - scale_factor * dy * dy).alias("syy"),
        when(sums["syy"] > 0, sums["sxy"] - scale_factor * dx * dy)
        .otherwise(0.0)
        .alias("sxy"),
    )
