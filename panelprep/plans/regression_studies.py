"""Regressions of GDP on population, with influence analysis and residual outlier detection."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ln, when

from panelprep.operators import regression
from panelprep.operators.joins import join_group_aggregates
from panelprep.operators.outliers import tukey_outliers
from panelprep.plans.indicators import (
    SHARE_INDICATORS,
    STUDY_YEAR,
    indicator_panel,
    panel_series,
    year_cross_section,
)
from panelprep.plans.outlier_studies import materialize_cross_section
from panelprep.sources.inputs import Source, open_inputs
from panelprep.workspace import materialize, materialize_summary

RICHEST_GIANT = "Kelthavia"
# The population grid for plotting predictions, and the reference population for comparing models.
GRID = {"start": 1, "stop": 2_000_000_000, "points": 50}
BILLION = 1e9


def fit_lines_with_and_without(cross_section: DataFrame, name: str) -> DataFrame:
    """Regress GDP on population with and without the named country."""
    model_name = "without_" + re.sub(r"\W+", "_", name.lower())
    subset_filters = {"all": lit(True), model_name: col("country_name") != name}
    return regression.fit_subsets(
        cross_section.where("is_country"), "population", "gdp", subset_filters
    ).select(
        "model",
        "n",
        "slope",
        "intercept",
        regression.predict(BILLION).alias("gdp_at_billion"),
    )


def build_prediction_grid(lines: DataFrame) -> DataFrame:
    """Evaluate each regression line over the population grid for plotting."""
    grid_df = regression.predict_grid(lines, **GRID).select(
        "model", "point", "x", "predicted"
    )
    return grid_df.withColumnsRenamed({"x": "population", "predicted": "predicted_gdp"})


def ols_refit_excluding(
    spark: SparkSession,
    source: Source,
    country: str = RICHEST_GIANT,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Return one year's OLS coefficients, fitted with and without ``country``."""
    return fit_lines_with_and_without(year_cross_section(spark, source, year), country)


def ols_predict_grid(
    spark: SparkSession,
    source: Source,
    country: str = RICHEST_GIANT,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Predict GDP at evenly spaced populations with both models from :func:`ols_refit_excluding`."""
    return build_prediction_grid(ols_refit_excluding(spark, source, country, year))


def ols_leave_one_out(
    spark: SparkSession, source: Source, year: int = STUDY_YEAR
) -> DataFrame:
    """Compute leave-one-out OLS fits to measure each country's influence on one year's regression."""
    countries_df = materialize_cross_section(spark, source, year).where("is_country")
    return regression.leave_one_out(countries_df, "population", "gdp").select(
        "country_name",
        "slope",
        "intercept",
        regression.predict(BILLION).alias("gdp_at_billion"),
    )


def ols_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a separate OLS regression for each year of the panel."""
    fits_df = regression.fit_lines(
        indicator_panel(spark, source), "population", "vvp", ["year"]
    )
    return fits_df.where(col("n") > 0)


def ols_residual_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return countries whose OLS residual is outside the Tukey fences of that year's residuals."""
    points_df = _materialize_panel_points(spark, source)
    fits_df = materialize_summary(
        regression.fit_lines_with_rmse(points_df, "population", "vvp", ["year"]),
        "lines",
    )
    joined_df = join_group_aggregates(points_df, fits_df, ["year"]).where(
        col("scatter").isNotNull()
    )
    predicted = regression.predict(col("population"))
    residuals_df = joined_df.select(
        "gdp_row",
        "countryname",
        "year",
        "vvp",
        predicted.alias("predicted"),
        (col("vvp") - predicted).alias("off"),
    )
    side = when(col("off") > col("upper_fence"), "high").otherwise("low")
    return tukey_outliers(residuals_df, "off", ["year"]).select(
        *residuals_df.columns[:-1], side.alias("side")
    )


def ols_trimmed_refit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a robust regression per year by dropping points with large residuals and refitting, up to five times."""
    fits_df = regression.fit_trimmed_lines(
        _materialize_panel_points(spark, source), "population", "vvp", ["year"]
    )
    return fits_df.withColumnRenamed("trims", "rounds")


def gdp_multi_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Regress log GDP on log population, rural share and electricity access, pooling all countries and years."""
    long_df = panel_series(open_inputs(spark, source), SHARE_INDICATORS).to_long()
    # The log of a non-positive value is null, so those rows are excluded from the fit.
    features_df = long_df.withColumns(
        {"log_gdp": ln("vvp"), "log_population": ln("population")}
    )
    return regression.fit_multiple_regression(
        features_df, ["log_population", *SHARE_INDICATORS], "log_gdp"
    )


def _materialize_panel_points(spark: SparkSession, source: Source) -> DataFrame:
    panel = panel_series(open_inputs(spark, source)).transform(materialize, "panel")
    return panel.to_long().dropna(subset=list(panel.measures))
