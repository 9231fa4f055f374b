"""Compare imputation methods for an indicator and measure how much data they impute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from panelprep.functions.series import fill_forward_backward, fill_mean
from panelprep.operators import impute
from panelprep.operators.joins import look_up, lookup_join, with_membership_flag
from panelprep.operators.ordering import with_row_index
from panelprep.operators.reshape import Series, pack_year_columns
from panelprep.plans.countries import country_groups
from panelprep.plans.indicators import (
    countries_gdp_series,
    indicator_series,
    first_row_per_country,
)
from panelprep.sources.inputs import Source, open_inputs
from panelprep.sources.schemas import COUNTRY_KEY, ROW_NO
from panelprep.workspace import materialize

CHARTED_COUNTRIES = ("Brumessa", "Orrimandy", "Vasthune")


def fill_forward(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill each country's electricity access and record the source year of each value."""
    access = indicator_series(open_inputs(spark, source), "electricity_wide", "value")
    return impute.carry_forward(access.transform(first_row_per_country))


def fill_backward_global(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill GDP within each country, then backward-fill across the whole table regardless of country.

    This reproduces data prepared with an ungrouped backward fill: ``filled_by = 'backward'`` marks values leaked
    from another country or a region. :func:`~panelprep.plans.indicators.tidy_indicator` has no such leakage.
    """
    inputs = open_inputs(spark, source)
    # Country groups supply fill values, so flag them while rows are still packed and drop them only after the fill.
    gdp = indicator_series(inputs, "gdp_wide", "vvp").transform(
        look_up,
        ["country_name"],
        [country_groups(inputs)],
        lambda df, groups_df: with_membership_flag(
            df, "country_name", groups_df, "is_group"
        ),
    )
    filled_df = impute.fill_backward_across_rows(
        gdp.transform(first_row_per_country), COUNTRY_KEY
    )
    return filled_df.where(~col("is_group")).select(
        ROW_NO, *COUNTRY_KEY, "year", "vvp", "filled_by"
    )


def imputation_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw, mean-imputed and forward/backward-filled GDP for every cell, imputing per country name."""
    return _compare_imputation_methods(open_inputs(spark, source)["gdp_wide"])


def chosen_country_fills(
    spark: SparkSession, source: Source, names: Sequence[str] = CHARTED_COUNTRIES
) -> DataFrame:
    """Return :func:`imputation_comparison` for ``names``, with each point's position in its chart series."""
    selected_df = open_inputs(spark, source)["gdp_wide"].where(
        col("country_name").isin(*names)
    )
    imputed_df = _impute_across_rows(
        pack_year_columns(selected_df, [ROW_NO, "country_name"], "gdp")
    )
    indexed_df = with_row_index(
        imputed_df, ["year", ROW_NO], "position", by=["country_name"]
    )
    return indexed_df.select(
        "country_name",
        col("position").cast("int"),
        ROW_NO,
        "year",
        "gdp",
        "gdp_filled",
        "gdp_ff_bf",
    )


def indicator_gap_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find the runs of consecutive missing years that need imputation in each country's GDP."""
    deduped_gdp = countries_gdp_series(open_inputs(spark, source)).transform(
        first_row_per_country
    )
    return impute.find_gap_runs(deduped_gdp).drop("country_code")


def imputation_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Compare mean imputation with forward/backward fill by leave-one-out validation on the observed GDP values."""
    return impute.backtest_fills(
        countries_gdp_series(open_inputs(spark, source)).transform(
            first_row_per_country
        )
    )


def _compare_imputation_methods(gdp_wide: DataFrame) -> DataFrame:
    # Most country names have a single row holding their whole series, so only duplicated names need a shuffle.
    name_counts_df = gdp_wide.groupBy("country_name").count()
    duplicates_df = materialize(
        name_counts_df.where(col("count") > 1).drop("count"), "repeated-names"
    )
    series = pack_year_columns(gdp_wide, [ROW_NO, "country_name"], "gdp")
    flagged = series.transform(
        lookup_join,
        duplicates_df.withColumn("_repeated", lit(True)),
        ["country_name"],
        "left",
    )
    single_row_series, multi_row_series = (
        flagged.transform(DataFrame.where, predicate("_repeated")).transform(
            DataFrame.drop, "_repeated"
        )
        for predicate in (isnull, isnotnull)
    )
    return _impute_within_rows(single_row_series).unionByName(
        _impute_across_rows(multi_row_series)
    )


def _impute_within_rows(gdp: Series) -> DataFrame:
    imputed_cols = {
        "gdp_filled": fill_mean("gdp"),
        "gdp_ff_bf": fill_forward_backward("gdp"),
    }
    return Series(
        gdp.frame.withColumns(imputed_cols), gdp.years, ("gdp", *imputed_cols)
    ).to_long()


def _impute_across_rows(gdp: Series) -> DataFrame:
    gap_filled_df = impute.fill_gaps(
        gdp.to_long(), "gdp", ["country_name"], ["year", ROW_NO], "gdp_ff_bf"
    )
    return impute.fill_mean(gap_filled_df, "gdp", ["country_name"], "gdp_filled")
