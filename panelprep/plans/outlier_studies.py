"""Quartile statistics and outlier detection for countries and project amounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, when

from panelprep.operators import outliers
from panelprep.operators.joins import join_group_aggregates
from panelprep.operators.quantiles import approx_quantiles, quantiles
from panelprep.plans.indicators import (
    STUDY_YEAR,
    panel_series,
    tidy_indicator,
    year_cross_section,
)
from panelprep.plans.projects import typed_projects
from panelprep.sources.inputs import Source, open_inputs
from panelprep.sources.schemas import ROW_NO
from panelprep.workspace import create_local_dataframe, materialize, materialize_summary

MEASURES = ("population", "gdp")
SCOPES = ("all", "countries")
GIANTS = ("Kelthavia", "Orrimandy", "Vasthune")
# Outlier threshold, in standard deviations from the mean.
FAR_FROM_MEAN = 3.0


def unpivot_by_scope(cross_section: DataFrame) -> DataFrame:
    """Unpivot to one row per name, measure and scope. ``all`` includes country groups; ``countries`` excludes them."""
    scopes = when(col("is_country"), lit(list(SCOPES))).otherwise(lit(["all"]))
    scoped_df = cross_section.withColumn("scope", explode(scopes))
    return scoped_df.unpivot(
        ["scope", "country_name"], list(MEASURES), "measure", "value"
    )


def find_tukey_outliers(cross_section: DataFrame) -> DataFrame:
    """Find population outliers with and without country groups, and GDP outliers without them."""
    long_df = unpivot_by_scope(cross_section).where(
        (col("scope") == "countries") | (col("measure") == "population")
    )
    outliers_df = outliers.tukey_outliers(long_df, "value", ["scope", "measure"])
    return outliers_df.select(
        "scope", "measure", "country_name", "value", "lower_fence", "upper_fence"
    )


def compute_box_plots(cross_section: DataFrame) -> DataFrame:
    """Compute box plot statistics for each scope and measure, including combinations with no values."""
    group_keys = [(scope, measure) for scope in SCOPES for measure in MEASURES]
    groups_df = create_local_dataframe(
        cross_section.sparkSession, group_keys, "scope string, measure string"
    )
    stats_df = outliers.compute_box_plot_stats(
        unpivot_by_scope(cross_section), "value", ["scope", "measure"]
    )
    return groups_df.join(stats_df, ["scope", "measure"], "left").fillna(
        0, ["n", "outliers"]
    )


def find_outlier_countries(cross_section: DataFrame) -> DataFrame:
    """Find countries outside either measure's Tukey fences. ``only_in`` names the measure, or is null for both."""
    flag_columns = {measure: f"in_{measure}" for measure in MEASURES}
    flagged_df = outliers.with_outlier_flags(
        cross_section.where("is_country"), flag_columns
    )
    is_population_outlier = col("in_population")
    is_gdp_outlier = col("in_gdp")
    only_in = when(~is_gdp_outlier, "population").when(~is_population_outlier, "gdp")
    return flagged_df.where(is_population_outlier | is_gdp_outlier).select(
        "country_name", only_in.alias("only_in"), *MEASURES
    )


def exclude_countries(cross_section: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return population and GDP for all countries except those in ``names``."""
    filtered_df = cross_section.where(
        col("is_country") & ~col("country_name").isin(*names)
    )
    return filtered_df.select("country_name", *MEASURES)


def materialize_cross_section(
    spark: SparkSession, source: Source, year: int
) -> DataFrame:
    """Materialize the year's cross-section to avoid recomputing it in multi-pass analyses."""
    return materialize(year_cross_section(spark, source, year), "cross-section")


def tukey_outliers(
    spark: SparkSession, source: Source, year: int = STUDY_YEAR
) -> DataFrame:
    """Return one year's population outliers with and without country groups, and GDP outliers without them."""
    return find_tukey_outliers(materialize_cross_section(spark, source, year))


def box_summary(
    spark: SparkSession, source: Source, year: int = STUDY_YEAR
) -> DataFrame:
    """Return one year's box plot statistics for population and GDP, with and without country groups."""
    return compute_box_plots(materialize_cross_section(spark, source, year))


def outliers_intersect(
    spark: SparkSession, source: Source, year: int = STUDY_YEAR
) -> DataFrame:
    """Return countries that are outliers in both population and GDP. These are large rather than anomalous."""
    outliers_df = find_outlier_countries(materialize_cross_section(spark, source, year))
    return outliers_df.where(col("only_in").isNull()).drop("only_in")


def outliers_except(
    spark: SparkSession, source: Source, year: int = STUDY_YEAR
) -> DataFrame:
    """Return countries that are outliers in either population or GDP, but not both."""
    return find_outlier_countries(materialize_cross_section(spark, source, year)).where(
        col("only_in").isNotNull()
    )


def cross_section_without_giants(
    spark: SparkSession,
    source: Source,
    names: Sequence[str] = GIANTS,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Return GDP vs. population scatter plot data, excluding ``names`` (the largest countries by default)."""
    return exclude_countries(year_cross_section(spark, source, year), names)


def bivariate_outliers(
    spark: SparkSession, source: Source, year: int = STUDY_YEAR
) -> DataFrame:
    """Compute each country's Mahalanobis distance over population and GDP, and flag outliers."""
    countries_df = (
        materialize_cross_section(spark, source, year).where("is_country").dropna()
    )
    scored_df = outliers.with_mahalanobis_distance(countries_df, *MEASURES)
    is_outlier = coalesce(col("distance") > FAR_FROM_MEAN, lit(False))
    return scored_df.select("country_name", "distance", is_outlier.alias("is_outlier"))


def yearly_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Count each country's outlier years for GDP, population and both, and report its first and last outlier year."""
    panel = panel_series(open_inputs(spark, source)).transform(materialize, "panel")
    long_df = panel.to_long()
    flagged_df = outliers.with_outlier_flags(
        long_df, {"vvp": "in_gdp", "population": "in_population"}, ["year"]
    )
    is_gdp_outlier = col("in_gdp")
    is_population_outlier = col("in_population")
    year = col("year").cast("int")
    return (
        flagged_df.where(is_gdp_outlier | is_population_outlier)
        .groupBy("gdp_row", "countryname", "countrycode")
        .agg(
            count_if(is_gdp_outlier).cast("int").alias("gdp_years"),
            count_if(is_population_outlier).cast("int").alias("population_years"),
            count_if(is_gdp_outlier & is_population_outlier)
            .cast("int")
            .alias("both_years"),
            F.min(year).cast("string").alias("first_year"),
            F.max(year).cast("string").alias("last_year"),
        )
    )


def approx_yearly_fences(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly Tukey fences for GDP from approximate quartiles, with an exact count of values outside them."""
    gdp_df = tidy_indicator(spark, source).select("year", "vvp")
    # Sketch merge order is nondeterministic, so materialize the fences before counting outliers against them.
    quartiles_df = approx_quantiles(gdp_df, "vvp", ["year"], outliers.OUTER_QUARTILES)
    fences_df = materialize_summary(outliers.with_fences(quartiles_df), "fences")
    joined_df = join_group_aggregates(gdp_df, fences_df, ["year"]).where(col("n") > 0)
    return joined_df.groupBy(*fences_df.columns).agg(
        count_if(outliers.is_outside_fences("vvp")).alias("outliers")
    )


def amount_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact quartiles and the interquartile range for project amounts and for costs."""
    measures = ["amount", "cost"]
    long_df = typed_projects(spark, source).unpivot([], measures, "measure", "value")
    counts_df = materialize(
        long_df.groupBy("measure", "value").count(), "amount-counts"
    )
    quartiles_df = quantiles(
        counts_df, "value", ["measure"], weight="count"
    ).withColumn("iqr", col("q3") - col("q1"))
    measures_df = create_local_dataframe(
        spark, [(measure,) for measure in measures], "measure string"
    )
    return measures_df.join(quartiles_df, "measure", "left").fillna(0, ["n"])


def approx_sector_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate amount quartiles per sector in a single pass."""
    return approx_quantiles(typed_projects(spark, source), "amount", ["sector"])


def sector_amount_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return records whose amount is outside their sector's Tukey fences."""
    amounts_df = materialize(
        typed_projects(spark, source).select(ROW_NO, "sector", "amount"), "amounts"
    )
    return outliers.tukey_outliers(amounts_df, "amount", ["sector"])


def tukey_trim_until_stable(spark: SparkSession, source: Source) -> DataFrame:
    """Iteratively remove outliers per sector until none remain, and count the remaining amounts."""
    summary_df = outliers.trim_until_stable(
        typed_projects(spark, source), "amount", ["sector"]
    )
    return summary_df.withColumnRenamed("trims", "rounds")


def zscore_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return records whose amount is more than three standard deviations from the mean for their approval year."""
    amounts_df = materialize(
        typed_projects(spark, source).select(ROW_NO, "year", "amount"), "amounts"
    ).dropna()
    return outliers.with_z_score(amounts_df, "amount", ["year"]).where(
        F.abs("z") > FAR_FROM_MEAN
    )
