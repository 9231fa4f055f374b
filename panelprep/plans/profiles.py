"""Data profiling for the project export: previews, totals, distinct values and cardinalities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    zeroifnull,
)

from panelprep.functions.numbers import exact_sum, parse_amount
from panelprep.functions.text import clean_sector, is_blank
from panelprep.operators.ordering import take_first_rows, with_row_index
from panelprep.operators.profile import (
    approx_cardinality,
    cardinality,
    aggregate_per_column,
)
from panelprep.plans.countries import (
    country_name,
    with_name_codes,
    with_resolved_country,
)
from panelprep.plans.projects import clean_projects, data_columns
from panelprep.sources.inputs import Source, open_inputs
from panelprep.sources.schemas import ROW_NO

AMOUNT_COLUMNS = ("totalamt", "lendprojectcost")
CATEGORY_COLUMNS = (
    "project_name",
    "lendinginstr",
    "sector1",
    "sector",
    "mjsector",
    "theme1",
)
LARGE_AMOUNT = 1_000_000_000


def head_rows(spark: SparkSession, source: Source, rows: int = 5) -> DataFrame:
    """Preview the raw date and amount columns of the first ``rows`` records."""
    columns = (
        ROW_NO,
        "id",
        "boardapprovaldate",
        "board_approval_month",
        "closingdate",
        *AMOUNT_COLUMNS,
    )
    return take_first_rows(
        open_inputs(spark, source)["projects"].select(*columns), [ROW_NO], rows
    )


def amount_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each amount column's exact total and its counts of valid, blank and malformed values."""

    def build_aggregates(raw_amount: Column) -> dict[str, Column]:
        valid_count = count(parse_amount(raw_amount))
        blank_count = count_if(is_blank(raw_amount))
        return {
            "valid_rows": valid_count,
            "blank_rows": blank_count,
            "malformed_rows": count("*") - valid_count - blank_count,
            "total": exact_sum(parse_amount(raw_amount)),
        }

    return aggregate_per_column(
        open_inputs(spark, source)["projects"], AMOUNT_COLUMNS, build_aggregates
    ).drop("position")


def large_project_countries(
    spark: SparkSession, source: Source, above: int = LARGE_AMOUNT
) -> DataFrame:
    """Count the staged records with an amount strictly greater than ``above``, and their distinct countries."""
    inputs = open_inputs(spark, source)
    country_counts_df = (
        inputs["projects"]
        .where(parse_amount("totalamt") > above)
        .groupBy(country_name())
        .count()
    )
    return (
        with_name_codes(country_counts_df, inputs)
        .where(col("countrycode") != "")
        .agg(
            zeroifnull(F.sum("count")).alias("project_rows"),
            count("*").alias("country_names"),
            count_distinct("countrycode").alias("country_codes"),
        )
    )


def sector_vocabulary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct raw sector, including null, with its record count and its index in sorted order."""
    counts_df = (
        open_inputs(spark, source)["projects"]
        .groupBy("sector1")
        .agg(count("*").alias("project_rows"))
    )
    return with_row_index(counts_df, ["sector1"], "position")


def sector_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls and distinct values in the staged records' categorical columns and cleaned sector."""
    inputs = open_inputs(spark, source)
    staged_df = with_resolved_country(
        inputs["projects"].select(ROW_NO, country_name(), *CATEGORY_COLUMNS), inputs
    )
    cleaned_df = staged_df.withColumn("sector1_clean", clean_sector("sector1"))
    return cardinality(cleaned_df, [*CATEGORY_COLUMNS, "sector1_clean"])


def approx_column_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each column's cardinality to identify candidates for one-hot encoding."""
    projects = open_inputs(spark, source)["projects"]
    return approx_cardinality(projects, data_columns(projects))


def sector_closure_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the class balance of the closed label by cleaned sector and approval decade."""
    year = nullif("year", lit("")).cast("int")
    return (
        clean_projects(spark, source)
        .groupBy("sector1", (year - year % 10).alias("decade"))
        .agg(count("*").alias("project_rows"), F.sum("target").alias("closed"))
        .withColumn("closed_share", col("closed") / col("project_rows"))
    )
