"""Parse, clean, stage and encode project records for analysis and modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from panelprep.functions.columns import quote_identifiers
from panelprep.functions.dates import (
    date_features,
    parse_timestamp,
    parse_year,
    year_label,
)
from panelprep.functions.numbers import parse_amount
from panelprep.functions.text import clean_sector, first_token
from panelprep.operators import encode
from panelprep.operators.dedup import first_per_key
from panelprep.operators.profile import drop_sparse_columns, null_profile
from panelprep.plans.countries import (
    CountryLookups,
    country_name,
    with_resolved_country,
)
from panelprep.sinks.files import write_csv, write_json
from panelprep.sources.inputs import Inputs, Source, open_inputs
from panelprep.sources.schemas import PROJECT_FIELDS, ROW_NO
from panelprep.workspace import materialize, new_folder, materialize_summary

CLEAN_COLUMNS = (
    "id",
    "countryname",
    "sector1",
    "countrycode",
    "totalamt",
    "year",
    "year_close",
    "target",
)


def data_columns(table: DataFrame) -> list[str]:
    """Return an input table's column names, excluding the row number."""
    return [name for name in table.columns if name != ROW_NO]


def label_records(records: DataFrame, position: str) -> DataFrame:
    """Clean the columns that need no lookup and add ``target``: 1 for any valid closing date, even a future one.

    Null strings are filled with ``''`` first, so a null sector becomes ``''`` and the "no sector" marker becomes null.
    """
    cleaned_df = records.fillna("", ["id", "totalamt", "sector1"]).select(
        position,
        "id",
        country_name(),
        clean_sector("sector1").alias("sector1"),
        "totalamt",
        year_label("boardapprovaldate").alias("year"),
        year_label("closingdate").alias("year_close"),
    )
    return cleaned_df.withColumn("target", (col("year_close") != "").cast("int"))


def clean_records(
    records: DataFrame, position: str, lookups: CountryLookups
) -> DataFrame:
    """Clean and label project or change records, dropping unresolved country names and country groups."""
    cleaned_df = lookups.apply(
        CountryLookups.real_countries, label_records(records, position)
    )
    return cleaned_df.select(position, *CLEAN_COLUMNS)


def resolved_projects(inputs: Inputs, *names: str) -> DataFrame:
    """Return ``countryname``, ``countrycode`` and the given :func:`typed_projects` columns for staged records."""
    typed_df = _parse_project_columns(inputs["projects"]).select(
        col("country").alias("countryname"), *names
    )
    return with_resolved_country(typed_df, inputs)


def clean_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Return project records for individual countries, with a standard country code, years and the closed label."""
    inputs = open_inputs(spark, source)
    return clean_records(inputs["projects"], ROW_NO, CountryLookups.of(inputs))


def typed_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the country, dates, amounts and sector of every record. Malformed values become null."""
    return _parse_project_columns(open_inputs(spark, source)["projects"])


def dedup_keep_first(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate by project id, keeping the first record intact. ``copies`` is the id's original record count."""
    records = open_inputs(spark, source)["projects"].select(ROW_NO, *PROJECT_FIELDS)
    return first_per_key(records, ["id"], [ROW_NO], copies=count("*"))


def prune_sparse_columns(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Drop columns that are more than 20% null, write the export as CSV and return the null profile."""
    projects = open_inputs(spark, source)["projects"]
    profile_df = materialize_summary(
        null_profile(projects, data_columns(projects)), "null-profile"
    )
    output = output or new_folder(spark, "pruned-projects")
    write_csv(
        drop_sparse_columns(projects, profile_df), output, compression=compression
    )
    return profile_df


def stage_projects(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write the records with a resolved country as CSV, adding date features and dropping sparse columns.

    Returns the identifier and derived columns of the written rows.
    """
    inputs = open_inputs(spark, source)
    projects = inputs["projects"]
    dense_columns = drop_sparse_columns(
        projects, null_profile(projects, data_columns(projects))
    ).columns
    staged_df = materialize(_staged(inputs, dense_columns), "staged")
    derived_columns = staged_df.columns[1:]
    output = output or new_folder(spark, "staged-projects")
    write_csv(
        staged_df.select("_raw.*", *derived_columns), output, compression=compression
    )
    return staged_df.select(f"_raw.{ROW_NO}", "_raw.id", *derived_columns)


def sector_feature_matrix(
    spark: SparkSession,
    source: Source,
    as_columns: bool = False,
    output: str | None = None,
    max_columns: int | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Build a feature matrix from each staged record's amount, year and one-hot encoded sector.

    The encoding is stored in ``dummies`` as an array, or as a sparse vector if ``sparse`` is set. ``as_columns`` adds
    one 0/1 column per sector instead, with no limit unless ``max_columns`` is set. The sector-to-index mapping is
    written to ``output`` as JSON so that model weights can be interpreted and new rows encoded.
    """
    features_df = resolved_projects(
        open_inputs(spark, source), ROW_NO, "amount", "year", "sector"
    )
    features_df = materialize(
        features_df.select(ROW_NO, col("amount").alias("totalamt"), "year", "sector"),
        "model-rows",
    )
    category_index = encode.build_category_index(features_df, "sector")
    write_json(category_index, output or new_folder(spark, "sector-categories"))
    if as_columns:
        return encode.with_dummy_columns(
            features_df, "sector", category_index, max_columns
        )
    return (encode.with_dummy_vector if sparse else encode.with_dummy_array)(
        features_df, "sector", category_index
    )


def _parse_project_columns(projects: DataFrame) -> DataFrame:
    return projects.select(
        ROW_NO,
        first_token("countryname").alias("country"),
        parse_timestamp("boardapprovaldate").alias("approved_at"),
        parse_timestamp("closingdate").alias("closed_at"),
        parse_year("boardapprovaldate").alias("year"),
        parse_amount("totalamt").alias("amount"),
        parse_amount("lendprojectcost").alias("cost"),
        clean_sector("sector1").alias("sector"),
    )


def _staged(inputs: Inputs, raw_columns: list[str]) -> DataFrame:
    date_columns = {
        **date_features("boardapprovaldate", "approval"),
        **date_features("closingdate", "closing"),
    }
    raw_struct = struct(
        *quote_identifiers(dict.fromkeys([ROW_NO, "id", *raw_columns]))
    ).alias("_raw")
    records = inputs["projects"].select(
        raw_struct,
        country_name(),
        *(expr.alias(name) for name, expr in date_columns.items()),
    )
    return with_resolved_country(records, inputs).select(
        "_raw",
        col("countryname").alias("official_country_name"),
        col("countrycode").alias("country_code"),
        *date_columns,
    )
