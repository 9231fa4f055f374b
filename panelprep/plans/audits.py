"""Data quality checks on the inputs: malformed values, duplicate keys and records that the load will drop."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    unhex,
    when,
)

from panelprep.functions.columns import quote_identifiers, column
from panelprep.functions.dates import parse_date, parse_year
from panelprep.functions.numbers import parse_amount, parse_number
from panelprep.operators.reshape import pack_year_columns, find_year_columns
from panelprep.plans.countries import CountryLookups, country_name
from panelprep.plans.indicators import panel_series
from panelprep.plans.profiles import AMOUNT_COLUMNS
from panelprep.plans.projects import data_columns
from panelprep.sources.inputs import Inputs, Source, open_inputs, population_tables
from panelprep.sources.schemas import (
    CHANGE_NO,
    INDICATOR_KEY,
    POPULATION_SHARDS,
    ROW_NO,
)

DATE_COLUMNS = ("boardapprovaldate", "closingdate")
SHARD_LETTERS = dict(zip("abc", POPULATION_SHARDS))


class MalformedInputError(ValueError):
    """Raised in strict mode when the input contains values that cannot be parsed."""


def malformed_values(
    spark: SparkSession, source: Source, strict: bool = False, updates: bool = False
) -> DataFrame:
    """Return the non-empty date, amount and population values that fail to parse and would be treated as null.

    With ``strict``, raises :class:`MalformedInputError` if any are found. With ``updates``, checks
    ``project_updates`` instead of ``projects`` and reports their ``change_no`` as ``row_no``.
    """
    inputs = open_inputs(spark, source)
    project_table = "project_updates" if updates else "projects"
    checks = [
        (project_table, DATE_COLUMNS, parse_date),
        (project_table, AMOUNT_COLUMNS, parse_amount),
    ]
    checks += [
        (shard, find_year_columns(inputs[shard]).values(), parse_number)
        for shard in population_tables(inputs)
    ]

    malformed_dfs = []
    for table, columns, parse in checks:
        string_columns = [
            name
            for name, dtype in inputs[table].dtypes
            if name in columns and dtype == "string"
        ]
        if string_columns:
            df = (
                inputs[table].withColumnRenamed(CHANGE_NO, ROW_NO)
                if table == "project_updates"
                else inputs[table]
            )
            unpivoted = df.unpivot(
                ROW_NO, quote_identifiers(string_columns), "column_name", "raw_value"
            )
            malformed = unpivoted.where(
                (col("raw_value") != "") & parse("raw_value").isNull()
            )
            malformed_dfs.append(malformed.select(lit(table).alias("table_name"), "*"))
    all_malformed = reduce(DataFrame.unionByName, malformed_dfs)

    if strict and (example := all_malformed.first()):
        raise MalformedInputError(
            f"{example.table_name}.{example.column_name} holds {example.raw_value!r} in row {example.row_no};"
            " the report malformed_values lists all such values"
        )
    return all_malformed


def duplicate_project_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate project ids, their number of distinct versions, and whether their closed labels conflict."""
    projects = open_inputs(spark, source)["projects"].where(col("id").isNotNull())
    # Hash each record to avoid shuffling long strings. Including the lengths makes field boundaries unambiguous.
    fields = [column(name).cast("string") for name in data_columns(projects)]
    lengths = [coalesce(octet_length(field), lit(-1)) for field in fields]
    row_hash = unhex(sha2(concat_ws(" ", *lengths, *fields), 256))
    is_closed = parse_date("closingdate").isNotNull()
    versions = projects.groupBy("id", row_hash, is_closed.alias("is_closed")).agg(
        count("*").alias("copies"),
        F.min(ROW_NO).alias("first_row_no"),
        F.max(ROW_NO).alias("last_row_no"),
    )
    id_stats = versions.groupBy("id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first_row_no").alias("first_row_no"),
        F.max("last_row_no").alias("last_row_no"),
        (F.min("is_closed") != F.max("is_closed")).alias("label_conflict"),
    )
    return id_stats.where(col("copies") > 1)


def count_shard_keys(inputs: Inputs) -> DataFrame:
    """Count rows (``rows_*``) and non-null values (``known_*``) per population key in shards a (oldest), b and c.

    ``stitched_rows`` and ``stitched_known`` are the counts that the join ``a left (b left c)`` would produce without
    deduplication. They are derived from the per-shard counts, without running the join.
    """
    tagged_dfs = []
    for letter, shard in SHARD_LETTERS.items():
        packed = pack_year_columns(inputs[shard], INDICATOR_KEY, "cells").frame
        non_null_count = size(array_compact("cells")).alias("known")
        tagged_dfs.append(
            packed.select(*INDICATOR_KEY, lit(letter).alias("shard"), non_null_count)
        )

    def sum_by_shard(prefix: str, value: Column) -> list[Column]:
        return [
            F.sum(when(col("shard") == x, value).otherwise(0)).alias(f"{prefix}_{x}")
            for x in SHARD_LETTERS
        ]

    grouped = reduce(DataFrame.unionByName, tagged_dfs).groupBy(*INDICATOR_KEY)
    counts = grouped.agg(
        *sum_by_shard("rows", lit(1)), *sum_by_shard("known", col("known"))
    )
    rows_a, rows_b, rows_c = (col(f"rows_{letter}") for letter in SHARD_LETTERS)
    c_fanout = greatest(rows_c, lit(1))
    bc_fanout = greatest(rows_b * c_fanout, lit(1))
    bc_non_null_count = col("known_b") * c_fanout + col("known_c") * rows_b
    return counts.withColumns(
        {
            "stitched_rows": rows_a * bc_fanout,
            "stitched_known": col("known_a") * bc_fanout + rows_a * bc_non_null_count,
        }
    )


def shard_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report population keys missing or duplicated in a shard, and whether the shard join drops any of their rows."""
    rows_a, rows_b, rows_c = (col(f"rows_{letter}") for letter in SHARD_LETTERS)
    anomalies = count_shard_keys(open_inputs(spark, source)).where(
        (rows_a != 1) | (rows_b != 1) | (rows_c != 1)
    )
    loses_rows = (rows_a == 0) | ((rows_b == 0) & (rows_c > 0))
    return anomalies.select(
        *INDICATOR_KEY,
        rows_a,
        rows_b,
        rows_c,
        "stitched_rows",
        loses_rows.alias("loses_rows"),
    )


def join_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count records by country code and outcome: complete, or the reason they are dropped or lack indicators."""
    inputs = open_inputs(spark, source)
    panel = panel_series(inputs)
    year = col("year")
    year_problem = when(year.isNull(), "no_year").when(
        panel.position_of(year).isNull(), "year_out_of_range"
    )
    project_years = inputs["projects"].select(
        country_name(), parse_year("boardapprovaldate").alias("year")
    )
    name_counts = project_years.groupBy(
        "countryname", year_problem.alias("year_problem")
    ).count()
    problem = coalesce("drop_reason", "year_problem").alias("problem")
    grouped = (
        CountryLookups.of(inputs).classify(name_counts).groupBy("countrycode", problem)
    )

    # A filled series is either fully populated or all null, so checking the first element is enough.
    has_values = col("vvp")[0].isNotNull() & col("population")[0].isNotNull()
    panel_coverage = panel.frame.groupBy("countrycode").agg(
        F.max(has_values).alias("has_values")
    )
    match_status = when(col("has_values"), "complete").when(
        ~col("has_values"), "missing_value"
    )
    outcome = coalesce("problem", match_status, lit("not_in_panel"))
    return (
        grouped.agg(F.sum("count").alias("project_rows"))
        .join(panel_coverage, "countrycode", "left")
        .select("countrycode", outcome.alias("outcome"), "project_rows")
    )
