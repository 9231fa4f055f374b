"""Parsing, type inference and loading for downloaded CSV and JSON files of additional indicators."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelprep.functions.numbers import parse_number
from panelprep.sinks.catalog import Warehouse
from panelprep.sinks.files import write_json
from panelprep.sinks.layered import LayeredTable
from panelprep.sinks.table import TableLayout, UpsertTarget
from panelprep.sources import downloads
from panelprep.sources.inputs import Source, open_inputs
from panelprep.sources.schemas import INDICATOR_HEADERS, SHARD_YEARS
from panelprep.workspace import new_folder

log = logging.getLogger(__name__)

# Default year range (inclusive) to read from JSON files.
JSON_YEARS = (SHARD_YEARS[0][0], SHARD_YEARS[0][-1])
INDICATOR_VALUES = TableLayout(
    "indicator_code string, country_code string, year string, value double, file_id bigint",
    key=("indicator_code", "country_code", "year"),
    version="file_id",
)


def csv_scan_strings(spark: SparkSession, source: Source) -> DataFrame:
    """Read every year cell of the CSV files as a string, using each file's own header."""
    return downloads.parse_csv_cells(
        open_inputs(spark, source)["indicator_files"], INDICATOR_HEADERS
    )


def csv_scan_inferred(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the column types of each CSV file and report the min and max of numeric columns."""
    return downloads.infer_csv_column_types(
        open_inputs(spark, source)["indicator_files"]
    )


def unreadable_indicator_files(spark: SparkSession, source: Source) -> DataFrame:
    """List the files that cannot be parsed and need to be downloaded again."""
    return downloads.unreadable_files(open_inputs(spark, source)["indicator_files"])


def json_records_scan(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    years: Sequence[int] = JSON_YEARS,
) -> DataFrame:
    """Read all values in the JSON files from ``years[0]`` to ``years[-1]``, inclusive.

    A JSON report of unreadable files is written to ``output``.
    """
    files = open_inputs(spark, source)["indicator_files"]
    _report_unreadable(files, output or new_folder(spark, "unreadable-files"))
    return downloads.parse_json_cells(
        files, INDICATOR_HEADERS, range(years[0], years[-1] + 1)
    ).drop("indicator_name")


def indicator_file_load(
    spark: SparkSession,
    source: Source,
    target: UpsertTarget | None = None,
    output: str | None = None,
    json_years: Sequence[int] = JSON_YEARS,
) -> DataFrame:
    """Upsert the non-null values from all files into a long-format table and return it.

    The latest file takes precedence across incoming and stored rows, so loads are idempotent and order-independent.
    A missing value never overwrites an existing one. A JSON report of unreadable files is written to ``output``.
    """
    inputs = open_inputs(spark, source)
    target = target or LayeredTable(Warehouse.scratch(spark), "indicator_values")
    target.create_if_absent(INDICATOR_VALUES)

    json_df = json_records_scan(spark, inputs, output, json_years)
    csv_df = (
        csv_scan_strings(spark, inputs)
        .withColumn("value", parse_number("cell"))
        .select(*json_df.columns)
    )
    has_valid_key = (col("indicator_code") != "") & (col("country_code") != "")
    valid_df = csv_df.unionByName(json_df).where(
        has_valid_key & col("value").isNotNull()
    )
    target.upsert(valid_df, INDICATOR_VALUES, order_by=["record_no"])
    return target.read()


def _report_unreadable(files: DataFrame, output: str) -> None:
    observation = Observation()
    write_json(
        downloads.unreadable_files(files).observe(
            observation, F.count("*").alias("files")
        ),
        output,
    )
    if count := observation.get["files"]:
        log.warning(
            "%d indicator files cannot be read; they are listed in %s", count, output
        )
