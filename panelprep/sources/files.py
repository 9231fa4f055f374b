"""Readers for CSV and JSON files that form a single table. For one table per file, see ``downloads``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    every,
    explode,
    from_json,
    inline,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from panelprep.functions.columns import column, quoted
from panelprep.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN
from panelprep.sources.csv_records import read_records

# Maps the fields of an iso_3166-1.json entry to the country registry's column names.
ISO_3166_FIELD_MAP = {
    "alpha_3": "country_code",
    "alpha_2": "short_code",
    "numeric": "numeric_code",
    "name": "short_name",
    "official_name": "official_name",
    "common_name": "common_name",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_types: bool = False,
    multi_line: bool = True,
    null_tokens: Sequence[str] = (),
    position: str | None = None,
    lazy: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read CSV files using each file's own header, splitting large files across tasks; see ``read_records``.

    Without a schema every column is a string, unless ``infer_types`` detects that it is entirely numeric. The read
    fails if a header doesn't match the given schema. Empty fields and ``null_tokens`` become null, quoted or not.
    ``position`` names a leading column with a 0-based record index in file order; an existing column of that name is
    kept instead. ``lazy`` defers parsing until an action runs, instead of materializing the records now. If
    ``columns`` is set, the files' other columns are neither materialized nor returned.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    selected_columns = (
        [position, *columns] if position and columns is not None else columns
    )
    records_df, names = read_records(
        spark, path, multi_line, schema and schema.names, lazy, selected_columns
    )
    index_columns = (
        [F.col("position").alias(position)]
        if position and position not in names
        else []
    )
    data_columns = (
        column(source).alias(name)
        for source, name in zip(records_df.columns[1:], names)
    )
    df = replace_null_tokens(
        records_df.select(*index_columns, *data_columns), null_tokens
    )
    if schema:
        return df.withColumns(
            {name: column(name).try_cast(schema[name].dataType) for name in names}
        )
    return _cast_numeric_columns(df, names) if infer_types else df


def replace_null_tokens(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Replace string values that exactly match one of ``tokens`` with null."""
    tokens = [tokens] if isinstance(tokens, str) else list(tokens)
    string_columns = [name for name, dtype in df.dtypes if dtype == "string" and tokens]
    return df.withColumns(
        {
            name: when(~column(name).isin(tokens), column(name))
            for name in string_columns
        }
    )


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    lines: bool = False,
) -> DataFrame:
    """Read JSON records from one array per file or, if ``lines`` is true, from JSON Lines, which is splittable.

    Without a schema all primitive values are read as strings. Malformed input fails the read.
    """
    reader = spark.read.options(
        multiLine=not lines, primitivesAsString=True, mode="FAILFAST"
    )
    return reader.json(path, schema)


def read_json_mapping(
    spark: SparkSession, path: str, names: Sequence[str] = ("key", "value")
) -> DataFrame:
    """Read a single JSON object of strings as one row per key-value pair. Keys are preserved exactly."""
    mapping = from_json("value", "map<string,string>", {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(explode(mapping).alias(*names))


def read_json_list(
    spark: SparkSession, path: str, field_name: str, output_col: str = "value"
) -> DataFrame:
    """Read the string array in one field of a JSON object as one row per element."""
    document_df = read_json(spark, path, f"{quoted(field_name)} array<string>")
    elements = coalesce(
        column(field_name), raise_error(f"{path} has no list named {field_name!r}")
    )
    return document_df.select(explode(elements).alias(output_col))


def read_iso_3166(spark: SparkSession, path: str) -> DataFrame:
    """Read the country registry from ``iso_3166-1.json``, as published by the iso-codes project."""
    entry_ddl = ", ".join(f"{name}: string" for name in ISO_3166_FIELD_MAP)
    entries_df = read_json(spark, path, f"`3166-1` array<struct<{entry_ddl}>>").select(
        inline(column("3166-1"))
    )
    return entries_df.withColumnsRenamed(ISO_3166_FIELD_MAP)


def _cast_numeric_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast all-integer columns to bigint and other all-numeric columns to double."""

    def infer_type(col: Column) -> Column:
        return when(every(col.rlike(INTEGER_PATTERN)), "bigint").when(
            every(col.rlike(NUMBER_PATTERN)), "double"
        )

    inferred_types = df.agg(*(infer_type(column(name)) for name in names)).first()
    return df.withColumns(
        {
            name: column(name).cast(dtype)
            for name, dtype in zip(names, inferred_types)
            if dtype
        }
    )
