"""Read and parse downloaded files, represented as ``(file_id, file_name, file_text)`` rows.

Spark's built-in readers apply one header to all files. Here each file is parsed with its own header, and records
keep their position in the file, which determines precedence for duplicate keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_remove,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    forall,
    format_string,
    from_json,
    get,
    inline,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from panelprep.functions.columns import evaluate_once, quoted
from panelprep.functions.numbers import INTEGER_PATTERN, parse_number
from panelprep.functions.text import strip_prefix
from panelprep.operators.joins import with_join_hint
from panelprep.operators.ordering import with_row_index

NULL_TOKENS = ("", "NA")
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
YEAR_HEADER_PATTERN = r"\A[0-9]{4}\z"
# Matches one field and its trailing comma. Possessive quantifiers prevent a stack overflow on long fields.
CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
# Records are repartitioned in chunks of this size, so even a single large file is processed in parallel.
RECORDS_PER_CHUNK = 256
# Ordered from narrowest to widest; a column takes the widest type among its values.
COLUMN_TYPES = ("empty", "integer", "number", "text")


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of UTF-8 files, one row each. ``file_id`` is 1-based, ordered by modification time, then path."""
    files_df = spark.read.format("binaryFile").load(path)
    listing_df = with_row_index(
        files_df.select("path", "modificationTime"),
        ["modificationTime", "path"],
        "_index",
    )
    return files_df.join(
        with_join_hint(listing_df.select("path", "_index")), "path"
    ).select(
        (col("_index") + 1).alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("content").cast("string").alias("file_text"),
    )


def parse_csv_cells(files_df: DataFrame, id_cols: Mapping[str, str]) -> DataFrame:
    """Unpivot the ``.csv`` files to one row per record and year column: ``file_id, record_no, id_cols..., year, cell``.

    ``id_cols`` maps headers to output names. Values stay untrimmed strings; null tokens and missing fields become null.
    """
    header, fields = col("header"), col("fields")
    year_indices = array_compact(
        transform(header, lambda name, i: when(name.rlike(YEAR_HEADER_PATTERN), i))
    )
    id_indices = {
        f"_{name}_at": (array_position(header, source) - 1).cast("int")
        for source, name in id_cols.items()
    }
    chunks_df = _split_csv_chunks(files_df).withColumns(
        {"_year_places": year_indices, **id_indices}
    )
    records_df = _explode_csv_records(chunks_df).where(fields.isNotNull())
    keyed_df = records_df.withColumns(
        {name: _parse_field(get(fields, f"_{name}_at")) for name in id_cols.values()}
    )
    return keyed_df.withColumn("_at", explode("_year_places")).select(
        "file_id",
        "record_no",
        *id_cols.values(),
        get(header, "_at").alias("year"),
        _parse_field(get(fields, "_at")).alias("cell"),
    )


def infer_csv_column_types(files_df: DataFrame) -> DataFrame:
    """Return one row per column of each ``.csv`` file, with its type (inferred from all values) and numeric range."""
    columns_df = _explode_csv_records(_split_csv_chunks(files_df)).select(
        "*", posexplode("header").alias("position", "_title")
    )
    cells_df = columns_df.withColumn("_cell", _parse_field(get("fields", "position")))
    cell, number = col("_cell"), col("_number")
    type_rank = (
        when(cell.isNull(), COLUMN_TYPES.index("empty"))
        .when(number.isNull(), COLUMN_TYPES.index("text"))
        .when(cell.rlike(INTEGER_PATTERN), COLUMN_TYPES.index("integer"))
        .otherwise(COLUMN_TYPES.index("number"))
    )
    inferred_type = get(lit(list(COLUMN_TYPES)), F.max(type_rank))
    name = when(
        col("_title") == "", format_string("Unnamed: %d", "position")
    ).otherwise(col("_title"))
    return (
        cells_df.withColumn("_number", parse_number(cell))
        .groupBy("file_id", "position", "_title")
        .agg(
            name.alias("column_name"),
            inferred_type.alias("inferred_type"),
            count(cell).alias("filled"),
            when(inferred_type != "text", F.min(number)).alias("min_value"),
            when(inferred_type != "text", F.max(number)).alias("max_value"),
        )
        .drop("_title")
    )


def parse_json_cells(
    files_df: DataFrame, id_cols: Mapping[str, str], years: Sequence[int]
) -> DataFrame:
    """Unpivot the ``.json`` files to one row per record and year: ``file_id, record_no, id_cols..., year, value``.

    A file that isn't a single complete array of objects produces no rows; see :func:`unreadable_files`.
    """
    indexed_records = posexplode(
        _parse_json_records([*id_cols, *map(str, years)])
    ).alias("_index", "_record")
    chunk_id = floor(col("_index") / RECORDS_PER_CHUNK)
    records_df = (
        _filter_by_extension(files_df, ".json")
        .select("file_id", indexed_records)
        .repartition("file_id", chunk_id)
    )
    cell_structs = ", ".join(
        f"named_struct('year', '{year}', 'cell', _record.`{year}`)" for year in years
    )
    long_df = records_df.select(
        "file_id",
        (col("_index") + 1).alias("record_no"),
        *(col("_record")[source].alias(name) for source, name in id_cols.items()),
        inline(expr(f"array({cell_structs})")),
    )
    return long_df.withColumn("value", parse_number("cell")).drop("cell")


def unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return ``(file_id, file_name, problem)`` for each file that cannot be parsed as CSV or JSON records."""
    file_name = col("file_name")
    problem = (
        when(
            file_name.endswith(".json"),
            when(_parse_json_records(["any"]).isNull(), "not a JSON array of objects"),
        )
        .when(
            file_name.endswith(".csv"), when(size(_non_empty_lines()) == 0, "no header")
        )
        .otherwise("unknown extension")
    )
    return files_df.select("file_id", file_name, problem.alias("problem")).where(
        col("problem").isNotNull()
    )


def _filter_by_extension(files_df: DataFrame, extension: str) -> DataFrame:
    return files_df.where(col("file_name").endswith(extension))


def _non_empty_lines() -> Column:
    """Split ``file_text`` into an array of non-empty lines."""
    text = replace(strip_prefix("file_text", BYTE_ORDER_MARK), lit("\r\n"), lit("\n"))
    return array_remove(split(text, "\n"), "")


def _split_csv_chunks(files_df: DataFrame) -> DataFrame:
    """Split CSV files into chunks of data ``lines`` with their ``header``. A header-only file gives one empty chunk."""
    lines_df = _filter_by_extension(files_df, ".csv").select(
        "file_id", _non_empty_lines().alias("_all")
    )
    lines = col("_all")
    chunk_starts = when(
        size(lines) > 0, sequence(lit(1), size(lines), lit(RECORDS_PER_CHUNK))
    )
    chunks_df = lines_df.withColumn("first_record_no", explode(chunk_starts)).select(
        "file_id",
        "first_record_no",
        get(lines, 0).alias("header"),
        F.slice(lines, col("first_record_no") + 1, RECORDS_PER_CHUNK).alias("lines"),
    )
    repartitioned_df = chunks_df.repartition("file_id", "first_record_no")
    return repartitioned_df.withColumn(
        "header", transform(_split_raw_fields(col("header")), _unquote)
    )


def _explode_csv_records(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks to one row per line with ``record_no`` and still-quoted ``fields``, both null for empty chunks."""
    lines_df = chunks_df.select(
        "*", posexplode_outer("lines").alias("_offset", "_line")
    ).drop("lines")
    return lines_df.withColumns(
        {
            "record_no": col("first_record_no") + col("_offset"),
            "fields": _split_raw_fields(col("_line")),
        }
    )


def _split_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(CSV_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _parse_field(field: Column) -> Column:
    null_variants = [
        variant for token in NULL_TOKENS for variant in (token, f'"{token}"')
    ]
    return when(~field.isin(null_variants), _unquote(field))


def _parse_json_records(field_names: Sequence[str]) -> Column:
    """Parse ``file_text`` into records with the given string fields; return null unless it is an array of objects."""
    # from_json accepts a bare object and ignores anything after the first value. Wrapping the text in an envelope
    # makes both cases errors.
    envelope = concat(
        lit('{"documents": ['), col("file_text"), lit('], "complete": true}')
    )
    record_ddl = ", ".join(f"{quoted(name)}: string" for name in field_names)
    parsed = from_json(
        envelope,
        f"documents array<array<struct<{record_ddl}>>>, complete boolean, error string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "error",
        },
    )

    def extract_if_valid(result: Column) -> Column:
        records = get(result["documents"], 0)
        is_well_formed = (
            result["complete"]
            & result["error"].isNull()
            & (size(result["documents"]) == 1)
        )
        return when(
            is_well_formed & forall(records, lambda record: record.isNotNull()), records
        )

    return evaluate_once(parsed, extract_if_valid)
