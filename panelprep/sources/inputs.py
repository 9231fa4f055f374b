"""Load named job inputs from a folder or from the stores listed in a config file."""

import os
import tomllib
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextvars import copy_context
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    timestamp_add,
    unix_micros,
    url_decode,
)
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from panelprep.functions.columns import quote_identifiers, column
from panelprep.operators.joins import lookup_join
from panelprep.operators.ordering import with_row_index
from panelprep.operators.reshape import find_year_columns
from panelprep.sources import downloads, files
from panelprep.sources.csv_records import MalformedCsvError
from panelprep.sources.jdbc import Database
from panelprep.sources.schemas import (
    CHANGE_NO,
    INDICATOR_HEADERS,
    OPTIONAL_SCHEMAS,
    POPULATION_SHARDS,
    ROW_NO,
    SCHEMAS,
    UNSHARDED_POPULATION,
    YEARS,
    wide_schemas,
)
from panelprep.sources.sqlite import read_sqlite
from panelprep.workspace import resolve_hadoop_path, materialize

Inputs = Mapping[str, DataFrame]
Source = str | os.PathLike | Inputs

# Missing-value markers in record exports. Not applied to lookup tables, where "NA" may be a valid code.
EXPORT_NULL_TOKENS = ("NA",)
# Store config inferred from the extension of a file or subfolder; the first match takes precedence.
STORES_BY_EXTENSION = {
    "csv": {"kind": "csv"},
    "jsonl": {"kind": "json", "lines": True},
    "json": {"kind": "json"},
    "db": {"kind": "sqlite"},
    "sqlite": {"kind": "sqlite"},
}
STORES_BY_FILE_NAME = {
    "name_overrides.json": {"kind": "json_mapping"},
    "non_countries.json": {"kind": "json_list", "member": "non_countries"},
    "country_registry.json": {"kind": "iso_3166"},
    "indicator_files": {"kind": "downloads"},
}


class SourceError(RuntimeError):
    """Raised when an input is missing or cannot be opened."""


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Return the inputs, keyed by their names in ``SCHEMAS``. ``source`` is one of:

    - a folder containing each input as ``<name>.parquet``, or in another format :func:`discover_stores` supports;
    - a ``.toml`` file with the arguments of :class:`StoredInputs`, in which ``${VARIABLES}`` are expanded;
    - a mapping from names to DataFrames, which is returned unchanged.
    """
    if isinstance(source, Mapping):
        return source
    path = os.fspath(source)
    if not path.endswith(".toml"):
        return StoredInputs(spark, folder=path)
    with open(path, "rb") as file:
        return StoredInputs(spark, **_expand_env_vars(tomllib.load(file)))


def population_tables(inputs: Inputs) -> tuple[str, ...]:
    """Return the population input names: the unsharded table if present, otherwise the shards, oldest first."""
    return (
        (UNSHARDED_POPULATION,)
        if UNSHARDED_POPULATION in list(inputs)
        else POPULATION_SHARDS
    )


def discover_stores(spark: SparkSession, folder: str) -> dict[str, dict | None]:
    """Map each input found in ``folder`` to the store config inferred from its file name, or to None for Parquet."""
    fs, path = resolve_hadoop_path(spark, folder)
    entries = (
        {entry.getPath().getName() for entry in fs.listStatus(path)}
        if fs.exists(path)
        else ()
    )
    discovered = {}
    for name, schema in (SCHEMAS | OPTIONAL_SCHEMAS).items():
        candidates = {f"{name}.parquet": None} | {
            f"{name}.{ext}": store for ext, store in STORES_BY_EXTENSION.items()
        }
        candidates |= {
            entry: store
            for entry, store in STORES_BY_FILE_NAME.items()
            if entry.partition(".")[0] == name
        }
        if entry := next((entry for entry in candidates if entry in entries), None):
            is_export = entry.endswith(".csv") and schema.names[0] in (
                ROW_NO,
                CHANGE_NO,
            )
            options = {
                "path": f"{folder}/{entry}",
                "null_tokens": EXPORT_NULL_TOKENS if is_export else (),
            }
            discovered[name] = candidates[entry] and candidates[entry] | options
    return discovered


def _read_jdbc(
    spark: SparkSession, table: str, split_by: str | None = None, **connection: Any
) -> DataFrame:
    return Database(**connection).read(spark, table, split_by)


READERS: Mapping[str, Callable[..., DataFrame]] = {
    "parquet": lambda spark, path: spark.read.parquet(path),
    "csv": partial(files.read_csv, position=ROW_NO),
    "json": files.read_json,
    "json_mapping": lambda spark, path: files.read_json_mapping(
        spark, path, ("country_name", "country_code")
    ),
    "json_list": lambda spark, path, member: files.read_json_list(
        spark, path, member, "country_name"
    ),
    "iso_3166": files.read_iso_3166,
    "downloads": downloads.read_folder,
    "sqlite": read_sqlite,
    "jdbc": _read_jdbc,
    "catalog": lambda spark, table: spark.table(table),
}


class StoredInputs(Mapping[str, DataFrame]):
    """Mapping of inputs that are opened lazily, so a job only requires the ones it reads.

    ``stores`` configures each input with a ``kind`` (a key of ``READERS``) and that reader's arguments. Any store
    may also set ``null_tokens``, the strings to treat as null. All other inputs are read from ``folder``. Parquet
    tables there are read with their declared schemas, with indicator columns spanning the first through the last of
    ``years``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        stores: Mapping[str, Mapping] | None = None,
        years: Sequence[int] = YEARS,
    ) -> None:
        discovered = discover_stores(spark, folder) if folder else {}
        self._spark, self._folder = spark, folder
        self._stores = {
            name: store for name, store in discovered.items() if store
        } | dict(stores or {})
        self._schemas = (
            SCHEMAS | OPTIONAL_SCHEMAS | wide_schemas(range(years[0], years[-1] + 1))
        )
        self._names = list((SCHEMAS if folder else {}) | discovered | self._stores)
        self._opened: dict[str, DataFrame] = {}
        # Capture the current scope so that data materialized by a reader outlives the job that first opens the input.
        self._scope = copy_context()
        for name, store in self._stores.items():
            if name not in self._schemas:
                raise SourceError(
                    f"Unknown input {name!r}; the inputs are {', '.join(self._schemas)}"
                )
            if store.get("kind") not in READERS:
                raise SourceError(
                    f"Input {name!r} needs a kind out of {', '.join(READERS)}"
                )

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            schema = self._schemas[name]
            try:
                self._opened[name] = self._scope.copy().run(self._open, name, schema)
            except (
                PySparkException,
                Py4JJavaError,
                OSError,
                LookupError,
                MalformedCsvError,
            ) as error:
                raise SourceError(f"Cannot open the input {name!r}: {error}") from error
        return self._opened[name]

    def _open(self, name: str, schema: StructType) -> DataFrame:
        if name in self._stores:
            options = dict(self._stores[name])
            reader = READERS[options.pop("kind")]
            null_tokens = options.pop("null_tokens", ())
            return conform_to_schema(
                files.replace_null_tokens(reader(self._spark, **options), null_tokens),
                schema,
            )
        if self._folder is None:
            raise LookupError("it has no store, and there is no folder")
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}.parquet")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename source headers, such as ``Country Name`` and ``1960``, and cast columns to the types in ``schema``.

    Year columns keep their type because the jobs parse them. Extra years and columns are preserved. If the source
    lacks a required ``row_no``, one is added and the data is materialized to keep the row numbers stable.
    """
    year_renames = {
        header: f"y{year}" for year, header in find_year_columns(df).items()
    }
    df = df.withColumnsRenamed({**INDICATOR_HEADERS, **year_renames})
    source_types = {
        field.name: field.dataType
        for field in df.schema
        if field.name not in year_renames.values()
    }
    fields_to_cast = (
        field
        for field in schema
        if source_types.get(field.name, field.dataType) != field.dataType
    )
    df = df.withColumns(
        {
            field.name: _cast_column(field, source_types[field.name])
            for field in fields_to_cast
        }
    )
    if ROW_NO in schema.names and ROW_NO not in source_types:
        return _with_row_no(df)
    return df


def _with_row_no(df: DataFrame) -> DataFrame:
    """Prepend a ``row_no`` ordered by file path and position in the file, or by read order for non-file sources."""
    row_id = monotonically_increasing_id().alias(ROW_NO)
    try:
        meta = df.metadataColumn("_metadata")
        # Paths are URIs, so a plus sign is literal and must not be decoded as a space.
        file_path = url_decode(replace(meta.file_path, lit("+"), lit("%2B")))
        with_metadata_df = df.select(
            row_id,
            "*",
            file_path.alias("_file"),
            meta.file_block_start.alias("_offset"),
        )
    except AnalysisException:
        return materialize(df.select(row_id, "*"), "numbered")
    # Spark reads the largest files first. Keep the ID's low bits (the row index within the partition) and replace
    # the partition ID in the high bits with the rank of the file block.
    rows_df = materialize(with_metadata_df, "numbered")
    block_key = ["_file", "_offset"]
    block_ranks_df = materialize(
        with_row_index(rows_df.select(*block_key).distinct(), block_key, "_rank"),
        "blocks",
    )
    row_no = col("_rank") * 2**33 + col(ROW_NO) % 2**33
    return lookup_join(rows_df, block_ranks_df, block_key).select(
        row_no.alias(ROW_NO), *quote_identifiers(df.columns)
    )


def _cast_column(target_field: StructField, source_type: DataType) -> Column:
    value = column(target_field.name)
    if source_type == TimestampType():
        # Offset from the epoch to bypass the session time zone, where DST can make an hour ambiguous.
        value = timestamp_add(
            "MICROSECOND", unix_micros(value), expr("TIMESTAMP_NTZ '1970-01-01'")
        )
        source_type = TimestampNTZType()
    if source_type == TimestampNTZType() and target_field.dataType == StringType():
        # Format as ISO 8601: a plain cast produces a format that the jobs don't parse as a date.
        return regexp_replace(value.cast("string"), r" (.{8}).*", "T$1Z")
    return value.cast(target_field.dataType)


def _expand_env_vars(setting: Any) -> Any:
    if isinstance(setting, dict):
        return {name: _expand_env_vars(value) for name, value in setting.items()}
    return os.path.expandvars(setting) if isinstance(setting, str) else setting
