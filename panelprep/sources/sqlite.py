"""Spark data source for a table stored across SQLite files, read on executors with Python's built-in ``sqlite3``.

Files on a mounted file system are partitioned by row ID range, so a large file can be read in parallel. SQLite cannot
open files on HDFS or an object store, so tasks first stream those to local disk. Rows are fetched in batches, and a
database is never loaded fully into memory.
"""

import json
import math
import sqlite3
import sys
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from panelprep.functions.columns import column
from panelprep.workspace import resolve_hadoop_path, materialize

BYTES_PER_TASK = 32 * 1024 * 1024
ROWS_PER_BATCH = 10_000
# Maximum bind parameters per statement, safely below the limit of any SQLite version.
MAX_PARAMETERS = 900
COMPARISONS = {
    datasource.EqualTo: "=",
    datasource.GreaterThan: ">",
    datasource.GreaterThanOrEqual: ">=",
    datasource.LessThan: "<",
    datasource.LessThanOrEqual: "<=",
    datasource.In: "IN",
}
# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_sqlite(
    spark: SparkSession,
    path: str,
    table: str | None = None,
    schema: StructType | str | None = None,
    bytes_per_task: int = BYTES_PER_TASK,
    where: Column | str | None = None,
    copy: bool = False,
) -> DataFrame:
    """Read ``table`` (by default, the only table) from every SQLite file matching the glob ``path``.

    Without a schema, all columns are read as strings. If a Spark predicate ``where`` is given, matching rows are read
    once and materialized. Comparisons, IN lists and null checks are pushed down to SQLite to avoid fetching other rows.
    As with Spark's built-in readers, a ``file:`` path must be mounted on every node. Set ``copy`` to copy these files
    to local disk as well, for mounts that don't support SQLite's file locking.
    """
    file_system, pattern = resolve_hadoop_path(spark, path)
    files = {}
    for status in file_system.globStatus(pattern) or []:
        uri = status.getPath().toUri()
        if uri.getScheme() == "file" and not copy:
            files[uri.getPath()] = max(1, math.ceil(status.getLen() / bytes_per_task))
        else:
            scheme = ARROW_SCHEMES.get(uri.getScheme(), uri.getScheme())
            files[f"{scheme}://{uri.getRawAuthority() or ''}{uri.getRawPath()}"] = 1
    if not files:
        raise FileNotFoundError(f"No SQLite file matches {path}")

    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if table is None or schema is None:
        table, column_names = _describe_table(min(files), table)
        schema = schema or StructType(
            [StructField(name, StringType()) for name in column_names]
        )
    # A SQLite column may mix types. Fetch all but integer and double columns as strings and let Spark cast them.
    read_schema = StructType(
        [
            StructField(f.name, f.dataType if _is_numeric(f) else StringType())
            for f in schema
        ]
    )
    spark.dataSource.register(SqliteSource)
    options = {
        "files": json.dumps(files),
        "table": table,
        "filtering": where is not None,
    }
    df = spark.read.load(format=SqliteSource.name(), schema=read_schema, **options)
    df = df.select(*(column(field.name).cast(field.dataType) for field in schema))
    if where is None:
        return df
    # Spark 4.1 reuses the most recently pushed filters for every scan of a Python source, which drops rows. A source
    # with filter pushdown must therefore be scanned only once.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return materialize(df.where(where), "sqlite")


class SqliteSource(DataSource):
    """Data source used by :func:`read_sqlite`. ``files`` is a JSON object mapping locations to partition counts."""

    @classmethod
    def name(cls) -> str:
        return "panelprep_sqlite"

    def reader(self, schema: StructType) -> "SqliteReader":
        reader_class = (
            FilterPushdownReader
            if self.options["filtering"] == "true"
            else SqliteReader
        )
        return reader_class(
            json.loads(self.options["files"]), self.options["table"], schema
        )


@dataclass
class _RowIdPartition(InputPartition):
    """A row ID range within a file. The task computes the bounds, so planning doesn't open any files."""

    file: str
    number: int
    parts: int


class SqliteReader(DataSourceReader):
    """Reader that scans a table with one task per file partition."""

    def __init__(self, files: dict[str, int], table: str, schema: StructType) -> None:
        self._files = files
        self._table = table
        self._schema = schema
        self._conditions, self._parameters = [], []

    def partitions(self) -> list[_RowIdPartition]:
        return [
            _RowIdPartition(file, index, count)
            for file, count in sorted(self._files.items())
            for index in range(count)
        ]

    def read(self, partition: _RowIdPartition) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(self._schema)
        columns = ", ".join(
            f"t.{_quote_identifier(name)}" for name in self._schema.names
        )
        with _opened(partition.file) as connection:
            predicate = " AND ".join(
                [
                    _row_id_predicate(connection, self._table, partition),
                    *self._conditions,
                ]
            )
            query = f"SELECT {columns} FROM {_quote_identifier(self._table)} AS t WHERE {predicate}"
            cursor = connection.execute(query, self._parameters)
            while rows := cursor.fetchmany(ROWS_PER_BATCH):
                yield pa.record_batch(
                    [
                        _to_arrow_array(values, field.type)
                        for values, field in zip(zip(*rows), arrow_schema)
                    ],
                    arrow_schema,
                )


class FilterPushdownReader(SqliteReader):
    """SQLite reader that supports filter pushdown."""

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Push supported filters to SQLite. Return all filters for Spark to recheck, as SQLite is dynamically typed."""
        for predicate, parameters in filter(None, map(self._translated, filters)):
            if len(self._parameters) + len(parameters) <= MAX_PARAMETERS:
                self._conditions.append(predicate)
                self._parameters += parameters
        return filters

    def _translated(self, spark_filter: Filter) -> tuple[str, list] | None:
        """Return a SQL predicate and bind parameters matching at least the filter's rows, or None if unsupported."""
        if not isinstance(
            spark_filter, (*COMPARISONS, datasource.IsNull, datasource.IsNotNull)
        ):
            return None
        field = self._schema[spark_filter.attribute[0]]
        col_ref = f"t.{_quote_identifier(field.name)}"
        if type(spark_filter) not in COMPARISONS:
            return (
                f"{col_ref} IS {'' if isinstance(spark_filter, datasource.IsNull) else 'NOT '}NULL",
                [],
            )
        values = (
            list(spark_filter.value)
            if isinstance(spark_filter, datasource.In)
            else [spark_filter.value]
        )
        # Beyond 2**53, integers that are distinct in SQLite can be equal as doubles. SQLite also has no NaN.
        if field.dataType == DoubleType() and not all(
            abs(float(value or 0)) < 2**53 for value in values
        ):
            return None
        # Identical strings are equal under any collation, but only BINARY matches Spark's sort order.
        operator = COMPARISONS[type(spark_filter)]
        operand = col_ref if operator in ("=", "IN") else f"{col_ref} COLLATE BINARY"
        # SQLite orders numbers < text < blobs, so these range checks retain values of other storage classes.
        type_checks = (
            f"unlikely({col_ref} {bound})"
            for bound in ([">= ''"] if _is_numeric(field) else ["< ''", ">= x''"])
        )
        return (
            f"({operand} {operator} ({', '.join('?' * len(values))}) OR {' OR '.join(type_checks)})",
            values,
        )


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, IntegralType | DoubleType)


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    python_type = (
        str
        if arrow_type == pa.string()
        else float if arrow_type == pa.float64() else int
    )
    if set(map(type, values)) <= {python_type, type(None)}:
        return pa.array(values, arrow_type)
    # Unlike SQLite's cast to text, str() preserves full float precision.
    return pa.array(
        [str(v) if isinstance(v, int | float) else v for v in values], pa.string()
    ).cast(arrow_type)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


@contextmanager
def _opened(file: str) -> Iterator[sqlite3.Connection]:
    """Open a read-only connection to a mounted file, or to a temporary local copy if ``file`` is a URI."""
    with ExitStack() as stack:
        local_path = file
        if "://" in file:
            local_path = f"{stack.enter_context(tempfile.TemporaryDirectory())}/copy.db"
            pyarrow.fs.copy_files(file, local_path)
        try:
            yield stack.enter_context(
                closing(
                    sqlite3.connect(f"{Path(local_path).as_uri()}?mode=ro", uri=True)
                )
            )
        except sqlite3.DatabaseError as error:
            raise LookupError(f"Cannot read the SQLite file {file}: {error}") from error


def _describe_table(file: str, table: str | None) -> tuple[str, list[str]]:
    """Return the table name and its column names."""
    with _opened(file) as connection:
        tables_query = "SELECT name FROM sqlite_master WHERE type = 'table' AND name NOT GLOB 'sqlite_*'"
        tables = (
            [table] if table else [name for (name,) in connection.execute(tables_query)]
        )
        if len(tables) != 1:
            raise LookupError(f"Name the table to read from {file}, which has {tables}")
        return tables[0], _column_names(connection, tables[0])


def _column_names(connection: sqlite3.Connection, table: str) -> list[str]:
    return [
        name
        for name, *_ in connection.execute(
            f"SELECT * FROM {_quote_identifier(table)} LIMIT 0"
        ).description
    ]


def _row_id_predicate(
    connection: sqlite3.Connection, table: str, partition: _RowIdPartition
) -> str:
    """Build the predicate for a partition's row ID range. Without row IDs, the first partition reads all rows."""
    bounds_sql = ", ".join(
        f"(SELECT {func}(_rowid_) FROM {_quote_identifier(table)})"
        for func in ("min", "max")
    )
    try:
        low, high = connection.execute(f"SELECT {bounds_sql}").fetchone()
    except sqlite3.DatabaseError:
        # Views and WITHOUT ROWID tables have no row IDs to partition by.
        low = high = None
    if (
        "_rowid_" in _column_names(connection, table)
        or low is None
        or partition.parts == 1
    ):
        return "FALSE" if partition.number else "TRUE"
    start, stop = (
        low + (high - low + 1) * i // partition.parts
        for i in (partition.number, partition.number + 1)
    )
    return f"_rowid_ BETWEEN {start} AND {stop - 1}" if start < stop else "FALSE"
