"""JDBC sink for tables in a relational database.

Executors write to a staging table in parallel, and a single transaction then moves its rows into the target.
Each load is therefore atomic, even when tasks are retried.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField

from panelprep.functions.columns import quote_identifiers
from panelprep.operators.dedup import last_per_key
from panelprep.sinks.table import TableLayout, assert_non_null_keys
from panelprep.sources.jdbc import Database, sql_name
from panelprep.workspace import materialize, scratch_scope

KEY_VARCHAR_TYPE = "VARCHAR(1000)"


@dataclass(frozen=True)
class JdbcTable:
    """A :class:`~panelprep.sinks.table.Table` in a database that supports standard SQL identity columns."""

    spark: SparkSession
    database: Database
    name: str
    split_by: str | None = None

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                f"{self.name!r} isn't a plain table name; choose the schema in the connection"
            )

    def exists(self) -> bool:
        return self.name.lower() in self.database.table_names(self.spark)

    def create_if_absent(self, layout: TableLayout) -> None:
        if not self.exists():
            self._execute(self._creation(layout))

    def read(self) -> DataFrame:
        return self.database.read(self.spark, self.name, self.split_by)

    def append(self, df: DataFrame) -> None:
        self.create_if_absent(_infer_layout(df))
        with self._staged(df) as staging_table:
            self._execute(self._insertion(df.columns, staging_table))

    def overwrite(self, df: DataFrame) -> None:
        with self._staged(df) as staging_table:
            drop_statements = [f"DROP TABLE {self.name}"] if self.exists() else []
            self._execute(
                *drop_statements,
                self._creation(_infer_layout(df)),
                self._insertion(df.columns, staging_table),
            )

    def upsert(
        self, rows: DataFrame, layout: TableLayout, order_by: Sequence[str] = ()
    ) -> None:
        columns = [name for name in layout.schema.names if name != layout.serial]
        order_columns = [layout.version, *order_by] if layout.version else order_by
        deduplicated_df = last_per_key(
            assert_non_null_keys(rows, layout.key), layout.key, order_columns
        )
        with self._staged(
            deduplicated_df.select(*quote_identifiers(columns)), layout.key
        ) as staging_table:
            self._execute(*self.upsert_statements(columns, staging_table, layout))

    def upsert_statements(
        self, columns: Sequence[str], staging_table: str, layout: TableLayout
    ) -> list[str]:
        """Build dialect-specific SQL to upsert ``columns`` from a staging table with one row per key."""
        if self.database.url.startswith("jdbc:postgresql:"):
            return [self._on_conflict(columns, staging_table, layout)]
        return list(self._merging(columns, staging_table, layout))

    def migrate(self, rows: DataFrame, layout: TableLayout) -> None:
        """Alter the table in place, preserving its identity counter, constraints and grants. New columns are added last."""
        existing_types = dict(self.read().dtypes)
        added_fields = [
            field
            for field in layout.schema
            if existing_types.get(field.name) != field.dataType.simpleString()
        ]
        columns = [*layout.key, *(field.name for field in added_fields)]
        dropped_columns = [
            name
            for name in existing_types
            if name in columns[len(layout.key) :] or name not in layout.schema.names
        ]
        alter_clauses = [f"DROP COLUMN {sql_name(name)}" for name in dropped_columns]
        alter_clauses += [
            f"ADD COLUMN {sql_name(field.name)} {self._column_type(field, layout)}"
            for field in added_fields
        ]
        with self._staged(
            rows.to(layout.schema).select(*quote_identifiers(columns)), layout.key
        ) as staging_table:
            backfill_statements = self._merging(
                columns, staging_table, replace(layout, version=None)
            )
            self._execute(
                *(f"ALTER TABLE {self.name} {clause}" for clause in alter_clauses),
                *backfill_statements,
            )

    def drop(self) -> None:
        if self.exists():
            self._execute(f"DROP TABLE {self.name}")

    @contextmanager
    def _staged(
        self, df: DataFrame, key_columns: tuple[str, ...] = ()
    ) -> Iterator[str]:
        staging_table = replace(
            self, name=f"{self.name}_stage_{uuid.uuid4().hex[:8]}", split_by=None
        )
        staging_table.create_if_absent(_infer_layout(df, key_columns))
        try:
            with scratch_scope():
                df = materialize(df, "delivery")
                options = {
                    "batchsize": "10000",
                    "numPartitions": str(self.database.max_connections),
                }
                df.write.jdbc(
                    self.database.url,
                    staging_table.name,
                    "append",
                    {**options, **self.database.properties},
                )
                count_df = self.database.read(
                    self.spark, f"(SELECT COUNT(*) AS n FROM {staging_table.name}) c"
                )
                # If an executor is lost just after committing, its task is retried and inserts duplicate rows.
                if count_df.first()[0] != df.count():
                    raise RuntimeError(
                        f"Rows were doubled on their way to {self.name}; run the load again"
                    )
            yield staging_table.name
        finally:
            staging_table.drop()

    def _execute(self, *statements: str) -> None:
        self.database.execute(self.spark, *statements)

    def _creation(self, layout: TableLayout) -> str:
        definitions = [
            f"{sql_name(field.name)} {self._column_type(field, layout)}"
            for field in layout.schema
        ]
        if layout.key:
            definitions.append(f"UNIQUE ({', '.join(map(sql_name, layout.key))})")
        return f"CREATE TABLE {self.name} ({', '.join(definitions)})"

    def _insertion(self, columns: Sequence[str], staging_table: str) -> str:
        column_list = ", ".join(map(sql_name, columns))
        return f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {staging_table} s"

    def _on_conflict(
        self, columns: Sequence[str], staging_table: str, layout: TableLayout
    ) -> str:
        assignments = ", ".join(
            f"{sql_name(name)} = EXCLUDED.{sql_name(name)}"
            for name in columns
            if name not in layout.key
        )
        action = f"UPDATE SET {assignments}" if assignments else "NOTHING"
        if layout.version:
            existing_version, incoming_version = (
                f"{table}.{sql_name(layout.version)}"
                for table in (self.name, "EXCLUDED")
            )
            action += f" WHERE {existing_version} IS NULL OR {incoming_version} >= {existing_version}"
        return f"{self._insertion(columns, staging_table)} ON CONFLICT ({', '.join(map(sql_name, layout.key))}) DO {action}"

    def _merging(
        self, columns: Sequence[str], staging_table: str, layout: TableLayout
    ) -> Iterator[str]:
        """Yield UPDATE and INSERT statements for an upsert, which are more portable than MERGE."""
        join_condition = " AND ".join(
            f"t.{name} = s.{name}" for name in map(sql_name, layout.key)
        )
        match_clause = f"FROM {staging_table} s WHERE {join_condition}"
        if layout.version:
            version_column = sql_name(layout.version)
            match_clause += f" AND (t.{version_column} IS NULL OR s.{version_column} >= t.{version_column})"
        if update_columns := [
            sql_name(name) for name in columns if name not in layout.key
        ]:
            assignments = ", ".join(
                f"{name} = (SELECT s.{name} {match_clause})" for name in update_columns
            )
            yield f"UPDATE {self.name} t SET {assignments} WHERE EXISTS (SELECT 1 {match_clause})"
        yield f"{self._insertion(columns, staging_table)} WHERE NOT EXISTS (SELECT 1 FROM {self.name} t WHERE {join_condition})"

    def _column_type(self, field: StructField, layout: TableLayout) -> str:
        if field.name == layout.serial:
            return "BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY"
        is_key = field.name in layout.key
        string_type = (
            KEY_VARCHAR_TYPE
            if is_key
            else "CLOB" if self.database.url.startswith("jdbc:derby:") else "TEXT"
        )
        sql_type = {StringType(): string_type, DoubleType(): "DOUBLE PRECISION"}.get(
            field.dataType
        )
        return (sql_type or field.dataType.simpleString()) + (
            " NOT NULL" if is_key else ""
        )


def _infer_layout(df: DataFrame, key_columns: tuple[str, ...] = ()) -> TableLayout:
    return TableLayout(df.schema.toNullable().toDDL(), key_columns)
