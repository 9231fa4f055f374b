"""Parquet tables in the Spark catalog."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from panelprep.functions.columns import quote_identifiers, column, quoted
from panelprep.operators.merge import upsert_rows
from panelprep.sinks.table import TableLayout, assert_non_null_keys
from panelprep.workspace import new_folder, scratch_scope, get_shuffle_partitions

# A rewrite writes to the inactive snapshot directory and then switches the table location to it.
SNAPSHOTS = ("snapshot-a", "snapshot-b")
# Suffix of the staging table that replaces the target during an overwrite.
REPLACEMENT_SUFFIX = "__replacement"
# Suffix of the table that is temporarily registered to write a bucketed snapshot.
SPARE_SUFFIX = "__spare"
# Prefix of the table properties that store statistics.
PROPERTY_PREFIX = "panelprep."


@dataclass(frozen=True)
class Warehouse:
    """A database in the Spark catalog. Its tables outlive the session only with a persistent metastore."""

    spark: SparkSession
    name: str

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> "Warehouse":
        """Open the database, creating it if it doesn't exist."""
        location_clause = (
            f" LOCATION {_sql_string_literal(location)}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}{location_clause}")
        return cls(spark, name)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch database in the shared directory."""
        return cls.open(
            spark, f"panelprep_{uuid.uuid4().hex[:12]}", new_folder(spark, "warehouse")
        )

    def folder(self) -> str:
        """Return the database's storage location."""
        return unquote(self.spark.catalog.getDatabase(quoted(self.name)).locationUri)

    def table(self, name: str) -> "CatalogTable":
        """Return a handle to the table, whether or not it exists."""
        return CatalogTable(self.spark, f"{quoted(self.name)}.{quoted(name)}")

    def table_names(self) -> list[str]:
        """Return the sorted table names in the database, excluding temporary views."""
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)


@dataclass(frozen=True)
class CatalogTable:
    """A :class:`~panelprep.sinks.table.Table` in the Spark catalog."""

    spark: SparkSession
    name: str

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name) or self._finish_overwrite()

    def holds_rows_itself(self) -> bool:
        """Return whether the table exists and is not a view."""
        return (
            self.exists() and self.spark.catalog.getTable(self.name).tableType != "VIEW"
        )

    def create_if_absent(
        self,
        layout: TableLayout,
        partition_by: str | None = None,
        buckets: int | None = None,
    ) -> None:
        """Create the table if it doesn't exist, bucketed by the layout's key if ``buckets`` is set."""
        storage_clauses = (
            f" PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
        )
        if buckets:
            storage_clauses += f" CLUSTERED BY ({', '.join(quote_identifiers(layout.key))}) INTO {buckets:d} BUCKETS"
        if not self.exists():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({layout.columns}) USING parquet{storage_clauses}"
            )

    def details(self) -> dict:
        """Return the catalog metadata for the table or view."""
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )

    def folder(self) -> str:
        """Return the table's root directory."""
        return self._folders()[0]

    def bucketing(self) -> tuple[tuple[str, ...], int]:
        """Return the bucket columns and bucket count, or ``((), 0)`` if the table isn't bucketed."""
        metadata = self.details()
        return tuple(metadata.get("bucket_columns", ())), int(
            metadata.get("num_buckets", 0)
        )

    def figures(self) -> dict[str, int]:
        """Return the statistics stored by :meth:`set_figures`."""
        properties = self.details().get("table_properties", {})
        return {
            name.removeprefix(PROPERTY_PREFIX): int(value)
            for name, value in properties.items()
            if name.startswith(PROPERTY_PREFIX)
        }

    def set_figures(self, **stats: int) -> None:
        """Store statistics as table properties to avoid recomputing them from the data."""
        properties = ", ".join(
            f"'{PROPERTY_PREFIX}{name}' = '{value:d}'" for name, value in stats.items()
        )
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({properties})")

    def read(self) -> DataFrame:
        if self.exists():
            self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        df.write.saveAsTable(
            self.name, format="parquet", mode="append" if self.exists() else "error"
        )

    def overwrite(self, df: DataFrame) -> None:
        if not self.exists():
            self.append(df)
            return
        # Stage the new data in full before dropping the old table, so a failed write causes no data loss.
        df.write.saveAsTable(
            _add_suffix(self.name, REPLACEMENT_SUFFIX),
            format="parquet",
            mode="overwrite",
        )
        self._drop_listed()
        self._finish_overwrite()

    def overwrite_partition(
        self, df: DataFrame, partition_column: str, value: int
    ) -> None:
        """Overwrite a single partition with ``df``. Retries are idempotent."""
        data_columns = quote_identifiers(
            name
            for name in self.spark.table(self.name).columns
            if name != partition_column
        )
        statement = f"INSERT OVERWRITE {self.name} PARTITION ({quoted(partition_column)} = {value:d}) SELECT * FROM {{rows}}"
        df.sparkSession.sql(statement, rows=df.select(*data_columns))

    def add_partition(self, partition_column: str, value: str, location: str) -> None:
        """Atomically register the fully written files in ``location`` as a partition."""
        partition_spec = f"({quoted(partition_column)} = {_sql_string_literal(value)}) LOCATION {_sql_string_literal(location)}"
        self.spark.sql(f"ALTER TABLE {self.name} ADD PARTITION {partition_spec}")

    def partition_labels(self) -> list[str]:
        """Return the committed partition values as sorted strings, using only catalog metadata."""
        return sorted(
            row[0].rpartition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )

    def partitions(self) -> list[int]:
        """Return the partition values committed by :meth:`overwrite_partition`."""
        return [int(value) for value in self.partition_labels()]

    def upsert(
        self, rows: DataFrame, layout: TableLayout, order_by: Sequence[str] = ()
    ) -> None:
        existing_df = self.read()
        incoming_df = assert_non_null_keys(rows, layout.key)
        with scratch_scope():
            merged_df = upsert_rows(
                existing_df,
                incoming_df,
                layout.key,
                order_by,
                layout.version,
                keep=layout.serial,
            )
            if layout.serial:
                last_id = existing_df.select(
                    zeroifnull(F.max(column(layout.serial)))
                ).scalar()
                merged_df = with_serial_ids(
                    merged_df,
                    layout.serial,
                    last_id,
                    get_shuffle_partitions(self.spark),
                )
            self.rewrite(merged_df)

    def migrate(self, rows: DataFrame, layout: TableLayout) -> None:
        self.overwrite(rows.to(layout.schema))

    def rewrite(self, df: DataFrame) -> None:
        """Atomically replace all rows of an unpartitioned table; ``df`` may be derived from the table itself.

        A failure leaves the existing data intact. Active readers can use their snapshot until the next rewrite begins.
        """
        root_path, active_snapshot = self._folders()
        staging_path = f"{root_path}/{SNAPSHOTS[1] if active_snapshot == SNAPSHOTS[0] else SNAPSHOTS[0]}"
        df, (bucket_columns, num_buckets) = (
            df.to(self.spark.table(self.name).schema),
            self.bucketing(),
        )
        if num_buckets:
            # Bucketed writes require saveAsTable. An explicit path makes the table external, so dropping it keeps the files.
            writer = (
                df.repartition(num_buckets, *quote_identifiers(bucket_columns))
                .write.bucketBy(num_buckets, *bucket_columns)
                .sortBy(*bucket_columns)
            )
            writer.saveAsTable(
                _add_suffix(self.name, SPARE_SUFFIX),
                "parquet",
                "overwrite",
                path=staging_path,
            )
            self.spark.sql(f"DROP TABLE {_add_suffix(self.name, SPARE_SUFFIX)}")
        else:
            df.write.parquet(staging_path, mode="overwrite")
        self._move_to(staging_path)

    def drop(self) -> None:
        # Also drop any replacement left by an interrupted overwrite, which would otherwise be promoted to the target.
        while self.exists():
            self._drop_listed()

    def _drop_listed(self) -> None:
        # Spark deletes a managed table's location on drop, so reset it to the root to delete both snapshots.
        self._move_to(self._folders()[0])
        self.spark.sql(f"DROP TABLE {self.name}")

    def _finish_overwrite(self) -> bool:
        """Promote a pending replacement table, including one from an interrupted overwrite. Return whether it existed."""
        replacement = _add_suffix(self.name, REPLACEMENT_SUFFIX)
        if replacement_exists := self.spark.catalog.tableExists(replacement):
            self.spark.sql(f"ALTER TABLE {replacement} RENAME TO {self.name}")
        return replacement_exists

    def _folders(self) -> tuple[str, str | None]:
        """Return the table's root directory and the name of its active snapshot, if any."""
        metadata = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        }
        parent, _, basename = unquote(metadata["Location"]).rpartition("/")
        return (
            (parent, basename)
            if basename in SNAPSHOTS
            else (f"{parent}/{basename}", None)
        )

    def _move_to(self, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_sql_string_literal(location)}"
        )


def with_serial_ids(
    df: DataFrame, id_column: str, last_id: Column, num_partitions: int
) -> DataFrame:
    """Fill null IDs with unique values above ``last_id``, using at most ``num_partitions`` tasks. IDs may have gaps."""
    # With n partitions, partition p assigns offsets p, p + n, p + 2 * n, ..., which needs no count and is safe to retry.
    row_index = monotonically_increasing_id() % 2**33
    new_id = row_index * num_partitions + spark_partition_id() + last_id + 1
    return df.coalesce(num_partitions).withColumn(
        id_column, coalesce(column(id_column), new_id)
    )


def _add_suffix(name: str, suffix: str) -> str:
    return f"{name[:-1]}{suffix}`" if name.endswith("`") else name + suffix


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
