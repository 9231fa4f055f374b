"""An append-only catalog table in which each load is committed atomically."""

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from panelprep.functions.columns import quote_identifiers
from panelprep.sinks.catalog import Warehouse
from panelprep.sinks.table import TableLayout

LOAD_ID_COLUMN = "load_id"
LOAD_ID_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")


class AppendLog:
    """An :class:`~panelprep.sinks.table.AppendTarget`: the view ``<name>`` over ``<name>_loads``, partitioned by load.

    Spark's built-in append moves output files into place one at a time, so an interrupted job can leave a partial
    write. Here, each load writes to a new directory and commits by registering it as a partition in the catalog, which
    is atomic on any file system. Uncommitted directories are never read and are deleted when the table is dropped.

    An instance with a ``load_id`` represents a single load, and further appends are no-ops once it is committed.
    Supplying a load ID therefore makes retries idempotent.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, load_id: str | None = None
    ) -> None:
        if load_id is not None and not LOAD_ID_PATTERN.fullmatch(load_id):
            raise ValueError(
                f"A load id has only letters, digits, '_', '.' and '-', unlike {load_id!r}"
            )
        self._spark = warehouse.spark
        self._view = warehouse.table(name)
        self._loads = warehouse.table(f"{name}_loads")
        self.name = self._view.name
        self._load_id = load_id

    def exists(self) -> bool:
        return (
            self._loads.exists()
            and self._view.exists()
            and not self._view.holds_rows_itself()
        )

    def loads(self) -> list[str]:
        """Return the sorted IDs of the committed loads. Generated IDs start with a timestamp."""
        return self._loads.partition_labels() if self._loads.exists() else []

    def read(self) -> DataFrame:
        if self._loads.exists():
            self._spark.catalog.refreshTable(self._loads.name)
        return self._spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` atomically, creating the table from its schema if needed. Columns are matched by name."""
        self._create_if_absent(df)
        if self._load_id and self._load_id in self.loads():
            return
        target_schema = self.read().schema
        if sorted(df.columns) != sorted(target_schema.names):
            raise ValueError(
                f"{self.name} has the columns {target_schema.names}, not {df.columns}"
            )
        attempt_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        load_path = f"{self._loads.folder()}/{attempt_id}"
        df.to(target_schema).write.parquet(load_path)
        self._loads.add_partition(
            LOAD_ID_COLUMN, self._load_id or attempt_id, load_path
        )

    def drop(self) -> None:
        """Drop the table and all its loads, if it exists."""
        if self.exists():
            self._spark.sql(f"DROP VIEW {self.name}")
        if not self._view.exists():
            self._loads.drop()

    def _create_if_absent(self, df: DataFrame) -> None:
        if self.exists():
            return
        if self._view.exists():
            raise ValueError(f"{self.name} exists and isn't an append log")
        self._loads.create_if_absent(
            TableLayout(f"{df.schema.toNullable().toDDL()}, {LOAD_ID_COLUMN} string"),
            partition_by=LOAD_ID_COLUMN,
        )
        columns = ", ".join(
            quote_identifiers(self._loads.read().drop(LOAD_ID_COLUMN).columns)
        )
        self._spark.sql(
            f"CREATE VIEW {self.name} AS SELECT {columns} FROM {self._loads.name}"
        )
