"""Storage-agnostic interfaces for target tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import StructType

from panelprep.functions.columns import column


@dataclass(frozen=True)
class TableLayout:
    """A table schema in Spark DDL, with optional key, serial ID and version columns.

    ``key`` is the unique key, and ``serial`` holds generated row IDs. If ``version`` is set, a row never replaces one
    with a higher version; null is treated as the oldest version.
    """

    columns: str
    key: tuple[str, ...] = ()
    serial: str | None = None
    version: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


class UpsertTarget(Protocol):
    """A named, keyed table that supports one writer at a time. Errors always propagate to the caller."""

    name: str

    def exists(self) -> bool:
        """Return whether the table exists."""

    def create_if_absent(self, layout: TableLayout) -> None:
        """Create an empty table if it doesn't exist. An existing table is left unchanged."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def upsert(
        self, rows: DataFrame, layout: TableLayout, order_by: Sequence[str] = ()
    ) -> None:
        """Insert new keys and update existing ones. The operation is atomic and idempotent.

        Rows are deduplicated by key, keeping the highest version and then the highest ``order_by`` values. Existing rows
        keep their serial ID, and new rows get an unused positive ID. A null key fails the load.
        """

    def migrate(self, rows: DataFrame, layout: TableLayout) -> None:
        """Atomically migrate the table to the schema of ``layout``. ``rows`` is its existing data in the new schema."""

    def drop(self) -> None:
        """Drop the table and its data, if it exists."""


class AppendTarget(Protocol):
    """A named table that supports appends and requires no key."""

    name: str

    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table from its schema if needed."""


class Table(UpsertTarget, AppendTarget, Protocol):
    """A target table that supports append, upsert and overwrite."""

    def overwrite(self, df: DataFrame) -> None:
        """Replace both the rows and the schema."""


def assert_non_null_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return ``df`` with a lazy check that raises an error on evaluation if any key column is null."""
    if not key_columns:
        raise ValueError("An upsert needs a key")
    return df.withColumns(
        {
            name: coalesce(column(name), raise_error(f"The key column {name} is null"))
            for name in key_columns
        }
    )
