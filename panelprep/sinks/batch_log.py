"""An append-only table for streaming micro-batches, compacted periodically to avoid accumulating small files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from panelprep.functions.columns import quote_identifiers
from panelprep.sinks.catalog import Warehouse
from panelprep.sinks.table import TableLayout

BATCHES_PER_PERIOD = 500


class BatchLog:
    """A log of micro-batches, exposed as the view ``<name>`` over ``<name>_archive`` and ``<name>_recent``.

    Each batch overwrites one of a fixed number of slot partitions in the recent table, so retries are idempotent.
    Before the slots are reused, their period is compacted into a single archive partition with full-size files. Once
    that partition is registered in the catalog, the view ignores the period's slots. Each row is written at most
    twice. ``batches_per_period`` must not change for the lifetime of the table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        layout: TableLayout,
        batches_per_period: int = BATCHES_PER_PERIOD,
    ) -> None:
        self._spark = warehouse.spark
        self._view = warehouse.table(name)
        self._slots = batches_per_period
        if self._view.holds_rows_itself():
            raise ValueError(f"{self._view.name} exists and isn't a batch log")
        self.archive = warehouse.table(f"{name}_archive")
        self.recent = warehouse.table(f"{name}_recent")
        self.archive.create_if_absent(
            TableLayout(f"{layout.columns}, period bigint"), partition_by="period"
        )
        self.recent.create_if_absent(
            TableLayout(f"{layout.columns}, period bigint, slot int"),
            partition_by="slot",
        )
        columns = ", ".join(quote_identifiers(layout.schema.names))
        self._spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self._view.name} AS
            SELECT {columns} FROM {self.archive.name}
            UNION ALL
            SELECT {columns} FROM {self.recent.name}
            WHERE period > (SELECT coalesce(max(period), -1) FROM {self.archive.name})
        """)

    def read(self) -> DataFrame:
        """Return the rows of all batches written so far."""
        for table in (self.archive, self.recent):
            self._spark.catalog.refreshTable(table.name)
        return self._view.read()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. Batch IDs must be non-decreasing; the latest batch may be retried."""
        period, slot = divmod(batch_id, self._slots)
        for completed_period in range(
            max(self.archive.partitions(), default=-1) + 1, period
        ):
            period_df = (
                self.recent.read()
                .where(col("period") == completed_period)
                .hint("rebalance")
            )
            self.archive.overwrite_partition(period_df, "period", completed_period)
        self.recent.overwrite_partition(
            df.withColumn("period", lit(period)), "slot", slot
        )
