"""State tracking for exactly-once processing despite duplicate changes and retried micro-batches.

After a failure, Spark replays the last batch with the same batch ID and rows, so every step here must be
idempotent.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from panelprep.functions.columns import quote_identifiers, quoted
from panelprep.sinks.catalog import CatalogTable, Warehouse
from panelprep.sinks.table import TableLayout
from panelprep.sinks.versioned import is_compaction_due
from panelprep.sources.schemas import CHANGE_NO
from panelprep.workspace import materialize

BATCH_NO = "batch_no"
# Every batch appends files to the ledger. After this many batches, they are compacted and sorted by change number.
BATCHES_PER_COMPACTION = 500


class ChangeLedger:
    """Deduplicates changes across batches by recording each change number with its batch ID.

    Duplicates can arrive arbitrarily late, so a watermark could never safely evict them from a state store. This
    two-column table can grow indefinitely, and Parquet statistics skip files outside a batch's change number range.
    """

    def __init__(self, table: CatalogTable) -> None:
        self._table = table
        table.create_if_absent(TableLayout(f"{CHANGE_NO} bigint, {BATCH_NO} bigint"))

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch and return its deduplicated changes, excluding those seen in earlier batches."""
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self._table.rewrite(self._table.read().orderBy(CHANGE_NO))
        observation = Observation()
        bounds = F.min(CHANGE_NO).alias("low"), F.max(CHANGE_NO).alias("high")
        changes_df = materialize(
            batch_df.distinct().observe(observation, *bounds), "changes"
        )
        self._table.append(
            changes_df.select(CHANGE_NO, lit(batch_id).cast("bigint").alias(BATCH_NO))
        )
        in_range = col(CHANGE_NO).between(
            observation.get["low"], observation.get["high"]
        )
        return changes_df.join(
            self._table.read().where((col(BATCH_NO) < batch_id) & in_range),
            CHANGE_NO,
            "anti",
        )


class RunningAggregates:
    """Per-key aggregates updated exactly once per batch, exposed as the view ``<name>`` over two tables.

    A batch rewrites only ``<name>_recent``, which holds the deltas since the last compaction, so its cost is
    independent of the number of keys in ``<name>_base``. Each row stores the ID of the last batch that updated it,
    and each table is rewritten atomically. The tables' maximum batch IDs therefore show whether a batch has been
    applied and whether the recent rows have been compacted into the base.

    ``combine`` maps each metric to a SQL aggregate function, such as ``sum``. ``shown`` is the view's filter predicate.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        layout: TableLayout,
        combine: Mapping[str, str],
        shown: str = "TRUE",
    ) -> None:
        self._view = warehouse.table(name)
        self._key = quote_identifiers(layout.key)
        if self._view.holds_rows_itself():
            raise ValueError(
                f"{self._view.name} exists and isn't a view of running figures"
            )
        aggregates = {**combine, BATCH_NO: "max"}
        self._totals = [
            f"{func}({quoted(metric)}) AS {quoted(metric)}"
            for metric, func in aggregates.items()
        ]
        self.base = warehouse.table(f"{name}_base")
        self.recent = warehouse.table(f"{name}_recent")
        for table in (self.base, self.recent):
            table.create_if_absent(TableLayout(f"{layout.columns}, {BATCH_NO} bigint"))
        warehouse.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self._view.name} AS
            SELECT * FROM (
                SELECT {", ".join([*self._key, *self._totals])} FROM (
                    TABLE {self.base.name}
                    UNION ALL
                    SELECT * FROM {self.recent.name}
                    WHERE {BATCH_NO} > (SELECT coalesce(max({BATCH_NO}), -1) FROM {self.base.name})
                )
                GROUP BY {", ".join(self._key)}
            )
            WHERE {shown}
        """)

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        for table in (self.base, self.recent):
            table.spark.catalog.refreshTable(table.name)
        return self._view.read().drop(BATCH_NO)

    def add(self, metrics_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's metrics into the aggregates and compact when due. Skip batches already applied."""
        if _has_batch(self.recent, batch_id):
            return
        pending_df = self._pending()
        incoming_df = metrics_df.withColumn(BATCH_NO, lit(batch_id)).select(
            *quote_identifiers(pending_df.columns)
        )
        self.recent.rewrite(self._combined(pending_df, incoming_df))
        if is_compaction_due(self.base, self.recent):
            self.compact()

    def compact(self) -> None:
        """Merge the recent rows into the base table without changing the result of :meth:`read`."""
        self.base.rewrite(self._combined(self.base.read(), self._pending()))

    def _pending(self) -> DataFrame:
        """Return the recent rows, or an empty DataFrame if they have already been compacted."""
        recent_df = self.recent.read()
        last_batch_id = recent_df.agg(F.max(BATCH_NO)).first()[0]
        return (
            recent_df.limit(0)
            if last_batch_id is None or _has_batch(self.base, last_batch_id)
            else recent_df
        )

    def _combined(self, one: DataFrame, other: DataFrame) -> DataFrame:
        return one.unionByName(other).groupBy(*self._key).agg(*map(expr, self._totals))


def _has_batch(table: CatalogTable, batch_id: int) -> bool:
    """Check whether the table has rows from this batch or a later one. Parquet statistics skip older row groups."""
    return not table.read().where(col(BATCH_NO) >= batch_id).isEmpty()
