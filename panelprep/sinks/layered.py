"""A keyed catalog table whose upsert I/O scales with the incoming batch rather than the table size."""

import logging
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, struct
from pyspark.sql.types import StructType

from panelprep.functions.columns import quote_identifiers, column
from panelprep.operators.dedup import last_per_hashed_key
from panelprep.sinks.buckets import compute_bucket_id, prune_buckets
from panelprep.sinks.catalog import CatalogTable, Warehouse, with_serial_ids
from panelprep.sinks.table import TableLayout, assert_non_null_keys
from panelprep.workspace import (
    resolve_hadoop_path,
    materialize_with_metrics,
    scratch_scope,
    get_shuffle_partitions,
)

log = logging.getLogger(__name__)

# A layer is compacted into the one below once it exceeds this fraction of the lower layer's row count.
COMPACTION_SHARE = 0.25
# Target maximum rows per bucket, used to choose the bucket count when the base is rewritten.
ROWS_PER_BUCKET = 4_000_000


@dataclass(frozen=True)
class Layer:
    """An immutable table and its statistics. ``last_id`` is the ID high-water mark of this layer and all below it."""

    number: int
    table: CatalogTable
    key: tuple[str, ...]
    buckets: int
    rows: int
    last_id: int


class LayeredTable:
    """An :class:`~panelprep.sinks.table.UpsertTarget`: the view ``<name>`` over the tables ``<name>_layer_<number>``.

    The oldest layer is the base, and each later one is a delta of inserted or updated rows. All layers are bucketed
    identically by the key, so reads and upserts never shuffle existing rows, and an upsert scans only the buckets of
    the incoming keys. Layer sizes decrease geometrically, which keeps the layer count low. Every change writes a new
    layer and then atomically redefines the view.

    An instance drops only the unused layers that it created itself, at the start of its next write. Other unused
    layers may still have readers; :meth:`unused_layers` lists them for the database owner to clean up.

    ``buckets`` is the minimum bucket count for a new base. It defaults to the session's shuffle partition count.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, buckets: int | None = None
    ) -> None:
        self._warehouse = warehouse
        self._prefix = f"{name.lower()}_layer_"
        self._buckets = buckets
        self._spark = warehouse.spark
        self._view = warehouse.table(name)
        self.name = self._view.name
        self._made: set[int] = set()

    def exists(self) -> bool:
        return bool(self._numbers_in_use())

    def create_if_absent(self, layout: TableLayout) -> None:
        if self.exists():
            return
        if self._view.exists():
            raise ValueError(f"{self.name} exists and isn't a layered table")
        layer_number = self._new_number()
        self._table(layer_number).create_if_absent(layout, buckets=self._base_buckets())
        self._table(layer_number).set_figures(rows=0, last_id=0)
        self._spark.sql(
            f"CREATE VIEW {self.name} AS {_merge_layers_sql([self._layer(layer_number)])}"
        )

    def layers(self) -> list[Layer]:
        """Return the active layers, from oldest to newest."""
        return [self._layer(number) for number in self._numbers_in_use()]

    def unused_layers(self) -> list[CatalogTable]:
        """Return the fully written layers that were superseded or left uncommitted by an interrupted load."""
        tables = map(
            self._table, sorted(self._numbers_listed() - set(self._numbers_in_use()))
        )
        return [table for table in tables if table.figures()]

    def read(self) -> DataFrame:
        return self._spark.table(self.name)

    def upsert(
        self, rows: DataFrame, layout: TableLayout, order_by: Sequence[str] = ()
    ) -> None:
        layers, columns = self._tidied(), [
            name for name in layout.schema.names if name != layout.serial
        ]
        order_columns = (
            [layout.version, *order_by] if layout.version else list(order_by)
        )
        typed_df = rows.withColumns(
            {
                name: column(name).cast(layout.schema[name].dataType)
                for name in layout.key
            }
        )
        incoming_df = assert_non_null_keys(typed_df, layout.key).select(
            *quote_identifiers(dict.fromkeys([*columns, *order_columns]))
        )
        schema = self._checked_schema(layout)
        top = layers[-1]
        if not any(layer.rows for layer in layers):
            deduplicated_df = last_per_hashed_key(
                incoming_df, layout.key, order_columns
            ).to(schema)
            self._commit(
                [
                    self._write(
                        deduplicated_df,
                        layout,
                        top,
                        self._base_buckets(layers),
                        spread_by_key=True,
                    )
                ]
            )
            return

        with scratch_scope():
            affected_buckets = collect_set(compute_bucket_id(layout.key, top.buckets))
            incoming_df, metrics = materialize_with_metrics(
                incoming_df, "delivery", buckets=affected_buckets
            )
            deduplicated_df = last_per_hashed_key(
                incoming_df, layout.key, order_columns
            ).to(schema)
            layer_dfs = [
                prune_buckets(layer.table.read(), metrics["buckets"])
                for layer in layers
            ]
            new_layer = self._write(
                _get_changed_rows(deduplicated_df, layer_dfs, layout),
                layout,
                top,
                top.buckets,
                spread_by_key=True,
            )
        if not new_layer.rows:
            self._drop_own({new_layer.number})
            return
        self._commit(layers := [*layers, new_layer])
        keep = len(layers) - 1
        while (
            keep
            and sum(layer.rows for layer in layers[keep:])
            > COMPACTION_SHARE * layers[keep - 1].rows
        ):
            keep -= 1
        self._merge(layers, keep)

    def compact(self) -> None:
        """Merge all layers into the base. This doesn't change what :meth:`read` returns."""
        self._merge(self._tidied(), keep=0)

    def migrate(self, rows: DataFrame, layout: TableLayout) -> None:
        layers = self._tidied()
        self._commit(
            [
                self._write(
                    rows.to(layout.schema),
                    layout,
                    layers[-1],
                    self._base_buckets(layers),
                )
            ]
        )

    def drop(self) -> None:
        if self.exists():
            self._spark.sql(f"DROP VIEW {self.name}")
        if not self._view.exists():
            for table in self.unused_layers():
                table.drop()

    def _merge(self, layers: list[Layer], keep: int) -> None:
        """Compact all but the oldest ``keep`` layers into a single layer."""
        if len(layers) - keep > 1:
            buckets = layers[0].buckets if keep else self._base_buckets(layers)
            merged_df = self._spark.sql(_merge_layers_sql(layers[keep:]))
            merged_layer = self._write(
                merged_df,
                TableLayout(merged_df.schema.toDDL(), layers[0].key),
                layers[-1],
                buckets,
            )
            self._commit([*layers[:keep], merged_layer])

    def _write(
        self,
        rows: DataFrame,
        layout: TableLayout,
        top: Layer,
        buckets: int,
        spread_by_key: bool = False,
    ) -> Layer:
        """Write the layer that follows ``top``. Rows without a serial ID get one above the stored high-water mark."""
        if not spread_by_key or buckets != get_shuffle_partitions(self._spark):
            rows = rows.repartition(buckets, *quote_identifiers(layout.key))
        if layout.serial:
            rows = with_serial_ids(rows, layout.serial, lit(top.last_id), buckets)
        layer_number = self._new_number()
        observation = Observation()
        table = self._table(layer_number)
        max_id = F.max(column(layout.serial) if layout.serial else lit(0))
        writer = rows.observe(
            observation, count("*").alias("rows"), max_id.alias("last_id")
        ).write
        writer.bucketBy(buckets, *layout.key).saveAsTable(table.name, "parquet")
        stats = {
            "rows": observation.get["rows"],
            "last_id": max(observation.get["last_id"] or 0, top.last_id),
        }
        table.set_figures(**stats)
        return Layer(layer_number, table, layout.key, buckets, **stats)

    def _commit(self, layers: list[Layer]) -> None:
        self._spark.sql(f"ALTER VIEW {self.name} AS {_merge_layers_sql(layers)}")

    def _tidied(self) -> list[Layer]:
        if not (layers := self.layers()):
            raise ValueError(f"{self.name} doesn't exist or isn't a layered table")
        active_numbers = {layer.number for layer in layers}
        self._drop_own(self._made - active_numbers)
        if unused_numbers := self._numbers_listed() - active_numbers:
            log.info(
                "These tables are no longer in use: %s",
                ", ".join(
                    self._table(number).name for number in sorted(unused_numbers)
                ),
            )
        return layers

    def _new_number(self) -> int:
        """Allocate a number above all registered layers, skipping orphaned directories left by failed writes."""
        file_system, warehouse_path = resolve_hadoop_path(
            self._spark, self._warehouse.folder()
        )
        layer_number = max(self._numbers_listed(), default=-1) + 1
        while file_system.exists(
            warehouse_path.suffix(f"/{self._prefix}{layer_number}")
        ):
            layer_number += 1
        self._made.add(layer_number)
        return layer_number

    def _drop_own(self, layer_numbers: set[int]) -> None:
        for number in layer_numbers:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._table(number).name}")
        self._made -= layer_numbers

    def _numbers_listed(self) -> set[int]:
        matches = (
            re.fullmatch(rf"{re.escape(self._prefix)}(\d+)", name)
            for name in self._warehouse.table_names()
        )
        return {int(match[1]) for match in matches if match}

    def _numbers_in_use(self) -> list[int]:
        view_sql = (
            self._view.details().get("view_text", "") if self._view.exists() else ""
        )
        return sorted(
            {
                int(number)
                for number in re.findall(
                    rf"\.`{re.escape(self._prefix)}(\d+)`", view_sql
                )
            }
        )

    def _table(self, layer_number: int) -> CatalogTable:
        return self._warehouse.table(f"{self._prefix}{layer_number}")

    def _layer(self, layer_number: int) -> Layer:
        table = self._table(layer_number)
        return Layer(layer_number, table, *table.bucketing(), **table.figures())

    def _base_buckets(self, layers: Sequence[Layer] = ()) -> int:
        buckets_for_row_count = math.ceil(
            sum(layer.rows for layer in layers) / ROWS_PER_BUCKET
        )
        required_buckets = max(
            self._buckets or get_shuffle_partitions(self._spark),
            buckets_for_row_count,
            *(layer.buckets for layer in layers),
        )
        return min(
            required_buckets,
            int(self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )

    def _checked_schema(self, layout: TableLayout) -> StructType:
        if (
            existing_schema := self.read().schema.simpleString()
        ) != layout.schema.simpleString():
            raise ValueError(
                f"{self.name} has the columns {existing_schema}; migrate it before loading {layout.columns}"
            )
        return layout.schema


def _merge_layers_sql(layers: Sequence[Layer]) -> str:
    """Build SQL that selects each key's row from its newest layer. Each join task hashes only one bucket of a smaller layer."""
    join_keys = ", ".join(quote_identifiers(layers[0].key))
    subqueries = []
    for index, layer in enumerate(layers):
        newer_scans = (
            f"(SELECT /*+ SHUFFLE_HASH(t) */ * FROM {newer_layer.table.name} t)"
            for newer_layer in layers[index + 1 :]
        )
        subqueries.append(
            f"SELECT * FROM {layer.table.name}"
            + "".join(f" ANTI JOIN {scan} USING ({join_keys})" for scan in newer_scans)
        )
    columns = ", ".join(quote_identifiers(layers[0].table.read().columns))
    return "\nUNION ALL\n".join(
        f"SELECT {columns} FROM ({subquery})" for subquery in subqueries
    )


def _get_changed_rows(
    incoming_df: DataFrame, layer_dfs: Sequence[DataFrame], layout: TableLayout
) -> DataFrame:
    """Return the inserts and updates in a batch with one row per key. Updated rows keep their existing serial ID."""
    key_columns = list(layout.key)

    def join_existing_rows(df: DataFrame, layer_df: DataFrame) -> DataFrame:
        existing_df = layer_df.select(
            *quote_identifiers(key_columns), struct("*").alias("_own")
        )
        return (
            df.join(existing_df.hint("merge"), key_columns, "left")
            .withColumn("_old", coalesce("_own", "_old"))
            .drop("_own")
        )

    joined_df = reduce(
        join_existing_rows, layer_dfs, incoming_df.withColumn("_old", lit(None))
    )
    existing_row = col("_old")
    if layout.serial:
        joined_df = joined_df.withColumn(layout.serial, existing_row[layout.serial])
    if layout.version:
        joined_df = joined_df.where(
            existing_row[layout.version].isNull()
            | (column(layout.version) >= existing_row[layout.version])
        )
    columns = quote_identifiers(incoming_df.columns)
    return joined_df.where(~struct(*columns).eqNullSafe(existing_row)).select(*columns)
