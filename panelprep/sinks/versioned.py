"""A keyed merge-on-read table for frequent small upserts, such as streaming micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from panelprep.functions.columns import quote_identifiers, quoted
from panelprep.operators.dedup import last_per_key
from panelprep.operators.joins import filter_by_keys, estimate_source_bytes
from panelprep.operators.merge import upsert_rows
from panelprep.sinks.buckets import compute_bucket_id, prune_buckets
from panelprep.sinks.catalog import CatalogTable, Warehouse
from panelprep.sinks.table import TableLayout, assert_non_null_keys
from panelprep.workspace import get_shuffle_partitions

# Compact when the recent table exceeds both this fraction of the base table's size and this number of bytes.
COMPACTION_SHARE = 0.25
COMPACTION_BYTES = 64 * 1024**2


def is_compaction_due(base: CatalogTable, recent: CatalogTable) -> bool:
    """Return whether the recent table is large enough to justify rewriting the base table."""
    return estimate_source_bytes(recent.read()) > max(
        COMPACTION_BYTES, COMPACTION_SHARE * estimate_source_bytes(base.read())
    )


class VersionedTable:
    """A table of the latest version of each key, backed by ``<name>_base`` and ``<name>_recent``.

    Upserts only append to the recent table, so their cost scales with the batch rather than the table size. Reads merge
    the two tables by version, which tolerates late, out-of-order or duplicate rows and makes every step safe to replay.
    The view ``<name>`` exposes the current rows to SQL users. The base is bucketed and sorted by the key; ``buckets``
    sets the bucket count for a new base and defaults to the shuffle partition count.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        layout: TableLayout,
        buckets: int | None = None,
    ) -> None:
        self._layout = layout
        self.base = warehouse.table(f"{name}_base")
        self.recent = warehouse.table(f"{name}_recent")
        self.base.create_if_absent(
            layout, buckets=buckets or get_shuffle_partitions(warehouse.spark)
        )
        self.recent.create_if_absent(layout)
        columns, key_columns = (
            ", ".join(quote_identifiers(names))
            for names in (layout.schema.names, layout.key)
        )
        warehouse.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {warehouse.table(name).name} AS
            SELECT {columns} FROM (
                SELECT *, row_number() OVER (PARTITION BY {key_columns} ORDER BY {quoted(layout.version)} DESC) AS _age
                FROM (TABLE {self.base.name} UNION ALL TABLE {self.recent.name})
            )
            WHERE _age = 1
        """)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return upsert_rows(
            self.base.read(),
            self.recent.read(),
            self._layout.key,
            version=self._layout.version,
        )

    def current_rows(self, lookup_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in the materialized ``lookup_df``, scanning only the matching base buckets."""
        base_df, (bucket_columns, num_buckets) = self.base.read(), self.base.bucketing()
        keys_df = lookup_df.to(
            base_df.select(*quote_identifiers(self._layout.key)).schema
        )
        if num_buckets:
            base_df = prune_buckets(
                base_df,
                keys_df.agg(
                    collect_set(compute_bucket_id(bucket_columns, num_buckets))
                ).first()[0],
            )
        matched_df = filter_by_keys(base_df, keys_df).unionByName(
            filter_by_keys(self.recent.read(), keys_df)
        )
        return last_per_key(matched_df, self._layout.key, [self._layout.version])

    def upsert(self, rows: DataFrame) -> None:
        """Append ``rows`` to the recent table and run compaction if it is due."""
        self.recent.append(
            assert_non_null_keys(rows, self._layout.key).to(self._layout.schema)
        )
        if is_compaction_due(self.base, self.recent):
            self.compact()

    def compact(self) -> None:
        """Merge the recent rows into the base table. This doesn't change what :meth:`read` returns."""
        self.base.rewrite(self.read())
        self.recent.rewrite(self.recent.read().limit(0))
