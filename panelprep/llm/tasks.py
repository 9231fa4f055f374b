"""Running NumPy code in Spark tasks on pieces of bounded size, and keeping what it returns."""

import gc
import io
import math
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, wraps
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelprep.llm.arrays import find_run_bounds
from panelprep.workspace import (
    resolve_hadoop_path,
    new_folder,
    create_scratch_folder,
    scratch_scope,
    get_shuffle_partitions,
)

# Rows are worked on in slices of about this many bytes, so that the arrays made from them stay small.
SLICE_BYTES = 1 << 20
ROW_GROUP_BYTES = 32 << 20
REUSED_BYTES = 31 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, Any]

_apps_with_shipped_code: set[str] = set()
# For each session, the value of SHUFFLE_CLEANUP that each of its open scopes found.
_open_scopes: dict[int, list[str]] = {}
_scopes_lock = threading.Lock()


def ship_code(spark: SparkSession) -> None:
    """Make the library importable on executors where it isn't installed."""
    package = Path(__file__).resolve().parents[1]
    if (
        spark.sparkContext.applicationId in _apps_with_shipped_code
        or not package.is_dir()
    ):
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    file_system, path = resolve_hadoop_path(spark, new_folder(spark, "code") + ".zip")
    stream = file_system.create(path)
    stream.write(content.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(path.toString())
    _apps_with_shipped_code.add(spark.sparkContext.applicationId)


def slice_batches(
    batches: Iterable[pa.RecordBatch], weigh: Callable | str, limit: int = SLICE_BYTES
) -> Iterator:
    """Cut batches to about ``limit`` bytes, plus one row, of the column ``weigh`` or as that function counts."""
    for batch in batches:
        sizes = weigh(batch) if callable(weigh) else pc.binary_length(batch[weigh])
        # The constant stands for a row's other columns, so that a slice of empty texts is bounded too.
        weights = sizes.fill_null(0).to_numpy().astype(np.int64) + 64
        for start, end in pairwise(find_run_bounds(np.cumsum(weights) // limit)):
            yield batch.slice(start, end - start)


def map_partitions(
    frame: DataFrame, work: Callable[[Iterator], Iterable[Columns]], schema: str
) -> DataFrame:
    """``work(batches)`` for each partition; it yields the result's columns by name."""
    layout = _prepare_arrow_task(frame, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _tune_worker_memory()
        for columns in work(batches):
            yield from _table(columns, layout).to_batches()
        # A worker outlives its task, and would otherwise keep its peak memory while it waits for the next one.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return frame.mapInArrow(run, schema)


def map_slices(
    frame: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    weigh: Callable | str = "text",
) -> DataFrame:
    """``work(batch)`` for each of the :func:`slices`."""
    return map_partitions(
        frame, lambda batches: map(work, slice_batches(batches, weigh)), schema
    )


def map_shards(
    frame: DataFrame, work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """``work(rows)`` for each value of the column ``shard``. The caller keeps shards small."""
    layout = _prepare_arrow_task(frame, schema)
    return _group_by_shard(frame).applyInArrow(
        lambda rows: _apply_to_tables(work, layout, rows), schema
    )


def map_shard_pairs(
    left: DataFrame, right: DataFrame, work: Callable[..., Columns], schema: str
) -> DataFrame:
    """:func:`map_shards` for two tables. Either side of a shard may be empty."""
    layout = _prepare_arrow_task(left, schema)
    both = _group_by_shard(left).cogroup(_group_by_shard(right))
    return both.applyInArrow(
        lambda one, other: _apply_to_tables(work, layout, one, other), schema
    )


@dataclass(frozen=True)
class ShardedTable:
    """Saved rows, bucketed by their ``shard``, so that other rows can meet them many times while they stay in place."""

    name: str
    folder: str
    buckets: int

    def append(self, rows: DataFrame) -> None:
        """Add rows, in one file per bucket."""
        writer = rows.repartition(self.buckets, "shard").write.bucketBy(
            self.buckets, "shard"
        )
        writer.saveAsTable(
            self.name, "parquet", "append", path=self.folder, compression="none"
        )

    def map_with(
        self, other: DataFrame, work: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """:func:`map_shard_pairs` of this table and ``other``, which alone is shuffled."""
        layout = _prepare_arrow_task(other, schema)
        both = (
            other.sparkSession.table(self.name)
            .groupBy("shard")
            .cogroup(other.groupBy("shard"))
        )
        return both.applyInArrow(
            lambda stored, rows: _apply_to_tables(work, layout, stored, rows), schema
        )


@contextmanager
def sharded_table(spark: SparkSession) -> Iterator[ShardedTable]:
    """A new table in the shared folder. Buckets need an entry in the catalog, which lasts until the block ends."""
    name = f"panelprep_shards_{uuid.uuid4().hex}"
    try:
        yield ShardedTable(
            name, create_scratch_folder(spark, "shards"), get_shuffle_partitions(spark)
        )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def compute_shard_count(spark: SparkSession, total: float, per_shard: int) -> int:
    """Enough shards to keep each within ``per_shard``, and the same number for every shuffle partition."""
    partitions = get_shuffle_partitions(spark)
    return partitions * max(1, math.ceil(total / per_shard / partitions))


def total(frame: DataFrame, name: str) -> int:
    """The sum of a column; 0 for no rows."""
    return frame.agg(F.sum(name)).first()[0] or 0


def save(frame: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """Compute ``frame`` once into the shared folder, by default tightly compressed, and return a scan of it."""
    return _write(frame, create_scratch_folder(frame.sparkSession, label), compression)


def saved_alone(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function of a DataFrame so that its result is saved and nothing else of it stays on disk."""

    @wraps(build)
    def run(frame: DataFrame, *args: Any, **options: Any) -> DataFrame:
        folder = create_scratch_folder(frame.sparkSession, build.__name__.strip("_"))
        with scratch_scope(), _eager_shuffle_cleanup(frame.sparkSession):
            return _write(build(frame, *args, **options), folder)

    return run


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop each query's shuffle files when it ends. Later steps read saved tables and don't need them.

    Jobs may run side by side in one session, so only the last scope to end puts back what the first one found.
    """
    with _scopes_lock:
        found = _open_scopes.setdefault(id(spark), [])
        found.append(spark.conf.get(SHUFFLE_CLEANUP))
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _scopes_lock:
            spark.conf.set(SHUFFLE_CLEANUP, found.pop())


def _write(frame: DataFrame, folder: str, compression: str = "zstd") -> DataFrame:
    frame.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        folder, compression=compression
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _prepare_arrow_task(frame: DataFrame, schema: str) -> pa.Schema:
    ship_code(frame.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _group_by_shard(frame: DataFrame) -> GroupedData:
    # Dealing shards out in turn loads the partitions evenly, which hashing so few values would not.
    numbered = frame.withColumn("shard", col("shard").cast("int"))
    return numbered.repartitionById(
        get_shuffle_partitions(frame.sparkSession), "shard"
    ).groupBy("shard")


@cache
def _tune_worker_memory() -> None:
    """Fit a worker's memory management to many short tasks whose large arrays live for milliseconds."""
    # Fresh huge pages for each array can cost the kernel more than the work itself.
    np._core.multiarray._set_madvise_hugepage(False)
    # Once glibc has freed a block this large, it reuses the memory of all smaller ones instead of mapping them anew.
    np.empty(REUSED_BYTES, np.uint8)
    # Spark collects garbage after every task, and needn't walk the libraries. Arrow loads pandas when first used.
    pa.array([0])
    gc.freeze()


def _apply_to_tables(
    work: Callable[..., Columns], layout: pa.Schema, *tables: pa.Table
) -> pa.Table:
    _tune_worker_memory()
    return _table(work(*tables), layout)


def _table(columns: Columns, layout: pa.Schema) -> pa.Table:
    """The columns in the types of ``layout``. No columns mean no rows."""
    return (
        pa.table({name: columns[name] for name in layout.names}, layout)
        if columns
        else layout.empty_table()
    )
