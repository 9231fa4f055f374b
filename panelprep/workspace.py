"""Intermediate results in the cluster's shared folder, ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet there, so a lost executor costs a re-read and nothing more.
"""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType

log = logging.getLogger(__name__)

SHARED_FOLDER = "spark.checkpoint.dir"
MAX_LOCAL_ROWS = 10_000

Item = TypeVar("Item")
Result = TypeVar("Result")

_RUN_FOLDER = f"panelprep-{uuid.uuid4().hex[:12]}"


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and fully qualified path for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode can fall back to a temporary folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelprep-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{_RUN_FOLDER}/{label}-{uuid.uuid4().hex[:12]}"


class _ScratchFolderManager:
    """Allocates scratch folders and tracks them for cleanup."""

    def __init__(self) -> None:
        self._made = []

    def new_folder(self, spark: SparkSession, label: str) -> str:
        folder = new_folder(spark, label)
        self._made.append(resolve_hadoop_path(spark, folder))
        return folder

    def clear(self) -> None:
        try:
            while self._made:
                file_system, path = self._made.pop()
                file_system.delete(path, True)
        except (Py4JError, OSError) as error:
            log.warning("Intermediate results remain in %s: %s", _RUN_FOLDER, error)


_process_scratch = _ScratchFolderManager()
_current_scratch: ContextVar[_ScratchFolderManager] = ContextVar(
    "scratch", default=_process_scratch
)
atexit.register(_process_scratch.clear)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete results materialized inside the block when it exits, rather than at process exit."""
    manager = _ScratchFolderManager()
    token = _current_scratch.set(manager)
    try:
        yield
    finally:
        _current_scratch.reset(token)
        manager.clear()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Allocate a :func:`new_folder` that is deleted when the current :func:`scratch_scope` or the process exits."""
    return _current_scratch.get().new_folder(spark, label)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back, so it is computed once and has size statistics."""
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, label)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def materialize_with_metrics(
    frame: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect aggregate metrics during the write, avoiding an extra scan."""
    observation = Observation()
    stored_df = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        label,
    )
    return stored_df, observation.get


def materialize_summary(summary_df: DataFrame, label: str) -> DataFrame:
    """Compute grouped aggregates for reuse. Small results become a local DataFrame; larger ones are materialized."""
    rows = summary_df.take(MAX_LOCAL_ROWS + 1)
    if len(rows) > MAX_LOCAL_ROWS:
        return materialize(summary_df, label)
    return create_local_dataframe(summary_df.sparkSession, rows, summary_df.schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from ``collect``-style rows. It has size statistics and needs no Python workers."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    for name in (field.name for field in schema if field.dataType == TimestampType()):
        # Collected timestamps are naive datetimes in the system time zone, which Arrow would interpret as UTC.
        for record in records:
            record[name] = record[name] and record[name].astimezone(UTC)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Call ``work`` on a small number of items, one thread each, so their Spark jobs run concurrently."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
