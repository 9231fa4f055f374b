"""Global sort for wide rows that shuffles data in a compressed columnar format.

Spark's shuffle format uses eight bytes plus padding per field and compresses unrelated fields together, so records with
many short strings grow to several times their stored size. Here each task shuffles each range's rows as Parquet blobs.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from panelprep.functions.columns import quote_identifiers, column
from panelprep.operators.ordering import compute_quantile_boundaries

# Bytes a task buffers before serializing, so that each range's blob has enough rows to compress well.
BUFFER_BYTES = 64 * 2**20

# Pickle this module's functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sort_into_range_partitions(
    frame: DataFrame, order_by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Sort ascending, nulls first, into at most ``num_partitions`` evenly sized, globally ordered range partitions.

    The first sort column must be numeric with few rows per value. It is scanned an extra time to find the boundaries.
    """
    # Use positional names because mapInArrow can't handle column names that contain dots.
    field_names = [f"field_{i}" for i in range(len(frame.columns))]
    keyed_df = frame.select(column(order_by[0]).cast("double"), "*").toDF(
        "_key", *field_names
    )
    cuts = np.sort(compute_quantile_boundaries(keyed_df, "_key", num_partitions))
    packed_df = keyed_df.mapInArrow(
        lambda batches: _pack_batches(batches, cuts), "range int, packet binary"
    )
    unpacked_df = packed_df.repartitionById(len(cuts) + 1, "range").mapInArrow(
        _unpack_batches, keyed_df.schema[1:]
    )
    return unpacked_df.toDF(*frame.columns).sortWithinPartitions(
        *quote_identifiers(order_by)
    )


def _pack_batches(
    batches: Iterable[pa.RecordBatch], cuts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for table in _buffer_batches(batches):
        partition_ids = np.searchsorted(
            cuts, table[0].fill_null(-np.inf).to_numpy(), side="right"
        )
        rows = table.remove_column(0).take(np.argsort(partition_ids, kind="stable"))
        unique_ids, row_counts = np.unique(partition_ids, return_counts=True)
        blobs = [
            _serialize_to_parquet(rows.slice(end - count, count))
            for count, end in zip(row_counts, np.cumsum(row_counts))
        ]
        yield pa.record_batch(
            {
                "range": unique_ids.astype(np.int32),
                "packet": pa.array(blobs, pa.binary()),
            }
        )


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_to_parquet(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    string_cols = [
        field.name for field in rows.schema if pa.types.is_string(field.type)
    ]
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=string_cols,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for blob in (blob for batch in batches for blob in batch["packet"]):
        yield from pq.ParquetFile(blob.as_buffer()).iter_batches(use_threads=False)
