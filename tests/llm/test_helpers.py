"""Tests for the array, fold and shuffle helpers shared by the corpus operators."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from panelprep.llm import arrays, packets, shared_keys, tasks
from panelprep.llm.folds import scan_left
from panelprep.llm.tasks import (
    SHUFFLE_CLEANUP,
    map_partitions,
    save,
    saved_alone,
    slice_batches,
)
from panelprep.workspace import get_shared_folder


@pytest.mark.parametrize("width", [1, 2, 5, 16, 50])
def test_rolling_hashes_match_iff_windows_are_equal(width):
    values = np.tile(np.random.default_rng(0).integers(0, 3, 80), 2).astype(np.uint64)
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    hashes = arrays.rolling_hashes(values, width)
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )
    assert arrays.sliding_minimum(values, width).tolist() == [
        min(window) for window in windows
    ]
    assert not len(arrays.rolling_hashes(values[: width - 1], width))


def test_span_hashes_depend_on_every_byte_and_ignore_position():
    spans = list(
        {bytes(size) for size in range(60)}
        | {bytes(i) + b"x" + bytes(50 - i) for i in range(51)}
    )
    data, offsets = arrays.flat(pa.array(spans + spans[::-1]))
    hashes = arrays.hash_spans(data, offsets[:-1], offsets[1:]).tolist()
    assert len(set(hashes)) == len(spans)
    assert hashes == hashes[::-1]


def test_slice_batches_limits_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["x" * 300, None, "", "y" * 5_000] * 10})
    slices = list(slice_batches([batch], "text", 1_000))
    assert pa.Table.from_batches(slices) == pa.Table.from_batches([batch])
    assert max(map(len, slices)) <= 4


def test_scan_left_accumulates_across_block_boundaries(frame):
    lists = [list(range(size)) for size in (0, 1, 64, 65, 200)]
    sums = frame("items array<int>", *zip(lists)).select(
        scan_left(col("items"), lit(7), lambda acc, x: acc + x)
    )
    assert [row[0] for row in sums.collect()] == [
        list(accumulate(items, initial=7))[1:] for items in lists
    ]


def test_hot_key_sends_only_two_records_per_buffer_to_unsalted_shard():
    keys = np.full(1_000, 12_345 << 32, np.uint64)
    buffers = [
        shared_keys._assign_salted_shards(keys, np.arange(1_000) + start, 100_000)
        for start in range(0, 20_000, 1_000)
    ]
    shard_sizes = np.bincount(np.concatenate(buffers).astype(np.int64))
    assert shard_sizes[12_345] == 2 * len(buffers)
    assert shard_sizes.max() < 1_000


def test_intermediate_outputs_are_deleted_after_step(spark):
    @saved_alone
    def double_ids(df):
        return save(df, "on-the-way").select((col("id") * 2).alias("id"))

    assert sorted(row.id for row in double_ids(spark.range(3)).collect()) == [0, 2, 4]
    assert not list(Path(get_shared_folder(spark)).glob("*/on-the-way*"))
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"


def test_overlapping_cleanup_scopes_restore_session_config(spark):
    first, second = (tasks._eager_shuffle_cleanup(spark) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"


@pytest.mark.parametrize("size", [0, 1, 2, 300])
def test_packet_serialization_round_trips(size):
    hashes = arrays.mix64(np.arange(1, size + 1))
    fields = np.array(
        [hashes, np.sort(hashes), hashes >> 41, hashes * 0, hashes * 0 + (2**64 - 1)]
    )
    assert np.array_equal(packets.unpack(packets.pack(fields)), fields)


def test_routing_to_many_shards_limits_fan_out_and_ignores_input_order():
    keys = arrays.mix64(np.arange(1_000_000))
    first, retried = (
        packets.Exchange.to(1_000_000).send(batch % 1_000_000, [batch])
        for batch in (keys, keys[::-1])
    )
    assert len(first) <= packets.FAN_OUT and first["shard"] == retried["shard"]


def test_multi_hop_exchange_routes_records_to_target_shards(spark):
    exchange = packets.Exchange(shards=23, fan_out=3)

    def send(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield packets.packets_to_columns(
                exchange.send(ids % 23, [ids]), exchange.send(ids * 0, [ids], 1)
            )

    received = exchange.deliver(
        map_partitions(spark.range(200, numPartitions=3), send, packets.PACKET)
    ).collect()
    records = sorted(
        (row.kind, value, row.shard)
        for row in received
        for value in packets.unpack(row.packet)[0]
    )
    assert records == [
        *((0, value, value % 23) for value in range(200)),
        *((1, value, 0) for value in range(200)),
    ]
