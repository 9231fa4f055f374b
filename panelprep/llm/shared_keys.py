"""Find the hashes of each text that also occur in another text.

There may be one hash for every few bytes of the corpus, far too many to shuffle as rows. They are batched into packets
instead, at about four bytes per hash: the destination shard stands in for the remaining bits. Shards have a fixed
size, so the hash collision probability doesn't grow with the corpus.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelprep.llm.arrays import (
    to_binary_array,
    flat,
    mix64,
    lookup_indices,
    ranges,
    bounds_to_row_indices,
    find_run_bounds,
)
from panelprep.llm.packets import PACKET, Exchange, packets_to_columns, decode_packets
from panelprep.llm.tasks import (
    Columns,
    map_partitions,
    map_shards,
    compute_shard_count,
    slice_batches,
)

KEYS_PER_SHARD = 1_500_000
KEYS_PER_BUFFER = 1_000_000

KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def find_shared_keys(
    texts: DataFrame, column: str, extract_keys: KeyExtractor, expected_key_count: float
) -> DataFrame:
    """Return ``(node, shared)`` for each ``node`` in ``texts`` that shares a key with another node.

    ``extract_keys(batch)`` returns 64-bit hashes, distinct within a row, and their row indices. ``shared`` holds the
    low 32 bits of every shared key, with a false positive rate of about 1 in 3,000. Query it with :func:`is_shared`.
    """
    shards = compute_shard_count(texts.sparkSession, expected_key_count, KEYS_PER_SHARD)
    exchange = Exchange.to(shards)

    def send_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, nodes in _iter_key_buffers(
            slice_batches(batches, column), extract_keys
        ):
            yield packets_to_columns(
                exchange.send(
                    _assign_salted_shards(keys, nodes, shards),
                    [keys.astype(np.uint32), nodes],
                )
            )

    def filter_shared_keys(packets: pa.Table) -> Columns:
        keys, nodes = decode_packets(packets, 2)
        packed_keys = np.sort(keys << 32 | np.arange(len(keys), dtype=np.uint64))
        counts = np.diff(find_run_bounds(packed_keys >> 32))
        shared_idx = np.sort(
            packed_keys[np.repeat(counts > 1, counts)].astype(np.uint32)
        )
        return packets_to_columns(
            exchange.send(
                mix64(nodes[shared_idx]) % shards, [keys[shared_idx], nodes[shared_idx]]
            )
        )

    def collect_keys_by_node(packets: pa.Table) -> Columns:
        keys, nodes = decode_packets(packets, 2)
        order = np.argsort(nodes)
        bounds = find_run_bounds(nodes[order])
        return {
            "node": nodes[order[bounds[:-1]]],
            "shared": to_binary_array(keys[order].astype(np.uint32), bounds),
        }

    key_packets = exchange.deliver(
        map_partitions(texts.select("node", column), send_keys, PACKET)
    )
    return map_shards(
        exchange.deliver(map_shards(key_packets, filter_shared_keys, PACKET)),
        collect_keys_by_node,
        "node long, shared binary",
    )


def is_shared(keys: np.ndarray, rows: np.ndarray, shared: pa.Array) -> np.ndarray:
    """Return a mask of the keys that appear in their corresponding row of ``shared``."""
    shared_keys, bounds = flat(shared, np.uint32)
    return (
        lookup_indices(
            rows << 32 | keys.astype(np.uint32),
            bounds_to_row_indices(bounds) << 32 | shared_keys,
        )
        >= 0
    )


def _iter_key_buffers(
    batches: Iterator[pa.RecordBatch], extract_keys: KeyExtractor
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    keys, nodes = [], []
    for batch in batches:
        batch_keys, rows = extract_keys(batch)
        keys.append(batch_keys)
        nodes.append(batch["node"].to_numpy()[rows])
        if sum(map(len, keys)) >= KEYS_PER_BUFFER:
            yield np.concatenate(keys), np.concatenate(nodes)
            keys, nodes = [], []
    if sum(map(len, keys)):
        yield np.concatenate(keys), np.concatenate(nodes)


def _assign_salted_shards(
    keys: np.ndarray, nodes: np.ndarray, shards: int
) -> np.ndarray:
    """Assign each key to a shard by hash, salting frequent keys to reduce skew.

    A shard needs only two occurrences of a key to detect that it is shared. For keys with four or more, two go to
    the unsalted shard and the rest go together to a salted shard that varies per buffer.
    """
    order = np.argsort(keys)
    bounds = find_run_bounds(keys[order])
    counts = np.diff(bounds)
    frequent_idx = np.flatnonzero(counts >= 4)
    shard_keys = keys >> 32
    shard_keys[order[ranges(bounds[frequent_idx] + 2, counts[frequent_idx] - 2)]] += (
        mix64(nodes[:1] + 1) >> 32
    )
    return shard_keys % shards
