"""Batched shuffle of integer records, for when there are far too many to shuffle as individual rows.

Records are batched into compressed packets. A sender emits at most ``FAN_OUT`` packets, so they stay large regardless
of the shard count. With more shards than that, a packet is routed to an intermediate shard near its records' targets,
which forwards them. Each hop resolves one more digit of the target shard id and spreads the load evenly across shards.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from panelprep.llm.arrays import mix64, find_run_bounds
from panelprep.llm.tasks import Columns, map_shards

FAN_OUT = 1_024
PACKET = "shard int, kind int, packet binary"

Fields = Sequence[np.ndarray]

# A worker runs one task at a time, so these are never used concurrently.
_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()
_OWN_CODE_TABLE = zstandard.COMPRESSOBJ_FLUSH_BLOCK


@dataclass(frozen=True)
class Exchange:
    """Routes records to ``shards`` shards. Records are passed as one array per field; fields vary by ``kind``."""

    shards: int
    fan_out: int

    @classmethod
    def to(cls, shards: int) -> "Exchange":
        return cls(shards, FAN_OUT)

    def send(self, targets: np.ndarray, fields: Fields, kind: int = 0) -> pa.Table:
        """Build the ``PACKET`` rows that route each record towards its shard in ``targets``. Runs inside a task."""
        return _partition_into_packets(
            targets.astype(np.uint64, copy=False), fields, kind, self._spans()[0]
        )

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Forward the output of :meth:`send` through any remaining hops, so each packet has its final shard."""
        for span in self._spans()[1:]:
            packets = map_shards(packets, partial(_forward_packets, span=span), PACKET)
        return packets

    def _spans(self) -> list[int]:
        """Return the number of consecutive target shards that a packet covers after each hop."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def decode_packets(packets: pa.Table, fields: int, kind: int = 0) -> np.ndarray:
    """Decode the delivered packets of the given kind into an array with one row per field."""
    return np.hstack(
        [np.empty((fields, 0), np.uint64), *iter_decoded_packets(packets, kind)]
    )


def iter_decoded_packets(packets: pa.Table, kind: int = 0) -> Iterator[np.ndarray]:
    """Like :func:`decode_packets`, but decode one packet at a time."""
    return map(
        unpack, packets["packet"].filter(packets["kind"].to_numpy() == kind).to_pylist()
    )


def packets_to_columns(*packets: pa.Table) -> Columns:
    """Concatenate the results of :meth:`Exchange.send` into a task's output columns."""
    table = pa.concat_tables(packets)
    return dict(zip(table.column_names, table.columns))


def pack(fields: Fields) -> bytes:
    """Compress equal-length integer arrays, delta-encoding sorted ones and using the minimum byte width for each."""
    header, planes = [len(fields), len(fields[0])], []
    for field in fields:
        values = field.astype("<u8", copy=False)
        is_sorted = bool((values[1:] >= values[:-1]).all())
        encoded = (
            values[1:] - values[:-1] if is_sorted else np.ascontiguousarray(values[1:])
        )
        width = (int(encoded.max(initial=0)).bit_length() + 7) // 8
        header += [2 * width + is_sorted, values[0] if len(values) else 0]
        # Group bytes by significance into planes, except for hashes, which only repeat as whole values.
        planes += (
            [encoded]
            if width == 8
            else [encoded.view(np.uint8)[i::8].copy() for i in range(width)]
        )
    parts = (np.array(header, "<u8"), *planes)
    stream = _COMPRESSOR.compressobj(size=sum(part.nbytes for part in parts))
    return b"".join(
        [
            *(stream.compress(part) + stream.flush(_OWN_CODE_TABLE) for part in parts),
            stream.flush(),
        ]
    )


def unpack(packet: bytes) -> np.ndarray:
    """Decode the output of :func:`pack` into an array with one row per field."""
    data = np.frombuffer(_DECOMPRESSOR.decompress(packet), np.uint8)
    n_fields, n_records = data[:16].view("<u8").tolist()
    fields = np.zeros((n_fields, n_records), "<u8")
    offset = 16 * (n_fields + 1)
    for field, (encoding, first_value) in zip(
        fields, data[16:offset].view("<u8").reshape(-1, 2).tolist() if n_records else ()
    ):
        (width, is_sorted), field[0] = divmod(encoding, 2), first_value
        payload, field_bytes = data[
            offset : (offset := offset + width * (n_records - 1))
        ], field[1:].view(np.uint8)
        if width == 8:
            field_bytes[:] = payload
        else:
            for i, plane in enumerate(payload.reshape(width, n_records - 1)):
                field_bytes[i::8] = plane
        if is_sorted:
            np.cumsum(field, out=field)
    return fields


def _partition_into_packets(
    targets: np.ndarray, fields: Fields, kind: int, span: int
) -> pa.Table:
    groups, fields = (
        (targets // span, [*fields, targets]) if span > 1 else (targets, fields)
    )
    if (groups[1:] < groups[:-1]).any():
        order = np.argsort(
            groups.astype(np.min_scalar_type(groups.max())), kind="stable"
        )
        groups, fields = groups[order], [field[order] for field in fields]
    bounds = find_run_bounds(groups)
    packets = [
        pack([field[start:end] for field in fields])
        for start, end in pairwise(bounds.tolist())
    ]
    # Choose the intermediate shard by an order-independent hash of the records, so task retries route identically.
    shard_offsets = (
        np.add.reduceat(mix64(fields[0]), bounds[:-1]) % span if span > 1 else 0
    )
    shards = (groups[bounds[:-1]] * span + shard_offsets).astype(np.int32)
    return pa.table(
        {
            "shard": shards,
            "kind": np.full_like(shards, kind),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def _forward_packets(packets: pa.Table, span: int) -> Columns:
    kinds, forwarded = packets["kind"].to_numpy(), []
    for kind in np.unique(kinds):
        *fields, targets = np.hstack(
            [
                unpack(packet)
                for packet in packets["packet"].filter(kinds == kind).to_pylist()
            ]
        )
        forwarded.append(_partition_into_packets(targets, fields, kind, span))
    return packets_to_columns(*forwarded)
