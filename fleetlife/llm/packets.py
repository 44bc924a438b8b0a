"""Shuffle one row per word of a corpus using only a few bytes per row.

A Spark row of two or three integers is several times larger than the data it holds. To avoid that overhead, each
task packs all its rows for a shard into a single compressed packet, and Spark groups the packets by shard.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from fleetlife.llm.arrays import (
    factorize_keys,
    sizes_to_offsets,
    row_hashes,
    run_starts,
    iter_text_blocks,
)

PACKET_SCHEMA = "shard int, payload binary"

# Values at or above this marker are stored at full width; smaller values are split into three byte planes.
_WIDE_VALUE_MARKER = (1 << 24) - 1

Columns = Sequence[np.ndarray]


def pack_columns(columns: Columns) -> bytes:
    """Compress 64-bit integer columns. Small values and ascending (delta-encoded) columns compress best."""
    # Byte planes benefit from entropy coding and long runs; searching for short matches would only cost time.
    zstd_params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, min_match=7, hash_log=8
    )
    compress = zstandard.ZstdCompressor(compression_params=zstd_params).compress
    parts = []
    for column in columns:
        values = column.astype(np.uint64)
        is_sorted = bool((values[1:] >= values[:-1]).all())
        if is_sorted:
            values[1:] = values[1:] - values[:-1]
        max_value, wide_bytes = int(values.max(initial=1)), b""
        if max_value >= _WIDE_VALUE_MARKER:
            wide_bytes, values = compress(
                values[values >= _WIDE_VALUE_MARKER].tobytes()
            ), np.minimum(values, _WIDE_VALUE_MARKER)
        values = values.astype(np.uint32)
        planes = (
            compress((values >> shift).astype(np.uint8)) if max_value >> shift else b""
            for shift in (0, 8, 16)
        )
        parts += [bytes([is_sorted]), wide_bytes, *planes]
    return np.array([len(parts), *map(len, parts)], "<u4").tobytes() + b"".join(parts)


def unpack_columns(payload: bytes) -> list[np.ndarray]:
    """Decode a ``pack_columns`` payload into signed integer columns."""
    decompress = zstandard.ZstdDecompressor().decompress
    n_parts = int.from_bytes(payload[:4], "little")
    offsets = sizes_to_offsets(np.frombuffer(payload, "<u4", n_parts, 4)) + 4 * (
        n_parts + 1
    )
    parts = [payload[start:stop] for start, stop in pairwise(offsets.tolist())]
    columns = []
    for part_idx in range(0, n_parts, 5):
        [is_sorted], wide_bytes, low_plane, *high_planes = parts[
            part_idx : part_idx + 5
        ]
        values = np.frombuffer(decompress(low_plane), np.uint8).astype("<i8")
        for byte_idx, plane in enumerate(filter(None, high_planes), start=1):
            values.view(np.uint8)[byte_idx::8] = np.frombuffer(
                decompress(plane), np.uint8
            )
        if wide_bytes:
            values[values == _WIDE_VALUE_MARKER] = np.frombuffer(
                decompress(wide_bytes), "<i8"
            )
        columns.append(values.cumsum(out=values) if is_sorted else values)
    return columns


def unpack_packets(packets: pa.Table) -> list[np.ndarray]:
    """Decode a shard's packets and concatenate their columns, dropping the shard id column."""
    return _concat_columns(
        unpack_columns(payload.as_py())[1:] for payload in packets["payload"]
    )


@dataclass(frozen=True)
class ShardRouter:
    """Routes rows to one of ``count`` shards.

    A block is split into at most ``fan_out`` packets; otherwise packets would shrink to single rows as the
    corpus grows. With more shards than that, routing takes several hops, each narrowing the range of shards.
    """

    count: int
    fan_out: int = 512

    def of(self, *key_columns: np.ndarray) -> np.ndarray:
        """Return each row's shard id by hashing its key columns."""
        return (((row_hashes(*key_columns) >> 32) * self.count) >> 32).view(np.int64)

    def scatter(self, shard_ids: np.ndarray, columns: Columns) -> pa.RecordBatch:
        """Pack rows into ``PACKET_SCHEMA`` packets by destination shard. Runs within a task."""
        return _build_packets([shard_ids, *columns], self._spans[0])

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Group the packets from ``scatter`` by destination shard, ready for ``unpack_packets``."""
        for span, next_span in pairwise(self._spans):
            salted_packets = packets.withColumn(
                "lane", pmod(xxhash64("payload"), lit(span))
            )
            packets = salted_packets.groupBy("shard", "lane").applyInArrow(
                _make_relay(next_span), PACKET_SCHEMA
            )
        return packets.groupBy("shard")

    @property
    def _spans(self) -> list[int]:
        """The number of shards a packet covers at each hop."""
        spans = [1]
        while math.ceil(self.count / spans[0]) > self.fan_out:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def find_duplicate_key_rows(
    texts: DataFrame,
    shards: ShardRouter,
    extract_rows: Callable[[pa.RecordBatch], Columns],
    column_names: Sequence[str],
) -> DataFrame:
    """Apply ``extract_rows`` to each block of texts and return the rows whose key occurs more than once overall.

    The columns are 64-bit integers named by ``column_names``; the first two are the key and the document id.
    Each block sends a key to its shard only once. Its other rows with that key are known duplicates and are
    partitioned by document, so that a hot key cannot skew a shard.
    """

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            keys, doc_ids, *other_columns = extract_rows(block)
            codes, is_first = factorize_keys(keys)
            is_duplicate = np.bincount(codes)[codes] > 1
            yield shards.scatter(
                shards.of(np.where(is_first, keys, doc_ids)),
                [is_duplicate, keys, doc_ids, *other_columns],
            )

    def keep_duplicates(packets: pa.Table) -> pa.Table:
        is_duplicate, *columns = unpack_packets(packets)
        codes, _ = factorize_keys(columns[0])
        duplicate_idx = np.flatnonzero(is_duplicate | (np.bincount(codes)[codes] > 1))
        return pa.table(
            [column[duplicate_idx] for column in columns], list(column_names)
        )

    schema = ", ".join(f"{name} long" for name in column_names)
    return shards.deliver(texts.mapInArrow(route_rows, PACKET_SCHEMA)).applyInArrow(
        keep_duplicates, schema
    )


def _build_packets(columns: Columns, span: int) -> pa.RecordBatch:
    """Build one packet per ``span`` shards, preserving row order. The first column holds each row's shard id."""
    targets = columns[0] // span
    order = np.argsort(targets.astype(np.uint16), kind="stable")
    targets, columns = targets[order], [column[order] for column in columns]
    starts = run_starts(targets)
    payloads = [
        pack_columns([column[start:stop] for column in columns])
        for start, stop in pairwise([*starts, len(order)])
    ]
    return pa.record_batch(
        {
            "shard": targets[starts].astype(np.int32),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _make_relay(span: int) -> Callable[[pa.Table], pa.Table]:
    def relay(packets: pa.Table) -> pa.Table:
        return pa.table(
            _build_packets(
                _concat_columns(
                    unpack_columns(payload.as_py()) for payload in packets["payload"]
                ),
                span,
            )
        )

    return relay


def _concat_columns(tables: Iterator[Columns]) -> list[np.ndarray]:
    return [np.concatenate(parts) for parts in zip(*tables)]
