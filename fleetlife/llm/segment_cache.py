"""Cache token ids so each distinct word is tokenised once per Python worker, since most words are repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from fleetlife.llm.arrays import leading_bytes, to_list_array, row_hashes, utf8_buffers
from fleetlife.sources import files

# Maximum number of uncached segments converted to Python objects at a time.
_STEP = 512

_SLOT_BITS = 22

Encode = Callable[[list[str]], list[list[int]]]


class SegmentCache:
    """A cache of token ids for independently tokenised segments, cleared once it exceeds ``capacity`` bytes.

    The cache is direct-mapped: each segment hashes to a slot that points to the last segment stored there.
    Lookups compare the full segment, so a hash collision causes re-encoding but never returns wrong ids.
    """

    def __init__(self, capacity: int = 64 << 20):
        self._capacity = capacity
        self._forget()

    def encode(
        self, segments: pa.Array, offsets: np.ndarray, encode_fn: Encode
    ) -> pa.ListArray:
        """Return each text's token ids; text ``i`` spans segments ``offsets[i]:offsets[i + 1]``.

        Empty segments produce no ids.
        """
        if self._segments.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        segments, slots = segments.cast(pa.string()), _slots(segments)
        entry_idx = self._places.take(slots)
        miss_idx = np.flatnonzero(
            pc.not_equal(self._segments.take(entry_idx), segments)
        )
        new_segments = segments.take(miss_idx).dictionary_encode()
        entry_idx[miss_idx] = len(self._segments) + new_segments.indices.to_numpy()
        self._learn(new_segments.dictionary, encode_fn)
        self._places[slots[miss_idx]] = entry_idx[miss_idx]
        ids = self._ids.take(entry_idx)
        return to_list_array(ids.offsets.to_numpy()[offsets], ids.values)

    def _forget(self) -> None:
        self._places = np.zeros(1 << _SLOT_BITS, np.int32)
        self._segments, self._ids = pa.array([""]), pa.array([[]], pa.list_(pa.int32()))

    def _learn(self, new_segments: pa.Array, encode_fn: Encode) -> None:
        id_batches = (
            encode_fn(new_segments[start : start + _STEP].to_pylist())
            for start in range(0, len(new_segments), _STEP)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(pa.array(batch, self._ids.type) for batch in id_batches)]
        )
        self._segments = pa.concat_arrays([self._segments, new_segments])


def broadcast_with_worker_cache[T](
    spark: SparkSession, path: str, factory: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a fixed-size vocabulary file and return a getter that lazily applies ``factory`` to its bytes.

    Python workers retain broadcast values between tasks, so the constructed object is cached per worker.
    """
    broadcast = spark.sparkContext.broadcast({"file": files.read_bytes(spark, path)})
    if not broadcast.value["file"]:
        raise FileNotFoundError(path)

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["file"])
        return broadcast.value["built"]

    return get_or_create


def _slots(segments: pa.Array) -> np.ndarray:
    """Compute each segment's cache slot by hashing its size and its first and last eight bytes."""
    data, offsets = utf8_buffers(segments)
    padded = np.pad(data, (0, 8))
    sizes = np.diff(offsets)
    head = leading_bytes(padded, offsets[:-1], sizes)
    tail = leading_bytes(padded, np.maximum(offsets[:-1], offsets[1:] - 8), sizes)
    return (row_hashes(head, tail + sizes.view(np.uint64)) >> 64 - _SLOT_BITS).view(
        np.int64
    )
