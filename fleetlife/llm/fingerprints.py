"""Document fingerprints based on content-defined chunking.

A gear hash over the last 32 bytes determines chunk boundaries, so an edit only shifts nearby boundaries.
Chunking is normalised (Xia et al., 2016): the boundary condition is stricter below the average size and looser above.
A fingerprint is the sorted set of a text's chunks, each a 64-bit digest whose low bits encode the chunk length.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrow_udf,
    coalesce,
    expr,
    size,
    try_divide,
)

from fleetlife.llm.arrays import (
    block_bounds,
    to_list_array,
    splitmix64,
    run_starts,
    utf8_buffers,
)

_WINDOW = 32
_GEAR = splitmix64(np.arange(1, 257)).astype(np.uint32)


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunks of about ``2 ** bits`` UTF-8 bytes (0.5x to 4x; a text's last chunk may be shorter).

    ``normalisation`` is the number of bits by which the boundary condition is tightened or relaxed.
    """

    bits: int = 6
    normalisation: int = 2

    def __post_init__(self):
        if not (6 <= self.bits <= 16 and 0 <= self.normalisation < self.bits):
            raise ValueError("bits must be from 6 to 16, and normalisation below that")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute each text's fingerprint from its full content alone. Null or empty text gives an empty array."""

        @arrow_udf("array<long>")
        def fingerprint_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._fingerprints(texts[start:stop])
                    for start, stop in block_bounds(texts)
                ]
            )

        return fingerprint_udf(text)

    def containment(self, source: Column, other: Column) -> Column:
        """Return the length-weighted fraction of chunks in ``source`` that also appear in ``other``.

        An empty ``source`` scores 1 if ``other`` is also empty, and 0 otherwise.
        """
        ratio = try_divide(
            self.weight(array_intersect(source, other)), self.weight(source)
        )
        return coalesce(ratio, (size(other) == 0).cast("double"))

    def weight(self, fingerprint: Column) -> Column:
        """Return the total size in bytes of a fingerprint's distinct chunks."""
        length_mask = self._longest - 1
        return aggregate(
            fingerprint,
            expr("0L"),
            lambda total, chunk: total + chunk.bitwiseAND(length_mask) + 1,
        )

    @property
    def _longest(self) -> int:
        return 4 << self.bits

    def _fingerprints(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = utf8_buffers(texts)
        boundaries = self._cuts(data, offsets)
        content = data.tobytes()
        digests = [
            xxhash.xxh3_64_intdigest(content[start:stop])
            for start, stop in pairwise(boundaries)
        ]
        chunks = (
            np.array(digests, np.uint64).view(np.int64) & -self._longest
            | np.diff(boundaries) - 1
        )
        text_indices = np.searchsorted(offsets, boundaries[1:]) - 1
        chunks = chunks[np.lexsort([chunks, text_indices])]
        distinct = run_starts(text_indices, chunks)
        return to_list_array(
            np.searchsorted(text_indices[distinct], np.arange(len(texts) + 1)),
            chunks[distinct],
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> list[int]:
        """Find all chunk boundaries. The minimum chunk size covers the hash window, so other texts have no effect."""
        hashes = gear_hashes(data)
        avg_size = 1 << self.bits
        max_size = self._longest
        find_strict, find_loose = (
            (hashes < 1 << (32 - zero_bits)).tobytes().find
            for zero_bits in (
                self.bits + self.normalisation,
                self.bits - self.normalisation,
            )
        )
        boundaries = [0]
        start = 0
        min_size = avg_size // 2
        for end in offsets[1:].tolist():
            while start < end:
                target = start + avg_size
                boundary = (
                    find_strict(1, start + min_size - 1, target) + 1
                    or find_loose(1, target, start + max_size) + 1
                )
                start = min(boundary or start + max_size, end)
                boundaries.append(start)
        return boundaries


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit rolling hash ``hash = 2 * hash + gear[byte]`` at every byte, using window doubling."""
    hashes, width = _GEAR.take(data), 1
    while width < _WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes
