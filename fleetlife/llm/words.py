"""Compute 64-bit hashes of the words and word shingles in a batch of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Hashing is ASCII case-insensitive. Words or shingles with the same hash are treated as equal.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from fleetlife.llm.arrays import (
    block_bounds,
    leading_bytes,
    splitmix64,
    sizes_to_offsets,
    ranges,
    utf8_buffers,
)

# Words of up to this many bytes use vectorised hashing, eight bytes per step; longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_MULTIPLIER = 0x9E3779B97F4A7C15

# Text block size, small enough for the words to stay in the CPU cache during hashing.
_CACHED_BYTES = 128 << 10


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``offsets`` (per text) and ``starts`` and ``ends`` (per word) are byte offsets into the UTF-8 buffer ``data``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts into words. A null text has no words."""
        data, offsets = utf8_buffers(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        lowercase = np.zeros(len(self.data) + 8, np.uint8)
        lowercase[:-8] = (
            self.data
            | ((self.data >= ord("A")) & (self.data <= ord("Z"))).view(np.uint8) * 0x20
        )
        sizes = self.ends - self.starts
        hashes = splitmix64(
            splitmix64(sizes) ^ leading_bytes(lowercase, self.starts, sizes)
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            hashes[pending] = splitmix64(
                hashes[pending]
                ^ leading_bytes(lowercase, self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                lowercase[self.starts[i] : self.ends[i]]
            )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles in order, and each text's offsets into them.

        A text with fewer than ``size`` words yields a single shingle, and a text with no words yields none.
        """
        n_words = np.diff(self.bounds)
        text_starts = self.bounds[:-1] + size * np.arange(len(n_words))
        padded = np.zeros(len(self.starts) + size * (len(n_words) + 1), np.uint64)
        padded[ranges(text_starts, n_words)] = self.hashes()
        window_hashes = padded[:-size].copy()
        for step in range(1, size):
            window_hashes *= _MULTIPLIER
            window_hashes += padded[step : step - size]
        counts = np.maximum(n_words - size + 1, n_words > 0)
        return splitmix64(window_hashes[ranges(text_starts, counts)]).view(
            np.int64
        ), sizes_to_offsets(counts)


def compute_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Words.shingles`` for one or more texts, for callers that do not need the words themselves."""
    block_results = [
        Words.of(texts[start:stop]).shingles(size)
        for start, stop in block_bounds(texts, _CACHED_BYTES)
    ]
    shingles, bounds = zip(*block_results)
    return np.concatenate(shingles), sizes_to_offsets(
        np.concatenate(list(map(np.diff, bounds)))
    )
