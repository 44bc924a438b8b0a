"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# A task works on about this much text at a time, which bounds its memory.
BLOCK_BYTES = 4 << 20

# This many values stay in a processor's cache from one operation to the next.
_CACHED_VALUES = 1 << 14

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of whole rows with about ``BLOCK_BYTES`` in their ``text`` column.

    What Arrow used for a block goes back to the system before the next, since workers outlive their tasks.
    """
    for batch in batches:
        for first, stop in block_bounds(batch["text"]):
            yield batch[first:stop]
            pa.default_memory_pool().release_unused()


def block_bounds(
    texts: pa.Array, n_bytes: int | None = None
) -> Iterator[tuple[int, int]]:
    """The ranges of rows that make blocks of about ``n_bytes``, by default ``BLOCK_BYTES``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return pairwise(
        [
            *run_starts((np.cumsum(sizes) - sizes) // (n_bytes or BLOCK_BYTES)),
            len(texts),
        ]
    )


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets that part them. A null is an empty text."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def leading_bytes(
    padded: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Up to eight of the ``sizes`` bytes from each start, as one integer. The bytes must end in eight spare ones."""
    return (
        np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))[starts]
        & _LOW_BYTES[np.minimum(sizes, 8)]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finaliser."""
    mixed = values.view(np.uint64).copy()
    for first in range(0, len(mixed), _CACHED_VALUES):
        part = mixed[first : first + _CACHED_VALUES]
        part ^= part >> 30
        part *= 0xBF58476D1CE4E5B9
        part ^= part >> 27
        part *= 0x94D049BB133111EB
        part ^= part >> 31
    return mixed


def row_hashes(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of some 64-bit integer columns."""
    hashes = np.uint64(0x9E3779B97F4A7C15)
    for column in columns:
        hashes = splitmix64(hashes + column.view(np.uint64))
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + size)``, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The lists that the offsets cut ``values`` into."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the row before them in some column."""
    differs = np.arange(len(columns[0])) == 0
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(differs)


def find_true_runs(marked: np.ndarray) -> list[list[int]]:
    """``[start, stop)`` of each run of marked places."""
    padded = np.zeros(len(marked) + 2, bool)
    padded[1:-1] = marked
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()


def lookup_indices(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in ``table``; -1 if it is absent."""
    index = pd.Index(table, copy=False)
    if index.is_unique:
        return index.get_indexer(keys)
    firsts = np.flatnonzero(~index.duplicated())
    return np.append(firsts, -1)[index[firsts].get_indexer(keys)]


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys numbered in order of first appearance, and whether each row is such a first."""
    codes, _ = pd.factorize(keys, size_hint=len(keys))
    return codes, np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
