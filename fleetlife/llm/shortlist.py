"""Task-local pruning of sources that resemble a text but cannot extend its duplicate spans."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from fleetlife.llm.arrays import factorize_keys, sizes_to_offsets, ranges, row_hashes

# Approximate number of (source, position) pairs evaluated per batch.
_MAX_CELLS = 1 << 16

# Index sources in small batches so that their shingles fit in the CPU cache.
_SOURCES_PER_BATCH = 32


class CandidateIndex:
    """Inverted index of ``sources`` by the shingles they share with ``texts``. Both are sequences of shingle arrays.

    Pruning uses upper bounds on the criteria of ``compare_passages``, so it introduces no false negatives.
    """

    def __init__(
        self,
        texts: Sequence[np.ndarray],
        sources: Sequence[np.ndarray],
        shingle: int,
        width: int,
        percent: int,
    ):
        self.shingle = shingle
        self.width = width
        self.percent = percent
        # Single-hash Bloom filter over the texts' shingles. False positives are harmless, as they are never queried.
        bloom_filter = np.zeros(4 << sum(map(len, texts)).bit_length(), bool)
        for query_shingles in texts:
            bloom_filter[query_shingles & len(bloom_filter) - 1] = True

        # One entry per source and shared shingle. A span containing two entries has at least ``high - low`` shingles.
        batches = [
            _build_index_entries(sources[i : i + _SOURCES_PER_BATCH], i, bloom_filter)
            for i in range(0, len(sources), _SOURCES_PER_BATCH)
        ]
        shingles, self._owners, self._lows, self._highs = map(
            np.concatenate, zip(*batches)
        )
        self._codes, vocabulary = pd.factorize(shingles)
        self._vocabulary = pd.Index(vocabulary)
        self._by_owner = sizes_to_offsets(
            np.bincount(self._owners, minlength=len(sources))
        )
        self._by_code = sizes_to_offsets(
            np.bincount(self._codes, minlength=len(self._vocabulary))
        )
        self._holders = self._owners[np.argsort(self._codes)]
        self._slots = np.full(len(self._vocabulary) + 1, -1)

    def promising(
        self,
        query_shingles: np.ndarray,
        anchors: np.ndarray,
        n_earlier: int,
        duplicate_mask: np.ndarray,
    ) -> Iterator[int]:
        """Yield the indices of sources that may match a word not yet in ``duplicate_mask``.

        Only sources among the first ``n_earlier`` that contain an anchor's shingle are considered.
        Words that the caller marks in ``duplicate_mask`` during iteration prune further sources.
        """
        codes = self._vocabulary.get_indexer(query_shingles)
        anchor_codes = np.fromiter(set(codes[anchors].tolist()) - {-1}, np.intp)
        anchor_sources = self._holders[_slice_indices(self._by_code, anchor_codes)]
        entries = _slice_indices(
            self._by_owner, np.flatnonzero(np.bincount(anchor_sources)[:n_earlier])
        )
        if not len(entries):
            return
        query_codes, is_first = factorize_keys(query_shingles)
        self._slots[codes] = query_codes
        slots = self._slots[self._codes[entries]]
        self._slots[codes] = -1
        source_ids = self._owners[entries]
        shingle_counts = np.append(np.bincount(query_codes), 0)
        has_min_overlap = (
            100 * np.bincount(source_ids, shingle_counts[slots])
            >= self.percent * self.width
        )
        entry_mask = has_min_overlap[source_ids] & (slots >= 0)
        sources = np.flatnonzero(has_min_overlap)
        entries = entries[entry_mask]
        slots = slots[entry_mask]
        rows = (np.cumsum(has_min_overlap) - 1)[source_ids[entry_mask]]

        batch_size = max(_MAX_CELLS // len(query_shingles), 1)
        for offset in range(0, len(sources), batch_size):
            batch_sources = sources[offset : offset + batch_size]
            batch_slice = slice(*rows.searchsorted([offset, offset + batch_size]))
            table = np.full((len(batch_sources), len(shingle_counts)), -1)
            table[rows[batch_slice] - offset, slots[batch_slice]] = entries[batch_slice]
            positions = np.flatnonzero((table >= 0).any(axis=0)[query_codes])
            for row in self._within_bounds(
                table.take(query_codes[positions], axis=1),
                positions,
                is_first,
                duplicate_mask,
            ):
                yield batch_sources[row]

    def _within_bounds(
        self,
        entries: np.ndarray,
        positions: np.ndarray,
        is_first: np.ndarray,
        duplicate_mask: np.ndarray,
    ) -> Iterator[int]:
        """Yield the rows with a span that passes the density and similarity bounds and is not fully masked.

        ``entries`` is indexed by source and position. Each bound is a cumulative score that the end of a span
        must reach, given its start.
        """
        is_shared, percent = entries >= 0, self.percent
        match_score = 100 * np.cumsum(is_shared, axis=1)
        segment_ids = np.cumsum(np.diff(positions, prepend=positions[0]) > self.width)
        density = match_score - percent * positions - 100 * len(is_first) * segment_ids
        similarity = match_score - percent * (
            np.cumsum(is_first)[positions]
            - np.cumsum(is_shared & is_first[positions], axis=1)
        )
        bounds = [
            (density - 100 + percent, _suffix_max_balances(density, is_shared)),
            (
                similarity - 100 - percent * self._lows[entries],
                _suffix_max_balances(
                    similarity - percent * self._highs[entries], is_shared
                ),
            ),
        ]
        rows = np.arange(len(entries))
        while len(rows) and len(unmasked := np.flatnonzero(~duplicate_mask)):
            starts = positions[positions <= unmasked[-1]]
            ends = np.maximum(
                starts + self.width - 1,
                unmasked[unmasked.searchsorted(starts)] - self.shingle + 1,
            )
            ends = positions.searchsorted(ends[ends <= positions[-1]])
            is_feasible = is_shared[rows, : len(ends)]
            for thresholds, max_scores in bounds:
                is_feasible &= (
                    max_scores[rows].take(ends, axis=1) >= thresholds[rows, : len(ends)]
                )
            rows = rows[is_feasible.any(axis=1)]
            while len(rows) and not duplicate_mask[unmasked].any():
                yield rows[0]
                rows = rows[1:]


def _build_index_entries(
    sources: Sequence[np.ndarray], first_id: int, bloom_filter: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return shingle, source id, low and high arrays for each source's distinct shingles that pass the filter.

    Sources are numbered from ``first_id``.
    """
    shingles = np.concatenate(sources)
    source_ids = np.repeat(first_id + np.arange(len(sources)), list(map(len, sources)))
    codes, is_first = factorize_keys(row_hashes(shingles, source_ids))
    first_positions = np.flatnonzero(is_first)
    n_distinct_before_last = np.zeros(len(first_positions), np.int64)
    np.maximum.at(n_distinct_before_last, codes, np.cumsum(is_first) - is_first)
    selected = np.flatnonzero(
        bloom_filter[shingles[first_positions] & len(bloom_filter) - 1]
    )
    return (
        shingles[first_positions[selected]],
        source_ids[first_positions[selected]],
        n_distinct_before_last[selected],
        selected + 1,
    )


def _suffix_max_balances(scores: np.ndarray, is_shared: np.ndarray) -> np.ndarray:
    """Return the suffix maximum of each row of ``scores``, considering only shared positions."""
    return np.maximum.accumulate(
        np.where(is_shared, scores, np.iinfo(np.int64).min)[:, ::-1], axis=1
    )[:, ::-1]


def _slice_indices(offsets: np.ndarray, slice_ids: np.ndarray) -> np.ndarray:
    return ranges(offsets[slice_ids], offsets[slice_ids + 1] - offsets[slice_ids])
