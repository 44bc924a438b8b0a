"""Find near-duplicate passages between two texts represented as arrays of shingle hashes."""

from collections.abc import Iterator

import numpy as np

from fleetlife.llm.arrays import sizes_to_offsets, find_true_runs

Interval = tuple[int, int]

# Approximate number of (first run, last run) pairs evaluated per batch.
_MAX_CELLS = 1 << 14


def compare_passages(
    target: np.ndarray, source: np.ndarray, min_length: int, min_percent: int
) -> tuple[list[Interval], list[Interval]]:
    """Return the ranges of ``target`` that are similar to a range of ``source``, and those that match exactly.

    Ranges span at least ``min_length`` shingles. Two ranges are similar if their shingle sets have a Jaccard
    similarity of at least ``min_percent``. To avoid flagging new text as part of a duplicate, a range must begin
    and end with shared shingles, have them in at least ``min_percent`` of its positions, and contain no gap of
    ``min_length`` consecutive unshared shingles.
    """
    is_shared = _is_in(target, source)
    if not _has_dense_range(np.flatnonzero(is_shared), min_length, min_percent):
        return [], []
    runs = list(_find_shared_runs(target, source, is_shared))
    similar_ranges = []
    covered_end = 0
    for first, last in enumerate(
        _find_last_reachable_runs(target, source, runs, min_length, min_percent)
    ):
        start = runs[first][0]
        if runs[last][1] < max(start + min_length, covered_end + 1):
            continue
        stop = _find_similar_range_end(
            target, source, runs[first : last + 1], min_percent
        )
        if stop - start >= min_length and stop > covered_end:
            similar_ranges.append((start, covered_end := stop))
    return similar_ranges, [
        (start, stop) for start, stop in runs if stop - start >= min_length
    ]


def _has_dense_range(positions: np.ndarray, min_length: int, min_percent: int) -> bool:
    """Return whether ``positions`` cover at least ``min_percent`` of some range of ``min_length`` or more.

    The range must begin and end at one of the positions.
    """
    if 100 * len(positions) < min_percent * min_length:
        return False
    scores = np.arange(0, 100 * len(positions), 100) - min_percent * positions
    ends = positions.searchsorted(
        positions[positions + (min_length - 1) <= positions[-1]] + (min_length - 1)
    )
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1]
    return bool((suffix_max[ends] - scores[: len(ends)] >= min_percent - 100).any())


def _find_shared_runs(
    target: np.ndarray, source: np.ndarray, is_shared: np.ndarray
) -> Iterator[Interval]:
    """Yield, left to right, the longest runs of ``target`` that occur in ``source``, given the ``is_shared`` mask."""
    source_bytes = source.tobytes()
    for start, end in find_true_runs(is_shared):
        while start < end:
            stop = end if target[start:end].tobytes() in source_bytes else start
            while (
                stop < end
                and (pos := source_bytes.find(target[start : stop + 1].tobytes()) // 8)
                >= 0
            ):
                size = min(end - start, len(source) - pos)
                is_equal = target[start : start + size] == source[pos : pos + size]
                stop = max(
                    start + (size if is_equal.all() else int(is_equal.argmin())),
                    stop + 1,
                )
            yield start, stop
            start = stop


def _find_last_reachable_runs(
    target: np.ndarray,
    source: np.ndarray,
    runs: list[Interval],
    min_length: int,
    min_percent: int,
) -> Iterator[int]:
    """For each run, yield the index of the last run that a similar range starting there could reach.

    This is an upper bound, based on the shingles that occur in only one of the two texts.
    """
    if (
        len(runs) < 2
        or 100 * sum(stop - start for start, stop in runs) < min_percent * min_length
    ):
        yield from range(len(runs))
        return
    source_bytes, (starts, stops) = source.tobytes(), np.array(runs).T
    n_target_only = _cumulative_unshared_counts(target, source)
    n_source_only = _cumulative_unshared_counts(source, target)
    n_shared = sizes_to_offsets(stops - starts)
    lows = n_source_only[
        [source_bytes.rfind(target[start:stop].tobytes()) // 8 for start, stop in runs]
    ]
    highs = n_source_only[
        [source_bytes.find(target[start:stop].tobytes()) // 8 for start, stop in runs]
    ]
    group_ids = sizes_to_offsets(starts[1:] - stops[:-1] >= min_length)
    run_indices = np.arange(len(runs))
    group_ends = group_ids.searchsorted(group_ids, "right")
    batch_size = max(_MAX_CELLS // len(runs), 1)
    for batch_start in range(0, len(runs), batch_size):
        first_idx = run_indices[batch_start : batch_start + batch_size, None]
        last_idx = run_indices[batch_start : group_ends[first_idx[-1, 0]]]
        is_ordered = last_idx >= first_idx
        running_max = np.maximum.accumulate(
            np.where(is_ordered, highs[last_idx], 0), axis=1
        )
        running_min = np.minimum.accumulate(
            np.where(is_ordered, lows[last_idx], len(source)), axis=1
        )
        n_unshared = (
            n_target_only[stops[last_idx]]
            - n_target_only[starts[first_idx]]
            + np.maximum(running_max - running_min, 0)
        )
        is_feasible = (100 - min_percent) * (
            n_shared[last_idx + 1] - n_shared[first_idx]
        ) >= min_percent * n_unshared
        yield from np.where(
            is_feasible & (last_idx < group_ends[first_idx]), last_idx, first_idx
        ).max(axis=1).tolist()


def _find_similar_range_end(
    target: np.ndarray, source: np.ndarray, runs: list[Interval], min_percent: int
) -> int:
    """Return the end of the longest similar range starting at the first run, extending both sides run by run."""
    (start, stop), *remaining_runs = runs
    if not remaining_runs:
        return stop
    source_bytes = source.tobytes()
    source_start = _find_nearest_occurrence(
        source_bytes,
        target[start:stop],
        _find_nearest_occurrence(source_bytes, target[slice(*remaining_runs[0])], 0)
        - (remaining_runs[0][0] - start),
    )
    source_stop = source_start + stop - start
    n_shared = stop - start
    best_stop = stop
    target_set = set(target[start:stop].tolist())
    source_set = target_set.copy()
    union = target_set.copy()
    for next_start, next_stop in remaining_runs:
        pos = _find_nearest_occurrence(
            source_bytes, target[next_start:next_stop], source_stop
        )
        new_source_start = min(source_start, pos)
        new_source_stop = max(source_stop, pos + next_stop - next_start)
        for shingle_set, added in (
            (target_set, target[stop:next_stop]),
            (source_set, source[new_source_start:source_start]),
            (source_set, source[source_stop:new_source_stop]),
        ):
            shingle_set.update(shingles := added.tolist())
            union.update(shingles)
        source_start = new_source_start
        source_stop = new_source_stop
        stop = next_stop
        n_shared = n_shared + next_stop - next_start
        intersection_size = len(target_set) + len(source_set) - len(union)
        if 100 * intersection_size >= min_percent * len(
            union
        ) and 100 * n_shared >= min_percent * (stop - start):
            best_stop = stop
    return best_stop


def _find_nearest_occurrence(source_bytes: bytes, run: np.ndarray, pos: int) -> int:
    """Return the shingle index of the occurrence of ``run`` in ``source_bytes`` that is closest to ``pos``."""
    run_bytes = run.tobytes()
    byte_pos = 8 * max(pos, 0)
    match_offsets = (
        source_bytes.find(run_bytes, byte_pos),
        source_bytes.rfind(run_bytes, 0, byte_pos + len(run_bytes)),
    )
    return (
        min(
            (offset for offset in match_offsets if offset >= 0),
            key=lambda offset: abs(offset - byte_pos),
        )
        // 8
    )


def _cumulative_unshared_counts(
    shingles: np.ndarray, other_shingles: np.ndarray
) -> np.ndarray:
    """For each position, count the distinct preceding shingles that are absent from ``other_shingles``."""
    unshared_idx = np.flatnonzero(~_is_in(shingles, other_shingles))
    is_first_seen = np.zeros(len(shingles) + 1, np.int64)
    is_first_seen[
        unshared_idx[np.unique(shingles[unshared_idx], return_index=True)[1]] + 1
    ] = 1
    return is_first_seen.cumsum()


def _is_in(shingles: np.ndarray, other_shingles: np.ndarray) -> np.ndarray:
    sorted_others = np.sort(other_shingles)
    return (
        sorted_others.take(sorted_others.searchsorted(shingles), mode="clip")
        == shingles
    )
