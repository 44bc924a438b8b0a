"""Bin packing within a partition: best-fit decreasing and a lower bound on the number of bins."""

from bisect import bisect_left, insort

import numpy as np

_STAIRCASES = 20


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, placing items largest first in the tightest-fitting bin. Ties keep input order."""
    order = np.argsort(-sizes, kind="stable")
    open_bins, assignments, n_bins = [], [], 0
    for size in sizes[order].tolist():
        index = bisect_left(open_bins, (size, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
        assignments.append(bin_id)
    bin_ids = np.empty(len(sizes), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the bin count using dual-feasible functions (Fekete and Schepers, 2001).

    A dual-feasible function transforms sizes so that items that fit in a bin still fit, so the transformed total
    also gives a bound. The identity and staircase functions are each evaluated after every threshold that rounds
    small items down to zero and their complements up to full capacity. Only integer arithmetic is used.
    """
    size = np.arange(capacity + 1)
    counts = np.bincount(sizes, minlength=capacity + 1)
    functions = [(size, capacity)]
    for k in range(1, _STAIRCASES + 1):
        steps, remainder = np.divmod((k + 1) * size, capacity)
        functions.append(
            (np.where(remainder == 0, k * size, steps * capacity), k * capacity)
        )

    thresholds = np.arange(capacity // 2 + 1)
    n_large = len(sizes) - np.cumsum(counts)[capacity - thresholds]
    bounds = []
    for values, scaled_capacity in functions:
        prefix_sums = np.concatenate([[0], np.cumsum(counts * values)])
        totals = (
            prefix_sums[capacity - thresholds + 1]
            - prefix_sums[thresholds]
            + n_large * scaled_capacity
        )
        bounds.append(-(-totals.max() // scaled_capacity))
    return int(max(bounds))
