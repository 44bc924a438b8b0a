"""Compact windows: one row represents all passages of a text that share a min-hash (Peng et al., 2023).

In the Cartesian tree of a text's token hashes, each node holds the minimum hash of its subtree's range. Every
passage within that range that contains the node therefore has that hash as its min-hash. Only about
``2 / width`` nodes per token span at least ``width`` tokens, and tree construction stops at those nodes.
"""

import numpy as np

from fleetlife.llm.arrays import ranges

# Break ties by hashed position so the tree stays shallow when a text repeats a single token.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)

# One eighth of all hashes fall below this threshold, including the minimum of almost every wide range.
_LOW_HASH_THRESHOLD = 1 << 61


def cartesian_nodes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``left``, ``centre`` and ``right`` (exclusive) for every node spanning at least ``width`` tokens.

    ``offsets`` marks the text boundaries in ``hashes``. The trees of all texts are built together, level by level.
    Hashes are compared by their upper 32 bits.
    """
    candidates = _find_candidate_centres(hashes, width)
    keys = np.append(
        hashes[candidates] >> 32 << 32
        | candidates.astype(np.uint32) * _HASH_MULTIPLIER,
        np.uint64(0),
    )
    spans = np.stack([offsets[:-1], offsets[1:]], axis=1)
    levels = [np.empty((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        key_bounds = candidates.searchsorted(spans.ravel())
        min_keys = np.minimum.reduceat(keys[: key_bounds[-1] + 1], key_bounds)[::2]
        (left, right), centre = spans.T, (
            min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
        ).astype(np.int64)
        levels.append(np.stack([left, centre, right]))
        spans = np.stack([left, centre, centre + 1, right], axis=1).reshape(-1, 2)
    return tuple(np.concatenate(levels, axis=1))


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``centre`` position and the ``far`` and ``near`` distances of each compact window.

    The n-grams of ``width`` tokens that start between ``far`` and ``near`` tokens before the centre have the
    centre's hash as their min-hash. Every such n-gram in a text belongs to exactly one window.
    """
    left, centre, right = cartesian_nodes(hashes, offsets, width)
    order = np.argsort(centre)
    return (
        centre[order],
        np.minimum(centre - left, width - 1)[order],
        np.maximum(centre + width - right, 0)[order],
    )


def _find_candidate_centres(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted positions of low hashes and of all tokens in runs of ``width`` or more with no low hash."""
    is_candidate = hashes < _LOW_HASH_THRESHOLD
    gap_bounds = np.concatenate([[-1], np.flatnonzero(is_candidate), [len(hashes)]])
    gap_sizes = np.diff(gap_bounds) - 1
    wide_gaps = np.flatnonzero(gap_sizes >= width)
    is_candidate[ranges(gap_bounds[wide_gaps] + 1, gap_sizes[wide_gaps])] = True
    return np.flatnonzero(is_candidate)
