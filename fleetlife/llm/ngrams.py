"""Task-local helpers for building trigrams of word ids and computing Good-Turing discounts for their counts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from fleetlife.llm.arrays import factorize_keys, row_hashes, run_starts
from fleetlife.llm.packets import ShardRouter
from fleetlife.llm.words import Words

# Id of the end-of-text token. It also pads the context before a text's first word.
END = 0

# Frequent words get ids below this limit, which keeps n-grams compact. All other words use their hash as their id.
MAX_SHORT_IDS = 1 << 20

# Good-Turing discounting applies to counts up to and including this value.
MAX_DISCOUNTED_COUNT = 5

# Fixed discount for larger counts, so a context with only frequent continuations still reserves mass for unseen ones.
RESERVED_MASS = 0.01


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes (all far above ``MAX_SHORT_IDS``) followed by ``END``, and its token count."""
    words = Words.of(texts)
    hashes = (words.hashes() >> 2 | 1 << 62).view(np.int64)
    return np.insert(hashes, words.bounds[1:], END), np.diff(words.bounds) + 1


def to_word_ids(hashes: np.ndarray, frequent_index: pd.Index) -> np.ndarray:
    """Map each word hash to its position in ``frequent_index``, falling back to the hash itself."""
    indices = frequent_index.get_indexer(hashes)
    return np.where(indices < 0, hashes, indices)


def partition_trigrams(
    tokens: np.ndarray, shards: ShardRouter
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Deduplicate a block's trigrams and sort them by shard, using their last two words as the shard key.

    Return the shard ids, the trigrams' second, third and first words, and the index of each token's trigram.
    """
    second = np.roll(tokens, 1)
    trigrams = second, tokens, np.where(second == END, END, np.roll(second, 1))
    codes, is_first = factorize_keys(row_hashes(*trigrams))
    shard_ids = shards.of(second, tokens)[is_first]
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shards.count)), kind="stable"
    )
    ranks = np.empty_like(order)
    end_positions = np.flatnonzero(is_first)[order]
    ranks[order] = np.arange(len(order))
    return shard_ids[order], [words[end_positions] for words in trigrams], ranks[codes]


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct rows of the word id columns in ascending order, and each input row's index into them."""
    keys = np.zeros(len(columns[0]), np.int64)
    n_keys = 1
    for column in columns:
        is_rare = column >= MAX_SHORT_IDS
        codes = column.copy()
        rare_ids, inverse = np.unique(column[is_rare], return_inverse=True)
        codes[is_rare], n_codes = MAX_SHORT_IDS + inverse, MAX_SHORT_IDS + len(rare_ids)
        if n_keys * n_codes >= 1 << 63:
            keys, n_keys = np.unique(keys, return_inverse=True)[1], len(keys)
        keys = keys * n_codes + codes
        n_keys = n_keys * n_codes
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    return [column[order[starts]] for column in columns], inverse


def rare_words(*columns: np.ndarray) -> np.ndarray:
    """Return the distinct word ids at or above ``MAX_SHORT_IDS``."""
    return pd.unique(
        np.concatenate([column[column >= MAX_SHORT_IDS] for column in columns])
    )


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of n-grams seen exactly 1, 2, ..., ``MAX_DISCOUNTED_COUNT + 1`` times."""
    return np.bincount(
        counts[counts <= MAX_DISCOUNTED_COUNT + 1], minlength=MAX_DISCOUNTED_COUNT + 2
    )[1:]


@dataclass(frozen=True)
class Discounts:
    """Amounts subtracted from counts of 1, 2, ..., ``MAX_DISCOUNTED_COUNT`` and reserved for unseen events."""

    amounts: Sequence[float]

    @classmethod
    def good_turing(cls, count_histogram: Sequence[int]) -> "Discounts":
        """Compute Katz (1987) discounts from the output of ``counts_of_counts``.

        A small or very repetitive corpus can produce a ratio outside (0, 1). That count's discount falls back to 0.5.
        """
        n, amounts = [0, *count_histogram], []
        correction = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1] if n[1] else 1
        for count in range(1, MAX_DISCOUNTED_COUNT + 1):
            is_defined = n[count] > 0 and correction < 1
            ratio = (
                ((count + 1) * n[count + 1] / (count * n[count]) - correction)
                / (1 - correction)
                if is_defined
                else 0
            )
            amounts.append(count * (1 - ratio) if 0 < ratio < 1 else 0.5)
        return cls(amounts)

    def given_up(self, counts: np.ndarray) -> np.ndarray:
        """Return the amount subtracted from each count and reserved for unseen events."""
        return np.array([0, *self.amounts, RESERVED_MASS])[
            np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)
        ]

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts."""
        return counts - self.given_up(counts)
