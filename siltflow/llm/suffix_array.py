"""Word-level suffix array over a shard of documents, with vectorized multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from siltflow.llm.words import TokenizedTexts

_END_OF_TEXT = 0


class SuffixMatches(NamedTuple):
    """Pattern suffixes whose first ``depth`` words occur in the shard, and their suffix array ranges."""

    depth: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArrayShard:
    """Suffix array for a shard of texts, sorted by at least the first ``depth`` words of each suffix."""

    def __init__(self, words: TokenizedTexts, depth: int) -> None:
        self._vocabulary = words.vocabulary
        self._tokens = np.insert(
            words.ids.astype(np.int64) + 1, words.offsets[1:], _END_OF_TEXT
        )
        self.origins = words.offsets + np.arange(len(words.offsets))
        self.order = sort_suffixes(self._tokens, depth)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map entries of ``order`` to text indices and word offsets within those texts."""
        text_indices = np.searchsorted(self.origins, positions, side="right") - 1
        return text_indices, positions - self.origins[text_indices]

    def search(
        self, patterns: TokenizedTexts, min_depth: int = 1
    ) -> Iterator[SuffixMatches]:
        """Binary-search every suffix of every pattern, extending the match by one word per step.

        Beyond ``min_depth``, a suffix is pruned once all of its matches are contained in matches of the
        preceding suffix. This keeps the cost of a long match linear.
        """
        shard_word_ids = np.asarray(
            pc.index_in(patterns.vocabulary, self._vocabulary).fill_null(-2)
        )
        pattern_tokens = shard_word_ids[patterns.ids] + 1
        pattern_ends = patterns.offsets[patterns.owners + 1]
        active = np.arange(len(pattern_tokens))
        low, high = np.zeros_like(active), np.full_like(active, len(self.order))
        occurrences = np.zeros_like(active)
        depth = 0
        while len(active):
            targets = pattern_tokens[active + depth]
            low, high = self._first(targets, depth, low, high), self._first(
                targets + 1, depth, low, high
            )
            depth += 1
            active, low, high = (values[low < high] for values in (active, low, high))
            yield SuffixMatches(depth, active, low, high)

            should_extend = active + depth < pattern_ends[active]
            if depth >= min_depth:
                should_extend[1:] &= (np.diff(active) > 1) | (
                    occurrences[active[1:]] != (high - low)[:-1]
                )
            occurrences[active] = high - low
            active, low, high = (
                active[should_extend],
                low[should_extend],
                high[should_extend],
            )

    def _first(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound in each range: the first index whose token at ``depth`` is >= its target."""
        low, high = low.copy(), high.copy()
        active = np.arange(len(low))
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self._tokens[self.order[middle] + depth] < targets[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low


def sort_suffixes(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of non-negative ``tokens`` by prefix doubling, re-sorting only tied suffixes."""
    size = len(tokens)
    bits_per_token = max(int(tokens.max()).bit_length(), 8)
    prefix_length = 63 // bits_per_token
    padded = np.r_[tokens, np.zeros(prefix_length, np.int64)]
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << bits_per_token | padded[shift : shift + size]

    order = np.arange(size)
    tied = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while True:
        key_order = np.argsort(keys)
        suffixes = order[tied] = order[tied][key_order]
        is_group_start = np.r_[True, np.diff(keys[key_order]) != 0, True]
        ranks[suffixes] = (
            np.maximum.accumulate(np.where(is_group_start[:-1], tied, 0)) + 1
        )
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        if prefix_length >= depth or not len(tied):
            return order
        keys = (
            ranks[order[tied]] * (size + 1)
            + ranks[np.minimum(order[tied] + prefix_length, size)]
        )
        prefix_length *= 2
