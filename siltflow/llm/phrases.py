"""Prefix-free parsing and the corpus suffix ordering derived from it.

Based on Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019). A text window is a
trigger if its minimum rolling hash is at its first or last position. A phrase spans from the start of
one trigger to the end of the next, so identical text is parsed identically at any position. Unlike
modulo-based triggers, these are never more than ``width`` bytes apart, even in periodic text.

A corpus suffix consists of the remainder of the phrase it starts in, followed by the parse suffix
that begins at the next trigger, called its anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siltflow.llm.words import raw_bytes

_NGRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PhraseParse(NamedTuple):
    """Phrases that anchor suffixes of at least the minimum length. Positions are offsets into ``data``."""

    data: bytes
    owners: np.ndarray  # index of the text containing each phrase
    origins: np.ndarray  # start offset of that text
    limits: np.ndarray  # end offset of that text
    firsts: (
        np.ndarray
    )  # suffixes starting from this offset up to the anchor belong to the phrase
    anchors: np.ndarray  # start offset of the phrase
    ends: np.ndarray  # end offset of the phrase


def trigger_width(min_length: int) -> int:
    """Return the maximum trigger spacing that guarantees a complete phrase in any ``min_length`` bytes."""
    if min_length < _NGRAM_BYTES + 2:
        raise ValueError(f"repeats must be at least {_NGRAM_BYTES + 2} bytes long")
    return (min_length - _NGRAM_BYTES + 1) // 3


def parse(texts: pa.Array, min_length: int) -> PhraseParse:
    """Parse each text into the phrases that anchor suffixes of at least ``min_length`` bytes."""
    width = trigger_width(min_length)
    data, offsets = raw_bytes(texts)
    triggers = _find_triggers(data, width)
    text_indices = np.searchsorted(offsets, triggers, side="right") - 1
    text_starts = offsets[text_indices]
    text_ends = offsets[text_indices + 1]
    suffix_starts = np.maximum(np.r_[0, triggers + 1][:-1], text_starts)
    valid = np.flatnonzero(suffix_starts + min_length <= text_ends)
    phrase_ends = triggers[valid + 1] + width + _NGRAM_BYTES
    return PhraseParse(
        data.tobytes(),
        text_indices[valid],
        text_starts[valid],
        text_ends[valid],
        suffix_starts[valid],
        triggers[valid],
        phrase_ends,
    )


def _find_triggers(data: np.ndarray, width: int) -> np.ndarray:
    if len(data) < width + _NGRAM_BYTES:
        return np.zeros(0, np.int64)
    # A base-256 rolling hash over eight bytes is equivalent to reading them as one uint64.
    ngrams = np.ndarray(len(data) - _NGRAM_BYTES + 1, "<u8", data, strides=1)
    hashes = (ngrams * _HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
    window_min, window_size = hashes, 1
    while window_size <= width:
        step = min(window_size, width + 1 - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    return np.flatnonzero(
        (window_min == hashes[:-width]) | (window_min == hashes[width:])
    )


def find_unique_suffixes(
    buckets: np.ndarray,
    widths: np.ndarray,
    left_contexts: pa.Array,
    right_contexts: pa.Array,
) -> np.ndarray:
    """Return a boolean matrix marking unique suffixes, indexed by context and distance before the anchor.

    Contexts in the same bucket share a substring starting at their anchors. ``left_contexts`` holds the
    preceding phrases and ``right_contexts`` the continuations of the parse. The suffix at distance d is
    compared on d bytes of left context and ``width - 1 - d`` bytes of right context.
    """
    # Sorting the dictionary by reversed phrase makes equal phrase suffixes adjacent.
    dictionary_order, common_suffix_lengths = _sort_with_lcp(
        buckets, pc.binary_reverse(left_contexts)
    )
    # Phrases are prefix-free, so parse suffixes sort in the same order as their underlying bytes.
    parse_order, common_prefix_lengths = _sort_with_lcp(buckets, right_contexts)
    dictionary_positions = np.argsort(dictionary_order)[parse_order]
    left_lengths, right_lengths = (
        np.asarray(pc.binary_length(side))[parse_order]
        for side in (left_contexts, right_contexts)
    )
    widths = widths[parse_order]

    is_unique = np.zeros((len(buckets), left_lengths.max() + 1), bool)
    for distance in range(is_unique.shape[1]):
        depth = widths - 1 - distance
        phrase_rank = np.cumsum(common_suffix_lengths < distance)[dictionary_positions]
        parse_rank = np.cumsum(common_prefix_lengths < depth)
        valid = np.flatnonzero((left_lengths >= distance) & (right_lengths >= depth))
        # Sort corpus suffixes by phrase suffix, then by the following parse suffix.
        order = valid[np.argsort(phrase_rank[valid], kind="stable")]
        is_boundary = np.ones(len(order) + 1, bool)
        is_boundary[1:-1] = (np.diff(phrase_rank[order]) != 0) | (
            np.diff(parse_rank[order]) != 0
        )
        is_unique[parse_order[order], distance] = is_boundary[:-1] & is_boundary[1:]
    return is_unique


def _sort_with_lcp(
    buckets: np.ndarray, strings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (bucket, string) sort order and longest common prefix (LCP) array, -1 at bucket starts."""
    sort_keys = [("bucket", "ascending"), ("string", "ascending")]
    order = np.asarray(
        pc.sort_indices(pa.table({"bucket": buckets, "string": strings}), sort_keys),
        np.int64,
    )
    data, offsets = raw_bytes(strings.cast(pa.large_binary()).take(order))
    lengths = np.diff(offsets)
    data_mask = np.arange(lengths.max() + 1) < lengths[:, None]
    padded = np.zeros(data_mask.shape, np.uint8)
    padded[data_mask] = data
    lcp = ((padded[1:] == padded[:-1]) & data_mask[1:] & data_mask[:-1]).argmin(axis=1)
    return order, np.r_[-1, np.where(np.diff(buckets[order]) == 0, lcp, -1)]
