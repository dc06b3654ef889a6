"""Shingle sets, fast similarity sketches and exact set intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from siltflow.llm.words import WHITE_SPACE, concat_ranges, prefix_sums, split

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SENTINEL = np.iinfo(np.uint64).max
_VALUE_BITS = 48
_COLUMN_BATCH_SIZE = 4096


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than ``width``
    words produces a single shingle, and a text with no words produces none.
    """
    words = split(texts, WHITE_SPACE, lower=True)
    word_bytes = np.asarray(words.vocabulary.cast(pa.large_binary()))
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)

    # Zero-pad each text so that short texts still produce a full-width shingle.
    padded_offsets = words.offsets + np.arange(len(words.offsets)) * (width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = word_hashes[words.ids]
    hashes = combine_hashes(np.lib.stride_tricks.sliding_window_view(padded, width))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    values = hashes[concat_ranges(padded_offsets[:-1], counts)]
    offsets = prefix_sums(counts)

    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    return values[is_new[:-1]], prefix_sums(is_new[:-1])[offsets]


def fast_sketches(values: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute a similarity sketch with ``size`` entries for each set.

    Corresponding entries of two sketches match with probability equal to the sets' Jaccard similarity.

    From Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). The first ``size`` passes
    hash each element to a random bin. Each later pass assigns all elements to the next bin in turn, so no
    bin stays empty. A bin keeps the minimum value from the earliest pass that filled it. The match count
    satisfies Chernoff bounds, as with independent hash functions, but a large set needs only one pass.
    """
    counts = np.diff(offsets)
    sketches = np.full((len(counts), size), _EMPTY_SENTINEL)
    unfilled = np.flatnonzero(counts)
    for pass_index, seed in enumerate(
        _splitmix64_finalize(np.arange(1, 2 * size + 1, dtype=np.uint64))
    ):
        if not len(unfilled):
            break
        hashes = _splitmix64_finalize(
            values[concat_ranges(offsets[unfilled], counts[unfilled])] ^ seed
        )
        bins = (
            ((hashes >> _VALUE_BITS) * size >> 16).view(np.int64)
            if pass_index < size
            else pass_index - size
        )
        packed_values = hashes & (1 << _VALUE_BITS) - 1 | pass_index << _VALUE_BITS
        np.minimum.at(
            sketches.ravel(),
            np.repeat(unfilled * size, counts[unfilled]) + bins,
            packed_values,
        )
        unfilled = unfilled[sketches[unfilled].max(axis=1) == _EMPTY_SENTINEL]
    return sketches


def combine_hashes(groups: np.ndarray) -> np.ndarray:
    """Combine the 64-bit values along the last axis into one order-sensitive hash per group."""
    hashes = np.zeros(groups.shape[:-1], np.uint64)
    for i in range(groups.shape[-1]):
        hashes += groups[..., i]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size for every pair of a ``left`` set and a ``right`` set."""
    values = np.asarray(sets.flatten())
    order = np.argsort(values)
    is_new = np.r_[True, np.diff(values[order]) != 0, True]
    is_shared = ~(is_new[:-1] & is_new[1:])
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths())[order][is_shared]
    columns = np.cumsum(is_new[:-1][is_shared]) - 1

    sizes = np.zeros((len(left), len(right)), np.int64)
    for batch_start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _COLUMN_BATCH_SIZE])
        )
        membership = np.zeros(
            (len(sets), columns[batch][-1] - batch_start + 1), np.float32
        )
        membership[rows[batch], columns[batch] - batch_start] = 1
        sizes += (membership[left] @ membership[right].T).astype(np.int64)
    return sizes


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to ``values`` in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values
