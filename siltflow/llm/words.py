"""Vectorised tokenisation of Arrow text batches into flat NumPy arrays."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 1024 * 1024

WHITE_SPACE = string.whitespace
NOT_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


class TokenizedTexts(NamedTuple):
    """The tokens of a batch of texts, concatenated into flat arrays."""

    vocabulary: pa.Array  # distinct tokens
    ids: np.ndarray  # vocabulary index of each token
    offsets: np.ndarray  # text i has the tokens offsets[i]:offsets[i + 1]
    data: np.ndarray  # concatenated bytes, with a newline after each text
    starts: np.ndarray  # start byte offset of each token in data
    ends: np.ndarray  # end byte offset of each token (exclusive)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer or boolean values for each text."""
        return np.diff(prefix_sums(values)[self.offsets])

    def total_by_type(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Like ``total``, but with one value per vocabulary entry."""
        return self.total(np.asarray(values)[self.ids])


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, each at most ``max_bytes`` long.

    A text over the limit gets its own chunk. Nulls become empty strings.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = prefix_sums(np.asarray(pc.binary_length(texts)) + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1,
        )
        yield texts[start:stop]
        start = stop


def iter_row_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Chunk the ``text`` column with ``iter_text_chunks``, yielding (source rows, texts) pairs."""
    for batch in batches:
        start = 0
        for texts in iter_text_chunks(batch["text"]):
            yield batch.slice(start, len(texts)), texts
            start += len(texts)


def split(
    texts: pa.Array, separators: str, lower: bool = False, marks: str = ""
) -> TokenizedTexts:
    """Split texts into non-empty tokens on the ASCII ``separators``, which must include newline.

    ``lower`` lowercases A to Z only. A run of the ASCII characters in ``marks`` is a separate token.
    """
    data, text_bounds, run_bounds, token_runs = _find_byte_runs(
        texts, separators, lower, marks
    )
    encoded = between(data, run_bounds).take(token_runs).dictionary_encode()
    starts = run_bounds[token_runs]
    ends = run_bounds[token_runs + 1]
    return TokenizedTexts(
        encoded.dictionary,
        np.asarray(encoded.indices),
        np.searchsorted(starts, text_bounds),
        data,
        starts,
        ends,
    )


def word_lists(
    texts: pa.Array, separators: str, lower: bool = False, marks: str = ""
) -> pa.ListArray:
    """Return each text's tokens, as found by ``split``, without the cost of dictionary encoding."""
    data, text_bounds, run_bounds, token_runs = _find_byte_runs(
        texts, separators, lower, marks
    )
    offsets = np.searchsorted(token_runs, np.searchsorted(run_bounds, text_bounds))
    return make_list_array(offsets, between(data, run_bounds).take(token_runs))


def _find_byte_runs(
    texts: pa.Array, separators: str, lower: bool, marks: str
) -> tuple[np.ndarray, ...]:
    """Find runs of bytes in the same category (separator, word or mark).

    Return the bytes, the text boundaries, the run boundaries and the indices of the runs that are tokens.
    """
    data, text_bounds = raw_bytes(
        append_newlines(pc.ascii_lower(texts) if lower else texts)
    )
    category_table = bytes(
        0 if chr(code) in separators else 1 + (chr(code) in marks)
        for code in range(256)
    )
    categories = np.frombuffer(
        b"\0" + data.tobytes().translate(category_table), np.uint8
    )
    run_bounds = np.flatnonzero(categories[1:] != categories[:-1])
    return (
        data,
        text_bounds,
        run_bounds,
        np.flatnonzero(categories[1:][run_bounds] != 0),
    )


def append_newlines(texts: pa.Array) -> pa.Array:
    """Append a newline to each text."""
    empty, newline = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
    return pc.binary_join_element_wise(texts.cast(pa.large_string()), empty, newline)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a large string or large binary array, and its value offsets into them."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def between(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType | None = None
) -> pa.Array:
    """Slice ``data`` between consecutive offsets, as strings unless ``arrow_type`` specifies binary."""
    offsets = np.ascontiguousarray(offsets if len(offsets) else [0], np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        arrow_type or pa.large_string(), len(offsets) - 1, buffers
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of integer ``values``, with a leading zero."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, dtype=np.int64, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = prefix_sums(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def distinct(keys: np.ndarray) -> np.ndarray:
    """Return the sorted unique values of non-negative integer ``keys``. Faster than ``np.unique``."""
    sorted_keys = np.sort(keys)
    return sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes, with one code per distinct key."""
    return np.asarray(pa.array(keys).dictionary_encode().indices).astype(np.int64)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def make_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array whose entry i is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
