"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies with byte fallback.

Adjacent symbol pairs are held in a priority queue (the agenda), ordered by the merged piece's score,
and the best pair is merged until none remain. Two characters that are not adjacent in any piece can
never merge, so the text is split into independent segments between them, and segment encodings are
cached per task. The sentencepiece library normalises, decodes, and validates every text's token ids.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from siltflow.llm.words import (
    between,
    iter_text_chunks,
    make_list_array,
    raw_bytes,
    prefix_sums,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# A task clears its segment cache once it exceeds this many bytes, including per-entry overhead.
_MEMO_BYTES = 96 * 1024 * 1024
_CACHE_ENTRY_OVERHEAD = 140


class EncodingMismatch(RuntimeError):
    """Raised when ``AgendaEncoder`` and the sentencepiece library disagree, indicating a non-BPE vocabulary."""


def read_model(path: str | None = None) -> bytes:
    """Read the model file at ``path``, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def encode(docs: DataFrame, model: bytes, check_every: int = 1) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and token ``ids`` including BOS and EOS.

    Null or empty text yields only BOS and EOS. Every text is also encoded by the sentencepiece library,
    and a mismatch fails the job. Increase ``check_every`` to save time by validating only every nth text.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = AgendaEncoder(model)
        for batch in batches:
            for texts in iter_text_chunks(batch):
                yield encoder.encode(texts.to_pylist(), check_every)

    return docs.select(
        "doc_id",
        arrow_udf(encode_batches, "array<int>")(make_valid_utf8("text")).alias("ids"),
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode the ``ids`` column into a ``text`` column. Null ids decode to null."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for ids in batches:
            yield pa.array(decode_batch(processor, ids), pa.string())

    return encoded.withColumn("text", arrow_udf(decode_batches, "string")("ids"))


def decode_batch(
    processor: sentencepiece.SentencePieceProcessor, ids: pa.ListArray
) -> Iterator[str | None]:
    """Yield the decoded text for each list of token ids in a batch."""
    for row in ids:
        yield processor.decode(np.asarray(row.values)) or "" if row.is_valid else None


class AgendaEncoder:
    """Priority-queue BPE encoder with a segment cache, instantiated once per task."""

    def __init__(self, model: bytes) -> None:
        processor = self._library = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        self._ids = {processor.id_to_piece(i): i for i in normal_ids}
        self._costs = {piece: -processor.get_score(i) for piece, i in self._ids.items()}
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if processor.unk_id() in self._byte_ids:
            raise ValueError("the vocabulary has no byte fallback")

        # Lookup by adjacent byte pair: true at character boundaries that no piece spans.
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for left, right in {pair for piece in self._ids for pair in pairwise(piece)}:
            can_split[left.encode()[-1], right.encode()[0]] = False
        self._parted = can_split.ravel()
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: list[str], check_every: int = 1) -> pa.ListArray:
        """Encode texts as token ids, validating one in ``check_every`` against the sentencepiece library."""
        normalized = pa.array(
            [self._library.normalize(text) for text in texts], pa.large_string()
        )
        data, text_offsets = raw_bytes(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parted[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = between(data, boundaries).dictionary_encode()
        segment_encodings = [
            self._memo.get(text) or self._learn(text)
            for text in np.asarray(segments.dictionary)
        ]
        packed_ids = pa.array(segment_encodings, pa.large_binary()).take(
            segments.indices
        )
        token_offsets = prefix_sums(np.asarray(pc.binary_length(packed_ids)) // 4)[
            np.searchsorted(boundaries, text_offsets)
        ]

        bos_eos_ids = np.tile(
            [self._library.bos_id(), self._library.eos_id()], len(texts)
        )
        flat_ids = np.insert(
            raw_bytes(packed_ids)[0].view(np.int32),
            np.repeat(token_offsets, 2)[1:-1],
            bos_eos_ids,
        )
        ids = make_list_array(
            token_offsets + 2 * np.arange(len(token_offsets)), flat_ids
        )
        for row in range(0, len(texts), check_every):
            expected = self._library.encode(
                texts[row], add_bos=True, add_eos=True, return_type="numpy"
            )
            if not np.array_equal(ids[row].values, expected):
                raise EncodingMismatch(
                    "the ids differ from those of the sentencepiece library"
                )
        return ids

    def _learn(self, segment: str) -> bytes:
        if self._memo_bytes > _MEMO_BYTES:
            self._memo.clear()
            self._memo_bytes = 0
        ids = []
        for symbol in self._merge(segment):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        packed_ids = self._memo[segment] = np.array(ids, np.int32).tobytes()
        self._memo_bytes += len(segment) + len(packed_ids) + _CACHE_ENTRY_OVERHEAD
        return packed_ids

    def _merge(self, segment: str) -> Iterator[str]:
        """Apply all BPE merges and yield the resulting symbols. On tied scores, the leftmost pair merges first."""
        costs, size = self._costs, len(segment)
        # Symbols form a linked list indexed by start offset. ``next_start`` is None for merged-away symbols.
        prev_start = list(range(-1, size))
        next_start = [*range(1, size + 1), None]
        heap = [
            (costs[pair], i, i + 2)
            for i in range(size - 1)
            if (pair := segment[i : i + 2]) in costs
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_start[start]
            if middle is None or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, None, start
            if start and (pair := segment[prev_start[start] : end]) in costs:
                heapq.heappush(heap, (costs[pair], prev_start[start], end))
            if end < size and (pair := segment[start : next_start[end]]) in costs:
                heapq.heappush(heap, (costs[pair], start, next_start[end]))
        start = 0
        while start < size:
            yield segment[start : next_start[start]]
            start = next_start[start]
