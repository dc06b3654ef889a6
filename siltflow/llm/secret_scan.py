"""Detect and redact secrets using three regex patterns and a conditional random field (CRF).

The CRF assigns each token a BIO (begin, inside, outside) tag, which lets it detect secrets that the
patterns miss: bearer tokens, passwords in URLs, prefixed keys and keys with separators.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length, make_valid_utf8

from siltflow.llm import crf, secret_examples
from siltflow.llm.corpus import make_text_udf, sample, unique_column_name
from siltflow.llm.secret_examples import Example
from siltflow.llm.secret_features import features, tokenize
from siltflow.llm.words import (
    TokenizedTexts,
    make_list_array,
    prefix_sums,
    make_struct_array,
)

# Maps each kind to (regex whose capture group is the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGER_KIND = "tagged"
SECRET_KINDS = (*PATTERNS, TAGGER_KIND)

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
# Regex group indices that select which part of a match is reported as the span.
_WHOLE_MATCH, _SECRET = 0, 1


def train(
    docs: DataFrame,
    labelled: Iterable[Example] = (),
    num_synthetic: int = 5_000,
    max_background: int = 200,
    max_background_chars: int = 20_000,
) -> crf.LinearChainCRF:
    """Fit the tagger on any ``labelled`` examples plus ``num_synthetic`` synthetic examples.

    Synthetic examples are embedded in prose from a hash-based sample of up to ``max_background`` documents.
    Sampled documents that exceed ``max_background_chars`` or match a secret pattern are excluded.
    """
    texts = docs.select(make_valid_utf8("text").alias("text"))
    sampled = sample(texts, max_background, "text").filter(
        length("text") <= max_background_chars
    )
    background = [
        row.text
        for row in sorted(sampled.collect())
        if not any(_find_pattern_spans(row.text))
    ]
    examples = [
        *labelled,
        *secret_examples.generate_examples(background, num_synthetic),
    ]
    texts = pa.array([example.text for example in examples], pa.large_string())
    tokens = tokenize(texts)
    starts = _to_code_point_offsets(texts, tokens, tokens.starts)

    tags = np.full(len(starts), crf.OUTSIDE)
    for example, token_start, token_end in zip(
        examples, tokens.offsets, tokens.offsets[1:], strict=False
    ):
        for start, end in example.spans:
            low, high = token_start + np.searchsorted(
                starts[token_start:token_end], (start, end)
            )
            tags[low:high] = crf.INSIDE
            tags[low : min(low + 1, high)] = crf.BEGIN
    return crf.fit(*features(tokens), tags, tokens.offsets)


def find_secrets(
    docs: DataFrame, tagger: crf.LinearChainCRF, *, whole_matches: bool = False
) -> DataFrame:
    """Return each document's ``doc_id`` and secret ``spans`` (``kind``, ``start``, exclusive ``end``).

    Offsets are in code points. Spans are sorted by start, then in ``SECRET_KINDS`` order. Spans of
    different kinds may overlap, but a tagger span contained in a regex span is dropped. Null or empty text
    has no spans. An assignment's span covers only its value; with ``whole_matches`` it starts at the name.
    """
    group = _WHOLE_MATCH if whole_matches else _SECRET
    return docs.select("doc_id", _spans_column(tagger, group).alias("spans"))


def redact(
    docs: DataFrame, tagger: crf.LinearChainCRF, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret with ``placeholder``, merging overlapping spans. Null texts stay null."""
    temp_column = unique_column_name(docs, "redacted")
    redacted = make_text_udf(partial(_redact_texts, tagger, placeholder), "string")(
        "text"
    )
    return (
        docs.withColumn(temp_column, redacted)
        .withColumn("text", coalesce(temp_column, "text"))
        .drop(temp_column)
    )


def _spans_column(tagger: crf.LinearChainCRF, group: int) -> Column:
    def find_spans(texts: pa.Array) -> pa.ListArray:
        rows, starts, kinds, ends = (
            np.array(_find_all_spans(tagger, texts, group), np.int64).reshape(-1, 4).T
        )
        spans = make_struct_array(
            kind=pa.array(SECRET_KINDS).take(kinds), start=starts, end=ends
        )
        return make_list_array(np.searchsorted(rows, np.arange(len(texts) + 1)), spans)

    return make_text_udf(find_spans, _SPANS_SCHEMA)("text")


def _redact_texts(
    tagger: crf.LinearChainCRF, placeholder: str, texts: pa.Array
) -> pa.Array:
    """Return the redacted texts, with null for texts in which no secret was found."""
    spans_by_row: dict[int, list[tuple[int, int]]] = {}
    for row, start, _, end in _find_all_spans(tagger, texts, _SECRET):
        spans_by_row.setdefault(row, []).append((start, end))
    results: list[str | None] = [None] * len(texts)
    for row, spans in spans_by_row.items():
        text = texts[row].as_py()
        segments = []
        max_end = 0
        for start, end in spans:
            if start >= max_end:
                segments.append(text[max_end:start])
            max_end = max(max_end, end)
        results[row] = placeholder.join([*segments, text[max_end:]])
    return pa.array(results, pa.string())


def _find_all_spans(
    tagger: crf.LinearChainCRF, texts: pa.Array, group: int
) -> list[tuple[int, int, int, int]]:
    """Return regex and tagger spans as sorted (row, start, kind index, end) tuples."""
    is_candidate = pc.match_substring_regex(
        texts, "|".join(pattern for pattern, _ in PATTERNS.values())
    )
    spans = [
        (row, start, kind, end)
        for row in np.flatnonzero(is_candidate).tolist()
        for start, end, kind in _find_pattern_spans(texts[row].as_py(), group)
    ]
    spans += [
        (row, start, len(PATTERNS), end)
        for row, start, end in _find_tagger_spans(tagger, texts)
    ]
    filtered_spans, max_end = [], (0, 0)
    for row, start, kind, end in sorted(spans):
        if SECRET_KINDS[kind] != TAGGER_KIND or (row, end) > max_end:
            filtered_spans.append((row, start, kind, end))
        max_end = max(max_end, (row, end))
    return filtered_spans


def _find_pattern_spans(
    text: str, group: int = _SECRET
) -> Iterator[tuple[int, int, int]]:
    for kind, (pattern, min_length) in enumerate(PATTERNS.values()):
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield *match.span(group), kind


def _find_tagger_spans(
    tagger: crf.LinearChainCRF, texts: pa.Array
) -> Iterator[tuple[int, int, int]]:
    tokens = tokenize(texts)
    tags = tagger.viterbi(tagger.emissions(features(tokens)[0]), tokens.offsets)
    secret_indices = np.flatnonzero(tags != crf.OUTSIDE)
    is_span_start = (
        (tags[secret_indices] == crf.BEGIN)
        | (np.diff(secret_indices, prepend=-2) > 1)
        | np.isin(secret_indices, tokens.offsets)
    )
    first_tokens = secret_indices[is_span_start]
    last_tokens = secret_indices[np.roll(is_span_start, -1)]
    rows = np.searchsorted(tokens.offsets, first_tokens, side="right") - 1
    starts, ends = _to_code_point_offsets(
        texts, tokens, np.array([tokens.starts[first_tokens], tokens.ends[last_tokens]])
    )
    return zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True)


def _to_code_point_offsets(
    texts: pa.Array, tokens: TokenizedTexts, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in ``tokens.data`` to code point offsets relative to the start of each text."""
    char_offsets = byte_offsets - np.searchsorted(
        np.flatnonzero(tokens.data & 0xC0 == 0x80), byte_offsets
    )
    text_starts = prefix_sums(np.asarray(pc.utf8_length(texts)) + 1)
    return (
        char_offsets
        - text_starts[np.searchsorted(text_starts, char_offsets, side="right") - 1]
    )
