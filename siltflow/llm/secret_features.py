"""Token features for the secret tagger: word shape, neighbouring words and separators, and file type."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siltflow.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    between,
    raw_bytes,
    split,
)

# Keywords that make a nearby secret more or less likely, grouped by role.
WORD_ROLES = {
    "announces": "apikey credential credentials pass passphrase passwd password pwd secret token",
    "may_announce": "auth key sig signature",
    "scheme": "basic bearer",
    "issuer": "gho ghp ghs glpat npm pypi rk sk xoxb xoxp",
    "mode": "live proj test",
    "harmless": "color date email host id level name path port timeout url user username uuid version",
    "placeholder": "changeme env environ example false getenv none null os redacted true your",
    "copula": "are is was",
}
# Well-known key prefixes that are not followed by a separator.
ISSUER_PREFIXES = "^(AKIA|ASIA|AIza|eyJ)."

# Types of gap (separator text) between tokens. The first match wins, and the last pattern is a catch-all.
_GAP_PATTERNS = {
    "space": r" +",
    "quoted_assignment": r"""["']? *(?:[:=]|:=|=>) *["']""",
    "scheme": r"://",
    "colon": r":",
    "assignment": r"""["']? *[:=] *""",
    "joiner": r"[_-]+",
    "base64": r"[+/]+",
    "symbol": r"[!#$%*^~]+",
    "element_start": r">",
    "element_end": r"</",
    "dot": r"\.",
    "at": r"@",
    "code": r".*[;{}].*",
    "quote": r"""=*["'].*|.*["']""",
    "line_end": r".*\n.*",
    "other": r".*",
}
_GAP_KIND_PATTERN = re.compile(
    "|".join(f"({pattern})" for pattern in _GAP_PATTERNS.values()), re.DOTALL
)
_LENGTH_BINS = (3, 6, 8, 12, 16, 20, 28)
_TRANSITION_RATE_BINS = (0.01, 0.15, 0.3)
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_FOREIGN = 8
_NOT_HEX = 16

# Cardinality of each attribute. Gaps and roles reserve an extra value for positions outside the text.
_N_GAPS = len(_GAP_PATTERNS) + 1
_N_ROLES = len(WORD_ROLES) + 3
_N_FILES = 3
_N_SHAPES = 32 * (len(_LENGTH_BINS) + 1)
_N_LOOKS = 3 * (len(_TRANSITION_RATE_BINS) + 1) * 3


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into alphanumeric tokens. A secret containing separators spans multiple tokens."""
    return split(texts, NOT_ALPHANUMERIC)


def features(tokens: TokenizedTexts) -> tuple[list[np.ndarray], int]:
    """Return the per-token feature IDs for each feature template, and the total number of features."""
    fine_shape, coarse_shape = (
        values[tokens.ids] for values in _shapes(tokens.vocabulary)
    )
    role = _classify_word_roles(tokens.vocabulary)[tokens.ids]
    gap_after = _classify_gaps(tokens)
    has_tokens = tokens.counts > 0
    first_tokens = tokens.offsets[:-1][has_tokens]
    last_tokens = tokens.offsets[1:][has_tokens] - 1
    gap_after[last_tokens] = _N_GAPS - 1

    def shift(values: np.ndarray, offset: int, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, offset)
        shifted[first_tokens if offset > 0 else last_tokens] = fill_value
        return shifted

    gap_before = shift(gap_after, 1, _N_GAPS - 1)
    role_before = shift(role, 1, _N_ROLES - 1)
    left_context = role_before * _N_GAPS + gap_before
    file_type = np.repeat(_classify_file_types(tokens, gap_after), tokens.counts)
    templates = [
        (fine_shape, _N_SHAPES),
        (coarse_shape, _N_LOOKS),
        (role * _N_GAPS + gap_after, _N_ROLES * _N_GAPS),
        (left_context, _N_ROLES * _N_GAPS),
        (left_context * _N_ROLES + role, _N_ROLES * _N_GAPS * _N_ROLES),
        (left_context * _N_LOOKS + coarse_shape, _N_ROLES * _N_GAPS * _N_LOOKS),
        (
            shift(role_before, 1, _N_ROLES - 1) * _N_ROLES + role_before,
            _N_ROLES * _N_ROLES,
        ),
        (
            (shift(gap_before, 1, _N_GAPS - 1) * _N_GAPS + gap_before) * _N_GAPS
            + gap_after,
            _N_GAPS**3,
        ),
        (shift(coarse_shape, 1, 0) * _N_GAPS + gap_before, _N_LOOKS * _N_GAPS),
        (shift(coarse_shape, -1, 0) * _N_GAPS + gap_after, _N_LOOKS * _N_GAPS),
        (shift(role, -1, _N_ROLES - 1) * _N_ROLES + role, _N_ROLES * _N_ROLES),
        (file_type * _N_LOOKS + coarse_shape, _N_FILES * _N_LOOKS),
        (file_type * _N_GAPS + gap_before, _N_FILES * _N_GAPS),
    ]
    base_ids = np.cumsum([0, *(size for _, size in templates)]).tolist()
    return [
        values + base_id
        for (values, _), base_id in zip(templates, base_ids, strict=False)
    ], base_ids[-1]


def _byte_class(byte: int) -> int:
    character = chr(byte)
    if not character.isascii():
        return _FOREIGN | _NOT_HEX
    char_class = (
        _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
    )
    return char_class | _NOT_HEX * (character not in "0123456789abcdefABCDEF")


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint8)


def _shapes(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's fine shape (character classes, length) and coarse shape (digits, transition rate, length)."""
    data, offsets = raw_bytes(vocabulary)
    classes = _BYTE_CLASSES[data]
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    class_mask = np.bitwise_or.reduceat(classes, starts).astype(np.int32)
    transitions = (classes ^ np.roll(classes, 1)) % _NOT_HEX != 0
    transitions[starts] = False
    # One class transition (e.g. after an initial capital) is normal, and accents do not indicate randomness.
    transition_rate = (
        np.maximum(np.add.reduceat(transitions, starts, dtype=np.int64) - 1, 0)
        / lengths
    )
    transition_rate[class_mask & _FOREIGN > 0] = 0
    digit_class = np.select([class_mask == _DIGIT, class_mask & _DIGIT > 0], [1, 2])
    coarse_shape = (
        digit_class * (len(_TRANSITION_RATE_BINS) + 1)
        + np.digitize(transition_rate, _TRANSITION_RATE_BINS)
    ) * 3 + np.digitize(lengths, (6, 16))
    fine_shape = class_mask * (len(_LENGTH_BINS) + 1) + np.digitize(
        lengths, _LENGTH_BINS
    )
    return fine_shape.astype(np.int32), coarse_shape.astype(np.int32)


def _classify_word_roles(vocabulary: pa.Array) -> np.ndarray:
    role_by_word = {
        word: role
        for role, words in enumerate(WORD_ROLES.values(), 2)
        for word in words.split()
    }
    keyword_indices = pc.index_in(
        pc.ascii_lower(vocabulary), pa.array(role_by_word, vocabulary.type)
    ).fill_null(-1)
    has_issuer_prefix = np.asarray(
        pc.match_substring_regex(vocabulary, ISSUER_PREFIXES)
    )
    return np.where(
        has_issuer_prefix,
        1,
        np.array([*role_by_word.values(), 0], np.int32)[np.asarray(keyword_indices)],
    )


def _classify_gaps(tokens: TokenizedTexts) -> np.ndarray:
    """Return the type of the gap after each token."""
    boundaries = np.r_[
        np.column_stack([tokens.starts, tokens.ends]).ravel(), len(tokens.data)
    ]
    gaps = (
        between(tokens.data, boundaries)
        .take(np.arange(1, len(boundaries) - 1, 2))
        .dictionary_encode()
    )
    gap_types = [
        _GAP_KIND_PATTERN.fullmatch(gap).lastindex - 1
        for gap in np.asarray(gaps.dictionary)
    ]
    return np.array(gap_types, np.int32)[np.asarray(gaps.indices)]


def _classify_file_types(tokens: TokenizedTexts, gaps: np.ndarray) -> np.ndarray:
    """Classify each text by its punctuation: 0 for prose, 1 for config and 2 for source code."""

    def has_frequent_gaps(*gap_types: str) -> np.ndarray:
        count = tokens.total(
            np.array([*(gap_type in gap_types for gap_type in _GAP_PATTERNS), False])[
                gaps
            ]
        )
        return (count >= 3) & (10 * count >= tokens.counts)

    return np.select(
        [
            has_frequent_gaps("code"),
            has_frequent_gaps("assignment", "quoted_assignment"),
        ],
        [2, 1],
    ).astype(np.int32)
