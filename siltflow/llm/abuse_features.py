"""Dense abusive-language features: lexicon density, second-person use, capitalization and obfuscation."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siltflow.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split

# Common abusive words in English, German, Spanish and French, by category.
SEED_LEXICONS = {
    "insult": "clown creep disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum stupid trash ugly worthless depp dummkopf trottel estúpido idiota imbécil abruti crétin "
    "débile",
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking shit arschloch scheiße cabrón mierda "
    "puta connard merde putain salope",
    "threat": "die hurt kill murder punch shoot stab strangle töten umbringen matar muere crève tuer",
}
# Second-person pronouns and possessives in the same languages.
SECOND_PERSON_PRONOUNS = "you your yours yourself u ur du dich dir dein deine tú ti usted tu toi vous votre".split()
# Maps leetspeak characters to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

# A learned term counts towards every threshold that its weight meets or exceeds.
WEIGHT_THRESHOLDS = (0.2, 0.35, 0.5, 0.7)
STEM_LENGTHS = (4, 5, 6, 7)

FEATURES = (
    *(f"{category}_density" for category in SEED_LEXICONS),
    *(
        f"{metric}_from_{threshold}"
        for threshold in WEIGHT_THRESHOLDS
        for metric in ("density", "hits")
    ),
    *(
        "distinct_weight",
        "weight_density",
        "second_person_rate",
        "second_person_proximity",
    ),
    *("capitals_rate", "exclamation_rate", "punctuation_rate", "obfuscation_rate"),
)

_IN_WORD_SYMBOLS = "@$!*#"
_SEPARATORS = "".join(
    character for character in NOT_ALPHANUMERIC if character not in _IN_WORD_SYMBOLS
)
_OBFUSCATION_PATTERN = r"\pL[013457@$!*#]+\pL|^[013457@$]\pL{3}|aaa|eee|iii|ooo|uuu"
_REPEATED_VOWEL_PATTERN = re.compile(r"([aeiou])\1{2,}")
_PROXIMITY_WINDOW = 5


class Lexicon(NamedTuple):
    """Learned words and stems. Each column of ``weights`` is trained on a different set of examples."""

    terms: pa.Array
    weights: np.ndarray


def tokenize_and_normalize(
    texts: pa.Array,
) -> tuple[TokenizedTexts, pa.Array, pa.Array]:
    """Return the tokenized texts, the normalized vocabulary and a mask of its obfuscated entries."""
    tokens = split(texts, _SEPARATORS)
    vocab = pc.utf8_ltrim(
        pc.utf8_rtrim(pc.utf8_lower(tokens.vocabulary), _IN_WORD_SYMBOLS), "!*#"
    )
    is_obfuscated = pc.match_substring_regex(vocab, _OBFUSCATION_PATTERN)
    normalized = [
        _REPEATED_VOWEL_PATTERN.sub(r"\1", word.translate(LEETSPEAK_TABLE))
        for word in np.asarray(vocab.filter(is_obfuscated))
    ]
    return (
        tokens,
        pc.replace_with_mask(vocab, is_obfuscated, pa.array(normalized, vocab.type)),
        is_obfuscated,
    )


def extract_terms(vocab: pa.Array) -> pa.Array:
    """Return the words with a trailing space, followed by their prefixes for each of ``STEM_LENGTHS``."""
    space, empty = (pa.scalar(text, vocab.type) for text in (" ", ""))
    full_words = pc.binary_join_element_wise(vocab, space, empty)
    return pa.concat_arrays(
        [
            full_words,
            *(
                pc.utf8_slice_codeunits(full_words, 0, length)
                for length in STEM_LENGTHS
            ),
        ]
    )


def features(
    texts: pa.Array, lexicon: Lexicon, weight_columns: np.ndarray
) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. ``weight_columns`` selects each text's lexicon weights."""
    tokens, vocab, is_obfuscated = tokenize_and_normalize(texts)
    doc_indices = tokens.owners
    n_words = np.maximum(tokens.counts, 1)

    def match_vocab(terms: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(vocab, pa.array(terms, vocab.type)))

    def compute_rate(vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return tokens.total_by_type(vocab_values) / n_words

    seed_masks = [match_vocab(terms.split()) for terms in SEED_LEXICONS.values()]
    term_indices = np.asarray(
        pc.index_in(extract_terms(vocab), lexicon.terms).fill_null(-1)
    )
    term_indices = term_indices.reshape(1 + len(STEM_LENGTHS), len(vocab)).T
    hits = np.flatnonzero(
        ((term_indices >= 0).any(axis=1) | np.any(seed_masks, axis=0))[tokens.ids]
    )
    hit_docs = doc_indices[hits]
    hit_token_ids = tokens.ids[hits]
    padded_weights = np.vstack([lexicon.weights, np.zeros(lexicon.weights.shape[1])])
    weights = padded_weights[
        term_indices[hit_token_ids], weight_columns[hit_docs, None]
    ].max(axis=1)

    def sum_by_doc(hit_values: np.ndarray) -> np.ndarray:
        return np.bincount(hit_docs, hit_values, len(texts))

    is_first = np.zeros(len(hits), bool)
    is_first[np.unique(hit_docs * len(vocab) + hit_token_ids, return_index=True)[1]] = (
        True
    )
    is_second_person = match_vocab(SECOND_PERSON_PRONOUNS)
    proximity = np.zeros(len(hits))
    for offset in (*range(-_PROXIMITY_WINDOW, 0), *range(1, _PROXIMITY_WINDOW + 1)):
        in_bounds = (hits + offset >= tokens.offsets[hit_docs]) & (
            hits + offset < tokens.offsets[hit_docs + 1]
        )
        near_pronoun = (
            in_bounds
            & is_second_person[tokens.ids[np.where(in_bounds, hits + offset, hits)]]
        )
        proximity = np.maximum(proximity, near_pronoun / abs(offset))

    threshold_counts = [
        sum_by_doc(weights >= threshold) for threshold in WEIGHT_THRESHOLDS
    ]
    n_spaces = np.asarray(pc.count_substring(texts, " "))
    n_punctuation = (
        np.asarray(pc.binary_length(texts))
        - n_spaces
        - tokens.total(tokens.ends - tokens.starts)
    )
    return np.column_stack(
        [
            *map(compute_rate, seed_masks),
            *(
                metric
                for count in threshold_counts
                for metric in (count / n_words, count)
            ),
            sum_by_doc(weights**2 * is_first),
            sum_by_doc(weights**2) / n_words,
            compute_rate(is_second_person),
            sum_by_doc(proximity),
            compute_rate(pc.utf8_is_upper(tokens.vocabulary)),
            compute_rate(pc.count_substring(tokens.vocabulary, "!")),
            n_punctuation / n_words,
            compute_rate(is_obfuscated),
        ]
    )
