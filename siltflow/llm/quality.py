"""Rule-based quality filtering: compute metrics once per text and record failed rules in a bitmask.

A policy is a versioned set of rules, which also maps to a bitmask. Applying a policy, comparing
policies or running rule ablations uses the precomputed ``failed_bits`` and never rescans the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from siltflow.llm.corpus import make_text_udf
from siltflow.llm.stop_words import STOP_WORDS
from siltflow.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    factorize,
    raw_bytes,
    prefix_sums,
    split,
    make_struct_array,
)

SYMBOLS = "#*$%&|<>"

MEASUREMENTS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of SYMBOLS",
    "n_lines": "lines that have a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words in a three-word window that the text has more than once",
    "n_alpha_words": "words with a letter",
    "n_upper_words": "words with letters that are all capitals",
    "n_stop_words": "words out of STOP_WORDS",
}

# Each rule's failure condition, as a SQL predicate over the metrics. A rule's position is its bit index,
# so append new rules at the end. Most thresholds come from Rae et al., "Scaling Language Models" (2021).
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "shouting": "2 * n_upper_words > n_words",
    "few_letters": "10 * n_alpha_words < 8 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "no_stop_words": "n_stop_words < 2",
    "too_long": "n_words > 100000",
}


@dataclass(frozen=True)
class QualityPolicy:
    """A set of rules that a text must pass. Versions are immutable; changing the rules requires a new one."""

    version: str
    rules: tuple[str, ...]


BASE_POLICY = QualityPolicy("base-1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (*BASE_POLICY.rules, "symbol_heavy", "shouting", "few_letters", "odd_word_length"),
)
STRICT_POLICY = QualityPolicy(
    "strict-1", (*STANDARD_POLICY.rules, "repeated_lines", "no_stop_words", "too_long")
)


def compute_quality_metrics(
    docs: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Return ``doc_id``, all metrics in ``MEASUREMENTS`` and ``failed_bits`` for each document.

    Rule names are stored in the ``failed_bits`` column metadata, so Parquet output is self-describing.
    All metrics are zero for null or empty text, and a rule that evaluates to null counts as passed.
    """
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    metrics_udf = make_text_udf(
        _measure_texts, ", ".join(f"{name} long" for name in MEASUREMENTS)
    )
    metrics = docs.select("doc_id", metrics_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )
    rule_bits = (
        when(expr(predicate), 1 << bit).otherwise(0)
        for bit, predicate in enumerate(rules.values())
    )
    failed_bits = sum(rule_bits, lit(0).cast("long"))
    return metrics.select(
        "*", failed_bits.alias("failed_bits", metadata={"rules": list(rules)})
    )


def passes_policy(metrics: DataFrame, policy: QualityPolicy) -> Column:
    """Return a predicate that is true for rows of ``metrics`` that pass every rule in the policy."""
    return _mask_failed_bits(metrics, policy.rules) == 0


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add a ``policy`` column with the policy version and a ``kept`` flag for rows that pass it."""
    return metrics.withColumns(
        {"policy": lit(policy.version), "kept": passes_policy(metrics, policy)}
    )


def compute_rule_ablations(
    metrics: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """For each policy and rule, count the documents kept and those recovered by removing the rule.

    ``n_failed`` counts documents that fail the rule. ``n_regained`` counts those that fail no other rule
    in the policy, and ``words_regained`` is their total word count. Empty input returns no rows.
    """
    bitmask_counts = metrics.groupBy("failed_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            _mask_failed_bits(metrics, policy.rules).alias("in_policy"),
            _mask_failed_bits(metrics, [rule]).alias("in_rule"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    return (
        bitmask_counts.select("docs", "words", inline(array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            expr("sum(if(in_policy = 0, docs, 0)) AS n_kept"),
            expr("sum(if(in_rule != 0, docs, 0)) AS n_failed"),
            expr(
                "sum(if(in_rule != 0 AND in_policy = in_rule, docs, 0)) AS n_regained"
            ),
            expr(
                "sum(if(in_rule != 0 AND in_policy = in_rule, words, 0)) AS words_regained"
            ),
        )
    )


def _mask_failed_bits(metrics: DataFrame, rules: Iterable[str]) -> Column:
    """Return ``failed_bits`` masked to the given rules."""
    recorded_rules = metrics.schema["failed_bits"].metadata["rules"]
    if missing := set(rules) - set(recorded_rules):
        raise ValueError(f"the ledger has no bit for {sorted(missing)}")
    return col("failed_bits").bitwiseAND(
        sum(1 << recorded_rules.index(rule) for rule in set(rules))
    )


def _measure_texts(texts: pa.Array) -> pa.StructArray:
    words = split(texts, WHITE_SPACE)
    vocab = words.vocabulary
    vocab_bytes, vocab_offsets = raw_bytes(vocab)
    symbol_prefix_sums = prefix_sums(np.isin(vocab_bytes, list(SYMBOLS.encode())))
    n_lines, n_distinct_lines = _line_counts(texts, words)
    return make_struct_array(
        n_words=words.counts,
        word_chars=words.total_by_type(pc.utf8_length(vocab)),
        n_symbols=words.total_by_type(np.diff(symbol_prefix_sums[vocab_offsets])),
        n_lines=n_lines,
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=words.total(_in_repeated_window(words)),
        n_alpha_words=words.total_by_type(pc.match_substring_regex(vocab, r"\pL")),
        n_upper_words=words.total_by_type(pc.utf8_is_upper(vocab)),
        n_stop_words=words.total_by_type(
            pc.is_in(pc.utf8_lower(vocab), pa.array(sorted(STOP_WORDS)))
        ),
    )


def _line_counts(
    texts: pa.Array, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = split(texts, "\n")
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    distinct_line_keys = np.unique(
        (lines.ids * np.int64(len(texts)) + lines.owners)[has_word]
    )
    return lines.total(has_word), np.bincount(
        distinct_line_keys % len(texts), minlength=len(texts)
    )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    ids = words.ids.astype(np.int64)
    text_indices = words.owners
    vocab_size = len(words.vocabulary)
    bigram_ids = factorize(ids[:-2] * vocab_size + ids[1:-1])
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_ids = factorize(
        ((bigram_ids * vocab_size + ids[2:]) * len(words.counts) + text_indices[2:])[
            starts
        ]
    )
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(ids), bool)
    is_covered[repeat_starts] = is_covered[repeat_starts + 1] = is_covered[
        repeat_starts + 2
    ] = True
    return is_covered
