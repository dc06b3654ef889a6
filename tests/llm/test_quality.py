"""Tests for quality metrics against a pure-Python reference, and for policies and ablations on known texts."""

from collections import Counter

import pytest

from siltflow.llm import quality, queries
from siltflow.sources.files import read_table
from tests.helpers import to_multiset
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    tokenize_whitespace,
)

CLEAN_TEXT = generate_prose(1, 200)
SAMPLES = [
    (1, CLEAN_TEXT),
    (2, generate_prose(2, 49)),
    (3, CLEAN_TEXT.upper()),
    (4, CLEAN_TEXT.replace(" ", "### ")),
    (5, CLEAN_TEXT.upper().replace(" ", "### ")),
    (6, " ".join([generate_prose(3, 20)] * 5)),
]


def reference_quality_metrics(text):
    words = tokenize_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_whitespace(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark):
    edge_case_texts = [
        "a a a a",
        "a b c",
        "a b c",
        "b c a b",
        "x\n x\nx\n \n \n\nx\r\nx",
        "A b c a b c",
        "<é>|#",
    ]
    rows = [*SAMPLES, *make_edge_case_rows(), *enumerate(edge_case_texts, 10)]
    metrics_df = quality.compute_quality_metrics(
        make_documents_df(spark, rows).coalesce(1)
    )
    actual = to_multiset(
        metrics_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == to_multiset(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )


def test_saved_metrics_are_reusable_across_policies(spark, tmp_path):
    quality.compute_quality_metrics(make_documents_df(spark, SAMPLES)).write.parquet(
        str(tmp_path / "ledger")
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    accepted_ids_by_policy = {
        p.version: to_multiset(
            quality.apply_policy(metrics_df, p).filter("kept"), "doc_id"
        )
        for p in (quality.BASE_POLICY, quality.STANDARD_POLICY)
    }
    assert accepted_ids_by_policy == {
        "base-1": to_multiset([(1,), (3,), (4,), (5,)]),
        "standard-1": to_multiset([(1,)]),
    }


def test_ablation_counts_documents_rejected_solely_by_each_rule(spark):
    policy = quality.QualityPolicy("trial", ("shouting", "symbol_heavy", "too_long"))
    assert to_multiset(
        quality.compute_rule_ablations(
            quality.compute_quality_metrics(make_documents_df(spark, SAMPLES)), [policy]
        )
    ) == to_multiset(
        [
            ("trial", "shouting", 3, 2, 1, 200),
            ("trial", "symbol_heavy", 3, 2, 1, 200),
            ("trial", "too_long", 3, 0, 0, 0),
        ]
    )


def test_policy_raises_when_rule_is_missing_from_metrics(spark):
    metrics_df = quality.compute_quality_metrics(
        make_documents_df(spark, SAMPLES), {"too_short": "n_words < 5"}
    )
    with pytest.raises(ValueError, match="repeated_phrases"):
        quality.apply_policy(metrics_df, quality.BASE_POLICY)


def test_standard_policy_agrees_with_labels(spark, sample_dir):
    labeled_df = queries.quality_rules(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(
        labeled_df.filter("NOT base_failed"), "quality = 1", "kept"
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.05 * confusion_matrix[False, False]
