"""Tests for the toxicity model's held-out accuracy and its components. Toxic text is synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from siltflow.llm import boosting, queries, toxicity
from siltflow.llm.abuse_features import FEATURES, Lexicon, features
from siltflow.sources.files import read_table
from tests.helpers import to_multiset, table
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_prose

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, suffix):
    """Generate prose with three inserted words built from a synthetic toxic stem and ``suffix``."""
    rng = random.Random(seed)
    words = generate_prose(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), "grovx" + suffix)
    return " ".join(words)


def test_held_out_documents_are_classified(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    scored_rows = (
        queries.toxicity_scores(spark, larger_sample_dir)
        .join(read_table(spark, larger_sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    confusion_matrix = to_multiset(
        (row.toxic, row.predicted) for row in scored_rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_scores_ignore_held_out_labels_and_extra_columns(spark, sample_dir, tmp_path):
    flipped_label = when(
        toxicity.is_held_out(col("doc_id")), 1 - col("toxic")
    ).otherwise(col("toxic"))
    read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    text_only_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    text_only_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        queries.toxicity_scores(spark, sample_dir)
    )


def test_learns_toxic_stem_and_keeps_edge_case_rows(spark):
    rows = [
        (
            n,
            (
                generate_toxic_text(n, "abcdefgh"[n % 8] * 2)
                if n % 5 == 0
                else generate_prose(n, 80)
            ),
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
        (901, 0),
        (904, 0),
    ]
    model = toxicity.train(
        make_documents_df(spark, rows + make_edge_case_rows()),
        table(spark, LABEL_SCHEMA, *labels),
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_toxic_text(1_000, "unseen")),
            (2, generate_toxic_text(1_001, "y").replace("ovx", "0vx")),
            *make_edge_case_rows(),
        ],
    )
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert non_toxic_df.schema == docs_df.schema
    assert to_multiset(non_toxic_df, "doc_id", "text") == to_multiset(
        make_edge_case_rows()
    )


@pytest.mark.parametrize("labels", [[], [(904, 0)], [(901, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    assert toxicity.drop_toxic(
        docs_df, toxicity.train(docs_df, table(spark, LABEL_SCHEMA, *labels)), 0.01
    ).count() == len(make_edge_case_rows())


def test_features_match_expected_values():
    lexicon = Lexicon(pa.array([], pa.large_string()), np.zeros((0, 1)))
    texts = pa.array(
        ["YOU st00pid, 1diot!! stuuupid", "idiot", "you", ""], pa.large_string()
    )
    obfuscated, insult_only, _, empty = (
        dict(zip(FEATURES, row, strict=True))
        for row in features(texts, lexicon, np.zeros(4, int))
    )
    assert obfuscated["insult_density"] == 0.5
    assert obfuscated["obfuscation_rate"] == 0.75
    assert (obfuscated["capitals_rate"], obfuscated["exclamation_rate"]) == (0.25, 0.5)
    assert obfuscated["second_person_proximity"] == pytest.approx(1 / 2 + 1 / 3)
    assert insult_only["second_person_proximity"] == 0
    assert not any(empty.values())


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    samples = rng.random((12_000, 3))
    true_probs = np.where((samples[:, 0] > 0.3) ^ (samples[:, 1] > 0.6), 0.8, 0.1)
    labels = (rng.random(len(samples)) < true_probs).astype(int)
    classifier = boosting.fit_classifier(
        samples[:9_000], labels[:9_000], np.arange(9_000) % 3, 3
    )
    assert (
        np.abs(classifier.probabilities(samples[9_000:]) - true_probs[9_000:]).mean()
        < 0.04
    )


def test_isotonic_regression_pools_violators_and_ties():
    curve = boosting.fit_isotonic(
        np.array([1.0, 2, 3, 3, 4]), np.array([0, 1, 0, 1, 1])
    )
    assert np.interp([0, 1, 2, 3, 4, 9], *curve) == pytest.approx(
        [0, 0, 2 / 3, 2 / 3, 1, 1]
    )
