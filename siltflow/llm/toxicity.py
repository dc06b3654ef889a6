"""Score documents for toxicity using calibrated gradient-boosted trees over dense features.

No fixed word list covers every language and community, so the model supplements the seed lexicons with
one learned from the labels: words and stems that reliably indicate toxicity. The trees are trained on
out-of-fold lexicon features and calibrated on out-of-fold predictions, which prevents target leakage from
overstating the lexicon's accuracy on unseen text. Scores depend only on the document text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    crc32,
    desc,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    sqrt,
    when,
)

from siltflow.llm.abuse_features import (
    FEATURES,
    WEIGHT_THRESHOLDS,
    Lexicon,
    features,
    extract_terms,
    tokenize_and_normalize,
)
from siltflow.llm.boosting import Classifier, fit_classifier
from siltflow.llm.corpus import make_text_udf, sample
from siltflow.llm.sketches import shingle_sets
from siltflow.llm.words import distinct, make_list_array, iter_row_chunks
from siltflow.session import stored

_NUM_FOLDS = 5
_CONFIDENCE_Z_SCORE = 2.0  # in standard deviations


class ToxicityModel(NamedTuple):
    """The fitted lexicon and classifier returned by ``train``."""

    lexicon: Lexicon
    classifier: Classifier

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null or empty text is scored as having no words."""
        return make_text_udf(
            partial(_score_texts, self.lexicon, self.classifier), "double"
        )(text)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their IDs.

    ``labels`` has columns ``doc_id`` and ``toxic``. Null labels and labels for unknown documents are
    ignored. A document with multiple labels is toxic if any is positive. Near-duplicates with the same label
    count as one example. With no examples, every score is close to 0. The lexicon keeps the ``max_terms``
    highest-weighted terms.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    lexicon = _fit_lexicon(examples, max_terms)
    featurized = examples.mapInArrow(
        partial(_feature_rows, lexicon),
        "family long, fold int, toxic int, features array<double>",
    )
    train_table = featurized.toArrow().sort_by(
        [("family", "ascending"), ("toxic", "ascending")]
    )
    feature_matrix = np.asarray(
        train_table["features"].combine_chunks().flatten()
    ).reshape(-1, len(FEATURES))
    classifier = fit_classifier(
        feature_matrix,
        train_table["toxic"].to_numpy(),
        train_table["fold"].to_numpy(),
        _NUM_FOLDS,
    )
    return ToxicityModel(
        Lexicon(lexicon.terms, lexicon.weights[:, _NUM_FOLDS:]), classifier
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose toxicity score is below ``threshold``."""
    return docs.filter(model.score() < threshold)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation."""
    return crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample one ``text`` per near-duplicate cluster (``family``) and label, assigning each cluster a ``fold``."""
    labelled = stored(
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("int(max(int(toxic)) > 0) AS toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    return stored(
        docs.select("doc_id", make_valid_utf8("text").alias("text"))
        .join(broadcast(sample(labelled, max_examples, "doc_id")), "doc_id")
        .withColumn("family", make_text_udf(_compute_minhash, "long")("text"))
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod(F.hash("family"), lit(_NUM_FOLDS)))
    )


def _fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Fit term weights with each fold held out in turn, followed by a final set of weights on all folds.

    A term's weight measures how far the toxicity rate of documents containing it exceeds the base rate,
    scaled to a maximum of 1. The term's rate is estimated by the lower bound of the Wilson score interval.
    """
    base_rate = examples.agg(
        expr("(count_if(toxic = 1) + 1) / (count(*) + 2)")
    ).first()[0]

    def compute_weight(fold_filter: Column) -> Column:
        toxic, total = (
            F.sum(when(fold_filter, col(name)).otherwise(0))
            for name in ("toxic", "total")
        )
        margin = _CONFIDENCE_Z_SCORE * sqrt(
            toxic * (total - toxic) / greatest(total, lit(1))
            + _CONFIDENCE_Z_SCORE**2 / 4
        )
        lower_bound = (toxic + _CONFIDENCE_Z_SCORE**2 / 2 - margin) / (
            total + _CONFIDENCE_Z_SCORE**2
        )
        weight = (lower_bound - base_rate) / (1 - base_rate)
        return when(weight >= WEIGHT_THRESHOLDS[0], weight).otherwise(0.0)

    top_terms = (
        examples.mapInArrow(
            _count_terms, "term string, fold int, toxic long, total long"
        )
        .groupBy("term")
        .agg(
            array(
                *(compute_weight(col("fold") != fold) for fold in range(_NUM_FOLDS + 1))
            ).alias("weights")
        )
        .filter(array_max("weights") > 0)
        .orderBy(desc(array_max("weights")), "term")
        .limit(max_terms)
        .toArrow()
    )
    weights = np.asarray(top_terms["weights"].combine_chunks().flatten()).reshape(
        -1, _NUM_FOLDS + 1
    )
    return Lexicon(top_terms["term"].combine_chunks().cast(pa.large_string()), weights)


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Compute one MinHash value per text. Near-duplicates are likely to get the same value."""
    values, offsets = shingle_sets(texts, width=5)
    return pa.array(
        np.append(values.view(np.int64), 0)[offsets[:-1]] * (np.diff(offsets) > 0)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and total document frequencies for each term and fold."""
    for rows, texts in iter_row_chunks(batches):
        words, normalized_vocab, _ = tokenize_and_normalize(texts)
        if not len(normalized_vocab):
            continue
        terms = extract_terms(normalized_vocab).dictionary_encode()
        word_ids, row_indices = np.divmod(
            distinct(words.ids * np.int64(len(texts)) + words.owners), len(texts)
        )
        term_ids = np.asarray(terms.indices, np.int64).reshape(
            -1, len(normalized_vocab)
        )[:, word_ids]
        term_ids, row_indices = np.divmod(
            distinct((term_ids * len(texts) + row_indices).ravel()), len(texts)
        )
        term_fold_keys = term_ids * _NUM_FOLDS + np.asarray(rows["fold"])[row_indices]
        total = np.bincount(term_fold_keys)
        toxic = np.bincount(term_fold_keys, np.asarray(rows["toxic"])[row_indices])
        observed_keys = np.flatnonzero(total)
        yield pa.record_batch(
            {
                "term": terms.dictionary.take(observed_keys // _NUM_FOLDS).cast(
                    pa.string()
                ),
                "fold": (observed_keys % _NUM_FOLDS).astype(np.int32),
                "toxic": toxic[observed_keys].astype(np.int64),
                "total": total[observed_keys],
            }
        )


def _feature_rows(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_row_chunks(batches):
        values = features(texts, lexicon, np.asarray(rows["fold"])).ravel()
        feature_vectors = make_list_array(
            np.arange(len(texts) + 1) * len(FEATURES), values
        )
        yield rows.select(["family", "fold", "toxic"]).append_column(
            "features", feature_vectors
        )


def _score_texts(lexicon: Lexicon, classifier: Classifier, texts: pa.Array) -> pa.Array:
    return pa.array(
        classifier.probabilities(
            features(texts, lexicon, np.zeros(len(texts), np.int64))
        )
    )
