"""Imputation of missing repository languages from their text, topics and owner."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    concat,
    count,
    explode,
    lit,
    when,
)

from siltflow.functions.lineage import PARENT_ID, ROW_ID
from siltflow.models.repos import REPOS
from siltflow.operators.classify import NaiveBayes, tokenize
from siltflow.operators.nested import join_parent
from siltflow.plans.reports import log
from siltflow.session import materialize


@dataclass(frozen=True)
class ImputationResult:
    """Predictions for repositories outside the training set, with accuracy on the holdout set.

    ``baseline_accuracy`` is the accuracy of always predicting the most frequent training language.
    """

    predictions: DataFrame
    holdout_rows: int
    accuracy: float | None
    baseline_accuracy: float | None


def impute_languages(
    raw: DataFrame, topics: DataFrame, holdout_every: int = 5
) -> ImputationResult:
    """Train a naive Bayes model on current repositories that have a language, and predict the rest.

    Repositories whose id is a multiple of ``holdout_every`` are held out of training to measure accuracy.
    """
    subset = (
        when(col("language").isNull(), "unknown")
        .when(col("id") % holdout_every == 0, "holdout")
        .otherwise("train")
    )
    current_repos = REPOS.current(
        raw, ["name", "description", "owner__login", "language"]
    )
    repos = materialize(
        current_repos.withColumn("subset", subset).withColumnRenamed(
            "language", "label"
        )
    )
    is_train = col("subset") == "train"
    train_repos = repos.filter(is_train)
    inference_repos = repos.filter(~is_train)

    model = NaiveBayes.fit(train_repos, _tokens(train_repos, topics))
    inputs = inference_repos.select(
        "id", "subset", col("label").alias("actual_language")
    )
    predictions = materialize(
        model.predict(
            inputs, _tokens(inference_repos, topics), "id", "predicted_language"
        )
    )

    actual = col("actual_language")
    metrics = predictions.filter(col("subset") == "holdout").agg(
        count("*"),
        avg((actual == col("predicted_language")).cast("int")),
        avg((actual == lit(model.commonest)).cast("int")),
    )
    result = ImputationResult(predictions, *metrics.first())
    log.info(
        "holdout accuracy %s on %d repositories, against %s for the commonest language",
        result.accuracy,
        result.holdout_rows,
        result.baseline_accuracy,
    )
    return result


def _tokens(repos: DataFrame, topics: DataFrame) -> DataFrame:
    """Return one row per repository and distinct token (word, owner or topic)."""
    owner = array_compact(array(concat(lit("owner:"), "owner__login")))
    repo_tokens = array_distinct(
        concat(tokenize("description", "word:"), tokenize("name", "name:"), owner)
    )
    topic = concat(lit("topic:"), "value").alias("token")
    topic_tokens = topics.select(PARENT_ID, topic).dropna().distinct()
    return repos.select("id", "label", explode(repo_tokens).alias("token")).unionByName(
        join_parent(
            topic_tokens, repos.select(ROW_ID, "id", "label"), spread_by="token"
        ).drop(PARENT_ID)
    )
