"""A naive Bayes classifier that stores its model in a DataFrame to scale to large vocabularies."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    inline,
    lit,
    log,
    log1p,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    struct,
    transform,
)

from siltflow.operators.combine import salted_join
from siltflow.session import materialize

# Store log-probabilities as fixed-point integers so their sums do not depend on row order.
_SCALE = 1_000_000


def tokenize(text_col: str, prefix: str) -> Column:
    """Split text into lowercase word tokens prefixed with ``prefix``. Null yields an empty array."""
    words = regexp_extract_all(
        lower(coalesce(text_col, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    return transform(words, lambda word: concat(lit(prefix), word))


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model whose ``weights`` has one row per token, listing its observed ``labels``.

    Per-label token frequencies are smoothed by interpolating with the overall frequencies. Unseen
    token-label pairs then contribute zero to a score, so scoring needs only the pairs in ``weights``:
    a label that matches no token cannot outscore the most common label.
    """

    weights: DataFrame
    commonest: str | None
    commonest_score: int

    @classmethod
    def fit(
        cls, labels_df: DataFrame, tokens_df: DataFrame, *, smoothing: float = 0.5
    ) -> NaiveBayes:
        """Fit the model from one ``label`` row per example and a DataFrame of ``label`` and ``token``."""
        pair_counts_df = materialize(tokens_df.groupBy("token", "label").count())
        example_counts_df = labels_df.groupBy("label").agg(count("*").alias("examples"))
        token_counts_df = pair_counts_df.groupBy("label").agg(
            F.sum("count").alias("label_tokens")
        )
        label_stats_df = materialize(
            example_counts_df.join(token_counts_df, "label", "left")
        )
        most_common_label, max_examples, total_tokens = label_stats_df.agg(
            min_by("label", struct(-col("examples"), "label")),
            F.max("examples"),
            F.sum("label_tokens"),
        ).first()

        freq_in_label = col("count") / col("label_tokens")
        overall_freq = F.sum("count").over(Window.partitionBy("token")) / (
            total_tokens or 1
        )
        log_lift = log1p(freq_in_label / overall_freq * ((1 - smoothing) / smoothing))
        weights_df = salted_join(
            pair_counts_df, label_stats_df, ["label"], spread_by=["token"]
        ).select(
            "token",
            "label",
            floor(log("examples") * _SCALE).alias("prior"),
            floor(log_lift * _SCALE).alias("weight"),
        )
        token_weights_df = weights_df.groupBy("token").agg(
            collect_list(struct("label", "prior", "weight")).alias("labels")
        )
        return cls(
            token_weights_df,
            most_common_label,
            math.floor(math.log(max_examples or 1) * _SCALE),
        )

    def predict(
        self, df: DataFrame, tokens_df: DataFrame, key: str, output_col: str
    ) -> DataFrame:
        """Add the most likely label as ``output_col``, using the ``key`` and ``token`` rows in ``tokens_df``."""
        predictions_df = (
            salted_join(
                tokens_df.select(key, "token"),
                self.weights,
                ["token"],
                spread_by=[key],
                salts=2,
            )
            # Repartition before exploding the labels, so only one row per key and token is shuffled.
            .repartition(key)
            .select(key, inline("labels"))
            .groupBy(key, "label")
            .agg((F.max("prior") + F.sum("weight")).alias("score"))
            .filter(col("score") > self.commonest_score)
            .groupBy(key)
            .agg(max_by("label", struct("score", "label")).alias(output_col))
        )
        fallback = lit(self.commonest).cast("string")
        return df.join(predictions_df, key, "left").withColumn(
            output_col, coalesce(output_col, fallback)
        )
