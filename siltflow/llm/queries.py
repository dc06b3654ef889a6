"""Queries that run each operator on the tables in a directory, replacing large outputs with hashes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    col,
    concat,
    concat_ws,
    expr,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from siltflow.llm import (
    contamination,
    licenses,
    likelihood,
    main_text,
    near_duplicates,
    pieces,
    quality,
    repeats,
    secret_scan,
    toxicity,
)
from siltflow.llm.words import make_struct_array
from siltflow.session import stored
from siltflow.sources.files import read_table


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    model = pieces.read_model()

    # Use a single UDF over the ids so that Spark chains it with the encoder in the same Python worker.
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for ids in batches:
            yield make_struct_array(
                n_tokens=ids.value_lengths().cast(pa.int64()),
                ids_sha256=[
                    hashlib.sha256(np.asarray(row.values, "<u4")).hexdigest()
                    for row in ids
                ],
                decoded_sha256=[
                    hashlib.sha256(text.encode()).hexdigest()
                    for text in pieces.decode_batch(processor, ids)
                ],
            )

    digest_udf = arrow_udf(
        compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    encoded = pieces.encode(_documents(spark, data_dir), model)
    return encoded.select("doc_id", digest_udf("ids").alias("digests")).select(
        "doc_id", "digests.*"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and base and standard policy results."""
    metrics = stored(quality.compute_quality_metrics(_documents(spark, data_dir)))
    return quality.apply_policy(metrics, quality.STANDARD_POLICY).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.passes_policy(metrics, quality.BASE_POLICY)).alias("base_failed"),
        *("kept", "policy", "failed_bits"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained without the held-out labels."""
    docs = _documents(spark, data_dir)
    model = toxicity.train(docs, training_labels(spark, data_dir))
    return docs.select(
        "doc_id",
        toxicity.is_held_out(col("doc_id")).alias("held_out"),
        model.score().alias("score"),
    ).withColumn("predicted", expr("int(score >= 0.5)"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license mentions and matching license notices in each document.

    The score is 1 if a license is mentioned, otherwise the highest notice containment, or 0 if none match.
    """
    return licenses.scan_licenses(_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        _to_sorted_csv(col("mentions.label")).alias("base_labels"),
        _to_sorted_csv(concat("mentions.label", "matches.label")).alias("labels"),
        expr(
            "if(size(mentions) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score"
        ),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes and return per-document counts and a digest of the remainder."""
    return repeats.remove_repeats(_documents(spark, data_dir), length=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and item overlap with the benchmark, and whether it is contaminated."""
    report = contamination.build_contamination_report(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return report.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(_to_sorted_csv(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        *("contaminated", "longest_match"),
    )


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's token pseudo-likelihood using a network trained on the full corpus."""
    docs = _documents(spark, data_dir)
    return likelihood.score(docs, likelihood.train(docs))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's secret pattern matches, plus all spans as a string."""
    docs = _documents(spark, data_dir)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return secret_scan.find_secrets(
        docs, secret_scan.train(docs), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the minimum id in its connected component at an 85% Jaccard threshold."""
    similarity = near_duplicates.SimilarityConfig(percent=85)
    return near_duplicates.find_duplicate_components(
        _documents(spark, data_dir), similarity
    ).drop("key")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in characters."""
    extracted = main_text.extract(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the held-out split."""
    return read_table(spark, data_dir, "labels").filter(
        ~toxicity.is_held_out(col("doc_id"))
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _to_sorted_csv(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
