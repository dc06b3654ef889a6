"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

Each token is masked in turn and predicted from its left and right context, and the conditional
log-probabilities are summed. Counting, training and scoring all cover every token of the corpus. Tasks
train network replicas on their own partitions, and Spark averages the weights after each data shard.

Tokens are words, with ASCII letters lowercased, and runs of ASCII punctuation. Tokens that reach a minimum
count get their own ID in the network. The rest, the tail, are hashed to buckets, whose IDs serve as both
inputs and prediction targets. A tail token's probability is its bucket's probability times its fraction of
the bucket's count. Tail counts stay in a DataFrame that is joined during scoring. Only tokens unseen in
training fall back to a byte-bigram model. The vocabulary, buckets and tail all grow with the corpus.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from siltflow.llm.corpus import make_text_udf
from siltflow.llm.window_network import Network, RmsProp
from siltflow.llm.words import (
    WHITE_SPACE,
    make_list_array,
    raw_bytes,
    iter_row_chunks,
    split,
    make_struct_array,
    append_newlines,
    word_lists,
)
from siltflow.session import stored

_SCORING_BATCH_SIZE = 32_768
# Maximum number of tail token counts shipped to tasks. The rest are joined, with the same result.
_COUNTS_IN_TASKS = 250_000
_WORKING_BYTES = 30 * 1024 * 1024
_WEIGHTS_PER_ROW = 2048
_TOKENS_PER_WEIGHT = 2
_WEIGHTS_SCHEMA = "first long, tokens long, weights array<float>"
_TOKENIZER_OPTIONS = {
    "separators": WHITE_SPACE,
    "lower": True,
    "marks": string.punctuation,
}
_PAIR_HASHES = np.random.RandomState(0).randint(2**31, size=256 * 256, dtype=np.int64)


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters."""

    min_count: int = (
        500  # vocabulary cutoff: about ten occurrences for each of a token's weights
    )
    min_share: float = (
        8e-6  # in a small corpus, a repeated token only needs this relative frequency
    )
    radius: int = 2  # context tokens on each side
    embedding_size: int = 16
    hidden_size: int = 32
    epochs: int = 1
    shares: int = (
        3  # data shards per epoch; weights are averaged across tasks after each
    )
    batch_tokens: int = 8192
    rate: float = 0.02


class LanguageModel(NamedTuple):
    """The model returned by ``train``. Token IDs cover the tail buckets first, then the ``vocabulary``."""

    vocabulary: pa.Array
    tail: (
        DataFrame | None
    )  # ``text`` and count ``n`` of out-of-vocabulary tokens; None when shipped to tasks
    bucket_counts: (
        np.ndarray
    )  # token occurrences per bucket, plus its ``unseen_counts``
    unseen_counts: (
        np.ndarray
    )  # pseudocount reserved for unseen tokens per bucket: number of singletons + 1
    spelling: (
        np.ndarray
    )  # log-probability of a byte given the previous one, indexed by byte pair
    network: Network
    weights: np.ndarray


class _EncodedTexts(NamedTuple):
    """A batch of texts encoded as token IDs."""

    padded: np.ndarray  # token IDs, with padding around each text
    places: np.ndarray  # position of each token in ``padded``
    owners: np.ndarray  # index of the text each token belongs to
    in_tail: np.ndarray  # indices of the out-of-vocabulary tokens
    tail: pa.Array  # strings of the out-of-vocabulary tokens


def train(docs: DataFrame, config: TrainingConfig | None = None) -> LanguageModel:
    """Count tokens and train a model on all of ``docs``. The weights vary slightly with partitioning."""
    config = config or TrainingConfig()
    text = make_valid_utf8("text").alias("text")
    partial_counts = docs.select(text).mapInArrow(_count_tokens, "text string, n long")
    counts = stored(partial_counts.groupBy("text").agg(F.sum("n").alias("n")))
    total_tokens = counts.agg(F.sum("n")).first()[0] or 0
    in_vocab = col("n") >= min(
        config.min_count, max(int(config.min_share * total_tokens), 2)
    )
    vocab_counts = (
        counts.filter(in_vocab)
        .toArrow()
        .sort_by([("n", "descending"), ("text", "ascending")])
    )
    tail = counts.filter(~in_vocab)
    bucket_counts, unseen_counts = _bucket_counts(
        tail, total_tokens - int(vocab_counts["n"].to_numpy().sum())
    )
    frequencies = np.r_[bucket_counts, vocab_counts["n"].to_numpy()]

    network = Network.for_counts(
        frequencies, config.radius, config.embedding_size, config.hidden_size
    )
    vocabulary = vocab_counts["text"].combine_chunks().cast(pa.large_string())
    weights = network.initial_weights(frequencies)
    model = LanguageModel(
        vocabulary,
        None,
        bucket_counts,
        unseen_counts,
        _fit_spelling_model(counts),
        network,
        weights,
    )
    n_steps = config.epochs * config.shares
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = _num_training_tasks(total_tokens // config.shares, len(weights), n_cores)
    for step in range(n_steps):
        in_shard = pmod(xxhash64("text"), lit(config.shares)) == step % config.shares
        shard = docs.filter(in_shard).select(text).coalesce(n_tasks)
        train_fn = partial(
            _train_partition,
            model,
            config.batch_tokens,
            config.rate * (1 - step / n_steps),
        )
        model = model._replace(
            weights=_averaged(
                shard.mapInArrow(train_fn, _WEIGHTS_SCHEMA), model.weights
            )
        )
    return model._replace(tail=tail)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``mean_log_probability`` per document.

    Scores are natural logs, and higher means closer to the training text. Text that is null or has no
    tokens gets a sum of 0 and a null mean. Identical texts score the same up to float32 rounding.
    Inference runs eagerly during this call, and the texts themselves are not shuffled.
    """
    task_model = model._replace(tail=None)
    score_udf = make_text_udf(
        partial(
            _compute_partial_scores, task_model, _get_most_frequent_tokens(model.tail)
        ),
        "n_tokens long, predicted double, tail array<string>",
    )
    unseen_udf = make_text_udf(partial(_unseen_log_counts, task_model), "double")
    partial_scores = stored(
        docs.select("doc_id", score_udf("text").alias("found")).select(
            "doc_id", "found.*", monotonically_increasing_id().alias("row")
        )
    )
    tail_scores = (
        partial_scores.select("row", explode("tail").alias("text"))
        .join(model.tail, "text", "left")
        # Each join task sees only a few tokens per text, so map-side aggregation would not help.
        .select("row", "n", when(isnull("n"), col("text")).alias("unseen"))
        .repartition("row")
        # collect_list makes Spark sort its input, so first aggregate the matched tokens into one row.
        .groupBy("row", "unseen")
        .agg(
            F.sum(log("n")).alias("counted"),
            expr("repeat(unseen || ' ', count(*))").alias("copies"),
        )
        .groupBy("row")
        .agg(F.sum("counted").alias("counted"), collect_list("copies").alias("unseen"))
    )
    total = (
        col("predicted")
        + coalesce("counted", lit(0.0))
        + unseen_udf(array_join("unseen", " "))
    )
    return (
        partial_scores.join(tail_scores, "row", "left")
        .select("doc_id", "n_tokens", total.alias("pseudo_log_likelihood"))
        .withColumn(
            "mean_log_probability", try_divide("pseudo_log_likelihood", "n_tokens")
        )
    )


def _bucket_counts(
    tail: DataFrame, n_occurrences: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return total and unseen counts per bucket. Both the number and size of buckets grow with the tail."""
    n_buckets = max(math.isqrt(n_occurrences), 1)
    bucket = make_text_udf(
        lambda tokens: pa.array(_hash_to_buckets(tokens, n_buckets)), "long"
    )("text").alias("bucket")
    stats = (
        tail.select(bucket, "n")
        .groupBy("bucket")
        .agg(F.sum("n"), count_if(col("n") == 1))
        .toArrow()
    )
    seen = np.zeros(n_buckets, np.int64)
    unseen = np.ones(n_buckets, np.int64)
    seen[stats[0].to_numpy()] += stats[1].to_numpy()
    unseen[stats[0].to_numpy()] += stats[2].to_numpy()
    return seen + unseen, unseen


def _get_most_frequent_tokens(tail: DataFrame) -> pa.Table:
    """Collect the most frequent ``tail`` tokens, since looking these up locally shrinks the join most."""
    histogram = tail.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > _COUNTS_IN_TASKS
    ]
    top_tokens = tail.filter(col("n") > int(excluded_counts.max(initial=0))).toArrow()
    return pa.table(
        {"text": top_tokens["text"].cast(pa.large_string()), "n": top_tokens["n"]}
    ).combine_chunks()


def _fit_spelling_model(counts: DataFrame) -> np.ndarray:
    """Fit the byte-bigram model, counting each distinct token once to better represent rare tokens."""
    pair_counts = (
        counts.mapInArrow(_count_byte_pairs, "pair long, n long")
        .groupBy("pair")
        .sum("n")
        .toArrow()
    )
    smoothed_counts = np.full((256, 256), 0.1)
    smoothed_counts.ravel()[pair_counts[0].to_numpy()] += pair_counts[1].to_numpy()
    return np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)).ravel()


def _num_training_tasks(tokens: int, weights: int, cores: int) -> int:
    """Return the task count: one per core, or more if there are enough tokens to amortise shipping the weights."""
    return cores * max(tokens // (_TOKENS_PER_WEIGHT * weights * cores), 1)


def _averaged(rows: DataFrame, before: np.ndarray) -> np.ndarray:
    """Average the tasks' weights, weighted by token count. Only the result is collected to the driver."""
    merged = (
        rows.repartition("first")
        .mapInArrow(_average_weight_rows, _WEIGHTS_SCHEMA)
        .toArrow()
        .sort_by("first")
    )
    return (
        np.asarray(merged["weights"].combine_chunks().flatten())
        if len(merged)
        else before
    )


def _warm_up_allocator() -> None:
    """Allocate and free a large block so that the C allocator reuses array memory between windows."""
    np.empty(_WORKING_BYTES, np.uint8)


def _byte_pairs(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams and offsets of the tokens, each terminated by a newline."""
    data, offsets = raw_bytes(append_newlines(tokens))
    return np.roll(data, 1).astype(np.int64) << 8 | data, offsets


def _hash_to_buckets(tokens: pa.Array, size: int) -> np.ndarray:
    pairs, offsets = _byte_pairs(tokens)
    return np.add.reduceat(_PAIR_HASHES[pairs], offsets[:-1]) % size


def _encode_texts(model: LanguageModel, texts: pa.Array) -> _EncodedTexts:
    radius = model.network.radius
    n_buckets = len(model.bucket_counts)
    tokens = word_lists(texts, **_TOKENIZER_OPTIONS)
    counts = np.asarray(tokens.value_lengths(), np.int64)
    token_ids = (
        np.asarray(pc.index_in(tokens.values, model.vocabulary).fill_null(-1))
        + n_buckets
    )
    tail_indices = np.flatnonzero(token_ids < n_buckets)
    tail = tokens.values.take(tail_indices)
    token_ids[tail_indices] = _hash_to_buckets(tail, n_buckets)
    text_indices = np.arange(len(texts)).repeat(counts)
    positions = np.arange(len(text_indices)) + (text_indices + 1) * radius
    padded = np.full(len(positions) + (len(texts) + 1) * radius, model.network.blank)
    padded[positions] = token_ids
    return _EncodedTexts(padded, positions, text_indices, tail_indices, tail)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_row_chunks(batches):
        counts = (
            word_lists(texts, **_TOKENIZER_OPTIONS)
            .values.cast(pa.string())
            .value_counts()
        )
        yield pa.record_batch(counts.flatten(), names=["text", "n"])


def _count_byte_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens in iter_row_chunks(batches):
        counts = np.bincount(_byte_pairs(tokens)[0])
        yield pa.record_batch({"pair": np.flatnonzero(counts), "n": counts[counts > 0]})


def _train_partition(
    model: LanguageModel,
    batch_tokens: int,
    learning_rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    _warm_up_allocator()
    optimizer = RmsProp(model.network, model.weights, learning_rate)
    n_tokens = 0
    for _, texts in iter_row_chunks(batches):
        padded, positions, *_ = _encode_texts(model, texts)
        n_tokens += len(positions)
        for window in model.network.windows(padded, batch_tokens):
            optimizer.step(model.network.slopes(optimizer.layers, window))
    if n_tokens:
        starts = np.arange(0, len(optimizer.weights), _WEIGHTS_PER_ROW)
        weights = make_list_array(
            np.r_[starts, len(optimizer.weights)], optimizer.weights
        )
        yield pa.record_batch(
            {
                "first": starts,
                "tokens": np.full(len(starts), n_tokens),
                "weights": weights,
            }
        )


def _average_weight_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for start, n_tokens, weights in zip(
            *(np.asarray(column) for column in batch.columns), strict=True
        ):
            total_tokens, weighted_sum = sums.get(start, (0, 0.0))
            sums[start] = (
                total_tokens + n_tokens,
                weighted_sum + weights.astype(np.float64) * n_tokens,
            )
    for start, (total_tokens, weighted_sum) in sums.items():
        yield pa.record_batch(
            {
                "first": [start],
                "tokens": [total_tokens],
                "weights": [(weighted_sum / total_tokens).astype(np.float32)],
            }
        )


def _compute_partial_scores(
    model: LanguageModel, local_counts: pa.Table, texts: pa.Array
) -> pa.StructArray:
    """Score each text and list the tail tokens missing from ``local_counts``, whose log counts are added later."""
    _warm_up_allocator()
    padded, positions, text_indices, tail_indices, tail = _encode_texts(model, texts)
    network = model.network
    windows = network.windows(padded, _SCORING_BATCH_SIZE)
    log_probs = np.concatenate(
        [
            np.zeros(network.radius),
            *(network.log_probabilities(model.weights, w) for w in windows),
        ]
    )[positions]
    counts = _lookup_counts(local_counts, tail)
    log_probs[tail_indices] += np.log(
        np.maximum(counts, 1) / model.bucket_counts[padded[positions[tail_indices]]]
    )
    totals = np.bincount(text_indices, log_probs, len(texts)).astype(np.float64)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    missing = np.flatnonzero(counts == 0)
    missing_tokens = make_list_array(
        np.searchsorted(tail_indices[missing], offsets),
        tail.take(missing).cast(pa.string()),
    )
    return make_struct_array(
        n_tokens=np.diff(offsets), predicted=totals, tail=missing_tokens
    )


def _lookup_counts(table: pa.Table, tokens: pa.Array) -> np.ndarray:
    """Look up each token's count in ``table``, defaulting to 0. The index is built on ``tokens``, the smaller side."""
    encoded = tokens.dictionary_encode()
    indices = pc.index_in(table["text"], encoded.dictionary)
    counts = np.zeros(len(encoded.dictionary), np.int64)
    counts[indices.drop_null().to_numpy()] = (
        table["n"].filter(indices.is_valid()).to_numpy()
    )
    return counts[np.asarray(encoded.indices)]


def _unseen_log_counts(model: LanguageModel, texts: pa.Array) -> pa.Array:
    """Sum log pseudocounts per text of unseen tokens. Each token gets a fraction of its bucket's reserved count."""
    tokens = split(texts, **_TOKENIZER_OPTIONS)
    n_buckets = len(model.bucket_counts)
    pairs, offsets = _byte_pairs(tokens.vocabulary)
    log_probs = np.add.reduceat(model.spelling[pairs], offsets[:-1])
    # Assume a token's bucket holds its own probability mass plus a uniform share of the remaining mass.
    log_fractions = log_probs - np.log(
        np.exp(log_probs) - np.expm1(log_probs) / n_buckets
    )
    log_counts = (
        np.log(model.unseen_counts)[_hash_to_buckets(tokens.vocabulary, n_buckets)]
        + log_fractions
    )
    return pa.array(
        np.bincount(tokens.owners, log_counts[tokens.ids], len(texts)), pa.float64()
    )
