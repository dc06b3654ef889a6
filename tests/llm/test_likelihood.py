"""Tests for the window network's numerics, and for training and scoring on a small synthetic language."""

import math
import random
import tracemalloc

import numpy as np
import pytest

from siltflow.llm import likelihood
from siltflow.llm.window_network import Network, RmsProp
from tests.helpers import to_multiset
from tests.llm.corpora import make_documents_df, make_edge_case_rows

COUNTS = np.arange(40, 0, -1) ** 2
NETWORK = Network.for_counts(COUNTS, radius=2, embedding_size=3, hidden_size=4)
WEIGHTS = np.random.default_rng(1).normal(0, 0.5, len(NETWORK.initial_weights(COUNTS)))


def generate_sentences(seed):
    """Generate three-word sentences whose words share a suffix, so each is predictable from its context."""
    rng = random.Random(seed)
    return " ".join(
        "who{0} does{0} what{0}.".format(rng.choice("abcdefghijkl")) for _ in range(25)
    )


def shuffle_words(text):
    words = text.split()
    random.Random(0).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(spark, [(n, generate_sentences(n)) for n in range(600)])
    return likelihood.train(docs_df, likelihood.TrainingConfig(batch_tokens=256))


def test_token_probabilities_at_a_position_sum_to_one():
    windows = (
        np.array([NETWORK.blank, 7, token, 0, 39]) for token in range(len(COUNTS))
    )
    assert sum(
        math.exp(NETWORK.log_probabilities(WEIGHTS, window)[0]) for window in windows
    ) == pytest.approx(1)


def test_gradient_matches_finite_differences():
    window = np.array([40, 40, 3, 17, 3, 0, 39, 40, 40, 5, 22, 40, 40])
    gradient = np.zeros_like(WEIGHTS)
    NETWORK.log_probabilities(WEIGHTS, window, gradient)
    scores_plus, scores_minus = (
        np.array(
            [
                NETWORK.log_probabilities(WEIGHTS + delta, window).sum()
                for delta in epsilon * np.eye(len(WEIGHTS))
            ]
        )
        for epsilon in (1e-3, -1e-3)
    )
    assert gradient == pytest.approx((scores_plus - scores_minus) / 2e-3, abs=1e-3)


def test_gradient_is_sparse_for_large_vocabulary():
    counts = 10**8 // np.arange(1, 200_001)
    network = Network.for_counts(counts, radius=2, embedding_size=3, hidden_size=4)
    window = np.random.default_rng(0).integers(len(counts), size=100)
    gradient = network.slopes(network.layers(network.initial_weights(counts)), window)
    assert sum(len(layer_gradient.rows) for layer_gradient in gradient) < len(
        window
    ) * math.log2(len(counts))


def test_sparse_rmsprop_updates_match_dense_updates():
    optimizer = RmsProp(NETWORK, WEIGHTS, 0.02)
    rng = np.random.default_rng(0)
    expected = WEIGHTS.copy()
    gradient = np.zeros_like(WEIGHTS)
    mean_square = np.zeros_like(WEIGHTS)
    for step in range(1, 1_400):
        window = rng.integers(NETWORK.blank + 1, size=6)
        NETWORK.log_probabilities(optimizer.weights, window, gradient)
        mean_square += (gradient**2 - mean_square) * max(1 / step, 0.02)
        expected += 0.02 * gradient / np.sqrt(mean_square + 0.01)
        optimizer.step(NETWORK.slopes(optimizer.layers, window))
    assert optimizer.weights == pytest.approx(expected)


@pytest.mark.parametrize("rarest", [20_000, 400])
def test_batched_evaluation_matches_per_position_evaluation(rarest):
    counts = 10**7 // np.arange(1, 20_001)
    rng = np.random.default_rng(0)
    network = Network.for_counts(counts, radius=2, embedding_size=3, hidden_size=4)
    weights = rng.normal(0, 0.5, len(network.initial_weights(counts)))
    window = network.blank - rng.integers(rarest + 1, size=900)
    batch_gradient, position_gradient, gradient_sum = np.zeros((3, len(weights)))
    for i, log_prob in enumerate(
        network.log_probabilities(weights, window, batch_gradient)
    ):
        assert log_prob == pytest.approx(
            network.log_probabilities(weights, window[i : i + 5], position_gradient)[0]
        )
        gradient_sum += position_gradient
    np.testing.assert_allclose(batch_gradient, gradient_sum, atol=1e-9)


def test_rare_token_sequence_does_not_use_quadratic_memory():
    counts = np.r_[10**9, np.ones(8_000, np.int64)]
    network = Network.for_counts(counts, radius=2, embedding_size=3, hidden_size=4)
    layers = network.layers(network.initial_weights(counts))
    tracemalloc.start()
    network.slopes(layers, np.random.default_rng(0).permutation(len(counts)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 4_000 * len(counts)


def test_training_coalesces_small_partitions_to_limit_weight_transfer(
    spark, monkeypatch
):
    parallelism = spark.sparkContext.defaultParallelism
    partition_counts = []
    monkeypatch.setattr(
        likelihood,
        "_averaged",
        lambda df, previous: partition_counts.append(df.rdd.getNumPartitions())
        or previous,
    )
    likelihood.train(
        make_documents_df(
            spark, [(n, generate_sentences(n)) for n in range(100)]
        ).repartition(3 * parallelism)
    )
    assert partition_counts == [parallelism] * 3


def test_held_out_sentences_score_much_higher_than_shuffled_text(spark, model):
    texts = [generate_sentences(n) for n in range(1_000, 1_020)]
    scores = likelihood.score(
        make_documents_df(
            spark, [*((1, t) for t in texts), *((0, shuffle_words(t)) for t in texts)]
        ),
        model,
    ).collect()
    assert min(row.mean_log_probability for row in scores if row.doc_id) > -0.3
    assert max(row.mean_log_probability for row in scores if not row.doc_id) < -3


def test_score_is_sum_of_masked_token_log_probabilities(spark, model):
    tokens = ["whoa", "doesa", "zz", ".", "whob"] * 2_000
    vocabulary = model.vocabulary.to_pylist()
    pad_id = model.network.blank
    token_ids = np.array(
        [
            pad_id,
            pad_id,
            *(vocabulary.index(t) + 1 if t in vocabulary else 0 for t in tokens),
            pad_id,
            pad_id,
        ]
    )
    network_log_prob = sum(
        model.network.log_probabilities(model.weights, token_ids[i : i + 5])[0]
        for i in range(len(tokens))
    )
    bigram_log_prob = (
        sum(model.spelling[ord(a) << 8 | ord(b)] for a, b in ("\nz", "zz", "z\n"))
        * 2_000
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_sentences(1)),
            (2, " ".join(tokens).upper()),
            (3, generate_sentences(2)),
        ],
    ).coalesce(1)
    result = likelihood.score(docs_df, model).filter("doc_id = 2").first()
    assert (result.n_tokens, result.pseudo_log_likelihood) == (
        10_000,
        pytest.approx(network_log_prob + bigram_log_prob, rel=1e-5),
    )


def test_vocabulary_includes_every_token_meeting_min_count(spark):
    words = [f"w{n}" for n in range(9_000)]
    docs_df = make_documents_df(
        spark, [(1, " ".join(words)), (2, " ".join(words)), (3, "once")]
    )
    untrained_model = likelihood.train(docs_df, likelihood.TrainingConfig(epochs=0))
    assert sorted(untrained_model.vocabulary.to_pylist()) == sorted(words)
    assert to_multiset(untrained_model.tail) == to_multiset([("once", 1)])


def test_untrained_model_scores_tokens_by_unigram_frequency(spark):
    counts = {f"w{n}": 1 + n % 7 for n in range(10_000)} | {"the": 900}
    docs_df = make_documents_df(
        spark, [(1, "".join(f"{word} " * n for word, n in counts.items()))]
    )
    untrained_model = likelihood.train(
        docs_df, likelihood.TrainingConfig(min_share=1, epochs=0)
    )
    scores_df = likelihood.score(
        make_documents_df(spark, list(enumerate([*counts, "w10000"]))), untrained_model
    )
    *seen_scores, unseen_score = (
        row.pseudo_log_likelihood for row in sorted(scores_df.collect())
    )
    assert np.exp(np.subtract(seen_scores, seen_scores[0])) == pytest.approx(
        list(counts.values()), rel=1e-4
    )
    total = sum(counts.values())
    assert np.exp(seen_scores).sum() == pytest.approx(
        total / (total + untrained_model.unseen_counts.sum()), rel=1e-4
    )
    assert -math.inf < unseen_score < min(seen_scores)


def test_most_frequent_tail_tokens_skip_join_without_changing_scores(
    spark, monkeypatch
):
    train_df = make_documents_df(spark, [(1, "the " * 9 + "a a a b b c c d")])
    untrained_model = likelihood.train(
        train_df, likelihood.TrainingConfig(min_count=9, min_share=1, epochs=0)
    )
    docs_df = make_documents_df(
        spark, [(1, "a a the b b new new d"), (2, None), (3, "c a !? new")]
    )
    original_stored = likelihood.stored
    stored_dfs = []
    scores = []
    monkeypatch.setattr(
        likelihood,
        "stored",
        lambda df: stored_dfs.append(original_stored(df)) or stored_dfs[-1],
    )
    for limit, joined_tokens in [
        (0, "a a b b new new d"),
        (2, "b b new new d"),
        (4, "new new"),
    ]:
        monkeypatch.setattr(likelihood, "_COUNTS_IN_TASKS", limit)
        rows = sorted(likelihood.score(docs_df, untrained_model).collect())
        scores.append([row.pseudo_log_likelihood for row in rows])
        assert stored_dfs[-1].filter("doc_id = 1").first().tail == joined_tokens.split()
        assert scores[-1] == pytest.approx(scores[0], rel=1e-12)


def test_model_learns_dependencies_between_tail_tokens(spark):
    docs_df = make_documents_df(spark, [(n, generate_sentences(n)) for n in range(150)])
    trained_model = likelihood.train(
        docs_df, likelihood.TrainingConfig(min_share=1, batch_tokens=64)
    )
    assert trained_model.vocabulary.to_pylist() == ["."]
    texts = [
        "whoa doesa whata. whob doesb whatb.",
        "whoa doesb whata. whob doesa whatb.",
    ]
    scores_df = likelihood.score(
        make_documents_df(spark, list(enumerate(texts))), trained_model
    )
    matched_score, mismatched_score = (
        row.pseudo_log_likelihood for row in sorted(scores_df.collect())
    )
    assert matched_score > mismatched_score + 5


def test_trains_and_scores_edge_case_rows(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    scores_df = likelihood.score(docs_df, likelihood.train(docs_df))
    assert to_multiset(scores_df.filter("n_tokens = 0")) == to_multiset(
        (doc_id, 0, 0.0, None) for doc_id in (901, 902, 903, None)
    )
    assert scores_df.filter("pseudo_log_likelihood BETWEEN -1e9 AND -1e-9").count() == 8
    duplicate_id_scores = sorted(
        row.pseudo_log_likelihood for row in scores_df.filter("doc_id = 904").collect()
    )
    assert sorted(np.diff(duplicate_id_scores) < 1e-4) == [False, True]
