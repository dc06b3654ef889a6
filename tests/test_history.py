"""Tests comparing validity periods, identity resolution and Naive Bayes with brute-force results."""

import math
from collections import Counter
from datetime import timedelta
from itertools import groupby
from random import Random

from siltflow.operators.classify import NaiveBayes
from siltflow.operators.history import build_validity_periods
from siltflow.operators.identity import resolve_identity_groups
from tests.helpers import parse_utc, to_multiset, table


def test_validity_periods_merge_across_minute_boundaries(spark):
    rng = Random(3)
    base_time = parse_utc("1969-12-31 23:55")
    versions, expected = [], []
    for key, repeat_prob in enumerate([0.0, 0.5, 0.9, 0.99, 1.0]):
        value, key_versions = None, []
        for second in sorted(rng.sample(range(900), 250)):
            value = (
                value if rng.random() < repeat_prob else rng.choice([None, "a", "b"])
            )
            key_versions.append((key, base_time + timedelta(seconds=second), value))
        value_runs = [
            list(rows) for _, rows in groupby(key_versions, key=lambda row: row[2])
        ]
        start_times = [int(rows[0][1].timestamp()) for rows in value_runs]
        for rows, valid_from, valid_to in zip(
            value_runs, start_times, [*start_times[1:], None], strict=True
        ):
            expected.append((key, valid_from, valid_to, rows[0][2], len(rows)))
        versions += key_versions

    periods_df = build_validity_periods(
        table(spark, "id int, t timestamp, v string", *versions), ["id"], "t", ["v"]
    )
    actual = to_multiset(
        periods_df,
        "id",
        "unix_seconds(valid_from)",
        "unix_seconds(valid_to)",
        "v",
        "versions",
    )
    assert actual == to_multiset(expected)


def test_identity_resolution_handles_long_chains_and_high_frequency_names(spark):
    rng = Random(5)
    chain_ids = rng.sample(range(-60, 60), 120)
    rows = [
        (key, f"link-{n + step}") for n, key in enumerate(chain_ids) for step in (0, 1)
    ]
    rows += [(key, "crowded") for key in range(100, 200)]
    rows += [(rng.randrange(200, 300), f"name-{rng.randrange(90)}") for _ in range(130)]
    rows += [
        (400, None),
        (401, None),
        (402, ""),
        (403, ""),
        (403, ""),
        (404, "Crowded"),
    ]

    root_by_key = {key: key for key, _ in rows}
    for key, name in rows:
        for other_key, other_name in rows:
            if (
                name is not None
                and name == other_name
                and root_by_key[key] != root_by_key[other_key]
            ):
                min_root, max_root = sorted((root_by_key[key], root_by_key[other_key]))
                root_by_key = {
                    member: min_root if root == max_root else root
                    for member, root in root_by_key.items()
                }
    group_sizes = Counter(root_by_key.values())
    name_counts = Counter(key for key, name in set(rows) if name is not None)

    groups_df = resolve_identity_groups(
        table(spark, "id long, name string", *rows), "id", "name"
    )
    assert to_multiset(groups_df) == to_multiset(
        (key, root, group_sizes[root], name_counts[key])
        for key, root in root_by_key.items()
    )


def test_sparse_scoring_predicts_most_probable_label(spark):
    rng = Random(11)
    labels = rng.choices("abcd", weights=[8, 4, 2, 1], k=80)
    training_pairs = [
        (label, str(rng.randrange(10) + 4 * "abcd".index(label)))
        for label in labels * 3
    ]
    tokens_by_key = {
        key: [str(token) for token in rng.sample(range(26), key % 4)]
        for key in range(60)
    }
    pair_counts = Counter(training_pairs)
    token_counts = Counter(token for _, token in training_pairs)

    def score_label(label, tokens):
        label_token_count = 3 * labels.count(label)
        token_probs = [
            pair_counts[label, t] / label_token_count / 2
            + token_counts[t] / len(training_pairs) / 2
            for t in tokens
            if t in token_counts
        ]
        return labels.count(label) * math.prod(token_probs)

    model = NaiveBayes.fit(
        table(spark, "label string", *zip(labels)),
        table(spark, "label string, token string", *training_pairs),
    )
    tokens_df = table(
        spark,
        "id int, token string",
        *[(key, t) for key in tokens_by_key for t in tokens_by_key[key]],
    )
    assert to_multiset(
        model.predict(
            table(spark, "id int", *zip(tokens_by_key)), tokens_df, "id", "guess"
        )
    ) == to_multiset(
        (key, max("abcd", key=lambda label: score_label(label, tokens_by_key[key])))
        for key in tokens_by_key
    )


def test_predicts_null_without_training_examples(spark):
    model = NaiveBayes.fit(
        table(spark, "label string"), table(spark, "label string, token string")
    )
    tokens_df = table(spark, "id int, token string", (1, "x"))
    assert to_multiset(
        model.predict(tokens_df.select("id"), tokens_df, "id", "guess")
    ) == to_multiset([(1, None)])
