"""Tests for near-duplicate grouping against an all-pairs reference, and for sketch accuracy."""

import random
from itertools import combinations

import numpy as np
import pytest

from siltflow.llm import corpus, near_duplicates, queries, sketches
from siltflow.llm.near_duplicates import SimilarityConfig
from siltflow.session import stored
from siltflow.sources.files import read_table
from tests.helpers import to_multiset, executed_plan, settings
from tests.llm.corpora import (
    make_documents_df,
    lowercase_ascii,
    make_edge_case_rows,
    generate_prose,
    tokenize_whitespace,
)


def reference_near_duplicates(rows, threshold_pct):
    doc_tokens = [tokenize_whitespace(lowercase_ascii(text)) for _, text in rows]
    shingle_sets = [
        {hash(tuple(w[i : i + 5])) for i in range(max(len(w) - 4, bool(w)))}
        for w in doc_tokens
    ]
    groups = [{n} for n in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = (
            len(a & b)
            if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
            else 0
        )
        if (
            overlap
            and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
            and j not in groups[i]
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True):
        min_doc_id = min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y"])
    return " ".join(words)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(85), SimilarityConfig(80, cell_sets=7)]
)
def test_groups_match_all_pairs_reference(spark, similarity):
    rng = random.Random(similarity.percent)
    edit_chain = [generate_prose(2, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 1))
    texts = [
        *edit_chain,
        *(
            apply_random_edits(generate_prose(3, 120), rng, rng.randint(2, 3))
            for _ in range(250)
        ),
        *(
            f"{generate_prose(4, 80)} {generate_prose(100 + n, rng.randint(3, 30))}"
            for n in range(80)
        ),
        *["a b", "A\nB", "a b c d e", "b a", "É", "é"],
        *[generate_prose(5, 60)] * 100,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, generate_prose(5, 60))]
    components_df = near_duplicates.find_duplicate_components(
        make_documents_df(spark, rows), similarity
    ).drop("key")
    assert to_multiset(components_df) == to_multiset(
        reference_near_duplicates(rows, similarity.percent)
    )


def test_similarity_threshold_is_inclusive(spark):
    a = generate_prose(1, 104).split()
    b = generate_prose(2, 104).split()
    rows = [
        (1, " ".join(a)),
        (2, " ".join(a[:89])),
        (3, " ".join(b)),
        (4, " ".join(b[:88])),
    ]
    assert to_multiset(
        near_duplicates.find_duplicate_components(
            make_documents_df(spark, rows), SimilarityConfig(85)
        ).drop("key")
    ) == to_multiset(
        [(1, 100, 1, True), (2, 85, 1, False), (3, 100, 3, True), (4, 84, 4, True)]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_prose(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (None, text),
        (7, "other"),
        (8, None),
        (9, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [rows[0], *rows[4:]]
    )


def test_documents_are_shuffled_once_when_rejected_keys_exceed_broadcast_limit(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(corpus, "_MAX_BROADCAST_BYTES", -1)
    docs_df = read_table(spark, sample_dir, "documents")
    rejected_df = docs_df.filter("doc_id % 3 = 0").select(corpus.row_key().alias("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = corpus.without(
            stored(docs_df.union(docs_df)), rejected_df, distinct=True
        )
        expected_shuffles = 2  # One for each side of the join.
        assert (
            executed_plan(filtered_df).count("Exchange hashpartitioning")
            == expected_shuffles
        )
    assert to_multiset(filtered_df) == to_multiset(docs_df.filter("doc_id % 3 != 0"))


def test_close_variants_and_shared_passages_skip_pairwise_comparison(
    spark, monkeypatch
):
    original_cells = near_duplicates._cells
    member_dfs = []
    rng = random.Random(1)
    monkeypatch.setattr(
        near_duplicates,
        "_cells",
        lambda df, config: member_dfs.append(df) or original_cells(df, config),
    )
    variants = [apply_random_edits(generate_prose(1, 300), rng, 1) for _ in range(600)]
    shared_prefix_texts = [
        f"{generate_prose(2, 120)} {generate_prose(n, 40)}" for n in range(3, 603)
    ]
    components_df = near_duplicates.find_duplicate_components(
        make_documents_df(spark, list(enumerate(variants + shared_prefix_texts)))
    )
    assert components_df.filter("kept").count() == 601
    assert member_dfs[0].isEmpty()


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert to_multiset(queries.near_duplicate_groups(spark, sample_dir)) == to_multiset(
        reference_near_duplicates(rows, 85)
    )


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(0, 2**63, (300, size), np.uint64)
    pairs = np.hstack([elements[:, : 3 * size // 4], elements[:, size // 4 :]])
    signatures = sketches.fast_sketches(
        pairs.ravel(), np.arange(601) * (3 * size // 4), 128
    )
    jaccard_estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert signatures.max() < np.iinfo(np.uint64).max
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert jaccard_estimates.std() <= 1.1 * (0.25 / 128) ** 0.5
