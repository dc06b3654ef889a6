"""Tests for benchmark decontamination and suffix array construction against brute-force references."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltflow.llm import contamination, queries
from siltflow.llm.suffix_array import sort_suffixes
from tests.helpers import to_multiset, table
from tests.llm.corpora import (
    tokenize_alphanumeric,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_contamination(rows, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_alphanumeric(text)
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[i : i + window])].add(item_id)
    for doc_id, text in rows:
        words = tokenize_alphanumeric(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for i in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[i : i + size])):
                    hit_positions.update(range(i, i + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


def generate_random_rows(seed, count, max_words):
    rng = random.Random(seed)
    return [
        (n, " ".join(rng.choices(["a", "B,", "c", "é"], k=rng.randint(0, max_words))))
        for n in range(count)
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 2), min_size=1, max_size=80))
def test_suffix_array_matches_naive_sort(tokens):
    assert sort_suffixes(np.array(tokens), len(tokens)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


@pytest.mark.parametrize(("window", "block_bytes"), [(5, 10**6), (13, 10**6), (4, 250)])
def test_contamination_report_matches_reference(spark, window, block_bytes):
    rows = [
        *generate_random_rows(1, 150, 60),
        (200, "a " * 300),
        *make_edge_case_rows(),
    ]
    items = [
        *generate_random_rows(2, 14, 18)[2:],
        (50, None),
        (51, "?!"),
        (None, "x"),
        (52, "a " * 30),
        (52, "a " * 30),
        (53, generate_prose(902, 20)),
    ]
    report_df = contamination.build_contamination_report(
        make_documents_df(spark, rows),
        table(spark, ITEM_SCHEMA, *items),
        window,
        block_bytes=block_bytes,
    )
    assert to_multiset(
        report_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == to_multiset(reference_contamination(rows, items, window))


def test_long_match_is_reported_as_single_span(spark):
    text = generate_prose(5, 8_000)
    report_df = contamination.build_contamination_report(
        make_documents_df(spark, [(1, f"x y {text} z")]),
        table(spark, ITEM_SCHEMA, (7, f"q {text}")),
    )
    assert to_multiset(report_df, "matches", "longest_match") == to_multiset(
        [([(2, 8_002)], 8_000)]
    )


def test_decontaminate_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_prose(1, 13)
    rows = [
        (1, f"{item} {generate_prose(2, 247)}"),
        (2, f"{item} {generate_prose(3, 248)}"),
        (None, item),
        (None, None),
        (1, "clean"),
    ]
    docs_df = make_documents_df(spark, rows)
    clean_df = contamination.decontaminate(
        docs_df,
        table(
            spark,
            "item_id string, text string",
            ("q1", item.upper().replace("É", "é").replace("Ü", "ü")),
        ),
    )
    assert clean_df.schema == docs_df.schema
    assert to_multiset(clean_df, "doc_id", "text") == to_multiset(
        [rows[1], rows[3], rows[4]]
    )


def test_query_hashes_item_ids_in_lexicographic_order(spark, tmp_path):
    make_documents_df(spark, [(1, "One two, three; four"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    items_df = table(
        spark, ITEM_SCHEMA, (9, "one two"), (10, "TWO three"), (11, "four five")
    )
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert to_multiset(
        queries.benchmark_contamination(spark, str(tmp_path))
    ) == to_multiset(
        [
            (1, 4, 3, 2, hashlib.sha256(b"10,9").hexdigest(), True, 2),
            (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), False, 0),
        ]
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert to_multiset(
        contamination.build_contamination_report(
            make_documents_df(spark, [(1, "a b")]), table(spark, ITEM_SCHEMA)
        ),
        "n_words",
        "n_hit",
    ) == to_multiset([(2, 0)])


def test_finds_longest_match_and_position_for_each_item_suffix(spark):
    rows = generate_random_rows(3, 30, 40)
    items = [*generate_random_rows(4, 10, 25), (10, "a unknown c")]
    doc_tokens, item_tokens = (
        {key: tokenize_alphanumeric(text) for key, text in records}
        for records in (rows, items)
    )
    doc_ngrams = {
        tuple(w[i:j])
        for w in doc_tokens.values()
        for i in range(len(w))
        for j in range(i + 1, len(w) + 1)
    }
    expected_lengths = {
        (k, i): sum(tuple(w[i:j]) in doc_ngrams for j in range(i + 1, len(w) + 1))
        for k, w in item_tokens.items()
        for i in range(len(w))
    }
    matches = contamination.find_longest_matches(
        make_documents_df(spark, rows), table(spark, ITEM_SCHEMA, *items)
    ).collect()
    assert {(r.item_id, r.item_word): r.n_words for r in matches} == {
        key: n for key, n in expected_lengths.items() if n
    }
    assert all(
        doc_tokens[r.doc_id][r.doc_word :][: r.n_words]
        == item_tokens[r.item_id][r.item_word :][: r.n_words]
        for r in matches
    )
