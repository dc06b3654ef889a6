"""Tests for the license scan against a brute-force comparison of every block with every template."""

import random
import re

import pytest

from siltflow.llm import licenses, queries
from siltflow.session import stored
from tests.helpers import to_multiset, executed_plan
from tests.llm.corpora import (
    tokenize_alphanumeric,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)


def reference_license_scan(text, templates, phrases, min_containment):
    words = tokenize_alphanumeric(text)
    mentions = [
        (i, label)
        for label, phrase in phrases
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    matches = []
    for block_index, block_text in enumerate(
        re.split(r"(?<=[.!?])\n|(?<=[.!?]\r)\n|\n[ \t\r]*\n", text or "")
    ):
        for template_index, (label, template) in enumerate(templates):
            template_tokens = set(tokenize_alphanumeric(template))
            if (
                containment := len(
                    template_tokens & set(tokenize_alphanumeric(block_text))
                )
                / len(template_tokens)
            ) >= min_containment:
                matches.append((block_index, template_index, label, containment))
    return len(words), sorted(mentions), matches


@pytest.mark.parametrize("share", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, share):
    rng = random.Random(4)

    def generate_text(max_words):
        return " ".join(
            f"w{int(rng.expovariate(0.15))}" for _ in range(rng.randint(1, max_words))
        )

    templates = [(f"t{n % 5}", generate_text(12)) for n in range(12)]
    phrases = [("p", "w0 w0"), ("q", "w1 w0 w2"), ("r", "w9")]
    rows = [
        (n, ".\n".join(generate_text(25) for _ in range(3))) for n in range(150)
    ] + make_edge_case_rows()
    result_df = licenses.scan_licenses(
        make_documents_df(spark, rows), templates, phrases, share
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *reference_license_scan(text, templates, phrases, share))
        for doc_id, text in rows
    )


def test_detects_line_wrapped_and_reworded_notices(spark):
    wrapped_notice = (
        " * Permission is hereby granted, free of charge, to any person\n"
        " * obtaining a copy of this PROGRAM and associated documentation files"
    )
    rows = [
        (1, f"{generate_prose(1, 40)}.\n{wrapped_notice}"),
        (2, "See CC BY-SA.\nMIT\n\nlicense"),
        (3, generate_prose(2, 400)),
        (4, "MİT license"),
    ]
    assert to_multiset(
        licenses.scan_licenses(make_documents_df(spark, rows)),
        "doc_id",
        "mentions",
        "matches.label",
    ) == to_multiset(
        [
            (1, [], ["mit"]),
            (2, [(1, "cc-by"), (4, "mit")], ["cc-by-sa"]),
            (3, [], []),
            (4, [], []),
        ]
    )


def test_query_summarizes_mentions_and_matches(spark, tmp_path):
    rows = [
        (1, "x MIT-License; cc by-nc, mit license"),
        (2, "All rights reserved."),
        (3, None),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(queries.license_scan(spark, str(tmp_path))) == to_multiset(
        [
            (1, 8, 3, 1, 6, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
            (2, 3, 0, None, None, "", "all-rights-reserved", 1.0),
            (3, 0, 0, None, None, "", "", 0.0),
        ]
    )


def test_empty_templates_and_phrases_produce_no_matches(spark):
    assert to_multiset(
        licenses.scan_licenses(make_documents_df(spark, [(1, "MIT License")]), [], [])
    ) == to_multiset([(1, 2, [], [])])


def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch):
    step_dfs = []
    monkeypatch.setattr(
        licenses, "stored", lambda df: step_dfs.append(df) or stored(df)
    )
    step_dfs.append(
        licenses.scan_licenses(make_documents_df(spark, [(1, "All rights reserved.")]))
    )
    assert not any(
        re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", executed_plan(df))
        for df in step_dfs
    )
