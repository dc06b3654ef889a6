"""Tests for secret detection and redaction. All keys and passwords are fake test data."""

import hashlib
import itertools
import random
import re
import string

import numpy as np
import pytest

from siltflow.llm import crf, queries, secret_examples, secret_scan
from siltflow.sources.files import read_table
from tests.helpers import to_multiset
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_prose

RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def reference_secret_spans(text, whole=False):
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(seed, length):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return secret_scan.train(
        make_documents_df(
            spark,
            [*((n, generate_prose(n, 200)) for n in range(30)), *make_edge_case_rows()],
        )
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = crf.LinearChainCRF(np.zeros((1, 3)), rng.normal(size=(3, 3)))
    offsets = np.array([0, 6, 6, 7, 12])
    emissions = rng.normal([1, 0, 0], 2, (12, 3))

    def brute_force_decode(scores):
        def score_sequence(tags):
            return (
                scores[range(len(tags)), tags].sum()
                + model.transitions[(0, *tags), (*tags, 0)].sum()
            )

        return max(itertools.product(range(3), repeat=len(scores)), key=score_sequence)

    expected = [
        tag
        for start, end in itertools.pairwise(offsets)
        if start < end
        for tag in brute_force_decode(emissions[start:end])
    ]
    assert model.viterbi(emissions, offsets).tolist() == expected


def test_pattern_spans_match_python_regex_reference(spark, tagger):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWd",
        "api_KEY",
        "toKen",
        "=",
        ": ",
        "'",
        "é😀",
        " ",
        "AKIA",
        "ABCD1234",
        "0123abcd",
        "x.y",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, [1] * 10 + [4, 6, 1], k=40)))
        for n in range(400)
    ] + make_edge_case_rows()
    secrets_df = secret_scan.find_secrets(make_documents_df(spark, rows), tagger)
    assert to_multiset(
        secrets_df, "doc_id", "filter(spans, s -> s.kind != 'tagged')"
    ) == to_multiset((doc_id, reference_secret_spans(text)) for doc_id, text in rows)


def test_assignment_span_includes_name_and_value(spark, tmp_path):
    rows = [
        (1, "é😀 Token = '" + "0123abcd" * 3 + "'"),
        (2, "secret=short apikey:longer"),
        (3, None),
    ]
    make_documents_df(spark, [*rows, (4, generate_prose(4, 200))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = (
        queries.secret_spans(spark, str(tmp_path)).filter("doc_id < 4").drop("spans")
    )
    expected = [
        (1, 1, 0, 1, b"assign:3:36,hex:12:36"),
        (2, 1, 0, 0, b"assign:13:26"),
        (3, 0, 0, 0, b""),
    ]
    assert to_multiset(result_df) == to_multiset(
        (*fields, hashlib.sha256(serialized_spans).hexdigest())
        for *fields, serialized_spans in expected
    )


def test_held_out_recall_and_false_positive_rate(spark, tagger):
    examples = list(
        secret_examples.generate_examples([generate_prose(99, 2_000)], 2_000, seed=99)
    )
    spans_by_doc = dict(
        secret_scan.find_secrets(
            make_documents_df(spark, list(enumerate(e.text for e in examples))), tagger
        ).collect()
    )
    exact_matches = [
        e.spans[0] in [span[1:] for span in spans_by_doc[n]]
        for n, e in enumerate(examples)
        if e.spans
    ]
    false_positives = [
        any(span.kind == "tagged" for span in spans_by_doc[n])
        for n, e in enumerate(examples)
        if not e.spans
    ]
    assert np.mean(exact_matches) >= 0.95
    assert np.mean(false_positives) <= 0.01


def test_redacts_secrets_missed_by_patterns_and_preserves_other_text(spark, tagger):
    cases = [
        ("é😀 curl -H 'Authorization: Bearer {}' now", random_key(1, 32)),
        ("Open mysql://admin:{}@db.example.com/shop first", random_key(2, 14)),
        ("the old one was {} until May", "ghp_" + random_key(3, 36)),
        ('token = "{}"', "0123abcd" * 5),
        ("export DB_PASS='{}'", "q8Zr!v2Lm0xT"),
        ("password: {} from now on", "Hn4kP9x#Tq2$wZ7"),
        ("<password>{}</password>", "hV7c2Qp9LxR4"),
        ("password => '{}'", "mN4x7Qz1Rb"),
    ]
    benign_rows = [
        (
            20,
            "Call +1 (208) 555-0100 about version 2.0 on 2024-03-01; the password is required.",
        ),
        (21, "see https://example.org/docs/v2/getting-started.html"),
        *make_edge_case_rows()[:-1],
    ]
    docs_df = make_documents_df(
        spark,
        [
            *(
                (n, template.format(secret))
                for n, (template, secret) in enumerate(cases)
            ),
            *benign_rows,
        ],
    )
    redacted_df = secret_scan.redact(docs_df, tagger)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (n, template.format("[SECRET]")) for n, (template, _) in enumerate(cases)
    ]
    assert to_multiset(redacted_df, "doc_id", "text") == to_multiset(
        expected + benign_rows
    )


def test_detects_only_injected_secrets_in_sample_corpus(spark, sample_dir):
    def build_expected_summary(row):
        spans = reference_secret_spans(row.text, whole=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind, *_ in RULES)
        return (
            row.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert to_multiset(queries.secret_spans(spark, sample_dir)) == to_multiset(
        map(
            build_expected_summary, read_table(spark, sample_dir, "documents").collect()
        )
    )
