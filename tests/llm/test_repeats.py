"""Tests for repeated-substring removal against a brute-force count of every window in the corpus."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltflow.llm import phrases, queries, repeats
from siltflow.sources.files import read_table
from tests.helpers import to_multiset
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_prose


def reference_repeated_spans(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        remaining_bytes = b"".join(
            text[slice(*run.span())] for run in re.finditer(b"\0+", repeat_mask)
        )
        yield doc_id, len(text), [
            run.span() for run in re.finditer(b"\1+", repeat_mask)
        ], remaining_bytes


def generate_overlapping_texts(seed, length):
    """Generate rows that mix unique and shared text segments of roughly ``length`` characters."""
    rng = random.Random(seed)
    source = generate_prose(seed, length)

    def generate_segment():
        start = rng.randrange(2 * length)
        shared_segment = source[
            start : start + rng.randint(length // 2, length + length // 4)
        ]
        return rng.choice(
            [
                shared_segment,
                shared_segment,
                generate_prose(rng.random(), rng.randint(1, length // 5)),
            ]
        )

    return [
        (n, "".join(generate_segment() for _ in range(rng.randint(1, 4))))
        for n in range(120)
    ]


@pytest.mark.parametrize(
    ("length", "max_bucket"), [(400, 2_000), (400, 3), (41, 1), (10, 50)]
)
def test_remove_repeats_matches_reference(spark, length, max_bucket):
    rows = (
        generate_overlapping_texts(length + max_bucket, length) + make_edge_case_rows()
    )
    assert to_multiset(
        repeats.remove_repeats(make_documents_df(spark, rows), length, max_bucket)
    ) == to_multiset(reference_repeated_spans(rows, length))


def test_remove_repeats_respects_min_length_and_document_boundaries(spark):
    a, b, c = (random.Random(n).randbytes(200).hex() for n in range(3))
    rows = [
        (1, f"<{a}>"),
        (2, a),
        (3, f"<{b[1:]}>"),
        (4, f"[{b[1:]}]"),
        (5, c[:200]),
        (6, c[200:]),
        (7, c),
        (8, "z" * 400),
        (9, "y" * 401),
    ]
    result_df = repeats.remove_repeats(
        make_documents_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert to_multiset(
        result_df.filter("size(removed) > 0"), "doc_id", "removed", "string(kept)"
    ) == to_multiset([(1, [(1, 401)], "<>"), (2, [(0, 400)], ""), (9, [(0, 401)], "")])


def test_query_hashes_deduplicated_text_of_sample_corpus(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert to_multiset(queries.repeated_substrings(spark, sample_dir)) == to_multiset(
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in reference_repeated_spans(rows, 400)
    )


def test_passage_shared_by_all_documents_does_not_exceed_bucket_limit(
    spark, monkeypatch
):
    original_split = repeats._in_small_buckets
    bucketed_dfs = []
    monkeypatch.setattr(
        repeats,
        "_in_small_buckets",
        lambda *args: bucketed_dfs.append(original_split(*args)) or bucketed_dfs[0],
    )
    rows = [
        (
            n,
            generate_prose(n, 30)
            + generate_prose(-1, 80)
            + generate_prose(n + 500, 30),
        )
        for n in range(2, 400)
    ]
    assert to_multiset(
        repeats.remove_repeats(make_documents_df(spark, rows), max_bucket=50)
    ) == to_multiset(reference_repeated_spans(rows, 400))
    assert max(to_multiset(bucketed_dfs[0], "bucket").values()) <= 50


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", max_size=120), min_size=1, max_size=4), st.integers(10, 40)
)
def test_every_window_contains_its_full_anchor_phrase(texts, length):
    parsed = phrases.parse(pa.array(texts, pa.large_string()), length)
    assert np.all(parsed.ends <= parsed.firsts + length)
    last_window_starts = np.minimum(parsed.anchors, parsed.limits - length)
    assert np.sum(last_window_starts - parsed.firsts + 1) == sum(
        max(len(text) - length + 1, 0) for text in texts
    )
