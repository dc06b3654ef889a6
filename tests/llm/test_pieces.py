"""Tests for SentencePiece encoding against the sentencepiece library."""

import hashlib
import struct

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from siltflow.llm import pieces, queries
from siltflow.sources.files import read_table
from tests.helpers import to_multiset, table
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_prose


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(
        model_proto=model, add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def encoder(model):
    return pieces.AgendaEncoder(model)


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(st.text() | st.text(" ▁thein\r\n;){}=-é1"), min_size=1, max_size=5)
)
def test_token_ids_match_library_for_arbitrary_text(encoder, library, texts):
    assert encoder.encode(texts).to_pylist() == [library.encode(text) for text in texts]


def test_runs_with_tied_scores_merge_left_to_right(encoder, library):
    texts = [
        char * n + suffix for n in range(70) for char in " =a" for suffix in ("", "the")
    ]
    assert encoder.encode(texts).to_pylist() == [library.encode(text) for text in texts]


def test_segment_cache_eviction_does_not_change_output(monkeypatch, model, library):
    monkeypatch.setattr(pieces, "_MEMO_BYTES", 2_000)
    text = generate_prose(1, 2_000)
    assert pieces.AgendaEncoder(model).encode([text]).to_pylist() == [
        library.encode(text)
    ]


def test_mismatch_with_library_raises(monkeypatch, model):
    monkeypatch.setattr(
        pieces.AgendaEncoder, "_merge", lambda self, segment: iter(segment)
    )
    with pytest.raises(pieces.EncodingMismatch):
        pieces.AgendaEncoder(model).encode(["nothing merges"])


def test_mismatch_later_in_batch_fails_job(spark, monkeypatch, model):
    class FaultyEncoder(pieces.AgendaEncoder):
        def _merge(self, segment):
            return iter(segment) if "nothing" in segment else super()._merge(segment)

    monkeypatch.setattr(pieces, "AgendaEncoder", FaultyEncoder)
    docs_df = make_documents_df(
        spark, [(1, "all is well"), (2, "nothing merges"), (3, "all is well")]
    )
    with pytest.raises(PythonException, match="EncodingMismatch"):
        pieces.encode(
            docs_df.coalesce(1).sortWithinPartitions("doc_id"), model
        ).collect()


def test_encodes_and_decodes_edge_case_rows(spark, model, library):
    rows = make_edge_case_rows()
    decoded_df = pieces.decode(
        pieces.encode(make_documents_df(spark, rows), model, check_every=1), model
    )
    expected_ids = [library.encode(text or "") for _, text in rows]
    assert to_multiset(decoded_df) == to_multiset(
        (row[0], ids, library.decode(ids))
        for row, ids in zip(rows, expected_ids, strict=True)
    )


def test_round_trip_preserves_prose(spark, model):
    rows = [(n, "  " + generate_prose(n, 300) + " 😀\n") for n in range(20)]
    assert to_multiset(
        pieces.decode(pieces.encode(make_documents_df(spark, rows), model), model),
        "doc_id",
        "text",
    ) == to_multiset(rows)


def test_decodes_null_and_empty_ids(spark, model):
    encoded_df = table(spark, "ids array<int>", (None,), ([],))
    assert to_multiset(pieces.decode(encoded_df, model)) == to_multiset(
        [(None, None), ([], "")]
    )


def test_query_hashes_token_ids_and_decoded_text(spark, sample_dir, library):
    def build_expected_row(row):
        ids = library.encode(row.text or "")
        id_bytes = struct.pack(f"<{len(ids)}I", *ids)
        text_bytes = library.decode(ids).encode()
        return (
            row.doc_id,
            len(ids),
            hashlib.sha256(id_bytes).hexdigest(),
            hashlib.sha256(text_bytes).hexdigest(),
        )

    expected = map(
        build_expected_row, read_table(spark, sample_dir, "documents").collect()
    )
    assert to_multiset(
        queries.sentencepiece_round_trip(spark, sample_dir)
    ) == to_multiset(expected)
