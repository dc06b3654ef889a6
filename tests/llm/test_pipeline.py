"""Tests for the end-to-end corpus pipeline and for every query on empty or invalid input. All text is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from siltflow.llm import pieces, queries
from siltflow.sources.files import read_table
from tests.helpers import to_multiset, table
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_prose

QUERIES = [
    queries.sentencepiece_round_trip,
    queries.quality_rules,
    queries.toxicity_scores,
    queries.license_scan,
    queries.repeated_substrings,
    queries.benchmark_contamination,
    queries.pseudo_likelihood,
    queries.secret_spans,
    queries.near_duplicate_groups,
    queries.page_main_text,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module", params=["no rows", "nulls", "broken bytes"])
def barren(request, spark, sample_dir, tmp_path_factory) -> tuple[Path, int]:
    """Write input tables with no valid text and return their directory and the row count per table."""
    data_dir = tmp_path_factory.mktemp("barren")
    row_count = 0 if request.param == "no rows" else 3
    for name in ("documents", "pages", "labels", "benchmark"):
        df = read_table(spark, sample_dir, name).limit(row_count)
        key_col = df.columns[0]
        # These synthetic bytes are deliberately invalid UTF-8.
        invalid_text_expr = (
            f"string(X'61FFC3') || '{name}' || {key_col} || string(X'E282')"
        )
        exprs_by_type = (
            {"string": invalid_text_expr} if request.param == "broken bytes" else {}
        )
        column_exprs = (
            f"CAST({exprs_by_type.get(dtype, 'NULL')} AS {dtype}) AS {c}"
            for c, dtype in df.dtypes[1:]
        )
        df.selectExpr(key_col, *column_exprs).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return data_dir, row_count


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_queries_preserve_row_count_without_valid_text(spark, barren, query):
    data_dir, row_count = barren
    result_df = query(spark, str(data_dir))
    assert len(result_df.select(F.hash(*result_df.columns)).collect()) == row_count


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(n, generate_prose(n, 120)) for n in range(100)]
    toxic_rows = [
        (n, f"{generate_prose(n, 60)} you stupid idiot {generate_prose(-n, 60)}")
        for n in range(1_100, 1_140)
    ]
    benchmark_text = generate_prose(500, 30)
    dirty_rows = [
        (200, clean_rows[0][1]),
        (201, f"{clean_rows[1][1]} and more"),
        (202, f"{generate_prose(202, 100)} {benchmark_text}"),
        (203, f"{generate_prose(203, 50)} password=made-up-42"),
    ]
    edge_case_rows = make_edge_case_rows()[:9] + make_edge_case_rows()[10:11]
    make_documents_df(
        spark, clean_rows + toxic_rows + dirty_rows + edge_case_rows
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [
        (doc_id, int(doc_id >= 1_100))
        for doc_id, _ in clean_rows[:70] + toxic_rows[:30]
    ]
    table(spark, "doc_id long, toxic int", *labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, "item_id long, text string", (1, benchmark_text)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    decoded_df = pieces.decode(
        corpus_pipeline.run(spark, str(tmp_path)), pieces.read_model()
    )
    expected = [
        *clean_rows,
        (203, f"{generate_prose(203, 50)} password=[SECRET]"),
        *((doc_id, text or "") for doc_id, text in set(edge_case_rows)),
    ]
    assert to_multiset(decoded_df, "doc_id", "text") == to_multiset(expected)


def test_redaction_recomputes_character_count(spark):
    docs_df = table(
        spark,
        "doc_id long, text string, n_chars long",
        (1, "token=made-up-value", 19),
        (2, None, 5),
    )
    assert to_multiset(
        corpus_pipeline.redact_secrets(spark, docs_df, "")
    ) == to_multiset([(1, "token=[SECRET]", 14), (2, None, 5)])
