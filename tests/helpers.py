"""Test helpers for comparing results, inspecting query plans and building small inputs."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any
from urllib.parse import urlsplit

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siltflow.session import create_small_dataframe
from siltflow.sources.pages import PAGES_SCHEMA


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL ``schema`` and row tuples."""
    struct = StructType.fromDDL(schema)
    return create_small_dataframe(
        spark, [dict(zip(struct.names, row, strict=True)) for row in rows], struct
    )


def make_pages_df(
    spark: SparkSession,
    *bodies: list | str,
    fetch_id: int = 1,
    org: str = "acme",
    run_no: int = 1,
) -> DataFrame:
    """Create a DataFrame of API response pages for one fetch, all with HTTP status 200."""
    texts = [body if isinstance(body, str) else json.dumps(body) for body in bodies]
    rows = [
        (fetch_id, org, run_no, page, 200, parse_utc("2024-04-01"), text)
        for page, text in enumerate(texts, 1)
    ]
    return table(spark, PAGES_SCHEMA, *rows)


def to_multiset(rows: DataFrame | Iterable[Any], *columns: str) -> Counter:
    """Convert rows to a multiset of plain tuples, rounding floats to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = (rows.selectExpr(*columns) if columns else rows).collect()
    return Counter(_normalize_value(row) for row in rows)


def _normalize_value(value: Any) -> Any:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    return value


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual_df`` has the same columns and rows as the result of ``sql``, ignoring row order."""
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert actual_df.columns == expected_columns
    assert to_multiset(actual_df) == to_multiset(expected_rows)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def count_parquet_rows(folder: str) -> int:
    """Count the rows in all Parquet files under ``folder`` recursively, including hidden directories."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(urlsplit(folder).path).rglob("*.parquet")
    )


def corrupt_parquet_files(folder: str) -> None:
    """Corrupt every Parquet file under ``folder`` so that any job that opens one fails."""
    for path in Path(folder).rglob("*.parquet"):
        path.write_bytes(b"spoiled on purpose")


def count_spark_jobs(spark: SparkSession) -> int:
    """Return the number of jobs the session has started."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
