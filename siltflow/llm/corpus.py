"""Spark helpers shared by the corpus operators: row keys, text UDFs and sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from siltflow.llm.words import iter_text_chunks
from siltflow.operators.combine import broadcast_if_small
from siltflow.session import stored

# Lower than the usual broadcast threshold, because keys are ten times larger in memory than on disk.
_MAX_BROADCAST_BYTES = 4 * 1024 * 1024


def row_key() -> Column:
    """Build a join key that distinguishes rows with different texts, even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("checksum"))


def make_text_udf(
    fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``fn`` on a few megabytes of whole, non-null texts at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(fn, iter_text_chunks(texts))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    udf = arrow_udf(apply, return_type).asNondeterministic()
    return lambda text: udf(make_valid_utf8(text))


def materialize_lookup(keys_df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table, broadcasting it if small to avoid shuffling the corpus."""
    return broadcast_if_small(stored(keys_df), _MAX_BROADCAST_BYTES)


def without(
    docs: DataFrame, rejected: DataFrame, *, distinct: bool = False
) -> DataFrame:
    """Anti-join ``docs`` on ``row_key`` against the ``key`` column of ``rejected``.

    With ``distinct``, also deduplicate by key. Either way, a materialized table is shuffled at most once.
    """
    key_col = unique_column_name(docs, "key")
    keys_df = materialize_lookup(rejected.select(col("key").alias(key_col)))
    # Cast explicitly: an implicit cast in the join would hide the partitioning by key from the next step.
    filtered_df = docs.withColumn(
        key_col, row_key().cast(keys_df.schema[key_col].dataType)
    ).join(keys_df, key_col, "left_anti")
    return (filtered_df.dropDuplicates([key_col]) if distinct else filtered_df).drop(
        key_col
    )


def sample(rows: DataFrame, size: int, by: str) -> DataFrame:
    """Sample the ``size`` rows with the lowest hash of column ``by``, regardless of partitioning.

    A limit alone would send ``size`` rows from every task to a single node, so rows are prefiltered
    with a hash threshold derived from the row count. Many duplicate values can make the sample smaller.
    """
    fraction = min((2 * size + 100) / max(rows.count(), 1), 1.0)
    row_hash = shiftrightunsigned(xxhash64(by), 2)
    return (
        rows.filter(row_hash < int(fraction * 2**62)).orderBy(row_hash, by).limit(size)
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
