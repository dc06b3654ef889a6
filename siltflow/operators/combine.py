"""Helpers for combining DataFrames: unions by name, broadcast hints and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod

_SALT_COLUMN = "_salt"
_MAX_BROADCAST_ROWS = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(
    scan_df: DataFrame, max_bytes: int = 16 * 1024 * 1024
) -> DataFrame:
    """Add a broadcast hint to a table scan if its files are small; larger tables use a shuffle join."""
    size_bytes = int(
        scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return broadcast(scan_df) if size_bytes <= max_bytes else scan_df


def broadcast_if_few_rows(
    df: DataFrame, row_count: int, max_rows: int = _MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow, checkpointed DataFrame if ``row_count`` is small.

    A checkpoint inherits the size estimate of its source plan, which can be far too high. Without
    the hint, Spark would shuffle the other side of a join before discovering that it could broadcast.
    """
    return broadcast(df) if row_count <= max_rows else df


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    salts: int = 8,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the join key to handle skew in ``rows``.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise, each key's rows are distributed
    across ``salts`` buckets by a hash of ``spread_by``, and adaptive query execution (AQE) splits large
    partitions further. AQE cannot do this in a plain join against an aggregate on the same key, because
    that side has no shuffle of its own. ``lookup_df`` is replicated ``salts`` times, so use few salts
    when it is large.

    If ``lookup_rows`` is given and small, ``lookup_df`` is assumed to be narrow and is broadcast
    directly, without salting.
    """
    if lookup_rows is not None and lookup_rows <= _MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), list(on), how)
    salted_df = rows.withColumn(_SALT_COLUMN, pmod(F.hash(*spread_by), lit(salts)))
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, expr(f"explode(sequence(0, {salts - 1}))")
    )
    return salted_df.join(replicated_df, [*on, _SALT_COLUMN], how).drop(_SALT_COLUMN)
