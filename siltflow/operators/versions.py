"""Deduplicate record versions by key and upsert one table into another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    lpad,
    max_by,
    unix_micros,
    when,
)

from siltflow.functions.columns import quoted
from siltflow.operators.combine import union_by_name

ACTION = "action"


def prefer_lowest(*columns: str) -> tuple[str, ...]:
    """Return ranking terms that rank the lowest values of the integer ``columns`` highest."""
    return tuple(f"~{column}" for column in columns)


def ranked_column(term: str) -> str:
    """Return the name of the column that a ranking term references."""
    return term.removeprefix("~")


def get_applicable_rank_terms(order: Sequence[str], rows: DataFrame) -> list[str]:
    """Return the ranking terms whose columns exist in ``rows``."""
    return [term for term in order if ranked_column(term) in rows.columns]


def rank_key(order: Sequence[str]) -> Column:
    """Build a comparable struct from ranking terms (column names or ``prefer_lowest`` results).

    Nulls rank lowest, and strings are compared by code point.
    """
    return expr(f"struct({', '.join(order)})")


def sortable_rank_key(rows: DataFrame, order: Sequence[str]) -> Column:
    """Encode ``rank_key`` as order-preserving ASCII. Terms must be integers, timestamps or strings."""

    def encode_term(term: str) -> Column:
        value = expr(term)
        data_type = dict(rows.dtypes)[ranked_column(term)]
        if data_type == "string":
            return concat(lit("+"), F.hex(value))
        if data_type not in ("timestamp", "bigint", "int", "smallint", "tinyint"):
            raise TypeError(f"cannot rank by {term}, which is a {data_type}")
        number = (
            unix_micros(value) if data_type == "timestamp" else value.cast("bigint")
        )
        return lpad(F.hex(number.bitwiseXOR(-(2**63))), 16, "0")

    return concat(
        *(concat(coalesce(encode_term(term), lit("")), lit(" ")) for term in order)
    )


def latest_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate to the row ranked highest by ``order`` for each key, adding any per-key ``aggregates``.

    Uses an aggregation rather than a window, so each task shuffles one row per key regardless of
    how many versions it holds. Prune unneeded columns first, since all columns are shuffled.
    """
    payload = expr(
        f"struct({', '.join(quoted(c) for c in rows.columns if c not in key)})"
    )
    latest_df = rows.groupBy(*key).agg(
        max_by(payload, rank_key(order)).alias("_winner"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    columns = [quoted(c) if c in key else f"_winner.{quoted(c)}" for c in rows.columns]
    return latest_df.selectExpr(*columns, *aggregates)


def select_winning_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the changes that have a new key or rank at least as high as the matching target row.

    Adds an ``action`` column set to ``inserted`` or ``replaced``. Both inputs must have one row per
    key. Only the target's key and ranking columns are read.
    """
    stored_rank = col("_stored_rank")
    return (
        changes_df.join(
            target_df.select(*key, rank_key(order).alias("_stored_rank")),
            list(key),
            "left",
        )
        .filter(stored_rank.isNull() | (rank_key(order) >= stored_rank))
        .withColumn(
            ACTION, when(stored_rank.isNull(), "inserted").otherwise("replaced")
        )
        .drop("_stored_rank")
    )


def upsert_by_key(
    target_df: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``rows`` into ``target_df`` by ``key``. The result has the columns of both inputs."""
    return union_by_name(
        [target_df.join(rows.select(*key), list(key), "left_anti"), rows]
    )
