"""Data quality checks and profiling for raw tables, covering constraints that files do not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
)

from siltflow.functions.columns import quoted
from siltflow.functions.lineage import LIST_INDEX, LOAD_ID, PARENT_ID, ROW_ID
from siltflow.functions.naming import TEXT_FALLBACK_MARKER
from siltflow.operators.combine import union_by_name
from siltflow.operators.nested import LINEAGE_COLUMNS

_VIOLATION_COLUMNS = ("rule", "key_value", "row_count")


def null_violations(rows: DataFrame, rules: Mapping[str, str], by: str) -> DataFrame:
    """Count the rows that violate each not-null rule, grouped by the ``by`` column."""
    violated_rules = array(
        *[when(col(column).isNull(), rule) for rule, column in rules.items()]
    )
    return (
        rows.select(
            explode(violated_rules).alias("rule"),
            col(by).cast("string").alias("key_value"),
        )
        .filter(col("rule").isNotNull())
        .groupBy("rule", "key_value")
        .agg(count("*").alias("row_count"))
    )


def repeated_keys(rows: DataFrame, rules: Mapping[str, Sequence[str]]) -> DataFrame:
    """Find duplicate keys for each uniqueness rule. Composite key values are joined with ``/``."""

    def find_duplicates(rule: str, key: Sequence[str]) -> DataFrame:
        duplicates_df = (
            rows.groupBy(*key)
            .agg(count("*").alias("row_count"))
            .filter("row_count > 1")
        )
        return duplicates_df.select(lit(rule), concat_ws("/", *key), "row_count").toDF(
            *_VIOLATION_COLUMNS
        )

    return union_by_name(find_duplicates(rule, key) for rule, key in rules.items())


def find_child_integrity_violations(
    child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Find lists in a child table that are orphaned or have duplicate or missing indexes."""
    valid_index = when(col(LIST_INDEX) >= 0, col(LIST_INDEX))
    list_stats_df = (
        child_df.groupBy(PARENT_ID, LIST_INDEX)
        .count()
        .groupBy(PARENT_ID)
        .agg(
            F.sum("count").alias("child_rows"),
            (F.sum("count") - count("*")).alias("repeated_positions"),
            coalesce(F.max(valid_index) - count(valid_index) + 1, lit(0)).alias(
                "missing_positions"
            ),
        )
    )
    return (
        list_stats_df.join(
            parent_df.select(ROW_ID), col(PARENT_ID) == col(ROW_ID), "left"
        )
        .select(
            PARENT_ID, col(ROW_ID).isNull().alias("orphan"), *list_stats_df.columns[1:]
        )
        .filter("orphan OR repeated_positions > 0 OR missing_positions > 0")
    )


def count_populated_values(
    rows: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Count total (``row_count``) and non-null (``filled``) rows per ``by`` group and ``column_name``.

    ``columns`` maps reported names to column names in ``rows``. Text fallback values count as
    populated. All columns are counted in a single aggregation, which is then unpivoted.
    """
    count_exprs = []
    for column in columns.values():
        source_columns = [
            name
            for name in (column, column + TEXT_FALLBACK_MARKER)
            if name in rows.columns
        ]
        is_populated = (
            " OR ".join(f"{quoted(name)} IS NOT NULL" for name in source_columns)
            or "false"
        )
        count_exprs.append(f"count_if({is_populated})")
    names = lit(list(columns)).cast("array<string>")
    return (
        rows.groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            expr(f"array({', '.join(count_exprs)})")
            .cast("array<bigint>")
            .alias("counts"),
        )
        .select(
            "*",
            explode(map_from_arrays(names, "counts")).alias("column_name", "filled"),
        )
        .select(*by, "column_name", "row_count", "filled")
    )


def profile_nulls(rows: DataFrame) -> DataFrame:
    """Count nulls per load and data column, and flag columns populated in that or an earlier load."""
    columns = {name: name for name in rows.columns if name not in LINEAGE_COLUMNS}
    cumulative_window = Window.partitionBy("column_name").orderBy(LOAD_ID)
    return count_populated_values(rows, columns, [LOAD_ID]).select(
        LOAD_ID,
        "column_name",
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
        (F.max("filled").over(cumulative_window) > 0).alias("seen_so_far"),
    )
