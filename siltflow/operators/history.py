"""Derive per-load changes and validity periods from append-only record versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from siltflow.functions.lineage import LOAD_ID
from siltflow.operators.versions import rank_key


def transitions(
    df: DataFrame,
    key: Sequence[str],
    step_col: str,
    order: Sequence[str],
    value: Column,
) -> DataFrame:
    """Return one row for each step, such as a load, at which a key's current row changes.

    ``before`` and ``after`` hold ``value`` for the previous and new current rows, and ``until`` is the
    step of the key's next change. The input is first reduced to the top-ranked row per key and step,
    so a window partition has at most one row per step regardless of the number of versions.
    """
    step_window = Window.partitionBy(*key).orderBy(step_col)
    running_max_rank = F.max("_rank").over(
        step_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.groupBy(*key, step_col)
        .agg(
            F.max(rank_key(order)).alias("_rank"),
            max_by(value, rank_key(order)).alias("after"),
        )
        .withColumn("_leads", col("_rank") == running_max_rank)
        .filter("_leads")
        .select(
            *key,
            step_col,
            lead(step_col).over(step_window).alias("until"),
            lag("after").over(step_window).alias("before"),
            "after",
        )
    )


def summarize_load_changes(
    df: DataFrame, key: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Count the ``new``, ``changed``, ``unchanged`` and ``stale`` keys in each load.

    A key's latest timestamp in a load is compared with its latest across all earlier loads; null sorts
    before any timestamp. A window partition has at most one row per load.
    """
    load_window = Window.partitionBy(*key).orderBy(LOAD_ID)
    current, previous = col("now"), col("before")
    return (
        df.groupBy(*key, LOAD_ID)
        # Wrap in a struct so a null timestamp is comparable and distinct from having no earlier load.
        .agg(
            struct(F.max(timestamp_col).alias("time")).alias("now"),
            count("*").alias("rows"),
        )
        .withColumn(
            "before",
            F.max(current).over(load_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .groupBy(LOAD_ID)
        .agg(
            F.sum("rows").alias("row_count"),
            count_if(previous.isNull()).alias("new"),
            count_if(current > previous).alias("changed"),
            count_if(current == previous).alias("unchanged"),
            count_if(current < previous).alias("stale"),
            (F.sum("rows") - count("*")).alias("repeated_rows"),
        )
    )


def build_validity_periods(
    df: DataFrame, key: Sequence[str], timestamp_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 periods by merging a key's consecutive versions with equal ``tracked_cols``.

    ``df`` must have one row per key and timestamp. The result has ``valid_from``, ``valid_to`` (null
    for a key's current period) and the number of ``versions`` in each period.

    Periods are built within each day first. Only a day's first and last periods can extend beyond it, so
    the window over a key's full history has at most two rows per day regardless of the number of versions.
    """
    periods_df = df.select(
        *key,
        expr(f"unix_seconds({timestamp_col}) div 86400").alias("_day"),
        col(timestamp_col).alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
        struct(*tracked_cols).alias("_values"),
        lit(1).cast("bigint").alias("versions"),
    )
    daily_periods_df = _merge_adjacent_periods(periods_df, [*key, "_day"])
    is_interior = ~col("_is_first") & col("valid_to").isNotNull()
    # Interior periods are already final. Keeping their day in the partition key spreads them across tasks.
    regrouped_df = daily_periods_df.withColumn("_day", when(is_interior, col("_day")))
    return _merge_adjacent_periods(regrouped_df, [*key, "_day"]).select(
        *key, "valid_from", "valid_to", "_values.*", "versions"
    )


def _merge_adjacent_periods(
    periods_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Within each group, end each open period where the next starts, or merge the two if their values match."""
    time_window = Window.partitionBy(*group_cols).orderBy("valid_from")
    extends_previous = lag("valid_to").over(time_window).isNull() & col(
        "_values"
    ).eqNullSafe(lag("_values").over(time_window))
    cumulative_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        periods_df.withColumn("_starts", (~extends_previous).cast("int"))
        .withColumn("_end", coalesce("valid_to", lead("valid_from").over(time_window)))
        .withColumn("_stretch", F.sum("_starts").over(cumulative_window))
        .groupBy(*group_cols, "_stretch", "_values")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("_end", "valid_from").alias("valid_to"),
            F.sum("versions").alias("versions"),
        )
        .withColumn("_is_first", col("_stretch") == 1)
    )
