"""Filter and summarize raw data using the audit log, which has one row per finished load."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from siltflow.functions.lineage import LOAD_ID
from siltflow.functions.times import instant_literal, timestamp_to_utc_ntz
from siltflow.operators.combine import broadcast_if_small, union_by_name

STATUS_COMPLETED = 0


def completed_loads(audit_df: DataFrame) -> DataFrame:
    """Return ``_load_id`` and ``completed_at`` for each audit row with a completed status."""
    return audit_df.filter(col("status") == STATUS_COMPLETED).select(
        col("load_id").alias(LOAD_ID), col("inserted_at").alias("completed_at")
    )


def filter_by_completed_loads(
    df: DataFrame, audit_df: DataFrame, as_of: datetime | str | None = None
) -> DataFrame:
    """Keep rows from completed loads, optionally limited to loads completed by ``as_of``.

    The audit log grows with the number of loads rather than data volume, so it can usually be
    broadcast to avoid shuffling ``df``.
    """
    loads_df = completed_loads(broadcast_if_small(audit_df))
    if as_of is not None:
        loads_df = loads_df.filter(col("completed_at") <= instant_literal(as_of))
    load_ids_df = loads_df.select(col(LOAD_ID).alias("recorded-load"))
    return df.join(load_ids_df, col(LOAD_ID) == col("recorded-load"), "left_semi")


def summarize_load_outcomes(
    audit_df: DataFrame, counts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the outcome and row counts of each load found in the audit log or the data.

    ``counts`` maps each output column name to a DataFrame of ``_load_id`` and ``count`` to sum per load.
    """
    logged_df = audit_df.select(
        "load_id",
        when(col("status") == STATUS_COMPLETED, col("inserted_at")).alias(
            "completed_at"
        ),
        lit(1).alias("log_rows"),
    )
    count_dfs = [
        df.select(col(LOAD_ID).alias("load_id"), col("count").alias(name))
        for name, df in counts.items()
    ]
    measures = ["log_rows", *counts]
    loads_df = (
        union_by_name([logged_df, *count_dfs])
        .groupBy("load_id")
        .agg(
            timestamp_to_utc_ntz(F.min("completed_at")).alias("completed_at"),
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in measures],
        )
    )
    outcome = (
        when(col("completed_at").isNotNull(), "completed")
        .when(col("log_rows") > 0, "failed")
        .otherwise("unlogged")
    )
    return loads_df.select(
        "load_id", outcome.alias("outcome"), "completed_at", *measures
    )
