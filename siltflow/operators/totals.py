"""Additive counts and sums that support retractions and exact means.

A mart built on these aggregates can be updated incrementally from changes alone: the old row is
retracted with weight -1 and the new row is added with weight 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from siltflow.functions.means import Rounding, exact_sum, rounded_ratio

ROW_COUNT = "row_count"
WEIGHT = "_weight"


@dataclass(frozen=True)
class Totals:
    """A grouped aggregation of ``row_count`` and each integer measure's sum and non-null count."""

    groups: tuple[str, ...]
    measures: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The names of the additive columns."""
        return [
            ROW_COUNT,
            *(f"{m}_{suffix}" for m in self.measures for suffix in ("sum", "count")),
        ]

    def per(self, *group_columns: str) -> Totals:
        """Return a copy with ``group_columns`` prepended to the grouping keys."""
        return replace(self, groups=(*group_columns, *self.groups))

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df``, weighting each row by ``_weight``, or by 1 if that column is absent."""
        weight = col(WEIGHT) if WEIGHT in df.columns else lit(1)
        aggregates = [F.sum(weight)]
        for measure in map(col, self.measures):
            aggregates.append(exact_sum(measure.cast("decimal(19,0)") * weight))
            aggregates.append(F.sum(when(measure.isNotNull(), weight).otherwise(0)))
        return (
            df.groupBy(*self.groups).agg(*aggregates).toDF(*self.groups, *self.columns)
        )

    def add_up(self, totals_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per group, preserving column types."""
        sums = [
            F.sum(c).cast(totals_df.schema[c].dataType).alias(c) for c in self.columns
        ]
        return totals_df.groupBy(*self.groups).agg(*sums)


def total_of(measure: str) -> Column:
    """Return a measure's sum from a totals table, or 0 if it had no values."""
    return coalesce(col(f"{measure}_sum"), lit(0)).cast("bigint")


def mean_of(measure: str, digits: int = 1, rounding: Rounding = "half_even") -> Column:
    """Return a measure's rounded mean from a totals table, or null if it had no values."""
    return rounded_ratio(f"{measure}_sum", f"{measure}_count", digits, rounding)


def to_weighted_changes(
    changes_df: DataFrame, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the ``before`` and ``after`` structs into rows with weights -1 and 1.

    ``before`` is null for inserts. No-op changes produce no rows.
    """
    weighted_rows = expr(f"stack(2, -1, before, 1, after) AS ({WEIGHT}, _side)")
    return (
        changes_df.filter(~col("before").eqNullSafe(col("after")))
        .select(*passthrough, weighted_rows)
        .filter(col("_side").isNotNull())
        .select(*passthrough, WEIGHT, "_side.*")
    )
