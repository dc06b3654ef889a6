"""Rounded means of integers, exact at any row count.

When a floating-point mean is rounded, ties are broken by representation error, which depends on
partitioning. These expressions keep totals as decimals and round the exact quotient.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, bround, least, lit, unix_date, when

from siltflow.functions.columns import ColumnLike, as_column

Rounding = Literal["half_even", "half_away"]

_ROUNDING_FUNCTIONS = {"half_even": bround, "half_away": F.round}


def exact_sum(column: ColumnLike) -> Column:
    """Sum 64-bit integers as decimals wide enough to avoid overflow at any practical row count."""
    return F.sum(as_column(column).cast("decimal(22,0)"))


def rounded_ratio(
    total: ColumnLike, count: ColumnLike, digits: int, rounding: Rounding = "half_even"
) -> Column:
    """Return ``total / count`` rounded to ``digits`` decimals, or null if ``count`` is not positive.

    Dividing high-precision decimals keeps only six places, too few to tell a tie from a near tie. An
    even integer part is therefore split off, and only the small remainder is divided, to 19 places.
    """
    total = as_column(total).cast("decimal(32,0)")
    count = as_column(count).cast("decimal(18,0)")
    remainder = total % (count * 2)
    fraction = _ROUNDING_FUNCTIONS[rounding](
        remainder.cast("decimal(18,0)") / count, digits
    )
    return when(count > 0, ((total - remainder) / count + fraction).cast("double"))


def rounded_mean(
    column: ColumnLike, digits: int = 1, rounding: Rounding = "half_even"
) -> Column:
    """Aggregate the non-null values to their rounded mean, or null if there are none."""
    return rounded_ratio(exact_sum(column), F.count(column), digits, rounding)


def rolling_mean_over_rows(
    value_col: str,
    order_col: str,
    *,
    size: int = 7,
    min_rows: int = 1,
    series: Sequence[str] = (),
    digits: int = 2,
) -> Column:
    """Return the mean over the current row and up to ``size - 1`` preceding rows.

    Nulls in ``order_col`` sort first. The result is null if the frame has fewer than ``min_rows``
    non-null values. Each series is a single window partition, so apply this to daily totals, whose
    row count is bounded by the date range, rather than to detail rows.
    """
    window = (
        Window.partitionBy(*series)
        .orderBy(asc_nulls_first(order_col))
        .rowsBetween(1 - size, 0)
    )
    count = F.count(value_col).over(window)
    return when(
        count >= min_rows, rounded_ratio(F.sum(value_col).over(window), count, digits)
    )


def rolling_mean_over_days(
    value_col: str,
    date_col: str,
    *,
    size: int = 7,
    series: Sequence[str] = (),
    digits: int = 2,
) -> Column:
    """Return the daily mean over the last ``size`` calendar days, treating missing days as zero.

    Days before a series' first date are excluded. Expects one row per series and non-null date.
    """
    day = unix_date(date_col)
    window = Window.partitionBy(*series).orderBy(day)
    days_covered = least(lit(size), day - F.min(day).over(window) + 1)
    return rounded_ratio(
        F.sum(value_col).over(window.rangeBetween(1 - size, 0)), days_covered, digits
    )
