"""The lookback window, which limits marts to recently updated rows."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import TimestampNTZType

from siltflow.functions.times import as_utc, clock_literal, instant_literal


@dataclass(frozen=True)
class Lookback:
    """A time window that starts ``days`` * 24 hours before ``as_of``.

    The start is inclusive and is not truncated to midnight. There is no upper bound, and nulls are excluded.
    ``as_of`` defaults to the construction time, so all marts in a run share the same cutoff.
    """

    days: int = 7
    as_of: datetime | str = field(default_factory=lambda: datetime.now(UTC))

    @property
    def cutoff(self) -> datetime:
        """The earliest time in the window, in UTC."""
        return as_utc(self.as_of) - timedelta(days=self.days)

    def covers(self, df: DataFrame, column: str = "updated_at") -> Column:
        """Build a predicate for whether a ``timestamp`` or UTC ``timestamp_ntz`` column is in the window.

        The cutoff literal matches the column's type, so the predicate is pushed down to the Parquet scan.
        """
        is_ntz = isinstance(df.schema[column].dataType, TimestampNTZType)
        return col(column) >= (clock_literal if is_ntz else instant_literal)(
            self.cutoff
        )

    def filter(self, df: DataFrame, column: str = "updated_at") -> DataFrame:
        """Return the rows within the lookback window."""
        return df.filter(self.covers(df, column))
