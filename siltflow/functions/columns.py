"""Helpers for referencing columns and quoting their names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote ``name`` with backticks, since names derived from data may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"
