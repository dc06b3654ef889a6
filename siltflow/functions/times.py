"""Timestamp expressions that are independent of the session time zone.

The raw layer uses ``timestamp``. Staging tables and reports use ``timestamp_ntz`` in UTC.
A plain cast between the two would apply the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType

from siltflow.functions.columns import ColumnLike, as_column

# Date, "T", time, up to six fractional digits, then "Z" or an offset.
ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_iso_timestamp(text: ColumnLike) -> Column:
    """Parse an ISO-8601 string to a ``timestamp``, or return null if it is invalid.

    Stricter than a cast, which also accepts date-only strings, missing offsets and padded text.
    """
    text = as_column(text)
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def timestamp_to_utc_ntz(timestamp: ColumnLike) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH_NTZ))


def coerce_to_timestamp(value: ColumnLike, data_type: DataType) -> Column:
    """Coerce to ``timestamp``, parsing strings as ISO-8601 and reading dates and NTZ values as UTC."""
    value = as_column(value)
    if isinstance(data_type, StringType):
        return parse_iso_timestamp(value)
    if isinstance(data_type, (TimestampNTZType, DateType)):
        since_epoch = value.cast("timestamp_ntz") - expr(_EPOCH_NTZ)
        return timestamp_seconds(since_epoch.cast("decimal(18,6)"))
    return value.try_cast("timestamp")


def coerce_to_utc_ntz(value: ColumnLike, data_type: DataType) -> Column:
    """Coerce any input accepted by ``coerce_to_timestamp`` to a ``timestamp_ntz`` in UTC."""
    if isinstance(data_type, TimestampNTZType):
        return as_column(value)
    return timestamp_to_utc_ntz(coerce_to_timestamp(value, data_type))


def as_utc(timestamp: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def instant_literal(timestamp: datetime | str) -> Column:
    """Build a literal for comparison with ``timestamp`` columns."""
    return lit(as_utc(timestamp).isoformat()).cast("timestamp")


def clock_literal(timestamp: datetime | str) -> Column:
    """Build a literal for comparison with UTC ``timestamp_ntz`` columns."""
    return lit(as_utc(timestamp).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
