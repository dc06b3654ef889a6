"""Strict parsing and extraction of JSON values using Spark's ``variant`` type.

Unlike ``from_json``, a variant preserves the difference between ``17`` and ``"17"``. That lets
these expressions reject a value of the wrong type instead of silently coercing it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    is_variant_null,
    lit,
    ltrim,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from siltflow.functions.columns import ColumnLike, as_column
from siltflow.functions.times import parse_iso_timestamp

# Maps each inferred raw column type to its Spark SQL type.
SPARK_TYPES = {
    "bigint": "bigint",
    "double": "double",
    "bool": "boolean",
    "timestamp": "timestamp",
    "text": "string",
}

_SCALAR_TAGS = {"bigint": "BIGINT", "bool": "BOOLEAN", "text": "STRING"}
_NUMERIC_TAG_PATTERN = "^(BIGINT|DECIMAL|DOUBLE)"
_SIMPLE_KEY_PATTERN = re.compile(r"[A-Za-z0-9_ -]+")


def parse_document(text: ColumnLike, as_type: str = "variant") -> Column:
    """Parse ``text``, returning null unless it is exactly one well-formed JSON value.

    Passing ``as_type`` acts like a ``try_cast`` of the result, but avoids copying the whole value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash, which is the second element only if there is no trailing content.
    """
    text = as_column(text)
    checksum = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        checksum_matches = try_variant_get(pair, "$[1]", "bigint") == checksum
        return when(checksum_matches, try_variant_get(pair, "$[0]", as_type))

    # Transform a single-element array so that both lookups share one parse.
    return transform(array(wrapped), unwrap)[0]


def parse_object(text: ColumnLike) -> Column:
    """Parse ``text`` with ``parse_document``, returning null unless it is a JSON object."""
    text = as_column(text)
    return when(ltrim(text, lit(" \t\r\n")).startswith("{"), parse_document(text))


def is_object(value: ColumnLike) -> Column:
    """Check whether the value is a JSON object. Unlike ``as_map``, this does not copy its content."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def as_map(value: ColumnLike) -> Column:
    """Convert a JSON object to a map of variants; return null for any other value."""
    return try_variant_get(value, "$", "map<string,variant>")


def elements(value: ColumnLike) -> Column:
    """Convert a JSON array to an array of variants; return null for any other value."""
    return try_variant_get(value, "$", "array<variant>")


def field(value: ColumnLike, *keys: str) -> Column:
    """Extract the value at a key path, matching keys exactly; return null if the path is missing."""
    value = as_column(value)
    if keys and all(_SIMPLE_KEY_PATTERN.fullmatch(key) for key in keys):
        return try_variant_get(
            value, "$" + "".join(f"['{key}']" for key in keys), "variant"
        )
    # Variant paths do not support escaping, so keys with special characters use a slower map lookup.
    for key in keys:
        value = as_map(value)[key]
    return value


def has_value(value: ColumnLike) -> Column:
    """Check that the value is neither missing nor JSON ``null``."""
    value = as_column(value)
    return value.isNotNull() & ~is_variant_null(value)


def as_typed_value(value: ColumnLike, data_type: str) -> Column:
    """Cast the value to ``data_type``, a key of ``SPARK_TYPES``, or return null on a type mismatch.

    Any number matches ``double``, and an ISO-8601 timestamp string also matches ``timestamp``.
    """
    value = as_column(value)
    if data_type == "timestamp":
        # Only strings can render as ISO timestamps, so no type check is needed.
        return parse_iso_timestamp(value.try_cast("string"))
    type_tag = schema_of_variant(value)
    type_matches = (
        type_tag.rlike(_NUMERIC_TAG_PATTERN)
        if data_type == "double"
        else type_tag == _SCALAR_TAGS[data_type]
    )
    return when(type_matches, value.try_cast(SPARK_TYPES[data_type]))


def as_text(value: ColumnLike) -> Column:
    """Return strings unquoted, other values as compact JSON, and null for JSON ``null``."""
    value = as_column(value)
    text = value.try_cast("string")
    # A variant renders 2.0 as 2, which would be mistaken for an integer.
    needs_decimal_suffix = (
        schema_of_variant(value).startswith("DECIMAL")
        & text.try_cast("bigint").isNotNull()
    )
    return when(needs_decimal_suffix, concat(text, lit(".0"))).otherwise(text)
