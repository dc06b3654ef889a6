"""Parse JSON text against a known schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get_json_object,
    inline,
    lit,
    schema_of_variant,
    struct,
    when,
)

from siltflow.functions.naming import TEXT_FALLBACK_MARKER
from siltflow.functions.variants import (
    as_text,
    field,
    has_value,
    parse_object,
    as_typed_value,
)

# Variant column that holds a parsed record until its fields are extracted into columns.
DOCUMENT = "_document"
NOT_AN_OBJECT = "not_a_json_object"

_INTEGER_PATTERN = r"^-?[0-9]+\z"


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Predicate pushdown inlines an expression into every pushed filter. A generator prevents this.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    evaluated_df = df.withColumn("_costly", explode(array(values)))
    return evaluated_df.withColumns(
        {name: col(f"_costly.{name}") for name in columns}
    ).drop("_costly")


def with_document(lines_df: DataFrame, json_column: str = "body") -> DataFrame:
    """Parse ``json_column`` into ``_document``, which is null unless the text is a single JSON object."""
    return with_columns_evaluated_once(lines_df, {DOCUMENT: parse_object(json_column)})


def parse_json_objects(lines_df: DataFrame, json_column: str = "body") -> DataFrame:
    """Parse ``json_column`` into ``_document`` and drop lines that are not JSON objects."""
    return with_document(lines_df, json_column).filter(col(DOCUMENT).isNotNull())


def get_document_field(path: str, data_type: str) -> Column:
    """Return the document's value at a dotted ``path``, or null if it does not match ``data_type``."""
    return as_typed_value(field(DOCUMENT, *path.split(".")), data_type)


class ParsedField(NamedTuple):
    """A field's raw variant and its typed value, which is null on a type mismatch."""

    raw: Column
    fitting: Column


def read_fields(
    records_df: DataFrame, types: Mapping[str, str]
) -> tuple[DataFrame, dict[str, ParsedField]]:
    """Extract top-level fields into helper columns. Return the DataFrame and a ``ParsedField`` per field.

    Variant access is expensive, and Spark repeats an expression in each branch that uses it.
    """
    raw_columns = {f"_raw_{i}": field(DOCUMENT, key) for i, key in enumerate(types)}
    typed_columns = {
        f"_fitting_{i}": as_typed_value(f"_raw_{i}", data_type)
        for i, data_type in enumerate(types.values())
    }
    parsed_fields = {
        key: ParsedField(col(r), col(t))
        for key, r, t in zip(types, raw_columns, typed_columns, strict=True)
    }
    return records_df.withColumns(raw_columns).withColumns(typed_columns), parsed_fields


def conform_fields(
    records_df: DataFrame,
    types: Mapping[str, str],
    passthrough: Sequence[str],
    *,
    json_column: str = "body",
    suffix: str = TEXT_FALLBACK_MARKER,
) -> DataFrame:
    """Extract each top-level field into a typed column and a text fallback column for type mismatches.

    Values are not coerced, so the string ``"17"`` in an integer field goes to the fallback column.
    """
    records_df, parsed_fields = read_fields(records_df, types)
    columns = []
    for key, (raw_value, typed_value) in parsed_fields.items():
        fallback = when(typed_value.isNull(), _source_text(raw_value, json_column, key))
        columns += [typed_value.alias(key), fallback.alias(key + suffix)]
    return records_df.select(*passthrough, *columns)


def find_cast_failures(
    records_df: DataFrame,
    types: Mapping[str, str],
    passthrough: Sequence[str],
    *,
    json_column: str = "body",
) -> DataFrame:
    """Return one row per top-level field that would fail a strict cast to its integer or timestamp type.

    The ``reason`` is ``not_integer``, ``overflow`` or ``not_time``. As in a cast, quoted integers
    and nulls are accepted.
    """
    json_types = {
        key: "timestamp" if t.startswith("timestamp") else "bigint"
        for key, t in types.items()
    }
    records_df, parsed_fields = read_fields(records_df, json_types)
    checks = []
    for key, (raw_value, typed_value) in parsed_fields.items():
        value = _source_text(raw_value, json_column, key)
        if json_types[key] == "timestamp":
            reason = lit("not_time")
        else:
            overflows = value.try_cast(types[key]).isNull()
            reason = when(~value.rlike(_INTEGER_PATTERN), "not_integer").when(
                overflows, "overflow"
            )
        failure = struct(
            lit(key).alias("field"), reason.alias("reason"), value.alias("raw_value")
        )
        checks.append(
            when(
                typed_value.try_cast(types[key]).isNull() & has_value(raw_value),
                failure,
            )
        )
    return records_df.select(*passthrough, inline(array(*checks))).filter(
        col("reason").isNotNull()
    )


def _source_text(value: Column, json_column: str, key: str) -> Column:
    """Return a top-level value as text, using the source JSON if a variant would sort keys or lose precision."""
    is_lossy = schema_of_variant(value).rlike("^(OBJECT|ARRAY|DOUBLE)")
    original_text = when(is_lossy, get_json_object(json_column, f"$['{key}']"))
    return coalesce(original_text, as_text(value))
