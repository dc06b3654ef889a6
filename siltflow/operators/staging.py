"""Staging models: which raw columns a table keeps, under what names, types and defaults."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc_nulls_last,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DataType, TimestampType

from siltflow.functions.lineage import ROW_ID
from siltflow.functions.times import coerce_to_utc_ntz, timestamp_to_utc_ntz
from siltflow.functions.variants import has_value
from siltflow.operators.records import (
    DOCUMENT,
    NOT_AN_OBJECT,
    read_fields,
    with_document,
)

REASON = "reason"

# The JSON type that a staged column of each type is read from.
_JSON_TYPES = {
    "int": "bigint",
    "bigint": "bigint",
    "double": "double",
    "boolean": "bool",
    "string": "text",
    "timestamp_ntz": "timestamp",
}


@dataclass(frozen=True)
class StagedColumn:
    """One column of a staging table. Times are staged as ``timestamp_ntz`` in UTC.

    ``source`` is the raw column, if its name differs, and ``derive`` computes the value from it.
    A null becomes ``default``, or drops the row if the column is ``required``. With ``rows_in``, the
    value is the number of rows that the record has in that raw child table.
    """

    name: str
    data_type: str
    source: str | None = None
    default: object = None
    required: bool = False
    derive: Callable[[Column], Column] | None = None
    rows_in: str | None = None

    @property
    def raw_name(self) -> str:
        """The raw column that this one is made from."""
        return self.source or self.name

    def finish(self, value: Column) -> Column:
        """``value`` with this column's default and name."""
        filled = value if self.default is None else coalesce(value, lit(self.default))
        return filled.alias(self.name)


@dataclass(frozen=True)
class StagingModel:
    """A staging table. ``key`` identifies a record; ``time_column`` orders it and feeds lookbacks."""

    name: str
    columns: tuple[StagedColumn, ...]
    key: tuple[str, ...]
    time_column: str = "updated_at"

    @property
    def schema(self) -> str:
        """The staged columns and their types, as DDL."""
        return ", ".join(f"{column.name} {column.data_type}" for column in self.columns)

    def raw_columns(self, raw: DataFrame) -> list[str]:
        """The columns of ``raw`` that the model reads."""
        wanted = {column.raw_name for column in self.columns}
        return [name for name in raw.columns if name in wanted]

    def keeps(self, raw: DataFrame) -> Column:
        """Whether a row of ``raw`` has all required values."""
        keep = lit(True)
        for column in self.columns:
            if column.required:
                keep &= (
                    col(column.raw_name).isNotNull()
                    if column.raw_name in raw.columns
                    else False
                )
        return keep


def apply_staging_model(
    raw: DataFrame, model: StagingModel, *extra: Column
) -> DataFrame:
    """Drop rows that lack a required value, then rename, cast and default the model's columns.

    A value that does not fit its type fails the job, whether or not the session is in ANSI mode.
    A column that the raw table lacks, because it has only ever been null, is read as null.
    """
    columns = [column.finish(_staged_value(raw, column)) for column in model.columns]
    return raw.filter(model.keeps(raw)).select(*columns, *extra)


def sort_by_time_desc(raw: DataFrame, model: StagingModel) -> DataFrame:
    """``raw`` in the order of its staging table: by time, descending, with nulls last.

    A sort samples its input before it reads it, so sorting first spares ``stage`` a second run.
    The row id lets even many copies of one version be divided among tasks.
    """
    columns = {column.name: column for column in model.columns}
    time = _staged_value(raw, columns[model.time_column])
    ties = [
        name
        for name in (*(columns[key].raw_name for key in model.key), ROW_ID)
        if name in raw.columns
    ]
    return (
        raw.filter(model.keeps(raw))
        .withColumn("_time", time)
        .orderBy(desc_nulls_last("_time"), *ties)
    )


def _staged_value(raw: DataFrame, column: StagedColumn) -> Column:
    if column.raw_name not in raw.columns:
        return lit(None).cast(column.data_type)
    if column.derive:
        return column.derive(col(column.raw_name)).cast(column.data_type)
    return _strict_cast(column, raw.schema[column.raw_name].dataType)


def _strict_cast(column: StagedColumn, raw_type: DataType) -> Column:
    value = col(column.raw_name)
    if raw_type.simpleString() == column.data_type:
        return value
    if column.data_type != "timestamp_ntz":
        converted = value.try_cast(column.data_type)
    elif isinstance(raw_type, TimestampType):
        return timestamp_to_utc_ntz(value)
    else:
        converted = coerce_to_utc_ntz(value, raw_type)
    problem = lit(f"{column.raw_name} does not fit {column.data_type}: ")
    failure = raise_error(concat(problem, value.cast("string")))
    return when(value.isNotNull(), coalesce(converted, failure))


def stage_json(
    lines: DataFrame, model: StagingModel, keep: Sequence[str], text: str = "body"
) -> DataFrame:
    """Stage JSON text directly, giving a ``reason`` to each line that ``stage`` would drop or fail on.

    The staged columns mean something only where ``reason`` is null. The key is required here too,
    and a value must have its column's JSON type: nothing is converted from or to text.
    """
    if derived := [column.name for column in model.columns if column.derive]:
        raise ValueError(
            f"{derived} are derived from raw columns, which JSON text lacks"
        )
    types = {column.raw_name: _JSON_TYPES[column.data_type] for column in model.columns}
    records, readings = read_fields(with_document(lines, text), types)

    reason = when(col(DOCUMENT).isNull(), NOT_AN_OBJECT)
    columns = []
    for column in model.columns:
        raw, fitting = readings[column.raw_name]
        is_time = column.data_type == "timestamp_ntz"
        value = (
            timestamp_to_utc_ntz(fitting)
            if is_time
            else fitting.try_cast(column.data_type)
        )
        if column.required or column.name in model.key:
            reason = reason.when(~has_value(raw), f"missing_{column.raw_name}")
        reason = reason.when(
            value.isNull() & has_value(raw), f"invalid_{column.raw_name}"
        )
        columns.append(column.finish(value))
    return records.select(*keep, reason.alias(REASON), *columns)
