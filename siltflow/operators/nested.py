"""Convert between typed, nested DataFrames and flat root and child tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    lit,
    min_by,
    posexplode,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NullType, StructType

from siltflow.functions.columns import quoted
from siltflow.functions.lineage import (
    LIST_INDEX,
    LOAD_ID,
    PARENT_ID,
    ROW_ID,
    RUN_NO,
    child_row_id,
)
from siltflow.functions.naming import (
    ELEMENT_COLUMN,
    NESTING_SEPARATOR,
    TEXT_FALLBACK_MARKER,
    column_name,
)
from siltflow.functions.times import coerce_to_timestamp, coerce_to_utc_ntz
from siltflow.functions.variants import SPARK_TYPES
from siltflow.operators.combine import salted_join, union_by_name

_CHILD_LINEAGE_COLUMNS = (LOAD_ID, ROW_ID, PARENT_ID, LIST_INDEX)
# Metadata columns of a raw table. All other columns hold source data.
LINEAGE_COLUMNS = (*_CHILD_LINEAGE_COLUMNS, RUN_NO)

# Maps Spark types to raw storage types. Unlisted types are stored unchanged.
_RAW_TYPES = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
    "boolean": "bool",
    "string": "text",
    "timestamp_ntz": "timestamp",
}


def flatten(df: DataFrame) -> DataFrame:
    """Flatten struct fields into top-level snake_case columns, such as ``owner__site_admin``.

    Names already in this format are preserved. Raises ``ValueError`` on a column name collision.
    """
    leaves = [
        (column_name([*path[0].split(NESTING_SEPARATOR), *path[1:]]), path)
        for path in _leaf_paths(df.schema)
    ]
    if duplicates := [
        name for name, count in Counter(name for name, _ in leaves).items() if count > 1
    ]:
        raise ValueError(
            f"more than one field maps to each of the columns {duplicates}"
        )
    return df.selectExpr(
        *[f"{'.'.join(map(quoted, path))} AS {quoted(name)}" for name, path in leaves]
    )


def _leaf_paths(struct: StructType) -> Iterator[tuple[str, ...]]:
    for field in struct:
        if isinstance(field.dataType, StructType):
            yield from ((field.name, *path) for path in _leaf_paths(field.dataType))
        else:
            yield (field.name,)


def explode_with_lineage(
    parent_df: DataFrame,
    values: Column,
    list_name: str,
    output_column: str,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Explode ``values`` into ``output_column``, linking each row to its parent with lineage IDs."""
    return parent_df.select(
        *passthrough,
        LOAD_ID,
        col(ROW_ID).alias(PARENT_ID),
        posexplode(values).alias(LIST_INDEX, output_column),
    ).withColumns(
        {LIST_INDEX: col(LIST_INDEX).cast("bigint"), ROW_ID: child_row_id(list_name)}
    )


def split_nested_tables(df: DataFrame, table: str) -> dict[str, DataFrame]:
    """Flatten ``df`` and recursively split its arrays into child tables. Requires lineage IDs."""
    flat_df = flatten(df)
    array_fields = [
        field for field in flat_df.schema if isinstance(field.dataType, ArrayType)
    ]
    tables = {table: flat_df.drop(*[field.name for field in array_fields])}
    for field in array_fields:
        child_df = explode_with_lineage(
            flat_df, col(field.name), field.name, ELEMENT_COLUMN
        )
        if isinstance(field.dataType.elementType, StructType):
            child_df = child_df.select(*_CHILD_LINEAGE_COLUMNS, f"{ELEMENT_COLUMN}.*")
        tables |= split_nested_tables(child_df, table + NESTING_SEPARATOR + field.name)
    return tables


def get_raw_types(flat_df: DataFrame) -> dict[str, str]:
    """Return the raw storage type of each data column, skipping ``NullType`` columns."""
    return {
        field.name: _to_raw_type(field.dataType)
        for field in flat_df.schema
        if field.name not in LINEAGE_COLUMNS
        and not isinstance(field.dataType, NullType)
    }


def _to_raw_type(data_type: DataType) -> str:
    return _RAW_TYPES.get(data_type.simpleString(), data_type.simpleString())


def conform_to_types(flat_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast data columns to their stored ``types``, moving mismatched values to text fallback columns.

    The only conversions are widening numbers and parsing ISO strings as timestamps.
    """
    columns: list[Column | str] = [
        name for name in flat_df.columns if name in LINEAGE_COLUMNS
    ]
    for name, source_type in get_raw_types(flat_df).items():
        stored_type = types[name]
        data_type = flat_df.schema[name].dataType
        target_type = SPARK_TYPES.get(stored_type, stored_type)
        if data_type.simpleString() == target_type:
            columns.append(name)
            continue
        value = col(name)
        can_widen = source_type == stored_type or (source_type, stored_type) == (
            "bigint",
            "double",
        )
        if stored_type == "timestamp" and source_type in ("timestamp", "text"):
            typed_value = coerce_to_timestamp(value, data_type)
        else:
            typed_value = (value if can_widen else lit(None)).cast(target_type)
        columns.append(typed_value.alias(name))
        if not can_widen:
            columns.append(
                when(typed_value.isNull(), value.cast("string")).alias(
                    name + TEXT_FALLBACK_MARKER
                )
            )
    return flat_df.select(*columns)


def with_timestamps(df: DataFrame, *columns: str) -> DataFrame:
    """Convert ``columns`` to timestamps. Strings that are not valid ISO timestamps become null."""
    return df.withColumns(
        {c: coerce_to_timestamp(c, df.schema[c].dataType) for c in columns}
    )


def with_utc_timestamp_ntz(df: DataFrame, *columns: str) -> DataFrame:
    """Convert ``columns`` (by default, all timestamp columns) to ``timestamp_ntz`` in UTC."""
    columns = columns or tuple(
        name for name, data_type in df.dtypes if data_type == "timestamp"
    )
    return df.withColumns(
        {c: coerce_to_utc_ntz(c, df.schema[c].dataType) for c in columns}
    )


def join_parent(
    child_df: DataFrame, parent_df: DataFrame, spread_by: str = ROW_ID
) -> DataFrame:
    """Inner join child rows to their parents, salting the join to limit skew from very long lists."""
    keyed_parent_df = parent_df.withColumnRenamed(ROW_ID, PARENT_ID)
    joined_df = salted_join(
        child_df, keyed_parent_df, [PARENT_ID], spread_by=[spread_by], salts=4
    )
    return joined_df.select(*child_df.columns, *keyed_parent_df.drop(PARENT_ID).columns)


def select_descendants(
    table: str, root_df: DataFrame, child_tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Filter the child tables of ``table`` to the descendants of ``root_df``, at any depth."""
    filtered_tables = {table: root_df}
    for name in sorted(child_tables, key=len):
        ancestor_dfs = [
            df
            for ancestor, df in filtered_tables.items()
            if name.startswith(ancestor + NESTING_SEPARATOR)
        ]
        filtered_tables[name] = join_parent(
            child_tables[name], union_by_name(df.select(ROW_ID) for df in ancestor_dfs)
        )
    return {name: filtered_tables[name] for name in child_tables}


def with_child_count(
    parent_df: DataFrame, child_df: DataFrame, output_column: str
) -> DataFrame:
    """Add a column with each parent's child row count."""
    counts_df = child_df.groupBy(col(PARENT_ID).alias(ROW_ID)).agg(
        F.count("*").alias(output_column)
    )
    return parent_df.join(counts_df, ROW_ID, "left").fillna(0, output_column)


def with_child_list(
    parent_df: DataFrame, child_df: DataFrame, output_column: str
) -> DataFrame:
    """Add an array column with each parent's child values, ordered by list index.

    Rows with the same index are deduplicated by lowest row ID. Missing indexes are skipped.
    """
    sorted_values = sort_array(collect_list(F.struct(LIST_INDEX, ELEMENT_COLUMN)))[
        ELEMENT_COLUMN
    ]
    arrays_df = (
        child_df.groupBy(PARENT_ID, LIST_INDEX)
        .agg(min_by(ELEMENT_COLUMN, ROW_ID).alias(ELEMENT_COLUMN))
        .groupBy(col(PARENT_ID).alias(ROW_ID))
        .agg(sorted_values.alias(output_column))
    )
    return parent_df.join(arrays_df, ROW_ID, "left").withColumn(
        output_column, coalesce(output_column, array())
    )


def rebuild_struct(name: str, fields: Sequence[str]) -> Column:
    """Rebuild a struct from flattened ``name__field`` columns. It is null if all fields are null."""
    values = [col(name + NESTING_SEPARATOR + field).alias(field) for field in fields]
    is_present = array_contains(array(*[value.isNotNull() for value in values]), True)
    return when(is_present, F.struct(*values)).alias(name)
