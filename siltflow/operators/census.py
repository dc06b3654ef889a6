"""Profile the fields of JSON records and derive schema reports from the profile."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    create_map,
    explode_outer,
    forall,
    get,
    lit,
    map_entries,
    schema_of_variant,
    size,
    sort_array,
    transform,
    when,
)

from siltflow.functions.naming import column_name_expr
from siltflow.functions.times import parse_iso_timestamp, timestamp_to_utc_ntz
from siltflow.functions.variants import elements, is_object, as_map
from siltflow.operators.combine import union_by_name
from siltflow.operators.records import DOCUMENT
from siltflow.session import materialize, materialize_with_metrics

NULL, OBJECT, LIST = "null", "object", "list"
CONTAINER_KINDS = (OBJECT, LIST)
VALUE_KINDS = (NULL, "bool", "bigint", "double", "timestamp", "text", *CONTAINER_KINDS)

_LEVELS_PER_PASS = 4


def profile_fields(records_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count JSON values at every nesting depth, grouped by ``by``, ``keys`` and ``kind``.

    ``keys`` is the path to a value, with null representing list elements. ``kind`` is null, bool,
    bigint, double, timestamp, text, object or list. Timestamps also report their ``earliest`` and
    ``latest`` values.
    """
    profile_dfs = []
    for depth, profile_df in iter_profile_passes(records_df, by):
        profile_df, metrics = materialize_with_metrics(
            profile_df, deeper=count_if(_is_container_at_depth(depth))
        )
        profile_dfs.append(profile_df)
        if not metrics["deeper"]:
            break
    return union_by_name(profile_dfs)


def iter_profile_passes(
    records_df: DataFrame, by: Sequence[str] = ()
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(depth, partial profile)`` pairs for ``profile_fields``, a few nesting levels at a time.

    Each pass explodes its levels in one stage and shuffles only counts. The next pass processes only
    values nested more deeply, so one very deep record does not slow down the others. Callers must stop
    at the first partial profile that has no container at its maximum depth.
    """
    root_path = array().cast("array<string>")
    pending_df = records_df.select(
        *by, root_path.alias("keys"), col(DOCUMENT).alias("value")
    )
    for depth in count(_LEVELS_PER_PASS, _LEVELS_PER_PASS):
        values_df = _explode_levels(pending_df, by).filter(
            size("keys") > depth - _LEVELS_PER_PASS
        )
        values_df = values_df.withColumn("kind", _infer_kind(col("value")))
        yield depth, _count_values(values_df, by)
        pending_df = materialize(
            values_df.filter(_is_container_at_depth(depth)).select(*by, "keys", "value")
        )


def subtract_profile(
    profile_df: DataFrame, subset_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Subtract the counts in ``subset_df``, the profile of a subset of the records, from ``profile_df``."""
    combined_df = union_by_name(
        [profile_df, subset_df.withColumn("count", -col("count"))]
    )
    return (
        combined_df.groupBy(*by, "keys", "kind")
        .agg(F.sum("count").alias("count"))
        .filter("count > 0")
    )


def _is_container_at_depth(depth: int) -> Column:
    return (size("keys") == depth) & col("kind").isin(*CONTAINER_KINDS)


def _explode_levels(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the input values and their nested values, up to ``_LEVELS_PER_PASS`` levels deep."""
    value, child = col("value"), col("child")
    array_entries = arrays_zip(array().cast("array<string>"), elements(value))
    children = coalesce(
        map_entries(as_map(value)),
        array_entries.cast("array<struct<key:string,value:variant>>"),
    )
    # Prepend a null so the explode also emits a row for the container itself.
    with_container = concat(array(lit(None)), children)
    exploded_child = explode_outer(when(col("unopened"), with_container)).alias("child")
    next_level_cols = [
        when(child.isNull(), col("keys"))
        .otherwise(concat("keys", array(child["key"])))
        .alias("keys"),
        coalesce(child["value"], value).alias("value"),
        child.isNotNull().alias("unopened"),
    ]
    values_df = df.withColumn("unopened", lit(True))
    for _ in range(_LEVELS_PER_PASS):
        values_df = values_df.select("*", exploded_child).select(*by, *next_level_cols)
    return values_df.drop("unopened")


def _infer_kind(value: Column) -> Column:
    # Check for containers first, because schema_of_variant would traverse their entire contents.
    kind_by_type = {
        "VOID": NULL,
        "BOOLEAN": "bool",
        "BIGINT": "bigint",
        "STRING": "text",
    }
    kind_map = create_map(
        *[lit(item) for pair in kind_by_type.items() for item in pair]
    )
    return (
        when(is_object(value), OBJECT)
        .when(elements(value).isNotNull(), LIST)
        .otherwise(coalesce(kind_map[schema_of_variant(value)], lit("double")))
    )


def _count_values(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    kind, time = col("kind"), col("time")
    return (
        values_df.withColumn("text", when(kind == "text", col("value").cast("string")))
        .withColumn("time", parse_iso_timestamp("text"))
        .groupBy(
            *by, "keys", when(time.isNull(), kind).otherwise("timestamp").alias("kind")
        )
        .agg(
            F.count("*").alias("count"),
            F.min(time).alias("earliest"),
            F.max(time).alias("latest"),
        )
    )


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def _exclude_list_paths(profile_df: DataFrame) -> DataFrame:
    return profile_df.filter(forall("keys", lambda key: key.isNotNull()))


def infer_path_types(profile_df: DataFrame) -> DataFrame:
    """Infer the JSON type of each path, such as ``rulesets[].name``, and count its values and nulls.

    A mix of ``bigint`` and ``double`` widens to ``double``; any other combination is ``mixed``.
    A path that contains only nulls has no type.
    """

    def format_segment(key: Column, position: Column) -> Column:
        nested_segment = coalesce(concat(lit("."), key), lit("[]"))
        return when(position == 0, key).otherwise(nested_segment)

    kind, types = col("kind"), col("types")
    json_type = when(kind == "timestamp", "text").when(kind != NULL, kind)
    data_type = (
        when(size(types) <= 1, get(types, 0))
        .when(types == array(lit("bigint"), lit("double")), "double")
        .otherwise("mixed")
    )
    return (
        profile_df.groupBy(
            array_join(transform("keys", format_segment), "").alias("path")
        )
        .agg(
            sort_array(collect_set(json_type)).alias("types"),
            _count_where(kind != NULL).alias("value_count"),
            _count_where(kind == NULL).alias("null_count"),
        )
        .select("path", data_type.alias("data_type"), "value_count", "null_count")
    )


def detect_timestamp_paths(profile_df: DataFrame) -> DataFrame:
    """For each text path outside lists, report whether all values are ISO timestamps, and their range."""
    kind = col("kind")
    return (
        _exclude_list_paths(profile_df)
        .groupBy(array_join("keys", ".").alias("path"))
        .agg(
            _count_where(kind != NULL).alias("value_count"),
            _count_where(kind == "timestamp").alias("time_count"),
            bool_and(kind.isin(NULL, "timestamp")).alias("is_timestamp"),
            timestamp_to_utc_ntz(F.min("earliest")).alias("min_time"),
            timestamp_to_utc_ntz(F.max("latest")).alias("max_time"),
            bool_or(kind.isin("text", "timestamp")).alias("has_text"),
        )
        .filter("has_text")
        .drop("has_text")
    )


def column_names(profile_df: DataFrame) -> DataFrame:
    """Map each field outside lists to its column name and flag name collisions."""
    fields_df = (
        _exclude_list_paths(profile_df)
        .filter(col("kind") != OBJECT)
        .groupBy(
            array_join("keys", ".").alias("source_path"),
            column_name_expr("keys").alias("column_name"),
        )
        .agg(F.sum("count").alias("record_count"))
    )
    collisions_df = fields_df.groupBy("column_name").agg(
        (F.count("*") > 1).alias("collides")
    )
    return fields_df.join(collisions_df, "column_name").select(
        *fields_df.columns, "collides"
    )
