"""Normalize JSON records with an unknown schema into a root table and child tables.

Spark first profiles the fields of all records. The resulting ``DocumentProfile`` scales with the
number of distinct fields rather than the data volume. It determines the tables, columns and column
types, and each table is then built as a single projection of the records.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    exists,
    lit,
    map_filter,
    size,
    struct,
    to_json,
    when,
)

from siltflow.functions.lineage import RUN_NO
from siltflow.functions.naming import (
    COLLISION_MARKER,
    ELEMENT_COLUMN,
    NESTING_SEPARATOR,
    TEXT_FALLBACK_MARKER,
    column_name,
    snake_case,
)
from siltflow.functions.variants import (
    SPARK_TYPES,
    as_text,
    elements,
    field,
    is_object,
    as_typed_value,
)
from siltflow.operators.census import (
    CONTAINER_KINDS,
    VALUE_KINDS,
    NULL,
    iter_profile_passes,
)
from siltflow.operators.combine import union_by_name
from siltflow.operators.nested import LINEAGE_COLUMNS, explode_with_lineage
from siltflow.operators.records import DOCUMENT
from siltflow.operators.schema import ACCEPTED_KINDS, ColumnId, Schema, infer_type

# A JSON path as a tuple of keys. None represents the elements of a list.
Path = tuple[str | None, ...]


@dataclass(frozen=True)
class DocumentProfile:
    """The run in which each path and value kind was first seen, and its value count in that run."""

    debuts: Mapping[Path, Mapping[str, tuple[int, int]]]

    @classmethod
    def of(cls, records_df: DataFrame) -> DocumentProfile:
        """Profile ``records_df``, which must have ``run_no`` and ``_document`` columns."""
        first_seen: dict[Path, Mapping[str, tuple[int, int]]] = {}
        for depth, profile_df in iter_profile_passes(records_df, [RUN_NO]):
            first_seen |= cls.of_census(profile_df).debuts
            if all(
                first_seen[path].keys().isdisjoint(CONTAINER_KINDS)
                for path in first_seen
                if len(path) == depth
            ):
                break
        return cls(first_seen)

    @classmethod
    def of_census(cls, profile_df: DataFrame) -> DocumentProfile:
        """Aggregate per-run ``profile_fields`` output in Spark and collect one row per path."""
        run_stats = struct(RUN_NO, "count")
        paths_df = profile_df.groupBy("keys").agg(
            *(F.min(when(col("kind") == k, run_stats)).alias(k) for k in VALUE_KINDS)
        )
        return cls(
            {
                tuple(row["keys"]): {k: tuple(row[k]) for k in VALUE_KINDS if row[k]}
                for row in paths_df.collect()
            }
        )

    def kinds_by_path(self) -> dict[Path, set[str]]:
        """Return the value kinds seen at each path across all runs, in deterministic path order."""
        return {path: set(self.debuts[path]) for path in sorted(self.debuts, key=repr)}

    def column_types(
        self,
        table: str,
        declared_types: Mapping[str, str] | None = None,
        tolerance: float = 0.0,
    ) -> dict[int, dict[ColumnId, str]]:
        """Infer each column's type from the first run that populates it, and group the types by run.

        ``declared_types`` overrides inference for root columns. Fields that map to the same column
        are counted together. Runs that add no columns are omitted.
        """
        kind_counts: dict[ColumnId, dict[int, Counter[str]]] = defaultdict(
            lambda: defaultdict(Counter)
        )
        for path, by_kind in self.debuts.items():
            list_path, keys = _split_at_last_list(path)
            for kind, (run, count) in by_kind.items():
                if kind not in (NULL, *CONTAINER_KINDS):
                    kind_counts[_table_name(table, list_path), _column_name(keys)][run][
                        kind
                    ] += count

        overrides = {
            (table, column): data_type
            for column, data_type in (declared_types or {}).items()
        }
        types_by_run: dict[int, dict[ColumnId, str]] = defaultdict(dict)
        for column in sorted(kind_counts):
            run = min(kind_counts[column])
            types_by_run[run][column] = overrides.get(column) or infer_type(
                kind_counts[column][run], tolerance
            )
        return dict(types_by_run)

    def key_collision(self) -> Column | None:
        """Build a predicate for documents in which two keys of one object share a snake_case name.

        Returns None if the profile has no conflicting keys, so no collision is possible.
        """
        keys_by_name = defaultdict(list)
        for *parent, key in self.kinds_by_path():
            if key is not None:
                keys_by_name[tuple(parent), snake_case(key)].append(key)
        checks = [
            _has_multiple_keys(col(DOCUMENT), parent, keys)
            for (parent, _), keys in keys_by_name.items()
            if len(keys) > 1
        ]
        return coalesce(reduce(or_, checks), lit(False)) if checks else None


def build_document_tables(
    records_df: DataFrame, table: str, profile: DocumentProfile, schema: Schema
) -> dict[str, DataFrame]:
    """Build the root ``table`` and its child tables, keyed by name, from records with lineage IDs.

    Objects become columns such as ``owner__login``, and lists become tables such as
    ``repos__topics``, at any depth. Values that do not match the stored column type, and values
    whose keys collide within a record, are preserved as text in separate columns.
    All columns of ``records_df`` except the document pass through to the root table.
    """
    fields_by_list_path: dict[Path, dict[Path, set[str]]] = defaultdict(dict, {(): {}})
    for path, kinds in profile.kinds_by_path().items():
        list_path, keys = _split_at_last_list(path)
        fields_by_list_path[list_path][keys] = kinds

    dfs_by_table = defaultdict(list)
    for list_path, kinds_by_keys in fields_by_list_path.items():
        name = _table_name(table, list_path)
        exploded_df = _explode_list_path(records_df, list_path)
        passthrough = [column for column in exploded_df.columns if column != DOCUMENT]
        data_columns = _build_data_columns(
            kinds_by_keys, schema.types(name), {*passthrough, *LINEAGE_COLUMNS}
        )
        dfs_by_table[name].append(exploded_df.select(*passthrough, *data_columns))
    return {name: union_by_name(dfs) for name, dfs in dfs_by_table.items()}


def escape_column_name(column: str, reserved: Collection[str]) -> str:
    """Return a data column's physical name, appending ``$`` if the name is empty or reserved."""
    return column if column and column not in reserved else column + "$"


def _split_at_last_list(path: Path) -> tuple[Path, Path]:
    """Split a path into the prefix that identifies the table and the keys that identify the column."""
    split_index = max((i + 1 for i, key in enumerate(path) if key is None), default=0)
    return path[:split_index], path[split_index:]


def _column_name(keys: Path) -> str:
    return column_name(keys) if keys else ELEMENT_COLUMN


def _table_name(root: str, list_path: Path) -> str:
    if not list_path:
        return root
    parent, keys = _split_at_last_list(list_path[:-1])
    return _table_name(root, parent) + NESTING_SEPARATOR + _column_name(keys)


def _explode_list_path(records_df: DataFrame, list_path: Path) -> DataFrame:
    """Explode the lists at ``list_path``, using each element as the document of its row."""
    if not list_path:
        return records_df
    parent, keys = _split_at_last_list(list_path[:-1])
    values = elements(field(DOCUMENT, *keys))
    return explode_with_lineage(
        _explode_list_path(records_df, parent), values, repr(keys), DOCUMENT
    )


def _build_data_columns(
    kinds_by_keys: Mapping[Path, set[str]],
    types: Mapping[str, str],
    reserved: Collection[str],
) -> Iterator[Column]:
    paths_by_column = defaultdict(list)
    for keys, kinds in kinds_by_keys.items():
        if kinds - {NULL, *CONTAINER_KINDS}:
            paths_by_column[_column_name(keys)].append(keys)

    for column, paths in paths_by_column.items():
        # If keys collide within a record, prefer the one that exactly matches the column name.
        paths.sort(key=lambda keys: NESTING_SEPARATOR.join(keys) != _column_name(keys))
        parsed_fields = [
            _read_field(keys, kinds_by_keys[keys], types[column]) for keys in paths
        ]
        name = escape_column_name(column, reserved)
        yield coalesce(*[typed_value for typed_value, _ in parsed_fields]).alias(name)
        if fallbacks := [
            fallback for _, fallback in parsed_fields if fallback is not None
        ]:
            yield coalesce(*fallbacks).alias(name + TEXT_FALLBACK_MARKER)
        if len(paths) > 1:
            yield _colliding_values_json(paths).alias(name + COLLISION_MARKER)


def _to_dotted_path(keys: Path) -> str:
    return ".".join(key.replace("\\", "\\\\").replace(".", "\\.") for key in keys)


def _colliding_values_json(paths: Collection[Path]) -> Column:
    """Serialize the values at ``paths`` as JSON keyed by source path, if a record has more than one."""
    values_by_path = create_map(
        *(
            part
            for keys in paths
            for part in (lit(_to_dotted_path(keys)), field(DOCUMENT, *keys))
        )
    )
    non_null_values = map_filter(values_by_path, lambda _, value: value.isNotNull())
    return when(size(non_null_values) > 1, to_json(non_null_values))


def _read_field(
    keys: Path, kinds: set[str], data_type: str
) -> tuple[Column, Column | None]:
    """Return a field's typed value and text fallback, skipping type checks if all ``kinds`` match."""
    value = field(DOCUMENT, *keys)
    if kinds <= {NULL, *ACCEPTED_KINDS[data_type]}:
        return value.try_cast(SPARK_TYPES[data_type]), None
    typed_value = as_typed_value(value, data_type)
    # Objects and lists are not type mismatches: they get their own columns and tables.
    is_mismatch = typed_value.isNull() & ~is_object(value) & elements(value).isNull()
    return typed_value, when(is_mismatch, as_text(value))


def _has_multiple_keys(value: Column, path: Path, keys: Collection[str]) -> Column:
    """Check whether any object at ``path`` within ``value`` has more than one of ``keys``."""
    if None not in path:
        return (
            reduce(
                add, [field(value, *path, key).isNotNull().cast("int") for key in keys]
            )
            > 1
        )
    split_index = path.index(None)
    items = elements(field(value, *path[:split_index]))
    return exists(
        items, lambda item: _has_multiple_keys(item, path[split_index + 1 :], keys)
    )
