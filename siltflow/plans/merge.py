"""Merge and upsert jobs that deduplicate stored tables to one row per key."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from siltflow.operators.combine import union_by_name
from siltflow.operators.nested import select_descendants
from siltflow.operators.versions import (
    ACTION,
    latest_by_key,
    upsert_by_key,
    select_winning_changes,
)
from siltflow.plans.reports import WRITTEN, Step, report_problems, step
from siltflow.plans.resource import Resource, read_raw
from siltflow.session import run_concurrently
from siltflow.storage.lake import Lake, Load, generate_load_ids
from siltflow.storage.table import Table

# Metadata column holding the ID of the upsert that wrote the row and the action it applied.
_UPSERT = "_upsert"


def merge_into_raw(
    lake: Lake, resource: Resource, tables: Mapping[str, DataFrame], load_id: str
) -> list[Step]:
    """Rewrite a resource's raw tables with ``tables`` merged in, keeping each record's latest version.

    Child rows are kept only with their root row, and rows from incomplete loads are dropped. All
    rewritten tables become visible to readers atomically when ``load_id`` is committed.
    """
    merged = {}
    for name in dict.fromkeys(
        [resource.name, *lake.child_tables(resource.name), *tables]
    ):
        dfs = [df for df in (read_raw(lake, name), tables.get(name)) if df is not None]
        if dfs:
            merged[name] = union_by_name(dfs)

    root_df = resource.current(merged.pop(resource.name))
    write_results = {
        resource.name: lake.raw(resource.name).replace(root_df, with_load=load_id)
    }
    children = select_descendants(
        resource.name, write_results[resource.name].read(), merged
    )
    writes = [
        partial(lake.raw(n).replace, df, with_load=load_id)
        for n, df in children.items()
    ]
    write_results |= zip(children, run_concurrently(lake.spark, writes), strict=True)
    return [
        step("raw", name, WRITTEN, result.row_count)
        for name, result in write_results.items()
    ]


def merge_raw(
    lake: Lake, resource: Resource, tables: Mapping[str, DataFrame]
) -> list[Step]:
    """Run ``merge_into_raw`` as a new load and commit it."""
    (load_id,) = generate_load_ids(1)
    steps = merge_into_raw(lake, resource, tables, load_id)
    lake.record([Load(load_id, resource.name)])
    return steps


def upsert(
    table: Table, resource: Resource, changes: DataFrame, reject_table: Table
) -> DataFrame:
    """Upsert flat ``changes`` into any ``table`` with one row per key, without cursor state or auditing.

    A change is applied if it is at least as recent as the existing row. Changes missing a key or
    timestamp go to ``reject_table``. Returns the key and ``action`` of the applied changes. Only those
    are appended, and existing files are not modified: ``read_upserted`` merges them on read, and
    ``compact_upserts`` rewrites the table with them merged in.
    """
    cursor = resource.cursor
    target_df = read_upserted(table, resource) if table.exists() else changes.limit(0)
    latest_df = resource.current(changes.filter(cursor.is_usable()))
    upserts_df = select_winning_changes(
        target_df, latest_df, resource.key, [cursor.column]
    )
    upsert_metadata = struct(lit(generate_load_ids(1)[0]).alias("id"), ACTION)

    invalid_df = changes.filter(~cursor.is_usable()).withColumn(
        "reason", cursor.fault()
    )
    write_result, _ = run_concurrently(
        table.spark,
        [
            partial(
                table.append,
                upserts_df.withColumn(_UPSERT, upsert_metadata).drop(ACTION),
            ),
            partial(
                report_problems,
                reject_table,
                invalid_df,
                "changes lack a key or a time",
            ),
        ],
    )
    return write_result.read().select(*resource.key, f"{_UPSERT}.{ACTION}")


def read_upserted(table: Table, resource: Resource) -> DataFrame:
    """Read the current rows of a table maintained by ``upsert``. Base rows are only filtered by key."""
    df = table.read()
    if _UPSERT not in df.columns:
        return df
    changes = latest_by_key(
        table.read_appended(df.schema).dropna(subset=_UPSERT), resource.key, [_UPSERT]
    )
    return upsert_by_key(df.filter(col(_UPSERT).isNull()), changes, resource.key).drop(
        _UPSERT
    )


def compact_upserts(table: Table, resource: Resource) -> None:
    """Rewrite a table maintained by ``upsert`` so that it contains only its current rows."""
    if table.exists():
        table.replace(read_upserted(table, resource))
