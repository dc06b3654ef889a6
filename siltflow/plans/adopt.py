"""Import raw tables and cursors from another loader so that ingestion can resume from them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from siltflow.functions.lineage import LOAD_ID
from siltflow.operators.audit import STATUS_COMPLETED
from siltflow.operators.nested import conform_to_types, get_raw_types
from siltflow.operators.schema import Schema
from siltflow.plans.loads import build_audit_entries, save_schemas
from siltflow.plans.resource import CURSORS, Resource
from siltflow.session import run_concurrently
from siltflow.storage.lake import Lake, generate_load_ids


def import_raw_tables(
    lake: Lake,
    resource: Resource,
    tables: Mapping[str, DataFrame],
    *,
    audit: DataFrame | None = None,
    state: DataFrame | None = None,
) -> None:
    """Import a resource's flat raw ``tables`` and cursor ``state`` into a lake that does not yet have it.

    Existing load IDs are preserved, and ``audit`` identifies the completed loads. If it is omitted,
    all loads are treated as completed. Tables without load IDs are assigned this job's load ID.
    """
    (load_id,) = generate_load_ids(1)

    def ensure_load_id(df: DataFrame) -> DataFrame:
        return df if LOAD_ID in df.columns else df.withColumn(LOAD_ID, lit(load_id))

    types = {
        (name, c): t
        for name, df in tables.items()
        for c, t in get_raw_types(df).items()
    }
    schema = Schema().evolve(None, types)
    writes = [
        partial(
            lake.raw(name).replace,
            ensure_load_id(conform_to_types(df, schema.types(name))),
        )
        for name, df in tables.items()
    ]
    writes.append(
        partial(save_schemas, lake, resource.name, Schema(), {load_id: schema})
    )
    if state is not None:
        writes.append(
            partial(lake.control(resource.name, CURSORS).replace, ensure_load_id(state))
        )
    run_concurrently(lake.spark, writes)

    if audit is None and resource.name in tables:
        audit = _build_completed_audit(
            ensure_load_id(tables[resource.name]), resource.name
        )
    lake.record(build_audit_entries(resource.name, {load_id: schema}), history=audit)


def _build_completed_audit(df: DataFrame, resource_name: str) -> DataFrame:
    return df.select(
        col(LOAD_ID).alias("load_id"),
        lit(resource_name).alias("schema_name"),
        lit(STATUS_COMPLETED).alias("status"),
        current_timestamp().alias("inserted_at"),
    ).distinct()
