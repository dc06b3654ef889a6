"""Incremental ingestion: filter a delivery by cursor, normalise it and write it to the raw layer.

Each polling run becomes one load, but a backlog of runs needs no more Spark jobs than a single run.
Data and reports are written first, then cursors, then the audit records that commit the loads. Nothing
is visible to readers before the commit, so a job that fails at any point is safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    to_json,
)

from siltflow.functions.lineage import LOAD_ID, ROW_ID, RUN_NO, root_row_id
from siltflow.functions.naming import COLLISION_MARKER
from siltflow.functions.times import coerce_to_timestamp
from siltflow.functions.variants import SPARK_TYPES, field, as_typed_value
from siltflow.operators import cursors
from siltflow.operators.combine import salted_join, union_by_name
from siltflow.operators.nested import (
    conform_to_types,
    flatten,
    get_raw_types,
    split_nested_tables,
)
from siltflow.operators.normalize import DocumentProfile, build_document_tables
from siltflow.operators.records import DOCUMENT, with_columns_evaluated_once
from siltflow.operators.schema import Schema
from siltflow.plans.loads import (
    QUARANTINE,
    IngestReport,
    RunLoads,
    build_audit_entries,
    land,
    save_schemas,
    stored_schema,
)
from siltflow.plans.merge import merge_into_raw
from siltflow.plans.reports import log, report_problems
from siltflow.plans.resource import CURSORS, Resource, read_saved_cursors
from siltflow.session import materialize, materialize_with_metrics, run_concurrently
from siltflow.sources.deliveries import Delivery
from siltflow.storage.lake import Lake

BATCHES = "batches"
COLLISIONS = "collisions"
FAILED_FETCHES = "failed_fetches"


def ingest(
    lake: Lake, resource: Resource, delivery: Delivery, *, rewrite: bool = False
) -> IngestReport:
    """Write the new records in ``delivery`` and commit the loads. This operation is idempotent.

    New versions are appended as new files, and readers that need one row per key merge on read.
    With ``rewrite`` they are merged into the existing tables instead, which rewrites those in full.
    """
    report = write_loads(lake, resource, delivery, rewrite=rewrite)
    lake.record(report.loads)
    return report


def write_loads(
    lake: Lake, resource: Resource, delivery: Delivery, *, rewrite: bool = False
) -> IngestReport:
    """Run ``ingest`` without committing. The loads are invisible until passed to ``Lake.record``."""
    input_df = _with_batch_columns(delivery.records, resource)
    records = _with_key_and_time(input_df, resource)
    state = read_saved_cursors(lake, resource)
    (batches, n_batches, loads), current_schema, _ = run_concurrently(
        lake.spark,
        [
            partial(_get_pending_batches, lake, resource, records, state),
            partial(stored_schema, lake, resource.name),
            partial(_report_failed_fetches, lake, resource, delivery.failed_fetches),
        ],
    )
    if not loads.ids:
        log.info("raw: %s has no new batches", resource.name)
        return IngestReport()

    cursor = resource.cursor
    new_df = cursors.select_new_versions(
        records, batches, state, cursor, resource.prefer, n_batches=n_batches
    )
    new_df = materialize(
        loads.stamp(new_df).withColumn(
            ROW_ID, root_row_id(resource.name, cursor.version)
        )
    )
    normalize = _normalize_documents if DOCUMENT in new_df.columns else _normalize_typed
    tables, schemas = normalize(
        new_df.drop(cursors.CURSOR_AFTER), resource, loads, current_schema
    )

    control_writes: list[Callable[[], object]] = [
        partial(lake.control(resource.name, BATCHES).append, loads.stamp(batches)),
        partial(save_schemas, lake, resource.name, current_schema, schemas),
        partial(_report_collisions, lake, resource, tables),
    ]
    if resource.on_unusable == "quarantine":
        control_writes.append(
            partial(
                _quarantine_invalid_records,
                lake,
                resource,
                input_df,
                loads.stamp(batches),
            )
        )
    if rewrite:
        steps = merge_into_raw(lake, resource, tables, loads.last_id)
        run_concurrently(lake.spark, control_writes)
    else:
        raw_writes = [partial(land, lake, loads, *table) for table in tables.items()]
        steps = run_concurrently(lake.spark, [*raw_writes, *control_writes])[
            : len(raw_writes)
        ]

    boundary_df = new_df.filter(col(cursor.column) == col(cursors.CURSOR_AFTER))
    lake.control(resource.name, CURSORS).append(
        cursors.state_from_records(boundary_df, cursor, LOAD_ID)
    )
    return IngestReport(build_audit_entries(resource.name, schemas), tuple(steps))


def read_batch_reports(lake: Lake, resource: Resource) -> DataFrame:
    """Return the counts and cursors of each batch accepted or rejected by a completed load."""
    schema = f"""
        {resource.cursor.source} string, {RUN_NO} int, status string, records bigint,
        unusable_records bigint, fingerprint bigint, {cursors.CURSOR_BEFORE} timestamp,
        {cursors.CURSOR_AFTER} timestamp, {LOAD_ID} string"""
    return lake.visible(lake.control(resource.name, BATCHES), schema)


def _with_batch_columns(records: DataFrame, resource: Resource) -> DataFrame:
    """Flatten ``records`` and set the source and run columns, using defaults if they are missing."""
    records = flatten(records)
    source = resource.cursor.source
    source_value = (
        col(source).cast("string") if source in records.columns else lit(None)
    )
    run_no = col(RUN_NO).cast("int") if RUN_NO in records.columns else lit(1)
    return records.withColumns(
        {source: coalesce(source_value, lit(resource.name)), RUN_NO: run_no}
    )


def _with_key_and_time(records: DataFrame, resource: Resource) -> DataFrame:
    """Return ``records`` with typed key and timestamp columns, null where the value is missing."""
    cursor = resource.cursor
    types = resource.declared_types
    if DOCUMENT in records.columns:
        # Extract in a separate projection, or every branch of the type check would repeat the lookup.
        extracted = {
            c: field(DOCUMENT, *resource.json_path(c).split("."))
            for c in (*cursor.key, cursor.column)
        }
        records = records.withColumns(extracted)
        columns = {c: as_typed_value(c, types[c]) for c in extracted}
    else:
        columns = {c: col(c).try_cast(SPARK_TYPES[types[c]]) for c in cursor.key}
        columns[cursor.column] = coerce_to_timestamp(
            cursor.column, records.schema[cursor.column].dataType
        )
    return with_columns_evaluated_once(records, columns)


def _get_pending_batches(
    lake: Lake, resource: Resource, records: DataFrame, state: DataFrame
) -> tuple[DataFrame, int, RunLoads]:
    """Return the batches no completed load has processed (with cursors), their count and new loads."""
    cursor = resource.cursor
    reject_unusable = resource.on_unusable == "reject_batch"
    summary_df = cursors.summarize_batches(
        records, cursor, reject_unusable=reject_unusable
    )
    join_keys = [cursor.source, RUN_NO, "fingerprint"]
    pending_df = summary_df.join(
        read_batch_reports(lake, resource), join_keys, "left_anti"
    )
    batches, metrics = materialize_with_metrics(
        cursors.with_cursor_ranges(pending_df, state, cursor),
        runs=collect_set(RUN_NO),
        rejected=count_if(col("status") == cursors.REJECTED),
    )
    if metrics["rejected"]:
        report_path = lake.control(resource.name, BATCHES).path
        log.warning(
            "%d batches rejected for records without key or time, see %s",
            metrics["rejected"],
            report_path,
        )
    return batches, metrics["rows"], RunLoads.of(metrics["runs"])


def _normalize_documents(
    new: DataFrame, resource: Resource, loads: RunLoads, stored: Schema
) -> tuple[dict[str, DataFrame], dict[str, Schema]]:
    # The documents already contain the key and timestamp.
    records = new.drop(*resource.key, resource.cursor.column)
    profile = DocumentProfile.of(records)
    types = profile.column_types(
        resource.name, resource.declared_types, resource.misfit_tolerance
    )
    schemas = loads.schemas(stored, types)
    return (
        build_document_tables(records, resource.name, profile, schemas[loads.last_id]),
        schemas,
    )


def _normalize_typed(
    new: DataFrame, resource: Resource, loads: RunLoads, stored: Schema
) -> tuple[dict[str, DataFrame], dict[str, Schema]]:
    tables = split_nested_tables(new, resource.name)
    declared_types = {
        (resource.name, column): t for column, t in resource.declared_types.items()
    }
    types = {
        (name, column): declared_types.get((name, column), data_type)
        for name, df in tables.items()
        for column, data_type in get_raw_types(df).items()
    }
    schemas = loads.schemas(stored, {min(loads.ids): types})
    schema = schemas[loads.last_id]
    return {
        name: conform_to_types(df, schema.types(name)) for name, df in tables.items()
    }, schemas


def _report_failed_fetches(
    lake: Lake, resource: Resource, failed: DataFrame | None
) -> None:
    if failed is None:
        return
    table = lake.control(resource.name, FAILED_FETCHES)
    if table.exists():
        failed = failed.subtract(table.read(failed.schema))
        if failed.isEmpty():
            return
    report_problems(table, failed, "fetches failed")


def _report_collisions(
    lake: Lake, resource: Resource, tables: dict[str, DataFrame]
) -> None:
    """Report, per load and column, the number of rows in which several keys map to that column."""
    collision_dfs = [
        df.filter(col(column).isNotNull()).select(
            lit(name).alias("table_name"),
            lit(column.removesuffix(COLLISION_MARKER)).alias("column_name"),
            LOAD_ID,
        )
        for name, df in tables.items()
        for column in df.columns
        if column.endswith(COLLISION_MARKER)
    ]
    if collision_dfs:
        counts = (
            union_by_name(collision_dfs)
            .groupBy(*collision_dfs[0].columns)
            .agg(count("*").alias("row_count"))
        )
        report_problems(
            lake.control(resource.name, COLLISIONS),
            counts,
            "loaded columns have colliding keys",
        )


def _quarantine_invalid_records(
    lake: Lake, resource: Resource, input_df: DataFrame, batches: DataFrame
) -> None:
    """Quarantine the invalid records of ``batches`` as JSON strings with their original values."""
    cursor = resource.cursor
    batch_keys = [resource.cursor.source, RUN_NO]
    invalid_df = (
        _with_key_and_time(input_df.withColumn("_original", struct("*")), resource)
        .filter(~cursor.is_usable())
        .select(
            *batch_keys,
            cursor.fault().alias("reason"),
            to_json("_original").alias("record"),
        )
    )
    quarantine_df = salted_join(
        invalid_df,
        batches.select(*batch_keys, LOAD_ID),
        batch_keys,
        spread_by=["record"],
    )
    report_problems(
        lake.control(resource.name, QUARANTINE), quarantine_df, "records quarantined"
    )
