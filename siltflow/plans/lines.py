"""Ingestion of JSON Lines files with an unknown, drifting schema. Uses no cursor or merge by key."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from siltflow.functions.lineage import LOAD_ID, ROW_ID, RUN_NO, root_row_id
from siltflow.operators.census import subtract_profile, profile_fields
from siltflow.operators.combine import broadcast_if_small, salted_join, union_by_name
from siltflow.operators.nested import LINEAGE_COLUMNS
from siltflow.operators.normalize import (
    DocumentProfile,
    build_document_tables,
    escape_column_name,
)
from siltflow.operators.quality import count_populated_values
from siltflow.operators.records import (
    DOCUMENT,
    NOT_AN_OBJECT,
    get_document_field,
    with_document,
)
from siltflow.operators.schema import TYPE_MISMATCH_TOLERANCE
from siltflow.plans.loads import (
    QUARANTINE,
    IngestReport,
    RunLoads,
    build_audit_entries,
    land,
    save_schemas,
    stored_schema,
)
from siltflow.plans.reports import log, report_problems
from siltflow.session import materialize, run_concurrently, create_small_dataframe
from siltflow.sources.files import FILE, read_json_lines
from siltflow.storage.lake import Lake

FILES = "files"

# Lower than usual, because a list of paths is many times larger in memory than on disk.
_MAX_BROADCAST_BYTES = 1024 * 1024


def ingest_json_folder(
    lake: Lake,
    name: str,
    folder: str,
    key: str = "id",
    misfit_tolerance: float = TYPE_MISMATCH_TOLERANCE,
) -> IngestReport:
    """Ingest the JSON Lines files in ``folder``, reading only new files. See ``ingest_lines``."""
    ingested_files = (
        _get_ingested_files(lake, name) if lake.control(name, FILES).exists() else None
    )
    return _write_raw_tables(
        lake,
        name,
        read_json_lines(lake.spark, folder, skip=ingested_files),
        key,
        misfit_tolerance,
    )


def ingest_lines(
    lake: Lake,
    name: str,
    lines: DataFrame,
    key: str = "id",
    misfit_tolerance: float = TYPE_MISMATCH_TOLERANCE,
) -> IngestReport:
    """Ingest ``lines`` into the raw table ``name`` and its child tables, one load per run.

    ``lines`` has the columns ``run_no``, ``_file`` and ``body``. Files already read by a completed
    load are skipped. A line is quarantined with a reason if it is not a JSON object, has no integer
    ``key``, or has two keys in one object that map to the same column.
    See ``Resource`` for ``misfit_tolerance``.
    """
    ingested_files = broadcast_if_small(
        _get_ingested_files(lake, name).select(FILE), _MAX_BROADCAST_BYTES
    )
    new_lines = salted_join(
        lines, ingested_files, [FILE], spread_by=["body"], how="left_anti"
    )
    return _write_raw_tables(lake, name, new_lines, key, misfit_tolerance)


def _write_raw_tables(
    lake: Lake, name: str, lines: DataFrame, key: str, tolerance: float
) -> IngestReport:
    # Duplicate lines are separate records. The checkpoint keeps their generated IDs stable.
    parsed_df = materialize(
        with_document(lines).withColumn("_line", monotonically_increasing_id())
    )
    loads = RunLoads.of(
        row[RUN_NO] for row in parsed_df.select(RUN_NO).distinct().collect()
    )
    if not loads.ids:
        log.info("raw: %s has no new files", name)
        return IngestReport()

    parsed_df = loads.stamp(parsed_df)
    reason, profile = _validate_and_profile(parsed_df, key)
    current_schema = stored_schema(lake, name)
    schemas = loads.schemas(
        current_schema, profile.column_types(name, tolerance=tolerance)
    )
    row_id = root_row_id(name, ["_line"]).alias(ROW_ID)
    valid_df = parsed_df.filter(reason.isNull()).select(
        RUN_NO, LOAD_ID, row_id, DOCUMENT
    )
    tables = build_document_tables(valid_df, name, profile, schemas[loads.last_id])
    invalid_df = parsed_df.select(
        *lines.columns, LOAD_ID, reason.alias("reason")
    ).dropna(subset="reason")

    results = run_concurrently(
        lake.spark,
        [
            *(partial(land, lake, loads, *table) for table in tables.items()),
            partial(
                report_problems,
                lake.control(name, QUARANTINE),
                invalid_df,
                "lines quarantined",
            ),
            partial(
                lake.control(name, FILES).append,
                parsed_df.select(FILE, RUN_NO, LOAD_ID).distinct(),
            ),
            partial(save_schemas, lake, name, current_schema, schemas),
        ],
    )
    report = IngestReport(
        build_audit_entries(name, schemas), tuple(results[: len(tables)])
    )
    lake.record(report.loads)
    return report


def _validate_and_profile(
    parsed_df: DataFrame, key: str
) -> tuple[Column, DocumentProfile]:
    """Return a rejection reason column (null for valid lines) and the profile of the valid lines."""
    reason = when(col(DOCUMENT).isNull(), NOT_AN_OBJECT).when(
        get_document_field(key, "bigint").isNull(), f"no_integer_{key}"
    )
    candidates_df = parsed_df.filter(reason.isNull())
    field_stats = profile_fields(candidates_df, [RUN_NO])
    profile = DocumentProfile.of_census(field_stats)
    has_collision = profile.key_collision()
    if has_collision is None:
        return reason, profile
    valid_stats = subtract_profile(
        field_stats,
        profile_fields(candidates_df.filter(has_collision), [RUN_NO]),
        [RUN_NO],
    )
    return reason.when(has_collision, "key_collision"), DocumentProfile.of_census(
        valid_stats
    )


def profile_column_completeness(
    lake: Lake, name: str, *, children: bool = True
) -> DataFrame:
    """Count populated values per ``table_name``, load and data column written by ``ingest_lines``."""
    schema = stored_schema(lake, name)
    report_schema = f"table_name string, {LOAD_ID} string, column_name string, row_count bigint, filled bigint"
    reports = [create_small_dataframe(lake.spark, [], report_schema)]
    for table in [name, *(lake.child_tables(name) if children else ())]:
        if columns := schema.types(table):
            escaped_names = {
                column: escape_column_name(column, LINEAGE_COLUMNS)
                for column in columns
            }
            counts = count_populated_values(
                lake.raw(table).read(), escaped_names, [LOAD_ID]
            )
            reports.append(counts.withColumn("table_name", lit(table)))
    completed_runs = _get_ingested_files(lake, name).select(LOAD_ID, RUN_NO).distinct()
    return union_by_name(reports).join(completed_runs, LOAD_ID)


def _get_ingested_files(lake: Lake, name: str) -> DataFrame:
    return lake.visible(
        lake.control(name, FILES), f"{FILE} string, {RUN_NO} int, {LOAD_ID} string"
    )
