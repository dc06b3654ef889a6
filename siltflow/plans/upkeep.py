"""Periodic compaction and repair jobs. Run them only while the resource is not being ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from siltflow.functions.lineage import LOAD_ID
from siltflow.operators.cursors import get_latest_state, state_from_records
from siltflow.plans.ingest import BATCHES, read_batch_reports
from siltflow.plans.merge import merge_raw
from siltflow.plans.reports import Step, log_skipped_step
from siltflow.plans.resource import CURSORS, Resource, read_saved_cursors
from siltflow.storage.lake import Lake, Load, generate_load_ids
from siltflow.storage.table import Table


def compact_raw_tables(lake: Lake, resource: Resource) -> list[Step]:
    """Drop superseded versions, incomplete loads and their child rows from a resource's raw tables."""
    if not lake.raw(resource.name).exists():
        return [log_skipped_step("raw", resource.name, "it has no files")]
    return merge_raw(lake, resource, {})


def compact_small_files(table: Table) -> None:
    """Compact a table's small files by rewriting it with rebalanced partitions."""
    if table.exists():
        table.replace(table.read().hint("rebalance"))


def compact_control_tables(lake: Lake, resource: Resource) -> None:
    """Compact the cursors, batch reports and audit trail, which accumulate files with every ingestion."""
    _replace_state(
        lake,
        resource,
        read_saved_cursors(lake, resource),
        read_batch_reports(lake, resource),
    )
    lake.audit.merge_appends()


def rebuild_cursors(lake: Lake, resource: Resource, ingested_df: DataFrame) -> None:
    """Rebuild lost or corrupted cursor state from ``ingested_df``.

    Batch fingerprints are cleared, so replaying earlier batches ingests records a cursor had skipped.
    """
    cursor = resource.cursor
    state = state_from_records(ingested_df.dropna(subset=list(cursor.version)), cursor)
    batches = read_batch_reports(lake, resource).withColumn(
        "fingerprint", lit(None).cast("bigint")
    )
    _replace_state(lake, resource, state, batches)


def _replace_state(
    lake: Lake, resource: Resource, state: DataFrame, batches: DataFrame
) -> None:
    (load_id,) = generate_load_ids(1)
    cursors = get_latest_state(state, resource.cursor).withColumn(LOAD_ID, lit(load_id))
    lake.control(resource.name, CURSORS).replace(cursors, with_load=load_id)
    lake.control(resource.name, BATCHES).replace(
        batches.hint("rebalance"), with_load=load_id
    )
    lake.record([Load(load_id, resource.name)])
