"""Streaming ingestion and staging. Each micro-batch uses the same code path as a batch run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from siltflow.operators.staging import REASON, StagingModel, stage_json
from siltflow.plans.ingest import ingest
from siltflow.plans.lines import FILES, ingest_lines
from siltflow.plans.loads import QUARANTINE
from siltflow.plans.resource import Resource
from siltflow.plans.upkeep import compact_control_tables, compact_small_files
from siltflow.session import materialize, run_concurrently
from siltflow.sources.deliveries import Delivery
from siltflow.sources.files import with_source_file
from siltflow.storage.lake import Lake
from siltflow.streaming.runner import (
    batch_load_id,
    is_maintenance_due,
    start_foreach_batch,
)


def start_ingest(
    records: DataFrame,
    lake: Lake,
    resource: Resource,
    *,
    every: str | None = None,
    fold_every: int = 50,
) -> StreamingQuery:
    """Ingest records incrementally by cursor. Runs must arrive in order, with each source's batch complete.

    A replayed micro-batch is a no-op because its batches are already recorded. A watermark cannot
    replace the cursors: it is global across sources, and it drops late rows instead of rejecting them.
    Control tables are compacted every ``fold_every`` batches to keep the per-batch cost stable.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_maintenance_due(batch_id, fold_every):
            compact_control_tables(lake, resource)
        ingest(lake, resource, Delivery(batch_df))

    return start_foreach_batch(records, lake, resource.name, ingest_batch, every=every)


def start_line_ingest(
    lines: DataFrame,
    lake: Lake,
    name: str,
    *,
    every: str | None = None,
    fold_every: int = 50,
) -> StreamingQuery:
    """Ingest a file stream of ``run_no`` and JSON ``body``, evolving table schemas as fields appear.

    The stream reads the JSON as plain text, so a new field does not require a restart.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_maintenance_due(batch_id, fold_every):
            compact_small_files(lake.control(name, FILES))
            lake.audit.merge_appends()
        ingest_lines(lake, name, batch_df)

    return start_foreach_batch(
        with_source_file(lines), lake, name, ingest_batch, every=every
    )


def start_json_staging(
    lines: DataFrame,
    lake: Lake,
    model: StagingModel,
    *,
    keep: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Parse each JSON ``body`` into a staging table, quarantining rejected rows with a reason."""
    owner = f"staged_{model.name}"
    is_rejected = col(REASON).isNotNull()
    parsed_df = stage_json(lines, model, [*keep, "body"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = materialize(batch_df.withColumn("body", when(is_rejected, col("body"))))
        valid_df = df.filter(~is_rejected).drop("body", REASON)
        rejected_df = df.filter(is_rejected).select(*keep, "body", REASON)
        writes = [
            (lake.staging(model.name), valid_df),
            (lake.control(owner, QUARANTINE), rejected_df),
        ]
        run_concurrently(
            lake.spark,
            [
                partial(table.write_load, output_df, batch_load_id(batch_id))
                for table, output_df in writes
            ],
        )

    return start_foreach_batch(parsed_df, lake, owner, write_batch, every=every)
