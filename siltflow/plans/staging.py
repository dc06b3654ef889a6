"""Staging layer jobs: full rebuild of a staging table, or incremental refresh from new loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, desc_nulls_last, lit, when

from siltflow.functions.lineage import LOAD_ID, PARENT_ID
from siltflow.operators.audit import completed_loads
from siltflow.operators.combine import broadcast_if_few_rows, union_by_name
from siltflow.operators.lookback import Lookback
from siltflow.operators.nested import with_child_count
from siltflow.operators.staging import (
    StagingModel,
    sort_by_time_desc,
    apply_staging_model,
)
from siltflow.operators.versions import ACTION, rank_key, ranked_column
from siltflow.plans.reports import WRITTEN, Step, log_skipped_step, step
from siltflow.plans.resource import Resource
from siltflow.session import materialize_with_metrics, create_small_dataframe
from siltflow.storage.lake import AUDIT_SCHEMA, Lake

_APPLIED_LOADS = "staged_loads"
_VERSION_INDEX = "staged_versions"
_LOAD_IDS_SCHEMA = f"{LOAD_ID} string"


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh. ``changes`` holds each changed key's ``action`` and new column values."""

    step: Step
    changes: DataFrame


class StagingRowCounter:
    """Tracks each staging table's total row count and its count within ``window`` for one run.

    Rebuilt tables are counted with an ``Observation`` during the write, which saves the marts a scan.
    """

    def __init__(self, window: Lookback) -> None:
        self.window = window
        self._watched: dict[StagingModel, Observation] = {}

    def watch(self, model: StagingModel, df: DataFrame) -> DataFrame:
        """Attach count metrics to ``df``. The caller must write the result as ``model``'s full table."""
        observation = self._watched[model] = Observation()
        return df.observe(observation, *self._aggregates(model, df))

    def counts(self, model: StagingModel, staged_df: DataFrame) -> tuple[int, int]:
        """Return the total and in-window row counts, scanning ``staged_df`` only if it was not observed."""
        observation = self._watched.get(model)
        metrics = (
            observation.get
            if observation
            else staged_df.agg(*self._aggregates(model, staged_df)).first()
        )
        return metrics["rows"], metrics["recent"]

    def _aggregates(self, model: StagingModel, df: DataFrame) -> tuple[Column, Column]:
        is_recent = self.window.covers(df, model.time_column)
        return count("*").alias("rows"), count_if(is_recent).alias("recent")


def run_staging(
    lake: Lake,
    model: StagingModel,
    raw_df: DataFrame | None,
    *,
    merge: Resource | None = None,
    tally: StagingRowCounter | None = None,
) -> Step:
    """Rebuild a staging table from ``raw_df``, or skip it if there are no raw files.

    With ``merge``, only the latest version of each of that resource's records is staged. Rows are
    sorted by time descending, so that a lookback reads a few files and skips the rest using file
    statistics. If a value cannot be cast to its type, the job fails and the existing table is kept.
    """
    if raw_df is None:
        return log_skipped_step("staging", model.name, "there are no raw files")
    applied_table = lake.control(model.name, _APPLIED_LOADS)
    if applied_table.exists():
        # Force a full refresh next time, since it cannot know which loads this rebuild included.
        applied_table.replace(create_small_dataframe(lake.spark, [], _LOAD_IDS_SCHEMA))
    if merge:
        raw_df = merge.current(raw_df, model.raw_columns(raw_df))
    staged_df = apply_staging_model(
        sort_by_time_desc(_with_list_sizes(lake, model, raw_df), model), model
    )
    write_result = lake.staging(model.name).replace(
        tally.watch(model, staged_df) if tally else staged_df
    )
    return step("staging", model.name, WRITTEN, write_result.row_count)


def refresh_staging(
    lake: Lake,
    model: StagingModel,
    resource: Resource,
    raw_df: DataFrame | None = None,
    audit_df: DataFrame | None = None,
) -> RefreshResult:
    """Apply newly completed loads to a merged staging table, reading only their raw rows.

    ``raw_df`` and ``audit_df`` default to the lake's tables. Each changed key is reported as an
    ``insert``, ``update`` or ``delete``. The resulting table has the same rows, in the same order,
    as a full rebuild would produce.

    A separate index stores the rank of each key's current version, including versions that staging
    filters out, so a late-arriving older version cannot restore a dropped record. The table, index
    and applied loads are written in that order; a rerun recovers from a failure at any point.
    """
    staging_table = lake.staging(model.name)
    raw_table = lake.raw(resource.name)
    index_table = lake.control(model.name, _VERSION_INDEX)
    applied_table = lake.control(model.name, _APPLIED_LOADS)
    # A single audit snapshot determines both which loads are read and which are marked as applied.
    completed_df = completed_loads(
        lake.audit.read(AUDIT_SCHEMA) if audit_df is None else audit_df
    )
    applied_df = applied_table.read(_LOAD_IDS_SCHEMA)
    pending_ids = sorted(
        row[LOAD_ID]
        for row in completed_df.select(LOAD_ID).subtract(applied_df).collect()
    )
    if not pending_ids or (raw_df is None and not raw_table.exists()):
        empty_df = create_small_dataframe(
            lake.spark, [], f"{model.schema}, {ACTION} string"
        )
        return RefreshResult(
            log_skipped_step("staging", model.name, "there are no new loads"), empty_df
        )

    # A literal IN filter is pushed down to the scan and skips other loads' files; a join would not.
    raw_df = (
        raw_table.read(loads=pending_ids)
        if raw_df is None
        else raw_df.filter(col(LOAD_ID).isin(pending_ids))
    )
    key = list(resource.key)
    order_by = resource.version_order(raw_df)
    latest_df = _with_list_sizes(
        lake, model, resource.current(raw_df, model.raw_columns(raw_df)), pending_ids
    )
    latest_df = latest_df.withColumn("_is_staged", model.keeps(latest_df))
    index_columns = [*key, *map(ranked_column, order_by), "_is_staged"]
    existing_df = staging_table.read(model.schema)
    index_df = index_table.read(latest_df.select(*index_columns).schema)
    is_full_refresh = applied_df.isEmpty()
    if is_full_refresh:
        existing_df = existing_df.limit(0)
        index_df = index_df.limit(0)

    previous_df = index_df.select(
        *key, rank_key(order_by).alias("_rank"), col("_is_staged").alias("_was_staged")
    )
    is_newer = col("_rank").isNull() | (rank_key(order_by) > col("_rank"))
    newer_df, metrics = materialize_with_metrics(
        latest_df.join(previous_df, key, "left").filter(is_newer)
    )
    changed_keys = broadcast_if_few_rows(newer_df.select(*key), metrics["rows"])
    action = when(col("_was_staged"), "update").otherwise("insert").alias(ACTION)
    upserts_df = apply_staging_model(newer_df, model, action)

    if metrics["rows"] or is_full_refresh:
        unchanged_df = existing_df.join(
            changed_keys.toDF(*model.key), list(model.key), "left_anti"
        )
        merged_df = union_by_name([upserts_df.drop(ACTION), unchanged_df])
        write_result = staging_table.replace(
            merged_df.orderBy(desc_nulls_last(model.time_column), *model.key)
        )
        index_table.replace(
            union_by_name(
                [
                    newer_df.select(*index_columns),
                    index_df.join(changed_keys, key, "left_anti"),
                ]
            )
        )
        refresh_step = step("staging", model.name, WRITTEN, write_result.row_count)
    else:
        refresh_step = log_skipped_step(
            "staging", model.name, "the new loads change nothing"
        )
    applied_table.append(
        create_small_dataframe(
            lake.spark, [{LOAD_ID: load} for load in pending_ids], _LOAD_IDS_SCHEMA
        ).coalesce(1)
    )

    deletes_df = newer_df.filter("_was_staged AND NOT _is_staged").select(
        *key, lit("delete")
    )
    changes = union_by_name([upserts_df, deletes_df.toDF(*model.key, ACTION)])
    return RefreshResult(refresh_step, changes)


def _with_list_sizes(
    lake: Lake,
    model: StagingModel,
    raw_df: DataFrame,
    load_ids: list[str] | None = None,
) -> DataFrame:
    for column in model.columns:
        if column.rows_in:
            child_df = lake.raw(column.rows_in).read(
                f"{PARENT_ID} string", loads=load_ids
            )
            raw_df = with_child_count(raw_df, child_df, column.raw_name)
    return raw_df
