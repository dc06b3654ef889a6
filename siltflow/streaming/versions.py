"""Streaming jobs for keyed record versions that may be out of order, late or duplicated.

No watermark is used, because late versions must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from siltflow.functions.lineage import JSON_TIMESTAMP_OPTIONS, LOAD_ID
from siltflow.operators.totals import ROW_COUNT, Totals, to_weighted_changes
from siltflow.operators.versions import (
    get_applicable_rank_terms,
    latest_by_key,
    sortable_rank_key,
)
from siltflow.plans.loads import QUARANTINE
from siltflow.plans.reports import log
from siltflow.plans.resource import Resource
from siltflow.session import run_concurrently
from siltflow.storage.lake import Lake
from siltflow.storage.table import Table
from siltflow.streaming import state
from siltflow.streaming.runner import (
    batch_load_id,
    is_maintenance_due,
    start_foreach_batch,
)

# Pickle the state functions by value so this library need not be installed on the executors.
cloudpickle.register_pickle_by_value(state)

# A version's contribution to an incremental mart: a struct of grouping keys and measures, or null if none.
CONTRIBUTION = "contribution"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per ``key``: the highest-ranked by ``order``.

    A micro-batch writes only its own latest rows, so its cost does not grow with the table. Readers
    merge the batches, and the table is compacted every ``fold_every`` batches.
    """

    table: Table
    key: Sequence[str]
    order: Sequence[str]
    fold_every: int = 50

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's latest row for each key."""
        if is_maintenance_due(batch_id, self.fold_every) and self.table.exists():
            previous_df = self.table.read().where(
                col(LOAD_ID) < batch_load_id(batch_id)
            )
            self.table.replace(self._best(previous_df))
        self.table.write_load(self._best(df), batch_load_id(batch_id))

    def read(self, schema: str | StructType | None = None) -> DataFrame:
        """Return the current row for each key."""
        return self._best(self.table.read(schema)).drop(LOAD_ID)

    def _best(self, df: DataFrame) -> DataFrame:
        return latest_by_key(df, self.key, get_applicable_rank_terms(self.order, df))


def start_deduplication(
    versions: DataFrame,
    lake: Lake,
    name: str,
    key: Sequence[str],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate by ``key``, appending the first occurrence to the raw table ``name``.

    The state store holds only keys, and each task deduplicates locally before the shuffle.
    """
    locally_deduped_df = versions.mapInArrow(
        partial(state.one_per_key, list(key)), versions.schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.raw(name).write_load(batch_df, batch_load_id(batch_id))

    return start_foreach_batch(
        locally_deduped_df.dropDuplicates(list(key)),
        lake,
        name,
        write_batch,
        every=every,
    )


def current_records_table(lake: Lake, resource: Resource) -> KeyedTable:
    """Return the table maintained by ``start_upsert``."""
    order = (resource.cursor.column, *resource.precedence)
    return KeyedTable(lake.raw(f"current_{resource.name}"), resource.key, order)


def start_upsert(
    records: DataFrame, lake: Lake, resource: Resource, *, every: str | None = None
) -> StreamingQuery:
    """Upsert records into ``current_records_table``, quarantining those without a key or timestamp."""
    owner = f"current_{resource.name}"
    cursor = resource.cursor
    target = current_records_table(lake, resource)
    quarantine = lake.control(owner, QUARANTINE)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.where(~cursor.is_usable()).withColumn(
            "reason", cursor.fault()
        )

        def write_invalid() -> None:
            # The check reads only the key and timestamp, and lets most batches skip the write.
            if not invalid_df.isEmpty():
                count = quarantine.write_load(
                    invalid_df, batch_load_id(batch_id)
                ).row_count
                log.warning(
                    "%d records lack a key or a time, see %s", count, quarantine.path
                )

        run_concurrently(
            lake.spark,
            [
                partial(target.upsert, batch_df.where(cursor.is_usable()), batch_id),
                write_invalid,
            ],
        )

    return start_foreach_batch(records, lake, owner, upsert_batch, every=every)


@dataclass(frozen=True)
class IncrementalMart:
    """A mart over the highest-ranked version per ``key``, built by applying ``finish`` to their ``totals``."""

    name: str
    key: tuple[str, ...]
    order: tuple[str, ...]
    totals: Totals
    finish: Callable[[DataFrame], DataFrame]
    fold_every: int = 50

    def read(self, lake: Lake, versions: DataFrame) -> DataFrame:
        """Read the mart. Before the first batch, return an empty one with a schema derived from ``versions``."""
        table = lake.mart(self.name)
        if table.exists():
            return table.read()
        return self.finish(
            self.totals.of(versions.select(f"{CONTRIBUTION}.*").limit(0))
        )


def start_incremental_mart(
    versions: DataFrame, lake: Lake, mart: IncrementalMart, *, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain ``mart`` from versions with key, ranking and ``contribution`` columns.

    Each key's winning version is kept in the state store, so a micro-batch looks up only its own keys. When
    the winner changes, the old contribution is retracted from the totals and the new one is added.
    The mart is then rebuilt from the small totals table.
    """
    totals_table = lake.control(mart.name, "totals")

    def refresh_mart(changes_df: DataFrame, batch_id: int) -> None:
        if is_maintenance_due(batch_id, mart.fold_every) and totals_table.exists():
            compacted_df = mart.totals.add_up(
                totals_table.read().where(col(LOAD_ID) < batch_load_id(batch_id))
            )
            totals_table.replace(
                compacted_df.withColumn(LOAD_ID, lit(batch_load_id(batch_id - 1)))
            )
        result = totals_table.write_load(
            mart.totals.of(to_weighted_changes(changes_df)), batch_load_id(batch_id)
        )
        totals_df = mart.totals.add_up(totals_table.read(result.schema))
        lake.mart(mart.name).replace(mart.finish(totals_df.where(col(ROW_COUNT) > 0)))

    return start_foreach_batch(
        _track_winner_changes(versions, mart),
        lake,
        mart.name,
        refresh_mart,
        every=every,
    )


def _track_winner_changes(versions: DataFrame, mart: IncrementalMart) -> DataFrame:
    """Return the contributions ``before`` and ``after`` each change to a key's winning version.

    They pass through pandas as JSON, because nullable 64-bit integers would otherwise lose precision.
    """
    payload_schema = versions.select(CONTRIBUTION).schema
    ranked_df = versions.select(
        *mart.key,
        sortable_rank_key(versions, mart.order).alias(state.RANK),
        to_json(struct(CONTRIBUTION), JSON_TIMESTAMP_OPTIONS).alias(state.VALUE),
    )
    changes_df = (
        ranked_df.mapInArrow(
            partial(state.one_per_key, list(mart.key)), ranked_df.schema
        )
        .groupBy(*mart.key)
        .applyInPandasWithState(
            state.new_winner,
            state.CHANGE_SCHEMA,
            state.WINNER_SCHEMA,
            "append",
            "NoTimeout",
        )
    )
    return changes_df.select(
        *(
            from_json(c, payload_schema, JSON_TIMESTAMP_OPTIONS)[CONTRIBUTION].alias(c)
            for c in changes_df.columns
        )
    )
