"""Cursor-based incremental loading: each source resumes from its latest timestamp (high-water mark).

The boundary is inclusive, because a record with the same timestamp as the cursor may not have arrived
yet. Keys already loaded at that timestamp are tracked to avoid loading duplicates.

Cursor state is a table of source, ``cursor_value`` and key, with one row per key seen at that value.
Storing rows instead of one list per source keeps the work distributed after a bulk update, where
millions of keys share a timestamp. A null key represents a cursor with no keys seen. Rows with older
cursor values are harmless, so new state can simply be appended.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    expr,
    greatest,
    lit,
    sort_array,
    when,
    xxhash64,
)

from siltflow.functions.columns import quoted
from siltflow.functions.lineage import RUN_NO
from siltflow.functions.means import exact_sum
from siltflow.functions.times import instant_literal
from siltflow.operators.combine import salted_join, union_by_name
from siltflow.operators.versions import latest_by_key, prefer_lowest

CURSOR_VALUE = "cursor_value"
CURSOR_BEFORE = "cursor_before"
CURSOR_AFTER = "cursor_after"
LOADED, REJECTED = "loaded", "rejected"


@dataclass(frozen=True)
class Cursor:
    """Column configuration for incremental loading.

    ``column`` holds a record's update timestamp and ``key`` identifies the record. Each value of
    ``source`` has its own cursor, starting at ``initial``. Ingestion fills in the source column for
    records that lack it, so those records share one cursor.
    """

    column: str
    key: tuple[str, ...]
    source: str = "source"
    initial: str = "2000-01-01T00:00:00Z"

    @property
    def version(self) -> tuple[str, ...]:
        """The columns that identify one version of a record from one source."""
        return (self.source, *self.key, self.column)

    def is_usable(self) -> Column:
        """Check that a record's key and update timestamp are non-null."""
        return expr(
            " AND ".join(f"{quoted(c)} IS NOT NULL" for c in (*self.key, self.column))
        )

    def fault(self) -> Column:
        """Return why a record is unusable (``no_cursor_value`` or ``no_key``), or null if it is usable."""
        is_timestamp_null = col(self.column).isNull()
        return when(is_timestamp_null, "no_cursor_value").when(
            ~self.is_usable(), "no_key"
        )

    def or_initial(self, value: Column | str) -> Column:
        """Return ``value``, falling back to the initial cursor value when it is null."""
        return coalesce(value, instant_literal(self.initial))


def state_from_lists(
    saved_df: DataFrame, cursor: Cursor, seen_col: str = "seen_ids"
) -> DataFrame:
    """Build cursor state by exploding a table with one row per source and a list of seen keys."""
    (key,) = cursor.key
    seen_keys = when(col(CURSOR_VALUE).isNotNull(), col(seen_col))
    return saved_df.select(
        cursor.source, CURSOR_VALUE, explode_outer(seen_keys).alias(key)
    )


def state_as_lists(
    state_df: DataFrame, cursor: Cursor, seen_col: str = "seen_ids"
) -> DataFrame:
    """Invert ``state_from_lists``. The state must contain only each source's latest cursor value."""
    (key,) = cursor.key
    group_cols = [column for column in state_df.columns if column != key]
    return state_df.groupBy(*group_cols).agg(
        sort_array(collect_set(key)).alias(seen_col)
    )


def state_from_records(
    records_df: DataFrame, cursor: Cursor, *extra_cols: str
) -> DataFrame:
    """Build the state rows that mark the given records as loaded."""
    cursor_value = col(cursor.column).alias(CURSOR_VALUE)
    return records_df.select(cursor.source, cursor_value, *cursor.key, *extra_cols)


def cursor_values(state_df: DataFrame, cursor: Cursor) -> DataFrame:
    """Return one row per source with the cursor value to resume from."""
    cursor_value = cursor.or_initial(F.max(CURSOR_VALUE))
    return state_df.groupBy(cursor.source).agg(cursor_value.alias(CURSOR_VALUE))


def get_latest_state(state_df: DataFrame, cursor: Cursor) -> DataFrame:
    """Deduplicate the state and keep only rows at each source's latest cursor value."""
    join_keys = [cursor.source, CURSOR_VALUE]
    return salted_join(
        state_df.distinct(),
        cursor_values(state_df, cursor),
        join_keys,
        spread_by=cursor.key,
    )


def with_cursor_value(
    df: DataFrame, state_df: DataFrame, cursor: Cursor, spread_by: Sequence[str]
) -> DataFrame:
    """Add each source's ``cursor_value`` to its rows, salting by ``spread_by`` to split large sources."""
    joined_df = salted_join(
        df,
        cursor_values(state_df, cursor),
        [cursor.source],
        spread_by=spread_by,
        how="left",
    )
    return joined_df.withColumn(CURSOR_VALUE, cursor.or_initial(CURSOR_VALUE))


def filter_since_cursor(
    records_df: DataFrame, state_df: DataFrame, cursor: Cursor
) -> DataFrame:
    """Keep records at or after their source's cursor and add that ``cursor_value``."""
    joined_df = with_cursor_value(records_df, state_df, cursor, cursor.version)
    return joined_df.filter(col(cursor.column) >= col(CURSOR_VALUE))


def drop_seen(records_df: DataFrame, state_df: DataFrame, cursor: Cursor) -> DataFrame:
    """Drop record versions that are already in the cursor state."""
    seen_df = state_df.select(
        cursor.source, *cursor.key, col(CURSOR_VALUE).alias(cursor.column)
    )
    return records_df.join(seen_df, list(cursor.version), "left_anti")


def advance_cursor(
    records_df: DataFrame, state_df: DataFrame, cursor: Cursor
) -> DataFrame:
    """Return the state after loading the records, with only each source's latest value and a ``moved`` flag."""
    saved_df = state_df.select(
        cursor.source, CURSOR_VALUE, *cursor.key, lit(True).alias("_saved")
    )
    incoming_df = state_from_records(
        records_df.withColumn(
            cursor.column, when(cursor.is_usable(), col(cursor.column))
        ),
        cursor,
    )
    combined_df = union_by_name([saved_df, incoming_df])

    old_value = cursor.or_initial(F.max(when(col("_saved"), col(CURSOR_VALUE))))
    new_value = greatest(old_value, F.max(CURSOR_VALUE))
    cursors_df = combined_df.groupBy(cursor.source).agg(
        new_value.alias(CURSOR_VALUE), (new_value > old_value).alias("moved")
    )
    seen_df = combined_df.drop("_saved").dropna().distinct()
    return union_by_name(
        [
            cursors_df,
            salted_join(
                seen_df, cursors_df, [cursor.source, CURSOR_VALUE], spread_by=cursor.key
            ),
        ]
    )


def summarize_batches(
    records_df: DataFrame, cursor: Cursor, *, reject_unusable: bool = True
) -> DataFrame:
    """Return one summary row per batch (source and run) without shuffling individual records.

    If ``reject_unusable`` is set, any unusable record sets its batch's ``status`` to ``rejected``.
    The ``fingerprint`` detects whether a replayed batch still contains the same versions.
    """
    is_usable = cursor.is_usable()
    batches_df = records_df.groupBy(cursor.source, RUN_NO).agg(
        count("*").alias("records"),
        count_if(~is_usable).alias("unusable_records"),
        F.max(when(is_usable, col(cursor.column))).alias("newest"),
        xxhash64(exact_sum(xxhash64(*cursor.version))).alias("fingerprint"),
    )
    is_rejected = lit(reject_unusable) & (col("unusable_records") > 0)
    return batches_df.withColumn(
        "status", when(is_rejected, REJECTED).otherwise(LOADED)
    )


def with_cursor_ranges(
    batches_df: DataFrame, state_df: DataFrame, cursor: Cursor
) -> DataFrame:
    """Add the cursor values before and after each batch, as if the runs were loaded sequentially.

    The cursor is a running maximum over accepted batches. Computing it on one row per batch allows
    any backlog of runs to be loaded in a single pass over the records.
    """
    run_window = Window.partitionBy(cursor.source).orderBy(RUN_NO)
    max_loaded = F.max(when(col("status") == LOADED, col("newest")))

    def get_cursor_at(offset: int) -> Column:
        running_max = max_loaded.over(
            run_window.rowsBetween(Window.unboundedPreceding, offset)
        )
        return greatest(cursor.or_initial(CURSOR_VALUE), running_max)

    return (
        batches_df.join(cursor_values(state_df, cursor), cursor.source, "left")
        .withColumns({CURSOR_BEFORE: get_cursor_at(-1), CURSOR_AFTER: get_cursor_at(0)})
        .drop(CURSOR_VALUE)
    )


def select_new_versions(
    records_df: DataFrame,
    batches_df: DataFrame,
    state_df: DataFrame,
    cursor: Cursor,
    prefer: Sequence[str],
    *,
    n_batches: int | None = None,
) -> DataFrame:
    """Select the records to load, each with its batch's ``cursor_after``.

    Each version is taken from the first accepted batch in which it is at or after the cursor. Among
    duplicates, the one ranked highest by ``prefer`` is kept. ``batches_df`` comes from
    ``with_cursor_ranges``; pass its row count as ``n_batches`` so it can be broadcast when small.
    """
    batch_keys = [cursor.source, RUN_NO]
    accepted_df = batches_df.filter(col("status") == LOADED).select(
        *batch_keys, CURSOR_BEFORE, CURSOR_AFTER
    )
    candidates_df = (
        salted_join(
            records_df,
            accepted_df,
            batch_keys,
            spread_by=cursor.version,
            lookup_rows=n_batches,
        )
        .filter(cursor.is_usable() & (col(cursor.column) >= col(CURSOR_BEFORE)))
        .drop(CURSOR_BEFORE)
    )
    deduplicated_df = latest_by_key(
        candidates_df, cursor.version, [*prefer_lowest(RUN_NO), *prefer]
    )
    return drop_seen(deduplicated_df, state_df, cursor)


def find_cursor_mismatches(
    state_df: DataFrame, loaded_df: DataFrame, cursor: Cursor
) -> DataFrame:
    """Return sources whose ``saved_cursor`` differs from their latest loaded timestamp, with a ``verdict``.

    A cursor that is ``ahead`` would skip data on the next run; one that is ``behind`` would reload data.
    """
    saved_cursor = col("saved_cursor")
    landed_max = col("landed_max")
    verdict = (
        when(saved_cursor.isNull(), "no_cursor")
        .when(landed_max.isNull(), "no_data")
        .when(saved_cursor > landed_max, "ahead")
        .otherwise("behind")
    )
    dfs = [
        state_df.select(cursor.source, CURSOR_VALUE),
        loaded_df.select(cursor.source, cursor.column),
    ]
    return (
        union_by_name(dfs)
        .dropna(subset=cursor.source)
        .groupBy(cursor.source)
        .agg(
            F.max(CURSOR_VALUE).alias("saved_cursor"),
            F.max(cursor.column).alias("landed_max"),
        )
        .filter(~saved_cursor.eqNullSafe(landed_max))
        .select(cursor.source, verdict.alias("verdict"), saved_cursor, landed_max)
    )


def find_missed_versions(
    records_df: DataFrame, state_df: DataFrame, loaded_df: DataFrame, cursor: Cursor
) -> DataFrame:
    """Find late-arriving versions that are behind the saved cursor but newer than any loaded for their key.

    Adds ``landed_at``, the key's latest loaded timestamp, and ``lag_seconds``, the lag behind the cursor.
    """
    versions_df = (
        records_df.filter(cursor.is_usable()).select(*cursor.version).distinct()
    )
    cursors_df = cursor_values(state_df.dropna(subset=CURSOR_VALUE), cursor)
    latest_df = loaded_df.groupBy(*cursor.key).agg(
        F.max(cursor.column).alias("landed_at")
    )
    updated_at = col(cursor.column)
    landed_at = col("landed_at")
    lag_sql = f"(unix_micros({CURSOR_VALUE}) - unix_micros({quoted(cursor.column)})) div 1000000"
    return (
        salted_join(versions_df, cursors_df, [cursor.source], spread_by=cursor.version)
        .filter(updated_at < col(CURSOR_VALUE))
        .transform(
            salted_join,
            latest_df,
            cursor.key,
            spread_by=cursor.version,
            how="left",
            salts=2,
        )
        .filter(landed_at.isNull() | (landed_at < updated_at))
        .select(*cursor.version, landed_at, expr(lag_sql).alias("lag_seconds"))
    )
