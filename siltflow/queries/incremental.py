"""Queries for incremental loading: cursor tracking and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from siltflow.functions.lineage import LIST_INDEX, ROW_ID
from siltflow.models.repos import CURSOR, REPOS, TOPICS_TABLE
from siltflow.operators import cursors
from siltflow.operators.cursors import CURSOR_VALUE
from siltflow.operators.nested import (
    split_nested_tables,
    join_parent,
    with_utc_timestamp_ntz,
)
from siltflow.operators.versions import ACTION
from siltflow.plans.loads import QUARANTINE
from siltflow.plans.merge import merge_raw, read_upserted, upsert
from siltflow.plans.reports import report_problems
from siltflow.plans.resource import CURSORS, read_saved_cursors
from siltflow.plans.upkeep import rebuild_cursors
from siltflow.queries import inputs
from siltflow.sources.files import read_table
from siltflow.storage.lake import Lake


def _read_feed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.feed(spark, data_dir).select("record_id", *CURSOR.version)


def cursor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records at or after their organisation's cursor, quarantining null timestamps."""
    records_df = _read_feed_versions(spark, data_dir)
    null_timestamp_df = records_df.filter(col("updated_at").isNull()).distinct()
    quarantine_table = Lake.temporary(spark).control(REPOS.name, QUARANTINE)
    report_problems(
        quarantine_table,
        null_timestamp_df.withColumn("reason", CURSOR.fault()),
        "records lack a time",
    )
    state_df = inputs.cursor_state(spark, data_dir)
    recent_df = cursors.filter_since_cursor(records_df.distinct(), state_df, CURSOR)
    return with_utc_timestamp_ntz(recent_df.select(*records_df.columns, CURSOR_VALUE))


def boundary_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions a rerun would load: those after the cursor and unseen ones exactly at it."""
    state_df = inputs.cursor_state(spark, data_dir)
    versions_df = (
        _read_feed_versions(spark, data_dir)
        .filter(CURSOR.is_usable())
        .groupBy(*CURSOR.version)
        .agg(
            F.min("record_id").alias("record_id"),
            count_distinct("record_id").alias("copies"),
        )
    )
    new_df = cursors.filter_since_cursor(
        cursors.drop_seen(versions_df, state_df, CURSOR), state_df, CURSOR
    )
    on_cursor = col("updated_at") == col(CURSOR_VALUE)
    return with_utc_timestamp_ntz(
        new_df.select(*versions_df.columns, on_cursor.alias("on_cursor"))
    )


def cursor_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's stored cursor and the ids seen at it after loading the whole feed."""
    state_df = cursors.advance_cursor(
        inputs.feed(spark, data_dir), inputs.cursor_state(spark, data_dir), CURSOR
    )
    stored_df = (
        Lake.temporary(spark).control(REPOS.name, CURSORS).replace(state_df).read()
    )
    cursors_df = cursors.state_as_lists(stored_df, CURSOR)
    return with_utc_timestamp_ntz(
        cursors_df.select("org", CURSOR_VALUE, "seen_ids", "moved")
    )


def cursor_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find saved cursors that do not match the completed loads and would skip or reload data."""
    landed_df = inputs.load_completed_rows(spark, data_dir).withColumnRenamed(
        "owner__login", "org"
    )
    saved_cursors_df = read_table(spark, data_dir, "cursor_state")
    return with_utc_timestamp_ntz(
        cursors.find_cursor_mismatches(saved_cursors_df, landed_df, CURSOR)
    )


def cursor_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild cursor state from the completed loads, for use when the saved state is unreliable."""
    lake = Lake.temporary(spark)
    rebuild_cursors(
        lake,
        REPOS,
        inputs.load_completed_rows(spark, data_dir).withColumnRenamed(
            "owner__login", "org"
        ),
    )
    return with_utc_timestamp_ntz(
        cursors.state_as_lists(read_saved_cursors(lake, REPOS), CURSOR)
    )


def late_versions_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving updates that predate their organisation's cursor and will never be ingested."""
    missed_df = cursors.find_missed_versions(
        inputs.feed(spark, data_dir),
        read_table(spark, data_dir, "cursor_state"),
        inputs.load_completed_rows(spark, data_dir),
        CURSOR,
    )
    return with_utc_timestamp_ntz(missed_df)


def upsert_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the current repositories and return each with its merge action."""
    lake = Lake.temporary(spark)
    table = lake.raw(REPOS.name)
    table.replace(REPOS.current(read_table(spark, data_dir, "raw_repos")))
    records_df = inputs.with_lineage(inputs.feed(spark, data_dir), "record_id")
    changes_df = split_nested_tables(records_df, REPOS.name)[REPOS.name]
    actions_df = upsert(table, REPOS, changes_df, lake.control(REPOS.name, QUARANTINE))
    repos_df = (
        read_upserted(table, REPOS)
        .join(actions_df, "id", "left")
        .fillna("kept", ACTION)
    )
    return with_utc_timestamp_ntz(repos_df, "updated_at").select(
        "id",
        ACTION,
        "updated_at",
        "name",
        "language",
        "stargazers_count",
        "forks_count",
        "owner__login",
        "license__key",
        "mirror_url",
        "archived",
    )


def upsert_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic rows after an upsert, which replaces the topic list of each updated repository."""
    valid_df = inputs.feed(spark, data_dir).filter(CURSOR.is_usable())
    new_tables = split_nested_tables(
        inputs.with_lineage(valid_df, "record_id"), REPOS.name
    )
    # The merge deduplicates redelivered records, but not their topic rows.
    new_tables[TOPICS_TABLE] = new_tables[TOPICS_TABLE].distinct()
    combined_tables = {
        name: landed_df.unionByName(new_tables[name], allowMissingColumns=True)
        for name, landed_df in inputs.load_landed_tables(spark, data_dir).items()
    }
    lake = Lake.temporary(spark)
    merge_raw(lake, REPOS, combined_tables)

    origin = when(col("record_id").isNull(), "kept").otherwise("new").alias("origin")
    parents_df = lake.raw(REPOS.name).read().select(ROW_ID, "id", origin)
    return join_parent(lake.raw(TOPICS_TABLE).read(), parents_df).select(
        "id", LIST_INDEX, "value", "origin"
    )
