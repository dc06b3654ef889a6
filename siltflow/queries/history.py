"""Point-in-time and change history queries over appended record versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from siltflow.functions.lineage import LOAD_ID, ROW_ID
from siltflow.models.repo_history import language_mart_by_day, language_totals_by_load
from siltflow.models.repos import REPOS
from siltflow.operators.audit import filter_by_completed_loads
from siltflow.operators.history import summarize_load_changes, build_validity_periods
from siltflow.operators.identity import resolve_identity_groups
from siltflow.operators.nested import with_utc_timestamp_ntz
from siltflow.operators.versions import latest_by_key
from siltflow.queries import inputs
from siltflow.sources.files import read_table
from siltflow.storage.lake import Lake


def _read_raw_and_audit(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_repos"), read_table(
        spark, data_dir, "load_log"
    )


def raw_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the merged raw table as of 2024-03-13 03:30 UTC."""
    visible_df = filter_by_completed_loads(
        *_read_raw_and_audit(spark, data_dir), as_of="2024-03-13T03:30:00Z"
    )
    columns = [ROW_ID, LOAD_ID, "updated_at", "name", "language", "stargazers_count"]
    snapshot_df = REPOS.current(visible_df, columns, visible_rows=count("*"))
    return with_utc_timestamp_ntz(snapshot_df.select("id", *columns, "visible_rows"))


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed, unchanged and stale repositories in each completed load."""
    changes_df = summarize_load_changes(
        inputs.load_completed_rows(spark, data_dir), REPOS.key, "updated_at"
    )
    change_types = ("new", "changed", "unchanged", "stale")
    return changes_df.withColumnsRenamed(
        {change_type: f"{change_type}_repos" for change_type in change_types}
    )


def repo_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each repository's full name, language and archived flag."""
    tracked_columns = ["full_name", "language", "archived"]
    repos_df = inputs.load_completed_rows(spark, data_dir).select(
        "id", "updated_at", LOAD_ID, ROW_ID, *tracked_columns
    )
    versions_df = latest_by_key(
        repos_df.dropna(subset="updated_at"), ["id", "updated_at"], [LOAD_ID, ROW_ID]
    )
    return with_utc_timestamp_ntz(
        build_validity_periods(versions_df, REPOS.key, "updated_at", tracked_columns)
    )


def incremental_language_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time repository and star totals per language as of each completed load."""
    return language_totals_by_load(*_read_raw_and_audit(spark, data_dir))


def marts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily point-in-time snapshots of the language mart from 2024-02-02 to 2024-04-02."""
    history_df = language_mart_by_day(
        *_read_raw_and_audit(spark, data_dir), date(2024, 2, 2), date(2024, 4, 2)
    )
    return (
        Lake.temporary(spark)
        .mart("repos_per_language_history")
        .replace(history_df)
        .read()
    )


def repo_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repository ids that have shared a full name through renames or re-creation."""
    return resolve_identity_groups(
        read_table(spark, data_dir, "raw_repos"), "id", "full_name"
    )
