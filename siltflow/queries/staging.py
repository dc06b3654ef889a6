"""Queries that build the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siltflow.models.repos import REPOS, STAGED_REPOS
from siltflow.plans.staging import StagingRowCounter, refresh_staging, run_staging
from siltflow.queries import inputs
from siltflow.sources.files import read_table, read_parquet_recursive, table_path
from siltflow.storage.lake import Lake

# Load IDs are epoch seconds; this one is 2024-03-25 00:00 UTC.
_INCREMENTAL_CUTOFF_LOAD_ID = "1711324800"


def build_staged_lake(
    spark: SparkSession, data_dir: str, row_counter: StagingRowCounter | None = None
) -> Lake:
    """Create a temporary lake and stage every raw row with a non-null name."""
    lake = Lake.temporary(spark)
    run_staging(
        lake,
        STAGED_REPOS,
        read_parquet_recursive(spark, table_path(data_dir, "raw_repos")),
        tally=row_counter,
    )
    return lake


def stg_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table without merging, so a repository appears once per raw row."""
    return (
        build_staged_lake(spark, data_dir)
        .staging(STAGED_REPOS.name)
        .read(STAGED_REPOS.schema)
    )


def stg_repos_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table with the latest row per repository, from completed loads only."""
    lake = Lake.temporary(spark)
    run_staging(
        lake, STAGED_REPOS, inputs.load_completed_rows(spark, data_dir), merge=REPOS
    )
    return lake.staging(STAGED_REPOS.name).read(STAGED_REPOS.schema)


def incremental_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the loads before 25 March 2024, apply later loads incrementally, and return the changes."""
    lake = Lake.temporary(spark)
    raw_df = read_table(spark, data_dir, "raw_repos")
    audit_df = read_table(spark, data_dir, "load_log")
    refresh_staging(
        lake,
        STAGED_REPOS,
        REPOS,
        raw_df,
        audit_df.filter(col("load_id") < _INCREMENTAL_CUTOFF_LOAD_ID),
    )
    changes_df = refresh_staging(lake, STAGED_REPOS, REPOS, raw_df, audit_df).changes
    return changes_df.select(
        "repo_id", "action", "repo_name", "language", "stars", "updated_at"
    )
