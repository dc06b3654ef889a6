"""Queries that write, profile, validate and compact the raw layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from siltflow.functions.lineage import LOAD_ID, ROW_ID
from siltflow.functions.times import timestamp_to_utc_ntz
from siltflow.models.repos import DEFAULT_MARTS, REPOS, STAGED_REPOS, TOPICS_TABLE
from siltflow.operators import quality
from siltflow.operators.audit import summarize_load_outcomes
from siltflow.operators.combine import union_by_name
from siltflow.operators.nested import with_child_count
from siltflow.plans.adopt import import_raw_tables
from siltflow.plans.marts import run_marts
from siltflow.plans.staging import run_staging
from siltflow.plans.upkeep import compact_raw_tables
from siltflow.queries import inputs
from siltflow.session import run_concurrently
from siltflow.sources.files import build_inventory, read_table
from siltflow.storage.lake import LAYERS, Lake


def land_raw_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each load separately, retry the last one, and summarize the stored loads."""
    raw_df = read_table(spark, data_dir, "raw_repos")
    table = Lake.temporary(spark).raw(REPOS.name)
    table.write_loads(raw_df)
    last_load_id = raw_df.agg(F.max(LOAD_ID)).first()[0]
    table.write_loads(raw_df.filter(col(LOAD_ID) == last_load_id))
    table.retire_retried_loads()
    return (
        table.read(raw_df.schema)
        .groupBy(LOAD_ID)
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("repo_count"),
            timestamp_to_utc_ntz(F.max("updated_at")).alias("max_updated_at"),
        )
    )


def layer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the three layers and return file statistics for each, plus a nonexistent archive layer."""
    lake = Lake.temporary(spark)
    landed_tables = inputs.load_landed_tables(spark, data_dir)

    def build_staging_and_marts() -> None:
        run_staging(lake, STAGED_REPOS, landed_tables[REPOS.name])
        run_marts(lake, DEFAULT_MARTS, inputs.LANDED_WEEK_LOOKBACK)

    copy_tasks = [
        partial(lake.raw(name).replace, df) for name, df in landed_tables.items()
    ]
    run_concurrently(spark, [*copy_tasks, build_staging_and_marts])
    return build_inventory(
        spark, {layer: lake.layer_folder(layer) for layer in (*LAYERS, "archive")}
    )


def compact_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the landed tables, and return each repository's retained row and removed row count."""
    lake = Lake.temporary(spark)
    landed_tables = inputs.load_landed_tables(spark, data_dir)
    import_raw_tables(
        lake, REPOS, landed_tables, audit=read_table(spark, data_dir, "load_log")
    )
    compact_raw_tables(lake, REPOS)
    compacted_df = inputs.load_stored_repos(
        lake, "id bigint, _row_id string, _load_id string, updated_at timestamp"
    )
    removed_counts_df = (
        landed_tables[REPOS.name]
        .groupBy("id")
        .agg((count("*") - 1).alias("rows_removed"))
    )
    return compacted_df.join(removed_counts_df, "id")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the audit log with the raw rows to identify incomplete, failed and empty loads."""
    landed_tables = inputs.load_landed_tables(spark, data_dir)
    repos_df = landed_tables[REPOS.name].select(ROW_ID, LOAD_ID)
    count_dfs = {
        "repo_rows": repos_df.withColumn("count", lit(1)),
        "topic_rows": with_child_count(repos_df, landed_tables[TOPICS_TABLE], "count"),
        "issue_rows": read_table(spark, data_dir, "raw_issues").withColumn(
            "count", lit(1)
        ),
    }
    return summarize_load_outcomes(read_table(spark, data_dir, "load_log"), count_dfs)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys and cursors in the feed, and duplicate IDs in the raw tables."""
    not_null_rules = {"null_id": "id", "null_cursor": "updated_at"}
    uniqueness_rules = {"repeated_id": ["id"], "repeated_id_in_load": [LOAD_ID, "id"]}
    checks = {
        "repo_feed": partial(quality.null_violations, rules=not_null_rules, by="org"),
        "raw_repos": partial(quality.repeated_keys, rules=uniqueness_rules),
        "raw_issues": partial(quality.repeated_keys, rules=uniqueness_rules),
    }
    return union_by_name(
        check(read_table(spark, data_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name, check in checks.items()
    )


def child_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topic lists that are orphaned or have missing or duplicate positions."""
    landed_tables = inputs.load_landed_tables(spark, data_dir)
    return quality.find_child_integrity_violations(
        landed_tables[TOPICS_TABLE], landed_tables[REPOS.name]
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per load and column to show when each field was first populated, if ever."""
    return quality.profile_nulls(read_table(spark, data_dir, "raw_repos"))
