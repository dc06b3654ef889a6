"""Shared helpers for loading and preparing query input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string
from pyspark.sql.types import StructType

from siltflow.functions.lineage import LOAD_ID, PARENT_ID, ROW_ID, RUN_NO, root_row_id
from siltflow.models.repos import CURSOR, REPOS, TIMESTAMP_COLUMNS, TOPICS_TABLE
from siltflow.operators.audit import filter_by_completed_loads
from siltflow.operators.cursors import state_from_lists
from siltflow.operators.lookback import Lookback
from siltflow.operators.nested import (
    with_child_count,
    with_timestamps,
    with_utc_timestamp_ntz,
)
from siltflow.sources.files import read_table, table_path
from siltflow.sources.pages import PAGES_SCHEMA
from siltflow.storage.lake import Lake

# Data in the landed tables ends in early April 2024; the source deliveries end a week later.
LANDED_AS_OF = "2024-03-31"
DELIVERED_AS_OF = "2024-04-08"
LANDED_WEEK_LOOKBACK = Lookback(7, LANDED_AS_OF)
LANDED_MONTH_LOOKBACK = Lookback(30, LANDED_AS_OF)
DELIVERED_WEEK_LOOKBACK = Lookback(7, DELIVERED_AS_OF)


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved API responses."""
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "api_pages"))


def load_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported JSON lines."""
    return read_table(spark, data_dir, "repo_json")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed records and parse their timestamp columns, setting invalid values to null."""
    return with_timestamps(read_table(spark, data_dir, "repo_feed"), *TIMESTAMP_COLUMNS)


def cursor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved cursor state, with one row per seen id."""
    return state_from_lists(read_table(spark, data_dir, "cursor_state"), CURSOR)


def load_landed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the landed root and child tables, keyed by lake table name."""
    return {
        REPOS.name: read_table(spark, data_dir, "raw_repos"),
        TOPICS_TABLE: read_table(spark, data_dir, "raw_repo_topics"),
    }


def load_completed_rows(
    spark: SparkSession, data_dir: str, table_name: str = "raw_repos"
) -> DataFrame:
    """Load a landed table, keeping only rows from completed loads."""
    audit_df = read_table(spark, data_dir, "load_log")
    return filter_by_completed_loads(read_table(spark, data_dir, table_name), audit_df)


def with_lineage(df: DataFrame, id_column: str) -> DataFrame:
    """Add load and root row ids, deriving the load id from the run number so reruns produce the same ids."""
    with_load_id_df = df.withColumn(LOAD_ID, format_string("run-%010d", RUN_NO))
    return with_load_id_df.withColumn(ROW_ID, root_row_id(REPOS.name, [id_column]))


def load_stored_repos(lake: Lake, schema_ddl: str) -> DataFrame:
    """Load the lake's visible repositories with the columns in ``schema_ddl`` and a ``topic_rows`` count."""
    columns = StructType.fromDDL(schema_ddl).names
    lineage_ddl = "".join(
        f", {name} string" for name in (ROW_ID, LOAD_ID) if name not in columns
    )
    repos_df = lake.visible(lake.raw(REPOS.name), schema_ddl + lineage_ddl)
    topics_df = lake.raw(TOPICS_TABLE).read(f"{PARENT_ID} string")
    return with_utc_timestamp_ntz(
        with_child_count(repos_df, topics_df, "topic_rows").select(
            *columns, "topic_rows"
        )
    )
