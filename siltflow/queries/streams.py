"""Streaming queries. Each replays its input in two halves, stopping and restarting in between."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siltflow.functions.lineage import RUN_NO
from siltflow.models import repo_streams
from siltflow.models.repos import (
    CURSOR,
    FEED_REPOS,
    FEED_SCHEMA,
    REPOS,
    STAGED_REPOS,
    TIMESTAMP_COLUMNS,
)
from siltflow.operators.lookback import Lookback
from siltflow.operators.nested import with_timestamps, with_utc_timestamp_ntz
from siltflow.plans.lines import profile_column_completeness
from siltflow.queries import inputs
from siltflow.sources.files import read_table
from siltflow.storage.lake import Lake
from siltflow.streaming import ingest, versions
from siltflow.streaming.runner import replay_archive

_StreamStarter = Callable[[DataFrame, Lake], StreamingQuery]


def _replay_archive(
    archive_df: DataFrame, start_query: _StreamStarter, schema: str | None = None
) -> Lake:
    lake = Lake.temporary(archive_df.sparkSession)
    replay_archive(
        archive_df,
        f"{lake.root}/landing",
        lambda stream_df: start_query(stream_df, lake),
        schema=schema,
    )
    return lake


def _replay_feed(
    spark: SparkSession, data_dir: str, start_query: _StreamStarter
) -> Lake:
    return _replay_archive(
        read_table(spark, data_dir, "repo_feed"), start_query, FEED_SCHEMA
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed incrementally by cursor as each run arrives, and return the raw table."""

    def start_query(feed_df: DataFrame, lake: Lake) -> StreamingQuery:
        return ingest.start_ingest(feed_df, lake, FEED_REPOS)

    return inputs.load_stored_repos(
        _replay_feed(spark, data_dir, start_query),
        """org string, id bigint, updated_at timestamp, record_id bigint, run_no int, name string,
        stargazers_count bigint, owner__login string""",
    )


def stream_evolving_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON lines with schema evolution, and report column completeness per run."""

    def start_query(lines_df: DataFrame, lake: Lake) -> StreamingQuery:
        return ingest.start_line_ingest(lines_df, lake, REPOS.name)

    lake = _replay_archive(read_table(spark, data_dir, "repo_json"), start_query)
    completeness_df = profile_column_completeness(lake, REPOS.name, children=False)
    return completeness_df.select(RUN_NO, "column_name", "row_count", "filled")


def stream_json_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage JSON lines as they arrive, quarantining invalid ones, and return the staging table."""

    def start_query(lines_df: DataFrame, lake: Lake) -> StreamingQuery:
        return ingest.start_json_staging(lines_df, lake, STAGED_REPOS, keep=["line_id"])

    lake = _replay_archive(read_table(spark, data_dir, "repo_json"), start_query)
    return lake.staging(STAGED_REPOS.name).read(
        f"line_id bigint, {STAGED_REPOS.schema}"
    )


def stream_dedup_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repository versions across polls, and return the stored versions."""
    columns = ["id", "updated_at", "record_id", "name", "stargazers_count"]

    def select_valid_records(feed_df: DataFrame) -> DataFrame:
        return (
            with_timestamps(feed_df, "updated_at")
            .filter(CURSOR.is_usable())
            .select(*columns)
        )

    def start_query(feed_df: DataFrame, lake: Lake) -> StreamingQuery:
        return versions.start_deduplication(
            select_valid_records(feed_df), lake, "repo_versions", ["id", "updated_at"]
        )

    archive_df = read_table(spark, data_dir, "repo_feed")
    lake = _replay_archive(archive_df, start_query, FEED_SCHEMA)
    return with_utc_timestamp_ntz(
        lake.raw("repo_versions").read(select_valid_records(archive_df).schema)
    )


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each repository, handling late and duplicate records, and return the table."""

    def start_query(feed_df: DataFrame, lake: Lake) -> StreamingQuery:
        return versions.start_upsert(
            with_timestamps(feed_df, *TIMESTAMP_COLUMNS), lake, FEED_REPOS
        )

    current_df = versions.current_records_table(
        _replay_feed(spark, data_dir, start_query), FEED_REPOS
    ).read(
        """id bigint, updated_at timestamp, record_id bigint, org string, name string,
        language string, stargazers_count bigint, forks_count bigint"""
    )
    return with_utc_timestamp_ntz(current_df)


def stream_repos_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the language mart incrementally, regrouping a repository when a newer version arrives."""
    return _run_streaming_mart(
        spark, data_dir, repo_streams.RUNNING_LANGUAGES, repo_streams.language_versions
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the activity mart incrementally, correcting past dates when late records arrive."""
    return _run_streaming_mart(
        spark, data_dir, repo_streams.RUNNING_ACTIVITY, repo_streams.activity_versions
    )


def _run_streaming_mart(
    spark: SparkSession,
    data_dir: str,
    mart: versions.IncrementalMart,
    prepare_versions: Callable[[DataFrame, Lookback], DataFrame],
) -> DataFrame:
    def start_query(feed_df: DataFrame, lake: Lake) -> StreamingQuery:
        return versions.start_incremental_mart(
            prepare_versions(feed_df, inputs.DELIVERED_WEEK_LOOKBACK), lake, mart
        )

    archive_df = read_table(spark, data_dir, "repo_feed")
    lake = _replay_archive(archive_df, start_query, FEED_SCHEMA)
    return mart.read(lake, prepare_versions(archive_df, inputs.DELIVERED_WEEK_LOOKBACK))
