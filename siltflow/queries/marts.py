"""Queries that build marts and other aggregations of recently updated repositories."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from siltflow.functions.times import timestamp_to_utc_ntz
from siltflow.models import repo_reports, repos
from siltflow.models.repo_languages import impute_languages
from siltflow.models.repos import (
    DAILY_ACTIVITY,
    DEFAULT_MARTS,
    REPOS_PER_LANGUAGE,
    STAGED_REPOS,
)
from siltflow.operators.combine import union_by_name
from siltflow.operators.lookback import Lookback
from siltflow.plans.marts import LOOKBACK, Mart, read_mart, run_marts
from siltflow.plans.staging import StagingRowCounter, run_staging
from siltflow.queries import inputs
from siltflow.queries.inputs import (
    LANDED_AS_OF,
    LANDED_MONTH_LOOKBACK,
    LANDED_WEEK_LOOKBACK,
)
from siltflow.queries.staging import build_staged_lake
from siltflow.sources.files import read_table, read_parquet_recursive, table_path
from siltflow.storage.lake import Lake


def union_stored_marts(lake: Lake, marts: Sequence[Mart]) -> DataFrame:
    """Union stored marts, renaming the first two columns of each to ``group_key`` and ``row_count``."""
    mart_dfs = []
    for mart in marts:
        mart_df = read_mart(lake, mart)
        group_column, count_column, *measure_columns = mart_df.columns
        mart_dfs.append(
            mart_df.select(
                lit(mart.name).alias("mart"),
                coalesce(col(group_column).cast("string"), lit("none")).alias(
                    "group_key"
                ),
                col(count_column).alias("row_count"),
                *measure_columns,
            )
        )
    return union_by_name(mart_dfs)


def _read_raw_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_repos")


def _build_lake_with_marts(spark: SparkSession, data_dir: str, *marts: Mart) -> Lake:
    row_counter = StagingRowCounter(LANDED_WEEK_LOOKBACK)
    lake = build_staged_lake(spark, data_dir, row_counter)
    run_marts(lake, marts, LANDED_WEEK_LOOKBACK, row_counter)
    return lake


def repos_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the language mart: count and average stars and forks of repositories updated in the last week."""
    return read_mart(
        _build_lake_with_marts(spark, data_dir, REPOS_PER_LANGUAGE), REPOS_PER_LANGUAGE
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity mart: the last week's repository counts by last push date, with a rolling average."""
    return read_mart(
        _build_lake_with_marts(spark, data_dir, DAILY_ACTIVITY), DAILY_ACTIVITY
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both default marts and a custom mart from one lookback window, and return their union."""
    marts = (*DEFAULT_MARTS, repos.STARS_PER_LANGUAGE)
    return union_stored_marts(_build_lake_with_marts(spark, data_dir, *marts), marts)


def marts_empty_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored marts after each of three runs: no raw files, recent rows, and no recent rows."""
    lake = Lake.temporary(spark)
    landed_path = table_path(data_dir, "raw_repos")
    runs = [
        (lake.layer_folder("raw"), LANDED_AS_OF),
        (landed_path, LANDED_AS_OF),
        (landed_path, "2025-01-01"),
    ]
    run_summaries = []
    for run_number, (raw_folder, as_of) in enumerate(runs, start=1):
        run_staging(lake, STAGED_REPOS, read_parquet_recursive(spark, raw_folder))
        steps = run_marts(lake, DEFAULT_MARTS, Lookback(7, as_of))
        window_row_count = sum(
            step.row_count for step in steps if step.layer == LOOKBACK
        )
        mart_dfs = [
            lake.mart(REPOS_PER_LANGUAGE.name).read("repo_count bigint"),
            lake.mart(DAILY_ACTIVITY.name).read("push_count bigint"),
        ]
        run_summaries.append(
            union_by_name(mart_dfs).agg(
                lit(run_number).alias("step"),
                lit(steps[-1].status).alias("status"),
                lit(window_row_count).cast("bigint").alias("window_rows"),
                count("repo_count").alias("language_rows"),
                count("push_count").alias("daily_rows"),
                coalesce(F.sum("repo_count"), lit(0)).alias("repo_total"),
            )
        )
    return union_by_name(run_summaries)


def daily_activity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity mart with a rolling average over seven calendar days instead of seven rows."""
    recent_df = repo_reports.all_versions(
        LANDED_WEEK_LOOKBACK.filter(_read_raw_repos(spark, data_dir))
    )
    return repos.calendar_activity_mart(repos.PUSH_TOTALS.of(recent_df))


def daily_activity_per_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity mart for the last 30 days, with a rolling average per organization."""
    return repo_reports.activity_per_org(
        _read_raw_repos(spark, data_dir), LANDED_MONTH_LOOKBACK
    )


def repos_per_org_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the language mart per organization for the last 30 days, rounding half away from zero."""
    return repo_reports.languages_per_org(
        _read_raw_repos(spark, data_dir), LANDED_MONTH_LOOKBACK, "half_away"
    )


def repos_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and stars by topic for repositories updated in the last 30 days."""
    topics_df = read_table(spark, data_dir, "raw_repo_topics")
    return repo_reports.repos_per_topic(
        _read_raw_repos(spark, data_dir), topics_df, LANDED_MONTH_LOOKBACK
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage, in both append and merge mode."""
    return repo_reports.stage_counts(
        _read_raw_repos(spark, data_dir), LANDED_WEEK_LOOKBACK
    )


def append_merge_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the language mart when versions are appended rather than merged."""
    return repo_reports.append_merge_drift(
        _read_raw_repos(spark, data_dir), LANDED_WEEK_LOOKBACK
    )


def lookback_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure mart input size for lookback windows ranging from -1 to 365 days."""
    lookbacks = [Lookback(days, LANDED_AS_OF) for days in (-1, 0, 1, 7, 30, 365)]
    return repo_reports.lookback_sweep(_read_raw_repos(spark, data_dir), lookbacks)


def lookback_zoned_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to a seven-day lookback where the records and as-of time have their own UTC offsets."""
    recent_df = Lookback(7, "2024-04-08T07:30:00-05:00").filter(
        inputs.feed(spark, data_dir)
    )
    return recent_df.select(
        "record_id",
        "id",
        timestamp_to_utc_ntz("updated_at").alias("updated_at"),
        timestamp_to_utc_ntz("pushed_at").cast("date").alias("push_date"),
    ).distinct()


def approx_active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct repositories per language for each seven-day window ending in February or March 2024."""
    return repo_reports.active_repos(
        _read_raw_repos(spark, data_dir), date(2024, 2, 1), date(2024, 4, 1)
    )


def approx_star_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail star quantiles per language, since a few outliers skew the mean."""
    return repo_reports.star_quantiles(_read_raw_repos(spark, data_dir))


def impute_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language for repositories missing one and for a labeled holdout set."""
    topics_df = read_table(spark, data_dir, "raw_repo_topics")
    return impute_languages(_read_raw_repos(spark, data_dir), topics_df).predictions
