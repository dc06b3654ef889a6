"""Incremental definitions of the two repository marts for streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from siltflow.functions.times import parse_iso_timestamp, timestamp_to_utc_ntz
from siltflow.models import repos
from siltflow.models.repo_reports import has_name
from siltflow.operators.lookback import Lookback
from siltflow.operators.nested import with_timestamps
from siltflow.operators.versions import prefer_lowest
from siltflow.streaming.versions import CONTRIBUTION, IncrementalMart

# Deduplicate by repository, keeping the latest record.
RUNNING_LANGUAGES = IncrementalMart(
    "repos_per_language",
    key=("id",),
    order=("updated_at", "record_id"),
    totals=repos.LANGUAGE_TOTALS,
    finish=repos.language_mart,
)
# Deduplicate by version, keeping the first record.
RUNNING_ACTIVITY = IncrementalMart(
    "daily_activity",
    key=("id", "updated_at"),
    order=prefer_lowest("record_id"),
    totals=repos.PUSH_TOTALS,
    finish=repos.activity_mart,
)


def language_versions(feed: DataFrame, window: Lookback) -> DataFrame:
    """Prepare feed records as input for ``RUNNING_LANGUAGES``."""
    stars = col("stargazers_count").alias("stars")
    forks = col("forks_count").alias("forks")
    return _prepare_versions(feed, window, repos.language_or_unknown(), stars, forks)


def activity_versions(feed: DataFrame, window: Lookback) -> DataFrame:
    """Prepare feed records as input for ``RUNNING_ACTIVITY``."""
    push_date = timestamp_to_utc_ntz(parse_iso_timestamp("pushed_at")).cast("date")
    return _prepare_versions(feed, window, push_date.alias("push_date"))


def _prepare_versions(
    feed: DataFrame, window: Lookback, *contribution_cols: Column
) -> DataFrame:
    # Records older than the window can be dropped: they neither contribute to the totals nor supersede
    # a record that does. Records without a name do not contribute, but are kept as they can supersede one.
    recent_df = window.filter(
        with_timestamps(feed, "updated_at").filter(repos.CURSOR.is_usable())
    )
    contribution = when(has_name(), struct(*contribution_cols)).alias(CONTRIBUTION)
    return recent_df.select("id", "updated_at", "record_id", contribution)
