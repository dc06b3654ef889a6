"""Raw resource, staging model and mart definitions for code repositories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, coalesce, col, desc, lit, to_date

from siltflow.functions.lineage import RUN_NO
from siltflow.functions.means import (
    Rounding,
    rolling_mean_over_days,
    rolling_mean_over_rows,
)
from siltflow.operators.cursors import Cursor
from siltflow.operators.staging import StagedColumn, StagingModel
from siltflow.operators.totals import ROW_COUNT, Totals, mean_of, total_of
from siltflow.operators.versions import prefer_lowest
from siltflow.plans.marts import DailyMart, Mart
from siltflow.plans.resource import Resource
from siltflow.sources.pages import POSITION_COLUMNS

UNKNOWN_LANGUAGE = "Unknown"
TOPICS_TABLE = "repos__topics"
TIMESTAMP_COLUMNS = ("created_at", "updated_at", "pushed_at")

CURSOR = Cursor("updated_at", key=("id",), source="org")

REPOS = Resource(
    "repos",
    CURSOR,
    types={
        "name": "text",
        "full_name": "text",
        "description": "text",
        "language": "text",
        "owner__login": "text",
        "license__key": "text",
        "stargazers_count": "bigint",
        "forks_count": "bigint",
        "has_discussions": "bool",
        "created_at": "timestamp",
        "pushed_at": "timestamp",
    },
    # Break timestamp ties by the last record in a feed, or the first occurrence in a listing.
    precedence=("record_id", *prefer_lowest(RUN_NO, *POSITION_COLUMNS)),
)
# When a batch contains duplicates of a version, load the first one.
FEED_REPOS = replace(REPOS, prefer=prefer_lowest("record_id"))
LISTED_REPOS = replace(REPOS, prefer=prefer_lowest(*POSITION_COLUMNS))

FEED_SCHEMA = """
    record_id bigint, org string, run_no int, fetched_at timestamp,
    id bigint, name string, full_name string, description string, language string,
    stargazers_count bigint, forks_count bigint, forks bigint, private boolean, mirror_url string,
    created_at string, updated_at string, pushed_at string,
    owner struct<login: string, id: bigint, site_admin: boolean>,
    license struct<key: string, name: string, spdx_id: string>,
    permissions struct<admin: boolean, push: boolean, pull: boolean>,
    topics array<string>
"""

STAGED_REPOS = StagingModel(
    "repos",
    columns=(
        StagedColumn("repo_id", "bigint", source="id"),
        StagedColumn("repo_name", "string", source="name", required=True),
        StagedColumn("repo_full_name", "string", source="full_name"),
        StagedColumn("description", "string", default=""),
        StagedColumn("stars", "int", source="stargazers_count"),
        StagedColumn("forks", "int", source="forks_count"),
        StagedColumn("language", "string", default=UNKNOWN_LANGUAGE),
        *(StagedColumn(column, "timestamp_ntz") for column in TIMESTAMP_COLUMNS),
    ),
    key=("repo_id",),
)

LANGUAGE_TOTALS = Totals(("language",), ("stars", "forks"))
PUSH_TOTALS = Totals(("push_date",))


def language_or_unknown() -> Column:
    """Return ``language`` with nulls replaced by the staging default."""
    return coalesce("language", lit(UNKNOWN_LANGUAGE)).alias("language")


def language_means(
    totals: DataFrame, by: Sequence[str] = (), rounding: Rounding = "half_even"
) -> DataFrame:
    """Compute the language mart columns from ``LANGUAGE_TOTALS``."""
    return totals.select(
        *by,
        "language",
        col(ROW_COUNT).alias("repo_count"),
        mean_of("stars", rounding=rounding).alias("avg_stars"),
        mean_of("forks", rounding=rounding).alias("avg_forks"),
    )


def language_mart(totals: DataFrame) -> DataFrame:
    """Build the language mart, most common language first. It is small enough to sort in one partition."""
    return (
        language_means(totals)
        .coalesce(1)
        .sortWithinPartitions(desc("repo_count"), "language")
    )


def push_means(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the activity mart columns from ``PUSH_TOTALS``, with one series per ``by`` group.

    The rolling mean covers seven rows. Dates without pushes have no row, so it can span more than a week.
    """
    rolling_mean = rolling_mean_over_rows(ROW_COUNT, "push_date", series=by)
    push_count = col(ROW_COUNT).alias("push_count")
    return totals.select(
        *by, "push_date", push_count, rolling_mean.alias("rolling_7d_avg")
    )


def activity_mart(totals: DataFrame) -> DataFrame:
    """Build the activity mart, sorted by push date with nulls (repositories never pushed to) first."""
    return push_means(totals.coalesce(1)).sortWithinPartitions(
        asc_nulls_first("push_date")
    )


def calendar_activity_mart(totals: DataFrame) -> DataFrame:
    """Build the activity mart with a rolling mean over seven calendar days, treating missing days as zero."""
    rolling_mean = rolling_mean_over_days(ROW_COUNT, "push_date")
    return (
        totals.filter(col("push_date").isNotNull())
        .select(
            "push_date",
            col(ROW_COUNT).alias("push_count"),
            rolling_mean.alias("rolling_7d_avg"),
        )
        .orderBy("push_date")
    )


def repos_per_language(recent: DataFrame) -> DataFrame:
    """Count staged repositories per language and average their stars and forks."""
    return language_mart(LANGUAGE_TOTALS.of(recent))


def daily_activity(recent: DataFrame) -> DataFrame:
    """Count staged repositories per last push date and add a rolling mean."""
    return activity_mart(
        PUSH_TOTALS.of(recent.select(to_date("pushed_at").alias("push_date")))
    )


def stars_per_language(recent: DataFrame) -> DataFrame:
    """Count staged repositories per language and sum their stars as ``total``."""
    return LANGUAGE_TOTALS.of(recent).select(
        "language", col(ROW_COUNT).alias("repo_count"), total_of("stars").alias("total")
    )


def updates_per_day(df: DataFrame) -> DataFrame:
    """Count staged rows per update date and language and average their stars."""
    totals = Totals(("update_date", "language"), ("stars",)).of(df)
    return totals.select(
        "update_date", "language", ROW_COUNT, mean_of("stars").alias("avg_stars")
    )


REPOS_PER_LANGUAGE = Mart("repos_per_language", repos_per_language, STAGED_REPOS)
DAILY_ACTIVITY = Mart("daily_activity", daily_activity, STAGED_REPOS)
STARS_PER_LANGUAGE = Mart("stars_per_language", stars_per_language, STAGED_REPOS)
UPDATES_PER_DAY = DailyMart(
    "updates_per_day", updates_per_day, STAGED_REPOS, "update_date"
)

DEFAULT_MARTS = (REPOS_PER_LANGUAGE, DAILY_ACTIVITY)
