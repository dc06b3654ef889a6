"""The issues source, and the marts that join issues to repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from siltflow.functions.lineage import RUN_NO
from siltflow.functions.means import exact_sum, rounded_ratio
from siltflow.models.repos import STAGED_REPOS, language_or_unknown
from siltflow.operators.cursors import Cursor
from siltflow.operators.staging import StagedColumn, StagingModel
from siltflow.operators.versions import prefer_lowest
from siltflow.plans.marts import Mart
from siltflow.plans.resource import Resource
from siltflow.sources.pages import POSITION_COLUMNS

ISSUES = Resource(
    "issues",
    Cursor("updated_at", key=("id",), source="org"),
    types={
        "repo_id": "bigint",
        "title": "text",
        "state": "text",
        "comments": "bigint",
        "created_at": "timestamp",
        "closed_at": "timestamp",
    },
    # For duplicates or versions with the same timestamp, keep the first occurrence in the listing.
    prefer=prefer_lowest(*POSITION_COLUMNS),
    precedence=prefer_lowest(RUN_NO, *POSITION_COLUMNS),
)

STAGED_ISSUES = StagingModel(
    "issues",
    columns=(
        StagedColumn("issue_id", "bigint", source="id"),
        StagedColumn("repo_id", "bigint"),
        StagedColumn("title", "string", required=True),
        StagedColumn("state", "string"),
        StagedColumn("comments", "bigint"),
        StagedColumn("created_at", "timestamp_ntz"),
        StagedColumn("updated_at", "timestamp_ntz"),
        StagedColumn("closed_at", "timestamp_ntz"),
        StagedColumn("label_rows", "bigint", rows_in="issues__labels"),
    ),
    key=("issue_id",),
)


def issues_per_language(recent_issues: DataFrame, repos: DataFrame) -> DataFrame:
    """Return issue counts and the mean comment count for each repository language.

    ``repos`` must be merged to one row per repository. Issues are pre-aggregated by repository, so
    that a repository with a large share of the issues does not skew the join.
    """
    repo_totals = recent_issues.groupBy("repo_id").agg(
        count("*").alias("issues"),
        count_if(col("state") == "open").alias("open"),
        exact_sum("comments").alias("comments"),
        count("comments").alias("with_comments"),
    )
    repo_languages = repos.select("repo_id", "language", lit(True).alias("matched"))
    unmatched_count = when(col("matched"), 0).otherwise(col("issues"))
    return (
        repo_totals.join(repo_languages, "repo_id", "left")
        .groupBy(language_or_unknown())
        .agg(
            F.sum("issues").alias("issue_count"),
            F.sum("open").alias("open_count"),
            F.sum(unmatched_count).alias("unmatched_count"),
            count("matched").alias("repo_count"),
            rounded_ratio(F.sum("comments"), F.sum("with_comments"), 1).alias(
                "avg_comments"
            ),
        )
    )


def issues_per_repo(recent_issues: DataFrame, repos: DataFrame) -> DataFrame:
    """Count issues, open issues, comments and labels per repository, with its name and language if known."""
    repo_totals = recent_issues.groupBy("repo_id").agg(
        count("*").alias("issue_count"),
        count_if(col("state") == "open").alias("open_count"),
        coalesce(exact_sum("comments"), lit(0)).cast("bigint").alias("total_comments"),
        F.sum("label_rows").alias("label_rows"),
    )
    return repos.select("repo_id", "repo_name", "language").join(
        repo_totals, "repo_id", "right"
    )


ISSUES_PER_REPO = Mart(
    "issues_per_repo", issues_per_repo, STAGED_ISSUES, lookups=(STAGED_REPOS,)
)
ISSUES_PER_LANGUAGE = Mart(
    "issues_per_language", issues_per_language, STAGED_ISSUES, lookups=(STAGED_REPOS,)
)
