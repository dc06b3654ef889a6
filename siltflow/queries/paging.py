"""Queries over saved responses from the paginated API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltflow.models.repos import CURSOR, REPOS
from siltflow.plans.ingest import FAILED_FETCHES
from siltflow.plans.reports import report_problems
from siltflow.queries import inputs
from siltflow.sources import pages
from siltflow.sources.files import read_table
from siltflow.storage.lake import Lake

# API rate limit for authenticated clients.
_REQUESTS_PER_HOUR = 5000


def read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record of each complete listing. Incomplete listings are reported and skipped."""
    projection = pages.project_fields_and_body(
        {"id": "bigint", "name": "text", "updated_at": "text"}
    )
    listings = pages.ParsedListings.parse(inputs.api_pages(spark, data_dir), projection)
    failures_table = Lake.temporary(spark).control(REPOS.name, FAILED_FETCHES)
    report_problems(failures_table, listings.failed, "fetches failed")
    return (
        listings.without_copies()
        .records("record")
        .select(*pages.POSITION_COLUMNS, "org", "run_no", "record.*")
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetch reached its final empty page and, if not, where and why it stopped."""
    return pages.summarize_fetch_outcomes(inputs.api_pages(spark, data_dir))


def paging_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the requests saved and records missed by stopping pagination at each organization's cursor."""
    cursor_state = inputs.cursor_state(spark, data_dir)
    return pages.estimate_early_stop_savings(
        inputs.api_pages(spark, data_dir), cursor_state, CURSOR
    )


def vanished_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories removed from their organization's listing, since the API does not report deletions."""
    return pages.find_removed_keys(inputs.api_pages(spark, data_dir))


def api_request_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polling requests per hour and compare them with the API rate limit."""
    return pages.count_requests_per_hour(
        read_table(spark, data_dir, "api_pages"), _REQUESTS_PER_HOUR
    )
