"""Parse and validate saved responses from a paginated API: one row per page, with a JSON array body.

A *fetch* is one attempt to list an organisation. It is complete if every page from 1 to the first
empty array exists with status 200 and an array body. Only complete fetches yield records, because
partially loading a newest-first listing would advance the cursor past the remaining records.

All operations are aggregations or salted joins, so even a large listing is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    floor,
    from_json,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    schema_of_variant,
    struct,
    timestamp_seconds,
    to_json,
    transform,
    unix_seconds,
    when,
    zip_with,
)

from siltflow.functions.lineage import RUN_NO
from siltflow.functions.times import timestamp_to_utc_ntz
from siltflow.functions.variants import field, is_object, parse_document, as_typed_value
from siltflow.operators.combine import salted_join
from siltflow.operators.cursors import CURSOR_VALUE, Cursor, with_cursor_value
from siltflow.operators.records import DOCUMENT
from siltflow.session import materialize, materialize_with_metrics

PAGES_SCHEMA = "fetch_id bigint, org string, run_no int, page int, http_status int, fetched_at timestamp, body string"
FETCH_COLUMNS = ("fetch_id", "org", RUN_NO)
# Columns that identify a record's position within its delivery.
POSITION_COLUMNS = ("fetch_id", "page", "pos")
COMPLETE = "complete"
HTTP_OK = 200

# Maps a page's array of records to an array of the same length.
RecordProjection = Callable[[Column], Column]


@dataclass(frozen=True)
class ParsedListings:
    """Parsed ``pages`` with their ``records`` arrays, and each fetch's stop page and outcome in ``stops``.

    Results are materialized because parsing costs several times more than writing and reading them.
    """

    pages: DataFrame
    stops: DataFrame
    n_complete: int
    n_failed: int

    @classmethod
    def parse(
        cls,
        pages: DataFrame,
        projection: RecordProjection | None = None,
        *,
        record_type: str = "variant",
    ) -> ParsedListings:
        """Parse and validate saved pages. Records are full variants unless a ``projection`` is given.

        A record that cannot be cast to ``record_type`` becomes null, but keeps its position and is
        still validated.
        """
        records = (
            _parse_page_records(record_type)
            if projection is None
            else projection(_parse_page_records(record_type))
        )
        row_id = monotonically_increasing_id().alias("_row")
        parsed_pages = materialize(
            pages.select(
                *FETCH_COLUMNS, "page", "http_status", records.alias("records"), row_id
            )
        )
        failed_count = count_if(col("outcome") != COMPLETE)
        stop_pages, metrics = materialize_with_metrics(
            _find_stop_pages(_count_page_records(parsed_pages)), failed=failed_count
        )
        return cls(
            parsed_pages,
            stop_pages,
            metrics["rows"] - metrics["failed"],
            metrics["failed"],
        )

    @property
    def complete(self) -> DataFrame:
        """Complete fetches, where ``stop_page`` is the terminating empty page."""
        return self.stops.filter(col("outcome") == COMPLETE)

    @property
    def failed(self) -> DataFrame:
        """Failed fetches, with their ``outcome``, stop page and HTTP status."""
        return self.stops.filter(col("outcome") != COMPLETE)

    def without_copies(self) -> ParsedListings:
        """Deduplicate pages by fetch and page number. Callers that merge records can skip this shuffle."""
        return replace(self, pages=self.pages.dropDuplicates(["fetch_id", "page"]))

    def complete_pages(self) -> DataFrame:
        """Return the pages of complete fetches, up to and including the terminating empty page."""
        stop_pages = self.complete.select("fetch_id", "stop_page")
        joined = salted_join(
            self.pages,
            stop_pages,
            ["fetch_id"],
            spread_by=["_row"],
            lookup_rows=self.n_complete,
        )
        return joined.filter(col("page") <= col("stop_page"))

    def records(self, column_name: str = DOCUMENT) -> DataFrame:
        """Explode complete fetches into one row per record, with the fetch columns, ``page`` and ``pos``."""
        return self.complete_pages().select(
            *FETCH_COLUMNS, "page", posexplode("records").alias("pos", column_name)
        )


def project_field(key: str, data_type: str) -> RecordProjection:
    """Return a projection that extracts one top-level field from each record."""
    return lambda records: transform(
        records, lambda record: as_typed_value(field(record, key), data_type)
    )


def project_fields_and_body(field_types: Mapping[str, str]) -> RecordProjection:
    """Return a projection to a struct of the given top-level fields and the record's JSON in ``body``."""

    def build_record_struct(record: Column, raw_text: Column) -> Column:
        fields = [
            as_typed_value(field(record, key), data_type).alias(key)
            for key, data_type in field_types.items()
        ]
        # Prefer the page's raw text because variants reformat numbers. Bare strings lose their
        # quotes in that text, so they are re-serialized, as are nulls.
        is_unquoted = ~is_object(record) & schema_of_variant(record).isin(
            "STRING", "VOID"
        )
        return struct(
            *fields,
            when(is_unquoted, to_json(record)).otherwise(raw_text).alias("body"),
        )

    return lambda records: zip_with(
        records, from_json("body", "array<string>"), build_record_struct
    )


def _parse_page_records(record_type: str = "variant") -> Column:
    """Parse a page's records. The result is null unless the status is 200 and the body is a valid array."""
    return when(
        col("http_status") == HTTP_OK, parse_document("body", f"array<{record_type}>")
    )


def _count_page_records(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per page, with its record count in ``records``.

    Page 1 and the page after each saved page are always included, with ``saved`` false if they are
    missing. This detects the first gap without sorting a fetch's pages.
    """
    expected_pages_expr = """
        stack(3,
              page, true, http_status, array_size(records),
              try_add(page, 1), false, NULL, NULL,
              1, false, NULL, NULL) AS (page, saved, http_status, records)"""
    return (
        parsed_pages.selectExpr(*FETCH_COLUMNS, expected_pages_expr)
        .filter(col("page").isNotNull())
        .groupBy(*FETCH_COLUMNS, "page")
        .agg(
            *[
                F.max(column).alias(column)
                for column in ("saved", "http_status", "records")
            ]
        )
    )


def _find_stop_pages(page_sizes: DataFrame) -> DataFrame:
    outcome_expr = f"""
        CASE WHEN NOT saved THEN 'missing_page'
             WHEN http_status IS NULL THEN 'timeout'
             WHEN http_status <> {HTTP_OK} THEN 'http_error'
             WHEN records IS NULL THEN 'bad_body'
             WHEN records = 0 THEN '{COMPLETE}'
        END AS outcome"""
    return (
        page_sizes.selectExpr(
            *FETCH_COLUMNS, outcome_expr, "page AS stop_page", "http_status"
        )
        .dropna(subset="outcome")
        .groupBy(*FETCH_COLUMNS)
        .agg(
            min_by(struct("outcome", "stop_page", "http_status"), "stop_page").alias(
                "stop"
            )
        )
        .select(*FETCH_COLUMNS, "stop.*")
    )


def summarize_fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Return each fetch's ``outcome``, stop page, HTTP status and count of ``records`` before that page."""
    page_sizes = materialize(
        _count_page_records(pages.withColumn("records", _parse_page_records()))
    )
    stop_pages = _find_stop_pages(page_sizes)
    records_read = when(col("page") < col("stop_page"), col("records")).otherwise(0)
    return (
        salted_join(
            page_sizes.drop("http_status"),
            stop_pages,
            FETCH_COLUMNS,
            spread_by=["page"],
            salts=4,
        )
        .groupBy(*stop_pages.columns)
        .agg(F.sum(records_read).alias("records"))
    )


def estimate_early_stop_savings(
    pages: DataFrame, cursor_state: DataFrame, cursor: Cursor
) -> DataFrame:
    """Estimate the effect of stopping each complete fetch at the first page with no eligible records.

    A record is eligible unless its timestamp is before the cursor. The result compares
    ``requests_needed`` with ``requests_full``, and counts the eligible records that would be read
    (``wanted_read``) and missed (``wanted_missed``).
    """
    listings = ParsedListings.parse(pages, project_field(cursor.column, "timestamp"))
    pages_with_cursor = with_cursor_value(
        listings.without_copies().complete_pages(),
        cursor_state,
        cursor,
        ["fetch_id", "page"],
    )
    eligible_records = F.filter(
        "records", lambda ts: ts.isNull() | (ts >= col(CURSOR_VALUE))
    )
    eligible_counts = materialize(
        pages_with_cursor.select(
            *FETCH_COLUMNS, "page", array_size(eligible_records).alias("wanted")
        )
    )

    stop_candidates = eligible_counts.filter("wanted = 0").groupBy(*FETCH_COLUMNS)
    request_counts = stop_candidates.agg(
        F.max("page").alias("requests_full"), F.min("page").alias("requests_needed")
    )
    is_read = col("page") < col("requests_needed")
    return (
        salted_join(
            eligible_counts, request_counts, FETCH_COLUMNS, spread_by=["page"], salts=4
        )
        .groupBy(*request_counts.columns)
        .agg(
            F.sum(when(is_read, col("wanted")).otherwise(0)).alias("wanted_read"),
            F.sum(when(~is_read, col("wanted")).otherwise(0)).alias("wanted_missed"),
        )
    )


def find_removed_keys(pages: DataFrame, key: str = "id") -> DataFrame:
    """Return previously seen keys missing from their organisation's latest run with a complete fetch."""
    listings = ParsedListings.parse(pages, project_field(key, "bigint"))
    latest_runs = listings.complete.groupBy("org").agg(
        F.max(RUN_NO).alias("checked_run")
    )
    last_seen_runs = (
        listings.records(key)
        .dropna(subset=key)
        .groupBy("org", key)
        .agg(F.max(RUN_NO).alias("last_seen_run"))
    )
    return salted_join(last_seen_runs, latest_runs, ["org"], spread_by=[key]).filter(
        "last_seen_run < checked_run"
    )


def count_requests_per_hour(pages: DataFrame, hourly_limit: int) -> DataFrame:
    """Count total requests, failed requests and requests over ``hourly_limit`` for each UTC hour."""
    hour = timestamp_to_utc_ntz(
        timestamp_seconds(floor(unix_seconds("fetched_at") / 3600) * 3600)
    )
    return (
        pages.select("fetch_id", "page", "http_status", "fetched_at")
        .distinct()
        .groupBy(hour.alias("hour"))
        .agg(
            count("*").alias("requests"),
            count_if(~col("http_status").eqNullSafe(HTTP_OK)).alias("failed_requests"),
            greatest(count("*") - hourly_limit, lit(0)).alias("over_budget"),
        )
    )
