"""Ingestion sources, each exposed as an extract function that maps organisations to a ``Delivery``."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siltflow.session import create_small_dataframe
from siltflow.sources.client import RestApi
from siltflow.sources.pages import ParsedListings
from siltflow.sources.rest import fetch_pages


@dataclass(frozen=True)
class Delivery:
    """A batch of extracted records and any failed fetches.

    ``records`` has either typed, possibly nested columns, or a ``_document`` with an unknown schema.
    A ``run_no`` column splits it into polling runs. Ingestion reads it more than once, so
    materialize any source that can change between reads, such as a database table.
    """

    records: DataFrame
    failed_fetches: DataFrame | None = None


# Takes the organisations to load, or None to load every organisation in the source.
Extract = Callable[[Sequence[str] | None], Delivery]


class FetchFailed(RuntimeError):
    """Raised when fetches end with an HTTP error, a timeout or a malformed page.

    ``failed`` holds all failed fetches and ``count`` is its row count.
    """

    def __init__(self, failed: DataFrame, count: int) -> None:
        failure = failed.orderBy("org").first()
        example = f"{failure.org}: {failure.outcome} ({failure.http_status}) on page {failure.stop_page}"
        super().__init__(f"{count} listings failed, among them {example}")
        self.failed, self.count = failed, count


def build_delivery_from_pages(pages: DataFrame, *, strict: bool = False) -> Delivery:
    """Build a delivery from the complete fetches in ``pages``. If ``strict``, raise on any failed fetch."""
    listings = ParsedListings.parse(pages)
    if strict and listings.n_failed:
        raise FetchFailed(listings.failed, listings.n_failed)
    return Delivery(listings.records(), listings.failed if listings.n_failed else None)


def typed_records(records: DataFrame, org_column: str = "org") -> Extract:
    """Create a source from typed records, such as a feed. Filters by ``org_column`` only if it exists."""
    return lambda orgs: Delivery(
        _filter_by_orgs(records, org_column, orgs)
        if org_column in records.columns
        else records
    )


def saved_pages(pages: DataFrame) -> Extract:
    """Create a source from saved API responses that loads complete fetches and reports failed ones."""
    return lambda orgs: build_delivery_from_pages(_filter_by_orgs(pages, "org", orgs))


def live_api(
    spark: SparkSession,
    api: RestApi,
    *,
    cursors: DataFrame | None = None,
    stop_early: bool = False,
    strict: bool = True,
) -> Extract:
    """Create a live API source. If ``strict``, any failed fetch aborts the run before data is loaded.

    ``cursors`` has ``org`` and ``cursor_value`` columns and supplies the organisations when the run
    specifies none. With ``stop_early``, pagination stops at the cursor, which saves requests but
    assumes the API returns records strictly newest first.
    """

    def extract(orgs: Sequence[str] | None) -> Delivery:
        if orgs is None and cursors is None:
            raise ValueError("name the organisations to list")
        orgs_to_fetch = cursors
        if orgs is not None:
            requested_orgs = create_small_dataframe(
                spark, [{"org": org} for org in orgs], "org string"
            )
            orgs_to_fetch = (
                requested_orgs
                if cursors is None
                else requested_orgs.join(cursors, "org", "left")
            )
        epoch_minute = int(time.time() // 60)
        pages = fetch_pages(
            orgs_to_fetch if stop_early else orgs_to_fetch.select("org"),
            api,
            run_no=epoch_minute,
        )
        return build_delivery_from_pages(pages, strict=strict)

    return extract


def _filter_by_orgs(
    df: DataFrame, org_column: str, orgs: Sequence[str] | None
) -> DataFrame:
    return df if orgs is None else df.filter(col(org_column).isin(list(orgs)))
