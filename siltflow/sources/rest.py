"""Fetch listings for many organisations from a live, paginated REST API.

Executors send the requests and return the responses as rows in the ``siltflow.sources.pages``
schema. Responses are materialized once, so downstream steps never call the API again.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, unix_micros

from siltflow.functions.lineage import RUN_NO
from siltflow.operators.cursors import CURSOR_VALUE
from siltflow.session import stored
from siltflow.sources import client
from siltflow.sources.client import RESPONSE_SCHEMA, RestApi

# Pickle the client module by value so this library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(client)

# One task fetches a whole listing. Small row groups let downstream tasks process it in parallel.
_PAGES_PER_GROUP = 256


def fetch_pages(
    orgs: DataFrame, api: RestApi, run_no: int, *, connections: int | None = None
) -> DataFrame:
    """Fetch pages for each ``org`` until the first empty page or failure, returning one row per response.

    If ``orgs`` has a ``cursor_value``, pagination also stops at the first page whose records all
    predate it, and that page is saved as empty. ``connections`` limits concurrent requests.

    Organisations are fetched in parallel, but each one's pages are fetched sequentially. A record
    updated during pagination moves to the top and shifts others back by one, duplicating one of
    them. If pages were fetched out of order, that shifted record could be missed entirely.

    Each connection processes one range partition of organisation names in sorted order, so a source
    sorted by name is read in a single sequential scan.
    """
    connections = connections or orgs.sparkSession.sparkContext.defaultParallelism
    since_micros = (
        unix_micros(CURSOR_VALUE) if CURSOR_VALUE in orgs.columns else lit(None)
    )
    responses = (
        orgs.repartitionByRange(connections, "org")
        .groupBy("org")
        .agg(F.min(since_micros.cast("bigint")).alias("since"))
        .sortWithinPartitions("org")
        .withColumn("fetch_id", monotonically_increasing_id())
        .mapInArrow(api.fetch_listings, RESPONSE_SCHEMA)
    )
    run_no_column = lit(run_no).alias(RUN_NO)
    pages = responses.select(
        "fetch_id", "org", run_no_column, "page", "http_status", "fetched_at", "body"
    )
    return stored(pages, rows_per_group=_PAGES_PER_GROUP)
