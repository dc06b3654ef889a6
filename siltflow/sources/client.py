"""HTTP client for Spark tasks. It runs on executors and imports nothing from this library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from http.client import HTTPException
from itertools import batched, chain, count
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

# HTTP status code and body. Both are None if no response was received.
Response = tuple[int | None, str | None]
Transport = Callable[[Request, float], Response]

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "fetch_id": pa.int64(),
        "org": pa.string(),
        "page": pa.int32(),
        "http_status": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "body": pa.string(),
    }
)
RESPONSE_SCHEMA = from_arrow_schema(_RESPONSE_ARROW_SCHEMA)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_PAGES_PER_BATCH = 20


def send(request: Request, timeout: float) -> Response:
    """Send one request. Failures are returned rather than raised, so Spark does not retry the task."""
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class RestApi:
    """Client for a list endpoint with page-number pagination, sorted by update time descending.

    The bearer token is optional. Executors read it from the environment variable named by
    ``token_variable``, so it never appears in query plans, tables or logs.
    """

    base_url: str
    path: str = "/orgs/{org}/repos"
    params: Mapping[str, str] = field(
        default_factory=lambda: {"sort": "updated", "direction": "desc"}
    )
    time_field: str = "updated_at"
    page_size: int = 100
    timeout_seconds: float = 30
    token_variable: str = "SILTFLOW_API_TOKEN"
    transport: Transport = send

    def request(self, org: str, page: int) -> Request:
        """Build the request for one page of an organisation's listing."""
        query = urlencode({**self.params, "per_page": self.page_size, "page": page})
        url = self.base_url.rstrip("/") + self.path.format(org=quote(org, safe=""))
        request = Request(f"{url}?{query}", headers={"Accept": "application/json"})
        if token := os.environ.get(self.token_variable):
            # Do not forward the token on redirects, which could leak it to another host.
            request.add_unredirected_header("Authorization", f"Bearer {token}")
        return request

    def fetch_listings(
        self, fetch_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch all pages sequentially for each row's ``org`` and yield batches of responses."""
        for batch in fetch_batches:
            responses = chain.from_iterable(map(self._fetch_listing, batch.to_pylist()))
            for pages in batched(responses, _PAGES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(pages, _RESPONSE_ARROW_SCHEMA)

    def _fetch_listing(self, fetch: dict[str, Any]) -> Iterator[dict[str, Any]]:
        for page in count(1):
            status, body = self.transport(
                self.request(fetch["org"], page), self.timeout_seconds
            )
            records = _parse_list(body) if status == 200 else None
            if records and all(
                self._is_before(record, fetch["since"]) for record in records
            ):
                body, records = "[]", []
            yield fetch | {
                "page": page,
                "http_status": status,
                "fetched_at": datetime.now(UTC),
                "body": body,
            }
            if not records:
                return

    def _is_before(self, record: Any, since_micros: int | None) -> bool:
        if since_micros is None:
            return False
        try:
            updated_at = datetime.fromisoformat(record[self.time_field])
            return updated_at < _EPOCH + timedelta(microseconds=since_micros)
        except (KeyError, TypeError, ValueError):
            return False


def _parse_list(body: str | None) -> list[Any] | None:
    try:
        value = json.loads(body or "")
    except ValueError:
        return None
    return value if isinstance(value, list) else None
