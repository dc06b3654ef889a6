"""Tests for the live REST source using a fake HTTP transport. Hosts and tokens are dummy values."""

import io
import json
import sys
from dataclasses import dataclass, replace
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import cloudpickle

from siltflow.models.repos import LISTED_REPOS, STAGED_REPOS
from siltflow.plans.elt import Source, run_elt
from siltflow.sources import client
from siltflow.sources.client import RestApi
from siltflow.sources.deliveries import FetchFailed, live_api, build_delivery_from_pages
from siltflow.sources.rest import fetch_pages
from tests.helpers import parse_utc, to_multiset, settings, get_file_mtimes, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FakeHost:
    """Fake transport that lists N repositories for an organisation named N, each a year older than the last."""

    failing_page: int | None = None

    def __call__(self, request, timeout):
        url = urlsplit(request.full_url)
        page, page_size = (
            int(parse_qs(url.query)[name][0]) for name in ("page", "per_page")
        )
        if page == self.failing_page:
            return 502, "[]"
        repo_ids = range(int(url.path.split("/")[2]))[
            (page - 1) * page_size : page * page_size
        ]
        return 200, json.dumps(
            [{"id": n, "updated_at": f"{2024 - n}-01-01T00:00:00Z"} for n in repo_ids]
        )


API = RestApi("https://code.example/", transport=FakeHost())


def ids(delivery):
    return sorted(
        repo_id
        for (repo_id,) in to_multiset(
            delivery.records, "variant_get(_document, '$.id', 'int')"
        ).elements()
    )


def test_pagination_stops_at_first_empty_page(spark):
    pages_df = fetch_pages(
        table(spark, "org string", ("237",), ("0",), ("237",)), API, run_no=1
    )
    assert to_multiset(
        pages_df, "org", "page", "json_array_length(body)"
    ) == to_multiset(
        [("237", 1, 100), ("237", 2, 100), ("237", 3, 37), ("237", 4, 0), ("0", 1, 0)]
    )


def test_fetch_ids_follow_org_order_across_connections(spark):
    orgs = [str(n) for n in range(40)]
    pages_df = fetch_pages(
        table(spark, "org string", *((org,) for org in orgs)), API, 1, connections=4
    )
    assert [
        row.org for row in pages_df.filter("page = 1").orderBy("fetch_id").collect()
    ] == sorted(orgs)


def test_large_listing_is_read_in_multiple_partitions(spark):
    pages_df = fetch_pages(
        table(spark, "org string", ("999",)), replace(API, page_size=1), run_no=1
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        rows_per_partition = to_multiset(pages_df, "spark_partition_id()")
    assert rows_per_partition.total() == 1_000
    assert max(rows_per_partition.values()) < 300


class ReorderingHost:
    """Fake transport that lists 17 repositories and moves the oldest to the front after serving page 2."""

    def __init__(self):
        self.shifted = set()

    def __call__(self, request, timeout):
        url = urlsplit(request.full_url)
        page = int(parse_qs(url.query)["page"][0])
        repo_ids = [16, *range(16)] if url.path in self.shifted else list(range(17))
        if page == 2:
            self.shifted.add(url.path)
        return 200, json.dumps(
            [{"id": repo_id} for repo_id in repo_ids[2 * page - 2 : 2 * page]]
        )


def test_update_during_pagination_does_not_skip_unchanged_records(spark):
    api = replace(API, page_size=2, transport=ReorderingHost())
    pages_df = fetch_pages(
        table(spark, "org string", *((org,) for org in "abcdef")), api, 1, connections=4
    )
    fetched_keys = to_multiset(
        build_delivery_from_pages(pages_df, strict=True).records,
        "org",
        "variant_get(_document, '$.id', 'int')",
    )
    assert set(fetched_keys) == {
        (org, repo_id) for org in "abcdef" for repo_id in range(16)
    }
    assert len(pages_df.inputFiles()) > 1


def test_pagination_can_stop_early_at_cursor(spark):
    cursors_df = table(
        spark, "org string, cursor_value timestamp", ("50", parse_utc("2022-01-01"))
    )
    extract = live_api(
        spark, replace(API, page_size=2), cursors=cursors_df, stop_early=True
    )
    assert ids(extract(None)) == [0, 1, 2, 3]


def test_http_error_fails_run_before_writing_to_lake(spark, lake):
    source = Source(
        LISTED_REPOS, STAGED_REPOS, live_api(spark, replace(API, transport=FakeHost(2)))
    )
    with pytest.raises(
        FetchFailed, match=r"5 listings .* 237: http_error \(502\) on page 2"
    ) as exc_info:
        run_elt(lake, [source], [], orgs=["0", "237", "3", "4", "5", "6"])
    assert sorted(row.org for row in exc_info.value.failed.collect()) == [
        "237",
        "3",
        "4",
        "5",
        "6",
    ]
    assert get_file_mtimes(lake.root) == {}


def test_request_sorts_newest_first_and_includes_token_only_if_set(monkeypatch):
    monkeypatch.delenv(API.token_variable, raising=False)
    request = API.request("a/b", 3)
    assert request.full_url == (
        "https://code.example/orgs/a%2Fb/repos?sort=updated&direction=desc&per_page=100&page=3"
    )
    assert not request.has_header("Authorization")
    monkeypatch.setenv(API.token_variable, "made-up")
    assert API.request("a", 1).unredirected_hdrs == {"Authorization": "Bearer made-up"}


class FakeSuccessResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (FakeSuccessResponse(b"[]"), (200, "[]")),
        (HTTPError("https://code.example", 403, "Forbidden", None, None), (403, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_transport_reports_status_codes_and_timeouts(monkeypatch, outcome, expected):
    def fake_urlopen(request, timeout):
        assert timeout == 30
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(client, "urlopen", fake_urlopen)
    assert client.send(API.request("a", 1), API.timeout_seconds) == expected
