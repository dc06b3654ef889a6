"""Test queries on a small synthetic dataset against hand-computed results. All timestamps are in 2024."""

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from siltflow.queries import (
    staging,
    upkeep,
)
from tests.helpers import to_multiset


def parse_timestamp(text):
    return text and datetime.fromisoformat(f"2024-{text}")


def parse_date(text):
    return text and parse_timestamp(text).date()


def make_page_body(*records):
    return json.dumps(
        [
            {"id": repo_id, "name": "n", "updated_at": f"2024-{month_day}T00:00:00Z"}
            for repo_id, month_day in records
        ]
    )


def issue(issue_id, repo_id, month_day, **fields):
    return {
        "id": issue_id,
        "repo_id": repo_id,
        "title": "t",
        "updated_at": f"2024-{month_day}T00:00:00Z",
        **fields,
    }


ISSUES = [
    issue(1, 1, "04-02", state="open", comments=3, labels=[{"name": "bug"}, None]),
    issue(2, 1, "04-01", state="Open", comments="12"),
    issue(3, 9, "04-02", state="open", comments=1),
    issue(4, 1, "03-31", state="open", comments=5),
]

TABLES = {
    "load_log": [
        "load_id status inserted_at",
        ("1", 0, parse_timestamp("03-10")),
        ("2", 0, parse_timestamp("04-01 12:00")),
        ("2", 0, parse_timestamp("04-01 13:00")),
        ("3", 1, parse_timestamp("04-01 14:00")),
    ],
    "raw_repos": [
        "_row_id _load_id id name full_name owner__login language stargazers_count forks_count"
        " updated_at pushed_at",
        (
            "a",
            "1",
            1,
            "one",
            "acme/one",
            "acme",
            "Go",
            10,
            1,
            parse_timestamp("03-05"),
            parse_timestamp("03-04"),
        ),
        (
            "b",
            "1",
            2,
            "two",
            "acme/two",
            "acme",
            None,
            3,
            0,
            parse_timestamp("03-09"),
            None,
        ),
        (
            "c",
            "2",
            1,
            "one",
            "acme/one",
            "acme",
            "C",
            12,
            2,
            parse_timestamp("03-30"),
            parse_timestamp("03-29"),
        ),
        (
            "d",
            "2",
            1,
            "one",
            "acme/one",
            "acme",
            "C",
            13,
            2,
            parse_timestamp("03-30"),
            parse_timestamp("03-29"),
        ),
        (
            "e",
            "2",
            2,
            "two",
            "acme/two",
            "acme",
            None,
            1,
            0,
            parse_timestamp("03-02"),
            None,
        ),
        (
            "f",
            "2",
            3,
            "three",
            "acme/two",
            "bolt",
            "C",
            4,
            1,
            parse_timestamp("03-25"),
            parse_timestamp("03-20"),
        ),
        (
            "g",
            "3",
            4,
            "four",
            "bolt/four",
            "bolt",
            "Go",
            7,
            0,
            parse_timestamp("04-01"),
            parse_timestamp("04-01"),
        ),
    ],
    "raw_repo_topics": [
        "_row_id _parent_id _list_idx value",
        ("t1", "a", 0, "old"),
        ("t2", "d", 0, "cli"),
        ("t3", "d", 2, "web"),
        ("t4", "f", 0, "cli"),
        ("t5", "f", 0, "twin"),
        ("t6", "g", 0, "go"),
        ("t7", "z", 0, "lost"),
    ],
    "raw_issues": [
        "_row_id _load_id id repo_id title state comments updated_at",
        ("i1", "2", 1, 1, "t", "open", 3, parse_timestamp("03-30")),
        ("i2", "2", 2, 9, "t", "closed", 2, parse_timestamp("03-26")),
        ("i3", "4", 1, 1, "t", "closed", 9, parse_timestamp("03-31")),
    ],
    "cursor_state": [
        "org cursor_value seen_ids load_id",
        ("acme", parse_timestamp("03-30"), [1], "2"),
        ("bolt", parse_timestamp("03-20"), [], "2"),
        ("idle", parse_timestamp("03-01"), [5], "1"),
    ],
    "repo_feed": [
        "record_id org run_no id name language stargazers_count updated_at pushed_at topics",
        (1, "acme", 1, 1, "one", "C", 14, "2024-03-30T00:00:00Z", None, None),
        (2, "acme", 1, 5, "five", None, 0, "2024-03-29T19:00:00-05:00", None, []),
        (3, "acme", 1, 2, "two", None, 4, "2024-03-20T00:00:00Z", None, None),
        (
            4,
            "bolt",
            1,
            3,
            "three",
            "C",
            5,
            "2024-04-02T00:00:00Z",
            "2024-04-01T23:00:00-02:00",
            ["first"],
        ),
        (5, "bolt", 2, 3, "three", "Go", 6, "2024-04-02T00:00:00Z", None, ["again"]),
        (6, "bolt", 2, None, None, None, None, None, None, None),
    ],
    "api_pages": [
        "fetch_id org run_no page http_status fetched_at body",
        (
            1,
            "acme",
            1,
            1,
            200,
            parse_timestamp("04-02 10:15"),
            make_page_body((1, "04-01"), (2, "03-01")),
        ),
        (
            1,
            "acme",
            1,
            2,
            200,
            parse_timestamp("04-02 10:15"),
            make_page_body((6, "02-01")),
        ),
        (
            1,
            "acme",
            1,
            3,
            200,
            parse_timestamp("04-02 10:15"),
            make_page_body((7, "04-02")),
        ),
        (1, "acme", 1, 4, 200, parse_timestamp("04-02 10:15"), make_page_body()),
        (
            2,
            "acme",
            2,
            1,
            200,
            parse_timestamp("04-03 10:15"),
            make_page_body((1, "04-03")),
        ),
        (2, "acme", 2, 2, 200, parse_timestamp("04-03 10:15"), make_page_body()),
        (
            3,
            "bolt",
            1,
            1,
            200,
            parse_timestamp("04-02 10:59"),
            make_page_body((3, "04-02")),
        ),
        (3, "bolt", 1, 2, 500, parse_timestamp("04-02 10:59"), make_page_body()),
        (4, "bolt", 2, 2, 200, parse_timestamp("04-03 10:00"), make_page_body()),
    ],
    "issue_pages": [
        "fetch_id org run_no page http_status fetched_at body",
        (1, "acme", 1, 1, 200, parse_timestamp("04-02 11:00"), json.dumps(ISSUES)),
        (1, "acme", 1, 2, 200, parse_timestamp("04-02 11:00"), make_page_body()),
    ],
    "events": [
        "event_id ts event_type value props",
        (1, parse_timestamp("01-10"), "view", 1.0, '{"k": 1}'),
        (1, parse_timestamp("01-20"), "click", 3.0, '{"k": 2}'),
        (2, parse_timestamp("01-12"), "click", 4.0, '{"k": "7"}'),
        (3, parse_timestamp("01-18"), None, float("inf"), None),
        (4, None, "view", 9.0, '{"k": 9}'),
    ],
    "repo_json": [
        "line_id org run_no body",
        (
            1,
            "acme",
            1,
            '{"id": 1, "name": "n", "pushedAt": "2024-04-01T00:00:00Z", "forks_count": "1.2k"}',
        ),
        (
            2,
            "acme",
            2,
            '{"id": 2, "name": "n", "pushed_at": null, "forks_count": 5, "score": 0.5}',
        ),
        (3, "acme", 2, '{"id": 3, "cut off on purp'),
    ],
    "raw_schema": [
        "column_name data_type is_nullable since_version",
        ("id", "bigint", False, 3),
    ],
}


@pytest.fixture(scope="module")
def known_dir(sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("known")
    for table_name, (header, *rows) in TABLES.items():
        records = [dict(zip(header.split(), row, strict=True)) for row in rows]
        schema = pq.read_schema(f"{sample_dir}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def test_column_profile_for_populated_and_all_null_columns(spark, known_dir):
    profile_df = upkeep.raw_column_profile(spark, known_dir)
    assert to_multiset(
        profile_df.filter("column_name IN ('language', 'mirror_url')")
    ) == to_multiset(
        [
            ("1", "language", 2, 1, True),
            ("2", "language", 4, 1, True),
            ("3", "language", 1, 0, True),
            ("1", "mirror_url", 2, 2, False),
            ("2", "mirror_url", 4, 4, False),
            ("3", "mirror_url", 1, 1, False),
        ]
    )
