"""Small input tables sampled from short lists of edge-case values, so ties and collisions are frequent.

All data is synthetic, including the deliberately malformed JSON and timestamps.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import parse_utc

Row = dict[str, Any]

ORGS = ["acme", "Acme", "acme ", "", "örg/1", "beta", "gamma", "delta"]
IDS = [-(2**63), -7, 0, *range(1, 22), 2**63 - 1]
NAMES = [None, "", "tool", "Tool", "line\nbreak", "\U0001f600", "￿"]
LANGUAGES = [None, "", "Unknown", "Go", "go", "Go ", "é", "é", "none"]
TOPICS = [None, "", "cli", "CLI", "web"]
COUNTS = [None, 0, 1, 2, 5, 6, -3, 2**31 - 1]
LOAD_IDS = [
    "1706756405.10",
    "1706756405.100",
    "1709251200",
    "1710300600.5",
    "1711324800",
    "17119.0",
    "a/b=c%",
]
TIMESTAMPS = [
    parse_utc(text)
    for text in (
        "1969-12-31 23:59:59.5",
        "2000-01-01",
        "2024-01-26",
        "2024-02-29 23:59:59.999999",
        "2024-03-01",
        "2024-03-10 02:30",
        "2024-03-13 03:30",
        "2024-03-23 23:59:59.999999",
        "2024-03-24",
        "2024-03-24 00:00:01",
        "2024-03-24 00:00:02",
        "2024-03-24 00:00:59",
        "2024-03-31",
        "2024-04-01",
        "2024-04-01 12:30",
        "2024-04-02 01:00:00.25",
        "2024-04-05",
        "2024-11-03 04:00",
        "2024-11-03 05:00",
    )
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-04-01",
    "2024-04-01T10:00:00",
    "2024-04-01 10:00:00Z",
    "2024-04-01T10:00:00Z\n",
    "2024-04-01T24:00:00Z",
    "2024-04-01T10:00:00.1234567Z",
    "2023-02-29T10:00:00Z",
]
TYPE_MISMATCH_VALUES = [
    *("17", "-0012", "+5", " 7", "1.2k"),
    *(2.5, 2.0, 3e9, True, 2**31, 2**63, 10**40),
    *([], [1, "a"], {"z": 1, "a": None}),
]
INVALID_JSON_BODIES = [
    *(None, "", " ", "null", "7", '"text"'),
    *("[", '[{"id": 1}', '{"id": 1'),
    *("[] x", '{"id": 1} x', '{"id": 1},{"id": 2}', "{'id': 1}"),
]
EVENT_TIMES = [
    "1999-01-01",
    "2023-12-31 23:59",
    "2024-01-01",
    "2024-01-15",
    "2024-01-16",
    "2024-03-10 02:30",
]
EVENT_PROPS = [
    None,
    "[1]",
    '{"k": 1',
    '{"k": 2}',
    '{"k": "3"}',
    '{"k": 4.0}',
    '{"K": 5}',
]
EXTRA_FIELDS: list[Row] = [
    {"pushedAt": "2024-04-01T00:00:00Z"},
    {"healthScore": 1},
    {"healthScore": 0.5},
    {"health score": "high"},
    {"mirror_url": "https://mirror.example/x"},
    {"never": None},
    {"empty": {}},
    {"": 1},
    {"a.b": 1, "a": {"b": "x"}},
    {'it\'s "odd"? `yes`': {"é": True}},
    {"run_no": "mine", "_row_id": 5, "org": 1},
    {"license": {"text": "terms"}},
    {"settings": {"docsURL": "u", "docs_url": None}},
    {"settings": {"docsURL": "u", "SLA-Tier": 2}},
    {"grid": [[1, 2], [], [None, [3]], "x", {"value": 4}]},
    {
        "deep": {
            "l2": {
                "l3": {
                    "l4": {
                        "l5": [{"l7": {"l8": {"l9": {"l10": "2024-01-01T00:00:00Z"}}}}]
                    }
                }
            }
        }
    },
    {
        "rulesets": [
            {"name": "main", "enforced": True, "branches": ["a", None, 3]},
            None,
            5,
            {},
        ]
    },
    {
        "rulesets": [
            {"name": 1, "enforced": "yes", "branches": "all"},
            {"branches": [["x"]]},
        ]
    },
    {"rulesets": [{"ruleName": "a"}, {"rule_name": "b"}]},
    {"rulesets": [{"ruleName": "a", "rule_name": "b"}]},
    {"rulesets": {"name": "not a list"}},
]


def write(output_dir: Path, like: Path, seed: int = 1) -> None:
    """Write the generated tables to ``output_dir``, using the schemas of the tables in ``like``."""
    for name, rows in EdgeCaseGenerator(seed).tables().items():
        schema = pq.read_schema(like / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


class EdgeCaseGenerator(Random):
    def tables(self) -> dict[str, list[Row]]:
        repos = [self.landed_repo(n) for n in range(160)]
        return {
            "raw_repos": repos,
            "raw_repo_topics": [self.topic(n, repos) for n in range(300)],
            "raw_issues": [self.issue(n) for n in range(80)],
            "load_log": self.audit_trail(),
            "cursor_state": [self.cursor(org) for org in [*ORGS[:-2], "idle"]],
            "repo_feed": self.with_repeats([self.delivery(n) for n in range(240)]),
            "api_pages": self.with_repeats(
                [
                    page
                    for n in range(70)
                    for page in self.fetch(n, self.drifting_record)
                ]
            ),
            "repo_json": [self.line(n) for n in range(260)],
            "events": self.with_repeats([self.event() for _ in range(120)]),
            "raw_schema": [
                {
                    "column_name": name,
                    "data_type": dtype,
                    "is_nullable": True,
                    "since_version": version,
                }
                for name, dtype, version in [
                    ("id", "bigint", 1),
                    ("mirror_url", None, 2),
                    ("never", None, 4),
                ]
            ],
            "issue_pages": self.with_repeats(
                [page for n in range(70) for page in self.fetch(n, self.listed_issue)]
            ),
        }

    def rarely(self) -> bool:
        return self.random() < 0.03

    def with_repeats(self, rows: list[Row]) -> list[Row]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def instant(self) -> datetime | None:
        return self.choice([None, *TIMESTAMPS])

    def time_text(self, run_no: int | None = None) -> str | None:
        """Return an ISO timestamp with a random offset, occasionally invalid. Later runs tend to get later times."""
        if self.rarely():
            return self.choice(INVALID_TIMESTAMPS)
        timestamp = self.choice(
            TIMESTAMPS[: 3 + 2 * run_no][-6:] if run_no else TIMESTAMPS
        )
        tz = timezone(timedelta(minutes=self.choice([0, 0, 330, -300])))
        return (
            timestamp.astimezone(tz)
            .isoformat()
            .replace("+00:00", self.choice(["Z", "+00:00"]))
        )

    def lineage(self, n: int) -> Row:
        return {
            "_row_id": self.choice("aA+￿\U0001f600") + str(n),
            "_load_id": self.choice(LOAD_IDS),
        }

    def repo(self) -> Row:
        return {
            "id": self.choice(IDS),
            "name": self.choice(NAMES),
            "full_name": self.choice([None, None, f"acme/{self.randrange(250)}"]),
            "description": self.choice(NAMES),
            "language": self.choice(LANGUAGES),
            "stargazers_count": self.choice(COUNTS),
            "forks_count": self.choice(COUNTS),
            "forks": 99,
            "private": self.choice([None, True, False]),
        }

    def landed_repo(self, n: int) -> Row:
        return {
            **self.repo(),
            **self.lineage(n),
            **{
                column: self.instant()
                for column in ("created_at", "updated_at", "pushed_at")
            },
            "owner__login": self.choice([None, *ORGS]),
            "owner__site_admin": self.choice([None, False]),
            "license__key": self.choice([None, "open"]),
            "archived": self.choice([None, False]),
        }

    def topic(self, n: int, repos: list[Row]) -> Row:
        parent_id = self.choice(repos)["_row_id"]
        return {
            "_row_id": self.lineage(n)["_row_id"],
            "_parent_id": parent_id.swapcase() if self.rarely() else parent_id,
            "_list_idx": self.choice([0, 0, 1, 1, 2, 5, -1]),
            "value": self.choice(TOPICS),
        }

    def issue(self, n: int) -> Row:
        return self.lineage(n) | {
            "id": self.randrange(40),
            "repo_id": self.choice([None, 999, *IDS]),
            "title": self.choice(NAMES),
            "state": self.choice([None, "open", "Open", "closed"]),
            "comments": self.choice([*COUNTS, 2**62]),
            "updated_at": self.instant(),
        }

    def audit_trail(self) -> list[Row]:
        failed, _unlogged, *completed = self.sample(LOAD_IDS, len(LOAD_IDS))
        statuses = [
            (failed, 1),
            (completed[0], 2),
            ("no rows", 0),
            *((load, 0) for load in completed + completed[:2]),
        ]
        return [
            {
                "load_id": load,
                "status": status,
                "inserted_at": self.choice(TIMESTAMPS[2:15]),
            }
            for load, status in statuses
        ]

    def cursor(self, org: str) -> Row:
        return {
            "org": org,
            "cursor_value": self.choice([None, *TIMESTAMPS[:8]]),
            "seen_ids": self.choice(
                [None, self.choices([None, *IDS], k=15), self.choices(IDS, k=15)]
            ),
            "load_id": LOAD_IDS[0],
        }

    def record(self, run_no: int) -> Row:
        return self.repo() | {
            "id": None if self.random() < 0.01 else self.choice(IDS[:12]),
            "created_at": self.time_text(),
            "updated_at": self.time_text(run_no),
            "pushed_at": self.time_text(),
            "owner": self.choice([None, {"login": None}, {"login": "acme", "id": 3}]),
            "license": self.choice([None, {"key": "open", "name": None}]),
            "topics": self.choice([None, [], self.choices(TOPICS, k=3)]),
        }

    def drifting_record(self, run_no: int) -> Row:
        record = self.record(run_no)
        for key in list(record):
            if self.random() < (0.01 if key in ("id", "updated_at") else 0.12):
                record[key] = self.choice(TYPE_MISMATCH_VALUES)
            elif key not in ("id", "updated_at") and self.rarely():
                del record[key]
        return record

    def listed_issue(self, run_no: int) -> Row:
        return {
            "id": None if self.random() < 0.01 else self.randrange(60),
            "updated_at": self.time_text(run_no),
            "repo_id": self.choice([None, 999, "1", *IDS[:8]]),
            "title": self.choice([*NAMES, 7, "2024-01-01T00:00:00Z"]),
            "state": self.choice([None, "open", "open", "Open", "closed"]),
            "comments": self.choice([*COUNTS, "12", 2.5]),
            "labels": self.choice(
                [None, "bug", [], [None], [{"name": "a"}, {"name": "a"}, {}]]
            ),
            "reactions": self.choice([None, {"+1": 2}, {"+1": 2, "-1": 1}]),
        }

    def delivery(self, n: int) -> Row:
        run_no = self.choice([1, 2, 3, 5, 7, 8])
        metadata = {
            "org": self.choice(ORGS),
            "run_no": run_no,
            "fetched_at": TIMESTAMPS[-1],
        }
        return self.record(run_no) | metadata | {"record_id": n * 7919 % 1000 - 500}

    def fetch(self, n: int, make_record: Callable[[int], Row]) -> list[Row]:
        run_no = self.choice([1, 5, 6, 7])
        metadata = {
            "fetch_id": n - 5,
            "org": self.choice(ORGS),
            "run_no": run_no,
            "fetched_at": TIMESTAMPS[-1],
        }

        def make_page_body() -> str:
            records = [make_record(run_no) for _ in range(self.randint(1, 3))]
            records[0] |= self.choice(EXTRA_FIELDS[1:])
            return json.dumps(
                [*records, None, "{}", 2.0, [1]] if self.rarely() else records
            )

        bodies = [make_page_body() for _ in range(self.randint(0, 3))]
        bodies += [self.choice(["[]", " [\n] "]), make_page_body()]
        return [
            metadata
            | {
                "page": page,
                "http_status": self.choice([None, 204, 500]) if self.rarely() else 200,
                "body": (
                    self.choice(INVALID_JSON_BODIES) if self.random() < 0.06 else body
                ),
            }
            for page, body in enumerate(bodies, start=1)
            if not self.rarely()
        ]

    def line(self, n: int) -> Row:
        run_no = self.choice([1, 2, 4, 10])
        record = self.drifting_record(run_no) | self.choice(EXTRA_FIELDS[: 6 * run_no])
        body = json.dumps(
            record, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        if n < len(INVALID_JSON_BODIES):
            body = INVALID_JSON_BODIES[n]
        return {"line_id": n, "org": "acme", "run_no": run_no, "body": body}

    def event(self) -> Row:
        return {
            "event_id": self.randrange(45),
            "ts": self.choice([None, *map(datetime.fromisoformat, EVENT_TIMES)]),
            "event_type": self.choice([None, "Unknown", "view", "View"]),
            "value": self.choice(
                [None, 1.5, -2.25, float("nan"), float("inf"), float("-inf")]
            ),
            "props": self.choice(EVENT_PROPS),
        }
