"""Tests for incremental ingestion: cursors, failure recovery, schema drift and table maintenance."""

from collections import defaultdict
from dataclasses import replace
from random import Random

import pytest

from siltflow.models.repos import CURSOR, FEED_REPOS, LISTED_REPOS, TOPICS_TABLE
from siltflow.operators.cursors import Cursor, get_latest_state
from siltflow.plans.adopt import import_raw_tables
from siltflow.plans.ingest import (
    COLLISIONS,
    FAILED_FETCHES,
    read_batch_reports,
    ingest,
    write_loads,
)
from siltflow.plans.loads import QUARANTINE, read_schema_versions
from siltflow.plans.merge import compact_upserts, read_upserted, upsert
from siltflow.plans.resource import Resource, read_raw, read_saved_cursors
from siltflow.plans.upkeep import (
    compact_raw_tables,
    compact_control_tables,
    rebuild_cursors,
)
from siltflow.session import create_small_dataframe
from siltflow.sources.deliveries import (
    Delivery,
    build_delivery_from_pages,
    typed_records,
)
from siltflow.storage.lake import Lake
from siltflow.storage.table import Table
from tests.helpers import parse_utc, to_multiset, make_pages_df, get_file_mtimes, table


def make_timestamp(day):
    return None if day is None else f"2024-03-{day:02d}T12:00:00Z"


def feed(spark, *records):
    """Build a delivery from ``(org, run_no, id, day)`` records, each with one ``id@day`` topic."""
    schema = "record_id bigint, org string, run_no int, id bigint, updated_at string, topics array<string>"
    rows = [
        (record_id, org, run_no, key, make_timestamp(day), [f"{key}@{day}"])
        for record_id, (org, run_no, key, day) in enumerate(records)
    ]
    return Delivery(table(spark, schema, *rows))


def read_ingested_repos(lake):
    return to_multiset(read_raw(lake, "repos"), "org", "id", "day(updated_at)")


def read_topics(lake):
    return sorted(row.value for row in read_raw(lake, TOPICS_TABLE).collect())


def read_cursors(lake):
    return to_multiset(
        get_latest_state(read_saved_cursors(lake, FEED_REPOS), CURSOR),
        "org",
        "day(cursor_value)",
        "id",
    )


def simulate_sequential_ingest(records):
    """Return the IDs of the records that would be loaded by processing batches sequentially."""
    batches = defaultdict(list)
    for record_id, (org, run_no, key, day) in enumerate(records):
        batches[run_no, org].append((record_id, key, day))
    cursors = defaultdict(int)
    seen = set()
    loaded_ids = []
    for (_, org), batch in sorted(batches.items()):
        if any(key is None or day is None for _, key, day in batch):
            continue
        start_cursor = cursors[org]
        for record_id, key, day in batch:
            if day >= start_cursor and (org, key, day) not in seen:
                seen.add((org, key, day))
                loaded_ids.append(record_id)
                cursors[org] = max(cursors[org], day)
    return sorted(loaded_ids)


@pytest.mark.parametrize("cuts", [[8], [1, 5, 8]])
def test_backlog_ingest_matches_sequential_runs(spark, lake, cuts):
    rng = Random(7)
    records = []
    for _ in range(300):
        run_no = rng.randint(1, 8)
        key = None if rng.random() < 0.02 else rng.randrange(6)
        records.append(
            (rng.choice("abcde"), run_no, key, run_no // 2 + rng.randint(1, 3))
        )
    for last_run in cuts:
        ingest(
            lake,
            FEED_REPOS,
            Delivery(feed(spark, *records).records.filter(f"run_no <= {last_run}")),
        )
    rows = read_raw(lake, "repos").collect()
    assert sorted(row.record_id for row in rows) == simulate_sequential_ingest(records)
    assert len({row["_row_id"] for row in rows}) == len(rows) == len(read_topics(lake))
    loads = sorted({(row["_load_id"], row.run_no) for row in rows})
    assert [run_no for _, run_no in loads] == sorted({row.run_no for row in rows})


def test_cursor_is_inclusive_and_tracked_per_org(spark, lake):
    ingest(lake, FEED_REPOS, feed(spark, ("a", 1, 6, 27), ("a", 1, 7, 28)))
    second_delivery = feed(
        spark, ("a", 1, 6, 27), ("a", 1, 7, 28), ("a", 1, 8, 28), ("b", 1, 9, 1)
    )
    ingest(lake, FEED_REPOS, second_delivery)
    assert read_ingested_repos(lake) == to_multiset(
        [("a", 6, 27), ("a", 7, 28), ("a", 8, 28), ("b", 9, 1)]
    )
    assert read_cursors(lake) == to_multiset([("a", 28, 7), ("a", 28, 8), ("b", 1, 9)])

    mtimes_before = get_file_mtimes(lake.root)
    assert ingest(lake, FEED_REPOS, second_delivery).loads == ()
    assert get_file_mtimes(lake.root) == mtimes_before


def test_rejected_batch_does_not_advance_cursor_and_loads_once_fixed(
    spark, lake, caplog
):
    ingest(
        lake,
        FEED_REPOS,
        feed(spark, ("a", 1, 1, 20), ("a", 1, 2, None), ("b", 1, 3, 5)),
    )
    assert to_multiset(
        read_batch_reports(lake, FEED_REPOS), "org", "status"
    ) == to_multiset([("a", "rejected"), ("b", "loaded")])
    assert "1 batches rejected" in caplog.text
    assert read_cursors(lake) == to_multiset([("b", 5, 3)])
    ingest(lake, FEED_REPOS, feed(spark, ("a", 1, 1, 20), ("a", 1, 2, 3)))
    assert read_ingested_repos(lake) == to_multiset(
        [("a", 1, 20), ("a", 2, 3), ("b", 3, 5)]
    )


@pytest.mark.parametrize(
    ("failing", "rewrite"),
    [
        (TOPICS_TABLE, False),
        ("batches", False),
        ("loads", False),
        (TOPICS_TABLE, True),
        ("loads", True),
    ],
)
def test_recovers_from_write_failure_without_data_loss_or_duplicates(
    spark, lake, monkeypatch, failing, rewrite
):
    ingest(lake, FEED_REPOS, feed(spark, ("a", 1, 1, 1)))
    second_delivery = feed(spark, ("a", 2, 1, 2), ("a", 2, 2, 3))
    original_write = Table._write

    def write_or_fail(self, rows, kind):
        if self.path.endswith(failing):
            raise OSError("storage is away")
        return original_write(self, rows, kind)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_write", write_or_fail)
        ingest(lake, FEED_REPOS, second_delivery, rewrite=rewrite)
    assert (read_ingested_repos(lake), read_topics(lake), read_cursors(lake)) == (
        to_multiset([("a", 1, 1)]),
        ["1@1"],
        to_multiset([("a", 1, 1)]),
    )

    ingest(Lake(spark, lake.root), FEED_REPOS, second_delivery, rewrite=rewrite)
    versions = [(1, 2), (2, 3)] if rewrite else [(1, 1), (1, 2), (2, 3)]
    assert read_ingested_repos(lake) == to_multiset(
        ("a", *version) for version in versions
    )
    assert read_topics(lake) == [f"{key}@{day}" for key, day in versions]


def test_schema_evolution_adds_columns_and_preserves_mismatched_values(spark, lake):
    first_batch = [
        {
            "id": 1,
            "updated_at": make_timestamp(1),
            "size": 5,
            "mirror_url": None,
            "seenAt": make_timestamp(1),
        }
    ]
    second_batch = [
        {
            "id": 2,
            "updated_at": make_timestamp(2),
            "size": "big",
            "mirror_url": "u",
            "org": "its own",
        }
    ]
    ingest(
        lake,
        LISTED_REPOS,
        build_delivery_from_pages(make_pages_df(spark, first_batch, [])),
    )
    assert "mirror_url" not in read_raw(lake, "repos").columns
    report = ingest(
        lake,
        LISTED_REPOS,
        build_delivery_from_pages(make_pages_df(spark, second_batch, [], run_no=2)),
    )

    raw_df = read_raw(lake, "repos")
    assert dict(raw_df.dtypes)["seen_at"] == "timestamp"
    assert to_multiset(
        raw_df, "id", "size", "`size$text`", "mirror_url", "org", "`org$`"
    ) == to_multiset(
        [(1, 5, None, None, "acme", None), (2, None, "big", "u", "acme", "its own")]
    )
    old_version, new_version = (
        read_schema_versions(lake, "repos").orderBy("version").collect()
    )
    assert (old_version.previous_hashes, new_version.previous_hashes) == (
        [],
        [old_version.version_hash],
    )
    assert [load.schema_version_hash for load in report.loads] == [
        new_version.version_hash
    ]


def test_column_name_collisions_preserve_values_and_are_reported(spark, lake):
    colliding_record = {
        "id": 1,
        "updated_at": make_timestamp(1),
        "docsUrl": "b",
        "docs_url": "a",
        "votes": {"+1": 3, "-1": 0},
    }
    ingest(
        lake,
        LISTED_REPOS,
        build_delivery_from_pages(
            make_pages_df(
                spark,
                [
                    colliding_record,
                    {"id": 2, "updated_at": make_timestamp(1), "docsUrl": "c"},
                ],
                [],
            )
        ),
    )
    assert to_multiset(
        read_raw(lake, "repos"),
        "docs_url",
        "`docs_url$collided`",
        "`votes___1$collided`",
    ) == to_multiset(
        [
            ("a", '{"docs_url":"a","docsUrl":"b"}', '{"votes.+1":3,"votes.-1":0}'),
            ("c", None, None),
        ]
    )
    collisions_df = lake.control("repos", COLLISIONS).read()
    assert to_multiset(collisions_df, "column_name", "row_count") == to_multiset(
        [("docs_url", 1), ("votes___1", 1)]
    )


@pytest.mark.parametrize(
    ("tolerance", "stored_type"), [(0.25, "bigint"), (0, "string")]
)
def test_type_inference_respects_mismatch_tolerance(
    spark, lake, tolerance, stored_type
):
    records = [
        {"id": n, "updated_at": make_timestamp(1), "size": size}
        for n, size in enumerate([1, 2, 3, "big"])
    ]
    ingest(
        lake,
        replace(LISTED_REPOS, misfit_tolerance=tolerance),
        build_delivery_from_pages(make_pages_df(spark, records, [])),
    )
    assert dict(read_raw(lake, "repos").dtypes)["size"] == stored_type


def test_typed_deliveries_conform_to_stored_schema(spark, lake):
    resource = Resource(
        "parts", Cursor("at", key=("shop", "code")), types={"shop": "text"}
    )
    base_schema = "shop string, code int, at string"
    ingest(
        lake,
        resource,
        Delivery(
            table(
                spark,
                f"{base_schema}, price double, n int",
                ("x", 1, make_timestamp(1), 0.5, 1),
            )
        ),
    )
    ingest(
        lake,
        resource,
        Delivery(
            table(
                spark,
                f"{base_schema}, price int, n string",
                ("y", 1, make_timestamp(1), 2, "few"),
            )
        ),
    )
    assert to_multiset(
        read_raw(lake, "parts"), "shop", "code", "price", "n", "`n$text`"
    ) == to_multiset([("x", 1, 0.5, 1, None), ("y", 1, 2.0, None, "few")])


@pytest.mark.parametrize("as_json", [True, False])
def test_key_and_cursor_support_nested_and_camel_case_source_fields(
    spark, lake, as_json
):
    resource = Resource(
        "tickets",
        Cursor("meta__updated_at", key=("ticket_id",)),
        types={"ticket_id": "text"},
        spellings=("ticketId", "meta.updatedAt"),
    )
    records = [
        {"ticketId": "t-1", "meta": {"updatedAt": make_timestamp(day)}}
        for day in (1, 2, 2)
    ]
    if as_json:
        delivery = build_delivery_from_pages(make_pages_df(spark, records, []))
    else:
        typed_df = create_small_dataframe(
            spark, records, "ticketId string, meta struct<updatedAt: string>"
        )
        delivery = typed_records(typed_df)(["any org"])
    ingest(lake, resource, delivery)
    raw_df = read_raw(lake, "tickets")
    assert raw_df.count() == 2
    assert to_multiset(
        resource.current(raw_df), "ticket_id", "day(meta__updated_at)"
    ) == to_multiset([("t-1", 2)])


def test_resource_rejects_unnormalized_column_names():
    with pytest.raises(ValueError, match="updatedAt"):
        Resource("tickets", Cursor("updatedAt", key=("id",)))


def test_invalid_records_are_quarantined_without_rejecting_batch(spark, lake):
    lenient_resource = replace(FEED_REPOS, on_unusable="quarantine")
    ingest(
        lake,
        lenient_resource,
        feed(spark, ("a", 1, 1, 1), ("a", 1, None, 2), ("a", 1, 3, None)),
    )
    assert read_ingested_repos(lake) == to_multiset([("a", 1, 1)])
    quarantine_df = lake.visible(lake.control("repos", QUARANTINE))
    assert to_multiset(
        quarantine_df, "reason", "get_json_object(record, '$.record_id')"
    ) == to_multiset([("no_key", "1"), ("no_cursor_value", "2")])


def test_failed_fetch_is_reported_once_and_loads_no_rows(spark, lake):
    truncated_pages_df = make_pages_df(
        spark, [{"id": 1, "updated_at": make_timestamp(1)}], "["
    )
    for _ in range(2):
        assert (
            ingest(
                lake, LISTED_REPOS, build_delivery_from_pages(truncated_pages_df)
            ).loads
            == ()
        )
    assert to_multiset(
        lake.control("repos", FAILED_FETCHES).read(), "outcome", "stop_page"
    ) == to_multiset([("bad_body", 2)])
    assert read_raw(lake, "repos") is None


def test_compaction_keeps_current_rows_and_ingest_resumes(spark, lake):
    initial_delivery = feed(spark, ("a", 1, 1, 1), ("a", 1, 2, 1), ("a", 2, 1, 2))
    ingest(lake, FEED_REPOS, initial_delivery)
    write_loads(lake, FEED_REPOS, feed(spark, ("a", 3, 9, 9)))
    compact_raw_tables(lake, FEED_REPOS)
    after_first_compaction = [
        to_multiset(lake.raw(name).read()) for name in ("repos", TOPICS_TABLE)
    ]
    compact_raw_tables(lake, FEED_REPOS)
    assert [
        to_multiset(lake.raw(name).read()) for name in ("repos", TOPICS_TABLE)
    ] == after_first_compaction
    assert [rows.total() for rows in after_first_compaction] == [2, 2]

    compact_control_tables(lake, FEED_REPOS)
    assert read_saved_cursors(lake, FEED_REPOS).count() == 1
    assert ingest(lake, FEED_REPOS, initial_delivery).loads == ()
    ingest(lake, FEED_REPOS, feed(spark, ("a", 4, 1, 2), ("a", 4, 3, 2)))
    assert read_topics(lake) == ["1@2", "2@1", "3@2"]


def test_skipped_records_are_ingested_after_cursor_rebuild(spark, lake):
    raw_df = table(
        spark,
        "org string, updated_at timestamp, id bigint",
        ("a", parse_utc(make_timestamp(1)), 1),
    )
    advanced_cursor_df = table(
        spark,
        "org string, cursor_value timestamp, id bigint",
        ("a", parse_utc(make_timestamp(30)), None),
    )
    import_raw_tables(lake, FEED_REPOS, {"repos": raw_df}, state=advanced_cursor_df)
    delivery = feed(spark, ("a", 1, 1, 1), ("a", 1, 3, 5))
    ingest(lake, FEED_REPOS, delivery)
    assert read_ingested_repos(lake) == to_multiset([("a", 1, 1)])

    rebuild_cursors(lake, FEED_REPOS, read_raw(lake, "repos"))
    ingest(lake, FEED_REPOS, delivery)
    assert read_ingested_repos(lake) == to_multiset([("a", 1, 1), ("a", 3, 5)])


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, lake):
    old_ts = parse_utc("2024-01-01")
    new_ts = parse_utc("2024-01-02")
    target = lake.staging("t")
    quarantine = lake.control("t", QUARANTINE)
    existing_rows = [(1, old_ts, 1), (2, new_ts, 2), (3, None, 3)]
    target.replace(table(spark, "id long, updated_at timestamp, a int", *existing_rows))
    incoming_rows = [
        (1, old_ts, 10),
        (2, old_ts, 20),
        (3, old_ts, 30),
        (4, old_ts, 40),
        (None, new_ts, 50),
    ]
    changes_df = table(spark, "id long, updated_at timestamp, b int", *incoming_rows)
    mtimes_before = get_file_mtimes(target.path)
    actions_df = upsert(target, FEED_REPOS, changes_df, quarantine)
    assert to_multiset(actions_df) == to_multiset(
        [(1, "replaced"), (3, "replaced"), (4, "inserted")]
    )
    assert to_multiset(quarantine.read(), "b", "reason") == to_multiset(
        [(50, "no_key")]
    )
    upsert(target, FEED_REPOS, changes_df, quarantine)
    upsert(
        target,
        FEED_REPOS,
        table(spark, "id long, updated_at timestamp, b int", (4, old_ts, 41)),
        quarantine,
    )
    expected = to_multiset([(1, None, 10), (2, 2, None), (3, None, 30), (4, None, 41)])
    assert to_multiset(read_upserted(target, FEED_REPOS), "id", "a", "b") == expected
    assert mtimes_before.items() <= get_file_mtimes(target.path).items()
    compact_upserts(target, FEED_REPOS)
    assert to_multiset(spark.read.parquet(target.path), "id", "a", "b") == expected
