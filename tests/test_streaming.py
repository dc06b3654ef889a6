"""Tests for streaming jobs with multiple micro-batches, out-of-order data and mid-batch failures."""

from dataclasses import replace
from itertools import product
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from siltflow.models.repo_streams import RUNNING_LANGUAGES, language_versions
from siltflow.models.repos import FEED_REPOS, REPOS, STAGED_REPOS, repos_per_language
from siltflow.operators.lookback import Lookback
from siltflow.operators.nested import with_timestamps
from siltflow.operators.staging import apply_staging_model
from siltflow.operators.versions import prefer_lowest, rank_key, sortable_rank_key
from siltflow.plans.loads import QUARANTINE
from siltflow.plans.resource import read_raw
from siltflow.storage import folders
from siltflow.storage.table import Table
from siltflow.streaming.ingest import start_ingest, start_json_staging
from siltflow.streaming.versions import (
    KeyedTable,
    start_deduplication,
    start_incremental_mart,
)
from tests.helpers import parse_utc, to_multiset, table

FEED_SCHEMA = """record_id bigint, org string, run_no int, id bigint, updated_at string, name string,
    language string, stargazers_count bigint, forks_count bigint"""
LOOKBACK_WINDOW = Lookback(7, "2024-04-10")


def record(record_id, repo_id, day, name="n", language="Go", run_no=1):
    return (
        record_id,
        "acme",
        run_no,
        repo_id,
        f"2024-04-{day:02d}T00:00:00Z",
        name,
        language,
        record_id,
        None,
    )


class StreamHarness:
    """Write test batches to a landing directory and restart the streaming query for each one."""

    def __init__(self, spark, lake, schema, start):
        self.spark = spark
        self.folder = f"{lake.root}/landing"
        self.schema = schema
        self.start = start

    def deliver(self, *rows):
        if rows:
            table(self.spark, self.schema, *rows).write.mode("append").parquet(
                self.folder
            )
        self.start(
            self.spark.readStream.schema(self.schema).parquet(self.folder)
        ).awaitTermination()

    def deliver_and_fail_after(self, name, *rows):
        """Inject a failure after table ``name`` is written but before Spark commits the micro-batch."""
        original_write = Table._write

        def write_then_fail(target_table, df, kind):
            result = original_write(target_table, df, kind)
            if target_table.path.endswith(name):
                raise OSError("connection lost")
            return result

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(Table, "_write", write_then_fail)
            self.deliver(*rows)


def test_incremental_mart_matches_full_rebuild_after_each_batch(spark, lake):
    rng, names = Random(2), ["n", "n", None]
    records = [
        record(
            n, rng.randrange(8), rng.randint(1, 6), rng.choice(names), rng.choice("abc")
        )
        for n in range(40)
    ]
    records = rng.sample(records * 2, 48)
    mart = replace(RUNNING_LANGUAGES, fold_every=2)

    def start_query(feed_df):
        return start_incremental_mart(
            language_versions(feed_df, LOOKBACK_WINDOW), lake, mart
        )

    harness = StreamHarness(spark, lake, FEED_SCHEMA, start_query)
    for batch_id in range(4):
        batch = records[12 * batch_id : 12 * (batch_id + 1)]
        if batch_id == 2:
            harness.deliver_and_fail_after("totals", *batch)
            harness.deliver()
        else:
            harness.deliver(*batch)
        cumulative_df = with_timestamps(
            table(spark, FEED_SCHEMA, *records[: 12 * (batch_id + 1)]), "updated_at"
        )
        expected_df = repos_per_language(
            LOOKBACK_WINDOW.filter(
                apply_staging_model(REPOS.current(cumulative_df), STAGED_REPOS)
            )
        )
        assert to_multiset(lake.mart(mart.name).read()) == to_multiset(expected_df)


def test_incremental_mart_drops_empty_groups(spark, lake):
    def start_query(feed_df):
        return start_incremental_mart(
            language_versions(feed_df, LOOKBACK_WINDOW), lake, RUNNING_LANGUAGES
        )

    harness = StreamHarness(spark, lake, FEED_SCHEMA, start_query)
    harness.deliver(record(1, 1, 4), record(2, 2, 4, language="C"))
    harness.deliver(record(3, 1, 5, language="C"), record(4, 2, 5, name=None))
    assert to_multiset(lake.mart(RUNNING_LANGUAGES.name).read()) == to_multiset(
        [("C", 1, 3.0, None)]
    )


def test_deduplication_emits_each_version_once_on_batch_replay(spark, lake):
    harness = StreamHarness(
        spark,
        lake,
        FEED_SCHEMA,
        lambda df: start_deduplication(df, lake, "t", ["id", "updated_at"]),
    )
    harness.deliver(record(1, 1, 9), record(2, 1, 9))
    harness.deliver_and_fail_after(
        "/t", record(3, 1, 9), record(4, 1, 1), record(4, 1, 1)
    )
    harness.deliver(record(5, 1, 1), record(6, 2, 1))
    assert to_multiset(
        lake.raw("t").read(), "id", "day(left(updated_at, 10))"
    ) == to_multiset([(1, 9), (1, 1), (2, 1)])


@pytest.mark.parametrize("last_written", ["cursors", "loads"])
def test_streaming_ingest_recovers_from_failure_before_or_after_audit_write(
    spark, lake, last_written
):
    harness = StreamHarness(
        spark, lake, FEED_SCHEMA, lambda df: start_ingest(df, lake, FEED_REPOS)
    )
    harness.deliver_and_fail_after(last_written, record(1, 1, 2), record(2, 2, 3))
    harness.deliver(
        record(3, 2, 3, run_no=2), record(4, 3, 3, run_no=2), record(5, 4, 1, run_no=2)
    )
    assert to_multiset(read_raw(lake, "repos"), "record_id") == to_multiset(
        [(1,), (2,), (4,)]
    )


def test_each_line_is_staged_or_quarantined_exactly_once(spark, lake):
    def start_query(lines_df):
        return start_json_staging(lines_df, lake, STAGED_REPOS, keep=["line_id"])

    # All but the first of these synthetic lines are intentionally invalid.
    bodies = [
        '{"id": 1, "name": ""}',
        '{"id": 1',
        '{"id": 2}',
        '{"id": 3, "name": "n", "forks_count": 2.5}',
    ]
    harness = StreamHarness(spark, lake, "line_id int, body string", start_query)
    harness.deliver_and_fail_after("staging/repos", *enumerate(bodies))
    harness.deliver()
    assert to_multiset(
        lake.staging("repos").read(), "line_id", "language"
    ) == to_multiset([(0, "Unknown")])
    expected_reasons = ["not_a_json_object", "missing_name", "invalid_forks_count"]
    quarantine_df = lake.control("staged_repos", QUARANTINE).read()
    assert to_multiset(quarantine_df, "body", "reason") == to_multiset(
        zip(bodies[1:], expected_reasons, strict=True)
    )


def test_keyed_table_compaction_preserves_latest_rows(spark, lake):
    keyed_table = KeyedTable(lake.raw("t"), ["id"], ["version"], fold_every=2)
    for batch_id, rows in [
        (0, [(1, 1), (2, 5)]),
        (1, [(1, 2)]),
        (2, [(2, 4)]),
        (2, [(2, 4)]),
        (3, [(3, 1)]),
    ]:
        keyed_table.upsert(table(spark, "id int, version int", *rows), batch_id)
    assert to_multiset(keyed_table.read()) == to_multiset([(1, 2), (2, 5), (3, 1)])
    assert keyed_table.table.read().count() == 4


@pytest.mark.parametrize("job", ["ingest", "mart"])
def test_file_listing_cost_per_batch_stays_bounded(spark, lake, monkeypatch, job):
    def start_query(feed_df):
        if job == "ingest":
            return start_ingest(feed_df, lake, FEED_REPOS, fold_every=3)
        return start_incremental_mart(
            language_versions(feed_df, LOOKBACK_WINDOW),
            lake,
            replace(RUNNING_LANGUAGES, fold_every=3),
        )

    original_matching = folders.matching
    listings_by_batch = []

    def spy_matching(*args):
        listings_by_batch[-1].append(matches := original_matching(*args))
        return matches

    monkeypatch.setattr(folders, "matching", spy_matching)
    harness = StreamHarness(spark, lake, FEED_SCHEMA, start_query)
    for n in range(10):
        listings_by_batch.append([])
        harness.deliver(record(n, n, 5, run_no=n))
    costs = [len(listings) + sum(map(len, listings)) for listings in listings_by_batch]
    assert costs[7:] == costs[4:7]


def test_incremental_mart_updates_state_only_for_latest_versions_in_batch(spark, lake):
    queries = []

    def start_query(feed_df):
        queries.append(
            start_incremental_mart(
                language_versions(feed_df, LOOKBACK_WINDOW), lake, RUNNING_LANGUAGES
            )
        )
        return queries[-1]

    harness = StreamHarness(spark, lake, FEED_SCHEMA, start_query)
    harness.deliver(*(record(n, n, 5) for n in range(200)))
    harness.deliver(*(record(2**62 + n, 7, 6, language="C") for n in range(200)))
    (state_metrics,) = queries[-1].lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (200, 1)
    assert to_multiset(
        lake.control("repos_per_language", "totals").read().filter("language = 'C'"),
        "stars_sum",
    ) == to_multiset([(2**62 + 199,)])


def test_deduplication_state_store_contains_only_keys(spark, lake):
    StreamHarness(
        spark, lake, FEED_SCHEMA, lambda df: start_deduplication(df, lake, "t", ["id"])
    ).deliver(record(1, 5, 9))
    state_df = spark.read.format("statestore").load(lake.control("t", "progress").path)
    assert to_multiset(state_df, "key", "value") == to_multiset([((5,), (None,))])


def test_sortable_rank_key_matches_rank_key_ordering(spark):
    numbers = [None, -(2**63), -1, 0, 16, 2**63 - 1]
    strings = [None, "", " ", "a", "a ", "é", "\U0001f600"]
    timestamps = [None, parse_utc("1969-12-31"), parse_utc("2024-01-01")]
    df = table(
        spark, "s string, t timestamp, n long", *product(strings, timestamps, numbers)
    )
    order_by = ["s", "t", *prefer_lowest("n")]
    assert (
        df.orderBy(sortable_rank_key(df, order_by)).collect()
        == df.orderBy(rank_key(order_by)).collect()
    )
