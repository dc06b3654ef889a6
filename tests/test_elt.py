"""Tests for staging, marts and the CLI, using eleven rows with hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, to_date

from siltflow.cli import main
from siltflow.models import repos
from siltflow.models.issues import ISSUES, ISSUES_PER_REPO, STAGED_ISSUES
from siltflow.models.repos import DEFAULT_MARTS, REPOS, STAGED_REPOS
from siltflow.operators.lookback import Lookback
from siltflow.operators.staging import apply_staging_model
from siltflow.plans.adopt import import_raw_tables
from siltflow.plans.elt import Source, run_elt
from siltflow.plans.staging import StagingRowCounter, refresh_staging, run_staging
from siltflow.plans.upkeep import compact_raw_tables
from siltflow.sources.deliveries import saved_pages
from siltflow.storage.lake import Lake, Load
from siltflow.storage.table import Table
from tests.helpers import (
    parse_utc,
    to_multiset,
    make_pages_df,
    count_parquet_rows,
    settings,
    corrupt_parquet_files,
    get_file_mtimes,
    table,
)

AS_OF = "2024-03-31"

# Columns: load ID, id, name, stars, forks, language, updated_at, pushed_at. All timestamps are in 2024.
EDGE_ROWS = [
    ("1", 1, "alpha", 10, 1, "Python", "03-25 10:00", "03-01 09:00"),
    ("1", 2, "beta", 0, 0, "Python", "03-24", "03-01 23:59:59"),
    ("1", 3, "gamma", 1, 0, None, "03-26", None),
    ("1", 4, None, 50, 5, "Go", "03-26", "03-02"),
    ("1", 5, "delta", 99, 9, "Go", "03-23 23:59:59", "03-02"),
    ("1", 6, "eps", None, None, "Rust", "03-27", "03-03"),
    ("1", 7, "zeta", 1, 0, "Python", "03-28", "03-10"),
    ("2", 1, "alpha", 14, 0, "Python", "03-29", "03-29"),
    ("2", 8, "eta", 3, 2, "", "03-28", "03-11"),
    ("2", 9, "theta", 5, 1, "Go", "04-02", "03-12"),
    ("2", 10, "iota", 6, 2, "Go", "03-30 12:00", "03-20"),
]
OTHER_LANGUAGES = [
    ("Go", 2, 5.5, 1.5),
    ("", 1, 3.0, 2.0),
    ("Rust", 1, None, None),
    ("Unknown", 1, 1.0, 0.0),
]
PUSH_DATES = [None, *(date(2024, 3, day) for day in (1, 3, 10, 11, 12, 20, 29))]


def make_raw_df(spark, rows=EDGE_ROWS):
    schema = """_row_id string, _load_id string, id bigint, name string, stargazers_count bigint,
        forks_count bigint, language string, updated_at timestamp, pushed_at timestamp"""
    typed_rows = [
        (str(n), *row[:6], *(t and parse_utc(f"2024-{t}") for t in row[6:]))
        for n, row in enumerate(rows)
    ]
    return table(spark, schema, *typed_rows)


def read_rows_in_file_order(lake_table):
    files = sorted(urlsplit(file).path for file in lake_table.read().inputFiles())
    return [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]


def transform(lake, **options):
    return run_elt(
        lake, [Source(REPOS, STAGED_REPOS)], DEFAULT_MARTS, skip_ingest=True, **options
    )


@pytest.mark.parametrize(
    ("mode", "staged", "python", "counts", "means"),
    [
        (
            "append",
            10,
            (4, 6.2, 0.2),
            [1, 2] + [1] * 6,
            [1.0, 1.5, 1.33, 1.25, 1.2, 1.17, 1.14, 1.14],
        ),
        ("merge", 9, (3, 5.0, 0.0), [1] * 8, [1.0] * 8),
    ],
)
def test_builds_marts_in_append_and_merge_modes(
    spark, lake, mode, staged, python, counts, means
):
    import_raw_tables(lake, REPOS, {"repos": make_raw_df(spark)})
    mtimes_before = get_file_mtimes(lake.root)
    report = transform(lake, as_of=AS_OF, mode=mode)

    assert read_rows_in_file_order(lake.mart("repos_per_language")) == [
        ("Python", *python),
        *OTHER_LANGUAGES,
    ]
    assert read_rows_in_file_order(lake.mart("daily_activity")) == list(
        zip(PUSH_DATES, counts, means, strict=True)
    )
    assert [step.row_count for step in report.steps] == [
        0,
        staged,
        staged,
        staged - 1,
        5,
        8,
    ]
    assert [layer.layer for layer in report.layers if layer.size_mib > 0] == [
        "raw",
        "staging",
        "marts",
    ]
    assert (
        get_file_mtimes(f"{lake.root}/raw") | get_file_mtimes(f"{lake.root}/control")
        == mtimes_before
    )


def test_calendar_rolling_average_and_half_away_rounding(spark):
    recent_df = Lookback(7, AS_OF).filter(
        apply_staging_model(make_raw_df(spark), STAGED_REPOS)
    )
    daily_totals_df = repos.PUSH_TOTALS.of(
        recent_df.withColumn("push_date", to_date("pushed_at"))
    )
    means = [
        row.rolling_7d_avg
        for row in repos.calendar_activity_mart(daily_totals_df).collect()
    ]
    assert means == [2.0, 1.0, 0.14, 0.29, 0.43, 0.14, 0.14]
    language_means_df = repos.language_means(
        repos.LANGUAGE_TOTALS.of(recent_df), rounding="half_away"
    )
    assert to_multiset(language_means_df) == to_multiset(
        [("Python", 4, 6.3, 0.3), *OTHER_LANGUAGES]
    )


def test_staging_is_sorted_newest_first_across_files(spark, lake):
    raw_df = make_raw_df(
        spark, [("1", 11, "untimed", 0, 0, None, None, None), *EDGE_ROWS]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        run_staging(lake, STAGED_REPOS, raw_df)
    assert len(lake.staging("repos").read().inputFiles()) > 1
    *timestamps, last_timestamp = [
        row[8] for row in read_rows_in_file_order(lake.staging("repos"))
    ]
    assert (timestamps, last_timestamp) == (sorted(timestamps, reverse=True), None)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_fails_staging_skips_marts_and_preserves_previous_output(
    spark, lake, ansi
):
    overflow_value = 3_000_000_000
    null_name_row = ("3", 20, None, overflow_value, 0, "C", None, None)
    run_staging(lake, STAGED_REPOS, make_raw_df(spark, [*EDGE_ROWS, null_name_row]))
    import_raw_tables(
        lake,
        REPOS,
        {
            "repos": make_raw_df(
                spark, [("3", 20, "huge", overflow_value, 0, "C", "03-30", None)]
            )
        },
    )
    raises_overflow = pytest.raises(
        PySparkException, match="stargazers_count does not fit int: 3000000000"
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), raises_overflow:
        transform(lake, as_of=AS_OF)
    assert lake.staging("repos").read().count() == 10
    assert not Path(lake.layer_folder("marts")).exists()


@pytest.mark.parametrize(
    ("rows", "counts"), [(EDGE_ROWS, (10, 9)), (EDGE_ROWS[3:4], (0, 0)), ([], (0, 0))]
)
def test_row_counter_does_not_rescan_observed_table(spark, lake, rows, counts):
    row_counter = StagingRowCounter(Lookback(7, AS_OF))
    run_staging(lake, STAGED_REPOS, make_raw_df(spark, rows), tally=row_counter)
    corrupt_parquet_files(lake.root)
    assert row_counter.counts(STAGED_REPOS, lake.staging("repos").read()) == counts


def test_lookback_is_relative_to_current_time_by_default():
    assert abs(Lookback().cutoff - (datetime.now(UTC) - timedelta(days=7))) < timedelta(
        minutes=1
    )


def test_incremental_staging_matches_full_rebuild_after_write_failure(
    spark, lake, monkeypatch
):
    later_rows = [
        ("3", 2, None, 1, 1, "C", "03-30", None),
        ("4", 2, "stale", 1, 1, "C", "03-25", None),
    ]
    raw_df = make_raw_df(spark, EDGE_ROWS + later_rows)

    def refresh(load_ids, df):
        completed_loads = [(load_id, 0, None) for load_id in load_ids]
        audit_df = table(
            spark,
            "load_id string, status long, inserted_at timestamp",
            *completed_loads,
        )
        return to_multiset(
            refresh_staging(lake, STAGED_REPOS, REPOS, df, audit_df).changes,
            "repo_id",
            "action",
        )

    def fail_append(self, rows):
        raise OSError("storage is away")

    refresh("1", raw_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", fail_append)
        refresh("12", raw_df)
    assert refresh("123", raw_df.filter("_load_id > '1'")) == to_multiset(
        [(2, "delete")]
    )
    assert refresh("1234", raw_df.filter("_load_id > '3'")) == to_multiset([])
    mtimes_before = get_file_mtimes(lake.root)
    assert refresh("1234", raw_df) == to_multiset([])
    assert get_file_mtimes(lake.root) == mtimes_before
    assert to_multiset(lake.staging("repos").read()) == to_multiset(
        apply_staging_model(REPOS.current(raw_df), STAGED_REPOS)
    )


def test_full_rebuild_resets_incremental_state(spark, lake):
    import_raw_tables(lake, REPOS, {"repos": make_raw_df(spark)})
    modes = ["incremental", "incremental", "append", "incremental"]
    steps = [
        run_elt(lake, [Source(REPOS, STAGED_REPOS)], [], mode=mode).steps[-1]
        for mode in modes
    ]
    assert [(step.status, step.row_count) for step in steps] == [
        ("written", 9),
        ("skipped", 0),
        ("written", 10),
        ("written", 9),
    ]


def test_cli_runs_selected_orgs_and_compacts(spark, tmp_path, capsys):
    def make_record(repo_id, language):
        return {
            "id": repo_id,
            "name": "n",
            "language": language,
            "updated_at": "2024-03-30T23:30:00-05:00",
        }

    org_b_pages_df = make_pages_df(
        spark, [make_record(2, "C")], [], fetch_id=2, org="b"
    )
    make_pages_df(spark, [make_record(1, "Go")], []).union(
        org_b_pages_df
    ).write.parquet(str(tmp_path / "pages"))
    lake = Lake(spark, str(tmp_path / "lake"))
    run_args = [
        "--lake",
        lake.root,
        "run",
        "--pages",
        str(tmp_path / "pages"),
        "--as-of",
        AS_OF,
    ]

    main([*run_args, "--org", "b"])
    assert to_multiset(
        lake.mart("repos_per_language").read(), "language", "repo_count"
    ) == to_multiset([("C", 1)])
    main(run_args)
    main(["--lake", lake.root, "compact"])
    main(run_args)
    assert to_multiset(
        lake.staging("repos").read(), "repo_id", "updated_at"
    ) == to_multiset((repo_id, datetime(2024, 3, 31, 4, 30)) for repo_id in (1, 2))
    main(["--lake", lake.root, "superseded"])
    assert capsys.readouterr().out == ""


def test_reruns_write_plain_parquet_and_leave_no_stale_data(spark, lake):
    import_raw_tables(lake, REPOS, {"repos": make_raw_df(spark)})
    first_report = transform(lake, as_of=AS_OF)
    row_count = count_parquet_rows(lake.root)
    assert (transform(lake, as_of=AS_OF), count_parquet_rows(lake.root)) == (
        first_report,
        row_count,
    )
    for output_table in (
        lake.staging("repos"),
        *(lake.mart(mart.name) for mart in DEFAULT_MARTS),
    ):
        assert to_multiset(spark.read.parquet(output_table.path)) == to_multiset(
            output_table.read()
        )
        assert (
            pq.read_table(output_table.path).column_names == output_table.read().columns
        )
    compact_raw_tables(lake, REPOS)
    assert count_parquet_rows(lake.layer_folder("raw")) == len(EDGE_ROWS) - 1


def test_refresh_reads_only_new_loads_and_sorts_newest_first(spark, lake):
    for load_id in "12":
        corrupt_parquet_files(lake.layer_folder("raw"))
        lake.raw("repos").write_loads(
            make_raw_df(spark).filter(col("_load_id") == load_id)
        )
        lake.record([Load(load_id, "repos")])
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            transform(lake, as_of=AS_OF, mode="incremental")
    assert [row[0] for row in read_rows_in_file_order(lake.staging("repos"))] == [
        9,
        10,
        1,
        7,
        8,
        6,
        3,
        2,
        5,
    ]


def test_load_committed_during_refresh_is_not_skipped(spark, lake, monkeypatch):
    import_raw_tables(lake, REPOS, {"repos": make_raw_df(spark, EDGE_ROWS[:1])})
    original_read = Table.read
    pending_rows = [row for row in EDGE_ROWS[1:] if row[2]]

    def read_then_commit_load(self, *args, **kwargs):
        df = original_read(self, *args, **kwargs)
        if self.path == lake.audit.path:
            load_id = f"9{len(pending_rows)}"
            lake.raw("repos").write_load(
                make_raw_df(spark, [pending_rows.pop(0)]), load_id
            )
            lake.record([Load(load_id, "repos")])
        return df

    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", read_then_commit_load)
        transform(lake, as_of=AS_OF, mode="incremental")
    transform(lake, as_of=AS_OF, mode="incremental")
    assert to_multiset(lake.staging("repos").read(), "repo_id") == to_multiset(
        lake.raw("repos").read(), "id"
    )


@pytest.mark.parametrize("mode", ["merge", "incremental"])
def test_builds_issues_mart_from_issue_and_repo_pages(spark, lake, mode):
    def make_issue(issue_id, repo_id, day, **fields):
        return {
            "id": issue_id,
            "repo_id": repo_id,
            "title": "t",
            "updated_at": f"2024-03-{day}T00:00:00Z",
            **fields,
        }

    first_batch = [
        make_issue(1, 7, 25, labels=[{"name": "old"}]),
        make_issue(2, 7, 26, comments=4),
        make_issue(3, 7, 10),
    ]
    second_batch = [
        make_issue(
            1, 7, 27, state="open", comments="12", labels=[None, {"name": "bug"}]
        ),
        make_issue(4, 8, 28),
    ]
    issue_pages_df = make_pages_df(spark, first_batch, []).union(
        make_pages_df(spark, second_batch, [], fetch_id=2, run_no=2)
    )
    repo_pages_df = make_pages_df(
        spark, [{"id": 7, "name": "seven", "updated_at": "2024-03-30T00:00:00Z"}], []
    )
    sources = [
        Source(REPOS, STAGED_REPOS, saved_pages(repo_pages_df)),
        Source(ISSUES, STAGED_ISSUES, saved_pages(issue_pages_df)),
    ]
    for _ in range(2):
        run_elt(lake, sources, [ISSUES_PER_REPO], as_of=AS_OF, mode=mode)
        assert to_multiset(lake.mart("issues_per_repo").read()) == to_multiset(
            [(7, "seven", "Unknown", 2, 1, 4, 2), (8, None, None, 1, 0, 0, 0)]
        )
