"""Tests for table and lake storage, directory scans and the shared scratch folder."""

from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count

from siltflow.plans.upkeep import compact_small_files
from siltflow.session import (
    materialize,
    run_concurrently,
    create_scratch_folder,
    get_shared_folder,
)
from siltflow.sources.files import build_inventory, read_parquet_recursive
from siltflow.storage import folders, retention
from siltflow.storage.lake import Load, generate_load_ids
from siltflow.storage.table import MissingTableError
from tests.helpers import (
    to_multiset,
    count_parquet_rows,
    settings,
    corrupt_parquet_files,
    get_file_mtimes,
    table,
)

LOAD_SCHEMA = "_load_id string, n int"


def test_replace_accepts_dataframe_derived_from_same_table(spark, lake):
    mart_table = lake.mart("numbers")
    mart_table.replace(spark.range(3))
    assert (
        mart_table.replace(
            mart_table.read().selectExpr("id + 10 AS id").filter("id > 10")
        ).row_count
        == 2
    )
    assert to_multiset(mart_table.read()) == to_multiset([(11,), (12,)])
    assert to_multiset(spark.read.parquet(mart_table.path)) == to_multiset(
        [(11,), (12,)]
    )
    assert count_parquet_rows(lake.root) == 2


def test_failed_write_preserves_existing_table(spark, lake):
    mart_table = lake.mart("numbers")
    mart_table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="broken"):
        mart_table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('broken'), id) AS id")
        )
    assert mart_table.read().count() == 3
    assert lake.superseded() == []

    mart_table.replace(spark.range(5))
    assert mart_table.read().count() == 5
    assert (lake.superseded(), count_parquet_rows(lake.root)) == ([], 5)


def test_replace_deletes_only_files_written_by_current_process(
    spark, lake, monkeypatch
):
    mart_table = lake.mart("numbers")
    mart_table.replace(spark.range(3))
    # Reset file ownership tracking to simulate a new process.
    monkeypatch.setattr(retention, "_own_mark", "another")
    monkeypatch.setattr(retention, "_own_files", Counter())
    mart_table.replace(spark.range(10))
    Path(mart_table.path, "notes.txt").write_text("someone else's")
    mart_table.replace(spark.range(100))

    assert (
        spark.read.parquet(lake.layer_folder("marts"), recursiveFileLookup=True).count()
        == 100
    )
    old_data_dir, notes_dir = lake.superseded()
    assert (count_parquet_rows(old_data_dir), count_parquet_rows(notes_dir)) == (3, 0)
    assert Path(urlsplit(notes_dir).path, "notes.txt").exists()


@pytest.mark.parametrize("moves_before_the_stop", [0, 1])
def test_new_table_is_readable_after_interrupted_directory_swap(
    spark, lake, monkeypatch, moves_before_the_stop
):
    mart_table = lake.mart("numbers")
    original_move = folders.move
    allowed_moves = iter(range(moves_before_the_stop))
    mart_table.replace(spark.range(3))

    def move_or_fail(*args):
        if next(allowed_moves, None) is None:
            raise OSError("storage is away")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "move", move_or_fail)
        mart_table.replace(spark.range(5))
    assert mart_table.read().count() == 5
    mart_table.replace(mart_table.read().filter("id > 0"))
    assert (
        spark.read.parquet(mart_table.path).count()
        == count_parquet_rows(lake.root)
        == 4
    )


def test_write_load_preserves_rows_without_load_id(spark, lake):
    staging_table = lake.staging("t")
    staging_table.replace(table(spark, "n int", (1,), (2,)))
    staging_table.write_load(table(spark, "n int", (3,)), "0")
    assert to_multiset(staging_table.read("n int")) == to_multiset([(1,), (2,), (3,)])
    assert to_multiset(staging_table.read()) == to_multiset(
        [(1, None), (2, None), (3, "0")]
    )


def test_file_count_per_load_is_independent_of_input_partitioning(spark, lake):
    for num_partitions in (1, 40):
        raw_table = lake.raw(f"from_{num_partitions}")
        raw_table.write_loads(
            spark.range(400, numPartitions=num_partitions).selectExpr(
                "string(id % 5) AS _load_id"
            )
        )
        assert len(raw_table.read().inputFiles()) == 5


def test_read_skips_schema_inference_and_scans_only_requested_loads(spark, lake):
    raw_table = lake.raw("t")
    raw_table.write_loads(table(spark, f"{LOAD_SCHEMA}, old string", ("1", 1, "x")))
    corrupt_parquet_files(raw_table.path)
    raw_table.write_loads(table(spark, LOAD_SCHEMA, ("2", 2)))
    assert to_multiset(raw_table.read(loads=["2", "without rows"])) == to_multiset(
        [("2", 2, None)]
    )


def test_retried_load_replaces_only_its_own_rows(spark, lake):
    raw_table = lake.raw("t")
    raw_table.write_loads(
        table(spark, LOAD_SCHEMA, ("17.10", 1), ("17.1", 2), ("a/b=c", 3), ("a/b=c", 4))
    )
    mtimes_before = get_file_mtimes(raw_table.path)
    raw_table.write_loads(table(spark, LOAD_SCHEMA, ("a/b=c", 5)))
    assert to_multiset(raw_table.read()) == to_multiset(
        [("17.10", 1), ("17.1", 2), ("a/b=c", 5)]
    )
    assert mtimes_before.items() <= get_file_mtimes(raw_table.path).items()
    raw_table.retire_retried_loads()
    assert raw_table.read().count() == count_parquet_rows(lake.root) == 3


def test_retried_load_replaces_its_rows_after_table_rewrite(spark, lake):
    raw_table = lake.raw("t")
    raw_table.replace(table(spark, LOAD_SCHEMA, ("1", 1), ("2", 2)))
    raw_table.write_loads(table(spark, f"{LOAD_SCHEMA}, added string", ("2", 3, "x")))
    assert to_multiset(raw_table.read()) == to_multiset([("1", 1, None), ("2", 3, "x")])
    assert to_multiset(raw_table.read("n int, absent date")) == to_multiset(
        [(1, None), (3, None)]
    )


def test_missing_table_reads_as_empty_only_with_explicit_schema(lake):
    assert not lake.raw("t").exists()
    assert lake.raw("t").read(LOAD_SCHEMA).collect() == []
    with pytest.raises(MissingTableError):
        lake.raw("t").read()


def test_tables_replaced_in_same_load_commit_atomically(spark, lake):
    tables = [lake.raw("parent"), lake.raw("parent__child")]
    (load_id,) = generate_load_ids(1)
    for raw_table in tables:
        raw_table.replace(spark.range(1))
        raw_table.replace(spark.range(2), with_load=load_id)
    assert [raw_table.read().count() for raw_table in tables] == [1, 1]
    assert lake.superseded() == []
    lake.record([Load(load_id, "parent")])
    assert [raw_table.read().count() for raw_table in tables] == [2, 2]
    assert count_parquet_rows(lake.layer_folder("raw")) == 4
    assert lake.child_tables("parent") == ["parent__child"]


def test_loads_can_be_recorded_concurrently(spark, lake):
    loads = [Load(load_id, "t") for load_id in generate_load_ids(4)]
    run_concurrently(spark, [partial(lake.record, [load]) for load in loads])
    assert to_multiset(lake.audit.read(), "load_id") == to_multiset(
        (load.load_id,) for load in loads
    )


def test_compaction_preserves_rows(spark, lake):
    raw_table = lake.raw("t")
    compact_small_files(raw_table)
    for n in range(3):
        raw_table.write_loads(table(spark, LOAD_SCHEMA, (str(n), n)))
    compact_small_files(raw_table)
    assert to_multiset(raw_table.read()) == to_multiset([("0", 0), ("1", 1), ("2", 2)])
    assert len(raw_table.read().inputFiles()) == 1


def test_load_ids_increase_lexicographically():
    load_ids = generate_load_ids(3) + generate_load_ids(2)
    assert load_ids == sorted(set(load_ids))


def test_recursive_read_merges_schemas_and_inventory_reports_stats(spark, tmp_path):
    table(spark, "id int, name string", (1, "a")).write.parquet(
        str(tmp_path / "raw/old")
    )
    table(spark, "stars int, id int", (5, 2)).write.parquet(
        str(tmp_path / "raw/x=1/deep/new")
    )
    (tmp_path / "raw/notes.jsonl").write_text("{}")
    (tmp_path / "bare").mkdir()
    df = read_parquet_recursive(spark, str(tmp_path / "raw"))
    assert sorted(df.columns) == ["id", "name", "stars"]
    assert to_multiset(df, "id", "name", "stars") == to_multiset(
        [(1, "a", None), (2, None, 5)]
    )
    assert read_parquet_recursive(spark, str(tmp_path / "bare")) is None
    assert read_parquet_recursive(spark, str(tmp_path / "absent")) is None

    files = list(tmp_path.rglob("*.parquet"))
    size_mib = sum(file.stat().st_size for file in files) / 2**20
    inventory_df = build_inventory(
        spark, {name: str(tmp_path / name) for name in ("raw", "bare", "absent")}
    )
    assert to_multiset(inventory_df) == to_multiset(
        [("raw", len(files), size_mib, 2), ("bare", 0, 0.0, 0), ("absent", 0, 0.0, 0)]
    )


def test_scratch_folders_are_unique_and_on_shared_storage(spark):
    first_dir = create_scratch_folder(spark)
    second_dir = create_scratch_folder(spark)
    assert first_dir != second_dir
    assert first_dir.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"


def test_materialized_dataframe_can_be_joined_to_its_source(spark):
    df = spark.range(6).selectExpr("id % 2 AS side")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            df.join(materialize(df.groupBy("side").agg(count("*"))), "side").count()
            == 6
        )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
