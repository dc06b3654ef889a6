"""Tests for normalizing nested records into root and child tables. Malformed lines are synthetic."""

import json
from collections import Counter

import pytest

from siltflow.operators import normalize
from siltflow.operators.nested import (
    select_descendants,
    flatten,
    split_nested_tables,
    with_child_list,
)
from siltflow.operators.records import parse_json_objects
from siltflow.operators.schema import Schema, infer_type
from siltflow.plans.lines import ingest_json_folder, ingest_lines
from siltflow.plans.loads import QUARANTINE, RunLoads, read_schema_versions
from siltflow.plans.resource import read_raw
from siltflow.sources.files import read_json_lines
from tests.helpers import to_multiset, table

LINEAGE_SCHEMA = "_load_id string, _row_id string"


def write_lines(path, *records):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(r if isinstance(r, str) else json.dumps(r) for r in records)
    )


def test_array_round_trips_through_child_table(spark):
    tag_lists = [["b", "a", "b"], [None, "", "x"], [None], [], None]
    df = table(
        spark,
        f"{LINEAGE_SCHEMA}, tags array<string>",
        *[("1", str(n), v) for n, v in enumerate(tag_lists)],
    )
    tables = split_nested_tables(df, "t")
    rebuilt_df = with_child_list(tables["t"], tables["t__tags"], "tags").orderBy(
        "_row_id"
    )
    assert [row.tags for row in rebuilt_df.collect()] == [
        tags or [] for tags in tag_lists
    ]


def test_struct_arrays_are_split_recursively_and_filtered_by_root(spark):
    schema = f"{LINEAGE_SCHEMA}, meta struct<ruleSets: array<struct<ruleName: string, refs: array<int>>>>"
    df = table(
        spark,
        schema,
        ("1", "kept", {"ruleSets": [{"ruleName": "a", "refs": [1, 2]}, None]}),
        ("1", "dropped", {"ruleSets": [{"ruleName": "b", "refs": [3]}]}),
    )
    tables = split_nested_tables(df, "t")
    descendants = select_descendants(
        "t", tables.pop("t").filter("_row_id = 'kept'"), tables
    )
    assert to_multiset(
        descendants["t__meta__rule_sets"], "_list_idx", "rule_name"
    ) == to_multiset([(0, "a"), (1, None)])
    assert to_multiset(
        descendants["t__meta__rule_sets__refs"], "_list_idx", "value"
    ) == to_multiset([(0, 1), (1, 2)])


def test_flatten_is_idempotent(spark):
    flat_df = flatten(table(spark, "pushedAt string, owner struct<siteAdmin: boolean>"))
    assert (
        flat_df.columns
        == flatten(flat_df).columns
        == ["pushed_at", "owner__site_admin"]
    )


def test_flatten_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="pushed_at"):
        flatten(table(spark, "pushedAt string, pushed_at string"))


@pytest.mark.parametrize(
    ("kinds", "strict", "tolerant"),
    [
        ({"bool": 3}, "bool", "bool"),
        ({"bigint": 1, "double": 9}, "double", "double"),
        ({"bigint": 99, "text": 1}, "text", "bigint"),
        ({"timestamp": 9, "text": 1}, "text", "timestamp"),
        ({"bigint": 5, "bool": 5}, "text", "text"),
    ],
)
def test_type_inference(kinds, strict, tolerant):
    assert (infer_type(Counter(kinds)), infer_type(Counter(kinds), 0.25)) == (
        strict,
        tolerant,
    )


def test_schema_version_increments_only_for_new_columns():
    column_a, column_b = ("t", "a"), ("t", "b")
    schemas_by_run = Schema().evolve_by_run(
        {3: {column_b: "bool"}, 1: {column_a: "bigint"}, 2: {column_a: "text"}}
    )
    assert [schemas_by_run[run_no].version for run_no in (1, 2, 3)] == [1, 1, 2]
    assert schemas_by_run[3].types("t") == {"a": "bigint", "b": "bool"}
    assert schemas_by_run[3].previous_hashes == (schemas_by_run[1].version_hash,)


def test_json_ingest_loads_files_once_links_child_tables_and_quarantines_bad_records(
    spark, lake, tmp_path
):
    landing_dir = tmp_path / "landing zone"
    record = {
        "id": 1,
        "rules": [{"name": "a", "refs": ["x", None]}, {"name": "b", "refs": ["y"]}],
    }
    collision_record = {"id": 2, "onlyHere": 1, "rules": [{"aB": 1, "a_b": 2}]}
    write_lines(
        landing_dir / "run_no=1/first.jsonl",
        record,
        record,
        "[]",
        {"id": "3"},
        collision_record,
    )
    ingest_json_folder(lake, "t", str(landing_dir))
    assert ingest_json_folder(lake, "t", str(landing_dir)).loads == ()
    assert ingest_lines(lake, "t", read_json_lines(spark, str(landing_dir))).loads == ()
    write_lines(landing_dir / "run_no=7/second 100%.jsonl", {"id": 4, "rules": "none"})
    ingest_json_folder(lake, "t", str(landing_dir))

    root_df, rules_df, refs_df = (
        read_raw(lake, name) for name in ("t", "t__rules", "t__rules__refs")
    )
    assert to_multiset(root_df, "run_no", "id", "rules") == to_multiset(
        [(1, 1, None), (1, 1, None), (7, 4, "none")]
    )
    assert "only_here" not in root_df.columns
    joined_df = refs_df.join(
        rules_df, refs_df["_parent_id"] == rules_df["_row_id"]
    ).join(root_df, rules_df["_parent_id"] == root_df["_row_id"])
    assert to_multiset(joined_df, "id", "name", "value") == to_multiset(
        [(1, "a", "x"), (1, "a", None), (1, "b", "y")] * 2
    )
    assert to_multiset(
        lake.control("t", QUARANTINE).read(), "reason", "body"
    ) == to_multiset(
        [
            ("not_a_json_object", "[]"),
            ("no_integer_id", '{"id": "3"}'),
            ("key_collision", json.dumps(collision_record)),
        ]
    )
    assert to_multiset(read_schema_versions(lake, "t"), "version") == to_multiset(
        [(1,), (2,)]
    )


def test_ingests_large_wide_deeply_nested_record_without_truncation(
    spark, lake, tmp_path
):
    wide_fields = {
        f"field{separator}{n}": n
        for n in range(150)
        for separator in ["_", "\uffff", "\U0001f600"][n % 3]
    }
    nested_value = "bottom"
    for _ in range(20):
        nested_value = {"in": nested_value}
    long_text = "long text " * 300_000
    write_lines(
        tmp_path / "landing/one.jsonl",
        {"id": 1, "text": long_text, **wide_fields, **nested_value},
    )
    ingest_json_folder(lake, "t", str(tmp_path / "landing"))
    assert read_raw(lake, "t").drop(
        "run_no", "_load_id", "_row_id"
    ).first().asDict() == {
        "id": 1,
        "text": long_text,
        "__".join(["in"] * 20): "bottom",
        **{f"field_{n}": n for n in range(150)},
    }


@pytest.mark.parametrize("depth", [4, 5, 9])
def test_document_profile_covers_all_nesting_levels(spark, depth):
    body = '{"in": ' * depth + "7" + "}" * depth
    profile = normalize.DocumentProfile.of(
        parse_json_objects(
            table(spark, "run_no int, body string", (3, body), (2, body))
        )
    )
    assert profile.debuts == {
        ("in",) * level: {"bigint" if level == depth else "object": (2, 1)}
        for level in range(1, depth + 1)
    }


def test_document_profile_aggregates_large_backlog_to_one_row_per_path(spark):
    fields_sql = ", ".join(f"'f{n}', id" for n in range(107))
    late_field_sql = (
        "CASE WHEN id = 4000 THEN '2024-01-01T00:00:00Z' WHEN id > 4000 THEN 'text' END"
    )
    lines_df = spark.range(5_000).selectExpr(
        "int(id) AS run_no",
        f"to_json(named_struct({fields_sql}, 'late', {late_field_sql})) AS body",
    )
    profile = normalize.DocumentProfile.of(parse_json_objects(lines_df))
    assert len(profile.debuts) == 108

    schemas = list(
        RunLoads.of(range(5_000)).schemas(Schema(), profile.column_types("t")).values()
    )
    assert [schema.version for schema in schemas] == [1] * 4_000 + [2] * 1_000
    assert schemas[-1].types("t") == {f"f{n}": "bigint" for n in range(107)} | {
        "late": "timestamp"
    }
