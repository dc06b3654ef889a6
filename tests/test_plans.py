"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from siltflow.models.repos import STAGED_REPOS, repos_per_language
from siltflow.operators.classify import NaiveBayes
from siltflow.operators.combine import broadcast_if_small, salted_join
from siltflow.operators.lookback import Lookback
from siltflow.operators.nested import select_descendants
from siltflow.operators.versions import latest_by_key
from siltflow.queries import history, incremental, marts, staging, upkeep
from siltflow.sources.files import read_table
from tests.helpers import to_multiset, executed_plan, settings

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxMetadataStringLength": "1000",
}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 997) AS key"
    )


def test_mart_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    staged_df = (
        staging.build_staged_lake(spark, sample_dir).staging(STAGED_REPOS.name).read()
    )
    plan = executed_plan(
        repos_per_language(Lookback(7, "2024-03-31").filter(staged_df))
    )
    assert "GreaterThanOrEqual(updated_at,2024-03-24T00:00)" in plan
    assert (
        "ReadSchema: struct<stars:int,forks:int,language:string,updated_at:timestamp_ntz>"
        in plan
    )


@pytest.mark.parametrize(
    "query", [marts.repos_per_org_language, marts.repos_per_topic, marts.lookback_sweep]
)
def test_lookback_filter_is_pushed_down_to_raw_scan(spark, sample_dir, query):
    plan = executed_plan(query(spark, sample_dir))
    assert "GreaterThanOrEqual(updated_at" in plan
    assert "description" not in plan


@pytest.mark.parametrize(
    "query",
    [
        history.incremental_language_mart,
        history.repo_version_history,
        incremental.late_versions_missed,
        marts.stage_counts,
        marts.approx_active_repos,
        upkeep.load_audit,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", executed_plan(query(spark, sample_dir))
    )


def test_latest_by_key_uses_partial_aggregation_before_shuffle(skewed):
    plan = executed_plan(latest_by_key(skewed, ["key"], ["id"]))
    assert plan.index("Exchange") < plan.index("partial_max_by")
    assert "Window" not in plan


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    joined_df = salted_join(
        skewed, skewed.groupBy("key").count(), ["key"], spread_by=["id"]
    )
    rows_per_partition = dict(joined_df.groupBy(spark_partition_id()).count().collect())
    assert sum(rows_per_partition.values()) == 60_000
    assert max(rows_per_partition.values()) < 60_000 / 4


def test_salted_left_join_matches_unsalted_join(spark):
    df = spark.range(200).selectExpr("id", "nullif(id % 7, 3) AS key")
    lookup_df = spark.range(10).selectExpr("nullif(id % 5, 3) AS key", "id AS found")
    assert to_multiset(
        salted_join(df, lookup_df, ["key"], spread_by=["id"], how="left")
    ) == to_multiset(df.join(lookup_df, "key", "left"))


def test_small_lookup_is_broadcast_instead_of_salted(spark):
    df = spark.range(200).selectExpr("id", "nullif(id % 7, 3) AS key")
    lookup_df = spark.range(10).selectExpr("nullif(id % 5, 3) AS key", "id AS found")
    broadcast_df, salted_df = (
        salted_join(df, lookup_df, ["key"], spread_by=["id"], how="left", lookup_rows=n)
        for n in (10, 10**6)
    )
    assert (
        to_multiset(broadcast_df)
        == to_multiset(salted_df)
        == to_multiset(df.join(lookup_df, "key", "left"))
    )
    assert re.findall("BroadcastHashJoin|Generate", executed_plan(broadcast_df)) == [
        "BroadcastHashJoin"
    ]
    assert re.findall("BroadcastHashJoin|Generate", executed_plan(salted_df)) == [
        "Generate"
    ]


def test_aqe_splits_skewed_join_partitions(spark, skewed):
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        salted_df = salted_join(
            skewed, skewed.groupBy("key").count(), ["key"], spread_by=["id"], salts=2
        )
        assert "skew=true" in executed_plan(salted_df)
        root_df = spark.range(997).toDF("_row_id")
        descendants = select_descendants(
            "t", root_df, {"t__items": skewed.toDF("_row_id", "_parent_id")}
        )
        assert "skew=true" in executed_plan(descendants["t__items"])


def test_broadcast_if_small_respects_size_threshold(spark, sample_dir):
    raw_df, audit_df = (
        read_table(spark, sample_dir, name) for name in ("raw_repos", "load_log")
    )

    def get_join_plan(max_bytes):
        join_condition = raw_df["_load_id"] == audit_df["load_id"]
        return executed_plan(
            raw_df.join(broadcast_if_small(audit_df, max_bytes), join_condition).select(
                "id"
            )
        )

    assert "Broadcast" in get_join_plan(1_000_000)
    assert "Broadcast" not in get_join_plan(100)
    assert "BroadcastHashJoin" in executed_plan(
        history.raw_snapshot_as_of(spark, sample_dir)
    )


def test_incremental_language_mart_scans_raw_repos_once(spark, sample_dir):
    plan = executed_plan(history.incremental_language_mart(spark, sample_dir))
    assert len(re.findall("FileScan.*raw_repos", plan)) == 1


def test_scoring_shuffles_one_row_per_key_and_token(spark):
    training_df = spark.range(400).selectExpr(
        "id", "string(id % 20) AS label", "string(id % 7) AS token"
    )
    model = NaiveBayes.fit(training_df, training_df)
    assert model.weights.count() == 7
    plan = executed_plan(
        model.predict(training_df.select("id"), training_df, "id", "guess")
    )
    aggregation_subplan = plan[: plan.index("Generate inline")].rpartition("max_by")[2]
    assert "sum(weight" in aggregation_subplan
    assert "Exchange" not in aggregation_subplan
