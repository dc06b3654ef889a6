"""Identity resolution: group keys that are linked, directly or transitively, by a shared name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from siltflow.operators.combine import salted_join
from siltflow.session import materialize


def resolve_identity_groups(df: DataFrame, key: str, name_col: str) -> DataFrame:
    """Return each key's group ID (the group's minimum key), group size and own distinct name count.

    Keys that share a name are linked to the minimum of those keys rather than pairwise, so the number
    of edges does not exceed the number of distinct key-name pairs.
    """
    pairs_df = materialize(df.select(key, name_col).distinct())
    named_df = pairs_df.filter(col(name_col).isNotNull())
    shared_names_df = (
        named_df.groupBy(name_col).agg(
            F.min(key).alias("low"), count("*").alias("holders")
        )
    ).filter("holders > 1")
    edges_df = salted_join(
        named_df, shared_names_df, [name_col], spread_by=[key], salts=2
    ).select(col(key).alias("high"), "low")
    components_df = connected_components(edges_df.filter("high > low")).toDF(
        key, "group_id"
    )

    group_sizes_df = components_df.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members_df = salted_join(
        components_df, group_sizes_df, ["group_id"], spread_by=[key], salts=2
    )
    groups_df = members_df.unionByName(group_sizes_df.withColumn(key, col("group_id")))
    return (
        pairs_df.groupBy(key)
        .agg(count(name_col).alias("name_count"))
        .join(groups_df, key, "left")
        .select(
            key,
            coalesce("group_id", key).alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            "name_count",
        )
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Rewrite ``high``-to-``low`` edges until each node points to the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each iteration halves long chains.
    """
    edges_df = materialize(edges_df.distinct())
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.select("high", "low")


def _min_lower_neighbor(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors_df = _min_lower_neighbor(edges_df, "low")
    joined_df = salted_join(
        edges_df, min_neighbors_df, ["low"], spread_by=["high"], how="left", salts=2
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined_df = salted_join(
        edges_df,
        _min_lower_neighbor(edges_df, "high"),
        ["high"],
        spread_by=["low"],
        salts=2,
    )
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    is_unresolved = bool_or("points_down") & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
