"""Near-duplicate detection using fast similarity sketches, LSH banding and exact Jaccard verification.

Buckets are never truncated or expanded into all candidate pairs:

1. Collapse documents with identical shingle sets into one node.
2. Verify each bucket member against the bucket's pivot, the member with the most LSH collisions.
   This links almost all of a duplicate cluster, and members linked to the same pivot share its label.
3. Only members with different labels can add new connections. Prune those that share too few shingles
   with all other labels combined, which eliminates the buckets caused by common boilerplate.
4. Compare the remaining candidates exactly, in bounded-size cells that emit only a spanning forest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    when,
)

from siltflow.llm import sketches
from siltflow.llm.corpus import materialize_lookup, make_text_udf, row_key, without
from siltflow.llm.words import make_list_array, make_struct_array
from siltflow.operators.combine import salted_join
from siltflow.operators.identity import connected_components
from siltflow.session import stored


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and cell size limits for near-duplicate detection."""

    percent: int = 80  # minimum Jaccard similarity
    shingle_words: int = 5
    band_size: int = 5
    miss_chance: float = (
        1e-6  # probability that two sets exactly at the threshold share no band
    )
    cell_shingles: int = (
        500_000  # approximate number of shingles per side of an exact comparison
    )
    cell_sets: int = 500  # approximate maximum number of sets per side

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to keep the false negative rate within ``miss_chance``."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_size
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )


def find_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``key`` (``row_key``) per document.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and ``kept`` is true when it
    equals the document's own id. Null texts and texts without words are never linked. A null id is
    chosen only if the component has no non-null id.
    """
    return _assign_components(docs, similarity or SimilarityConfig()).selectExpr(
        "key.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "key.doc_id <=> keeper.doc_id AS kept",
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Keep the row with the minimum id in each component. Identical rows are also deduplicated."""
    duplicates = _assign_components(docs, similarity or SimilarityConfig()).filter(
        "key != keeper"
    )
    return without(docs, duplicates, distinct=True)


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's ``key``, ``n_shingles`` and ``keeper``, its component's canonical key."""
    signature_udf = make_text_udf(
        partial(_compute_signatures, similarity),
        "n_shingles long, fingerprint binary, bands array<long>",
    )
    signatures = stored(
        docs.select(row_key().alias("key"), signature_udf("text").alias("s")).select(
            "key", "s.*"
        )
    )
    nodes = stored(
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            expr("min(struct(key.doc_id IS NULL AS nameless, key)) AS best"),
            first("bands").alias("bands"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = stored(_find_candidate_buckets(nodes))
    shingle_sets = stored(
        _load_shingle_sets(docs, nodes.join(members, "node", "left_semi"), similarity)
    )

    pivots = members.groupBy("bucket").agg(
        expr("max(struct(weight, node, n_shingles)) AS pivot")
    )
    non_pivots = stored(
        _join_skewed(members, pivots, "bucket").filter("node != pivot.node")
    )
    pivot_edges = stored(_find_pivot_edges(non_pivots, shingle_sets, similarity))
    labels = pivot_edges.groupBy("node").agg(expr("max(pivot).node AS label"))
    labelled = non_pivots.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    edges = (
        pivot_edges.select("node", "pivot.node")
        .toDF("a", "b")
        .union(_find_remaining_edges(labelled, shingle_sets, similarity))
    )

    roots = connected_components(
        edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    components = nodes.join(roots.toDF("node", "root"), "node", "left")
    components = components.withColumn("root", coalesce("root", "node"))
    canonical_keys = _join_skewed(
        components,
        components.groupBy("root").agg(expr("min(best).key AS keeper")),
        "root",
    )
    return salted_join(
        signatures,
        canonical_keys.select("fingerprint", "keeper"),
        ["fingerprint"],
        spread_by=["key"],
        how="left",
        salts=4,
    ).selectExpr("key", "n_shingles", "coalesce(keeper, key) AS keeper")


def _join_skewed(
    nodes: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join on a potentially skewed key, salting by node."""
    return salted_join(nodes, lookup, [join_key], spread_by=["node"], how=how, salts=2)


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets. A node's ``weight`` is the sum of those buckets' sizes."""
    node_buckets = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").count().filter("count > 1")
    weight = F.sum("count").over(Window.partitionBy("node"))
    return _join_skewed(node_buckets, bucket_sizes, "bucket").select(
        "bucket", "node", "n_shingles", weight.alias("weight")
    )


def _load_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute ``shingles`` for the given nodes. Rereading the texts is cheaper than persisting every set."""
    node_lookup = materialize_lookup(nodes.select("best.key", "node"))
    shingle_udf = make_text_udf(partial(_shingle_lists, similarity), "array<long>")
    texts = (
        docs.select(row_key().alias("key"), "text")
        .join(node_lookup, "key")
        .dropDuplicates(["node"])
    )
    return texts.select("node", shingle_udf("text").alias("shingles"))


def _find_pivot_edges(
    non_pivots: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``node``, ``pivot``) pairs that meet the similarity threshold."""
    size_args = "(n_shingles, pivot.n_shingles)"
    pairs = (
        non_pivots.filter(
            f"100 * least{size_args} >= {similarity.percent} * greatest{size_args}"
        )
        .selectExpr("node", "n_shingles", "pivot", "pivot.node AS other")
        .distinct()
    )
    pair_shingles = _join_skewed(
        pairs.join(shingle_sets, "node"), shingle_sets.toDF("other", "theirs"), "other"
    )
    overlap_expr = "size(array_intersect(shingles, theirs))"
    return pair_shingles.filter(
        _is_similar(overlap_expr, "n_shingles + pivot.n_shingles", similarity)
    ).select("node", "pivot")


def _find_remaining_edges(
    labelled: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all labels that have similar members in the same bucket."""
    is_mixed = expr("min(label) != max(label) AS mixed")
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg(is_mixed, F.min("n_shingles").alias("smallest"))
        .filter("mixed")
    )
    unresolved = stored(
        _join_skewed(
            labelled.select("bucket", "node", "label", "n_shingles"),
            mixed_buckets,
            "bucket",
        )
    )

    node_shingles = (
        unresolved.select("node", "label").distinct().join(shingle_sets, "node")
    )
    node_shingles = node_shingles.select(
        "node", "label", explode("shingles").alias("shingle")
    )
    cross_label_shingles = _join_skewed(
        node_shingles,
        node_shingles.groupBy("shingle").agg(is_mixed).filter("mixed"),
        "shingle",
        "left_semi",
    )
    can_meet_threshold = _is_similar("count", "n_shingles + smallest", similarity)
    candidates = stored(
        unresolved.join(cross_label_shingles.groupBy("node").count(), "node").filter(
            can_meet_threshold
        )
    )

    def build_forest(cell: pa.Table) -> pa.Table:
        return _spanning_forest(cell, similarity.percent)

    cells = _cells(candidates, similarity).join(shingle_sets, "node")
    return cells.groupBy("largest", "cell").applyInArrow(build_forest, "a long, b long")


def _is_similar(
    overlap_expr: str, size_sum_expr: str, similarity: SimilarityConfig
) -> Column:
    """Build the Jaccard threshold predicate from two sets' intersection size and the sum of their sizes."""
    return expr(
        f"{100 + similarity.percent}L * {overlap_expr} >= {similarity.percent} * ({size_sum_expr})"
    )


def _cells(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group buckets by their most frequent label (``largest``) and partition each group into grid cells.

    Grid rows hold the members with other labels, and grid columns hold all members. A cluster collides
    with the same outside nodes in many bands, so grouping those buckets avoids repeated comparisons.
    """
    node_cost = greatest(
        "n_shingles", lit(similarity.cell_shingles // similarity.cell_sets)
    )
    dominant_labels = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max(struct(count, label)).label AS largest"),
            count("*").alias("labels"),
        )
        .filter("labels > 1")
    )
    grouped = stored(
        _join_skewed(members, dominant_labels, "bucket")
        .select("largest", "node", "label", "n_shingles")
        .distinct()
    )
    grid_shapes = grouped.groupBy("largest").agg(
        ceil(
            F.sum(when(expr("label != largest"), node_cost)) / similarity.cell_shingles
        ).alias("n_rows"),
        ceil(F.sum(node_cost) / similarity.cell_shingles).alias("n_columns"),
    )
    return (
        _join_skewed(grouped, grid_shapes, "largest")
        .withColumn("i", expr("if(label = largest, -1, pmod(hash(node), n_rows))"))
        .withColumn("j", expr("pmod(xxhash64(node), n_columns)"))
        .withColumn(
            "across",
            expr(
                "if(i < 0, array(), sequence(i * n_columns, (i + 1) * n_columns - 1))"
            ),
        )
        .withColumn("down", expr("sequence(j, n_rows * n_columns - 1, n_columns)"))
        .withColumn("cell", explode(array_union("across", "down")))
        .withColumns(
            {
                "in_row": expr("cell DIV n_columns = i"),
                "in_column": expr("cell % n_columns = j"),
            }
        )
        .select("largest", "cell", "node", "label", "in_row", "in_column")
    )


def _spanning_forest(cell: pa.Table, percent: int) -> pa.Table:
    shingle_sets = cell["shingles"].combine_chunks()
    labels = cell["label"].to_numpy()
    left, right = (
        np.flatnonzero(cell[side].to_numpy()) for side in ("in_row", "in_column")
    )
    sizes = np.asarray(shingle_sets.value_lengths(), np.int64)
    is_similar = (100 + percent) * sketches.intersection_sizes(
        shingle_sets, left, right
    ) >= percent * (sizes[left, None] + sizes[right])
    is_similar &= labels[left, None] != labels[right]

    roots = labels.copy()
    for row in np.flatnonzero(is_similar.any(axis=1)):
        merged_roots = roots[np.r_[left[row], right[is_similar[row]]]]
        roots[np.isin(roots, merged_roots)] = merged_roots.min()
    child_labels, first_indices = np.unique(labels[labels != roots], return_index=True)
    return pa.table({"a": child_labels, "b": roots[labels != roots][first_indices]})


def _compute_signatures(
    similarity: SimilarityConfig, texts: pa.Array
) -> pa.StructArray:
    shingle_hashes, offsets = sketches.shingle_sets(texts, similarity.shingle_words)
    n_bands = similarity.bands
    band_size = similarity.band_size
    sketch_values = sketches.fast_sketches(shingle_hashes, offsets, n_bands * band_size)
    buckets = sketches.combine_hashes(sketch_values.reshape(-1, band_size))
    return make_struct_array(
        n_shingles=np.diff(offsets),
        fingerprint=[
            xxhash.xxh3_128_digest(shingle_hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
        bands=make_list_array(
            np.arange(len(offsets)) * n_bands, buckets.view(np.int64)
        ),
    )


def _shingle_lists(similarity: SimilarityConfig, texts: pa.Array) -> pa.ListArray:
    shingle_hashes, offsets = sketches.shingle_sets(texts, similarity.shingle_words)
    return make_list_array(offsets, shingle_hashes.view(np.int64))
