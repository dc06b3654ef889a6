"""Benchmark contamination detection using suffix arrays of the training documents.

Each task builds a suffix array for every shard of its documents and binary-searches it for every
suffix of every benchmark item, so the documents are never shuffled. Items are shipped to the tasks in
blocks sized by byte count, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. ``benchmark``
has the columns ``item_id`` and ``text``; an item without words matches nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from siltflow.llm.corpus import make_text_udf, row_key, without
from siltflow.llm.suffix_array import SuffixArrayShard
from siltflow.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    make_list_array,
    concat_ranges,
    iter_row_chunks,
    split,
    make_struct_array,
)
from siltflow.operators.combine import union_by_name
from siltflow.session import stored

BLOCK_BYTES = 8 * 1024 * 1024

_COVERED_WORDS_SQL = """aggregate(matches, named_struct('total', 0L, 'reach', 0L),
    (sofar, m) -> named_struct(
        'total', sofar.total + greatest(m.end - greatest(m.start, sofar.reach), 0),
        'reach', greatest(m.end, sofar.reach))).total"""


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_pct: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report each document's verbatim overlap with the benchmark.

    ``matches`` holds the maximal word spans ``[start, end)`` that match at least ``window`` consecutive
    words of an item, or all of a shorter item. ``item_ids`` lists the matched items, sorted and without
    nulls. ``n_hit`` is how many of the ``n_words`` words are covered by a match, and ``longest_match`` is
    measured in words. A document is ``contaminated`` if coverage is at least ``threshold_pct`` percent.
    Null or empty text has no words and is never contaminated. ``key`` is the row's ``row_key``.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return_type = f"n_words long, matches array<struct<start: long, end: long>>, item_ids array<{id_type}>"
    block_dfs = []
    for item_ids, item_tokens in _iter_benchmark_blocks(benchmark, block_bytes):
        match_col = make_text_udf(
            partial(_find_document_matches, item_ids, item_tokens, window), return_type
        )("text")
        block_dfs.append(
            stored(
                docs.select(row_key().alias("key"), match_col.alias("f")).select(
                    "key", "f.*"
                )
            )
        )

    merge_arrays_sql = (
        "sort_array(array_compact(array_distinct(flatten(collect_set({0}))))) AS {0}"
    )
    matches_df = (
        union_by_name(block_dfs)
        .filter("size(matches) > 0")
        .groupBy("key")
        .agg(
            expr(merge_arrays_sql.format("matches")),
            expr(merge_arrays_sql.format("item_ids")),
        )
    )
    return (
        block_dfs[0]
        .select("key", "n_words")
        .join(matches_df, "key", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("matches", "item_ids")}
        )
        .withColumn("n_hit", expr(_COVERED_WORDS_SQL))
        .selectExpr(
            *("key.doc_id", "n_words", "n_hit", "matches", "item_ids"),
            "coalesce(array_max(transform(matches, m -> m.end - m.start)), 0) AS longest_match",
            f"n_hit > 0 AND 100 * n_hit >= {threshold_pct} * n_words AS contaminated",
            "key",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, threshold_pct: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` that ``build_contamination_report`` flags as contaminated."""
    return without(
        docs,
        build_contamination_report(docs, benchmark, window, threshold_pct).filter(
            "contaminated"
        ),
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest verbatim match in any document, per ``item_id`` and start offset ``item_word``.

    ``n_words`` is the match length, and ``doc_id`` and ``doc_word`` locate one occurrence. Word offsets
    are zero-based. Words that appear in no document produce no row.
    """
    id_types = [
        df.schema[name].dataType
        for df, name in ((benchmark, "item_id"), (docs, "doc_id"))
    ]
    schema_template = (
        "item_id {}, item_word long, n_words long, doc_id {}, doc_word long"
    )
    schema = schema_template.format(*(id_type.simpleString() for id_type in id_types))

    def keep_longest(matches_df: DataFrame) -> DataFrame:
        longest = F.max(struct("n_words", "doc_id", "doc_word")).alias("best")
        return (
            matches_df.groupBy("item_id", "item_word")
            .agg(longest)
            .select("item_id", "item_word", "best.*")
        )

    texts = docs.select("doc_id", "text")
    search_fns = (
        partial(_find_suffix_matches, *block)
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    return keep_longest(
        union_by_name(
            stored(keep_longest(texts.mapInArrow(fn, schema))) for fn in search_fns
        )
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Array, TokenizedTexts]]:
    """Yield item ids and tokens in one or more blocks of about ``block_bytes``, collected one at a time."""
    items_df = benchmark.select("item_id", "text").filter("text != ''").distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_index in range(n_blocks):
        block = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        ).toArrow()
        yield block["item_id"].combine_chunks(), _tokenize(
            block["text"].combine_chunks()
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split(texts, NOT_ALPHANUMERIC, lower=True)


def _find_document_matches(
    item_ids: pa.Array, item_tokens: TokenizedTexts, window: int, texts: pa.Array
) -> pa.StructArray:
    doc_tokens = _tokenize(texts)
    shard = SuffixArrayShard(doc_tokens, depth=item_tokens.counts.max(initial=0))
    item_indices = item_tokens.owners
    n_items = max(len(item_ids), 1)
    is_item_start = np.arange(len(item_indices)) == item_tokens.offsets[item_indices]
    min_lengths = np.where(
        is_item_start, np.minimum(item_tokens.counts[item_indices], window), window
    )

    match_lengths = np.zeros(len(shard.order), np.int64)
    doc_item_pairs = [np.zeros(0, np.int64)]
    for depth, suffixes, low, high in shard.search(item_tokens, min_depth=window):
        is_match = min_lengths[suffixes] <= depth
        # Suffixes with the same prefix share a suffix array range, so deduplicate to visit each range once.
        low, first_indices, range_ids = np.unique(
            low[is_match], return_index=True, return_inverse=True
        )
        range_sizes = high[is_match][first_indices] - low
        positions = shard.order[concat_ranges(low, range_sizes)]
        match_lengths[positions] = depth

        is_min_length = min_lengths[suffixes[is_match]] == depth
        if is_min_length.any():
            range_doc_pairs = np.unique(
                np.repeat(np.arange(len(low)), range_sizes) * len(texts)
                + shard.locate(positions)[0]
            )
            range_item_pairs = np.unique(
                (range_ids * n_items + item_indices[suffixes[is_match]])[is_min_length]
            )
            bounds = np.searchsorted(
                range_doc_pairs, np.arange(len(low) + 1) * len(texts)
            )
            doc_counts = np.diff(bounds)[range_item_pairs // n_items]
            doc_indices = range_doc_pairs[
                concat_ranges(bounds[range_item_pairs // n_items], doc_counts)
            ] % len(texts)
            doc_item_pairs.append(
                np.unique(
                    doc_indices * n_items
                    + np.repeat(range_item_pairs % n_items, doc_counts)
                )
            )

    starts = np.flatnonzero(match_lengths)
    starts = starts[
        np.diff(np.maximum.accumulate(starts + match_lengths[starts]), prepend=0) > 0
    ]
    word_offsets = shard.locate(starts)[1]
    doc_item_pairs = np.unique(np.concatenate(doc_item_pairs))
    return make_struct_array(
        n_words=doc_tokens.counts,
        matches=make_list_array(
            np.searchsorted(starts, shard.origins),
            make_struct_array(
                start=word_offsets, end=word_offsets + match_lengths[starts]
            ),
        ),
        item_ids=make_list_array(
            np.searchsorted(doc_item_pairs, np.arange(len(texts) + 1) * n_items),
            item_ids.take(doc_item_pairs % n_items),
        ),
    )


def _find_suffix_matches(
    item_ids: pa.Array, item_tokens: TokenizedTexts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each shard, yield the item suffixes whose match is the longest seen so far in this task."""
    item_indices = item_tokens.owners
    suffix_starts = np.arange(len(item_tokens.ids))
    best_lengths = np.zeros_like(suffix_starts)
    for batch, texts in iter_row_chunks(batches):
        shard = SuffixArrayShard(
            _tokenize(texts), depth=item_tokens.counts.max(initial=0)
        )
        ends = suffix_starts.copy()
        positions = np.zeros_like(suffix_starts)
        for depth, suffixes, low, _ in shard.search(item_tokens):
            ends[suffixes], positions[suffixes] = suffixes + depth, shard.order[low]
        # A suffix pruned by the search inherits the tail of an earlier suffix's match.
        max_ends = np.maximum.accumulate(ends)
        covering_starts = np.maximum.accumulate(
            np.where(ends == max_ends, suffix_starts, 0)
        )
        improved = np.flatnonzero(max_ends - suffix_starts > best_lengths)
        best_lengths[improved] = max_ends[improved] - improved
        doc_indices, word_offsets = shard.locate(
            positions[covering_starts[improved]] + improved - covering_starts[improved]
        )
        yield pa.record_batch(
            {
                "item_id": item_ids.take(item_indices[improved]),
                "item_word": improved - item_tokens.offsets[item_indices[improved]],
                "n_words": best_lengths[improved],
                "doc_id": batch["doc_id"].take(doc_indices),
                "doc_word": word_offsets,
            }
        )
