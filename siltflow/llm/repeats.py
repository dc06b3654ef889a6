"""Remove long duplicate substrings using suffix arrays built from a prefix-free parse.

Every suffix is treated as a duplicate until proven unique. A unique suffix has a single location, so each
stage can map its results directly to a document and avoid skewed joins on frequent phrases.

1. Parse the corpus and count each phrase. A suffix anchored at a phrase that occurs once is unique.
2. Collect the contexts of the remaining phrases. Identical contexts are aggregated before the shuffle, so
   the cost of later stages depends only on the amount of distinct text.
3. Bucket the contexts by the prefix of their parse suffixes, splitting oversized buckets. In each bucket,
   sort the dictionary and the parse, combine them into corpus suffix order, and compare adjacent suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    first,
    lit,
    octet_length,
    struct,
)

from siltflow.llm import phrases
from siltflow.llm.corpus import row_key
from siltflow.llm.words import factorize, iter_row_chunks
from siltflow.operators.combine import salted_join, union_by_name
from siltflow.session import stored

# A span of suffixes is packed into one long: first start offset in the high 32 bits, last in the low 32.
_HALF_BITS = 32
_CONTEXT_BATCH_SIZE = 20_000
_SPLIT_FANOUT = 6


def remove_repeats(
    docs: DataFrame, length: int = 400, max_bucket: int = 2_000
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes.

    A byte is removed if it lies in a ``length``-byte substring that also starts elsewhere in the corpus,
    in the same document or another. All occurrences are removed, so duplicate rows are emptied unless they
    are shorter than ``length``. Spans are maximal and sorted. Their ``start`` and exclusive ``end`` are
    UTF-8 byte offsets and may split a character. Null text is treated as empty. ``max_bucket`` affects only
    how the work is partitioned.
    """
    texts = docs.select(row_key().alias("key"), "text")
    key_schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, checksum long"
    )

    phrase_counts = (
        texts.mapInArrow(
            partial(_phrase_rows, length), f"{key_schema}, phrase long, span long"
        )
        .groupBy("phrase")
        .agg(
            count("*").alias("copies"), *_first_value_aggs("doc_id", "checksum", "span")
        )
    )
    unique_phrase_spans = stored(
        _collect_spans_by_document(phrase_counts.filter("copies = 1"), "by_phrase")
    )

    context_schema = (
        f"{key_schema}, anchor long, bucket binary, before binary, after binary"
    )
    contexts = (
        texts.filter(octet_length("text") >= length)
        .join(unique_phrase_spans, "key", "left")
        .mapInArrow(partial(_context_rows, length), context_schema)
        .withColumn("width", lit(phrases.trigger_width(length)))
    )
    unique_suffixes = (
        _in_small_buckets(contexts, max_bucket)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_unique_suffix_rows, f"{key_schema}, span long")
    )
    unique_suffix_spans = stored(
        _collect_spans_by_document(unique_suffixes, "by_order")
    )

    texts_with_spans = texts.join(unique_phrase_spans, "key", "left").join(
        unique_suffix_spans, "key", "left"
    )
    unique_spans = expr(
        "sort_array(concat(coalesce(by_phrase, array()), coalesce(by_order, array())))"
    )
    return _remove_duplicate_spans(
        texts_with_spans.withColumn("spans", unique_spans), length
    )


def _first_value_aggs(*columns: str) -> list:
    return [first(column).alias(column) for column in columns]


def _collect_spans_by_document(spans: DataFrame, name: str) -> DataFrame:
    spans_by_doc = spans.groupBy("doc_id", "checksum").agg(
        collect_list("span").alias(name)
    )
    return spans_by_doc.select(struct("doc_id", "checksum").alias("key"), name)


def _in_small_buckets(contexts: DataFrame, max_bucket: int) -> DataFrame:
    """Deduplicate contexts, count their ``copies`` and split buckets larger than ``max_bucket``."""
    if max_bucket < 1:
        raise ValueError("a bucket must be able to hold a context")
    completed = []
    contexts = contexts.withColumn("copies", lit(1))
    while True:
        deduplicated = stored(
            contexts.groupBy("bucket", "width", "before", "after").agg(
                F.sum("copies").alias("copies"),
                *_first_value_aggs("doc_id", "checksum", "anchor"),
            )
        )
        oversized = stored(
            deduplicated.groupBy("bucket").count().filter(col("count") > max_bucket)
        )
        if oversized.isEmpty():
            return union_by_name([*completed, deduplicated])
        join_oversized = partial(
            salted_join,
            deduplicated,
            oversized,
            ["bucket"],
            spread_by=["before", "after"],
            salts=64,
        )
        completed.append(join_oversized(how="left_anti"))
        contexts = _split_contexts(join_oversized(how="left_semi"))


def _split_contexts(contexts: DataFrame) -> DataFrame:
    """Split each context's suffixes into groups by distance from the anchor.

    The suffixes in a group share a longer substring, which is hashed into the bucket key. Equal suffixes
    still map to the same bucket. At width 1 a bucket holds a single context, so splitting terminates.
    """
    return (
        contexts.withColumn("step", expr(f"int(ceil(width / {_SPLIT_FANOUT}))"))
        .withColumn("near", expr("explode(sequence(0, length(before), step))"))
        .withColumns(
            {
                "part": expr("least(step, width - near)"),
                "rest": expr("length(before) - near"),
            }
        )
        .withColumn("sure", expr("width - near - part"))
        .filter("length(after) >= sure")
        .selectExpr(
            *(
                "doc_id",
                "checksum",
                "copies",
                "anchor - near AS anchor",
                "part AS width",
            ),
            "unhex(md5(concat(bucket, binary(string(near) || ':'), substr(before, rest + 1),"
            " substr(after, 1, sure)))) AS bucket",
            "substr(before, greatest(rest - part + 1, 0) + 1, least(part - 1, rest)) AS before",
            "substr(after, sure + 1, part - 1) AS after",
        )
    )


def _remove_duplicate_spans(df: DataFrame, length: int) -> DataFrame:
    """Remove the bytes covered by the duplicate suffixes between each document's unique ``spans``."""
    column_exprs = {
        "bytes": "binary(coalesce(text, ''))",
        "n_bytes": "bigint(length(bytes))",
        "runs": f"""filter(
            zip_with(
                array_prepend(transform(spans, s -> s % {1 << _HALF_BITS} + 1), 0L),
                array_append(transform(spans, s -> shiftright(s, {_HALF_BITS}) - 1 + {length}), n_bytes),
                (a, b) -> named_struct('start', a, 'end', b)),
            r -> r.end - r.start >= {length})""",
        "start": "filter(runs, (r, i) -> coalesce(get(runs, i - 1).end < r.start, true)).start",
        "end": "filter(runs, (r, i) -> coalesce(get(runs, i + 1).start > r.end, true)).end",
        "pieces": """zip_with(array_prepend(`end`, 0L), array_append(start, n_bytes),
            (a, b) -> string(substr(bytes, int(a + 1), int(b - a))))""",
    }
    for name, expression in column_exprs.items():
        df = df.withColumn(name, expr(expression))
    return df.selectExpr(
        "key.doc_id",
        "n_bytes",
        "arrays_zip(start, `end`) AS removed",
        "binary(array_join(pieces, '')) AS kept",
    )


def _build_record_batch(
    keys: pa.StructArray, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": keys.field("doc_id"), "checksum": keys.field("checksum"), **columns}
    )


def _iter_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    return (
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )


def _phrase_rows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each phrase's hash and the span of suffixes anchored at that phrase."""
    for rows, texts in iter_row_chunks(batches):
        parsed = phrases.parse(texts, length)
        hashes = map(
            xxhash.xxh3_64_intdigest,
            _iter_slices(parsed.data, parsed.anchors, parsed.ends),
        )
        yield _build_record_batch(
            rows["key"].take(parsed.owners),
            phrase=np.fromiter(hashes, np.uint64).view(np.int64),
            span=(parsed.firsts - parsed.origins) << _HALF_BITS
            | (parsed.anchors - parsed.origins),
        )


def _context_rows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each repeated phrase's context, hashing the bytes shared by all its suffixes into a bucket key."""
    shared_length = length - phrases.trigger_width(length) + 1
    for rows, texts in iter_row_chunks(batches):
        parsed = phrases.parse(texts, length)
        unique_spans = rows["by_phrase"]
        row_indices = np.repeat(
            np.arange(len(rows)), unique_spans.value_lengths().fill_null(0)
        )
        unique_keys = (
            row_indices << _HALF_BITS | np.asarray(unique_spans.flatten()) >> _HALF_BITS
        )
        repeated = np.flatnonzero(
            ~np.isin(
                parsed.owners << _HALF_BITS | (parsed.firsts - parsed.origins),
                unique_keys,
            )
        )
        for batch_start in range(0, len(repeated), _CONTEXT_BATCH_SIZE):
            batch_indices = repeated[batch_start : batch_start + _CONTEXT_BATCH_SIZE]
            anchors = parsed.anchors[batch_indices]
            ends = np.minimum(anchors + length, parsed.limits[batch_indices])
            yield _build_record_batch(
                rows["key"].take(parsed.owners[batch_indices]),
                anchor=anchors - parsed.origins[batch_indices],
                bucket=pa.array(
                    map(
                        xxhash.xxh3_128_digest,
                        _iter_slices(parsed.data, anchors, anchors + shared_length),
                    )
                ),
                before=pa.array(
                    _iter_slices(parsed.data, parsed.firsts[batch_indices], anchors)
                ),
                after=pa.array(
                    _iter_slices(parsed.data, anchors + shared_length, ends)
                ),
            )


def _unique_suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the spans of suffixes that differ from both adjacent suffixes in sorted order."""
    for rows in _rebatch_by_bucket(batches):
        buckets = factorize(rows["bucket"])
        widths = np.asarray(rows["width"])
        is_unique = phrases.find_unique_suffixes(
            buckets, widths, rows["before"], rows["after"]
        )
        is_unique[np.asarray(rows["copies"]) > 1] = False
        context_indices, distances = np.nonzero(
            np.diff(is_unique, axis=1, prepend=False, append=False)
        )
        anchors = np.asarray(rows["anchor"])[context_indices[::2]]
        spans = (anchors - distances[1::2] + 1) << _HALF_BITS | (
            anchors - distances[::2]
        )
        yield rows.select(["doc_id", "checksum"]).take(
            context_indices[::2]
        ).append_column("span", pa.array(spans))


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no bucket is split across batches. The input must be sorted by bucket."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_bucket_start = rows["bucket"].index(rows["bucket"][-1]).as_py()
        if last_bucket_start:
            yield rows.slice(0, last_bucket_start)
        pending = [rows.slice(last_bucket_start)]
    yield from pending
