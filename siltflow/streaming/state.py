"""Executor-side functions for stateful streaming. This module imports nothing from this library."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

# String columns holding a version's sort key (the highest wins) and its serialized payload.
RANK, VALUE = "_rank", "_value"
WINNER_SCHEMA = f"{RANK} string, {VALUE} string"
CHANGE_SCHEMA = "before string, after string"


def one_per_key(
    key: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by key, keeping the highest ``RANK`` if that column is present.

    Streaming allows no aggregation before a stateful operator, so this reduces hot keys before the shuffle.
    """
    for batch in batches:
        if RANK in batch.column_names:
            batch = batch.sort_by(RANK)
        indexed = pa.table(
            batch.select(key).append_column(
                "_row", pa.array(range(len(batch)), pa.int64())
            )
        )
        yield batch.take(
            indexed.group_by(key)
            .aggregate([("_row", "max")])["_row_max"]
            .combine_chunks()
        )


def new_winner(
    key: tuple, versions: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Keep a key's highest-ranked version in state, and emit the old and new values when they differ."""
    current = state.get if state.exists else ("", None)
    incoming = (
        version
        for pdf in versions
        for version in zip(pdf[RANK], pdf[VALUE], strict=True)
    )
    candidate = max(incoming, key=lambda version: version[0])
    if candidate[0] > current[0]:
        state.update(candidate)
        if candidate[1] != current[1]:
            yield pd.DataFrame(
                [(current[1], candidate[1])], columns=["before", "after"]
            )
