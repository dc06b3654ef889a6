"""Helpers for starting checkpointed streaming queries and replaying archived data through them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from siltflow.functions.lineage import RUN_NO
from siltflow.storage.lake import Lake


def start_foreach_batch(
    stream_df: DataFrame,
    lake: Lake,
    owner: str,
    process_batch: Callable[[DataFrame, int], object],
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id, checkpointing to the lake.

    The query triggers at the interval ``every`` or, if unset, processes all available input and stops. On
    restart, Spark may replay the last batch with the same id, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", lake.control(owner, "progress").path)
        .trigger(**trigger)
        .start()
    )


def batch_load_id(batch_id: int) -> str:
    """Return a micro-batch's load id. A replayed batch gets the same id and overwrites its earlier output."""
    return f"{batch_id:012d}"


def is_maintenance_due(batch_id: int, every: int) -> bool:
    """Return whether maintenance, run once per ``every`` micro-batches, is due before this batch."""
    return batch_id > 0 and batch_id % every == 0


def replay_archive(
    archive_df: DataFrame,
    landing_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    *,
    schema: str | StructType | None = None,
    num_chunks: int = 2,
) -> None:
    """Replay an archived delivery through a streaming job by writing it as files to ``landing_dir``.

    Complete runs are written in order, in up to ``num_chunks`` chunks. After each, ``start_query`` is called
    on a stream of the directory; it resumes from its checkpoint, processes the new files and stops.
    """
    runs = sorted(row[RUN_NO] for row in archive_df.select(RUN_NO).distinct().collect())
    for i in range(num_chunks):
        chunk = runs[i * len(runs) // num_chunks : (i + 1) * len(runs) // num_chunks]
        if chunk:
            archive_df.filter(col(RUN_NO).between(chunk[0], chunk[-1])).write.mode(
                "append"
            ).parquet(landing_dir)
            stream_df = archive_df.sparkSession.readStream.schema(
                schema or archive_df.schema
            ).parquet(landing_dir)
            start_query(stream_df).awaitTermination()
