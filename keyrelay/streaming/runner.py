"""Helpers for file stream sources and ``foreachBatch`` queries."""

import re
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BatchStep = Callable[[DataFrame, int], None]


def stream_files(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or under ``path``, starting with existing files.

    Order-sensitive batch handlers need each partition's records to arrive in offset order across
    batches. Publish related files atomically by renaming their directory, and set ``max_files``
    per batch only if reading individual files, oldest first, also preserves that order.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # By default Spark skips newly discovered files with a modification time over a week old.
    reader = reader.option("maxFileAge", "36500d")
    # Spark can only stream a single file through a glob, so build one that matches the exact path.
    parent, slash, name = path.rstrip("/").rpartition("/")
    escaped_name = re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", name)
    return reader.parquet(f"{parent}{slash}{{{escaped_name}}}")


def start_stream(
    stream: DataFrame,
    process_batch: BatchStep,
    checkpoint: str,
    interval: str | None = "0 seconds",
) -> StreamingQuery:
    """Run ``process_batch`` on every micro-batch, resuming from ``checkpoint`` if it exists.

    With ``interval=None`` the query processes all available data and then stops.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


def stop_after_batch(query: StreamingQuery) -> None:
    """Stop gracefully after the current batch. A plain ``stop`` is safe but discards its work."""

    def get_last_batch_id() -> int | None:
        return progress.batchId if (progress := query.lastProgress) else None

    initial_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_id
    ):
        time.sleep(0.02)
    query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a batch. Spark recomputes any lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
