"""Replay a log stored in unordered files as a stream in offset order."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyrelay.operators.offsets import compute_slice_boundaries, with_slice
from keyrelay.sources.storage import SCRATCH_OPTIONS, Folder, scratch_dir
from keyrelay.streaming.positions import OffsetTracker
from keyrelay.streaming.runner import BatchStep, start_stream, stream_files

DEFAULT_SLICES = 3


class SlicedLog:
    """Splits records after the committed offsets into slices and publishes them to ``inbox``."""

    def __init__(
        self, log: DataFrame, slices: int, path: str, positions: OffsetTracker
    ):
        self._spark = log.sparkSession
        self._schema = log.schema.toDDL()
        self._staged = f"{path}/staged"
        self._cuts = compute_slice_boundaries(log, slices, positions.reached())
        self.positions = positions
        self.inbox = f"{path}/inbox"
        Folder(self._spark, self.inbox).create()
        if len(self._cuts) > 1:
            new_df = with_slice(log, self._cuts).where("slice >= 0")
            new_df.write.options(**SCRATCH_OPTIONS).partitionBy("slice").parquet(
                self._staged
            )

    def stream(self) -> DataFrame:
        return stream_files(self._spark, self.inbox, self._schema)

    def releases(self, save: bool = True) -> Iterator[None]:
        """Publish one slice per iteration. With ``save``, commit its end offsets afterwards."""
        for index, end_offsets in enumerate(self._cuts[1:]):
            slice_dir = Folder(self._spark, f"{self._staged}/slice={index}")
            if slice_dir.exists():
                slice_dir.publish_as(Folder(self._spark, f"{self.inbox}/slice-{index}"))
            yield
            if save:
                self.positions.save(self.positions.steps(), end_offsets)


@contextmanager
def sliced(
    log: DataFrame, positions: str, slices: int = DEFAULT_SLICES
) -> Iterator[SlicedLog]:
    """Stage records after the offsets committed under the ``positions`` path as scratch files.

    The files are retained on failure because a restart may need to reread them. An interrupted
    slice is redelivered, so batch handlers must detect duplicates.
    """
    with scratch_dir(log.sparkSession) as temp_dir:
        yield SlicedLog(
            log, slices, temp_dir, OffsetTracker(log.sparkSession, positions)
        )


def feed_slices(query: StreamingQuery, *logs: SlicedLog, save: bool = True) -> None:
    """Publish slices to a running query, waiting for each to be processed, then stop the query."""
    try:
        # Iterate at least once, even with no slices, so that an interrupted batch can finish.
        for _ in zip_longest(*(log.releases(save) for log in logs), [None]):
            query.processAllAvailable()
    finally:
        query.stop()


def feed_slices_in_lockstep(
    start_query: Callable[[], StreamingQuery], *logs: SlicedLog
) -> None:
    """Process one slice from every log per batch, starting the query once all are published.

    A running query would process the first slice alone, then rescan its state for the next.
    """
    for _ in zip_longest(*(log.releases() for log in logs), [None]):
        feed_slices(start_query())


def replay(
    log: DataFrame, process_batch: BatchStep, path: str, slices: int = DEFAULT_SLICES
) -> None:
    """Stream a log through ``process_batch``, resuming from any progress saved under ``path``."""
    with sliced(log, f"{path}/replayed", slices) as source:
        feed_slices(
            start_stream(source.stream(), process_batch, f"{path}/checkpoint"), source
        )
