"""Track the committed offsets of a log."""

from pyspark.sql import DataFrame, SparkSession

from keyrelay.operators.offsets import Offsets, get_offset_ranges, filter_after_offsets
from keyrelay.sources.batches import BatchMetadataStore


class OffsetTracker:
    """Tracks the highest consumed offset per partition, with one commit per step.

    One offset per partition is enough to detect duplicates however late they arrive. Tracking
    individual records would require either a watermark or state as large as the log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._notes = BatchMetadataStore(spark, path)

    def steps(self) -> int:
        """Return the zero-based index of the next step."""
        return self._notes.next_batch()

    def reached(self, before: int | None = None) -> Offsets:
        last_batch = self._notes.last_batch(before)
        return dict(self._notes.note(*last_batch)) if last_batch else {}

    def save(self, step: int, reached: Offsets) -> None:
        """Commit the offsets for ``step``. No-op if the step is already committed."""
        if not self._notes.has(step):
            self._notes.publish(step, list(reached.items()))

    def advance(self, step: int, new_df: DataFrame) -> None:
        """Commit the end offsets of ``new_df``, whose records must be unread before ``step``."""
        end_offsets = {
            partition: high
            for partition, (_, high) in get_offset_ranges(new_df).items()
        }
        self.save(step, {**self.reached(step), **end_offsets})

    def take_unread(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Commit the batch's end offsets and return its new records, deduplicated."""
        new_df = filter_after_offsets(records, self.reached(batch_id))
        self.advance(batch_id, new_df)
        return new_df.distinct()
