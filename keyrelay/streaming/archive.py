"""Exactly-once archiving of the registration stream."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from keyrelay import schemas
from keyrelay.functions.times import utc_date
from keyrelay.operators.changelog import deduplicate_log
from keyrelay.operators.key_filter import any_of
from keyrelay.operators.offsets import get_offset_ranges
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.batches import BatchLog

OffsetRanges = Mapping[int, tuple[int, int]]


class RegistrationArchive:
    """A deduplicated archive that tolerates out-of-order and redelivered records.

    Records are deduplicated against the archive itself, which avoids copying every offset into a
    state store. Each batch's metadata holds its own and the cumulative offset range per partition.
    Incoming records are anti-joined only against batches with overlapping ranges, so a batch of
    entirely new offsets reads no archived data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.log = BatchLog(
            spark, path, f"{schemas.REGISTRATION_LOG_SCHEMA}, log_day date"
        )

    def apply(self, records: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_log(records)
        batch_ranges = get_offset_ranges(records)
        if overlapping_ids := list(self._overlapping(batch_ranges, batch_id)):
            range_predicates = [
                f"log_partition = {partition} AND log_offset >= {low} AND log_offset <= {high}"
                for partition, (low, high) in batch_ranges.items()
            ]
            archived_df = self.log.read(overlapping_ids).where(any_of(range_predicates))
            new_df = new_df.join(archived_df, list(POSITION_COLUMNS), "left_anti")

        cumulative_ranges = batch_ranges
        for previous_id in self.log.last_batch(batch_id):
            cumulative_ranges = _merge_ranges(
                batch_ranges, dict(self.log.note(previous_id)["so_far"])
            )
        metadata = {
            "own": list(batch_ranges.items()),
            "so_far": list(cumulative_ranges.items()),
        }
        self.log.append(
            batch_id, new_df.withColumn("log_day", utc_date("log_time")), metadata
        )

    def _overlapping(self, ranges: OffsetRanges, batch_id: int) -> Iterator[int]:
        """Yield IDs of earlier overlapping batches, newest first, until no more can overlap."""
        while previous_batch := self.log.last_batch(batch_id):
            (batch_id,) = previous_batch
            metadata = self.log.note(batch_id)
            if not _ranges_overlap(ranges, dict(metadata["so_far"])):
                return
            if _ranges_overlap(ranges, dict(metadata["own"])):
                yield batch_id


def _ranges_overlap(left: OffsetRanges, right: OffsetRanges) -> bool:
    common_partitions = left.keys() & right.keys()
    return any(
        left[p][0] <= right[p][1] and right[p][0] <= left[p][1]
        for p in common_partitions
    )


def _merge_ranges(left: OffsetRanges, right: OffsetRanges) -> OffsetRanges:
    bounds = {
        p: [*left.get(p, ()), *right.get(p, ())] for p in left.keys() | right.keys()
    }
    return {p: (min(offsets), max(offsets)) for p, offsets in bounds.items()}
