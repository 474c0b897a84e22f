"""Track the partitions that a stream has halted on invalid records."""

import logging

from pyspark.sql import DataFrame, SparkSession

from keyrelay.operators.rejects import fail_on_rejects
from keyrelay.plans.halting import halts
from keyrelay.sources.batches import BATCH, BatchLog

_LOG = logging.getLogger(__name__)


class HaltedPartitions:
    """Stores each halted partition with the invalid record's offset and the failure ``reason``."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(
            spark, path, "log_partition int, log_offset bigint, reason string"
        )

    def read(self) -> DataFrame:
        return self._log.read().drop(BATCH)

    def add(self, validated_df: DataFrame, batch_id: int, strict: bool) -> None:
        """Halt and log partitions that contain an invalid record, or raise if ``strict`` is set."""
        invalid_df = validated_df.where("reason IS NOT NULL")
        if strict:
            fail_on_rejects(invalid_df)
        new_halts = halts(invalid_df).join(self.read(), "log_partition", "left_anti")
        # Safe to collect: a partition halts only once, so there is at most one row per partition.
        halts_table = new_halts.toArrow()
        for partition, offset, reason in zip(*halts_table.to_pydict().values()):
            _LOG.error(
                "partition %d halted at offset %d: %s", partition, offset, reason
            )
        if halts_table.num_rows:
            self._log.append(
                batch_id, validated_df.sparkSession.createDataFrame(halts_table)
            )
