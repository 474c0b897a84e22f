"""The file-based output log of translated commands."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from keyrelay import schemas
from keyrelay.operators.offsets import Offsets
from keyrelay.operators.sequences import running_count, build_sequences
from keyrelay.operators.skew import salted_lookup_join
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.batches import BatchLog
from keyrelay.sources.storage import Folder

# Called with a micro-batch ID and that batch's command records.
CommandSink = Callable[[int, DataFrame], None]


class CommandOutput(BatchLog):
    """A log of command records with string keys and values. Stop commands have a null value.

    Commands for a key are ordered by batch and then by source record position. ``extra_columns``
    holds DDL definitions of additional columns to store.
    """

    def __init__(self, spark: SparkSession, path: str, *extra_columns: str):
        super().__init__(
            spark, path, ", ".join([schemas.TRANSLATED_LOG_SCHEMA, *extra_columns])
        )

    def sink(self, state_dir: str, **constants) -> CommandSink:
        """Create a sink for the stream whose state is in ``state_dir``, adding constant columns.

        Batch IDs restart at 0 for every new stream, so its batches would be skipped as already
        written. To avoid this, the log's next batch ID is saved once per stream and added to the
        stream's batch IDs.
        """
        marker_path = f"{state_dir}/first_output_batch"
        if markers := Folder(self._spark, marker_path).names():
            first_batch_id = int(markers[0])
        else:
            first_batch_id = self.next_batch()
            Folder(self._spark, f"{marker_path}/{first_batch_id}").create()
        columns = {name: lit(value) for name, value in constants.items()}
        return lambda batch_id, df: self.append(
            first_batch_id + batch_id, df.withColumns(columns)
        )


class OrderedCommandOutput(CommandOutput):
    """A command log where ``key_position`` is a 1-based sequence number per key.

    Reading the files in name order yields each key's commands in sequence. Every batch stores its
    input end offsets, so a writer resumes exactly where the output ends.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "key_position bigint")

    def reached(self) -> Offsets:
        return {
            key: offset
            for batch_id in self.last_batch()
            for key, offset in self.note(batch_id)
        }

    def append_slices(
        self, records_df: DataFrame, end_offsets: Sequence[Offsets], like: DataFrame
    ) -> None:
        """Append one batch per ``slice`` with its ``end_offsets``, sharing a single shuffle.

        Hot keys are detected from ``like``, a DataFrame with similar rows that is cheaper to read.
        """
        order_by = ["slice", *POSITION_COLUMNS]
        sequences = build_sequences(
            records_df, ["command_key"], order_by, repeats=False, sample_from=like
        )
        numbered_df = sequences.scan(key_position=running_count()).rows()
        if first_batch_id := self.next_batch():
            max_positions_df = (
                self.read()
                .groupBy("command_key")
                .agg(F.max("key_position").alias("stored"))
            )
            numbered_df = salted_lookup_join(
                numbered_df,
                max_positions_df,
                ["command_key"],
                POSITION_COLUMNS,
                sample_from=like,
            )
            numbered_df = numbered_df.withColumn(
                "key_position", expr("key_position + zeroifnull(stored)")
            )
        if first_batch_id or sequences.split:
            # A hot key may now span many tasks. Range partitioning keeps its files in order.
            numbered_df = numbered_df.repartitionByRange("command_key", "key_position")

        staging_path = self.pending()
        sorted_df = numbered_df.sortWithinPartitions(
            "slice", "command_key", "key_position"
        )
        sorted_df.write.partitionBy("slice").parquet(staging_path)
        for index, offsets in enumerate(end_offsets):
            self.publish(
                first_batch_id + index,
                list(offsets.items()),
                f"{staging_path}/slice={index}",
            )
