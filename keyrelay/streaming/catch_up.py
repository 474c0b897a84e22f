"""Catch-up runs that resume each halted partition from its failed record."""

from pyspark.sql import DataFrame, SparkSession

from keyrelay.operators.offsets import filter_after_offsets
from keyrelay.plans.halting import (
    filter_before_halts,
    validate_records,
    select_valid_changes,
)
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.batches import BatchLog, BatchMetadataStore
from keyrelay.sources.command_output import CommandOutput
from keyrelay.sources.wire_records import WriterSchema, decode_wire
from keyrelay.streaming.halts import HaltedPartitions
from keyrelay.streaming.replay import DEFAULT_SLICES, feed_slices, sliced
from keyrelay.streaming.runner import cached, start_stream
from keyrelay.streaming.translator import Translator, TranslatorOptions

_QUARANTINE_SCHEMA = "log_partition int, log_offset bigint, raw_key binary, raw_value binary, reason string"


class CatchUpService:
    """Persists offsets, channel state and ``commands`` in one directory across catch-up runs.

    An offset is never committed past a record that was neither translated nor quarantined.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: TranslatorOptions | None = None
    ):
        self.commands = CommandOutput(spark, f"{path}/commands", "run_no int")
        self.quarantine = BatchLog(spark, f"{path}/quarantine", _QUARANTINE_SCHEMA)
        self._spark = spark
        self._state = f"{path}/state"
        self._finished_runs = BatchMetadataStore(spark, f"{self._state}/runs")
        self._options = options or TranslatorOptions()

    def finished_runs(self) -> int:
        return len(self._finished_runs.batches())

    def halts(self, run_no: int) -> HaltedPartitions:
        return HaltedPartitions(self._spark, f"{self._state}/halts/run-{run_no}")

    def run(
        self,
        raw: DataFrame,
        versions: list[WriterSchema],
        quarantine: bool = False,
        batches: int = DEFAULT_SLICES,
    ) -> None:
        """Stream the unprocessed ``raw`` records until each partition halts or is fully consumed.

        With ``quarantine``, invalid records are quarantined instead of halting their partition. An
        interrupted run resumes with the same run number and halted partitions.
        """
        run_no = self.finished_runs() + 1
        halts = self.halts(run_no)
        sink = self.commands.sink(self._state, run_no=run_no)
        translator = Translator(self._spark, self._state, sink, self._options)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_df = filter_after_offsets(batch_df, log.positions.reached(batch_id))
            with cached(
                validate_records(decode_wire(new_df, versions), self._options.rule)
            ) as records:
                if not quarantine:
                    halts.add(records, batch_id, self._options.strict)
                unblocked_df = filter_before_halts(records, halts.read())
                if quarantine:
                    self.quarantine.append(
                        batch_id, unblocked_df.where("reason IS NOT NULL").distinct()
                    )
                translator.relay(select_valid_changes(unblocked_df), batch_id)
                log.positions.advance(batch_id, unblocked_df)

        raw = raw.select(*POSITION_COLUMNS, "raw_key", "raw_value")
        with sliced(raw, f"{self._state}/positions", batches) as log:
            feed_slices(
                start_stream(log.stream(), process_batch, f"{self._state}/checkpoint"),
                log,
                save=False,
            )
        settings = {
            "schema_ids": [version.schema_id for version in versions],
            "quarantine": quarantine,
        }
        self._finished_runs.publish(run_no, settings)
