"""Micro-batch translation with state that never expires.

State is stored in a keyed table, so each batch runs entirely in the JVM, reuses the batch job's
plan, and reads only the parts of the state that may contain its alarms.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from keyrelay.functions.commands import CommandFormat
from keyrelay.functions.headers import Provenance
from keyrelay.operators.rejects import fail_on_rejects
from keyrelay.operators.skew import key_hash
from keyrelay.plans.translation import (
    ALARM_RULE,
    STATE_KEY,
    TranslationRule,
    to_command_records,
    find_null_key_changes,
    select_changes,
    translate_from_state,
)
from keyrelay.sources.batches import BatchLog, KeyedTable
from keyrelay.sources.command_output import CommandSink


@dataclass(frozen=True)
class TranslatorOptions:
    """Translation and command format options. With ``strict``, invalid records fail the query."""

    rule: TranslationRule = ALARM_RULE
    command_format: CommandFormat = CommandFormat()
    provenance: Provenance = field(default_factory=Provenance)
    strict: bool = False

    def __post_init__(self):
        # Batches arrive in offset order, so no other ordering can be guaranteed across batches.
        if (self.rule.partition, self.rule.order) != (
            ALARM_RULE.partition,
            ALARM_RULE.order,
        ):
            raise ValueError(
                "a stream's rule must partition by log_partition and order by log_offset"
            )


class ChannelState:
    """The offset and channel of the latest command for each partition and alarm.

    ``learned_from`` records the channel's origin: 'stream', or the value from the seed state.
    """

    _SEED_BATCH = -1

    def __init__(self, spark: SparkSession, path: str):
        entry_type = "struct<log_offset: bigint, channel: string, learned_from: string>"
        schema = f"log_partition int, alarm string, entry {entry_type}, entry_before {entry_type}"
        self._table = KeyedTable(spark, path, schema, STATE_KEY)

    def seed(self, state: DataFrame) -> None:
        """Initialize from ``state`` in ``translate_from_state`` format. Later calls are no-ops."""
        entry = struct("log_offset", "channel", "learned_from")
        self._table.merge(
            self._SEED_BATCH, state.withColumns({"entry": entry, "entry_before": entry})
        )

    def translate(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Persist the updated state and return the batch's commands.

        Each alarm's records must arrive in offset order across batches. A record at or below
        the alarm's stored offset is treated as a duplicate.
        """
        stream_origin = lit("stream").alias("learned_from")
        start_entry = when(
            ~col("is_stop"), struct("log_offset", "channel", stream_origin)
        )
        stored = self._table.versions(batch_id, covering=changes).select(
            *STATE_KEY, "entry"
        )
        # An alarm's offsets increase monotonically, so its max entry is the current one.
        alarms = (
            changes.unionByName(stored, allowMissingColumns=True)
            .groupBy(key_hash(STATE_KEY), *STATE_KEY)
            .agg(
                F.max("entry").alias("entry_before"),
                F.max(start_entry).alias("last_start"),
                F.max("log_offset").alias("last_offset"),
            )
        )
        max_offset = greatest("entry_before.log_offset", "last_offset")
        entry = greatest("entry_before", "last_start").withField(
            "log_offset", max_offset
        )
        updates = alarms.where("last_offset IS NOT NULL").withColumn("entry", entry)
        self._table.merge(batch_id, updates.where("entry IS NOT NULL"))

        known_alarms = self._table.merged_in(batch_id).where("entry_before IS NOT NULL")
        previous_state = known_alarms.select(*STATE_KEY, "entry_before.*")
        origin = when(col("is_stop"), coalesce("learned_from", stream_origin))
        commands = translate_from_state(changes, previous_state, "learned_from")
        return commands.withColumn("learned_from", origin)


class Translator:
    """Stream step that translates batches of a decoded changelog and writes commands to a sink.

    Channel state (``memory``) and null-key changes (``rejects``) are stored under ``state_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        sink: CommandSink,
        options: TranslatorOptions | None = None,
    ):
        self.memory = ChannelState(spark, f"{state_dir}/channels")
        self._rejects_path = f"{state_dir}/rejects"
        self._sink = sink
        self.options = options or TranslatorOptions()

    def with_memory(self, changelog: DataFrame) -> DataFrame:
        """Return the stream to run ``apply`` on."""
        return changelog

    def apply(self, changelog: DataFrame, batch_id: int) -> None:
        self.set_aside(changelog, batch_id)
        self.relay(select_changes(changelog, self.options.rule), batch_id)

    def set_aside(self, changelog: DataFrame, batch_id: int) -> None:
        self.reject(find_null_key_changes(changelog, self.options.rule), batch_id)

    def reject(self, rejects: DataFrame, batch_id: int) -> None:
        if self.options.strict:
            fail_on_rejects(rejects)
        else:
            reject_log = BatchLog(
                rejects.sparkSession, self._rejects_path, rejects.schema.toDDL()
            )
            reject_log.append(batch_id, rejects.distinct())

    def relay(self, changes: DataFrame, batch_id: int) -> None:
        self.send(self.memory.translate(changes, batch_id), batch_id, "learned_from")

    def send(self, commands: DataFrame, batch_id: int, *extra_columns: str) -> None:
        options = self.options
        self._sink(
            batch_id,
            to_command_records(
                commands, options.command_format, options.provenance, extra_columns
            ),
        )
