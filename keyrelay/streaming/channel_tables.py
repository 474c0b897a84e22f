"""Monitored channel tables, maintained incrementally from the registration log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keyrelay.functions.commands import CommandFormat
from keyrelay.plans.translation import ALARM_RULE, serialize_commands, select_changes
from keyrelay.sources.batches import KeyedTable
from keyrelay.streaming.last_records import LastRecords
from keyrelay.streaming.translator import ChannelState


def timed_changes(log: DataFrame) -> DataFrame:
    """Select changes, including ``log_time``, from a batch or streaming registration log."""
    return select_changes(log, ALARM_RULE, "log_time")


class LatestCommandTracker:
    """Translates batches of changes and tracks the latest command for each channel."""

    def __init__(self, spark: SparkSession, path: str):
        self._memory = ChannelState(spark, f"{path}/channels")
        self._last = LastRecords(
            spark, f"{path}/last_commands", "channel", "alarm string, is_stop boolean"
        )

    def advance(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Apply a batch of ``timed_changes`` and return each channel's latest command if changed."""
        channels = self._last.advance(
            self._memory.translate(changes, batch_id), batch_id
        )
        return channels.where("NOT old <=> new").select("channel", "new.*")


class MonitoredChannels:
    """Tracks channels whose latest command is a start, with its alarm, partition and offset."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "channel string, alarm string, log_partition int, log_offset bigint"
        self.table = KeyedTable(
            spark, f"{path}/monitored_channels", schema, ["channel"]
        )
        self._commands = LatestCommandTracker(spark, f"{path}/state")

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        commands = self._commands.advance(changes, batch_id)
        self.table.merge(batch_id, commands, delete=col("is_stop"))


class MonitorConfiguration:
    """Merges new commands into a deployed configuration table, keyed by ``command_key``."""

    _INITIAL_BATCH = -1

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        command_format: CommandFormat = CommandFormat(),
    ):
        schema = "command_key string, command_value string, origin string"
        self.table = KeyedTable(spark, f"{path}/configuration", schema, ["command_key"])
        self._initial_keys = KeyedTable(
            spark, f"{path}/state/initial_keys", "command_key string", ["command_key"]
        )
        self._commands = LatestCommandTracker(spark, f"{path}/state")
        self._format = command_format

    def initialise(self, configuration: DataFrame) -> None:
        """Load the initial snapshot. A row's ``origin`` is 'kept' until a command replaces it."""
        self.table.merge(
            self._INITIAL_BATCH, configuration.withColumn("origin", lit("kept"))
        )
        self._initial_keys.merge(
            self._INITIAL_BATCH, self.table.merged_in(self._INITIAL_BATCH)
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a batch, marking keys in the initial snapshot 'updated' and others 'inserted'."""
        commands = serialize_commands(
            self._commands.advance(changes, batch_id), self._format
        )
        initial_keys = self._initial_keys.versions(covering=commands)
        initial_keys = initial_keys.select(
            "command_key", lit("updated").alias("origin")
        )
        updates_df = commands.join(initial_keys, "command_key", "left").fillna(
            {"origin": "inserted"}
        )
        self.table.merge(batch_id, updates_df, delete=col("is_stop"))
