"""Track live alarms that are not being monitored, using the registration and command streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from keyrelay.functions.commands import CommandFormat
from keyrelay.operators.skew import salted_lookup_join
from keyrelay.plans.command_log import COLUMNS
from keyrelay.sources.batches import KeyedTable
from keyrelay.streaming.last_records import LastRecords
from keyrelay.streaming.runner import cached


def requests_and_commands(requests: DataFrame, command_log: DataFrame) -> DataFrame:
    """Union the ``channel_requests`` and command streams, so data on either triggers a batch."""
    commands = command_log.select(*COLUMNS, lit(0).alias("log_partition"))
    return requests.unionByName(commands, allowMissingColumns=True)


class UnmonitoredAlarms:
    """Incremental join of each alarm's requested channel with each command key's deployed value.

    A batch reads and rewrites only the alarms whose channel or command value changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        command_format: CommandFormat = CommandFormat(),
    ):
        schema = "alarm string, channel string, reason string, deployed_value string"
        self.table = KeyedTable(spark, f"{path}/unmonitored_alarms", schema, ["alarm"])
        self._format = command_format
        self._alarms = LastRecords(
            spark, f"{path}/state/alarms", "alarm", "channel string"
        )
        self._keys = LastRecords(
            spark, f"{path}/state/keys", "command_key", "command_value string"
        )
        # Secondary index of alarms by requested command key.
        self._wanted = KeyedTable(
            spark,
            f"{path}/state/wanted",
            "command_key string, alarm string, channel string",
            keys=["command_key", "alarm"],
            lookup=["command_key"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        alarms = self._alarms.advance(batch.where("alarm IS NOT NULL"), batch_id)
        keys = self._keys.advance(batch.where("command_key IS NOT NULL"), batch_id)
        # Records that leave the channel or value unchanged cannot affect the result.
        alarms = alarms.where("NOT old.channel <=> new.channel")
        keys = keys.where("old IS NULL OR NOT old.command_value <=> new.command_value")

        channel_changes = alarms.selectExpr(
            "alarm",
            "stack(2, old.channel, true, new.channel, false) AS (channel, has_left)",
        )
        index_updates = self._with_key(channel_changes.where("channel IS NOT NULL"))
        self._wanted.merge(batch_id, index_updates, delete=col("has_left"))

        next_batch_id = batch_id + 1
        key_matches = self._wanted.read(next_batch_id, covering=keys).join(
            keys, "command_key", "left_semi"
        )
        affected = self._with_key(alarms.select("alarm", "new.channel")).unionByName(
            key_matches
        )
        with cached(affected.distinct()) as candidates:
            deployed = self._keys.read(next_batch_id, covering=candidates).selectExpr(
                "command_key", "command_value AS deployed_value", "true AS is_known"
            )
            reason = (
                when(isnull("is_known"), "never_started")
                .when(isnull("deployed_value"), "stopped")
                .otherwise("other_value")
            )
            joined = salted_lookup_join(
                candidates, deployed, ["command_key"], ["alarm"]
            )
            is_monitored = col("deployed_value") == self._format.value(col("alarm"))
            should_delete = isnull("channel") | is_monitored
            self.table.merge(
                batch_id, joined.withColumn("reason", reason), delete=should_delete
            )

    def _with_key(self, alarms: DataFrame) -> DataFrame:
        return alarms.withColumn("command_key", self._format.key(col("channel")))
