"""Start and stop counts per tumbling window, for detecting reconfiguration spikes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit

from keyrelay.functions.times import span_start
from keyrelay.sources.batches import KeyedTable
from keyrelay.streaming.positions import OffsetTracker
from keyrelay.streaming.totals import RunningTotals

_WINDOW_KEY_COLUMNS = ["span_start", "command_key"]


class CommandRates:
    """Counts commands per window. There is no watermark, so late data always updates its window."""

    def __init__(self, spark: SparkSession, path: str, window_duration: timedelta):
        count_cols = ("starts", "stops", "distinct_keys")
        self.table = RunningTotals(
            spark, f"{path}/command_rates", "span_start", "timestamp", count_cols
        )
        self._span = window_duration
        self._positions = OffsetTracker(spark, f"{path}/state/positions")
        # Store every (window, key) pair seen so far with its latest deltas to the window's counts.
        # Look them up by window: even a large batch touches few windows, and the rest are skipped.
        key_ddl = "span_start timestamp, command_key string"
        delta_ddl = ", ".join(f"{name} bigint" for name in count_cols)
        self._pairs = KeyedTable(
            spark,
            f"{path}/state/pairs",
            f"{key_ddl}, {delta_ddl}",
            _WINDOW_KEY_COLUMNS,
            lookup=["span_start"],
        )

    def apply(self, commands: DataFrame, batch_id: int) -> None:
        commands = commands.select(
            "log_offset",
            span_start("log_time", self._span).alias("span_start"),
            "command_key",
            isnull("command_value").alias("is_stop"),
        )
        state_df = self._pairs.versions(batch_id, covering=commands)
        deltas_df = (
            state_df.select(*_WINDOW_KEY_COLUMNS, lit(True).alias("was_seen"))
            .unionByName(
                self._positions.take_unread(commands, batch_id),
                allowMissingColumns=True,
            )
            .groupBy(*_WINDOW_KEY_COLUMNS)
            .agg(
                expr("count_if(NOT is_stop) AS starts"),
                expr("count_if(is_stop) AS stops"),
                expr("if(any(was_seen), 0L, 1L) AS distinct_keys"),
            )
        )
        self._pairs.merge(batch_id, deltas_df.where("starts + stops > 0"))
        self.table.add(self._pairs.merged_in(batch_id), batch_id)
