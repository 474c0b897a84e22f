"""Active alarm counts per location, updated as registrations are added, moved and deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyrelay.functions.registrations import has_channel_source
from keyrelay.plans.registrations import filter_keyed_records
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.streaming.last_records import LastRecords
from keyrelay.streaming.totals import RunningTotals


def located_records(log: DataFrame) -> DataFrame:
    """Select the input for ``LiveCounts`` from a batch or streaming registration log."""
    return filter_keyed_records(log).select(
        "alarm",
        *POSITION_COLUMNS,
        "log_time",
        col("registration.location").alias("locations"),
        has_channel_source().alias("names_channel"),
    )


class LiveCounts:
    """Updates counts per batch by retracting each alarm's old contribution and adding the new."""

    def __init__(self, spark: SparkSession, path: str):
        count_cols = ("alarms", "channel_alarms")
        self.table = RunningTotals(
            spark, f"{path}/live_counts", "location", "string", count_cols
        )
        self._alarms = LastRecords(
            spark,
            f"{path}/state/alarms",
            "alarm",
            "locations array<string>, names_channel boolean",
        )

    def apply(self, records: DataFrame, batch_id: int) -> None:
        deltas_df = (
            self._alarms.advance(records, batch_id)
            .selectExpr("stack(2, -1, old, 1, new) AS (sign, record)")
            .selectExpr(
                "explode(array_distinct(record.locations)) AS location",
                "sign AS alarms",
                "if(record.names_channel, sign, 0) AS channel_alarms",
            )
            .where("location IS NOT NULL")
        )
        self.table.add(deltas_df, batch_id)
