"""Sessionize edits per alarm to detect flapping (repeated registration and deletion)."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    explode,
    expr,
    least,
)

from keyrelay.functions.registrations import is_tombstone
from keyrelay.operators.sessions import merge_spans, to_spans
from keyrelay.plans.registrations import filter_keyed_records
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.batches import KeyedTable
from keyrelay.streaming.positions import OffsetTracker


def edits(log: DataFrame) -> DataFrame:
    """Select the input for ``EditBursts`` from a batch or streaming registration log."""
    return filter_keyed_records(log).select(
        "alarm", *POSITION_COLUMNS, "log_time", is_tombstone().alias("is_tombstone")
    )


class EditBursts:
    """Groups each alarm's records into sessions (bursts), split by inactivity longer than ``gap``.

    All sessions are retained, however small, because a late record can extend one or merge it with
    the next. Spark's session windows would drop such records once they fall behind the watermark.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta):
        schema = "alarm string, first_at timestamp, last_at timestamp, upserts bigint, tombstones bigint"
        self.table = KeyedTable(
            spark, f"{path}/bursts", schema, ["alarm", "first_at"], ["alarm"]
        )
        self._gap = gap
        self._positions = OffsetTracker(spark, f"{path}/state/positions")

    def apply(self, records: DataFrame, batch_id: int) -> None:
        new_sessions = to_spans(
            self._positions.take_unread(records, batch_id),
            ["alarm"],
            "log_time",
            self._gap,
            expr("count_if(NOT is_tombstone) AS upserts"),
            expr("count_if(is_tombstone) AS tombstones"),
        )
        stored_sessions = self.table.read(batch_id, covering=records)
        stored_sessions = stored_sessions.withColumn("stored_at", col("first_at"))
        merged_sessions = merge_spans(
            stored_sessions.unionByName(new_sessions, allowMissingColumns=True),
            ["alarm"],
            self._gap,
            F.sum("upserts").alias("upserts"),
            F.sum("tombstones").alias("tombstones"),
            expr("any(stored_at IS NULL) AS has_grown"),
            collect_list("stored_at").alias("replaces"),
        )
        # Upsert each session under its start time and delete the sessions merged into it.
        updates_df = (
            merged_sessions.where("has_grown")
            .withColumnRenamed("first_at", "began_at")
            .withColumn("first_at", explode(array_union("replaces", array("began_at"))))
        )
        self.table.merge(
            batch_id, updates_df, delete=col("first_at") != col("began_at")
        )

    def flapping(self, min_count: int = 2) -> DataFrame:
        """Return sessions with at least ``min_count`` upserts and ``min_count`` tombstones."""
        return self.table.read().where(least("upserts", "tombstones") >= min_count)
