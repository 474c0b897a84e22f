"""Sessionization: group each key's events into sessions separated by an inactivity gap.

Events are pre-aggregated to one *span* per key and tumbling window of the gap's length. A key has at
most one span per window regardless of its event count, so merging spans only processes a few rows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from keyrelay.functions.times import shift_timestamp, span_start


def to_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Aggregate events into spans with ``first_at``, ``last_at`` and the given ``aggregates``."""
    return (
        events.groupBy(*keys, span_start(time_column, gap).alias("_stretch"))
        .agg(
            F.min(time_column).alias("first_at"),
            F.max(time_column).alias("last_at"),
            *aggregates
        )
        .drop("_stretch")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge spans that overlap or are at most ``gap`` apart. Spans may include earlier sessions."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_after_pause", col("first_at") > shift_timestamp(max_previous_end, gap)
        )
        .withColumn("_session", count(when(col("_after_pause"), 1)).over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *aggregates
        )
        .drop("_session")
    )
