"""Maintenance of stored logs: compaction, expiry and repartitioning."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    octet_length,
    when,
)

from keyrelay.functions.registrations import is_tombstone
from keyrelay.functions.text import broker_partition
from keyrelay.functions.times import max_log_time, shift_timestamp, span_start
from keyrelay.operators.changelog import (
    MERGED_ORDER,
    assign_offsets,
    deduplicate_log,
    with_effective_time,
)
from keyrelay.operators.skew import salted_lookup_join
from keyrelay.plans.command_log import get_latest_commands
from keyrelay.plans.registrations import filter_keyed_records
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.storage import materialize

# Command log compaction policy: the minimum age before a command is compacted, the duration of a
# segment (rewritten as a unit), and the ratio of superseded bytes that justifies a rewrite.
COMPACTION_LAG = timedelta(seconds=300)
SEGMENT_SPAN = timedelta(seconds=300)
CLEANABLE_RATIO = 0.1


def compact_with_lag(
    command_log: DataFrame,
    lag: timedelta = COMPACTION_LAG,
    as_of: datetime | None = None,
) -> DataFrame:
    """Keep every command within ``lag`` of ``as_of``, plus the latest older command for each key.

    ``as_of`` defaults to the log's latest timestamp. Old stop commands are retained so that lagging
    consumers still see them.
    """
    now = max_log_time(command_log) if as_of is None else lit(as_of)
    flagged = command_log.withColumn(
        "is_old", col("log_time") < shift_timestamp(now, -lag)
    )
    return get_latest_commands(flagged.where("is_old")).unionByName(
        flagged.where("NOT is_old").distinct()
    )


def compaction_backlog(
    command_log: DataFrame,
    segment_span: timedelta = SEGMENT_SPAN,
    cleanable_ratio: float = CLEANABLE_RATIO,
) -> DataFrame:
    """Count the superseded commands and bytes in each time window of length ``segment_span``."""
    size = octet_length("command_key") + coalesce(octet_length("command_value"), lit(0))
    commands = command_log.select(
        "log_offset",
        "command_key",
        span_start("log_time", segment_span).alias("span_start"),
        size.alias("size"),
    )
    # Subtract the latest commands from the totals to avoid joining each command to its key's latest.
    all_commands = commands.drop("command_key").distinct().withColumn("sign", lit(1))
    latest_commands = (
        get_latest_commands(commands).drop("command_key").withColumn("sign", lit(-1))
    )
    segment_stats = (
        all_commands.unionByName(latest_commands)
        .groupBy("span_start")
        .agg(
            expr("count_if(sign > 0) AS records"),
            expr("sum(size) FILTER (WHERE sign > 0) AS total_bytes"),
            expr("sum(sign) AS superseded_records"),
            expr("sum(sign * size) AS superseded_bytes"),
        )
    )
    threshold_bytes = col("total_bytes") * lit(cleanable_ratio).cast("decimal(7, 6)")
    return segment_stats.withColumn("is_due", col("superseded_bytes") > threshold_bytes)


def find_expired_alarms(log: DataFrame, retention: timedelta) -> DataFrame:
    """Find alarms deleted more than ``retention`` before the log's latest timestamp.

    An alarm that spans multiple partitions never expires: purging it from one partition could make
    a registration in another live again.
    """
    deleted_at = when(is_tombstone(), col("log_time")).alias("deleted_at")
    records = (
        filter_keyed_records(log)
        .select(*POSITION_COLUMNS, "alarm", deleted_at)
        .distinct()
    )
    alarms = records.groupBy("alarm").agg(
        F.min("log_partition").alias("log_partition"),
        F.max("log_partition").alias("highest_partition"),
        F.max("log_offset").alias("tombstone_offset"),
        max_by("deleted_at", "log_offset").alias("deleted_at"),
        count("*").alias("records_removed"),
    )
    return (
        alarms.where("log_partition = highest_partition")
        .where(col("deleted_at") < shift_timestamp(max_log_time(log), -retention))
        .drop("highest_partition")
    )


def exclude_alarms(log: DataFrame, alarms: DataFrame) -> DataFrame:
    """Deduplicate the log and remove all records for the given ``alarms``."""
    positions = log.select(*POSITION_COLUMNS, "alarm")
    alarm_names = alarms.select("alarm")
    excluded = salted_lookup_join(
        positions.distinct(),
        alarm_names,
        ["alarm"],
        POSITION_COLUMNS,
        "left_semi",
        sample_from=positions,
    )
    # Join on position so that values and headers are shuffled only once, with no skew from hot keys.
    return deduplicate_log(log).join(excluded, list(POSITION_COLUMNS), "left_anti")


def repartition_log(log: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``new_partition`` and a contiguous ``new_offset``, assigning each alarm to one partition.

    Records with the same alarm and source partition keep their relative order.
    """
    records = with_effective_time(
        filter_keyed_records(log).select(*POSITION_COLUMNS, "alarm", "log_time"),
        "alarm",
    )
    new_partition = broker_partition(col("alarm"), num_partitions).alias(
        "new_partition"
    )
    assignments = materialize(records.select(*MERGED_ORDER, new_partition))
    new_positions = assign_offsets(
        assignments, "new_partition", MERGED_ORDER, "new_offset"
    )
    # Only positions go through the two sorts. Values and headers are shuffled once, in this join.
    return deduplicate_log(filter_keyed_records(log)).join(
        new_positions.drop("effective_time"), list(POSITION_COLUMNS)
    )
