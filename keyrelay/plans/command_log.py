"""Current state, history and data quality checks for the monitor's single-partition command log.

Keys and values are compared as exact strings, matching the broker's log compaction. Only
``parse_commands`` and ``find_equivalent_keys`` parse their contents.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from keyrelay.functions.strict_json import parse_strictly
from keyrelay.functions.times import max_log_time, shift_timestamp, utc_date
from keyrelay.operators.changelog import latest_per_key
from keyrelay.operators.sequences import (
    Sequences,
    last_non_null,
    lag_value,
    running_max,
    build_sequences,
)
from keyrelay.operators.skew import salted_lookup_join
from keyrelay.sources.storage import materialize

COLUMNS = ("log_offset", "log_time", "command_key", "command_value")


def get_latest_commands(log: DataFrame) -> DataFrame:
    """Return the latest command for each key, including stop commands."""
    return latest_per_key(log, ["command_key"], "log_offset")


def compact(log: DataFrame) -> DataFrame:
    """Compact the log to the current configuration.

    Stop commands are filtered out after deduplication; otherwise older values would reappear.
    """
    return get_latest_commands(log).where("command_value IS NOT NULL")


def filter_effective_commands(log: DataFrame) -> DataFrame:
    """Return the commands that change their key's value, treating the initial value as null."""
    commands = (
        _sequences_by_key(log.select(*COLUMNS))
        .scan(before=lag_value("command_value"))
        .rows()
    )
    return commands.where("NOT command_value <=> before").drop("before")


def monitoring_intervals(log: DataFrame) -> DataFrame:
    """Return one row per start-to-stop interval of each key. Open intervals have a null stop."""
    # Scan in descending offset order to backfill each start with its next stop, which then serves
    # as the interval's grouping key.
    reversed_log = log.select(*COLUMNS, bitwise_not("log_offset").alias("countdown"))
    stop = when(isnull("command_value"), struct("log_offset", "log_time"))
    starts = (
        build_sequences(reversed_log, ["command_key"], ["countdown"])
        .scan(stop=last_non_null(stop))
        .rows()
        .where("command_value IS NOT NULL")
    )
    intervals = starts.groupBy("command_key", "stop").agg(
        F.min("log_offset").alias("start_offset"),
        min_by("log_time", "log_offset").alias("started_at"),
        count("*").alias("commands"),
        max_by("command_value", "log_offset").alias("final_value"),
    )
    return intervals.selectExpr(
        "command_key",
        "start_offset",
        "stop.log_offset AS stop_offset",
        "started_at",
        "stop.log_time AS stopped_at",
        "commands",
        "final_value",
    )


def daily_monitored_counts(log: DataFrame) -> DataFrame:
    """Count the keys opened and closed each day, and those still active at the end of the day.

    Commands are dated by their key's running maximum timestamp, so no key closes before it opens.
    """
    commands = _sequences_by_key(
        log.select("log_offset", "log_time", "command_key", _is_start())
    ).scan(was_running=lag_value("is_start"), reached=running_max("log_time"))
    daily_counts = (
        commands.rows()
        .groupBy(utc_date("reached").alias("log_day"))
        .agg(
            expr("count_if(is_start AND was_running IS NOT TRUE) AS opened"),
            expr("count_if(NOT is_start AND was_running) AS closed"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    running_total = F.sum(col("opened") - col("closed")).over(Window.orderBy("log_day"))
    return daily_counts.withColumn("monitored", running_total)


def build_rollback_commands(log: DataFrame, age: timedelta) -> DataFrame:
    """Build the minimal set of commands to roll back to ``age`` before the latest timestamp."""
    recent_commands = log.where(
        col("log_time") >= shift_timestamp(max_log_time(log), -age)
    )
    is_before_cutoff = (
        col("log_offset") < recent_commands.agg(F.min("log_offset")).scalar()
    )
    return (
        log.withColumn("past_offset", when(is_before_cutoff, col("log_offset")))
        .groupBy("command_key")
        .agg(
            max_by("command_value", "past_offset").alias("past_value"),
            max_by("command_value", "log_offset").alias("current_value"),
        )
        .where("NOT past_value <=> current_value")
        .withColumnRenamed("past_value", "command_value")
    )


def parse_commands(log: DataFrame) -> DataFrame:
    """Parse each command and set ``status`` to 'start', 'stop', 'bad_key' or 'bad_value'."""
    commands = _with_key_fields(
        log.select("log_offset", "command_key", "command_value").distinct()
    )
    commands, value = parse_strictly(
        commands, col("command_value"), "_value", ("mask", "outkey")
    )
    mask, outkey = value["mask"], value["outkey"]
    status = (
        when(isnull("channel"), "bad_key")
        .when(isnull("command_value"), "stop")
        .when(mask.is_string() & outkey.is_optional_string(), "start")
        .otherwise("bad_value")
    )
    is_start = col("status") == "start"
    return commands.withColumn("status", status).select(
        "log_offset",
        "status",
        "topic",
        "channel",
        when(is_start, mask.cast("string")).alias("mask"),
        when(is_start, outkey.cast("string")).alias("outkey"),
    )


def find_equivalent_keys(log: DataFrame) -> DataFrame:
    """Find keys that parse to the same topic and channel but are serialized differently.

    ``missed_stop`` flags a key that is still active although its channel's latest command is a stop.
    """
    latest_commands = get_latest_commands(
        log.select("log_offset", "command_key", _is_start().alias("is_live"))
    )
    keys = materialize(_with_key_fields(latest_commands)).where("channel IS NOT NULL")
    channel_stats = keys.groupBy("topic", "channel").agg(
        count("*").alias("spellings"),
        max_by("is_live", "log_offset").alias("should_run"),
    )
    ambiguous = channel_stats.where("spellings > 1")
    return salted_lookup_join(
        keys, ambiguous, ["topic", "channel"], ["command_key"], "inner"
    ).selectExpr(
        "command_key",
        "topic",
        "channel",
        "spellings",
        "is_live",
        "is_live AND NOT should_run AS missed_stop",
    )


def _with_key_fields(commands: DataFrame) -> DataFrame:
    """Add ``topic`` and ``channel``; both are null unless the key has both as strings."""
    parsed, key = parse_strictly(
        commands, col("command_key"), "_key", ("topic", "channel")
    )
    is_valid_key = key["topic"].is_string() & key["channel"].is_string()
    fields = when(is_valid_key, key.cast("struct<topic: string, channel: string>"))
    return parsed.withColumn("_key", fields).select(*commands.columns, "_key.*")


def _sequences_by_key(commands: DataFrame) -> Sequences:
    return build_sequences(commands, ["command_key"], ["log_offset"])


def _is_start() -> Column:
    return isnotnull("command_value").alias("is_start")
