"""Reconcile a running translator's output against commands recomputed from its input."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from keyrelay.functions.commands import CommandFormat
from keyrelay.operators.changelog import latest_log_records
from keyrelay.operators.matching import match_in_order
from keyrelay.plans.translation import ALARM_RULE, serialize_commands, translate
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.storage import materialize

_COMMAND_TEXT_COLUMNS = ("command_key", "command_value")


def compute_command_latency(
    log: DataFrame,
    written: DataFrame,
    command_format: CommandFormat,
    max_latency: timedelta,
) -> DataFrame:
    """Report whether each expected command was written and, if so, its latency.

    Written commands do not reference their source record. Expected commands are therefore matched
    in timestamp order, each to the earliest unmatched command with the same key and value that was
    written at most ``max_latency`` later.
    """
    match_columns = struct(*_COMMAND_TEXT_COLUMNS).alias("key"), col("log_time").alias(
        "time"
    )
    source_record = struct(*POSITION_COLUMNS, "alarm", "is_stop").alias("record")
    expected = _build_expected_commands(log, command_format).select(
        *match_columns, source_record
    )
    actual = written.select(*match_columns, col("log_offset").alias("record"))
    return match_in_order(expected, actual, max_latency).selectExpr(
        "record.*",
        "if(answer IS NULL, 'unanswered', 'answered') AS status",
        "answer AS command_offset",
        "(unix_micros(answer_time) - unix_micros(time)) div 1000 AS latency_ms",
    )


def reconcile(
    log: DataFrame, written: DataFrame, command_format: CommandFormat
) -> DataFrame:
    """Count the ``missing`` and ``surplus`` commands per key and compare the final values."""
    expected = _build_expected_commands(log, command_format).select(
        *POSITION_COLUMNS, "log_time", *_COMMAND_TEXT_COLUMNS
    )
    latest_expected = latest_log_records(expected, "command_key").selectExpr(
        "command_key", "command_value AS expected_value"
    )
    deduplicated = written.select("log_offset", *_COMMAND_TEXT_COLUMNS).distinct()
    value_counts = (
        deduplicated.unionByName(
            expected.select(*_COMMAND_TEXT_COLUMNS), allowMissingColumns=True
        )
        .groupBy(*_COMMAND_TEXT_COLUMNS)
        .agg(
            expr("count_if(log_offset IS NULL) AS expected"),
            expr("count(log_offset) AS written"),
            expr("max(log_offset) AS last_offset"),
        )
    )
    key_stats = value_counts.groupBy("command_key").agg(
        F.sum("expected").alias("expected"),
        F.sum("written").alias("written"),
        expr("sum(greatest(expected - written, 0)) AS missing"),
        expr("sum(greatest(written - expected, 0)) AS surplus"),
        expr("max_by(command_value, last_offset) AS written_value"),
    )
    return key_stats.join(latest_expected, "command_key", "left").selectExpr(
        *key_stats.columns[:-1],
        "expected_value",
        "written_value",
        "expected_value <=> written_value AS same_state",
    )


def _build_expected_commands(
    log: DataFrame, command_format: CommandFormat
) -> DataFrame:
    commands = serialize_commands(
        translate(log, ALARM_RULE, "log_time"), command_format
    )
    return materialize(commands.drop("channel"))
