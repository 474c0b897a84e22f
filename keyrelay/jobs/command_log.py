"""Reports and corrections for the monitor's command log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from keyrelay.functions.times import WEEK
from keyrelay.plans import command_log as plans
from keyrelay.sources.storage import new_scratch_path, write_table
from keyrelay.sources.tables import read_table


def parse_commands(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the commands into columns, flagging those that the monitor could not parse."""
    return plans.parse_commands(read_table(spark, tables, "command_log"))


def equivalent_command_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Find keys for the same channel whose bytes differ, causing stop commands to miss them."""
    return plans.find_equivalent_keys(read_table(spark, tables, "command_log"))


def suppress_redundant_commands(spark: SparkSession, tables: str) -> DataFrame:
    """Filter out no-op commands, keeping only those that change state."""
    return plans.filter_effective_commands(read_table(spark, tables, "command_log"))


def channel_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the intervals during which each channel was monitored."""
    return plans.monitoring_intervals(read_table(spark, tables, "command_log"))


def daily_monitored_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the channels opened, closed and monitored on each UTC day."""
    return plans.daily_monitored_counts(read_table(spark, tables, "command_log"))


def rollback_commands(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    age: timedelta = WEEK,
) -> DataFrame:
    """Write the minimal set of ``commands`` that restores the configuration as of ``age`` ago."""
    output = output or new_scratch_path(spark, "rollback_commands")
    commands_df = plans.build_rollback_commands(
        read_table(spark, tables, "command_log"), age
    )
    return write_table(commands_df, f"{output}/commands")
