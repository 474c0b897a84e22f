"""Jobs that report on monitored channels and their drift from the registrations."""

from pyspark.sql import DataFrame, SparkSession

from keyrelay.functions.commands import CommandFormat
from keyrelay.plans import channels as plans
from keyrelay.sources.batches import VersionedTable
from keyrelay.sources.storage import new_scratch_path, write_table
from keyrelay.sources.tables import read_table


def monitored_channels(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Replace the ``monitored_channels`` table with the channels active at the end of the log."""
    output = output or new_scratch_path(spark, "monitored_channels")
    channels_df = plans.monitored_channels(read_table(spark, tables, "registrations"))
    table = VersionedTable(
        spark, f"{output}/monitored_channels", channels_df.schema.toDDL()
    )
    table.replace(channels_df)
    return table.read()


def channel_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Report channels whose state after translation does not match the active registrations."""
    return plans.detect_channel_drift(read_table(spark, tables, "registrations"))


def repair_commands(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    command_format: CommandFormat = CommandFormat(),
) -> DataFrame:
    """Write the ``commands`` that reconcile the deployed command log with the registrations."""
    output = output or new_scratch_path(spark, "repair_commands")
    repairs_df = plans.build_repair_commands(
        read_table(spark, tables, "registrations"),
        read_table(spark, tables, "command_log"),
        command_format,
    )
    return write_table(repairs_df, f"{output}/commands")


def shared_channels(spark: SparkSession, tables: str) -> DataFrame:
    """Find active alarms that share a channel and therefore overwrite each other's commands."""
    return plans.find_shared_channels(read_table(spark, tables, "registrations"))


def lookalike_channels(spark: SparkSession, tables: str) -> DataFrame:
    """Find active channel names that differ only in case or surrounding spaces (likely typos)."""
    return plans.find_near_duplicate_channels(
        read_table(spark, tables, "registrations")
    )


def alarm_channel_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group the alarms that shared channels tie together; each group can be replayed alone."""
    return plans.find_connected_alarms(read_table(spark, tables, "registrations"))


def channel_successors(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve channel renames transitively to map old channel names to current ones."""
    return plans.find_channel_successors(read_table(spark, tables, "registrations"))
