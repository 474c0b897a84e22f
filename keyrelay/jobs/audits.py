"""Data quality and provenance reports for the logs, and audits of translator output."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from keyrelay.functions.commands import CommandFormat
from keyrelay.functions.registrations import is_tombstone
from keyrelay.functions.times import HOUR
from keyrelay.plans import audits as plans
from keyrelay.plans import reconciliation
from keyrelay.sources.tables import read_table


def validate_registrations(spark: SparkSession, tables: str) -> DataFrame:
    """Find records that would halt the translator or produce a malformed or unusable command."""
    return plans.find_registration_problems(read_table(spark, tables, "registrations"))


def log_integrity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count duplicate, late and keyless records and cross-partition alarms for each partition."""
    return plans.integrity_report(read_table(spark, tables, "registrations"))


def provenance_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise writes to the registration and command logs by user, producer and host."""

    def summarise_log(table_name: str, key_col: str, is_delete: Column) -> DataFrame:
        summary_df = plans.provenance_summary(
            read_table(spark, tables, table_name), key_col, is_delete
        )
        return summary_df.select(lit(table_name).alias("log_name"), "*")

    command_summary_df = summarise_log(
        "command_log", "command_key", isnull("command_value")
    )
    return summarise_log("registrations", "alarm", is_tombstone()).unionByName(
        command_summary_df
    )


def schema_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Report which writer schemas are in use by the raw log, unused or missing."""
    return plans.schema_usage(
        read_table(spark, tables, "wire_records"),
        read_table(spark, tables, "schema_versions"),
    )


def reconcile_translator_output(
    spark: SparkSession,
    tables: str,
    *,
    command_format: CommandFormat = CommandFormat(escape=False),
) -> DataFrame:
    """Find missing and extra commands in translator output, and keys with mismatched state."""
    return reconciliation.reconcile(
        *_read_translator_logs(spark, tables), command_format
    )


def command_latency(
    spark: SparkSession,
    tables: str,
    *,
    command_format: CommandFormat = CommandFormat(escape=False),
    within: timedelta = HOUR,
) -> DataFrame:
    """Measure a running translator's latency from each input record to its output command."""
    return reconciliation.compute_command_latency(
        *_read_translator_logs(spark, tables), command_format, within
    )


def _read_translator_logs(spark: SparkSession, tables: str) -> list[DataFrame]:
    return [
        read_table(spark, tables, name)
        for name in ("translator_input", "translator_output")
    ]
