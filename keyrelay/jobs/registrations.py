"""Jobs for registration snapshots, history, and reconciliation with the alarm definitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from keyrelay.functions.registrations import FIELDS, is_tombstone
from keyrelay.functions.times import DAY, WEEK
from keyrelay.plans import registrations as plans
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.storage import new_scratch_path, write_table
from keyrelay.sources.tables import read_table


def live_registrations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the latest record of each non-deleted alarm to ``live_registrations``."""
    output = output or new_scratch_path(spark, "live_registrations")
    live_records = plans.get_live_registrations(
        read_table(spark, tables, "registrations")
    )
    table = live_records.select("alarm", *POSITION_COLUMNS, "log_time", *FIELDS)
    return write_table(table, f"{output}/live_registrations")


def registrations_as_of(
    spark: SparkSession,
    tables: str,
    *,
    ages: tuple[timedelta, ...] = (DAY, WEEK, 4 * WEEK),
) -> DataFrame:
    """Snapshot the live registrations at each of ``ages`` before the log's latest timestamp."""
    snapshots = plans.get_registrations_as_of(
        read_table(spark, tables, "registrations"), ages
    )
    return snapshots.select("as_of", "alarm", *POSITION_COLUMNS, "kind", "pv", "action")


def registration_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write every version of each alarm to ``history``, with its validity interval."""
    output = output or new_scratch_path(spark, "registration_history")
    history = plans.registration_history(read_table(spark, tables, "registrations"))
    return write_table(history, f"{output}/history")


def registration_field_changes(spark: SparkSession, tables: str) -> DataFrame:
    """List field-level changes per alarm, with the old value, new value and author."""
    return plans.get_field_changes(read_table(spark, tables, "registrations"))


def sync_definitions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write ``changes``, the upserts and tombstones that sync the log to the alarm definitions."""
    output = output or new_scratch_path(spark, "sync_definitions")
    changes = plans.diff_definitions(
        read_table(spark, tables, "alarm_definitions"),
        read_table(spark, tables, "registrations"),
    )
    return write_table(changes, f"{output}/changes").select(
        "alarm", "change_type", *FIELDS
    )


def sample_alarm_histories(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    fraction: float = 0.1,
) -> DataFrame:
    """Write a staging log to ``sample``, sampling full alarm histories so tombstones resolve."""
    output = output or new_scratch_path(spark, "sample_alarm_histories")
    sample = plans.sample_histories(
        read_table(spark, tables, "registrations"), fraction
    )
    return write_table(sample, f"{output}/sample").select(
        *POSITION_COLUMNS,
        "alarm",
        is_tombstone().alias("is_tombstone"),
        "registration.source.*",
    )
