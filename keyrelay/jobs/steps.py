"""Individual translation steps, for debugging why a command was or wasn't emitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from keyrelay.functions.headers import Provenance
from keyrelay.functions.registrations import (
    FIELDS,
    has_channel_source,
    requested_channel,
)
from keyrelay.functions.text import utf8_text
from keyrelay.plans.translation import (
    ALARM_RULE,
    to_command_records,
    serialize_commands,
    select_changes,
    trace_stops,
    translate,
)
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.tables import read_table


def classify_records(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each record as 'tombstone', 'match' (has a channel source) or 'other'."""
    record_class = ALARM_RULE.record_class().alias("record_class")
    return (
        _log(spark, tables).select(*POSITION_COLUMNS, "alarm", record_class).distinct()
    )


def filter_source_variant(spark: SparkSession, tables: str) -> DataFrame:
    """Return the registrations whose source is a channel, with their fields."""
    matching = _log(spark, tables).where(has_channel_source())
    return matching.select(*POSITION_COLUMNS, "alarm", *FIELDS).distinct()


def extract_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each record's channel, which is null for tombstones and other source kinds."""
    channel = requested_channel().alias("channel")
    return _log(spark, tables).select(*POSITION_COLUMNS, "alarm", channel).distinct()


def rekey_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Re-key each channel registration by its channel, with the alarm as ``outkey``."""
    starts = select_changes(_log(spark, tables).where(has_channel_source()))
    return starts.selectExpr(*POSITION_COLUMNS, "channel", "alarm AS outkey").distinct()


def resolve_tombstones(spark: SparkSession, tables: str) -> DataFrame:
    """Match each tombstone to the registration whose channel it stops."""
    return trace_stops(_log(spark, tables))


def drop_unmatched_tombstones(spark: SparkSession, tables: str) -> DataFrame:
    """Return the start and stop commands after dropping tombstones with no preceding start."""
    return translate(_log(spark, tables))


def command_key(spark: SparkSession, tables: str) -> DataFrame:
    """Return each command's channel and serialized key."""
    return serialize_commands(translate(_log(spark, tables))).select(
        *POSITION_COLUMNS, "channel", "command_key"
    )


def command_value(spark: SparkSession, tables: str) -> DataFrame:
    """Return each command's alarm and serialized value, which is null for stop commands."""
    return serialize_commands(translate(_log(spark, tables))).select(
        *POSITION_COLUMNS, "alarm", "command_value"
    )


def stamp_processing_time(
    spark: SparkSession, tables: str, *, provenance: Provenance | None = None
) -> DataFrame:
    """Return each command's timestamp: processing time, not the source record's event time."""
    records = to_command_records(translate(_log(spark, tables)), provenance=provenance)
    return records.select(*POSITION_COLUMNS, "stamped_at")


def provenance_headers(
    spark: SparkSession, tables: str, *, provenance: Provenance | None = None
) -> DataFrame:
    """Explode each command's headers into rows, numbered in order from 1."""
    records = to_command_records(translate(_log(spark, tables)), provenance=provenance)
    return records.select(
        *POSITION_COLUMNS, posexplode("headers").alias("at", "header")
    ).select(
        *POSITION_COLUMNS,
        (col("at") + 1).alias("header_no"),
        col("header.key").alias("header_name"),
        utf8_text(col("header.value")).alias("header_value"),
    )


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "registrations")
