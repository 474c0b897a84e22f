"""Translate a changelog keyed by alarm into monitor commands keyed by channel.

A matching record starts its channel. A tombstone carries no payload, so it stops the channel from
the alarm's most recent start, even if that channel is already stopped. Tombstones with no earlier
start are dropped, and all other records are ignored.

The transformations use two row types. *Changes* are the starts and tombstones, with ``alarm``,
``is_stop`` and a ``channel`` that is still null for tombstones. *Commands* have the same columns,
with every channel resolved.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct, when

from keyrelay.functions.commands import CommandFormat
from keyrelay.functions.headers import Provenance
from keyrelay.functions.registrations import CHANNEL_KIND, channel_name
from keyrelay.operators.sequences import (
    last_non_null,
    running_count,
    running_max,
    build_sequences,
)
from keyrelay.schemas import POSITION_COLUMNS


@dataclass(frozen=True)
class TranslationRule:
    """The columns and expressions used to translate a changelog.

    ``key`` and ``value`` are column names; a null value is a tombstone. ``matches`` is a SQL
    predicate for records that start a channel, and ``new_key`` is a SQL expression for that
    channel. Records are sorted by ``order`` within each ``partition`` and key.
    """

    key: str
    value: str
    matches: str
    new_key: str
    partition: tuple[str, ...] = ("log_partition",)
    order: tuple[str, ...] = ("log_offset",)

    def is_change(self) -> Column:
        return isnull(self.value) | expr(self.matches)

    def change_columns(self) -> list[Column]:
        """Return the ``alarm``, ``channel`` and ``is_stop`` columns of a change."""
        is_stop = isnull(self.value)
        return [
            col(self.key).cast("string").alias("alarm"),
            when(~is_stop, channel_name(expr(self.new_key).cast("string"))).alias(
                "channel"
            ),
            is_stop.alias("is_stop"),
        ]

    def record_class(self) -> Column:
        """Classify each record as 'tombstone', 'match' or 'other'. The result is never null."""
        tombstone_case = when(isnull(self.value), "tombstone")
        return tombstone_case.when(expr(self.matches), "match").otherwise("other")


ALARM_RULE = TranslationRule(
    key="alarm",
    value="registration",
    matches=f"registration.source.kind = '{CHANNEL_KIND}'",
    new_key="registration.source.pv",
)

METADATA_RULE = TranslationRule(
    key="entry_key",
    value="metadata",
    matches="metadata.type.kind = 'NativeAlarm'",
    new_key="metadata.type.pv",
)

# Translator state is keyed by partition and alarm.
STATE_KEY = ("log_partition", "alarm")


def select_changes(
    log: DataFrame, rule: TranslationRule = ALARM_RULE, *keep: str
) -> DataFrame:
    """Select keyed starts and tombstones with the ``keep`` columns, without deduplicating."""
    changes_df = log.where(isnotnull(rule.key) & rule.is_change())
    return changes_df.select(
        *rule.partition, *rule.order, *rule.change_columns(), *keep
    )


def find_null_key_changes(
    log: DataFrame, rule: TranslationRule = ALARM_RULE
) -> DataFrame:
    """Return null-key changes, which cannot be stored or looked up in state, with a ``reason``.

    The full records can be retrieved by position, so this scans only the columns that the
    translation reads.
    """
    null_key_df = log.where(isnull(rule.key) & rule.is_change())
    reason = lit("null_key").alias("reason")
    return null_key_df.select(
        *rule.partition, *rule.order, *rule.change_columns(), reason
    )


def translate(
    log: DataFrame, rule: TranslationRule = ALARM_RULE, *keep: str
) -> DataFrame:
    """Translate a full log into one command per triggering record, with its ``keep`` columns."""
    changes_df = select_changes(log, rule, *keep)
    keyed_df = log.withColumn("alarm", col(rule.key).cast("string"))
    sequences = build_sequences(
        changes_df, [*rule.partition, "alarm"], rule.order, sample_from=keyed_df
    )
    return (
        sequences.scan(channel=last_non_null("channel"))
        .rows()
        .where("channel IS NOT NULL")
    )


def translate_from_state(
    changes_df: DataFrame,
    state_df: DataFrame,
    *state_columns: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Translate ``changes_df`` incrementally, using saved state in place of the earlier log.

    ``state_df`` holds at most one ``channel`` per ``STATE_KEY`` and the last ``log_offset``
    translated for that key, or null if none of these changes has been translated. Changes at or
    before that offset are dropped as duplicates. ``from_state`` flags stops whose channel came from
    the state, and ``state_columns`` are populated only for those rows. Hot keys are detected from
    ``sample_from`` if given, which may be cheaper to read.
    """

    def build_origin(is_state: bool) -> Column:
        state_fields = (
            col(name) if is_state else lit(None).alias(name) for name in state_columns
        )
        return struct(
            "log_offset", lit(is_state).alias("is_state"), "channel", *state_fields
        )

    # State rows have a null offset, so they sort before the changes for the same key.
    timeline_df = changes_df.withColumn(
        "origin", when(~col("is_stop"), build_origin(False))
    ).unionByName(
        state_df.select(*STATE_KEY, build_origin(True).alias("origin")),
        allowMissingColumns=True,
    )
    sample_from = changes_df if sample_from is None else sample_from
    sequences = build_sequences(
        timeline_df, STATE_KEY, ["log_offset"], sample_from=sample_from
    )
    is_duplicate = expr(
        "origin.is_state AND log_offset <= origin.log_offset"
    ).eqNullSafe(True)
    return (
        sequences.scan(origin=running_max("origin"))
        .rows()
        .where(isnotnull("log_offset") & isnotnull("origin") & ~is_duplicate)
        .withColumns(
            {name: col("origin")[name] for name in ("channel", *state_columns)}
        )
        .withColumn("from_state", col("origin.is_state"))
        .drop("origin")
    )


def trace_stops(log: DataFrame) -> DataFrame:
    """Match each tombstone that stops a channel to the start record that set the channel.

    ``stop_no`` is the 1-based index of the tombstone among those matched to the same start.
    """
    changes_df = select_changes(log, ALARM_RULE, "log_time")
    start = when(
        ~col("is_stop"), struct("log_offset", "log_time", "channel", "change_no")
    )
    return (
        build_sequences(changes_df, STATE_KEY, ["log_offset"], sample_from=log)
        .scan_first(change_no=running_count())
        .scan(start=last_non_null(start))
        .rows()
        .where("is_stop AND start IS NOT NULL")
        .selectExpr(
            *POSITION_COLUMNS,
            "alarm",
            "start.channel",
            "start.log_offset AS start_offset",
            "start.log_time AS started_at",
            "change_no - start.change_no AS stop_no",
        )
    )


def serialize_commands(
    commands_df: DataFrame, command_format: CommandFormat = CommandFormat()
) -> DataFrame:
    """Add the serialized ``command_key`` and ``command_value``. The value is null for stops."""
    return commands_df.withColumns(
        {
            "command_key": command_format.key(col("channel")),
            "command_value": when(~col("is_stop"), command_format.value(col("alarm"))),
        }
    )


def to_command_records(
    commands_df: DataFrame,
    command_format: CommandFormat = CommandFormat(),
    provenance: Provenance | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert commands to log records.

    The processing time and provenance headers replace the source record's timestamp and headers.
    """
    provenance = provenance or Provenance()
    return serialize_commands(commands_df, command_format).select(
        *POSITION_COLUMNS,
        "command_key",
        "command_value",
        provenance.time().alias("stamped_at"),
        provenance.headers().alias("headers"),
        *keep,
    )
