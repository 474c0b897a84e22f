"""Jobs that recover from a stopped translator and find the records it missed."""

from pyspark.sql import DataFrame, SparkSession

from keyrelay import schemas
from keyrelay.plans import recovery as plans
from keyrelay.plans.translation import (
    to_command_records,
    select_changes,
    translate_from_state,
)
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.storage import new_scratch_path, materialize, write_table
from keyrelay.sources.tables import read_table

_CAUSE_COLUMNS = ("alarm", "channel", "is_stop")


def last_matching_state(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each alarm's latest channel registration to ``state``, flagging stale entries."""
    output = output or new_scratch_path(spark, "last_matching_state")
    state = plans.build_translator_state(
        read_table(spark, tables, "registrations")
    ).select(
        "log_partition",
        "alarm",
        "log_offset",
        "registration.source.pv",
        "registration.action",
        "registration.location",
        "registration.screencommand",
        "is_stale",
    )
    return write_table(state, f"{output}/state")


def restore_and_translate(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Translate from the state backup so tombstones for older alarms also emit stop commands.

    Writes ``commands`` and saves the updated state as a new ``state_backup``.
    """
    output = output or new_scratch_path(spark, "restore_and_translate")
    backup = read_table(spark, tables, "state_backup")
    state = materialize(plans.state_from_backup(backup))
    log = read_table(spark, tables, "registrations")
    commands = translate_from_state(select_changes(log), state, sample_from=log)
    records = to_command_records(commands, keep=[*_CAUSE_COLUMNS, "from_state"])
    written_commands = write_table(records, f"{output}/commands")
    write_table(plans.build_updated_backup(backup, log), f"{output}/state_backup")
    return written_commands.selectExpr(
        *POSITION_COLUMNS, *_CAUSE_COLUMNS, "from_state AS from_backup"
    )


def resume_from_commits(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    group: str = plans.TRANSLATOR_GROUP,
    after: str | None = None,
) -> DataFrame:
    """Resume translation from the offsets committed by consumer group ``group``.

    Writes ``commands`` before the new ``consumer_commits`` for at-least-once delivery: a crash
    between the writes duplicates commands but loses none. To resume from an earlier run, pass its
    output path as ``after``.
    """
    output = output or new_scratch_path(spark, "resume_from_commits")
    log = read_table(spark, tables, "registrations")
    commits = read_table(spark, tables, "consumer_commits")
    if after:
        reader = spark.read.schema(schemas.TABLE_SCHEMAS["consumer_commits"])
        commits = commits.unionByName(reader.parquet(f"{after}/consumer_commits"))
    records = to_command_records(
        plans.translate_unread_records(log, commits, group), keep=_CAUSE_COLUMNS
    )
    written_commands = write_table(records, f"{output}/commands")
    write_table(
        plans.build_end_offset_commits(log, commits, group),
        f"{output}/consumer_commits",
    )
    return written_commands.select(*POSITION_COLUMNS, *_CAUSE_COLUMNS)


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Count the records and tombstones that each consumer group has yet to process."""
    return plans.compute_consumer_lag(
        read_table(spark, tables, "registrations"),
        read_table(spark, tables, "consumer_commits"),
    )


def stops_lost_to_compaction(
    spark: SparkSession, tables: str, *, group: str = plans.TRANSLATOR_GROUP
) -> DataFrame:
    """Find stop commands that a stopped translator would miss if its backlog were compacted."""
    log = read_table(spark, tables, "registrations")
    return plans.find_stops_lost_to_compaction(
        log, read_table(spark, tables, "consumer_commits"), group
    )


def explain_dropped_tombstones(spark: SparkSession, tables: str) -> DataFrame:
    """List tombstones dropped during translation, with reasons; their channels may never stop."""
    return plans.find_unmatched_tombstones(
        read_table(spark, tables, "registrations"),
        read_table(spark, tables, "state_backup"),
    )
