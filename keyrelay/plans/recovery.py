"""Backup, recovery and gap detection for the translator's state and consumer offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    current_timestamp,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from keyrelay.functions.registrations import (
    channel_name,
    is_tombstone,
    has_channel_source,
    requested_channel,
)
from keyrelay.operators.changelog import latest_per_key
from keyrelay.operators.offsets import Offsets, get_offset_ranges, with_slice
from keyrelay.operators.sequences import last_non_null, running_count, build_sequences
from keyrelay.operators.skew import broadcast_if_small, key_hash, salted_lookup_join
from keyrelay.plans.registrations import filter_keyed_records
from keyrelay.plans.translation import STATE_KEY, select_changes, translate_from_state
from keyrelay.schemas import POSITION_COLUMNS

TRANSLATOR_GROUP = "translator"


def build_translator_state(log: DataFrame) -> DataFrame:
    """Build the translator's state: the latest channel registration per partition and alarm.

    Entries are never removed. ``is_stale`` flags those superseded by any later record.
    """
    entry_offset = when(has_channel_source(), col("log_offset"))
    return (
        filter_keyed_records(log)
        .groupBy(key_hash(STATE_KEY), *STATE_KEY)
        .agg(
            max_by(struct("log_offset", "registration"), entry_offset).alias("entry"),
            F.max("log_offset").alias("last_offset"),
        )
        .where("entry IS NOT NULL")
        .selectExpr(*STATE_KEY, "entry.*", "last_offset > entry.log_offset AS is_stale")
    )


def state_from_backup(backup: DataFrame) -> DataFrame:
    """Return the final state of a backup log in the format ``translate_from_state`` expects."""
    channel = channel_name("registration.source.pv").alias("channel")
    entries = latest_per_key(
        backup.select(*STATE_KEY, "log_offset", channel), STATE_KEY, "log_offset"
    )
    # A backup has its own offsets, which do not indicate how much of the input was consumed.
    return entries.withColumn("log_offset", lit(None).cast("bigint"))


def build_updated_backup(backup: DataFrame, log: DataFrame) -> DataFrame:
    """Build a compacted backup of the state after ``log``. New offsets follow the existing ones."""
    base_offset = coalesce(backup.agg(F.max("log_offset") + 1).scalar(), lit(0))
    new_offset = col("log_offset") - log.agg(F.min("log_offset")).scalar() + base_offset
    new_entries = (
        filter_keyed_records(log)
        .where(has_channel_source())
        .withColumn("log_offset", new_offset)
    )
    return latest_per_key(
        backup.unionByName(new_entries.select(*backup.columns)), STATE_KEY, "log_offset"
    )


def get_committed_positions(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition, even after a rewind."""
    positions = commits.select(
        "group_name", "log_partition", "next_offset", "commit_offset"
    )
    return latest_per_key(
        positions, ["group_name", "log_partition"], "commit_offset"
    ).drop("commit_offset")


def translate_unread_records(
    log: DataFrame, commits: DataFrame, group: str = TRANSLATOR_GROUP
) -> DataFrame:
    """Translate the records that ``group`` has not consumed into commands.

    Partitions with no committed offset are translated in full. Consumed records are only
    aggregated into the initial state, which avoids sorting them again.
    """
    changes = select_changes(log).join(
        _get_group_positions(commits, group), "log_partition", "left"
    )
    consumed_starts = changes.where("log_offset < next_offset AND NOT is_stop")
    state = latest_per_key(
        consumed_starts.select(*STATE_KEY, "log_offset", "channel"),
        STATE_KEY,
        "log_offset",
    )
    unread = changes.where("next_offset IS NULL OR log_offset >= next_offset").drop(
        "next_offset"
    )
    return translate_from_state(unread, state).drop("from_state")


def get_last_consumed_offsets(
    commits: DataFrame, group: str = TRANSLATOR_GROUP
) -> Offsets:
    """Return the last offset consumed by ``group`` in each partition where it has a commit."""
    group_positions = get_committed_positions(commits.where(col("group_name") == group))
    ranges = get_offset_ranges(
        group_positions.withColumnRenamed("next_offset", "log_offset")
    )
    return {
        partition: next_offset - 1 for partition, (next_offset, _) in ranges.items()
    }


def restore_state(
    log: DataFrame, backup: DataFrame, cutoff_offsets: Offsets
) -> DataFrame:
    """Restore the translator's state from its backup and the log up to ``cutoff_offsets``.

    ``learned_from`` is 'log' if the channel comes from a start up to the cutoff, otherwise 'backup'.
    """
    starts = with_slice(select_changes(log).where("NOT is_stop"), [cutoff_offsets])
    from_log = starts.select(
        *STATE_KEY, "log_offset", "channel", lit("log").alias("learned_from")
    )
    from_backup = state_from_backup(backup).withColumn("learned_from", lit("backup"))
    # Log entries take precedence: backup entries have null offsets, which sort first in a struct.
    return latest_per_key(
        from_log.unionByName(from_backup), STATE_KEY, "log_offset", "learned_from"
    )


def build_end_offset_commits(
    log: DataFrame, commits: DataFrame, group: str = TRANSLATOR_GROUP
) -> DataFrame:
    """Build commits, numbered after ``commits``, that move ``group`` to the log's end offsets."""
    base_offset = coalesce(commits.agg(F.max("commit_offset") + 1).scalar(), lit(0))
    end_offsets = log.groupBy("log_partition").agg(
        (F.max("log_offset") + 1).alias("next_offset")
    )
    return end_offsets.select(
        (base_offset + col("log_partition")).alias("commit_offset"),
        current_timestamp().alias("committed_at"),
        lit(group).alias("group_name"),
        "log_partition",
        "next_offset",
    )


def compute_consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the records and tombstones at or after the committed offset, per group and partition.

    Offsets have gaps, so the records must be counted. Each committed offset is added to its
    partition as a marker row, so a single reverse scan covers any number of consumer groups.
    """
    records = log.select(
        *POSITION_COLUMNS, "log_time", is_tombstone().alias("is_tombstone")
    )
    markers = get_committed_positions(commits).withColumnRenamed(
        "next_offset", "log_offset"
    )
    timeline = records.unionByName(markers, allowMissingColumns=True).withColumn(
        "countdown", bitwise_not("log_offset")
    )
    is_record = isnull("group_name")
    # Nulls sort first, so a record is counted before a marker at the same offset.
    running_counts = build_sequences(
        timeline,
        ["log_partition"],
        ["countdown", "group_name"],
        sample_from=timeline.where(is_record),
    ).scan(
        unread=running_count(is_record),
        unread_tombstones=running_count(col("is_tombstone")),
        next_record_at=last_non_null("log_time"),
    )
    return (
        running_counts.rows()
        .where(~is_record)
        .selectExpr(
            "group_name",
            "log_partition",
            "log_offset AS next_offset",
            "unread",
            "unread_tombstones",
            "next_record_at",
        )
    )


def find_stops_lost_to_compaction(
    log: DataFrame, commits: DataFrame, group: str = TRANSLATOR_GROUP
) -> DataFrame:
    """Find stops for active channels that ``group`` would miss if its unread input were compacted.

    Compaction retains only an alarm's latest record. An unread delete is lost unless that record
    also deletes the alarm or restarts the same channel.
    """
    records = (
        filter_keyed_records(log)
        .select(
            *POSITION_COLUMNS,
            "alarm",
            requested_channel().alias("channel"),
            is_tombstone().alias("is_stop")
        )
        .join(_get_group_positions(commits, group), "log_partition")
    )
    is_change = col("is_stop") | isnotnull("channel")
    is_read = col("log_offset") < col("next_offset")
    record = struct("log_offset", "is_stop", "channel")
    alarms = records.groupBy(key_hash(STATE_KEY), *STATE_KEY).agg(
        F.max(when(is_change & is_read, record)).alias("last_read"),
        F.min(when(is_change & ~is_read, record)).alias("first_unread"),
        F.max(record).alias("survivor"),
    )
    return (
        alarms.where("NOT last_read.is_stop AND first_unread.is_stop")
        .where("NOT survivor.is_stop AND NOT survivor.channel <=> last_read.channel")
        .selectExpr(
            *STATE_KEY, "last_read.channel", "first_unread.log_offset AS stop_offset"
        )
    )


def find_unmatched_tombstones(log: DataFrame, backup: DataFrame) -> DataFrame:
    """Find tombstones with no earlier matching start and assign the most likely ``reason``."""
    offset = col("log_offset")
    upsert_summary = (
        filter_keyed_records(log)
        .where(~is_tombstone())
        .select(*STATE_KEY, "log_offset", has_channel_source().alias("is_start"))
        .unionByName(backup.select(*STATE_KEY), allowMissingColumns=True)
        .groupBy(*STATE_KEY)
        .agg(
            F.min(when(col("is_start"), offset)).alias("first_start"),
            F.min(offset).alias("first_upsert"),
            bool_or(offset.isNull()).alias("in_backup"),
        )
    )
    # The collected list is bounded: an alarm has at most one entry per log partition.
    entry = struct("log_partition", "first_start", "first_upsert", "in_backup")
    alarms = upsert_summary.groupBy("alarm").agg(
        collect_list(entry).alias("partitions")
    )

    def is_same_partition(partition_entry):
        return partition_entry["log_partition"] == col("log_partition")

    started_in_other_partition = exists(
        "partitions", lambda p: ~is_same_partition(p) & p["first_start"].isNotNull()
    )
    reason = (
        when(isnull("alarm"), "null_alarm")
        .when(col("own.in_backup"), "in_backup")
        .when(started_in_other_partition, "other_partition")
        .when(col("own.first_upsert") < offset, "other_source")
        .otherwise("not_registered")
    )
    tombstones = log.where(is_tombstone()).select(*POSITION_COLUMNS, "alarm")
    return (
        salted_lookup_join(
            tombstones.distinct(),
            alarms,
            ["alarm"],
            POSITION_COLUMNS,
            sample_from=tombstones,
        )
        .withColumn("own", get(F.filter("partitions", is_same_partition), 0))
        .where("own.first_start IS NULL OR own.first_start > log_offset")
        .select(*POSITION_COLUMNS, "alarm", reason.alias("reason"))
    )


def _get_group_positions(commits: DataFrame, group: str) -> DataFrame:
    group_positions = get_committed_positions(commits.where(col("group_name") == group))
    return broadcast_if_small(group_positions.drop("group_name"))
