"""Snapshots, version history and diffs derived from the registration changelog."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from keyrelay.functions.headers import header_value
from keyrelay.functions.registrations import FIELDS, content, is_tombstone
from keyrelay.functions.times import max_log_time, shift_timestamp
from keyrelay.operators.changelog import latest_log_records, latest_per_key
from keyrelay.operators.sequences import (
    lead_value,
    lag_value,
    running_count,
    build_sequences,
)
from keyrelay.operators.skew import broadcast_if_small
from keyrelay.plans.translation import STATE_KEY
from keyrelay.schemas import POSITION_COLUMNS

_FIELD_NAMES = tuple(path.rpartition(".")[2] for path in FIELDS)


def filter_keyed_records(log: DataFrame) -> DataFrame:
    """Return the records with a non-null alarm key."""
    return log.where(isnotnull("alarm"))


def get_live_registrations(log: DataFrame) -> DataFrame:
    """Return the latest record for each alarm, excluding deleted alarms."""
    records = filter_keyed_records(log).select(
        "alarm", *POSITION_COLUMNS, "log_time", "registration"
    )
    return latest_log_records(records, "alarm").where(~is_tombstone())


def get_registrations_as_of(log: DataFrame, ages: Sequence[timedelta]) -> DataFrame:
    """Return snapshots of the live registrations at each of ``ages`` before the latest timestamp.

    Timestamps can be out of order, so each partition is cut off at the first offset whose timestamp
    is at or after the snapshot time. This yields a state that a consumer actually observed.
    """
    snapshot_times = array(
        *(shift_timestamp("newest", -age) for age in dict.fromkeys(ages))
    )
    candidate_offset = when(col("log_time") >= col("as_of"), col("log_offset"))
    cutoff_offsets = (
        log.select(*POSITION_COLUMNS, "log_time", max_log_time(log).alias("newest"))
        .withColumn("as_of", explode(snapshot_times))
        .groupBy("log_partition", "as_of")
        .agg(F.min(candidate_offset).alias("cut"))
    )
    before_cutoff = (
        filter_keyed_records(log)
        .select(
            "alarm",
            *POSITION_COLUMNS,
            "log_time",
            is_tombstone().alias("is_tombstone"),
            *FIELDS[:3],
        )
        .join(broadcast_if_small(cutoff_offsets), "log_partition")
        .where("cut IS NULL OR log_offset < cut")
        .drop("cut")
    )
    return (
        latest_log_records(before_cutoff, "as_of", "alarm")
        .where("NOT is_tombstone")
        .drop("is_tombstone")
    )


def registration_history(log: DataFrame) -> DataFrame:
    """Return one row per alarm version with its validity interval and end reason (SCD Type 2).

    An upsert with unchanged content creates no new version. Version numbers continue after a delete.
    """
    records = filter_keyed_records(log).select(
        *POSITION_COLUMNS, "alarm", "log_time", content().alias("content")
    )
    version_end = struct("log_offset", "log_time", isnull("content").alias("is_delete"))
    versions = (
        build_sequences(records, STATE_KEY, ["log_offset"], sample_from=log)
        .scan_first(content_before=lag_value("content"))
        .where("NOT content <=> content_before")
        .scan(
            version_no=running_count(isnotnull("content")),
            ending=lead_value(version_end),
        )
        .rows()
        .where("content IS NOT NULL")
    )
    return versions.selectExpr(
        "log_partition",
        "alarm",
        "version_no",
        "log_offset AS from_offset",
        "ending.log_offset AS to_offset",
        "log_time AS valid_from",
        "ending.log_time AS valid_to",
        "CASE ending.is_delete WHEN true THEN 'delete' WHEN false THEN 'change' END AS ended_by",
        "content.*",
    )


def get_field_changes(log: DataFrame) -> DataFrame:
    """Return one row per field changed between consecutive registrations, with its editor."""
    records = filter_keyed_records(log).select(
        *POSITION_COLUMNS,
        "alarm",
        content().alias("new"),
        header_value("user").alias("editor"),
    )
    edits = (
        build_sequences(records, STATE_KEY, ["log_offset"], sample_from=log)
        .scan(old=lag_value("new"))
        .rows()
        .where("old != new")
    )

    def format_field(side: str, name: str):
        value = col(side)[name]
        return (array_join(value, ",") if name == "location" else value).alias(
            f"{side}_value"
        )

    comparisons = (
        struct(
            lit(name).alias("field_name"),
            format_field("old", name),
            format_field("new", name),
            col("old")[name].eqNullSafe(col("new")[name]).alias("is_same"),
        )
        for name in _FIELD_NAMES
    )
    return (
        edits.select(*POSITION_COLUMNS, "alarm", "editor", inline(array(*comparisons)))
        .where("NOT is_same")
        .select(
            *POSITION_COLUMNS, "field_name", "alarm", "old_value", "new_value", "editor"
        )
    )


def diff_definitions(definitions: DataFrame, log: DataFrame) -> DataFrame:
    """Return the upserts and tombstones that sync the log with each alarm's latest definition."""
    desired = latest_per_key(
        filter_keyed_records(definitions), ["alarm"], "definition_id"
    )
    current = get_live_registrations(log).select("alarm", content().alias("current"))
    change_type = (
        when(is_tombstone(), "delete")
        .when(isnull("current"), "insert")
        .otherwise("update")
    )
    return (
        desired.join(current, "alarm", "full")
        .where(~content().eqNullSafe(col("current")))
        .select("alarm", "registration", change_type.alias("change_type"))
    )


def sample_histories(log: DataFrame, fraction: float) -> DataFrame:
    """Return all records for a ``fraction`` of alarms, sampled deterministically by name hash."""
    num_buckets = 1 << 30
    is_sampled = pmod(xxhash64("alarm"), lit(num_buckets)) < fraction * num_buckets
    return filter_keyed_records(log).where(is_sampled).distinct()
