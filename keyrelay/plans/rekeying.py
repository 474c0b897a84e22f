"""Re-keying transformations that, unlike the plain translation, also retract outdated keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from keyrelay.functions.registrations import (
    CHANNEL_KIND,
    build_registration,
    requested_channel,
)
from keyrelay.operators.changelog import (
    MERGED_ORDER,
    assign_offsets,
    rekey,
    with_effective_time,
)
from keyrelay.operators.sequences import (
    lead_value,
    lag_value,
    running_max,
    build_sequences,
)
from keyrelay.plans.channels import channel_requests
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.storage import materialize


def translate_with_retractions(log: DataFrame) -> DataFrame:
    """Translate the log, also stopping an alarm's old channel when its channel or source changes."""
    rekeyed = rekey(log, "alarm", array(requested_channel()))
    return rekeyed.selectExpr(
        *POSITION_COLUMNS, "alarm", "new_key AS channel", "is_delete AS is_stop"
    )


def rekey_by_location(log: DataFrame) -> DataFrame:
    """Return a changelog of actions keyed by location and alarm."""
    rekeyed = rekey(
        log, "alarm", col("registration.location"), col("registration.action")
    )
    return rekeyed.selectExpr(
        *POSITION_COLUMNS,
        "new_key AS location",
        "alarm",
        "is_delete",
        "value AS action"
    )


def route_by_source_kind(log: DataFrame) -> DataFrame:
    """Split the log into one registration changelog per source kind, identified by ``route``."""
    rekeyed = rekey(
        log, "alarm", array("registration.source.kind"), col("registration")
    )
    return rekeyed.selectExpr(
        *POSITION_COLUMNS,
        "log_time",
        "new_key AS route",
        "alarm",
        "value AS registration"
    )


def metadata_as_registrations(metadata_log: DataFrame) -> DataFrame:
    """Convert the metadata log, keyed by numeric ID, to a registration log keyed by name.

    A rename deletes the old name. Entries that share a name are treated independently. One input
    record can produce two output records, so offsets are reassigned and the original is kept in
    ``source_offset``.
    """
    kind = col("metadata.type.kind")
    location = col("metadata.location")
    registration = build_registration(
        kind=when(kind == "NativeAlarm", CHANNEL_KIND).otherwise(kind),
        pv=col("metadata.type.pv"),
        action=lit(None).cast("string"),
        location=when(location.isNotNull(), array(location)),
        screencommand=col("metadata.screen_path"),
    )
    rekeyed = rekey(metadata_log, "entry_key", array("metadata.name"), registration)
    log = materialize(
        rekeyed.selectExpr(
            "log_partition",
            "log_offset AS source_offset",
            "log_time",
            "new_key AS alarm",
            "value AS registration",
            "NOT is_delete AS is_upsert",
        )
    )
    order_columns = ["source_offset", "is_upsert"]
    return assign_offsets(log, "log_partition", order_columns, "log_offset").drop(
        "is_upsert"
    )


def build_channel_ownership_intervals(log: DataFrame) -> DataFrame:
    """Return one row per contiguous interval in which an alarm requested a channel.

    An interval starts at the position given by its ``MERGED_ORDER`` columns and ends at ``until``,
    a later position in that order. ``until`` is null while the interval is still open.
    """
    requests = materialize(
        with_effective_time(channel_requests(log), "alarm").drop("log_time")
    )
    return (
        build_sequences(requests, ["alarm"], MERGED_ORDER, repeats=False)
        .scan_first(channel_before=lag_value("channel"))
        .where("NOT channel <=> channel_before")
        .scan(until=lead_value(struct(*MERGED_ORDER)))
        .rows()
        .where("channel IS NOT NULL")
        .drop("channel_before")
    )


def translate_shared_channels(log: DataFrame) -> DataFrame:
    """Build commands that assign each channel to the alarm with the oldest active request.

    A channel is stopped when no requests remain. The set of active requests is not tracked.
    Instead, intervals are sorted by start, and each owns its channel for exactly the part that
    extends past the maximum end of all preceding intervals.
    """
    interval_start = struct(*MERGED_ORDER)
    interval_end = struct(isnull("until").alias("is_open"), "until")
    intervals = materialize(build_channel_ownership_intervals(log))
    owners = (
        build_sequences(intervals, ["channel"], MERGED_ORDER, repeats=False)
        .scan(taken=running_max(interval_end, inclusive=False))
        .rows()
        .where(isnull("taken") | (interval_end > col("taken")))
    )
    acquire_event = struct(greatest(interval_start, "taken.until").alias("at"), "alarm")
    release_event = struct(col("until").alias("at"), lit(None).alias("alarm"))
    # When ownership transfers, the new owner's start replaces the previous owner's stop.
    return (
        owners.select("channel", inline(array(acquire_event, release_event)))
        .where("at IS NOT NULL")
        .groupBy("at.log_partition", "at.log_offset", "channel")
        .agg(F.max("alarm").alias("outkey"))
    )
