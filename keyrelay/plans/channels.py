"""Reconcile monitored and desired channels, and analyse how alarms share and rename them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from keyrelay.functions.commands import CommandFormat
from keyrelay.functions.registrations import has_channel_source, requested_channel
from keyrelay.functions.text import normalise_name
from keyrelay.operators.changelog import latest_log_records, latest_per_key
from keyrelay.operators.graph import connected_components, resolve_terminal_nodes
from keyrelay.operators.sequences import lag_value, build_sequences
from keyrelay.operators.skew import salted_lookup_join
from keyrelay.plans.command_log import compact
from keyrelay.plans.registrations import filter_keyed_records
from keyrelay.plans.translation import ALARM_RULE, STATE_KEY, translate
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.storage import materialize


def monitored_channels(log: DataFrame) -> DataFrame:
    """Return the channels whose latest translated command is a start, with that command's alarm."""
    commands = translate(log, ALARM_RULE, "log_time")
    monitored = latest_log_records(commands, "channel").where("NOT is_stop")
    return monitored.select("channel", "alarm", *POSITION_COLUMNS)


def channel_requests(log: DataFrame) -> DataFrame:
    """Return every keyed record with its requested ``channel``, or null if it requests none."""
    return filter_keyed_records(log).select(
        "alarm", *POSITION_COLUMNS, "log_time", requested_channel().alias("channel")
    )


def get_desired_channels(log: DataFrame) -> DataFrame:
    """Return one row per alarm whose latest record requests a channel."""
    return latest_log_records(channel_requests(log), "alarm").where(
        "channel IS NOT NULL"
    )


def detect_channel_drift(log: DataFrame) -> DataFrame:
    """Find the channels on which the translated commands and the live registrations disagree.

    'orphaned' channels are monitored but not requested, 'missing' ones are requested but not
    monitored, and 'wrong_alarm' ones are monitored for an alarm other than those requesting them.
    """
    monitored = monitored_channels(log).selectExpr(
        "channel", "alarm", "true AS is_command"
    )
    desired = get_desired_channels(log).selectExpr(
        "channel", "alarm", "false AS is_command"
    )
    pairs = (
        monitored.unionByName(desired)
        .groupBy("channel", "alarm")
        .agg(
            bool_or("is_command").alias("monitors"),
            expr("any(NOT is_command) AS wants"),
        )
    )
    channels = pairs.groupBy("channel").agg(
        expr("max(alarm) FILTER (WHERE monitors) AS monitored_alarm"),
        expr("count_if(wants) AS wanted_by"),
        expr("any(monitors AND wants) AS is_served"),
    )
    drift_type = (
        when(isnull("monitored_alarm"), "missing")
        .when(col("wanted_by") == 0, "orphaned")
        .otherwise("wrong_alarm")
    )
    drifted = channels.where("NOT is_served")
    return drifted.select(
        "channel", drift_type.alias("drift"), "monitored_alarm", "wanted_by"
    )


def build_repair_commands(
    log: DataFrame,
    command_log: DataFrame,
    command_format: CommandFormat = CommandFormat(),
) -> DataFrame:
    """Build the commands that reconcile a deployed command log with the live registrations.

    A desired key that is not running for any of its alarms is started for the one that sorts first.
    A running key that no alarm requests is stopped. Keys in other formats are owned elsewhere and
    left unchanged.
    """
    desired = get_desired_channels(log).select(
        command_format.key(col("channel")).alias("command_key"),
        command_format.value(col("alarm")).alias("command_value"),
        "alarm",
    )
    owned_commands = command_log.where(command_format.owns(col("command_key")))
    deployed = compact(
        owned_commands.select("log_offset", "command_key", "command_value")
    )
    key_status = (
        desired.join(deployed, ["command_key", "command_value"], "full")
        .groupBy("command_key")
        .agg(
            F.min("alarm").alias("alarm"),
            expr("any(alarm IS NOT NULL AND log_offset IS NOT NULL) AS is_served"),
        )
    )
    value = when(isnotnull("alarm"), command_format.value(col("alarm")))
    return key_status.where("NOT is_served").select(
        "command_key", value.alias("command_value")
    )


def find_shared_channels(log: DataFrame) -> DataFrame:
    """Find live alarms that request the same channel, along with each channel's newest alarm."""
    desired = materialize(get_desired_channels(log))
    partition_stats = desired.groupBy("channel", "log_partition").agg(
        count("*").alias("sharers"),
        max_by(struct("log_time", "log_partition", "alarm"), "log_offset").alias(
            "head"
        ),
    )
    shared_channels = (
        partition_stats.groupBy("channel")
        .agg(
            F.sum("sharers").alias("sharers"),
            F.max("head")["alarm"].alias("newest_alarm"),
        )
        .where("sharers > 1")
    )
    joined = salted_lookup_join(
        desired, shared_channels, ["channel"], ["alarm"], "inner"
    )
    return joined.select("alarm", "channel", "sharers", "newest_alarm")


def find_near_duplicate_channels(log: DataFrame) -> DataFrame:
    """Find live channels whose names differ only in ASCII case or leading and trailing spaces."""
    channel = when(has_channel_source(), col("registration.source.pv")).alias("channel")
    latest = latest_log_records(
        filter_keyed_records(log).select(
            "alarm", *POSITION_COLUMNS, "log_time", channel
        ),
        "alarm",
    )
    channels = materialize(
        latest.where("channel IS NOT NULL")
        .groupBy("channel")
        .agg(count("*").alias("alarms"))
        .withColumn("plain_name", normalise_name(col("channel")))
    )
    variant_counts = channels.groupBy("plain_name").agg(count("*").alias("spellings"))
    duplicates = salted_lookup_join(
        channels,
        variant_counts.where("spellings > 1"),
        ["plain_name"],
        ["channel"],
        "inner",
    )
    return duplicates.select("channel", "plain_name", "spellings", "alarms")


def find_connected_alarms(log: DataFrame) -> DataFrame:
    """Each alarm that ever named a channel, with the group that shared channels tie it to.

    A group is named by its least alarm, and counts its distinct alarms and channels.
    """
    starts = filter_keyed_records(log).where(has_channel_source())
    links = materialize(
        starts.select("alarm", requested_channel().alias("channel")).distinct()
    )
    # Represent each shared channel by its minimum alarm. This needs one edge per additional alarm
    # rather than one per pair, and the many channels with a single alarm produce no edges.
    hubs = links.groupBy("channel").agg(
        F.min("alarm").alias("hub"), count("*").alias("users")
    )
    hubs = hubs.where("users > 1").drop("users")
    links = materialize(
        salted_lookup_join(links, hubs, ["channel"], ["alarm"]).selectExpr(
            "alarm", "nullif(hub, alarm) AS hub"
        )
    )
    edges = links.where("hub IS NOT NULL").distinct().toDF("left", "right")
    members = materialize(
        links.groupBy("alarm")
        .agg(expr("count_if(hub IS NULL) AS own_channels"))
        .join(
            connected_components(edges).withColumnRenamed("node", "alarm"),
            "alarm",
            "left",
        )
        .withColumn("component", coalesce("component", "alarm"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("alarm").alias("group_alarm"),
        count("*").alias("alarms"),
        F.sum("own_channels").alias("channels"),
    )
    joined = salted_lookup_join(
        members, component_stats, ["component"], ["alarm"], "inner"
    )
    return joined.select("alarm", "group_alarm", "alarms", "channels")


def find_channel_successors(log: DataFrame) -> DataFrame:
    """Find the latest successor and final channel for each channel that an alarm moved away from."""
    starts = (
        filter_keyed_records(log)
        .where(has_channel_source())
        .select(
            *POSITION_COLUMNS,
            "alarm",
            "log_time",
            col("registration.source.pv").alias("successor")
        )
        .where("successor IS NOT NULL")
    )
    transitions = (
        build_sequences(starts, STATE_KEY, ["log_offset"], sample_from=log)
        .scan(node=lag_value("successor"))
        .rows()
        .where("node != successor")
    )
    latest_transitions = latest_per_key(
        transitions.drop("alarm"), ["node"], "log_time", *POSITION_COLUMNS
    )
    return resolve_terminal_nodes(
        latest_transitions.select("node", "successor")
    ).select(
        col("node").alias("channel"),
        "successor",
        col("end").alias("final_channel"),
        "hops",
        isnull("hops").alias("is_cyclic"),
    )
