"""Expressions over the ``registration`` column of a changelog."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

# The source kind whose pv identifies a channel to monitor, and the channel name for a null pv.
CHANNEL_KIND = "EPICSSource"
NULL_CHANNEL = "null"

# A registration's leaf fields; selecting them gives kind, pv, action, location, screencommand.
FIELDS = (
    "registration.source.kind",
    "registration.source.pv",
    "registration.action",
    "registration.location",
    "registration.screencommand",
)


def is_tombstone() -> Column:
    """Check for a null registration, which deletes its alarm. A struct of nulls is not a delete."""
    # The second condition is redundant, but referencing a leaf enables nested column pruning.
    return isnull("registration") & ~has_channel_source()


def has_channel_source() -> Column:
    """Check whether the registration's source is a channel. Never returns null."""
    return col("registration.source.kind").eqNullSafe(CHANNEL_KIND)


def channel_name(pv: Column | str) -> Column:
    """Return ``pv`` as an untrimmed channel name, or ``NULL_CHANNEL`` if it is null."""
    return coalesce(pv, lit(NULL_CHANNEL))


def requested_channel() -> Column:
    """Return the channel to monitor, or null for tombstones and non-channel sources."""
    return when(has_channel_source(), channel_name("registration.source.pv"))


def content() -> Column:
    """Flatten the leaf fields into one struct for comparison, or return null for a tombstone.

    A null source compares equal to a source whose fields are all null.
    """
    return when(isnotnull("registration"), struct(*FIELDS))


def build_registration(
    kind: Column, pv: Column, action: Column, location: Column, screencommand: Column
) -> Column:
    return struct(
        struct(kind.alias("kind"), pv.alias("pv")).alias("source"),
        action.alias("action"),
        location.alias("location"),
        screencommand.alias("screencommand"),
    )
