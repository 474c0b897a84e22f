"""Decoded records: raw records with ``alarm``, ``status`` and ``registration`` added.

Undecodable records and tombstones both have a null registration, and only ``status`` distinguishes
them. Call ``split_valid_and_quarantined`` before translating; otherwise a bad payload is treated
as a tombstone and stops a channel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.storage import materialize

OK = "ok"
TOMBSTONE = "tombstone"


def is_decoded() -> Column:
    return col("status").isin(OK, TOMBSTONE)


def select_undecodable(decoded_df: DataFrame) -> DataFrame:
    """Return the undecodable records in raw form, with their status as the ``reason``."""
    undecodable_df = decoded_df.where(~is_decoded())
    return undecodable_df.withColumnRenamed("status", "reason").drop(
        "alarm", "registration"
    )


def split_valid_and_quarantined(decoded_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into a keyed changelog and a quarantine, decoding them only once.

    The changelog keeps only each registration's source. The quarantine holds undecodable and
    null-key records in raw form, with a ``reason``.
    """
    reason = when(~is_decoded(), col("status")).when(isnull("alarm"), "null_key")
    is_invalid = isnotnull("reason")
    raw_columns = ("log_time", "raw_key", "raw_value", "headers")
    quarantine_columns = {name: when(is_invalid, col(name)) for name in raw_columns}
    source_only = when(isnotnull("registration"), struct("registration.source"))
    flagged_df = decoded_df.withColumns({"reason": reason, "registration": source_only})
    records_df = materialize(flagged_df.withColumns(quarantine_columns))
    valid_df = records_df.where(~is_invalid).select(
        *POSITION_COLUMNS, "alarm", "registration"
    )
    return valid_df, records_df.where(is_invalid).select(
        *POSITION_COLUMNS, *raw_columns, "reason"
    )
