"""Halt a partition at its first unprocessable record, leaving other partitions unaffected.

Skipping the record instead could lose a start that a later delete depends on, or the delete itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when

from keyrelay.operators.skew import broadcast_if_small
from keyrelay.plans.translation import ALARM_RULE, TranslationRule
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.decoded import is_decoded
from keyrelay.sources.storage import materialize


def validate_records(
    decoded: DataFrame, rule: TranslationRule = ALARM_RULE
) -> DataFrame:
    """Validate decoded records and select only the columns needed for translation.

    A *blocking* record is either undecodable or a change with a null key. It gets a ``reason`` and
    retains its raw key and value.
    """
    reason = _blocking_reason(rule)
    raw_columns = (
        when(reason.isNotNull(), col(name)).alias(name)
        for name in ("raw_key", "raw_value")
    )
    is_change = rule.is_change().alias("is_change")
    return decoded.select(
        *POSITION_COLUMNS, *rule.change_columns(), is_change, reason, *raw_columns
    )


def select_valid_changes(records: DataFrame) -> DataFrame:
    """Select the valid changes from the output of ``validate_records``."""
    changes = records.where("is_change AND reason IS NULL")
    return changes.select(*POSITION_COLUMNS, "alarm", "channel", "is_stop")


def halts(blocking_records: DataFrame) -> DataFrame:
    """Return the first blocking record in each partition."""
    first_record = F.min(struct("log_offset", "reason")).alias("first")
    return (
        blocking_records.groupBy("log_partition")
        .agg(first_record)
        .select("log_partition", "first.*")
    )


def filter_before_halts(records: DataFrame, partition_halts: DataFrame) -> DataFrame:
    """Keep the records before each partition's halt offset, or all of them if it has no halt."""
    halt_offsets = broadcast_if_small(
        partition_halts.selectExpr("log_partition", "log_offset AS halt_offset")
    )
    joined = records.join(halt_offsets, "log_partition", "left")
    return joined.where("halt_offset IS NULL OR log_offset < halt_offset").drop(
        "halt_offset"
    )


def halt_report(decoded: DataFrame) -> DataFrame:
    """Report each halt with counts of the unread and blocking records at or after its offset."""
    records = materialize(
        decoded.select(*POSITION_COLUMNS, _blocking_reason(ALARM_RULE)).distinct()
    )
    partition_halts = halts(records.where("reason IS NOT NULL")).toDF(
        "log_partition", "halt_offset", "cause"
    )
    return (
        records.join(broadcast_if_small(partition_halts), "log_partition")
        .where("log_offset >= halt_offset")
        .groupBy("log_partition", "halt_offset", "cause")
        .agg(
            count("*").alias("unread_records"),
            count("reason").alias("blocking_records"),
        )
        .withColumnRenamed("cause", "reason")
    )


def _blocking_reason(rule: TranslationRule) -> Column:
    is_null_key_change = isnull(rule.key) & rule.is_change()
    return (
        when(~is_decoded(), col("status"))
        .when(is_null_key_change, "null_key")
        .alias("reason")
    )
