"""Compaction, expiry and repartitioning jobs that write new logs without modifying their input."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from keyrelay.functions.times import DAY
from keyrelay.plans import retention as plans
from keyrelay.plans.command_log import compact
from keyrelay.sources.storage import new_scratch_path, write_table
from keyrelay.sources.tables import read_table


def compact_changelog(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the latest command per key to ``configuration``, excluding stopped keys."""
    output = output or new_scratch_path(spark, "compact_changelog")
    log = read_table(spark, tables, "command_log")
    compacted = compact(
        log.select("command_key", "command_value", "log_offset", "log_time")
    )
    return write_table(compacted, f"{output}/configuration")


def compact_with_lag(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    lag: timedelta = plans.COMPACTION_LAG,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write a compacted ``command_log``, retaining commands within ``lag`` for slow consumers."""
    output = output or new_scratch_path(spark, "compact_with_lag")
    retained = plans.compact_with_lag(
        read_table(spark, tables, "command_log"), lag, as_of
    )
    return write_table(retained, f"{output}/command_log").drop("headers")


def compaction_backlog(
    spark: SparkSession,
    tables: str,
    *,
    span: timedelta = plans.SEGMENT_SPAN,
    ratio: float = plans.CLEANABLE_RATIO,
) -> DataFrame:
    """Measure how much of each command log segment is superseded and due for compaction."""
    return plans.compaction_backlog(
        read_table(spark, tables, "command_log"), span, ratio
    )


def expire_deleted_alarms(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    retention: timedelta = DAY,
) -> DataFrame:
    """Write deleted alarms past ``retention`` to ``expired`` and the rest to ``registrations``."""
    output = output or new_scratch_path(spark, "expire_deleted_alarms")
    log = read_table(spark, tables, "registrations")
    expired = write_table(
        plans.find_expired_alarms(log, retention), f"{output}/expired"
    )
    write_table(plans.exclude_alarms(log, expired), f"{output}/registrations")
    return expired


def repartition_changelog(
    spark: SparkSession, tables: str, output: str | None = None, *, partitions: int = 64
) -> DataFrame:
    """Write a repartitioned ``registrations`` log and return the old-to-new position mapping."""
    output = output or new_scratch_path(spark, "repartition_changelog")
    repartitioned = plans.repartition_log(
        read_table(spark, tables, "registrations"), partitions
    )
    new_log = repartitioned.selectExpr(
        "new_partition AS log_partition",
        "new_offset AS log_offset",
        "log_time",
        "alarm",
        "registration",
        "headers",
        "struct(log_partition, log_offset) AS moved_from",
    )
    return write_table(new_log, f"{output}/registrations").selectExpr(
        "moved_from.*",
        "alarm",
        "log_partition AS new_partition",
        "log_offset AS new_offset",
    )
