"""Jobs that re-key changelogs and emit retractions for a record's previous keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyrelay.functions.text import safe_folder_name
from keyrelay.plans import rekeying as plans
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.storage import new_scratch_path, write_table
from keyrelay.sources.tables import read_table


def translate_with_retractions(spark: SparkSession, tables: str) -> DataFrame:
    """Translate the log, stopping an alarm's old channel when its channel or source changes."""
    return plans.translate_with_retractions(read_table(spark, tables, "registrations"))


def translate_shared_channels(spark: SparkSession, tables: str) -> DataFrame:
    """Translate so that a shared channel passes to a remaining alarm and stops with the last."""
    return plans.translate_shared_channels(read_table(spark, tables, "registrations"))


def rekey_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Re-key the log by location and alarm, propagating deletes to every location."""
    return plans.rekey_by_location(read_table(spark, tables, "registrations"))


def route_by_source_kind(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write one changelog per source kind under ``routes``, each with its own tombstones."""
    output = output or new_scratch_path(spark, "route_by_source_kind")
    routed = plans.route_by_source_kind(read_table(spark, tables, "registrations"))
    routed = routed.withColumn("folder", safe_folder_name(col("route")))
    return write_table(routed, f"{output}/routes", "folder").selectExpr(
        *POSITION_COLUMNS,
        "route",
        "alarm",
        "registration IS NULL AS is_delete",
        "registration.source.pv",
    )


def migrate_metadata_log(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Migrate the metadata log to ``registrations`` keyed by name, handling deletes and renames."""
    output = output or new_scratch_path(spark, "migrate_metadata_log")
    log = plans.metadata_as_registrations(read_table(spark, tables, "metadata_log"))
    return write_table(log, f"{output}/registrations").selectExpr(
        "log_partition",
        "source_offset AS log_offset",
        "alarm",
        "registration IS NULL AS is_tombstone",
        "registration.source.*",
        "registration.location",
        "registration.screencommand",
    )
