"""Log audits: invalid records, integrity violations, provenance and schema usage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    max_by,
    trim,
    when,
)

from keyrelay.functions.avro import framed_schema_id
from keyrelay.functions.headers import header_value
from keyrelay.functions.registrations import is_tombstone, has_channel_source
from keyrelay.functions.text import needs_escaping
from keyrelay.operators.sequences import running_max, build_sequences
from keyrelay.schemas import POSITION_COLUMNS


def find_registration_problems(log: DataFrame) -> DataFrame:
    """Return one row per record and ``problem`` that would fail translation or corrupt its command."""
    records = log.select(
        *POSITION_COLUMNS,
        "alarm",
        "registration.source.*",
        is_tombstone().alias("is_tombstone"),
        has_channel_source().alias("is_start"),
    )
    pv, is_start = col("pv"), col("is_start")
    is_blank = trim(pv) == ""
    checks = {
        "null_alarm": isnull("alarm"),
        "no_kind": ~col("is_tombstone") & isnull("kind"),
        "null_pv": is_start & pv.isNull(),
        "blank_pv": is_start & is_blank,
        "padded_pv": is_start & ~is_blank & (trim(pv) != pv),
        "unsafe_pv": is_start & needs_escaping(pv),
        "unsafe_alarm": is_start & needs_escaping(col("alarm")),
    }
    problems = array(*(when(condition, name) for name, condition in checks.items()))
    exploded = records.select(
        *POSITION_COLUMNS, explode(problems).alias("problem"), "alarm"
    )
    return exploded.where("problem IS NOT NULL").distinct()


def integrity_report(log: DataFrame) -> DataFrame:
    """Report per-partition data quality metrics for the assumptions that translation relies on."""
    rows = log.select(
        *POSITION_COLUMNS,
        "log_time",
        is_tombstone().alias("is_tombstone"),
        isnull("alarm").alias("bare"),
    )
    record_stats = (
        build_sequences(rows, ["log_partition"], ["log_offset"])
        .scan(reached=running_max("log_time"))
        .rows()
        .groupBy("log_partition")
        .agg(
            count("*").alias("records"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            count_if("is_tombstone").alias("tombstones"),
            count_if("bare").alias("keyless"),
            expr("count_if(log_time < reached) AS late_records"),
        )
    )
    key_stats = (
        log.groupBy("alarm", "log_partition")
        .agg(count("*").alias("stored_rows"))
        .withColumn("homes", count("alarm").over(Window.partitionBy("alarm")))
        .groupBy("log_partition")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            count("alarm").alias("alarms"),
            expr("count_if(homes > 1) AS split_alarms"),
        )
    )
    return record_stats.join(key_stats, "log_partition").selectExpr(
        "log_partition",
        "records",
        "stored_rows - records AS repeated_rows",
        "first_offset",
        "last_offset",
        "tombstones",
        "keyless",
        "late_records",
        "alarms",
        "split_alarms",
    )


def provenance_summary(log: DataFrame, key_column: str, is_delete: Column) -> DataFrame:
    """Summarise the writes to a log by user, producer and host."""
    records = log.select(
        *(name for name in POSITION_COLUMNS if name in log.columns),
        "log_time",
        key_column,
        is_delete.alias("is_delete"),
        header_value("user").alias("user_name"),
        header_value("producer").alias("producer"),
        header_value("host").alias("host"),
    ).distinct()
    return records.groupBy("user_name", "producer", "host").agg(
        count("*").alias("records"),
        count_if("is_delete").alias("deletes"),
        count_distinct(key_column).alias("distinct_keys"),
        F.min("log_time").alias("first_at"),
        F.max("log_time").alias("last_at"),
    )


def schema_usage(raw_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Count records before and after compaction for each schema id in the log or the registry."""
    schema_id = framed_schema_id(col("raw_value")).alias("schema_id")
    rows = raw_log.select(*POSITION_COLUMNS, "log_time", "raw_key", schema_id)
    write_stats = (
        rows.drop("raw_key")
        .distinct()
        .groupBy("schema_id")
        .agg(count("*").alias("records"), F.max("log_time").alias("last_written_at"))
    )
    live_counts = (
        rows.where("raw_key IS NOT NULL")
        .groupBy("log_partition", "raw_key")
        .agg(max_by("schema_id", "log_offset").alias("schema_id"))
        .groupBy("schema_id")
        .agg(count("*").alias("live_records"))
    )
    return (
        write_stats.where("schema_id IS NOT NULL")
        .join(live_counts, "schema_id", "left")
        .join(registry, "schema_id", "full")
        .fillna(0, ["records", "live_records"])
        .select(
            "schema_id",
            "subject",
            "schema_version",
            "records",
            "live_records",
            "last_written_at",
        )
    )
