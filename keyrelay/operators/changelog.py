"""Payload-agnostic compaction and re-keying of partitioned changelogs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from keyrelay.operators.sequences import (
    lag_value,
    running_count,
    running_max,
    build_sequences,
)
from keyrelay.operators.skew import key_hash
from keyrelay.schemas import POSITION_COLUMNS

# A total order across partitions that preserves each key's order within a partition.
MERGED_ORDER = ("effective_time", *POSITION_COLUMNS)


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Drop duplicate rows, leaving the log partitioned and sorted for a join on position."""
    return log.dropDuplicates(["log_offset", "log_partition"])


def latest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with all its columns.

    Partial aggregation runs before the shuffle, so hot keys and duplicates add no extra cost.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(
        struct(*value_cols), struct(*order_by) if len(order_by) > 1 else order_by[0]
    )
    return (
        df.groupBy(key_hash(keys), *keys)
        .agg(latest_row.alias("_last"))
        .select(*keys, "_last.*")
        .select(*df.columns)
    )


def latest_log_records(log: DataFrame, *keys: str) -> DataFrame:
    """Return the latest record for each key, even if the key appears in several partitions.

    Within a partition, the highest offset wins. Offsets are not comparable across partitions, so
    the per-partition results are resolved by latest ``log_time``, then by highest partition.
    """
    latest_per_partition = latest_per_key(log, [*keys, "log_partition"], "log_offset")
    return latest_per_key(latest_per_partition, keys, "log_time", "log_partition")


def with_effective_time(log: DataFrame, key: str) -> DataFrame:
    """Add the ``effective_time`` column used by ``MERGED_ORDER`` and drop duplicate rows.

    It is the running maximum of ``log_time`` per partition and key, so it never decreases.
    """
    ordered = build_sequences(log, ["log_partition", key], ["log_offset"])
    return ordered.scan(effective_time=running_max("log_time")).rows()


def assign_offsets(
    df: DataFrame, partition_col: str, order_by: Sequence[str], offset_col: str
) -> DataFrame:
    """Add a zero-based ``offset_col`` numbering each partition's distinct rows by ``order_by``."""
    numbered = build_sequences(df, [partition_col], order_by, repeats=False).scan(
        _number=running_count()
    )
    return numbered.rows().withColumn(offset_col, col("_number") - 1).drop("_number")


def rekey(
    log: DataFrame, key: str, new_keys: Column, value: Column | None = None
) -> DataFrame:
    """Re-key a changelog to any number of new keys per record, retracting stale keys.

    ``new_keys`` is an array of strings; nulls and duplicates in it are ignored, and a tombstone
    has no keys. Each record emits an upsert of ``value`` for each of its new keys, and a delete for
    each key removed since the previous record. Records with a null ``key`` are skipped.

    Output rows have the record's position, time and ``key``, plus ``new_key``, ``is_delete`` and a
    ``value`` that is null for deletes.
    """
    envelope_cols = [*POSITION_COLUMNS, "log_time", key]
    empty_array = array().cast("array<string>")
    records = log.where(isnotnull(key)).select(
        *envelope_cols,
        array_except(coalesce(new_keys, empty_array), array(lit(None))).alias("held"),
        (lit(None) if value is None else value).alias("value"),
    )
    ordered = build_sequences(
        records, ["log_partition", key], ["log_offset"], sample_from=log
    )
    retracted_keys = array_except(coalesce("held_before", empty_array), "held")
    exploded = (
        ordered.scan(held_before=lag_value("held"))
        .rows()
        .select(
            "*",
            size("held").alias("upserts"),
            concat("held", retracted_keys).alias("touched"),
        )
        .select(
            *envelope_cols,
            "value",
            "upserts",
            posexplode("touched").alias("at", "new_key"),
        )
    )
    is_delete = col("at") >= col("upserts")
    return exploded.select(
        *envelope_cols,
        "new_key",
        is_delete.alias("is_delete"),
        when(~is_delete, col("value")).alias("value"),
    )
