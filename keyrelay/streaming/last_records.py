"""Maintain the latest record for each key across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    collect_list,
    inline,
    isnull,
    max_by,
    struct,
)
from pyspark.sql.types import StructType

from keyrelay.operators.skew import key_hash
from keyrelay.sources.batches import KeyedTable


class LastRecords:
    """Incremental version of ``operators.changelog.latest_log_records``.

    Timestamps are not monotonic, so a new record can make an earlier record from another partition
    the latest again. The ``heads`` column therefore stores each key's latest record per partition.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, payload_ddl: str):
        # Field order matters: structs compare field by field, so the max is the latest record.
        record_schema = StructType.fromDDL(
            f"log_time timestamp, log_partition int, log_offset bigint, {payload_ddl}"
        )
        record_type = record_schema.simpleString()
        self._key = key
        self._fields = record_schema.names
        schema = f"{key} string, heads array<{record_type}>, old {record_type}"
        self._table = KeyedTable(spark, path, schema, [key])

    def advance(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch and return its keys with their ``old`` and ``new`` latest records.

        ``old`` is null for a new key. Duplicates within or across batches have no effect.
        """
        key = self._key
        record_struct = struct(*self._fields)
        state_df = self._table.versions(batch_id, covering=records).select(
            key, inline("heads")
        )
        latest_per_partition = (
            state_df.withColumn("saved_offset", col("log_offset"))
            .unionByName(records.select(key, *self._fields), allowMissingColumns=True)
            .groupBy(key_hash([key]).alias("_hash"), key, "log_partition")
            .agg(
                max_by(record_struct, "log_offset").alias("head"),
                max_by(record_struct, "saved_offset").alias("old"),
                bool_or(isnull("saved_offset")).alias("is_touched"),
            )
        )
        updates_df = (
            latest_per_partition.groupBy("_hash", key)
            .agg(
                collect_list("head").alias("heads"),
                F.max("old").alias("old"),
                bool_or("is_touched").alias("is_touched"),
            )
            .where("is_touched")
        )
        self._table.merge(batch_id, updates_df)
        return self._table.merged_in(batch_id).select(
            key, "old", array_max("heads").alias("new")
        )

    def read(
        self, before: int | None = None, covering: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest record for each key, flattened into columns."""
        state_df = self._table.read(before, covering)
        return state_df.withColumn("last", array_max("heads")).select(
            self._key, "last.*"
        )
