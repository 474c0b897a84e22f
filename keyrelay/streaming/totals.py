"""Persistent running totals, updated incrementally by each batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from keyrelay.sources.batches import KeyedTable


class RunningTotals:
    """Integer totals of ``count_columns`` per key. A key is deleted when all its totals are zero."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        key_type: str,
        count_columns: Sequence[str],
    ):
        schema = ", ".join(
            [f"{key} {key_type}", *(f"{name} bigint" for name in count_columns)]
        )
        self._table = KeyedTable(spark, path, schema, [key])
        self._key = key
        self._counts = count_columns

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add ``deltas``, which may have many rows per key. Only affected keys are rewritten."""
        sums = (F.sum(name).alias(name) for name in self._counts)
        totals = (
            deltas.select(self._key, *self._counts, lit(True).alias("is_touched"))
            .unionByName(
                self._table.read(batch_id, covering=deltas), allowMissingColumns=True
            )
            .groupBy(self._key)
            .agg(bool_or("is_touched").alias("is_touched"), *sums)
            .where("is_touched")
        )
        self._table.merge(batch_id, totals, delete=sum(map(F.abs, self._counts)) == 0)

    def read(self) -> DataFrame:
        return self._table.read()
