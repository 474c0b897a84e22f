"""Offset boundaries for a partitioned log, given as one offset per partition.

A log without a ``log_partition`` column is treated as partition 0.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

# The last offset before a boundary, by partition. A missing partition is entirely after it.
Offsets = Mapping[int, int]

# Boundaries are collected and broadcast, so their size is limited. Brokers allow far fewer partitions.
MAX_PARTITIONS = 1_000_000


def get_offset_ranges(log: DataFrame) -> dict[int, tuple[int, int]]:
    """Return the minimum and maximum offset of each partition."""
    ranges = log.groupBy(_partition_column(log)).agg(
        F.min("log_offset"), F.max("log_offset")
    )
    rows = ranges.limit(MAX_PARTITIONS + 1).collect()
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(f"the log has more than {MAX_PARTITIONS} partitions")
    return {partition: (low, high) for partition, low, high in rows}


def filter_after_offsets(log: DataFrame, offsets: Offsets) -> DataFrame:
    """Return the records after the given per-partition offsets."""
    if not offsets:
        return log
    return (
        _with_boundaries(log, [offsets])
        .where(_is_after_boundary(0))
        .select(*log.columns)
    )


def compute_slice_boundaries(
    log: DataFrame, num_slices: int, start: Offsets
) -> list[Offsets]:
    """Return ``start`` and the boundaries that evenly split each partition's later offsets.

    If there are no later records, only ``start`` is returned.
    """
    ranges = get_offset_ranges(filter_after_offsets(log, start))

    def compute_boundary(slice_number: int) -> Offsets:
        end_offsets = {
            partition: low + ((high - low + 1) * slice_number - 1) // num_slices
            for partition, (low, high) in ranges.items()
        }
        return {**start, **end_offsets}

    return [
        start,
        *(compute_boundary(number) for number in range(1, num_slices + 1) if ranges),
    ]


def with_slice(log: DataFrame, boundaries: Sequence[Offsets]) -> DataFrame:
    """Add a ``slice`` index: -1 before the first boundary, 0 up to the second, and so on.

    Records after the last boundary are dropped.
    """
    slice_index = sum(
        (_is_after_boundary(index).cast("int") for index in range(len(boundaries))),
        lit(-1),
    )
    sliced = _with_boundaries(log, boundaries).select(
        *log.columns, slice_index.alias("slice")
    )
    return sliced.where(col("slice") < len(boundaries) - 1)


def _with_boundaries(log: DataFrame, boundaries: Sequence[Offsets]) -> DataFrame:
    partitions = list(boundaries[-1])
    offsets = [
        [boundary.get(partition) for boundary in boundaries] for partition in partitions
    ]
    schema = pa.schema({"_partition": pa.int32(), "_cuts": pa.list_(pa.int64())})
    lookup_df = log.sparkSession.createDataFrame(
        pa.table([partitions, offsets], schema=schema)
    )
    return log.join(
        broadcast(lookup_df), _partition_column(log) == col("_partition"), "left"
    )


def _is_after_boundary(index: int) -> Column:
    return ~(col("log_offset") <= col("_cuts")[index]).eqNullSafe(True)


def _partition_column(log: DataFrame) -> Column:
    # Unlike a literal 0, this keeps the join an equi-join.
    default_partition = (col("log_offset") * 0).cast("int")
    return col("log_partition") if "log_partition" in log.columns else default_partition
