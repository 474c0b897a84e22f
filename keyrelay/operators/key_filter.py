"""Prune a large stored table to the keys of a batch without shuffling the table.

Every key hashes to one of a fixed number of buckets, stored in the ``SLOT`` column. A batch's
buckets fit in a bitmap of bounded size, regardless of the batch size. Bucket ranges are pushed down
to the scan as literal predicates, so a table sorted by bucket can skip files and pages. The bitmap
then filters out most remaining non-matching rows before they reach a shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_get,
    bit_or,
    broadcast,
    col,
    expr,
    shiftright,
    shiftrightunsigned,
)

from keyrelay.operators.skew import key_hash

SLOT = "key_slot"

# The bitmap has at most 2^21 words of 64 buckets. Ten million keys set 7% of its bits.
_SLOT_BITS = 27
_MAX_RANGES = 256

# Above this many keys, range predicates skip almost no data and an inlined bitmap slows planning.
_SMALL_KEY_COUNT = 10_000
# With at most this many table rows per batch key, filtering costs more than it saves.
_ROWS_PER_KEY = 8


def hash_bucket(keys: Sequence[str | Column]) -> Column:
    return shiftrightunsigned(key_hash(keys), 64 - _SLOT_BITS).cast("int").alias(SLOT)


def prune_by_buckets(table: DataFrame, buckets: DataFrame) -> DataFrame:
    """Prune a stored table to the given ``buckets``, keeping at most a few extra rows per bucket.

    Buckets are inlined in the query plan only for small batches. Their approximate count selects
    the strategy, and no strategy drops a matching row.
    """
    approx_key_count = buckets.agg(approx_count_distinct(SLOT)).first()[0]
    if approx_key_count <= _SMALL_KEY_COUNT:
        return filter_by_buckets(table, buckets)
    if table.count() <= approx_key_count * _ROWS_PER_KEY:
        return table
    bitmap = broadcast(_build_bitmap(buckets))
    return table.join(bitmap, _is_bit_set(bitmap, col(SLOT)), "left_semi")


def filter_by_buckets(
    df: DataFrame, buckets: DataFrame, sorted_by_slot: bool = True
) -> DataFrame:
    """Return the rows of ``df`` whose ``SLOT`` value appears in ``buckets``."""
    bitmap_words = _collect_bitmap(buckets)
    if not bitmap_words.num_rows:
        return df.limit(0)
    if sorted_by_slot:
        ranges = _covering_ranges(np.sort(bitmap_words["_word"].to_numpy()))
        predicates = [
            f"{SLOT} >= {64 * low} AND {SLOT} < {64 * high + 64}"
            for low, high in ranges
        ]
        df = df.where(any_of(predicates))
    bitmap = broadcast(df.sparkSession.createDataFrame(bitmap_words))
    return df.join(bitmap, _is_bit_set(bitmap, col(SLOT)), "left_semi")


def split_by_bucket(
    df: DataFrame, bucket_col: Column, buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``bucket_col`` matches a ``SLOT`` in ``buckets``, and the rest."""
    bitmap = broadcast(df.sparkSession.createDataFrame(_collect_bitmap(buckets)))
    is_set = _is_bit_set(bitmap, bucket_col)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def any_of(conditions: Sequence[str]) -> str:
    """Combine SQL conditions with OR, using a balanced tree to limit the nesting depth."""
    if len(conditions) == 1:
        return f"({conditions[0]})"
    mid = len(conditions) // 2
    return f"({any_of(conditions[:mid])} OR {any_of(conditions[mid:])})"


def _build_bitmap(buckets: DataFrame) -> DataFrame:
    word_index = shiftright(SLOT, 6)
    bit_mask = expr(f"shiftleft(1L, {SLOT} & 63)")
    return buckets.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )


def _collect_bitmap(buckets: DataFrame) -> pa.Table:
    return _build_bitmap(buckets).toArrow()


def _is_bit_set(bitmap: DataFrame, bucket_col: Column) -> Column:
    is_set = bit_get(bitmap["_bits"], bucket_col.bitwiseAND(63)) == 1
    return (shiftright(bucket_col, 6) == bitmap["_word"]) & is_set


def _covering_ranges(sorted_values: np.ndarray) -> list[tuple[int, int]]:
    """Cover all values with at most ``_MAX_RANGES`` ranges, splitting at the largest gaps."""
    gap_indices = np.argsort(-np.diff(sorted_values))[: _MAX_RANGES - 1]
    return [
        (int(run[0]), int(run[-1]))
        for run in np.split(sorted_values, np.sort(gap_indices) + 1)
    ]
