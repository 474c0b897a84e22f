"""Detect hot keys and distribute their rows across tasks to mitigate data skew.

Sampling identifies the hot keys and, for each, range boundaries that split its rows into pieces of
similar size. The sample only affects load balancing: any boundaries give the same results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from keyrelay.sources.storage import materialize

# Session config: the row count above which a key is split. If unset, it scales with the input size.
# Set it to "off" to skip the count and the sample when keys are known to be evenly distributed.
HOT_KEY_ROWS_SETTING = "spark.keyrelay.hotKeyRows"

PIECE = "_piece"

_MIN_HOT_KEY_THRESHOLD = 100_000
# These three limit the sample size and the number of boundaries, regardless of input size.
_MAX_HOT_KEYS = 8192
_PIECES_PER_THRESHOLD = 8
_SAMPLES_PER_PIECE = 16

_MAX_BROADCAST_ROWS = 100_000


def key_hash(keys: Sequence[str | Column]) -> Column:
    return xxhash64(*keys)


@dataclass(frozen=True)
class SkewSplit:
    """A table's hot-key hashes and the (hash, order) boundaries that split those keys into pieces.

    ``levels`` holds the boundaries as a binary search tree, one array per level from the root.
    ``has_heavy_ties`` means that rows with equal key and order, which cannot be split, fill a piece.
    """

    keys: tuple[str, ...]
    hot_hashes: list[int]
    levels: list[Column]
    has_heavy_ties: bool

    def is_hot(self) -> Column:
        return key_hash(self.keys).isin(self.hot_hashes)

    def with_piece(
        self, df: DataFrame, order_by: Sequence[Column], output_column: str = PIECE
    ) -> DataFrame:
        """Add each row's piece index, which increases with ``order_by`` and is 0 for non-hot keys."""
        sort_key = when(self.is_hot(), _sort_key(self.keys, order_by))
        df = df.withColumns({"_point": sort_key, output_column: lit(0)})
        # One projection per level keeps the binary search in codegen, which a lambda would not.
        for boundaries in self.levels:
            right_branch = when(
                get(boundaries, output_column) <= col("_point"), 1
            ).otherwise(0)
            df = df.withColumn(output_column, col(output_column) * 2 + right_branch)
        return df.drop("_point")


def find_skew_split(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    row_count: int | None = None,
) -> SkewSplit | None:
    """Sample ``df`` for hot keys; return ``None`` if it has none. Reads only key and order columns."""
    if df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, None) == "off":
        return None
    if row_count is None:
        row_count = df.count()
    threshold = _get_hot_key_threshold(df.sparkSession, row_count)
    if row_count <= threshold:
        return None

    rows_per_piece = threshold / _PIECES_PER_THRESHOLD
    fraction = min(1.0, _SAMPLES_PER_PIECE / rows_per_piece)
    sample = df.sample(fraction, seed=0).select(
        _sort_key(keys, order_by).alias("point")
    )
    key_window = Window.partitionBy("point.hash")
    ranked = sample.select(
        "point",
        count("*").over(key_window).alias("sampled"),
        row_number().over(key_window.orderBy("point")).alias("rank"),
    )
    is_hot = col("sampled") > threshold * fraction
    is_boundary = col("rank") % max(2, int(rows_per_piece * fraction)) == 0
    boundary_rows = sorted(
        ranked.where(is_hot & is_boundary)
        .select("point.hash", "rank", to_json("point").alias("json"))
        .collect()
    )
    if not boundary_rows:
        return None

    # A JSON string, which Spark constant-folds, is far cheaper to build than many literals.
    boundaries = [row.json for row in boundary_rows]
    level_schema = ArrayType(sample.schema["point"].dataType)
    strides = (1 << depth for depth in reversed(range(len(boundaries).bit_length())))
    levels = (",".join(boundaries[stride - 1 :: 2 * stride]) for stride in strides)
    return SkewSplit(
        keys=tuple(keys),
        hot_hashes=sorted({row.hash for row in boundary_rows}),
        levels=[from_json(lit(f"[{level}]"), level_schema) for level in levels],
        has_heavy_ties=len(set(boundaries)) < len(boundaries),
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
    row_count: int | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    Rows of a hot key are salted by ``salt_columns``, which should distinguish them, and the key's
    lookup row is replicated for each salt. ``how`` is inner, left, left_semi or left_anti.
    Hot keys are detected eagerly, so either ``df`` should be cheap to read or ``sample_from`` should
    be a cheap DataFrame with similar rows. Pass ``row_count``, if known, to skip the count.
    """
    salt = F.hash(*salt_columns)
    split = find_skew_split(
        df if sample_from is None else sample_from, join_keys, [salt], row_count
    )
    if split is None:
        return df.join(lookup_df, list(join_keys), how)
    lookup_df = split.with_piece(lookup_df, [lit(-(2**31))], "_first")
    lookup_df = split.with_piece(lookup_df, [lit(2**31 - 1)], "_last")
    replicated = lookup_df.withColumn(PIECE, explode(sequence("_first", "_last")))
    joined = split.with_piece(df, [salt]).join(replicated, [*join_keys, PIECE], how)
    return joined.drop(PIECE, "_first", "_last")


def try_broadcast(
    df: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Collect a narrow DataFrame for a broadcast join; return ``None`` if it exceeds ``max_rows``."""
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return None
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def broadcast_if_small(df: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS) -> DataFrame:
    """Prepare a narrow DataFrame, such as one with a row per log partition, for joining to a log.

    It is broadcast if it has at most ``max_rows`` rows. Otherwise it is materialized, so the join is
    a plain shuffle join of two tables, whose skewed partitions adaptive query execution can split.
    """
    broadcast_df = try_broadcast(df, max_rows)
    return materialize(df) if broadcast_df is None else broadcast_df


def _sort_key(keys: Sequence[str], order_by: Sequence[Column]) -> Column:
    order_fields = (
        column.alias(f"order_{index}") for index, column in enumerate(order_by)
    )
    return struct(key_hash(keys).alias("hash"), *order_fields)


def _get_hot_key_threshold(spark: SparkSession, row_count: int) -> float:
    """Return the row count above which a key is hot: by default, half a shuffle partition."""
    configured = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
    half_partition_rows = row_count / (
        2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    threshold = (
        int(configured)
        if configured
        else max(_MIN_HOT_KEY_THRESHOLD, half_partition_rows)
    )
    return max(threshold, row_count / _MAX_HOT_KEYS)
