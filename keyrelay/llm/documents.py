"""Document column expressions and join helpers shared by the corpus operators.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators select those two
columns first, so other columns cannot interfere, whatever their names. Ids may be null or
duplicated.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    xxhash64,
)

from keyrelay.operators.key_filter import (
    SLOT,
    filter_by_buckets,
    hash_bucket,
    split_by_bucket,
)
from keyrelay.sources.storage import materialize

# Session config: the maximum size at which a lookup table is broadcast instead of shuffled.
BROADCAST_BYTES_SETTING = "spark.keyrelay.broadcastBytes"

_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 48


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, replacing null text with an empty string."""
    return docs.select(_doc_id().alias("doc_id"), _text().alias("text"), *extra_cols)


def origin(docs: DataFrame) -> Column:
    """Return a hash of each row's source file path, or 0 if file metadata is unavailable.

    Spark pushes filters on this column down to the file listing and opens only matching files.
    """
    try:
        file_path = docs.metadataColumn("_metadata")["file_path"]
        docs.select(file_path)
    except AnalysisException:
        return lit(0).cast("bigint")
    return xxhash64(file_path)


def row_key() -> Column:
    """Return a hash of id and text that distinguishes rows with duplicate or null ids."""
    return xxhash64(_doc_id(), _text())


def identity() -> Column:
    """Return a non-null join key that is equal for rows with the same id and text."""
    return struct(_doc_id().alias("doc_id"), row_key().alias("row_key"))


def broadcast_if_small(stored: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Measure a materialized table and hint a broadcast join if small, else a sort-merge join."""
    return (
        broadcast(stored)
        if _fits_broadcast(stored, payload_bytes)
        else stored.hint("merge")
    )


def with_key_in(
    rows: DataFrame, key: str, stored: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    """Return the wide ``rows`` whose ``key`` is in a materialized table, adding its other columns.

    If ``stored`` has other columns, its keys must be unique. If it is too large to broadcast, a
    fixed-size bitmap prefilter still drops most unmatched rows before the shuffle. The prefilter
    is effective up to a few hundred million keys.
    """
    how = "left_semi" if stored.columns == [key] else "inner"
    if _fits_broadcast(stored, payload_bytes):
        return rows.join(broadcast(stored), key, how)
    candidates = filter_by_buckets(
        rows.select("*", hash_bucket([key])),
        stored.select(hash_bucket([key])),
        sorted_by_slot=False,
    )
    return candidates.drop(SLOT).join(stored.hint("merge"), key, how)


def join_by_identity(
    docs: DataFrame, stored: DataFrame, how: str, payload_bytes: Column | int = 0
) -> DataFrame:
    """Join ``docs`` to a materialized table on ``identity``.

    ``how`` is left, left_semi or left_anti. If the table is too large to broadcast, rows ruled out
    by a fixed-size bitmap prefilter bypass the shuffle. This covers most unmatched rows for tables
    of up to a few hundred million keys.
    """
    join_condition = identity() == stored["identity"]
    if _fits_broadcast(stored, payload_bytes):
        return docs.join(broadcast(stored), join_condition, how)
    candidates, unmatched = split_by_bucket(
        docs, hash_bucket([identity()]), stored.select(hash_bucket(["identity"]))
    )
    joined = candidates.join(stored.hint("merge"), join_condition, how)
    if how == "left_semi":
        return joined
    null_cols = [lit(None)] * (len(joined.columns) - len(docs.columns))
    return joined.union(unmatched.select("*", *null_cols))


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` using a table of ``identity`` and ``kept`` per row, preserving all columns.

    Rows with the same id and text are deduplicated: one is retained if any is flagged as kept.
    """
    summary = keep_flags.groupBy("identity").agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    dropped_or_duplicated = materialize(summary.where("NOT kept OR copies > 1"))
    unique_docs = join_by_identity(
        docs, dropped_or_duplicated.select("identity"), "left_anti"
    )
    duplicate_keys = dropped_or_duplicated.where("kept").select("identity")
    if duplicate_keys.isEmpty():
        return unique_docs
    row_struct = struct("*").alias("row")
    duplicates = join_by_identity(docs, duplicate_keys, "left_semi").select(
        identity().alias("id"), row_struct
    )
    return unique_docs.union(duplicates.dropDuplicates(["id"]).select("row.*"))


def _fits_broadcast(stored: DataFrame, payload_bytes: Column | int = 0) -> bool:
    limit = int(
        stored.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
    )
    return (
        stored.agg(F.sum(lit(_ROW_OVERHEAD_BYTES) + payload_bytes)).first()[0] or 0
    ) <= limit


def _doc_id() -> Column:
    return col("doc_id").cast("bigint")


def _text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))
