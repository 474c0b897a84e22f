"""Exact deduplication using an exchange of Golomb-coded fingerprints.

Most documents are unique, and about three bytes each are enough to prove it (Sanders, Schlag and
Müller, "Communication efficient algorithms for fundamental big data problems", 2013):

1. Each partition sorts short fingerprints of its texts and sends each encoded range to its owner.
2. The owner replies to each message with a bitmap of fingerprints that other senders also sent.
3. Only the flagged rows, the duplicate candidates, are grouped by text and compared byte for byte.

Partitions deduplicate fingerprints before sending them, which avoids skew across owners.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    conv,
    count,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    shiftright,
    struct,
    substring,
)

from keyrelay.llm import bits, golomb
from keyrelay.llm.documents import (
    identity,
    filter_kept_rows,
    origin,
    row_key,
    broadcast_if_small,
    texts,
    with_key_in,
)
from keyrelay.llm.tasks import Batches, map_batches, record_batch
from keyrelay.operators.skew import salted_lookup_join
from keyrelay.sources.storage import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"

_MESSAGE_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "owner": pa.int64(),
        "code": pa.binary(),
        "row_keys": pa.binary(),
        "slots": pa.binary(),
    }
)


def find_exact_duplicates(
    docs: DataFrame,
    false_suspect_rate: float = 0.001,
    rows_per_task: int = 1_000_000,
    suspects_per_pass: int = 10_000_000,
) -> DataFrame:
    """Group rows whose texts are identical after removing ASCII whitespace.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the normalised
    text) and ``identity`` for every row. Exactly one row per group is kept: the one with the most
    code points in its original text, with ties broken by smallest id, nulls last. Null, empty and
    blank texts are treated as equal. Identical rows are counted individually. Empty input returns
    an empty DataFrame.

    ``false_suspect_rate`` is the target false positive rate, which sets the fingerprint length.
    ``rows_per_task`` sets how many fingerprints a sender or owner buffers at once. Candidates are
    fetched from groups of input files containing about ``suspects_per_pass`` candidates each. None
    of these parameters affects the result.
    """
    corpus = texts(docs, origin(docs).alias("origin"))
    digests = materialize(
        corpus.select(
            identity().alias("identity"), _sha256(_normalised_text()), "origin"
        )
    )
    candidate_keys = find_candidate_row_keys(digests, false_suspect_rate, rows_per_task)

    is_candidate = col("identity.row_key") == col("suspect")
    unique_digests = digests.join(
        broadcast_if_small(candidate_keys), is_candidate, "left_anti"
    )
    singletons = unique_digests.select(
        "identity.doc_id",
        col("identity.doc_id").alias("keep_id"),
        lit(1).cast("bigint").alias("group_size"),
        lit(True).alias("kept"),
        "text_sha256",
        "identity",
    )
    candidates = _fetch_candidates_in_passes(
        docs, digests, candidate_keys, suspects_per_pass
    )
    return singletons.unionByName(_group_by_text(candidates))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, preserving all columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def find_candidate_row_keys(
    digests: DataFrame, false_suspect_rate: float, rows_per_task: int
) -> DataFrame:
    """Exchange fingerprints and return the row keys of possible duplicates as ``suspect``."""
    row_count = max(1, digests.count())
    num_bits = min(60, max(1, math.ceil(math.log2(row_count / false_suspect_rate))))
    num_partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owner_range = math.ceil(
        2**num_bits / max(num_partitions, row_count / rows_per_task)
    )

    leading_60_bits = conv(substring("text_sha256", 1, 15), 16, 10).cast("bigint")
    fingerprints = digests.select(
        shiftright(leading_60_bits, 60 - num_bits).alias("fingerprint"),
        "identity.row_key",
    )
    build_messages = partial(
        _build_messages, owner_range=owner_range, max_rows=rows_per_task
    )
    # Materialize so each reply joins to the exact message it answers, even if a task is retried.
    messages = materialize(map_batches(fingerprints, build_messages, _MESSAGE_SCHEMA))
    replies = materialize(
        messages.select("sender", "owner", "code")
        .groupBy("owner")
        .applyInArrow(_build_replies, "sender long, owner long, bitmap binary")
    )
    joined = messages.join(
        broadcast_if_small(replies, length("bitmap")), ["sender", "owner"]
    )
    candidate_keys = map_batches(
        joined.select("row_keys", "slots", "bitmap"),
        _extract_candidate_keys,
        "suspect long",
    )
    return materialize(candidate_keys)


def _build_messages(batches: Batches, owner_range: int, max_rows: int) -> Batches:
    """Build one message per owner for each block of rows.

    ``row_keys`` and ``slots`` map rows to the message's fingerprints and are not sent to the owner.
    """
    for block_index, block in enumerate(_rebatch(batches, max_rows)):
        sender = (TaskContext.get().partitionId() << 32) + block_index
        block = block.sort_by("fingerprint")
        owners, offsets = np.divmod(block["fingerprint"].to_numpy(), owner_range)
        keys = block["row_key"].to_numpy()
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        messages = []
        for start, end in zip(starts, [*starts[1:], len(block)]):
            unique_offsets, slots = np.unique(offsets[start:end], return_inverse=True)
            row_mapping = (
                keys[start:end].astype("<i8").tobytes(),
                slots.astype("<i4").tobytes(),
            )
            messages.append(
                (sender, owners[start], golomb.encode(unique_offsets), *row_mapping)
            )
        yield record_batch(messages, _MESSAGE_SCHEMA)


def _rebatch(batches: Batches, max_rows: int) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= max_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _build_replies(messages: pa.Table) -> pa.Table:
    decoded = [golomb.decode(code) for code in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_flags = np.split(
        counts[inverse] > 1, np.cumsum([len(part) for part in decoded])[:-1]
    )
    bitmaps = pa.array(
        [bits.pack_flags(flags) for flags in duplicate_flags], pa.binary()
    )
    return messages.select(["sender", "owner"]).append_column("bitmap", bitmaps)


def _extract_candidate_keys(batches: Batches) -> Batches:
    for batch in batches:
        candidate_keys = [np.empty(0, np.int64)]
        for row_keys, slots, bitmap in zip(*batch.to_pydict().values()):
            slots = np.frombuffer(slots, "<i4")
            local_counts = np.bincount(slots)
            is_duplicate = bits.unpack_flags(bitmap, len(local_counts)) | (
                local_counts > 1
            )
            candidate_keys.append(np.frombuffer(row_keys, "<i8")[is_duplicate[slots]])
        yield pa.record_batch({"suspect": np.unique(np.concatenate(candidate_keys))})


def _fetch_candidates_in_passes(
    docs: DataFrame,
    digests: DataFrame,
    candidate_keys: DataFrame,
    suspects_per_pass: int,
) -> DataFrame:
    """Split ``docs`` by source file and fetch from each group using only its candidate keys.

    A fixed-size prefilter keeps non-candidate texts out of the shuffle only while the key count is
    low enough. Using multiple passes keeps it effective at any corpus size, and each file is still
    read only once.
    """
    num_passes = math.ceil(candidate_keys.count() / suspects_per_pass)
    if num_passes <= 1:
        return _fetch_candidates(docs, candidate_keys)
    key = col("identity.row_key").alias("suspect")
    file_group = pmod("origin", lit(num_passes))
    key_counts = digests.groupBy(key, file_group.alias("part")).count()
    candidate_counts = key_counts.join(
        broadcast_if_small(candidate_keys), "suspect", "left_semi"
    )
    keys_by_pass = materialize(candidate_counts.hint("rebalance", "part"), "part")

    def fetch_pass(index: int) -> DataFrame:
        pass_docs = docs.where(pmod(origin(docs), lit(num_passes)) == index)
        return _fetch_candidates(
            pass_docs, keys_by_pass.where(col("part") == index).select("suspect"), index
        )

    candidates = reduce(DataFrame.union, map(fetch_pass, range(num_passes)))
    # If ``docs`` picks a row from duplicates in several files, its origin can vary between passes.
    is_complete = candidates.count() == keys_by_pass.agg(F.sum("count")).first()[0]
    return candidates if is_complete else _fetch_candidates(docs, candidate_keys)


def _fetch_candidates(
    docs: DataFrame, candidate_keys: DataFrame, pass_index: int = 0
) -> DataFrame:
    """Materialize the candidate rows in ``docs`` with their normalised text."""
    candidates = with_key_in(
        texts(docs).withColumn("suspect", row_key()), "suspect", candidate_keys
    )
    row_id = struct(
        lit(pass_index).alias("part"), monotonically_increasing_id().alias("row")
    )
    return materialize(
        candidates.select(
            identity().alias("identity"),
            _normalised_text().alias("normalised"),
            char_length("text").alias("code_points"),
            row_id.alias("row_no"),
        )
    )


def _group_by_text(candidates: DataFrame) -> DataFrame:
    """Group by normalised text, using partial aggregation and a salted join to handle skew."""
    doc_id = col("identity.doc_id")
    sort_key = struct(
        -col("code_points"), doc_id.isNull(), doc_id.alias("doc_id"), "row_no"
    )
    groups = candidates.groupBy("normalised").agg(
        F.min(sort_key).alias("first"), count("*").alias("group_size")
    )
    return salted_lookup_join(
        candidates, materialize(groups).hint("merge"), ["normalised"], ["row_no"]
    ).select(
        doc_id,
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("row_no") == col("first.row_no")).alias("kept"),
        _sha256(col("normalised")),
        "identity",
    )


def _normalised_text() -> Column:
    text = col("text")
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def _sha256(normalised: Column) -> Column:
    return sha2(normalised, 256).alias("text_sha256")
