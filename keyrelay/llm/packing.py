"""Pack documents into training sequences using the minimum bin slack heuristic.

Each document is split into as many full sequences as possible, and its remainder is added to a
pool. Each further sequence takes the longest piece in the pool plus the multiset of other lengths
that minimises unused capacity (Gupta and Ho, "A new heuristic algorithm for the one-dimensional
bin-packing problem", 1999). A few thousand pieces nearly always contain an exact fit, so each
partition uses its own pool and no tokens are shuffled.
"""

from bisect import bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    when,
)

from keyrelay.llm.documents import texts
from keyrelay.llm.tasks import Batches, map_texts, record_batch
from keyrelay.llm.tokenizer import ID_TYPE, load_encoder

_PLACEMENT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()), "ids": pa.binary()}
)


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    max_slack: int = 16,
    pool_size: int = 8192,
) -> DataFrame:
    """Encode each text, append ``end_id``, and pack into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` in its document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian 32-bit integers. Every
    token belongs to exactly one piece. Sequence ids are unique but not consecutive.

    If the best fit leaves more than ``max_slack`` tokens unused, another piece is split to fill the
    gap; set it to ``capacity`` to never split a remainder. Null or empty text encodes to just
    ``end_id``. Every row is treated as a document, even if its id is null or duplicated. Pieces of
    equal length are used in id order. Empty input produces empty output.
    """

    def pack_partition(batches: Batches) -> Batches:
        encoder = load_encoder(tokenizer)
        pool = PiecePool(capacity, max_slack)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"], end_id)
            sequences = []
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                for start in range(0, len(token_ids), capacity):
                    piece = Piece(
                        doc_id,
                        len(token_ids),
                        start,
                        token_ids[start : start + capacity].copy(),
                    )
                    if len(piece.ids) == capacity:
                        sequences.append([piece])
                    else:
                        pool.add(piece)
            yield _build_piece_batch(
                [*sequences, *pool.drain(leave=pool_size)], sequence_ids
            )
        yield _build_piece_batch(pool.drain(leave=0), sequence_ids)

    # Sort so that a retried task produces the same sequences.
    sorted_docs = texts(docs).sortWithinPartitions("doc_id", "text")
    return map_texts(sorted_docs, pack_partition, _PIECE_SCHEMA)


def padded_sequences(pieces: DataFrame, pad_id: int, capacity: int = 2048) -> DataFrame:
    """Return one row per sequence with ``ids``, ``n_tokens``, ``padding`` and ``piece_lengths``.

    A sequence is padded to ``capacity`` unless its length is a power of two, in which case it can
    be batched without padding.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    n_tokens = col("n_tokens")
    padding = when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens)
    pad_bytes = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    packed_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(
                packed_ids,
                ((n_tokens + padding) * ID_TYPE.itemsize).cast("int"),
                pad_bytes,
            ).alias("ids"),
            n_tokens,
            padding.alias("padding"),
            col("pieces.length").alias("piece_lengths"),
        )
    )


def best_subset_sum(
    length_counts: Iterable[tuple[int, int]], max_sum: int
) -> list[int]:
    """Select lengths from (length, count) pairs with the largest sum not exceeding ``max_sum``.

    Uses a bitset in which bit ``s`` is set if the sum ``s`` is reachable. Counts are split into
    groups of 1, 2, 4 and so on. Earlier pairs are preferred, and iteration stops at an exact fit.
    """
    sum_mask = (2 << max_sum) - 1
    reachable, steps = 1, []
    for length, available in length_counts:
        available = min(available, max_sum // length)
        group_size = 1
        while available:
            group_size = min(group_size, available)
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & sum_mask
            available = available - group_size
            group_size = 2 * group_size
        if reachable >> max_sum:
            break

    total, selected = reachable.bit_length() - 1, []
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected += [length] * group_size
            total -= length * group_size
    return selected


class PiecePool:
    """Buffer of pieces shorter than a full sequence, indexed by length."""

    def __init__(self, capacity: int, max_slack: int):
        self._capacity = capacity
        self._max_slack = max_slack
        self._pieces: dict[int, deque[Piece]] = {}
        self._lengths: list[int] = []
        self._size = 0

    def add(self, piece: Piece) -> None:
        length = len(piece.ids)
        if length not in self._pieces:
            self._pieces[length] = deque()
            insort(self._lengths, length)
        self._pieces[length].append(piece)
        self._size += 1

    def drain(self, leave: int) -> Iterator[list[Piece]]:
        """Yield packed sequences until at most ``leave`` pieces remain."""
        while self._size > leave:
            longest = self._take(self._lengths[-1])
            remaining_capacity = self._capacity - len(longest.ids)
            # Prefer long pieces, saving short ones for gaps that nothing else can fill.
            candidates = reversed(
                self._lengths[: bisect_right(self._lengths, remaining_capacity)]
            )
            lengths = best_subset_sum(
                ((n, len(self._pieces[n])) for n in candidates), remaining_capacity
            )
            sequence = [longest, *map(self._take, lengths)]
            if (
                slack := remaining_capacity - sum(lengths)
            ) > self._max_slack and self._size:
                head, tail = self._take(self._lengths[-1]).cut(slack)
                sequence.append(head)
                self.add(tail)
            yield sequence

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].popleft()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        self._size -= 1
        return piece


def _build_piece_batch(
    sequences: Iterable[list[Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for pieces, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return record_batch(rows, _PIECE_SCHEMA)
