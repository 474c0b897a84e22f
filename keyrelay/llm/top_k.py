"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Each dimension has a list of the candidates sorted by the magnitude of their component. The lists
are only scanned sequentially. A candidate's score is bounded by its partial score, plus or minus
the maximum contribution of its unread entries. A query terminates once no candidate outside its top
k has an upper bound that reaches the k-th lower bound (Fagin, Lotem and Naor, "Optimal aggregation
algorithms for middleware", 2001).

Sorting by magnitude makes the scan order independent of the weights' signs, so a batch of queries
shares one scan. Vectors are shuffled in packed blocks. Each task holds several query blocks in
memory and streams the candidate shards, using results from earlier shards to terminate sooner on
later ones. Spark then merges the per-task top-k results.
"""

import io
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from keyrelay.llm.tasks import Batches, map_batches, ship_library

_QUERIES_PER_SCAN = 128
_HIT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
_LONG = np.iinfo(np.int64)


def quantise(embedding: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null or not finite."""
    components = embedding.cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    block_size: int = 4096,
    blocks_held: int = 16,
    shards_streamed: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer ``vec_id`` and an integer array ``vector``. Ties go to the smaller
    id. Rows with a null id, vector or component are ignored. Ids are deduplicated, keeping the
    greatest vector. Shorter vectors are zero-padded. Scores are exact, but are clamped to the range
    of a long. The result is empty if either input is empty.

    Blocks and shards have about ``block_size`` vectors. Work is divided into a grid whose cells
    have up to ``blocks_held`` query blocks and up to ``shards_streamed`` candidate shards, with one
    shard in memory at a time. None of these three settings affects the result.
    """
    query_blocks, num_query_blocks = _pack_into_blocks(queries, block_size)
    shards, num_shards = _pack_into_blocks(candidates, block_size)
    num_bands = math.ceil(num_query_blocks / blocks_held)
    target_stripes = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / num_bands
    )
    num_stripes = max(
        math.ceil(num_shards / shards_streamed), min(num_shards, target_stripes)
    )

    block = col("block")
    query_blocks = query_blocks.withColumns(
        {"band": block % num_bands, "stripe": _explode_range(num_stripes)}
    )
    shards = shards.withColumns(
        {"band": _explode_range(num_bands), "stripe": block % num_stripes}
    )
    cells = (
        query_blocks.withColumn("is_shard", lit(False))
        .unionByName(shards.withColumn("is_shard", lit(True)))
        .repartition(num_bands * num_stripes, "band", "stripe")
        .sortWithinPartitions("band", "stripe", "is_shard", "block")
    )
    hits = map_batches(
        cells, partial(_search_cells, k=k, exclude_own_id=exclude_own_id), _HIT_SCHEMA
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)


class SortedLists:
    """Per-dimension lists of (candidate, component) pairs, sorted by descending magnitude."""

    def __init__(self, vectors: np.ndarray):
        self.size, self.dimensions = vectors.shape
        self._candidates = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self._components = np.take_along_axis(vectors, self._candidates, axis=0)
        self.deepest_stop = 0

    def top_k(
        self, weights: np.ndarray, k: int, floors: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unordered top ``k`` candidates and their scores for each row of weights.

        ``floors`` holds a score threshold per row. Candidates below it are not ranked, so any of
        them may be used to pad the result to ``k``.
        """
        k = min(k, self.size)
        top_indices = np.zeros((len(weights), k), np.int64)
        active_queries = np.arange(len(weights))
        candidates = np.arange(self.size)
        seen = np.zeros_like(self._components)
        unseen_mask = np.ones_like(self._components)
        scan = self._read(seen, unseen_mask)
        while len(active_queries):
            depth, frontier = next(scan)
            partial_scores = weights[active_queries] @ seen[candidates].T
            error_bounds = (np.abs(weights[active_queries]) * frontier) @ unseen_mask[
                candidates
            ].T
            upper = partial_scores + error_bounds
            may_qualify = _top_k_candidate_mask(partial_scores - error_bounds, upper, k)
            if floors is not None:
                may_qualify &= upper >= floors[active_queries, None]
            is_done = np.count_nonzero(may_qualify, axis=1) <= k
            columns = np.argsort(~may_qualify[is_done], axis=1, kind="stable")[:, :k]
            top_indices[active_queries[is_done]] = candidates[columns]
            active_queries = active_queries[~is_done]
            candidates = candidates[may_qualify[~is_done].any(axis=0)]
            self.deepest_stop = max(self.deepest_stop, depth)

        # The top k are final. Fetch their unread components from the list tails for exact scores.
        rows, dims = np.nonzero(np.isin(self._candidates[depth:], top_indices))
        seen[self._candidates[depth + rows, dims], dims] = self._components[
            depth + rows, dims
        ]
        return top_indices, (seen[top_indices] * weights[:, None, :]).sum(axis=2)

    def _read(
        self, seen: np.ndarray, unseen_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Scan half of the remaining entries per step, yielding the depth and its magnitudes."""
        dims, depth = np.arange(self.dimensions), 0
        while depth < self.size:
            chunk = slice(depth, depth := depth + (self.size - depth + 1) // 2)
            seen[self._candidates[chunk], dims] = self._components[chunk]
            unseen_mask[self._candidates[chunk], dims] = 0
            yield depth, np.abs(self._components[depth - 1])


def _top_k_candidate_mask(lower: np.ndarray, upper: np.ndarray, k: int) -> np.ndarray:
    """Mark the top k by lower bound and any that could outrank them. Ties go to earlier columns."""
    threshold = np.partition(lower, -k, axis=1)[:, -k, None]
    num_ties_to_keep = k - (lower > threshold).sum(axis=1)
    rows, columns = np.divmod(np.flatnonzero(lower == threshold), lower.shape[1])
    kth_column = columns[
        np.searchsorted(rows, np.arange(len(threshold))) + num_ties_to_keep - 1
    ]
    wins_tie = np.arange(lower.shape[1]) <= kth_column[:, None]
    return (upper > threshold) | ((upper == threshold) & wins_tie)


class TopKAccumulator:
    """Tracks the running top ``k`` candidates for each query in a block, by descending score."""

    def __init__(self, query_ids: np.ndarray, weights: np.ndarray, k: int):
        self._query_ids = query_ids
        self._weights = weights
        self._k = k
        self._ids = self._scores = np.zeros((len(weights), 0), np.int64)

    def meet(self, sorted_ids: np.ndarray, vectors: np.ndarray) -> None:
        weights, vectors = _align_and_cast_matrices(self._weights, vectors)
        sorted_lists = SortedLists(vectors)
        is_full = self._scores.shape[1] == self._k
        results = []
        for start in range(0, len(weights), _QUERIES_PER_SCAN):
            query_slice = slice(start, start + _QUERIES_PER_SCAN)
            thresholds = self._scores[query_slice, -1] if is_full else None
            results.append(
                sorted_lists.top_k(weights[query_slice], self._k, thresholds)
            )
        top_indices, scores = (np.vstack(parts) for parts in zip(*results))
        ids = np.hstack([self._ids, sorted_ids[top_indices]])
        scores = np.hstack(
            [self._scores, scores.clip(_LONG.min, _LONG.max).astype(np.int64)]
        )
        # Sort descending with a bitwise complement, since negation overflows at the minimum long.
        top_order = np.lexsort((ids, ~scores))[:, : self._k]
        self._ids, self._scores = (
            np.take_along_axis(values, top_order, 1) for values in (ids, scores)
        )

    def hits(self, exclude_own_id: bool) -> pa.RecordBatch:
        query_ids = self._query_ids.repeat(self._ids.shape[1])
        ids = self._ids.ravel()
        hits = pa.record_batch(
            [query_ids, ids, self._scores.ravel()], schema=_HIT_SCHEMA
        )
        return hits.filter(query_ids != ids) if exclude_own_id else hits


def _search_cells(batches: Batches, k: int, exclude_own_id: bool) -> Batches:
    """Run the top-k search for each grid cell. Its query blocks must precede its shards."""
    blocks = (block.as_py() for batch in batches for block in batch.to_struct_array())
    for _, cell in groupby(blocks, itemgetter("band", "stripe")):
        accumulators = []
        for block in cell:
            ids, vectors = (
                np.load(io.BytesIO(block[name])) for name in ("ids", "vectors")
            )
            if block["is_shard"]:
                for accumulator in accumulators:
                    accumulator.meet(ids, vectors)
            else:
                accumulators.append(TopKAccumulator(ids, vectors, k + exclude_own_id))
        yield from (accumulator.hits(exclude_own_id) for accumulator in accumulators)


def _align_and_cast_matrices(*matrices: np.ndarray) -> list[np.ndarray]:
    """Truncate to a common width and cast to the fastest dtype that keeps inner products exact."""
    width = min(matrix.shape[1] for matrix in matrices)
    score_bound = width * math.prod(
        max(1, int(matrix.max()), -int(matrix.min())) for matrix in matrices
    )
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    return [matrix[:, :width].astype(dtype) for matrix in matrices]


def _pack_into_blocks(vectors: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Return one row of packed ``ids`` and ``vectors`` per ``block``, and the number of blocks."""
    ship_library(vectors.sparkSession)
    num_blocks = max(1, math.ceil(vectors.count() / block_size))
    packed = (
        vectors.select(
            col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
        )
        .where(isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull()))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("block", pmod(xxhash64("vec_id"), lit(num_blocks)))
        .groupBy("block")
        .applyInArrow(_pack_block, "block long, ids binary, vectors binary")
    )
    return packed, num_blocks


def _pack_block(block: pa.Table) -> pa.Table:
    """Pack vectors, sorted by id, into a matrix of the smallest integer dtype that fits them."""
    block = block.sort_by("vec_id")
    lengths = pc.list_value_length(block["vector"]).to_numpy()
    matrix = np.zeros((len(block), max(1, lengths.max())), np.int64)
    has_value = np.arange(matrix.shape[1]) < lengths[:, None]
    matrix[has_value] = pc.list_flatten(block["vector"]).to_numpy()
    downcast = matrix.astype(
        np.min_scalar_type(min(-1, int(matrix.min()), ~int(matrix.max())))
    )
    ids = _to_npy_bytes(block["vec_id"].to_numpy())
    vectors = _to_npy_bytes(downcast)
    return pa.table({"block": block["block"][:1], "ids": [ids], "vectors": [vectors]})


def _to_npy_bytes(values: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), values)
    return buffer.getvalue()


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
