"""Tests comparing top-k search with a brute-force baseline."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from keyrelay.llm import queries
from keyrelay.llm.top_k import (
    TopKAccumulator,
    SortedLists,
    quantise,
    top_k_inner_products,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, frame


def make_vectors_df(spark, rows):
    records = [
        {"vec_id": vec_id, "vector": vector, "shard": "x"} for vec_id, vector in rows
    ]
    return with_conflicting_columns(
        frame(spark, records, "vec_id long, vector array<long>, shard string")
    )


def brute_force(vectors: dict[int, list[int]], k: int) -> list[dict]:
    rows = []
    for query_id, query in vectors.items():
        scores = {
            i: sum(a * b for a, b in zip(query, v))
            for i, v in vectors.items()
            if i != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda i: (-scores[i], i))[:k], 1
        ):
            rows.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": scores[vec_id],
                }
            )
    return rows


@pytest.mark.parametrize("spread", [0, 1, 3, 100])
def test_sorted_lists_return_top_k_with_ties_broken_by_lowest_index(spread):
    rng = np.random.default_rng(spread)
    for size in (1, 2, 5, 6, 200):
        vectors, weights = (
            rng.integers(-spread, spread + 1, (n, 5)).astype(float) for n in (size, 30)
        )
        for query, top_indices, scores in zip(
            weights, *SortedLists(vectors).top_k(weights, 5)
        ):
            assert sorted(top_indices) == sorted(
                np.argsort(-(vectors @ query), kind="stable")[:5]
            )
            assert (scores == vectors[top_indices] @ query).all()


def test_scan_stops_when_unseen_vectors_cannot_enter_top_k():
    vectors = np.random.default_rng(0).integers(2, 5, (1000, 4)).astype(float)
    vectors[[10, 20]] = [[100, 100, 100, 1], [90, 90, -1, 90]]
    sorted_lists = SortedLists(vectors)
    top_indices, scores = sorted_lists.top_k(np.ones((1, 4)), 2)
    assert (top_indices.tolist(), scores.tolist()) == ([[10, 20]], [[301, 269]])
    assert sorted_lists.deepest_stop <= 500


def test_score_threshold_from_earlier_shards_reduces_scan_depth():
    rng = np.random.default_rng(0)
    vectors, weights = (rng.normal(0, 8, (n, 16)).round() for n in (1000, 5))
    baseline = SortedLists(vectors)
    with_threshold = SortedLists(vectors)
    _, scores = baseline.top_k(weights, 10)
    with_threshold.top_k(weights, 10, floors=2 * scores.max(axis=1))
    assert with_threshold.deepest_stop < baseline.deepest_stop


@pytest.mark.parametrize("spread", [0, 1, 100])
def test_accumulator_matches_brute_force_across_uneven_shards(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (150, 4))
    accumulator = TopKAccumulator(np.arange(150), vectors, k=6)
    for shard in map(np.sort, np.split(rng.permutation(150), [1, 4, 50, 52, 100])):
        accumulator.meet(shard, vectors[shard])
    expected_ids = np.argsort(-(vectors @ vectors.T), axis=1, kind="stable")[:, :6]
    assert (
        accumulator.hits(exclude_own_id=False)["vec_id"].to_pylist()
        == expected_ids.ravel().tolist()
    )


def test_block_partitioning_and_downcasting_preserve_results(spark):
    rng = random.Random(0)
    boundary_values = [0, 1, 127, 128, -128, -129, 32767, 32768]
    vectors = {
        i: [rng.choice(boundary_values[: 1 + i % 8]) for _ in range(3)]
        for i in range(60)
    }
    df = make_vectors_df(spark, vectors.items())
    result_df = top_k_inner_products(
        df, df, 5, block_size=3, blocks_held=7, shards_streamed=4
    )
    assert_same_rows(result_df, brute_force(vectors, 5))


def test_nearest_vectors_match_reference_sql(spark, sample):
    expected = sample.sql(queries.result_sql("nearest_vectors"))
    assert_same_rows(queries.nearest_vectors(spark, sample.path), expected)


@pytest.mark.parametrize(("spread", "k"), [(2, 4), (10**4, 100), (10**9, 4)])
def test_handles_ragged_null_and_duplicate_vectors_across_blocks(spark, spread, k):
    rng = random.Random(spread)
    vectors = {
        i: [rng.randint(-spread, spread) for _ in range(rng.randrange(5))]
        for i in range(-5, 40)
    }
    vectors |= dict.fromkeys(range(40, 60), [1, 1, 1])
    invalid_rows = [
        (None, [1]),
        (70, None),
        (71, [1, None]),
        (40, [1, 1, 1]),
        (41, [0, 9]),
    ]
    df = make_vectors_df(spark, [*vectors.items(), *invalid_rows])
    assert_same_rows(
        top_k_inner_products(df, df, k, block_size=25), brute_force(vectors, k)
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [[0.999, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = frame(
        spark,
        [{"embedding": values} for values in embeddings],
        "embedding array<float>",
    )
    quantised = [row[0] for row in df.select(quantise(col("embedding"), 64)).collect()]
    assert quantised == [[63, -1], [], None, None, None, None]


def test_returns_empty_without_queries_or_candidates(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    for queries_df, candidates_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_inner_products(queries_df, candidates_df, 3).collect() == []
