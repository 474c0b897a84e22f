"""Tests for exact deduplication against plain Python and SQL reference implementations."""

import hashlib
import math
import re
from collections import defaultdict
from itertools import count
from unittest.mock import patch

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, pmod, sha2, struct

from keyrelay.llm import exact_dedup, golomb, queries
from keyrelay.llm.documents import origin
from keyrelay.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_candidate_row_keys,
)
from tests.llm.corpora import Corpus, make_documents_df, nulls_last
from tests.support import assert_same_rows


def brute_force(corpus: Corpus) -> list[dict]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        corpus, key=lambda row: (-len(row[1] or ""), nulls_last(row[0]))
    ):
        groups[re.sub(r"[\x20\x09-\x0d]", "", text or "")].append(doc_id)
    return [
        {
            "doc_id": doc_id,
            "keep_id": members[0],
            "group_size": len(members),
            "kept": rank == 0,
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for text, members in groups.items()
        for rank, doc_id in enumerate(members)
    ]


@given(st.lists(st.integers(0, 2**60) | st.integers(0, 20)))
def test_golomb_codes_round_trip(values):
    encoded = golomb.encode(np.array(sorted(values), np.int64))
    assert golomb.decode(encoded).tolist() == sorted(values)


def test_golomb_encoded_size_is_close_to_entropy():
    hashes = np.sort(np.random.default_rng(0).integers(2**27, size=100_000))
    assert (
        8 * len(golomb.encode(hashes)) / len(hashes)
        < math.log2(2**27 / len(hashes)) + 1.6
    )


def test_candidates_include_all_duplicates_with_few_false_positives(spark):
    text = least("id", lit(20_000)).cast("string")
    digests_df = spark.range(0, 30_000, 1, 5).select(
        struct(col("id").alias("row_key")).alias("identity"),
        sha2(text, 256).alias("text_sha256"),
    )
    candidates = {
        row.suspect
        for row in find_candidate_row_keys(digests_df, 0.001, 1000).collect()
    }
    assert candidates >= set(range(20_000, 30_000)) and len(candidates) < 10_060


def test_sample_corpus_matches_reference_sql(spark, sample):
    expected = sample.sql(queries.result_sql("exact_duplicates"))
    assert not all(row["kept"] for row in expected)
    assert_same_rows(queries.exact_duplicates(spark, sample.path), expected)


def test_handles_edge_case_rows_and_skewed_group(spark, odd, as_if_large):
    corpus = (
        odd + [(100 + n, "hot" + " " * (n % 3)) for n in range(60)] + [(99, "hot ")]
    )
    result_df = find_exact_duplicates(make_documents_df(spark, corpus))
    assert_same_rows(result_df.drop("identity"), brute_force(corpus))


def test_fetches_candidates_in_one_pass_per_file_group(
    spark, odd, as_if_large, tmp_path
):
    corpus = (
        odd[:-1]
        + [(100 + n, f"text {n % 20}") for n in range(30)]
        + [(99, "again")] * 12
    )
    docs_df = make_documents_df(spark, corpus, partitions=9)
    docs_df.selectExpr("*", "1 AS _metadata", "1 AS origin").write.parquet(
        f"{tmp_path}/docs"
    )
    with patch.object(
        exact_dedup, "with_key_in", wraps=exact_dedup.with_key_in
    ) as key_filter_spy:
        result_df = find_exact_duplicates(
            spark.read.parquet(f"{tmp_path}/docs"), suspects_per_pass=20
        )
    assert key_filter_spy.call_count == 2
    assert_same_rows(result_df.drop("identity"), brute_force(corpus))


def test_keeps_all_candidates_when_origin_is_nondeterministic(spark, monkeypatch):
    corpus = [(n, f"text {n % 3}") for n in range(6)]
    origins = count()
    monkeypatch.setattr(exact_dedup, "origin", lambda _: lit(next(origins)))
    result_df = find_exact_duplicates(
        make_documents_df(spark, corpus), suspects_per_pass=3
    )
    assert_same_rows(result_df.drop("identity"), brute_force(corpus))


def test_origin_filter_prunes_files(spark, tmp_path):
    spark.range(0, 300, 1, 30).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    filtered_df = df.where(pmod(origin(df), lit(2)) == 0)
    row_count = len(filtered_df.collect())
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.longMetric("numOutputRows").value() == row_count < 300


def test_origin_is_defined_after_union_join_and_deduplication(spark, sample):
    docs_df = queries.read_documents(spark, sample.path)
    joined_df = docs_df.join(docs_df.select("doc_id"), "doc_id")
    for df in (
        docs_df.union(docs_df),
        joined_df,
        docs_df.distinct(),
        docs_df.dropDuplicates(["lang"]),
    ):
        bucket_dfs = (
            df.where(pmod(origin(df), lit(2)) == bucket) for bucket in range(2)
        )
        assert sum(bucket_df.count() for bucket_df in bucket_dfs) == df.count()
        assert df.select(origin(df)).count() == df.count()


def test_resolves_fingerprint_collisions_by_comparing_bytes(spark):
    corpus = [(n, f"text {n % 150}") for n in range(200)]
    result_df = find_exact_duplicates(
        make_documents_df(spark, corpus), false_suspect_rate=50
    )
    assert_same_rows(result_df.drop("identity"), brute_force(corpus))


def test_drop_exact_duplicates_keeps_one_row_per_group(spark, as_if_large):
    corpus = [
        (1, "a"),
        (2, "a "),
        (2, "a "),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    expected = [(2, "a "), (2, "b"), (None, "c"), (3, None)]
    assert_same_rows(
        drop_exact_duplicates(make_documents_df(spark, corpus)),
        make_documents_df(spark, expected),
    )


def test_empty_corpus(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
