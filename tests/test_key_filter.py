"""Tests for the bitmap filter that prunes rows with non-matching keys before a shuffle."""

import pytest

from keyrelay.operators.key_filter import hash_bucket, split_by_bucket


@pytest.mark.parametrize("wanted", [0, 500])
def test_split_by_bucket_preserves_rows_and_has_no_false_negatives(spark, wanted):
    df = spark.range(5000).selectExpr(
        "id", "'x' AS key_slot", "'x' AS _word", "'x' AS _bits"
    )
    splits = split_by_bucket(
        df, hash_bucket(["id"]), spark.range(wanted).select(hash_bucket(["id"]))
    )
    matched_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(matched_ids + unmatched_ids) == list(range(5000))
    assert set(range(wanted)) <= set(matched_ids) and len(matched_ids) < wanted + 5
