"""Tests for joining a corpus with per-document decisions that are too large to broadcast."""

import pytest
from pyspark.sql.functions import lit

from keyrelay.llm.documents import identity, join_by_identity
from keyrelay.sources.storage import materialize
from tests.llm.corpora import make_documents_df


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_join_by_identity_matches_standard_join(spark, odd, as_if_large, how):
    docs = make_documents_df(spark, odd[:-1])
    selected = docs.where("doc_id IS NULL OR doc_id IN (1, 8)")
    decisions = materialize(
        selected.select(identity().alias("identity"), lit(7)).distinct()
    )
    expected = docs.join(decisions, identity() == decisions["identity"], how)
    actual = join_by_identity(docs, decisions, how)
    assert actual.dtypes == expected.dtypes
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))
