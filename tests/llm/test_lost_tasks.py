"""Tests that jobs return the same rows when tasks fail and are retried."""

import pytest
from pyspark import TaskContext

from keyrelay.llm import queries
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def lose_first_attempts(spark, monkeypatch, tmp_path):
    """Return a function that makes every mapInArrow task fail on its first attempt.

    Tasks fail after completing all their work and side effects. The function returns the path
    of a marker file that is created when a task fails.
    """
    dataframe_class = type(spark.range(0))
    failure_marker = tmp_path / "lost"
    original_map_in_arrow = dataframe_class.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise OSError("a failure made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    def inject_failures():
        monkeypatch.setattr(dataframe_class, "mapInArrow", flaky_map_in_arrow)
        return failure_marker

    return inject_failures


@pytest.mark.parametrize(
    "job",
    [
        queries.encoded_texts,
        queries.exact_duplicates,
        queries.license_notices,
        queries.near_duplicates,
        queries.nearest_vectors,
        queries.packed_pieces,
        queries.predicted_languages,
        queries.stored_tokens,
    ],
)
def test_task_retries_do_not_change_results(spark, sample, lose_first_attempts, job):
    expected = collect_rows(job(spark, sample.path))
    failure_marker = lose_first_attempts()
    assert_same_rows(job(spark, sample.path), expected)
    assert failure_marker.exists()
