"""Check that every job with a reference SQL query returns exactly that query's result."""

from importlib import resources

import pytest

from keyrelay.jobs import fixed_stamps
from keyrelay.jobs.catalog import all_jobs, result_sql
from tests.support import assert_same_rows

_FILES = (resources.files("keyrelay.jobs") / "sql").iterdir()
SQL_BY_JOB = {
    **{file.stem: file.stem for file in _FILES if not file.name.startswith("_")},
    "translate_stream": "translate_changelog",
    "translate_with_state_store": "translate_changelog",
    "stream_channel_table": "monitored_channels",
}


@pytest.mark.parametrize("job", sorted(SQL_BY_JOB))
def test_job_matches_reference_sql(spark, dataset, job):
    expected = dataset.sql(result_sql(SQL_BY_JOB[job]))
    assert expected
    run_job = getattr(fixed_stamps, job, all_jobs()[job])
    assert_same_rows(run_job(spark, dataset.path), expected)
