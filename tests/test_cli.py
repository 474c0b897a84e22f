"""Tests for the command-line interface."""

from datetime import datetime, timedelta, timezone

import pytest

from keyrelay.cli import parse_keyword_arguments, main
from keyrelay.functions.commands import CommandFormat
from keyrelay.jobs.catalog import all_jobs
from tests.support import parse_log_shorthand, write_tables

JOBS = all_jobs()


def test_list_prints_every_job_name_and_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(JOBS)
    assert all(line.strip() for line in lines[1::2])


def test_run_writes_job_outputs_or_report(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables", registrations=parse_log_shorthand("a=x")
    )
    path_args = ["--tables", tables_dir, "--output", str(tmp_path)]
    main(["run", "translate_changelog", *path_args, "--set", "command_format.topic=t"])
    main(["run", "classify_records", *path_args])
    command = spark.read.parquet(f"{tmp_path}/commands").first()
    assert command.command_key == '{"topic":"t","channel":"x"}'
    assert (
        spark.read.parquet(f"{tmp_path}/classify_records").first().record_class
        == "match"
    )


def test_casts_settings_to_declared_types():
    time_settings = [("lag", "90"), ("as_of", "2025-01-02")]
    assert parse_keyword_arguments(JOBS["compact_with_lag"], time_settings) == {
        "lag": timedelta(seconds=90),
        "as_of": datetime(2025, 1, 2, tzinfo=timezone.utc),
    }
    raw_settings = {
        "strict": "false",
        "command_format.mask": "v",
        "command_format.escape": "false",
        "provenance.host": "none",
        "rule.order": "a,b",
    }
    kwargs = parse_keyword_arguments(
        JOBS["translate_changelog"], list(raw_settings.items())
    )
    assert kwargs["strict"] is False and kwargs["provenance"].host is None
    assert kwargs["command_format"] == CommandFormat(mask="v", escape=False)
    assert (kwargs["rule"].key, kwargs["rule"].order) == ("alarm", ("a", "b"))


@pytest.mark.parametrize("name", ["nothing", "strict", "rule", "rule.nothing"])
def test_rejects_invalid_settings(name):
    with pytest.raises(SystemExit, match=name):
        parse_keyword_arguments(JOBS["translate_changelog"], [(name, "maybe")])
