"""Tests for job outputs and the invariants that hold after they are applied."""

import getpass
import socket
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from keyrelay.jobs import (
    channels,
    command_log,
    recovery,
    registrations,
    rekeying,
    retention,
    steps,
    streams,
)
from keyrelay.jobs.catalog import all_jobs
from keyrelay.jobs.translation import command_sink, stamp_commands
from keyrelay.plans.registrations import get_live_registrations
from keyrelay.schemas import COMMAND_COLUMNS
from keyrelay.sources.tables import read_table
from tests import models
from tests.support import (
    START,
    assert_same_rows,
    collect_rows,
    parse_log_shorthand,
    to_command_shorthand,
    write_tables,
)


def append_to_log(log: list[dict], rows: list[dict], **overrides) -> list[dict]:
    """Return the log with ``rows`` appended at the next offsets, using its latest timestamp."""
    next_offset = max(r["log_offset"] for r in log) + 1
    latest_time = max(r["log_time"] for r in log)
    return log + [
        {**row, "log_offset": offset, "log_time": latest_time, **overrides}
        for offset, row in enumerate(rows, next_offset)
    ]


@pytest.mark.parametrize("job", sorted(all_jobs().keys() - {"translate_broker_topics"}))
def test_job_handles_empty_logs(spark, awkward, tmp_path, job):
    registry = awkward.rows("schema_versions")
    result_df = all_jobs()[job](spark, write_tables(tmp_path, schema_versions=registry))
    assert len(result_df.collect()) == (len(registry) if job == "schema_usage" else 0)


def test_repair_is_idempotent(spark, awkward, tmp_path):
    repairs = collect_rows(channels.repair_commands(spark, awkward.path))
    repaired_path = write_tables(
        tmp_path,
        registrations=awkward.rows("registrations"),
        command_log=append_to_log(awkward.rows("command_log"), repairs),
    )
    assert channels.repair_commands(spark, repaired_path).count() == 0


def test_sync_is_idempotent(spark, awkward, tmp_path):
    registrations.sync_definitions(spark, awkward.path, f"{tmp_path}/out")
    changes = collect_rows(spark.read.parquet(f"{tmp_path}/out/changes"))
    synced_path = write_tables(
        tmp_path / "tables",
        registrations=append_to_log(
            awkward.rows("registrations"), changes, log_partition=23
        ),
        alarm_definitions=awkward.rows("alarm_definitions"),
    )
    assert registrations.sync_definitions(spark, synced_path).count() == 0


def test_rollback_restores_previous_state(spark, awkward, tmp_path):
    commands = collect_rows(command_log.rollback_commands(spark, awkward.path))
    restored_path = write_tables(
        tmp_path, command_log=append_to_log(awkward.rows("command_log"), commands)
    )
    assert command_log.rollback_commands(spark, restored_path).count() == 0


def test_compaction_with_lag_preserves_record_contents_and_final_state(
    spark, awkward, tmp_path
):
    log = awkward.records("command_log")
    retention.compact_with_lag(
        spark, awkward.path, str(tmp_path), as_of=log[250]["log_time"]
    )
    retained = collect_rows(
        spark.read.parquet(f"{tmp_path}/command_log").drop("is_old")
    )
    assert 250 < len(retained) < len(log) and all(row in log for row in retained)
    assert_same_rows(
        retention.compact_changelog(
            spark, write_tables(tmp_path / "after", command_log=retained)
        ),
        retention.compact_changelog(spark, awkward.path),
    )


def test_expiry_removes_only_expired_alarms_and_preserves_live_alarms(
    spark, sample, tmp_path
):
    expired_df = retention.expire_deleted_alarms(spark, sample.path, str(tmp_path))
    expired_alarms = {row.alarm for row in expired_df.collect()}
    remaining_df = spark.read.parquet(f"{tmp_path}/registrations")
    log = sample.records("registrations")
    assert_same_rows(
        remaining_df, [row for row in log if row["alarm"] not in expired_alarms]
    )
    live_before_df = get_live_registrations(
        read_table(spark, sample.path, "registrations")
    )
    assert_same_rows(get_live_registrations(remaining_df), live_before_df)


def test_new_backup_resolves_tombstones_in_next_log(spark, tmp_path):
    first_path = write_tables(
        tmp_path / "first",
        state_backup=parse_log_shorthand("old=w moved=x"),
        registrations=parse_log_shorthand("moved=y new=z new=- other=*"),
    )
    recovery.restore_and_translate(spark, first_path, f"{tmp_path}/out")
    backup = collect_rows(spark.read.parquet(f"{tmp_path}/out/state_backup"))
    assert len({row["log_offset"] for row in backup}) == 3

    tombstones = parse_log_shorthand("old=- moved=- new=- other=-")
    second_path = write_tables(
        tmp_path / "second", state_backup=backup, registrations=tombstones
    )
    assert (
        to_command_shorthand(recovery.restore_and_translate(spark, second_path))
        == "w=- y=- z=-"
    )


def test_resume_from_new_commits_emits_no_commands(spark, awkward, tmp_path):
    assert recovery.resume_from_commits(spark, awkward.path, str(tmp_path)).count() > 0
    assert (
        recovery.resume_from_commits(spark, awkward.path, after=str(tmp_path)).count()
        == 0
    )


def test_channel_table_is_overwritten(spark, tmp_path):
    for name, log, expected_channel in (
        ("first", "a=x", "x"),
        ("second", "a=x a=- b=y", "y"),
    ):
        input_path = write_tables(
            tmp_path / name, registrations=parse_log_shorthand(log)
        )
        channels_df = channels.monitored_channels(spark, input_path, f"{tmp_path}/out")
        assert [row.channel for row in channels_df.collect()] == [expected_channel]


def test_sink_preserves_per_key_order_and_is_idempotent(spark, awkward, tmp_path):
    first_run_rows = collect_rows(command_sink(spark, awkward.path, str(tmp_path)))
    assert_same_rows(command_sink(spark, awkward.path, str(tmp_path)), first_run_rows)

    files = sorted(tmp_path.glob("commands/batch=*/*.parquet"))
    stored_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    stored_rows.sort(key=lambda row: row["command_key"])
    first_run_rows.sort(key=lambda row: (row["command_key"], row["key_position"]))
    assert list(map(models.position, stored_rows)) == list(
        map(models.position, first_run_rows)
    )


def test_sink_resumes_from_offsets_after_log_grows(spark, tmp_path):
    log = parse_log_shorthand("a=x b=y c=z a=- d=w c=-") + parse_log_shorthand(
        "e=x", partition=1
    )
    output_path = f"{tmp_path}/out"
    command_sink(
        spark,
        write_tables(tmp_path / "early", registrations=log[:3]),
        output_path,
        batches=5,
    )
    full_log_path = write_tables(tmp_path / "later", registrations=log)
    for batches in (3, 6):
        commands_df = command_sink(spark, full_log_path, output_path, batches=batches)
        assert_same_rows(commands_df.select(*COMMAND_COLUMNS), models.commands(log))
    stops_df = (
        commands_df.where("command_value IS NULL")
        .orderBy("log_offset")
        .select("key_position")
    )
    assert stops_df.collect() == [(2,), (2,)]
    assert Counter(row.key_position for row in commands_df.collect()) == {
        1: 4,
        2: 2,
        3: 1,
    }


def test_merge_resumes_from_offsets_after_log_grows(spark, tmp_path):
    log = parse_log_shorthand("a=x b=y c=z a=- d=w c=-")
    output_path = f"{tmp_path}/out"
    for name, rows, batches in (
        ("early", log[:3], 2),
        ("later", log, 2),
        ("same", log, 6),
    ):
        input_path = write_tables(tmp_path / name, registrations=rows)
        channels_df = streams.merge_channel_table(
            spark, input_path, output_path, batches=batches
        )
    assert sorted(row.command_key[-3] for row in channels_df.collect()) == ["w", "y"]


def test_run_numbers_are_stable_across_stream_restarts(spark, tmp_path):
    log = parse_log_shorthand("a=x b=y c=z a=- d=w c=-")
    output_path = f"{tmp_path}/out"
    for name, rows in (("early", log[:4]), ("later", log), ("same", log)):
        input_path = write_tables(tmp_path / name, registrations=rows)
        commands_df = streams.resume_stream(spark, input_path, output_path, runs=2)
    assert_same_rows(commands_df.select(*COMMAND_COLUMNS), models.commands(log))
    assert [row.run_no for row in commands_df.orderBy("log_offset").collect()] == [
        1,
        1,
        2,
        2,
        3,
        4,
    ]


def test_takeover_bootstraps_once_then_resumes_from_own_state(spark, tmp_path):
    log = parse_log_shorthand("a=x b=y a=- old=- c=z c=- b=- old=-")
    for name, rows, next_offset in (("early", log[:4], 2), ("later", log, 0)):
        commit = {"commit_offset": 0, "group_name": "translator", "log_partition": 0}
        input_path = write_tables(
            tmp_path / name,
            registrations=rows,
            state_backup=parse_log_shorthand(f"old={name} a=stale", first_offset=50),
            consumer_commits=[{**commit, "next_offset": next_offset}],
        )
        commands_df = streams.take_over_stream(
            spark, input_path, f"{tmp_path}/out", batches=1
        )
    actual = [
        (row.command_key.split('"')[-2], row.learned_from)
        for row in sorted(commands_df.collect())
    ]
    assert actual == [
        *[("x", "log"), ("early", "backup")],
        *[("z", None), ("z", "stream"), ("y", "log"), ("early", "backup")],
    ]


def test_provenance_and_timestamps_default_to_current_run(spark, tmp_path):
    input_path = write_tables(tmp_path, registrations=parse_log_shorthand("a=x"))
    now = datetime.now(timezone.utc)
    identity = {
        "user": getpass.getuser(),
        "producer": "keyrelay",
        "host": socket.gethostname(),
    }
    [command_row], [timestamp_row] = (
        collect_rows(job(spark, input_path))
        for job in (stamp_commands, steps.stamp_processing_time)
    )
    assert command_row["header_text"] == ";".join(map("=".join, identity.items()))
    assert all(
        abs(row["stamped_at"] - now) < timedelta(minutes=10)
        for row in (command_row, timestamp_row)
    )
    headers_df = steps.provenance_headers(spark, input_path).select(
        "header_name", "header_value"
    )
    assert dict(headers_df.collect()) == identity


def test_migrated_log_has_unique_offsets_per_partition(spark, awkward, tmp_path):
    rekeying.migrate_metadata_log(spark, awkward.path, str(tmp_path))
    log = collect_rows(
        spark.read.parquet(f"{tmp_path}/registrations").orderBy(
            "log_partition", "log_offset"
        )
    )
    source_positions = [(row["log_partition"], row["source_offset"]) for row in log]
    assert source_positions == sorted(source_positions) and len(
        set(source_positions)
    ) < len(log)
    assert len({(row["log_partition"], row["log_offset"]) for row in log}) == len(log)


def test_writes_one_partition_directory_per_route(spark, awkward, tmp_path):
    routed_df = rekeying.route_by_source_kind(spark, awkward.path, str(tmp_path))
    partition_dirs = tmp_path.glob("routes/folder=*")
    routes = [
        sorted(set(pq.read_table(path)["route"].to_pylist())) for path in partition_dirs
    ]
    assert sorted(routes) == sorted(
        [route] for route in {row.route for row in routed_df.collect()}
    )


def test_archive_rerun_ingests_only_new_files(spark, tmp_path):
    log = parse_log_shorthand("a=x b=y a=- c=z")
    for index, rows in enumerate((log[2:], log[:3], log)):
        part_path = write_tables(tmp_path / f"part{index}", registrations=rows)
        writer = read_table(spark, part_path, "registrations").write.mode("append")
        writer.parquet(f"{tmp_path}/tables/registrations.parquet")
        archive_df = streams.changelog_stream(
            spark, f"{tmp_path}/tables", f"{tmp_path}/out"
        )
    assert sorted(archive_df.select("log_offset", "log_day").collect()) == [
        (offset, START.date()) for offset in range(4)
    ]
