"""Tests that streaming matches batch results regardless of batching, duplicates or crashes."""

import random
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from keyrelay import schemas
from keyrelay.jobs import streams
from keyrelay.jobs.catalog import result_sql
from keyrelay.operators.offsets import compute_slice_boundaries, with_slice
from keyrelay.plans.channels import channel_requests
from keyrelay.plans.command_log import compact
from keyrelay.plans.translation import ALARM_RULE
from keyrelay.schemas import COMMAND_COLUMNS
from keyrelay.sources.batches import LARGE_TABLE_SETTING
from keyrelay.sources.command_output import CommandOutput
from keyrelay.sources.storage import Folder
from keyrelay.sources.tables import read_table
from keyrelay.streaming.archive import RegistrationArchive
from keyrelay.streaming.channel_tables import (
    MonitorConfiguration,
    MonitoredChannels,
    timed_changes,
)
from keyrelay.streaming.command_rates import CommandRates
from keyrelay.streaming.flapping import EditBursts, edits
from keyrelay.streaming.live_counts import LiveCounts, located_records
from keyrelay.streaming.positions import OffsetTracker
from keyrelay.streaming.replay import SlicedLog
from keyrelay.streaming.runner import start_stream, stream_files
from keyrelay.streaming.state_store import StateStoreTranslator
from keyrelay.streaming.translator import Translator, TranslatorOptions
from keyrelay.streaming.unmonitored import UnmonitoredAlarms, requests_and_commands
from tests import models
from tests.support import (
    assert_same_rows,
    frame,
    make_log_df,
    make_record,
    settings,
    parse_log_shorthand,
    write_tables,
)

NUM_BATCHES = 4


class SimulatedCrash(Exception):
    pass


def make_uneven_batches(records: list[dict]) -> list[list[dict]]:
    """Split each partition at its own random boundaries, redelivering some earlier records."""
    rng = random.Random(5)
    partitions = defaultdict(list)
    for row in records:
        partitions[row.get("log_partition")].append(row)
    batches = [[] for _ in range(NUM_BATCHES)]
    for rows in partitions.values():
        boundaries = [
            0,
            *sorted(rng.choices(range(len(rows)), k=NUM_BATCHES - 1)),
            len(rows),
        ]
        for batch, start, end in zip(batches, boundaries, boundaries[1:]):
            batch += rows[start:end] + rng.sample(rows[:start], start // 4)
    return batches


def run_with_injected_crashes(monkeypatch, step, batches) -> None:
    """Inject a crash after every successful write, retrying each batch until it completes."""
    original_publish = Folder.publish_as

    def publish_and_crash(folder, target):
        original_publish(folder, target)
        raise SimulatedCrash

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "publish_as", publish_and_crash)
        for batch_id, batch_df in enumerate(batches):
            while True:
                try:
                    step.apply(batch_df, batch_id)
                    break
                except SimulatedCrash:
                    continue


@pytest.fixture
def logs(spark, awkward):
    """Yield the registration log as micro-batches, with every state table treated as large."""
    with settings(spark, {LARGE_TABLE_SETTING: "0"}):
        yield [
            make_log_df(spark, rows)
            for rows in make_uneven_batches(awkward.records("registrations"))
        ]


@pytest.fixture
def command_logs(spark, awkward):
    records = awkward.records("command_log")
    schema = schemas.TABLE_SCHEMAS["command_log"]
    with settings(spark, {LARGE_TABLE_SETTING: "0"}):
        yield [frame(spark, rows, schema) for rows in make_uneven_batches(records)]


def test_translator(spark, awkward, logs, tmp_path, monkeypatch):
    output = CommandOutput(spark, f"{tmp_path}/commands")
    run_with_injected_crashes(
        monkeypatch, Translator(spark, str(tmp_path), output.append), logs
    )
    expected = models.commands(awkward.records("registrations"))
    assert_same_rows(output.read().select(*COMMAND_COLUMNS), expected)


def test_state_store_translator_recovers_from_restarts_and_crash(
    spark, awkward, logs, tmp_path
):
    output = CommandOutput(spark, f"{tmp_path}/commands")

    def run_query(sink):
        translator = StateStoreTranslator(spark, f"{tmp_path}/state", sink)
        source_df = stream_files(
            spark, f"{tmp_path}/in,box", schemas.REGISTRATION_LOG_SCHEMA
        )
        stateful_df = translator.with_memory(source_df)
        start_stream(
            stateful_df, translator.apply, f"{tmp_path}/checkpoint", None
        ).awaitTermination()

    def crash(batch_id, commands_df):
        raise SimulatedCrash

    rocksdb_provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    with settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": rocksdb_provider}
    ):
        for batch_df in logs:
            batch_df.write.mode("append").parquet(f"{tmp_path}/in,box")
            if batch_df is logs[1]:
                with pytest.raises(StreamingQueryException):
                    run_query(crash)
            run_query(output.append)
    expected = models.commands(awkward.records("registrations"))
    assert_same_rows(output.read().select(*COMMAND_COLUMNS), expected)


def test_state_store_buckets_alarms_and_isolates_their_state(spark, tmp_path):
    alarm_ids, base_offset = range(10_000), 2**62 + 1
    change_batches = [
        [f"a{n}=x{n}" for n in alarm_ids],
        [f"a{n}=- a{n}=y{n} a{n}=- never{n}=-" for n in alarm_ids[::3]],
        [f"a{n}=-" for n in alarm_ids],
    ]
    logs = [
        parse_log_shorthand(" ".join(changes), 100_000 * index)
        for index, changes in enumerate(change_batches)
    ]
    logs = [
        [row | {"log_offset": base_offset + row["log_offset"]} for row in log]
        for log in logs
    ]
    output = CommandOutput(spark, f"{tmp_path}/commands")
    translator = StateStoreTranslator(spark, f"{tmp_path}/state", output.append)
    for log in logs:
        make_log_df(spark, log + logs[0][::7]).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        source_df = stream_files(
            spark, f"{tmp_path}/in", schemas.REGISTRATION_LOG_SCHEMA
        )
        stateful_df = translator.with_memory(source_df)
        query = start_stream(
            stateful_df, translator.apply, f"{tmp_path}/checkpoint", None
        )
        query.awaitTermination()
        assert (
            0 < query.lastProgress.stateOperators[0].numRowsUpdated < len(alarm_ids) / 4
        )
    expected = models.commands([row for log in logs for row in log])
    assert_same_rows(output.read().select(*COMMAND_COLUMNS), expected)


def test_archive_handles_out_of_order_batches(
    spark, awkward, logs, tmp_path, monkeypatch
):
    archive = RegistrationArchive(spark, str(tmp_path))
    run_with_injected_crashes(
        monkeypatch, archive, [logs[2], logs[0], logs[3], logs[1], logs[0]]
    )
    assert_same_rows(
        archive.log.read().drop("log_day", "batch"), awkward.records("registrations")
    )


def test_archive_reads_only_overlapping_batches(spark, tmp_path, monkeypatch):
    archive = RegistrationArchive(spark, str(tmp_path))
    log = parse_log_shorthand("a=x " * 9)
    read_calls = []
    original_read = archive.log.read
    monkeypatch.setattr(
        archive.log,
        "read",
        lambda batches: read_calls.append(batches) or original_read(batches),
    )
    for batch_id, rows in enumerate((log[:3], log[3:6], log[6:], log[4:5])):
        archive.apply(make_log_df(spark, rows), batch_id)
    assert read_calls == [[1]] and original_read().count() == 9


def test_stream_rejects_rule_with_unsupported_ordering():
    for overrides in ({"order": ("log_time", "log_offset")}, {"partition": ()}):
        with pytest.raises(ValueError, match="log_offset"):
            TranslatorOptions(rule=replace(ALARM_RULE, **overrides))


def test_monitored_channels(spark, awkward, logs, tmp_path, monkeypatch):
    channels = MonitoredChannels(spark, str(tmp_path))
    run_with_injected_crashes(monkeypatch, channels, map(timed_changes, logs))
    assert_same_rows(
        channels.table.read(), awkward.sql(result_sql("monitored_channels"))
    )


def test_monitor_configuration(spark, awkward, logs, tmp_path, monkeypatch):
    configuration = MonitorConfiguration(spark, str(tmp_path))
    configuration.initialise(compact(read_table(spark, awkward.path, "command_log")))
    run_with_injected_crashes(monkeypatch, configuration, map(timed_changes, logs))
    assert_same_rows(
        configuration.table.read(), awkward.sql(result_sql("merge_channel_table"))
    )


def test_live_counts(spark, awkward, logs, tmp_path, monkeypatch):
    counts = LiveCounts(spark, str(tmp_path))
    run_with_injected_crashes(monkeypatch, counts, map(located_records, logs))
    assert_same_rows(counts.table.read(), awkward.sql(result_sql("stream_live_counts")))


def test_command_rates(spark, awkward, command_logs, tmp_path, monkeypatch):
    rates = CommandRates(spark, str(tmp_path), timedelta(minutes=5))
    run_with_injected_crashes(monkeypatch, rates, command_logs)
    assert_same_rows(
        rates.table.read(), awkward.sql(result_sql("stream_command_rates"))
    )


def test_flapping_alarms(spark, awkward, logs, tmp_path, monkeypatch):
    bursts = EditBursts(spark, str(tmp_path), timedelta(minutes=10))
    run_with_injected_crashes(monkeypatch, bursts, map(edits, logs))
    assert_same_rows(
        bursts.flapping(), awkward.sql(result_sql("stream_flapping_alarms"))
    )


def test_unmonitored_alarms_as_either_stream_advances(
    spark, awkward, logs, command_logs, tmp_path, monkeypatch
):
    alarms = UnmonitoredAlarms(spark, str(tmp_path))
    requests = map(channel_requests, [*logs, logs[0].limit(0)])
    commands = [command_logs[0].limit(0), *command_logs]
    run_with_injected_crashes(
        monkeypatch, alarms, map(requests_and_commands, requests, commands)
    )
    assert_same_rows(
        alarms.table.read(), awkward.sql(result_sql("stream_unmonitored_alarms"))
    )


def test_two_replayed_logs_share_one_batch_per_slice(
    spark, awkward, tmp_path, monkeypatch
):
    original_releases = SlicedLog.releases
    original_apply = UnmonitoredAlarms.apply
    batch_ids = []

    def release_and_wait(log, save=True):
        for _ in original_releases(log, save):
            for query in spark.streams.active:
                query.processAllAvailable()
            yield

    def record_and_apply(step, batch_df, batch_id):
        batch_ids.append(batch_id)
        original_apply(step, batch_df, batch_id)

    monkeypatch.setattr(SlicedLog, "releases", release_and_wait)
    monkeypatch.setattr(UnmonitoredAlarms, "apply", record_and_apply)
    alarms_df = streams.stream_unmonitored_alarms(
        spark, awkward.path, str(tmp_path), batches=2
    )
    assert batch_ids == [0, 1]
    assert_same_rows(alarms_df, awkward.sql(result_sql("stream_unmonitored_alarms")))


def test_late_record_merges_two_bursts(spark, tmp_path):
    bursts = EditBursts(spark, str(tmp_path), timedelta(seconds=600))
    initial_records = [
        make_record(0, "a", None, second=0),
        make_record(1, "a", None, second=1200),
    ]
    bursts.apply(edits(make_log_df(spark, initial_records)), 0)
    assert bursts.table.read().count() == 2
    bursts.apply(edits(make_log_df(spark, [make_record(2, "a", {}, second=600)])), 1)
    assert [(row.upserts, row.tombstones) for row in bursts.table.read().collect()] == [
        (1, 2)
    ]


def test_query_that_fails_after_writing_resumes_without_duplicates(spark, tmp_path):
    log = parse_log_shorthand("a=x b=y a=z b=- c=- a=-")
    source = SlicedLog(
        make_log_df(spark, log),
        2,
        str(tmp_path),
        OffsetTracker(spark, f"{tmp_path}/read"),
    )
    releases = source.releases()
    output = CommandOutput(spark, f"{tmp_path}/commands")

    def run_query(sink):
        process_batch = Translator(spark, f"{tmp_path}/state", sink).apply
        start_stream(
            source.stream(), process_batch, f"{tmp_path}/checkpoint", None
        ).awaitTermination()

    def append_and_crash(batch_id, commands_df):
        output.append(batch_id, commands_df)
        raise SimulatedCrash

    next(releases)
    with pytest.raises(StreamingQueryException):
        run_query(append_and_crash)
    next(releases)
    run_query(output.append)
    run_query(output.append)
    assert output.batches() == [0, 1]
    assert_same_rows(output.read().select(*COMMAND_COLUMNS), models.commands(log))


def test_interrupted_job_resumes_with_appended_records(spark, tmp_path, monkeypatch):
    log = parse_log_shorthand("a=x b=y c=z a=- d=w c=-")
    output_dir = f"{tmp_path}/out"
    original_apply = MonitoredChannels.apply

    def apply_and_crash(step, changes_df, batch_id):
        original_apply(step, changes_df, batch_id)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MonitoredChannels, "apply", apply_and_crash)
        partial_input_dir = write_tables(tmp_path / "early", registrations=log[:4])
        streams.stream_channel_table(spark, partial_input_dir, output_dir, batches=2)
    full_input_dir = write_tables(tmp_path / "later", registrations=log)
    channels_df = streams.stream_channel_table(
        spark, full_input_dir, output_dir, batches=2
    )
    assert sorted(channels_df.select("channel", "alarm").collect()) == [
        ("w", "d"),
        ("y", "b"),
    ]


@pytest.mark.parametrize("state_store", [False, True])
def test_null_key_changes_are_quarantined_or_fail_in_strict_mode(
    spark, tmp_path, state_store
):
    input_dir = write_tables(
        tmp_path / "tables",
        registrations=[*parse_log_shorthand("a=x"), make_record(1, None, None)],
    )
    job = partial(
        streams.translate_stream, spark, input_dir, batches=1, state_store=state_store
    )
    assert job(f"{tmp_path}/out").count() == 1
    rejects = spark.read.parquet(f"{tmp_path}/out/state/rejects").collect()
    assert [(row.log_offset, row.reason) for row in rejects] == [(1, "null_key")]
    with pytest.raises(StreamingQueryException, match="null_key"):
        job(options=TranslatorOptions(strict=True))


def test_slice_assignment_is_exact_for_extreme_offsets(spark):
    offsets = [0, 1, 2**63 // 3, 2**63 // 3 + 1, 2**64 // 3, 2**64 // 3 + 1, 2**63 - 1]
    log_df = make_log_df(
        spark, [make_record(offset, "a", None, second=0) for offset in offsets]
    )
    slice_by_offset = dict(
        with_slice(log_df, compute_slice_boundaries(log_df, 3, {}))
        .select("log_offset", "slice")
        .collect()
    )
    assert slice_by_offset == {offset: 3 * offset // 2**63 for offset in offsets}
