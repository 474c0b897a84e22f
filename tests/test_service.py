"""Tests for service startup, shutdown and restart, and for the broker and registry adapters."""

import dataclasses
import json
import shutil
import threading

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from keyrelay import cli, schemas
from keyrelay.jobs.broker import translate_broker_topics
from keyrelay.plans.translation import to_command_records, translate
from keyrelay.schemas import COMMAND_COLUMNS
from keyrelay.sources.command_output import CommandOutput
from keyrelay.sources.kafka import as_producer_records, as_raw_log
from keyrelay.sources.registry import RegistrySubject
from keyrelay.sources.wire_records import WriterSchema
from keyrelay.streaming.runner import stream_files
from keyrelay.streaming.service import (
    NotReadyError,
    ServiceSettings,
    read_halted_partitions,
    start_service,
)
from keyrelay.streaming.translator import TranslatorOptions
from tests import avro_model, models
from tests.awkward_tables import SCHEMAS
from tests.support import (
    START,
    arrow_table,
    assert_same_rows,
    frame,
    make_log_df,
    collect_rows,
    parse_log_shorthand,
)

SCHEMA = SCHEMAS[7]


class ServiceHarness:
    """Manages the input, schema, output and state directories of a service under test."""

    def __init__(self, spark, root):
        self._spark, self._root = spark, root
        directories = (
            str(root / name) for name in ("input", "schemas", "output", "state")
        )
        self.settings = ServiceSettings(*directories, create_output=True, interval=None)

    def register(self, schema_id: int, subject: str = "alarms-value") -> None:
        row = {"schema_id": schema_id, "subject": subject, "schema_version": schema_id}
        row["schema_text"] = json.dumps(SCHEMA)
        self._add(
            "schemas", arrow_table([row], schemas.TABLE_SCHEMAS["schema_versions"])
        )

    def produce(self, records: list[dict], schema_id: int = 1) -> None:
        def encode_record(row: dict) -> dict:
            value = row["registration"]
            value = value and avro_model.add_wire_header(
                schema_id, avro_model.write(SCHEMA, value)
            )
            return {
                **row,
                "raw_key": row["alarm"] and row["alarm"].encode(),
                "raw_value": value,
            }

        self._add(
            "input",
            arrow_table(list(map(encode_record, records)), schemas.RAW_LOG_SCHEMA),
        )

    def start(self, options=None, **overrides):
        return start_service(
            self._spark, dataclasses.replace(self.settings, **overrides), options
        )

    def commands(self):
        return (
            CommandOutput(self._spark, self.settings.output)
            .read()
            .select(*COMMAND_COLUMNS)
        )

    def _add(self, name: str, table) -> None:
        directory = self._root / name
        directory.mkdir(exist_ok=True)
        pq.write_table(table, self._root / "next.parquet")
        (self._root / "next.parquet").rename(
            directory / f"{len(list(directory.iterdir()))}.parquet"
        )


@pytest.fixture
def plant(spark, tmp_path):
    return ServiceHarness(spark, tmp_path)


def test_service_requires_input_schemas_and_output_to_start(plant):
    with pytest.raises(NotReadyError, match="the input"):
        plant.start()
    plant.produce(parse_log_shorthand("a=x"))
    with pytest.raises(NotReadyError, match="the schema table"):
        plant.start()
    plant.register(9, subject="other")
    with pytest.raises(NotReadyError, match="no schemas"):
        plant.start()
    plant.register(1)
    with pytest.raises(NotReadyError, match="the output"):
        plant.start(create_output=False)


def test_deletes_resolve_after_restart_and_schema_change(plant):
    log = parse_log_shorthand("a=x a=- b=y")
    plant.register(1)
    plant.produce(log[:1])
    plant.start().awaitTermination()

    query = plant.start(interval="0 seconds")
    plant.register(2)
    plant.produce(log[1:], schema_id=2)
    query.processAllAvailable()
    query.stop()
    assert_same_rows(plant.commands(), models.commands(log))


def test_reprocessing_requires_new_state_and_appends_to_existing_output(
    plant, tmp_path
):
    log = parse_log_shorthand("a=x b=y")
    plant.register(1)
    plant.produce(log[:1])
    plant.start().awaitTermination()

    partial_copy = tmp_path / "partial"
    shutil.copytree(
        plant.settings.state, partial_copy, ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(ValueError, match="lost its checkpoint"):
        plant.start(state=str(partial_copy))

    plant.produce(log[1:])
    plant.start(state=f"{tmp_path}/new").awaitTermination()
    assert_same_rows(plant.commands(), models.commands(log[:1]) + models.commands(log))


def test_halt_persists_across_restarts_without_affecting_other_partitions(
    spark, plant, caplog
):
    halted_log = parse_log_shorthand("a=x b=y a=-")
    healthy_log = parse_log_shorthand("c=z c=* c=-", partition=1)
    healthy_log[1]["alarm"] = None
    plant.register(1)
    plant.produce(halted_log[:1] + healthy_log[:2])
    plant.produce(halted_log[1:2], schema_id=99)
    plant.start().awaitTermination()
    plant.produce(halted_log[2:] + healthy_log[2:])
    plant.start().awaitTermination()

    assert_same_rows(plant.commands(), models.commands(halted_log[:1] + healthy_log))
    assert read_halted_partitions(spark, plant.settings.state).collect() == [
        (0, 1, "unknown_schema")
    ]
    assert caplog.text.count("partition 0 halted at offset 1: unknown_schema") == 1


def test_state_store_service_halts_partition_and_requires_restart_on_schema_change(
    spark, plant
):
    healthy_log = parse_log_shorthand("a=x b=y a=-")
    halted_log = parse_log_shorthand("c=z d=w c=-", partition=1)
    plant.register(1)
    plant.produce(healthy_log[:1] + halted_log[:1])
    plant.produce(halted_log[1:2], schema_id=99)
    query = plant.start(state_store=True, interval="0 seconds")
    query.processAllAvailable()
    plant.register(2)
    plant.produce(healthy_log[1:] + halted_log[2:], schema_id=2)
    with pytest.raises(StreamingQueryException, match="schemas have changed"):
        query.awaitTermination()

    plant.start(state_store=True).awaitTermination()
    assert_same_rows(plant.commands(), models.commands(healthy_log + halted_log[:1]))
    assert read_halted_partitions(spark, plant.settings.state).collect() == [
        (1, 1, "unknown_schema")
    ]


def test_strict_service_fails_then_resumes_once_schema_is_registered(plant):
    log = parse_log_shorthand("a=x")
    strict_options = TranslatorOptions(strict=True)
    plant.register(1)
    plant.produce(log, schema_id=2)
    with pytest.raises(StreamingQueryException, match="unknown_schema"):
        plant.start(strict_options).awaitTermination()
    plant.register(2)
    plant.start(strict_options).awaitTermination()
    assert_same_rows(plant.commands(), models.commands(log))


def test_cli_serve_runs_service(plant):
    plant.register(1)
    plant.produce(parse_log_shorthand("a=x"))
    names = ("input", "schemas", "output", "state")
    path_args = [f"--{name}={getattr(plant.settings, name)}" for name in names]
    cli.main(
        [
            "serve",
            *path_args,
            "--create-output",
            "--once",
            "--set",
            "command_format.mask=v",
        ]
    )
    assert plant.commands().first().command_value == '{"mask":"v","outkey":"a"}'


def test_serve_exits_on_stop_event_while_waiting_or_running(spark, plant):
    stop_event = threading.Event()
    stop_event.set()
    long_running_settings = dataclasses.replace(plant.settings, interval="1 second")
    cli.serve(spark, long_running_settings, TranslatorOptions(), stop_event, wait=True)

    log = parse_log_shorthand("a=x a=-")
    plant.register(1)
    plant.produce(log)
    cli.serve(spark, long_running_settings, TranslatorOptions(), stop_event, wait=True)
    assert not spark.streams.active
    plant.start().awaitTermination()
    assert_same_rows(plant.commands(), models.commands(log))


def test_broker_job_creates_output_topic_and_sends_only_new_commands(
    spark, plant, tmp_path, monkeypatch
):
    topics = {"alarms": []}

    class FakeKafkaLogs:
        """Fake broker that serves the harness's input directory as the alarms topic."""

        def __init__(self, *connection_args):
            self.exists = topics.__contains__

        def create(self, topic):
            topics.setdefault(topic, [])

        def stream(self, topic):
            return stream_files(spark, plant.settings.input, schemas.RAW_LOG_SCHEMA)

        def sink(self, topic):
            return lambda _, commands_df: topics[topic].extend(
                as_producer_records(commands_df).collect()
            )

        def read(self, topic):
            messages = enumerate(topics[topic])
            raw_records = [
                {"log_offset": offset, "raw_key": row.key, "raw_value": row.value}
                for offset, row in messages
            ]
            return frame(spark, raw_records, schemas.RAW_LOG_SCHEMA)

    monkeypatch.setattr("keyrelay.streaming.service.KafkaLogs", FakeKafkaLogs)
    monkeypatch.setattr("keyrelay.jobs.broker.KafkaLogs", FakeKafkaLogs)
    versions = [WriterSchema(1, 1, json.dumps(SCHEMA))]
    monkeypatch.setattr(RegistrySubject, "versions", lambda subject: versions)
    broker_options = {
        "servers": "a.invalid",
        "registry": "http://b.invalid",
        "create_output": True,
    }
    for change in parse_log_shorthand("a=x a=-"):
        plant.produce([change])
        topic_df = translate_broker_topics(
            spark, "unused", str(tmp_path), **broker_options
        )
    values = [row.command_value for row in topic_df.orderBy("topic_offset").collect()]
    assert values == ['{"mask":"a","outkey":"a"}', None]


def test_converts_kafka_rows_to_raw_records(spark):
    kafka_row = {
        "key": b"k",
        "value": None,
        "partition": 3,
        "offset": 9,
        "timestamp": START,
    }
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint,"
        f" timestamp timestamp, headers {schemas.HEADERS_TYPE}"
    )
    raw_df = as_raw_log(frame(spark, [kafka_row], kafka_schema))
    expected = {"log_partition": 3, "log_offset": 9, "log_time": START, "raw_key": b"k"}
    assert_same_rows(raw_df, frame(spark, [expected], schemas.RAW_LOG_SCHEMA))


def test_producer_records_preserve_tombstones_and_per_key_order(spark):
    commands_df = to_command_records(
        translate(make_log_df(spark, parse_log_shorthand("a=x b=x a=- c=x b=- d=y")))
    )
    producer_records = collect_rows(as_producer_records(commands_df))
    assert list(producer_records[0]) == ["key", "value", "headers"]
    values = [row["value"] for row in producer_records if '"x"' in row["key"]]
    assert [value and json.loads(value)["outkey"] for value in values] == [
        "a",
        "b",
        None,
        "c",
        None,
    ]


def test_registry_caches_versions_and_fetches_new_ones():
    # Fake the schema registry with a dictionary of responses.
    base_url = "http://registry.invalid/subjects/a%2Fb/versions"
    responses = {
        f"{base_url}?deleted=true": [1],
        f"{base_url}/1?deleted=true": {"id": 11, "schema": "one"},
    }
    subject = RegistrySubject("http://registry.invalid/", "a/b", get_json=responses.pop)
    assert subject.versions() == [WriterSchema(1, 11, "one")]
    responses[f"{base_url}?deleted=true"] = [1, 2]
    responses[f"{base_url}/2?deleted=true"] = {"id": 5, "schema": "two"}
    assert subject.versions() == [WriterSchema(1, 11, "one"), WriterSchema(2, 5, "two")]
