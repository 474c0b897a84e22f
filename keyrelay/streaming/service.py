"""End-to-end service that translates wire-format Avro registrations into monitor commands."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyrelay import schemas
from keyrelay.plans.halting import (
    filter_before_halts,
    validate_records,
    select_valid_changes,
)
from keyrelay.plans.translation import translate_from_state
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.command_output import CommandOutput, CommandSink
from keyrelay.sources.kafka import KafkaLogs
from keyrelay.sources.registry import RegistrySubject
from keyrelay.sources.storage import Folder
from keyrelay.sources.wire_records import (
    REGISTRATION_SUBJECT,
    WriterSchema,
    decode_wire,
    load_writer_schemas,
)
from keyrelay.streaming.halts import HaltedPartitions
from keyrelay.streaming.runner import cached, start_stream, stream_files
from keyrelay.streaming.state_store import records_and_state, with_previous_state
from keyrelay.streaming.translator import Translator, TranslatorOptions

SchemaLoader = Callable[[], list[WriterSchema]]


class NotReadyError(RuntimeError):
    """The service's input, schemas or output do not exist yet."""


@dataclass(frozen=True)
class ServiceSettings:
    """Source, sink and state configuration for the service.

    ``input`` and ``output`` are directories, or topics if ``servers`` names a Kafka cluster.
    ``schemas`` is the path of a registry table or a schema registry URL. ``state`` is a shared
    directory for the checkpoint, channel state and halted partitions. With ``interval=None`` the
    service stops after processing the available input. ``max_files`` limits the files per batch
    from a directory; use it only if reading files one by one, oldest first, preserves offset order
    within each partition. With ``state_store``, channel state is kept in Spark's state store; this
    setting must not change for an existing state directory.
    """

    input: str
    schemas: str
    output: str
    state: str
    create_output: bool = False
    subject: str = REGISTRATION_SUBJECT
    interval: str | None = "10 seconds"
    servers: str | None = None
    client_settings: Mapping[str, str] = field(default_factory=dict)
    output_partitions: int = 1
    max_files: int | None = None
    state_store: bool = False


class FolderLogs:
    """Logs stored as Parquet directories. Unlike with Kafka, commands are written exactly once."""

    def __init__(
        self, spark: SparkSession, state_dir: str, max_files: int | None = None
    ):
        self._spark = spark
        self._state_dir = state_dir
        self._max_files = max_files

    def exists(self, path: str) -> bool:
        return Folder(self._spark, path).exists()

    def create(self, path: str) -> None:
        Folder(self._spark, path).create()

    def stream(self, path: str) -> DataFrame:
        return stream_files(self._spark, path, schemas.RAW_LOG_SCHEMA, self._max_files)

    def sink(self, path: str) -> CommandSink:
        return CommandOutput(self._spark, path).sink(self._state_dir)


def start_service(
    spark: SparkSession,
    settings: ServiceSettings,
    options: TranslatorOptions | None = None,
) -> StreamingQuery:
    """Start the service, or resume it from its saved state. Stop it with ``stop_after_batch``."""
    state_contents = Folder(spark, settings.state).names()
    if {"channels", "halts"} & set(
        state_contents
    ) and "checkpoint" not in state_contents:
        raise ValueError(
            f"{settings.state} has lost its checkpoint; start over in a new folder"
        )

    logs = FolderLogs(spark, settings.state, settings.max_files)
    if settings.servers:
        logs = KafkaLogs(
            spark,
            settings.servers,
            settings.client_settings,
            settings.output_partitions,
        )
    _require(logs.exists(settings.input), f"the input {settings.input} does not exist")
    load_schemas = _make_schema_loader(spark, settings)
    _require(bool(load_schemas()), f"there are no schemas for {settings.subject}")
    if settings.create_output:
        logs.create(settings.output)
    _require(
        logs.exists(settings.output), f"the output {settings.output} does not exist"
    )

    step_cls = StateStoreWireTranslator if settings.state_store else WireTranslator
    step = step_cls(
        spark, settings.state, load_schemas, logs.sink(settings.output), options
    )
    raw = logs.stream(settings.input).select(*POSITION_COLUMNS, "raw_key", "raw_value")
    checkpoint = f"{settings.state}/checkpoint"
    return start_stream(
        step.with_memory(raw), step.apply, checkpoint, settings.interval
    )


def read_halted_partitions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return each halted partition with the offset of the invalid record and the reason."""
    return HaltedPartitions(spark, f"{state_dir}/halts").read()


class WireTranslator:
    """Stream step that decodes and translates records, halting partitions on invalid input."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        load_schemas: SchemaLoader,
        sink: CommandSink,
        options: TranslatorOptions | None = None,
    ):
        self._options = options or TranslatorOptions()
        self._load_schemas = load_schemas
        self._halts = HaltedPartitions(spark, f"{state_dir}/halts")
        self._translator = Translator(spark, state_dir, sink, self._options)

    def with_memory(self, raw: DataFrame) -> DataFrame:
        """Return the stream to run ``apply`` on."""
        return raw

    def apply(self, raw: DataFrame, batch_id: int) -> None:
        # Reload schemas for every batch so a newly registered one does not halt a partition.
        decoded = decode_wire(raw, self._load_schemas())
        with cached(validate_records(decoded, self._options.rule)) as records:
            self._translator.relay(
                self._changes_before_halts(records, batch_id), batch_id
            )

    def _changes_before_halts(self, records: DataFrame, batch_id: int) -> DataFrame:
        self._halts.add(records, batch_id, self._options.strict)
        return select_valid_changes(filter_before_halts(records, self._halts.read()))


class StateStoreWireTranslator(WireTranslator):
    """A ``WireTranslator`` backed by Spark's state store, for small, frequent batches.

    Decoding runs upstream of the state store in the streaming plan, which is fixed at query start.
    A new schema therefore fails the query before any partition halts, and a restart resumes from
    that batch.
    """

    def with_memory(self, raw: DataFrame) -> DataFrame:
        self._versions = self._load_schemas()
        records = validate_records(decode_wire(raw, self._versions), self._options.rule)
        return with_previous_state(records, select_valid_changes(records))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        _require(
            self._load_schemas() == self._versions,
            "the schemas have changed; start again",
        )
        with records_and_state(batch) as (records, state):
            changes = self._changes_before_halts(records, batch_id)
            self._translator.send(translate_from_state(changes, state), batch_id)


def _make_schema_loader(spark: SparkSession, settings: ServiceSettings) -> SchemaLoader:
    location = settings.schemas
    if location.startswith(("http://", "https://")):
        return RegistrySubject(location, settings.subject).versions
    _require(
        Folder(spark, location).exists(), f"the schema table {location} does not exist"
    )
    reader = spark.read.schema(schemas.TABLE_SCHEMAS["schema_versions"])
    return lambda: load_writer_schemas(reader.parquet(location), settings.subject)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise NotReadyError(message)
