"""Jobs on the changelog in its Kafka wire format: framed Avro with multiple schema versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keyrelay.functions.text import utf8_text
from keyrelay.operators.changelog import deduplicate_log
from keyrelay.plans.halting import halt_report
from keyrelay.schemas import COMMAND_COLUMNS, POSITION_COLUMNS
from keyrelay.sources.command_output import CommandOutput
from keyrelay.sources.kafka import KafkaLogs
from keyrelay.sources.storage import new_scratch_path, write_table
from keyrelay.sources.tables import read_table, table_path
from keyrelay.sources.wire_records import (
    REGISTRATION_SUBJECT,
    decode_wire,
    upgrade_wire,
    load_writer_schemas,
)
from keyrelay.streaming.catch_up import CatchUpService
from keyrelay.streaming.replay import DEFAULT_SLICES, sliced
from keyrelay.streaming.service import NotReadyError, ServiceSettings, start_service
from keyrelay.streaming.translator import TranslatorOptions


def translate_wire_service(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    runs: int = DEFAULT_SLICES,
    options: TranslatorOptions | None = None,
) -> DataFrame:
    """Replay the stored Avro log through the full service, restarting it after each slice.

    Writes ``commands``. Halted partitions are logged and listed in ``state/halts``.
    """
    output = output or new_scratch_path(spark, "translate_wire_service")
    raw_df = read_table(spark, tables, "wire_records").drop("headers")
    with sliced(raw_df, f"{output}/replayed", runs) as replay:
        settings = ServiceSettings(
            input=replay.inbox,
            schemas=table_path(tables, "schema_versions"),
            output=f"{output}/commands",
            state=f"{output}/state",
            create_output=True,
            interval=None,
        )
        for _ in replay.releases():
            start_service(spark, settings, options).awaitTermination()
    return CommandOutput(spark, settings.output).read().select(*COMMAND_COLUMNS)


def catch_up_halted_partitions(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    subject: str = REGISTRATION_SUBJECT,
    batches: int = 1,
    options: TranslatorOptions | None = None,
) -> DataFrame:
    """Recover halted partitions in three runs, each of which retries previously failed records.

    The first run excludes the latest schema, the second includes it, and the third writes records
    that still fail to ``quarantine``. With an existing output, only the remaining runs execute; if
    all have finished, the third is repeated. Each run's halts are logged and listed in
    ``state/halts``.
    """
    service = CatchUpService(
        spark, output or new_scratch_path(spark, "catch_up"), options
    )
    versions = load_writer_schemas(
        read_table(spark, tables, "schema_versions"), subject
    )
    older_versions = [
        schema
        for schema in versions
        if schema.schema_version < versions[-1].schema_version
    ]
    run_configs = [(older_versions, False), (versions, False), (versions, True)]
    for schemas, quarantine in (
        run_configs[service.finished_runs() :] or run_configs[-1:]
    ):
        service.run(
            read_table(spark, tables, "wire_records"), schemas, quarantine, batches
        )
    return service.commands.read().select(*COMMAND_COLUMNS, "run_no")


def upgrade_wire_log(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    subject: str = REGISTRATION_SUBJECT,
) -> DataFrame:
    """Re-encode ``wire_records`` with the latest schema so that older versions can be retired.

    Each record's position, timestamp, key and headers are preserved. Values that cannot be
    upgraded are written unchanged.
    """
    output = output or new_scratch_path(spark, "upgrade_wire_log")
    versions = load_writer_schemas(
        read_table(spark, tables, "schema_versions"), subject
    )
    upgraded_df = upgrade_wire(
        deduplicate_log(read_table(spark, tables, "wire_records")), versions
    )
    written_df = write_table(upgraded_df, f"{output}/wire_records")
    return written_df.selectExpr(
        *POSITION_COLUMNS, "status", "hex(raw_value) AS value_hex"
    )


def translate_broker_topics(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    servers: str | None = None,
    registry: str | None = None,
    input_topic: str = "alarms",
    output_topic: str = "monitor-commands",
    output_partitions: int = 1,
    create_output: bool = False,
) -> DataFrame:
    """Bring the Kafka command topic up to date and return its records.

    The service consumes ``input_topic`` on ``servers`` up to the current end offsets. It loads
    schemas from ``registry`` if given and stores its state under ``output``.
    """
    if not servers:
        raise NotReadyError("the setting servers must name a Kafka cluster")
    settings = ServiceSettings(
        input=input_topic,
        schemas=registry or table_path(tables, "schema_versions"),
        output=output_topic,
        state=f"{output or new_scratch_path(spark, 'translate_broker_topics')}/state",
        create_output=create_output,
        interval=None,
        servers=servers,
        output_partitions=output_partitions,
    )
    start_service(spark, settings).awaitTermination()
    topic_df = KafkaLogs(spark, servers).read(output_topic)
    return topic_df.select(
        lit(output_topic).alias("topic"),
        col("log_partition").alias("topic_partition"),
        col("log_offset").alias("topic_offset"),
        utf8_text(topic_df.raw_key).alias("command_key"),
        utf8_text(topic_df.raw_value).alias("command_value"),
    )


def find_halting_records(spark: SparkSession, tables: str) -> DataFrame:
    """Report where and why the service would halt each partition, and the unprocessed backlog."""
    versions = load_writer_schemas(read_table(spark, tables, "schema_versions"))
    return halt_report(decode_wire(read_table(spark, tables, "wire_records"), versions))
