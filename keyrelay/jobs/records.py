"""Jobs that decode raw records, publish them, and flatten a changelog into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from keyrelay.functions.headers import Provenance
from keyrelay.functions.registrations import FIELDS
from keyrelay.functions.text import broker_partition
from keyrelay.operators.changelog import assign_offsets
from keyrelay.operators.rejects import fail_on_rejects
from keyrelay.operators.sequences import running_count, build_sequences
from keyrelay.plans.registrations import filter_keyed_records
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.decoded import is_decoded, select_undecodable
from keyrelay.sources.json_records import decode_json, encode_json
from keyrelay.sources.storage import new_scratch_path, materialize, write_table
from keyrelay.sources.tables import read_table
from keyrelay.sources.wire_records import (
    REGISTRATION_SUBJECT,
    decode_wire,
    encode_wire,
    load_writer_schemas,
)


def changelog_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten the full metadata log and number its records by offset within each partition."""
    log = read_table(spark, tables, "metadata_log").drop("log_time")
    numbered = build_sequences(log, ["log_partition"], ["log_offset"]).scan(
        replay_no=running_count()
    )
    return numbered.rows().selectExpr(
        *POSITION_COLUMNS,
        "replay_no",
        "entry_key",
        "metadata IS NULL AS is_tombstone",
        "metadata.name",
        "metadata.category",
        "metadata.doc_url",
        "metadata.type.*",
        "metadata.location",
        "metadata.screen_path",
    )


def decode_registrations(
    spark: SparkSession, tables: str, *, strict: bool = False
) -> DataFrame:
    """Decode raw JSON records, with a status that distinguishes invalid payloads from tombstones.

    If ``strict`` is set, an invalid payload fails the job.
    """
    return _decoded_table(
        decode_json(_read_raw_records(spark, tables, "json_records")), strict
    )


def decode_wire_records(
    spark: SparkSession,
    tables: str,
    *,
    subject: str = REGISTRATION_SUBJECT,
    strict: bool = False,
) -> DataFrame:
    """Decode framed Avro records with mixed schema versions into one registration table.

    If ``strict`` is set, an undecodable record fails the job.
    """
    writer_schemas = load_writer_schemas(
        read_table(spark, tables, "schema_versions"), subject
    )
    decoded = decode_wire(
        _read_raw_records(spark, tables, "wire_records"), writer_schemas
    )
    return _decoded_table(decoded, strict)


def publish_registrations(
    spark: SparkSession, tables: str, output: str | None = None, *, partitions: int = 24
) -> DataFrame:
    """Publish the alarm definitions as a raw JSON log and return the decoded output.

    ``records`` uses Kafka producer partitioning, with offsets assigned in definition order.
    Definitions without an alarm name are written to ``rejects``.
    """
    output = output or new_scratch_path(spark, "publish_registrations")
    definitions = read_table(spark, tables, "alarm_definitions")
    write_table(definitions.where("alarm IS NULL"), f"{output}/rejects")

    partition = broker_partition(col("alarm"), partitions)
    partitioned = filter_keyed_records(definitions).withColumn(
        "log_partition", partition
    )
    records = encode_json(
        assign_offsets(partitioned, "log_partition", ["definition_id"], "log_offset")
    )
    provenance = Provenance()
    records = records.withColumns(
        {"log_time": provenance.time(), "headers": provenance.headers()}
    )
    return decode_json(write_table(records, f"{output}/records")).selectExpr(
        "definition_id",
        *POSITION_COLUMNS,
        "alarm",
        "raw_value IS NULL AS is_tombstone",
        "string(raw_value) AS payload",
        *FIELDS,
    )


def publish_wire_records(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    subject: str = REGISTRATION_SUBJECT,
) -> DataFrame:
    """Publish the alarm definitions as framed Avro using the subject's latest schema.

    Writes ``records``. Definitions that have no alarm name or are incompatible with the schema
    are written to ``rejects``. Returns the status and encoded bytes of every definition.
    """
    output = output or new_scratch_path(spark, "publish_wire_records")
    writer_schemas = load_writer_schemas(
        read_table(spark, tables, "schema_versions"), subject
    )
    if not writer_schemas:
        raise ValueError(f"subject {subject!r} has no schemas")
    definitions = read_table(spark, tables, "alarm_definitions")
    encoded = materialize(
        encode_wire(definitions, max(writer_schemas)).withColumn(
            "registration", when(~is_decoded(), col("registration"))
        )
    )
    valid_records = encoded.where(is_decoded()).drop("alarm", "registration")
    records = write_table(valid_records, f"{output}/records")
    rejects = write_table(encoded.where(~is_decoded()), f"{output}/rejects")
    return records.unionByName(rejects.select(*records.columns)).selectExpr(
        "definition_id",
        "status",
        "hex(raw_key) AS key_hex",
        "hex(raw_value) AS value_hex",
    )


def _read_raw_records(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return (
        read_table(spark, tables, name)
        .select(*POSITION_COLUMNS, "raw_key", "raw_value")
        .distinct()
    )


def _decoded_table(decoded: DataFrame, strict: bool) -> DataFrame:
    table = decoded.select(*POSITION_COLUMNS, "alarm", "status", *FIELDS)
    if strict:
        table = materialize(table)
        fail_on_rejects(select_undecodable(table))
    return table
