"""Batch translation of changelogs into monitor commands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from keyrelay.functions.commands import CommandFormat
from keyrelay.functions.headers import Provenance, header_text
from keyrelay.functions.text import needs_escaping
from keyrelay.operators.offsets import compute_slice_boundaries, with_slice
from keyrelay.operators.rejects import set_aside
from keyrelay.plans.translation import (
    ALARM_RULE,
    METADATA_RULE,
    TranslationRule,
    to_command_records,
    find_null_key_changes,
    serialize_commands,
    select_changes,
    translate,
)
from keyrelay.schemas import COMMAND_COLUMNS, POSITION_COLUMNS
from keyrelay.sources.command_output import OrderedCommandOutput
from keyrelay.sources.decoded import split_valid_and_quarantined
from keyrelay.sources.json_records import decode_json
from keyrelay.sources.storage import new_scratch_path, write_table
from keyrelay.sources.tables import read_table
from keyrelay.sources.wire_records import (
    REGISTRATION_SUBJECT,
    decode_wire,
    load_writer_schemas,
)
from keyrelay.streaming.replay import DEFAULT_SLICES


def translate_changelog(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    rule: TranslationRule = ALARM_RULE,
    command_format: CommandFormat = CommandFormat(),
    provenance: Provenance | None = None,
    strict: bool = False,
) -> DataFrame:
    """Translate the registration log into a log of start and stop commands keyed by channel.

    Writes ``commands``. Tombstones and channel registrations without an alarm name are written to
    ``rejects``. If ``strict`` is set, any such record fails the job before anything is written.
    """
    output = output or new_scratch_path(spark, "translate_changelog")
    log = read_table(spark, tables, "registrations")
    set_aside(find_null_key_changes(log, rule), f"{output}/rejects", strict)
    records = to_command_records(translate(log, rule), command_format, provenance)
    return write_table(records, f"{output}/commands").select(*COMMAND_COLUMNS)


def translate_json_records(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    command_format: CommandFormat = CommandFormat(),
    provenance: Provenance | None = None,
    strict: bool = False,
) -> DataFrame:
    """Decode and translate raw JSON records, quarantining invalid ones.

    Writes ``commands``. Records with an invalid payload or no key are written to ``quarantine``
    with their raw bytes, log position and reason. If ``strict`` is set, they fail the job instead.
    """
    output = output or new_scratch_path(spark, "translate_json_records")
    decoded = decode_json(read_table(spark, tables, "json_records"))
    return _translate_decoded(decoded, output, command_format, provenance, strict)


def translate_wire_records(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    subject: str = REGISTRATION_SUBJECT,
    command_format: CommandFormat = CommandFormat(),
    provenance: Provenance | None = None,
    strict: bool = False,
) -> DataFrame:
    """Translate the full framed Avro log, quarantining records that would halt the service.

    Writes ``commands`` and ``quarantine`` as ``translate_json_records`` does.
    """
    output = output or new_scratch_path(spark, "translate_wire_records")
    writer_schemas = load_writer_schemas(
        read_table(spark, tables, "schema_versions"), subject
    )
    decoded = decode_wire(read_table(spark, tables, "wire_records"), writer_schemas)
    return _translate_decoded(decoded, output, command_format, provenance, strict)


def translate_metadata_log(
    spark: SparkSession, tables: str, *, rule: TranslationRule = METADATA_RULE
) -> DataFrame:
    """Translate the metadata log, which has its own schema, key and match rule."""
    commands = translate(read_table(spark, tables, "metadata_log"), rule)
    return serialize_commands(commands).select(
        *rule.partition, *rule.order, "command_key", "command_value"
    )


def translate_unescaped(spark: SparkSession, tables: str) -> DataFrame:
    """Translate without JSON escaping, and flag the commands that escaping would change.

    A flagged command's bytes change when a deployment switches to escaped output.
    """
    commands = translate(read_table(spark, tables, "registrations"))
    requires_escaping = needs_escaping(col("channel")) | (
        ~col("is_stop") & needs_escaping(col("alarm"))
    )
    serialized = serialize_commands(commands, CommandFormat(escape=False))
    return serialized.select(
        *COMMAND_COLUMNS, requires_escaping.alias("needs_escaping")
    )


def stamp_commands(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    provenance: Provenance | None = None,
) -> DataFrame:
    """Write ``commands`` with a processing timestamp and headers, and return the stored metadata.

    The clock, user and host default to those of the running job; ``provenance`` overrides them.
    """
    output = output or new_scratch_path(spark, "stamp_commands")
    commands = translate(read_table(spark, tables, "registrations"))
    written_commands = write_table(
        to_command_records(commands, provenance=provenance), f"{output}/commands"
    )
    return written_commands.select(
        *POSITION_COLUMNS,
        isnull("command_value").alias("is_stop"),
        "stamped_at",
        header_text().alias("header_text"),
    )


def command_sink(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    batches: int = DEFAULT_SLICES,
) -> DataFrame:
    """Append translated commands to the ``commands`` log in batches, preserving per-key order.

    A rerun with the same output appends only the commands for new records.
    """
    output = output or new_scratch_path(spark, "command_sink")
    sink = OrderedCommandOutput(spark, f"{output}/commands")
    log = read_table(spark, tables, "registrations")
    boundaries = compute_slice_boundaries(log, batches, sink.reached())
    if end_offsets := boundaries[1:]:
        commands = with_slice(translate(log), boundaries).where("slice >= 0")
        starts = with_slice(select_changes(log), boundaries).where(
            "slice >= 0 AND NOT is_stop"
        )
        sink.append_slices(
            to_command_records(commands, keep=["slice"]),
            end_offsets,
            like=serialize_commands(starts),
        )
    return sink.read().select(*COMMAND_COLUMNS, "key_position")


def _translate_decoded(
    decoded: DataFrame,
    output: str,
    command_format: CommandFormat,
    provenance: Provenance | None,
    strict: bool,
) -> DataFrame:
    valid_records, quarantined_records = split_valid_and_quarantined(decoded)
    set_aside(quarantined_records, f"{output}/quarantine", strict)
    records = to_command_records(translate(valid_records), command_format, provenance)
    return write_table(records, f"{output}/commands").select(*COMMAND_COLUMNS)
