"""Encode, decode and upgrade multi-version Avro records in the schema registry wire format."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, isnotnull, isnull, lit, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from keyrelay import schemas
from keyrelay.functions import avro
from keyrelay.functions.text import utf8_text
from keyrelay.sources import avro_columns, avro_resolution, avro_schema
from keyrelay.sources.avro_columns import read_datums
from keyrelay.sources.avro_resolution import rewrite_datums
from keyrelay.sources.avro_schema import parse_schema
from keyrelay.sources.decoded import OK, TOMBSTONE

# Pickle the Avro reader modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_columns)
cloudpickle.register_pickle_by_value(avro_resolution)
cloudpickle.register_pickle_by_value(avro_schema)

REGISTRATION_SUBJECT = "alarms-value"

_MAX_VERSIONS = 10_000


@dataclass(frozen=True, order=True)
class WriterSchema:
    """One schema version of a registry subject. Instances sort from oldest to newest."""

    schema_version: int
    schema_id: int
    schema_text: str


def load_writer_schemas(
    registry_df: DataFrame, subject: str = REGISTRATION_SUBJECT
) -> list[WriterSchema]:
    """Load a subject's versions from a registry table, limited because each task gets a copy."""
    versions = registry_df.where(col("subject") == subject)
    rows = versions.select("schema_version", "schema_id", "schema_text").take(
        _MAX_VERSIONS + 1
    )
    if len(rows) > _MAX_VERSIONS:
        raise ValueError(f"subject {subject!r} has more than {_MAX_VERSIONS} versions")
    return sorted(WriterSchema(*row) for row in rows)


def decode_wire(raw: DataFrame, versions: list[WriterSchema]) -> DataFrame:
    """Decode each value with its writer schema, adding ``alarm``, ``registration`` and ``status``.

    The status is the first of 'tombstone', 'bad_frame', 'unknown_schema', 'bad_body' and 'ok' that
    applies. Fields are matched by name, and ``source.kind`` is the record name of the union branch.
    """
    schema_id = avro.framed_schema_id(col("raw_value"))
    status = _decode_status(isnotnull("registration"), lit(OK), versions)
    return (
        raw.withColumn("alarm", utf8_text(col("raw_key")))
        .withColumn(
            "registration", _make_registration_decoder(versions)(schema_id, "raw_value")
        )
        .withColumn("status", status)
    )


def upgrade_wire(raw: DataFrame, versions: list[WriterSchema]) -> DataFrame:
    """Re-encode ``raw_value`` with the latest of ``versions`` where possible and add ``status``.

    Statuses match ``decode_wire``, with 'current', 'unfit' or 'upgraded' in place of 'ok'. Only
    'upgraded' rows have their value changed.
    """
    if not versions:
        return raw.withColumn("status", _decode_status(lit(False), lit(OK), versions))
    schemas_by_id = {
        version.schema_id: parse_schema(version.schema_text) for version in versions
    }
    target_id = max(versions).schema_id
    datum_start = avro.FRAME_HEADER_BYTES

    @arrow_udf("is_readable boolean, datum binary")
    def rewrite(schema_ids: pa.Array, values: pa.Array) -> pa.Array:
        return rewrite_datums(
            values, datum_start, schema_ids, schemas_by_id, schemas_by_id[target_id]
        )

    schema_id = avro.framed_schema_id(col("raw_value"))
    skip_reason = when(schema_id == target_id, "current").when(
        isnull("_new.datum"), "unfit"
    )
    upgraded_value = when(
        col("status") == "upgraded", avro.frame(target_id, col("_new.datum"))
    )
    return (
        raw.withColumn("_new", rewrite(schema_id, "raw_value"))
        .withColumn(
            "status",
            _decode_status(
                col("_new.is_readable"), skip_reason.otherwise("upgraded"), versions
            ),
        )
        .withColumn("raw_value", coalesce(upgraded_value, "raw_value"))
        .drop("_new")
    )


def encode_wire(records: DataFrame, version: WriterSchema) -> DataFrame:
    """Encode ``alarm`` and ``registration``, adding ``raw_key``, ``raw_value`` and ``status``.

    The status is the first of 'null_alarm', 'tombstone', 'unfit' and 'ok' that applies, where
    'unfit' means the value is incompatible with the schema. Only 'ok' rows have a ``raw_value``.
    """
    value_type = records.schema["registration"].dataType
    datum = avro.encode(
        col("registration"), value_type, parse_schema(version.schema_text)
    )
    is_upsert = isnotnull("alarm") & isnotnull("registration")
    status = (
        when(isnull("alarm"), "null_alarm")
        .when(isnull("registration"), TOMBSTONE)
        .when(isnull("raw_value"), "unfit")
        .otherwise(OK)
    )
    return (
        records.withColumn("raw_key", col("alarm").cast("binary"))
        .withColumn("raw_value", when(is_upsert, avro.frame(version.schema_id, datum)))
        .withColumn("status", status)
    )


def _decode_status(
    is_readable: Column, readable_status: Column, versions: list[WriterSchema]
) -> Column:
    schema_id = avro.framed_schema_id(col("raw_value"))
    return (
        when(isnull("raw_value"), TOMBSTONE)
        .when(is_readable, readable_status)
        .when(schema_id.isNull(), "bad_frame")
        .when(schema_id.isin([version.schema_id for version in versions]), "bad_body")
        .otherwise("unknown_schema")
    )


def _make_registration_decoder(versions: list[WriterSchema]) -> Callable[..., Column]:
    """Build an Arrow UDF decoding (schema ID, framed value) to a registration, null on failure."""
    schemas_by_id = {
        version.schema_id: parse_schema(version.schema_text) for version in versions
    }
    result_type = DataType.fromDDL(schemas.REGISTRATION_TYPE)
    arrow_type = to_arrow_type(result_type)
    datum_start = avro.FRAME_HEADER_BYTES

    @arrow_udf(result_type)
    def decode_registrations(schema_ids: pa.Array, values: pa.Array) -> pa.Array:
        return read_datums(values, datum_start, schema_ids, schemas_by_id, arrow_type)

    return decode_registrations
