"""Encode and decode records with a UTF-8 alarm name as key and a JSON registration as value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    to_json,
    try_validate_utf8,
    when,
)

from keyrelay import schemas
from keyrelay.functions.strict_json import parse_strictly
from keyrelay.functions.text import utf8_text
from keyrelay.sources.decoded import OK, TOMBSTONE

_FIELD_NAMES = ("source", "kind", "pv", "action", "location", "screencommand")


def decode_json(raw: DataFrame) -> DataFrame:
    """Add ``alarm``, ``registration`` and a ``status`` of 'ok', 'tombstone' or 'bad_payload'.

    A valid payload is well-formed UTF-8 containing exactly one JSON object whose known fields are
    absent, null or of their declared type. Only a null ``raw_value`` is a tombstone: an empty
    string and the JSON literal ``null`` are bad payloads.
    """
    json_text = try_validate_utf8(col("raw_value").cast("string"))
    parsed_df, payload = parse_strictly(raw, json_text, "_payload", _FIELD_NAMES)
    has_declared_types = (
        (isnotnull("registration.source") | payload["source"].is_missing())
        & payload["source"]["kind"].is_optional_string()
        & payload["source"]["pv"].is_optional_string()
        & payload["action"].is_optional_string()
        & payload["location"].is_optional_string_list()
        & payload["screencommand"].is_optional_string()
    )
    status = (
        when(isnull("raw_value"), TOMBSTONE)
        .when(isnotnull("registration"), OK)
        .otherwise("bad_payload")
    )
    return (
        parsed_df.withColumn("alarm", utf8_text(col("raw_key")))
        .withColumn("registration", payload.cast(schemas.REGISTRATION_TYPE))
        .withColumn("registration", when(has_declared_types, col("registration")))
        .withColumn("status", status)
        .drop("_payload")
    )


def encode_json(records_df: DataFrame) -> DataFrame:
    """Replace ``alarm`` and ``registration`` with ``raw_key`` and ``raw_value``, keeping nulls."""
    return records_df.withColumns(
        {
            "raw_key": col("alarm").cast("binary"),
            "raw_value": to_json("registration").cast("binary"),
        }
    ).drop("alarm", "registration")
