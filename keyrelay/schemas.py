"""Explicit schemas for the logs and tables. Schemas are never inferred from files."""

# A record's position. Only offsets define order, and they are comparable only within a partition.
POSITION_COLUMNS = ("log_partition", "log_offset")

COMMAND_COLUMNS = (*POSITION_COLUMNS, "command_key", "command_value")

HEADERS_TYPE = "array<struct<key: string, value: binary>>"

REGISTRATION_TYPE = (
    "struct<source: struct<kind: string, pv: string>, action: string,"
    " location: array<string>, screencommand: string>"
)

METADATA_TYPE = (
    "struct<name: string, category: string, doc_url: string,"
    " type: struct<kind: string, pv: string, jar_path: string>,"
    " location: string, screen_path: string>"
)

_ENVELOPE = "log_partition int, log_offset bigint, log_time timestamp"

REGISTRATION_LOG_SCHEMA = f"{_ENVELOPE}, alarm string, registration {REGISTRATION_TYPE}, headers {HEADERS_TYPE}"

RAW_LOG_SCHEMA = (
    f"{_ENVELOPE}, raw_key binary, raw_value binary, headers {HEADERS_TYPE}"
)

# Commands written by the translator. Each has the position of its source record.
TRANSLATED_LOG_SCHEMA = (
    "log_partition int, log_offset bigint, command_key string, command_value string,"
    f" stamped_at timestamp, headers {HEADERS_TYPE}"
)

COMMAND_LOG_SCHEMA = (
    "log_offset bigint, log_time timestamp, command_key string, command_value string,"
    f" headers {HEADERS_TYPE}"
)

TABLE_SCHEMAS = {
    "registrations": REGISTRATION_LOG_SCHEMA,
    "wire_records": RAW_LOG_SCHEMA,
    "json_records": RAW_LOG_SCHEMA,
    "metadata_log": f"{_ENVELOPE}, entry_key string, metadata {METADATA_TYPE}",
    "state_backup": f"{_ENVELOPE}, alarm string, registration {REGISTRATION_TYPE}",
    "command_log": COMMAND_LOG_SCHEMA,
    "translator_input": REGISTRATION_LOG_SCHEMA,
    "translator_output": COMMAND_LOG_SCHEMA,
    "consumer_commits": (
        "commit_offset bigint, committed_at timestamp, group_name string, log_partition int,"
        " next_offset bigint"
    ),
    "schema_versions": "schema_id bigint, subject string, schema_version int, schema_text string",
    "alarm_definitions": f"definition_id bigint, alarm string, registration {REGISTRATION_TYPE}",
}
