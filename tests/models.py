"""Row-by-row reference implementations of the jobs in pure Python."""

import io
import json
import re
from datetime import datetime

from tests import avro_model

FIELD_NAMES = ("kind", "pv", "action", "location", "screencommand")


def position(record: dict) -> dict:
    return {
        "log_partition": record["log_partition"],
        "log_offset": record["log_offset"],
    }


def fields(registration: dict | None) -> dict:
    payload = registration or {}
    source = payload.get("source") or {}
    return {
        name: (source if name in ("kind", "pv") else payload).get(name)
        for name in FIELD_NAMES
    }


def channel(record: dict) -> str | None:
    flattened = fields(record["registration"])
    if flattened["kind"] != "EPICSSource":
        return None
    return "null" if flattened["pv"] is None else flattened["pv"]


def filter_keyed_records(records: list[dict]) -> list[dict]:
    return [record for record in records if record["alarm"] is not None]


def commands(records: list[dict], escape: bool = True) -> list[dict]:
    """Translate records into commands. The input must be sorted by offset."""

    def to_json(**members: str) -> str:
        quote = _quote_json_string if escape else '"{}"'.format
        return (
            "{"
            + ",".join(f'"{name}":{quote(value)}' for name, value in members.items())
            + "}"
        )

    last_channel_by_key, output = {}, []
    for record in filter_keyed_records(records):
        key = record["log_partition"], record["alarm"]
        if channel(record) is not None:
            last_channel_by_key[key] = channel(record)
            value = to_json(mask="a", outkey=record["alarm"])
        elif record["registration"] is None and key in last_channel_by_key:
            value = None
        else:
            continue
        command_key = to_json(
            topic="alarm-activations", channel=last_channel_by_key[key]
        )
        output.append(
            {**position(record), "command_key": command_key, "command_value": value}
        )
    return output


def in_merged_order(records: list[dict]) -> list[dict]:
    """Sort keyed records by their alarm's running maximum timestamp, then partition and offset."""
    max_time_by_key: dict[tuple, datetime] = {}
    records_by_sort_key = {}
    for record in filter_keyed_records(records):
        key = record["log_partition"], record["alarm"]
        max_time_by_key[key] = max(
            max_time_by_key.get(key, record["log_time"]), record["log_time"]
        )
        records_by_sort_key[
            max_time_by_key[key], record["log_partition"], record["log_offset"]
        ] = record
    return [records_by_sort_key[sort_key] for sort_key in sorted(records_by_sort_key)]


def parse_json_object(text: str | bytes) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        text = text.decode() if isinstance(text, bytes) else text
        normalised = json.dumps(
            json.loads(text, parse_constant=reject_constant), ensure_ascii=False
        )
        value = json.loads(re.sub("[\ud800-\udfff]", "\ufffd", normalised))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode_json(raw: dict) -> dict:
    if raw["raw_value"] is None:
        return _make_decoded_record(raw, "tombstone")
    value = parse_json_object(raw["raw_value"])
    if (
        value is not None
        and isinstance(value.get("source"), dict | None)
        and isinstance(value.get("location"), list | None)
    ):
        flattened = fields(value)
        leaf_values = [*(flattened.pop("location") or []), *flattened.values()]
        if all(isinstance(leaf, str | None) for leaf in leaf_values):
            return _make_decoded_record(raw, "ok", value)
    return _make_decoded_record(raw, "bad_payload")


def decode_wire(raw: dict, schemas: dict[int, dict]) -> dict:
    value = raw["raw_value"]
    if value is None:
        return _make_decoded_record(raw, "tombstone")
    if len(value) < 5 or value[0] != 0:
        return _make_decoded_record(raw, "bad_frame")
    if (schema := schemas.get(int.from_bytes(value[1:5]))) is None:
        return _make_decoded_record(raw, "unknown_schema")
    try:
        return _make_decoded_record(
            raw, "ok", avro_model.read(schema, io.BytesIO(value[5:]))
        )
    except ValueError:
        return _make_decoded_record(raw, "bad_body")


def apply_halts(decoded: list[dict]) -> tuple[list[dict], list[dict]]:
    """Halt each partition at its first invalid record. Return the processed records and halts."""
    processed, halts = [], {}
    for record in decoded:
        is_change = record["status"] == "tombstone" or channel(record) is not None
        if record["log_partition"] in halts:
            continue
        if record["status"] not in ("ok", "tombstone"):
            halts[record["log_partition"]] = {
                **position(record),
                "reason": record["status"],
            }
        elif is_change and record["alarm"] is None:
            halts[record["log_partition"]] = {**position(record), "reason": "null_key"}
        else:
            processed.append(record)
    return processed, list(halts.values())


def partition_of(key: str, num_partitions: int) -> int:
    """Return the key's 32-bit MurmurHash2 (seed 0x9747b28c, top bit cleared) mod num_partitions."""

    def mix(number: int) -> int:
        return number * 0x5BD1E995 % 2**32

    data = key.encode()
    hashed = 0x9747B28C ^ len(data)
    for start in range(0, len(data), 4):
        word = int.from_bytes(data[start : start + 4], "little")
        if start + 4 <= len(data):
            hashed = mix(hashed) ^ mix(mix(word) ^ mix(word) >> 24)
        else:
            hashed = mix(hashed ^ word)
    hashed = mix(hashed ^ hashed >> 13)
    return (hashed ^ hashed >> 15) % 2**31 % num_partitions


def _make_decoded_record(
    raw: dict, status: str, registration: dict | None = None
) -> dict:
    alarm = None if raw["raw_key"] is None else raw["raw_key"].decode(errors="replace")
    return {
        **position(raw),
        "alarm": alarm,
        "status": status,
        "registration": registration,
    }


def _quote_json_string(text: str) -> str:
    escapes = (json.dumps(character, ensure_ascii=False)[1:-1] for character in text)
    return '"' + "".join(escape[:2] + escape[2:].upper() for escape in escapes) + '"'
