"""Reference Avro encoder and decoder driven by schema JSON, used to verify the library."""

import io
import json
import struct

OPTIONAL_TEXT = ["null", "string"]


def record_type(name: str, **fields) -> dict:
    field_defs = [
        (
            {
                "name": field,
                "type": schema,
                **({"default": None} if schema[:1] == ["null"] else {}),
            }
            if isinstance(schema, list)
            else {"name": field, "type": schema}
        )
        for field, schema in fields.items()
    ]
    return {
        "type": "record",
        "name": name,
        "namespace": "test.alarms",
        "fields": field_defs,
    }


def encode_long(number: int) -> bytes:
    zigzag = number * 2 if number >= 0 else -number * 2 - 1
    groups = [
        (zigzag >> shift) & 0x7F for shift in range(0, max(zigzag.bit_length(), 1), 7)
    ]
    return bytes([group | 0x80 for group in groups[:-1]] + groups[-1:])


def add_wire_header(schema_id: int, datum: bytes) -> bytes:
    return b"\x00" + struct.pack(">I", schema_id % 2**32) + datum


def write(schema, value) -> bytes:
    """Encode a value. Raise ``ValueError`` if it does not match the schema."""
    if isinstance(schema, list):
        for index, branch in enumerate(schema):
            is_record = isinstance(branch, dict) and branch["type"] == "record"
            if is_record and (value or {}).get("kind") != branch["name"]:
                continue
            if (value is None) == (branch == "null"):
                return encode_long(index) + write(branch, value)
    elif schema == "null":
        return b""
    elif value is None:
        pass
    elif schema == "string":
        return encode_long(len(value.encode())) + value.encode()
    elif schema in ("int", "long"):
        return encode_long(value)
    elif schema["type"] == "array":
        items = b"".join(write(schema["items"], item) for item in value)
        return (encode_long(len(value)) + items if value else b"") + b"\x00"
    else:
        fields = schema["fields"]
        return b"".join(
            write(f["type"], value.get(f["name"], f.get("default"))) for f in fields
        )
    raise ValueError("unfit")


def read(schema, stream: io.BytesIO):
    """Decode a value, with a record's name in ``kind``. Raise ``ValueError`` on malformed data."""
    if isinstance(schema, list):
        index = _read_long(stream)
        if index not in range(len(schema)):
            raise ValueError("no such branch")
        return read(schema[index], stream)
    if schema == "null":
        return None
    if schema == "string":
        return _take(stream, _read_long(stream)).decode(errors="replace")
    if schema in ("int", "long"):
        return _read_long(stream, 32 if schema == "int" else 64)
    if schema["type"] == "record":
        return {
            "kind": schema["name"],
            **{f["name"]: read(f["type"], stream) for f in schema["fields"]},
        }
    items = []
    while count := _read_long(stream):
        if count < 0 and _read_long(stream) < 0:
            raise ValueError("negative block size")
        items.extend(read(schema["items"], stream) for _ in range(abs(count)))
    return items


def resolve(datum: bytes, writer_schema: dict, target: dict) -> bytes:
    """Re-encode a record with the ``target`` schema. Raise ``ValueError`` if incompatible."""
    value = read(writer_schema, io.BytesIO(datum))
    if any(
        field["name"] not in value and "default" not in field
        for field in target["fields"]
    ):
        raise ValueError("a new field has no default")
    return write(target, value)


def registration_schemas(registry: list[dict]) -> dict[int, dict]:
    """Return the registration schemas keyed by id, oldest version first."""
    subject_rows = (row for row in registry if row["subject"] == "alarms-value")
    ordered = sorted(subject_rows, key=lambda row: row["schema_version"])
    return {row["schema_id"]: json.loads(row["schema_text"]) for row in ordered}


def _read_long(stream: io.BytesIO, bits: int = 64) -> int:
    zigzag = 0
    for shift in range(0, bits, 7):
        byte = _take(stream, 1)[0]
        zigzag += (byte % 128) << shift
        if byte < 128 and zigzag < 2**bits:
            return zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2
    raise ValueError("number too long")


def _take(stream: io.BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(stream.getbuffer()) - stream.tell():
        raise ValueError("cut short")
    return stream.read(size)
