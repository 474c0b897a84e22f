"""Parse Avro schemas, resolve named types and encode default values."""

import json
import struct
from dataclasses import dataclass, field

# Discriminator field that identifies a struct's branch in a union of records.
BRANCH_FIELD = "kind"

_PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")
_FIXED_SIZES = {"boolean": 1, "float": 4, "double": 8}


@dataclass(eq=False)
class AvroType:
    """A node in an Avro schema. ``name`` is the unqualified name of a record, enum or fixed."""

    kind: str
    name: str | None = None
    fields: dict[str, "AvroType"] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    members: list["AvroType"] = field(default_factory=list)
    item: "AvroType | None" = None
    symbols: list[str] = field(default_factory=list)
    size: int | None = None


def parse_schema(text: str) -> AvroType:
    named_types: dict[str, AvroType] = {}

    def resolve(spec: str | list | dict, namespace: str) -> AvroType:
        if isinstance(spec, list):
            return AvroType(
                "union", members=[resolve(branch, namespace) for branch in spec]
            )
        if isinstance(spec, str):
            if spec in _PRIMITIVES:
                return AvroType(spec, size=_FIXED_SIZES.get(spec))
            return named_types.get(f"{namespace}.{spec}") or named_types[spec]
        kind = spec["type"]
        if kind in ("array", "map"):
            item = spec["items" if kind == "array" else "values"]
            return AvroType(kind, item=resolve(item, namespace))
        if kind not in ("record", "enum", "fixed"):
            return resolve(kind, namespace)

        prefix, _, name = spec["name"].rpartition(".")
        namespace = prefix or spec.get("namespace", namespace)
        named_type = AvroType(
            kind, name, symbols=spec.get("symbols", []), size=spec.get("size")
        )
        named_types[f"{namespace}.{name}" if namespace else name] = named_type
        if kind == "enum" and "default" in spec:
            named_type.defaults["symbol"] = spec["default"]
        for field_spec in spec.get("fields", []):
            named_type.fields[field_spec["name"]] = resolve(
                field_spec["type"], namespace
            )
            if "default" in field_spec:
                named_type.defaults[field_spec["name"]] = field_spec["default"]
        return named_type

    return resolve(json.loads(text), "")


def takes_no_bytes(schema: AvroType) -> bool:
    if schema.kind == "record":
        return all(map(takes_no_bytes, schema.fields.values()))
    return schema.kind == "null" or schema.size == 0


def is_flat(schema: AvroType, ancestors: tuple[AvroType, ...] = ()) -> bool:
    """Return whether decoding takes a bounded number of steps (no arrays, maps or recursion)."""
    if schema.item is not None or schema in ancestors:
        return False
    return all(
        is_flat(child, (*ancestors, schema))
        for child in (*schema.members, *schema.fields.values())
    )


def encode_field_default(record: AvroType, name: str) -> bytes | None:
    """Return the encoded default of a record field, or ``None`` if it has no default."""
    if name not in record.defaults:
        return None
    return bytes.fromhex(
        _encode_default_hex(record.defaults[name], record.fields[name])
    )


def _encode_default_hex(value: object, schema: AvroType) -> str:
    """Encode a JSON default as Avro binary in hex. Non-null union defaults use the first branch."""
    match schema.kind:
        case "union":
            kinds = [branch.kind for branch in schema.members]
            index = kinds.index("null") if value is None else 0
            return encode_long_hex(index) + _encode_default_hex(
                value, schema.members[index]
            )
        case "boolean":
            return "01" if value else "00"
        case "int" | "long":
            return encode_long_hex(value)
        case "float" | "double":
            return struct.pack("<f" if schema.kind == "float" else "<d", value).hex()
        case "string" | "bytes":
            data = value.encode("utf-8" if schema.kind == "string" else "latin-1")
            return encode_long_hex(len(data)) + data.hex()
        case "fixed":
            return value.encode("latin-1").hex()
        case "enum":
            return encode_long_hex(schema.symbols.index(value))
        case "array":
            return _encode_block_hex(
                [_encode_default_hex(item, schema.item) for item in value]
            )
        case "map":
            key_schema = AvroType("string")
            return _encode_block_hex(
                [
                    _encode_default_hex(k, key_schema)
                    + _encode_default_hex(v, schema.item)
                    for k, v in value.items()
                ]
            )
        case "record":
            field_values = {**schema.defaults, **value}
            return "".join(
                _encode_default_hex(field_values[name], f)
                for name, f in schema.fields.items()
            )
    return ""


def _encode_block_hex(items: list[str]) -> str:
    return (encode_long_hex(len(items)) + "".join(items) if items else "") + "00"


def encode_long_hex(number: int) -> str:
    zigzag = (number << 1) ^ (number >> 63)
    data = bytearray()
    while zigzag > 0x7F:
        data.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return (data + bytes([zigzag])).hex()
