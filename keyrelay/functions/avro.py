"""Schema Registry wire-format framing and Avro binary encoding as column expressions.

A framed value consists of magic byte 0, a four-byte big-endian schema id and one Avro datum. The
encoder uses only built-in functions, so it needs no connector jar. Unlike ``to_avro``, it can
select a union branch by the name stored in the data.
"""

import struct

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    exists,
    isnull,
    lit,
    lpad,
    octet_length,
    shiftright,
    size,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from keyrelay.sources.avro_schema import (
    BRANCH_FIELD,
    AvroType,
    encode_field_default,
    encode_long_hex,
)

FRAME_HEADER_BYTES = 5


def framed_schema_id(value: Column) -> Column:
    """Extract the unsigned schema id from a framed value, or null if the value is not framed."""
    is_framed = (F.length(value) >= FRAME_HEADER_BYTES) & (
        substring(value, 1, 1) == b"\x00"
    )
    return when(is_framed, conv(F.hex(substring(value, 2, 4)), 16, 10).cast("bigint"))


def frame(schema_id: int, datum: Column) -> Column:
    return concat(lit(struct.pack(">BI", 0, schema_id & 0xFFFFFFFF)), datum)


def encode(value: Column, value_type: DataType, schema: AvroType) -> Column:
    """Encode a string, array or struct column as Avro, or null if it does not match the schema.

    Fields are matched by name. Schema fields missing from the column use their defaults, and
    fields missing from the schema are dropped.
    """
    return unhex(_encode_hex(value, value_type, schema))


def _encode_hex(value: Column, value_type: DataType, schema: AvroType) -> Column:
    """Encode the value as a hex string, since ``array_join`` accepts strings but not binary."""
    match schema.kind, value_type:
        case "union", _:
            branches = (
                concat(
                    lit(encode_long_hex(index)), _branch_hex(value, value_type, branch)
                )
                for index, branch in enumerate(schema.members)
            )
            return coalesce(*branches, _null_datum())
        case "null", _:
            return when(value.isNull(), "")
        case "string" | "bytes", StringType():
            return concat(_length_hex(octet_length(value)), F.hex(value))
        case "enum", StringType():
            symbols = (
                when(value == name, encode_long_hex(i))
                for i, name in enumerate(schema.symbols)
            )
            return coalesce(*symbols, _null_datum())
        case "array", ArrayType():
            items = transform(
                value,
                lambda item: _encode_hex(item, value_type.elementType, schema.item),
            )
            block = concat(_length_hex(size(value)), array_join(items, ""), lit("00"))
            return when(size(value) == 0, "00").when(~exists(items, isnull), block)
        case "record", StructType():
            fields = (
                (
                    _encode_hex(value[name], value_type[name].dataType, field_schema)
                    if name in value_type.names
                    else _default_hex(schema, name)
                )
                for name, field_schema in schema.fields.items()
            )
            return when(value.isNotNull(), concat(lit(""), *fields))
    return _null_datum()


def _branch_hex(value: Column, value_type: DataType, branch: AvroType) -> Column:
    datum = _encode_hex(value, value_type, branch)
    is_tagged = isinstance(value_type, StructType) and BRANCH_FIELD in value_type.names
    if is_tagged and branch.kind == "record":
        return when(value[BRANCH_FIELD] == branch.name, datum)
    return datum


def _varint_hex(zigzag: Column, max_bytes: int = 5) -> Column:
    """Encode a varint: 7 bits per byte, low bits first, continuation bit on all but the last."""
    last_byte = lpad(F.hex(zigzag), 2, "0")
    if max_bytes == 1:
        return last_byte
    high_bytes = _varint_hex(shiftright(zigzag, 7), max_bytes - 1)
    return when(zigzag < 0x80, last_byte).otherwise(
        concat(F.hex(zigzag % 0x80 + 0x80), high_bytes)
    )


def _length_hex(length: Column) -> Column:
    return _varint_hex(length.cast("bigint") * 2)


def _default_hex(record_schema: AvroType, field_name: str) -> Column:
    datum = encode_field_default(record_schema, field_name)
    return _null_datum() if datum is None else lit(datum.hex())


def _null_datum() -> Column:
    return lit(None).cast("string")
