"""Re-encode a column of Avro datums with another schema, following Avro schema resolution rules."""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyrelay.sources.avro_columns import SKIP, VectorizedAvroReader
from keyrelay.sources.avro_schema import AvroType, encode_field_default

_BYTES = pa.large_binary()
_EMPTY_BYTES = pa.scalar(b"", _BYTES)
# An empty union matches no type, so a field resolved against it is skipped.
_DROPPED = AvroType("union")
_FLOATS = {"float": "<f4", "double": "<f8"}
# Allowed promotions from each writer type to other reader types.
_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}


def rewrite_datums(
    values: pa.Array,
    start: int,
    schema_ids: pa.Array,
    schemas: Mapping[int, AvroType],
    target: AvroType,
) -> pa.StructArray:
    """Return an ``is_readable`` flag and the re-encoded ``datum`` for each value.

    Values have the same format as in ``read_datums``. The datum is null if the value is
    incompatible with ``target``. Each list is encoded as at most one block.
    """
    reader = _Rewriter.of(values, start)
    rows = np.arange(len(values))
    ids = schema_ids.fill_null(-1).to_numpy()
    rewrite_fn = partial(reader.rewrite, target=target)
    datums = reader.by_choice(ids, schemas.items(), rows, rewrite_fn, _BYTES).cast(
        pa.binary()
    )
    is_readable = pa.array(np.isin(ids, list(schemas)) & ~reader.invalid)
    return pa.StructArray.from_arrays([is_readable, datums], ["is_readable", "datum"])


class _Rewriter(VectorizedAvroReader):
    def rewrite(self, schema: AvroType, rows: np.ndarray, target: AvroType) -> pa.Array:
        if schema.kind == "union":
            branches = self.indexes(rows, len(schema.members))
            rewrite_fn = partial(self.rewrite, target=target)
            return self.by_choice(
                branches, enumerate(schema.members), rows, rewrite_fn, _BYTES
            )
        candidates = target.members if target.kind == "union" else [target]
        compatible = [
            candidate for candidate in candidates if _schemas_match(schema, candidate)
        ]
        if not (compatible and len(rows)):
            self.read(schema, rows, SKIP)
            return pa.nulls(len(rows), _BYTES)
        resolved = min(compatible, key=lambda candidate: candidate.kind != schema.kind)
        datums = self._convert(schema, rows, resolved)
        return (
            datums
            if resolved is target
            else _concat_bytes(_encode_varints([candidates.index(resolved)])[0], datums)
        )

    def _convert(
        self, schema: AvroType, rows: np.ndarray, target: AvroType
    ) -> pa.Array:
        match schema.kind:
            case "record":
                encoded_fields = {
                    name: self.rewrite(
                        field_schema, rows, target.fields.get(name, _DROPPED)
                    )
                    for name, field_schema in schema.fields.items()
                }
                fields = (
                    encoded_fields.get(
                        name, pa.scalar(encode_field_default(target, name), _BYTES)
                    )
                    for name in target.fields
                )
                return _concat_bytes(pa.repeat(_EMPTY_BYTES, len(rows)), *fields)
            case "array" | "map":
                item_reader, offsets = self.items(schema, rows)
                item_rows = np.arange(offsets[-1])
                key_schema = AvroType("string")
                keys = (
                    [item_reader.rewrite(key_schema, item_rows, key_schema)]
                    if schema.kind == "map"
                    else []
                )
                datums = _concat_bytes(
                    *keys, item_reader.rewrite(schema.item, item_rows, target.item)
                )
                block = pc.binary_join(
                    pa.LargeListArray.from_arrays(offsets, datums), _EMPTY_BYTES
                )
                terminators = pa.array([b"", b"\x00"], _BYTES).take(
                    np.sign(np.diff(offsets))
                )
                return _concat_bytes(
                    _encode_varints(np.diff(offsets)), block, terminators
                )
            case "string" | "bytes":
                data = self.take(rows, self.varints(rows))
                is_text = "string" in (schema.kind, target.kind)
                data = (self.texts(*data) if is_text else self.stretches(*data)).cast(
                    _BYTES
                )
                return _concat_bytes(_encode_varints(pc.binary_length(data)), data)
            case "enum":
                codes = dict(
                    zip(
                        target.symbols,
                        _encode_varints(range(len(target.symbols))).to_pylist(),
                    )
                )
                default_code = codes.get(target.defaults.get("symbol"))
                remapped = pa.array(
                    [codes.get(name, default_code) for name in schema.symbols], _BYTES
                )
                return remapped.take(self.indexes(rows, len(schema.symbols)))
            case "int" | "long":
                numbers = self.varints(rows, schema.kind)
                if target.kind in _FLOATS:
                    return _encode_floats(numbers, target.kind)
                return _encode_varints(numbers)
        starts = self.cursors[rows]
        self.read(schema, rows, SKIP)
        data = self.stretches(starts, self.cursors[rows])
        if schema.kind == target.kind:
            return data
        # Only float-to-double promotion remains. Invalid rows have no bytes, so pad them.
        float_bytes = b"".join(value.ljust(4) for value in data.to_pylist())
        return _encode_floats(np.frombuffer(float_bytes, "<f4"), target.kind)


def _schemas_match(writer_schema: AvroType, target: AvroType) -> bool:
    if writer_schema.kind != target.kind:
        return target.kind in _PROMOTIONS.get(writer_schema.kind, ())
    return (writer_schema.name, writer_schema.size) == (target.name, target.size)


def _concat_bytes(*parts: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(*parts, _EMPTY_BYTES)


def _encode_varints(numbers) -> pa.Array:
    numbers = np.asarray(numbers, np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).astype(np.uint64)
    shifts = np.arange(
        0, max(1, int(zigzag.max(initial=0)).bit_length()), 7, dtype=np.uint64
    )
    shifted = zigzag[:, None] >> shifts
    encoded = (
        shifted & 0x7F | np.where(shifted > 0x7F, 0x80, 0).astype(np.uint64)
    ).astype(np.uint8)
    is_used = (shifted > 0) | (shifts == 0)
    return _binary_array_from_lengths(encoded[is_used], is_used.sum(axis=1))


def _encode_floats(numbers: np.ndarray, kind: str) -> pa.Array:
    converted = numbers.astype(_FLOATS[kind])
    return _binary_array_from_lengths(
        converted, np.full(len(numbers), converted.itemsize)
    )


def _binary_array_from_lengths(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.append(0, lengths.cumsum())), pa.py_buffer(data)]
    return pa.Array.from_buffers(_BYTES, len(lengths), buffers)
