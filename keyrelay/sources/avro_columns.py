"""Vectorized decoding of a column of Avro datums with NumPy.

Spark's ``from_avro`` needs a connector jar and one schema per call, and it drops the record names
of union branches, which identify the source kind. This reader decodes all values in an Arrow batch
together, with one cursor per value, so the Python overhead is per field rather than per record.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa

from keyrelay.sources.avro_schema import BRANCH_FIELD, AvroType, is_flat, takes_no_bytes

SKIP = pa.null()

_NUMBER_BITS = {"int": 32, "long": 64}
_BULK_SCAN_ITEMS = 64
_BULK_SCAN_BYTES = 1 << 16
# An array can declare any number of zero-byte items, but a materialized list must fit in a row.
_MAX_LIST_ITEMS = 1 << 24


def read_datums(
    values: pa.Array,
    start: int,
    schema_ids: pa.Array,
    schemas: Mapping[int, AvroType],
    target: pa.DataType,
) -> pa.Array:
    """Decode the datum at byte offset ``start`` of each value, ignoring trailing bytes.

    ``target`` may contain structs, lists and strings. Fields are matched by name, a struct's
    ``kind`` holds the Avro record name, and fields missing from the writer schema are null. The
    whole result is null for a value with an unknown schema or a truncated or invalid datum.
    """
    reader = VectorizedAvroReader.of(values, start)
    rows = np.arange(len(values))
    ids = schema_ids.fill_null(-1).to_numpy()
    read_fn = partial(reader.read, target=target)
    datums = reader.by_choice(ids, schemas.items(), rows, read_fn, target)
    return datums.take(pa.array(rows, mask=reader.invalid))


class VectorizedAvroReader:
    """An Avro binary decoder with one cursor per row.

    Methods take ascending row indices, advance those cursors and return results in the same order.
    """

    def __init__(self, data: np.ndarray, cursors: np.ndarray, ends: np.ndarray):
        self._data = data
        self.cursors = cursors
        self._ends = ends
        self.invalid = np.zeros(len(cursors), bool)

    @classmethod
    def of(cls, values: pa.Array, start: int) -> Self:
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        starts, ends = bounds[:-1] + start, bounds[1:]
        return cls(np.frombuffer(data or b"", np.uint8), np.minimum(starts, ends), ends)

    def read(self, schema: AvroType, rows: np.ndarray, target: pa.DataType) -> pa.Array:
        match schema.kind if len(rows) else "null":
            case "union":
                branches = self.indexes(rows, len(schema.members))
                read_fn = partial(self.read, target=target)
                return self.by_choice(
                    branches, enumerate(schema.members), rows, read_fn, target
                )
            case "record":
                return self._records(schema, rows, target)
            case "array" if pa.types.is_list(target):
                item_reader, offsets = self.items(schema, rows)
                values = item_reader.read(
                    schema.item, np.arange(offsets[-1]), target.value_type
                )
                return pa.ListArray.from_arrays(offsets, values, target)
            case "array" if takes_no_bytes(schema.item):
                self._count_items(rows)
            case "array" | "map":
                self._skip_items(schema, rows)
            case "string" if pa.types.is_string(target):
                return self.texts(*self.take(rows, self.varints(rows)))
            case "string" | "bytes":
                self.take(rows, self.varints(rows))
            case "enum":
                indexes = self.indexes(rows, len(schema.symbols))
                if pa.types.is_string(target):
                    return pa.array(schema.symbols, target).take(indexes)
            case "int" | "long":
                self.varints(rows, schema.kind)
            case "boolean":
                starts, ends = self.take(rows, 1)
                self.invalid[rows[ends > starts]] |= (
                    self._data[starts[ends > starts]] > 1
                )
            case "float" | "double" | "fixed":
                self.take(rows, schema.size)
        return pa.nulls(len(rows), target)

    def by_choice(
        self,
        choices: np.ndarray,
        schemas: Iterable[tuple[int, AvroType]],
        rows: np.ndarray,
        read_fn: Callable[[AvroType, np.ndarray], pa.Array],
        result: pa.DataType,
    ) -> pa.Array:
        """Apply ``read_fn`` with the schema each row selects in ``choices``; null if unknown."""
        chunks = [pa.nulls(1, result)]
        take_indices = np.zeros(len(rows), np.int64)
        for choice, schema in schemas:
            selected = np.flatnonzero((choices == choice) & ~self.invalid[rows])
            if len(selected):
                take_indices[selected] = sum(map(len, chunks)) + np.arange(
                    len(selected)
                )
                chunks.append(read_fn(schema, rows[selected]))
        return (
            pa.nulls(len(rows))
            if result == SKIP
            else pa.concat_arrays(chunks).take(take_indices)
        )

    def items(self, schema: AvroType, rows: np.ndarray) -> tuple[Self, np.ndarray]:
        """Return a reader over the flattened array or map items, and each row's offsets into it."""
        if schema.kind == "array" and takes_no_bytes(schema.item):
            counts = self._count_items(rows)
            self.invalid[rows] |= counts > _MAX_LIST_ITEMS
            starts = self.cursors[rows].repeat(np.where(self.invalid[rows], 0, counts))
        else:
            starts = np.sort(self._skip_items(schema, rows))
        offsets = np.append(
            0, np.searchsorted(starts, self.cursors[rows], side="right")
        )
        return (
            type(self)(self._data, starts, np.append(starts, len(self._data))[1:]),
            offsets,
        )

    def texts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        raw_values = self.stretches(starts, ends)
        try:
            return raw_values.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [value.decode("utf-8", "replace") for value in raw_values.to_pylist()]
            )

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        # View the buffer as alternating byte ranges and gaps, then select only the ranges.
        bounds = np.column_stack([starts, ends]).ravel()
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self._data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        return segments.take(np.arange(0, len(segments), 2))

    def indexes(self, rows: np.ndarray, count: int) -> np.ndarray:
        indexes = self.varints(rows)
        self.invalid[rows] |= (indexes < 0) | (indexes >= count)
        return np.where(self.invalid[rows], 0, indexes)

    def varints(self, rows: np.ndarray, kind: str = "long") -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        active = np.arange(len(rows))
        shift = 0
        while len(active):
            starts, ends = self.take(rows[active], 1)
            active = active[ends > starts]
            byte = self._data[starts[ends > starts]]
            zigzag[active] |= (byte & 0x7F).astype(np.uint64) << shift
            if (bits_left := _NUMBER_BITS[kind] - shift) < 7:
                self.invalid[rows[active]] |= byte >> bits_left > 0
                break
            active, shift = active[byte > 0x7F], shift + 7
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def take(
        self, rows: np.ndarray, sizes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume ``sizes`` bytes per row and return their bounds. Invalid rows do not advance."""
        starts = self.cursors[rows]
        self.invalid[rows] |= (sizes < 0) | (sizes > self._ends[rows] - starts)
        self.cursors[rows] = ends = starts + np.where(self.invalid[rows], 0, sizes)
        return starts, ends

    def _records(
        self, schema: AvroType, rows: np.ndarray, target: pa.DataType
    ) -> pa.Array:
        target_types = (
            {field.name: field.type for field in target}
            if pa.types.is_struct(target)
            else {}
        )
        decoded = {
            name: self.read(field_schema, rows, target_types.get(name, SKIP))
            for name, field_schema in schema.fields.items()
        }
        if not target_types:
            return pa.nulls(len(rows), target)
        decoded[BRANCH_FIELD] = pa.repeat(schema.name, len(rows))
        columns = [
            decoded.get(name, pa.nulls(len(rows), dtype))
            for name, dtype in target_types.items()
        ]
        return pa.StructArray.from_arrays(columns, fields=list(target))

    def _skip_items(self, schema: AvroType, rows: np.ndarray) -> np.ndarray:
        """Skip array or map items in lockstep across rows and return their start offsets."""
        remaining = np.zeros(len(rows), np.int64)
        starts = []
        while len(rows):
            if remaining.max() > _BULK_SCAN_ITEMS * len(rows) and is_flat(schema.item):
                for i in np.flatnonzero(remaining > _BULK_SCAN_ITEMS):
                    starts.append(self._leap(schema, rows[i], int(remaining[i])))
                    remaining[i] -= len(starts[-1])
            if not remaining.all():
                remaining[remaining == 0] = self._block_counts(rows[remaining == 0])
            has_more = (remaining > 0) & ~self.invalid[rows]
            rows = rows[has_more]
            remaining = remaining[has_more] - 1
            starts.append(self.cursors[rows])
            self._skip_item(schema, rows)
        return np.concatenate(starts)

    def _leap(self, schema: AvroType, row: int, count: int) -> np.ndarray:
        """Skip up to ``count`` items of one row in bulk and return their start offsets.

        Speculatively parses an item at every byte offset, then follows the actual item boundaries.
        """
        start, end = self.cursors[row], self._ends[row]
        candidates = np.arange(min(end - start, _BULK_SCAN_BYTES))
        probe = VectorizedAvroReader(
            self._data, start + candidates, np.full(len(candidates), end)
        )
        probe._skip_item(schema, candidates)
        next_offsets = np.where(probe.invalid, 0, probe.cursors - start).tolist()
        offset = 0
        starts = []
        while (
            len(starts) < count and offset < len(next_offsets) and next_offsets[offset]
        ):
            starts.append(offset)
            offset = next_offsets[offset]
        self.cursors[row] += offset
        return start + np.array(starts, np.int64)

    def _skip_item(self, schema: AvroType, rows: np.ndarray) -> None:
        if schema.kind == "map":
            self.take(rows, self.varints(rows))
        self.read(schema.item, rows, SKIP)

    def _count_items(self, rows: np.ndarray) -> np.ndarray:
        """Skip arrays of zero-byte items block by block and return their item counts."""
        totals = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        while len(active):
            counts = self._block_counts(rows[active])
            totals[active] += counts.clip(max=_MAX_LIST_ITEMS + 1)
            active = active[(counts > 0) & ~self.invalid[rows[active]]]
        return totals

    def _block_counts(self, rows: np.ndarray) -> np.ndarray:
        """Read block item counts. A negative count is followed by the block's size in bytes."""
        counts = self.varints(rows)
        sizes = self.varints(rows[counts < 0])
        self.invalid[rows[counts < 0]] |= sizes < 0
        self.invalid[rows] |= np.abs(counts) < 0
        return np.abs(counts)
