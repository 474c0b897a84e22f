"""Run Python transforms on Arrow batches of bounded size."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

import keyrelay

Batches = Iterator[pa.RecordBatch]
BatchTransform = Callable[[Batches], Batches]

# Target bytes of text a task processes at once. A larger document is still processed whole.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by local-mode workers. On a cluster, use ``--py-files``."""
    sc = spark.sparkContext
    package_dir = Path(keyrelay.__file__).resolve().parent
    is_local = sc.master.partition("[")[0] == "local"
    if is_local and not any(
        Path(added_file).stem == package_dir.name for added_file in sc.listFiles
    ):
        archive_path = f"{tempfile.mkdtemp(prefix='keyrelay-')}/{package_dir.name}.zip"
        with ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        sc.addPyFile(archive_path)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to SLICE_BYTES, unless a limit is already configured.

    The JVM keeps several off-heap copies of each batch. Only jobs call this; operators do not
    modify the session configuration.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))


def map_batches(
    df: DataFrame, transform: BatchTransform, schema: str | pa.Schema
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(
        transform, schema if isinstance(schema, str) else from_arrow_schema(schema)
    )


def map_texts(
    df: DataFrame, transform: BatchTransform, schema: str | pa.Schema
) -> DataFrame:
    """Transform partitions in slices of bounded ``text`` size, replacing invalid UTF-8 with U+FFFD."""
    return map_batches(
        df,
        lambda batches: transform(
            map(_repair_utf8, slice_batches(batches, _text_bytes))
        ),
        schema,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], pa.Array],
) -> Batches:
    """Split each batch whenever its cumulative row size reaches a multiple of SLICE_BYTES."""
    for batch in batches:
        sizes = get_row_sizes(batch).fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((sizes.cumsum() - sizes) // SLICE_BYTES, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
            # Arrow's allocator would otherwise retain the memory freed while processing the slice.
            pa.default_memory_pool().release_unused()


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _text_bytes(batch: pa.RecordBatch) -> pa.Array:
    return pc.binary_length(batch["text"])


def _repair_utf8(batch: pa.RecordBatch) -> pa.RecordBatch:
    try:
        batch["text"].validate(full=True)
    except pa.ArrowInvalid:
        texts = [
            text.decode(errors="replace")
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        return batch.set_column(
            batch.schema.get_field_index("text"), "text", pa.array(texts)
        )
    return batch
