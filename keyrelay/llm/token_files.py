"""Store a tokenised corpus in binary files that support random access to individual tokens.

A corpus directory contains ``tokens/*.dac``, one file per range of documents, and ``index``, a
Parquet table of the segments in those files. Each task attempt writes its own file, and readers
only use files listed in the committed index, so executor loss cannot corrupt the corpus.

Segment layout (little-endian): the magic bytes ``DAC1``; the document count (u32); document ids
(i64 each); token offsets (i64 each, plus an end offset); a null mask (one byte per document, 1 for
a null id); then the tokens as directly addressable codes.
"""

import struct
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, floor, lit, sequence

from keyrelay.llm import dac
from keyrelay.llm.documents import row_key, texts
from keyrelay.llm.tasks import Batches, binary_array, map_batches, map_texts
from keyrelay.llm.tokenizer import load_encoder
from keyrelay.sources.storage import Folder, materialize

_MAGIC = b"DAC1"
_HEADER = struct.Struct("<4sI")
_INDEX_SCHEMA = (
    "file string, byte_offset long, byte_length long, first_token long, n_tokens long"
)
_TOKENS_PER_BUCKET = 1 << 20


class Segment(NamedTuple):
    """A block of consecutive documents. The tokens of document ``i`` start at ``offsets[i]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: dac.DacView


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode each text, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    ``path`` must be new and on a shared file system that pyarrow can open. Null or empty text
    encodes to just ``end_id``. Every row is written: null ids sort last, and rows that share an id
    are ordered by text hash. Empty input produces an empty corpus.
    """
    spark = docs.sparkSession
    if Folder(spark, path).names():
        raise FileExistsError(f"{path} is not empty")
    token_folder = Folder(spark, f"{path}/tokens")
    token_folder.create()
    folder_uri = token_folder.uri()

    def write_partition(batches: Batches) -> Batches:
        encoder = load_encoder(tokenizer)
        segments = []
        tokens_written = 0
        filename = f"{TaskContext.get().partitionId():010}-{uuid.uuid4().hex}.dac"
        filesystem, folder = _file_system(folder_uri)
        with filesystem.open_output_stream(f"{folder}/{filename}") as file:
            for batch in batches:
                ids, offsets = encoder.encode(batch["text"], end_id)
                index_entry = {"file": filename, "byte_offset": file.tell()}
                index_entry["byte_length"] = file.write(
                    _serialise_segment(batch["doc_id"], offsets, ids)
                )
                segments.append(
                    {**index_entry, "first_token": tokens_written, "n_tokens": len(ids)}
                )
                tokens_written += len(ids)
        if segments:
            yield pa.RecordBatch.from_pylist(segments)

    sort_keys = col("doc_id").asc_nulls_last(), "tie"
    partitioned = (
        texts(docs).withColumn("tie", row_key()).repartitionByRange(*sort_keys)
    )
    segments = materialize(
        map_texts(
            partitioned.sortWithinPartitions(*sort_keys), write_partition, _INDEX_SCHEMA
        )
    )

    # This unpartitioned window only processes one row per file.
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = segments.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    base_offsets = totals.select(
        "file", coalesce(F.sum("tokens").over(preceding_files), lit(0)).alias("base")
    )
    index = segments.join(base_offsets, "file").withColumn(
        "first_token", expr("first_token + base")
    )
    index.drop("base").write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers packed into a single binary value.
    """
    folder_uri = Folder(spark, f"{path}/tokens").uri()

    def read_segments(batches: Batches) -> Batches:
        for index_entry in (row for batch in batches for row in batch.to_pylist()):
            doc_ids, offsets, tokens = _open_indexed_segment(folder_uri, index_entry)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": offsets[:-1] + index_entry["first_token"],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(tokens.all(), offsets),
                }
            )

    # Index rows are tiny but expensive to process, so their partitions must not be coalesced.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = read_index(spark, path).repartition(num_partitions, "file", "byte_offset")
    return map_batches(
        index, read_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Look up the ``token`` at each corpus ``position``, dropping null or out-of-range positions."""
    spark = positions.sparkSession
    folder_uri = Folder(spark, f"{path}/tokens").uri()

    def read_tokens(batches: Batches) -> Batches:
        for batch in batches:
            starts = np.flatnonzero(
                np.diff(batch["first_token"].to_numpy(), prepend=-1)
            )
            positions_by_segment = np.split(batch["position"].to_numpy(), starts[1:])
            for entry, token_positions in zip(
                batch.take(starts).to_pylist(), positions_by_segment
            ):
                tokens = _open_indexed_segment(folder_uri, entry).tokens.at(
                    token_positions - entry["first_token"]
                )
                yield pa.record_batch(
                    {"position": token_positions, "token": tokens.astype(np.int64)}
                )

    first = col("first_token")
    last = expr("first_token + n_tokens - 1")
    buckets = sequence(*(floor(bound / _TOKENS_PER_BUCKET) for bound in (first, last)))
    joined = (
        positions.select(col("position").cast("bigint"))
        .withColumn("bucket", floor(col("position") / _TOKENS_PER_BUCKET))
        .join(read_index(spark, path).withColumn("bucket", explode(buckets)), "bucket")
        .where(col("position").between(first, last))
    )
    return map_batches(
        joined.sortWithinPartitions("position"),
        read_tokens,
        "position long, token long",
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def open_segment(file_uri: str, byte_offset: int, byte_length: int) -> Segment:
    """Open a segment without Spark, e.g. from a data loader. Local files are memory-mapped."""
    filesystem, path = _file_system(file_uri)
    with filesystem.open_input_file(path) as file:
        file.seek(byte_offset)
        data = memoryview(file.read_buffer(byte_length))
    if len(data) != byte_length or bytes(data[: len(_MAGIC)]) != _MAGIC:
        raise OSError(f"{file_uri} has no whole segment at byte {byte_offset}")
    _, n_docs = _HEADER.unpack_from(data)
    doc_table = np.frombuffer(data, "<i8", 2 * n_docs + 1, _HEADER.size).copy()
    is_null = np.frombuffer(data, bool, n_docs, _HEADER.size + doc_table.nbytes)
    tokens = dac.DacView(data[_HEADER.size + doc_table.nbytes + n_docs :])
    return Segment(
        pa.array(doc_table[:n_docs], mask=is_null), doc_table[n_docs:], tokens
    )


def _open_indexed_segment(folder_uri: str, index_entry: dict) -> Segment:
    return open_segment(
        f"{folder_uri}/{index_entry['file']}",
        index_entry["byte_offset"],
        index_entry["byte_length"],
    )


def _serialise_segment(
    doc_ids: pa.Array, offsets: np.ndarray, ids: np.ndarray
) -> bytes:
    doc_table = np.concatenate([doc_ids.fill_null(0).to_numpy(), offsets]).astype("<i8")
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    return b"".join(
        [_HEADER.pack(_MAGIC, len(doc_ids)), doc_table, is_null, dac.encode(ids)]
    )


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return (
        fs.LocalFileSystem(use_mmap=True)
        if filesystem.type_name == "local"
        else filesystem
    ), path
