"""BPE encoding that tokenizes text shared between documents only once per corpus.

Content-defined chunking with a rolling hash picks boundaries based only on the preceding bytes, so
a shared passage produces the same chunks at any offset. Spark counts the chunks, assigns each
shared chunk to one owner document for encoding, and joins the token ids to every document that
references it. Chunks can end mid-word, so the text around each boundary is re-encoded until it is
consistent with both sides.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, collect_set, count, struct

from keyrelay.llm.characters import mix32
from keyrelay.llm.documents import row_key, texts
from keyrelay.llm.tasks import (
    SLICE_BYTES,
    Batches,
    binary_array,
    bytes_and_offsets,
    map_batches,
    map_texts,
    ship_library,
    slice_batches,
)
from keyrelay.llm.tokenizer import (
    ID_TYPE,
    Encoder,
    ids_and_offsets,
    load_encoder,
    word_starts,
)
from keyrelay.operators.skew import salted_lookup_join
from keyrelay.sources.storage import materialize

_HASH_WINDOW = 32
_HASH_BASE = 0x01000193
_INITIAL_WINDOW_RADIUS = 8


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker.

    After ``min_bytes``, each byte ends the chunk with probability ``1 / 2 ** mask_bits``. A
    boundary is forced at ``max_bytes``.
    """

    mask_bits: int = 9
    min_bytes: int = 128
    max_bytes: int = 8192

    def chunks(self, text: bytes) -> list[bytes]:
        """Split UTF-8 text at character boundaries into chunks that concatenate to the input."""
        offsets = [0]
        for candidate in [*self._candidates(text), len(text)]:
            while candidate - offsets[-1] > self.max_bytes:
                offsets.append(_character_start(text, offsets[-1] + self.max_bytes))
            if candidate - offsets[-1] >= self.min_bytes:
                offsets.append(_character_start(text, candidate))
        return [
            text[start:end]
            for start, end in pairwise([*offsets, len(text)])
            if start < end
        ]

    def _candidates(self, text: bytes) -> Iterator[int]:
        for start in range(0, len(text), SLICE_BYTES):
            overlap = min(start, _HASH_WINDOW)
            block = np.frombuffer(text[start - overlap : start + SLICE_BYTES], np.uint8)
            # Vectorized polynomial rolling hash: each step doubles the width of every window.
            hashes, width = block.astype(np.uint32), 1
            while width < _HASH_WINDOW:
                hashes[width:] += hashes[:-width] * np.uint32(
                    pow(_HASH_BASE, width, 1 << 32)
                )
                width *= 2
            is_boundary = mix32(hashes[overlap:]) < 1 << (32 - self.mask_bits)
            yield from (np.flatnonzero(is_boundary) + (start + 1)).tolist()


def encode_documents(
    docs: DataFrame,
    tokenizer: str,
    chunker: Chunker = Chunker(),
    then: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
    schema: str = "doc_id long, ids array<int>",
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text.

    No special tokens are added. Null or empty text produces no ids. Every row is encoded, even if
    its ``doc_id`` is null or duplicated, and empty input returns an empty DataFrame. ``chunker``
    does not affect the result.

    ``then`` optionally transforms each output batch to a different ``schema`` in the same worker.
    This saves a downstream Python step from using a second worker and round-tripping the ids
    through the JVM.
    """
    corpus = texts(docs).withColumn("row_key", row_key())
    chunk_refs = materialize(chunk_references(corpus, chunker))
    # Both joins below use every column of this table so that Spark shuffles it only once.
    compressed_docs = _compress_texts(corpus)

    chunks_by_owner = (
        chunk_refs.groupBy("digest")
        .agg(F.min("row_key").alias("row_key"), count("*").alias("uses"))
        .where("uses > 1")
        .groupBy("row_key")
        .agg(collect_list("digest").alias("owned"))
    )
    owner_docs = compressed_docs.join(chunks_by_owner.hint("merge"), "row_key")
    encoded_chunks = _encode_owned_chunks(owner_docs, tokenizer, chunker).distinct()

    reusable_chunks = (
        salted_lookup_join(
            chunk_refs, encoded_chunks.hint("merge"), ["digest"], ["row_key"], "inner"
        )
        .groupBy("row_key")
        .agg(collect_set(struct("digest", "ids")).alias("reusable"))
    )
    joined = compressed_docs.join(reusable_chunks.hint("merge"), "row_key", "left")
    return map_batches(
        joined,
        lambda batches: map(then, _assemble_encodings(batches, tokenizer, chunker)),
        schema,
    )


def decode_documents(encoded_docs: DataFrame, tokenizer: str) -> DataFrame:
    """Decode ``ids`` into a new or replaced ``decoded`` column, preserving special tokens.

    A null ``ids`` array decodes to null; unknown ids are skipped.
    """
    ship_library(encoded_docs.sparkSession)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"ids": ids})],
            lambda batch: pc.list_value_length(batch[0]),
        )
        decoded = [load_decoder(tokenizer)(batch["ids"]) for batch in batches]
        return pa.chunked_array(decoded, pa.string()).combine_chunks()

    return encoded_docs.withColumn("decoded", decode("ids"))


@lru_cache(maxsize=1)
def load_decoder(definition: str) -> Callable[[pa.ListArray], pa.Array]:
    """Return the worker's cached decoder for lists of token ids. See ``decode_documents``."""
    tokenizer = load_encoder(definition).tokenizer
    if tokenizer.decoder is None:
        max_token_id = max(tokenizer.get_vocab().values())
        return make_id_formatter(map(tokenizer.id_to_token, range(max_token_id + 1)))

    def decode(ids: list[int | None] | None) -> str | None:
        if ids is None:
            return None
        return tokenizer.decode(
            [n for n in ids if n is not None and n >= 0], skip_special_tokens=False
        )

    return lambda id_lists: pa.array(
        [decode(ids.as_py()) for ids in id_lists], pa.string()
    )


def make_id_formatter(
    tokens: Iterable[str | None],
) -> Callable[[pa.ListArray], pa.Array]:
    """Build a function that formats id lists as space-separated tokens, skipping unknown ids."""
    vocab = pa.array(
        [*(f"{token} " if token else "" for token in tokens), ""], pa.large_string()
    )

    def format_ids(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(ID_TYPE)
        data, token_offsets = bytes_and_offsets(
            vocab.take(np.minimum(ids, len(vocab) - 1))
        )
        offsets = token_offsets[
            np.append(0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum())
        ]
        joined = pc.binary_slice(binary_array(data, offsets), 0, -1).view(pa.string())
        return (
            pc.if_else(id_lists.is_valid(), joined, None)
            if id_lists.null_count
            else joined
        )

    return format_ids


def chunk_references(corpus: DataFrame, chunker: Chunker) -> DataFrame:
    """Return a (``row_key``, ``digest``) row for each distinct chunk in a document's ``text``."""

    def hash_chunks(batches: Batches) -> Batches:
        for batch in batches:
            keys, digests = [], []
            text_by_key = dict(
                zip(batch["row_key"].to_pylist(), _to_utf8_bytes(batch["text"]))
            )
            for key, text in text_by_key.items():
                unique_digests = dict.fromkeys(map(_digest, chunker.chunks(text)))
                keys += [key] * len(unique_digests)
                digests += unique_digests
            yield pa.record_batch(
                {
                    "row_key": pa.array(keys, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                }
            )

    return map_texts(
        corpus.select("row_key", "text"), hash_chunks, "row_key long, digest binary"
    )


def merge_encodings(parts: list[tuple[bytes, bytes]], encoder: Encoder) -> bytes:
    """Merge consecutive (text, ids) parts into the token ids of the full text.

    A word-aligned window around each boundary is re-encoded. The result is spliced in if the
    window's two halves, encoded separately, match the trailing ids on the left and the leading ids
    on the right. Otherwise the window size is doubled.
    """
    if len(parts) <= 1:
        return parts[0][1] if parts else b""
    text = b"".join(part for part, _ in parts)

    def encode(start: int, end: int) -> bytes:
        return encoder.encode_one(text[start:end].decode())

    if not encoder.splits_at_words:
        return encode(0, len(text))
    starts = np.flatnonzero(word_starts(np.frombuffer(text, np.uint8)))
    word_bounds = np.concatenate([[0], starts, [len(text)]])
    # Invariant: `ids` is the encoding of `text[:merged_end]`.
    ids = bytearray(parts[0][1])
    merged_end = len(parts[0][0])
    part_spans = pairwise(accumulate(len(part) for part, _ in parts))
    for (boundary, end), (_, part_ids) in zip(part_spans, parts[1:]):
        radius = _INITIAL_WINDOW_RADIUS
        while merged_end < end:
            low = word_bounds[
                max(0, word_bounds.searchsorted(merged_end - radius, "right") - 1)
            ]
            high = word_bounds[word_bounds.searchsorted(min(end, boundary + radius))]
            if high > end:
                # No word starts in the rest of this part, so the next boundary's window covers it.
                break
            left_ids = encode(low, merged_end)
            right_ids = encode(boundary, high)
            if ids.endswith(left_ids) and part_ids.startswith(right_ids):
                ids[len(ids) - len(left_ids) :] = (
                    encode(low, high) + part_ids[len(right_ids) :]
                )
                merged_end = end
            elif (low, high) == (0, end):
                ids, merged_end = bytearray(encode(0, end)), end
            radius *= 2
    return bytes(ids)


def _compress_texts(corpus: DataFrame) -> DataFrame:
    """Compress texts to Zstandard frames, a third smaller than with shuffle compression alone."""

    def compress_batches(batches: Batches) -> Batches:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            frames = pa.array(
                [compressor.compress(text) for text in _to_utf8_bytes(batch["text"])],
                pa.binary(),
            )
            with_size = batch.append_column(
                "size", pc.binary_length(batch["text"]).cast(pa.int32())
            )
            yield with_size.select(["row_key", "doc_id", "size"]).append_column(
                "frame", frames
            )

    compressed = map_texts(
        corpus, compress_batches, "row_key long, doc_id long, size int, frame binary"
    )
    # Always true. Spark would otherwise infer it only for the inner join, preventing shuffle reuse.
    return compressed.where("row_key IS NOT NULL")


def _decompress_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in slice_batches(batches, lambda input_batch: input_batch["size"]):
        yield batch, [
            decompressor.decompress(frame) for frame in batch["frame"].to_pylist()
        ]


def _encode_owned_chunks(
    owner_docs: DataFrame, tokenizer: str, chunker: Chunker
) -> DataFrame:
    """Return the ``digest`` and compressed ``ids`` of the chunks in each row's ``owned`` list."""

    def encode_batches(batches: Batches) -> Batches:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch, doc_texts in _decompress_batches(batches):
            owned_digests = set(batch["owned"].flatten().to_pylist())
            chunks = {
                _digest(chunk): chunk
                for text in doc_texts
                for chunk in chunker.chunks(text)
            }
            digests = [digest for digest in chunks if digest in owned_digests]
            encodings = _encode_parts(
                [chunks[digest] for digest in digests], load_encoder(tokenizer)
            )
            columns = digests, [
                compressor.compress(_to_byte_planes(ids)) for ids in encodings
            ]
            yield pa.record_batch(
                [pa.array(column, pa.binary()) for column in columns], ["digest", "ids"]
            )

    return map_batches(owner_docs, encode_batches, "digest binary, ids binary")


def _assemble_encodings(batches: Batches, tokenizer: str, chunker: Chunker) -> Batches:
    """Encode each row's uncached text and merge it with the ids of its ``reusable`` chunks."""
    encoder = load_encoder(tokenizer)
    decompressor = zstandard.ZstdDecompressor()
    for batch, doc_texts in _decompress_batches(batches):
        digests, frames = (
            field.to_pylist() for field in batch["reusable"].flatten().flatten()
        )
        cache = dict(
            zip(digests, map(_from_byte_planes, map(decompressor.decompress, frames)))
        )
        documents = [
            (
                _merge_uncached_chunks(chunker.chunks(text), cache)
                if has_reusable
                else [(text, None)]
            )
            for text, has_reusable in zip(
                doc_texts, batch["reusable"].is_valid().to_pylist()
            )
        ]
        uncached_parts = [
            part for parts in documents for part, ids in parts if ids is None
        ]
        uncached_ids, merged_ids = iter(_encode_parts(uncached_parts, encoder)), []
        for parts in documents:
            encoded = [
                (part, next(uncached_ids) if ids is None else ids)
                for part, ids in parts
            ]
            merged_ids.append(merge_encodings(encoded, encoder))
        ids, offsets = ids_and_offsets(pa.array(merged_ids, pa.large_binary()))
        id_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.view(np.int32)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})


def _merge_uncached_chunks(
    chunks: list[bytes], cache: dict[bytes, bytes]
) -> list[tuple[bytes, bytes | None]]:
    """Pair cached chunks with their ids and merge each uncached run into one (text, None) part."""
    lookups = ((chunk, cache.get(_digest(chunk))) for chunk in chunks)
    parts = []
    for is_uncached, run in groupby(lookups, key=lambda part: part[1] is None):
        parts += [(b"".join(chunk for chunk, _ in run), None)] if is_uncached else run
    return parts


def _encode_parts(parts: list[bytes], encoder: Encoder) -> list[bytes]:
    ids, offsets = encoder.encode(pa.array(parts, pa.binary()))
    return [ids[start:end].tobytes() for start, end in pairwise(offsets)]


def _to_byte_planes(ids: bytes) -> bytes:
    """Transpose ids into byte planes (all first bytes, then second, etc.) to compress better."""
    return np.frombuffer(ids, np.uint8).reshape(-1, ID_TYPE.itemsize).T.tobytes()


def _from_byte_planes(planes: bytes) -> bytes:
    return np.frombuffer(planes, np.uint8).reshape(ID_TYPE.itemsize, -1).T.tobytes()


def _to_utf8_bytes(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.binary()).to_pylist()


def _digest(chunk: bytes) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16).digest()


def _character_start(text: bytes, position: int) -> int:
    while position < len(text) and text[position] & 0xC0 == 0x80:
        position += 1
    return position
