"""Jobs that run the corpus operators with production settings on a directory of tables.

Jobs with large outputs return checksums instead, so that runs can be compared.
"""

import hashlib
from collections.abc import Callable
from functools import lru_cache
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from keyrelay.llm import (
    chunked_bpe,
    exact_dedup,
    language_id,
    license_scan,
    line_dedup,
    packing,
    simhash,
    token_files,
    top_k,
)
from keyrelay.llm.tasks import limit_arrow_batches
from keyrelay.llm.tokenizer import load_encoder, read_tokenizer
from keyrelay.sources.storage import scratch_dir
from keyrelay.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Limit the session's Arrow batch size for text processing and read the documents table."""
    limit_arrow_batches(spark)
    return spark.read.parquet(table_path(tables, "documents"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document with previously seen multi-line chunks and long lines removed."""
    return line_dedup.remove_repeated_chunks(read_documents(spark, tables))


def encoded_texts(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    tokenizer = read_tokenizer(WORD_TOKENIZER, tokenizer_dir)

    def compute_checksums(encoded: pa.RecordBatch) -> pa.RecordBatch:
        ids = encoded["ids"]
        return pa.record_batch(
            {
                "doc_id": encoded["doc_id"],
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids_sha256": _sha256(_make_decimal_formatter(tokenizer)(ids)),
                "decoded_sha256": _sha256(chunked_bpe.load_decoder(tokenizer)(ids)),
            }
        )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    docs = read_documents(spark, tables)
    return chunked_bpe.encode_documents(
        docs, tokenizer, then=compute_checksums, schema=schema
    )


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language using a model trained without the ``held_out`` third."""
    docs = read_documents(spark, tables)
    predictions = language_id.identify_languages(docs, corpus_language_model(docs))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's declared licenses and the locations of the notices."""
    return license_scan.scan_licenses(read_documents(spark, tables))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by quantised inner product."""
    limit_arrow_batches(spark)
    embeddings = spark.read.parquet(table_path(tables, "embeddings"))
    vectors = embeddings.select(
        "vec_id", top_k.quantise(col("embedding"), 64).alias("vector")
    )
    return top_k.top_k_inner_products(
        vectors.where(col("vec_id") % 20 == 0), vectors, k=20
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicates(read_documents(spark, tables))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def stored_tokens(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and summarise each document."""
    tokenizer = read_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    with scratch_dir(spark) as scratch:
        path = output or scratch
        token_files.write_token_files(
            read_documents(spark, tables), path, tokenizer, end_id=2
        )
    stored_docs = token_files.read_token_files(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece within the 2048-token training sequences."""
    return training_pieces(read_documents(spark, tables), tokenizer_dir).drop("ids")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, tables)).drop(
        "identity"
    )


def corpus_language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Train a language ID model on the corpus's labels, holding out a third for evaluation."""
    return language_id.train_language_model(docs.where(~_is_held_out()))


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the pieces from ``pack_documents`` with an added checksum of their token ids."""
    pieces = packing.pack_documents(
        docs, read_tokenizer(BYTE_TOKENIZER, tokenizer_dir), end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def result_sql(name: str) -> str:
    """Load ``sql/NAME.sql``, a job's DuckDB reference query, which is not designed to scale."""
    return (resources.files("keyrelay.llm") / "sql" / f"{name}.sql").read_text("utf-8")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


@lru_cache(maxsize=1)
def _make_decimal_formatter(tokenizer: str) -> Callable[[pa.ListArray], pa.Array]:
    max_token_id = max(load_encoder(tokenizer).tokenizer.get_vocab().values())
    return chunked_bpe.make_id_formatter(map(str, range(max_token_id + 1)))


def _sha256(texts: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(text.as_buffer()).hexdigest() for text in texts], pa.string()
    )
