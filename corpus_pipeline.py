"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir). The first three filter rows and leave all columns
unchanged. The last returns one row per packed chunk with its token ids.

The first stage drops null and empty texts; later stages treat both as the empty string. Long texts
are not truncated. Null ids sort last, both dedup stages keep one copy of duplicate rows, extra
columns do not affect the result, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from keyrelay.llm import exact_dedup, language_id, queries, simhash
from keyrelay.llm.tasks import limit_arrow_batches
from keyrelay.sources.storage import materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have a top language probability below 50%.

    The model is trained on all ``lang`` labels in the corpus. Unlabelled rows are scored too.
    """
    limit_arrow_batches(spark)
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs), min_score=0.5
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (the first on ties)."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster connected by a SimHash Hamming distance of at most 3."""
    limit_arrow_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    limit_arrow_batches(spark)
    return queries.training_pieces(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
