"""Small test corpora. All text is synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

Corpus = list[tuple[int | None, str | None]]

# The operators' internal and output column names, added to the input with a different type to
# expose name collisions.
CONFLICTING_COLUMNS = (
    "identity row_key kept keep_id fingerprint ids id row first count"
    " score lang_pred label lines removed matches start tie suspect a.b"
).split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(num_words)
    )


def edge_case_corpus() -> Corpus:
    """Return nulls, blanks, ties, duplicate rows and ids, special characters and a very long text."""
    long_text = "\n".join(random_text(line % 5000, 12) for line in range(32_000))
    return [
        *[
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (4, "one"),
            (5, "one"),
            (6, "o ne"),
            (7, "on\ne"),
        ],
        *[(8, random_text(1, 300))] * 3,
        *[
            (9, random_text(2, 40)),
            (9, random_text(3, 40)),
            (None, random_text(2, 40)),
            (None, None),
        ],
        (-5, "Two WORDS"),
        (10, "ÉCOLE école İstanbul ΟΔΟΣ é 😀 日本語  x\x00y\x1cz\r\n\r\n  end "),
        (11, "It's 12345 <|endoftext|> a<|startoftext|>b !!! 'll .'s"),
        (2**62, long_text),
    ]


def make_documents_df(
    spark: SparkSession, corpus: Corpus, partitions: int = 3
) -> DataFrame:
    df = frame(
        spark,
        [{"doc_id": i, "text": text} for i, text in corpus],
        "doc_id long, text string",
    )
    return with_conflicting_columns(df.repartition(partitions))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(0.5).alias(name) for name in CONFLICTING_COLUMNS))


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
