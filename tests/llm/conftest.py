import pytest

from keyrelay.llm.documents import BROADCAST_BYTES_SETTING
from keyrelay.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from keyrelay.llm.tokenizer import read_tokenizer
from keyrelay.operators.skew import HOT_KEY_ROWS_SETTING
from tests.llm.corpora import Corpus, edge_case_corpus
from tests.support import settings


@pytest.fixture(scope="session")
def odd() -> Corpus:
    return edge_case_corpus()


@pytest.fixture(scope="session")
def corpus(sample) -> Corpus:
    return [(row["doc_id"], row["text"]) for row in sample.rows("documents")]


@pytest.fixture(scope="session", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer(request) -> str:
    return read_tokenizer(request.param)


@pytest.fixture
def as_if_large(spark):
    """Force large-corpus query plans: disable broadcast joins and salt every frequent key."""
    large_corpus_conf = {
        BROADCAST_BYTES_SETTING: "-1",
        HOT_KEY_ROWS_SETTING: "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_corpus_conf):
        yield
