"""Round-trip tests for directly addressable codes (DACs) and DAC-encoded token files."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyrelay.llm import dac, queries, token_files
from keyrelay.llm.__main__ import main
from keyrelay.llm.tokenizer import ID_TYPE, read_tokenizer
from tests.llm.corpora import make_documents_df, nulls_last
from tests.support import assert_same_rows, frame, collect_rows


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(queries.WORD_TOKENIZER)


def expected_token_bytes(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], ID_TYPE
    ).tobytes()


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300) | st.just(0)))
def test_dac_round_trip(values):
    view = dac.DacView(dac.encode(np.array(values, ID_TYPE)))
    assert view.all().tolist() == values
    assert view.at(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_compresses_skewed_ids_using_multiple_levels():
    rng = np.random.default_rng(0)
    values = np.minimum(rng.zipf(1.3, 100_000), 50_000).astype(ID_TYPE)
    encoded = dac.encode(values)
    positions = rng.integers(len(values), size=5000)
    assert len(dac.optimal_widths(values)) >= 3 and 8 * len(encoded) < 9 * len(values)
    assert (dac.DacView(encoded).at(positions) == values[positions]).all()
    with pytest.raises(IndexError):
        dac.DacView(encoded).at([len(values)])


def test_sample_corpus_matches_reference(spark, sample, corpus, definition):
    tokenizer = Tokenizer.from_str(definition)
    expected = []
    start = 0
    for doc_id, text in sorted(corpus):
        token_bytes = expected_token_bytes(tokenizer, text)
        expected.append((doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes)))
        start += len(token_bytes) // 4
    assert sorted(queries.stored_tokens(spark, sample.path).collect()) == expected


def test_handles_edge_case_rows_and_random_access(spark, odd, definition, tmp_path):
    path = str(tmp_path / "a corpus")
    tokenizer = Tokenizer.from_str(definition)
    token_files.write_token_files(
        make_documents_df(spark, odd), path, definition, end_id=2
    )
    # Simulate a partial file left by a task attempt on a lost executor.
    (tmp_path / "a corpus/tokens/0000000000-lost.dac").write_bytes(b"DAC1 cut short")

    stored_rows = collect_rows(
        token_files.read_token_files(spark, path).orderBy("start")
    )
    assert [row["doc_id"] for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in odd), key=nulls_last
    )
    assert_same_rows(
        [{"doc_id": row["doc_id"], "ids": row["ids"]} for row in stored_rows],
        [
            {"doc_id": doc_id, "ids": expected_token_bytes(tokenizer, text)}
            for doc_id, text in odd
        ],
    )
    tokens = np.frombuffer(b"".join(row["ids"] for row in stored_rows), ID_TYPE)
    valid_positions = [*range(0, len(tokens), 997), 0, len(tokens) - 1]
    positions_df = frame(
        spark,
        [{"position": pos} for pos in [*valid_positions, -1, len(tokens), None]],
        "position long",
    )
    assert sorted(token_files.tokens_at(positions_df, path).collect()) == sorted(
        (pos, tokens[pos]) for pos in valid_positions
    )


def test_empty_corpus_is_written_and_never_overwritten(spark, definition, tmp_path):
    token_files.write_token_files(
        make_documents_df(spark, []), str(tmp_path), definition, end_id=2
    )
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            make_documents_df(spark, []), str(tmp_path), definition, end_id=2
        )


def test_truncated_file_raises_error(tmp_path):
    (tmp_path / "short.dac").write_bytes(b"DAC1")
    with pytest.raises(OSError, match="no whole segment"):
        token_files.open_segment((tmp_path / "short.dac").as_uri(), 0, 100)


def test_cli_writes_token_files(spark, tmp_path):
    make_documents_df(spark, [(1, "a")]).write.parquet(f"{tmp_path}/documents.parquet")
    main(["stored_tokens", f"--tables={tmp_path}", f"--output={tmp_path}/out"])
    stored_df = token_files.read_token_files(spark, f"{tmp_path}/out/token_files")
    report_df = spark.read.parquet(f"{tmp_path}/out/stored_tokens")
    assert (
        stored_df.drop("ids").collect()
        == report_df.drop("ids_crc32").collect()
        == [(1, 0, 2)]
    )
