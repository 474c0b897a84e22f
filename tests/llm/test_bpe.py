"""Tests that per-word and chunked encoding match the reference tokenizer on full texts."""

import hashlib
import json
import random
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from keyrelay.llm import queries
from keyrelay.llm.chunked_bpe import (
    Chunker,
    decode_documents,
    encode_documents,
    merge_encodings,
)
from keyrelay.llm.tokenizer import ID_TYPE, Encoder, read_tokenizer
from tests.llm.corpora import make_documents_df, random_text
from tests.support import assert_same_rows, frame

# Synthetic fragments whose combinations cover the edge cases of the pre-tokenizer rules.
FRAGMENTS = [
    *"ab Z\n\n\t\r\x0b\x1c\x85     　.,!:'12éµªßÿ×İΣ́가日😀",
    *(
        "  ",
        "'s",
        "'ll",
        "the",
        " The",
        "tion",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "|>",
    ),
]


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]


def reference_token_ids(reference: Tokenizer, text: str | None) -> list[int]:
    return reference.encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(encoder: Encoder, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(texts))
    for text, token_ids in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
        assert token_ids.tolist() == reference_token_ids(encoder.tokenizer, text), text


def test_per_word_encoding_matches_full_text_encoding(tokenizer):
    encoder = Encoder(tokenizer)
    assert encoder.splits_at_words
    assert_matches_reference_tokenizer(encoder, make_edge_case_texts(5000))


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_tokenizer(queries.BYTE_TOKENIZER))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(definition))
    assert not encoder.splits_at_words
    assert_matches_reference_tokenizer(encoder, make_edge_case_texts(100))


def test_merge_encodings_repairs_arbitrary_chunk_boundaries(tokenizer):
    encoder = Encoder(tokenizer)
    rng = random.Random(1)
    for text in [*make_edge_case_texts(1500), "ab" * 200, " " * 100 + "x"]:
        boundaries = sorted({0, len(text), *rng.choices(range(len(text) + 1), k=6)})
        chunks = [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
        merged = merge_encodings(
            [(chunk.encode(), encoder.encode_one(chunk)) for chunk in chunks], encoder
        )
        assert np.frombuffer(merged, ID_TYPE).tolist() == reference_token_ids(
            encoder.tokenizer, text
        ), chunks


def test_repair_window_expands_on_mismatch_and_encodes_long_word_once(
    tokenizer, monkeypatch
):
    encoder, lengths = Encoder(tokenizer), []
    encode_one = encoder.encode_one
    monkeypatch.setattr(
        encoder, "encode_one", lambda t: lengths.append(len(t)) or encode_one(t)
    )
    word = "日本語" * 50
    assert merge_encodings(
        [(word.encode(), encode_one(word))] * 200, encoder
    ) == encode_one(word * 200)
    assert sum(lengths) < 210 * len(word)

    left = random_text(1, 40)
    right = random_text(2, 40)
    corrupted = [
        (left.encode(), encode_one(left)),
        (right.encode(), encode_one("something else")),
    ]
    assert merge_encodings(corrupted, encoder) == encode_one(left + right)


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, tokenizer):
    docs = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF62') AS text")
    expected = reference_token_ids(Tokenizer.from_str(tokenizer), "a\ufffdb")
    assert encode_documents(docs, tokenizer).collect() == [(0, expected)]


def test_chunks_are_shift_resistant_and_end_on_character_boundaries():
    chunker = Chunker()
    text = (random_text(0, 20_000) + "é日😀" * 5000).encode()
    chunks = chunker.chunks(text)
    shifted = chunker.chunks(b"a new beginning " + text)
    assert "".join(chunk.decode() for chunk in chunks) == text.decode()
    assert len(chunks) > 100 and max(map(len, chunks)) <= chunker.max_bytes + 3
    assert len(set(shifted) - set(chunks)) <= 2


def test_sample_corpus_matches_reference_and_shuffles_text_once(
    spark, sample, corpus, capsys
):
    reference = Tokenizer.from_str(read_tokenizer(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in corpus:
        ids = reference_token_ids(reference, text)
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts))
        )
    result = queries.encoded_texts(spark, sample.path)
    assert sorted(result.collect()) == sorted(expected)
    result.explain()
    assert re.search(r"ReusedExchange \[.*frame", capsys.readouterr().out)


def test_edge_cases_and_repeated_passage_match_reference(
    spark, odd, tokenizer, as_if_large
):
    reference = Tokenizer.from_str(tokenizer)
    passage = "".join(make_edge_case_texts(40))
    corpus = odd + [
        (100 + n, random_text(n, n) + passage + random_text(-n, 5)) for n in range(30)
    ]
    encoded = encode_documents(
        make_documents_df(spark, corpus), tokenizer, Chunker(6, 16, 256)
    )
    expected_ids = [
        (doc_id, reference_token_ids(reference, text)) for doc_id, text in corpus
    ]
    expected = [
        {
            "doc_id": doc_id,
            "ids": ids,
            "decoded": reference.decode(ids, skip_special_tokens=False),
        }
        for doc_id, ids in expected_ids
    ]
    assert_same_rows(decode_documents(encoded, tokenizer), expected)


def test_decoding_skips_unknown_ids_and_keeps_nulls(spark, tokenizer):
    df = frame(
        spark,
        [{"ids": None}, {"ids": []}, {"ids": [-1, 0, None, 10**6]}],
        "ids array<int>",
    )
    assert [row.decoded for row in decode_documents(df, tokenizer).collect()] == [
        None,
        "",
        "!",
    ]


def test_empty_corpus(spark, tokenizer):
    encoded = encode_documents(make_documents_df(spark, []), tokenizer)
    assert decode_documents(encoded, tokenizer).collect() == []
