"""Tests that sequence packing preserves all tokens, leaves no gaps and keeps padding low."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyrelay.llm import queries
from keyrelay.llm.packing import (
    Piece,
    PiecePool,
    best_subset_sum,
    pack_documents,
    padded_sequences,
)
from keyrelay.llm.tokenizer import ID_TYPE, read_tokenizer
from tests.llm.corpora import Corpus, make_documents_df
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(queries.BYTE_TOKENIZER)


def tokenize_corpus(
    corpus: Corpus, tokenizer_json: str
) -> list[tuple[int | None, np.ndarray]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [
        (
            doc_id,
            np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
                ID_TYPE,
            ),
        )
        for doc_id, text in corpus
    ]


def sequence_lengths(pieces: list[dict]) -> list[int]:
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == end_offsets[piece["sequence_id"]] and piece["length"] > 0
        )
        end_offsets[piece["sequence_id"]] += piece["length"]
    return list(end_offsets.values())


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=4),
    st.integers(0, 100),
)
def test_best_subset_sum_matches_brute_force(length_counts, capacity):
    counts = product(*(range(available + 1) for available in length_counts.values()))
    sums = (
        sum(length * count for length, count in zip(length_counts, chosen))
        for chosen in counts
    )
    subset = best_subset_sum(length_counts.items(), capacity)
    assert sum(subset) == max(total for total in sums if total <= capacity)
    assert Counter(subset) <= Counter(length_counts)


@pytest.mark.parametrize(
    ("lengths", "max_slack", "expected"),
    [
        ([5, 4, 4, 3, 2, 2], 10, [[5, 2, 3], [4, 2, 4]]),
        ([6, 6, 6], 10, [[6], [6], [6]]),
        ([6, 6, 6], 1, [[6, 4], [6, 2]]),
    ],
)
def test_splits_pieces_only_when_max_slack_is_exceeded(lengths, max_slack, expected):
    pool = PiecePool(capacity=10, max_slack=max_slack)
    for length in lengths:
        pool.add(Piece(0, length, 0, np.zeros(length)))
    assert [
        [len(piece.ids) for piece in sequence] for sequence in pool.drain(leave=0)
    ] == expected


def test_packs_sample_corpus_losslessly_and_efficiently(
    spark, sample, corpus, definition
):
    tokens_by_doc = dict(tokenize_corpus(corpus, definition))
    pieces = collect_rows(queries.packed_pieces(spark, sample.path))
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        tokens, start = tokens_by_doc[piece["doc_id"]], packed_counts[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(tokens))
        assert piece["ids_crc32"] == zlib.crc32(tokens[start : start + piece["length"]])
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }

    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) > 0.995 * 2048 * len(lengths)
    assert len(pieces) < 1.02 * sum(
        -(-len(tokens) // 2048) for tokens in tokens_by_doc.values()
    )


def test_edge_case_rows_preserve_tokens_and_pad_only_where_needed(
    spark, odd, definition
):
    packed_df = pack_documents(
        make_documents_df(spark, odd), definition, end_id=1, capacity=512, pool_size=4
    )
    pieces = collect_rows(packed_df)
    actual = Counter(
        (piece["doc_id"], *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece["ids"], ID_TYPE).tolist(), piece["start"]
        )
    )
    expected = (
        (doc_id, *indexed_token)
        for doc_id, ids in tokenize_corpus(odd, definition)
        for indexed_token in enumerate(ids.tolist())
    )
    assert actual == Counter(expected) and max(sequence_lengths(pieces)) == 512

    bytes_by_sequence = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        bytes_by_sequence[piece["sequence_id"]] += piece["ids"]
    for row in collect_rows(padded_sequences(packed_df, pad_id=7, capacity=512)):
        assert row["padding"] == (
            0 if row["n_tokens"].bit_count() == 1 else 512 - row["n_tokens"]
        )
        assert (
            row["ids"]
            == bytes_by_sequence.pop(row["sequence_id"])
            + b"\x07\0\0\0" * row["padding"]
        )
    assert not bytes_by_sequence


def test_packing_is_independent_of_row_order_within_partition(
    spark, corpus, definition
):
    forward_df, reversed_df = (
        pack_documents(
            make_documents_df(spark, rows, partitions=1), definition, end_id=1
        )
        for rows in (corpus[:100], corpus[99::-1])
    )
    assert_same_rows(forward_df, reversed_df)


def test_empty_corpus(spark, definition):
    pieces_df = pack_documents(make_documents_df(spark, []), definition, end_id=1)
    assert padded_sequences(pieces_df, pad_id=0).collect() == []
