"""Tests for repeated chunk removal against a line-by-line reference implementation."""

import random
from collections import defaultdict
from itertools import groupby, pairwise

import pytest
import xxhash

from keyrelay.llm import line_dedup, queries
from keyrelay.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from tests.llm.corpora import Corpus, make_documents_df, nulls_last, random_text
from tests.support import assert_same_rows, collect_rows


def reference_spans(lines: list[str], chunking: ChunkingConfig):
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    start, last_candidate = 0, 0
    for end in range(1, len(lines) + 1):
        rolling_hash = 0
        for shift, line_hash in enumerate(
            reversed(hashes[max(0, end - chunking.window) : end])
        ):
            rolling_hash ^= (line_hash << shift | line_hash >> (64 - shift)) % 2**64
        is_boundary_candidate = (
            rolling_hash - (rolling_hash >> 63 << 64)
        ) % chunking.one_in == 0
        meets_min_lines = (
            min(end - last_candidate, len(lines) - end) >= chunking.min_lines
        )
        if (is_boundary_candidate and meets_min_lines) or end in (
            len(lines),
            start + chunking.max_lines,
        ):
            yield max(0, min(start, end - chunking.min_lines)), end
            start = end
        last_candidate = end if is_boundary_candidate else last_candidate


def line_ngrams(lines: list[str], chunking: ChunkingConfig):
    return zip(*(lines[i:] for i in range(chunking.min_lines)))


def spans_between_boundaries(
    lines: list[str], docs_by_ngram: dict[tuple, list], chunking: ChunkingConfig
):
    run_start = 0
    for _, run in groupby(line_ngrams(lines, chunking), docs_by_ngram.get):
        run_end = run_start + len(list(run))
        for start, end in reference_spans(
            lines[run_start : run_end + chunking.min_lines - 1], chunking
        ):
            yield run_start + start, run_start + end
        run_start = run_end


def non_blank_lines(text: str | None) -> dict[int, str]:
    return {
        n: line
        for n, line in enumerate((text or "").split("\n"))
        if line.encode().strip()
    }


def with_blank_lines(
    chunk_by_line: dict[int, int], non_blank_indices: list[int], n_lines: int
) -> dict[int, int]:
    """Extend a mapping of removed lines to chunks with the blank lines that are also removed."""
    removed_lines = dict(chunk_by_line)
    for prev_index, next_index in pairwise(non_blank_indices):
        if prev_index in chunk_by_line and next_index in chunk_by_line:
            removed_lines |= dict.fromkeys(
                range(prev_index, next_index), chunk_by_line[prev_index]
            )
    if chunk_by_line and len(chunk_by_line) == len(non_blank_indices):
        removed_lines |= dict.fromkeys(
            range(non_blank_indices[0]), chunk_by_line[non_blank_indices[0]]
        )
        removed_lines |= dict.fromkeys(
            range(non_blank_indices[-1], n_lines), chunk_by_line[non_blank_indices[-1]]
        )
    return removed_lines


def brute_force(
    corpus: Corpus, chunking: ChunkingConfig = ChunkingConfig()
) -> list[dict]:
    distinct_docs = sorted(set(corpus), key=lambda row: nulls_last(row[0]))
    seen = set()
    results = {}
    docs_by_ngram = defaultdict(list)
    for doc_index, (_, text) in enumerate(distinct_docs):
        for ngram in line_ngrams([*non_blank_lines(text).values()], chunking):
            docs_by_ngram[ngram].append(doc_index)
    for doc_id, text in distinct_docs:
        lines, non_blank_indices, chunk_by_line = (
            (text or "").split("\n"),
            [*non_blank_lines(text)],
            {},
        )
        non_blank = [lines[n] for n in non_blank_indices]
        for start, end in spans_between_boundaries(non_blank, docs_by_ngram, chunking):
            chunk = tuple(non_blank[start:end])
            if chunk in seen:
                chunk_by_line |= {
                    n: start
                    for n in non_blank_indices[start:end]
                    if n not in chunk_by_line
                }
            if len(chunk) >= chunking.min_lines:
                seen.add(chunk)
        for i, line in enumerate(non_blank):
            if line in seen:
                chunk_by_line.setdefault(non_blank_indices[i], i)
            if len(line.encode().split()) > chunking.short_line_words:
                seen.add(line)
        removed_lines = with_blank_lines(chunk_by_line, non_blank_indices, len(lines))
        spans = [
            list(span) for _, span in groupby(sorted(removed_lines), removed_lines.get)
        ]
        removed_spans = [
            {"first_line": span[0], "n_lines": len(span)} for span in spans
        ]
        results[doc_id, text] = {
            "doc_id": doc_id,
            "text": text
            and "\n".join(
                line for n, line in enumerate(lines) if n not in removed_lines
            ),
            "removed_lines": len(removed_lines),
            "removed": removed_spans,
        }
    return [results[row] for row in corpus]


def test_sample_corpus_matches_reference_without_python_udfs(
    spark, sample, corpus, capsys
):
    result_df = queries.deduplicated_lines(spark, sample.path)
    assert_same_rows(result_df, brute_force(corpus))
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(3, 5, min_lines=3, max_lines=4)]
)
def test_handles_edge_case_rows_and_high_frequency_passage(
    spark, odd, as_if_large, chunking
):
    rng = random.Random(0)
    footer = "\n".join(random_text(n, 3) for n in range(20))
    corpus = odd + [
        (20, "same\n" * 200),
        (21, "\n" * 50),
        (22, footer),
        (22, footer),
        (None, footer),
    ]
    for doc_id in range(30, 70):
        corpus.append(
            (
                doc_id,
                "\n".join([*rng.choices(["a", "b", "a\r", " ", ""], k=12), footer]),
            )
        )
    result_df = remove_repeated_chunks(make_documents_df(spark, corpus), chunking)
    assert_same_rows(result_df, brute_force(corpus, chunking))


def test_removes_repeated_passage_at_any_offset_and_keeps_unique_lines(spark):
    passage = [random_text(n, 8) for n in range(60)]
    unique_lines = [[f"own {doc} {n}" for n in range(doc + 1)] for doc in range(8)]
    corpus = [
        (doc, "\n".join([*lines, *passage, f"end {doc}"]))
        for doc, lines in enumerate(unique_lines)
    ]
    first_row, *later_rows = collect_rows(
        remove_repeated_chunks(make_documents_df(spark, corpus)).orderBy("doc_id")
    )
    assert first_row["text"] == corpus[0][1]
    for row in later_rows:
        assert row["text"].split("\n") == [
            *unique_lines[row["doc_id"]],
            f"end {row['doc_id']}",
        ]
        lengths = [span["n_lines"] for span in row["removed"]]
        assert lengths == [
            end - start for start, end in reference_spans(passage, ChunkingConfig())
        ]
        assert len(lengths) > 10


def test_fully_removes_short_passages_and_keeps_single_lines(spark):
    corpus, expected = [], {}
    for length in range(1, 9):
        passage = [random_text(100 * length + n, 30) for n in range(length)]
        for offset in range(4):
            doc_id = 10 * length + offset
            unique_lines = [f"own {doc_id} {n}" for n in range(3)]
            corpus.append(
                (
                    doc_id,
                    "\n".join(
                        [*unique_lines[:offset], *passage, *unique_lines[offset:]]
                    ),
                )
            )
            expected[doc_id] = (
                "\n".join(unique_lines) if offset and length > 1 else corpus[-1][1]
            )
    # Add a duplicate of the longest passage's source document, plus excerpts of that passage.
    corpus.append((100, expected[80]))
    expected[100] = ""
    for doc_id, excerpt in enumerate([passage[:3], passage[1:5], passage[2:4]], 101):
        corpus.append((doc_id, "\n".join([f"own {doc_id}", *excerpt])))
        expected[doc_id] = f"own {doc_id}"
    result_df = remove_repeated_chunks(make_documents_df(spark, corpus + corpus[::3]))
    assert dict(result_df.select("doc_id", "text").collect()) == expected


def test_fully_removes_repeated_paragraphs_regardless_of_blank_lines(spark):
    corpus, expected = [], {}
    for length in range(2, 9):
        passage = [random_text(100 * length + n, 30) for n in range(length)]
        for doc_id, separator in enumerate(
            ["\n\n", "\n\n", "\n", "\n \t\n\r\n"], 10 * length
        ):
            corpus.append(
                (doc_id, f"own {doc_id}\n\n{separator.join(passage)}\nend {doc_id}\n")
            )
            expected[doc_id] = (
                f"own {doc_id}\n\nend {doc_id}\n" if doc_id % 10 else corpus[-1][1]
            )
    corpus.append((100, "\n" + expected[80]))
    expected[100] = ""
    rows = collect_rows(
        remove_repeated_chunks(make_documents_df(spark, corpus)).orderBy("doc_id")
    )
    assert {row["doc_id"]: row["text"] for row in rows} == expected
    assert rows[1]["removed"] == [{"first_line": 2, "n_lines": 3}]


@pytest.mark.parametrize("min_lines", [2, 3])
def test_chunking_leaves_no_remainder_below_min_lines(spark, min_lines):
    chunking = ChunkingConfig(one_in=2**30, min_lines=min_lines)
    long_passage, short_passage = (
        [random_text(100 * size + n, 5) for n in range(size)] for size in (33, 4)
    )
    passages = [
        long_passage,
        short_passage,
        long_passage,
        short_passage,
        short_passage[:3],
    ]
    corpus = list(enumerate(map("\n".join, passages)))
    rows = collect_rows(
        remove_repeated_chunks(make_documents_df(spark, corpus), chunking).orderBy(
            "doc_id"
        )
    )
    assert [row["text"] for row in rows] == [corpus[0][1], corpus[1][1], "", "", ""]


def test_removes_repeated_lines_over_fifty_words(spark):
    long_line = random_text(1, 51)
    short_line = f" {random_text(2, 50)} "
    other_line = random_text(3, 3000)
    first_text = f"a\n{long_line}\nb\n{short_line}"
    expected_by_input = {
        first_text: first_text,
        long_line: "",
        f"{short_line}\n\n{long_line}\nc": f"{short_line}\n\nc",
        f"d\na\n{long_line}\nb\n\n{long_line}": "d",
        f"{other_line}\n{other_line}\n{long_line}!": f"{other_line}\n{long_line}!",
    }
    corpus = list(enumerate(expected_by_input))
    rows = collect_rows(
        remove_repeated_chunks(make_documents_df(spark, corpus)).orderBy("doc_id")
    )
    assert [row["text"] for row in rows] == list(expected_by_input.values())
    assert rows == brute_force(corpus)


def test_unique_text_produces_no_chunks_to_shuffle(spark):
    corpus = [
        (doc, "\n".join(random_text(50 * doc + n, 5) for n in range(50)))
        for doc in range(5)
    ]
    assert line_dedup.line_chunks(make_documents_df(spark, corpus * 2)).isEmpty()


def test_resolves_hash_collisions_by_comparing_bytes(spark, corpus, monkeypatch):
    weak_hash = line_dedup._chunk_hash() % 2
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda: weak_hash)
    assert_same_rows(
        remove_repeated_chunks(make_documents_df(spark, corpus)), brute_force(corpus)
    )


def test_empty_corpus(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).collect() == []
