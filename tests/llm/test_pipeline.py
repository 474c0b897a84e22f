"""Integration tests for the corpus pipeline stages."""

import string
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from keyrelay.llm.queries import read_documents
from keyrelay.sources.storage import materialize
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import arrow_table, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_documents(directory, rows: list[dict]) -> str:
    pq.write_table(arrow_table(rows, DOCUMENTS_SCHEMA), directory / "documents.parquet")
    return str(directory)


def test_each_stage_removes_its_injected_rows(spark, sample, tmp_path):
    rows = sample.rows("documents")
    longest_doc = max(rows, key=lambda row: row["n_chars"])
    injected_by_stage = {
        "language_id": {-1: None, -2: "", -3: "12 34 !!"},
        "exact_dedup": {10**6: longest_doc["text"].replace("\n", "")},
        "simhash_near_dedup": {10**6 + 1: longest_doc["text"] + " more"},
    }
    rows += [
        {**longest_doc, "doc_id": doc_id, "text": text}
        for text_by_id in injected_by_stage.values()
        for doc_id, text in text_by_id.items()
    ]
    tables_dir = write_documents(tmp_path, [*rows, rows[0]])

    docs_df = with_conflicting_columns(read_documents(spark, tables_dir))
    columns = docs_df.columns
    input_ids = {row["doc_id"] for row in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, tables_dir))
        output_ids = {row["doc_id"] for row in collect_rows(docs_df)}
        assert docs_df.columns == columns
        assert input_ids - output_ids >= set(injected_by_stage[name])
        assert len(output_ids) > (0.99 if name == "language_id" else 0.85) * len(
            input_ids
        )
        input_ids = output_ids
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, tables_dir)
    assert sorted(
        row["doc_id"] for row in collect_rows(pieces_df.where("start = 0"))
    ) == sorted(input_ids)


def test_learns_rare_language_regardless_of_doc_ids(spark, tmp_path):
    # Synthetic languages with disjoint alphabets. The last has only IDs held out for evaluation.
    rows = []
    for doc_id in range(600):
        is_held_out = zlib.crc32(str(doc_id).encode()) % 3 == 1
        language = 5 if is_held_out and doc_id < 150 else doc_id % 5
        alphabet = "".join(chr(0x4E00 + 26 * language + n) for n in range(26))
        text = random_text(doc_id, 100).translate(
            str.maketrans(string.ascii_lowercase, alphabet)
        )
        rows.append({"doc_id": doc_id, "text": text, "lang": f"l{language}"})
    tables_dir = write_documents(tmp_path, rows)
    filtered_df = corpus_pipeline.filter_by_language(
        spark, read_documents(spark, tables_dir), tables_dir
    )
    assert filtered_df.count() == len(rows)


@pytest.mark.parametrize("rows", [[], [{}, {}], [{"text": "word"}] * 2])
def test_run_handles_empty_and_mostly_null_tables(spark, tmp_path, rows):
    pieces = corpus_pipeline.run(spark, write_documents(tmp_path, rows)).collect()
    assert [piece.doc_tokens for piece in pieces] == ([2] if any(rows) else [])
