"""Tests for language identification accuracy and calibration on held-out documents."""

import math
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import expr

from keyrelay.llm import language_id, queries
from keyrelay.llm.ftrl import Ftrl, fit_temperature, log_softmax
from keyrelay.llm.language_id import (
    NGrams,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpora import make_documents_df
from tests.support import assert_same_rows, frame, collect_rows

HELD_OUT = "crc32(string(doc_id)) % 3 = 1"


@pytest.fixture(scope="module")
def docs(spark, sample):
    return queries.read_documents(spark, sample.path)


@pytest.fixture(scope="module")
def model(docs):
    return queries.corpus_language_model(docs)


def make_labelled_df(spark, examples):
    return frame(
        spark,
        [{"text": text, "lang": lang} for text, lang in examples],
        "text string, lang string",
    )


def test_held_out_accuracy_and_calibration(spark, sample, docs):
    rows = collect_rows(
        queries.predicted_languages(spark, sample.path)
        .join(docs, "doc_id")
        .where("held_out")
    )
    accuracy = fmean(row["lang_pred"] == row["lang"] for row in rows)
    assert len(rows) == docs.where(HELD_OUT).count()
    assert (
        accuracy >= 0.99 and abs(fmean(row["score"] for row in rows) - accuracy) < 0.04
    )


def test_held_out_rows_do_not_leak_into_training(docs, model):
    corrupted_df = docs.withColumns(
        {name: expr(f"if({HELD_OUT}, 'xx', {name})") for name in ("lang", "text")}
    )
    retrained = queries.corpus_language_model(corrupted_df)
    assert retrained.languages == model.languages
    assert np.array_equal(retrained.weights, model.weights) and np.array_equal(
        retrained.idf, model.idf
    )


def test_sharded_sample_with_stronger_l1_trains_sparse_accurate_model(docs, model):
    sparse_model = train_language_model(
        docs.where(f"NOT {HELD_OUT}"),
        learner=Ftrl(l1=0.1),
        sample_per_language=60,
        shard_size=80,
    )
    assert len(sparse_model.weights) < len(model.weights) / 2
    predictions_df = identify_languages(docs.where(HELD_OUT), sparse_model)
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits))])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.12)


def test_ngram_counts_are_independent_of_block_size(monkeypatch, corpus):
    text = " ".join(text for _, text in corpus[:5])
    expected = NGrams().counts(text)
    monkeypatch.setattr(language_id, "BLOCK_CHARACTERS", 97)
    assert all(map(np.array_equal, NGrams().counts(text), expected))


def test_prediction_is_not_biased_toward_start_of_text(sample, model):
    text_by_language = {
        row["lang"]: row["text"]
        for row in sample.rows("documents")
        if row["n_chars"] > 8000
    }
    assert (
        model.predict(text_by_language["de"][:600] + text_by_language["es"])[0] == "es"
    )


def test_handles_edge_case_rows(spark, odd, model):
    corpus = odd + [(50, "123 ... 😀"), (51, "́")]
    rows = collect_rows(identify_languages(make_documents_df(spark, corpus), model))
    assert len(rows) == len(corpus)
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in model.languages and 0.25 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    confident_rows = [
        (row["doc_id"], row["text"]) for row in rows if row["score"] >= 0.5
    ]
    assert_same_rows(
        filter_by_language_score(make_documents_df(spark, corpus), model),
        make_documents_df(spark, confident_rows),
    )


def test_trains_on_small_dirty_dataset_and_breaks_ties_by_language_order(spark):
    examples = [
        ("aaa ab", "a"),
        ("aaa ab", "a"),
        ("zzz yz", "z"),
        (None, "n"),
        ("x", None),
        ("", "z"),
    ]
    small_model = train_language_model(make_labelled_df(spark, examples))
    assert small_model.languages == ("a", "z")
    assert [small_model.predict(text)[0] for text in ("aa", "zz")] == ["a", "z"]
    zero_weight_model = train_language_model(
        make_labelled_df(spark, examples), learner=Ftrl(l1=1e9, passes=1)
    )
    language, score = zero_weight_model.predict("zz")
    assert language == "a" and math.isclose(score, 0.5)


def test_empty_training_set(spark):
    empty_model = train_language_model(make_labelled_df(spark, []))
    docs_df = make_documents_df(spark, [(1, "word"), (2, "42")])
    assert {
        row.lang_pred for row in identify_languages(docs_df, empty_model).collect()
    } == {"und"}
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, empty_model).collect()
    ] == [1]
    assert identify_languages(make_documents_df(spark, []), empty_model).collect() == []
