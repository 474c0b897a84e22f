"""Language identification by logistic regression on TF-IDF character n-grams."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    size,
    xxhash64,
)

from keyrelay.llm.characters import BLOCK_CHARACTERS, SPACE, normalise_characters, mix32
from keyrelay.llm.ftrl import Ftrl, fit_temperature, log_softmax
from keyrelay.llm.tasks import Batches, map_batches, map_texts, ship_library
from keyrelay.sources.storage import materialize

UNDETERMINED = "und"

# Caps the model size (languages x features), since the model is sent to every task.
MAX_LANGUAGES = 256

_CALIBRATION_ONE_IN = 5
_MIN_CALIBRATION_TEXTS = 10


@dataclass(frozen=True)
class NGrams:
    """Character n-grams up to ``max_order``, hashed to ``2 ** bits`` features.

    Letters are lower-cased, and each run of other characters is collapsed to a single space.
    """

    max_order: int = 3
    bits: int = 18

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature indices and their counts over the full text."""
        order, text = self.max_order, text + " "
        context = np.full(order, SPACE, np.uint32)
        total = 0
        for start in range(0, len(text), BLOCK_CHARACTERS):
            codes = np.concatenate(
                [
                    context,
                    normalise_characters(text[start : start + BLOCK_CHARACTERS], "LM"),
                ]
            )
            in_word = codes[order - 1 :] != SPACE
            codes = np.concatenate(
                [context, codes[order:].compress(in_word[1:] | in_word[:-1])]
            )
            hashes = [np.uint32(0)]
            for offset in range(order):
                hashes.append(
                    mix32(hashes[-1] + codes[order - offset : len(codes) - offset])
                )
            features = np.concatenate(hashes[1:]) >> (32 - self.bits)
            if len(text) <= BLOCK_CHARACTERS:
                return np.unique(features, return_counts=True)
            context = codes[-order:]
            total = total + np.bincount(features, minlength=1 << self.bits)
        return np.flatnonzero(total), total[total > 0]

    def tf_idf(self, text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an L2-normalised sparse TF-IDF vector with log-scaled term frequencies."""
        features, counts = self.counts(text)
        values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
        return features, values / (np.sqrt(values @ values) or 1)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Linear language classifier with a compact weight matrix.

    ``weights`` has a zero row shared by unused features, followed by one row per active feature.
    ``rows`` maps each feature index to its row in ``weights``.
    """

    languages: tuple[str, ...]
    ngrams: NGrams
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return (values @ self.weights.take(self.rows.take(features), axis=0)).astype(
            np.float64
        )

    def predict(self, text: str | None) -> tuple[str, float]:
        if not (self.languages and _has_letter(text)):
            return UNDETERMINED, 0.0
        log_probs = log_softmax(
            self.logits(*self.ngrams.tf_idf(text, self.idf)) / self.temperature
        )
        return self.languages[log_probs.argmax()], math.exp(log_probs.max())


def train_language_model(
    labelled_df: DataFrame,
    ngrams: NGrams = NGrams(),
    learner: Ftrl = Ftrl(),
    sample_per_language: int = 2000,
    shard_size: int = 1000,
) -> LanguageModel:
    """Train a language classifier on the rows where ``text`` and ``lang`` are both non-null.

    Document frequencies are computed over all such rows. The weights are fitted on a hash-based
    sample of about ``sample_per_language`` distinct, untruncated texts per language, in shards of
    about ``shard_size``. A fifth of the sample is held out for temperature scaling.
    Texts without letters do not contribute training examples. Empty input yields a model with no
    languages.
    """
    valid_df = labelled_df.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    text_counts = _distinct_texts_per_language(valid_df)
    languages = tuple(sorted(text_counts))
    idf = _inverse_document_frequencies(valid_df, ngrams)

    label = array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
    class_size = lit([text_counts[lang] for lang in languages]).cast("array<long>")[
        col("label")
    ]
    num_shards = (
        math.ceil(
            sum(min(n, sample_per_language) for n in text_counts.values()) / shard_size
        )
        or 1
    )
    sample_df = (
        valid_df.select(
            label.cast("int").alias("label"), xxhash64("text").alias("draw"), "text"
        )
        .where(_uniform("draw", "sample") * class_size < sample_per_language)
        .dropDuplicates(["draw", "label"])
    )
    examples_df = materialize(_tfidf_vectors(sample_df, ngrams, idf))
    is_holdout = (_uniform("draw", "calibrate") * _CALIBRATION_ONE_IN < 1) & (
        class_size >= _MIN_CALIBRATION_TEXTS
    )

    train_df = examples_df.where(~is_holdout).withColumn(
        "shard", pmod("draw", lit(num_shards))
    )
    weights = learner.fit(train_df, (len(idf), len(languages)))
    is_active = weights.any(axis=1)
    compact_weights = np.vstack([np.zeros_like(weights[:1]), weights[is_active]])
    weight_rows = (is_active.cumsum() * is_active).astype(np.int32)
    model = LanguageModel(languages, ngrams, idf, weight_rows, compact_weights)
    return _calibrate(model, examples_df.where(is_holdout))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` (calibrated probability) columns.

    Each row is scored on its full ``text`` alone, so null and duplicate ids have no effect. The
    result is 'und' with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties resolve to the first language in sort order.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose predicted language has a probability of at least ``min_score``.

    Rows are returned unchanged. A model with no languages cannot score texts, so in that case only
    rows whose text has no letters are dropped.
    """
    if not model.languages:
        return docs.where(col("text").cast("string").rlike(r"\p{L}"))
    prediction = _predict_language(docs, model)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    ship_library(docs.sparkSession)
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([model.predict(text.as_py()) for text in texts], result_type)

    return predict(make_valid_utf8(col("text").cast("string")))


def _distinct_texts_per_language(df: DataFrame) -> dict[str, int]:
    """Return approximate distinct text counts per language, used only to set sampling rates."""
    text_counts = (
        df.groupBy("lang").agg(approx_count_distinct("text")).take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return dict(text_counts)


def _inverse_document_frequencies(df: DataFrame, ngrams: NGrams) -> np.ndarray:
    doc_count_index = 1 << ngrams.bits

    def count_document_frequencies(batches: Batches) -> Batches:
        frequencies = np.zeros(doc_count_index + 1, np.int64)
        for batch in batches:
            frequencies[doc_count_index] += len(batch)
            for text in batch["text"].to_pylist():
                frequencies[ngrams.counts(text)[0]] += 1
        nonzero_indices = np.flatnonzero(frequencies)
        yield pa.record_batch(
            {"feature": nonzero_indices, "texts": frequencies[nonzero_indices]}
        )

    partial_counts_df = map_texts(
        df.select("text"), count_document_frequencies, "feature long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    smoothed = 1 + np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), doc_count_index + 1
    )
    return (1 + np.log(smoothed[doc_count_index] / smoothed[:doc_count_index])).astype(
        np.float32
    )


def _tfidf_vectors(sample_df: DataFrame, ngrams: NGrams, idf: np.ndarray) -> DataFrame:
    def vectorise(batches: Batches) -> Batches:
        for batch in batches:
            features, values = zip(
                *(ngrams.tf_idf(text, idf) for text in batch["text"].to_pylist())
            )
            yield (
                batch.select(["label", "draw"])
                .append_column(
                    "features",
                    pa.array([indices.astype(np.int32) for indices in features]),
                )
                .append_column("values", pa.array(values, pa.list_(pa.float32())))
            )

    schema = "label int, draw long, features array<int>, values array<float>"
    return map_texts(sample_df, vectorise, schema).where(size("features") > 0)


def _calibrate(model: LanguageModel, holdout_df: DataFrame) -> LanguageModel:
    def compute_logits(batches: Batches) -> Batches:
        for batch in batches:
            logits = [
                model.logits(features.values.to_numpy(), values.values.to_numpy())
                for features, values in zip(batch["features"], batch["values"])
            ]
            yield batch.select(["label"]).append_column("logits", pa.array(logits))

    scored = map_batches(
        holdout_df, compute_logits, "label int, logits array<double>"
    ).toArrow()
    logits = (
        pc.list_flatten(scored["logits"])
        .to_numpy()
        .reshape(len(scored), len(model.languages))
    )
    return replace(
        model, temperature=fit_temperature(logits, scored["label"].to_numpy())
    )


def _uniform(hash_col: str, salt: str) -> Column:
    """Return a deterministic uniform value in [0, 1) derived from ``hash_col`` and ``salt``."""
    return shiftrightunsigned(xxhash64(hash_col, lit(salt)), 11) / float(1 << 53)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))
