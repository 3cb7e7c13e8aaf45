"""Language identification by sparse logistic regression on character n-grams.

Features are TF-IDF weights of runs of one to three characters, hashed to a fixed
number of columns.  Document frequencies cover every text to learn from.  The
weights come from follow-the-regularised-leader with elastic-net penalties on a
sample of bounded size, drawn per language, and a temperature fitted on a part of
it that training leaves out turns scores into honest probabilities.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMNS = 1 << 15

#: Expected number of texts per language that the weights are fitted on.
SAMPLE_PER_LANGUAGE = 1500

#: Longer texts are counted in pieces of this many characters.
PIECE = 1 << 20

UNDETERMINED = "und"

_KINDS: dict[int, np.ndarray] = {}


def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    if not _KINDS:
        _KINDS[0] = np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)
    return _KINDS[0]


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each column's n-grams occur in the whole text; None without letters."""
    total = None
    for start in range(0, len(text or ""), PIECE):
        part = text[start:start + PIECE].lower().encode("utf-32-le", "replace")
        codes = _letters()[np.frombuffer(part, np.uint32)]
        codes = codes[(codes != 0) | (np.r_[np.uint32(1), codes[:-1]] != 0)]  # one blank between words
        if not codes.any():
            continue
        runs, found = np.zeros(len(codes), np.uint32), []
        for size in range(min(3, len(codes))):
            runs = (runs[:len(codes) - size] * np.uint32(0x01000193) + codes[size:]) * np.uint32(0x9E3779B1)
            found.append(runs >> np.uint32(17))
        counts = np.bincount(np.concatenate(found), minlength=COLUMNS)
        total = counts if total is None else total + counts
    return total


def _features(counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns and unit-length TF-IDF weights of one text."""
    columns = np.flatnonzero(counts)
    weights = np.log1p(counts[columns]) * rarity[columns]
    return columns, weights / max(float(np.sqrt(weights @ weights)), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, passes: int = 2,
        rate: float = 2.0, l1: float = 0.02, l2: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights (columns x classes) and temperature."""
    pull, spread = np.zeros((COLUMNS, classes)), np.zeros((COLUMNS, classes))

    def weights(columns: np.ndarray) -> np.ndarray:
        z = pull[columns]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(spread[columns])) / rate + l2))

    order = np.random.default_rng(5).permutation(len(texts))
    kept_out = order[: len(order) // 5]
    for i in np.tile(order[len(kept_out):], passes).tolist():
        columns, values = texts[i]
        held = weights(columns)
        error = _softmax(values @ held)
        error[labels[i]] -= 1
        slope = values[:, None] * error
        before = spread[columns]
        spread[columns] = after = before + slope * slope
        pull[columns] += slope - (np.sqrt(after) - np.sqrt(before)) / rate * held
    whole = weights(np.arange(COLUMNS))
    if not len(kept_out):
        return whole, 1.0
    scores = np.array([values @ whole[columns] for columns, values in (texts[i] for i in kept_out)])
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(scores)), labels[kept_out]] + 1e-12).mean()
    return whole, float(min(np.geomspace(0.05, 5, 60), key=loss))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, texts = np.zeros(COLUMNS, np.int64), 0
    for batch in batches:
        for text in batch["text"].to_pylist():
            counts = ngram_counts(text)
            if counts is not None:
                held += counts > 0
                texts += 1
    yield pa.RecordBatch.from_pydict({"column": np.arange(-1, COLUMNS, dtype=np.int32), "texts": np.r_[texts, held]})


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Predict the language of every whole text: ``doc_id, lang_pred, score``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; the model learns from rows
    where ``learn_from`` holds and ``lang`` is known, and predicts from the text
    alone.  ``score`` is the calibrated probability of the prediction.  Texts that
    are null or have no letter get ``und`` with score 0, and so does every text
    when there is nothing to learn from.  Rows come back as often as they went in.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.col("lang").cast("string").alias("lang"), learn_from.alias("learn"))
    spark = docs.sparkSession
    training = docs.where("learn and lang is not null and text is not null")
    found = (training.select("text").mapInArrow(_document_frequencies, "column int, texts long")
             .groupBy("column").agg(F.sum("texts").alias("texts")).toPandas().sort_values("column")["texts"].to_numpy())
    rarity = np.log((1 + found[0]) / (1 + found[1:])) + 1 if len(found) else np.ones(COLUMNS)

    sizes = training.groupBy("lang").count()
    sample = (training.join(F.broadcast(sizes), "lang")
              .where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) * F.col("count") < SAMPLE_PER_LANGUAGE * (1 << 30))
              .select("text", "lang").repartition(1))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, names = [], []
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    texts.append(_features(counts, rarity))
                    names.append(lang)
        if texts:
            languages, labels = np.unique(np.array(names, object), return_inverse=True)
            weights, temperature = fit(texts, labels, len(languages))
            model = {"languages": languages.tolist(), "weights": (weights / temperature).astype(np.float32)}
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    models = sample.mapInArrow(learn, "model binary").collect()
    model = pickle.loads(models[0]["model"]) if models else None
    shared = spark.sparkContext.broadcast((model, rarity))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rarity = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch["text"]:
                counts = ngram_counts(text.as_py()) if model else None
                if counts is None:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                columns, values = _features(counts, rarity)
                chances = _softmax(values @ model["weights"][columns])
                best = int(chances.argmax())
                names.append(model["languages"][best])
                scores.append(float(chances[best]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
