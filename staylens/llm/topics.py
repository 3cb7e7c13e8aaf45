"""Rough topics of texts: clusters of word use, with the language taken out."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .words import word_runs

#: Words are hashed to so many columns; clusters move at most so many times.
COLUMNS, TOPICS, ROUNDS = 128, 6, 12

#: Texts among which the clusters' starting points are chosen.
STARTS = 256

#: Totals are sums of whole numbers, so they do not depend on the order of tasks.
UNIT = 1 << 20


def word_shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Square roots of each column's share of a text's words, and word counts."""
    shares, sizes = np.zeros((len(texts), COLUMNS), np.float32), np.zeros(len(texts), np.int64)
    for low, words, begin in word_runs(texts):
        size = np.diff(begin)
        place = np.repeat(np.arange(len(size)), size) * COLUMNS + (words % np.uint64(COLUMNS)).astype(np.int64)
        counts = np.bincount(place, minlength=len(size) * COLUMNS).reshape(-1, COLUMNS)
        shares[low:low + len(size)] = np.sqrt(counts / np.maximum(size, 1)[:, None])
        sizes[low:low + len(size)] = size
    return shares, sizes


def _rows(column: pa.Array) -> np.ndarray:
    """Word shares from the bytes they are kept in."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, COLUMNS)


def _totals(measured: DataFrame, label: Callable[[pa.RecordBatch], tuple[list, np.ndarray]]) -> dict[str | None, np.ndarray]:
    """Sums of rows by label over all texts; the last entry counts the texts.

    ``label`` gives each row of a batch a label and the numbers to add up.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str | None, np.ndarray] = {}
        for batch in batches:
            labels, rows = label(batch)
            order: dict[str | None, int] = {}
            codes = np.array([order.setdefault(x, len(order)) for x in labels], np.int64)
            whole = np.rint(rows * np.float64(UNIT)).astype(np.int64)
            by_label = np.argsort(codes, kind="stable")
            begin = np.searchsorted(codes[by_label], np.arange(len(order)))
            added = np.add.reduceat(whole[by_label], begin) if len(order) else whole
            for (name, code), count in zip(order.items(), np.bincount(codes, minlength=len(order))):
                sums[name] = sums.get(name, 0) + np.append(added[code], count)
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(total), pa.string()), pa.array(np.arange(len(total), dtype=np.int32)),
                                              pa.array(total)], ["label", "place", "total"])

    found = (measured.mapInArrow(add, "label string, place int, total long").groupBy("label", "place").agg(F.sum("total").alias("total"))
             .toArrow())
    totals: dict[str | None, np.ndarray] = {}
    for name, place, total in zip(*(found[column].to_pylist() for column in ("label", "place", "total"))):
        totals.setdefault(name, np.zeros(COLUMNS + 1))[place] = total / UNIT if place < COLUMNS else total
    return totals


def _first_centres(rows: np.ndarray) -> np.ndarray:
    """Starting points that lie apart: each is drawn by its distance from the others."""
    rng = np.random.default_rng(7)
    units = rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    chosen: list[int] = []
    apart = np.ones(len(units))
    while len(chosen) < TOPICS and apart.sum() > 1e-3:
        chosen.append(int(rng.choice(len(units), p=apart / apart.sum())))
        apart = np.minimum(apart, np.maximum(1 - units @ units[chosen[-1]], 0))
        apart[apart < 1e-5] = 0
    return units[chosen] if chosen else np.zeros((1, COLUMNS))


def with_topics(docs: DataFrame) -> DataFrame:
    """Documents as ``doc_id, source, lang, topic, n_tokens`` (white-space words).

    Topics come from spherical k-means on all texts, after subtracting the mean
    word use of each text's language.  Null or empty texts and null languages are
    treated like any others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares, sizes = word_shares(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], batch["lang"], pa.array([row.tobytes() for row in shares], pa.binary()), pa.array(sizes)],
                ["doc_id", "source", "lang", "shares", "n_tokens"])

    # Every round reads the word shares again, which take less room than the texts.
    measured = cut_lineage(docs.mapInArrow(measure, "doc_id long, source string, lang string, shares binary, n_tokens long"))
    totals = _totals(measured.select("lang", "shares"), lambda batch: (batch["lang"].to_pylist(), _rows(batch["shares"])))
    means = {lang: (total[:-1] / total[-1]).astype(np.float32) for lang, total in totals.items()}

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        rows = _rows(batch["shares"])
        return rows - np.array([means[lang] for lang in batch["lang"].to_pylist()]) if len(rows) else rows

    some = (measured.where("n_tokens > 0").orderBy(F.xxhash64("doc_id", F.lit("topics")), "doc_id").select("lang", "shares").limit(STARTS)
            .toArrow().combine_chunks())
    centres = _first_centres(np.concatenate([np.zeros((0, COLUMNS), np.float32), *map(centred, some.to_batches())]))

    def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return (rows @ centres.T).argmax(1).astype(str)

    for _ in range(ROUNDS):
        def label(batch: pa.RecordBatch, centres: np.ndarray = centres) -> tuple[list, np.ndarray]:
            rows = centred(batch)
            return nearest(rows, centres).tolist(), rows

        moved = centres.copy()
        for topic, total in _totals(measured.select("lang", "shares"), label).items():
            size = np.linalg.norm(total[:-1])
            if size > 1e-9:
                moved[int(topic)] = total[:-1] / size
        if np.array_equal(moved, centres):
            break
        centres = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], batch["lang"], pa.array(nearest(centred(batch), centres), pa.string()), batch["n_tokens"]],
                ["doc_id", "source", "lang", "topic", "n_tokens"])

    return measured.mapInArrow(assign, "doc_id long, source string, lang string, topic string, n_tokens long")
