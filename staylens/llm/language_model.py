"""Score texts with a recurrent word model and with plain word frequencies.

The words of the training texts are counted with Spark.  The most frequent ones
form the network's vocabulary.  Every other word belongs to its open class, where
a word's share follows from its count, with one added to each count and one share
kept for unseen words; so every text has a proper probability.

The network is trained by parameter averaging: in each round all tasks start from
the same parameters, train on their own texts, and the results are averaged.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from . import recurrent
from .words import word_runs

#: So many of the most frequent words are looked up inside the tasks (5 MB in
#: all); counts of rarer ones are joined.
CARRIED = 1 << 18

#: Training rounds; each uses another part of the training texts, and all are used.
ROUNDS = 4

#: Fingerprint of the mark that ends each text.
_END = np.uint64(1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [words for _, words, _ in word_runs(batch["text"])]
        words, times = np.unique(np.concatenate([*found, np.full(len(batch), _END)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, at most ``most``, and their counts.

    All words of one count range are taken or none, so the driver only ever gets
    a short histogram and the words themselves.
    """
    size = F.floor(F.log2("times") * 16)
    held = 0
    least = None
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["size"]
    found = counts.where(size >= least).toPandas() if least is not None else counts.limit(0).toPandas()
    order = np.lexsort((found["word"], -found["times"]))
    return found["word"].to_numpy(np.int64)[order].view(np.uint64), found["times"].to_numpy(np.int64)[order]


class Lookup:
    """Counts and network ids of the frequent words."""

    def __init__(self, words: np.ndarray, times: np.ndarray):
        ids = np.full(len(words), recurrent.OTHER, np.int16)
        inner = np.flatnonzero(words != _END)[:recurrent.VOCABULARY - 1]
        ids[inner] = np.arange(1, len(inner) + 1)
        ids[words == _END] = recurrent.END
        order = np.argsort(words)
        self.words, self.times, self.ids = words[order], times[order], ids[order]

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, counts (0 if rare) and fingerprints of all words, each text with
        its end mark, and where the texts begin."""
        ids, times, words, begin = [], [], [], [0]
        for _, found, starts in word_runs(texts):
            found = np.insert(found, starts[1:], _END)
            where = np.searchsorted(self.words, found)
            where[where == len(self.words)] = 0
            known = self.words[where] == found
            ids.append(np.where(known, self.ids[where], recurrent.OTHER))
            times.append(np.where(known, self.times[where], 0))
            words.append(found)
            begin.extend((begin[-1] + starts[1:] + np.arange(1, len(starts))).tolist())
        join = lambda parts, kind: np.concatenate([*parts, np.zeros(0, kind)]).astype(kind, copy=False)
        return join(ids, np.int64), join(times, np.int64), join(words, np.uint64), np.array(begin)


def _fit(texts: DataFrame, lookup, counts: np.ndarray) -> recurrent.Parameters:
    """Train on the texts of ``part`` 0, 1, ... in turn, averaging after each."""
    spark = texts.sparkSession
    parameters = recurrent.initial(counts)
    groups = max(1, math.isqrt(texts.rdd.getNumPartitions()))
    for turn in range(ROUNDS):
        start = spark.sparkContext.broadcast(parameters)

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parameters, seen = start.value, 0
            for batch in batches:
                ids = lookup.value.read(batch["text"])[0]
                if len(ids):
                    parameters = recurrent.train(parameters, ids)
                    seen += len(ids)
            if seen:
                yield pack(parameters, seen)

        def pack(parameters: recurrent.Parameters, seen: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"seen": [seen], "parameters": [pickle.dumps(parameters)]})

        def average(table: pa.Table) -> tuple[recurrent.Parameters, int]:
            weights = table["seen"].to_pylist()
            total: recurrent.Parameters = {}
            for weight, packed in zip(weights, table["parameters"]):
                for k, v in pickle.loads(packed.as_py()).items():
                    total[k] = total.get(k, 0) + v * np.float32(weight / sum(weights))
            return total, sum(weights)

        # A few groups average their tasks' results, and the driver those of the groups.
        schema = "seen long, parameters binary"
        found = (texts.where(F.col("part") == turn).select("text").mapInArrow(work, schema)
                 .groupBy(F.pmod(F.xxhash64("parameters"), F.lit(groups)))
                 .applyInArrow(lambda table: pa.Table.from_batches([pack(*average(table))]), schema).toArrow())
        if len(found):
            parameters = average(found)[0]
    return parameters


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Log probability of every whole text under both models.

    ``docs`` needs ``doc_id`` and ``text``; ``learn_from`` selects the rows whose
    texts train the models.  A word is a run of other bytes than ASCII white
    space, with A-Z lower-cased, and each text ends with one more token, its end.

    Returns one row per input row: ``doc_id``, ``held_out`` (not learned from),
    ``n_tokens``, ``n_known`` (tokens that occur in training texts),
    ``train_tokens``, ``base_score`` (base-10 log probability by word frequency,
    one added to each count) and ``score`` (by the recurrent model).  Null and
    empty texts have one token, the end.  Repeated rows are counted and scored
    each by itself.  Without any training text every token is unseen.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(learn_from, F.lit(False)).alias("learn"))
    training = docs.where("learn")
    counts = cut_lineage(training.select("text").mapInArrow(_count_words, "word long, times long")
                         .groupBy("word").agg(F.sum("times").alias("times")))
    total, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    lookup = Lookup(*_frequent(counts, CARRIED))
    inner = np.bincount(lookup.ids, lookup.times, recurrent.OTHER + 1)
    open_words = distinct - np.count_nonzero(lookup.ids < recurrent.OTHER)
    open_weight = total - inner[:recurrent.OTHER].sum() + open_words + 1
    inner[recurrent.OTHER] = open_weight - 1
    shared = spark.sparkContext.broadcast(lookup)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(ROUNDS))
    network = spark.sparkContext.broadcast(_fit(training.select("text", part.alias("part")), shared, inner + 1))
    open_share = math.log10(open_weight)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times, words, begin = shared.value.read(batch["text"])
            logs = np.log10(times + 1.0)
            is_open = ids == recurrent.OTHER
            rare = times == 0
            sums = lambda values: np.add.reduceat(values, begin[:-1]) if len(values) else np.zeros(0)
            rare_before = np.r_[0, np.cumsum(rare)][begin].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["learn"], pa.array(np.diff(begin)), pa.array(sums((~rare).astype(np.int64))),
                pa.array(sums(logs)),
                pa.array(recurrent.log_likelihood(network.value, ids, begin) / math.log(10)
                         + sums(np.where(is_open, logs - open_share, 0.0))),
                pa.ListArray.from_arrays(rare_before, words[rare].view(np.int64)),
            ], ["doc_id", "learn", "n_tokens", "known", "base", "score", "rare"])

    scored = cut_lineage(docs.mapInArrow(score, "doc_id long, learn boolean, n_tokens long, known long, base double, "
                                                "score double, rare array<long>")
                         .withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("times") + 1)).alias("rare_logs")))
    base_share = math.log10(total + distinct + 1)
    more = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * base_share).alias("base_score"),
        (F.col("score") + more).alias("score"))
