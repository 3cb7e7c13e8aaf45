"""Similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold; linked documents form groups.  The join is exact.  It works on
prefixes of token sets under one global order, rarest n-gram first:

* An n-gram that few documents hold is an index key of its own.  A document
  that misses at most D of its n-grams in a partner must share one of its first
  D + 1 keys with it.
* Frequent n-grams (shared passages, boilerplate) would give long posting
  lists.  They are indexed only in combination, each with its successor in the
  document's order, and the prefix grows until one combination must survive
  every difference that the threshold allows.
* Candidate pairs whose bit sketches differ too much are dropped: sets cannot
  differ in fewer n-grams than their sketches differ in bits.
* The other candidate pairs are compared on their full sets.

Before that, a census over a fixed quarter of all possible n-grams drops the
documents that hold too many n-grams nobody else has; most of a corpus leaves
here, so that only likely copies go through the shuffles of the join.  Documents
with equal sets count as one throughout, and groups are connected through their
least-changed member first, so a group of a thousand copies costs about a
thousand comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import components
from .row_filter import maybe_listed
from .words import mix, word_runs

#: An n-gram in more documents than this is indexed only in combination.
FREQUENT = 32

#: The census looks at fingerprints below this value, a quarter of all.
CENSUS_END = np.uint64(1 << 62)

#: Census entries keep this many bytes of a shingle and of its holder.
_KEPT = 6

#: The kept bytes of a set's digest name it in the census.
HOLDER = (1 << 8 * _KEPT) - 1

#: Each set is sketched by this many 64-bit words.
SKETCH_WORDS = 16

_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def _combine(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every run of ``size`` neighbouring words."""
    runs = len(words) - size + 1
    total = np.full(runs, size, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i:i + runs]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct ``size``-word shingles of each text.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words (or null) has none.
    """
    for low, words, begin in word_runs(texts):
        runs = _combine(words, size) if len(words) >= size else words[:0]
        for i, (a, b) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist())):
            if b - a >= size:
                yield low + i, np.unique(runs[a:b - size + 1])
            else:
                yield low + i, _combine(words[a:b], b - a) if b > a else words[:0]


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    """Two 64-bit digests of a set, independent of order."""
    return (int(mix(shingles ^ _STEP).sum(dtype=np.uint64).astype(np.int64)),
            int(mix(shingles + _STEP).sum(dtype=np.uint64).astype(np.int64)))


def _profile(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(s), int(np.searchsorted(s, CENSUS_END)), *_digest(s))
                for _, s in shingle_sets(batch["text"], size)]
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], *map(pa.array, columns)],
                                         ["doc_id", "row", "n_shingles", "in_census", "digest", "digest2"])


def _blobs(keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """One row per distinct key (sorted), with its values as packed bytes."""
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]) if len(keys) else np.zeros(1, np.int64)
    offsets = pa.py_buffer((edges * _KEPT).astype(np.int32))
    packed = [pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, offsets, pa.py_buffer(
        np.ascontiguousarray(v.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEPT]))]) for v in values]
    return pa.RecordBatch.from_arrays([pa.array(keys[edges[:-1]].astype(np.int64)), *packed], ["bucket", "x", "y"])


def _census_entries(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Census shingles by bucket, each once per batch, with the set that holds it.

    A shingle that several sets of the batch hold is settled here: its holders
    are counted in rows with negative buckets, and one entry without a holder
    (0) tells other batches about it.
    """
    for batch in batches:
        held: dict[int, np.ndarray] = {}
        for _, shingles in shingle_sets(batch["text"], size):
            if len(shingles):
                held.setdefault(_digest(shingles)[0] & HOLDER, shingles[:np.searchsorted(shingles, CENSUS_END)])
        if not held:
            continue
        tokens = np.concatenate(list(held.values()))
        if not len(tokens):
            continue
        owners = np.repeat(np.array(list(held), np.int64), [len(v) for v in held.values()])
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], owners[order]
        first = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
        copies = np.diff(np.r_[first, len(tokens)])
        known, times = np.unique(owners[np.repeat(copies > 1, copies)], return_counts=True)
        bucket = -1 - known % buckets
        order = np.argsort(bucket, kind="stable")
        if len(known):
            yield _blobs(bucket[order], known[order], times[order].astype(np.int64))
        tokens, owners = tokens[first], np.where(copies > 1, 0, owners[first])
        bucket = (tokens % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        yield _blobs(bucket[order], tokens[order], owners[order])


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    packed = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, _KEPT)
    return np.pad(packed, ((0, 0), (0, 8 - _KEPT))).reshape(-1).view("<u8").astype(np.int64)


def _settle(key: tuple, table: pa.Table) -> pa.Table:
    """How many of its shingles in this bucket each set shares with others."""
    if key[0].as_py() < 0:
        owners, times = _unpack(table["x"]), _unpack(table["y"])
    else:
        tokens, owners = _unpack(table["x"]), _unpack(table["y"])
        order = np.lexsort((owners, tokens))
        tokens, owners = tokens[order], owners[order]
        new = np.r_[True, (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])]
        tokens, owners = tokens[new], owners[new]
        first = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
        copies = np.diff(np.r_[first, len(tokens)])
        owners = owners[np.repeat(copies > 1, copies)]
        owners = owners[owners != 0]
        times = np.ones(len(owners), np.int64)
    found, where = np.unique(owners, return_inverse=True)
    return pa.table({"holder": found, "shared": np.bincount(where, times, len(found)).astype(np.int64)})


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For every value of the lowest ten bits, whether an odd number of shingles has it."""
    bits = 64 * SKETCH_WORDS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [s for _, s in shingle_sets(batch["text"], size)]
        sets = [s.view(np.int64) for s in found]
        offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        shingles = pa.ListArray.from_arrays(offsets, np.concatenate([*sets, np.zeros(0, np.int64)]))
        sketches = pa.array([_sketch(s) for s in found], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["node"], shingles, sketches], ["node", "shingles", "sketch"])


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """Index keys of each set: ``node, n, alone, keys``.

    ``alone`` counts the shingles that no other set holds.  They come first in
    the order and match nothing, so they use up the differences allowed.
    """
    each = sets.select("node", F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    ordered = (each.join(held, "shingle").groupBy("node")
               .agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("held")))
    return (
        sets.select("node", F.size("shingles").alias("n")).join(ordered, "node")
        .withColumn("alone", F.col("n") - F.size("held"))
        .withColumn("missing", F.expr(f"n * {100 - percent} div 100"))
        .withColumn("differing", F.expr(f"n * {100 - percent} div {percent}"))
        .where("alone <= missing")
        .withColumn("rare", F.expr(f"transform(filter(held, x -> x.times <= {FREQUENT}), x -> x.shingle)"))
        .withColumn("frequent", F.expr(f"transform(filter(held, x -> x.times > {FREQUENT}), x -> x.shingle)"))
        .withColumn("singles", F.expr("least(size(rare), missing + 1 - alone)"))
        .withColumn("row", F.expr("""if(alone + singles > missing, 0,
            least(size(frequent), 2 + missing + differing - 2 * (alone + singles)))"""))
        .withColumn("keys", F.expr("""concat(slice(rare, 1, singles), if(row < 2, array(),
            transform(slice(frequent, 1, greatest(row - 1, 0)), (x, i) -> xxhash64(x, frequent[i + 1]))))"""))
        .select("node", "n", "alone", "keys")
    )


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, compared in full."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .withColumn("common", F.expr("size(array_intersect(of_a, of_b))"))
            .where(f"100 * common >= {percent} * (size(of_a) + size(of_b) - common)").select("a", "b"))


def _possible(a: str, b: str, percent: int) -> str:
    """SQL test of two key rows, given as column prefixes: can sets with so many
    shingles, and so many of them held by no other, be similar enough?"""
    most = f"least({a}n - {a}alone, {b}n - {b}alone)"
    return f"100 * {most} >= {percent} * ({a}n + {b}n - {most})"


def _alike(a: str, b: str, percent: int) -> str:
    """SQL test of two rows, given as column prefixes: do the sketches differ in no
    more bits than similar enough sets may differ in shingles?"""
    differing = " + ".join(f"bit_count({a}sketch[{i}] ^ {b}sketch[{i}])" for i in range(SKETCH_WORDS))
    return f"{100 + percent} * ({differing}) <= {100 - percent} * ({a}n + {b}n)"


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect every group of similar sets (not all links in it)."""
    indexed = cut_lineage(_keys(sets, percent))
    keys = indexed.withColumn("key", F.explode("keys")).drop("keys")
    centre = keys.groupBy("key").agg(F.min(F.struct(F.expr("alone / n").alias("changed"), "node", "n", "alone")).alias("c"),
                                     F.count("*").alias("times")).where("times > 1")
    near = (keys.alias("k").join(centre.alias("h"), "key")
            .selectExpr("k.node AS a", "h.c.node AS b", "k.n AS n", "k.alone AS alone", "h.c AS c")
            .where("a <> b").where(_possible("", "c.", percent))
            .groupBy("a", "b").count())
    best = near.groupBy("a").agg(F.max(F.struct("count", "b")).alias("m")).select("a", F.col("m.b").alias("b"))
    first = cut_lineage(_verify(best, sets, percent))
    grouped = (indexed.join(components(first).withColumnRenamed("component", "part"), "node", "left")
               .withColumn("part", F.coalesce("part", "node")))
    mixed = (grouped.select("part", F.explode("keys").alias("key"))
             .groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q").select("key"))
    # Keys that only one part of the index holds can lead to no new link.  A pair
    # meets at its smallest remaining common key alone.
    left = (grouped.withColumn("key", F.explode("keys")).drop("keys").join(mixed, "key")
            .groupBy("node", "n", "alone", "part").agg(F.sort_array(F.collect_list("key")).alias("keys"))
            .join(sets.select("node", "sketch"), "node"))
    left = cut_lineage(left.selectExpr("*", "posexplode(keys) AS (i, key)")
                       .withColumn("smaller", F.expr("slice(keys, 1, i)")).drop("keys", "i"))
    pairs = left.alias("x").join(left.alias("y"), F.expr(
        f"x.key = y.key AND x.part < y.part AND {_possible('x.', 'y.', percent)} AND {_alike('x.', 'y.', percent)} AND NOT arrays_overlap(x.smaller, y.smaller)")
    ).selectExpr("x.node AS a", "y.node AS b")
    return first.unionByName(_verify(pairs, sets, percent))


def ngram_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-gram sets are similar.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable over links of at least
    ``percent`` (70 to 100) per cent Jaccard similarity, itself included.

    Null and empty texts have no n-grams and link with nothing.  Repeated rows
    come back as often as they went in.  A row without an id gets a component
    only from others.  An empty table gives an empty result.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))  # tells rows of one id apart
    spark = docs.sparkSession
    buckets = max(1024, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    profile = cut_lineage(docs.mapInArrow(
        lambda rows: _profile(rows, size),
        "doc_id long, row long, n_shingles long, in_census long, digest long, digest2 long"))
    classes = (profile.where("n_shingles > 0 and doc_id is not null").groupBy("digest", "digest2", "n_shingles", "in_census")
               .agg(F.min(F.struct("doc_id", "row")).alias("first"))
               .select("digest", "digest2", "n_shingles", "in_census", "first.row", F.col("first.doc_id").alias("node")))
    shared = (docs.select("text").mapInArrow(lambda rows: _census_entries(rows, size, buckets),
                                             "bucket long, x binary, y binary")
              .groupBy("bucket").applyInArrow(_settle, "holder long, shared long")
              .groupBy("holder").agg(F.sum("shared").alias("shared")))
    likely = (classes.join(shared, F.col("digest").bitwiseAND(F.lit(HOLDER)) == F.col("holder"), "left")
              .where(f"coalesce(shared, 0) >= in_census - n_shingles * {100 - percent} div 100")
              .select("node", "row"))
    likely = cut_lineage(likely)
    sets = (maybe_listed(docs, F.col("row"), likely.select("row")).join(likely, (docs.doc_id == likely.node) & (docs.row == likely.row))
            .dropDuplicates(["node"]).select("node", "text")
            .mapInArrow(lambda rows: _sets(rows, size), "node long, shingles array<long>, sketch array<long>"))
    parts = components(_links(cut_lineage(sets), percent))
    group = (classes.join(parts, "node", "left")
             .select("digest", "digest2", F.coalesce("component", "node").alias("component")))
    return (profile.join(group, ["digest", "digest2"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
