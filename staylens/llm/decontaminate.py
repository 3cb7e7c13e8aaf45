"""Find benchmark passages in documents, small edits included.

An item with an error budget of k edits is cut into k + 1 pieces.  A passage with
at most k edits leaves one piece untouched, so an exact search for all pieces at
once (Aho-Corasick) finds every candidate place.  Each place is then compared
with the whole item by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One edit is allowed for this many characters of an item.
CHARACTERS_PER_EDIT = 20

#: Items are searched for in blocks of about this many characters, so that the
#: search structure of a task stays below some 100 MB.
BLOCK_CHARACTERS = 400_000

_BETWEEN_WORDS = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower-case letters and digits, one space between words."""
    return _BETWEEN_WORDS.sub(" ", (text or "").lower()).strip()


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits between the pattern and any part of the text, and where the
    first such part ends."""
    size = len(pattern)
    masks: dict[str, int] = defaultdict(int)
    for i, letter in enumerate(pattern):
        masks[letter] |= 1 << i
    whole, top = (1 << size) - 1, 1 << (size - 1)
    # Bit i tells whether row i + 1 of the distance table is one more, or one
    # less, than row i, in the current column.
    more, less, edits = whole, 0, size
    best = (size, 0)
    for end, letter in enumerate(text, 1):
        equal = masks.get(letter, 0)
        diagonal = (((equal & more) + more) ^ more) | equal | less
        right_more, right_less = less | (whole & ~(diagonal | more)), more & diagonal
        if right_more & top:
            edits += 1
        elif right_less & top:
            edits -= 1
            if edits < best[0]:
                best = (edits, end)
        right_more, right_less = (right_more << 1) & whole, (right_less << 1) & whole
        equal |= less
        more, less = right_less | (whole & ~(equal | right_more)), right_more & equal
    return best


class Finder:
    """Searches texts for a block of test items."""

    def __init__(self, items: list[tuple[int, str]]):
        # An item without a budget must stand between spaces, as whole words.
        self.items = [(item_id, item if len(item) >= CHARACTERS_PER_EDIT else f" {item} ", len(item) // CHARACTERS_PER_EDIT)
                      for item_id, item in items]
        pieces = defaultdict(list)
        for k, (_, item, budget) in enumerate(self.items):
            cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[item[a:b]].append((k, a))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """Ids of the items in the text with their fewest edits, within budget."""
        text = f" {plain(text)} "
        tried: dict[int, int] = {}
        found: dict[int, int] = {}
        for end, (length, places) in self.pieces.iter(text):
            for k, offset in places:
                item_id, item, budget = self.items[k]
                start = end + 1 - length - offset
                if found.get(item_id) == 0 or tried.get(k) == start:
                    continue
                tried[k] = start  # an exact copy hits with all its pieces at one start
                low = max(0, start - budget)
                edits = best_match(item, text[low:start + len(item) + budget])[0] if budget else 0
                if edits <= min(budget, found.get(item_id, budget)):
                    found[item_id] = edits
        return list(found.items())


def find_passages(docs: DataFrame, benchmark: DataFrame, shortest: int = 1) -> DataFrame:
    """Documents that contain a test item: ``doc_id, item_id, edits``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  Letter case, punctuation and white space don't count.  One row per
    row of ``docs`` and item found in it, with the fewest edits of any place.
    Null and empty texts match nothing.  Items too short for an edit are found as
    whole words; ``shortest`` leaves out items of fewer characters, where they are
    everyday phrases.  A repeated item is searched for once; of several texts with
    one id, the best match counts.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = (benchmark.where("item_id is not null and text is not null")
             .groupBy(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).count())
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = characters // BLOCK_CHARACTERS + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    schema = "doc_id long, item_id long, edits int"
    results = []
    for k in range(blocks):
        wanted = {(row["item_id"], plain(row["text"])) for row in items.where(block == k).collect()}
        shared = spark.sparkContext.broadcast(sorted(x for x in wanted if len(x[1]) >= max(shortest, 1)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = Finder(shared.value) if shared.value else None
            for batch in batches if finder else ():
                rows = [(doc, item, edits) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                        for item, edits in finder.find(text.as_py())]
                columns = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()))],
                                                 ["doc_id", "item_id", "edits"])

        results.append(docs.mapInArrow(search, schema))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
