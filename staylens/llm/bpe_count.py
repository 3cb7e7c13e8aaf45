"""Exact token counts under a byte-pair vocabulary, without producing tokens.

Merging starts from a word's single bytes and always joins the adjacent pair of
lowest rank.  A heap holds the pairs and a linked list the symbols, so a word of
n bytes costs n log n steps however long it is.  Every merge removes one symbol:
the count is the number of bytes less the number of merges.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Symbols below this one are single bytes.
FIRST_MERGED = 512

#: A Python worker remembers the counts of this many pieces of text and of as many
#: words, some 200 MB each, then starts afresh.
REMEMBERED = 1_000_000


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the letters
    from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_vocabulary(path: str) -> dict:
    """Merge ranks, word pattern and special strings of a tokenizer file of the
    ``tokenizers`` library (lower-casing, byte-level, with word ends)."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
    normal = [x["type"] for x in spec["normalizer"]["normalizers"]]
    if (model["type"], normal, [x["type"] for x in steps]) != ("BPE", ["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]):
        raise ValueError(f"{path} is not a lower-casing byte-level BPE vocabulary")
    letters = _byte_letters()
    number = {letter + (model["end_of_word_suffix"] or ""): 256 + b for b, letter in enumerate(letters)}
    number |= {letter: b for b, letter in enumerate(letters)}
    number |= {a + b: FIRST_MERGED + rank for rank, (a, b) in enumerate(model["merges"])}
    if len(number) != FIRST_MERGED + len(model["merges"]):
        raise ValueError(f"{path} has two merges that make the same symbol")
    return {
        "merges": {number[a] << 20 | number[b]: rank for rank, (a, b) in enumerate(model["merges"])},
        "pattern": steps[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"),
        "special": [x["content"] for x in spec["added_tokens"]],
    }


def count_merged(symbols: list[int], merges: dict[int, int]) -> int:
    """Number of symbols left when no adjacent pair can be merged any more.

    Symbols are numbers: 0 to 255 for a byte, 256 to 511 for a word's last byte,
    and ``FIRST_MERGED`` + r for what the merge of rank r makes.  ``merges`` maps
    ``left << 20 | right`` to that rank.
    """
    find = merges.get
    ranks = [find(a << 20 | b, -1) for a, b in zip(symbols, symbols[1:])]  # of each symbol with the next
    heap = [rank << 32 | i for i, rank in enumerate(ranks) if rank >= 0]
    n = left = len(symbols)
    if not heap:
        return n
    heapq.heapify(heap)
    ranks.append(-1)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        entry = heapq.heappop(heap)
        rank, i = entry >> 32, entry & 0xFFFFFFFF
        if ranks[i] != rank:
            continue  # one of the two has been merged since
        made = symbols[i] = FIRST_MERGED + rank
        j = after[i]
        ranks[j] = ranks[i] = -1
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            ranks[i] = rank = find(made << 20 | symbols[k], -1)
            if rank >= 0:
                heapq.heappush(heap, rank << 32 | i)
        h = before[i]
        if h >= 0:
            ranks[h] = rank = find(symbols[h] << 20 | made, -1)
            if rank >= 0:
                heapq.heappush(heap, rank << 32 | h)
    return left


class PieceCounts(dict):
    """Token counts of white-space-free pieces of text, computed on first use."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        self._merges = vocabulary["merges"]
        self._find_words = regex.compile(vocabulary["pattern"]).findall
        self._special = regex.compile("|".join(map(regex.escape, vocabulary["special"])) or r"(?!)")
        self._words: dict[str, int] = {}

    def _count_word(self, word: str) -> int:
        count = self._words.get(word)
        if count is None:
            symbols = list(word.encode())
            symbols[-1] += 256
            count = count_merged(symbols, self._merges)
            if len(word) <= 64:
                if len(self._words) >= REMEMBERED:
                    self._words.clear()
                self._words[word] = count
        return count

    def __missing__(self, piece: str) -> int:
        count, parts = 0, [piece]
        if self._special.search(piece):
            count, parts = len(self._special.findall(piece)), self._special.split(piece)
        for part in parts:
            if not part.isascii():
                # Lower-casing works letter by letter, so a final sigma stays a sigma.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            for word in self._find_words(part) if not part.isalpha() else (part,):
                count += self._count_word(word)
        if len(piece) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = count
        return count

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):  # str.split takes these for white space
            return sum(map(self.__getitem__, regex.split(r"\p{White_Space}+", text)))
        return sum(map(self.__getitem__, text.split()))


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """Tokens of each whole text: ``doc_id, n_bytes, n_tokens, over_limit``.

    No begin or end tokens are added; a special string inside a text counts as
    one token.  Null and empty texts have 0 bytes and 0 tokens.  Other columns
    are ignored, repeated rows are counted one by one.  The vocabulary file is
    read once, on the driver, and its merge ranks are sent to the workers, which
    keep the counts they have made from one task to the next.
    """
    counts = docs.sparkSession.sparkContext.broadcast(PieceCounts(read_vocabulary(vocabulary_path)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_text = counts.value.of_text
        for batch in batches:
            tokens = [count_text(x) for x in batch["text"].to_pylist()]
            size = pc.binary_length(batch["text"].fill_null("")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], size, pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
