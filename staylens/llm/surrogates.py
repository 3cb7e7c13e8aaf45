"""Replace personal data in texts by keyed surrogates of the same kind.

A surrogate is a keyed permutation of its original: every character changes only
within its own class (digit, hexadecimal digit, vowel, consonant, per script and
case).  So a surrogate keeps length, punctuation, script and the endings that
carry gender; the same entity gets the same surrogate in every document, and two
different entities never share one.  No table of entities is needed.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that may replace one another.
ALPHABETS = [
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "áéíóú", "àèìòù", "äöü", "âêîôû", "ÁÉÍÓÚ", "ÄÖÜ", "ñç", "ÑÇ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]


class Classes(dict):
    """The characters that may replace a character, itself included.

    Letters of no given alphabet change with the letters of the same kind (capital,
    small or without case) among their 64 neighbours in Unicode, so every script has
    surrogates.  Other characters stand only for themselves.
    """

    def __init__(self, alphabets: list[str]):
        super().__init__({letter: alphabet for alphabet in alphabets for letter in alphabet})
        self._given = frozenset(self)

    def __missing__(self, letter: str) -> str:
        kind, first = unicodedata.category(letter), ord(letter) & ~63
        self[letter] = letter if kind[0] != "L" else "".join(
            x for x in map(chr, range(first, first + 64)) if x not in self._given and unicodedata.category(x) == kind)
        return self[letter]


_CLASS = Classes(ALPHABETS)
_HEX = Classes(["0123456789", "abcdef", "ABCDEF", "ghijklmnopqrstuvwxyz", "GHIJKLMNOPQRSTUVWXYZ"])

#: What stands before a person's name.
TITLES = ("Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Professor|Herr|Herrn|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Señorita|Sr|Sra|Dra|"
          "Signor|Signora|Pan|Pani|Господин|Госпожа")
INTRODUCTIONS = ("my name is|mein name ist|ich hei(?:ß|ss)e|je m['’]appelle|mon nom est|me llamo|mi nombre es|mi chiamo|"
                 "nazywam się|меня зовут")
_BEFORE_NAME = rf"\b(?:(?-i:(?:(?:{TITLES})\b\.? )+)|(?=[ijmnм])(?:{INTRODUCTIONS}) )"

#: A name begins with a capital, or with a letter of a script without them.
_INITIAL = f"(?![{''.join(x for x in map(chr, range(0x10000)) if x.islower())}])[^\\W\\d_]"
_ONE_NAME = rf"(?:{_INITIAL}['’])?{_INITIAL}[^\W\d_]*"
_PARTICLES = r"(?:(?:van|von|der|den|de|del|della|di|da|dos|la|le|bin|al|el) ){0,3}"

#: Country codes of one and two digits; all others have three.
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: What counts as personal data.  Marks between the parts of an entity are kept.
PATTERNS = {
    "email": r"(?:(?<![\w.+-])[\w.+-]++|(?<=\d)[\w.+-]{1,64})@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?=[tspa])(?:token|secret|password|passwd|api[_-]?key)\W{1,12}[\w+/-]{12,}|\b(?=[a-f]*\d)[\da-f]{32,}\b",
    "phone": "|".join([
        r"\+\d{1,3}\W{1,6}\d{2,4}\W{1,6}\d{3,4}\W{1,6}\d{3,4}\b|\(\d{3}\)\W{1,5}\d{3}\W{1,5}\d{4}\b",
        # International, in groups of any length.
        r"(?<!\w)(?:\+|00(?=[1-9]))\d(?:[ \u00a0.()/-]{0,3}\d){6,14}(?!\d)",
        # Three, three and four digits.
        r"(?<![\w.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])",
        # With a leading zero; but no date, network address or card number.
        r"(?<![\w.,/-])(?!\d\d?[./-]\d\d?[./-]\d{4}\b|(?:\d{1,3}\.){3}\d{1,3}\b(?!\.\d)|\d(?:[ -]?\d){12,18}\b)"
        r"\(?0\d(?:[ \u00a0.()/-]{0,3}\d){7,10}(?!\d)",
        # Any other number that is called one.
        r"\b(?:tel|phone|telephone|telefon|tel[eé]fono|t[eé]l[eé]phone|mobile|m[oó]vil|handy|cell|fax|call)\b\W{1,4}\d(?:[ \u00a0.()/-]{0,3}\d){5,13}(?!\d)",
    ]),
    "address": r"\b(?:\d{1,3}\.){3}\d{1,3}\b",
    "card": r"\b\d(?:[ -]?\d){12,18}\b",
    "number": r"\b\d{3}-\d{2}-\d{4}\b|\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}\b",
    "person": rf"{_BEFORE_NAME}(?-i:(?:{_ONE_NAME}[ -]{_PARTICLES}){{0,2}}{_ONE_NAME})",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()), re.IGNORECASE)
_LEAD = {
    "secret": re.compile(r"(?:token|secret|password|passwd|api[_-]?key)\W{1,12}", re.IGNORECASE),
    # The country code and the zero or one dialled before the number itself.
    "phone": re.compile(rf"[^\d+]*(?:(?:\+|00){_COUNTRY}(?:\D{{0,3}}0)?|1(?=\D+[2-9](?:\D*\d){{9}}$)|0)?"),
    "person": re.compile(_BEFORE_NAME, re.IGNORECASE),
}
_NAME = re.compile(rf"\b{_ONE_NAME}\b")
_FOREIGN_DIGIT = re.compile(r"(?![0-9])\d")
#: No entity is found in a text without one of these.
_TRIGGER = re.compile(rf"[\d@]|{_BEFORE_NAME}|(?=[stpk])(?:secret|token|passw|key)", re.IGNORECASE)


def _shift(key: bytes, turn: int, context: str, size: int) -> bytes:
    return hashlib.shake_128(key + bytes([turn]) + context.encode("utf-8", "surrogatepass")).digest(4 * size)


def permute(letters: str, sizes: list[int], digits: list[int], key: bytes) -> list[int]:
    """A keyed one-to-one map on digit sequences of the given (mixed) bases.

    In turn, each half of the sequence is shifted by amounts that depend on the
    key and the other half.
    """
    digits = list(digits)
    half = (len(digits) + 1) // 2
    for turn in range(6):
        own, other = (range(half), digits[half:]) if turn % 2 == 0 else (range(half, len(digits)), digits[:half])
        noise = _shift(key, turn, f"{letters}|{other}", len(own))
        for k, i in enumerate(own):
            digits[i] = (digits[i] + int.from_bytes(noise[4 * k:4 * k + 4], "big")) % sizes[i]
    return digits


def _neighbour(digits: list[int], sizes: list[int], step: int) -> list[int]:
    """The next (1) or previous (-1) sequence, in a circle."""
    digits = list(digits)
    for i in range(len(digits) - 1, -1, -1):
        digits[i] = (digits[i] + step) % sizes[i]
        if digits[i] != (0 if step > 0 else sizes[i] - 1):
            break
    return digits


def derange(form: str, sizes: list[int], digits: list[int], key: bytes) -> list[int]:
    """Like :func:`permute`, but never the sequence itself.

    A sequence that the permutation leaves unchanged swaps places with its
    successor, which keeps the map one-to-one.
    """
    made = permute(form, sizes, digits, key)
    if made == digits:
        return permute(form, sizes, _neighbour(digits, sizes, 1), key)
    before = _neighbour(digits, sizes, -1)
    while permute(form, sizes, before, key) == before:
        made = before
        before = _neighbour(before, sizes, -1)
    return made


def scramble(text: str, key: bytes, classes: Classes = _CLASS, keep_end: int = 0) -> str:
    """The surrogate of an entity's text: never itself, and never another's."""
    free = [i for i, letter in enumerate(text[:len(text) - keep_end]) if len(classes[letter]) > 1]
    if not free:
        return text
    alphabets = [classes[text[i]] for i in free]
    frame = list(text)
    for i, alphabet in zip(free, alphabets):
        frame[i] = alphabet[0]
    made = derange("".join(frame), [len(a) for a in alphabets], [a.index(text[i]) for a, i in zip(alphabets, free)], key)
    for i, alphabet, digit in zip(free, alphabets, made):
        frame[i] = alphabet[digit]
    return "".join(frame)


def _checksum(digits: str) -> int:
    """The digit that completes a card number."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (2 - i % 2)
        total += value - 9 * (value > 9)
    return -total % 10


def _with_digits(entity: str, digits: str) -> str:
    """The entity with other digits between the same marks."""
    left = iter(digits)
    return "".join(next(left) if x.isdigit() else x for x in entity)


def surrogate(kind: str, entity: str, key: bytes) -> str:
    """A replacement of the same kind for one entity, lead-in words left out."""
    if kind == "email":
        name, _, domain = entity.lower().rpartition("@")
        host, dot, ending = domain.rpartition(".")
        return scramble(f"{name}@{host}", key, _CLASS) + dot + ending
    if kind == "secret":
        return scramble(entity, key, _HEX)
    if kind == "card":
        body = "".join(x for x in entity if x.isdigit())
        made = scramble(body[:-1], key)
        # A valid number stays valid, an invalid one stays equally wrong.
        made += str((_checksum(made) + int(body[-1]) - _checksum(body[:-1])) % 10)
        return _with_digits(entity, made)
    if kind == "phone":
        # Grouped in another way, it is still the same number.
        return _with_digits(entity, scramble("".join(x for x in entity if x.isdigit()), key))
    if kind == "address":
        parts = [int(x) for x in entity.split(".")]
        return ".".join(map(str, derange("", [256] * 4, parts, key))) if max(parts) < 256 else scramble(entity, key)
    if kind == "person":
        return _NAME.sub(lambda name: scramble(name[0], key, keep_end=1 if len(name[0]) > 2 else 0), entity)
    return scramble(entity, key)


def _in_digits_of(entity: str, made: str) -> str:
    """The surrogate with digits of the entity's own script."""
    if entity.isascii() or len(entity) != len(made):
        return made
    return "".join(chr(ord(old) - unicodedata.decimal(old) + int(new)) if old.isdecimal() and new.isdecimal() else new
                   for old, new in zip(entity, made))


class Replacer:
    """Replaces the entities of whole texts."""

    def __init__(self, key: str):
        keys = {kind: hmac.digest(key.encode(), kind.encode(), "sha256") for kind in PATTERNS}
        self._surrogate = lru_cache(maxsize=50_000)(lambda kind, entity: surrogate(kind, entity, keys[kind]))

    def replace(self, text: str | None) -> tuple[str | None, list[str]]:
        """The text with surrogates, and the kinds of what was replaced."""
        if not text or not _TRIGGER.search(text):
            return text, []
        kinds: list[str] = []
        names: set[str] = set()
        # Texts between entities alternate with the entities' surrogates.
        pieces, end = [], 0
        # Entities are found, and remembered, with ordinary digits.
        plain = _FOREIGN_DIGIT.sub(lambda digit: str(unicodedata.decimal(digit[0])), text)
        for match in _ANY.finditer(plain):
            kind, entity = match.lastgroup, match[0]
            kinds.append(kind)
            lead = _LEAD[kind].match(entity) if kind in _LEAD else None
            start = match.start() + (lead.end() if lead else 0)
            entity = plain[start:match.end()]
            if kind == "person":
                names.update(name for name in _NAME.findall(entity) if len(name) > 1)
            pieces += [text[end:match.start()],
                       text[match.start():start] + _in_digits_of(text[start:match.end()], self._surrogate(kind, entity))]
            end = match.end()
        pieces.append(text[end:])
        if names:
            # Mentions without a title, also in capitals.
            originals = {form: name for name in sorted(names) for form in (name.upper(), name)}

            def again(match: re.Match) -> str:
                article, name = "", match[0]
                if name not in originals and name[1:2] in ("'", "’"):
                    article, name = name[:2], name[2:]
                if name not in originals:
                    return match[0]
                kinds.append("person")
                made = self._surrogate("person", originals[name])
                return article + (made if name in names else made.upper())

            pieces[::2] = [_NAME.sub(again, piece) for piece in pieces[::2]]
        return "".join(pieces), kinds


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in the ``text`` column; all other columns stay.

    Adds ``replaced``, a map from each kind of entity found to how often it was.
    ``key`` decides the surrogates: keep it secret and use the same one wherever
    entities must stay recognisable as the same.  Null texts stay null and empty
    ones empty.  A column already called ``replaced`` is replaced.
    """
    schema = docs.drop("replaced").withColumn("replaced", F.lit(None).cast("map<string,int>")).schema
    kind = pa.map_(pa.string(), pa.int32())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replacer = Replacer(key)
        for batch in batches:
            found = [replacer.replace(text) for text in batch["text"].to_pylist()]
            counts = [[(k, kinds.count(k)) for k in dict.fromkeys(kinds)] for _, kinds in found]
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, "text", pa.array([text for text, _ in found], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, kind)], [*batch.schema.names, "replaced"])

    return docs.drop("replaced").withColumn("text", F.col("text").cast("string")).mapInArrow(work, schema)
