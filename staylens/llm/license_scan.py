"""Find licence notices in texts by ordered signatures.

A text is cut into words once.  Each keyword found there fetches the signatures
filed under it, and these run their regular expression on the few words around the
keyword only, so the work grows with the keywords in a text, not with its length
times the number of signatures.  Where finds overlap, priority and containment
decide.  Everything is done by DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .license_rules import SIGNATURES, Signature

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A word of lower-cased text: digits, a-z and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words before and after a keyword that a signature can see.
REACH = 16

FINDS = ["start", "end", "label", "base", "priority", "strength"]


def _phrase_signature(phrase: str, label: str) -> tuple[str, str]:
    """An exact phrase as a signature, filed under its longest word."""
    words = phrase.split()
    if not words or len(words) > REACH:
        raise ValueError(f"a phrase has 1 to {REACH} words: {phrase!r}")
    key = max(range(len(words)), key=lambda i: len(words[i]))
    return label, " ".join("{" + w + "}" if i == key else rf"\Q{w}\E" for i, w in enumerate(words))


def _filed(phrase: str) -> tuple[str, str]:
    """A signature's keyword, and its pattern for the words around it, each with a
    space after it and the keyword on a new line."""
    before, rest = phrase.split("{")
    keyword, after = rest.split("}")
    # A part that may follow the last word brings its own space, as the end does.
    return keyword, rf"(?<= )(?:{before})\n\Q{keyword}\E(?:{after}) "


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def license_finds(docs: DataFrame, phrases: dict[str, str], signatures: list[Signature] = SIGNATURES) -> DataFrame:
    """All licence notices of every text, and one row without a find per document.

    ``docs`` needs ``doc_id`` and ``text``; A-Z are lower-cased.  ``phrases`` maps
    exact phrases to labels: every place where a phrase's words stand one after the
    other is found (``base``) and stays.  A find by ``signatures`` goes if it lies
    within another find whose priority number is as low or lower; of finds in the
    same place the first stays.  Returns ``row`` (one number per row of ``docs``, so
    that repeated rows stay apart), ``doc_id``, ``n_words``, ``start``, ``end``
    (words from 0, the end excluded), ``label``, ``base``, ``priority`` and
    ``strength``; the last six are null in each document's extra row.  Null texts
    count as empty.
    """
    listed = [(*_filed(phrase), label, True, 0, 1.0) for label, phrase in (_phrase_signature(*x) for x in phrases.items())]
    listed += [(*_filed(s.phrase), s.label, False, s.priority, s.strength) for s in signatures]
    rules = docs.sparkSession.createDataFrame(
        [(i, *r) for i, r in enumerate(listed)],
        "rule int, keyword string, pattern string, label string, base boolean, priority int, strength double")
    keywords = sorted({r[0] for r in listed})  # as few as the caller's rules, so they may go to every task

    # Full lower-casing is faster and may alter words beyond ASCII, but neither their
    # number nor whether a keyword is there.  Only texts with one are cut exactly.
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"),
                        F.split(F.lower(text), NO_WORD).alias("rough"))
    exact = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(WORD), F.lit(0))
    texts = texts.select("row", "doc_id", F.size(F.array_remove("rough", "")).alias("n_words"),
                         F.when(F.arrays_overlap("rough", F.lit(keywords)), exact).otherwise(F.array().cast("array<string>")).alias("words"))

    def around(at: Column, low: int, high: int) -> Column:
        """Words at a distance of ``low`` to ``high``, each with a space after it."""
        near = F.transform(F.sequence(at + low, at + high), lambda i: F.when(i >= 0, F.get("words", i)))
        return F.array_join(F.transform(F.array_compact(near), lambda w: F.concat(w, F.lit(" "))), "")

    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(keywords), i)), lambda i: i.isNotNull())
    seen = F.transform(places, lambda i: F.struct(
        i.alias("at"), F.get("words", i).alias("keyword"),
        F.concat(F.lit(" "), around(i, -REACH, -1), F.lit("\n"), around(i, 0, REACH)).alias("context")))
    nothing = F.lit(None).cast("struct<at: int, keyword: string, context: string>")
    hits = texts.select("row", "doc_id", "n_words", F.explode(F.concat(F.array(nothing), seen)).alias("hit"))
    found = (hits.select("row", "doc_id", "n_words", "hit.*").join(F.broadcast(rules), "keyword", "left")
             .withColumn("match", F.expr("regexp_extract(context, pattern, 0)")).where("at is null or match <> ''"))
    start = F.col("at") - _spaces(F.substring_index("match", "\n", 1))
    end = F.col("at") + _spaces(F.substring_index("match", "\n", -1))
    found = found.select("row", "doc_id", "n_words", start.alias("start"), end.alias("end"), "label", "base", "priority", "strength", "rule")

    # In this order, whatever contains a find comes before it.
    earlier = (Window.partitionBy("row").orderBy("start", F.desc("end"), "priority", "rule")
               .rowsBetween(Window.unboundedPreceding, -1))
    within = [F.when(F.col("priority") == p, F.max(F.when(F.col("priority") <= p, F.col("end"))).over(earlier) >= F.col("end"))
              for p in sorted({r[4] for r in listed})]
    return (found.withColumn("within", F.coalesce(*within, F.lit(False)))
            .where("start is null or base or not within").drop("within", "rule"))


def license_labels(finds: DataFrame) -> DataFrame:
    """One row per document with its labels, from :func:`license_finds`.

    ``n_base`` counts the places of exact phrases, ``first_word`` and ``last_word``
    are their smallest and largest start.  ``base_labels`` and ``labels`` are
    distinct, sorted and joined by commas, empty if there are none.  ``score`` is the
    strength of the surest find, 0 without any.
    """
    def joined(label: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(label)), ",")

    base = F.col("base")
    return finds.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").cast("long").alias("n_words"),
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.coalesce(F.max("strength"), F.lit(0.0)).alias("score")).drop("row")
