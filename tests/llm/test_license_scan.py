"""Licence notices against plain Python, on small texts with odd ones among them."""

from __future__ import annotations

import re

import pytest

from staylens.llm.license_rules import SIGNATURES, Signature
from staylens.llm.license_scan import license_finds, license_labels

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def base_places(text, phrases):
    words = words_of(text)
    return sorted((i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split())


def labels(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, row string, label string")
    return {r["doc_id"]: r for r in license_labels(license_finds(docs.repartition(3), options.pop("phrases", PHRASES), **options)).collect()}


def test_exact_phrases_match_brute_force(spark, prose):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = [None, "", " .,- ", "Under THE\nmit--license", "under the mit licenses", "cc by nc cc by nc cc by", "CC-BY-NC 4.0", notice,
             "Licensed under the Apache License, Version 2", "under the Kmit license", "mit license", "é cc by nc é",
             f"{prose(1, 4000)} {notice} {prose(2, 9000)} under the mit license {prose(3, 50)}", " ".join([notice] * 3000)]
    got = labels(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = base_places(text, PHRASES)
        r = got[i]
        assert r["n_words"] == len(words_of(text))
        assert r["n_base"] == len(want)
        assert (r["first_word"], r["last_word"]) == ((want[0][0], want[-1][0]) if want else (None, None))
        assert r["base_labels"] == ",".join(sorted({x for _, x in want}))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert (r["score"] == 0) == (r["labels"] == "")


def test_phrases_that_overlap_themselves(spark):
    phrases = {"go go": "go", "a b a": "aba", "b": "b"}
    texts = ["go go go go", "a b a b a", "a b  a\tb", "go"]
    got = labels(spark, texts, phrases=phrases, signatures=[])
    assert [got[i]["n_base"] for i in range(4)] == [len(base_places(t, phrases)) for t in texts]


@pytest.mark.parametrize("text, want", [
    ("This work is licensed under the GNU General Public License, version 3.", "gpl-3"),
    ("under the GNU Lesser General Public License v2.1 or later", "lgpl-2.1"),
    ("SPDX-License-Identifier: MPL-2.0", "mpl-2"),
    ("Licensed under CC BY-NC-SA 4.0.", "cc-by-nc,cc-by-nc-sa"),  # the exact phrase stays beside the longer name
    ("Veröffentlicht unter der GPL v3", "gpl-3"),
    ("see the 3-clause BSD license", "bsd-3"),
    ("Ein Text mit Lizenzen", ""),
    ("released into the public domain", "public-domain"),
])
def test_labels_of_notices(spark, text, want):
    assert labels(spark, [text])[0]["labels"] == want


def test_priority_and_containment(spark):
    rules = [Signature("outer", "a b {c} d", 2, 0.5), Signature("inner", "b {c}", 2, 0.5), Signature("strong", "b {c}", 1, 0.9),
             Signature("crossing", "{c} d e", 2, 0.5), Signature("same", "a b {c} d", 2, 0.5)]
    docs = spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string")
    found = license_finds(docs, {}, rules).where("label is not null").collect()
    assert sorted((r["label"], r["start"], r["end"]) for r in found) == [("crossing", 2, 5), ("outer", 0, 4), ("strong", 1, 3)]


def test_every_signature_finds_its_own_name(spark):
    """The shortest text that fits each signature carries its label."""
    def shortest(pattern):
        text = re.sub(r"\{(\w+)\}", r"\1", pattern)
        while "(?:" in text:
            text = re.sub(r"\(\?:[^()]*\)\?", "", text, count=1) if re.search(r"\(\?:[^()]*\)\?", text) else \
                re.sub(r"\(\?:([^()|]*)[^()]*\)", r"\1", text, count=1)
        return re.sub(r"\[(.)[^]]*\]", r"\1", re.sub(r".\?", "", text))

    got = labels(spark, [shortest(s.phrase) for s in SIGNATURES], phrases={})
    assert len(SIGNATURES) > 200
    assert [s for i, s in enumerate(SIGNATURES) if s.label not in got[i]["labels"].split(",")] == []
