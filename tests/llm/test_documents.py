"""Document operators against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylens.llm import decontaminate, warc
from staylens.llm.bpe_count import count_tokens
from staylens.llm.components import components
from staylens.llm.language_id import identify_languages
from staylens.llm.language_model import score_texts
from staylens.llm.mixing import goals, mix, rake
from staylens.llm.ngram_join import ngram_groups
from staylens.llm.row_filter import without
from staylens.llm.surrogates import ALPHABETS, Replacer, replace_personal_data, scramble
from staylens.llm.topics import with_topics

SCHEMA = "doc_id long, text string, lang string, source string, digest string, row string"


def table(spark, texts, langs=None):
    """Documents with two extra columns whose names the operators use inside."""
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame([(i, t, lang, "s", "x", "y") for i, (t, lang) in enumerate(zip(texts, langs))], SCHEMA)


def tokens(text):
    return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def components_of(nodes, links):
    root = {i: i for i in nodes}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in nodes}


def test_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(100 + i, 101 + i) for i in range(20)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame([*links, (5, None)], "a long, b long")).collect()}
    want = components_of({x for link in links for x in link}, links)
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert got == {i: want[i] for i in linked}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rows_without_the_unwanted(spark):
    rows = spark.range(3000).selectExpr("if(id = 7, null, id) AS id", "'text' AS text")
    kept = without(rows, "id", spark.range(0, 3000, 3))
    assert sorted(r["id"] or -1 for r in kept.collect()) == sorted([-1, *(i for i in range(3000) if i % 3 and i != 7)])
    assert without(rows, "id", spark.range(0)).count() == 3000


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_ngram_groups_match_brute_force(spark, prose, size, percent):
    rng = random.Random(percent)
    texts = [None, "", "  ", "one", "One", "one two", "a b c", "a b c d", prose(1, 9000)]
    boilerplate = prose(2, 30)
    for k in range(12):
        base = prose(100 + k, rng.choice([6, 12, 40, 150])).split()
        for _ in range(rng.randint(1, 45) if k < 4 else 3):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(["ba", "XY", "zu"])
            texts.append(" ".join(copy) + (" " + boilerplate if k % 2 else ""))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_groups(table(spark, texts), size, percent).collect()}
    sets = {}
    for i, text in enumerate(texts):
        found = tokens(text)
        sets[i] = {tuple(found[k:k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()
    links = [(a, b) for a in sets for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components_of(sets, links)
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_ngram_groups_of_nothing(spark):
    assert ngram_groups(table(spark, [])).count() == 0
    assert [r["component_id"] for r in ngram_groups(table(spark, [None])).collect()] == [0]


def test_token_counts_match_the_tokenizer(spark, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", "It's <|endoftext|>here<|startoftext|> ΣΑΣ", "x" * 3000, "a\x1cb\u00a0c 12３4", "e\u0301 É !!!?", prose(3, 3000), "👍🏽 你好"]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    rows = {r["doc_id"]: r for r in count_tokens(table(spark, [*texts, None]), path).collect()}
    assert [rows[i]["n_tokens"] for i in range(len(texts))] == want
    assert [rows[i]["n_bytes"] for i in range(len(texts))] == [len(t.encode()) for t in texts]
    assert (rows[len(texts)]["n_tokens"], rows[len(texts)]["n_bytes"], rows[5]["over_limit"]) == (0, 0, True)


def test_likelihoods(spark, prose):
    texts = [None, "", *[prose(k, 60) for k in range(40)], prose(5, 4000), "unseen-word THE"]
    rows = {r["doc_id"]: r for r in score_texts(table(spark, texts), F.expr("doc_id % 5 <> 1")).collect()}
    every = {i: [*tokens(t), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, found in every.items() if i % 5 != 1 for w in found)
    total = sum(counts.values())
    for i, found in every.items():
        row = rows[i]
        assert (row["n_tokens"], row["train_tokens"], row["held_out"]) == (len(found), total, i % 5 == 1)
        assert row["n_known"] == sum(w in counts for w in found)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in found))
        assert row["score"] < 0
    assert score_texts(table(spark, []), F.lit(True)).count() == 0


def test_languages(spark):
    # Two made-up languages with different letters.
    rng = random.Random(2)
    write = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(30))
    langs = ["xa" if k % 3 else "xb" for k in range(120)]
    texts = [write("aeilmnrst" if lang == "xa" else "oukgzwpst") for lang in langs]
    docs = table(spark, [*texts, None, "12 -- 3", ""], [*langs, "xa", None, "xb"])
    rows = {r["doc_id"]: r for r in identify_languages(docs, F.expr("doc_id % 4 <> 2")).collect()}
    assert all(rows[k]["lang_pred"] == lang and 0.5 <= rows[k]["score"] <= 1 for k, lang in enumerate(langs))
    assert [rows[k]["lang_pred"] for k in (120, 121, 122)] == ["und"] * 3
    assert {r["lang_pred"] for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_edit_distance_and_passages(spark, prose):
    rng = random.Random(6)
    for _ in range(300):
        pattern = "".join(rng.choice("ab ") for _ in range(rng.randint(1, 10)))
        text = "".join(rng.choice("ab ") for _ in range(rng.randint(0, 25)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert decontaminate.best_match(pattern, text)[0] == min(row)
    item = prose(1, 30)
    edited = item[:20] + "Q" + item[21:60] + item[61:]
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "short")], "item_id long, text string")
    texts = [None, "", prose(2, 300), f"{prose(3, 50)} {item.upper().replace(' ', '!! ')} {prose(4, 9)}", f"so {edited}", prose(5, 20_000)]
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in decontaminate.find_passages(table(spark, texts), benchmark).collect()}
    assert found == {(3, 7, 0), (4, 7, 2)}
    assert decontaminate.find_passages(table(spark, texts), benchmark.limit(0)).count() == 0


def test_surrogates(spark):
    for kind in ("00", "aa", "ab0"):
        forms = [""]
        for letter in kind:
            forms = [f + x for f in forms for x in next(a for a in ALPHABETS if letter in a)]
        made = [scramble(f, b"key") for f in forms]
        assert sorted(made) == sorted(forms) and all(a != b for a, b in zip(made, forms))
    # Personal data made up for this test.
    text = 'Mrs Anna Petrova, anna.p@mail.example.com, +1 (743) 555-3824, 10.20.30.40, card 4539 1488 0343 6467, token = "24be64439e3e49cf46b2"'
    made, kinds = Replacer("k").replace(text)
    assert sorted(kinds) == ["address", "card", "email", "person", "phone", "secret"]
    assert not any(x in made for x in ("Anna", "Petrova", "anna.p", "3824", "10.20.30.40", "6467", "24be6443"))
    assert re.search(r"Mrs \w{3}a \w{6}a, ", made) and "card " in made and "token = " in made
    docs = table(spark, [text, None, "", "no data here", text])
    rows = replace_personal_data(docs, "k").orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [made, None, "", "no data here", made]
    assert rows[0]["replaced"]["email"] == 1 and rows[0]["digest"] == "x"


def test_later_mentions_get_the_same_surrogate():
    # A person made up for this test.
    made, kinds = Replacer("k").replace("Petrova came. Mrs Anna Petrova-Lind sat; Petrova said ANNA and Lind's Petrovan.")
    found = re.fullmatch(r"(\w+) came. Mrs (\w+) (\w+)-(\w+) sat; (\w+) said (\w+) and (\w+)'s Petrovan.", made).groups()
    assert found[0] == found[2] == found[4] != "Petrova" and found[5] == found[1].upper() != "ANNA" and found[6] == found[3] != "Lind"
    assert kinds == ["person"] * 5


@pytest.mark.parametrize("number", [
    # Numbers made up for this test.
    "+33 6 12 34 56 78", "+33612345678", "+49 (0)30 1234567", "555-123-4567", "555.123.4567", "1-555-123-4567", "(555) 123-4567",
    "06 12 34 56 78", "01.23.45.67.89", "030/12345678", "(030) 1234567", "020 7946 0958", "tel. 612 345 678", "Phone: 555-1234",
])
def test_phone_numbers(number):
    made, kinds = Replacer("k").replace(f"so {number}, or")
    assert kinds == ["phone"] and made != f"so {number}, or"
    assert re.sub(r"\d", "0", made) == re.sub(r"\d", "0", f"so {number}, or")


def test_other_numbers_are_no_phone_numbers():
    replacer = Replacer("k")
    assert replacer.replace("on 01.02.2003 14:30 and 2003-02-01, 1,234,567.89 of 1234567 in 0.123456789")[1] == []
    assert replacer.replace("10.20.30.40 and 0123 4567 8901 2345")[1] == ["address", "card"]
    assert replacer.replace("555-123-4567")[0] == re.sub(r"\((.*)\) ", r"\1-", replacer.replace("(555) 123-4567")[0])


def test_archive_round_trip(spark, tmp_path, prose, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 700)
    pages = [(1, "http://a/ b\n", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", ""), (9, "é", prose(1, 5000)),
             *[(10 + i, f"http://x/{i}", prose(i, 40)) for i in range(60)]]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert len(rows) == len(pages)
    assert {i: r["refers_to"] for i, r in rows.items() if r["record_type"] == "revisit"} == {1: 2, 3: 4}
    assert all(r["payload_bytes"] == len((html or "").encode()) for i, _, html in pages for r in [rows[i]])
    assert all(bytes(rows[i]["payload"]) == (html or "").encode() for i, _, html in pages if i not in (1, 3))


def test_mixture_meets_its_targets(spark, prose):
    rng = random.Random(8)
    rows = [(i, prose(i, rng.randint(5, 60)), rng.choice(["en", "en", "en", "fr", None]), rng.choice("aaaaab")) for i in range(600)]
    docs = with_topics(spark.createDataFrame([*rows, (600, None, None, None)], "doc_id long, text string, lang string, source string"))
    mixed = mix(docs, ["source", "lang"], power=0.5).toPandas()
    assert len(mixed) == 601 and not mixed.set_index("doc_id")["drawn"][600]
    for by in ("source", "lang"):
        mixed[by] = mixed[by].fillna("none")
        real = mixed[mixed["n_tokens"] > 0]
        target = real.groupby(by)["n_tokens"].sum() ** 0.5
        got = (real["n_tokens"] * real["probability"]).groupby(real[by]).sum()
        assert (got / got.sum()).to_numpy() == pytest.approx((target / target.sum()).to_numpy(), abs=0.01)
    assert mix(docs.limit(0), ["source"]).count() == 0


def test_a_tiny_source_does_not_thin_out_the_mixture(spark):
    rows = [(i, 1000, "abcd"[i % 4], "en" if i % 3 else "fr") for i in range(400)] + [(400, 20, "tiny", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, lang string")
    for budget, want in ((None, 200_010), (300_000, 300_000), (10**9, 400_020)):
        mixed = mix(docs, ["source", "lang"], budget=budget).toPandas()
        assert (mixed["n_tokens"] * mixed["probability"]).sum() == pytest.approx(want, rel=0.01)
        assert mixed.set_index("doc_id")["probability"][400] > 0.95
        assert mixed["probability"].max() <= 1


def test_topics_of_a_rare_language(spark):
    # Made-up texts on two subjects; the rare language's grammar looks like the first subject.
    subjects = [[f"s{k}w{i}" for i in range(12)] for k in range(2)]
    rng = random.Random(5)

    def write(lang, subject):
        grammar = subjects[0] if lang == "xx" else [f"{lang}{i}" for i in range(6)]
        return " ".join([*rng.choices(subjects[subject], k=30), *rng.choices(grammar, k=40)])

    rows = [(i, write("en", i % 2), "en", i % 2) for i in range(12_000)] + [(20_000 + i, write("xx", i % 2), "xx", i % 2) for i in range(2)]
    docs = spark.createDataFrame([(i, text, lang, "s") for i, text, lang, _ in rows], "doc_id long, text string, lang string, source string")
    topics = {r["doc_id"]: r["topic"] for r in with_topics(docs).collect()}
    about = [{topics[i] for i, _, lang, k in rows if lang == "en" and k == subject} for subject in range(2)]
    assert not about[0] & about[1]
    assert all(topics[i] in about[k] for i, _, lang, k in rows if lang == "xx")


def test_goals_at_the_edge_of_what_a_value_holds(spark):
    """A budget at which one value is just used up must not be tried for ever."""
    rng = random.Random(3)
    for _ in range(6):
        tokens = [rng.randint(1, 10_000) for _ in range(3)]
        shares = [t ** 0.7 / sum(x ** 0.7 for x in tokens) for t in tokens]
        table = spark.createDataFrame([(str(i), t, s) for i, (t, s) in enumerate(zip(tokens, shares))], "by string, tokens long, share double")
        budget = min(t / s for t, s in zip(tokens, shares))
        assert sum(r["goal"] for r in goals(table, budget).collect()) == pytest.approx(budget)


def test_raking_in_memory_equals_raking_by_jobs(spark):
    rng = random.Random(8)
    rows = [(f"a{i}", f"b{k}", rng.randint(1, 5000)) for i in range(4) for k in range(3) if (i, k) != (1, 1)]
    cells = spark.createDataFrame(rows, "a string, b string, tokens long")
    total = sum(r[2] for r in rows)
    wanted = {by: goals(cells.groupBy(by).agg(F.sum("tokens").alias("tokens")).withColumn("share", F.lit(1 / n)), 0.6 * total).select(by, "goal")
              for by, n in (("a", 4), ("b", 3))}
    memory, jobs = ({(r["a"], r["b"]): r["taken"] for r in rake(cells, wanted, at_once).collect()} for at_once in (100, 0))
    assert memory == pytest.approx(jobs) and len(memory) == len(rows)
    assert rake(cells.limit(0), wanted).count() == 0


def test_one_phone_number_has_one_surrogate():
    # Numbers made up for this test: country code, national zero and digits of another script don't matter.
    forms = ["+33612345678", "+33 (0)6 12 34 56 78", "0033 612345678", "06 12 34 56 78", "٠٦ ١٢ ٣٤ ٥٦ ٧٨"]
    made = [re.sub(r"\D", "", Replacer("k").replace(f"so {form}, or")[0]) for form in forms]
    assert len({str(int(x))[-9:] for x in made}) == 1 and not made[0].endswith("612345678")
    assert made[-1] == "".join(chr(0x660 + int(x)) for x in made[-2])


def test_names_in_any_script_and_after_introductions():
    # People made up for this test.
    text = "Mr Łukasz Żółć met Mr O'Brien; Prof. Dr. Vincent van Gogh said: my name is John Smith. Mr 김민준 and 김민준@회사.com, O'Brien's."
    made, kinds = Replacer("k").replace(text)
    assert not any(name in made for name in ("Łukasz", "Żółć", "Brien", "Vincent", "Gogh", "John", "Smith", "김민", "회사"))
    assert " van " in made and made.count(re.search(r"met Mr (\w'\w+);", made)[1]) == 2
    assert kinds.count("person") == 6 and "email" in kinds


def test_long_runs_without_entities_take_linear_time():
    for run in ("a" * 400_000, "a." * 200_000, "a@" * 200_000, "Mr " * 130_000):
        began = time.monotonic()
        Replacer("k").replace(run + " 1")
        assert time.monotonic() - began < 20


@pytest.mark.parametrize("size", [61, 300, 5000])
def test_no_record_is_lost_or_read_twice_at_a_range_border(tmp_path, prose, size):
    data = b"".join(warc.record(i, None, prose(i, i % 50).encode(), None) for i in range(500))
    (tmp_path / "a").write_bytes(data)
    found = [warc.parse_record(content)["page_id"] for low in range(0, len(data), size)
             for content in warc.read_range(str(tmp_path / "a"), low, min(low + size, len(data)))]
    assert found == list(range(500))


def test_archives_of_other_programs(spark, tmp_path):
    # Records made up for this test, as crawlers write them.
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>hi</p>"
    name = "<urn:uuid:0b6e3f3c-6c43-4d5a-9a51-%012d>"
    record = lambda number, kind, media, body: warc._member(
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name % number}\r\nContent-Type: {media}\r\nContent-Length: {len(body)}\r\n\r\n"
        .encode() + body + b"\r\n\r\n")
    (tmp_path / "crawl.warc.gz").write_bytes(
        record(1, "warcinfo", "application/warc-fields", b"software: none\r\n") + record(2, "response", "application/http; msgtype=response", http)
        + record(3, "request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n"))
    rows = {r["record_type"]: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert {kind: bytes(r["payload"]) for kind, r in rows.items()} == {"warcinfo": b"software: none\r\n", "response": b"<p>hi</p>", "request": b""}
    assert rows["response"]["record_id"] == name % 2 and rows["response"]["page_id"] is None
    assert rows["response"]["payload_digest"] == base64.b32encode(hashlib.sha1(b"<p>hi</p>").digest()).decode()


def test_pages_without_an_id_are_archived(spark, tmp_path):
    folder = str(tmp_path / "archives")
    pages = [(1, "http://a", "same"), (None, "http://b", "same"), (None, "http://c", "own"), (None, "http://c", "own")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = [(r["page_id"], r["url"], r["record_type"], r["refers_to"]) for r in warc.read_archives(spark, folder).collect()]
    assert sorted(rows, key=str) == sorted([(1, "http://a", "response", None), (None, "http://b", "revisit", 1),
                                            (None, "http://c", "response", None), (None, "http://c", "response", None)], key=str)


def test_short_and_repeated_test_items(spark):
    benchmark = spark.createDataFrame([(1, "blue whale"), (2, "Two  texts, one id!"), (2, "two texts one id"), (3, "?!")], "item_id long, text string")
    docs = table(spark, ["A BLUE, whale.", "some blue whales", "two texts; one id", "?!"])
    assert sorted(tuple(r) for r in decontaminate.find_passages(docs, benchmark).collect()) == [(0, 1, 0), (2, 2, 0)]
    assert [r["doc_id"] for r in decontaminate.find_passages(docs, benchmark, shortest=12).collect()] == [2]
