"""Vector near-duplicates and URL rules against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from staylens.llm.near_vectors import near_vectors
from staylens.llm.url_rules import UNWANTED, judge_urls, site_rule


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    plain = rng.standard_normal((500, 16))
    copies = plain[:3].repeat([700, 12, 1], axis=0) + 0.02 * rng.standard_normal((713, 16))
    rows = np.concatenate([plain, copies]).astype(np.float32)
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0]]
    data = [(i, row.tolist(), i % 3) for i, row in enumerate(rows)] + [(5000 + i, row, 0) for i, row in enumerate(odd)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
           for r in near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")).collect()}
    units = rows.astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    label = np.arange(len(units))
    while True:
        new = np.minimum(label, np.where(near, label, len(units)).min(1))
        if (new == label).all():
            break
        label = new
    right = sum(got[i] == (near[i].sum(), label[i], label[i] == i) for i in range(len(units)))
    assert right >= 0.99 * len(units)
    assert all(got[5000 + i] == (0, 5000 + i, True) for i in range(len(odd)))


def test_groups_larger_than_a_neighbour_list_are_joined(spark):
    rng = np.random.default_rng(2)
    centres = np.zeros((2, 16))
    centres[0, 0], centres[1, :2] = 1, (0.97, np.sqrt(1 - 0.97 ** 2))
    rows = centres.repeat(30, axis=0) + 0.0005 * rng.standard_normal((60, 16))
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<float>")
    assert {(r["n_links"], r["component_id"]) for r in near_vectors(table).collect()} == {(59, 0)}


def test_rare_pairs_near_the_threshold_are_found(spark):
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((20_000, 32))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = rng.standard_normal((300, 32))
    aside -= (aside * rows[:300]).sum(1, keepdims=True) * rows[:300]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    rows[-300:] = 0.955 * rows[:300] + np.sqrt(1 - 0.955 ** 2) * aside
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<float>")
    assert near_vectors(table).where("n_links = 1 and not kept").count() >= 0.98 * 300


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    (None, "", "", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    ("http://EXAMPLE.net/en/a?b", "example.net", "/en/a", "example.net/en/", "allow"),
    ("http://m.example.net/EN/", "m.example.net", "/EN/", "net/", "block"),
    ("http://badexample.net", "badexample.net", "", None, "allow"),
    ("http://a.planet/x", "a.planet", "/x", None, "allow"),
    ("x://y.org/fr/#z://", "y.org", "/fr/", "org/fr/", "allow"),
    ("http://www.cheap-pills.example.com/en/1", "www.cheap-pills.example.com", "/en/1", None, "block"),
    ("http://a.com/?u=http://b.net/", "a.com", "/", None, "allow"),
])
def test_urls(spark, url, host, path, rule, verdict):
    rules = [site_rule("net", "/", "block"), site_rule("example.net", "/en/", "allow"), site_rule("org", "/fr/", "allow"), *UNWANTED]
    row = judge_urls(spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string"), rules).first()
    assert tuple(row) == (1, host, path, rule, verdict)
