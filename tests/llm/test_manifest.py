"""The manifest against a plain recursion over small tables."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from staylens.llm.jobs import document_proofs
from staylens.llm.manifest import build_manifest, folded, proof_digest, prove_rows, row_digest
from staylens.session import run_path


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a list of digests, and the siblings of each by level."""
    proofs = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            start = i - i % fanout
            proof.append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + fanout])))
        at = [i // fanout for i in at]
        nodes = [h("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    """(digest, subroot, root, siblings) of rows given as (tree, key, digest)."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in groups:
        own = sorted(((k is not None, k or 0), d) for t, k, d in rows if t == g)
        trees[g] = ([d for _, d in own], *climb([d for _, d in own], fanout))
    root, tops = climb([trees[g][1] for g in groups], fanout)
    return sorted((d, trees[g][1], root, "".join(a + b for a, b in proof + top))
                  for g, top in zip(groups, tops) for d, proof in zip(trees[g][0], trees[g][2]))


@pytest.mark.parametrize("fanout, stored_every", [(8, 3), (2, 2), (3, 1)])
def test_roots_and_proofs_match_plain_recursion(spark, fanout, stored_every):
    rows = [("en", i * 7 % 530, h(f"en{i}")) for i in range(530)]
    rows += [("de", 1, h("lone")), (None, 5, h("a")), (None, None, h("b")), ("", 3, h("c")), ("é", 3, h("d"))]
    rows += [("fr", 9, h("repeated"))] * 20
    leaves = spark.createDataFrame(rows, "tree string, key long, digest string").repartition(5)
    made = build_manifest(leaves, ["key"], run_path(spark, "manifest"), fanout, stored_every)
    proved = prove_rows(made).select("digest", "subroot", folded(F.col("digest"), F.col("proof")).alias("root"),
                                     proof_digest(F.col("proof")).alias("siblings"))
    want = [(d, s, r, h(p)) for d, s, r, p in expected(rows, fanout)]
    assert sorted(map(tuple, proved.collect())) == sorted(want)
    assert made.root == want[0][2]


def test_an_empty_table_has_no_root(spark):
    leaves = spark.createDataFrame([], "tree string, key long, digest string")
    made = build_manifest(leaves, ["key"], run_path(spark, "manifest"))
    assert made.root is None
    assert prove_rows(made).count() == 0


def test_a_changed_text_no_longer_folds_to_the_root(spark, tmp_path):
    texts = [None, "", "Upper", "lower", "ÄÖÜ", "Long " * 9000, "Same", "Same"]
    docs = [(i, t, ["en", None, "de"][i % 3], "s", len(t or "")) for i, t in enumerate(texts * 3)]
    docs.append((6, "Same", "en", None, None))
    (spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
     .withColumn("digest", F.lit("clashes")).write.parquet(str(tmp_path / "documents.parquet")))
    rows = [r.asDict() for r in document_proofs(spark, str(tmp_path)).collect()]
    want = expected([(lang, i, leaf(i, source, lang, n, text)) for i, text, lang, source, n in docs], 8)
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in rows) == sorted(
        (d, s, r, h(p)) for d, s, r, p in want)
    changed = {leaf(i, source, lang, n, text) for i, text, lang, source, n in docs
               if crc32(str(i).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text or "")}
    assert changed
    for r in rows:
        assert r["verified"] == (r["leaf"] not in changed) == (r["folded_root"] == r["root"])
