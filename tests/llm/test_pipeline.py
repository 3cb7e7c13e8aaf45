"""The corpus pipeline, stage by stage, on made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_drop_what_they_should(spark, prose, tmp_path):
    item = prose(900, 25)
    texts = [None, "123", prose(1, 80), prose(1, 80), prose(2, 80) + " " + item, *[prose(10 + i, 50) for i in range(20)]]
    rows = [(i, text, "xx", f"s{i % 2}", len(text or "")) for i, text in enumerate(texts)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        before = {r["doc_id"] for r in docs.select("doc_id").collect()}
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        dropped.append(before - {r["doc_id"] for r in docs.select("doc_id").collect()})
    assert dropped == [{0, 1}, {3}, {4}, set()]
    assert 0 < corpus_pipeline.run(spark, folder).count() <= 21


def test_odd_corpora(spark, prose, tmp_path):
    """No language labels, repeated rows, documents without an id, clashing columns."""
    texts = [prose(i, 60) for i in range(12)]
    rows = [(i, t, None, "s", i, "old") for i, t in enumerate(texts)] + [(3, texts[3], None, "s", 3, "old"), (None, prose(50, 60), None, None, None, "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, topic string")
    assert corpus_pipeline.keep_readable(spark, docs, "").count() == 14
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in kept.collect()) == list(range(-1, 12))
    drawn = corpus_pipeline.balance(spark, kept, "")
    assert drawn.columns == [c for c in docs.columns if c != "topic"] + ["topic", "probability"]
    assert 0 < drawn.count() <= 13 and drawn.where("topic = 'old'").count() == 0
