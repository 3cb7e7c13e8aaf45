"""Raw CSV records: what is accepted, what is not, and why."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from staylens.plans.csv_import import import_scrape, read_raw_csv
from staylens.sources.store import read_published

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("score", T.DoubleType()), T.StructField("text", T.StringType())])

# Made-up records, some of them damaged.
FILE = '''id,score,text
1,1.5,plain
2,"2.5","two
lines, a comma and ""quotes"""
3,NA,"N/A"
4,,""
5,x,wrong type
6,1
7,1,a,b
8, 3 ,"  spaces  "
9.5,1,not whole
"10",-Infinity,None of it
'''


def test_records_and_their_problems(spark, tmp_path):
    (tmp_path / "a.csv").write_text(FILE)
    (tmp_path / "b.csv").write_text("id,score,text\n11,0,last")
    rows = {r["text"] if r["id"] is None else r["id"]: r for r in read_raw_csv(spark, str(tmp_path), SCHEMA).collect()}
    assert {k: r["_problem"] for k, r in rows.items()} == {
        1: None, 2: None, 3: None, 4: None, 5: "type", 6: "fields", 7: "fields", 8: None, "not whole": "type", 10: None, 11: None}
    assert rows[2]["text"] == 'two\nlines, a comma and "quotes"' and rows[2]["score"] == 2.5
    assert [rows[i]["_null_fields"] for i in (1, 3, 4)] == [0, 2, 2]
    assert rows[8]["text"] == "  spaces  " and rows[8]["score"] == 3.0
    assert rows[6]["_record"].strip() == "6,1" and '"x"' in rows[5]["_record"]


def test_import_keeps_every_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text(FILE)
    rows = import_scrape(spark, {"notes": (str(tmp_path), SCHEMA, "text")}).collect()
    accepted, faulty = read_published(spark, "imported", "notes"), read_published(spark, "quarantine", "notes")
    assert accepted.count() + faulty.count() == len(rows) == 10
    assert dict(accepted.dtypes) == {"id": "bigint", "score": "double", "text": "string"}


def test_a_foreign_header_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,text,score\n1,a,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_raw_csv(spark, str(tmp_path), SCHEMA).collect()
