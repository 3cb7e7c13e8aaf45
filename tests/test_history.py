"""Versions of listings across scrapes."""

from __future__ import annotations

from staylens.plans.history import FOLLOWED, SCHEMA, apply_scrape


def test_versions_and_repeated_scrapes(spark):
    schema = "id long, " + ", ".join(f"{c} {t}" for c, t in FOLLOWED.items())
    first = spark.createDataFrame([(1, "a", None, 1, "t"), (2, "b", "$1", 1, "t"), (3, "c", "$1", 1, "t")], schema)
    second = spark.createDataFrame([(1, "a", None, 1, "t"), (2, "B", "$1", 1, "t"), (4, "d", "$1", 1, "t")], schema)
    start = apply_scrape(spark.createDataFrame([], SCHEMA), first, "2024-01-01")
    after = apply_scrape(start.drop("event"), second, "2024-02-01")
    rows = sorted((r["id"], str(r["valid_from"]), str(r["valid_to"]), r["name"], r["event"]) for r in after.collect())
    assert rows == [(1, "2024-01-01", "None", "a", None), (2, "2024-01-01", "2024-02-01", "b", None), (2, "2024-02-01", "None", "B", "changed"),
                    (3, "2024-01-01", "2024-02-01", "c", "vanished"), (4, "2024-02-01", "None", "d", "new")]
    again = apply_scrape(after.drop("event"), second, "2024-02-01")
    assert again.where("event is not null").count() == 0
    assert sorted(map(str, again.drop("event").collect())) == sorted(map(str, after.drop("event").collect()))
