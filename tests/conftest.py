"""Shared fixtures: one local Spark session and helpers to compare results.

Test data lives under the folder named by TEST_DATA_DIR (holding sf0.001,
sf0.01 and sf0.1); there is no default.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from staylens.session import build_session

TABLES = ["listings", "reviews", "rec_requests", "quote_requests", "lexicon"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", "staylens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return sf_dir("sf0.01")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date().isoformat() if isinstance(v, (pd.Timestamp, dt.datetime)) else v
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df) -> list[dict]:
    """Rows of a Spark or pandas DataFrame as plain dicts."""
    if hasattr(df, "toPandas"):
        return [{k: _norm(v) for k, v in r.asDict(recursive=True).items()} for r in df.collect()]
    return [{k: _norm(v) for k, v in rec.items()} for rec in df.to_dict("records")]


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row, key):
    return tuple((row[k] is None, str(row[k])) for k in key)


def assert_same_rows(actual, expected, key: list[str], rel: float = 1e-9) -> None:
    """Compare two results row by row after sorting on ``key``."""
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not a:
        return
    cols = list(e[0].keys())
    assert set(a[0].keys()) == set(cols), f"columns {sorted(a[0])} != {sorted(cols)}"
    a.sort(key=lambda r: _key(r, key))
    e.sort(key=lambda r: _key(r, key))
    for ra, re in zip(a, e):
        for c in cols:
            assert _close(ra[c], re[c], rel), f"{c}: {ra[c]!r} != {re[c]!r} in {ra} vs {re}"
