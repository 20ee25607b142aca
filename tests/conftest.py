"""Shared fixtures: one local Spark session and DuckDB views of the tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from candlewick.session import get_session

TABLES = ["instruments", "ticks", "bar_polls", "candles", "bar_exports", "model_runs",
          "training_log", "forecast_log"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = get_session("local[8]", 8, app_name="candlewick-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        root = tempfile.mkdtemp(prefix="candlewick-test-ckpt-")
        s.sparkContext.setCheckpointDir(root)
    yield s


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def duck(sf01):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, float, str)) else x) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rounded_sort_key(row, digits=6):
    out = []
    for x in row:
        if isinstance(x, float):
            x = round(x, digits)
        out.append((x is None, str(x)))
    return tuple(out)


def assert_same_rows(spark_df, duck_rel, tol=1e-9):
    """Both sides hold the same multiset of rows (columns in the same order),
    with doubles equal to a relative tolerance."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in duck_rel.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=rounded_sort_key)
    want.sort(key=rounded_sort_key)
    for g, w in zip(got, want):
        assert _close(g, w, tol), f"rows differ:\n spark {g}\n duck  {w}"
