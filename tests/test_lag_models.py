"""Number of lags and boosted paths: brute force and planted signals."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from candlewick.models.lag_choice import CANDIDATES, lag_errors
from candlewick.sources.tables import CANDLES

START = dt.datetime(2024, 1, 1)


def candles(spark, **series):
    """Made-up hourly candles from lists of closes."""
    rows = [(symbol, "H1", START + dt.timedelta(hours=i), c, c, c, c, 1, c is None, START)
            for symbol, closes in series.items() for i, c in enumerate(closes)]
    by_name = [f.name for f in CANDLES.fields]
    assert by_name == ["symbol", "timeframe", "time", "open", "high", "low", "close", "volume",
                       "placeholder", "updated_at"]
    return spark.createDataFrame(rows, CANDLES)


def brute_force(y, lags):
    n, errors = len(y), []
    ends = [k * n // 6 for k in range(7)]
    if lags >= ends[1]:
        return None
    x = np.array([y[i - lags:i] for i in range(lags, n)])
    t = np.arange(lags + 1, n + 1)
    for k in range(1, 6):
        fit, test = t <= ends[k], (t > ends[k]) & (t <= ends[k + 1])
        mu, sd = x[fit].mean(0), x[fit].std(0)
        z = (x - mu) / np.where(sd == 0, 1, sd)
        target = y[lags:]
        mean = target[fit].mean()
        w = np.linalg.solve(z[fit].T @ z[fit] + np.eye(lags), z[fit].T @ (target[fit] - mean))
        errors.extend(target[test] - mean - z[test] @ w)
    e = np.array(errors)
    return len(e), math.sqrt((e ** 2).mean()), np.abs(e).mean()


def test_lag_errors_equal_separate_fits(spark):
    rng = np.random.default_rng(5)
    walk = 20_000 + rng.normal(size=400).cumsum()
    short = 5 + rng.normal(size=31)
    data = candles(spark, walk=walk.tolist(), short=short.tolist(), flat=[3.0] * 60, tiny=[1.0, 2.0])
    got = {(r.symbol, r.lags): r for r in lag_errors(data).collect()}
    expected = {(s, lags): brute_force(np.array(y), lags) for lags in CANDIDATES
                for s, y in (("walk", walk), ("short", short), ("flat", [3.0] * 60))}
    expected = {k: v for k, v in expected.items() if v}
    assert got.keys() == expected.keys()
    for key, (rows, rmse, mae) in expected.items():
        assert got[key].rows == rows
        assert (got[key].rmse, got[key].mae) == pytest.approx((rmse, mae), rel=1e-6, abs=1e-9)
    chosen = {s: [r.lags for r in got.values() if r.symbol == s and r.chosen] for s in ("walk", "flat")}
    assert chosen == {"walk": [min((v[1], k[1]) for k, v in expected.items() if k[0] == "walk")[1]],
                      "flat": [1]}
