"""Refit intervals against models that are fitted anew on each prefix."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from candlewick.models import refits
from candlewick.operators.metrics import regression_metrics
from candlewick.plans import models

START = dt.datetime(2024, 1, 1)


def candles(spark, series: dict[str, list[float | None]]):
    """Hourly candles with the given closes, made up for the test."""
    rows = [(symbol, "H1", START + dt.timedelta(hours=k), close)
            for symbol, closes in series.items() for k, close in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, timeframe string, time timestamp, close double")


def brute_force(closes: list[float | None], every: int, lags: int = 8) -> tuple[int, int, float, float]:
    known = np.array([c for c in closes if c is not None])
    x = np.array([known[k : k + lags] for k in range(len(known) - lags)])
    y, t = known[lags:], int(0.8 * (len(known) - lags))
    errors, fits = [], set()
    for i in range(t, len(y)):
        n = t + every * ((i - t) // every) if every else t
        mu, sd = x[:n].mean(0), x[:n].std(0)
        sd[np.ptp(x[:n], axis=0) == 0] = 1
        z = (x[:n] - mu) / sd
        w = np.linalg.solve(z.T @ z + np.eye(lags), z.T @ (y[:n] - y[:n].mean()))
        errors.append(y[:n].mean() + (x[i] - mu) / sd @ w - y[i])
        fits.add(n)
    return len(errors), len(fits), math.sqrt(np.mean(np.square(errors))), float(np.mean(np.abs(errors)))


def test_every_refit_equals_a_fit_on_the_whole_prefix(spark):
    rng = np.random.default_rng(5)
    walk = (100 + rng.normal(size=700).cumsum()).tolist()
    walk[50] = walk[333] = None
    series = {"WALK": walk, "SHORT": [1.0, 3.0, 2.0, 5.0, 4.0, 6.0, 9.0, 7.0, 8.0, 3.0], "FLAT": [7.5] * 60,
              "STEP": [1.0] + [2.0] * 40 + [3.0] * 20, "TINY": [1.0] * 9}
    # Small blocks make every series but the shortest cross several of them.
    found = refits.refit_errors(candles(spark, series), intervals=(1, 4, 12, 0), block_samples=12).collect()
    assert {r.symbol for r in found} == {"WALK", "SHORT", "FLAT", "STEP"}
    for r in found:
        scored, fits, rmse, mae = brute_force(series[r.symbol], r.refit_every)
        assert (r.scored, r.fits) == (scored, fits), r
        assert r.rmse == pytest.approx(rmse, rel=1e-7, abs=1e-9) and r.mae == pytest.approx(mae, rel=1e-7, abs=1e-9), r
    best = {r.symbol: r.refit_every for r in found if r.best}
    assert len([r for r in found if r.best]) == 4
    assert best["FLAT"] == 0, "of equal errors the rarest refit is best"


def test_no_candles_give_no_rows(spark):
    assert refits.refit_errors(candles(spark, {"A": [1.0]}).where("false")).count() == 0
