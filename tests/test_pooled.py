"""Pooled models against least squares on the listed samples of all other series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from candlewick.models.pooled import pooled_forecasts

START = dt.datetime(2024, 1, 1)
SCHEMA = "symbol string, timeframe string, time timestamp, close double"


def made_up_series() -> dict[str, tuple[int, list[float]]]:
    """First hour and closes of series of different lengths and price levels."""
    rng = np.random.default_rng(3)

    def walk(n: int, level: float) -> list[float]:
        return (level * np.exp(0.01 * rng.normal(size=n).cumsum())).tolist()

    return {"LONG": (0, walk(400, 100.0)), "LATE": (250, walk(120, 1.1)), "NEW": (390, walk(8, 30.0)),
            "YOUNG": (380, walk(12, 5000.0)), "FLAT": (10, [2.0] * 50), "ZERO": (300, [*walk(30, 7.0), 0.0]),
            "SHORT": (0, walk(7, 1.0))}


def brute_force(series: dict[str, tuple[int, list[float]]], name: str, lags: int = 8):
    samples = {s: [(first + k, np.array(c[k - lags : k]), c[k]) for k in range(lags, len(c)) if c[k - 1] > 0]
               for s, (first, c) in series.items()}
    mine, closes = samples[name], series[name][1]
    t = int(0.8 * len(mine))
    begin = mine[t][0] if mine else math.inf
    others = [p for s, rows in samples.items() if s != name for p in rows if p[0] < begin]

    def fit(rows):
        x = np.array([[1, *(w[:-1] / w[-1] - 1)] for _, w, _ in rows]).reshape(-1, lags)
        if len(x) < lags or np.linalg.matrix_rank(x) < lags:
            return None
        return np.linalg.lstsq(x, np.array([y / w[-1] - 1 for _, w, y in rows]), rcond=None)[0]

    def forecast(model, w):
        return w[-1] * (1 + model @ [1, *(w[:-1] / w[-1] - 1)])

    def rmse(model):
        return None if model is None or not mine else math.sqrt(np.mean([(forecast(model, w) - y) ** 2 for _, w, y in mine[t:]]))

    pooled, newest = fit(others), np.array(closes[-lags:])
    return (len(mine) - t, len(others), rmse(pooled), rmse(fit(mine[:t])), rmse(np.zeros(lags)),
            None if pooled is None or newest[-1] <= 0 else forecast(pooled, newest))


# A block of a few hours puts other series' samples into the same, earlier and no blocks.
@pytest.mark.parametrize("block_seconds", [7 * 3600, 7 * 86400])
def test_equals_least_squares_on_all_other_series(spark, block_seconds):
    series = made_up_series()
    rows = [(s, "H1", START + dt.timedelta(hours=first + k), c) for s, (first, closes) in series.items()
            for k, c in enumerate(closes)]
    found = {r.symbol: r for r in pooled_forecasts(spark.createDataFrame(rows, SCHEMA), block_seconds=block_seconds).collect()}
    assert set(found) == set(series) - {"SHORT"}
    for name, row in found.items():
        want = brute_force(series, name)
        assert tuple(row)[2:4] == want[:2], name
        for got, value in zip(tuple(row)[4:], want[2:]):
            assert (got is None) == (value is None), (name, row, want)
            assert value is None or got == pytest.approx(value, rel=1e-7, abs=1e-9), (name, row, want)


def test_no_candles_give_no_rows(spark):
    assert pooled_forecasts(spark.createDataFrame([], SCHEMA)).count() == 0
