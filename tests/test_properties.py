"""Per-series independence and causality of the features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from candlewick.operators import features
from tests.test_models import make_candles, random_walks


def test_later_rows_never_change_earlier_lags(spark):
    closes = random_walks(n=120, k=1, seed=23)["S0"]
    full = features.lag_windows(make_candles(spark, {"S0": closes}), 8)
    changed = closes.copy()
    changed[100:] = changed[100:] * 3
    other = features.lag_windows(make_candles(spark, {"S0": changed}), 8)
    # Samples up to target row 100 only look at rows before the change.
    a = [r["features"] for r in full.orderBy("time").collect()[:92]]
    b = [r["features"] for r in other.orderBy("time").collect()[:92]]
    assert a == b


def test_adding_a_series_changes_no_other_series(spark):
    from candlewick.models import forecasters

    base = random_walks(n=200, k=2, seed=29)
    more = {**base, "EXTRA": 50 + np.cumsum(np.random.default_rng(31).normal(0, 2, 300))}

    def linear(series):
        samples, _ = forecasters.prepare_samples(make_candles(spark, series), 8)
        fitted = forecasters.fit_model("linear", samples.where("train"), 8)
        out = fitted.predict(samples.where(~F.col("train")))
        return {(r["symbol"], r["time"]): r["y_pred"] for r in out.collect()}

    a, b = linear(base), linear(more)
    assert all(abs(a[k] - b[k]) <= 1e-9 * abs(a[k]) for k in a)
    assert len(b) > len(a)
