"""Models against NumPy solutions and on planted signals."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.models import forecasters, linear, trees
from candlewick.plans import jobs, models
from candlewick.sources.tables import CANDLES

START = dt.datetime(2024, 3, 4)


def make_candles(spark, series: dict[str, np.ndarray], volume=None):
    rows = []
    for sym, closes in series.items():
        for i, c in enumerate(closes):
            t = START + dt.timedelta(hours=i)
            v = int(volume[i]) if volume is not None else 100 + i % 5
            rows.append((sym, "H1", t, float(c), float(c) + 1, float(c) - 1, float(c), v, False, t))
    return spark.createDataFrame(rows, CANDLES)


def write_dir(spark, candles) -> str:
    d = tempfile.mkdtemp(prefix="candlewick-models-")
    candles.write.mode("overwrite").parquet(os.path.join(d, "candles.parquet"))
    return d


def random_walks(n=260, k=2, seed=1):
    rng = np.random.default_rng(seed)
    return {f"S{j}": 100 + np.cumsum(rng.normal(0, 1, n)) for j in range(k)}


def logistic_map(n=400, seed=3):
    # Planted nonlinear signal: the next value is a quadratic of the last one.
    rng = np.random.default_rng(seed)
    x = np.empty(n)
    x[0] = 0.3
    for i in range(1, n):
        x[i] = min(max(3.9 * x[i - 1] * (1 - x[i - 1]) + rng.normal(0, 0.002), 0.01), 0.99)
    return 1000 + 100 * x


def numpy_samples(closes, lags=8, ratio=0.8):
    X = np.array([closes[i - lags:i] for i in range(lags, len(closes))])
    y = closes[lags:]
    m = int(ratio * len(y))
    mu, sd = X[:m].mean(0), X[:m].std(0)
    sd[sd == 0] = 1
    Z = (X - mu) / sd
    return Z[:m], y[:m], Z[m:], y[m:]


def preds(df, symbol):
    return np.array([r["y_pred"] for r in df.where(F.col("symbol") == symbol).orderBy("time").collect()])


def test_linear_and_ridge_match_numpy(spark):
    data = random_walks()
    d = write_dir(spark, make_candles(spark, data))
    lin = models.linear_forecast(spark, d).persist()
    rid = models.ridge_forecast(spark, d).persist()
    for sym, closes in data.items():
        Ztr, ytr, Zte, _ = numpy_samples(closes)
        A = np.c_[np.ones(len(Ztr)), Ztr]
        beta = np.linalg.lstsq(A, ytr, rcond=None)[0]
        np.testing.assert_allclose(preds(lin, sym), np.c_[np.ones(len(Zte)), Zte] @ beta, rtol=1e-9)
        zc, yc = Ztr - Ztr.mean(0), ytr - ytr.mean()
        w = np.linalg.solve(zc.T @ zc + np.eye(8), zc.T @ yc)
        b = ytr.mean() - Ztr.mean(0) @ w
        np.testing.assert_allclose(preds(rid, sym), b + Zte @ w, rtol=1e-9)


@pytest.mark.parametrize("name,alpha,rho", [("lasso", 1e-3, 1.0), ("elastic_net", 1e-3, 0.5)])
def test_penalised_fits_satisfy_optimality(spark, name, alpha, rho):
    data = random_walks(seed=5)
    samples, _ = forecasters.prepare_samples(make_candles(spark, data), 8)
    fitted = forecasters.fit_model(name, samples.where("train"), 8)
    coefs = {r["symbol"]: r for r in fitted.table.collect()}
    for sym, closes in data.items():
        Ztr, ytr, _, _ = numpy_samples(closes)
        w = np.array(coefs[sym]["weights"])
        zc, yc = Ztr - Ztr.mean(0), ytr - ytr.mean()
        m = len(ytr)
        g = -zc.T @ (yc - zc @ w) / m + alpha * (1 - rho) * w
        l1 = alpha * rho
        active = np.abs(w) > 0
        np.testing.assert_allclose(g[active] + l1 * np.sign(w[active]), 0, atol=1e-7)
        assert np.all(np.abs(g[~active]) <= l1 + 1e-7)
        assert coefs[sym]["intercept"] == pytest.approx(ytr.mean() - Ztr.mean(0) @ w, rel=1e-9)


def test_knn_matches_brute_force(spark):
    data = random_walks(n=150, seed=9)
    d = write_dir(spark, make_candles(spark, data))
    got = models.knn_forecast(spark, d)
    for sym, closes in data.items():
        Ztr, ytr, Zte, _ = numpy_samples(closes)
        dist = ((Zte[:, None, :] - Ztr[None, :, :]) ** 2).sum(-1)
        want = np.array([ytr[np.argsort(row, kind="stable")[:5]].mean() for row in dist])
        np.testing.assert_allclose(preds(got, sym), want, rtol=1e-12)


def test_knn_neighbours_match_brute_force(spark):
    data = random_walks(n=120, seed=4)
    d = write_dir(spark, make_candles(spark, data))
    got = models.knn_neighbours(spark, d).collect()
    for sym, closes in data.items():
        Ztr, ytr, Zte, _ = numpy_samples(closes)
        dist = np.sqrt(((Zte[:, None, :] - Ztr[None, :, :]) ** 2).sum(-1))
        mine = sorted((r for r in got if r["symbol"] == sym), key=lambda r: (r["time"], r["rank"]))
        assert len(mine) == 5 * len(Zte)
        for q, row in enumerate(dist):
            want = np.argsort(row, kind="stable")[:5]
            have = mine[5 * q:5 * q + 5]
            assert [r["rank"] for r in have] == [1, 2, 3, 4, 5]
            np.testing.assert_allclose([r["neighbour_y"] for r in have], ytr[want], rtol=1e-12)
            np.testing.assert_allclose([r["distance"] for r in have], row[want], rtol=1e-9)


def test_knn_search_handles_ties_short_series_and_far_queries(spark):
    # Made-up windows: repeated windows tie at the fifth place, one series has
    # only three training windows and some queries lie far outside the range.
    from candlewick.models.knn import knn_candidates
    rng = np.random.default_rng(5)
    rows_tr, rows_q = [], []
    for sym, n_tr in (("A", 60), ("B", 3), ("C", 40)):
        base = rng.normal(0, 1, (n_tr, 4))
        if sym == "C":
            base[10:25] = base[10]
        for i, x in enumerate(base):
            rows_tr.append((sym, "H1", START + dt.timedelta(hours=i), [float(v) for v in x],
                            float(i)))
        qs = np.vstack([rng.normal(0, 1, (6, 4)), rng.normal(0, 1, (2, 4)) + 40, base[10:11]])
        for j, x in enumerate(qs):
            rows_q.append((sym, "H1", START + dt.timedelta(days=30, hours=j),
                           [float(v) for v in x]))
    train = spark.createDataFrame(rows_tr, "symbol string, timeframe string, time timestamp, "
                                           "z array<double>, y double")
    queries = spark.createDataFrame(rows_q, "symbol string, timeframe string, time timestamp, "
                                            "z array<double>")
    got = {}
    for r in knn_candidates(train, queries).collect():
        got.setdefault((r["symbol"], r["time"]), []).append((r["dist"], r["nb_time"]))
    assert len(got) == len(rows_q)
    for sym, _tf, qt, qx in rows_q:
        cand = [(float(np.sum((np.array(qx) - np.array(x)) ** 2)), t)
                for s, _, t, x, _y in rows_tr if s == sym]
        want = sorted(cand)[:5]
        have = sorted(got[(sym, qt)])
        assert [t for _, t in have] == [t for _, t in want]
        np.testing.assert_allclose([d for d, _ in have], [d for d, _ in want], rtol=1e-12)


def rmse(df):
    r = df.agg(F.sqrt(F.avg(F.pow(F.col("y_true") - F.col("y_pred"), 2)))).first()[0]
    return r


def mean_baseline_rmse(closes, lags=8):
    _, ytr, _, yte = numpy_samples(closes, lags)
    return float(np.sqrt(np.mean((yte - ytr.mean()) ** 2)))


def standardized_windows(spark, series: int, rows: int):
    made_up = np.random.default_rng(3).normal(size=(series, rows, 3))
    return spark.createDataFrame(
        [(f"S{s}", "H1", START + dt.timedelta(hours=t), z.tolist(), float(np.sin(2 * z[0]) + z[1]))
         for s, windows in enumerate(made_up) for t, z in enumerate(windows)],
        "symbol string, timeframe string, time timestamp, z array<double>, y double")


def test_linear_fits_are_spread_over_tasks(spark):
    stats = linear.gram_stats(standardized_windows(spark, 20, 10), 3).coalesce(1)
    fitted = linear.fit_linear(stats, 3, "lasso").select("symbol", F.spark_partition_id().alias("task")).collect()
    assert len(fitted) == 20 and len({r["task"] for r in fitted}) > 1


def test_kernel_beats_mean_and_linear_on_nonlinear_signal(spark):
    closes = logistic_map()
    d = write_dir(spark, make_candles(spark, {"NL": closes}))
    k = rmse(models.kernel_forecast(spark, d))
    lin = rmse(models.linear_forecast(spark, d))
    assert k < mean_baseline_rmse(closes) and k < lin


def test_forest_on_planted_signal(spark):
    closes = logistic_map(300)
    d = write_dir(spark, make_candles(spark, {"NL": closes}))
    first = models.forest_forecast(spark, d, trees=100).persist()
    assert rmse(first) < mean_baseline_rmse(closes)
    _, ytr, _, _ = numpy_samples(closes)
    p = preds(first, "NL")
    assert p.min() >= ytr.min() - 1e-9 and p.max() <= ytr.max() + 1e-9
    again = models.forest_forecast(spark, d, trees=100)
    np.testing.assert_array_equal(p, preds(again, "NL"))


def test_boosted_presets_on_planted_signal(spark):
    closes = logistic_map(200)
    d = write_dir(spark, make_candles(spark, {"NL": closes}))
    out = models.boosted_forecast(spark, d).persist()
    base = mean_baseline_rmse(closes)
    for preset in ("hist", "sampled", "default"):
        assert rmse(out.where(F.col("preset") == preset)) < base


def test_saved_model_scores_the_same(spark):
    d = write_dir(spark, make_candles(spark, random_walks(seed=13)))
    before = models.linear_forecast(spark, d).select("symbol", "time", F.col("y_pred").alias("a"))
    after = models.score_saved_model(spark, d).select("symbol", "time", F.col("y_pred").alias("b"))
    rows = before.join(after, ["symbol", "time"]).collect()
    assert len(rows) == before.count() > 0
    assert all(abs(r["a"] - r["b"]) <= 1e-12 * abs(r["a"]) for r in rows)


def test_multi_step_recursion(spark):
    closes = random_walks(seed=17)["S0"]
    d = write_dir(spark, make_candles(spark, {"S0": closes}))
    out = [r["value_pred"] for r in models.multi_step_forecast(spark, d, 5).orderBy("step").collect()]
    x, y = closes[:-1], closes[1:]
    m = int(0.8 * len(y))
    c, a = np.polyfit(x[:m], y[:m], 1)
    v, want = closes[-1], []
    for _ in range(5):
        v = a + c * v
        want.append(v)
    np.testing.assert_allclose(out, want, rtol=1e-9)


def test_compare_job_linear_and_knn_are_exact(spark):
    d = write_dir(spark, make_candles(spark, random_walks(seed=19)))
    table = jobs.compare_models_job(spark, d, models=forecasters.built_in(("linear", "knn"))).collect()
    assert {r["model"] for r in table} == {"linear", "knn"}
    lin = models.linear_forecast(spark, d)
    want = lin.groupBy("symbol").agg(F.sqrt(F.avg(F.pow(F.col("y_true") - F.col("y_pred"), 2)))
                                     .alias("rmse")).collect()
    got = {r["symbol"]: r["rmse"] for r in table if r["model"] == "linear"}
    for r in want:
        assert got[r["symbol"]] == pytest.approx(r["rmse"], rel=1e-12)
    assert sorted(r["rank"] for r in table if r["symbol"] == "S0") == [1, 2]


def test_classifier_learns_planted_rises(spark):
    # Planted signal: the close rises on even hours and falls on odd hours.
    n = 600
    closes = 100 + np.cumsum([1.0 if i % 2 == 0 else -0.9 for i in range(n)])
    d = write_dir(spark, make_candles(spark, {"P": closes}))
    r = jobs.direction_classifier_job(spark, d).first()
    assert r["train_sequences"] == int(0.8 * (n - 1)) - 48
    assert r["auc"] > 0.5


def test_classifier_keeps_rows_with_missing_prices(spark):
    # Made-up gaps: every seventh bar lacks its open, high and low.
    n = 300
    closes = 100 + np.cumsum([1.0 if i % 2 == 0 else -0.9 for i in range(n)])
    candles = make_candles(spark, {"P": closes})
    gap = F.hour("time") % 7 == 0
    holed = candles.withColumns({c: F.when(gap, F.lit(None)).otherwise(F.col(c))
                                 for c in ("open", "high", "low")})
    full = jobs.direction_classifier_job(spark, write_dir(spark, candles)).first()
    got = jobs.direction_classifier_job(spark, write_dir(spark, holed)).first()
    for c in ("train_sequences", "val_sequences", "val_positives"):
        assert got[c] == full[c]
    assert got["auc"] is not None


def test_sums_of_each_series_are_solved_by_many_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 4 * spark.sparkContext.defaultParallelism)
    try:
        sums = spark.range(1000).groupBy((F.col("id") % 100).alias("k")).agg(F.sum("id").alias("s"))
        tasks = trees.dealt(sums, ["k"]).select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tasks > 8
