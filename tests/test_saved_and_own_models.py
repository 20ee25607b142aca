"""Trees, saved models, models of the caller's own, and signals from saved models."""

from __future__ import annotations

import datetime as dt
import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.models import forecasters, growth, trees
from candlewick.operators import features, scaling
from candlewick.plans import jobs
from candlewick.session import scratch_path
from candlewick.sources.tables import BAR_POLLS
from candlewick.streaming import live_signals, retrain
from tests.test_models import START, make_candles, random_walks, write_dir

QUICK = {"rounds": 20, "rate": 0.2, "depth": 3}


def all_models():
    return forecasters.built_in(trees_count=30, boosting=QUICK)


def test_a_full_tree_repeats_its_sample():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(300, 3)), rng.normal(size=300)
    roots, nodes = growth.grow_forest(x, y, [[7]])
    drawn = np.unique(np.random.default_rng([7]).integers(0, 300, 300))
    np.testing.assert_allclose(growth.summed(roots, nodes, x)[drawn], y[drawn], atol=1e-4)
    # Many rows with equal features end in one leaf, their mean.
    same = np.zeros((50, 2))
    roots, nodes = growth.grow_forest(same, np.arange(50.0), [[1], [2]])
    assert len(nodes) == 2


def test_boosted_growth_needs_little_more_memory_than_its_rows():
    x = np.random.default_rng(5).normal(size=(2000, 100))
    tracemalloc.start()
    try:
        growth.grow_boosted(x, x[:, 3] + x[:, 70] ** 2, rounds=2, rate=0.1, depth=7)
        assert tracemalloc.get_traced_memory()[1] < 6 * x.nbytes
    finally:
        tracemalloc.stop()


def test_forecasts_from_many_trees_need_little_memory():
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(3000, 4)), rng.normal(size=3000)
    ensemble = growth.grow_boosted(x, y, rounds=300, rate=0.1, depth=3)
    tracemalloc.start()
    try:
        growth.summed(*ensemble, x)
        assert tracemalloc.get_traced_memory()[1] < 8e6
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("share", [1.0, 0.6])
def test_boosted_trees_split_where_the_error_falls_most(share):
    rng = np.random.default_rng(6)
    x, y = rng.integers(0, 30, (120, 7)).astype(float), rng.normal(size=120)
    roots, nodes = growth.grow_boosted(x, y, 1, 1.0, 3, least_rows=8, features_share=share)
    tried = np.random.default_rng(42).permutation(7)[: round(share * 7)]

    def check(at: int, rows: np.ndarray, level: int) -> None:
        if level == 3:
            return
        rest = y[rows] - y.mean()
        gains = {}
        for feature in tried:
            column = x[rows, feature]
            for cut in np.unique(column)[:-1]:
                low = column <= cut
                if 8 <= low.sum() <= len(rows) - 8:
                    gains[feature, cut] = rest[low].sum() ** 2 / low.sum() + rest[~low].sum() ** 2 / (~low).sum()
        node = nodes[at]
        low = x[rows, node["feature"]] <= node["threshold"]
        if gains:
            np.testing.assert_allclose(rest[low].sum() ** 2 / low.sum() + rest[~low].sum() ** 2 / (~low).sum(),
                                       max(gains.values()))
        else:
            assert low.all()
        check(node["left"], rows[low], level + 1)
        check(node["right"], rows[~low], level + 1)

    check(roots[1], np.arange(120), 0)


def test_first_split_is_the_best_one():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 2)).round(1)
    y = rng.normal(size=40) + 3 * (x[:, 1] > 0.3)
    _, nodes = growth.grow_boosted(x, y, rounds=1, rate=1.0, depth=1)
    def loss(f, cut):
        return sum(((part - part.mean()) ** 2).sum() for part in (y[x[:, f] <= cut], y[x[:, f] > cut]))
    best = min((loss(f, cut), f) for f in (0, 1) for cut in np.unique(x[:, f])[:-1])
    assert loss(nodes[1]["feature"], nodes[1]["threshold"]) == pytest.approx(best[0])


def test_forests_do_not_depend_on_partitions_and_use_every_shard(spark, monkeypatch):
    monkeypatch.setattr(trees, "SHARD_ROWS", 60)
    samples, _ = forecasters.prepare_samples(make_candles(spark, random_walks(n=200)), 8)
    train, test = samples.where("train"), samples.where("not train")
    runs = []
    for parts in (2, 7):
        forest = trees.fit_forest(train.repartition(parts), trees=40)
        rows = trees.predict_trees(forest, test.repartition(parts)).select("symbol", "time", "y_pred")
        runs.append(sorted(map(tuple, rows.collect())))
    assert runs[0] == runs[1] and len(runs[0]) == test.count()
    assert forest.groupBy("symbol").agg(F.countDistinct("_shard").alias("n")).where("n > 1").count() == 2
    assert trees.predict_trees(forest, test.where("false")).count() == 0


def test_loaded_models_forecast_as_before(spark):
    path = scratch_path(spark, "test-saved")
    samples, scaler = forecasters.prepare_samples(make_candles(spark, random_walks(n=120)), 8)
    test = samples.where("not train")
    fitted = forecasters.fit_all(all_models(), samples.where("train"))
    forecasters.save_models(spark, fitted, scaler, path, {"lags": 8})
    saved = forecasters.load_models(spark, path, series=[("S0", "H1")])
    assert list(saved.fitted) == sorted(forecasters.REGRESSORS)
    again = scaling.apply_zscore(test.drop("z"), saved.scaler)
    before, after = ({tuple(r)[:4]: r["y_pred"] for r in forecasters.predict_all(m, rows, "time", "y_pred").collect()}
                     for m, rows in ((fitted, test), (saved.fitted, again)))
    assert before.keys() == after.keys() and len(before) == 8 * test.count()
    for key, value in before.items():
        assert after[key] == pytest.approx(value, rel=1e-12)
    for wrong in ({"names": ["prophet"]}, {"series": [("S9", "H1")]}):
        with pytest.raises(KeyError):
            forecasters.load_models(spark, path, **wrong)
    with pytest.raises(KeyError):
        forecasters.load_models(spark, path + "-none")


class Halfway:
    """A model that the library does not know: half way between the last close and the mean."""

    def __init__(self, means=None):
        self.means = means

    def fit(self, train):
        return Halfway(train.groupBy("symbol", "timeframe").agg(F.avg("y").alias("mean")))

    def predict(self, rows):
        return rows.join(self.means, ["symbol", "timeframe"]).withColumn("y_pred", (F.col("last_input") + F.col("mean")) / 2)


def test_comparison_of_all_models_writes_and_saves(spark):
    d, out = write_dir(spark, make_candles(spark, random_walks(n=120))), scratch_path(spark, "test-compare")
    table = jobs.compare_models_job(spark, d, out, all_models())
    assert table.count() == 16 and table.where("rank = 1").count() == 2
    assert list(forecasters.load_models(spark, os.path.join(out, "models")).fitted) == sorted(forecasters.REGRESSORS)
    assert spark.read.parquet(os.path.join(out, "best_models")).where("path is null").isEmpty()


def polls_of(spark, closes, first, last, poll_id):
    """One poll of the bars from ``first`` to ``last``, the last of which still forms."""
    polled = START + dt.timedelta(hours=last, minutes=30)
    rows = []
    for k in range(first, last + 1):
        t = START + dt.timedelta(hours=k)
        value = {"poll_id": poll_id, "symbol": "S0", "timeframe": "H1", "polled_at": polled,
                 "time": int(t.replace(tzinfo=dt.timezone.utc).timestamp()), "tick_volume": 5, "spread": 1, "real_volume": 0}
        rows.append(tuple(value.get(f.name, float(closes[k])) for f in BAR_POLLS))
    return spark.createDataFrame(rows, BAR_POLLS)


def test_live_signals_survive_a_restart(spark):
    closes = random_walks(n=140, k=1)["S0"]
    candles = make_candles(spark, {"S0": closes[:100]})
    work = scratch_path(spark, "test-live")
    landing, store, models, ckpt = (os.path.join(work, p) for p in ("landing", "store", "models", "checkpoint"))
    samples, scaler = forecasters.prepare_samples(candles)
    linear = forecasters.fit_model("linear", samples.where("train"), 8)
    forecasters.save_models(spark, {"linear": linear}, scaler, models, {"lags": 8})
    found = []
    for restart in (True, False):
        out, checkpoint, stored = (f"{p}-{restart}" for p in (os.path.join(work, "out"), ckpt, store))
        live_signals.seed(candles, stored, out)
        for n, (first, last) in enumerate([(95, 108), (104, 109), (106, 125)]):
            if not restart and n:
                continue
            source = f"{landing}-{restart}"
            for k, (a, b) in enumerate([(95, 108), (104, 109), (106, 125)]):
                if k == n or not restart:
                    polls_of(spark, closes, a, b, k).coalesce(1).write.mode("append").parquet(source)
            live_signals.start_signals(spark, source, stored, models, out, checkpoint).awaitTermination()
        rows = live_signals.read_signals(spark, out).orderBy("time").collect()
        assert len({r["time"] for r in rows}) == len(rows)
        found.append([tuple(r) for r in rows])
    assert found[0] == found[1] and len(found[0]) > 15
    whole = make_candles(spark, {"S0": closes})
    expected = linear.predict(scaling.apply_zscore(features.lag_samples(whole), scaler)).collect()
    by_last = {r["last_input"]: r["y_pred"] for r in expected}
    for _, _, _, last, pred, direction in found[0]:
        assert pred == pytest.approx(by_last[last], rel=1e-12)
        assert direction == ("up" if pred > last else "down")


def test_retraining_equals_a_batch_fit_for_all_models(spark):
    candles = make_candles(spark, random_walks(n=130))
    work = scratch_path(spark, "test-retrain")
    history, published = os.path.join(work, "history"), os.path.join(work, "signals")
    cut = START + dt.timedelta(hours=120)
    candles.where(F.col("time") < F.lit(cut)).write.parquet(os.path.join(history, "epoch=-1"))
    models = all_models()
    retrain.apply_micro_batch(spark, candles.where((F.col("time") >= F.lit(cut)) & (F.col("symbol") == "S1")), 0,
                              history, published, models)
    got = {r["model"]: r for r in retrain.published_signals(spark, published).collect()}
    expected = {r["model"]: r for r in retrain.refit_signals(candles.where("symbol = 'S1'"), models).collect()}
    assert got.keys() == expected.keys() == set(forecasters.REGRESSORS)
    for model, row in expected.items():
        assert got[model]["next_pred"] == pytest.approx(row["next_pred"], rel=1e-9)
        assert got[model]["rmse"] == pytest.approx(row["rmse"], rel=1e-9)
        assert got[model]["rank"] == row["rank"]


def test_growth_stops_at_the_lowest_held_out_error():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 2))
    y = np.sign(x[:, 0]) + rng.normal(0, 0.5, 300)
    roots, nodes = growth.grow_boosted(x, y, 400, 0.1, 3, held_out=0.3, patience=15)
    whole = growth.grow_boosted(x[:210], y[:210], len(roots) + 15, 0.1, 3)
    errors = [np.mean((growth.summed(whole[0][:k], whole[1], x[210:]) - y[210:]) ** 2) for k in range(1, len(roots) + 15)]
    assert 1 < len(roots) == np.argmin(errors) + 1 < 400


def test_sequence_forecaster_beats_drift_on_a_cycle(spark):
    # A made-up price that repeats every day, with a little noise.
    closes = 100 + 5 * np.sin(np.arange(500) * 2 * np.pi / 24) + np.random.default_rng(3).normal(0, 0.1, 500)
    rows = {r["model"]: r for r in jobs.sequence_forecast_job(spark, write_dir(spark, make_candles(spark, {"P": closes}))).collect()}
    assert rows["model"]["rmse"] < 0.2 * rows["drift"]["rmse"]


def test_stored_trees_are_small_and_forecast_the_same():
    rng = np.random.default_rng(11)
    x, y = rng.normal(size=(400, 4)), rng.normal(size=400).round(2)
    for roots, nodes in (growth.grow_forest(x, y, [[k] for k in range(10)]), growth.grow_boosted(x, y, 50, 0.1, 4),
                         growth.grow_forest(x[:1], y[:1], [[1]])):
        stored = growth.packed(nodes)
        assert len(stored) < nodes.nbytes / 3 or len(nodes) == 1
        new = rng.normal(size=(300, 4))
        assert (growth.summed(roots, growth.unpacked(stored), new) == growth.summed(roots, nodes, new)).all()
