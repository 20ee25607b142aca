"""Small worked cases built in the test, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candlewick.operators import bars, features, forecasts, metrics
from candlewick.sources.tables import BAR_EXPORTS, CANDLES, TICKS

DAY = dt.datetime(2024, 3, 4)


def at(hour: int, minute: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(hours=hour, minutes=minute)


def epoch(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp())


def candle(symbol, hour, close, placeholder=False):
    price = None if placeholder else close
    return (symbol, "H1", at(hour), price, price, price, price, 0 if placeholder else 10,
            placeholder, at(hour + 1))


def poll_rows(poll_id, polled_at, bars, symbol="AAA"):
    return [(poll_id, symbol, "H1", epoch(at(h)), c, c, c, c, 5, 1, 0, polled_at) for h, c in bars]


FEED = [(9, 99.0), (10, 11.0), (13, 14.0), (14, 15.0)]


def export_rows(spark, rows):
    lines = [("f.csv", i + 2, t, *(str(c) if c is not None else "" for c in [c] * 4), "5", "1")
             for i, (t, c) in enumerate(rows)]
    return spark.createDataFrame(lines, BAR_EXPORTS)


def series(spark, closes, symbol="AAA"):
    rows = [candle(symbol, i, float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, CANDLES)


def test_lag_windows_and_split(spark):
    s = features.split_samples(features.lag_samples(series(spark, [10, 11, 13, 12, 12, 15]), 3))
    got = [(r["features"], r["y"], r["train"]) for r in s.orderBy("time").collect()]
    assert got == [([10, 11, 13], 12, True), ([11, 13, 12], 12, True), ([13, 12, 12], 15, False)]


def test_direction_labels(spark):
    got = [r["label"] for r in features.direction_label(series(spark, [10, 11, 13, 12, 12, 15]))
           .orderBy("time").collect()]
    assert got == [1, 1, 0, 0, 1, None]


def test_drift_from_fourth_row(spark):
    d = features.drift_forecast(series(spark, [10, 11, 13, 12, 30, 31, 32]), 3)
    row = d.where((F.col("origin_time") == at(3)) & (F.col("h") == 3)).first()
    assert row["y_pred"] == pytest.approx(14.0)


def test_sample_counts_for_100_rows(spark):
    c = series(spark, [float(i % 7) for i in range(100)])
    lb = features.lookback_split(c, 10, 24).groupBy("train").count().collect()
    assert {r["train"]: r["count"] for r in lb} == {True: 47, False: 20}
    rows = features.series_rows(c, features.OHLCV)
    seq = features.sequence_samples(rows, features.OHLCV, 10).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in seq} == {"train": 70, "test": 10}


SCORED = [(10.0, 12.0, 11.0), (12.0, 11.0, 13.0), (11.0, 11.0, 11.0), (11.0, 9.0, 10.0),
          (9.0, 10.0, 9.0)]


def scored(spark):
    rows = [(1, at(i), last, y, p) for i, (last, y, p) in enumerate(SCORED)]
    return spark.createDataFrame(rows, "run_id long, target_time timestamp, last_input double, "
                                       "y_true double, y_pred double")


def test_regression_and_percentage_metrics(spark):
    r = metrics.regression_metrics(scored(spark), ["run_id"]).first()
    assert (r["mse"], r["rmse"], r["mae"]) == pytest.approx((1.4, 1.183216, 1.0), abs=1e-6)
    assert r["r2"] == pytest.approx(-0.346154, abs=1e-6)
    p = metrics.percentage_errors(scored(spark), ["run_id"]).first()
    assert (p["mape"], p["smape"]) == pytest.approx((9.525253, 9.282990), abs=1e-6)


def test_direction_metrics_and_detail(spark):
    d = metrics.direction_metrics(scored(spark), ["run_id"]).first()
    assert d["directional_acc"] == 0.5
    assert (d["up_hits"], d["up_misses"], d["down_hits"], d["down_misses"]) == (1, 1, 1, 1)
    hits = [r["hit"] for r in metrics.prediction_detail(scored(spark)).orderBy("target_time").collect()]
    assert hits == [1, 0, 1, 1, 0]
    dd = metrics.diff_direction(scored(spark), ["run_id"]).first()
    assert (dd["pairs"], dd["accuracy"]) == (4, 0.25)


def test_classification_worked_case(spark):
    rows = [(1, lbl, p) for lbl, p in zip([1, 0, 1, 0, 1], [0.9, 0.5, 0.5, 0.2, 0.3])]
    df = spark.createDataFrame(rows, "run_id long, label int, prob_up double")
    c = metrics.classification_metrics(df, ["run_id"]).first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (1, 1, 1, 2)
    assert (c["accuracy"], c["f1"]) == pytest.approx((0.6, 0.666667), abs=1e-6)
    assert metrics.roc_auc(df, ["run_id"]).first()["auc"] == pytest.approx(0.75)
    assert metrics.log_loss(df, ["run_id"]).first()["log_loss"] == pytest.approx(0.583754, abs=1e-6)


def test_latest_forecast_reissue_wins(spark):
    rows = [(1, 7, "m", "AAA", "H1", at(1), at(2), 1, 1.0, 2.0, None, at(3)),
            (2, 7, "m", "AAA", "H1", at(1), at(2), 1, 1.0, 3.0, None, at(4)),
            (3, 7, "m", "AAA", "H1", at(1), at(2), 1, 1.0, None, None, at(4))]
    log = spark.createDataFrame(rows, "forecast_id long, run_id long, model string, symbol string, "
                                      "timeframe string, origin_time timestamp, target_time timestamp, "
                                      "horizon int, last_input double, y_pred double, prob_up double, "
                                      "issued_at timestamp")
    out = forecasts.latest_forecast(log).collect()
    assert len(out) == 1 and out[0]["forecast_id"] == 3 and out[0]["y_pred"] is None


def test_nan_free_metrics_on_constant_actual(spark):
    df = spark.createDataFrame([(1, 5.0, 4.0), (1, 5.0, 6.0)], "run_id long, y_true double, y_pred double")
    r = metrics.regression_metrics(df, ["run_id"]).first()
    assert r["r2"] is None and not math.isnan(r["mse"])


def test_sessions_parse_and_overlap(spark):
    from candlewick.operators import sessions

    # Made-up instruments with the session layouts in use.
    inst = spark.createDataFrame(
        [("EQ", "Mon-Fri 13:30-20:00 UTC"), ("FU", "Mon-Fri 00:00-21:00,22:00-24:00 UTC"),
         ("CR", "Mon-Sun 00:00-24:00 UTC"), ("XX", "whenever")], "symbol string, session string")
    sess = sessions.parse_sessions(inst)
    bars = spark.createDataFrame(
        [("EQ", at(13)), ("EQ", at(12)), ("EQ", at(20)), ("FU", at(21)), ("FU", at(22)),
         ("CR", DAY + dt.timedelta(days=5, hours=3)), ("EQ", DAY + dt.timedelta(days=5, hours=14)),
         ("XX", at(10))], "symbol string, target_time timestamp").withColumn("timeframe", F.lit("H1"))
    got = {(r["symbol"], r["target_time"]): r["flag"] for r in
           bars.join(sess, "symbol").withColumn("flag", sessions.in_session()).collect()}
    assert got[("EQ", at(13))] is True and got[("EQ", at(12))] is False
    assert got[("EQ", at(20))] is False
    assert got[("FU", at(21))] is False and got[("FU", at(22))] is True
    assert got[("CR", DAY + dt.timedelta(days=5, hours=3))] is True
    assert got[("EQ", DAY + dt.timedelta(days=5, hours=14))] is False
    assert got[("XX", at(10))] is None


def _brute_tick_quality(rows, factor=2.0):
    """Flags by the definition, row by row (exact copies flag all but one)."""
    import statistics
    from collections import defaultdict
    by_id = defaultdict(list)
    for i, r in enumerate(rows):
        by_id[r[0]].append(i)
    first = {}
    for tid, idxs in by_id.items():
        first[tid] = min(idxs, key=lambda i: (rows[i][8], rows[i][2], rows[i][5]))
    ref = defaultdict(list)
    for tid, i in first.items():
        r = rows[i]
        if r[5] is not None and r[6] > 0:
            ref[(r[1], r[2].replace(second=0, microsecond=0))].append((tid, r[5]))
    out = []
    for i, r in enumerate(rows):
        tid, sym, ts, bid, ask, last = r[:6]
        is_first = first[tid] == i
        flags = []
        if bid is not None and ask is not None and bid > ask:
            flags.append("crossed")
        if bid is None or ask is None:
            flags.append("no_quote")
        others = [p for t, p in ref[(sym, ts.replace(second=0, microsecond=0))]
                  if not (is_first and t == tid)]
        if last is not None and others:
            med = statistics.median(others)
            if last > factor * med or last < med / factor:
                flags.append("off_price")
        if not is_first:
            flags.append("repeat")
        if flags:
            out.append((tid, r[8], sym, sorted(flags)))
    return sorted(out, key=repr)


def test_tick_quality_with_many_copies_and_a_busy_minute(spark):
    from candlewick.operators import bars
    from candlewick.sources.tables import TICKS
    # Made-up ticks: one tick delivered eight times (three exact copies of its
    # first delivery), a busy minute of equal and far-off prices, a crossed
    # and an unquoted tick.
    t0 = dt.datetime(2024, 5, 6, 9, 30, 5)
    rec = dt.datetime(2024, 5, 6, 9, 30, 6)
    rows = []
    for k in range(4):
        rows.append((1, "AAA", t0, 99.0, 101.0, 100.0, 5, ["trade"], rec))
    for k in range(4):
        rows.append((1, "AAA", t0, 99.0, 101.0, 100.0, 5, ["trade"],
                     rec + dt.timedelta(seconds=k + 1)))
    prices = [100.0, 100.0, 100.0, 101.0, 99.0, 250.0, 40.0, 100.5]
    for j, p in enumerate(prices):
        rows.append((10 + j, "AAA", t0 + dt.timedelta(seconds=j), 99.0, 101.0, p, 1, [], rec))
    rows.append((30, "AAA", t0, 102.0, 101.0, 100.0, 1, [], rec))
    rows.append((31, "AAA", t0, None, 101.0, 100.0, 0, [], rec))
    rows.append((32, "BBB", t0, 1.0, 1.1, 1.05, 1, [], rec))
    got = bars.tick_quality(spark.createDataFrame(rows, TICKS)).collect()
    have = sorted(((r["tick_id"], r["received_at"], r["symbol"], list(r["reasons"])) for r in got),
                  key=repr)
    assert have == _brute_tick_quality(rows)


def test_whole_ticks_are_moved_only_for_repeated_ids(spark):
    at = dt.datetime(2024, 3, 4, 10, 0)
    row = {"symbol": "A", "ts": at, "bid": 1.0, "ask": 2.0, "last": 1.5, "volume": 1, "conditions": [], "received_at": at}
    # Made-up ticks: one delivered three times, one far off price.
    ticks = [{**row, "tick_id": k} for k in (1, 1, 1, 2, 3)] + [{**row, "tick_id": 4, "last": 9.0}]
    names = [f.name for f in TICKS.fields]
    found = bars.tick_quality(spark.createDataFrame([tuple(t[n] for n in names) for t in ticks], TICKS))
    assert sorted((r.tick_id, *r.reasons) for r in found.collect()) == [(1, "repeat"), (1, "repeat"), (4, "off_price")]
    moved = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in moved.splitlines() if "Project" in line and "conditions" in line]
