"""Streams on small made-up files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from candlewick.session import scratch_path
from candlewick.sources.tables import TICKS, read_table
from candlewick.streaming import closed_bars, retrain


def test_late_ticks_of_an_open_hour_count(spark):
    work = scratch_path(spark, "test-late-ticks")
    landing = os.path.join(work, "landing")

    def arrive(*ticks):
        rows = []
        for tick_id, clock, price in ticks:
            ts = dt.datetime.fromisoformat(f"2024-01-01 {clock}")
            values = {"tick_id": tick_id, "symbol": "A", "ts": ts, "received_at": ts, "last": price,
                      "volume": 1, "conditions": []}
            rows.append(tuple(values.get(f.name) for f in TICKS))
        spark.createDataFrame(rows, TICKS).coalesce(1).write.mode("append").parquet(landing)
        closed_bars.start_closed_bars(spark, landing, os.path.join(work, "bars"),
                                      os.path.join(work, "checkpoint")).awaitTermination()

    arrive((1, "10:10", 5.0), (2, "10:45", 7.0))
    arrive((3, "10:05", 4.0), (1, "10:10", 5.0))
    arrive((4, "12:30", 9.0))
    arrive((5, "10:50", 1.0))
    bars = spark.read.parquet(os.path.join(work, "bars")).collect()
    assert [(r.time.hour, r.open, r.high, r.low, r.close, r.tick_volume) for r in bars] == [
        (10, 4.0, 7.0, 4.0, 7.0, 3)]


def test_revised_candle_replaces_the_earlier_one(spark, sf01):
    work = scratch_path(spark, "test-revised")
    history, signals = os.path.join(work, "history"), os.path.join(work, "signals")
    candles = read_table(spark, sf01, "candles").where("timeframe = 'H1' and not placeholder")
    symbol = candles.agg(F.min("symbol")).first()[0]
    candles = candles.where(F.col("symbol") == symbol).persist()
    last = candles.agg(F.max("time")).first()[0]
    revised = F.when(F.col("time") == F.lit(last), F.col("close") * 1.5).otherwise(F.col("close"))
    corrected = candles.withColumn("close", revised)
    candles.write.parquet(os.path.join(history, "epoch=-1"))
    retrain.apply_micro_batch(spark, corrected.where(F.col("time") == F.lit(last)), 0, history, signals)
    got = {r.model: r for r in retrain.published_signals(spark, signals).collect()}
    expected = {r.model: r for r in retrain.refit_signals(corrected).collect()}
    assert got.keys() == expected.keys()
    for model, r in expected.items():
        assert got[model].last_close == r.last_close
        assert abs(got[model].next_pred - r.next_pred) < 1e-6 * abs(r.next_pred)
