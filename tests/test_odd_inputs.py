"""Inputs that are rare in practice: polls without closed bars, missing columns,
series of one row and numbers padded with tabs. All rows are made up for the tests."""

import datetime as dt

import pytest
from candlewick.operators import scaling
from candlewick.plans import features, models
from candlewick.sources.tables import CANDLES, read_table

HOUR = 3600
START = 1_710_147_600


def _candle(symbol, hour, close):
    time = dt.datetime.fromtimestamp(START + hour * HOUR, dt.timezone.utc)
    return (symbol, "H1", time, close, close, close, close, 1, False, time)


@pytest.fixture(scope="module")
def one_row_series(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("candles"))
    rows = [_candle("LONG", k, 100.0 + k % 3) for k in range(20)] + [_candle("ONE", 0, 5.0)]
    spark.createDataFrame(rows, CANDLES).write.parquet(f"{root}/candles.parquet")
    return root


def test_missing_column_is_an_error(spark, one_row_series, tmp_path):
    spark.read.parquet(f"{one_row_series}/candles.parquet").drop("open").write.parquet(f"{tmp_path}/candles.parquet")
    with pytest.raises(ValueError, match="open"):
        read_table(spark, str(tmp_path), "candles")


def test_series_of_one_row_stay(spark, one_row_series):
    symbols = [{r["symbol"] for r in job(spark, one_row_series).select("symbol").collect()}
               for job in (features.minmax_scale, features.inverse_scale, features.class_weight)]
    assert symbols == [{"LONG", "ONE"}] * 3


def test_samples_without_training_rows_have_no_score(spark):
    samples = spark.createDataFrame([("A", "H1", [1.0], True), ("A", "H1", [3.0], True), ("B", "H1", [1.0], False)],
                                    "symbol string, timeframe string, features array<double>, train boolean")
    assert {(r["symbol"], tuple(r["z"] or ())) for r in scaling.standardize(samples, 1).collect()} == {
        ("A", (-1.0,)), ("A", (1.0,)), ("B", ())}


def test_saved_model_scores_hourly_series_only(spark, sf01):
    scored = models.score_saved_model(spark, sf01)
    assert {r["timeframe"] for r in scored.select("timeframe").distinct().collect()} == {"H1"}
