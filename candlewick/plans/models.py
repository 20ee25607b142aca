"""Jobs that fit forecasting models per series on lagged closes and score
them on the chronological holdout, plus forecasts, backtests and saved
models."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.timeframes import step_seconds
from candlewick.models import forecasters, linear
from candlewick.models.knn_approx import knn_approx_predict
from candlewick.operators import features, metrics, scaling
from candlewick.operators.series import (SERIES, block_window, floor_ratio, native_rows,
                                         series_rows, spread_blocks)
from candlewick.session import checkpointed, scratch_path
from candlewick.sources.tables import read_table

LAGS = 8
OUT = [*SERIES, "time", "y_pred", "y_true", "last_input"]


def _candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candles")


def _samples(spark: SparkSession, data_dir: str, lags: int = LAGS):
    samples, stats = forecasters.prepare_samples(_candles(spark, data_dir), lags)
    return samples, stats


def holdout_predictions(spark: SparkSession, data_dir: str, model: str, lags: int = LAGS,
                        **params) -> DataFrame:
    """Test-sample forecasts of one model fitted on the training samples."""
    samples, _ = _samples(spark, data_dir, lags)
    fitted = forecasters.fit_model(model, samples.where("train"), lags, **params)
    pred = fitted.predict(samples.where(~F.col("train")))
    return pred.select(*SERIES, "time", "y_pred", F.col("y").alias("y_true"), "last_input")


def linear_forecast(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Least squares on standardized lags (minimum-norm when not unique)."""
    return holdout_predictions(spark, data_dir, "linear", lags)


def ridge_forecast(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Least squares with an L2 penalty of 1 on the weights."""
    return holdout_predictions(spark, data_dir, "ridge", lags)


def lasso_forecast(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Mean squared error with an L1 penalty of 0.001, solved exactly."""
    return holdout_predictions(spark, data_dir, "lasso", lags)


def elastic_net_forecast(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Mean squared error with mixed penalties (alpha 0.001, L1 ratio 0.5)."""
    return holdout_predictions(spark, data_dir, "elastic_net", lags)


def kernel_forecast(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Gaussian-kernel regression with a robust loss."""
    return holdout_predictions(spark, data_dir, "svr_rbf", lags)


def knn_forecast(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Mean target of the five nearest training windows, exactly."""
    return holdout_predictions(spark, data_dir, "knn", lags)


def knn_neighbours(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """The training windows behind each nearest-window forecast: per test
    sample, its five nearest training samples ranked by distance (ties to the
    earlier time), with their time, Euclidean distance and target, so a
    forecast can be traced to the history it averaged."""
    from pyspark.sql import Window

    from candlewick.models.knn import knn_candidates

    samples, _ = _samples(spark, data_dir, lags)
    cands = knn_candidates(samples.where("train"), samples.where(~F.col("train")))
    rank = F.row_number().over(Window.partitionBy(*SERIES, "time").orderBy("dist", "nb_time"))
    return cands.select(*SERIES, "time", rank.cast("int").alias("rank"),
                        F.col("nb_time").alias("neighbour_time"),
                        F.sqrt("dist").alias("distance"), F.col("nb_y").alias("neighbour_y"))


def knn_forecast_approx(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Five nearest among the windows found in three rounds of the grid search."""
    samples, _ = _samples(spark, data_dir, lags)
    pred = knn_approx_predict(samples.where("train"), samples.where(~F.col("train")))
    return pred.select(*SERIES, "time", "y_pred", F.col("y").alias("y_true"), "last_input")


def forest_forecast(spark: SparkSession, data_dir: str, lags: int = LAGS, trees: int = 300) -> DataFrame:
    """Random forest of fully grown trees for each series."""
    return holdout_predictions(spark, data_dir, "random_forest", lags, trees_count=trees)


def boosted_forecast(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Boosted trees in the 'hist', 'sampled' and 'default' presets; the
    three fits run as concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    samples, _ = _samples(spark, data_dir, lags)
    train, test = samples.where("train"), samples.where(~F.col("train"))
    presets = ("hist", "sampled", "default")
    with ThreadPoolExecutor(len(presets)) as pool:
        fitted = list(pool.map(lambda p: forecasters.fit_model(f"boosted_{p}", train, lags), presets))
    parts = [f.predict(test).select(*SERIES, "time", F.lit(p).alias("preset"), "y_pred",
                                    F.col("y").alias("y_true"), "last_input")
             for p, f in zip(presets, fitted)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def newest_windows(candles: DataFrame, stats: DataFrame, lags: int = LAGS) -> DataFrame:
    """The newest full window per series, standardized with training statistics."""
    latest = features.latest_window(candles, lags)
    return scaling.apply_zscore(latest, stats)


def next_value(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """The linear and knn models' forecast of the next bar from the newest window."""
    candles = _candles(spark, data_dir)
    samples, stats = _samples(spark, data_dir, lags)
    train = samples.where("train")
    windows = newest_windows(candles, stats, lags).join(samples.select(*SERIES).distinct(), SERIES,
                                                        "left_semi").checkpoint()
    outs = []
    for name in ("linear", "knn"):
        fitted = forecasters.fit_model(name, train, lags)
        p = fitted.predict(windows)
        outs.append(p.select(*SERIES, F.lit(name).alias("model"),
                             F.col("features").alias("last_window"), F.col("y_pred").alias("next_pred")))
    return outs[0].unionByName(outs[1])


def stack_models(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Test predictions of six fixed window predictors, stacked by model."""
    s = features.split_samples(features.lag_samples(_candles(spark, data_dir), lags))
    test = s.where(~F.col("train"))
    f = F.col("features")
    newest, oldest = F.element_at(f, -1), F.element_at(f, 1)
    total = F.aggregate(f, F.lit(0.0), lambda a, v: a + v)
    preds = F.array(
        F.struct(F.lit("last").alias("model"), newest.alias("y_pred")),
        F.struct(F.lit("oldest").alias("model"), oldest.alias("y_pred")),
        F.struct(F.lit("mean").alias("model"), (total / F.size(f)).alias("y_pred")),
        F.struct(F.lit("min").alias("model"), F.array_min(f).alias("y_pred")),
        F.struct(F.lit("max").alias("model"), F.array_max(f).alias("y_pred")),
        F.struct(F.lit("drift").alias("model"),
                 (newest + (newest - oldest) / F.lit(float(lags - 1))).alias("y_pred")),
    )
    return test.select(*SERIES, "time", F.col("y").alias("y_true"), "last_input",
                       F.inline(preds)).select(*SERIES, "time", "model", "y_pred", "y_true",
                                                "last_input")


def one_lag_affine(spark: SparkSession, candles: DataFrame, ratio: float = 0.8) -> DataFrame:
    """The L = 1 linear model as ``a + c x`` per series."""
    samples, stats = forecasters.prepare_samples(candles, 1, ratio)
    coefs = linear.fit_linear(linear.gram_stats(samples.where("train"), 1, "z", "y"), 1, "linear")
    sd = F.element_at("sd", 1)
    sd = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    c = F.element_at("weights", 1) / sd
    return coefs.join(stats, SERIES).select(
        *SERIES, c.alias("c"), (F.col("intercept") - c * F.element_at("mu", 1)).alias("a"))


def _recurse(start, steps):
    """Array of ``steps`` values, each ``a + c`` times the previous one."""
    seq = F.sequence(F.lit(1), steps if not isinstance(steps, int) else F.lit(steps))
    return F.aggregate(seq, F.array().cast("array<double>"),
                       lambda acc, _: F.concat(acc, F.array(
                           F.col("a") + F.col("c") * F.coalesce(F.try_element_at(acc, F.lit(-1)), start))))


def multi_step_forecast(spark: SparkSession, data_dir: str, steps: int = 24,
                        origin_time=None) -> DataFrame:
    """Recursive forecast of ``steps`` bars from each series' last row, or
    from its row at ``origin_time`` when given."""
    candles = _candles(spark, data_dir)
    model = one_lag_affine(spark, candles)
    rows = series_rows(candles, [])
    at_origin = (F.col("rn") == F.col("n")) if origin_time is None else (
        F.col("time") == F.lit(origin_time).cast("timestamp"))
    origin = rows.where(at_origin).join(model, SERIES)
    out = origin.select(*SERIES, "time", F.posexplode(_recurse(F.col("close"), steps)).alias("_i", "value_pred"))
    k = F.col("_i") + 1
    return out.select(*SERIES, k.cast("int").alias("step"),
                      F.timestamp_seconds(F.unix_seconds("time") + k * step_seconds("timeframe")).alias("time"),
                      "value_pred")


def backtest_rows(spark: SparkSession, candles: DataFrame, horizon: int = 1, stride: int = 1,
                  ratio: float = 0.8) -> DataFrame:
    """Frozen one-lag model forecasts from every ``stride``-th origin after
    the last training row, each kept at its last step, with the actual."""
    model = one_lag_affine(spark, candles, ratio)
    rows = series_rows(candles, [])
    d = spread_blocks(rows, before=0, after=horizon)
    w = block_window()
    d = native_rows(d.withColumn("_y", F.lead("close", horizon).over(w))
                    .withColumn("_date", F.lead("time", horizon).over(w)))
    s = floor_ratio(F.col("n") - 1, ratio) + 1
    origins = d.where((F.col("rn") >= s) & (F.pmod(F.col("rn") - s, F.lit(stride)) == 0)
                      & (F.col("rn") + horizon <= F.col("n")))
    o = origins.join(model, SERIES)
    pred = F.element_at(_recurse(F.col("close"), horizon), -1)
    return o.select(*SERIES, "rn", F.col("time").alias("origin_time"), F.col("close").alias("origin_close"),
                    F.col("_date").alias("date"), F.col("_y").alias("y"), pred.alias("y_pred"))


def _errors(df: DataFrame) -> DataFrame:
    e = F.abs(F.col("y") - F.col("y_pred"))
    return df.select("*", e.alias("abs_error"),
                     F.when(F.col("y") != 0, F.lit(100.0) * e / F.abs(F.col("y"))).alias("ape_pct"))


def rolling_backtest(spark: SparkSession, data_dir: str, horizon: int = 1, stride: int = 1) -> DataFrame:
    """Backtest rows of the frozen one-lag linear model."""
    rows = backtest_rows(spark, _candles(spark, data_dir), horizon, stride)
    return _errors(rows).select(*SERIES, "date", "y", "y_pred", "abs_error", "ape_pct")


def backtest_vs_drift(spark: SparkSession, data_dir: str, horizon: int = 1, stride: int = 1,
                      out_dir: str | None = None) -> DataFrame:
    """Five error metrics for the backtested model and the drift baseline on
    the same rows; writes the backtest rows and a run report."""
    candles = _candles(spark, data_dir)
    bt = checkpointed(backtest_rows(spark, candles, horizon, stride))
    first = series_rows(candles, []).where(F.col("rn") == 1).select(*SERIES, F.col("close").alias("_y1"))
    drift = (bt.join(first, SERIES)
             .withColumn("y_pred", F.col("origin_close") + F.lit(float(horizon)) *
                         (F.col("origin_close") - F.col("_y1")) / (F.col("rn") - 1))
             .where(F.col("rn") >= 2).drop("_y1"))
    model_rows = bt.join(drift.select(*SERIES, "date"), [*SERIES, "date"], "left_semi")
    both = (model_rows.withColumn("model", F.lit("model"))
            .unionByName(drift.withColumn("model", F.lit("drift"))))
    scored = both.select(*SERIES, "model", "date", F.col("y").alias("y_true"), "y_pred").checkpoint()
    keys = [*SERIES, "model"]
    reg = metrics.regression_metrics(scored, keys).select(*keys, "mae", "rmse")
    pct = metrics.percentage_errors(scored, keys).select(*keys, "mape", "smape")
    dd = metrics.diff_direction(scored, keys, "date").select(*keys, F.col("accuracy").alias("direction_acc"))
    report = reg.join(pct, keys).join(dd, keys, "left").checkpoint()
    out = out_dir or scratch_path(spark, "backtest")
    _errors(both.withColumnRenamed("y", "y")).select(*keys, "date", "y", "y_pred", "abs_error", "ape_pct") \
        .write.mode("overwrite").parquet(os.path.join(out, "backtest_rows"))
    (report.groupBy(*SERIES).agg(F.map_from_entries(F.collect_list(F.struct(
        "model", F.struct("mae", "rmse", "mape", "smape", "direction_acc")))).alias("metrics"))
     .withColumn("horizon", F.lit(horizon)).withColumn("stride", F.lit(stride))
     .write.mode("overwrite").json(os.path.join(out, "run_report")))
    return report


def score_saved_model(spark: SparkSession, data_dir: str, lags: int = LAGS,
                      model_dir: str | None = None) -> DataFrame:
    """Fit the linear model on the H1 series, save it with its scaler and a run
    record, load it and score every test window with the loaded model."""
    out = model_dir or scratch_path(spark, "saved_model")
    samples, stats = (d.where("timeframe = 'H1'") for d in _samples(spark, data_dir, lags))
    fitted = forecasters.fit_model("linear", samples.where("train"), lags)
    forecasters.save_models(spark, {"linear": fitted}, stats, out, {"lags": lags, "split": 0.8, "target": "close"})
    saved = forecasters.load_models(spark, out, ["linear"])
    test = samples.where(~F.col("train")).select(*SERIES, "time", "features")
    return saved.fitted["linear"].predict(scaling.apply_zscore(test, saved.scaler)).select(*SERIES, "time", "y_pred")


# SQL (DuckDB, tables as views under their names) stating the same
# results, used by the tests.

STACK_MODELS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY time) AS rn,
         count(*) OVER (PARTITION BY symbol, timeframe) AS n
  FROM candles WHERE close IS NOT NULL
), s AS (
  SELECT * FROM (
    SELECT symbol, timeframe, time, rn, n, close AS y,
           list(close) OVER (PARTITION BY symbol, timeframe ORDER BY time
                             ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS f
    FROM r) WHERE rn > 8 AND rn - 8 > floor(0.8::DOUBLE * (n - 8))
)
SELECT symbol, timeframe, time, m.model, m.y_pred, y AS y_true, f[8] AS last_input
FROM s, LATERAL (VALUES ('last', f[8]), ('oldest', f[1]), ('mean', list_avg(f)),
                        ('min', list_min(f)), ('max', list_max(f)),
                        ('drift', f[8] + (f[8] - f[1]) / 7.0)) m(model, y_pred)
"""
