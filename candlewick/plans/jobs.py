"""End-to-end jobs: model comparison with signals, the direct 24-bar forest
forecast over exported files and the rise classifier."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.text import parse_export_time
from candlewick.models import forecasters, trees
from candlewick.models.comparison import SERIES_MODEL, compare
from candlewick.operators import features, metrics, scaling, signals
from candlewick.operators.series import SERIES, floor_ratio, number_rows
from candlewick.plans.ingest import ingest_polled_bars
from candlewick.session import checkpointed, scratch_path
from candlewick.sources import exports, reports
from candlewick.sources.tables import read_table

LAGS = 8


def _write(df: DataFrame, path: str, csv: bool = False) -> None:
    """Write a result table as Parquet, and also as a CSV report if asked."""
    df.write.mode("overwrite").parquet(path)
    if csv:
        reports.write_csv(df, f"{path}_csv")


def hourly(candles: DataFrame) -> DataFrame:
    return candles.where(F.col("timeframe") == "H1")


def compare_models_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       models: Mapping[str, forecasters.Model] | None = None, lags: int = LAGS) -> DataFrame:
    """Per H1 series: fit the eight regressors (or the given models) on eight lagged closes, score
    them on the chronological holdout and rank them by RMSE; write metrics,
    test predictions, the best model per series, next-bar forecasts and the
    ranked and trusted signals. Returns the metrics table."""
    out = out_dir or scratch_path(spark, "compare_models")
    candles = hourly(read_table(spark, data_dir, "candles"))
    found = compare(candles, models, lags)
    _write(metrics.prediction_detail(found.predictions), os.path.join(out, "test_predictions"))
    _write(found.metrics, os.path.join(out, "metrics"), csv=True)
    table = spark.read.parquet(os.path.join(out, "metrics"))

    paths = forecasters.save_models(spark, found.fitted, found.scaler, os.path.join(out, "models"), {"lags": lags})
    best = table.where(F.col("rank") == 1).select(*SERIES_MODEL, "rmse")
    mapping = spark.createDataFrame(list(paths.items()), "model string, path string")
    _write(best.join(mapping, "model", "left"), os.path.join(out, "best_models"))

    _write(found.next_values(candles, lags), os.path.join(out, "next_values"))
    nexts = spark.read.parquet(os.path.join(out, "next_values"))
    reports.write_csv(nexts, os.path.join(out, "next_values_csv"))
    sig = nexts.select(*SERIES_MODEL, "last_close", "next_pred", *signals.signal_columns())
    _write(signals.signal_ranking(sig), os.path.join(out, "ranked_signals"), csv=True)
    top = signals.rank_within(table.select(*SERIES_MODEL, "directional_acc"), SERIES,
                              [F.col("directional_acc").desc_nulls_last(), F.col("model")])
    top = top.where(F.col("rank") <= 5)
    trusted = signals.trusted_signals(sig, top, found.predictions)
    _write(trusted, os.path.join(out, "trusted_signals"), csv=True)
    return table


def saved_models_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     models: Mapping[str, forecasters.Model] | None = None, lags: int = LAGS) -> DataFrame:
    """Save the fitted models of every H1 series with their scaler and run record, then load them
    and forecast the next bar of the store after all polled bars were loaded into it. One row
    per series and model, with the newest candle that has a close."""
    out = out_dir or scratch_path(spark, "saved_models")
    samples, scaler = forecasters.prepare_samples(hourly(read_table(spark, data_dir, "candles")), lags)
    fitted = forecasters.fit_all(forecasters.built_in(size=lags) if models is None else models, samples.where("train"))
    forecasters.save_models(spark, fitted, scaler, out, {"lags": lags, "split": 0.8, "target": "close"})
    saved = forecasters.load_models(spark, out)
    windows = saved.newest_windows(hourly(ingest_polled_bars(spark, data_dir))).checkpoint()
    return forecasters.predict_all(saved.fitted, windows, "time", "last_close", F.col("y_pred").alias("next_pred"))


EXPORT_FEATURES = ["open", "high", "low", "close", "tick_volume", "spread"]
FILE = ["file_name"]


def direct_forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        tree_count: int = 100, window: int = 10, horizon: int = 24,
                        ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """Per exported file: audit and coerce the text numbers, min-max scale the
    six features on training rows, cut 10-row windows and forecast the close
    24 rows after each window with a forest for each file.
    One row per file with sample counts and holdout errors."""
    out = out_dir or scratch_path(spark, "direct_forecast")
    lines = read_table(spark, data_dir, "bar_exports")
    flagged = exports.audit_numeric(lines)
    # One audit row per file, column and distinct flagged text, with its count,
    # so no file's flagged values gather in one row.
    (flagged.groupBy("file_name", "column", "value").agg(F.count(F.lit(1)).alias("flagged"))
     .write.mode("overwrite").parquet(os.path.join(out, "audit")))
    rows = (exports.coerce_numeric(lines)
            .withColumn("time", parse_export_time("time")).where(F.col("time").isNotNull()))
    rows = number_rows(rows, FILE, "time", tie_cols=["line_no"])
    fit_mask = F.col("rn") <= floor_ratio(F.col("n"), ratio)
    stats = scaling.minmax_stats(rows, EXPORT_FEATURES, fit_mask, FILE)
    _write(scaling.long_stats(stats, EXPORT_FEATURES, FILE), os.path.join(out, "scaler"))
    scaled = scaling.apply_minmax(rows.select(*FILE, "time", "rn", "n", *EXPORT_FEATURES),
                                  stats, EXPORT_FEATURES, FILE)
    cols = [f"{c}_s" for c in EXPORT_FEATURES]
    win = features.flat_windows(scaled, cols, window, horizon, "close_s", FILE)
    win = win.withColumn("train", F.col("target_rn") <= floor_ratio(F.col("n"), ratio))
    win = checkpointed(win.select(*FILE, "time", "features", "y", "train"))
    forest = trees.fit_forest(win.where("train"), tree_count, seed, FILE)
    _write(forest, os.path.join(out, "model"))
    test = trees.predict_trees(forest, win.where(~F.col("train")), FILE).join(
        stats.select(*FILE, "close_min", "close_max"), FILE)
    span = F.col("close_max") - F.col("close_min")
    span = F.when(span == 0, F.lit(1.0)).otherwise(span)
    test = test.select(*FILE, "time", F.col("y").alias("y_s"), F.col("y_pred").alias("p_s"),
                       (F.col("y") * span + F.col("close_min")).alias("y_true"),
                       (F.col("y_pred") * span + F.col("close_min")).alias("y_pred")).checkpoint()
    counts = win.groupBy(*FILE).agg(F.count_if("train").alias("train_samples"),
                                    F.count_if(~F.col("train")).alias("test_samples"))
    errs = test.groupBy(*FILE).agg(F.avg(F.pow(F.col("y_s") - F.col("p_s"), 2)).alias("mse_scaled"),
                                   *metrics.regression_aggs())
    dd = metrics.diff_direction(test.withColumnRenamed("time", "target_time"), FILE, "target_time")
    return (counts.where(F.col("test_samples") > 0).join(errs, FILE).join(dd, FILE, "left")
            .select(*FILE, "train_samples", "test_samples", "mse_scaled", "rmse", "mae", "r2",
                    F.col("accuracy").alias("direction_acc")))


CLASSIFIER_FEATURES = ["open", "high", "low", "close", "volume", "hour", "dow", "month"]


def direction_classifier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             seq_len: int = 48, ratio: float = 0.8, max_iter: int = 100,
                             classifier: str = "logit", hidden: int = 32) -> DataFrame:
    """Per H1 series: label next-bar rises, scale the features on training
    rows, cut 48-step sequences inside each split and fit a rise classifier
    pooled over the scaled series: a class-weighted logistic regression
    (``logit``) or a multilayer perceptron with one hidden layer (``mlp``,
    which MLlib fits without row weights). One row per series with sequence
    counts and validation metrics."""
    out = out_dir or scratch_path(spark, "direction_classifier")
    candles = (read_table(spark, data_dir, "candles")
               .where((F.col("timeframe") == "H1") & ~F.col("placeholder")
                      & F.col("close").isNotNull()))
    labelled = features.direction_label(candles, 1, SERIES,
                                        ["open", "high", "low", "close", "volume"])
    rows = labelled.where(F.col("label").isNotNull()).withColumn("n", F.col("n") - 1)
    rows = rows.select("*", *features.calendar_columns())
    fit_mask = F.col("rn") <= floor_ratio(F.col("n"), ratio)
    stats = scaling.minmax_stats(rows, CLASSIFIER_FEATURES, fit_mask)
    _write(scaling.long_stats(stats, CLASSIFIER_FEATURES), os.path.join(out, "scaler"))
    scaled = scaling.apply_minmax(rows.select(*SERIES, "time", "rn", "n", "label",
                                              *CLASSIFIER_FEATURES), stats, CLASSIFIER_FEATURES)
    cols = [f"{c}_s" for c in CLASSIFIER_FEATURES]
    # A missing open, high or low becomes the bottom of its training range, as
    # in the other scaled windows, so the row keeps its place in the sequence.
    scaled = scaled.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in cols})
    seqs = features.sequence_samples(scaled.withColumn("close", F.col("close_s")), cols, seq_len,
                                     ratio, "label")
    # The nested steps are dropped before the table is stored.
    seqs = checkpointed(seqs.select(*SERIES, "time", "split", "label", array_to_vector(F.flatten("x")).alias("vec")))
    train = seqs.where(F.col("split") == "train").join(features.class_weights(labelled, ratio), SERIES).withColumn(
        "w", F.when(F.col("label") == 1, F.col("weight")).otherwise(F.lit(1.0)))
    if classifier == "mlp":
        from pyspark.ml.classification import MultilayerPerceptronClassifier
        est = MultilayerPerceptronClassifier(featuresCol="vec", labelCol="label", maxIter=max_iter,
                                             layers=[seq_len * len(CLASSIFIER_FEATURES), hidden, 2],
                                             seed=42)
    else:
        est = LogisticRegression(featuresCol="vec", labelCol="label", weightCol="w",
                                 maxIter=max_iter, regParam=1e-3)
    model = est.fit(train.withColumn("label", F.col("label").cast("double")))
    model.write().overwrite().save(os.path.join(out, "model"))
    record = {"model": f"direction_{classifier}", "seq_len": seq_len, "split": ratio,
              "features": CLASSIFIER_FEATURES, "max_iter": max_iter}
    spark.createDataFrame([(json.dumps(record),)], "record string").write.mode("overwrite") \
        .text(os.path.join(out, "run_record"))
    val = model.transform(seqs.where(F.col("split") == "test")).withColumn(
        "prob_up", vector_to_array("probability")[1])
    counts = seqs.groupBy(*SERIES).agg(
        F.count_if(F.col("split") == "train").alias("train_sequences"),
        F.count_if(F.col("split") == "test").alias("val_sequences"),
        F.count_if((F.col("split") == "test") & (F.col("label") == 1)).alias("val_positives"))
    cm = metrics.classification_metrics(val, SERIES).select(*SERIES, "accuracy", "f1")
    auc = metrics.roc_auc(val, SERIES)
    ll = metrics.log_loss(val, SERIES)
    return (counts.join(cm, SERIES, "left").join(auc, SERIES, "left").join(ll, SERIES, "left")
            .select(*SERIES, "train_sequences", "val_sequences", "val_positives", "accuracy",
                    "f1", "auc", "log_loss"))


def _scale_array(col: str, lo: str, hi: str):
    """Min-max scaled array; a missing value becomes the bottom of the range."""
    span = F.col(hi) - F.col(lo)
    span = F.when(span == 0, F.lit(1.0)).otherwise(span)
    return F.transform(col, lambda v: F.coalesce((v - F.col(lo)) / span, F.lit(0.0)))


def _span(lo: str, hi: str):
    span = F.col(hi) - F.col(lo)
    return F.when(span == 0, F.lit(1.0)).otherwise(span)


def _accuracy_report(scored: DataFrame, keys, order_col: str) -> DataFrame:
    """mae, rmse, mape, smape and successive-change direction accuracy."""
    reg = metrics.regression_metrics(scored, keys).select(*keys, "n", "mae", "rmse")
    pct = metrics.percentage_errors(scored, keys).select(*keys, "mape", "smape")
    dd = metrics.diff_direction(scored, keys, order_col).select(
        *keys, F.col("accuracy").alias("direction_acc"))
    return reg.join(pct, keys).join(dd, keys, "left")


def boosted_forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         lags: int = 24, preset: str = "default", ratio: float = 0.8,
                         seed: int = 42) -> DataFrame:
    """Per exported file: clean and gap-fill the bars, build 24 lagged closes
    and tick volumes with the target bar's calendar, fit boosted trees
    for each file (scaled on its training rows), score the holdout as a
    one-step backtest and forecast the bar after the last one. One report
    row per file; backtest rows, forecasts, model and scaler are written."""
    from candlewick.operators import clean

    out = out_dir or scratch_path(spark, "boosted_forecast")
    rows = exports.scan_exports(read_table(spark, data_dir, "bar_exports"))
    rows = checkpointed(clean.dedupe_time(rows, FILE, 3600, ("open", "high", "low", "close", "tick_volume", "spread")))
    steps = clean.infer_step(rows, FILE)
    filled = checkpointed(clean.fill_gaps(rows, steps, FILE))
    samples = features.covariate_lags(filled, lags, lags, 1, "tick_volume", FILE, positions=True)
    samples = samples.withColumn("train", F.col("rn") <= floor_ratio(F.col("n") - 1, ratio) + 1)
    fit_rows = number_rows(filled.where(F.col("close").isNotNull()), FILE)
    fit_rows = fit_rows.where(F.col("rn") <= floor_ratio(F.col("n") - 1, ratio) + 1)
    stats = scaling.minmax_stats(fit_rows, ["close", "tick_volume"], None, FILE)
    _write(stats, os.path.join(out, "scaler"))

    def vectorize(df):
        d = df.join(stats, FILE)
        vec = F.concat(_scale_array("close_lags", "close_min", "close_max"),
                       _scale_array("volume_lags", "tick_volume_min", "tick_volume_max"),
                       F.transform("future", lambda v: v.cast("double")))
        return d.withColumn("features", vec)

    data = checkpointed(vectorize(samples).withColumn("y_true", F.col("y")).withColumn(
        "y", (F.col("y") - F.col("close_min")) / _span("close_min", "close_max")))
    model = trees.fit_boosted(data.where("train"), preset, seed, FILE)
    _write(model, os.path.join(out, "model"))
    test = trees.predict_trees(model, data.where(~F.col("train")), FILE).select(
        *FILE, F.col("time").alias("date"), "y_true",
        (F.col("y_pred") * _span("close_min", "close_max") + F.col("close_min")).alias("y_pred")).checkpoint()
    _write(metrics.forecast_errors(test), os.path.join(out, "backtest"))
    report = _accuracy_report(test, FILE, "date")

    numbered = number_rows(filled.select(*FILE, "time", "close", "tick_volume"), FILE)
    tail = numbered.where(F.col("rn") > F.col("n") - lags)
    newest = tail.groupBy(*FILE).agg(
        F.array_sort(F.collect_list(F.struct("rn", "close", "tick_volume", "time"))).alias("_w"))
    newest = newest.join(steps, FILE).select(
        *FILE,
        F.transform("_w", lambda e: e["close"]).alias("close_lags"),
        F.transform("_w", lambda e: e["tick_volume"].cast("double")).alias("volume_lags"),
        F.timestamp_seconds(F.unix_seconds(F.element_at("_w", -1)["time"])
                            + F.coalesce(F.col("step_seconds"), F.lit(3600))).alias("time"))
    newest = newest.where(F.size("close_lags") == lags).withColumn(
        "future", F.array(*[c.cast("int") for c in features.calendar_columns()]))
    ahead = trees.predict_trees(model, vectorize(newest), FILE).select(
        *FILE, F.col("time").alias("next_time"),
        (F.col("y_pred") * _span("close_min", "close_max") + F.col("close_min")).alias("next_pred"))
    _write(ahead, os.path.join(out, "forecast"))
    counts = samples.groupBy(*FILE).agg(F.count_if("train").alias("train_rows"),
                                        F.count_if(~F.col("train")).alias("test_rows"))
    return (counts.join(report, FILE, "left").join(ahead, FILE, "left")
            .select(*FILE, "train_rows", "test_rows", "mae", "rmse", "mape", "smape",
                    "direction_acc", "next_time", "next_pred"))


#: Growth ends by the error on the newest fifth of the training origins, long before this many rounds.
SEQUENCE_BOOSTING = {"rounds": 5000, "rate": 0.1, "depth": 4, "least_rows": 5, "held_out": 0.2}


def sequence_forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          input_len: int = 48, output_len: int = 12, ratio: float = 0.8,
                          seed: int = 42) -> DataFrame:
    """Per H1 series: a scaled 48-in, 12-out forecaster with calendar and
    volume covariates. Each step ahead has its own boosted trees over the same
    window and the target bar's calendar; fitting stops when the loss on the
    newest fifth of the training origins stops improving. It is backtested
    from every 12th origin after training against the drift baseline on the
    same rows, and saved with its scaler and run report."""
    from candlewick.operators.series import block_window, native_rows, spread_blocks

    out = out_dir or scratch_path(spark, "sequence_forecast")
    candles = (read_table(spark, data_dir, "candles")
               .where((F.col("timeframe") == "H1") & ~F.col("placeholder")
                      & F.col("close").isNotNull()))
    rows = features.series_rows(candles, ["volume"]).withColumn(
        "s", floor_ratio(F.col("n") - 1, ratio))
    stats = scaling.minmax_stats(rows, ["close", "volume"], F.col("rn") <= F.col("s"))
    _write(scaling.long_stats(stats, ["close", "volume"]), os.path.join(out, "scaler"))
    scaled = rows.join(stats, SERIES).withColumn(
        "close_s", (F.col("close") - F.col("close_min")) / _span("close_min", "close_max")
    ).withColumn("volume_s", (F.col("volume") - F.col("volume_min")) / _span("volume_min", "volume_max"))
    scaled = scaled.select("*", *features.calendar_columns())
    w = block_window()
    d = spread_blocks(scaled, before=input_len - 1, after=output_len)
    d = (d.withColumn("_in", F.flatten(F.collect_list(F.array("close_s", "volume_s"))
                                       .over(w.rowsBetween(-(input_len - 1), 0))))
         .withColumn("_out", F.collect_list(F.struct(
             "close_s", "close", "time", F.col("hour").cast("double").alias("hour"),
             F.col("dow").cast("double").alias("dow"), F.col("month").cast("double").alias("month")))
             .over(w.rowsBetween(1, output_len))))
    # A window is stored once, not for each step.
    origins = checkpointed(native_rows(d.where((F.col("rn") >= input_len) & (F.col("rn") + output_len <= F.col("n")))).select(
        *SERIES, "rn", "s", "time", F.col("close").alias("origin_close"), "close_min", "close_max", "_in", "_out"))

    def by_step(windows: DataFrame) -> DataFrame:
        return windows.select("*", F.posexplode("_out").alias("_h", "_t")).withColumns({
            "h": F.col("_h") + 1, "y": F.col("_t.close_s"),
            "features": F.concat("_in", F.array("_t.hour", "_t.dow", "_t.month"))}).drop("_in", "_out")

    keys = [*SERIES, "h"]
    model = trees.fit_boosted(by_step(origins.where(F.col("rn") + output_len <= F.col("s"))), SEQUENCE_BOOSTING, seed, keys)
    _write(model, os.path.join(out, "model"))
    first = rows.where(F.col("rn") == 1).select(*SERIES, F.col("close").alias("_y1"))
    bt = by_step(origins.where((F.col("rn") >= F.col("s")) & (F.pmod(F.col("rn") - F.col("s"), F.lit(output_len)) == 0)))
    pred = trees.predict_trees(model, bt, keys).join(first, SERIES).select(
        *SERIES, F.col("_t.time").alias("date"), F.col("_t.close").alias("y_true"),
        (F.col("y_pred") * _span("close_min", "close_max") + F.col("close_min")).alias("model_pred"),
        (F.col("origin_close") + F.col("h") * (F.col("origin_close") - F.col("_y1")) /
         (F.col("rn") - 1)).alias("drift_pred")).checkpoint()
    both = (pred.select(*SERIES, "date", "y_true", F.col("model_pred").alias("y_pred"),
                        F.lit("model").alias("model"))
            .unionByName(pred.select(*SERIES, "date", "y_true", F.col("drift_pred").alias("y_pred"),
                                     F.lit("drift").alias("model"))))
    _write(metrics.forecast_errors(both), os.path.join(out, "backtest"))
    report = _accuracy_report(both, [*SERIES, "model"], "date").checkpoint()
    report.write.mode("overwrite").json(os.path.join(out, "run_report"))
    return report.select(*SERIES, "model", "mae", "rmse", "mape", "smape", "direction_acc")
