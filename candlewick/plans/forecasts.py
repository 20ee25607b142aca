"""Jobs that score logged forecasts against actual closes and rank models
and their signals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import forecasts, metrics, signals
from candlewick.session import scratch_path
from candlewick.sources import reports
from candlewick.sources.tables import read_table

RUN = ["run_id"]


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.latest_forecast(read_table(spark, data_dir, "forecast_log"))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.align_forecast(_latest(spark, data_dir), read_table(spark, data_dir, "candles"))


def _scored_h1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).where(F.col("horizon") == 1)


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored(spark, data_dir).where(F.col("prob_up").isNotNull())
    return s.withColumn("label", metrics.rise_label())


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forecast per run, origin and target: the latest reissue."""
    return _latest(spark, data_dir).select(
        "run_id", "origin_time", "target_time", "forecast_id", "model", "symbol", "timeframe",
        "horizon", "last_input", "y_pred", "prob_up")


def align_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts paired with the actual close of their target bar."""
    return _scored(spark, data_dir)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R squared per run."""
    return metrics.regression_metrics(_scored(spark, data_dir), RUN)


def percentage_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE and sMAPE per run."""
    return metrics.percentage_errors(_scored(spark, data_dir), RUN)


def direction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction accuracy with up/down hits and misses per run."""
    return metrics.direction_metrics(_scored(spark, data_dir), RUN)


def diff_direction(spark: SparkSession, data_dir: str, order: int = 1) -> DataFrame:
    """Sign agreement of successive changes per run (horizon 1)."""
    return metrics.diff_direction(_scored_h1(spark, data_dir), RUN, "target_time", order)


def prediction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and predicted direction and hit per scored forecast."""
    return metrics.prediction_detail(_scored(spark, data_dir)).select(
        "run_id", "origin_time", "target_time", "y_true", "y_pred", "last_input",
        "true_dir", "pred_dir", "hit")


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute and percentage error per scored forecast."""
    return metrics.forecast_errors(_scored(spark, data_dir)).select(
        "run_id", "origin_time", "target_time", "y_true", "y_pred", "abs_error", "ape_pct")


def forecast_accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per finished run: settings and forecast accuracy."""
    runs = read_table(spark, data_dir, "model_runs").where(F.col("status") == "ok")
    scored = _scored(spark, data_dir).persist()
    reg = metrics.regression_metrics(scored, RUN)
    pct = metrics.percentage_errors(scored, RUN)
    dire = metrics.direction_metrics(scored, RUN)
    return (runs.select("run_id", "model", "symbol",
                        F.get_json_object("params", "$.lags").cast("int").alias("lags"),
                        F.get_json_object("params", "$.horizon").cast("int").alias("horizon"))
            .join(reg, RUN, "left").join(pct, RUN, "left").join(dire, RUN, "left")
            .select("run_id", "model", "symbol", "lags", "horizon", "n", "rmse", "mae", "r2",
                    "mape", "directional_acc"))


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per model and horizon over all runs."""
    scored = _scored(spark, data_dir)
    keys = ["model", "horizon"]
    g = scored.groupBy(*keys).agg(*metrics.regression_aggs(), *metrics.direction_aggs())
    return g.select(*keys, "n", "rmse", "mae", "directional_acc")


def forecast_accuracy_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast accuracy per model split by whether the target bar falls in
    its instrument's trading session (``in_session`` null when the session
    text cannot be read), to see how models fare in and out of hours."""
    from candlewick.operators import sessions

    scored = _scored(spark, data_dir)
    sess = sessions.parse_sessions(read_table(spark, data_dir, "instruments"))
    tagged = scored.join(sess, "symbol", "left").withColumn("in_session", sessions.in_session())
    keys = ["model", "in_session"]
    g = tagged.groupBy(*keys).agg(*metrics.regression_aggs(), *metrics.direction_aggs())
    return g.select(*keys, "n", "rmse", "mae", "directional_acc")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models per series ranked by horizon-1 RMSE."""
    return signals.model_leaderboard(_scored_h1(spark, data_dir))


def signal_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's newest next-bar signal per series."""
    return signals.signal_label(_latest(spark, data_dir))


def signal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five strongest signals per series."""
    return signals.signal_ranking(signal_label(spark, data_dir))


def top_direction_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five models per series with the best direction accuracy."""
    return signals.top_direction_models(_scored_h1(spark, data_dir))


def trusted_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals of the top direction models with their metrics."""
    scored = _scored_h1(spark, data_dir).persist()
    return signals.trusted_signals(signal_label(spark, data_dir),
                                   signals.top_direction_models(scored), scored)


def last_point_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's forecast of the newest scored bar per series."""
    return signals.last_point_check(_scored_h1(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix, accuracy and F1 per classification run."""
    return metrics.classification_metrics(_classified(spark, data_dir), RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per classification run."""
    return metrics.roc_auc(_classified(spark, data_dir), RUN)


def log_loss(spark: SparkSession, data_dir: str, pos_weight: float = 1.0) -> DataFrame:
    """Mean binary cross-entropy per classification run."""
    return metrics.log_loss(_classified(spark, data_dir), RUN, pos_weight=pos_weight)


def threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit and class of each classification forecast."""
    return metrics.threshold_scores(read_table(spark, data_dir, "forecast_log")).select(
        "forecast_id", "logit", "pred_class")


def export_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-run accuracy report as CSV and the run records as JSON
    lines, read both back and check them; returns one row per report."""
    out = out_dir or scratch_path(spark, "reports")
    accuracy = forecast_accuracy_by_run(spark, data_dir).persist()
    runs = read_table(spark, data_dir, "model_runs")
    return reports.export_and_verify(spark, accuracy, runs, os.path.join(out, "accuracy_csv"),
                                     os.path.join(out, "runs_json"))


# SQL (DuckDB, tables as views under their names) stating the same
# results, used by the tests.

_LATEST = """
(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, origin_time, target_time
                                             ORDER BY issued_at DESC, forecast_id DESC) AS r
                FROM forecast_log) WHERE r = 1)
"""

_SCORED = f"""
(SELECT l.run_id, l.origin_time, l.target_time, l.model, l.symbol, l.timeframe, l.horizon,
        l.last_input, l.y_pred, l.prob_up, c.close AS y_true
 FROM {_LATEST} l JOIN candles c
   ON c.symbol = l.symbol AND c.timeframe = l.timeframe AND c.time = l.target_time
 WHERE l.y_pred IS NOT NULL AND c.close IS NOT NULL)
"""

_H1 = f"(SELECT * FROM {_SCORED} WHERE horizon = 1)"

LATEST_FORECAST_SQL = f"""
SELECT run_id, origin_time, target_time, forecast_id, model, symbol, timeframe, horizon,
       last_input, y_pred, prob_up FROM {_LATEST}
"""

ALIGN_FORECAST_SQL = f"SELECT * FROM {_SCORED}"

_REG = """CAST(count(*) AS BIGINT) AS n, avg((y_true - y_pred) ^ 2) AS mse,
       sqrt(avg((y_true - y_pred) ^ 2)) AS rmse, avg(abs(y_true - y_pred)) AS mae,
       CASE WHEN var_pop(y_true) <> 0 THEN 1 - avg((y_true - y_pred) ^ 2) / var_pop(y_true) END AS r2"""

REGRESSION_METRICS_SQL = f"SELECT run_id, {_REG} FROM {_SCORED} GROUP BY run_id"

PERCENTAGE_ERRORS_SQL = f"""
SELECT run_id,
       100 * avg(CASE WHEN y_true <> 0 THEN abs(y_true - y_pred) / abs(y_true) END) AS mape,
       200 * avg(CASE WHEN abs(y_true) + abs(y_pred) <> 0
                      THEN abs(y_true - y_pred) / (abs(y_true) + abs(y_pred)) END) AS smape,
       CAST(count_if(y_true = 0) AS BIGINT) AS skipped
FROM {_SCORED} GROUP BY run_id
"""

_DIR = """
  CASE WHEN count_if(sign(y_true - last_input) <> 0) > 0 THEN
    (count_if(sign(y_true - last_input) = 1 AND sign(y_pred - last_input) = 1)
     + count_if(sign(y_true - last_input) = -1 AND sign(y_pred - last_input) = -1))
    / count_if(sign(y_true - last_input) <> 0) END AS directional_acc,
  CAST(count_if(sign(y_true - last_input) = 1 AND sign(y_pred - last_input) = 1) AS BIGINT) AS up_hits,
  CAST(count_if(sign(y_true - last_input) = -1 AND sign(y_pred - last_input) = -1) AS BIGINT) AS down_hits,
  CAST(count_if(sign(y_true - last_input) = 1 AND sign(y_pred - last_input) <> 1) AS BIGINT) AS up_misses,
  CAST(count_if(sign(y_true - last_input) = -1 AND sign(y_pred - last_input) <> -1) AS BIGINT) AS down_misses
"""

DIRECTION_METRICS_SQL = f"SELECT run_id, {_DIR} FROM {_SCORED} GROUP BY run_id"

DIFF_DIRECTION_SQL = f"""
WITH d AS (
  SELECT run_id, y_true - lag(y_true) OVER w AS dy, y_pred - lag(y_pred) OVER w AS dp
  FROM {_H1} WINDOW w AS (PARTITION BY run_id ORDER BY target_time)
)
SELECT run_id, CAST(count(dy) AS BIGINT) AS pairs,
       CASE WHEN count(*) >= 3 AND count(dy) > 0
            THEN count_if(dy IS NOT NULL AND sign(dy) = sign(dp)) / count(dy) END AS accuracy
FROM d GROUP BY run_id
"""

PREDICTION_DETAIL_SQL = f"""
SELECT run_id, origin_time, target_time, y_true, y_pred, last_input,
       CAST(sign(y_true - last_input) AS INTEGER) AS true_dir,
       CAST(sign(y_pred - last_input) AS INTEGER) AS pred_dir,
       CAST(sign(y_true - last_input) = sign(y_pred - last_input) AS INTEGER) AS hit
FROM {_SCORED}
"""

FORECAST_ERRORS_SQL = f"""
SELECT run_id, origin_time, target_time, y_true, y_pred, abs(y_true - y_pred) AS abs_error,
       CASE WHEN y_true <> 0 THEN 100 * abs(y_true - y_pred) / abs(y_true) END AS ape_pct
FROM {_SCORED}
"""

FORECAST_ACCURACY_BY_RUN_SQL = f"""
WITH reg AS ({REGRESSION_METRICS_SQL}), pct AS ({PERCENTAGE_ERRORS_SQL}),
dir AS ({DIRECTION_METRICS_SQL})
SELECT r.run_id, r.model, r.symbol, CAST(json_extract(r.params, '$.lags') AS INTEGER) AS lags,
       CAST(json_extract(r.params, '$.horizon') AS INTEGER) AS horizon,
       reg.n, reg.rmse, reg.mae, reg.r2, pct.mape, dir.directional_acc
FROM model_runs r LEFT JOIN reg USING (run_id) LEFT JOIN pct USING (run_id)
LEFT JOIN dir USING (run_id)
WHERE r.status = 'ok'
"""

FORECAST_ACCURACY_BY_HORIZON_SQL = f"""
SELECT model, horizon, CAST(count(*) AS BIGINT) AS n, sqrt(avg((y_true - y_pred) ^ 2)) AS rmse,
       avg(abs(y_true - y_pred)) AS mae,
       CASE WHEN count_if(sign(y_true - last_input) <> 0) > 0 THEN
         (count_if(sign(y_true - last_input) = 1 AND sign(y_pred - last_input) = 1)
          + count_if(sign(y_true - last_input) = -1 AND sign(y_pred - last_input) = -1))
         / count_if(sign(y_true - last_input) <> 0) END AS directional_acc
FROM {_SCORED} GROUP BY ALL
"""

MODEL_LEADERBOARD_SQL = f"""
SELECT symbol, timeframe, model, rmse, CAST(rk AS INTEGER) AS rank, rk = 1 AS best, rk <= 3 AS top3
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY rmse, model) AS rk
      FROM (SELECT symbol, timeframe, model, sqrt(avg((y_true - y_pred) ^ 2)) AS rmse
            FROM {_H1} GROUP BY ALL))
"""

_SIGNALS = f"""
(SELECT symbol, timeframe, model, origin_time, last_input AS last_close, y_pred AS next_pred,
        y_pred - last_input AS delta, abs(y_pred - last_input) AS abs_delta,
        CASE WHEN y_pred - last_input > 0 THEN 'up' WHEN y_pred - last_input < 0 THEN 'down'
             ELSE 'flat' END AS direction
 FROM (SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, model
                                    ORDER BY origin_time DESC, issued_at DESC, forecast_id DESC) AS q
       FROM {_LATEST} WHERE horizon = 1 AND y_pred IS NOT NULL) WHERE q = 1)
"""

SIGNAL_LABEL_SQL = f"SELECT * FROM {_SIGNALS}"

SIGNAL_RANKING_SQL = f"""
SELECT symbol, timeframe, model, CAST(rk AS INTEGER) AS rank, delta, abs_delta, direction
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY abs_delta DESC, model) AS rk
      FROM {_SIGNALS}) WHERE rk <= 5
"""

_TOP = f"""
(SELECT symbol, timeframe, model, directional_acc, CAST(rk AS INTEGER) AS rank
 FROM (SELECT *, row_number() OVER (PARTITION BY symbol, timeframe
                                    ORDER BY directional_acc DESC NULLS LAST, model) AS rk
       FROM (SELECT symbol, timeframe, model, {_DIR} FROM {_H1} GROUP BY ALL))
 WHERE rk <= 5)
"""

TOP_DIRECTION_MODELS_SQL = f"SELECT * FROM {_TOP}"

TRUSTED_SIGNALS_SQL = f"""
WITH err AS (SELECT symbol, timeframe, model, {_REG} FROM {_H1} GROUP BY ALL)
SELECT s.symbol, s.timeframe, s.model,
       CAST(row_number() OVER (PARTITION BY s.symbol, s.timeframe
            ORDER BY t.directional_acc DESC NULLS LAST, s.abs_delta DESC, s.model) AS INTEGER) AS rank,
       s.last_close, s.next_pred, s.delta, s.abs_delta, s.direction, t.directional_acc,
       e.rmse, e.mae, e.r2
FROM {_SIGNALS} s JOIN {_TOP} t USING (symbol, timeframe, model)
LEFT JOIN err e USING (symbol, timeframe, model)
"""

LAST_POINT_CHECK_SQL = f"""
SELECT symbol, timeframe, model, target_time, last_input, y_pred, y_true,
       y_true - last_input AS true_change, y_pred - last_input AS pred_change,
       CAST(sign(y_true - last_input) AS INTEGER) AS true_dir,
       CAST(sign(y_pred - last_input) AS INTEGER) AS pred_dir,
       CAST(sign(y_true - last_input) = sign(y_pred - last_input)
            AND sign(y_true - last_input) <> 0 AS INTEGER) AS hit
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, model
                                   ORDER BY target_time DESC, origin_time DESC, run_id DESC) AS q
      FROM {_H1}) WHERE q = 1
"""

_CLASSED = f"""
(SELECT *, CAST(y_true > last_input AS INTEGER) AS label FROM {_SCORED} WHERE prob_up IS NOT NULL)
"""

CLASSIFICATION_METRICS_SQL = f"""
SELECT run_id, tn, fp, fn, tp, (tp + tn) / (tp + tn + fp + fn) AS accuracy,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1
FROM (SELECT run_id,
             CAST(count_if(label = 0 AND prob_up < 0.5) AS BIGINT) AS tn,
             CAST(count_if(label = 0 AND prob_up >= 0.5) AS BIGINT) AS fp,
             CAST(count_if(label = 1 AND prob_up < 0.5) AS BIGINT) AS fn,
             CAST(count_if(label = 1 AND prob_up >= 0.5) AS BIGINT) AS tp
      FROM {_CLASSED} GROUP BY run_id)
"""

ROC_AUC_SQL = f"""
WITH c AS (SELECT * FROM {_CLASSED})
SELECT run_id, CASE WHEN count_if(label = 1) > 0 AND count_if(label = 0) > 0 THEN
  (SELECT sum(CASE WHEN p.prob_up > q.prob_up THEN 1.0 WHEN p.prob_up = q.prob_up THEN 0.5 ELSE 0 END)
   FROM c p JOIN c q ON p.run_id = q.run_id WHERE p.run_id = o.run_id AND p.label = 1 AND q.label = 0)
  / (count_if(label = 1) * count_if(label = 0)) END AS auc
FROM c o GROUP BY run_id
"""

LOG_LOSS_SQL = f"""
SELECT run_id, avg(-(label * ln(greatest(least(prob_up, 1 - 1e-7), 1e-7))
                     + (1 - label) * ln(1 - greatest(least(prob_up, 1 - 1e-7), 1e-7)))) AS log_loss
FROM {_CLASSED} GROUP BY run_id
"""

THRESHOLD_SCORES_SQL = """
SELECT forecast_id, ln(prob_up / (1 - prob_up)) AS logit, CAST(prob_up >= 0.5 AS INTEGER) AS pred_class
FROM forecast_log WHERE prob_up > 0 AND prob_up < 1
"""
