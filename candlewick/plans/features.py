"""Jobs that cut stored candles into features, labels, splits and scaled
values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import features, scaling
from candlewick.operators.series import SERIES, floor_ratio
from candlewick.session import scratch_path
from candlewick.sources.tables import read_table

LAGS = 8


def _candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candles")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday and month of every candle."""
    return features.calendar_features(_candles(spark, data_dir))


def lag_windows(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """The previous ``lags`` closes of each series row with the close as target."""
    return features.lag_windows(_candles(spark, data_dir), lags)


def horizon_windows(spark: SparkSession, data_dir: str, window: int = 10,
                    horizon: int = 24) -> DataFrame:
    """Flattened OHLCV windows with the close ``horizon`` rows later as target."""
    return features.horizon_windows(_candles(spark, data_dir), window, horizon)


def sequence_windows(spark: SparkSession, data_dir: str, seq_len: int = 48) -> DataFrame:
    """Steps-by-features sequences cut inside each chronological split."""
    return features.sequence_windows(_candles(spark, data_dir), seq_len)


def covariate_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged closes and volumes with the calendar of the next 12 rows."""
    return features.covariate_lags(_candles(spark, data_dir))


def direction_label(spark: SparkSession, data_dir: str, shift: int = 1) -> DataFrame:
    """Next-close rise labels per series row."""
    return features.direction_label(_candles(spark, data_dir), shift).select(
        *SERIES, "time", "label")


def time_split(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    """The three chronological train/test boundary rules per series row."""
    return features.time_split(_candles(spark, data_dir), ratio)


def lookback_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon windows split by where their target falls."""
    return features.lookback_split(_candles(spark, data_dir))


def latest_window(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """The newest full lag window per series."""
    return features.latest_window(_candles(spark, data_dir), lags)


def drift_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Drift baseline forecasts from every origin."""
    return features.drift_forecast(_candles(spark, data_dir), horizon)


def minmax_scale(spark: SparkSession, data_dir: str, fit_on: str = "train",
                 stats_path: str | None = None) -> DataFrame:
    """OHLCV scaled to each series' training range; the per-series minimum
    and maximum of each column (the scaler state) are written to
    ``stats_path``, by default a new folder under the checkpoint root."""
    scaled, stats = scaling.minmax_scale(_candles(spark, data_dir), fit_on)
    path = stats_path or scratch_path(spark, "minmax_stats")
    scaling.long_stats(stats, scaling.OHLCV).write.mode("overwrite").parquet(path)
    return scaled


def inverse_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled closes mapped back to prices with the training range."""
    scaled, stats = scaling.minmax_scale(_candles(spark, data_dir), "train")
    return scaling.inverse_scale(scaled, stats, "close")


def standardize(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Lag features as z-scores with training-sample statistics."""
    samples = features.split_samples(features.lag_samples(_candles(spark, data_dir), lags))
    return scaling.standardize(samples, lags).select(*SERIES, "time", "z")


def class_weight(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    """Positive-class weight from the training rows' rise labels."""
    return features.class_weights(features.direction_label(_candles(spark, data_dir), 1), ratio)


# SQL (DuckDB, tables as views under their names) stating the same
# results, used by the tests.

_ROWS = """
(SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY time) AS rn,
        count(*) OVER (PARTITION BY symbol, timeframe) AS n
 FROM candles WHERE close IS NOT NULL)
"""
_W = "OVER (PARTITION BY symbol, timeframe ORDER BY time"

CALENDAR_FEATURES_SQL = """
SELECT symbol, timeframe, time, CAST(hour(time) AS INTEGER) AS hour,
       CAST(isodow(time) - 1 AS INTEGER) AS dow, CAST(month(time) AS INTEGER) AS month
FROM candles
"""

LAG_WINDOWS_SQL = f"""
SELECT symbol, timeframe, time, features, y, features[8] AS last_input FROM (
  SELECT symbol, timeframe, time, rn, close AS y,
         list(close) {_W} ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS features
  FROM {_ROWS}) WHERE rn > 8
"""

HORIZON_WINDOWS_SQL = f"""
SELECT symbol, timeframe, time, flatten(w) AS features, y, close AS last_input,
       CAST(rn + 24 AS BIGINT) AS target_rn FROM (
  SELECT *, list([open, high, low, close, CAST(volume AS DOUBLE)])
              {_W} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS w,
         lead(close, 24) {_W}) AS y
  FROM {_ROWS}) WHERE rn >= 10 AND rn + 24 <= n
"""

LOOKBACK_SPLIT_SQL = f"""
SELECT symbol, timeframe, time, CAST(rn + 24 AS BIGINT) AS target_rn,
       rn + 24 <= floor(0.8::DOUBLE * n) AS train
FROM {_ROWS} WHERE rn >= 10 AND rn + 24 <= n
"""

SEQUENCE_WINDOWS_SQL = f"""
SELECT symbol, timeframe, CASE WHEN rn <= s THEN 'train' ELSE 'test' END AS split, time, x, label
FROM (
  SELECT *, floor(0.8::DOUBLE * n) AS s,
         list([open, high, low, close, CAST(volume AS DOUBLE)])
           {_W} ROWS BETWEEN 47 PRECEDING AND CURRENT ROW) AS x,
         CAST(lead(close) {_W}) > close AS INTEGER) AS label
  FROM {_ROWS})
WHERE (rn >= 48 AND rn <= s - 1) OR (rn >= s + 48 AND rn <= n - 1)
"""

COVARIATE_LAGS_SQL = f"""
SELECT symbol, timeframe, time, close_lags, volume_lags, flatten(fut) AS future, close AS y FROM (
  SELECT *, list(close) {_W} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS close_lags,
         list(CAST(volume AS DOUBLE)) {_W} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS volume_lags,
         list([CAST(hour(time) AS INTEGER), CAST(isodow(time) - 1 AS INTEGER),
               CAST(month(time) AS INTEGER)]) {_W} ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING) AS fut
  FROM {_ROWS}) WHERE rn > 24 AND rn + 11 <= n
"""

DIRECTION_LABEL_SQL = f"""
SELECT symbol, timeframe, time, CAST(lead(close) {_W}) > close AS INTEGER) AS label FROM {_ROWS}
"""

TIME_SPLIT_SQL = f"""
SELECT symbol, timeframe, time, rn, rn <= floor(0.8::DOUBLE * n) AS train_rows,
       rn <= floor(0.8::DOUBLE * (n - 1)) + 1 AS train_after,
       rn <= floor(0.8::DOUBLE * (n - 1)) AS train_before
FROM {_ROWS}
"""

LATEST_WINDOW_SQL = f"""
SELECT symbol, timeframe, max(time) AS time, list(close ORDER BY time) AS features,
       arg_max(close, time) AS last_close
FROM {_ROWS} WHERE rn > n - 8 AND n >= 8 GROUP BY ALL
"""

DRIFT_FORECAST_SQL = f"""
WITH r AS (SELECT * FROM {_ROWS}),
f AS (SELECT symbol, timeframe, close AS y1 FROM r WHERE rn = 1)
SELECT a.symbol, a.timeframe, a.time AS origin_time, CAST(b.rn - a.rn AS INTEGER) AS h,
       b.time AS target_time,
       a.close + (b.rn - a.rn) * (a.close - f.y1) / (a.rn - 1) AS y_pred, b.close AS y_true
FROM r a JOIN f USING (symbol, timeframe)
JOIN r b ON b.symbol = a.symbol AND b.timeframe = a.timeframe AND b.rn > a.rn AND b.rn <= a.rn + 12
WHERE a.rn >= 2
"""

_MINMAX = f"""
(SELECT symbol, timeframe,
        min(open) AS omin, max(open) AS omax, min(high) AS hmin, max(high) AS hmax,
        min(low) AS lmin, max(low) AS lmax, min(close) AS cmin, max(close) AS cmax,
        min(CAST(volume AS DOUBLE)) AS vmin, max(CAST(volume AS DOUBLE)) AS vmax
 FROM {_ROWS} WHERE rn <= floor(0.8::DOUBLE * n) GROUP BY ALL)
"""


def _scaled(col: str, lo: str, hi: str) -> str:
    return f"(CAST({col} AS DOUBLE) - {lo}) / CASE WHEN {hi} - {lo} = 0 THEN 1 ELSE {hi} - {lo} END"


MINMAX_SCALE_SQL = f"""
SELECT r.symbol, r.timeframe, r.time, {_scaled('open', 'omin', 'omax')} AS open_s,
       {_scaled('high', 'hmin', 'hmax')} AS high_s, {_scaled('low', 'lmin', 'lmax')} AS low_s,
       {_scaled('close', 'cmin', 'cmax')} AS close_s, {_scaled('volume', 'vmin', 'vmax')} AS volume_s
FROM {_ROWS} r JOIN {_MINMAX} s USING (symbol, timeframe)
"""

INVERSE_SCALE_SQL = f"""
SELECT symbol, timeframe, time,
       ({_scaled('close', 'cmin', 'cmax')}) * CASE WHEN cmax - cmin = 0 THEN 1 ELSE cmax - cmin END
         + cmin AS close_back
FROM {_ROWS} r JOIN {_MINMAX} s USING (symbol, timeframe)
"""

_SAMPLES = f"""
(SELECT symbol, timeframe, time, features, y, features[8] AS last_input,
        rn - 8 AS k, n - 8 AS m, rn - 8 <= floor(0.8::DOUBLE * (n - 8)) AS train FROM (
  SELECT *, list(close) {_W} ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS features, close AS y
  FROM {_ROWS}) WHERE rn > 8)
"""

STANDARDIZE_SQL = f"""
WITH s AS (SELECT * FROM {_SAMPLES}),
st AS (
  SELECT symbol, timeframe, i, avg(features[i]) AS mu, stddev_pop(features[i]) AS sd
  FROM s, range(1, 9) t(i) WHERE train GROUP BY ALL
)
SELECT s.symbol, s.timeframe, s.time,
       list((s.features[st.i] - st.mu) / CASE WHEN st.sd = 0 THEN 1 ELSE st.sd END ORDER BY st.i) AS z
FROM s JOIN st USING (symbol, timeframe) GROUP BY ALL
"""

CLASS_WEIGHT_SQL = f"""
WITH l AS (
  SELECT symbol, timeframe, rn, n, CAST(lead(close) {_W}) > close AS INTEGER) AS label FROM {_ROWS}
)
SELECT symbol, timeframe, CAST(count_if(train AND label = 1) AS BIGINT) AS pos,
       CAST(count_if(train AND label = 0) AS BIGINT) AS neg,
       greatest(1.0, count_if(train AND label = 0) / (count_if(train AND label = 1) + 1e-6)) AS weight
FROM (SELECT *, rn <= floor(0.8::DOUBLE * n) AS train FROM l) GROUP BY ALL
"""
