"""Supervised samples and features cut from ordered series.

Series rows are candles with a non-null close, numbered ``rn`` by time
within (symbol, timeframe), with ``n`` rows in the series. Lags count rows,
not hours, so a window may span a gap. All windows run over the blocks of
``spread_blocks``, so a long series is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.series import (SERIES, block_window, floor_ratio, native_rows,
                                         series_rows, spread_blocks)

OHLCV = ["open", "high", "low", "close", "volume"]


def calendar_columns(time_col: str = "time") -> list[Column]:
    """Hour 0-23, weekday 0 (Monday) to 6 and month 1-12, in UTC."""
    t = F.col(time_col)
    return [F.hour(t).alias("hour"), F.weekday(t).alias("dow"), F.month(t).alias("month")]


def calendar_features(candles: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    return candles.select(*keys, "time", *calendar_columns())


def _windowed(candles: DataFrame, cols: Sequence[str], before: int, after: int,
              keys: Sequence[str] = SERIES) -> DataFrame:
    rows = series_rows(candles, cols, keys)
    return spread_blocks(rows, before=before, after=after)


def lag_samples(candles: DataFrame, lags: int = 8, keys: Sequence[str] = SERIES) -> DataFrame:
    """Samples with ``features`` (closes of rows rn-L..rn-1, oldest first),
    ``y`` (close at rn) and ``last_input``, plus ``rn``, ``n``, the sample
    index ``k`` (1-based) and the sample count ``m``."""
    w = block_window(keys)
    d = _windowed(candles, ["close"], before=lags, after=0, keys=keys)
    d = d.withColumn("features", F.array(*[F.lag("close", k).over(w) for k in range(lags, 0, -1)]))
    out = native_rows(d.where(F.col("rn") > lags))
    return out.select(*keys, "time", "features", F.col("close").alias("y"),
                      F.element_at("features", -1).alias("last_input"), "rn", "n",
                      (F.col("rn") - lags).alias("k"), (F.col("n") - lags).alias("m"))


def split_samples(samples: DataFrame, ratio: float = 0.8) -> DataFrame:
    """Add ``train``: the first floor(ratio * m) samples of each series."""
    return samples.withColumn("train", F.col("k") <= floor_ratio(F.col("m"), ratio))


def lag_windows(candles: DataFrame, lags: int = 8, keys: Sequence[str] = SERIES) -> DataFrame:
    return lag_samples(candles, lags, keys).select(*keys, "time", "features", "y", "last_input")


def flat_windows(rows: DataFrame, cols: Sequence[str], window: int, horizon: int,
                 target_col: str = "close", keys: Sequence[str] = SERIES) -> DataFrame:
    """Windows of ``window`` numbered rows (``rn``, ``n``) flattened step by
    step, with ``target_col`` ``horizon`` rows after the window's last row as
    ``y``. Keyed by the window's last row; adds ``target_rn``."""
    w = block_window(keys)
    d = spread_blocks(rows, before=window - 1, after=horizon)
    step = F.array(*[F.col(c).cast("double") for c in cols])
    d = (d.withColumn("features", F.flatten(F.collect_list(step).over(
            w.rowsBetween(-(window - 1), 0))))
         .withColumn("y", F.lead(target_col, horizon).over(w)))
    keep = (F.col("rn") >= window) & (F.col("rn") + horizon <= F.col("n"))
    return native_rows(d.where(keep)).withColumn(
        "target_rn", (F.col("rn") + horizon).cast("bigint"))


def horizon_samples(candles: DataFrame, window: int = 10, horizon: int = 24,
                    cols: Sequence[str] = OHLCV, keys: Sequence[str] = SERIES) -> DataFrame:
    """Windows of ``window`` rows flattened step by step, with the close
    ``horizon`` rows after the window's last row as target. Keyed by the
    window's last row; adds ``target_rn`` and ``n``."""
    rows = series_rows(candles, cols, keys)
    out = flat_windows(rows, cols, window, horizon, "close", keys)
    return out.select(*keys, "time", "features", "y", F.col("close").alias("last_input"),
                      "target_rn", "n")


def horizon_windows(candles: DataFrame, window: int = 10, horizon: int = 24,
                    keys: Sequence[str] = SERIES) -> DataFrame:
    return horizon_samples(candles, window, horizon, OHLCV, keys).drop("n")


def lookback_split(candles: DataFrame, window: int = 10, horizon: int = 24, ratio: float = 0.8,
                   keys: Sequence[str] = SERIES) -> DataFrame:
    """Horizon windows split by where their target falls."""
    s = horizon_samples(candles, window, horizon, OHLCV, keys)
    return s.select(*keys, "time", "target_rn",
                    (F.col("target_rn") <= floor_ratio(F.col("n"), ratio)).alias("train"))


def class_weights(labels: DataFrame, ratio: float = 0.8, keys: Sequence[str] = SERIES) -> DataFrame:
    """How much more a rise should count than a fall in each series, from the labels of its
    training rows: falls per rise, 1 at least."""
    train = F.col("rn") <= floor_ratio(F.col("n"), ratio)
    counts = labels.groupBy(*keys).agg(F.count_if(train & (F.col("label") == 1)).alias("pos"),
                                       F.count_if(train & (F.col("label") == 0)).alias("neg"))
    return counts.select(*keys, "pos", "neg",
                         F.greatest(F.lit(1.0), F.col("neg") / (F.col("pos") + F.lit(1e-6))).alias("weight"))


def sequence_samples(rows: DataFrame, cols: Sequence[str], seq_len: int = 48,
                     ratio: float = 0.8, label_col: str | None = None,
                     keys: Sequence[str] = SERIES) -> DataFrame:
    """Sequences of ``seq_len`` rows cut inside each chronological split of
    numbered rows (``rn``, ``n``). In a split of m rows windows start at its
    rows 1..m-seq_len. ``x`` holds one array of ``cols`` per step, oldest
    first; ``label`` is the next-row rise label of the last row unless
    ``label_col`` names a column to take instead."""
    w = block_window(keys)
    d = spread_blocks(rows, before=seq_len - 1, after=1)
    s = floor_ratio(F.col("n"), ratio)
    step = F.array(*[F.col(c).cast("double") for c in cols])
    nxt = F.lead("close", 1).over(w)
    label = (F.col(label_col) if label_col
             else F.when(nxt.isNotNull(), (nxt > F.col("close")).cast("int")))
    d = (d.withColumn("x", F.collect_list(step).over(w.rowsBetween(-(seq_len - 1), 0)))
         .withColumn("label", label))
    in_train = (F.col("rn") >= seq_len) & (F.col("rn") <= s - 1)
    in_test = (F.col("rn") >= s + seq_len) & (F.col("rn") <= F.col("n") - 1)
    out = native_rows(d.where(in_train | in_test))
    return out.withColumn("split", F.when(F.col("rn") <= s, "train").otherwise("test"))


def sequence_windows(candles: DataFrame, seq_len: int = 48, ratio: float = 0.8,
                     keys: Sequence[str] = SERIES) -> DataFrame:
    rows = series_rows(candles, OHLCV, keys)
    return sequence_samples(rows, OHLCV, seq_len, ratio, None, keys).select(
        *keys, "split", "time", "x", "label")


def covariate_lags(candles: DataFrame, target_lags: int = 24, past_lags: int = 24,
                   future_steps: int = 12, past_col: str = "volume",
                   keys: Sequence[str] = SERIES, positions: bool = False) -> DataFrame:
    """Per target row: lagged closes, lagged past covariate and the calendar
    of the target row and the next ``future_steps - 1`` rows."""
    w = block_window(keys)
    back = max(target_lags, past_lags)
    d = _windowed(candles, [past_col], before=back, after=future_steps - 1, keys=keys)
    d = d.select("*", *calendar_columns())
    cal = F.array(F.col("hour"), F.col("dow"), F.col("month"))
    # Values are collected as one-element arrays so that nulls keep their place.
    d = (d.withColumn("close_lags", F.flatten(F.collect_list(F.array(F.col("close").cast("double")))
                      .over(w.rowsBetween(-target_lags, -1))))
         .withColumn("volume_lags", F.flatten(F.collect_list(F.array(F.col(past_col).cast("double")))
                     .over(w.rowsBetween(-past_lags, -1))))
         .withColumn("future", F.flatten(F.collect_list(cal).over(w.rowsBetween(0, future_steps - 1)))))
    keep = (F.col("rn") > back) & (F.col("rn") + (future_steps - 1) <= F.col("n"))
    extra = ["rn", "n"] if positions else []
    return native_rows(d.where(keep)).select(
        *keys, "time", "close_lags", "volume_lags", "future", F.col("close").alias("y"), *extra)


def direction_label(candles: DataFrame, shift: int = 1, keys: Sequence[str] = SERIES,
                    cols: Sequence[str] = ()) -> DataFrame:
    """1 if the close ``shift`` rows later is strictly higher, else 0; null
    for the last ``shift`` rows. Keeps ``rn``, ``n`` and ``cols``."""
    w = block_window(keys)
    d = _windowed(candles, list(cols), before=0, after=shift, keys=keys)
    ahead = F.lead("close", shift).over(w)
    d = d.withColumn("label", F.when(ahead.isNotNull(), (ahead > F.col("close")).cast("int")))
    return native_rows(d)


def time_split(candles: DataFrame, ratio: float = 0.8, keys: Sequence[str] = SERIES) -> DataFrame:
    """The three chronological split rules: first floor(r n) rows; first
    floor(r (n-1)) + 1 rows; first floor(r (n-1)) rows."""
    rows = series_rows(candles, [], keys)
    n = F.col("n")
    return rows.select(
        *keys, "time", "rn",
        (F.col("rn") <= floor_ratio(n, ratio)).alias("train_rows"),
        (F.col("rn") <= floor_ratio(n - 1, ratio) + 1).alias("train_after"),
        (F.col("rn") <= floor_ratio(n - 1, ratio)).alias("train_before"))


def latest_window(candles: DataFrame, lags: int = 8, keys: Sequence[str] = SERIES) -> DataFrame:
    """Closes of each series' last ``lags`` rows, oldest first, with the
    newest close and time; series with fewer rows give no row."""
    keys = list(keys)
    rows = series_rows(candles, [], keys)
    tail = rows.where((F.col("rn") > F.col("n") - lags) & (F.col("n") >= lags))
    g = tail.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("rn", "close", "time"))).alias("_w"))
    return g.select(*keys, F.element_at("_w", -1)["time"].alias("time"),
                    F.transform("_w", lambda s: s["close"]).alias("features"),
                    F.element_at("_w", -1)["close"].alias("last_close"))


def drift_forecast(candles: DataFrame, horizon: int = 12, keys: Sequence[str] = SERIES) -> DataFrame:
    """Drift baseline from each origin T >= 2: y_T + h (y_T - y_1) / (T - 1)
    for h = 1..horizon with T + h <= n."""
    keys = list(keys)
    rows = series_rows(candles, [], keys)
    first = rows.groupBy(*keys).agg(F.min_by("close", "rn").alias("y1"))
    w = block_window(keys)
    d = spread_blocks(rows, before=0, after=horizon)
    d = d.withColumn("_ahead", F.collect_list(F.struct("close", "time"))
                     .over(w.rowsBetween(1, horizon)))
    d = native_rows(d.where(F.col("rn") >= 2)).join(first, keys)
    ex = d.select(*keys, "time", "rn", "close", "y1",
                  F.posexplode("_ahead").alias("_i", "_a"))
    h = (F.col("_i") + 1)
    return ex.select(
        *keys, F.col("time").alias("origin_time"), h.cast("int").alias("h"),
        F.col("_a.time").alias("target_time"),
        (F.col("close") + h * (F.col("close") - F.col("y1")) / (F.col("rn") - 1)).alias("y_pred"),
        F.col("_a.close").alias("y_true"))
