"""Tables for people: one row per series for a dashboard, and what trading
each model's signals would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.numeric import sign
from candlewick.functions.text import stripped
from candlewick.operators.series import SERIES, TIME_BLOCK_SECONDS
from candlewick.plans import forecasts
from candlewick.plans.store import HIGH_WATER_MARK_SQL
from candlewick.session import scratch_path
from candlewick.sources import store
from candlewick.sources.tables import read_table


def latest_prices(candles: DataFrame) -> DataFrame:
    """Time and value of each series' newest close, and its change from the
    close before it (null if there is none)."""
    newest = Window.partitionBy(*SERIES).orderBy(F.col("time").desc())
    # The row-number filter is planned as a group limit before the shuffle.
    two = (candles.where(F.col("close").isNotNull()).select(*SERIES, "time", "close")
           .withColumn("_r", F.row_number().over(newest)).where("_r <= 2"))
    last = F.max(F.when(F.col("_r") == 1, F.col("close")))
    return two.groupBy(*SERIES).agg(
        F.max("time").alias("last_time"), last.alias("last_close"),
        (last - F.max(F.when(F.col("_r") == 2, F.col("close")))).alias("change"))


def dashboard_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per stored series: instrument name, latest price and change,
    missing bars, best model by error and most trusted signal. Published as
    the snapshot ``dashboard``, replacing the earlier one for its readers."""
    candles = read_table(spark, data_dir, "candles")
    names = (read_table(spark, data_dir, "instruments")
             .select("symbol", stripped(F.col("name")).alias("name")))
    best = forecasts.model_leaderboard(spark, data_dir).where("best").select(
        *SERIES, F.col("model").alias("best_model"), F.col("rmse").alias("best_rmse"))
    signal = forecasts.trusted_signals(spark, data_dir).where("rank = 1").select(
        *SERIES, F.col("model").alias("signal_model"), "next_pred", "direction", "directional_acc")
    table = (store.high_water_mark(candles).select(*SERIES, "placeholders")
             .join(names, "symbol", "left").join(latest_prices(candles), SERIES, "left")
             .join(best, SERIES, "left").join(signal, SERIES, "left")
             .select(*SERIES, "name", "last_time", "last_close", "change", "placeholders",
                     "best_model", "best_rmse", "signal_model", "next_pred", "direction",
                     "directional_acc"))
    root = out_dir or scratch_path(spark, "dashboard")
    store.publish_snapshot(table, root, "dashboard")
    return store.read_snapshot(spark, root, "dashboard")


def signal_returns(scored: DataFrame, block_seconds: int = TIME_BLOCK_SECONDS) -> DataFrame:
    """What each run earns by holding one unit for one bar in the direction
    of each of its forecasts, without costs: number of trades, share of them
    that gain, profit, its worst fall below an earlier high (which starts at
    0), and the profit of holding throughout.

    The running profit is followed inside blocks of time; the blocks' sums,
    highs and lows then give it for the whole run."""
    move = F.col("y_true") - F.col("last_input")
    side = sign(F.col("y_pred") - F.col("last_input"))
    trades = scored.select("run_id", "target_time", "origin_time", move.alias("move"),
                           side.alias("side"), (side * move).alias("gain"),
                           F.floor(F.unix_seconds("target_time") / block_seconds).alias("block"))
    inside = Window.partitionBy("run_id", "block").orderBy("target_time", "origin_time")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    blocks = (trades.withColumn("run_up", F.sum("gain").over(so_far))
              .withColumn("high", F.greatest(F.lit(0.0), F.max("run_up").over(so_far)))
              .groupBy("run_id", "block").agg(
                  F.count_if(F.col("side") != 0).alias("trades"), F.count_if(F.col("gain") > 0).alias("wins"),
                  F.sum("gain").alias("gain"), F.sum("move").alias("move"), F.max("high").alias("high"),
                  F.min("run_up").alias("low"), F.max(F.col("high") - F.col("run_up")).alias("fall")))
    earlier = (Window.partitionBy("run_id").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("start", F.coalesce(F.sum("gain").over(earlier), F.lit(0.0)))
    blocks = blocks.withColumn("past_high", F.greatest(
        F.lit(0.0), F.max(F.col("start") + F.col("high")).over(earlier)))
    fall = F.greatest("fall", F.col("past_high") - F.col("start") - F.col("low"))
    return blocks.withColumn("fall", fall).groupBy("run_id").agg(
        F.sum("trades").alias("trades"),
        F.when(F.sum("trades") > 0, F.sum("wins") / F.sum("trades")).alias("win_rate"),
        F.round(F.sum("gain"), 6).alias("profit"), F.round(F.max("fall"), 6).alias("worst_fall"),
        F.round(F.sum("move"), 6).alias("hold_profit"))


def signal_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit of trading each run's next-bar signals, with its worst fall,
    beside simply holding."""
    return signal_returns(forecasts.align_forecast(spark, data_dir).where("horizon = 1"))


# SQL (DuckDB, tables as views under their names) stating the same results.

DASHBOARD_SQL = f"""
WITH closes AS (
  SELECT symbol, timeframe, time, close, close - lag(close) OVER s AS change,
         row_number() OVER (PARTITION BY symbol, timeframe ORDER BY time DESC) AS r
  FROM candles WHERE close IS NOT NULL WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY time)
)
SELECT h.symbol, h.timeframe, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name,
       c.time AS last_time, c.close AS last_close, c.change, h.placeholders,
       b.model AS best_model, b.rmse AS best_rmse, t.model AS signal_model, t.next_pred,
       t.direction, t.directional_acc
FROM ({HIGH_WATER_MARK_SQL}) h LEFT JOIN instruments i USING (symbol)
LEFT JOIN closes c ON c.symbol = h.symbol AND c.timeframe = h.timeframe AND c.r = 1
LEFT JOIN ({forecasts.MODEL_LEADERBOARD_SQL}) b
       ON b.symbol = h.symbol AND b.timeframe = h.timeframe AND b.rank = 1
LEFT JOIN ({forecasts.TRUSTED_SIGNALS_SQL}) t
       ON t.symbol = h.symbol AND t.timeframe = h.timeframe AND t.rank = 1
"""

SIGNAL_PROFIT_SQL = f"""
WITH t AS (
  SELECT run_id, target_time, origin_time, y_true - last_input AS move,
         sign(y_pred - last_input) AS side, side * move AS gain
  FROM ({forecasts.ALIGN_FORECAST_SQL}) WHERE horizon = 1
), p AS (
  SELECT *, sum(gain) OVER w AS run_up FROM t
  WINDOW w AS (PARTITION BY run_id ORDER BY target_time, origin_time ROWS UNBOUNDED PRECEDING)
), q AS (
  SELECT *, greatest(0, max(run_up) OVER w) - run_up AS fall FROM p
  WINDOW w AS (PARTITION BY run_id ORDER BY target_time, origin_time ROWS UNBOUNDED PRECEDING)
)
SELECT run_id, CAST(count_if(side <> 0) AS BIGINT) AS trades,
       CASE WHEN count_if(side <> 0) > 0 THEN count_if(gain > 0) / count_if(side <> 0) END AS win_rate,
       round(sum(gain), 6) AS profit, round(max(fall), 6) AS worst_fall, round(sum(move), 6) AS hold_profit
FROM q GROUP BY run_id
"""
