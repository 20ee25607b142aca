"""Jobs over raw ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import bars
from candlewick.session import scratch_path
from candlewick.sources.tables import read_table


def bars_from_ticks(spark: SparkSession, data_dir: str, step="1 h") -> DataFrame:
    """OHLC bars per symbol and step, each delivered tick counted once."""
    return bars.bars_from_ticks(read_table(spark, data_dir, "ticks"), step)


def tick_quality(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Flag repeated, crossed, unquoted and off-price ticks and write them to
    a quarantine table; returns the quarantined rows."""
    path = quarantine_path or scratch_path(spark, "tick_quarantine")
    flagged = bars.tick_quality(read_table(spark, data_dir, "ticks"))
    flagged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# SQL (DuckDB, tables as views under their names) stating the same
# results, used by the tests.

BARS_FROM_TICKS_SQL = """
WITH t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tick_id
                                              ORDER BY received_at, ts, bid, ask, last, volume) AS r
                 FROM ticks) WHERE r = 1
), b AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, ts) AS time,
         last IS NOT NULL AND volume > 0 AS trade FROM t
)
SELECT symbol, time,
       arg_min(last, (ts, tick_id)) FILTER (WHERE trade) AS open,
       max(last) FILTER (WHERE trade) AS high, min(last) FILTER (WHERE trade) AS low,
       arg_max(last, (ts, tick_id)) FILTER (WHERE trade) AS close,
       CAST(count_if(trade) AS BIGINT) AS tick_volume,
       CAST(sum(volume) FILTER (WHERE trade) AS BIGINT) AS real_volume,
       min(ask - bid) FILTER (WHERE bid IS NOT NULL AND ask IS NOT NULL AND ask >= bid) AS spread
FROM b GROUP BY ALL HAVING count_if(trade) > 0
"""

TICK_QUALITY_SQL = """
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY received_at, ts, last) AS copy,
         time_bucket(INTERVAL 1 MINUTE, ts) AS minute FROM ticks
), ref AS (
  SELECT * FROM d WHERE copy = 1 AND last IS NOT NULL AND volume > 0
), med AS (
  SELECT d.tick_id, d.received_at, d.copy,
         median(r.last) FILTER (WHERE NOT (d.copy = 1 AND r.tick_id = d.tick_id)) AS m
  FROM d JOIN ref r ON r.symbol = d.symbol AND r.minute = d.minute
  WHERE d.last IS NOT NULL GROUP BY ALL
), flags AS (
  SELECT d.tick_id, d.received_at, d.symbol, list_sort(list_filter([
      CASE WHEN d.bid > d.ask THEN 'crossed' END,
      CASE WHEN d.bid IS NULL OR d.ask IS NULL THEN 'no_quote' END,
      CASE WHEN d.last IS NOT NULL AND m.m IS NOT NULL AND (d.last > 2 * m.m OR d.last < m.m / 2)
           THEN 'off_price' END,
      CASE WHEN d.copy > 1 THEN 'repeat' END], lambda x: x IS NOT NULL)) AS reasons
  FROM d LEFT JOIN med m ON m.tick_id = d.tick_id AND m.received_at = d.received_at AND m.copy = d.copy
)
SELECT * FROM flags WHERE len(reasons) > 0
"""


def bars_vs_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the candle store against the ticks: hourly bars built from
    ticks side by side with the stored H1 candles of the same symbol and
    hour, within each stored series' time range. ``status`` is ``match``
    when all four prices agree to half a tick, ``differs`` otherwise,
    ``no_candle`` when the store has no real bar for an hour that traded,
    and ``no_bar`` when a stored bar has no trades behind it."""
    from pyspark.sql import functions as F

    built = bars.bars_from_ticks(read_table(spark, data_dir, "ticks"), "1 h")
    stored = read_table(spark, data_dir, "candles").where(F.col("timeframe") == "H1")
    ranges = stored.groupBy("symbol").agg(F.min("time").alias("_t0"), F.max("time").alias("_t1"))
    built = (built.join(ranges, "symbol")
             .where((F.col("time") >= F.col("_t0")) & (F.col("time") <= F.col("_t1")))
             .drop("_t0", "_t1"))
    real = stored.where(~F.col("placeholder") & F.col("close").isNotNull())
    b = built.select("symbol", "time", *[F.col(c).alias(f"b_{c}") for c in
                                          ("open", "high", "low", "close", "tick_volume")])
    c = real.select("symbol", "time", *[F.col(x).alias(f"c_{x}") for x in
                                         ("open", "high", "low", "close", "volume")])
    tick = read_table(spark, data_dir, "instruments").select("symbol", "tick_size")
    j = b.join(c, ["symbol", "time"], "full").join(tick, "symbol", "left")
    half = F.coalesce(F.col("tick_size"), F.lit(0.0)) / 2
    agree = None
    for p in ("open", "high", "low", "close"):
        ok = F.abs(F.col(f"b_{p}") - F.col(f"c_{p}")) <= half
        agree = ok if agree is None else agree & ok
    status = (F.when(F.col("c_close").isNull(), "no_candle")
              .when(F.col("b_close").isNull(), "no_bar")
              .when(agree, "match").otherwise("differs"))
    return j.select("symbol", "time", F.col("b_close").alias("bar_close"),
                    F.col("c_close").alias("candle_close"),
                    (F.col("b_close") - F.col("c_close")).alias("close_diff"),
                    F.col("b_tick_volume").alias("bar_volume"),
                    F.col("c_volume").alias("candle_volume"), status.alias("status"))


BARS_VS_CANDLES_SQL = f"""
WITH built AS ({BARS_FROM_TICKS_SQL}),
stored AS (SELECT * FROM candles WHERE timeframe = 'H1'),
ranges AS (SELECT symbol, min(time) AS t0, max(time) AS t1 FROM stored GROUP BY 1),
b AS (SELECT b.* FROM built b JOIN ranges r USING (symbol) WHERE b.time BETWEEN r.t0 AND r.t1),
c AS (SELECT * FROM stored WHERE NOT placeholder AND close IS NOT NULL),
j AS (
  SELECT coalesce(b.symbol, c.symbol) AS symbol, coalesce(b.time, c.time) AS time,
         b.open AS bo, b.high AS bh, b.low AS bl, b.close AS bc, b.tick_volume AS bv,
         c.open AS co, c.high AS ch, c.low AS cl, c.close AS cc, c.volume AS cv
  FROM b FULL JOIN c ON b.symbol = c.symbol AND b.time = c.time
)
SELECT j.symbol, j.time, bc AS bar_close, cc AS candle_close, bc - cc AS close_diff,
       bv AS bar_volume, cv AS candle_volume,
       CASE WHEN cc IS NULL THEN 'no_candle' WHEN bc IS NULL THEN 'no_bar'
            WHEN abs(bo - co) <= coalesce(i.tick_size, 0) / 2 AND abs(bh - ch) <= coalesce(i.tick_size, 0) / 2
             AND abs(bl - cl) <= coalesce(i.tick_size, 0) / 2 AND abs(bc - cc) <= coalesce(i.tick_size, 0) / 2
            THEN 'match' ELSE 'differs' END AS status
FROM j LEFT JOIN instruments i USING (symbol)
"""
