"""Jobs that mend the candle store: exported files loaded into it, and its
placeholders explained and, where a bar came late, replaced."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.timeframes import add_seconds, floor_to_step
from candlewick.operators import ingest, sessions
from candlewick.operators.forecasts import pick_last
from candlewick.plans.exports import INVALID_TIMES_SQL, SCAN_CSV_SQL
from candlewick.plans.ingest import CLOSED_BARS_SQL
from candlewick.session import scratch_path
from candlewick.sources import exports, store
from candlewick.sources.tables import read_table

PRICES = ["open", "high", "low", "close"]


def file_symbols(files: DataFrame, instruments: DataFrame) -> DataFrame:
    """``file_name`` and ``symbol`` of the files named after exactly one
    instrument: the name between the last '/' and the last '_H1_' is its
    symbol in lower case with '$' as '_'."""
    named = files.select("file_name", F.regexp_extract(
        "file_name", r"(?s)^(?:.*/)?([^/]*)_H1_[^/]*$", 1).alias("_stem")).where("_stem <> ''")
    stems = (instruments.groupBy(F.lower(F.translate("symbol", "$", "_")).alias("_stem"))
             .agg(F.min("symbol").alias("symbol"), F.max("symbol").alias("_other"))
             .where(F.col("symbol") == F.col("_other")))
    return named.join(stems, "_stem").select("file_name", "symbol")


def backfill_exports_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load exported bar files into the candle store.

    A file with an unreadable time, or not named after one instrument, is
    rejected whole and reported in ``rejected_files`` with examples of its bad
    times. Bars of the others replace or join the stored hourly candles; of
    several for one hour the greatest file name wins, then the latest raw
    time, then the last line. Returns the store with the file each candle
    came from; loading the same files again changes nothing."""
    out = out_dir or scratch_path(spark, "backfill_exports")
    lines = read_table(spark, data_dir, "bar_exports")
    candles = read_table(spark, data_dir, "candles")
    files = lines.select("file_name").distinct()
    symbols = file_symbols(files, read_table(spark, data_dir, "instruments"))
    bad = exports.invalid_times(lines)
    (files.join(symbols, "file_name", "left").join(bad, "file_name", "left")
     .where(F.col("symbol").isNull() | F.col("bad_times").isNotNull())
     .write.mode("overwrite").parquet(os.path.join(out, "rejected_files")))

    bars = exports.scan_exports(exports.reject_invalid_files(lines)).na.drop(subset=PRICES)
    bars = bars.join(symbols, "file_name").withColumn("hour", floor_to_step("time", 3600))
    loaded = pick_last(bars, ["symbol", "hour"], ["file_name", "time", "line_no"],
                       [*PRICES, "tick_volume", "file_name"])
    loaded = loaded.select(
        "symbol", F.lit("H1").alias("timeframe"), F.col("hour").alias("time"), *PRICES,
        F.coalesce("tick_volume", F.lit(0)).cast("bigint").alias("volume"),
        F.lit(False).alias("placeholder"), add_seconds("hour", 3600).alias("updated_at"), "file_name")
    kept = candles.join(loaded, store.CANDLE_KEY, "left_anti").select(*store.CANDLE_COLS)
    target = os.path.join(out, "store")
    store.write_store(kept.withColumn("file_name", F.lit(None).cast("string")).unionByName(loaded),
                      target, extra_cols=("file_name",))
    return spark.read.parquet(target).select(
        "symbol", "timeframe", "time", *PRICES, "volume", "placeholder", "file_name")


def explain_placeholders(candles: DataFrame, polls: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each placeholder with its ``reason``: ``late`` if a closed bar was
    polled for it (whose values and ``updated_at`` are given), ``closed`` if
    its whole period lies outside the instrument's session, ``outage`` if not,
    ``unknown`` without a readable session."""
    late = store.pick_upsert_winners(ingest.conform_candles(ingest.closed_bars(polls)))
    late = late.select(*store.CANDLE_KEY, *PRICES, "volume", "updated_at", F.lit(True).alias("_late"))
    open_then = sessions.in_session("time")
    return (candles.where("placeholder").select(*store.CANDLE_KEY)
            .join(late, store.CANDLE_KEY, "left")
            .join(sessions.parse_sessions(instruments), "symbol", "left")
            .select(*store.CANDLE_KEY,
                    F.when(F.col("_late"), "late").when(open_then, "outage")
                    .when(~open_then, "closed").otherwise("unknown").alias("reason"),
                    *PRICES, "volume", "updated_at"))


def repair_placeholders_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Explain every placeholder of the candle store and put late bars in
    its place; all other stored candles stay as they are."""
    out = out_dir or scratch_path(spark, "repair_placeholders")
    candles = read_table(spark, data_dir, "candles")
    explain_placeholders(candles, read_table(spark, data_dir, "bar_polls"),
                         read_table(spark, data_dir, "instruments")) \
        .write.mode("overwrite").parquet(os.path.join(out, "placeholders"))
    found = spark.read.parquet(os.path.join(out, "placeholders"))
    target = os.path.join(out, "store")
    store.write_store(candles, target)
    late = found.where("reason = 'late'").withColumn("placeholder", F.lit(False))
    store.upsert_store(spark, target, late, out)
    return found.drop("updated_at")


# SQL (DuckDB, tables as views under their names) stating the same results.

BACKFILL_EXPORTS_SQL = f"""
WITH bars AS ({SCAN_CSV_SQL}), bad AS ({INVALID_TIMES_SQL}),
files AS (
  SELECT DISTINCT file_name,
         regexp_extract(regexp_extract(file_name, '[^/]*$'), '^(.*)_H1_', 1) AS stem FROM bar_exports
), named AS (
  SELECT file_name, min(symbol) AS symbol
  FROM files JOIN instruments ON lower(replace(symbol, '$', '_')) = stem
  WHERE file_name NOT IN (SELECT file_name FROM bad)
  GROUP BY file_name HAVING count(DISTINCT symbol) = 1
), loaded AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, time) AS hour FROM bars JOIN named USING (file_name)
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, hour
                             ORDER BY file_name DESC, time DESC, line_no DESC) = 1
)
SELECT symbol, 'H1' AS timeframe, hour AS time, open, high, low, close,
       coalesce(tick_volume, 0) AS volume, false AS placeholder, file_name FROM loaded
UNION ALL
SELECT symbol, timeframe, time, open, high, low, close, volume, placeholder, NULL FROM candles c
WHERE NOT EXISTS (SELECT 1 FROM loaded l
                  WHERE c.timeframe = 'H1' AND l.symbol = c.symbol AND l.hour = c.time)
"""

REPAIR_PLACEHOLDERS_SQL = f"""
WITH late AS (
  SELECT symbol, timeframe, to_timestamp(time) AS time, open, high, low, close, tick_volume AS volume
  FROM ({CLOSED_BARS_SQL})
  QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, time
                             ORDER BY polled_at DESC, tick_volume DESC, close DESC) = 1
), parts AS (
  SELECT symbol, list_position(['Mon','Tue','Wed','Thu','Fri','Sat','Sun'], session[1:3]) AS d1,
         list_position(['Mon','Tue','Wed','Thu','Fri','Sat','Sun'], session[5:7]) AS d2,
         unnest(string_split(string_split(session, ' ')[2], ',')) AS r
  FROM instruments WHERE regexp_matches(session, '^\\w{{3}}-\\w{{3}} [0-9:,-]+ UTC$')
), ranges AS (
  SELECT symbol, d1, d2, CAST(r[1:2] AS INT) * 60 + CAST(r[4:5] AS INT) AS lo,
         CAST(r[7:8] AS INT) * 60 + CAST(r[10:11] AS INT) AS hi FROM parts
), missing AS (
  SELECT symbol, timeframe, time, CASE timeframe WHEN 'M15' THEN 15 WHEN 'H1' THEN 60 ELSE 1440 END AS len
  FROM candles WHERE placeholder
), minutes AS (
  SELECT symbol, timeframe, time, unnest(range(len)) AS m FROM missing
), traded AS (
  SELECT DISTINCT m.symbol, timeframe, time FROM
    (SELECT *, isodow(time + to_minutes(m)) AS d,
            hour(time + to_minutes(m)) * 60 + minute(time + to_minutes(m)) AS tod FROM minutes) m
    JOIN ranges r ON r.symbol = m.symbol AND tod >= lo AND tod < hi
     AND CASE WHEN d1 <= d2 THEN d BETWEEN d1 AND d2 ELSE d >= d1 OR d <= d2 END
)
SELECT p.symbol, p.timeframe, p.time,
       CASE WHEN l.symbol IS NOT NULL THEN 'late' WHEN t.symbol IS NOT NULL THEN 'outage'
            WHEN p.symbol IN (SELECT symbol FROM ranges) THEN 'closed' ELSE 'unknown' END AS reason,
       l.open, l.high, l.low, l.close, l.volume
FROM missing p LEFT JOIN late l USING (symbol, timeframe, time)
     LEFT JOIN traded t ON t.symbol = p.symbol AND t.timeframe = p.timeframe AND t.time = p.time
"""
