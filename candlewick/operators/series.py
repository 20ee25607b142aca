"""Positions, neighbours and running fills within series, safe for hot series.

A plain ``Window.partitionBy(series)`` sends a whole series to one task, so a
series holding a third of all rows would hold a third of the work. The
helpers here split each series twice:

* ``number_rows`` counts rows per (series, time block) on a small table,
  turns the counts into offsets, and numbers rows inside each time block.
* ``spread_blocks`` cuts the numbered rows into blocks of ``block_rows``
  consecutive positions and copies the few boundary rows a window frame
  needs into the neighbouring block. A window over (series, block) ordered
  by position then gives exact results for the block's own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["symbol", "timeframe"]

# Time block used to spread row numbering (one week).
TIME_BLOCK_SECONDS = 7 * 86400
# Positions per block for neighbour windows.
BLOCK_ROWS = 50_000


def number_rows(df: DataFrame, keys: Sequence[str] = SERIES, time_col: str = "time",
                tie_cols: Sequence[str] = (), rn_col: str = "rn", n_col: str = "n",
                block_seconds: int | None = None) -> DataFrame:
    """Add the 1-based position ``rn`` by time within each series and the
    series length ``n``."""
    keys = list(keys)
    block_seconds = block_seconds or TIME_BLOCK_SECONDS
    # Rows without a time sort first, in a block of their own.
    tb = F.coalesce(F.floor(F.unix_seconds(F.col(time_col)) / F.lit(block_seconds)),
                    F.lit(-(2 ** 62)))
    d = df.withColumn("_tb", tb)
    counts = d.groupBy(*keys, "_tb").agg(F.count(F.lit(1)).alias("_cnt"))
    by_block = Window.partitionBy(*keys).orderBy("_tb")
    offsets = counts.select(
        *keys, "_tb",
        F.coalesce(F.sum("_cnt").over(by_block.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias(n_col),
    )
    inner = Window.partitionBy(*keys, "_tb").orderBy(time_col, *tie_cols)
    return (d.join(offsets, [*keys, "_tb"])
            .withColumn(rn_col, (F.col("_off") + F.row_number().over(inner)).cast("bigint"))
            .drop("_tb", "_off", "_cnt"))


def spread_blocks(df: DataFrame, before: int, after: int, rn_col: str = "rn",
                  block_rows: int | None = None) -> DataFrame:
    """Add ``_blk`` and ``_native``: each row appears in its own block and, if
    it is among the last ``before`` or first ``after`` positions of the block,
    also as a copy in the next or previous block."""
    block_rows = max(block_rows or BLOCK_ROWS, before, after, 1)
    p = F.col(rn_col) - 1
    blk = F.floor(p / F.lit(block_rows))
    pos = F.pmod(p, F.lit(block_rows))
    copies = F.array(
        F.struct(blk.alias("_blk"), F.lit(True).alias("_native")),
        F.when(pos >= block_rows - before,
               F.struct((blk + 1).alias("_blk"), F.lit(False).alias("_native"))),
        F.when((pos < after) & (blk > 0),
               F.struct((blk - 1).alias("_blk"), F.lit(False).alias("_native"))),
    )
    return (df.withColumn("_copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
            .select("*", "_copy._blk", "_copy._native").drop("_copy"))


def block_window(keys: Sequence[str] = SERIES, rn_col: str = "rn"):
    """Window over the blocks made by ``spread_blocks``."""
    return Window.partitionBy(*keys, "_blk").orderBy(rn_col)


def native_rows(df: DataFrame) -> DataFrame:
    return df.where("_native").drop("_blk", "_native")


def forward_fill(df: DataFrame, col: str, out_col: str, keys: Sequence[str] = SERIES,
                 time_col: str = "time", block_seconds: int | None = None) -> DataFrame:
    """``out_col``: latest non-null ``col`` at or before each row of its series;
    rows before the first non-null value take the first one."""
    keys = list(keys)
    block_seconds = block_seconds or TIME_BLOCK_SECONDS
    d = df.withColumn("_tb", F.floor(F.unix_seconds(F.col(time_col)) / F.lit(block_seconds)))
    inner = (Window.partitionBy(*keys, "_tb").orderBy(time_col)
             .rowsBetween(Window.unboundedPreceding, 0))
    has = F.when(F.col(col).isNotNull(), F.col(time_col))
    blocks = d.groupBy(*keys, "_tb").agg(
        F.max_by(col, has).alias("_blast"), F.min_by(col, has).alias("_bfirst"))
    by_block = Window.partitionBy(*keys).orderBy("_tb")
    carry = blocks.select(
        *keys, "_tb",
        F.last("_blast", ignorenulls=True)
        .over(by_block.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
        F.first("_bfirst", ignorenulls=True)
        .over(by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_sfirst"),
    )
    return (d.join(carry, [*keys, "_tb"])
            .withColumn(out_col, F.coalesce(F.last(col, ignorenulls=True).over(inner),
                                            F.col("_carry"), F.col("_sfirst")))
            .drop("_tb", "_carry", "_sfirst"))


def max_before(df: DataFrame, col: str, out_col: str, time_col: str = "time", tie_cols: Sequence[str] = (),
               keys: Sequence[str] = SERIES, block_seconds: int | None = None) -> DataFrame:
    """``out_col``: the greatest ``col`` of the rows before each row of its series, null if there is
    none. Time blocks are summed up first, so that no window holds more than one of them."""
    keys = list(keys)
    block = F.floor(F.unix_seconds(time_col) / F.lit(block_seconds or TIME_BLOCK_SECONDS))
    d = df.withColumn("_tb", F.coalesce(block, F.lit(-(2 ** 62))))
    before = Window.partitionBy(*keys).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    carried = d.groupBy(*keys, "_tb").agg(F.max(col).alias("_most")).select(
        *keys, "_tb", F.max("_most").over(before).alias("_carry"))
    inner = Window.partitionBy(*keys, "_tb").orderBy(time_col, *tie_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (d.join(carried, [*keys, "_tb"])
            .withColumn(out_col, F.greatest(F.max(col).over(inner), F.col("_carry"))).drop("_tb", "_carry"))


def series_rows(candles: DataFrame, cols: Sequence[str] = ("close",),
                keys: Sequence[str] = SERIES) -> DataFrame:
    """Candles with a non-null close, numbered ``rn`` by time with length ``n``."""
    use = list(dict.fromkeys([*keys, "time", "close", *cols]))
    return number_rows(candles.where(F.col("close").isNotNull()).select(*use), keys)


def floor_ratio(n: Column, ratio: float) -> Column:
    """floor(ratio * n) with the ratio as a double."""
    return F.floor(F.lit(float(ratio)) * n).cast("bigint")
