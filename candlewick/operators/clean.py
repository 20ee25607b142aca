"""Cleaning: incomplete rows, trailing windows, duplicates in time, step
inference, time grids and gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.timeframes import floor_to_step, step_seconds
from candlewick.operators.series import (SERIES, block_window, forward_fill, native_rows,
                                         number_rows, spread_blocks)

CANDLE_VALUES = ["open", "high", "low", "close", "volume"]

# Steps of a long grid are made in chunks of this many, so that no single
# array or task holds a whole series' grid.
GRID_CHUNK_STEPS = 1024


def drop_incomplete(candles: DataFrame, cols: Sequence[str] = CANDLE_VALUES) -> DataFrame:
    """Rows with no null among ``cols``; this removes placeholders."""
    return candles.na.drop(subset=list(cols))


def trailing_days(candles: DataFrame, days: int = 3, keys: Sequence[str] = SERIES) -> DataFrame:
    """Rows from the last ``days`` days of each series (placeholders count
    for the series' latest time)."""
    keys = list(keys)
    latest = candles.groupBy(*keys).agg(F.max("time").alias("_max"))
    cutoff = F.timestamp_seconds(F.unix_seconds("_max") - F.lit(days * 86400))
    return (candles.join(latest, keys)
            .where(F.col("time") >= cutoff).drop("_max"))


def dedupe_time(rows: DataFrame, keys: Sequence[str], step: int = 3600,
                value_cols: Sequence[str] = ("open", "high", "low", "close"),
                tie_col: str = "line_no") -> DataFrame:
    """One row per key and floored time: the earliest raw time, then the
    smallest ``tie_col``; values unchanged, time floored."""
    keys = list(keys)
    floored = rows.where(F.col("time").isNotNull()).withColumn("_ft", floor_to_step("time", step))
    best = F.min_by(F.struct(tie_col, *value_cols), F.struct("time", tie_col))
    return (floored.groupBy(*keys, "_ft").agg(best.alias("_b"))
            .select(*keys, F.col("_ft").alias("time"), f"_b.{tie_col}",
                    *[f"_b.{c}" for c in value_cols]))


def infer_step(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Most common gap in seconds between consecutive distinct times per key;
    the gap seen first in time wins a tie. A single time gives a null step."""
    keys = list(keys)
    times = rows.select(*keys, "time").distinct()
    numbered = spread_blocks(number_rows(times, keys), before=1, after=0)
    w = block_window(keys)
    gaps = native_rows(numbered.withColumn(
        "gap", F.unix_seconds("time") - F.unix_seconds(F.lag("time", 1).over(w))))
    counted = (gaps.where(F.col("gap").isNotNull())
               .groupBy(*keys, "gap")
               .agg(F.count(F.lit(1)).alias("cnt"), F.min("time").alias("first_time")))
    best = counted.groupBy(*keys).agg(
        F.min_by(F.struct(F.col("gap").alias("step_seconds"), F.col("cnt").alias("gaps")),
                 F.struct((-F.col("cnt")).alias("c"), "first_time")).alias("b"))
    every = times.select(*keys).distinct()
    return (every.join(best, keys, "left")
            .select(*keys, F.col("b.step_seconds").cast("bigint").alias("step_seconds"),
                    F.coalesce(F.col("b.gaps"), F.lit(0)).cast("bigint").alias("gaps")))


def time_grid(bounds: DataFrame, keys: Sequence[str], start_col: str = "first_time",
              end_col: str = "last_time", step_col: str = "step_seconds",
              chunk_steps: int | None = None) -> DataFrame:
    """All times ``start + k * step`` up to ``end`` for each key, as
    (keys..., time). Long grids are made in two levels: chunk starts first,
    then the steps inside each chunk after a repartition."""
    keys = list(keys)
    chunk_steps = chunk_steps or GRID_CHUNK_STEPS
    s = F.unix_seconds(start_col)
    e = F.unix_seconds(end_col)
    step = F.col(step_col).cast("bigint")
    valid = bounds.where(F.col(start_col).isNotNull() & F.col(end_col).isNotNull())
    single = valid.where(step.isNull() | (step <= 0)).select(*keys, F.col(start_col).alias("time"))
    multi = valid.where(step > 0).select(*keys, s.alias("_s"), e.alias("_e"), step.alias("_st"))
    chunks = multi.select(
        *keys, "_e", "_st",
        F.explode(F.sequence(F.col("_s"), F.col("_e"), F.col("_st") * chunk_steps)).alias("_c"))
    points = (chunks.repartition(*keys, "_c")
              .select(*keys, F.explode(F.sequence(
                  F.col("_c"),
                  F.least(F.col("_c") + F.col("_st") * (chunk_steps - 1), F.col("_e")),
                  F.col("_st"))).alias("_t"))
              .select(*keys, F.timestamp_seconds("_t").alias("time")))
    return points.unionByName(single)


def fill_gaps(rows: DataFrame, steps: DataFrame, keys: Sequence[str],
              price_cols: Sequence[str] = ("open", "high", "low", "close"),
              volume_cols: Sequence[str] = ("tick_volume",),
              other_cols: Sequence[str] = ("spread",)) -> DataFrame:
    """Put each key's rows on the grid from its first to its last time by its
    step; real rows off the grid are dropped. ``close`` is filled forward (and
    the leading gap backward); on synthetic rows the other prices take that
    close and volumes 0, other columns stay null."""
    keys = list(keys)
    bounds = (rows.groupBy(*keys).agg(F.min("time").alias("first_time"),
                                      F.max("time").alias("last_time"))
              .join(steps.select(*keys, "step_seconds"), keys, "left"))
    grid = time_grid(bounds, keys)
    cols = [*price_cols, *volume_cols, *other_cols]
    real = rows.select(*keys, "time", *cols).withColumn("_real", F.lit(True))
    placed = grid.join(real, [*keys, "time"], "left")
    filled = forward_fill(placed, "close", "_close_f", keys)
    synthetic = F.col("_real").isNull()
    out = [*keys, "time"]
    for c in price_cols:
        if c == "close":
            out.append(F.col("_close_f").alias("close"))
        else:
            out.append(F.when(synthetic, F.col("_close_f")).otherwise(F.col(c)).alias(c))
    for c in volume_cols:
        out.append(F.when(synthetic, F.lit(0).cast("bigint")).otherwise(F.col(c)).alias(c))
    out.extend(F.col(c) for c in other_cols)
    out.append(synthetic.alias("is_synthetic"))
    return filled.select(*out)


def fill_close(candles: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """``close_filled``: close carried forward within each series, the
    leading gap taking the first non-null close."""
    keys = list(keys)
    filled = forward_fill(candles.select(*keys, "time", "close"), "close", "close_filled", keys)
    return filled.select(*keys, "time", "close_filled")


def placeholder_grid(candles: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Each series on its full grid (step from its timeframe) between its
    first and last stored time; ``stored`` if a row exists, ``real`` if that
    row is a loaded bar."""
    keys = list(keys)
    bounds = candles.groupBy(*keys).agg(F.min("time").alias("first_time"),
                                        F.max("time").alias("last_time"))
    bounds = bounds.withColumn("step_seconds", step_seconds("timeframe"))
    grid = time_grid(bounds, keys)
    stored = candles.select(*keys, "time", "close", "volume", "placeholder", "open")
    joined = grid.join(stored.withColumn("_stored", F.lit(True)), [*keys, "time"], "left")
    return joined.select(
        *keys, "time",
        F.coalesce(F.col("_stored"), F.lit(False)).alias("stored"),
        F.coalesce((~F.col("placeholder")) & F.col("open").isNotNull(), F.lit(False)).alias("real"),
        "close", "volume")

