"""Price bars from raw ticks, and tick quality flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timeframes import floor_to_step
from candlewick.session import checkpointed

TICK_COLS = ["tick_id", "symbol", "ts", "bid", "ask", "last", "volume", "conditions", "received_at"]

# Bar steps accepted by name, in seconds.
STEP_NAMES = {"1 min": 60, "5 min": 300, "1 h": 3600, "1 day": 86400,
              "M1": 60, "M5": 300, "H1": 3600, "D1": 86400}


def step_of(step) -> int:
    if isinstance(step, int):
        return step
    return STEP_NAMES[step]


def first_delivery(ticks: DataFrame) -> DataFrame:
    """One row per tick_id: the earliest delivered copy."""
    cols = [c for c in TICK_COLS if c != "tick_id"]
    order = F.struct("received_at", "ts", "bid", "ask", "last", "volume")
    return (ticks.groupBy("tick_id").agg(F.min_by(F.struct(*cols), order).alias("_t"))
            .select("tick_id", *[f"_t.{c}" for c in cols]))


def _is_trade() -> Column:
    return F.col("last").isNotNull() & (F.col("volume") > 0)


def bar_aggregates(micros: Column | None = None) -> list:
    """Bar columns of a group of ticks; ``micros`` is the tick's time in
    microseconds, from ``ts`` if not given."""
    trade = _is_trade()
    px = F.when(trade, F.col("last"))
    # Time and tick id in one number: a fixed-size order keeps the aggregation
    # hashed, where a struct would have it sorted.
    micros = F.unix_micros("ts") if micros is None else micros
    place = (micros.cast("decimal(18,0)") * F.expr("20000000000000000000")
             + F.col("tick_id").cast("decimal(19,0)"))
    when_trade = F.when(trade, place)
    quoted = F.col("bid").isNotNull() & F.col("ask").isNotNull() & (F.col("ask") >= F.col("bid"))
    return [
        F.min_by(px, when_trade).alias("open"),
        F.max(px).alias("high"),
        F.min(px).alias("low"),
        F.max_by(px, when_trade).alias("close"),
        F.count_if(trade).alias("tick_volume"),
        F.sum(F.when(trade, F.col("volume"))).cast("bigint").alias("real_volume"),
        F.min(F.when(quoted, F.col("ask") - F.col("bid"))).alias("spread"),
    ]


def bars_from_ticks(ticks: DataFrame, step="1 h", deduplicate: bool = True) -> DataFrame:
    """OHLC bars per symbol and step from trades (non-null last, volume
    above 0); each tick_id counts once. Spread is the smallest non-crossed
    quote spread seen in the bar."""
    secs = step_of(step)
    t = first_delivery(ticks) if deduplicate else ticks
    bars = (t.withColumn("time", floor_to_step("ts", secs))
            .groupBy("symbol", "time").agg(*bar_aggregates()))
    return bars.where(F.col("tick_volume") > 0).select(
        "symbol", "time", "open", "high", "low", "close", "tick_volume", "real_volume", "spread")


def _median_without(middle: Column, m: Column, own_idx: Column) -> Column:
    """Median of a group of ``m`` sorted values given only its middle values (``middle``: each with
    the 0-based positions ``lo`` to ``hi`` that it holds), leaving out the value at ``own_idx`` when
    that is not null."""
    remove = own_idx.isNotNull()
    k = m - F.when(remove, 1).otherwise(0)
    i = F.coalesce(own_idx, m + 1)

    def at(j: Column) -> Column:
        place = F.when(j < i, j).otherwise(j + 1)
        return F.get(F.filter(middle, lambda e: (e["lo"] <= place) & (place <= e["hi"])), F.lit(0))["last"]

    lo = F.floor((k - 1) / 2)
    hi = F.floor(k / 2)
    return F.when(k > 0, (at(lo) + at(hi)) / 2)


def _off_prices(trades: DataFrame, off_factor: float) -> DataFrame:
    """Prices far off the median of their symbol and minute, from ``trades`` with the number ``_cnt`` of
    trades at each price: ``_off_own`` leaves out one trade at the price itself, ``_off`` none."""
    group = ["symbol", "_minute"]
    by_price = Window.partitionBy(*group).orderBy("last")
    prices = trades.groupBy(*group, "last").agg(F.sum("_cnt").alias("_cnt")).withColumns({
        "_before": F.coalesce(F.sum("_cnt").over(
            by_price.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_m": F.sum("_cnt").over(Window.partitionBy(*group))})
    lo = F.greatest(F.col("_before"), F.floor((F.col("_m") - 2) / 2))
    hi = F.least(F.col("_before") + F.col("_cnt") - 1, F.floor(F.col("_m") / 2) + 1)
    held = F.when(lo <= hi, F.struct(lo.alias("lo"), hi.alias("hi"), "last"))
    prices = prices.withColumn("_mid", F.collect_list(held).over(Window.partitionBy(*group)))

    def off(own_idx: Column) -> Column:
        med = _median_without(F.col("_mid"), F.col("_m"), own_idx)
        return F.coalesce((F.col("last") > off_factor * med) | (F.col("last") < med / off_factor), F.lit(False))

    own = off(F.when(F.col("_cnt") > 0, F.col("_before")))
    return prices.select(*group, "last", own.alias("_off_own"), off(F.lit(None).cast("bigint")).alias("_off")).where(
        "_off_own or _off")


def tick_quality(ticks: DataFrame, off_factor: float = 2.0) -> DataFrame:
    """Delivered ticks with at least one flag: repeat, crossed, no_quote,
    off_price (more than ``off_factor`` times, or under its inverse, the
    median trade price of the symbol's other trades in the same minute).

    Few ticks have a flag, so few are moved between tasks, and neither a
    much-repeated tick_id nor a busy minute lands whole in one task:

    * only ticks whose id was delivered more than once are told apart into
      first copies (earliest received_at, then ts, then last; exact copies
      flag all but one) and repeats. Exact copies collapse into one row with
      their count, and a partial ``min`` finds the first;
    * the median of the other trades needs only a group's middle order
      statistics: first copies that trade are counted per (symbol, minute,
      price), running counts over the distinct prices place each price, the
      at most four middle values are kept per group, and a first copy
      leaves out one instance of its own price. Ticks then meet only the
      prices that are off.

    Repeat rows are expanded back to one output row per delivered copy."""
    order = ["received_at", "ts", "last"]
    rest = [c for c in TICK_COLS if c not in ("tick_id", *order)]
    row = F.struct(*order, *rest)
    ticks = ticks.where(F.col("tick_id").isNotNull())
    again = checkpointed(ticks.groupBy("tick_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("tick_id"))
    copies = ticks.join(again, "tick_id", "left_semi").groupBy(*TICK_COLS).agg(F.count(F.lit(1)).alias("_copies"))
    first = copies.groupBy("tick_id").agg(F.min(row).alias("_first"))
    minute = floor_to_step("ts", 60).alias("_minute")
    keep = ["tick_id", "received_at", "symbol"]
    shown = [*keep, minute, "last", _is_trade().alias("_trade"), (F.col("bid") > F.col("ask")).alias("_crossed"),
             (F.col("bid").isNull() | F.col("ask").isNull()).alias("_no_quote")]
    is_first = row.eqNullSafe(F.col("_first"))
    repeated = checkpointed(copies.join(first, "tick_id").select(
        *shown, is_first.alias("_is_first"), (F.col("_copies") - is_first.cast("int")).alias("_repeats")))

    priced = ["symbol", "_minute", "last"]
    all_trades = ticks.select(*shown).select(*priced, F.col("_trade").cast("bigint").alias("_cnt"))
    not_first = repeated.where("_trade and _repeats > 0").select(*priced, (-F.col("_repeats")).alias("_cnt"))
    off = _off_prices(all_trades.unionByName(not_first).where(F.col("last").isNotNull()), off_factor)

    def flagged(rows: DataFrame, repeat: bool) -> DataFrame:
        is_off = F.col("_off") if repeat else F.when(F.col("_trade"), F.col("_off_own")).otherwise(F.col("_off"))
        flags = F.array(
            F.when(F.col("_crossed"), F.lit("crossed")),
            F.when(F.col("_no_quote"), F.lit("no_quote")),
            F.when(is_off, F.lit("off_price")),
            F.lit("repeat") if repeat else F.lit(None).cast("string"),
        )
        reasons = F.array_sort(F.filter(flags, lambda r: r.isNotNull())).alias("reasons")
        return rows.join(off, priced, "left").select("*", reasons).where(F.size("reasons") > 0)

    once = flagged(ticks.select(*shown), False).select(*keep, "reasons").join(again, "tick_id", "left_anti")
    firsts = flagged(repeated.where("_is_first"), False).select(*keep, "reasons")
    repeats = (flagged(repeated.where("_repeats > 0"), True)
               .withColumn("_k", F.explode(F.sequence(F.lit(1).cast("bigint"), "_repeats")))
               .select(*keep, "reasons"))
    return once.unionByName(firsts).unionByName(repeats)
