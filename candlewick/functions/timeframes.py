"""Bar steps per timeframe and time flooring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed bar lengths in seconds, by timeframe code.
STEP_SECONDS = {"M1": 60, "M5": 300, "M15": 900, "M30": 1800, "H1": 3600, "H4": 14400, "D1": 86400}


def step_seconds(timeframe: Column | str) -> Column:
    """Bar length in seconds of a timeframe column (null if unknown)."""
    tf = F.col(timeframe) if isinstance(timeframe, str) else timeframe
    expr = None
    for code, secs in STEP_SECONDS.items():
        expr = (F.when(tf == code, F.lit(secs)) if expr is None
                else expr.when(tf == code, F.lit(secs)))
    return expr.cast("bigint")


def floor_to_step(ts: Column | str, seconds: Column | int) -> Column:
    """Timestamp floored to a whole multiple of ``seconds`` since the epoch (UTC)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    secs = F.lit(seconds) if isinstance(seconds, int) else seconds
    epoch = F.unix_seconds(t)
    return F.timestamp_seconds(epoch - F.pmod(epoch, secs))


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    secs = F.lit(seconds) if isinstance(seconds, int) else seconds
    return F.timestamp_seconds(F.unix_seconds(t) + secs)
