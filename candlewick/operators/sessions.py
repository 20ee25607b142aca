"""Trading sessions from their text form, e.g. ``Mon-Fri 13:30-20:00 UTC``
or ``Mon-Fri 00:00-21:00,22:00-24:00 UTC``: a weekday range and one or more
time ranges (UTC) per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.timeframes import step_seconds

# Weekday abbreviations in order, Monday first (index 0).
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

SESSION_PATTERN = r"^\s*(\w{3})-(\w{3})\s+([0-9:,\-]+)\s+UTC\s*$"


def _day(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), name).cast("int") - 1


def _minutes(hhmm: Column) -> Column:
    parts = F.split(hhmm, ":")
    return F.try_element_at(parts, F.lit(1)).try_cast("int") * 60 + F.try_element_at(parts, F.lit(2)).try_cast("int")


def parse_sessions(instruments: DataFrame) -> DataFrame:
    """Per symbol: first and last weekday (0 = Monday) and an array of
    (start, end) minute-of-day ranges; null fields when the text does not parse."""
    s = F.col("session")
    ranges = F.split(F.regexp_extract(s, SESSION_PATTERN, 3), ",")
    return instruments.select(
        "symbol",
        _day(F.regexp_extract(s, SESSION_PATTERN, 1)).alias("day_from"),
        _day(F.regexp_extract(s, SESSION_PATTERN, 2)).alias("day_to"),
        F.filter(F.transform(ranges, lambda r: F.struct(
            _minutes(F.try_element_at(F.split(r, "-"), F.lit(1))).alias("start"),
            _minutes(F.try_element_at(F.split(r, "-"), F.lit(2))).alias("end"))),
            lambda x: x["start"].isNotNull() & x["end"].isNotNull()).alias("ranges"))


def in_session(time_col: str = "target_time", timeframe_col: str = "timeframe") -> Column:
    """True when the bar starting at ``time_col`` overlaps a session range on
    a session weekday (needs the columns of ``parse_sessions``). The weekdays may
    wrap round the week, as in Sun-Fri. Null if the session cannot be read."""
    t = F.col(time_col)
    minute = F.hour(t) * 60 + F.minute(t)
    end = minute + (step_seconds(timeframe_col) / 60).cast("int")
    first, last = F.col("day_from"), F.col("day_to")

    def trades(day: Column) -> Column:
        inside = (day >= first) & (day <= last)
        return F.when(first <= last, inside).otherwise((day >= first) | (day <= last))

    today = F.exists("ranges", lambda r: (r["start"] < end) & (minute < r["end"]))
    # A bar that runs past midnight also meets the next day's ranges.
    tomorrow = F.exists("ranges", lambda r: r["start"] + 1440 < end)
    day = F.weekday(t)
    readable = (first >= 0) & (last >= 0) & (F.size("ranges") > 0)
    return F.when(readable, (trades(day) & today) | (trades((day + 1) % 7) & tomorrow))
