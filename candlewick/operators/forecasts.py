"""Forecast logs: the latest reissue of each forecast, and forecasts paired
with the actual close of their target bar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_KEY = ["run_id", "origin_time", "target_time"]


def pick_last(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the one greatest by ``order`` (columns compared
    in turn). A grouped ``max_by`` aggregates map-side, so repeated keys
    never gather in one task."""
    keys = list(keys)
    cols = [c for c in (cols or df.columns) if c not in keys]
    best = F.max_by(F.struct(*cols), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[f"_b.{c}" for c in cols])


def latest_forecast(log: DataFrame) -> DataFrame:
    """Per (run, origin, target) the latest issue, then the largest id."""
    cols = ["forecast_id", "model", "symbol", "timeframe", "horizon", "last_input",
            "y_pred", "prob_up", "issued_at"]
    return pick_last(log, FORECAST_KEY, ["issued_at", "forecast_id"], cols)


def align_forecast(latest: DataFrame, candles: DataFrame) -> DataFrame:
    """Forecasts with a value paired with the non-null close of their target bar."""
    actual = (candles.where(F.col("close").isNotNull())
              .select("symbol", "timeframe", F.col("time").alias("target_time"),
                      F.col("close").alias("y_true")))
    return (latest.where(F.col("y_pred").isNotNull())
            .join(actual, ["symbol", "timeframe", "target_time"])
            .select(*FORECAST_KEY, "model", "symbol", "timeframe", "horizon", "last_input",
                    "y_pred", "prob_up", "y_true"))
