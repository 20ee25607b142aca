"""How many past closes a forecast should use, by validation on successive
periods of each series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.numeric import dot
from candlewick.models.gram import weighted_gram
from candlewick.models.linear import LINEAR_MODELS, solve
from candlewick.operators.series import SERIES, block_window, native_rows, series_rows, spread_blocks
from candlewick.session import checkpoint_root, ship_package

CANDIDATES = (1, 4, 8, 24, 48)
PERIODS = 5


def _period_fits(sums: DataFrame, size: int) -> DataFrame:
    """Ridge coefficients per series and validation period, each from the
    sums of all periods before it. A group holds one row per period."""
    keys = [f for f in sums.schema.fields if f.name in SERIES]
    schema = T.StructType([*keys, T.StructField("period", T.IntegerType()),
                           T.StructField("intercept", T.DoubleType()),
                           T.StructField("weights", T.ArrayType(T.DoubleType()))])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        m, sy, sx, sxy, sxx = 0.0, 0.0, np.zeros(size), np.zeros(size), np.zeros((size, size))
        rows = []
        by_period = {r.period: r for r in group.itertuples()}
        for period in range(PERIODS):
            if (r := by_period.get(period)) is not None:
                m, sy, sx, sxy = m + r.m, sy + r.sy, sx + r.sx, sxy + r.sxy
                sxx = sxx + np.reshape(r.sxx, (size, size))
            if not m:
                continue
            mean = sx / m
            spread = sxx - m * np.outer(mean, mean)
            var = np.diag(spread) / m
            sd = np.sqrt(np.where(var > 1e-14 * np.diag(sxx) / m, var, 1.0))
            b, w = solve(m, np.zeros(size), sy, (sxy - mean * sy) / sd,
                         (spread / np.outer(sd, sd))[np.triu_indices(size)], size, LINEAR_MODELS["ridge"])
            w = np.asarray(w) / sd
            rows.append([*(group[k].iloc[0] for k in SERIES), period + 1, b - mean @ w, w.tolist()])
        return pd.DataFrame(rows, columns=schema.names)

    ship_package(sums.sparkSession)
    return sums.groupBy(*SERIES).applyInPandas(fit, schema)


def lag_errors(candles: DataFrame, candidates: Sequence[int] = CANDIDATES) -> DataFrame:
    """Errors of ridge forecasts from each candidate number of lagged closes.

    A series' rows are cut into six equal parts; each part after the first is
    forecast by a model fitted on all parts before it, so every candidate is
    scored on the same rows. Candidates that the first part cannot fill are
    left out. ``chosen`` marks the lowest RMSE, on a tie the fewest lags.

    A model's sums over several parts are the parts' sums added up, so each
    row is summed once per candidate, not once per model."""
    longest = max(candidates)
    rows = series_rows(candles, [])
    rows = rows.join(rows.groupBy(*SERIES).agg(F.avg("close").alias("_level")), SERIES)
    # Closes around their mean: the sums keep more digits, ridge gives the same.
    rows = rows.withColumn("y", F.col("close") - F.col("_level")).drop("close", "_level")
    w = block_window()
    past = F.array(*[F.lag("y", k).over(w) for k in range(longest, 0, -1)])
    period = reduce(lambda a, b: a + b, [F.expr(f"int(rn > {k} * n div {PERIODS + 1})")
                                         for k in range(1, PERIODS + 1)])
    data = native_rows(spread_blocks(rows, before=longest, after=0).withColumn("past", past))
    checkpoint_root(candles.sparkSession)
    data = data.withColumn("period", period).checkpoint()

    def score(lags: int) -> DataFrame:
        d = data.where((F.col("rn") > lags) & F.expr(f"{lags} < n div {PERIODS + 1}"))
        d = d.withColumn("x", F.slice("past", longest - lags + 1, lags))
        sums = weighted_gram(d.where(F.col("period") < PERIODS), lags, keys=[*SERIES, "period"])
        fits = _period_fits(sums, lags)
        error = F.col("y") - F.col("intercept") - dot(F.col("x"), F.col("weights"))
        return (d.join(fits, [*SERIES, "period"]).groupBy(*SERIES)
                .agg(F.count("*").alias("rows"), F.sqrt(F.avg(error * error)).alias("rmse"),
                     F.avg(F.abs(error)).alias("mae"))
                .select(*SERIES, F.lit(lags).alias("lags"), "rows", "rmse", "mae"))

    table = reduce(DataFrame.unionByName, map(score, candidates))
    series = Window.partitionBy(*SERIES)
    near = F.col("rmse") <= F.min("rmse").over(series) * (1 + 1e-9)
    table = table.withColumn("_near", F.when(near, F.col("lags")))
    return table.withColumn("chosen", F.coalesce(
        F.col("lags") == F.min("_near").over(series), F.lit(False))).drop("_near")
