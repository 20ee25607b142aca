"""How often a ridge model of lagged closes needs refitting.

A ridge fit depends on its samples only through sums that can be added up. Each series' samples
are cut into blocks, Spark sums every block, and the sums of all blocks before one are what its
task starts from. Within the block a running total gives the model at any sample, so a refit at
every bar replays the holdout once instead of reading the history again for each fit, and no task
holds more than one block of a series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.models.linear import LINEAR_MODELS, summed, sums_length
from candlewick.operators import features
from candlewick.operators.series import SERIES, floor_ratio
from candlewick.session import checkpointed, ship_package

#: Samples between refits; 0 fits once.
INTERVALS = (1, 24, 168, 0)
#: Samples of a block, at least; blocks begin where every interval refits.
BLOCK_SAMPLES = 4000
# A feature whose variance is below this share of its mean square counts as constant.
_CONSTANT = 1e-13


def _rows_of_sums(rows: np.ndarray) -> np.ndarray:
    """Each sample's share of the sums: the outer product of (1, features, target) with itself."""
    whole = np.column_stack([np.ones(len(rows)), rows])
    return whole[:, :, None] * whole[:, None, :]


def ridge_forecasts(sums: np.ndarray, x: np.ndarray, alpha: float) -> np.ndarray:
    """Forecast ``x[i]`` by the ridge model, on standardized features, of the samples in ``sums[i]``."""
    m = sums[:, 0, 0]
    mean = sums[:, 0, 1:] / m[:, None]
    spread = sums[:, 1:, 1:] - m[:, None, None] * mean[:, :, None] * mean[:, None, :]
    squares = np.einsum("nii->ni", spread)[:, :-1]
    constant = squares <= _CONSTANT * np.einsum("nii->ni", sums[:, 1:, 1:])[:, :-1]
    sd = np.where(constant, 1.0, np.sqrt(np.where(constant, 1.0, squares) / m[:, None]))
    inner = spread[:, :-1, :-1] / (sd[:, :, None] * sd[:, None, :]) + alpha * np.eye(x.shape[1])
    weights = np.linalg.solve(inner, (spread[:, :-1, -1] / sd)[:, :, None])[:, :, 0]
    return mean[:, -1] + np.sum((x - mean[:, :-1]) / sd * weights, axis=1)


def _unpack(values, side: int) -> np.ndarray:
    """The symmetric matrix of sums from the list that Spark adds up."""
    size, total = side - 2, np.zeros((side, side))
    values = np.asarray(values, float)
    total[0, 0], total[0, -1], total[-1, -1] = values[:3]
    total[0, 1:-1], total[1:-1, -1] = values[3 : 3 + size], values[3 + size : 3 + 2 * size]
    inner = np.zeros((size, size))
    inner[np.triu_indices(size)] = values[3 + 2 * size :]
    total[1:-1, 1:-1] = inner
    return np.triu(total) + np.triu(total, 1).T


def _sums_before(samples: DataFrame, lags: int, keys: Sequence[str]) -> DataFrame:
    """Per holdout block: the sums of all earlier samples (``before``) and of the training samples (``base``)."""
    stats, count = summed(samples, lags, "x", "target", [*keys, "block"]), sums_length(lags)
    series = Window.partitionBy(*keys)
    earlier = series.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return stats.select(
        *keys, "block", F.array(*[F.sum(F.col("sums")[i]).over(earlier) for i in range(count)]).alias("before"),
        F.array(*[F.sum(F.when(F.col("block") < 0, F.col("sums")[i])).over(series) for i in range(count)]).alias("base")
    ).where("block >= 0")


def refit_errors(candles: DataFrame, intervals: Sequence[int] = INTERVALS, lags: int = 8, ratio: float = 0.8,
                 block_samples: int = BLOCK_SAMPLES, keys: Sequence[str] = SERIES) -> DataFrame:
    """Errors over the holdout of a ridge model that is refitted every so many samples.

    One row per series and interval: ``scored`` samples, ``fits`` used, ``rmse``, ``mae`` and whether
    the interval is ``best``: the lowest RMSE, of nearly equal ones the rarest refit. Each fit takes
    all samples before the one it first forecasts. Series without a training sample give no rows;
    candles without a close are left out."""
    keys, side = list(keys), lags + 2
    step = int(np.lcm.reduce([r for r in intervals if r] or [1]))
    block = step * -(-block_samples // step)
    samples = features.lag_samples(candles, lags, keys).withColumn("trained", floor_ratio(F.col("m"), ratio))
    # Prices are taken relative to the series' first close, which keeps the sums exact enough.
    first = samples.where("k = 1").select(*keys, F.col("features")[0].alias("origin"))
    samples = checkpointed(samples.where("trained > 0").join(first, keys).select(
        *keys, "k", F.floor((F.col("k") - F.col("trained") - 1) / block).alias("block"),
        (F.col("k") - F.col("trained") - 1).alias("place"), (F.col("y") - F.col("origin")).alias("target"),
        F.transform("features", lambda v: v - F.col("origin")).alias("x")))
    alpha = LINEAR_MODELS["ridge"]["alpha"]

    def replay(rows: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        x, y = np.stack(rows["x"].to_numpy()).astype(float), rows["target"].to_numpy(float)
        start, base = (_unpack(sums[name].iloc[0], side) for name in ("before", "base"))
        running = np.concatenate([start[None], _rows_of_sums(np.column_stack([x, y]))[:-1]]).cumsum(axis=0)
        place, found = np.arange(len(rows)), []
        for every in intervals:
            fitted = running[place - place % every] if every else np.broadcast_to(base, running.shape)
            error = ridge_forecasts(fitted, x, alpha) - y
            found.append((every, len(rows), float(error @ error), float(np.abs(error).sum())))
        out = pd.DataFrame(found, columns=["refit_every", "scored", "squares", "sizes"])
        return out.assign(**{key: rows[key].iloc[0] for key in keys})

    ship_package(candles.sparkSession)
    types = dict(samples.dtypes)
    schema = ", ".join(f"`{key}` {types[key]}" for key in keys)
    parts = (samples.where("block >= 0").groupBy(*keys, "block")
             .cogroup(_sums_before(samples, lags, keys).groupBy(*keys, "block"))
             .applyInPandas(replay, f"refit_every int, scored bigint, squares double, sizes double, {schema}"))
    every = F.col("refit_every")
    errors = parts.groupBy(*keys, "refit_every").agg(
        F.sum("scored").alias("scored"), F.sqrt(F.sum("squares") / F.sum("scored")).alias("rmse"),
        (F.sum("sizes") / F.sum("scored")).alias("mae"))
    series = Window.partitionBy(*keys)
    rarity = F.when(every == 0, F.lit(2**31)).otherwise(every)
    near = F.col("rmse") <= F.min("rmse").over(series) * (1 + 1e-9)
    return (errors.withColumn("_rarity", F.when(near, rarity))
            .select(*keys, "refit_every", "scored",
                    F.when(every == 0, F.lit(1)).otherwise(F.ceil(F.col("scored") / every)).cast("bigint").alias("fits"),
                    "rmse", "mae",
                    F.coalesce(F.col("_rarity") == F.max("_rarity").over(series), F.lit(False)).alias("best")))
