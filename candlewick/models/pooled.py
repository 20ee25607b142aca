"""Forecasts for new series by a least-squares model of all other series.

Closes are taken relative to the newest one, so that series of any price level share a model. Each
series' pooled model may use what all others showed before its own holdout begins. Its sums are
those of all samples up to that time less the series' own: samples are added up per time, then per
time block, so all pooled models together cost one pass and no series meets another in a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numeric import dot
from candlewick.models.linear import summed, sums_length
from candlewick.operators import features
from candlewick.operators.series import SERIES, TIME_BLOCK_SECONDS, floor_ratio, number_rows
from candlewick.session import checkpointed, ship_package

# Shares below which a spread, or what the other features leave of it, is rounding.
_NO_SPREAD, _DEPENDENT = 1e-12, 1e-10


def unique_fit(sums: Sequence[float] | None, whole: Sequence[float] | None, size: int) -> list[float] | None:
    """Intercept and weights of least squares from its sums, None unless the solution is unique.
    ``whole`` are the sums that these were subtracted from, which set the size of rounding errors."""
    if sums is None or sums[0] < size + 1:
        return None
    values, upper = np.asarray(sums, float), np.triu_indices(size)
    m, mean_y, mean = values[0], values[1] / values[0], values[3 : 3 + size] / values[0]
    squares, most = np.zeros((size, size)), np.zeros((size, size))
    squares[upper], most[upper] = values[3 + 2 * size :], np.asarray(whole, float)[3 + 2 * size :]
    spread = np.triu(squares) + np.triu(squares, 1).T - m * np.outer(mean, mean)
    sd = np.sqrt(np.maximum(np.diag(spread), 0))
    if not np.all(sd**2 > _NO_SPREAD * np.diag(most)):
        return None
    related = spread / np.outer(sd, sd)
    if np.linalg.eigvalsh(related)[0] <= _DEPENDENT:
        return None
    weights = np.linalg.solve(related, (values[3 + size : 3 + 2 * size] - m * mean * mean_y) / sd) / sd
    return [float(mean_y - mean @ weights), *weights.tolist()]


def _relative(df: DataFrame) -> DataFrame:
    """Add ``x``: the older closes of a window relative to its last, null if that is not positive."""
    last = F.element_at("features", -1)
    older = F.slice("features", 1, F.size("features") - 1)
    return df.withColumn("x", F.when(last > 0, F.transform(older, lambda v: v / last - 1)))


def sums_until(samples: DataFrame, times: DataFrame, size: int, block_seconds: int = TIME_BLOCK_SECONDS) -> DataFrame:
    """For each distinct ``time`` in ``times``, the sums (``known``) of all samples before it."""
    count = sums_length(size)
    asked = times.select("time").distinct().withColumn("asked", F.lit(True))
    events = checkpointed(
        summed(samples, size, "x", "target", ["time"]).withColumn("asked", F.lit(False))
        .unionByName(asked, allowMissingColumns=True)
        .withColumn("block", F.floor(F.unix_seconds("time") / block_seconds)))

    def added(window: Window) -> Column:
        return F.array(*[F.coalesce(F.sum(F.col("sums")[i]).over(window), F.lit(0.0)) for i in range(count)])

    # One row for each time block of the whole history goes through a single task.
    blocks = events.groupBy("block").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(count)]).alias("sums"))
    earlier = blocks.select("block", added(
        Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    inside = Window.partitionBy("block").orderBy(F.unix_micros("time")).rangeBetween(Window.unboundedPreceding, -1)
    return (events.withColumn("_inside", added(inside)).where("asked").join(earlier, "block")
            .select("time", F.zip_with("_earlier", "_inside", lambda a, b: a + b).alias("known")))


def _fit_both(table: DataFrame, size: int, keys: list[str]) -> DataFrame:
    """``own_model`` and ``pooled_model`` of each series, null where they are not unique."""
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[keys].assign(
                own_model=[unique_fit(own, own, size) for own in batch["own"]],
                pooled_model=[unique_fit(others, known, size) for others, known in zip(batch["others"], batch["known"])])

    ship_package(table.sparkSession)
    types = dict(table.dtypes)
    schema = ", ".join([*(f"`{key}` {types[key]}" for key in keys), "own_model array<double>", "pooled_model array<double>"])
    return table.select(*keys, "own", "others", "known").mapInPandas(fit, schema)


def _forecast(model: str, last: str) -> Column:
    weights = F.slice(model, 2, F.size(model) - 1)
    return F.when(F.col(model).isNotNull(), F.col(last) * (1 + F.col(model)[0] + dot(F.col("x"), weights)))


def pooled_forecasts(candles: DataFrame, lags: int = 8, ratio: float = 0.8, keys: Sequence[str] = SERIES,
                     block_seconds: int = TIME_BLOCK_SECONDS) -> DataFrame:
    """The next close of each series by a model of all others, and its holdout errors beside others'.

    One row per series with at least ``lags`` closes: ``scored`` holdout samples, ``pooled_samples``
    of other series behind its model, RMSE of the pooled model, of the series' own and of repeating
    the last close, and ``next_pred``. Windows whose last close is not positive are left out; a
    model without a unique solution gives nulls."""
    keys, size = list(keys), lags - 1
    samples = features.lag_samples(candles, lags, keys).where("last_input > 0").select(
        *keys, "time", "features", "last_input", "y", (F.col("y") / F.col("last_input") - 1).alias("target"))
    samples = checkpointed(_relative(number_rows(samples, keys, rn_col="k", n_col="m"))
                           .withColumn("trained", floor_ratio(F.col("m"), ratio)).drop("features"))
    begins = samples.where("k = trained + 1").select(*keys, F.col("time").alias("begin"))
    # Series without samples of their own learn from everything there is.
    newest = _relative(features.latest_window(candles, lags, keys)).drop("time").join(begins, keys, "left").withColumn(
        "time", F.coalesce("begin", F.lit("9999-12-31").cast("timestamp")))
    own = summed(samples.where("k <= trained"), size, "x", "target", keys).withColumnRenamed("sums", "own")
    before = summed(samples.join(begins, keys).where("time < begin"), size, "x", "target", keys)
    others = F.when(F.col("sums").isNull(), F.col("known")).otherwise(
        F.zip_with("known", "sums", lambda a, b: a - b))
    table = checkpointed(newest.join(sums_until(samples, newest, size, block_seconds), "time")
                         .join(own, keys, "left").join(before, keys, "left").withColumn("others", others))
    models = checkpointed(_fit_both(table, size, keys))

    def rmse(forecast: Column) -> Column:
        return F.sqrt(F.avg(F.pow(forecast - F.col("y"), 2)))

    errors = samples.where("k > trained").join(models, keys).groupBy(*keys).agg(
        F.count("*").alias("scored"), rmse(_forecast("pooled_model", "last_input")).alias("pooled_rmse"),
        rmse(_forecast("own_model", "last_input")).alias("own_rmse"), rmse(F.col("last_input")).alias("naive_rmse"))
    return table.join(models, keys).join(errors, keys, "left").select(
        *keys, F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"),
        F.col("others")[0].cast("bigint").alias("pooled_samples"), "pooled_rmse", "own_rmse", "naive_rmse",
        _forecast("pooled_model", "last_close").alias("next_pred"))
