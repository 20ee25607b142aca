"""Per-series scaling: min-max to the training range, its inverse, and
z-scores of lag features. Statistics are small per-series tables joined back
on the series key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.series import SERIES, floor_ratio, series_rows

OHLCV = ["open", "high", "low", "close", "volume"]


def minmax_stats(rows: DataFrame, cols: Sequence[str], fit_mask=None,
                 keys: Sequence[str] = SERIES) -> DataFrame:
    """Wide per-series table with ``{col}_min`` and ``{col}_max``."""
    keys = list(keys)
    fit = rows if fit_mask is None else rows.where(fit_mask)
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}_min"),
                 F.max(F.col(c).cast("double")).alias(f"{c}_max")]
    return fit.groupBy(*keys).agg(*aggs)


def long_stats(stats: DataFrame, cols: Sequence[str], keys: Sequence[str] = SERIES) -> DataFrame:
    """The scaler state as rows: keys, feature, min, max."""
    keys = list(keys)
    parts = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}_min").alias("min"),
                               F.col(f"{c}_max").alias("max")) for c in cols])
    return stats.select(*keys, F.inline(parts))


def _range(c: str):
    span = F.col(f"{c}_max") - F.col(f"{c}_min")
    return F.when(span == 0, F.lit(1.0)).otherwise(span)


def apply_minmax(rows: DataFrame, stats: DataFrame, cols: Sequence[str],
                 keys: Sequence[str] = SERIES, suffix: str = "_s") -> DataFrame:
    """(x - min) / (max - min), a zero range counting as 1; null in series
    without training rows."""
    keys = list(keys)
    joined = rows.join(stats, keys, "left")
    scaled = [((F.col(c).cast("double") - F.col(f"{c}_min")) / _range(c)).alias(f"{c}{suffix}")
              for c in cols]
    extra = [c for c in rows.columns if c not in keys]
    return joined.select(*keys, *extra, *scaled)


def invert_minmax(scaled: Column, stats_prefix: str):
    """x * (max - min) + min for stats columns ``{prefix}_min``/``{prefix}_max``."""
    return scaled * _range(stats_prefix) + F.col(f"{stats_prefix}_min")


def minmax_scale(candles: DataFrame, fit_on: str = "train", ratio: float = 0.8,
                 cols: Sequence[str] = OHLCV, keys: Sequence[str] = SERIES):
    """Scaled series rows and the per-series statistics used."""
    if fit_on not in ("train", "all"):
        raise ValueError("fit_on must be 'train' or 'all'")
    rows = series_rows(candles, cols, keys)
    mask = None if fit_on == "all" else F.col("rn") <= floor_ratio(F.col("n"), ratio)
    stats = minmax_stats(rows, cols, mask, keys)
    scaled = apply_minmax(rows.select(*keys, "time", *cols), stats, cols, keys)
    return scaled.select(*keys, "time", *[f"{c}_s" for c in cols]), stats


def inverse_scale(scaled: DataFrame, stats: DataFrame, col: str = "close",
                  keys: Sequence[str] = SERIES) -> DataFrame:
    keys = list(keys)
    return (scaled.join(stats.select(*keys, f"{col}_min", f"{col}_max"), keys, "left")
            .select(*keys, "time", invert_minmax(F.col(f"{col}_s"), col).alias(f"{col}_back")))


def zscore_stats(samples: DataFrame, size: int, features_col: str = "features",
                 keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series: arrays ``mu`` and ``sd`` (population) of each feature
    position over training samples (``train`` column)."""
    keys = list(keys)
    fit = samples.where("train")
    aggs = []
    for i in range(size):
        v = F.col(features_col)[i]
        aggs += [F.avg(v).alias(f"_mu{i}"), F.stddev_pop(v).alias(f"_sd{i}")]
    g = fit.groupBy(*keys).agg(*aggs)
    return g.select(*keys, F.array(*[F.col(f"_mu{i}") for i in range(size)]).alias("mu"),
                    F.array(*[F.col(f"_sd{i}") for i in range(size)]).alias("sd"))


def apply_zscore(samples: DataFrame, stats: DataFrame, features_col: str = "features",
                 out_col: str = "z", keys: Sequence[str] = SERIES, how: str = "inner") -> DataFrame:
    """z = (x - mu) / sd per position, a zero deviation counting as 1. A left join
    keeps series without training samples, whose z is null."""
    keys = list(keys)
    z = F.zip_with(F.arrays_zip(F.col(features_col), F.col("mu")), F.col("sd"),
                   lambda xm, s: (xm[features_col] - xm["mu"]) /
                   F.when(s == 0, F.lit(1.0)).otherwise(s))
    return samples.join(stats, keys, how).withColumn(out_col, z).drop("mu", "sd")


def standardize(samples: DataFrame, size: int, keys: Sequence[str] = SERIES) -> DataFrame:
    """Add ``z`` to split samples (needs ``features`` and ``train``)."""
    return apply_zscore(samples, zscore_stats(samples, size, keys=keys), keys=keys, how="left")
