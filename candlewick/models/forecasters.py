"""One interface for all forecasting models, built-in or supplied by the caller.

A model has ``fit(train)``, which returns an object with ``predict(rows)``. ``train`` are lag
samples (``features``, oldest first, their standardized form ``z``, the next close ``y`` and
``last_input``) keyed by series and time; ``predict`` adds ``y_pred`` to test samples or to the
newest windows. Built-in fitted models can also be saved and loaded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.models import kernel, knn, linear, trees
from candlewick.operators import features, scaling
from candlewick.operators.series import SERIES
from candlewick.session import checkpoint_root
from candlewick.sources import fs

REGRESSORS = ["linear", "ridge", "lasso", "elastic_net", "svr_rbf", "knn", "random_forest",
              "hist_gbdt"]


class Fitted(Protocol):
    def predict(self, rows: DataFrame) -> DataFrame: ...


class Model(Protocol):
    def fit(self, train: DataFrame) -> Fitted: ...


@dataclass
class BuiltIn:
    """A fitted built-in model: one table with a row or more for each series, and settings."""

    kind: str
    table: DataFrame
    settings: dict

    def predict(self, rows: DataFrame) -> DataFrame:
        return _KINDS[self.kind](rows, self.table, **self.settings)


def _predict_nearest(rows: DataFrame, train: DataFrame, k: int) -> DataFrame:
    return rows.join(knn.knn_predict(train, rows, k).select(*SERIES, "time", "y_pred"), [*SERIES, "time"])


_KINDS: dict[str, Callable[..., DataFrame]] = {
    "linear": linear.predict_linear,
    "kernel": kernel.predict_kernel,
    "nearest": _predict_nearest,
    "trees": lambda rows, ensemble: trees.predict_trees(ensemble, rows),
}


@dataclass
class BuiltInModel:
    """A built-in model by name, with the settings of its learner."""

    name: str
    size: int
    trees_count: int = 300
    n_features: int = 100
    k: int = 5
    seed: int = 42
    boosting: dict | None = None

    def fit(self, train: DataFrame) -> BuiltIn:
        if self.name in linear.LINEAR_MODELS:
            stats = linear.gram_stats(train, self.size, "z", "y")
            # One small row per series, fitted once for all forecasts.
            return BuiltIn("linear", linear.fit_linear(stats, self.size, self.name).checkpoint(), {})
        if self.name == "svr_rbf":
            waves = kernel.random_waves(self.size, self.n_features, seed=self.seed)
            return BuiltIn("kernel", kernel.fit_kernel(train, waves), {"waves": waves})
        if self.name == "knn":
            return BuiltIn("nearest", train.select(*SERIES, "time", "z", "y"), {"k": self.k})
        if self.name == "random_forest":
            return BuiltIn("trees", trees.fit_forest(train, self.trees_count, self.seed), {})
        if self.name == "hist_gbdt" or self.name.startswith("boosted_"):
            preset = self.boosting or ("hist" if self.name == "hist_gbdt" else self.name.removeprefix("boosted_"))
            return BuiltIn("trees", trees.fit_boosted(train, preset, self.seed), {})
        raise ValueError(f"unknown model {self.name!r}")


def built_in(names: Iterable[str] = REGRESSORS, size: int = 8, **settings) -> dict[str, Model]:
    return {name: BuiltInModel(name, size, **settings) for name in names}


def fit_model(name: str, train: DataFrame, size: int, **settings) -> BuiltIn:
    return BuiltInModel(name, size, **settings).fit(train)


def fit_all(models: Mapping[str, Model], train: DataFrame) -> dict[str, Fitted]:
    """Fit independent models as concurrent Spark jobs."""
    checkpoint_root(train.sparkSession)
    with ThreadPoolExecutor(max(1, len(models))) as pool:
        return dict(zip(models, pool.map(lambda model: model.fit(train), models.values())))


def predict_all(fitted: Mapping[str, Fitted], rows: DataFrame, *cols) -> DataFrame:
    """Every model's forecasts for ``rows``, tagged by ``model``: series, model and ``cols``."""
    out = None
    for name, model in fitted.items():
        part = model.predict(rows).select(*SERIES, F.lit(name).alias("model"), *cols)
        out = part if out is None else out.unionByName(part)
    return out


def prepare_samples(candles: DataFrame, lags: int = 8, ratio: float = 0.8):
    """Split, standardized lag samples of series with both sides non-empty,
    and the standardization statistics.

    The split samples feed three plans (side counts, statistics and the
    scaled rows); they are checkpointed once so that the candles are read,
    numbered and windowed once rather than three times."""
    checkpoint_root(candles.sparkSession)
    s = features.split_samples(features.lag_samples(candles, lags), ratio).checkpoint()
    sides = s.groupBy(*SERIES).agg(F.count_if("train").alias("_tr"),
                                   F.count_if(~F.col("train")).alias("_te"))
    s = s.join(sides.where((F.col("_tr") > 0) & (F.col("_te") > 0)).select(*SERIES), SERIES,
               "left_semi")
    stats = scaling.zscore_stats(s, lags)
    return scaling.apply_zscore(s, stats), stats


@dataclass
class SavedModels:
    """Models as loaded from a folder, with the scaling they were fitted under."""

    fitted: dict[str, BuiltIn]
    scaler: DataFrame
    record: dict

    def newest_windows(self, candles: DataFrame) -> DataFrame:
        """The newest full window of each series that was fitted, scaled as in training."""
        latest = features.latest_window(candles, self.record["lags"])
        return scaling.apply_zscore(latest, self.scaler)


def save_models(spark: SparkSession, fitted: Mapping[str, Fitted], scaler: DataFrame, path: str,
                record: dict) -> dict[str, str]:
    """Write each built-in model's table, the scaler and a run record that lists the models and
    their settings. Models of the caller's own are left out. Returns name -> folder."""
    kept = {name: model for name, model in fitted.items() if isinstance(model, BuiltIn)}
    for name, model in kept.items():
        model.table.write.mode("overwrite").parquet(os.path.join(path, name))
    scaler.write.mode("overwrite").parquet(os.path.join(path, "scaler"))
    whole = record | {"models": {name: {"kind": m.kind, "settings": m.settings} for name, m in kept.items()}}
    spark.createDataFrame([(json.dumps(whole, sort_keys=True),)], "record string").coalesce(1) \
        .write.mode("overwrite").text(os.path.join(path, "run_record"))
    return {name: os.path.join(path, name) for name in kept}


def load_models(spark: SparkSession, path: str, names: Iterable[str] | None = None,
                series: Iterable[tuple[str, str]] = ()) -> SavedModels:
    """Load saved models, all of them by default. Nothing is fitted. A name or one of the ``series``
    (symbol, timeframe) that was never saved is a ``KeyError``."""
    if not fs.exists(spark, os.path.join(path, "run_record")):
        raise KeyError(f"no models were saved in {path}")
    record = json.loads(spark.read.text(os.path.join(path, "run_record")).first()[0])
    saved = record["models"]
    names = list(saved if names is None else names)
    if missing := [name for name in names if name not in saved]:
        raise KeyError(f"models never saved: {missing}")
    scaler = spark.read.parquet(os.path.join(path, "scaler"))
    for symbol, timeframe in series:
        if scaler.where((F.col("symbol") == symbol) & (F.col("timeframe") == timeframe)).isEmpty():
            raise KeyError(f"no models were saved for {symbol} {timeframe}")
    fitted = {name: BuiltIn(saved[name]["kind"], spark.read.parquet(os.path.join(path, name)), saved[name]["settings"])
              for name in names}
    return SavedModels(fitted, scaler, record)
