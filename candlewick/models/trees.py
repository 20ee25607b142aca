"""Tree ensembles for each series.

A series' training rows are dealt into shards of bounded size by a hash of their time, and
every tree is grown to the end within one task on the rows of one shard. A short series is
one shard, so each tree sees all of it; the trees of a forest on a long series are spread
over its shards, and a boosted model is the mean of one model for each shard. Which rows and
random numbers a tree gets depends on the data alone, not on the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.models.growth import grow_boosted, grow_forest, packed, summed, unpacked
from candlewick.operators.series import SERIES
from candlewick.session import checkpoint_root, ship_package

#: Training rows of a shard at most (but for chance), trees of a forest that one task
#: grows, and rows that one task forecasts.
SHARD_ROWS, TASK_TREES, TASK_ROWS = 50_000, 25, 20_000

BOOSTED_PRESETS = {
    "hist": {"rounds": 500, "rate": 0.05, "depth": 5, "least_rows": 20},
    "sampled": {"rounds": 100, "rate": 0.1, "depth": 5, "rows_share": 0.8, "features_share": 0.8},
    "default": {"rounds": 100, "rate": 0.1, "depth": 6},
}

_PART = ["_shard", "_part"]
_ENSEMBLE = "roots binary, nodes binary, weight double, low double, high double"


def _fields(df: DataFrame, keys: Sequence[str], more: str) -> T.StructType:
    return T.StructType([df.schema[k] for k in keys] + T.StructType.fromDDL(more).fields)


def _parts_of(rows: DataFrame, keys: list[str], size: int, name: str) -> DataFrame:
    """How many parts of about ``size`` rows each series needs."""
    return rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))


def dealt(rows: DataFrame, by: list[str]) -> DataFrame:
    """Groups dealt to a fixed number of tasks. They are small but take long, and adaptive
    execution would put many of them into one task. It also does so if rows already lie by ``by`` in
    as many partitions, since Spark then leaves this step out; hence one more than a shuffle has."""
    spark = rows.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")) + 1, 4 * spark.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *by)


def _learn(train: DataFrame, keys: Sequence[str], features: str, trees: int | None, grow) -> DataFrame:
    """``grow(x, y, numbers of its trees, shard)`` for each shard, in tasks of ``TASK_TREES`` trees if
    ``trees`` are to be spread over the shards. The result is checkpointed, so that no
    forecast grows the trees again."""
    keys = list(keys)
    checkpoint_root(train.sparkSession)
    ship_package(train.sparkSession)
    own = F.greatest(F.lit(1), F.ceil(F.lit(trees or 1) / F.col("_shards"))).cast("int")
    rows = (train.select(*keys, F.col("time").alias("_time"), F.col(features).alias("_x"), F.col("y").alias("_y"))
            .join(_parts_of(train, keys, SHARD_ROWS, "_shards").withColumn("_trees", own), keys)
            .withColumn("_shard", F.pmod(F.xxhash64("_time"), "_shards").cast("int"))
            .withColumn("_part", F.explode(F.sequence(F.lit(0), F.floor((F.col("_trees") - 1) / TASK_TREES).cast("int")))))

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_time", "_y"])
        x, y = np.stack(group["_x"].to_numpy()).astype(float), group["_y"].to_numpy(float)
        first = key[-1] * TASK_TREES
        numbers = range(first, min(first + TASK_TREES, int(group["_trees"].iloc[0])))
        roots, nodes = grow(x, y, numbers, int(key[-2]))
        inside = trees is not None
        return pd.DataFrame([(*key, roots.tobytes(), packed(nodes), float(len(numbers)),
                              y.min() if inside else -np.inf, y.max() if inside else np.inf)])

    return dealt(rows, [*keys, *_PART]).groupBy(*keys, *_PART).applyInPandas(
        run, _fields(train, keys, f"_shard int, _part int, {_ENSEMBLE}")).checkpoint()


def fit_forest(train: DataFrame, trees: int = 300, seed: int = 42, keys: Sequence[str] = SERIES,
               features: str = "features") -> DataFrame:
    """A random forest for each series: bootstrap samples, every feature at every split, no limit
    of depth. A series with more than ``trees`` shards gets a tree for each."""
    return _learn(train, keys, features, trees,
                  lambda x, y, numbers, shard: grow_forest(x, y, [[seed, shard, n] for n in numbers]))


def fit_boosted(train: DataFrame, preset: str | dict = "hist", seed: int = 42, keys: Sequence[str] = SERIES,
                features: str = "features") -> DataFrame:
    """Boosted trees for each series, with the settings of a named preset or given ones."""
    settings = BOOSTED_PRESETS[preset] if isinstance(preset, str) else preset
    return _learn(train, keys, features, None,
                  lambda x, y, numbers, shard: grow_boosted(x, y, seed=seed + shard, **settings))


def predict_trees(ensemble: DataFrame, rows: DataFrame, keys: Sequence[str] = SERIES,
                  features: str = "features") -> DataFrame:
    """``rows`` with ``y_pred``; rows are told apart by their ``time``. A forest's forecasts stay within
    the range of its training targets. Series without a model have no rows."""
    keys = list(keys)
    ship_package(rows.sparkSession)
    blocks = _parts_of(rows, keys, TASK_ROWS, "_blocks")
    models = ensemble.select(*[F.col(c).alias(c) for c in (*keys, *_PART)])
    asked = (rows.select(*keys, F.col("time").alias("_time"), F.col(features).alias("_x")).join(blocks, keys)
             .withColumn("_block", F.pmod(F.xxhash64("_time"), "_blocks").cast("int")).join(models, keys))
    there = (ensemble.select(*[F.col(c).alias(c) for c in ensemble.columns])
             .join(blocks.select(*[F.col(c).alias(c) for c in blocks.columns]), keys)
             .withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))

    def run(key: tuple, group: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({**{k: group[k] for k in (*keys, *_PART)}, "_time": group["_time"]})
        if not len(group) or not len(model):
            return out.assign(_sum=0.0, weight=0.0, low=0.0, high=0.0).head(0)
        one = model.iloc[0]
        total = summed(np.frombuffer(one["roots"], np.int32), unpacked(one["nodes"]),
                       np.stack(group["_x"].to_numpy()).astype(float))
        return out.assign(_sum=total, weight=one["weight"], low=one["low"], high=one["high"])

    by = [*keys, *_PART, "_block"]
    parts = dealt(asked, by).groupBy(*by).cogroup(dealt(there, by).groupBy(*by)).applyInPandas(
        run, _fields(ensemble, keys, "_shard int, _part int, _time timestamp, _sum double, weight double, low double, high double"))
    # Added up in a fixed order, so that reruns give the same last digits.
    ordered = F.array_sort(F.collect_list(F.struct(*_PART, "_sum")))
    total = F.aggregate(ordered, F.lit(0.0), lambda acc, p: acc + p["_sum"]) / F.sum("weight")
    found = parts.groupBy(*keys, F.col("_time").alias("time")).agg(
        F.greatest(F.min("low"), F.least(F.max("high"), total)).alias("y_pred"))
    return rows.join(found, [*keys, "time"])
