"""Weighted cross-product sums per series for wide feature vectors.

Each task sums ``x'Wx``, ``x'Wy`` and friends per series over its whole
partition with NumPy and emits one row per series it saw; the partial sums
are then added element by element in an ordinary grouped aggregation over
(series, position), so no group ever gathers more than one value per task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.session import active_session, ship_package
from candlewick.operators.series import SERIES


def weighted_gram(df: DataFrame, size: int, x_col: str = "x", y_col: str = "y",
                  w_col: str | None = None, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series: ``m`` (weight total), ``sy``, ``syy``, ``sx``, ``sxy``
    and the full ``sxx`` flattened row by row."""
    keys = list(keys)
    wt = F.col(w_col) if w_col else F.lit(1.0)
    src = df.select(*keys, F.col(x_col).alias("_x"), F.col(y_col).cast("double").alias("_y"),
                    wt.cast("double").alias("_w"))
    key_fields = [f for f in src.schema.fields if f.name in keys]
    width = 3 + 2 * size + size * size
    schema = T.StructType([*key_fields, T.StructField("_p", T.ArrayType(T.DoubleType()))])

    def partial(batches):
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, g in pdf.groupby(keys, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                x = np.stack(g["_x"].to_numpy()).astype(float)
                y = g["_y"].to_numpy(dtype=float)
                w = g["_w"].to_numpy(dtype=float)
                xw = x * w[:, None]
                vec = np.concatenate([[w.sum(), (w * y).sum(), (w * y * y).sum()],
                                      xw.sum(axis=0), xw.T @ y, (xw.T @ x).ravel()])
                acc[key] = acc[key] + vec if key in acc else vec
        rows = [{**dict(zip(keys, k)), "_p": v.tolist()} for k, v in acc.items()]
        yield pd.DataFrame(rows, columns=[*keys, "_p"])

    ship_package(active_session())
    parts = src.mapInPandas(partial, schema)
    summed = (parts.select(*keys, F.posexplode("_p").alias("_i", "_v"))
              .groupBy(*keys, "_i").agg(F.sum("_v").alias("_v")))
    whole = summed.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_i", "_v"))).alias("_a"))
    v = F.transform("_a", lambda e: e["_v"])
    return whole.select(
        *keys, F.element_at(v, 1).alias("m"), F.element_at(v, 2).alias("sy"),
        F.element_at(v, 3).alias("syy"),
        F.slice(v, 4, size).alias("sx"), F.slice(v, 4 + size, size).alias("sxy"),
        F.slice(v, 4 + 2 * size, size * size).alias("sxx"),
    ).where(F.size(v) == width)
