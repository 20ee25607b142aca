"""Per-series linear models from sufficient statistics.

Least squares, ridge, lasso and elastic net objectives depend on the data
only through each series' sums: count, feature sums, target sum and the
cross-products of features and target. Those are one grouped aggregation
(combined map-side, so a hot series costs no more than its share of the
scan). The per-series solve then runs on the small aggregated table, one
row per series, with NumPy inside ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.numeric import dot
from candlewick.models.trees import dealt
from candlewick.session import active_session, ship_package
from candlewick.operators.series import SERIES

# Model settings by name: ridge alpha (sum of squares objective), lasso and
# elastic-net alpha and l1 ratio (mean objective with 1 / (2m)).
LINEAR_MODELS = {
    "linear": {"kind": "ols"},
    "ridge": {"kind": "ridge", "alpha": 1.0},
    "lasso": {"kind": "enet", "alpha": 1e-3, "l1_ratio": 1.0},
    "elastic_net": {"kind": "enet", "alpha": 1e-3, "l1_ratio": 0.5},
}


def gram_stats(samples: DataFrame, size: int, x_col: str = "z", y_col: str = "y",
               keys: Sequence[str] = SERIES, weight_col: str | None = None) -> DataFrame:
    """Per series: ``m`` (total weight), ``sx`` (feature sums), ``sy``,
    ``syy``, ``sxy`` and the upper triangle of ``sxx`` packed row by row."""
    keys = list(keys)
    x = F.col(x_col)
    wt = F.col(weight_col) if weight_col else F.lit(1.0)
    y = F.col(y_col)
    aggs = [F.sum(wt).alias("m"), F.sum(wt * y).alias("sy"), F.sum(wt * y * y).alias("syy")]
    aggs += [F.sum(wt * x[i]).alias(f"_sx{i}") for i in range(size)]
    aggs += [F.sum(wt * x[i] * y).alias(f"_sxy{i}") for i in range(size)]
    aggs += [F.sum(wt * x[i] * x[j]).alias(f"_sxx{i}_{j}") for i in range(size) for j in range(i, size)]
    g = samples.groupBy(*keys).agg(*aggs)
    return g.select(
        *keys, "m", "sy", "syy",
        F.array(*[F.col(f"_sx{i}") for i in range(size)]).alias("sx"),
        F.array(*[F.col(f"_sxy{i}") for i in range(size)]).alias("sxy"),
        F.array(*[F.col(f"_sxx{i}_{j}") for i in range(size) for j in range(i, size)]).alias("sxx"))


def summed(samples: DataFrame, size: int, x_col: str, y_col: str, keys: Sequence[str]) -> DataFrame:
    """``gram_stats`` as one array ``sums`` of ``sums_length(size)`` numbers, which windows can add up."""
    return gram_stats(samples, size, x_col, y_col, keys).select(
        *keys, F.concat(F.array("m", "sy", "syy"), "sx", "sxy", "sxx").alias("sums"))


def sums_length(size: int) -> int:
    return 3 + 2 * size + size * (size + 1) // 2


def _unpack(sxx, size: int) -> np.ndarray:
    g = np.zeros((size, size))
    g[np.triu_indices(size)] = np.asarray(sxx, dtype=float)
    return g + np.triu(g, 1).T


def _coordinate_descent(G: np.ndarray, c: np.ndarray, l1: float, l2: float,
                        tol: float = 1e-14, max_iter: int = 100_000) -> np.ndarray:
    """Minimise 0.5 w'Gw - c'w + l1 |w|_1 + 0.5 l2 |w|^2 exactly (to ``tol``)."""
    w = np.zeros_like(c)
    diag = np.diag(G)
    for _ in range(max_iter):
        w_max = 0.0
        d_max = 0.0
        for j in range(len(c)):
            if diag[j] + l2 <= 0:
                continue
            rho = c[j] - G[j] @ w + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (diag[j] + l2)
            d_max = max(d_max, abs(new - w[j]))
            w[j] = new
            w_max = max(w_max, abs(new))
        if d_max <= tol * max(w_max, 1.0):
            return w
    # Rounding can keep the last digits moving; anything more is no minimum.
    if d_max > 1e-9 * max(w_max, 1.0):
        raise ArithmeticError(f"no minimum after {max_iter} sweeps")
    return w


def solve(m: float, sx, sy: float, sxy, sxx, size: int, spec: dict):
    """Intercept and weights of one series from its sums."""
    sx = np.asarray(sx, dtype=float)
    sxy = np.asarray(sxy, dtype=float)
    mean_x = sx / m
    mean_y = sy / m
    # Centred cross-products.
    C = _unpack(sxx, size) - m * np.outer(mean_x, mean_x)
    cy = sxy - m * mean_x * mean_y
    kind = spec["kind"]
    if kind == "ols":
        w = np.linalg.pinv(C, rcond=1e-12, hermitian=True) @ cy
    elif kind == "ridge":
        w = np.linalg.solve(C + spec["alpha"] * np.eye(size), cy)
    elif kind == "enet":
        a, r = spec["alpha"], spec["l1_ratio"]
        w = _coordinate_descent(C / m, cy / m, a * r, a * (1.0 - r))
    else:
        raise ValueError(f"unknown linear model kind {kind!r}")
    return float(mean_y - mean_x @ w), [float(v) for v in w]


def fit_linear(stats: DataFrame, size: int, model: str | dict = "linear",
               keys: Sequence[str] = SERIES) -> DataFrame:
    """Coefficients per series (``intercept``, ``weights``) from ``gram_stats``."""
    keys = list(keys)
    spec = LINEAR_MODELS[model] if isinstance(model, str) else model
    key_fields = [f for f in stats.schema.fields if f.name in keys]
    out_schema = T.StructType([*key_fields, T.StructField("intercept", T.DoubleType()),
                               T.StructField("weights", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                r = rec._asdict()
                if not r["m"] or r["m"] <= 0:
                    continue
                b, w = solve(r["m"], r["sx"], r["sy"], r["sxy"], r["sxx"], size, spec)
                rows.append({**{k: r[k] for k in keys}, "intercept": b, "weights": w})
            yield pd.DataFrame(rows, columns=[f.name for f in out_schema.fields])

    ship_package(active_session())
    return dealt(stats.select(*keys, "m", "sx", "sy", "sxy", "sxx"), keys).mapInPandas(run, out_schema)


def predict_linear(samples: DataFrame, coefs: DataFrame, x_col: str = "z",
                   keys: Sequence[str] = SERIES) -> DataFrame:
    """Add ``y_pred`` = intercept + x . weights."""
    keys = list(keys)
    return (samples.join(coefs, keys)
            .withColumn("y_pred", F.col("intercept") + dot(F.col(x_col), F.col("weights")))
            .drop("intercept", "weights"))
