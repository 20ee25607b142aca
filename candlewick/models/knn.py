"""Exact k-nearest-window regression by a widening grid search.

Every window ``x`` of length ``L`` is projected on two orthonormal
directions: the mean direction (all ones over sqrt(L)), which carries the
price level, and the centred linear ramp, which carries the slope. For a
unit direction ``u``, ``|u.(a - b)| <= |a - b|``, so a training window
within distance ``r`` of a query lies within ``r`` of it on both
projections, that is in one of the 3 x 3 grid cells of side ``r`` around
the query's cell.

The search runs in rounds. Round ``i`` uses ``r = r0 * 2**i`` (``r0`` per
series from its training count and projection range): each unresolved
query emits its nine cells, joins the training windows binned by the same
``r`` on (series, cell), keeps the candidates with exact distance ``<= r``
and ranks them. A query is resolved once ``min(k, n_train)`` candidates lie
within ``r``: every training window at or under that distance was searched,
so its best ``k`` (ties at the ``k``-th place to the earlier time) are
exact. The rest go to the next round with a doubled radius. Work follows
the neighbourhood of each query rather than the length of its series, a
grid cell never holds more than the windows within one radius of each
other, and no task holds a whole series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.series import SERIES
from candlewick.session import checkpoint_root

GROWTH = 4.0
# Relative slack on cell bounds so rounding in the projections never drops
# a window whose distance is exactly the radius.
SLACK = 1e-9


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)


def _projections(df: DataFrame, x_col: str) -> DataFrame:
    x = F.col(x_col)
    n = F.size(x).cast("double")
    mean_dir = _sum(x) / F.sqrt(n)
    centre = (n - 1.0) / 2.0
    ramp_norm = F.sqrt(n * (n * n - 1.0) / 12.0)
    ramp = F.when(n > 1, _sum(F.transform(x, lambda v, i: v * (i.cast("double") - centre)))
                  / ramp_norm).otherwise(F.lit(0.0))
    return df.withColumns({"_p1": mean_dir, "_p2": ramp,
                           "_norm": F.sqrt(_sum(F.transform(x, lambda v: v * v)))})


def _series_radius(train: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Per series: training count, largest window norm and the first radius,
    the spacing that holds about ``k`` windows along the level projection."""
    s = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ntr"),
                                 (F.max("_p1") - F.min("_p1")).alias("_span"),
                                 F.max("_norm").alias("_rmax"))
    floor_r = F.lit(SLACK) * (F.lit(1.0) + F.col("_rmax"))
    r0 = F.greatest(F.col("_span") * F.lit(4.0 * k) / F.col("_ntr"), floor_r)
    return s.select(*keys, "_ntr", "_rmax", r0.alias("_r0"))


def _cells(p: Column, r: Column) -> Column:
    reach = r * (1.0 + SLACK) + F.lit(SLACK)
    return F.sequence(F.floor((p - reach) / r), F.floor((p + reach) / r))


def knn_candidates(train: DataFrame, queries: DataFrame, k: int = 5, x_col: str = "z",
                   keys: Sequence[str] = SERIES, max_rounds: int = 64,
                   exact: bool = True) -> DataFrame:
    """Per query (keys, ``time``): its ``k`` nearest training windows of the
    same series (all of them if fewer) as rows with ``dist`` (squared
    Euclidean), ``nb_time`` and ``nb_y``. Queries of series without training
    windows have no rows.

    With ``exact=False`` the search stops after ``max_rounds``: queries still
    unresolved then take the ``k`` nearest of all windows in their nine cells,
    fewer or none if the cells hold fewer."""
    keys = list(keys)
    spark = train.sparkSession
    checkpoint_root(spark)
    tr = _projections(train.select(*keys, "time", x_col, "y"), x_col)
    radius = _series_radius(tr, keys, k)
    tr = tr.join(radius.select(*keys, "_r0"), keys).persist()
    need = F.least(F.lit(k), F.col("_ntr"))
    pending = (_projections(queries.select(*keys, "time", x_col), x_col)
               .join(radius, keys)
               .select(*keys, F.col("time").alias("qt"), F.col(x_col).alias("_qx"), "_p1", "_p2",
                       "_norm", "_ntr", "_rmax", "_r0", need.alias("_need"))
               .checkpoint())
    found: list[DataFrame] = []
    for i in range(max_rounds):
        scale = F.lit(math.pow(GROWTH, i))
        q = pending.withColumn("_r", F.col("_r0") * scale)
        q = (q.withColumn("_c1", F.explode(_cells(F.col("_p1"), F.col("_r"))))
             .withColumn("_c2", F.explode(_cells(F.col("_p2"), F.col("_r")))))
        t_r = F.col("_r0") * scale
        t = tr.select(*keys, F.col("time").alias("nb_time"), F.col(x_col).alias("_tx"),
                      F.col("y").alias("nb_y"), F.floor(F.col("_p1") / t_r).alias("_c1"),
                      F.floor(F.col("_p2") / t_r).alias("_c2"))
        sq = F.zip_with("_qx", "_tx", lambda a, b: (a - b) * (a - b))
        last = not exact and i == max_rounds - 1
        within = q.join(t, [*keys, "_c1", "_c2"]).withColumn("dist", _sum(sq))
        if last:
            within = within.withColumn("_need", F.lit(0))
        else:
            within = within.where(F.col("dist") <= F.col("_r") * F.col("_r"))
        best = Window.partitionBy(*keys, "qt").orderBy("dist", "nb_time")
        top = (within.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k)
               .withColumn("_got", F.count(F.lit(1)).over(Window.partitionBy(*keys, "qt")))
               .select(*keys, "qt", "dist", "nb_time", "nb_y", "_got", "_need")
               .checkpoint())
        done = top.where(F.col("_got") >= F.col("_need"))
        found.append(done.select(*keys, F.col("qt").alias("time"), "dist", "nb_time", "nb_y"))
        pending = (pending.join(done.select(*keys, "qt").distinct(), [*keys, "qt"], "left_anti")
                   .checkpoint())
        if last or pending.isEmpty():
            break
    else:
        raise RuntimeError("nearest-window search did not settle")
    tr.unpersist()
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def knn_predict(train: DataFrame, queries: DataFrame, k: int = 5, x_col: str = "z",
                keys: Sequence[str] = SERIES) -> DataFrame:
    """``y_pred``: mean target of the ``k`` nearest training windows (all
    of them if fewer), with ``mean_dist`` the mean Euclidean distance."""
    keys = list(keys)
    cands = knn_candidates(train, queries, k, x_col, keys)
    return cands.groupBy(*keys, "time").agg(F.avg("nb_y").alias("y_pred"),
                                            F.avg(F.sqrt("dist")).alias("mean_dist"),
                                            F.count(F.lit(1)).alias("neighbours"))
