"""Accuracy of forecasts against actuals, as grouped aggregates.

Every function takes scored rows with ``y_true`` and ``y_pred`` (and
``last_input`` or ``prob_up`` where needed) and the grouping keys, so the
same metric serves runs, series-and-model groups or model-and-horizon
groups. All are partial (map-side) aggregations; none needs a whole group
in one task except ``diff_direction`` and ``roc_auc``, which order rows
within a group and use the block-spread windows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numeric import sign
from candlewick.operators.series import block_window, native_rows, number_rows, spread_blocks


def _e():
    return F.col("y_true") - F.col("y_pred")


def regression_aggs(prefix: str = "") -> list:
    e = _e()
    mse = F.avg(e * e)
    var = F.var_pop("y_true")
    return [
        F.count(F.lit(1)).alias(f"{prefix}n"),
        mse.alias(f"{prefix}mse"),
        F.sqrt(mse).alias(f"{prefix}rmse"),
        F.avg(F.abs(e)).alias(f"{prefix}mae"),
        F.when(var != 0, F.lit(1.0) - mse / var).alias(f"{prefix}r2"),
    ]


def regression_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, MSE, RMSE, MAE and R squared (null for a constant actual)."""
    return scored.groupBy(*keys).agg(*regression_aggs())


def percentage_errors(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """MAPE over rows with a non-zero actual, sMAPE over rows with a
    non-zero denominator, and the count of zero actuals skipped."""
    e = F.abs(_e())
    y = F.abs(F.col("y_true"))
    denom = y + F.abs(F.col("y_pred"))
    return scored.groupBy(*keys).agg(
        (F.lit(100.0) * F.avg(F.when(y != 0, e / y))).alias("mape"),
        (F.lit(200.0) * F.avg(F.when(denom != 0, e / denom))).alias("smape"),
        F.count_if(F.col("y_true") == 0).alias("skipped"))


def direction_aggs() -> list:
    t = sign(F.col("y_true") - F.col("last_input"))
    p = sign(F.col("y_pred") - F.col("last_input"))
    up_hits = F.count_if((t == 1) & (p == 1))
    down_hits = F.count_if((t == -1) & (p == -1))
    scored = F.count_if(t != 0)
    return [
        F.when(scored > 0, (up_hits + down_hits) / scored).alias("directional_acc"),
        up_hits.alias("up_hits"), down_hits.alias("down_hits"),
        F.count_if((t == 1) & (p != 1)).alias("up_misses"),
        F.count_if((t == -1) & (p != -1)).alias("down_misses"),
    ]


def direction_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Share of rows (flat actuals left out) whose forecast moves the same
    way as the actual from the last input; a flat forecast misses."""
    return scored.groupBy(*keys).agg(*direction_aggs())


def _difference(col: str, order: int, w) -> F.Column:
    """order-th difference of ``col`` at each row, from lags."""
    expr = None
    for j in range(order + 1):
        term = (F.col(col) if j == 0 else F.lag(col, j).over(w)) * \
            F.lit(float((-1) ** j * math.comb(order, j)))
        expr = term if expr is None else expr + term
    return expr


def diff_direction(scored: DataFrame, keys: Sequence[str], order_col: str = "target_time",
                   order: int = 1, min_rows: int = 3) -> DataFrame:
    """Share of successive changes (differenced ``order`` times) of actual
    and forecast with the same sign, both flat counting as a hit; null below
    ``min_rows`` rows."""
    keys = list(keys)
    rows = number_rows(scored.select(*keys, order_col, "y_true", "y_pred"), keys, order_col)
    d = spread_blocks(rows, before=order, after=0)
    w = block_window(keys)
    d = (d.withColumn("_dy", _difference("y_true", order, w))
         .withColumn("_dp", _difference("y_pred", order, w)))
    d = native_rows(d).withColumn("_pair", F.col("rn") > order)
    hit = F.col("_pair") & (sign(F.col("_dy")) == sign(F.col("_dp")))
    g = d.groupBy(*keys).agg(F.count_if("_pair").alias("pairs"), F.count_if(hit).alias("_hits"),
                             F.count(F.lit(1)).alias("_rows"))
    return g.select(*keys, "pairs",
                    F.when((F.col("_rows") >= min_rows) & (F.col("pairs") > 0),
                           F.col("_hits") / F.col("pairs")).alias("accuracy"))


def prediction_detail(scored: DataFrame) -> DataFrame:
    """Per row: true and predicted direction from the last input and a hit
    flag (both flat counts as a hit)."""
    t = sign(F.col("y_true") - F.col("last_input"))
    p = sign(F.col("y_pred") - F.col("last_input"))
    return scored.select("*", t.alias("true_dir"), p.alias("pred_dir"),
                         (t == p).cast("int").alias("hit"))


def forecast_errors(scored: DataFrame) -> DataFrame:
    """Per row: absolute error and absolute percentage error (null for a
    zero actual)."""
    abs_error = F.abs(_e())
    return scored.select("*", abs_error.alias("abs_error"),
                         F.when(F.col("y_true") != 0,
                                F.lit(100.0) * abs_error / F.abs(F.col("y_true"))).alias("ape_pct"))


def rise_label(y_col: str = "y_true", base_col: str = "last_input"):
    return (F.col(y_col) > F.col(base_col)).cast("int")


def classification_metrics(rows: DataFrame, keys: Sequence[str], label_col: str = "label",
                           prob_col: str = "prob_up", threshold: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy and positive-class F1 at ``threshold``."""
    y = F.col(label_col) == 1
    p = F.col(prob_col) >= threshold
    g = rows.groupBy(*keys).agg(
        F.count_if(~y & ~p).alias("tn"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"), F.count_if(y & p).alias("tp"))
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    total = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    return g.select(*keys, "tn", "fp", "fn", "tp",
                    F.when(total > 0, (F.col("tp") + F.col("tn")) / total).alias("accuracy"),
                    F.when(denom > 0, 2 * F.col("tp") / denom).alias("f1"))


def roc_auc(rows: DataFrame, keys: Sequence[str], label_col: str = "label",
            prob_col: str = "prob_up", score_blocks: int = 1024) -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly by score, ties
    counting one half; null if a group lacks either class. Rows are first
    reduced to counts per distinct score; the running count of negatives
    below each score is summed in two levels (score blocks, then within a
    block), so a group with many distinct scores still spreads over tasks."""
    keys = list(keys)
    by_score = rows.groupBy(*keys, prob_col).agg(
        F.count_if(F.col(label_col) == 1).alias("_pos"),
        F.count_if(F.col(label_col) == 0).alias("_neg"))
    blk = F.least(F.greatest(F.floor(F.col(prob_col) * score_blocks), F.lit(-1)),
                  F.lit(score_blocks))
    by_score = by_score.withColumn("_blk", blk)
    blocks = by_score.groupBy(*keys, "_blk").agg(F.sum("_neg").alias("_bneg"))
    carry = blocks.select(*keys, "_blk", F.coalesce(F.sum("_bneg").over(
        Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_carry"))
    inner = Window.partitionBy(*keys, "_blk").orderBy(prob_col).rowsBetween(
        Window.unboundedPreceding, -1)
    scored = (by_score.join(carry, [*keys, "_blk"])
              .withColumn("_below", F.col("_carry") + F.coalesce(F.sum("_neg").over(inner), F.lit(0))))
    g = scored.groupBy(*keys).agg(
        F.sum(F.col("_pos") * F.col("_below") + F.lit(0.5) * F.col("_pos") * F.col("_neg")).alias("_won"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    return g.select(*keys, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                  F.col("_won") / (F.col("_p") * F.col("_n"))).alias("auc"))


def log_loss(rows: DataFrame, keys: Sequence[str], label_col: str = "label",
             prob_col: str = "prob_up", pos_weight: float = 1.0, eps: float = 1e-7) -> DataFrame:
    """Mean binary cross-entropy, positives weighted by ``pos_weight``."""
    p = F.least(F.greatest(F.col(prob_col), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label_col).cast("double")
    loss = -(F.lit(float(pos_weight)) * y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return rows.groupBy(*keys).agg(F.avg(loss).alias("log_loss"))


def threshold_scores(rows: DataFrame, prob_col: str = "prob_up", threshold: float = 0.5) -> DataFrame:
    """Logit and class of probabilities strictly between 0 and 1."""
    p = F.col(prob_col)
    return (rows.where((p > 0) & (p < 1))
            .select("*", F.log(p / (F.lit(1.0) - p)).alias("logit"),
                    (p >= threshold).cast("int").alias("pred_class")))
