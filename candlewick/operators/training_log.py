"""Sparse training logs: one row per epoch and per-run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ["train_loss", "train_loss_epoch", "val_loss"]
RATE_ALIASES = ["lr", "lr_adam", "lr_adamw"]


def _last_logged(col: str):
    """Value at the greatest step that logs it; the greatest value on a tie."""
    m = F.col(col)
    return F.max_by(m, F.when(m.isNotNull(), F.struct(F.col("step"), m)))


def epoch_table(log: DataFrame) -> DataFrame:
    """Per (run, epoch) the last logged value of each metric, with the
    learning-rate aliases unified into ``lr``."""
    g = log.groupBy("run_id", "epoch").agg(
        *[_last_logged(c).alias(c) for c in METRICS],
        *[_last_logged(c).alias(f"_{c}") for c in RATE_ALIASES])
    return g.select("run_id", "epoch", *METRICS,
                    F.coalesce(*[F.col(f"_{c}") for c in RATE_ALIASES]).alias("lr"))


def training_summary(epochs: DataFrame) -> DataFrame:
    """Per run: epochs logged, best validation loss and its first epoch,
    and the last epoch's losses."""
    vl = F.col("val_loss")
    return epochs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("epochs"),
        F.min(vl).alias("best_val_loss"),
        F.min_by("epoch", F.when(vl.isNotNull(), F.struct(vl, F.col("epoch")))).alias("best_epoch"),
        F.max("epoch").alias("last_epoch"),
        F.max_by("train_loss_epoch", "epoch").alias("last_train_loss_epoch"),
        F.max_by("val_loss", "epoch").alias("last_val_loss"))
