"""Refit the model comparison for series that receive new candles.

New candle rows arrive as a stream of files. Each micro-batch is appended
to the history store (folder ``epoch=<id>``), the series it touches are
found, their whole history is taken with a semi join (of a candle that was
revised, the last revision counts), the whole model comparison is fitted and
scored anew for those series only, and the series' signals (forecast of the next bar from the newest window against
the last close) are written as that epoch's signal folder. The newest epoch
per series is the published signal.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlewick.models.comparison import compare
from candlewick.models.forecasters import Model
from candlewick.operators import signals
from candlewick.operators.forecasts import pick_last
from candlewick.operators.series import SERIES
from candlewick.sources.store import CANDLE_COLS, CANDLE_KEY
from candlewick.sources.tables import CANDLES

EPOCHED = T.StructType([*CANDLES.fields, T.StructField("epoch", T.LongType())])


def refit_signals(history: DataFrame, models: Mapping[str, Model] | None = None, lags: int = 8) -> DataFrame:
    """Signals of freshly fitted models for every series in ``history``, with each model's
    errors and rank on the holdout."""
    found = compare(history, models, lags)
    return (found.next_values(history, lags).drop("last_window").select("*", *signals.signal_columns())
            .join(found.metrics, [*SERIES, "model"]))


def apply_micro_batch(spark: SparkSession, batch: DataFrame, epoch: int, history_root: str,
                      signal_root: str, models: Mapping[str, Model] | None = None) -> None:
    new = batch.select(*CANDLE_COLS).persist()
    new.write.mode("overwrite").parquet(os.path.join(history_root, f"epoch={epoch}"))
    changed = new.select(*SERIES).distinct()
    hist = (spark.read.schema(EPOCHED).parquet(history_root)
            .where(F.col("epoch") <= epoch)
            .join(changed, SERIES, "left_semi"))
    hist = pick_last(hist, CANDLE_KEY, ["epoch", "updated_at", "volume", "close"], CANDLE_COLS)
    hist = hist.where(~F.col("placeholder") & F.col("close").isNotNull())
    refit_signals(hist, models).withColumn("epoch", F.lit(epoch)).write.mode("overwrite").parquet(
        os.path.join(signal_root, f"epoch={epoch}"))
    new.unpersist()


def published_signals(spark: SparkSession, signal_root: str) -> DataFrame:
    """The newest signal per series and model."""
    sig = spark.read.parquet(signal_root)
    newest = Window.partitionBy(*SERIES, "model").orderBy(F.col("epoch").desc())
    return sig.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r")


def start_retrain(spark: SparkSession, source_dir: str, history_root: str, signal_root: str,
                  checkpoint: str, files_per_trigger: int = 1, available_now: bool = True,
                  models: Mapping[str, Model] | None = None) -> StreamingQuery:
    """Watch ``source_dir`` for candle files and republish signals of the
    series they touch, by all built-in models or the given ones."""
    stream = (spark.readStream.schema(CANDLES).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))

    def each(batch: DataFrame, epoch: int) -> None:
        if not batch.isEmpty():
            apply_micro_batch(spark, batch, epoch, history_root, signal_root, models)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()
