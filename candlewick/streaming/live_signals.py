"""An up, down or flat signal for the next bar of every new candle, while polled bars stream in.

Each micro-batch of polls is first loaded into the candle store. The stream's own state, keyed by
series, is the newest closes that a forecast looks back on; with them, windows end at each new
candle without reading the store. Saved models forecast from these windows and are never fitted
again. Signals and state are written to one folder per micro-batch, which a replay after a failure
rewrites with the same rows, so that a restart neither loses nor repeats a signal.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.models.forecasters import SavedModels, load_models
from candlewick.operators import features, scaling
from candlewick.operators.series import SERIES
from candlewick.sources.tables import BAR_POLLS, CANDLES
from candlewick.streaming import ingest

KEY = [*SERIES, "time"]
#: A change by less than this share of the close is none.
FLAT = 1e-9
CLOSES = "symbol string, timeframe string, time timestamp, close double"


def _newest(rows: DataFrame, count: int) -> DataFrame:
    newest = Window.partitionBy(*SERIES).orderBy(F.col("time").desc())
    return rows.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= count).drop("_r")


def _closes(candles: DataFrame) -> DataFrame:
    return candles.where(F.col("close").isNotNull()).select(*KEY, "close")


def _folder(root: str, name: str, epoch: int) -> str:
    return os.path.join(root, name, f"epoch={epoch}")


def seed(candles: DataFrame, store_root: str, signal_root: str, lags: int = 8) -> None:
    """Write the stored candles that the stream starts from, and the newest closes of each series."""
    ingest.seed_store(candles, store_root)
    _newest(_closes(candles), lags).write.mode("overwrite").parquet(_folder(signal_root, "closes", ingest.SEED_EPOCH))


def apply_micro_batch(spark: SparkSession, polls: DataFrame, epoch: int, store_root: str, signal_root: str,
                      saved: SavedModels, model: str) -> None:
    ingest.apply_micro_batch(spark, polls, epoch, store_root)
    lags = saved.record["lags"]
    added = _closes(spark.read.schema(CANDLES).parquet(os.path.join(store_root, f"epoch={epoch}")))
    before = spark.read.schema(CLOSES).parquet(_folder(signal_root, "closes", epoch - 1))
    known = before.unionByName(added)
    # A window holds the candle itself and the closes before it.
    ending = features.lag_samples(known, lags - 1).join(added.select(*KEY), KEY, "left_semi").select(
        *KEY, F.col("y").alias("last_close"), F.concat("features", F.array("y")).alias("features"))
    forecast = saved.fitted[model].predict(scaling.apply_zscore(ending, saved.scaler)).withColumnRenamed(
        "y_pred", "next_pred")
    change = F.col("next_pred") - F.col("last_close")
    direction = F.when(F.abs(change) < FLAT * F.abs("last_close"), "flat").when(change > 0, "up").otherwise("down")
    (forecast.select(*KEY, "last_close", "next_pred", direction.alias("direction"))
     .write.mode("overwrite").parquet(_folder(signal_root, "signals", epoch)))
    _newest(known, lags).write.mode("overwrite").parquet(_folder(signal_root, "closes", epoch))


def read_signals(spark: SparkSession, signal_root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(signal_root, "signals")).drop("epoch")


def start_signals(spark: SparkSession, source_dir: str, store_root: str, model_dir: str, signal_root: str,
                  checkpoint: str, model: str = "linear", files_per_trigger: int = 1,
                  available_now: bool = True) -> StreamingQuery:
    """Read polled bar files from ``source_dir`` as a stream, keep the candle store current and publish
    a signal for every candle with a close that is added to a series with a saved model."""
    saved = load_models(spark, model_dir, [model])
    polls = spark.readStream.schema(BAR_POLLS).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)

    def each(batch: DataFrame, epoch: int) -> None:
        apply_micro_batch(spark, batch, epoch, store_root, signal_root, saved, model)

    writer = polls.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
