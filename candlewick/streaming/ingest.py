"""Continuous candle loading from a stream of polled bar batches.

Each micro-batch of polls is planned against the store as it stood before
that micro-batch (``operators.ingest.plan_writes``) and its new rows are
written to the store folder ``epoch=<id>``, replacing that folder. Only the
store's per-series high-water marks matter for planning, so each epoch also
writes the marks of all series to a small side table (``_marks/epoch=<id>``);
a micro-batch reads the newest of those from before it, never the store. A
micro-batch replayed after a failure therefore sees the same store and
rewrites the same rows, so no batch is ever applied twice, and the
checkpoint makes a restart resume where the stream stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.ingest import high_water_marks, plan_writes
from candlewick.operators.series import SERIES
from candlewick.sources import fs
from candlewick.sources.store import CANDLE_COLS
from candlewick.sources.tables import BAR_POLLS, CANDLES

EPOCHED = T.StructType([*CANDLES.fields, T.StructField("epoch", T.LongType())])

SEED_EPOCH = -1


MARKS = T.StructType([T.StructField("symbol", T.StringType()),
                      T.StructField("timeframe", T.StringType()),
                      T.StructField("hwm", T.TimestampType())])


def _marks_root(store_root: str) -> str:
    return os.path.join(store_root, "_marks")


def seed_store(candles: DataFrame, store_root: str) -> None:
    """Write the initial candles as the store's first folder, with their marks."""
    candles.select(*CANDLE_COLS).write.mode("overwrite").parquet(
        os.path.join(store_root, f"epoch={SEED_EPOCH}"))
    high_water_marks(candles).write.mode("overwrite").parquet(
        os.path.join(_marks_root(store_root), f"epoch={SEED_EPOCH}"))


def read_marks(spark: SparkSession, store_root: str, before_epoch: int) -> DataFrame:
    """Every series' high-water mark as the last epoch before this one left it."""
    root = _marks_root(store_root)
    epochs = [int(name.removeprefix("epoch=")) for name in fs.list_names(spark, root)
              if name.startswith("epoch=")]
    earlier = [e for e in epochs if e < before_epoch]
    if not earlier:
        return spark.createDataFrame([], MARKS)
    return spark.read.schema(MARKS).parquet(os.path.join(root, f"epoch={max(earlier)}"))


def read_store(spark: SparkSession, store_root: str, before_epoch: int | None = None) -> DataFrame:
    """Stored candles (optionally only folders written before an epoch)."""
    if not fs.exists(spark, store_root):
        return spark.createDataFrame([], CANDLES)
    df = spark.read.schema(EPOCHED).parquet(store_root)
    if before_epoch is not None:
        df = df.where(F.col("epoch") < before_epoch)
    return df.select(*CANDLE_COLS)


def apply_micro_batch(spark: SparkSession, polls: DataFrame, epoch: int, store_root: str) -> None:
    marks = read_marks(spark, store_root, epoch)
    writes = plan_writes(None, polls, marks=marks).select(*CANDLE_COLS).persist()
    writes.write.mode("overwrite").parquet(os.path.join(store_root, f"epoch={epoch}"))
    (marks.unionByName(high_water_marks(writes)).groupBy(*SERIES).agg(F.max("hwm").alias("hwm"))
     .write.mode("overwrite").parquet(os.path.join(_marks_root(store_root), f"epoch={epoch}")))
    writes.unpersist()


def start_ingest(spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
                 files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Read polled bar files from ``source_dir`` as a stream (declared
    schema) and keep the candle store at ``store_root`` current."""
    polls = (spark.readStream.schema(BAR_POLLS).option("maxFilesPerTrigger", files_per_trigger)
             .parquet(source_dir))

    def each(batch: DataFrame, epoch: int) -> None:
        apply_micro_batch(spark, batch, epoch, store_root)

    writer = polls.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()
