"""Hourly bars from a tick stream, emitted once their hour has closed.

Event time is ``ts`` with an allowed delay (default 10 minutes): a bar is
appended when the largest event time seen minus the delay passes its end,
and is never changed afterwards; ticks arriving later than that are dropped.
A late tick of an hour that is still open counts. Repeated deliveries of a
tick are dropped for as long as its hour is open. The checkpoint holds offsets
and aggregation state, so a restart resumes without emitting any bar twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.bars import bar_aggregates
from candlewick.sources.tables import TICKS


def closed_bars(ticks: DataFrame, delay: str = "10 minutes", step: str = "1 hour") -> DataFrame:
    """Streaming bars (append mode) from a streaming tick DataFrame."""
    # With the window as the only event time, the watermark drops a tick when
    # its hour has closed, not as soon as its own time has passed.
    hours = ticks.withWatermark("ts", delay).select(
        F.window("ts", step).alias("w"), "symbol", "tick_id", F.unix_micros("ts").alias("micros"),
        "bid", "ask", "last", "volume")
    bars = (hours.dropDuplicates(["w", "tick_id"])
            .groupBy("symbol", "w").agg(*bar_aggregates(F.col("micros"))))
    return bars.where(F.col("tick_volume") > 0).select(
        "symbol", F.col("w.start").alias("time"), "open", "high", "low", "close",
        "tick_volume", "real_volume", "spread")


def start_closed_bars(spark: SparkSession, source_dir: str, bar_table: str, checkpoint: str,
                      delay: str = "10 minutes", files_per_trigger: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Read tick files from ``source_dir`` as a stream (declared schema) and
    append closed bars to the Parquet table at ``bar_table``."""
    ticks = (spark.readStream.schema(TICKS).option("maxFilesPerTrigger", files_per_trigger)
             .parquet(source_dir))
    writer = (closed_bars(ticks, delay).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start(bar_table)
