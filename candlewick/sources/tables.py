"""Declared schemas of the market tables and a reader that applies them.

All times are UTC instants (``TimestampType`` with the session zone at UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("tick_size", T.DoubleType()),
    T.StructField("lot_size", T.IntegerType()),
    T.StructField("session", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("last", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("conditions", T.ArrayType(T.StringType())),
    T.StructField("received_at", T.TimestampType()),
])

BAR_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("tick_volume", T.LongType()),
    T.StructField("spread", T.IntegerType()),
    T.StructField("real_volume", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
])

CANDLES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("placeholder", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])

BAR_EXPORTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("time", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("tick_volume", T.StringType()),
    T.StructField("spread", T.StringType()),
])

MODEL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("train_start", T.TimestampType()),
    T.StructField("train_end", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

TRAINING_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("step", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("train_loss", T.DoubleType()),
    T.StructField("train_loss_epoch", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("lr", T.DoubleType()),
    T.StructField("lr_adam", T.DoubleType()),
    T.StructField("lr_adamw", T.DoubleType()),
])

FORECAST_LOG = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("origin_time", T.TimestampType()),
    T.StructField("target_time", T.TimestampType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("last_input", T.DoubleType()),
    T.StructField("y_pred", T.DoubleType()),
    T.StructField("prob_up", T.DoubleType()),
    T.StructField("issued_at", T.TimestampType()),
])

SCHEMAS = {
    "instruments": INSTRUMENTS,
    "ticks": TICKS,
    "bar_polls": BAR_POLLS,
    "candles": CANDLES,
    "bar_exports": BAR_EXPORTS,
    "model_runs": MODEL_RUNS,
    "training_log": TRAINING_LOG,
    "forecast_log": FORECAST_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one market table from ``data_dir`` under its declared schema. A column
    that the files lack is an error, since it would read as null."""
    path = table_path(data_dir, name)
    missing = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
