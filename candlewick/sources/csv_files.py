"""CSV files as typed rows with their line numbers.

Bar exports and training logs are read as text under a declared schema:
every field stays a string until the parsing operators decide what it is,
and each row keeps the file it came from and its line number (the header is
line 1), which is what later steps deduplicate and order by. A large file is
read by many tasks, a split each; the lines of every split are counted first,
and a line's number is its place in its split after all earlier splits. The
CSV fields are parsed with Spark's CSV parser, so quoted fields such as
``"1,5"`` stay one field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.sources.tables import TRAINING_LOG

EXPORT_FIELDS = ["time", "open", "high", "low", "close", "tick_volume", "spread"]

# Column names used in training-log files, mapped to ours.
LOG_ALIASES = {"lr-Adam": "lr_adam", "lr-AdamW": "lr_adamw"}


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name``, ``line_no`` and ``line`` for every non-empty line.

    Lines end with ``\\n`` or ``\\r\\n``. Splits are read twice, to count and to number their lines,
    so the files must not change meanwhile."""
    split = ["file_name", "_start"]
    # Ids rise by one from line to line of a split.
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.input_file_name().alias("file_name"), F.input_file_block_start().alias("_start"),
        F.monotonically_increasing_id().alias("_id"), F.regexp_replace("value", r"\r$", "").alias("line"))
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*split).agg(F.min("_id").alias("_first"), F.count("*").alias("_lines")).select(
        *split, "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return (lines.where(F.length("line") > 0).join(splits, split)
            .select("file_name", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line"))


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Bar export files as rows of the bar export table: file, line number
    and the seven fields as text (header line skipped, repeated headers kept)."""
    schema = ", ".join(f"`{c}` string" for c in EXPORT_FIELDS)
    lines = csv_lines(spark, path).where(F.col("line_no") > 1)
    parsed = lines.select("file_name", "line_no", F.from_csv("line", schema).alias("f"))
    return parsed.select("file_name", "line_no",
                         *[F.coalesce(F.col(f"f.{c}"), F.lit("")).alias(c) for c in EXPORT_FIELDS])


def read_training_log_files(spark: SparkSession, path: str, run_id_col: str = "run_id") -> DataFrame:
    """Training-log CSV files (header naming the metrics) as the training
    log table; the line number stands in for the step and the file for the
    run when the file has no run column."""
    lines = csv_lines(spark, path)
    header = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("_h"))
    body = lines.where(F.col("line_no") > 1).join(header, "file_name")
    names = [f.name for f in TRAINING_LOG.fields]
    file_aliases = {v: k for k, v in LOG_ALIASES.items()}
    cells = F.split("line", ",")
    heads = F.split("_h", ",")

    def field(name: str):
        wanted = file_aliases.get(name, name)
        pos = F.array_position(heads, F.lit(wanted))
        return F.when(pos > 0, F.element_at(cells, pos.cast("int")))

    run = F.coalesce(field(run_id_col).try_cast("bigint"),
                     F.abs(F.xxhash64("file_name")))
    cols = {"run_id": run, "step": F.coalesce(field("step").try_cast("bigint"), F.col("line_no")),
            "epoch": field("epoch").try_cast("int")}
    for n in names:
        if n not in cols:
            cols[n] = F.when(F.length(field(n)) > 0, field(n).try_cast("double"))
    return body.select(*[cols[n].cast(TRAINING_LOG[n].dataType).alias(n) for n in names])
