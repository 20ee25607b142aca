"""Removing repeated runs of lines, with DataFrame operations only.

The corpus is read as sequences of line ids, one per document. As in building a
suffix array by prefix doubling, the rank of a suffix over its first ``2 * k``
lines follows from two ranks over ``k`` lines. A rank names an interval of the
suffix array (all suffixes with that prefix in common) by the interval's first
position in the corpus, so a suffix is a later copy exactly when its rank is less
than its own position. Lines that occur once end every run and leave early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.stored import stored

_DOC = ["id", "version"]


def _lines(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """Lines with a word: their ids, place and the shortest run that starts there
    and has ``min_words`` words (``length`` lines up to line ``stop``)."""
    ids = F.transform(F.split(text_col, "\n"), lambda x: F.struct(
        F.regexp_count(x, F.lit(r"\S+")).alias("words"), F.xxhash64(x).alias("h"),
        F.xxhash64(F.lit(1), x).alias("g")))
    lines = (docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"),
                         F.posexplode(ids).alias("line", "x"))
             .select(*_DOC, "line", "x.*").where("words > 0 and id is not null")
             .repartition(*_DOC).dropDuplicates([*_DOC, "line"]))
    document = Window.partitionBy(*_DOC).orderBy("line")
    run = Window.partitionBy(*_DOC).orderBy("before").rangeBetween(0, min_words - 1)
    return (lines.withColumn("seq", F.row_number().over(document))
            .withColumn("before", F.sum("words").over(document) - F.col("words"))
            .withColumn("length", F.when(F.sum("words").over(run) >= min_words, F.count("*").over(run)))
            .withColumn("stop", F.max("line").over(run))
            .withColumn("pos", F.expr("cast(cast(id as decimal(20,0)) * 4294967296BD + seq as decimal(38,0))")))


def _rank(rows: DataFrame, *keys: str) -> DataFrame:
    """Rank rows by the first position with the same keys; rows alone in theirs go."""
    first = rows.groupBy(*keys).agg(F.min("pos").alias("rank"), F.count("*").alias("n")).where("n > 1")
    return rows.join(first.drop("n"), list(keys)).drop(*keys)


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = 10) -> DataFrame:
    """``(id, version, line, stop)``: maximal runs of lines, counted from 0, made of
    later copies of runs with at least ``min_words`` words; ``version`` is the
    text's hash. The first copy is that with the smallest id, then line."""
    rows = stored(_rank(_lines(docs, id_col, text_col, min_words), "h", "g")
                  .select(*_DOC, "line", "seq", "length", "stop", "pos", "rank"), "lines")
    copies, depth = rows.where("length = 1 and rank < pos").select(*_DOC, "line", "stop"), 1
    document = Window.partitionBy(*_DOC).orderBy("seq")
    while 2 * depth <= min_words:
        # Ranks over twice as many lines. The rows of a run are consecutive.
        rows = stored(_rank(
            rows.withColumn("head", F.col("rank"))
            .withColumn("tail", F.when(F.lead("seq", depth).over(document) == F.col("seq") + depth,
                                       F.lead("rank", depth).over(document)))
            .where("tail is not null").drop("rank"), "head", "tail"), "lines")
        depth *= 2
        # A run of depth to 2 * depth - 1 lines is two stretches of depth lines that may overlap.
        tails = rows.select(*_DOC, F.col("seq").alias("at"), F.col("rank").alias("tail"))
        runs = (rows.where((F.col("length") >= depth) & (F.col("length") < 2 * depth))
                .withColumn("at", F.col("seq") + F.col("length") - depth).withColumnRenamed("rank", "head")
                .join(tails, [*_DOC, "at"]))
        copies = copies.union(_rank(runs, "head", "tail", "length").where("rank < pos").select(*_DOC, "line", "stop"))
    spans = Window.partitionBy(*_DOC).orderBy("line", "stop")
    reach = F.max("stop").over(spans.rowsBetween(Window.unboundedPreceding, -1))
    return (copies.withColumn("new", F.coalesce(F.col("line") > reach + 1, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(spans)).groupBy(*_DOC, "run")
            .agg(F.min("line").alias("line"), F.max("stop").alias("stop")).drop("run"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 10,
                removed_col: str = "removed_lines") -> DataFrame:
    """The input rows with later copies of repeated line runs cut from their text,
    and the number of lines cut from each.

    Lines without a word neither count nor end a run, and go when they lie inside
    one. Null texts stay null, and a text that only repeats others becomes empty.
    Rows with equal id and text are one document and are edited alike; rows without
    an id are left as they are. A column named ``removed_col`` is replaced.
    """
    before = Window.partitionBy(*_DOC).orderBy("line")
    marks = (repeated_runs(docs, id_col, text_col, min_words)
             .withColumn("gap", F.col("line") - F.coalesce(F.lag("stop").over(before) + 1, F.lit(0)))
             .groupBy(*_DOC).agg(F.array_sort(F.collect_list(F.struct("line", "stop", "gap"))).alias("runs"))
             .select(*_DOC, F.flatten(F.transform("runs", lambda r: F.concat(
                 F.array_repeat(F.lit(False), r.gap), F.array_repeat(F.lit(True), r.stop - r.line + 1)))).alias("cut")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"),
                       F.xxhash64(text_col).alias("version"))
    text = F.col("row").getField(text_col)
    kept = F.filter(F.arrays_zip(F.split(text, "\n").alias("line"), F.col("cut").alias("cut")),
                    lambda x: ~F.coalesce(x["cut"], F.lit(False)))
    edited = F.when(F.col("cut").isNull(), text).otherwise(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))
    removed = F.when(F.col("cut").isNull(), 0).otherwise(F.size(F.filter("cut", lambda c: c)))
    return rows.join(marks, _DOC, "left").select(
        *[(edited if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns
          if c != removed_col],
        removed.alias(removed_col))
