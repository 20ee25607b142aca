"""Mixing the sources of a corpus to target weights by capped water-filling.

Every source gets words in proportion to its weight, but never more than so many
passes over what it holds. What a full source can't take is shared among the others
by weight until none is above its cap. A source's words are then drawn as whole
passes over all its documents and a part of one more, whose documents are picked in
the order of a seeded hash. That order needs no sort: sums over ranges of the hash
find the range in which the part ends, and only its documents are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.stored import stored

_SPACE = r"\x20\x09-\x0D"
#: A document's place is a number of 63 bits; its first bits name the range it lies in.
_RANGE_BITS = 16


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """Each row's id, text and source, its ``_size`` in words and its ``_place`` in the drawing order."""
    return docs.select(
        F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(source_col).alias("_source"),
        F.coalesce(F.regexp_count(text_col, F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast("long").alias("_size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1).alias("_place"))


def _weight(weights: Mapping[str, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        return F.coalesce(F.try_element_at(named, "_source"), F.lit(0.0))
    place = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)


def source_targets(sizes: DataFrame, weights: Mapping[str, float] | Sequence[float], max_epochs: int = 3,
                   words: int | None = None) -> DataFrame:
    """``sizes`` (``_source``, ``source_size``) with each source's ``target`` in words.

    Sources are clamped in the order in which a growing level (words for each unit of
    weight) fills them; the level at which all words are given out is the largest of those
    that the sources still open would need, so one pass over the sorted sources finds it.
    There is a row for each source, and they pass through one task.
    """
    everything = F.sum("source_size").over(Window.partitionBy()) if words is None else F.lit(words)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "_source")
    clamped = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still_open = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = (sizes.withColumns({"weight": _weight(weights), "cap": max_epochs * F.col("source_size"), "all": everything}))
    levels = rows.where("weight > 0").select("_source", ((F.col("all") - clamped) / still_open).alias("level"))
    return (rows.crossJoin(F.broadcast(levels.agg(F.max("level").alias("level")))).select(
        "_source", "source_size",
        F.coalesce(F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")), F.lit(0.0)).alias("target")))


def mix_plan(sized: DataFrame, weights: Mapping[str, float] | Sequence[float] = (5, 2, 1), max_epochs: int = 3,
             words: int | None = None) -> DataFrame:
    """How each source is drawn, one row for each: ``passes`` over all of it, then its documents
    up to the one at ``last_place``, of which only ``last_words`` of ``last_size`` words count."""
    ranged = sized.select("_source", "_size", "_place", F.shiftright("_place", 63 - _RANGE_BITS).alias("range"))
    sums = stored(ranged.groupBy("_source", "range").agg(F.sum("_size").alias("words")), "source-ranges")
    plan = source_targets(sums.groupBy("_source").agg(F.sum("words").alias("source_size")), weights, max_epochs, words)
    plan = stored(plan.withColumn("total", F.round("target").cast("long"))
                  .withColumn("passes", F.expr("if(source_size > 0, total div source_size, 0)"))
                  .withColumn("rest", F.expr("total - passes * source_size")), "source-targets")

    def ending(rows: DataFrame, by: str) -> DataFrame:
        """The group of each source at which the running sum reaches ``rest``."""
        running = F.sum("words").over(Window.partitionBy("_source").orderBy(by))
        return rows.withColumn("before", running - F.col("words")).where("before < rest and rest <= before + words")

    # Windows over at most 2 ** 16 sums of a source, then over the documents of one range.
    rests = plan.select(F.col("_source").alias("s"), "rest").where("rest > 0")
    at = ending(sums.join(rests, F.col("_source").eqNullSafe(F.col("s"))).drop("s"), "range").select(
        F.col("_source").alias("s"), F.col("range").alias("r"), (F.col("rest") - F.col("before")).alias("rest"))
    near = (ranged.join(at, F.col("_source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
            .groupBy("_source", "_place", "rest").agg(F.sum("_size").alias("words")))
    last = ending(near, "_place").select(
        F.col("_source").alias("s"), F.col("_place").alias("last_place"), F.col("words").alias("last_size"),
        (F.col("rest") - F.col("before")).alias("last_words"))
    return plan.join(last, F.col("_source").eqNullSafe(F.col("s")), "left").drop("s", "rest", "total")


def _with_taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    part = (F.when(F.col("_place") < F.col("last_place"), F.col("_size"))
            .when(F.col("_place") == F.col("last_place"), F.expr("_size * last_words div last_size")).otherwise(0))
    return (sized.join(plan.withColumnRenamed("_source", "s"), F.col("_source").eqNullSafe(F.col("s")))
            .withColumns({"_part": part, "taken": F.col("passes") * F.col("_size") + part}))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Mapping[str, float] | Sequence[float] = (5, 2, 1), max_epochs: int = 3,
                words: int | None = None, seed: int = 17) -> DataFrame:
    """One row per input row: id, ``size`` in words, ``source_size`` and ``target`` of its source, and
    ``taken``, the words that the mix takes from it, repeats counted.

    ``weights`` gives each source's weight by name (others get none), or weights that repeat
    over the sources in code point order, null last. The mix has ``words`` words, by default as many
    as the corpus. A source's taken words add up to its target, rounded; for that, one document of it
    is cut in its last repetition. Rows without a source are one source; null texts have no words.
    Rows that share an id lie at one place and are cut alike. Reruns give the same mix.
    """
    rows = stored(_sized(docs, id_col, text_col, source_col, seed).drop("_text"), "document-sizes")
    return _with_taken(rows, mix_plan(rows, weights, max_epochs, words)).select(
        F.col("_id").alias(id_col), F.col("_size").alias("size"), "source_size", "target", "taken")


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Mapping[str, float] | Sequence[float] = (5, 2, 1), max_epochs: int = 3,
                words: int | None = None, seed: int = 17) -> DataFrame:
    """The mix itself, one row per repetition: id, ``repetition`` from 1, and the text, which the last
    repetition of one document of a source cuts after the words that the mix still needs."""
    sized = _sized(docs, id_col, text_col, source_col, seed)
    drawn = _with_taken(sized, mix_plan(sized, weights, max_epochs, words)).where("taken > 0").withColumn(
        "repetition", F.explode(F.sequence(F.lit(1), (F.col("passes") + (F.col("_part") > 0).cast("long")).cast("int"))))
    first_words = F.array_join(F.slice(F.regexp_extract_all("_text", F.lit(f"[{_SPACE}]*[^{_SPACE}]+"), 0),
                                       F.lit(1), F.col("_part").cast("int")), "")
    cut = (F.col("repetition") > F.col("passes")) & (F.col("_part") < F.col("_size"))
    return drawn.select(F.col("_id").alias(id_col), "repetition",
                        F.when(cut, first_words).otherwise(F.col("_text")).alias(text_col))
