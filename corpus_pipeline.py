"""From raw documents to packed training sequences, in five stages.

Each stage is ``(name, function)``; the function takes ``(spark, docs, data_dir)``
and all it returns is written as Parquet and read again as the next one's ``docs``.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.decontaminate import contaminated
from candlewick.llm.language import UNKNOWN, identify_language, learn_profiles
from candlewick.llm.line_dedup import dedup_lines
from candlewick.llm.near_dups import near_duplicates
from candlewick.llm.packing import pack_documents
from candlewick.llm.stored import stored
from candlewick.sources.tables import table_path

#: Texts that fit their nearest language less well than this are in none of them. Held-out
#: documents in a learnt language score 0.46 or more, other languages and encoded data up to 0.24.
LEAST_LANGUAGE_SCORE = 0.35


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in one of the labelled languages."""
    found = identify_language(docs, learn_profiles(docs), lang_col="_language", score_col="_score")
    return found.where(f"_language <> '{UNKNOWN}' and _score >= {LEAST_LANGUAGE_SCORE}").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of repeated line runs; documents with nothing else go."""
    edited = dedup_lines(docs, removed_col="_removed")
    if "n_chars" in docs.columns:
        edited = edited.selectExpr(*[f"`{c}`" if c != "n_chars" else
                                     "if(_removed > 0, cast(length(text) as bigint), n_chars) as n_chars"
                                     for c in edited.columns])
    return edited.where("_removed = 0 or trim(text) <> ''").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or edited."""
    leaks = contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of what is left, packed into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", in_known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
