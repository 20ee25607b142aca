"""Corpus jobs over the tables ``documents``, ``pages``, ``embeddings`` and ``benchmark``.

Each takes ``(spark, data_dir)`` and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.decontaminate import contaminated
from candlewick.llm.hard_negatives import mine_negatives
from candlewick.llm.language import identify_language, learn_profiles
from candlewick.llm.licences import find_licences
from candlewick.llm.line_dedup import dedup_lines
from candlewick.llm.mixing import mix_sources
from candlewick.llm.near_dups import near_duplicates
from candlewick.llm.packing import pack_documents
from candlewick.llm.phrases import mine_phrases
from candlewick.llm.quality import judge_quality
from candlewick.llm.repeated_text import remove_repeats
from candlewick.llm.warc import archived_pages
from candlewick.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with at least 80% of their four-word shingles in common."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=4)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs."""
    return dedup_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labels."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    profiles = learn_profiles(docs.where("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_documents(_table(spark, data_dir, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with alignment score and place."""
    return contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like written text, with the counts behind the verdict."""
    return judge_quality(_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page archived as a WARC record and read back by its offset."""
    return archived_pages(_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without byte strings that occur elsewhere."""
    return remove_repeats(_table(spark, data_dir, "documents")).withColumn(
        "kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents are or name."""
    return find_licences(_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mix_sources(_table(spark, data_dir, "documents"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return mine_phrases(_table(spark, data_dir, "documents"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector. Every seventh row is given the next label, as
    a classifier with a steady error would, so that labels and vectors disagree."""
    rows = _table(spark, data_dir, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return mine_negatives(rows, F.col("vec_id") % 50 == 0)
