"""Finding known licences by the digest of their canonical text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.licence_texts import DIGESTS, LICENCES, NAMES, NOTICES, SPELLINGS, TITLES

#: What lines must hold to name a licence, whatever parts the words.
_NAMED = r"(?i)licen[cs]e|(?<![\p{L}\p{N}])CC[^\p{L}\p{N}]*(BY|\d)"


def canonical(text: Column) -> Column:
    """Lower-case words without copyright lines, titles, list numbers, punctuation and
    differences in spelling, so that copies of a licence read alike."""
    titles = "|".join(t.replace("(", r"\(").replace(")", r"\)") for t in TITLES)
    text = F.regexp_replace(text, r"(?im)^[\s#*/;-]*(copyright\b|\(c\)|©|all rights reserved).*$", " ")
    text = F.regexp_replace(text, rf"(?i)^[\s#*/;=-]*({titles})\s*(\r?\n|$)(?=[\s\S]*\S)", " ")
    text = F.regexp_replace(text, r"(?m)^[\s#*/;-]*(\(?[0-9a-z][.)]\s+|[*-]\s+)?", " ")
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for variant, word in SPELLINGS:
        text = F.replace(text, F.lit(f" {variant} "), F.lit(f" {word} "))
    return F.trim(text)


def known_digests(spark: SparkSession) -> DataFrame:
    """``(digest, licence, kind)`` of the known licence texts and notices."""
    rows = [(text, spdx, "text") for spdx, text in LICENCES]
    rows += [(f"{start} {name}".strip(), spdx, "notice") for spdx, name in NAMES for start in NOTICES]
    rows += [(f"SPDX-License-Identifier: {spdx}", spdx, "notice") for spdx in {s for s, _ in NAMES}]
    long = spark.createDataFrame([(digest, spdx, "text") for spdx, digest in DIGESTS], "digest string, licence string, kind string")
    return (spark.createDataFrame(rows, "text string, licence string, kind string")
            .select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence", "kind").union(long)
            .groupBy("digest").agg(F.min("licence").alias("licence"), F.min("kind").alias("kind")))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``licence`` (of a text that is a licence as a whole)
    and ``notices``, the sorted licences that lines of the text name.

    A text or line matches when its whole canonical form has a known digest. Lines that
    name no licence by word are not hashed. Null and other texts have null and no notices.
    """
    known = known_digests(docs.sparkSession)
    # The known digests are a fixed list of a few hundred rows, which every task can hold.
    texts = F.broadcast(known.where("kind = 'text'").select(F.col("digest").alias("whole"), "licence"))
    notices = F.create_map(*[F.lit(x) for row in known.where("kind = 'notice'").select("digest", "licence").collect()
                             for x in row])
    lines = F.filter(F.split(text_col, "\n"), lambda x: x.rlike(_NAMED))
    named = F.array_sort(F.array_distinct(F.filter(
        F.transform("lines", lambda x: notices[F.sha2(canonical(x), 256)]), lambda x: x.isNotNull())))
    return (docs.select(F.col(id_col), F.sha2(canonical(F.col(text_col)), 256).alias("whole"),
                        F.coalesce(lines, F.array().cast("array<string>")).alias("lines"))
            .join(texts, "whole", "left")
            .select(id_col, "licence", named.alias("notices")))
