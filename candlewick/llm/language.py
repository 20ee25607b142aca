"""Language identification by rank-order profiles.

A language's profile is its most frequent letter n-grams in order. A text is
ranked in the same way and gets the language whose order is nearest: the distance
adds up how far each of the text's n-grams is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.wordhash import mix, slices
from candlewick.llm.workers import prepare_workers

UNKNOWN = "und"
_SLOTS = 20
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def _grams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to 3, the n-grams of all texts as integers and the text each is
    from. Letters are lower-cased; what lies between words is one blank."""
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered])
    codes = np.where(_letter_table()[codes], codes, 0).astype(np.int64)
    keep = np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]
    codes, owner = codes[keep], np.r_[owner, len(texts) - 1][keep]
    solid = codes != 0
    yield codes[solid], owner[solid]
    pairs = (codes[:-1] << 21) | codes[1:]
    yield pairs, owner[1:]
    inner = solid[1:-1]
    yield ((pairs[:-1] << 21) | codes[2:])[inner], owner[1:-1][inner]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, own in batch.groupby("lang"):
            texts = own["text"].tolist()
            for part in slices(texts):
                for grams, _ in _grams(texts[part]):
                    values, counts = np.unique(grams, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": values, "n": counts})


class Profiles:
    """The ranked n-grams of each language, ready to score texts."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int):
        """``rows``: language, n-gram and rank from 0."""
        self.size = size
        self.languages = sorted({lang for lang, _, _ in rows})
        self.grams = np.array(sorted({gram for _, gram, _ in rows}), np.int64)
        self.ranks = np.full((len(self.languages), len(self.grams)), size, np.int32)
        for lang, gram, rank in rows:
            self.ranks[self.languages.index(lang), np.searchsorted(self.grams, gram)] = rank
        # N-grams are looked up in a table that has no collision among the known ones.
        self.factor = np.uint64(0x9E3779B97F4A7C15)
        bits = _SLOTS
        while len(np.unique(self._slot(self.grams, bits))) < len(self.grams):
            self.factor = self.factor * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(2)
            bits = min(bits + 1, 26)
        self.bits = bits
        self.table = np.zeros(1 << bits, np.int32)
        self.table[self._slot(self.grams, bits)] = np.arange(len(self.grams))

    def _slot(self, grams: np.ndarray, bits: int) -> np.ndarray:
        return (grams.astype(np.uint64) * self.factor) >> np.uint64(64 - bits)

    def counts(self, texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
        """How often each known n-gram occurs in each text, and the counts of the text's
        other n-grams, greatest first."""
        width = len(self.grams)
        total = np.zeros(len(texts) * width, np.int64)
        owners, others = [], []
        for grams, owner in _grams(texts):
            known = self.table[self._slot(grams, self.bits)]
            hit = self.grams[known] == grams
            total += np.bincount(owner[hit] * width + known[hit], minlength=len(total))
            # Hashes with the text in the high bits: one sort counts the n-grams of all texts.
            strange = mix(grams[~hit].astype(np.uint64)) >> np.uint64(20) | owner[~hit].astype(np.uint64) << np.uint64(44)
            strange.sort()
            starts = np.flatnonzero(np.r_[True, strange[1:] != strange[:-1]][: len(strange)])
            owners.append((strange[starts] >> np.uint64(44)).astype(np.int64))
            others.append(np.diff(np.r_[starts, len(strange)]))
        owner, other = np.concatenate(owners), np.concatenate(others)
        order = np.lexsort((-other, owner))
        return total.reshape(len(texts), width), np.split(other[order], np.searchsorted(owner[order], np.arange(1, len(texts))))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The nearest language of each text and how near it is, from 0 to 1.

        N-grams outside all profiles add the same to every distance. Those among the
        text's most frequent count as fully out of place, so that a text in none of the
        languages is far from all. Equal counts rank in n-gram order, known n-grams
        first, equal distances in language order.
        """
        counts, others = self.counts(texts)
        order = np.argsort(-counts, axis=1, kind="stable")[:, : self.size]
        used = np.take_along_axis(counts, order, 1) > 0
        places = np.arange(order.shape[1], dtype=np.int32)
        far = np.stack([np.where(used, np.where(r[order] < self.size, np.abs(r[order] - places), self.size), 0)
                        .sum(1) for r in self.ranks], 1)
        best = far.argmin(1)
        rising = np.take_along_axis(counts, order, 1)[:, ::-1]
        strange = np.array([(np.arange(len(o)) + len(k) - np.searchsorted(k, o) < self.size).sum()
                            for k, o in zip(rising, (o[: self.size] for o in others))])
        worst = np.maximum((used.sum(1) + strange) * self.size, 1)
        score = np.where(used.any(1), 1 - (far[np.arange(len(texts)), best] + strange * self.size) / worst, 0.0)
        return [self.languages[k] for k in best], score


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = 400,
                   sample: int = 5000) -> Profiles | None:
    """Learn profiles of ``size`` n-grams from labelled rows; None without any.

    At most about ``sample`` rows per language are read, picked by a hash of the
    text. Only the profiles come to the driver: ``size`` rows per language.
    """
    prepare_workers(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    ranked = (picked.mapInPandas(_count, "lang string, gram long, n long").groupBy("lang", "gram")
              .agg(F.sum("n").alias("n"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))))
    top = [(r["lang"], r["gram"], r["rank"] - 1) for r in ranked.where(F.col("rank") <= size).collect()]
    return Profiles(top, size) if top else None


def identify_language(docs: DataFrame, profiles: Profiles | None, text_col: str = "text",
                      lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """The input rows with the nearest language and its score (0 to 1).

    Texts that are null or have no letter get ``und`` and 0. So do all texts when
    there are no profiles.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    model = spark.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang string, score double")
    def nearest(column: pd.Series) -> pd.DataFrame:
        texts, langs, scores = column.tolist(), [], []
        for part in slices(texts, 1 << 18):
            for chunk in range(part.start, part.stop, 256):
                own = texts[chunk : min(chunk + 256, part.stop)]
                names, near = model.value.predict(own) if model.value else ([UNKNOWN] * len(own), np.zeros(len(own)))
                for text, name, score in zip(own, names, near.tolist()):
                    blank = text is None or not any(map(str.isalpha, text))
                    langs.append(UNKNOWN if blank else name)
                    scores.append(0.0 if blank else score)
        return pd.DataFrame({"lang": langs, "score": scores})

    result = docs.select(F.struct("*").alias("row"), nearest(text_col).alias("found"))
    return result.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in (lang_col, score_col)],
                         F.col("found.lang").alias(lang_col), F.col("found.score").alias(score_col))
