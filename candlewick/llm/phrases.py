"""Collocations of a corpus, counted with weighted acyclic automata.

Every word of a corpus starts a window of up to five words. A shard's windows, sorted,
are the paths of an acyclic automaton whose states are the phrases begun and whose weights
are counts; it is written down as each path's difference from the one before. The automata
of all shards are united range by range: equal paths are one and their weights add up. A
phrase is the prefix of a run of neighbouring paths, so its count is the sum over that run,
for all lengths at once. Candidates are then looked up by their parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.stored import stored
from candlewick.llm.workers import prepare_workers

#: ASCII characters that end a piece of text all become a full stop.
_BREAKS = bytes(0x2E if chr(c) in ".,;:!?\n\v\f\r" else c for c in range(256))
#: Words in a shard's automaton, and bytes of text for each range of paths.
SHARD_WORDS = 1 << 20
RANGE_BYTES = 1 << 23
_STRETCH = 1 << 20

_AUTOMATON = "lang string, first int, part int, words binary, shared binary, lengths binary, arcs binary, weights binary"


class _Words(dict):
    """Numbers words from 1 in order of appearance; 0 parts pieces."""

    def __init__(self) -> None:
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _numbered(text: str, words: _Words) -> Iterator[np.ndarray]:
    """The text's words as numbers, 0 after each piece, in stretches that end with a piece if
    it isn't very long."""
    raw = text.encode().lower().translate(_BREAKS) + b"."
    start = 0
    while start < len(raw):
        end = raw.rfind(b".", start, start + _STRETCH) + 1 or start + _STRETCH
        while end < len(raw) and raw[end - 1] != 0x2E and raw[end] not in b" \t.":
            end += 1
        tokens = raw[start:end].replace(b".", b" . ").split()
        yield np.fromiter(map(words.__getitem__, tokens), np.int32, len(tokens))
        start = end


def _sorted_paths(paths: np.ndarray, *before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts paths (one column for each), and for each of them in that
    order how many words it shares with the one before."""
    order = np.lexsort((*paths[::-1], *before))
    shared = np.zeros(len(order), np.uint8)
    same = np.ones(max(len(order) - 1, 0), bool)
    for key in before:
        same &= key[order[1:]] == key[order[:-1]]
    for column in paths:
        same &= column[order[1:]] == column[order[:-1]]
        shared[1:] += same
    return order, shared


def _automata(numbers: np.ndarray, names: list[bytes], hashes: np.ndarray, first: int, depth: int,
              ranges: int) -> Iterator[tuple]:
    """An automaton for each range of a shard's windows of up to ``depth`` words. The range
    follows from the first ``first`` words, so phrases of so many words or more lie in one."""
    ahead = np.concatenate([numbers, np.zeros(depth, np.int32)])
    paths = np.empty((depth, len(numbers)), np.int32)
    paths[0] = numbers
    for k in range(1, depth):
        paths[k] = np.where(paths[k - 1] > 0, ahead[k : k + len(numbers)], 0)
    paths = paths[:, paths[first - 1] > 0]
    mixed = np.zeros(paths.shape[1], np.uint64)
    for k in range(first):
        mixed = (mixed + hashes[paths[k]]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    part = (mixed % np.uint64(ranges)).astype(np.int32)
    order, shared = _sorted_paths(paths, part)
    starts = np.flatnonzero(shared < depth)
    weights = np.diff(np.append(starts, len(order))).astype(np.uint32)
    paths, part, shared = paths[:, order[starts]], part[order[starts]], shared[starts]
    lengths = (paths > 0).sum(axis=0, dtype=np.uint8)
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else []
    for low, high in zip(cuts[:-1], cuts[1:]):
        own, level = paths[:, low:high].T, np.arange(depth)
        arcs = own[(level >= shared[low:high, None]) & (level < lengths[low:high, None])]
        used, arcs = np.unique(arcs, return_inverse=True)
        yield (first, int(part[low]), b" ".join([names[w] for w in used.tolist()]), shared[low:high].tobytes(),
               lengths[low:high].tobytes(), arcs.astype(_width(len(used))).tobytes(), weights[low:high].tobytes())


def _width(words: int) -> type:
    return np.uint16 if words <= 1 << 16 else np.uint32


def _read_paths(words: int, shared: bytes, lengths: bytes, arcs: bytes, depth: int) -> np.ndarray:
    """The paths of an automaton, as numbers of its words from 1, filled up with 0."""
    kept, size, arc = (np.frombuffer(x, kind) for x, kind in
                       ((shared, np.uint8), (lengths, np.uint8), (arcs, _width(words))))
    new = size.astype(np.int64) - np.minimum(kept, size)
    starts = np.cumsum(new) - new
    paths = np.zeros((depth, len(size)), np.int32)
    for k in range(depth):
        source = np.maximum.accumulate(np.where(kept <= k, np.arange(len(size)), 0))
        there = size[source] > k
        paths[k, there] = arc[(starts[source] + k - kept[source])[there]].astype(np.int32) + 1
    return paths


def _shards(depth: int, ranges: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, held, size = _Words(), {}, 0

        def flush() -> Iterator[pd.DataFrame]:
            names = list(words)
            hashes = np.fromiter(map(zlib.crc32, names), np.uint64, len(names))
            for lang, parts in held.items():
                numbers = np.concatenate(parts)
                for first, deep in ((1, min(2, depth)), (3, depth)):
                    if first <= deep:
                        rows = [(lang, *row) for row in _automata(numbers, names, hashes, first, deep, ranges)]
                        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _AUTOMATON.split(", ")])
            held.clear()
            words.clear()
            words[b"."] = 0

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for stretch in _numbered(text, words):
                    held.setdefault(lang, []).append(stretch)
                    size += len(stretch)
                    if size >= SHARD_WORDS and stretch[-1] == 0:
                        yield from flush()
                        size = 0
        yield from flush()

    return build


def _union(depth: int, least: int):
    """The phrases of one range with their counts, and all words of the range as phrase ''."""
    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        first, numbers = int(rows["first"].iloc[0]), {}
        deep = min(2, depth) if first == 1 else depth
        parts = []
        for row in rows.itertuples():
            words = row.words.split(b" ")
            known = np.array([0, *(numbers.setdefault(w, len(numbers) + 1) for w in words)], np.int32)
            parts.append(known[_read_paths(len(words), row.shared, row.lengths, row.arcs, deep)])
        paths = np.concatenate(parts, axis=1)
        order, shared = _sorted_paths(paths)
        weights = np.concatenate([np.frombuffer(w, np.uint32) for w in rows["weights"]]).astype(np.int64)[order]
        names, found = list(numbers), []
        for size in range(first, deep + 1):
            starts = np.flatnonzero(shared < size)
            counts = np.add.reduceat(weights, starts)
            here = paths[:size, order[starts]]
            keep = (here[-1] > 0) & (counts >= least)
            found += [(b" ".join([names[w - 1] for w in phrase]).decode(), size, n)
                      for phrase, n in zip(here[:, keep].T.tolist(), counts[keep].tolist())]
        if first == 1:
            found.append(("", 0, int(weights.sum())))
        return pd.DataFrame(found, columns=["phrase", "words", "f"]).assign(lang=rows["lang"].iloc[0])

    return unite


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = 5,
                  least: int = 100) -> DataFrame:
    """``lang``, ``phrase`` (words parted by a space), its number of ``words`` and count ``f`` for all phrases
    of up to ``most_words`` words that occur ``least`` times in a language; for phrase '' all its words."""
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text")).where("text is not null")
    # Ranges hold about as much text each, however large the corpus is.
    ranges = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES + 1
    automata = texts.mapInPandas(_shards(most_words, ranges), _AUTOMATON)
    counts = automata.groupBy("lang", "first", "part").applyInPandas(
        _union(most_words, least), "lang string, phrase string, words int, f long")
    return counts


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = 5,
                 least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and parted into pieces at ``. , ; : ! ?`` and line ends, and pieces
    into words at spaces and tabs. A phrase of two to ``most_words`` words that occurs ``a`` times
    (``least`` at least) is scored by its weakest cut: 1000 a n / (l r), rounded down, where its
    two parts occur ``l`` and ``r`` times among ``n`` words. Phrases that only ever occur inside one
    longer phrase are left out. Null languages count as ``und``; null and empty texts have no words;
    repeated rows count again.
    """
    counts = stored(phrase_counts(docs, text_col, lang_col, most_words, least), "phrase-counts")
    totals = counts.where("words = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    known = counts.where("words > 0").select("lang", "phrase", "f")
    candidates = counts.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))
    # If a phrase occurs in a longer one only, so it does in one that is longer by a word.
    inner = (candidates.where("words > 2").select("lang", "a", F.expr(
        "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))) as phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = candidates.join(inner, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")
    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")})
    parts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
             .join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
             .join(totals, "lang"))
    score = F.expr("""(cast(1000 * a as decimal(18, 0)) * cast(n as decimal(18, 0)))
                      div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))""")
    weakest = (parts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
