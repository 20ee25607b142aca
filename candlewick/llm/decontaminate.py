"""Finding benchmark items in training documents, exact or edited.

Rare word n-grams of the items are the seeds: a document that holds one is aligned
with the item around it by the Smith-Waterman algorithm on words, which scores
copies with replaced, added or missing words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.wordhash import shingle_hashes, slices, word_hashes
from candlewick.llm.workers import prepare_workers

#: Words in a seed, and consecutive n-grams of which the rarest is a seed.
SEED_WORDS, SEED_STRETCH = 3, 3
#: Characters of benchmark text that are compared in one pass over the documents.
PASS_CHARS = 32_000_000
_MATCH, _MISS, _GAP = 2, -1, -1


def _grams(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the ends of the texts in them, and the n-gram from each word on."""
    hashes, ends = word_hashes(texts, punctuation=False)
    return hashes, ends, shingle_hashes(hashes, words)


class Lookup:
    """Finds which of many hashes belong to a small sorted set."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = np.uint64(64 - 22)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[keys >> self.bits] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that are in the set."""
        at = np.flatnonzero(self.seen[hashes >> self.bits])
        slot = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        return at[self.keys[slot] == hashes[at]]


def local_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The best local alignment of two word sequences: score, start and end in ``text``."""
    steps = np.arange(len(text) + 1)
    above, origin = np.zeros(len(text) + 1, np.int64), steps.copy()
    best = (0, 0, 0)
    for word in item:
        diagonal = np.r_[0, above[:-1] + np.where(text == word, _MATCH, _MISS)]
        score = np.maximum(np.maximum(diagonal, above + _GAP), 0)
        start = np.where(score == diagonal, np.r_[0, origin[:-1]], origin)
        start = np.where(score == 0, steps, start)
        # Gaps along the text: the best earlier cell less a gap for each word since.
        lifted = score - _GAP * steps
        running = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == running, steps, 0))
        above, origin = running + _GAP * steps, start[source]
        end = int(above.argmax())
        if above[end] > best[0]:
            best = (int(above[end]), int(origin[end]), end)
    return best


def _choose_seeds(texts: list[str], words: int, frequency: dict[int, int]) -> dict[int, list[int]]:
    """Seeds and the items that have them: the rarest n-gram of every stretch."""
    seeds: dict[int, list[int]] = {}
    for k, text in enumerate(texts):
        grams = _grams([text], words)[2].tolist()
        for at in range(max(1, len(grams) - SEED_STRETCH + 1)):
            if stretch := grams[at : at + SEED_STRETCH]:
                seed = min(stretch, key=lambda g: (frequency.get(g, 0), g))
                if k not in (found := seeds.setdefault(seed, [])):
                    found.append(k)
    return seeds


def _gram_frequency(lookup, words: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(lookup.value.keys), np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                grams = _grams(texts[part], words)[2]
                total += np.bincount(np.searchsorted(lookup.value.keys, grams[lookup.value(grams)]),
                                     minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": lookup.value.keys[seen].view(np.int64), "n": total[seen]})

    return count


def _align(model, words: int, threshold: float):
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup, seeds, items = model.value
        for batch in batches:
            docs, texts, rows = batch["doc"].tolist(), batch["text"].tolist(), []
            for part in slices(texts):
                hashes, ends, grams = _grams(texts[part], words)
                hits = lookup(grams)
                owner = np.searchsorted(ends, hits, side="right")
                near: dict[tuple[int, int], list[int]] = {}
                for at, text, gram in zip(hits.tolist(), owner.tolist(), grams[hits].tolist()):
                    for item in seeds[gram]:
                        near.setdefault((text, item), []).append(at)
                for (text, item), places in near.items():
                    first, last = int(ends[text - 1]) if text else 0, int(ends[text])
                    size, best = len(items[item][1]), (0, 0, 0)
                    reach, until = 2 * size, -1
                    for at in places:
                        # Seeds in a window that was already aligned whole need no new one.
                        if at + size <= until:
                            continue
                        low, until = max(first, at - reach), min(last, at + 2 * reach)
                        score, start, end = local_alignment(items[item][1], hashes[low:until])
                        best = max(best, (score, start + low - first, end + low - first), key=lambda b: b[0])
                    share = best[0] / (_MATCH * size)
                    if share >= threshold:
                        rows.append((docs[part.start + text], items[item][0], share, best[1], best[2]))
            yield pd.DataFrame(rows, columns=["doc", "item", "score", "start_word", "end_word"])

    return align


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per document and benchmark item found in it: both ids, ``score`` (the
    alignment's share of a full match, at least ``threshold``) and the span of words.

    Words are lower-cased runs of letters and digits. Items with fewer than three
    words are no evidence and are left out, as are null texts; equal items are each
    reported, repeated documents too. The benchmark is compared in passes of bounded
    size, so it may be of any length; each pass reads the documents twice, to count
    the items' n-grams and to align.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    own = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text is not null")
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    kinds = dict(docs.dtypes)[id_col], dict(benchmark.dtypes)[item_col]
    schema = f"doc {kinds[0]}, item {kinds[1]}, score double, start_word long, end_word long"
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes, found = -(-chars // PASS_CHARS), spark.createDataFrame([], schema)
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        rows = [(r["item"], r["text"], h) for r in rows
                if len(h := word_hashes([r["text"]], punctuation=False)[0]) >= SEED_WORDS]
        if not rows:
            continue
        texts = [t for _, t, _ in rows]
        grams = np.unique(np.concatenate([_grams([t], SEED_WORDS)[2] for t in texts]))
        counted = own.select("text").mapInPandas(
            _gram_frequency(spark.sparkContext.broadcast(Lookup(grams)), SEED_WORDS), "gram long, n long")
        frequency = {r["gram"] % (1 << 64): r["n"] for r in counted.groupBy("gram").agg(F.sum("n").alias("n")).collect()}
        seeds = _choose_seeds(texts, SEED_WORDS, frequency)
        model = spark.sparkContext.broadcast(
            (Lookup(np.array(sorted(seeds), np.uint64)), seeds, [(i, h) for i, _, h in rows]))
        found = found.union(own.mapInPandas(_align(model, SEED_WORDS, threshold), schema))
    return found.withColumnsRenamed({"doc": id_col, "item": item_col})
