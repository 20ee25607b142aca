"""Hard negatives for contrastive training, with segment summaries as filter.

Each vector is stored with the mean and the deviation of every short segment. Over one
segment, the product of two vectors lies within its length times (product of the means plus
or minus product of the deviations), so sums over segments bound their score. Coarse
segments are tried first; pairs that may still count are refined, and only what the finest
bounds leave is scored exactly. Anchors meet all rows, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.stored import stored
from candlewick.llm.workers import prepare_workers

#: Components in a shortest segment; each level joins as many segments into one.
SEGMENT = 4
#: Vectors on each side that one task compares at most, and those of a tile.
BLOCK, TILE = 8192, 1024
#: Scores are whole numbers of 64 bits; this stands for any beyond them, and its negative for "none".
LIMIT = (1 << 63) - 1

_VECTORS = "id long, label long, is_anchor boolean, size int, vector binary, means binary, deviations binary"


def segment_summary(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation of each short segment, for rows of equal length."""
    filled = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % SEGMENT)))
    parts = filled.reshape(len(filled), -1, SEGMENT).astype(np.float64)
    return parts.mean(axis=2), parts.std(axis=2)


def _levels(means: np.ndarray, deviations: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Summaries from coarse to fine, each weighted by the root of its segments' length."""
    found, size = [], SEGMENT
    while True:
        found.append((means * size**0.5, deviations * size**0.5))
        if means.shape[1] <= SEGMENT:
            return found[::-1]
        squares = np.pad(deviations**2 + means**2, ((0, 0), (0, -means.shape[1] % SEGMENT)))
        means = np.pad(means, ((0, 0), (0, -means.shape[1] % SEGMENT))).reshape(len(means), -1, SEGMENT).mean(axis=2)
        squares = squares.reshape(len(means), -1, SEGMENT).mean(axis=2)
        deviations, size = np.sqrt(np.maximum(squares - means**2, 0)), size * SEGMENT


class Block:
    """Vectors of one side, shorter ones filled up with zeros."""

    def __init__(self, rows: pd.DataFrame, width: int):
        def table(column: str, size: int) -> np.ndarray:
            out = np.zeros((len(rows), size))
            for k, (raw, length) in enumerate(zip(rows[column], rows["size"])):
                small = column == "vector" and len(raw) == 4 * length
                values = np.frombuffer(raw, np.int32 if small else np.float64)
                out[k, : len(values)] = values
            return out

        segments = -(-width // SEGMENT)
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = table("vector", width)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.levels = _levels(table("means", segments), table("deviations", segments))


def _by_size(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of vectors with small, large and huge components."""
    sizes = np.searchsorted([1 << 20, 1 << 28], np.abs(vectors).max(axis=1, initial=0), side="right")
    return (np.flatnonzero(sizes == size) for size in np.unique(sizes))


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of vectors of whole numbers, without rounding; none goes beyond ``LIMIT``."""
    out = np.empty((len(a), len(b)), np.int64)
    for i, j in product(_by_size(a), _by_size(b)):
        x, y = a[i], b[j].T
        most = float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * a.shape[1]
        if most < 1 << 53:
            found = x @ y
        elif most < 1 << 62:
            found = x.astype(np.int64) @ y.astype(np.int64)
        else:
            whole = np.frompyfunc(int, 1, 1)
            found = np.clip(whole(x) @ whole(y), -LIMIT, LIMIT)
        out[np.ix_(i, j)] = found
    return out


def _may_count(a: Block, b: Block, rows: slice, allowed: np.ndarray, least: np.ndarray,
               most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors and rows of a tile with a pair whose score may lie between ``least`` and
    ``most``, by finer and finer summaries."""
    left, right = np.flatnonzero(allowed.any(axis=1)), np.flatnonzero(allowed.any(axis=0))
    for (m, d), (n, e) in zip(a.levels, b.levels):
        if not len(left) or not len(right):
            break
        middle, reach = m[left] @ n[rows][right].T, d[left] @ e[rows][right].T
        # Rounding can hide a deviation of a few 1e-8 of the mean.
        slack = 1e-6 * a.lengths[left, None] * b.lengths[rows][right] + 1e-3
        open_ = (allowed[np.ix_(left, right)] & (middle + reach + slack >= least[left, None])
                 & (middle - reach - slack <= most[left, None]))
        left, right = left[open_.any(axis=1)], right[open_.any(axis=0)]
    return left, right


def best_in_block(a: Block, b: Block, same: bool, least: np.ndarray, most: np.ndarray, k: int) -> Iterator[tuple]:
    """For each anchor and each of its bands (columns of ``least`` and ``most``), up to ``k`` rows of
    the same or of other labels with the highest scores in the band, ties by smaller id:
    ``(anchor position, band, id, score)``."""
    order = np.argsort(b.ids, kind="stable")
    b.ids, b.labels, b.vectors, b.lengths = b.ids[order], b.labels[order], b.vectors[order], b.lengths[order]
    b.levels = [(m[order], d[order]) for m, d in b.levels]
    bands = least.shape[1]
    scores = np.full((len(a.ids), bands, k), -LIMIT)
    found = np.zeros((len(a.ids), bands, k), np.int64)
    for start in range(0, len(b.ids), TILE):
        rows = slice(start, start + TILE)
        allowed = ((a.labels[:, None] == b.labels[rows]) == same) & (a.ids[:, None] != b.ids[rows])
        # What is no better than the worst one kept so far can't count any more.
        floor = np.maximum(least, scores[:, :, -1])
        left, right = _may_count(a, b, rows, allowed, floor.min(axis=1), most.max(axis=1))
        if not len(left) or not len(right):
            continue
        exact = np.where(allowed[np.ix_(left, right)], exact_scores(a.vectors[left], b.vectors[rows][right]), -LIMIT)
        ids = b.ids[rows][right]
        for band in range(bands):
            inside = np.where((exact >= least[left, band, None]) & (exact <= most[left, band, None]), exact, -LIMIT)
            new, at = np.empty((len(left), k), np.int64), np.empty((len(left), k), np.int64)
            for n in range(k):
                best = inside.argmax(axis=1)
                new[:, n], at[:, n] = inside[np.arange(len(left)), best], ids[best]
                inside[np.arange(len(left)), best] = -LIMIT
            # Earlier tiles have the smaller ids and win ties.
            both = np.concatenate([scores[left, band], new], axis=1)
            keep = np.argsort(-both, axis=1, kind="stable")[:, :k]
            scores[left, band] = np.take_along_axis(both, keep, axis=1)
            found[left, band] = np.take_along_axis(np.concatenate([found[left, band], at], axis=1), keep, axis=1)
    for anchor, band, n in zip(*np.nonzero(scores > -LIMIT)):
        yield int(anchor), int(band), int(found[anchor, band, n]), int(scores[anchor, band, n])


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"id": batch["id"], "label": batch["label"], "is_anchor": batch["is_anchor"],
               "size": batch["vector"].map(len), "vector": [], "means": [], "deviations": []}
        for vector in batch["vector"]:
            vector = np.floor(np.asarray(vector, np.float64))
            means, deviations = segment_summary(vector[None])
            small = np.abs(vector).max(initial=0) < 1 << 31
            out["vector"].append(vector.astype(np.int32 if small else np.float64).tobytes())
            out["means"].append(means.tobytes())
            out["deviations"].append(deviations.tobytes())
        yield pd.DataFrame(out)


def _compare(same: bool, k: int, least_percent: int, most_percent: int):
    """Compares a block of anchors with a block of rows. Anchors with positives look for negatives
    in the band below each; others for rows with any score."""
    def compare(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            width = int(max(anchors["size"].max(), rows["size"].max()))
            least = np.full((len(anchors), 1 if same else max(map(len, anchors["positives"]))), -LIMIT)
            most = np.full(least.shape, LIMIT)
            if not same:
                least, most = most, least
                for n, positives in enumerate(anchors["positives"]):
                    for band, score in enumerate(map(int, positives)):
                        if score < LIMIT:
                            least[n, band] = -(-least_percent * score // 100)
                            most[n, band] = most_percent * score // 100
            found = list(best_in_block(Block(anchors, width), Block(rows, width), same, least, most, k))
        table = pd.DataFrame(found, columns=["anchor", "band", "id", "score"], dtype="int64")
        return table.assign(anchor=anchors["id"].to_numpy()[table["anchor"]] if found else table["anchor"])

    return compare


def _best(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], k: int, same: bool, least_percent: int = 0,
          most_percent: int = 0) -> DataFrame:
    """The ``k`` best rows of each anchor and band over all blocks, with their ``rank``."""
    left, right = (F.pmod(F.xxhash64("id"), F.lit(n)) for n in blocks)
    a = anchors.select("*", left.alias("i"), F.explode(F.sequence(F.lit(0), F.lit(blocks[1] - 1))).alias("j"))
    b = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks[0] - 1))).alias("i"), right.alias("j"))
    found = a.groupBy("i", "j").cogroup(b.groupBy("i", "j")).applyInPandas(
        _compare(same, k, least_percent, most_percent), "anchor long, band long, id long, score long")
    order = Window.partitionBy("anchor", "band").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor, ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are scaled and rounded down, and a score is the inner product of two rows. An anchor's
    positives are the ``positives`` other rows of its label with the highest scores. The negatives for
    each of them are the ``negatives`` rows of other labels with the highest scores of at least
    ``least_percent`` and at most ``most_percent`` of the positive's; ties go to the smaller id.

    Rows without id, label or vector take no part, nor do those with a component that is null or not
    finite. Shorter vectors count as filled up with zeros. Rows that share an id are never partners of
    each other; as anchors they are one, with the least label and vector. Scores are exact however large
    the components are; a positive whose score does not fit into a long has no rows.
    """
    prepare_workers(rows.sparkSession)
    whole = F.forall(vector_col, lambda x: F.coalesce(F.abs(scale * x.cast("double")) < float("inf"), F.lit(False)))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & whole)
    vectors = stored(usable.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: scale * x.cast("double")).alias("vector"),
        is_anchor.alias("is_anchor")).mapInPandas(_summarise, _VECTORS), "vectors")
    own = F.min(F.struct("label", "vector", "size", "means", "deviations")).alias("own")
    anchors = stored(vectors.where("is_anchor").groupBy("id").agg(own).select("id", "own.*"), "anchors")
    blocks = tuple(max(1, -(-df.count() // BLOCK)) for df in (anchors, vectors))
    near = stored(_best(anchors, vectors, blocks, positives, True), "positives")
    ranks = F.array_sort(F.collect_list(F.struct("rank", "score")))
    known = near.groupBy(F.col("anchor").alias("id")).agg(F.transform(ranks, lambda p: p.score).alias("positives"))
    bands = stored(anchors.join(known, "id"), "anchor-bands")
    far = _best(bands, vectors, blocks, negatives, False, least_percent, most_percent)
    ranked = near.select("anchor", (F.col("rank") - 1).alias("band"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return far.join(ranked, ["anchor", "band"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
