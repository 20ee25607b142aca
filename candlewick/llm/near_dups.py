"""Near-duplicate documents by MinHash with tensored banding.

A table key needs several minima to agree. Instead of computing fresh minima
for every table, two small collections of half keys are computed per document
and every pair of a left and a right half is one table, so ``m * m`` tables
cost only ``2 * m`` half keys. Documents that share a key are candidates; every
candidate group is then compared on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import components
from candlewick.llm.stored import stored
from candlewick.llm.wordhash import mix, shingle_sets, slices
from candlewick.llm.workers import prepare_workers

#: Half keys on each side, and minima in a half key. Two documents with
#: similarity s share a table with probability (1 - (1 - s**MINIMA)**HALVES)**2:
#: 0.99993 at 0.8 and more above.
HALVES, MINIMA = 10, 2
#: Shingles compared in one task at most (but for a single longer document).
BLOCK_SHINGLES = 1 << 19


def _signatures(words: int):
    salts = mix(np.arange(1, 2 * HALVES * MINIMA + 1, dtype=np.uint64))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                sets = shingle_sets(texts[part], words)
                sizes = np.array([len(s) for s in sets])
                halves = [None] * len(sets)
                full = np.flatnonzero(sizes)
                if len(full):
                    flat = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    keys = np.zeros((len(full), 2 * HALVES), np.uint64)
                    for k, salt in enumerate(salts):
                        half = k // MINIMA
                        keys[:, half] = mix(keys[:, half] + np.minimum.reduceat(mix(flat ^ salt), starts)
                                            + np.uint64(half))
                    for k, row in zip(full.tolist(), keys.view(np.int64)):
                        halves[k] = row
                yield pd.DataFrame({
                    "id": batch["id"].iloc[part].to_numpy(), "n_shingles": sizes,
                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                               for s in sets],
                    "halves": halves})

    return sign


def _sets(words: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                yield pd.DataFrame({"id": batch["id"].iloc[part], "cells": batch["cells"].iloc[part],
                                    "shingles": [s.tobytes() for s in shingle_sets(texts[part], words)]})

    return build


def link_forest(ids: np.ndarray, sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that connect exactly the documents connected by pairs of sets with
    ``intersection >= threshold * union``; few links per document.

    A document is compared with all others at once by counting over an inverted
    index. Documents that are already connected with all that are left need no
    comparison of their own.
    """
    percent = round(threshold * 100)
    n, sizes = len(sets), np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(flat, kind="stable")
    posting, flat_sorted = owner[order], flat[order]
    first = np.flatnonzero(np.r_[True, flat_sorted[1:] != flat_sorted[:-1]])
    last = np.r_[first[1:], len(flat_sorted)]
    slot = np.empty(len(flat), np.int64)
    slot[order] = np.repeat(np.arange(len(first)), last - first)
    ends = np.cumsum(sizes)
    group, left, links, compared = np.arange(n), np.ones(n, bool), [], False
    while left.any():
        groups, counts = np.unique(group[left], return_counts=True)
        if len(groups) == 1:
            break
        k = int(np.flatnonzero(left & (group == groups[np.argmin(counts)]))[0]) if compared else 0
        compared = True
        left[k] = False
        own = slot[ends[k] - sizes[k] : ends[k]]
        lengths = last[own] - first[own]
        at = np.repeat(first[own] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        shared = np.bincount(posting[at], minlength=n)
        near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[k] - shared)) & (group != group[k]))
        for g, other in zip(*np.unique(group[near], return_index=True)):
            links.append((int(ids[k]), int(ids[near[other]])))
            group[group == g] = group[k]
    return links


def _compare(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        return pd.DataFrame(link_forest(rows["id"].to_numpy(), sets, threshold), columns=["a", "b"], dtype="int64")

    return compare


def _candidate_links(reps: DataFrame) -> DataFrame:
    """Each document with the smallest document of every table cell it shares."""
    halves = reps.select("id", F.posexplode("halves").alias("half", "key"))
    shared = halves.groupBy("half", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    kept = halves.join(shared, ["half", "key"]).groupBy("id").agg(F.collect_list(F.struct("half", "key")).alias("k"))
    cells = (kept.select("id", "k", F.explode(F.filter("k", lambda x: x.half < HALVES)).alias("l"))
             .select("id", "l", F.explode(F.filter("k", lambda x: x.half >= HALVES)).alias("r"))
             .select("id", F.xxhash64("l.half", "l.key", "r.half", "r.key").alias("cell")))
    first = cells.groupBy("cell").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return cells.join(first.drop("n"), "cell").where("id > first").select("id", "first").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per input row: the id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of distinct ``words``-word shingles have
    a Jaccard similarity of at least ``threshold`` (in whole percent); the component
    is the smallest id reachable over links and its document is the one to keep.
    Texts that are null or without words link with nothing. Rows that share an id
    are one document. A row without an id is kept and has no component.

    Equal sets are collapsed to their smallest id first, so thousands of exact
    copies cost one comparison. A candidate group with more shingles than one task
    should hold is dealt into blocks, and each pair of blocks is one task.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInPandas(
        _signatures(words), "id long, n_shingles long, digest binary, halves array<long>"), "signatures")
    classes = (signed.where("digest is not null and id is not null").groupBy("digest")
               .agg(F.min("id").alias("rep"), F.count("*").alias("n")))
    reps = signed.join(classes.select("digest", F.col("rep").alias("id")), ["digest", "id"]).select(
        "id", "n_shingles", "halves")
    groups = components(_candidate_links(reps))
    members = groups.join(reps.select(F.col("id").alias("node"), "n_shingles"), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    # Pairs of blocks (i <= j) that a member's own block takes part in.
    own = F.pmod(F.xxhash64("node"), "blocks")
    cells = members.join(sizes, "component").withColumn("own", own).select(
        F.col("node").alias("id"),
        F.expr("""transform(sequence(0L, blocks - 1),
                  o -> struct(component, least(o, own) as i, greatest(o, own) as j))""").alias("cells"))
    sets = (texts.join(cells, "id").mapInPandas(
        _sets(words), "id long, cells array<struct<component:long,i:long,j:long>>, shingles binary")
        .select("id", "shingles", F.explode("cells").alias("cell"))
        # With several blocks, a block is compared with itself in its pairs with others.
        .select("id", "shingles", "cell.*"))
    links = sets.groupBy("component", "i", "j").applyInPandas(_compare(threshold), "a long, b long")
    found = components(links)
    copies = signed.where("digest is not null").select("digest", "id", "n_shingles").join(
        classes.select("digest", "rep"), "digest", "left")
    alone = signed.where("digest is null").select(F.lit(None).cast("binary").alias("digest"), "id", "n_shingles",
                                                  F.col("id").alias("rep"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "rep"))
    return (copies.union(alone).join(found.withColumnRenamed("node", "rep"), "rep", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
