"""Removing long byte strings that occur more than once in the corpus.

Texts are parsed where a rolling hash triggers: at the least hash of every stretch,
so that equal strings are parsed alike whatever surrounds them. A trigger stands for
the suffixes around it. Suffixes are brought into the intervals that a suffix array
of the corpus would give them, by hashes of what follows the trigger: first over
a core that all of them share, then over its whole surroundings. Only where the
surroundings differ are single suffixes compared: within one task for a core with few
different surroundings, by counting the hashes of all strings for a core with many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.stored import stored
from candlewick.llm.wordhash import mix, slices
from candlewick.llm.workers import prepare_workers

_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SEGMENT = 1 << 20
_ROWS = 20_000
#: Rows that a task gathers before it compares them, whole cores at a time.
_HELD = 4_000
_AROUND = ["core", "key", "at", "alone", "crowded", "before", "after"]
_powers: list[np.ndarray] = []


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < size:
        _powers[:] = [np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (_BASE, _INVERSE)]
    return _powers[0], _powers[1]


def _stretch(length: int) -> int:
    """Starts that share a trigger, at most, for repeats of ``length`` bytes."""
    return length * 19 // 40


def triggers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigger positions in one text with their hashes: of the core of bytes from the
    trigger on, and of all bytes that a string around it can cover."""
    width, gram = _stretch(length), min(16, length // 4)
    found = [np.empty((3, 0), np.uint64)]
    for low in range(0, max(len(data) - length + 1, 0), _SEGMENT):
        # String starts of this segment, with the bytes on both sides that hashes need.
        starts = min(_SEGMENT, len(data) - length + 1 - low)
        left = max(low - width, 0)
        own = data[left : low + starts + width + length]
        up, down = _tables(_SEGMENT + 4 * length)
        total = np.zeros(len(own) + 1, np.uint64)
        np.cumsum((own.astype(np.uint64) + np.uint64(1)) * up[: len(own)], out=total[1:])
        first = low - left
        n = starts + width - 1
        at = np.arange(first, first + n)
        grams = mix((total[at + gram] - total[at]) * down[at])
        # The position in the low bits makes the last of equal hashes the least.
        least = (grams >> np.uint64(24) << np.uint64(24)) | (np.uint64((1 << 24) - 1) - at.astype(np.uint64))
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[: starts], least[width - span : width - span + starts])
        at = np.unique(np.uint64((1 << 24) - 1) - (least[:starts] & np.uint64((1 << 24) - 1))).astype(np.int64)
        begin, end = np.maximum(at - width + 1, 0), np.minimum(at + length, len(own))
        core = mix((total[at + length - width] - total[at]) * down[at])
        around = mix((total[end] - total[begin]) * down[begin] + np.uint64(1)) + (at - begin).astype(np.uint64)
        found.append(np.stack([(at + left).astype(np.uint64), core, mix(around + (end - at).astype(np.uint64) * _BASE)]))
    # A trigger at the edge of two segments is found in both.
    at, core, around = np.concatenate(found, 1)
    _, once = np.unique(at, return_index=True)
    return at[once].astype(np.int64), core[once].view(np.int64), around[once].view(np.int64)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _runs(at: np.ndarray, core: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, ...]:
    """Triggers with those next to each other made one that have equal surroundings, as
    in text that repeats a few words: first and last place, number, and hashes."""
    new = np.flatnonzero(np.r_[True, (core[1:] != core[:-1]) | (around[1:] != around[:-1])][: len(at)])
    ends = np.r_[new[1:], len(at)][: len(new)]
    return at[new], at[ends - 1], ends - new, core[new], around[new]


def _parse(length: int):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, texts = batch["key"].tolist(), batch["text"].tolist()
            for part in slices(texts):
                rows = [(key, *_runs(*triggers(_bytes(text), length))) for key, text in zip(keys[part], texts[part])
                        if text and 4 * len(text) >= length]
                if rows:
                    yield pd.DataFrame({
                        "key": np.repeat([r[0] for r in rows], [len(r[1]) for r in rows]).astype(np.int64),
                        **{c: np.concatenate([r[k] for r in rows])
                           for k, c in enumerate(("at", "last", "times", "core", "around"), 1)}})

    return parse


def _surroundings(length: int):
    width = _stretch(length)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, places in zip(batch["key"], batch["text"], batch["places"]):
                raw = (text or "").encode("utf-8", "surrogatepass")
                for p in places:
                    at, core = p["at"], p["at"] + length - width
                    rows.append((p["core"], key, at, p["alone"], p["crowded"], raw[max(at - width + 1, 0) : at][::-1],
                                 raw[core : core + width]))
                if len(rows) >= _HELD:
                    yield pd.DataFrame(rows, columns=_AROUND)
                    rows = []
            yield pd.DataFrame(rows, columns=_AROUND)

    return cut


def _running_hashes(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first 0 to ``width`` bytes of each text, and the texts' lengths."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(len(texts), width)
    hashes = np.zeros((width + 1, len(texts)), np.uint64)
    for k in range(width):
        hashes[k + 1] = mix(hashes[k] * _BASE + data[:, k].astype(np.uint64) + np.uint64(1))
    return hashes, sizes


def _string_hashes(core: np.ndarray, before: list[bytes], after: list[bytes],
                   width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each distance before the trigger, the triggers around which a string starts
    there, and the strings' hashes."""
    left, left_size = _running_hashes(before, width - 1)
    right, right_size = _running_hashes(after, width)
    group = mix(core.view(np.uint64))
    for back in range(width):
        valid = np.flatnonzero((left_size >= back) & (right_size >= width - back))
        yield back, valid, mix(group[valid] + left[back, valid]) + right[width - back, valid]


def repeats_around(core: np.ndarray, before: list[bytes], after: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """For triggers with their surroundings, how far before the trigger the first and
    the last string starts that occurs around another trigger, too (-1: none does)."""
    first, last = np.full(len(core), -1), np.full(len(core), -1)
    for back, valid, key in _string_hashes(core, before, after, width):
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        hit = valid[order[np.r_[same, False] | np.r_[False, same]]] if len(valid) else valid
        first[hit] = back
        last[hit] = np.where(last[hit] < 0, back, last[hit])
    return first, last


def _strings(length: int):
    width = _stretch(length)

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            core, key, at = (batch[c].to_numpy() for c in ("core", "key", "at"))
            found = list(_string_hashes(core, batch["before"].tolist(), batch["after"].tolist(), width))
            rows = np.concatenate([valid for _, valid, _ in found])
            # Strings at different distances from their triggers are never equal.
            yield pd.DataFrame({"string": np.concatenate([mix(h + np.uint64(b)) for b, _, h in found]).view(np.int64),
                                "key": key[rows], "at": at[rows],
                                "back": np.repeat(np.arange(width), [len(valid) for _, valid, _ in found])})

    return strings


def _resolve(length: int):
    width = _stretch(length)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = repeats_around(rows["core"].to_numpy(), rows["before"].tolist(), rows["after"].tolist(), width)
        at, keep = rows["at"].to_numpy(), rows["alone"].to_numpy(bool) & (first >= 0)
        return pd.DataFrame({"key": rows["key"].to_numpy(), "start": at - first, "stop": at - last + length})[keep]

    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            if len(held) >= _HELD:
                # The last core may go on in the next batch.
                done = held["core"].to_numpy() != held["core"].iloc[-1]
                if done.any():
                    yield solve(held[done])
                    held = held[~done]
        if held is not None and len(held):
            yield solve(held)

    return resolve


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            raw, kept, done, count, reach = (text or "").encode("utf-8", "surrogatepass"), [], 0, 0, -1
            for start, stop in sorted((s["start"], s["stop"]) for s in (spans if spans is not None else ())):
                start, stop = max(start, 0), min(stop, len(raw))
                count += start > reach
                kept.append(raw[done:start])
                done = reach = max(done, stop)
            kept.append(raw[done:])
            rows.append((len(raw), count, b"".join(kept)))
        yield pd.DataFrame({"id": batch["id"].to_numpy(), "n_bytes": [r[0] for r in rows],
                            "n_spans": [r[1] for r in rows], "kept": [r[2] for r in rows]})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                   crowd: int = _ROWS) -> DataFrame:
    """One row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    Every byte of the UTF-8 text goes that lies in a string of ``length`` bytes which
    starts anywhere else, too, in the same or another text; ``kept`` is the rest and
    may part a character. Null texts are empty. Rows that are repeated are copies of
    each other, and ids may be null. A passage with more than ``crowd`` different
    surroundings at one place is not compared within one task.
    """
    prepare_workers(docs.sparkSession)
    width = _stretch(length)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    parsed = texts.select("key", "text").mapInPandas(_parse(length), 
        "key long, at long, last long, times long, core long, around long")
    core, alike = Window.partitionBy("core"), Window.partitionBy("core", "around")
    # Of triggers with equal surroundings one takes part in the comparison with others.
    known = stored(
        parsed.repartition("core").withColumn("n", F.sum("times").over(alike))
        .withColumn("nth", F.row_number().over(alike.orderBy("key", "at")))
        .withColumn("all", F.sum("times").over(core)).withColumn("open", F.max(F.col("n") == 1).over(core))
        .withColumn("crowded", F.count_if(F.col("nth") == 1).over(core) > crowd)
        .where("all > 1").select("key", "at", "last", "core", (F.col("n") == 1).alias("alone"),
                                 (F.col("open") & (F.col("nth") == 1)).alias("compared"), "crowded"), "triggers")
    places = known.where("compared").groupBy("key").agg(F.collect_list(F.struct("at", "core", "alone", "crowded")).alias("places"))
    around = stored(texts.select("key", "text").join(places, "key").mapInPandas(
        _surroundings(length), "core long, key long, at long, alone boolean, crowded boolean, before binary, after binary"), "around")
    few = around.where("not crowded").repartition("core").sortWithinPartitions("core").mapInPandas(
        _resolve(length), "key long, start long, stop long")
    # Counting adds up equal strings before the shuffle and spreads different ones. All
    # strings around a trigger overlap, so the first and the last bound what goes.
    hashed = "string long, key long, at long, back long"
    repeated = stored(around.where("crowded").mapInPandas(_strings(length), hashed)
                      .groupBy("string").count().where("count > 1").select("string"), "repeated")
    many = (around.where("crowded and alone").mapInPandas(_strings(length), hashed).join(repeated, "string", "left_semi")
            .groupBy("key", "at").agg(F.max("back").alias("first"), F.min("back").alias("last"))
            .select("key", (F.col("at") - F.col("first")).alias("start"), (F.col("at") - F.col("last") + length).alias("stop")))
    whole = known.where("not alone").select("key", (F.col("at") - width + 1).alias("start"), (F.col("last") + length).alias("stop"))
    spans = whole.union(few).union(many).groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    kind = dict(docs.dtypes)[id_col]
    return (texts.join(spans, "key", "left").select("id", "text", "spans")
            .mapInPandas(_remove, f"id {kind}, n_bytes long, n_spans long, kept binary")
            .select(F.col("id").alias(id_col), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                    "n_spans", "kept"))
