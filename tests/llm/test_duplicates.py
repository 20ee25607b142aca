"""Deduplication against brute force on small made-up texts with odd rows."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from candlewick.llm.components import components
from candlewick.llm.line_dedup import dedup_lines
from candlewick.llm.near_dups import near_duplicates
from candlewick.llm.repeated_text import remove_repeats
from candlewick.llm.wordhash import shingle_sets


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(make_docs):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "one", "One", "one two", "a b c d", "a b c d"]
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice((30, 120, 300)))]
        texts += [_edited(rng, base, rng.randrange(0, len(base) // 12)) for _ in range(8)]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + 4]) for k in range(max(len(w) - 3, 1))} if w else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((component[i], component[k]))[::-1]
                component = [new if c == old else c for c in component]
    rows = near_duplicates(make_docs(texts), words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), c, c == i) for i, c in enumerate(component)}


def test_near_duplicates_with_null_and_repeated_ids(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (5, text)], "doc_id long, text string")
    rows = sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in near_duplicates(docs).collect())
    assert rows == [(0, None, True), (3, 3, True), (3, 3, True), (5, 3, False)]
    assert near_duplicates(docs.where("false")).count() == 0


def test_word_hashes_do_not_depend_on_neighbours():
    long = "word " * 200_000 + "end of it"
    alone = shingle_sets([long], 5)[0]
    assert np.array_equal(alone, shingle_sets(["x y", long, None], 5)[1])
    assert len(alone) == 4


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{k: 0 for k in range(41)}, 99: 99, 100: 99}


def _without_later_runs(texts, min_words):
    """Every run of lines with enough words that also starts earlier loses its lines."""
    docs = [[(k, x, len(x.split())) for k, x in enumerate((t or "").split("\n")) if x.split()] for t in texts]
    seen, cut = set(), [set() for _ in texts]
    for d, lines in enumerate(docs):
        for i in range(len(lines)):
            total, k = 0, i
            while k < len(lines) and total < min_words:
                total, k = total + lines[k][2], k + 1
            if total >= min_words:
                run = tuple(x for _, x, _ in lines[i:k])
                if run in seen:
                    cut[d].update(range(lines[i][0], lines[k - 1][0] + 1))
                seen.add(run)
    return [None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in cut[d])
            for d, t in enumerate(texts)]


def test_line_dedup_equals_brute_force(make_docs):
    rng = random.Random(2)
    lines = ["", "a", "b c", "d e f", "g h i j k", "one two three four five six seven eight nine ten eleven"]
    texts = [None, "", "\n\n"] + ["\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 14))) for _ in range(60)]
    texts += texts[5:8]
    got = dedup_lines(make_docs(texts))
    assert got.columns == ["doc_id", "text", "id", "removed_lines"]
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == _without_later_runs(texts, 10)
    assert dedup_lines(make_docs(["x"]).where("false")).count() == 0


def test_repeats_equal_brute_force(make_docs):
    rng, length = random.Random(3), 40
    letters = "abcdé "
    passages = ["".join(rng.choice(letters) for _ in range(n)) for n in (30, 39, 45, 60, 200)]
    texts = [None, "", "short", "for " * 60, "ab" * 100, "for " * 30 + "x" + "for " * 20]
    for _ in range(50):
        parts = ["".join(rng.choice(letters) for _ in range(rng.randrange(0, 80))) for _ in range(3)]
        texts.append(parts[0] + rng.choice(passages) + parts[1] + rng.choice(passages)[rng.randrange(20):] + parts[2])
    texts += texts[10:13]
    raw = [(t or "").encode() for t in texts]
    count = Counter(r[k:k + length] for r in raw for k in range(len(r) - length + 1))
    expected = []
    for r in raw:
        gone = np.zeros(len(r) + 1, bool)
        for k in range(len(r) - length + 1):
            if count[r[k:k + length]] > 1:
                gone[k:k + length] = True
        expected.append((len(r), int(gone.sum()), int((gone[:-1] & ~np.r_[False, gone[:-2]][: len(r)]).sum()) if r else 0,
                         bytes(b for b, g in zip(r, gone) if not g)))
    # Whether few or many surroundings count as a crowd must not matter.
    for crowd in (20_000, 3, 0):
        rows = remove_repeats(make_docs(texts), length=length, crowd=crowd).orderBy("doc_id").collect()
        assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows] == expected


def test_line_dedup_replaces_an_existing_count(make_docs):
    line = "one two three four five six seven eight nine ten eleven"
    docs = make_docs([line, line + "\nother"]).withColumn("removed_lines", F.lit("old"))
    rows = dedup_lines(docs).orderBy("doc_id").collect()
    assert [r["removed_lines"] for r in rows] == [0, 1] and rows[0].__fields__.count("removed_lines") == 1
