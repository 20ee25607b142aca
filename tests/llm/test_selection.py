"""Source mixing, collocations and hard negatives against plain versions of the same rules."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import hard_negatives, phrases
from candlewick.llm.hard_negatives import mine_negatives
from candlewick.llm.mixing import mix_sources, mixed_texts
from candlewick.llm.phrases import mine_phrases

WORDS = r"[^\x20\x09-\x0D]+"


def filled(sizes: dict, weights: dict, most: int) -> dict:
    """Targets by clamping sources and sharing out again until none is above its cap."""
    targets, still_open, left = {}, set(sizes), sum(sizes.values())
    while still_open:
        total = sum(weights[s] for s in still_open)
        full = {s for s in still_open if left * weights[s] / total > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in still_open}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        still_open -= full
    return targets


@pytest.fixture(scope="module")
def sourced(spark):
    rng = np.random.default_rng(5)
    rows = [(k, " \n".join(["word"] * int(rng.integers(0, 90))), ["b", "a", None, "é", "Z"][k % 5 if k < 40 else 0], 1.0)
            for k in range(300)]
    rows += [(900, None, "a", 1.0), (901, "", "tiny", 1.0), (902, "one two", "tiny", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target double")


def test_mix_meets_its_targets(sourced):
    rows = {r["doc_id"]: r for r in mix_sources(sourced).collect()}
    docs = {r["doc_id"]: r for r in sourced.collect()}
    assert rows.keys() == docs.keys()
    sizes, taken = Counter(), Counter()
    for k, doc in docs.items():
        assert rows[k]["size"] == len(re.findall(WORDS, doc["text"] or ""))
        assert 0 <= rows[k]["taken"] <= 3 * rows[k]["size"]
        sizes[doc["source"]] += rows[k]["size"]
        taken[doc["source"]] += rows[k]["taken"]
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    targets = filled(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 3)
    for k, doc in docs.items():
        assert rows[k]["target"] == pytest.approx(targets[doc["source"]])
        assert rows[k]["source_size"] == sizes[doc["source"]]
    assert any(targets[s] == 3 * sizes[s] for s in sizes)
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    again = {r["doc_id"]: r for r in mix_sources(sourced.repartition(7)).collect()}
    assert again == rows


def test_mixed_texts_hold_the_words_taken(sourced):
    taken = {r["doc_id"]: r["taken"] for r in mix_sources(sourced).collect() if r["taken"]}
    drawn = Counter()
    texts = {r["doc_id"]: r["text"] for r in sourced.collect()}
    for row in mixed_texts(sourced).collect():
        assert texts[row["doc_id"]].startswith(row["text"])
        drawn[row["doc_id"]] += len(re.findall(WORDS, row["text"]))
    assert drawn == taken


def test_mix_by_name_and_of_nothing(spark, sourced):
    rows = mix_sources(sourced, weights={"a": 1, "tiny": 1}, words=10).groupBy("source_size").agg(F.sum("taken").alias("n")).collect()
    assert sorted(r["n"] for r in rows if r["n"]) == [5, 5]
    assert mix_sources(sourced.where("false")).count() == 0
    assert [r["taken"] for r in mix_sources(sourced.where("doc_id >= 900 and doc_id < 902")).collect()] == [0, 0]


def counted(rows: list, least: int, top: int) -> set:
    """Collocations by counting every phrase in a dictionary."""
    counts, words = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, 6):
                counts[lang].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = set()
    for lang, f in counts.items():
        kept = {p for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p in kept for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if f[p] >= f[p[i : i + k]]}
        scored = []
        for p in kept - inner:
            score, _, left, right = min((1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        out |= {(lang, k, p.decode(), -a, left, right, words[lang], -s)
                for k, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return out


def test_collocations_equal_plain_counts(spark, monkeypatch):
    rng = np.random.default_rng(6)
    vocabulary = ["The", "cat", "ÉTÉ", "été", "a", "zz\x1cz", "x-y", "'"]
    parts = [" ", "  ", "\t", ". ", "\n", ",", ";"]
    rows = [(lang, "".join(w + parts[p] for w, p in zip(rng.choice(vocabulary, n), rng.choice(7, n, p=[.6, .1, .1, .05, .05, .05, .05]))))
            for lang, n in [("en", 900), ("en", 700), (None, 400), ("fr", 3), ("und", 50)]]
    rows += [("en", None), ("de", ""), ("en", " . "), *[("en", "of the old red house by")] * 12]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(3)
    expected = counted(rows, 4, 30)
    assert {tuple(r) for r in mine_phrases(docs, least=4, top=30).collect()} == expected
    # Many small ranges and stretches cut within pieces give the same.
    monkeypatch.setattr(phrases, "RANGE_BYTES", 500)
    monkeypatch.setattr(phrases, "_STRETCH", 40)
    assert {tuple(r) for r in mine_phrases(docs, least=4, top=30).collect()} == expected
    assert mine_phrases(docs.where("false")).count() == 0


def test_shards_cut_texts_only_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 5)
    monkeypatch.setattr(phrases, "_STRETCH", 8)
    batch = phrases.pd.DataFrame({"lang": ["en"], "text": ["a b c d e f g. a b c d e f g"]})
    rows = phrases.pd.concat(phrases._shards(5, 1)(iter([batch])))
    assert len(rows) > 2
    found = phrases._union(5, 2)(rows[rows["first"] == 3])
    assert set(found["phrase"]) == {"a b c", "b c d", "c d e", "d e f", "e f g", "a b c d", "b c d e", "c d e f", "d e f g",
                                    "a b c d e", "b c d e f", "c d e f g"}
    assert set(found["f"]) == {2}


def plain_negatives(ids, labels, vectors) -> set:
    scaled, out = np.floor(256 * vectors).astype(np.int64), set()
    for k in np.flatnonzero(ids % 5 == 0):
        score = scaled @ scaled[k]
        order = [i for i in np.lexsort((ids, -score)) if i != k]
        for p in [i for i in order if labels[i] == labels[k]][:5]:
            fit = [i for i in order if labels[i] != labels[k] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(ids[k], ids[p], n, ids[i], score[p], score[i]) for n, i in enumerate(fit[:3], 1)}
    return out


def test_negatives_equal_plain_scores(spark, monkeypatch):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(4, 18))
    labels = rng.integers(0, 4, 240)
    vectors = (centres[rng.integers(0, 4, 240)] + rng.normal(size=(240, 18)) * 0.4).astype(np.float32)
    vectors[50:60] = vectors[60:70]
    rows = [(k, v.tolist(), int(n), 0) for k, (v, n) in enumerate(zip(vectors, labels))]
    odd = [(500, None, 1, 0), (505, [None] * 18, 1, 0), (510, [float("nan")] * 18, 1, 0), (515, [float("inf")] * 18, 1, 0),
           (520, [1.0] * 18, None, 0), (None, [1.0] * 18, 1, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, score int")
    expected = plain_negatives(np.arange(240), labels, vectors)
    assert {tuple(r) for r in mine_negatives(table, F.col("vec_id") % 5 == 0).collect()} == expected and expected
    assert mine_negatives(table.where("vec_id >= 500"), F.lit(True)).count() == 0
    assert mine_negatives(table.where("false"), F.lit(True)).count() == 0


def test_negatives_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 40)
    test_negatives_equal_plain_scores(spark, monkeypatch)


def test_negatives_with_large_components(spark):
    # Made-up vectors: all large, or a few of them.
    rng = np.random.default_rng(9)
    labels, ids = rng.integers(0, 3, 120), np.arange(120)
    vectors = rng.normal(size=(120, 12)).astype(np.float32) + 1
    some = np.where(ids % 11 == 0, 5000, 1)[:, None].astype(np.float32)
    for size in (np.float32(1e5), some):
        rows = [(k, v.tolist(), int(n)) for k, v, n in zip(range(120), vectors * size, labels)]
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
        expected = plain_negatives(ids, labels, (vectors * size).astype(np.float64))
        assert {tuple(r) for r in mine_negatives(table, F.col("vec_id") % 5 == 0).collect()} == expected and expected


def test_scores_are_exact_up_to_64_bits():
    a = np.array([[2.0**40, 3, 1], [1, 2, 3], [2.0**62, 2.0**62, 0]])
    b = np.array([[2.0**20, 5, 7], [1, -1, 2.0**90], [4, -4, 9]])
    exact = [[max(-hard_negatives.LIMIT, min(hard_negatives.LIMIT, sum(int(x) * int(y) for x, y in zip(p, q)))) for q in b] for p in a]
    assert hard_negatives.exact_scores(a, b).tolist() == exact


def test_segment_bounds_hold_every_score():
    rng = np.random.default_rng(8)
    a, b = (rng.integers(-300, 300, (50, 37)) for _ in range(2))
    for (m, d), (n, e) in zip(*(hard_negatives._levels(*hard_negatives.segment_summary(x)) for x in (a, b))):
        assert (np.abs(a @ b.T - m @ n.T) <= d @ e.T + 1e-6).all()
