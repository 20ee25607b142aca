"""Language, quality, licences, benchmarks, packing, archives and page text."""

import base64
import os
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from candlewick.llm import queries
from candlewick.llm.decontaminate import contaminated, local_alignment
from candlewick.llm.language import identify_language, learn_profiles
from candlewick.llm.licence_texts import LICENCES
from candlewick.llm.licences import find_licences
from candlewick.llm.packing import pack_documents
from candlewick.llm.quality import judge_quality
from candlewick.llm.warc import archived_pages, normalise_archives, read_records


def test_language_on_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, data_dir).where("held_out").join(labels, "doc_id").collect()
    known = [r for r in rows if r["lang"] and r["lang_pred"] != "und"]
    assert sum(r["lang"] == r["lang_pred"] for r in known) >= 0.95 * len(known) > 0


def test_language_of_odd_texts(spark, make_docs):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "de"), ("x", None)],
                                     "text string, lang string")
    profiles = learn_profiles(labelled)
    rows = identify_language(make_docs([None, "", "12 34!", "the cat"]), profiles).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["und", "und", "und", "en"]
    assert learn_profiles(labelled.where("false")) is None
    assert identify_language(make_docs(["a"]), None).first()["lang_pred"] == "und"


def test_only_learnt_languages_are_kept(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    polish = ("Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i "
              "sumieniem i powinni postępować wobec innych w duchu braterstwa.")
    finnish = ("Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja "
               "omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.")
    # The encoded data are made up for the test.
    noise = np.random.default_rng(8).bytes(1500)
    texts = [polish, finnish, noise.hex(), base64.b64encode(noise).decode()]
    other = spark.createDataFrame([(-1 - k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    kept = corpus_pipeline.in_known_language(spark, docs.unionByName(other, allowMissingColumns=True), data_dir)
    assert kept.where("doc_id < 0").count() == 0
    assert kept.where("lang is not null").count() == docs.where("lang is not null and text rlike '[A-Za-z]'").count()


def test_quality_verdicts(make_docs):
    rng = np.random.default_rng(4)
    prose = " ".join("".join(rng.choice(list("etaoinshr"), rng.integers(2, 9))) for _ in range(400))
    noise = " ".join(bytes(rng.integers(33, 127, 60, np.uint8)).decode() for _ in range(80))
    rows = judge_quality(make_docs([None, "few words", prose, "again and " * 200, noise])).orderBy("doc_id").collect()
    assert [(r["base_failed"], r["kept"]) for r in rows] == [
        (True, False), (True, False), (False, True), (True, False), (False, False)]
    assert rows[3]["n_repeat_words"] == 400


def test_quality_of_texts_that_are_partly_noise_or_repeated(make_docs):
    # All texts are made up for the test.
    rng = np.random.default_rng(6)

    def prose(size):
        return " ".join("".join(rng.choice(list("etaoinshr"), rng.integers(2, 9))) for _ in range(size // 5))[:size]

    def encoded(size):
        return base64.encodebytes(rng.bytes(size)).decode()[:size]

    again = "The same sentence comes once more, and nobody knows what for. " * 50
    bad = [prose(50_000) + encoded(50_000), encoded(4096), prose(4200) + again[:3000], prose(2000) + encoded(9000)]
    good = [prose(n) for n in (400, 900, 1500, 4096, 4200, 7000, 100_000)]
    rows = judge_quality(make_docs(bad + good)).orderBy("doc_id").collect()
    assert [(r["base_failed"], r["kept"]) for r in rows] == [(False, False)] * len(bad) + [(False, True)] * len(good)


def test_licences_in_other_spellings(make_docs):
    mit = dict(LICENCES)["MIT"]
    texts = [f"MIT License\n\nCopyright (c) 2020 Some One\n\n{mit}", mit.upper().replace(",", " ,"), mit + " but not for you",
             "Some text.\nReleased under the MIT Licence.\nlicensed under CC BY-NC 4.0", None, ""]
    rows = find_licences(make_docs(texts)).orderBy("doc_id").collect()
    assert [r["licence"] for r in rows] == ["MIT", "MIT", None, None, None, None]
    assert [list(r["notices"]) for r in rows][3:] == [["CC-BY-NC-4.0", "MIT"], [], []]


def test_long_licences_and_notices_with_hyphens(make_docs):
    folder = "/usr/share/common-licenses"
    names = {"Apache-2.0": "Apache-2.0", "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2": "LGPL-2.0",
             "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0",
             "GFDL-1.2": "GFDL-1.2", "GFDL-1.3": "GFDL-1.3", "Artistic": "Artistic-1.0-Perl", "BSD": "BSD-3-Clause"}
    names = {name: spdx for name, spdx in names.items() if os.path.exists(f"{folder}/{name}")}
    texts = [open(f"{folder}/{name}", encoding="utf-8").read() for name in names]
    notices = ["Released under CC-BY-SA-4.0", "text\n_CC BY 4.0_\n", "Licensed under CC0-1.0."]
    rows = find_licences(make_docs(notices + texts)).orderBy("doc_id").collect()
    assert [list(r["notices"]) for r in rows[:3]] == [["CC-BY-SA-4.0"], ["CC-BY-4.0"], ["CC0-1.0"]]
    assert [r["licence"] for r in rows[3:]] == list(names.values())


def test_benchmark_items_exact_and_edited(spark, make_docs):
    item = [f"i{k}" for k in range(40)]
    edited = [w for k, w in enumerate(item) if k % 9 != 4]
    edited[10] = "other"
    noise = [f"n{k}" for k in range(300)]
    texts = [" ".join(noise + item + noise), " ".join(noise[:50] + edited), " ".join(noise), None, " ".join(item[:6] + noise)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    rows = {r["doc_id"]: r for r in contaminated(make_docs(texts), benchmark).collect()}
    assert set(rows) == {0, 1}
    assert (rows[0]["score"], rows[0]["start_word"], rows[0]["end_word"]) == (1.0, 300, 340)
    assert contaminated(make_docs(texts), benchmark.where("false")).count() == 0


def test_local_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(5)
    for _ in range(50):
        a, b = (rng.integers(0, 4, n).astype(np.uint64) for n in (9, 15))
        h = np.zeros((10, 16), int)
        for i in range(9):
            for k in range(15):
                h[i + 1, k + 1] = max(0, h[i, k] + (2 if a[i] == b[k] else -1), h[i, k + 1] - 1, h[i + 1, k] - 1)
        assert local_alignment(a, b)[0] == h.max()


def test_packing_holds_every_token_once(make_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", "It's a test, isn't it? Yes; <|endoftext|> 3.14 été ΣΑΣ", "Wort, Wort. " * 3000,
             "x" * 5000, "one\ttwo\r\nthree"] + [f"some number {k} " * (k % 50) for k in range(300)]
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for t in texts]
    at, used = defaultdict(int), defaultdict(list)
    rows = pack_documents(make_docs(texts)).orderBy("doc_id", "start").collect()
    for r in rows:
        doc, start, length = r["doc_id"], r["start"], r["length"]
        assert start == at[doc] and r["doc_tokens"] == len(ids[doc])
        assert zlib.crc32(bytes(r["ids"])) == zlib.crc32(ids[doc][start:start + length].tobytes())
        at[doc] += length
        used[r["sequence_id"]].append((r["offset"], length, r["window"]))
    assert at == {k: len(x) for k, x in enumerate(ids)}
    for parts in used.values():
        end = 0
        for offset, length, window in sorted(parts):
            assert offset == end
            end += length
        assert end <= window


def test_archives_read_back(spark, tmp_path):
    html = ["<p>a\r\n\r\nb</p>\n", None, "", "<p>é</p>", "<p>a\r\n\r\nb</p>\n", "WARC/1.0\r\n\r\n" * 3]
    pages = spark.createDataFrame([(k, None if k == 2 else f"http://h/{k}", h) for k, h in enumerate(html)],
                                  "page_id long, url string, html string")
    rows = archived_pages(pages, str(tmp_path / "out")).orderBy("page_id").collect()
    assert [(r["record_type"], r["refers_to"], r["payload_bytes"]) for r in rows] == [
        ("response", None, 14), ("response", None, 0), ("revisit", 1, 0), ("response", None, 9), ("revisit", 0, 14),
        ("response", None, 36)]
    assert bytes(rows[0]["payload"]).decode() == html[0] and rows[4]["payload_digest"] == rows[0]["payload_digest"]
    # An archive that was normalised already is normalised to the same records.
    again = read_records(normalise_archives(spark, str(tmp_path / "out" / "archives"), str(tmp_path / "again")))
    assert again.count() == len(html)


_PAGE = """<html><head><title>t</title></head><body><header><a href="/">Site</a></header><nav><ul><li>Home<li>News</ul></nav>
<div class="{0}"><h1>Title {1}</h1><p>First &amp; <b>bold</b> text {1}.<p>Second{1}<script>x("</p>")</script></div>
<div class="share">Share this</div><p>Follow us on the net</p><div id="comments"><p>I agree {1}</p></div>
<footer>&copy; Site</footer></body></html>"""


_STORY = "<p>The first of many sentences about the subject of this page.</p><p>And another one.</p>"
_STORY_TEXT = "The first of many sentences about the subject of this page.\nAnd another one."


def _story_page(k, extra="", menu="Home"):
    return (f"<body><div class=top><p>{menu}</p></div><div class=text><p>Story {k} is about thing {k * 7}.</p>{extra}"
            f"<p>It ends {k} times.</p></div></body>")


def test_licence_named_in_a_very_long_line(make_docs):
    notice = "Released under the MIT License"
    rows = find_licences(make_docs([" " * 500 + notice, notice, "the license " * 200])).orderBy("doc_id").collect()
    assert [r["notices"] for r in rows] == [["MIT"], ["MIT"], []]


def test_archive_of_pages_without_id(spark, tmp_path):
    pages = spark.createDataFrame([(None, None, "a"), (3, None, "a"), (4, None, "a")], "page_id long, url string, html string")
    rows = archived_pages(pages, str(tmp_path / "out")).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in rows) == [
        (0, "response", None), (3, "response", None), (4, "revisit", 3)]
    (tmp_path / "plain").mkdir()
    (tmp_path / "plain" / "x.warc").write_text("WARC/1.0\r\n")
    with pytest.raises(ValueError, match="gzip"):
        normalise_archives(spark, str(tmp_path / "plain"), str(tmp_path / "none"))


def test_packing_ids_of_letters_that_lower_case_parts(make_docs):
    texts = ["İ, İ. İa, aİ, İ", "Straße, ΑΣ, ǅ."]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pack_documents(make_docs(texts)).orderBy("doc_id", "start").collect()
    for k, text in enumerate(texts):
        found = b"".join(bytes(r["ids"]) for r in rows if r["doc_id"] == k)
        assert np.frombuffer(found, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_pipeline_stages_keep_columns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == columns
        assert 0.6 * before < docs.count() <= before
