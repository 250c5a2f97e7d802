"""Each operator on small rows, odd ones included, against a plain version of the same rule."""

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from tessera.llm.decontaminate import benchmark_overlap, remove_contaminated
from tessera.llm.html_text import main_text
from tessera.llm.licenses import find_licenses
from tessera.llm.line_chunks import remove_repeated_passages
from tessera.llm.mixing import document_rates, domain_posteriors, mix_documents
from tessera.llm.near_copies import keep_first_copies, near_copy_classes
from tessera.llm.quality import judge_quality
from tessera.llm.suffix_dedup import remove_repeated_bytes
from tessera.llm.token_records import read_index, read_tokens, tokenizer_file, unframe, frame, write_token_records
from tessera.llm.url_rules import judge_urls

BASE = " ".join(f"w{i} é{i % 7}" for i in range(120))
#: Invented texts: copies, a near copy, a blank, an empty and a missing one, repeats within a text.
TEXTS = {1: BASE, 2: BASE, 3: BASE.replace("w50", "other"), 4: "   \n ", 5: "", 6: None, 7: "one two", 8: "ONE  two", 9: "x y z " * 60, 10: "Nothing like the rest\nof them " + BASE[:250]}


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(k, v, "extra") for k, v in TEXTS.items()], "doc_id bigint, text string, component_id string").repartition(3).cache()


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_copies_match_all_pairs(documents, size, percent):
    sets = {k: _shingles(t, size) for k, t in TEXTS.items()}
    expected = {k: k for k in TEXTS}
    for _ in TEXTS:
        for a in TEXTS:
            for b in TEXTS:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    expected[a] = expected[b] = min(expected[a], expected[b])
    got = {r.doc_id: (r.n, r.component_id) for r in near_copy_classes(documents, size, percent).collect()}
    assert got == {k: (len(sets[k]), expected[k]) for k in TEXTS}
    kept = keep_first_copies(documents, size, percent)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {k for k in TEXTS if expected[k] == k}


def test_repeated_bytes_match_a_scan(documents):
    seen, expected = set(), {}
    for k, text in TEXTS.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        expected[k] = (len(data), int(gone.sum()), hashlib.sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).hexdigest())
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in remove_repeated_bytes(documents).collect()} == expected


@pytest.mark.parametrize("size,phrases", [(7, ["a", "b"]), (7, list("abcdefgh")), (40, ["a"]), (40, ["one phrase, ", "another one; ", "x", "yz", "a longer phrase than the others. "])])
def test_repeated_bytes_in_texts_of_few_phrases(spark, size, phrases):
    rng = np.random.default_rng(5)
    texts = {k: "".join(rng.choice(phrases, rng.integers(0, 90))) for k in range(40)}
    seen, expected = set(), {}
    for k, text in texts.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            gone[i : i + size] |= text[i : i + size] in seen
            seen.add(text[i : i + size])
        expected[k] = "".join(c for c, g in zip(text, gone) if not g).encode()
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeated_bytes(frame, size).collect()} == expected


def test_repeated_bytes_with_repeated_and_missing_ids(spark):
    long = "".join(chr(97 + i * i % 23) + str(i) for i in range(120))
    rows = [(1, long), (1, long), (1, long[:150]), (None, long), (2, "new " + long), (2, "")]
    got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(got) == len(rows) and [r.n_removed for r in got if r.doc_id is None] == [0]
    assert sorted(bytes(r.kept) for r in got if r.doc_id == 2) == [b"", b"new "]
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeated_bytes(empty).count() == 0


def test_benchmark_overlap(spark, documents):
    items = spark.createDataFrame([(1, " ".join(f"w{i} é{i % 7}" for i in range(100, 108))), (2, "Two"), (3, None), (4, "")], "item_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(m.item_id for m in r.matches)) for r in benchmark_overlap(documents, items).collect()}
    assert got[1] == got[2] == got[3] == (240, 16, ["1"])
    assert got[7] == got[8] == (2, 1, ["2"]) and got[6] == got[5] == got[4] == (0, 0, [])
    assert {r.doc_id for r in remove_contaminated(documents, items).collect()} == {4, 5, 6, 9, 10}
    assert remove_contaminated(documents, items.limit(0)).count() == len(TEXTS)


def test_quality_measures(spark, documents):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r for r in judge_quality(documents, labels).collect()}
    assert (got[1].n_words, got[1].n_repeat_words, got[1].kept) == (240, 0, True)
    assert (got[9].n_words, got[9].n_repeat_words, got[9].base_failed) == (180, 180, True)
    assert [got[k].n_words for k in (4, 5, 6)] == [0, 0, 0] and len(got) == len(TEXTS)


def test_quality_score_survives_a_wrong_label(spark):
    # Invented documents: two vocabularies stand for good and bad text, and one bad text is labelled good.
    rows = [(k, " ".join(f"{'good' if k % 4 else 'junk'}{(k * 7 + i * i) % 90}" for i in range(40))) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0 or k == 0), 0) for k in range(300)], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string"), labels).where("kept").collect()}
    assert kept == {k for k in range(400) if k % 4}


def test_token_records_round_trip(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    spec = tokenizer_file()
    tokenizer, path = Tokenizer.from_str(spec), str(tmp_path / "records")
    write_token_records(documents, path, spec, 2)
    expected = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for k, t in TEXTS.items()}
    assert {r.doc_id: r.ids for r in read_tokens(spark, path).collect()} == expected
    index, start = read_index(spark, path), 0
    for row in index.orderBy("doc_id").collect():
        ids = np.array(expected[row.doc_id], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert [r.ids for r in read_tokens(spark, path, index.where("doc_id = 7")).collect()] == [expected[7]]
    damaged = bytearray(frame(1, np.array([5, 6], "<u2")))
    damaged[22] ^= 1
    with pytest.raises(ValueError):
        unframe(memoryview(bytes(damaged)), 0)


def test_page_rules(spark):
    urls = ["https://www.Example.com/en/1", "http://a.example.com/en/", "http://x.net/fr/a?b", "http://x.net/FR/", "http://cheap-pills.example.org/", "nothing", None, "http://com"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    got = [(r.rule, r.verdict) for r in judge_urls(pages).orderBy("page_id").collect()]
    assert got == [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("net/fr/", "block"), (None, "allow"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow")]


def test_main_text():
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>Short.<p>One\n  two<div class='ad'>Buy</div><section id=comments><p>Nice!</section></article><footer>End</footer><script>var x='<p>no</p>'</script>"
    assert main_text(page) == "A & B\nShort.\nOne two" and main_text(None) == main_text("") == ""


def test_repeated_passages_stay_once(spark):
    passage = "\n".join(f"shared line {i}" for i in range(30))
    rows = [(k, f"own start {k}\n{passage}\nown end {k}") for k in range(3)] + [(3, None), (4, ""), (5, "one line")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[0] == rows[0][1] and [got[k] for k in (3, 4, 5)] == [None, "", "one line"]
    assert all(len(got[k]) < len(passage) / 2 and f"own start {k}" in got[k] and f"own end {k}" in got[k] for k in (1, 2))


@pytest.mark.parametrize("n_lines,n_words", [(1, 50), (1, 300), (2, 30), (3, 17), (3, 60)])
def test_repeated_passages_of_few_lines_stay_once(spark, n_lines, n_words):
    passage = "\n".join(" ".join(f"p{line}w{i}" for i in range(n_words)) for line in range(n_lines))
    rows = [(k, f"own start {k}\n{passage}\nown end {k}") for k in range(12)] + [(20, passage), (21, f"own start 21\n{passage}")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {0: rows[0][1], 20: "", 21: "own start 21"} | {k: f"own start {k}\nown end {k}" for k in range(1, 12)}


def test_a_line_repeated_at_once_keeps_one_passage(spark):
    line = " ".join(f"w{i}" for i in range(30))
    got = remove_repeated_passages(spark.createDataFrame([(1, "\n".join([line] * 3))], "doc_id bigint, text string")).first()
    assert got.text.count(line) >= 2


def test_licence_notices_and_nothing_else(spark):
    plain = [(k, f"The {a} went over the {b} in the morning.\nNobody saw why the {b} had {a}s.") for k, (a, b) in enumerate((a, b) for a in ("cat", "dog", "bird", "fox") for b in ("hill", "river", "wall", "road", "lake"))]
    noted = [(100, "Some text.\nReleased under the MIT License"), (101, "Licensed under the Apache License, Version 2.0\nMore text."), (102, None), (103, ""), (104, "Some text.\nAll rights reserved.")]
    got = {(r.doc_id, r.line_no, r.family) for r in find_licenses(spark.createDataFrame(plain + noted, "doc_id bigint, text string")).collect()}
    assert got == {(100, 1, "mit"), (101, 0, "apache"), (104, 1, "unknown")}
    assert find_licenses(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_mixing_keeps_clean_text_and_cuts_toxic_text(spark):
    # Invented documents: a few words stand for each kind of text.
    kinds = {"clean": "the meeting starts at noon near the old library", "toxic": "vile hateful insult nasty threat scum"}
    rows = [(k, " ".join([kinds["toxic" if k % 3 == 0 else "clean"], f"word{k}"] * (1 + k % 4)), "x") for k in range(120)]
    documents = spark.createDataFrame(rows + [(500, None, "x"), (501, "", "x")], "doc_id bigint, text string, rate string")
    labels = spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(60)] + [(None, 1, 0), (61, None, None)], "doc_id bigint, quality int, toxic int")
    rates = document_rates(documents, labels)
    assert rates.count() == documents.count() and rates.where("rate < 0 or rate is null").count() == 0
    mixed = mix_documents(documents, labels)
    kept = {r.doc_id for r in mixed.collect()}
    assert mixed.columns == documents.columns and {k for k in range(120) if k % 3} <= kept
    assert sum(k in kept for k in range(0, 120, 3)) <= 4
    assert mix_documents(documents, labels.limit(0)).count() == documents.count()
    assert mix_documents(documents.limit(0), labels).count() == 0


def test_mixing_learns_from_all_labelled_documents(spark, monkeypatch):
    # Invented documents: one word stands for each kind of text.
    documents = spark.range(9000).selectExpr("id AS doc_id", "if(id % 9 = 0, 'vile', 'meeting') AS text")
    labels = documents.selectExpr("doc_id", "1 AS quality", "int(doc_id % 9 = 0) AS toxic")
    trained, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, rows: trained.append(rows.count()) or fit(self, rows))
    domain_posteriors(documents, labels).count()
    assert trained == [9000]


def test_mixing_meets_small_shares(spark):
    # Invented documents: a few words stand for each kind of text.
    kinds = ["the meeting starts at noon near the old library", "vile hateful insult nasty threat scum awful creep"]
    documents = spark.createDataFrame([(k, kinds[k % 2]) for k in range(8000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, 1, k % 2) for k in range(400)], "doc_id bigint, quality int, toxic int")
    weights = {"clean": 0.98, "toxic": 0.02}
    rates = document_rates(documents, labels, weights)
    clean, toxic = (rates.where(f"doc_id % 2 = {k}").selectExpr("sum(copies * n_tokens)").first()[0] for k in (0, 1))
    assert 0.013 < toxic / (clean + toxic) < 0.027
