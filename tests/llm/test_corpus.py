"""Quality rules, languages, mixing and web archives on small tables made for the test."""

from __future__ import annotations

import base64
import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from featurefold.llm.language_id import fit_languages, predict_languages
from featurefold.llm.mixing import entropy, fit_exponent, mix_sources, passes, weights
from featurefold.llm.quality import ablation, keep_good, measure, quality_ledger
from featurefold.llm.warc import read_records, write_archives


def test_measures():
    text = "a b c d e a b c d e\n\nx #1 ñ\nx #1 ñ\n \n"
    n_words, chars, symbols, dup_lines, repeated, lines, *_ = measure(text.encode())
    assert (n_words, chars, symbols, dup_lines, repeated, lines) == (16, 18, 2, 1, 10, 3)
    assert measure(None) == measure(b"") == (0,) * 8


def test_policies_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(40))
    texts = [good, "short", None, "", "spin " * 50, good.replace(" ", " ### "), good.upper(), "y" * 100_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, failed int")
    kept = keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]
    assert keep_good(docs, "base").count() == 3
    rules = {r.rule: (r.n_failed, r.n_only) for r in ablation(quality_ledger(docs), "v1").collect()}
    assert rules["few_words"] == (4, 3) and rules["shouting"] == (1, 1)
    assert keep_good(docs.limit(0)).count() == 0


def test_clean_texts_pass_in_every_script(spark):
    # made-up sentences; the Japanese one has long runs without a space
    russian = "Представители стран NATO обсудили вчера вечером новый план работы на следующий год и разошлись довольными"
    japanese = " ".join(f"これは長い文章の第{i}番目の部分であり、空白なしで続きます" for i in range(12))
    shouted = "BUY THIS GREAT THING NOW OR YOU WILL BE SORRY FOR EVER"
    docs = spark.createDataFrame([(1, russian), (2, japanese), (3, shouted), (4, "x" * 400 + " a b c d e f g h i j")], "doc_id long, text string")
    assert {r.doc_id for r in keep_good(docs).collect()} == {1, 2}


def brute_quality(text):
    """The measurements of the base rules, counted word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice)


def test_ledger_against_a_recount(spark):
    texts = [None, "", " \n\t", "a b c d e f " * 3, "é\u00a0ü # * ok\nsame\nsame\n\nsame ", "日本 語 " * 9, "one two\x0bthree\x0cfour\rfive <b> | & $5 100%",
             " ".join(f"w{i % 37}" for i in range(600))]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string")
    found = [(r.doc_id, (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)) for r in quality_ledger(docs).collect()]
    assert sorted(found) == sorted([*((i, brute_quality(t)) for i, t in enumerate(texts)), (3, brute_quality(texts[3]))])


def test_languages_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 3 == 0
    model = fit_languages(docs.where(~held_out))
    found = predict_languages(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (None, "the and of")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in predict_languages(odd, model).collect()} == {1: "und", 2: "und", 3: "und", None: "en"}
    nothing = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in predict_languages(odd, nothing).collect()} == {"und"}


def test_exponent_meets_its_target():
    tokens = [1000.0, 100.0, 10.0, 0.0]
    assert max(passes(tokens, fit_exponent(tokens, max_passes=3.0), None)) == pytest.approx(3.0)
    assert entropy(weights(tokens, fit_exponent(tokens, min_entropy=0.9))) == pytest.approx(0.9)
    assert fit_exponent(tokens, max_passes=1e9) == 0.0


def test_mixture_reads_each_source_as_planned(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.expr("case when id < 4500 then 'big' when id < 5900 then 'small' end").alias("source"), F.lit("a b").alias("text"))
    mixed = mix_sources(docs, F.lit(2), max_passes=2.0, pass_col="pass")
    rows = {r.source: (r.n, r.distinct, r.most) for r in mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("distinct"), F.max("pass").alias("most")).collect()}
    assert rows["big"] == (4500, 4500, 1) and rows[None] == (200, 100, 2)
    ratio = passes([200.0, 9000.0, 2800.0], fit_exponent([200.0, 9000.0, 2800.0], max_passes=2.0), None)
    assert rows["small"][0] == pytest.approx(1400 * ratio[2], abs=10)
    assert mix_sources(docs, F.lit(2), budget=3000.0, max_passes=1.0).count() == pytest.approx(1500, abs=20)
    assert mix_sources(docs.limit(0), F.lit(2)).columns == docs.columns


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (2, None, None), (3, "http://c", "z" * 300_000), (4, "http://d", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (5, "e", "")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, offset string")
    index = write_archives(df, str(tmp_path / "warc"))
    rows = {r.page: r for r in read_records(index, str(tmp_path / "warc")).collect()}
    payloads = {i: (h or "").encode() for i, _, h in pages}
    for i, payload in payloads.items():
        r, first = rows[i], min(j for j in payloads if payloads[j] == payload)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if i == first else ("revisit", first))
        assert r.payload is None if i != first else bytes(r.payload) == payload
    chosen = read_records(index.where("page = 3"), str(tmp_path / "warc")).collect()
    assert [r.page for r in chosen] == [3]
    sizes = {r.page: r.record_type for r in read_records(write_archives(df, str(tmp_path / "large"), min_bytes=1), str(tmp_path / "large")).collect()}
    assert [sizes[i] for i in (2, 4, 5)] == ["response", "revisit", "response"]
    assert read_records(write_archives(df.limit(0), str(tmp_path / "none")), str(tmp_path / "none")).count() == 0
