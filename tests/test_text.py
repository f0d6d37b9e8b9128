import numpy as np
import pytest
from pyspark.sql import functions as F

from featurefold.functions import text as T
from featurefold.operators import text as X
from featurefold.plans import text as P
from tests.conftest import assert_matches_sql

CASES = [
    (P.strip_html, P.STRIP_HTML_SQL),
    (P.tag_sequence, P.TAG_SEQUENCE_SQL),
    (P.text_stats, P.TEXT_STATS_SQL),
    (P.script_stats, P.SCRIPT_STATS_SQL),
    (P.html_stats, P.HTML_STATS_SQL),
    (P.term_counts, P.TERM_COUNTS_SQL),
    (P.tfidf, P.TFIDF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)


def _one(spark, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema)


def test_text_stats_worked_example(spark):
    cols = T.text_stat_columns(F.col("t"), "")
    r = _one(spark, "Hi! Hi! ok? :-) <b>$5.").select(*[c.alias(n) for n, c in cols.items()]).first()
    assert list(r)[:9] == [22, 2, 1, 1, 2, 1, 5, 4, 1]
    assert r.words_vs_unique == pytest.approx(0.8) and r.words_vs_chars == pytest.approx(5 / 22)
    empty = _one(spark, "").select(*[c.alias(n) for n, c in cols.items()]).first()
    assert empty.words_vs_chars is None and empty.words_vs_unique is None


def test_script_stats_worked_example(spark):
    cols = T.script_stat_columns(F.col("t"), "")
    r = _one(spark, "abc 日本語 カー Ａ").select(*[c.alias(n) for n, c in cols.items()]).first()
    assert list(r)[:5] == [12, 4, 4, 3, 5]
    assert r.num_ja_chars_vs_chars == pytest.approx(5 / 13) and r.num_en_chars_vs_chars == pytest.approx(3 / 13)


def test_html_stats_worked_example(spark):
    page = "<div><p>x</p><a href='#'>y</a><br/><figure><img src='i'><figcaption>c</figcaption></figure></div>"
    page += "<!-- <div> --><script>var s = '<p>';</script>"
    cols = T.html_stat_columns(F.col("t"))
    r = _one(spark, page).select(*[c.alias(n) for n, c in cols.items()]).first().asDict()
    assert r["html__num_divs"] == 1 and r["html__num_ps"] == 1 and r["html__num_links"] == 1
    assert r["html__num_h1s"] == 0 and r["html__num_ALL"] == 8
    assert r["html__num_MEAN"] == pytest.approx(1.454545, abs=1e-6)
    assert r["html__num_STD"] == pytest.approx(2.104698, abs=1e-6)


def test_strip_html_and_tag_sequence_examples(spark):
    assert _one(spark, "<p>a &amp; b</p>").select(T.strip_html(F.col("t"))).first()[0] == "a  b"
    got = _one(spark, '<h1 class="a b">Top 10</h1><br/>').select(T.tag_sequence(F.col("t"))).first()[0]
    assert got == 'hclass="ab" /h br/'


def test_normalize_text_laws(spark):
    got = _one(spark, "Hello, World! 123 a1 日本 (x)  ").select(T.normalize_text(F.col("t"))).first()[0]
    assert got == "hello world a1 日本 x"
    assert _one(spark, None).select(T.normalize_text(F.col("t"))).first()[0] == ""


def test_fold_diacritics(spark):
    got = _one(spark, "café smörgås Ａ が").select(X.fold_diacritics(F.col("t"))).first()[0]
    assert got == "cafe smorgas A か"
    assert _one(spark, None).select(X.fold_diacritics(F.col("t"))).first()[0] is None


def test_remove_stopwords_keeps_neighbours(spark):
    got = _one(spark, "the other, and THE cat.").select(T.remove_stopwords(F.col("t"), ["the", "and"])).first()[0]
    assert got == " other,  THE cat."


def test_stem_texts_keeps_order_and_nulls(spark):
    df = spark.createDataFrame([(1, "running cats running"), (2, ""), (3, None), (4, "日本 is")], "id long, t string")
    got = {r.id: r.t for r in X.stem_texts(df, "id", "t", "t").collect()}
    assert got == {1: "run cat run", 2: "", 3: None, 4: "日本 is"}


def test_only_text_preset_leaves_no_punctuation(spark, sf):
    out = P.clean_pages(P.pages(spark, sf), "only_text", stem=False)
    assert out.where(F.col("text").rlike(r"[!-/:-@\[-`{-~]")).count() == 0
    assert out.where(F.col("text").contains("  ")).count() == 0


def test_svd_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.poisson(1.0, size=(30, 12)).astype(float)
    x[5] = 0.0
    rows = [(i, f"t{j:02d}", float(x[i, j])) for i in range(30) for j in range(12) if x[i, j] != 0]
    long = spark.createDataFrame(rows, "id long, term string, value double")
    docs = spark.range(30).select(F.col("id"))
    got = {r.id: r.components for r in X.svd_components(long, "id", "value", 5, docs=docs).collect()}
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    v = vt[:5].T
    v = v * np.where(v[np.abs(v).argmax(axis=0), np.arange(5)] < 0, -1, 1)
    want = x @ v
    have = np.array([got[i] for i in range(30)])
    assert np.allclose(have, want, atol=1e-6)
    assert have[5].tolist() == [0.0] * 5


def test_unit_length(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "a array<double>")
    got = [r[0] for r in df.select(X.unit_length(F.col("a"))).collect()]
    assert got == [[0.6, 0.8], [0.0, 0.0]]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_stop_words_share_their_beginnings(spark):
    words = ["you", "your", "yours", "don", "don't", "a"]
    got = _one(spark, "you your yours youri don't don dont éa a_ a-you Your").select(T.remove_stopwords(F.col("t"), words)).first()[0]
    assert got == "   youri   dont éa a_ - Your"
    assert T.stopword_pattern(words).count("y") == 1
    assert _one(spark, "x'tis 'tis").select(T.remove_stopwords(F.col("t"), ["'tis", "x"])).first()[0] == " 'tis"


def test_characters_are_counted_without_collecting_them(spark):
    cols = T.script_stat_columns(F.col("t"), "")
    df = _one(spark, "ab 𠮷日 é　x").select(*[c.alias(n) for n, c in cols.items()])
    assert [df.first()[n] for n in T.SCRIPT_STAT_NAMES[:5]] == [9, 4, 4, 3, 1]
    assert "regexp_extract_all" not in _plan(df).lower() and "regexpextractall" not in _plan(df).lower()


def test_stemming_keeps_rows_apart_without_a_join(spark):
    df = spark.createDataFrame([(1, "running dogs"), (1, "two cats"), (None, "cats")], "id long, t string")
    stemmed = X.stem_texts(df, "id", "t", "t")
    assert sorted(r.t for r in stemmed.collect()) == ["cat", "run dog", "two cat"]
    assert "Join" not in _plan(stemmed) and "Aggregate" not in _plan(stemmed)


def test_page_statistics_read_each_page_once(spark, tiny):
    assert "Join" not in _plan(P.text_feature_block(spark, tiny))


def test_terms_are_counted_within_their_row(spark):
    df = spark.createDataFrame([(1, ["b", "a", "b"]), (2, []), (3, None), (None, ["é"])], "id long, t array<string>")
    counts = X.term_counts(df, ["id"], F.col("t"))
    assert {tuple(r) for r in counts.collect()} == {(1, "a", 1), (1, "b", 2), (None, "é", 1)}
    assert "Aggregate" not in _plan(counts)


def test_weights_need_no_aggregate_but_document_frequencies(spark):
    df = spark.createDataFrame([(1, ["aa", "bb"]), (2, ["aa"])], "id long, t array<string>")
    weights = X.tfidf(X.term_counts(df, ["id"], F.col("t")), ["id"], 2)
    assert {(r.id, r.term): round(r.weight, 6) for r in weights.collect()} == {(1, "aa"): 0.579739, (1, "bb"): 0.814802, (2, "aa"): 1.0}
    assert _plan(weights).count("Aggregate") == 1
