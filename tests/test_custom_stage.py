"""User-supplied vectoriser and reducer stages in place of term counts and SVD."""

from __future__ import annotations

from pyspark.ml.feature import PCA, CountVectorizer, Normalizer
from pyspark.sql import functions as F

from featurefold.operators import text as X
from featurefold.plans.text import staged_features


def _pages(spark):
    # made-up story pages; ids 2 and 3 carry the same text
    rows = [(1, "train", "<p>Great game, play it</p>"), (2, "train", "<div>film about a game</div>"),
            (3, "test", "<div>film about a game</div>"), (4, "test", None), (5, "train", "")]
    return spark.createDataFrame(rows, "id long, split string, html_content string")


def test_user_stages_give_one_row_per_page_with_reducer_width(spark):
    pages = _pages(spark)
    vec = CountVectorizer(inputCol="tokens", outputCol="_tf")
    red = PCA(k=2, inputCol="_tf", outputCol="_red")
    out = staged_features(pages, X.terms(F.col("html_content")), vec, red, "page_")
    assert out.columns == ["id", "split", "page_000", "page_001"]
    got = {r.id: (r.page_000, r.page_001) for r in out.collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[2] == got[3]


def test_a_transformer_works_as_reducer(spark):
    pages = _pages(spark)
    vec = CountVectorizer(inputCol="tokens", outputCol="_tf")
    out = staged_features(pages, X.terms(F.col("html_content")), vec,
                          Normalizer(inputCol="_tf", outputCol="_unit"), "n_")
    rows = {r.id: [r[c] for c in out.columns[2:]] for r in out.collect()}
    norm = sum(v * v for v in rows[1]) ** 0.5
    assert abs(norm - 1.0) < 1e-9
