"""Campaign page jobs: cleaning presets, surface statistics, term matrices, SVD and embeddings."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import IDF, PCA, HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.functions import text as T
from featurefold.operators import text as X
from featurefold.operators.paragraphs import paragraph_vectors
from featurefold.plans.sql import DISTINCT_CAMPAIGNS, with_ctes
from featurefold.session import side_by_side, stored
from featurefold.sources import campaigns as S

PAGE = "html_content"


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct campaigns of both splits with their page, repartitioned for per-page work."""
    rows = S.campaigns(spark, folder, [PAGE])
    return rows


def english_stopwords() -> list[str]:
    """Spark's default English stop-word list."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


# ---------------------------------------------------------------- cleaning steps as jobs


def strip_html(spark: SparkSession, folder: str) -> DataFrame:
    return pages(spark, folder).select("id", "split", T.strip_html(F.col(PAGE)).alias("text"))


STRIP_HTML_SQL = with_ctes(DISTINCT_CAMPAIGNS) + """
SELECT id, split, regexp_replace(html_content, '<[^>]+>|&([a-z0-9]+|#[0-9]{1,6}|#x[0-9a-f]{1,6});', '', 'g') AS text
FROM camp
"""


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    return pages(spark, folder).select("id", "split", T.normalize_text(F.col(PAGE)).alias("text"))


def fold_diacritics(spark: SparkSession, folder: str) -> DataFrame:
    return pages(spark, folder).select("id", "split", X.fold_diacritics(F.col(PAGE)).alias("text"))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    words = english_stopwords()
    return pages(spark, folder).select("id", "split", T.remove_stopwords(F.col(PAGE), words).alias("text"))


def stem_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of the normalised page replaced by its English stem."""
    norm = pages(spark, folder).select("id", "split", T.normalize_text(F.col(PAGE)).alias("text"))
    return X.stem_texts(norm, "id", "text", "text").select("id", "split", "text")


def keep_punctuation_preset(text: Column, words: list[str]) -> Column:
    """Fill, strip markup, lower-case, blank digits, drop stop words, collapse white space.

    Stemming, the last step of the preset, is left to :func:`clean_pages`.
    """
    t = T.filled(text)
    t = T.lowercase(T.strip_html(t))
    t = T.blank_digits(t)
    t = T.remove_stopwords(t, words)
    return T.collapse_whitespace(t)


def text_only_preset(text: Column, words: list[str]) -> Column:
    """As the keep-punctuation preset, with punctuation blanked and accents folded after digits.

    Folding turns full-width marks into ASCII ones, so punctuation is blanked once more after it.
    """
    t = T.filled(text)
    t = T.lowercase(T.strip_html(t))
    t = T.blank_digits(t)
    t = T.blank_punctuation(t)
    t = T.blank_punctuation(X.fold_diacritics(t))
    t = T.remove_stopwords(t, words)
    return T.collapse_whitespace(t)


PRESETS: dict[str, Callable[[Column, list[str]], Column]] = {
    "removed_html_tags": keep_punctuation_preset,
    "only_text": text_only_preset,
}


def clean_pages(rows: DataFrame, preset: str, words: list[str] | None = None, stem: bool = True) -> DataFrame:
    """``(id, split, text)`` after one cleaning preset, stemmed unless ``stem`` is false."""
    words = words if words is not None else english_stopwords()
    cleaned = rows.select("id", "split", PRESETS[preset](F.col(PAGE), words).alias("text"))
    return X.stem_texts(cleaned, "id", "text", "text").select("id", "split", "text") if stem else cleaned


def cleaned_pages(rows: DataFrame) -> dict[str, DataFrame]:
    """The pages after every preset, each stored once for all jobs that read it."""
    words = english_stopwords()

    def cleaned(preset: str) -> DataFrame:
        return stored(clean_pages(rows, preset, words), f"pages_{preset}")

    return side_by_side({preset: partial(cleaned, preset) for preset in PRESETS})


def clean_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Both cleaning presets, one row per (split, id, preset)."""
    rows = pages(spark, folder)
    words = english_stopwords()
    parts = [clean_pages(rows, p, words).select("id", "split", F.lit(p).alias("preset"), "text") for p in PRESETS]
    return parts[0].unionByName(parts[1])


def tag_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return S.campaigns(spark, folder, [T.tag_sequence(F.col(PAGE)).alias("text")])


_WS = T.WHITESPACE_CLASS
TAG_SEQUENCE_SQL = with_ctes(DISTINCT_CAMPAIGNS) + f"""
SELECT id, split,
  array_to_string(regexp_extract_all(
    regexp_replace(regexp_replace(coalesce(html_content, 'nan'), '[{_WS}]', '', 'g'), '\\p{{Nd}}', '', 'g'),
    '<([^>]*)>', 1), ' ') AS text
FROM camp
"""

# ---------------------------------------------------------------- statistics


def text_stats(spark: SparkSession, folder: str) -> DataFrame:
    cols = T.text_stat_columns(F.col(PAGE), f"{PAGE}_")
    return S.campaigns(spark, folder, [c.alias(n) for n, c in cols.items()])


def _count_sql(expr: str, pattern: str) -> str:
    return f"len(regexp_extract_all({expr}, '{pattern}'))::BIGINT"


_T = "coalesce(html_content, 'nan')"
_WORDS = f"regexp_extract_all({_T}, '[^{_WS}]+')"
TEXT_STATS_SQL = with_ctes(DISTINCT_CAMPAIGNS) + f"""
SELECT id, split,
  length({_T})::BIGINT,
  {_count_sql(_T, '!')}, {_count_sql(_T, '[?]')}, {_count_sql(_T, '<')}, {_count_sql(_T, '[.,;:]')},
  {_count_sql(_T, '[*&$%]')},
  len({_WORDS})::BIGINT, len(list_distinct({_WORDS}))::BIGINT,
  {_count_sql(_T, '[:;]-?[)]')},
  CASE WHEN len({_WORDS}) = 0 THEN NULL ELSE len(list_distinct({_WORDS}))::DOUBLE / len({_WORDS}) END,
  CASE WHEN length({_T}) = 0 THEN NULL ELSE len({_WORDS})::DOUBLE / length({_T}) END
FROM camp
"""


def script_stats(spark: SparkSession, folder: str) -> DataFrame:
    cols = T.script_stat_columns(F.col(PAGE), f"{PAGE}_lang_")
    return S.campaigns(spark, folder, [c.alias(n) for n, c in cols.items()])


_JA = T.JAPANESE
SCRIPT_STATS_SQL = with_ctes(DISTINCT_CAMPAIGNS) + f"""
SELECT id, split,
  length({_T})::BIGINT, len({_WORDS})::BIGINT, len(list_distinct({_WORDS}))::BIGINT,
  {_count_sql(_T, '[a-zA-Z]')}, {_count_sql(_T, _JA)},
  {_count_sql(_T, _JA)} / (length({_T}) + 1.0),
  {_count_sql(_T, '[a-zA-Z]')} / (length({_T}) + 1.0)
FROM camp
"""


def html_stats(spark: SparkSession, folder: str) -> DataFrame:
    cols = T.html_stat_columns(F.col(PAGE))
    return S.campaigns(spark, folder, [c.alias(n) for n, c in cols.items()])


_MARKUP = f"regexp_replace({_T}, '{T.NON_MARKUP}', '', 'g')"
_TAGS = [f"{_count_sql(_MARKUP, f'(?i)<{tag}[{_WS}/>]')}" for _, tag in T.HTML_ELEMENTS]
HTML_STATS_SQL = with_ctes(DISTINCT_CAMPAIGNS) + f""",
c AS (
  SELECT id, split, {", ".join(f"{e} AS c{i}" for i, e in enumerate(_TAGS))}
  FROM camp
),
s AS (SELECT *, {" + ".join(f"c{i}" for i in range(10))} AS total FROM c)
SELECT id, split, c0, c1::DOUBLE, c2, c3, c4, c5, c6, c7, c8, c9, total, total * 2.0 / 11,
  (SELECT stddev_samp(v) FROM unnest([{", ".join(f"c{i}::DOUBLE" for i in range(10))}, total::DOUBLE, total * 2.0 / 11]) t(v))
FROM s
"""


def text_stat_block(rows: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """``(id, split, ...)``: text, script and tag statistics of the raw page, and text statistics
    after the HTML-removing cleaning preset, whose pages may be given as ``cleaned``."""
    if cleaned is None:
        both = X.stem_texts(rows.withColumn("_clean", keep_punctuation_preset(F.col(PAGE), english_stopwords())), "id", "_clean", "_clean")
    else:
        both = rows.join(cleaned.withColumnRenamed("text", "_clean"), ["split", "id"], "left")
    raw = T.text_stat_columns(F.col(PAGE), f"{PAGE}_")
    clean = T.text_stat_columns(F.col("_clean"), f"{PAGE}removed_html_tags_")
    lang = T.script_stat_columns(F.col(PAGE), f"{PAGE}_lang_")
    html = T.html_stat_columns(F.col(PAGE))
    cols = {**raw, **clean, **lang, **html}
    return both.select("id", "split", *[c.alias(n) for n, c in cols.items()])


def text_feature_block(spark: SparkSession, folder: str) -> DataFrame:
    """Text, script and tag statistics of the raw page and text statistics after HTML-removing cleaning."""
    return text_stat_block(pages(spark, folder)).drop("split")


def custom_cleaner(spark: SparkSession, folder: str, cleaner: Callable[[Column], Column] | None = None) -> DataFrame:
    """Text, script and tag statistics after a user's own cleaner (by default: URLs removed, lower case)."""
    def default(text: Column) -> Column:
        return T.collapse_whitespace(T.lowercase(T.remove_urls(T.filled(text))))

    clean = cleaner or default
    rows = pages(spark, folder).select("id", "split", clean(F.col(PAGE)).alias("page"))
    cols = {
        **T.text_stat_columns(F.col("page"), "page_custom_"),
        **T.script_stat_columns(F.col("page"), "page_custom_lang_"),
        **T.html_stat_columns(F.col("page"), "html_custom_num_"),
    }
    return rows.select("id", "split", *[c.alias(n) for n, c in cols.items()])


# ---------------------------------------------------------------- term matrices and latent features


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    rows = pages(spark, folder)
    return X.term_counts(rows, ["id", "split"], X.terms(F.col(PAGE))).select("id", "split", "term", "count")


_TERMS = f"regexp_extract_all(lower({_T}), '{T.TERM}')"
TERM_COUNTS_SQL = with_ctes(DISTINCT_CAMPAIGNS) + f""",
t AS (SELECT id, split, unnest({_TERMS}) AS term FROM camp)
SELECT id, split, term, count(*)::BIGINT AS count FROM t GROUP BY id, split, term
"""


def _tfidf_of(rows: DataFrame, tokens: Column) -> DataFrame:
    counts = X.term_counts(rows, ["id", "split"], tokens)
    return X.tfidf(counts, ["id", "split"], rows.count())


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return _tfidf_of(pages(spark, folder), X.terms(F.col(PAGE))).select("id", "split", "term", "weight")


TFIDF_SQL = with_ctes(DISTINCT_CAMPAIGNS) + f""",
t AS (SELECT id, split, unnest({_TERMS}) AS term FROM camp),
tc AS (SELECT id, split, term, count(*) AS tf FROM t GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tc GROUP BY term),
n AS (SELECT count(*) AS n FROM camp),
w AS (SELECT tc.id, tc.split, tc.term, tf * (ln((1 + n) / (1 + df)) + 1) AS w FROM tc JOIN df USING (term), n)
SELECT id, split, term, w / sqrt(sum(w * w) OVER (PARTITION BY id, split)) AS weight FROM w
"""


def cleaner_term_vectors(spark: SparkSession, folder: str, cleaner: Callable[[Column], Column] = T.tag_sequence) -> DataFrame:
    """Counts and TF-IDF weights of each page's terms after a user's own cleaner (by default: its markup)."""
    rows = pages(spark, folder)
    terms = F.when(F.col(PAGE).isNotNull(), T.words(F.lower(cleaner(F.col(PAGE)))))
    return _tfidf_of(rows, terms).select("id", "split", "term", "count", "weight")


def _svd_of(rows: DataFrame, long: DataFrame, value: str, k: int) -> DataFrame:
    comps = X.svd_components(long.select("id", "term", value), "id", value, k, docs=rows)
    return rows.select("id", "split").join(comps, "id", "left")


def text_svd(spark: SparkSession, folder: str, k: int = 128) -> DataFrame:
    """Each page's term-count row projected on the top-k right singular vectors."""
    rows = pages(spark, folder)
    counts = X.term_counts(rows, ["id", "split"], X.terms(F.col(PAGE)))
    return _svd_of(rows, counts, "count", k).select("id", "split", "components")


def text_reduce_twice(spark: SparkSession, folder: str, k: int = 64) -> DataFrame:
    """TF-IDF SVD components, then scaled to unit length per page."""
    rows = pages(spark, folder)
    weights = _tfidf_of(rows, X.terms(F.col(PAGE)))
    comps = _svd_of(rows, weights, "weight", k)
    return comps.select("id", "split", X.unit_length(F.col("components")).alias("components"))


def page_views(rows: DataFrame, cleaned: dict[str, DataFrame] | None = None) -> dict[str, tuple[DataFrame, Column | None]]:
    """The text views the latent features are built on: ``name -> (rows with a text column, tokens)``."""
    cleaned = cleaned or cleaned_pages(rows)
    raw = rows.select("id", "split", F.col(PAGE).alias("text"))
    tags = rows.select("id", "split", T.tag_sequence(F.col(PAGE)).alias("text"))
    return {
        "raw": (raw, None),
        **{preset: (frame, None) for preset, frame in cleaned.items()},
        "html_tags_only": (tags, None),
        "html_tags_only_chtoken": (tags, X.terms(F.col("text"), T.NONSPACE_TERM)),
    }


# SVD sizes per view, as in the feature recipe.
VIEW_SIZES = {"raw": 128, "removed_html_tags": 128, "only_text": 128, "html_tags_only": 256, "html_tags_only_chtoken": 256}


def latent_text_features(rows: DataFrame, sizes: dict[str, int] | None = None,
                         cleaned: dict[str, DataFrame] | None = None) -> DataFrame:
    """Count and TF-IDF SVD columns of every page view, named ``html_{kind}_svd{k}_{i:03}_{view}``.

    A view's terms are counted once and stored; both of its decompositions read them from there.
    """
    sizes = sizes or VIEW_SIZES
    n = rows.count()

    def counted(view: str, frame: DataFrame, tokens: Column | None) -> DataFrame:
        return stored(X.term_counts(frame, ["id", "split"], tokens if tokens is not None else X.terms(F.col("text"))), f"terms_{view}")

    def reduced(view: str, kind: str) -> DataFrame:
        counts = terms[view]
        long, value = (counts, "count") if kind == "count" else (X.tfidf(counts, ["id", "split"], n), "weight")
        return stored(X.svd_components(long.select("id", "term", value), "id", value, sizes[view], docs=rows), f"svd_{kind}_{view}")

    views = page_views(rows, cleaned)
    terms = side_by_side({view: partial(counted, view, *source) for view, source in views.items()})
    found = side_by_side({(view, kind): partial(reduced, view, kind) for view in views for kind in ("count", "tfidf")})
    out, columns = rows.select("id", "split"), []
    for (view, kind), components in found.items():
        k = sizes[view]
        out = out.join(components.withColumnRenamed("components", f"{kind}_{view}"), "id", "left")
        columns += X.spread_array(f"{kind}_{view}", [f"html_{kind}_svd{k}_{i:03d}_{view}" for i in range(k)])
    return out.select("id", "split", *columns)


def text_vector_features(spark: SparkSession, folder: str) -> DataFrame:
    """The latent features of every page view, 1,792 columns."""
    return latent_text_features(stored(pages(spark, folder), "pages"))


def learned_vectors(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Paragraph vectors of the pages' text-only cleaning, as ``(split, id, vector)``, and those of their words."""
    only = clean_pages(pages(spark, folder), "only_text")
    docs, words = paragraph_vectors(only.select("split", "id", F.split("text", r"\s+").alias("tokens")), "tokens")
    return docs.select("split", "id", "vector"), words


def doc_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """A learned 128-dimension vector of each page."""
    return learned_vectors(spark, folder)[0].select("id", "split", "vector")


def page_and_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors of all pages and words in one table: a page's vector tells which words it uses.

    Pages have a null ``word``; words have a null ``split`` and ``id``.
    """
    docs, words = learned_vectors(spark, folder)
    return docs.unionByName(words, allowMissingColumns=True).select("split", "id", "word", "vector")


def staged_features(rows: DataFrame, tokens: Column, vectorizer: Estimator | Transformer | Pipeline,
                    reducer: Estimator | Transformer | Pipeline, prefix: str) -> DataFrame:
    """``(id, split, {prefix}000, ...)``: a user's vectoriser and reducer fitted on the pages.

    ``vectorizer`` reads the column ``tokens`` (array of terms) and writes a vector column;
    ``reducer`` reads that and writes the column it names as ``outputCol``. Any ``pyspark.ml``
    stage (or pipeline of stages) fits, so the fit runs as MLlib's distributed jobs.
    """
    toks = rows.select("id", "split", tokens.alias("tokens"))
    model = Pipeline(stages=[vectorizer, reducer]).fit(toks)
    last = reducer.getStages()[-1] if isinstance(reducer, Pipeline) else reducer
    out = model.transform(toks).select("id", "split", vector_to_array(F.col(last.getOutputCol())).alias("_v"))
    first = out.select("_v").first()
    width = len(first["_v"]) if first is not None else 0
    return out.select("id", "split", *X.spread_array("_v", [f"{prefix}{i:03d}" for i in range(width)]))


def custom_stage(spark: SparkSession, folder: str, vectorizer=None, reducer=None) -> DataFrame:
    """Latent page features from a user's own stages in place of term counts and SVD.

    By default the vectoriser is feature hashing into 1,024 buckets followed by inverse document
    frequency weighting, and the reducer is a 16-component PCA.
    """
    if vectorizer is None:
        vectorizer = Pipeline(stages=[HashingTF(numFeatures=1024, inputCol="tokens", outputCol="_tf"),
                                      IDF(inputCol="_tf", outputCol="_tfidf")])
    if reducer is None:
        reducer = PCA(k=16, inputCol="_tfidf", outputCol="_reduced")
    return staged_features(pages(spark, folder), X.terms(F.col(PAGE)), vectorizer, reducer, "html_custom_")
