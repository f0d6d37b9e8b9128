"""Text jobs over a table of documents: stemming, accent folding, term matrices, SVD, embeddings.

Documents are rows keyed by a bigint id column. Term matrices stay in long form
``(id, term, value)`` so nothing document- or vocabulary-sized passes through the driver; only
model-sized state (singular values, the sign of each axis) does.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import lru_cache

import pandas as pd
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from featurefold.functions import text as T
from featurefold.functions.stemming import stem
from featurefold.operators.svd import randomized_svd

# ---------------------------------------------------------------- per-token and per-text helpers


@lru_cache(maxsize=1 << 17)
def _stem_of(word: str) -> str:
    return stem(word)


@F.pandas_udf(StringType())
def _stem_words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: None if text is None else " ".join(map(_stem_of, text.split())))


def _strip_marks(text):
    if text is None or text.isascii():
        return text
    text = unicodedata.normalize("NFKD", text)
    for mark in filter(unicodedata.combining, set(text)):
        text = text.replace(mark, "")
    return text


@F.pandas_udf(StringType())
def _fold_diacritics(texts: pd.Series) -> pd.Series:
    return texts.map(_strip_marks)


def fold_diacritics(text: Column) -> Column:
    """Compatibility decomposition (NFKD) with combining marks removed; null stays null.

    Spark has no Unicode normalisation function, so this runs as an Arrow-batched pandas UDF.
    """
    return _fold_diacritics(text)


def stem_texts(df: DataFrame, key: str, text: str, out: str) -> DataFrame:
    """Replace each white-space token of ``text`` by its English stem, keeping token order.

    Each text is stemmed where it is, without a shuffle; a task remembers the stems of the words it
    met. A null text stays null and an empty text stays empty. Rows may share their ``key``.
    """
    return df.select(*[c for c in df.columns if c != out], _stem_words(F.col(text)).alias(out))


# ---------------------------------------------------------------- term matrices


def terms(text: Column, pattern: str = T.TERM) -> Column:
    """Lower-cased terms of a text (null read as ``nan``)."""
    lowered = F.lower(T.filled(text))
    if pattern == T.TERM:  # cutting at the gaps is several times faster than collecting matches
        return F.filter(F.split(lowered, T.TERM_GAP), lambda term: F.char_length(term) >= 2)
    return T.words(lowered) if pattern == T.NONSPACE_TERM else F.regexp_extract_all(lowered, F.lit(pattern), 0)


def term_counts(df: DataFrame, keys: Sequence[str], tokens: Column) -> DataFrame:
    """``(keys..., term, count)``: occurrences of each term per row of ``df``; no rows for empty ones.

    Each row's terms are sorted and counted where they are, so a task holds one document at a time.
    """
    keys = list(keys)
    held = df.select(*keys, F.sort_array(tokens).alias("_t"))
    first = F.filter(F.sequence(F.lit(0), F.size("_t")), lambda i: (i < F.size("_t")) & (
        (i == 0) | ~F.get("_t", i).eqNullSafe(F.get("_t", i - 1))))
    counted = F.transform("_first", lambda at, i: F.struct(
        F.get("_t", at).alias("term"), (F.coalesce(F.get("_first", i + 1), F.size("_t")) - at).cast("bigint").alias("count")))
    return held.select(*keys, "_t", first.alias("_first")).select(*keys, F.inline(counted))


def tfidf(counts: DataFrame, keys: Sequence[str], n_docs: int) -> DataFrame:
    """The counts with ``weight``: tf * (ln((1+n)/(1+df)) + 1), scaled to unit length per document.

    Document frequencies come from one aggregation over the long counts and are joined back by
    term; the per-document norm is a window over one document's terms.
    """
    keys = list(keys)
    dfreq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    idf = F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("_df"))) + F.lit(1.0)
    raw = counts.join(dfreq, "term").withColumn("_w", F.col("count").cast("double") * idf)
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*keys)))
    return raw.select(*counts.columns, (F.col("_w") / norm).alias("weight"))


# ---------------------------------------------------------------- truncated SVD


def svd_components(
    matrix: DataFrame,
    key: str,
    value: str,
    k: int,
    docs: DataFrame | None = None,
) -> DataFrame:
    """``(key, components)``: each document's row of X times the top-k right singular vectors.

    ``matrix`` is the long form ``(key, term, value)`` of an uncentred document-term matrix X; the
    decomposition is the randomized truncated SVD of :mod:`featurefold.operators.svd` (10
    extra columns). Documents in ``docs`` without terms get zeros.
    """
    return randomized_svd(matrix, key, value, k, docs=docs)


def unit_length(arr: Column) -> Column:
    """An array divided by its Euclidean norm; an all-zero array stays zero."""
    norm = F.sqrt(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm > 0, F.transform(arr, lambda x: x / norm)).otherwise(arr)


def spread_array(arr: str, names: Sequence[str]) -> list[Column]:
    """Columns named ``names`` taken from positions of an array column (null past its end)."""
    return [F.try_element_at(F.col(arr), F.lit(i + 1)).alias(n) for i, n in enumerate(names)]


# ---------------------------------------------------------------- document embeddings


def doc_embeddings(
    df: DataFrame,
    key: str,
    tokens: str,
    size: int = 128,
    min_count: int = 1,
    epochs: int = 30,
    seed: int = 2021,
    partitions: int | None = None,
) -> DataFrame:
    """``(key, vector)``: the mean of a word-vector model's vectors over each document's tokens.

    MLlib's Word2Vec learns the word vectors on all documents; training is split over
    ``partitions`` (the session's default parallelism unless given) so no single task trains on
    the whole corpus. Identical token lists get identical vectors; an empty list gets zeros.
    """
    partitions = partitions or df.sparkSession.sparkContext.defaultParallelism
    w2v = Word2Vec(vectorSize=size, minCount=min_count, maxIter=epochs, seed=seed, numPartitions=partitions,
                   inputCol=tokens, outputCol="_vec")
    model = w2v.fit(df.select(tokens))
    return model.transform(df.select(key, tokens)).select(key, vector_to_array("_vec").alias("vector"))
