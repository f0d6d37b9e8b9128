"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and everything but letters becomes a gap. Every letter gives two features, the
pair it forms with the character before it and the triple around it, hashed into a fixed number of
buckets. Training counts buckets per language with Spark; scoring broadcasts the matrix of log
probabilities, one value per language and bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BATCH_CHARS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_probability: np.ndarray  # languages x buckets


@cache
def _letters() -> np.ndarray:
    """The code point itself for letters, else 0."""
    points = np.arange(0x110000, dtype=np.uint32)
    return points * np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)


def features(texts: list[str | None], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of the texts in turn, and how many each text has."""
    joined = "\0".join(["", *((t or "").lower() for t in texts), ""])
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    at = np.flatnonzero(codes)
    pair = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at] * np.uint32(0x85EBCA77)
    triple = pair + codes[at + 1] * np.uint32(0xC2B2AE3D) + np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    hashed = np.stack([(h ^ h >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> shift for h in (pair, triple)], axis=1)
    ends = np.cumsum([len((t or "").lower()) + 1 for t in texts])
    counts = np.diff(np.searchsorted(at, ends, side="right"), prepend=0)
    return hashed.ravel(), 2 * counts


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """The batches cut so that a portion has about ``BATCH_CHARS`` characters, or one longer text."""
    for batch in batches:
        texts = [t and t.decode("utf-8", "replace") for t in batch["text"].to_pylist()]
        first = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text or "") > BATCH_CHARS:
                yield batch.slice(first, i - first), texts[first:i]
                first, size = i, 0
            size += len(text or "")
        if first < len(texts):
            yield batch.slice(first), texts[first:]


def fit_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", buckets: int = 1 << 16, max_rows: int = 100_000
) -> LanguageModel:
    """Learn from rows with a language; others are skipped.

    Beyond ``max_rows`` rows, about so many are taken, chosen by a hash of their text. ``buckets`` is a
    power of two; a row per language and bucket at most reaches the driver.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    n = rows.count()
    if n > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1e6 * max_rows / n))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch, texts in _portions(batches):
            hashed, counts = features(texts, buckets)
            langs = batch["lang"].to_pylist()
            of = np.repeat(np.array(langs, object), counts)
            for lang in set(langs):
                rows[lang] = rows.get(lang, 0) + langs.count(lang)
                totals[lang] = totals.get(lang, 0) + np.bincount(hashed[of == lang], minlength=buckets)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            # bucket -1 holds the number of texts
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(used) + 1)), pa.array(np.append(used, -1)), pa.array(np.append(total[used], rows[lang]))],
                ["lang", "bucket", "n"])

    counted = rows.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(count, "lang string, bucket long, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    place = table["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(int)
    matrix = np.zeros((len(languages), buckets + 1))
    matrix[place, table["bucket"].to_numpy(int)] = table["n"].to_numpy(float)
    texts, matrix = matrix[:, -1], matrix[:, :-1] + 1
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)), np.log(matrix / matrix.sum(axis=1, keepdims=True)))


def score(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    buckets = model.log_probability.shape[1]
    hashed, counts = features(texts, buckets)
    known = np.flatnonzero(counts)
    labels, best = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if len(known) and model.languages:
        starts = (np.cumsum(counts) - counts)[known]
        log = np.stack([np.add.reduceat(row[hashed], starts) for row in model.log_probability], axis=1) + model.log_prior
        log -= log.max(axis=1, keepdims=True)
        best[known] = 1 / np.exp(log).sum(axis=1)
        for i, k in zip(known, log.argmax(axis=1)):
            labels[i] = model.languages[k]
    return labels, best


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for every row, from its whole text.

    A null text, one without letters, or a model that has seen no language gives ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _portions(batches):
            labels, best = score(texts, shared.value)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(labels, pa.string()), pa.array(best)], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
