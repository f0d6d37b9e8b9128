"""Prepare a document corpus for training: filter, deduplicate, mix the sources and encode.

Each stage takes ``(spark, docs, folder)`` and returns a table with the columns of ``docs``; the last one
returns the encoded texts. Between stages the table is written and read again, so a lost executor costs
part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.llm.encoding import encode_texts
from featurefold.llm.line_dedup import remove_repeated_lines
from featurefold.llm.mixing import mix_sources
from featurefold.llm.quality import keep_good
from featurefold.llm.queries import documents, tokenizer_model, word_count
from featurefold.llm.simhash import keep_one_of_each
from featurefold.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every rule of the current policy."""
    return keep_good(docs, policy="v1")


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the line runs that stand earlier in the corpus. ``n_chars`` follows the text."""
    cut = remove_repeated_lines(docs, min_words=5)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs, shingle=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once, and those of smaller sources again, up to twice."""
    return mix_sources(docs, word_count(), max_passes=2.0)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed documents as piece ids."""
    return encode_texts(docs, tokenizer_model())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the encoded texts."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
