"""Corpus jobs over a folder of tables: each operator on a whole table with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.llm.encoding import encode_texts
from featurefold.llm.exact_dedup import exact_duplicates
from featurefold.llm.language_id import fit_languages, predict_languages
from featurefold.llm.lexical_search import search_texts
from featurefold.llm.line_dedup import remove_repeated_lines
from featurefold.llm.minhash import near_duplicates as similar_texts
from featurefold.llm.mixing import mix_sources
from featurefold.llm.phrases import collocations
from featurefold.llm.quality import passes, quality_ledger
from featurefold.llm.simhash import near_duplicates
from featurefold.llm.substring_dedup import remove_repeated_passages
from featurefold.llm.token_counts import count_tokens
from featurefold.llm.warc import read_records, write_archives
from featurefold.session import scratch_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which copy of its text stays and how many copies there are."""
    return exact_duplicates(documents(spark, folder))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW g AS (PARTITION BY coalesce(text, ''))
"""


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return quality_ledger(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, folder), shingle=4, max_distance=4)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in earlier ones, and a digest of what remains."""
    cut = remove_repeated_passages(documents(spark, folder), width=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside a held-out third."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out), max_rows=100_000)
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that stand earlier in the corpus."""
    return remove_repeated_lines(documents(spark, folder), min_words=5)


def word_count(text_col: str = "text") -> Column:
    return F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a flatter mixture of the sources reads, and in which of at most two passes."""
    docs = documents(spark, folder).withColumn("n_words", word_count())
    mixed = mix_sources(docs, F.col("n_words"), max_passes=2.0, pass_col="pass")
    return mixed.select("doc_id", "source", "n_words", "pass")


def tokenizer_model() -> str:
    """The merge model with 32,000 pieces in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has."""
    return count_tokens(documents(spark, folder), tokenizer_model())


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids."""
    return encode_texts(documents(spark, folder), tokenizer_model())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read every record back through the index."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = scratch_path(spark, "archives")
    records = read_records(write_archives(pages, archives, min_bytes=0), archives, payloads=False)
    return records.select(F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles, and the one that stays of each."""
    return similar_texts(documents(spark, folder), shingle=2, percent=80)


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best: where a benchmark may have leaked into the corpus."""
    return search_texts(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), k=20)


def fixed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words attract each other most."""
    return collocations(documents(spark, folder), min_count=100, longest=5, top=2000)
