"""Ranked search of texts by the terms they share with a set of queries.

The corpus is read once. Each text leaves its length and the counts of terms that occur in a query. From these
the corpus-wide statistics are taken, then the stored counts are searched block by block:

1. Short posting lists of a query are summed term at a time into accumulators. From then on the accumulators
   are one more list, in document order and with a known bound.
2. That list and the long ones are walked document at a time. Lists whose bounds together stay below the
   query's worst result so far can't bring a document in on their own. They are only looked up, by binary
   search, for documents that other lists name, and no longer once the bounds left can't lift a document.

Skipping loses no result: a document is passed over only if its bound is below the score of the last place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurefold.session import scratch_path

#: Bytes as they count for terms: letters in lower case, digits and everything beyond ASCII; the rest separates.
TERM_BYTES = bytes(
    c if c in b"0123456789abcdefghijklmnopqrstuvwxyz" or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
#: A list is short if it holds at most this share of a block's documents.
SHORT_SHARE = 1 / 32
#: Bytes of query texts that are searched for at a time.
QUERY_BYTES = 32 << 20


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def _count_terms(vocabulary):
    """Length and counted query terms of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                counts = Counter(map(number.get, words))
                counts.pop(None, None)
                lengths.append(len(words))
                found.append(list(counts))
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["id", "length", "terms", "times"])

    return run


class Block:
    """Posting lists of some documents, with each posting's part of the score."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray,
                 weights: np.ndarray, n_docs: int, n_terms: int):
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids = ids[order]
        norm = 100 - 25 + 25 * lengths * n_docs // max(n_terms, 1)
        doc = np.repeat(np.arange(len(ids)), sizes)
        parts = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * norm[doc]))
        order = np.lexsort((place[doc], terms))
        self.docs, self.parts = place[doc][order], parts[order]
        present, starts = np.unique(terms[order], return_index=True)
        ends = np.append(starts[1:], len(terms))
        self.lists = {t: slice(a, b) for t, a, b in zip(present.tolist(), starts.tolist(), ends.tolist())}

    def search(self, query: dict[int, int], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """``(places, scores)`` of documents that may be among the ``k`` best, all that score above ``floor``."""
        short, long = [], []
        for term, repeats in query.items():
            at = self.lists.get(term)
            if at is not None:
                entry = (self.docs[at], self.parts[at] * repeats)
                (short if len(entry[0]) <= SHORT_SHARE * len(self.ids) else long).append(entry)
        if short:
            docs, scores = (np.concatenate(c) for c in zip(*short))
            order = np.argsort(docs, kind="stable")
            starts = np.flatnonzero(np.diff(docs[order], prepend=-1))
            docs, scores = docs[order][starts], np.add.reduceat(scores[order], starts)
            long.append((docs, scores))
            if len(scores) >= k:  # a summed part is a lower bound of the score
                floor = max(floor, int(np.partition(scores, -k)[-k]))
        if not long:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        lists = sorted(((int(s.max()), d, s) for d, s in long), key=lambda entry: -entry[0])
        bounds = np.cumsum([b for b, _, _ in lists][::-1])[::-1]  # of all lists from here on
        needed = max(1, int((bounds >= floor).sum()))  # the others can't bring in a document by themselves
        docs = np.unique(np.concatenate([d for _, d, _ in lists[:needed]]))
        scores = np.zeros(len(docs), np.int64)
        for i, (_, listed, parts) in enumerate(lists):
            at = np.minimum(np.searchsorted(listed, docs), len(listed) - 1)
            scores += np.where(listed[at] == docs, parts[at], 0)
            left = bounds[i + 1] if i + 1 < len(lists) else 0
            able = scores + left >= max(floor, 1)
            docs, scores = docs[able], scores[able]
        return docs, scores


def _search_batches(queries, weights, n_docs: int, n_terms: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for batch in batches:
            sizes = batch["terms"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ids = batch["id"].to_numpy()
            flat = [batch[c].flatten().to_numpy() for c in ("terms", "times")]
            block = Block(ids, batch["length"].to_numpy(), sizes, *flat, weights.value, n_docs, n_terms)
            for item, query in enumerate(queries.value):
                old_ids, old_scores = best.get(item, (ids[:0], np.empty(0, np.int64)))
                docs, scores = block.search(query, k, int(old_scores[-1]) if len(old_scores) == k else 0)
                if len(docs):
                    found, scores = np.concatenate([old_ids, block.ids[docs]]), np.concatenate([old_scores, scores])
                    order = np.lexsort((found, -scores))[:k]
                    best[item] = found[order], scores[order]
        for item, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["item", "id", "score"])

    return run


def _search_some(counted_from: DataFrame, items: list, k: int) -> DataFrame:
    """``(item, id, score)``: the best of every task for the queries ``items``, numbered from 0."""
    spark = counted_from.sparkSession
    texts = [Counter(terms(bytes(text))) for _, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*texts)))}
    kind = counted_from.schema["id"].dataType.simpleString()
    path = scratch_path(spark, "query-terms")
    counting = counted_from.mapInArrow(_count_terms(spark.sparkContext.broadcast(vocabulary)), f"id {kind}, length long, terms array<int>, times array<long>")
    counting.where("length > 0").write.parquet(path)
    counted = spark.read.parquet(path)

    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    queries = [{vocabulary[t]: n for t, n in text.items()} for text in texts]
    search = _search_batches(spark.sparkContext.broadcast(queries), spark.sparkContext.broadcast(weights), n_docs, n_terms, k)
    return counted.where("id is not null and size(terms) > 0").mapInArrow(search, f"item long, id {kind}, score long")


def search_texts(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                 query_id_col: str = "item_id", query_text_col: str = "text", query_bytes: int = QUERY_BYTES) -> DataFrame:
    """``query id, rank, id, score``: the ``k`` best texts for every query, equal scores by ascending id.

    A term is a run of letters, digits and characters beyond ASCII; only A-Z are lower-cased. Term ``t`` has the
    weight ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``, and a text's score sums ``w * (10^9 tf div (1000 tf + 12 m))``
    over the query's terms, repeats included, with ``m = 75 + 25 n N div L`` for a text of ``n`` terms among ``N``
    texts of ``L`` terms in all. Only scores above 0 count.

    Ids are integers. Null and empty texts hold no term, are never found and don't count for ``N``. Rows with a null
    id count for the statistics, but are not returned. Repeated rows are texts of their own. Queries without a
    term, or with terms that no text has, get no rows. Queries are taken in portions of ``query_bytes`` of text; each
    portion reads the corpus once and gives each task a vocabulary of at most that size.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_col).alias("item"), F.col(query_text_col).cast("binary").alias("text")).where("text is not null")
    results, portion, size = [], [], 0

    def searched() -> DataFrame:
        numbers = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(portion)],
                                        f"_number long, _item {queries.schema[query_id_col].dataType.simpleString()}")
        found = _search_some(rows, portion, k)
        ranks = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
        best = found.withColumn("rank", ranks).where(F.col("rank") <= k)
        return best.join(F.broadcast(numbers), F.col("item") == F.col("_number")).select(
            F.col("_item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")

    for row in asked.toLocalIterator():
        if portion and size + len(row.text) > query_bytes:
            results.append(searched())
            portion, size = [], 0
        portion.append((row.item, row.text))
        size += len(row.text)
    results.append(searched())
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
