"""Ranked search against scoring every text, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from featurefold.llm.lexical_search import search_texts

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 25 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    found = [None, "", "?! --", "w1", "W1.w1,w1", "ÄRGER ärger Ärger w5", "w2 " * 40_000, "only-here"]
    found += [" ".join(rng.choices(words, weights, k=rng.randrange(1, 200))) for _ in range(700)]
    found += found[8:40]  # equal texts, whose scores tie
    return [*enumerate(found), (None, "w1 w2 w3 only")]


ITEMS = [(1, "w0 w1 w2 w300"), (2, "w350"), (3, "w0 w0 w0 w17 Ärger"), (4, None), (5, "..."), (6, "absent"), (7, "ONLY here"),
         (8, " ".join(f"w{i}" for i in range(0, 400, 7)))]


@pytest.mark.parametrize("query_bytes, tasks", [(1 << 20, 3), (20, 1)])
def test_equals_scoring_every_text(spark, docs, query_bytes, tasks):
    """Also with queries searched in several portions, and extra columns with clashing names."""
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, item int, score int").repartition(tasks)
    items = spark.createDataFrame([(i, t, 3) for i, t in ITEMS], "item_id long, text string, doc_id int")
    found = search_texts(table, items, k=20, query_bytes=query_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == ranked(docs, ITEMS, 20)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search_texts(docs, items).count() == 0
    assert search_texts(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
