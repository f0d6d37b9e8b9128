"""MinHash near-duplicates against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from featurefold.llm import minhash
from featurefold.llm.minhash import near_duplicates, similar_sets


def altered(rng, words, n):
    """A copy with ``n`` words replaced by new ones."""
    words = list(words)
    for i in rng.sample(range(len(words)), n):
        words[i] = f"v{rng.randrange(10**9)}"
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    found = [None, "", " \t\n", "one", "ONE", "one two", "a b c d e", "a b c d e f", "spin " * 300, "Spin spin", "x " * 30_000 + "y"]
    for _ in range(25):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.randrange(20, 300))]
        found.append(" ".join(base))
        found += [" ".join(altered(rng, base, n * len(base) // 100)) for n in (2, 4, 5, 6, 9)]
    hub = [f"h{i}" for i in range(200)]
    found += [" ".join(altered(rng, hub, 10)) for _ in range(60)] + [" ".join(hub).upper()]
    return dict(enumerate(found))


def components(texts, width=2, percent=80):
    """The least id that a chain of similar texts reaches, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    least = {i: i for i in texts}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            least[y] = x
    return {i: (len(sets[i]), root(i)) for i in texts}


@pytest.mark.parametrize("block, bucket", [(minhash.BLOCK_SHINGLES, minhash.BUCKET_LIMIT), (2500, 5)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, texts, block, bucket):
    """Also with groups divided into blocks and crowded buckets."""
    monkeypatch.setattr(minhash, "BUCKET_LIMIT", bucket)
    rows = [(i, t, 1, "k") for i, t in texts.items()]
    rows += [rows[20], (None, texts[20], None, None), (None, "seen nowhere else", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int, part string")
    found = near_duplicates(docs, shingle=2, block=block).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert sorted((r.component_id, r.kept) for r in found if r.doc_id is None and r.component_id is not None) == [
        (components(texts)[20][1], False)]
    assert [r.kept for r in found if r.component_id is None] == [True]


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_connect_chains():
    sets = [np.arange(i, i + 20, dtype=np.uint64) for i in (0, 2, 4, 40, 42, 90)]
    links = similar_sets(sets, 80)
    assert {frozenset(link) for link in links} == {frozenset(p) for p in ((0, 1), (1, 2), (3, 4))}
    assert similar_sets(sets[:1], 80) == []
