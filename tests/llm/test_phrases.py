"""Phrase mining against counting every phrase, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from featurefold.llm.phrases import collocations


def expected(rows, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        folded = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", folded):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["É", "été"]
    weights = [1 / (i + 1) for i in range(len(words))]
    found = [(None, "en"), ("", None), ("w1", "en"), ("...", "fr"), ("w1 w2 " * 20_000, "fr")]
    for i in range(400):
        text = rng.choices(words, weights, k=rng.randrange(1, 60))
        if i % 4 == 0:
            text[3:3] = "Rare words That stay Together always".split()
        joined = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "!"]) for w in text)
        found.append((joined, rng.choice(["en", "en", "fr", None])))
    return found + found[20:40]


@pytest.mark.parametrize("shards, slots", [(1, 1 << 24), (4, 1 << 24), (3, 1 << 15)])
def test_equals_counting_every_phrase(spark, rows, shards, slots):
    """Also with so few slots that many phrases share one."""
    table = spark.createDataFrame([(t, lang, 1, 2) for t, lang in rows], "text string, lang string, n int, key int").repartition(5)
    found = collocations(table, min_count=12, longest=5, top=150, shards=shards, slots=slots)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 12, 5, 150)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
