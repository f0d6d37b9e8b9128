"""Deduplication operators against brute-force versions on small texts made for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from featurefold.llm.components import connected_components
from featurefold.llm.exact_dedup import LEAST_BITS, MOST_BITS, exact_duplicates, filter_size
from featurefold.llm.golay import nearby_indices, own_index
from featurefold.llm.line_dedup import remove_repeated_lines
from featurefold.llm.simhash import keep_one_of_each, near_duplicates, near_links
from featurefold.llm.substring_dedup import later_copies, remove_repeated_passages, span_checks, text_hashes

SCHEMA = "doc_id long, text string, key string, id string, fp int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choices(words, k=70))
    found = [None, "", " \n ", "one", "ONE", "a b c", "a  b\tc", "spin " * 400]
    for i in range(60):
        text = rng.choices(words, k=rng.randrange(5, 400))
        if i % 3 == 0:
            text[len(text) // 2 : len(text) // 2] = passage.split()
        found.append("\n".join(" ".join(text[k : k + 9]) for k in range(0, len(text), 9)))
    found += [found[20], found[20] + " more", found[30].replace("w1", "v1", 1), "ñandú " * 3 + passage.upper(), "x" * 200_000]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names operators use themselves, a repeated row and rows without an id."""
    rows = [(i, t, "k", "i", 1) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[-3], (None, texts[20], None, None, None), (None, None, None, None, None)], SCHEMA)


def by_id(df):
    return {r[0]: r for r in df.collect() if r[0] is not None}


def test_exact_duplicates(docs, texts):
    rows = exact_duplicates(docs, filter_bits=1 << 10).collect()
    assert len(rows) == docs.count()
    everyone = [*texts.items(), (len(texts) - 3, texts[len(texts) - 3]), (None, texts[20]), (None, None)]
    for r in rows:
        if r.doc_id is not None:
            same = [i for i, t in everyone if (t or "") == (texts[r.doc_id] or "")]
            assert (r.keep_id, r.group_size) == (max(i for i in same if i is not None), len(same))
            assert r.kept == (r.keep_id == r.doc_id)
            assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def expected_fingerprint(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = lower.encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    rows = by_id(near_duplicates(docs))
    fps = {i: expected_fingerprint(t) for i, t in texts.items()}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == fps
    least = {i: i for i in fps}
    while True:
        after = {i: min(least[j] for j in fps if (fps[i] ^ fps[j]).bit_count() <= 4) for i in fps}
        if after == least:
            break
        least = after
    assert {i: r.component_id for i, r in rows.items()} == least
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*least.values(), None}


def test_links_survive_dealing_out_frequent_keys(spark):
    rng = np.random.default_rng(1)
    fps = rng.integers(0, 1 << 62, 40)
    fps = np.unique(np.concatenate([fps, *(fps ^ sum(1 << int(b) for b in rng.choice(62, 4, False)) for _ in range(5))]))
    df = spark.createDataFrame([(int(f),) for f in fps], "fp long")
    groups = [connected_components(near_links(df, block=block)).groupBy("component").count().count() for block in (3, 20_000)]
    assert groups == [40, 40]


def test_words_one_bit_apart_share_an_index():
    words = np.arange(0, 1 << 23, 9973, dtype=np.uint32)
    at, index = nearby_indices(words, 23)
    near = set(zip(at.tolist(), index.tolist()))
    for bit in range(23):
        assert near.issuperset(enumerate(own_index(words ^ np.uint32(1 << bit)).tolist()))


@pytest.mark.parametrize("width", [3, 50])
def test_repeated_passages(docs, texts, width):
    rows = by_id(remove_repeated_passages(docs, width, filter_bits=1 << 15))
    first = {}
    for i, text in texts.items():
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - width + 1):
            if first.setdefault(tuple(words[k : k + width]), i) < i:
                gone.update(range(k, k + width))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone).encode()
        assert (rows[i].n_words, rows[i].n_removed, bytes(rows[i].kept)) == (len(words), len(gone), kept), i


def test_colliding_keys_remove_nothing(spark):
    """Made-up rows: three passages share a key, as if their hashes collided, and two of them the check as well."""
    edges = spark.createDataFrame([(1, 7, 5, 0, 1), (2, 7, 6, 3, 1), (3, 7, 5, 4, 1)], "id long, key long, check int, start int, length int")
    assert [tuple(r) for r in later_copies(edges).collect()] == [(3, 4, 1)]


def test_checks_tell_spans_apart():
    one = np.zeros(1, np.int64)
    check = lambda text, start, length: span_checks(text_hashes(text), one + start, one + length, 3)[0]
    assert check(b"a b c d e", 1, 2) == check(b"x y b c d e z", 2, 2)
    assert len({check(t, 0, 2) for t in (b"a b c d", b"b a c d", b"a b d c", b"d c b a")}) == 4


def test_filter_grows_with_the_table_up_to_its_limit():
    assert filter_size(0) == filter_size(1000) == LEAST_BITS and filter_size(1 << 40) == MOST_BITS
    assert 16 * 3_000_000 <= filter_size(3_000_000) < 32 * 3_000_000


def test_repeated_lines(spark):
    line = "a line of six words here"
    texts = ["\n".join(["x", line, "y"]), f"{line}\n\nz", "one two\nthree four\nfive", "no\none two\n\nthree four\nfive\nyes",
             "\n".join(["s"] * 12), line, None, "", "one two\nthree four"]
    docs = spark.createDataFrame([*enumerate(texts), (None, line)], "line long, text string").withColumnRenamed("line", "doc_id")
    cut = remove_repeated_lines(docs.selectExpr("*", "'q' as name1", "1 as words"))
    assert cut.columns == ["doc_id", "text", "name1", "words"]
    assert {r.doc_id: r.text for r in cut.collect()} == {
        0: texts[0], 1: "\nz", 2: texts[2], 3: "no\nyes", 4: "\n".join(["s"] * 5), 5: "", 6: None, 7: "", 8: texts[8], None: line}


def test_short_last_line_goes_with_its_run(spark):
    line = "a line of six words here"
    texts = [f"{line}\nend", f"{line}\nend", f"no\n{line}\n\nend\nyes", "another line of six words here\nend"]
    cut = remove_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cut.collect()} == {0: texts[0], 1: "", 2: "no\nyes", 3: texts[3]}


def test_repeated_runs_of_every_length(spark):
    draw = random.Random(5)
    lines = ["a", "b", "c d", "e f g", "h i j k", "l m n o p", "q r s t u v w"]
    texts = [draw.choices(lines, k=draw.randint(1, 12)) for _ in range(60)]
    first, want = {}, {}
    for i, text in enumerate(texts):
        gone = set()
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                if len(" ".join(text[a:b]).split()) >= 5:
                    doc, until = first.setdefault(tuple(text[a:b]), (i, b))
                    if doc < i or a >= until:
                        gone.update(range(a, b))
        want[i] = "\n".join(x for k, x in enumerate(text) if k not in gone)
    cut = remove_repeated_lines(spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cut.collect()} == want


def test_empty_tables(docs):
    none = docs.limit(0)
    for operator in (exact_duplicates, near_duplicates, keep_one_of_each, remove_repeated_passages, remove_repeated_lines):
        assert operator(none).count() == 0
