"""Encoding, decoding and token counts against the SentencePiece library and all cuts of a word."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from pyspark.sql import Row

from featurefold.llm.encoding import cut_words, decoder, encode_texts
from featurefold.llm.pieces import SPACE, PieceModel, load_pieces
from featurefold.llm.token_counts import count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    "Hello world, hello words!", "  two  spaces ", "tabs\tand\r\nline ends\n\n", "中文 mixed 😀 ñandú", "", " ", None,
    "the the the the", "x" * 300, "word " * 40_000, "a" + " " * 50 + "b", "Hello world, hello words!",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, piece_ids string")


def test_encoding_equals_the_library_and_decodes(spark, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    encoded = encode_texts(docs, MODEL)
    rows = {r.doc_id: r for r in encoded.collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i].piece_ids == (None if text is None else library.encode(text))
        assert rows[i].restored
    texts = encoded.select("doc_id", decoder(spark, MODEL)("piece_ids").alias("text")).collect()
    assert {r.doc_id: r.text for r in texts} == dict(enumerate(TEXTS))


def test_counts_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    counts = {r.doc_id: r.n_tokens for r in count_tokens(docs, MODEL).collect()}
    assert counts == {i: len(library.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_empty_table(docs):
    assert encode_texts(docs.limit(0), MODEL).count() == 0
    assert count_tokens(docs.limit(0), MODEL).count() == 0


def test_relation_and_tasks_cut_words_alike(spark):
    model = load_pieces(MODEL)
    words = [SPACE + w for w in "information unbelievably the a international zzzz rereading, e.g. 12345".split()]
    relation = {r.word: r.ids for r in cut_words(spark.createDataFrame([Row(word=w) for w in words]), model).collect()}
    assert relation == {w: model.number(p) for w, p in model.cut(words)}


def test_unigram_models_take_the_best_sum(spark):
    """The table is made up for the test."""
    scores = {SPACE: -3.0, "a": -2.0, "b": -2.5, "c": -3.1, "ab": -3.0, "bc": -2.2, SPACE + "a": -3.5, "abc": -6.0, "ca": -4.0}
    model = PieceModel(scores, {p: i for i, p in enumerate(scores)}, list(range(100, 356)), merges=False)

    def cuts(word):
        if not word:
            yield 0.0, []
        for n in range(1, len(word) + 1):
            if word[:n] in scores:
                for rest, pieces in cuts(word[n:]):
                    yield scores[word[:n]] + rest, [word[:n], *pieces]

    words = [SPACE + w for w in ("abc", "abca", "cab", "bcbc", "aabbcc", "b")]
    best = {w: max(cuts(w))[1] for w in words}
    assert dict(model.cut(words)) == best
    relation = cut_words(spark.createDataFrame([Row(word=w) for w in words]), model).collect()
    assert {r.word: r.ids for r in relation} == {w: model.number(p) for w, p in best.items()}
