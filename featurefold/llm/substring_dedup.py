"""Removal of long word passages that an earlier document already holds.

The windows of ``width`` consecutive words are the edges of a De Bruijn graph whose nodes are the
sequences of one word less. Consecutive windows of a text form a path. Paths are cut where the
smallest hash among the shorter sequences inside the window, its *anchor*, changes, so that equal
passages are cut alike in every text.

1. Per anchor, the texts' paths are summed up: held by one document only, repeated without a branch
   (every occurrence has the same path), or branching.
2. Unrepeated anchors are left out. An unbranched path is compacted to a single row, a branching one
   gives a row per window. Rows with equal keys find the first document that holds them, and a second hash of
   the words at their places in both texts, independent of the key, confirms that these are the same.
3. The words that rows of later documents cover, by their places in the source text, are removed.

Which anchors are repeated or branching is told to the tasks by two bitmaps of fixed size. Anchors that
share a bit with such an anchor are treated like it everywhere, which costs rows but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefold.llm.words import covered, window_hashes, word_hashes
from featurefold.session import scratch_path, stable, stored

BUCKET_BYTES = 4096  # of a bitmap that Spark's bitmap functions make


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, by two running minima over blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def text_hashes(text: bytes | None) -> np.ndarray:
    return word_hashes((text or b"").split())


def paths(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(window hashes, path starts, path lengths in windows, path anchors, path hashes)`` of a text's word hashes."""
    windows = window_hashes(words, width)
    if not len(windows):
        none = np.empty(0, np.uint64)
        return none, none.astype(np.int64), none.astype(np.int64), none, none
    inner = (width + 1) // 2
    anchors = sliding_least(window_hashes(words, inner) ^ np.uint64(0x5851F42D4C957F2D), width - inner + 1)
    starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    lengths = np.diff(np.append(starts, len(windows)))
    # the first and last window hold every word of a path that is no longer than a window; cut others
    pieces = -(-lengths // width)
    first = np.repeat(np.cumsum(pieces) - pieces, pieces)
    ends = np.repeat(starts + lengths, pieces)
    starts = np.repeat(starts, pieces) + (np.arange(len(first)) - first) * width
    lengths = np.minimum(ends - starts, width)
    ends = windows[starts + lengths - 1] + lengths.astype(np.uint64) * np.uint64(0xFF51AFD7ED558CCD)
    return windows, starts, lengths, anchors[starts], windows[starts] * np.uint64(0xD6E8FEB86659FD93) ^ ends


def span_checks(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """32 bits of a second hash of the words in runs of ``lengths`` windows, from scrambled word hashes."""
    words = (words ^ words >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    windows = window_hashes(words ^ words >> np.uint64(27), width)
    if not len(starts):
        return np.empty(0, np.int32)
    both = windows[starts] * np.uint64(0x81DADEF4BC2DD44D) + windows[starts + lengths - 1]
    return (both >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _bits(anchors: np.ndarray, size: int) -> np.ndarray:
    return (anchors & np.uint64(size - 1)).astype(np.int64)


def _anchor_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [paths(text_hashes(t.as_py()), width)[3:] for t in batch["text"]]
            ids = batch["id"].take(pa.array(np.repeat(np.arange(len(found)), [len(a) for a, _ in found])))
            anchors, hashes = (np.concatenate([f[i] for f in found] or [np.empty(0, np.uint64)]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([ids, pa.array(anchors.view(np.int64)), pa.array(hashes.view(np.int64))], ["id", "anchor", "path"])

    return run


def _edge_batches(width: int, repeated, branching):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(repeated.value) * 8
        bitmaps = [np.frombuffer(b.value, np.uint8) for b in (repeated, branching)]
        for batch in batches:
            rows = []
            for at, text in enumerate(batch["text"]):
                words = text_hashes(text.as_py())
                windows, starts, lengths, anchors, hashes = paths(words, width)
                place = _bits(anchors, size)
                again, branched = (m[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1 for m in bitmaps)
                whole = again & ~branched
                split = np.flatnonzero(covered(starts[again & branched], lengths[again & branched], len(windows)))
                starts = np.concatenate([starts[whole], split])
                lengths = np.concatenate([lengths[whole], np.ones(len(split), np.int64)])
                rows.append((np.full(len(starts), at), np.concatenate([hashes[whole], windows[split]]),
                             span_checks(words, starts, lengths, width), starts, lengths))
            at, key, check, start, length = (np.concatenate(c) for c in zip(*rows)) if rows else [np.empty(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(at)), pa.array(key.astype(np.uint64).view(np.int64)),
                 *[pa.array(c.astype(np.int32)) for c in (check, start, length)]], ["id", "key", "check", "start", "length"])

    return run


def _bitmap(anchors: DataFrame, size: int) -> bytes:
    """A bitmap of ``size`` bits with those of the anchors set; ``size / 8`` bytes reach the driver."""
    place = F.col("anchor").bitwiseAND(F.lit(size - 1)) + 1  # Spark numbers places from 1
    buckets = anchors.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
    whole = np.zeros((size // (8 * BUCKET_BYTES), BUCKET_BYTES), np.uint8)
    for row in buckets.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        whole[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return whole.tobytes()


def later_copies(edges: DataFrame) -> DataFrame:
    """``(id, start, length)`` of the ``edges`` whose ``key`` and ``check`` a smaller id has too.

    The first holders are stored, so that both sides of the join come straight from a shuffle and
    adaptive execution can split the rows of a very common passage.
    """
    same = ["key", "check"]
    firsts = edges.groupBy(same).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    firsts = stored(firsts.select(*same, "first"), "first-holders")
    return edges.join(firsts, same).where("id > first").select("id", "start", "length")


def repeated_passages(docs: DataFrame, width: int = 50, filter_bits: int = 1 << 27) -> DataFrame:
    """``(id, start, length)``: runs of windows of ``text`` that a document with a smaller id holds too.

    ``filter_bits`` is a power of two of at least 32,768. Rows with a null id are left out.
    """
    spark = docs.sparkSession
    kind = docs.schema["id"].dataType.simpleString()
    texts = docs.where("id is not null").select("id", F.col("text").cast("binary").alias("text"))
    anchors = texts.mapInArrow(_anchor_batches(width), f"id {kind}, anchor long, path long").groupBy("anchor").agg(
        (F.min("id") < F.max("id")).alias("repeated"), (F.min("path") < F.max("path")).alias("branching")
    )
    anchors = stable(anchors.where("repeated").select("anchor", "branching"))
    bitmaps = [spark.sparkContext.broadcast(_bitmap(a, filter_bits)) for a in (anchors, anchors.where("branching"))]

    path = scratch_path(spark, "edges")
    texts.mapInArrow(_edge_batches(width, *bitmaps), f"id {kind}, key long, check int, start int, length int").write.parquet(path)
    return later_copies(spark.read.parquet(path))


def _cut_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, lengths in zip(batch["text"], batch["starts"], batch["lengths"]):
                words = (text.as_py() or b"").split()
                if starts.is_valid:
                    gone = covered(starts.values.to_numpy(), lengths.values.to_numpy() + width - 1, len(words))
                    kept = [w for w, g in zip(words, gone.tolist()) if not g]
                else:
                    kept = words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
                ["id", "n_words", "n_removed", "kept"])

    return run


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = 1 << 27
) -> DataFrame:
    """``id, n_words, n_removed, kept``: each text without the passages that an earlier one holds.

    A word goes if it lies in ``width`` consecutive words that also stand in a document with a smaller
    id. What is left is joined by single spaces, as UTF-8 bytes. All windows are judged on the input.
    Null texts have no words. Texts of fewer words than ``width`` and rows with a null id stay whole.
    Rows repeated with their id are one document and keep the same words.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = repeated_passages(rows, width, filter_bits).distinct().groupBy("id").agg(F.collect_list(F.struct("start", "length")).alias("runs"))
    found = found.select(F.col("id").alias("found"), F.col("runs.start").alias("starts"), F.col("runs.length").alias("lengths"))
    both = rows.join(found, F.col("id") == F.col("found"), "left").select("id", F.col("text").cast("binary").alias("text"), "starts", "lengths")
    kind = docs.schema[id_col].dataType.simpleString()
    return both.mapInArrow(_cut_batches(width), f"id {kind}, n_words long, n_removed long, kept binary").withColumnRenamed("id", id_col)
