"""Near-duplicate detection by 64-bit SimHash fingerprints and Golay-code keys.

A fingerprint is cut into three segments. Two fingerprints at most four bits apart have either one
equal segment, or two segments that differ in at most one bit each, because three segments with an
error each, two of them double, would make five. Both cases become equality of short keys:

- the value of each segment;
- for each two segments, Golay codeword numbers: the own index of one with each nearby index of the
  other, in both roles, so that the two sides of a pair meet whichever of them the flip is on.

Fingerprints meeting under a key are compared bit by bit, and only as many links are kept as connect
those that belong together. A key that many fingerprints share is dealt out in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from featurefold.llm.components import connected_components
from featurefold.llm.golay import nearby_indices, own_index
from featurefold.session import stable

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # (lowest bit, width)
MAX_DISTANCE = 4
HASH_SEED = 42
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash over the lower-cased word shingles of a text; 0 if it has no word."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[: max(0, len(words) - shingle)].tolist()]
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp)``: the fingerprint of each row's whole text, its 64 bits held in a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(fps.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, fp long")


def keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(position in fps, key)`` of all keys. The top bits of a key tell the kinds apart."""
    parts = [(fps >> np.uint64(low)) & np.uint64((1 << width) - 1) for low, width in SEGMENTS]
    own = [own_index(p).astype(np.int64) for p in parts]
    near = [nearby_indices(p, width) for p, (_, width) in zip(parts, SEGMENTS)]
    everyone = np.arange(len(fps))
    at = [everyone] * 3
    key = [p.astype(np.int64) | (i << 32) for i, p in enumerate(parts)]
    for i, j in permutations(range(3), 2):
        rows, indices = near[i]
        first, second = (indices.astype(np.int64), own[j][rows]) if i < j else (own[j][rows], indices.astype(np.int64))
        at.append(rows)
        key.append(first << 12 | second | (3 + i + j) << 32)
    return np.concatenate(at), np.concatenate(key)


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fps = batch["fp"].to_numpy().view(np.uint64)
        for i in range(0, len(fps), 4096):
            at, key = keys(fps[i : i + 4096])
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(fps[i : i + 4096][at].view(np.int64))], ["key", "fp"])


def spanning_links(fps: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links within the distance that connect all fingerprints a chain of such links connects."""
    links, left = [], fps
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            close = np.bitwise_count(left ^ x) <= max_distance
            if close.any():
                links += [(x, y) for y in left[close]]
                queue += list(left[close])
                left = left[~close]
    return links


def _link_batches(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group, and a group may go on in the next batch."""
        rest = np.empty((4, 0), np.int64)
        names = ["key", "i", "j", "fp"]

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            edge = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)) + 1
            starts, ends = np.concatenate([[0], edge]), np.concatenate([edge, [rows.shape[1]]])
            several = ends - starts > 1
            found = []
            for a, b in zip(starts[several], ends[several]):
                found += spanning_links(np.unique(rows[3, a:b].view(np.uint64)), max_distance)
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.stack([batch[n].to_numpy() for n in names])], axis=1)
            if rows.shape[1]:
                last = np.flatnonzero((rows[:3] != rows[:3, -1:]).any(axis=0))
                cut = last[-1] + 1 if len(last) else 0
                rest = rows[:, cut:]
                if cut:
                    yield linked(rows[:, :cut])
        if rest.shape[1]:
            yield linked(rest)

    return run


def near_links(fps: DataFrame, max_distance: int = MAX_DISTANCE, block: int = 20_000) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints of ``fp`` that connect all near ones.

    Keys shared by more than ``block`` fingerprints are dealt out: their fingerprints fall into blocks
    and every two blocks are compared in a task group of their own, so no group exceeds two blocks.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"these keys find fingerprints up to {MAX_DISTANCE} bits apart")
    keyed = stable(fps.select("fp").distinct()).mapInArrow(_key_batches, "key long, fp long")
    frequent = keyed.groupBy("key").count().where(F.col("count") > block)
    frequent = frequent.select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.expr("cast(pmod(xxhash64(fp), blocks) as long)")
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long")))
                      .otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - F.lit(1).cast("long"))))
    dealt = keyed.join(frequent, "key", "left").withColumn("own", F.coalesce(own, F.lit(0).cast("long"))).withColumn("other", other)
    dealt = dealt.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp")
    groups = dealt.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return groups.mapInArrow(_link_batches(max_distance), "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = MAX_DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, fingerprint, component_id``: documents chained by near fingerprints share a component.

    The fingerprint is given as 16 hexadecimal digits, the component as the least id in it. Texts
    without a word, null ones too, have fingerprint zero and are linked like any other. Every input
    row gives a row; a null id is never a component's name unless all its ids are null.
    """
    marked = stable(fingerprints(docs, shingle, id_col, text_col))
    parts = connected_components(near_links(marked, max_distance))
    groups = marked.groupBy("fp").agg(F.min("id").alias("least"))
    groups = groups.join(parts, F.col("fp") == F.col("node"), "left").withColumn("part", F.coalesce("component", "fp"))
    names = groups.groupBy("part").agg(F.min("least").alias("component_id"))
    named = groups.select("fp", "part").join(names, "part").select("fp", "component_id")
    return marked.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_distance: int = MAX_DISTANCE,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each component, the one whose id names it, with all its columns.

    Rows that share an id stay or go together. Rows with a null id can't be told apart and all stay.
    """
    found = near_duplicates(docs, shingle, max_distance, id_col, text_col)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
