"""Phrases whose words stand together more often than by chance, by dynamic itemset counting.

The corpus is stored in shards that are scanned in turn, over and over. Single words are counted from the first
scan on. As soon as both parts of a phrase that leave out its last and its first word have been seen often
enough, the phrase is counted too, from the next shard on and for one full cycle. So lengths interleave, and the
corpus is read fewer times than there are lengths, unless a phrase turns out frequent only at the cycle's end.

Which parts are frequent, and since which scan, is told to the tasks by a table of fixed size with a byte for every
slot of phrase hashes. Phrases that share a slot with a frequent one are counted with it, from the same scan on and
for a full cycle as well: that costs rows, but every count that is reported is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from featurefold.llm.words import window_hashes, word_hashes
from featurefold.session import scratch_path, stable

BREAK = b"\xff"  # stands between pieces; no UTF-8 text holds this byte
#: A-Z in lower case, and the characters that end a piece as breaks.
FOLDED = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Texts are cut into words so many at a time, or fewer if they are long.
CHUNK_ROWS, CHUNK_BYTES = 1000, 2 << 20
_SALT = 0xD6E8FEB86659FD93


def tokens(texts: list[bytes]) -> list[bytes]:
    """The words of the texts in a row, with a break between pieces and between texts."""
    return BREAK.join(texts).translate(FOLDED).replace(BREAK, b" " + BREAK + b" ").split()


def phrase_keys(hashes: np.ndarray, length: int, group: int) -> np.ndarray:
    """A hash of every ``length`` words in a row, different for each group."""
    mixed = (window_hashes(hashes, length) ^ np.uint64(group)) * np.uint64(_SALT + 2 * length)
    return mixed ^ mixed >> np.uint64(32)


def looked_up(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """What the table holds in the slot of each key. Its size is a power of two."""
    return table[(keys & np.uint64(len(table) - 1)).astype(np.int64)]


def _packed(table: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The slots of a table that hold something; what tasks are told is no larger than that."""
    used = np.flatnonzero(table)
    return len(table), used.astype(np.uint32), table[used]


def _unpacked(packed: tuple[int, np.ndarray, np.ndarray]) -> np.ndarray:
    size, used, values = packed
    table = np.zeros(size, values.dtype)
    table[used] = values
    return table


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    """``(group, words, their hashes, whether each is a word)`` of the texts of each group, some at a time."""
    for at in range(0, batch.num_rows, CHUNK_ROWS):
        part = batch.slice(at, CHUNK_ROWS)
        for group in part["group"].unique().to_pylist():
            texts, size = [], 0
            mine = part["text"].filter(pc.equal(part["group"], group))
            for i, text in enumerate(mine, 1):
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= CHUNK_BYTES or i == len(mine):
                    words = tokens(texts)
                    hashes = word_hashes(words)
                    yield group, words, hashes, hashes != np.uint64(xxh3_64_intdigest(BREAK))
                    texts, size = [], 0


def _counts(since, scan: int, shards: int, longest: int):
    """``(key, length, start, n)``: occurrences of the phrases that are due in this scan."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening = _unpacked(since.value)
        for batch in batches:
            for group, _, hashes, whole in _chunks(batch):
                seed = xxh3_64_intdigest(group.encode())
                keys, at = phrase_keys(hashes, 1, seed)[whole], np.flatnonzero(whole)
                start = np.ones(len(at), np.uint8)
                for length in range(1, longest + 1):
                    due = (start <= scan) & (scan < start.astype(np.int64) + shards)
                    found, first, n = np.unique(keys[due], return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.array(np.full(len(found), length, np.int32)),
                         pa.array(start[due][first].astype(np.int32)), pa.array(n)], ["key", "length", "start", "n"])
                    if length == longest:
                        break
                    # phrases one word longer, where those without the last and without the first word are frequent
                    opened = looked_up(opening, keys)
                    both = np.flatnonzero((at[1:] == at[:-1] + 1) & (opened[1:] > 0) & (opened[:-1] > 0))
                    start = np.max([opened[both], opened[both + 1], start[both], start[both + 1]], axis=0)
                    at = at[both]
                    if not len(at):
                        break
                    keys = phrase_keys(hashes, length + 1, seed)[at]

    return run


def _named(frequent, wanted, share: int, longest: int):
    """``(key, group, phrase)`` of the wanted phrases; a task names one in ``share`` of those it holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, names = _unpacked(frequent.value), _unpacked(wanted.value)
        known, turn = set(), TaskContext.get().partitionId() % share
        for batch in batches:
            for group, words, hashes, whole in _chunks(batch):
                seed = xxh3_64_intdigest(group.encode())
                at = np.flatnonzero(whole)
                at = at[looked_up(often, phrase_keys(hashes, 1, seed)[at])]
                for length in range(2, longest + 1):
                    at = at[:-1][at[1:] == at[:-1] + 1]
                    if not len(at):
                        break
                    keys = phrase_keys(hashes, length, seed)[at]
                    again = looked_up(often, keys)
                    at, keys = at[again], keys[again]
                    mine = np.flatnonzero(looked_up(names, keys) & ((keys >> np.uint64(40)) % np.uint64(share) == turn))
                    found, first = np.unique(keys[mine], return_index=True)
                    rows = [(k, i) for k, i in zip(found.tolist(), at[mine][first].tolist()) if k not in known]
                    if len(known) < 500_000:  # only saves rows: the same phrase may be named again
                        known.update(k for k, _ in rows)
                    phrases = [b" ".join(words[i : i + length]) for _, i in rows]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.array([k for k, _ in rows], np.uint64).view(np.int64)), pa.array([group] * len(rows), pa.string()),
                         pa.array(phrases, pa.binary())], ["key", "group", "phrase"])

    return run


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each phrase with the keys of its two parts at every cut, and of all shorter phrases inside it."""
    for batch in batches:
        cuts, inner = [], []
        for group, phrase in zip(batch["group"].to_pylist(), batch["phrase"].to_pylist()):
            hashes, seed = word_hashes(phrase.split()), xxh3_64_intdigest(group.encode())
            keys = {length: phrase_keys(hashes, length, seed).view(np.int64).tolist() for length in range(1, len(hashes))}
            cuts.append([{"k": k, "first": keys[k][0], "rest": keys[len(hashes) - k][-1]} for k in keys])
            inner.append([key for length, found in keys.items() if length > 1 for key in found])
        kind = pa.list_(pa.struct([("k", pa.int32()), ("first", pa.int64()), ("rest", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("key", "group", "phrase", "a")), pa.array(cuts, kind), pa.array(inner, pa.list_(pa.int64()))],
            ["key", "group", "phrase", "a", "cuts", "inner"])


def _slots_of(keys: DataFrame, size: int) -> np.ndarray:
    """Which of ``size`` slots the keys fall into; one bit for each reaches the driver."""
    slot = F.col("key").bitwiseAND(F.lit(size - 1)) + 1  # Spark numbers places from 1
    bits = keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    found = np.zeros(size // 8, np.uint8).reshape(-1, 4096)
    for row in bits.collect():
        found[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return np.unpackbits(found.ravel(), bitorder="little").astype(bool)


def phrase_counts(texts: list[DataFrame], min_count: int, longest: int, slots: int) -> DataFrame:
    """``(key, length, n)``: all phrases of up to ``longest`` words that occur ``min_count`` times in a group.

    ``texts`` holds the shards, tables of ``(group, text)``.
    """
    spark, shards = texts[0].sparkSession, len(texts)
    since = np.zeros(slots, np.uint8)  # the first scan that counts longer phrases, by slot; 0 if none does
    counted, scan, last = None, 0, 1
    while scan < last + shards - 1:
        scan += 1
        told = spark.sparkContext.broadcast(_packed(since))
        found = texts[(scan - 1) % shards].mapInArrow(_counts(told, scan, shards, longest), "key long, length int, start int, n long")
        found = found if counted is None else found.union(counted)
        sums = found.groupBy("key").agg(F.max("length").alias("length"), F.max("start").alias("start"), F.sum("n").alias("n"))
        path = scratch_path(spark, f"phrases-{scan}")
        sums.where((F.col("n") >= min_count) | (F.col("start") + shards - 1 > scan)).write.parquet(path)
        counted = spark.read.parquet(path)
        told.destroy()  # the counts are stored, nothing reads it again
        new = _slots_of(counted.where((F.col("n") >= min_count) & (F.col("length") < longest)), slots) & (since == 0)
        if new.any():
            since = np.where(new, np.uint8(scan + 1), since)
            last = scan + 1
    return counted.select("key", "length", "n")


def named_phrases(texts: list[DataFrame], counts: DataFrame, longest: int, slots: int) -> DataFrame:
    """``(key, group, phrase, a)``: the words of every counted phrase of two and more.

    A frequent phrase stands in many texts. In the first shard each task names a quarter of those it
    holds, and further shards are read only as long as a phrase has no name.
    """
    spark = texts[0].sparkSession
    often = spark.sparkContext.broadcast(_packed(_slots_of(counts, slots)))
    missing = counts.where("length > 1").select("key", F.col("n").alias("a"))
    found, scan = [], 0
    while scan == 0 or not missing.isEmpty():
        wanted = spark.sparkContext.broadcast(_packed(_slots_of(missing, slots)))
        named = texts[scan % len(texts)].mapInArrow(_named(often, wanted, 1 if scan else 4, longest), "key long, group string, phrase binary")
        named = named.groupBy("key").agg(F.first("group").alias("group"), F.first("phrase").alias("phrase"))
        found.append(stable(named.join(missing, "key")))
        missing = stable(missing.join(found[-1].select("key"), "key", "left_anti"))
        scan += 1
    return reduce(DataFrame.union, found)


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, shards: int = 4, slots: int = 1 << 24,
                 text_col: str = "text", group_col: str = "lang", missing_group: str = "und") -> DataFrame:
    """``group, rank, phrase, a, l, r, n, score``: each group's ``top`` phrases by how much their words attract each other.

    Words lie in pieces that end at ``.,;:!?`` and line breaks; A-Z are lower-cased. A phrase of 2 to ``longest`` words is
    a candidate if it occurs ``a >= min_count`` times within pieces of its group. Cut into two parts that occur
    ``l`` and ``r`` times among the group's ``n`` words, it scores ``1000 a n div (l r)``; the lowest cut counts, of equal
    ones the first. Candidates that occur only inside one and the same longer candidate are dropped. Equal scores
    are ranked by ``a``, then by phrase.

    Null texts hold no word, and a null group reads as ``missing_group``. Repeated rows count again. Products
    are exact up to 38 digits. ``slots`` is a power of two, 32,768 or more.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "shards")
    group = F.coalesce(F.col(group_col).cast("string"), F.lit(missing_group)).alias("group")
    rows = docs.where(F.col(text_col).isNotNull()).select(group, F.col(text_col).alias("text"))
    rows.withColumn("shard", F.monotonically_increasing_id() % shards).write.partitionBy("shard").parquet(path)
    stored = spark.read.schema("group string, text string, shard int").parquet(path)
    words = F.regexp_count("text", F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+"))
    totals = stored.groupBy("group").agg(F.sum(words.cast("long")).alias("n"))
    texts = stored.select("group", F.col("text").cast("binary").alias("text"), "shard")

    shard_texts = [texts.where(F.col("shard") == s).drop("shard") for s in range(shards)]
    counts = phrase_counts(shard_texts, min_count, longest, slots)
    found = stable(named_phrases(shard_texts, counts, longest, slots).mapInArrow(
        _parts, "key long, group string, phrase binary, a long, cuts array<struct<k:int,first:long,rest:long>>, inner array<long>"))

    absorbed = found.select("a", F.explode("inner").alias("key")).groupBy("key").agg(F.max("a").alias("longer"))
    left = found.join(absorbed, "key", "left").where("longer is null or longer < a").join(totals, "group")
    sizes = counts.select("key", "n")
    cut = left.select("key", "group", "phrase", "a", "n", F.inline("cuts"))
    cut = cut.join(sizes.select(F.col("key").alias("first"), F.col("n").alias("l")), "first")
    cut = cut.join(sizes.select(F.col("key").alias("rest"), F.col("n").alias("r")), "rest")
    score = F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    least = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("least")
    scored = cut.groupBy("key", "group", "phrase", "a", "n").agg(least).select("group", "phrase", "a", "n", "least.*")
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("group").alias(group_col), "rank", F.col("phrase").cast("string").alias("phrase"), "a", "l", "r", "n", "score")
