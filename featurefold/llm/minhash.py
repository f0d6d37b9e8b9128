"""Near-duplicate detection by the overlap of word-shingle sets, found with MinHash signatures.

1. A text becomes the set of its word shingles, and the set a signature: its least values under many
   universal hash functions. Equal sets are one *class* from here on, named by its least document.
2. Signatures are cut into bands. Classes that agree on a whole band share a bucket. Within a bucket one
   bit of every minimum is compared, and links are kept that connect all classes which look alike.
3. Linked classes form groups, by alternating large-star and small-star steps. Only within these are full
   sets compared, and the links that hold there make the components.

Two sets as similar as 80 percent share no band with a chance of 3 in 10 million, and fail the bit
comparison with 1 in 10 million. No link rests on an estimate: each is confirmed on both full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefold.llm.components import connected_components
from featurefold.llm.simhash import LOWER
from featurefold.llm.words import window_hashes, word_hashes
from featurefold.session import scratch_path, stable

BANDS, ROWS = 64, 7
#: A bucket of more classes is linked whole, without the comparison of bits.
BUCKET_LIMIT = 10_000
#: Shingles of the sets that one task compares with each other.
BLOCK_SHINGLES = 1_000_000
#: Sets of a divided group that every one of its blocks gets to see.
LANDMARKS = 8

_draw = np.random.default_rng(2021)
_FACTORS, _SHIFTS = _draw.integers(0, 1 << 64, (2, BANDS * ROWS), np.uint64)
_FACTORS |= np.uint64(1)
_MIX = _draw.integers(0, 1 << 64, (BANDS, ROWS), np.uint64) | np.uint64(1)


def shingle_set(text: bytes | None, shingle: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased word shingles; a shorter text is one shingle."""
    hashes = word_hashes((text or b"").translate(LOWER).split())
    return np.unique(window_hashes(hashes, min(shingle, len(hashes)))) if len(hashes) else hashes


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the shingles, 32 bits each."""
    values = shingles >> np.uint64(32)  # multiply, add and shift is universal for 32-bit keys
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    room = np.empty((min(128, len(values)), len(_FACTORS)), np.uint64)
    for at in range(0, len(values), 128):
        some = values[at : at + 128]
        hashed = np.multiply(some[:, None], _FACTORS, out=room[: len(some)])
        hashed += _SHIFTS
        np.minimum(least, hashed.min(axis=0), out=least)
    return least >> np.uint64(32)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a signature."""
    keys = (least.reshape(BANDS, ROWS) * _MIX).sum(axis=1, dtype=np.uint64)
    return (keys ^ keys >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + np.arange(BANDS, dtype=np.uint64)


def _marked(shingle: int, smallest: int):
    """Size, fingerprint, bits and band keys of each text's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, bits, keys = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), shingle)
                sizes.append(len(shingles))
                mixed = shingles * np.uint64(0x9E3779B97F4A7C15)
                prints.append((shingles.sum(dtype=np.uint64), (mixed ^ mixed >> np.uint64(31)).sum(dtype=np.uint64)))
                if len(shingles) < smallest:  # too small to be similar to another set
                    bits.append(None)
                    keys.append(None)
                    continue
                least = signature(shingles)
                bits.append(np.packbits(least.astype(np.uint8) & 1).tobytes())
                keys.append(band_keys(least).view(np.int64))
            prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                 pa.array(bits, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "print1", "print2", "bits", "keys"])

    return run


def _starts(table: pa.Table, names: list[str]) -> np.ndarray:
    """Where the groups of rows with equal values in ``names`` begin; rows are sorted by them."""
    if not table.num_rows:
        return np.empty(0, np.int64)
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for column in (table[n].combine_chunks() for n in names):
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def _whole_groups(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows, cut so that no group is torn apart, with the starts of their groups."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        starts = _starts(table, names)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
        rest = table.slice(starts[-1]) if len(starts) else table
    if rest is not None and rest.num_rows:
        yield rest, _starts(rest, names)


def _pairs(ids: pa.ChunkedArray, found: list[tuple[int, int]]) -> pa.RecordBatch:
    at = np.array(found, np.int64).reshape(-1, 2)
    ids = ids.combine_chunks()
    return pa.RecordBatch.from_arrays([ids.take(pa.array(at[:, 0])), ids.take(pa.array(at[:, 1]))], ["a", "b"])


def _look_alikes(least_equal: int):
    """Links between the classes of each bucket whose signatures agree in at least so many bits."""
    most = BANDS * ROWS - least_equal

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_groups(batches, ["key"]):
            bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
            sizes = np.diff(np.append(starts, table.num_rows))
            first = np.repeat(starts, sizes)
            close = np.bitwise_count(bits ^ bits[first]).sum(axis=1) <= most
            found = [(a, b) for a, b in zip(first[close].tolist(), np.flatnonzero(close).tolist()) if a != b]
            for start, size in zip(starts, sizes):
                if size < 3 or close[start : start + size].all():
                    continue
                left = np.flatnonzero(~close[start : start + size]) + start
                queue = np.flatnonzero(close[start + 1 : start + size]).tolist()
                queue = [q + start + 1 for q in queue]
                while len(left):
                    if queue:
                        x = queue.pop()
                    else:
                        x, left = left[0], left[1:]
                    near = np.bitwise_count(bits[left] ^ bits[x]).sum(axis=1) <= most
                    found += [(x, y) for y in left[near]]
                    queue += left[near].tolist()
                    left = left[~near]
            yield _pairs(table["id"], found)

    return run


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect all those which a chain of such links connects.

    Two sets are similar if their intersection is at least ``percent`` hundredths of their union.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(codes, np.cumsum(sizes)[:-1])
    mark = np.zeros(codes.max() + 1, np.int32)
    left, queue, links = np.arange(len(sets)), [], []  # codes holds the sets of ``left`` in a row
    starts, waiting = np.cumsum(sizes) - sizes, np.ones(len(sets), bool)
    while True:
        if not queue:
            waits = np.flatnonzero(waiting)
            if len(waits) < 2:
                return links
            waiting[waits[0]] = False
            queue.append(left[waits[0]])
        x = queue.pop()
        mark[own[x]] = 1
        common = np.add.reduceat(mark[codes], starts)
        mark[own[x]] = 0
        near = waiting & (100 * common >= percent * (sizes[left] + sizes[x] - common))
        links += [(x, y) for y in left[near]]
        queue += left[near].tolist()
        waiting &= ~near
        if 2 * waiting.sum() < len(left):
            left = left[waiting]
            if not len(left):
                return links
            codes = np.concatenate([own[i] for i in left])
            starts, waiting = np.cumsum(sizes[left]) - sizes[left], np.ones(len(left), bool)


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_groups(batches, ["part", "i", "j"]):
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
            found = []
            for a, b in zip(starts, [*starts[1:], table.num_rows]):
                found += [(a + x, a + y) for x, y in similar_sets(sets[a:b], percent)]
            yield _pairs(table["id"], found)

    return run


def _sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["part"], batch["id"], pa.array(sets, pa.binary()), batch["places"]], ["part", "id", "shingles", "places"])

    return run


def near_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect every two classes whose signatures share a band and look alike."""
    keyed = classes.where("keys is not null").select("id", F.explode("keys").alias("key"))
    shared = stable(keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1"))
    met = keyed.join(shared, "key")
    crowded = met.where(F.col("n") > BUCKET_LIMIT).select(F.col("least").alias("a"), F.col("id").alias("b"))
    compared = met.where(F.col("n") <= BUCKET_LIMIT).select("key", "id").join(classes.select("id", "bits"), "id")
    share = 0.5 + percent / 200  # of equal bits to expect: half of the minima that differ agree in one bit
    total = BANDS * ROWS
    least_equal = int(total * share - 5.2 * (total * share * (1 - share)) ** 0.5)
    kind = classes.schema["id"].dataType.simpleString()
    links = compared.repartition("key").sortWithinPartitions("key").mapInArrow(_look_alikes(least_equal), f"a {kind}, b {kind}")
    return links.union(crowded).where("a <> b").distinct()


def confirmed_links(docs: DataFrame, groups: DataFrame, shingle: int, percent: int, block: int) -> DataFrame:
    """Links that hold on the full sets, enough to connect what belongs together in each group.

    ``docs`` holds ``(id, text)``, ``groups`` holds ``(id, part, n_shingles)``. A group of more than ``block``
    shingles is divided into blocks. Each block is linked within itself and with a few landmarks. What
    then lies outside the group's largest component is compared with the whole group, block by block.
    """
    kind, names = groups.schema["id"].dataType.simpleString(), ["part", "i", "j"]
    part_kind = groups.schema["part"].dataType.simpleString()

    def compared(places: DataFrame) -> DataFrame:
        rows = docs.join(places, "id").select("part", "id", "text", "places")
        sets = rows.mapInArrow(_sets(shingle), f"part {part_kind}, id {kind}, shingles binary, places array<struct<i:int,j:int>>")
        dealt = sets.select("part", "id", "shingles", F.inline("places")).repartition(*names).sortWithinPartitions(*names)
        return stable(dealt.mapInArrow(_confirmed(percent), f"a {kind}, b {kind}").where("a <> b").distinct())

    def block_of(column: str) -> str:
        return f"cast(pmod(xxhash64(id), {column}) as int)"

    def every(column: str) -> str:
        return f"sequence(0, {column} - 1)"

    size = F.ceil(F.sum("n_shingles") / block).cast("int")
    totals = groups.groupBy("part").agg(size.alias("blocks"), F.count("*").alias("members"))
    groups = stable(groups.join(totals, "part"))
    places = F.expr(f"""transform(if(blocks > 1 and pmod(xxhash64(id, 1), members) < {LANDMARKS}, {every('blocks')},
                        array({block_of('blocks')})), i -> struct(i, 0 as j))""")
    links = compared(groups.select("part", "id", places.alias("places")))
    divided = groups.where("blocks > 1")
    if divided.isEmpty():
        return links
    parts = connected_components(links).select(F.col("node").alias("id"), "component")
    divided = stable(divided.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id")))
    largest = divided.groupBy("part", "component").agg(F.count("*").alias("n")).groupBy("part").agg(F.max_by("component", "n").alias("largest"))
    divided = divided.join(largest, "part").withColumn("outside", F.col("component") != F.col("largest"))
    outer = F.ceil(F.sum(F.when(F.col("outside"), F.col("n_shingles"))) / block).cast("int")
    divided = divided.join(divided.groupBy("part").agg(outer.alias("outer")).where("outer > 0"), "part")
    inner_places = f"transform({every('outer')}, j -> struct({block_of('blocks')} as i, j))"
    outer_places = f"transform({every('blocks')}, i -> struct(i, {block_of('outer')} as j))"
    places = F.expr(f"array_distinct(if(outside, concat({inner_places}, {outer_places}), {inner_places}))")
    return links.union(compared(divided.select("part", "id", places.alias("places"))))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                    block: int = BLOCK_SHINGLES) -> DataFrame:
    """``id, n_shingles, component_id, kept``: texts chained by similar shingle sets share a component.

    Sets are similar if 100 times their intersection is at least ``percent`` times their union. A component
    is named by its least id, and that document is kept. A text of fewer words than ``shingle`` is one
    shingle. Null texts and those without a word have no shingles and are linked with nothing, each is
    its own component. Every input row gives a row, and rows that share an id are one document. A row
    with a null id joins the component of texts equal to its own; if none has an id, it is kept.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    smallest = -(-percent // (100 - percent)) if percent < 100 else 1 << 62  # of two sets that differ in one shingle
    columns = f"id {kind}, n_shingles long, print1 long, print2 long, bits binary, keys array<long>"
    path = scratch_path(spark, "signatures")
    rows.mapInArrow(_marked(shingle, smallest), columns).write.parquet(path)
    marked = spark.read.parquet(path)

    prints = ["print1", "print2"]
    classes = marked.where("n_shingles > 0 and id is not null").groupBy(*prints, "n_shingles").agg(
        F.min_by(F.struct("id", "bits", "keys"), "id").alias("least"))
    classes = stable(classes.select(*prints, "n_shingles", "least.*"))
    candidates = connected_components(near_links(classes, percent))
    groups = candidates.join(classes.select("id", "n_shingles"), candidates["node"] == classes["id"]).select(
        "id", F.col("component").alias("part"), "n_shingles")
    parts = connected_components(confirmed_links(rows, groups, shingle, percent, block))
    named = stable(classes.join(parts, classes["id"] == parts["node"], "left").select(
        *[F.col(p).alias(f"_{p}") for p in prints], F.coalesce("component", "id").alias("component_id")))

    full = marked.where("n_shingles > 0").join(named, (F.col("print1") == F.col("_print1")) & (F.col("print2") == F.col("_print2")), "left")
    empty = marked.where("n_shingles = 0").withColumn("component_id", F.col("id"))
    found = full.select("id", "n_shingles", "component_id").union(empty.select("id", "n_shingles", "component_id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
