"""Exact deduplication that moves only rows whose text may occur twice.

Two passes over short digests decide which rows have to meet:

1. every text hash sets two positions of a Bloom filter, and a position counts as *shared* once two
   rows have hit it;
2. a row both of whose positions are shared is possibly repeated and is grouped by its digest; any
   other row is certainly alone and passes straight through.

The filter grows with the table up to ``MOST_BITS``, which bounds its broadcast size. A corpus beyond that
fills it up, and more single rows take the grouped path; the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefold.session import scratch_path

WORD_BITS = 64
BITS_PER_ROW = 16
LEAST_BITS, MOST_BITS = 1 << 24, 1 << 28  # at most 4 million words of 64 bits are broadcast


def filter_size(rows: int) -> int:
    """The number of filter bits for a table: a power of two, about ``BITS_PER_ROW`` for each row."""
    return min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_ROW * rows - 1).bit_length()))


def _positions(filter_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64("sha", F.lit(seed)), F.lit(filter_bits)) for seed in (1, 2)]


def shared_positions(digests: DataFrame, filter_bits: int) -> DataFrame:
    """Filter positions hit by two or more rows, packed as ``(slot, bits)`` words of 64 positions.

    At most ``filter_bits / 64`` rows, of 16 bytes each.
    """
    hits = digests.select(F.explode(F.array_distinct(F.array(*_positions(filter_bits)))).alias("position"))
    shared = hits.groupBy("position").count().where("count > 1")
    bit = F.expr(f"shiftleft(1L, cast(position % {WORD_BITS} as int))")
    return shared.groupBy(F.expr(f"position div {WORD_BITS}").alias("slot")).agg(F.bit_or(bit).alias("bits"))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int | None = None
) -> DataFrame:
    """One row per input row: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their UTF-8 bytes are; a null text counts as empty. Of equal texts the row
    with the largest id stays. Rows repeated with the same id all count in ``group_size``, and all
    of them stay if their id does. A null id never stays unless every id of its group is null. An
    empty table gives an empty result. Without ``filter_bits``, the filter is sized by the number of rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    path = scratch_path(spark, "digests")
    docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("sha")).write.parquet(path)
    digests = spark.read.parquet(path)
    filter_bits = filter_bits or filter_size(digests.count())

    # bounded by filter_bits / 64 rows
    filter_words = F.broadcast(shared_positions(digests, filter_bits))
    tested = digests.withColumns({f"p{i}": p for i, p in enumerate(_positions(filter_bits))})
    for i in range(2):
        words = filter_words.select(F.col("slot").alias(f"slot{i}"), F.col("bits").alias(f"bits{i}"))
        tested = tested.join(words, F.expr(f"p{i} div {WORD_BITS}") == F.col(f"slot{i}"), "left")
    hit = [F.expr(f"coalesce(shiftright(bits{i}, cast(p{i} % {WORD_BITS} as int)) & 1L, 0L) = 1L") for i in range(2)]
    tested = tested.select("id", "sha", (hit[0] & hit[1]).alias("maybe"))

    alone = tested.where(~F.col("maybe")).select(
        "id", "sha", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    repeated = tested.where("maybe").select("id", "sha")
    groups = repeated.groupBy("sha").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    together = repeated.join(groups, "sha").select("id", "sha", "keep_id", "group_size")
    return alone.unionByName(together).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
