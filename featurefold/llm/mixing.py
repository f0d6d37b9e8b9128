"""Mixing sources towards target weights, with a limit on how often a text is repeated.

Weights are the sources' token shares raised to an exponent: 1 keeps the corpus as it is, 0 gives every
source the same weight. The exponent is bisected to the flattest mixture that respects the limit. The
weights are then realised by whole passes over each source and one partial pass, which takes blocks of
the source in a random order until its token budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from featurefold.llm.columns import unused_name
from featurefold.session import stable

BLOCKS = 1024  # that a source is dealt into; a partial pass misses its budget by one of them at most


def weights(tokens: list[float], exponent: float) -> list[float]:
    """Normalised powers of the token counts. Sources without tokens weigh nothing."""
    top = max(tokens)
    raised = [(t / top) ** exponent if t else 0.0 for t in tokens]
    return [r / sum(raised) for r in raised]


def passes(tokens: list[float], exponent: float, budget: float | None) -> list[float]:
    """How often each source is read. Without a budget, the least repeated source is read once."""
    ratio = [w / t if t else 0.0 for w, t in zip(weights(tokens, exponent), tokens)]
    scale = budget if budget is not None else 1 / min(r for r in ratio if r)
    return [r * scale if r else 1.0 for r in ratio]


def entropy(shares: list[float]) -> float:
    return -sum(s * math.log(s) for s in shares if s)


def fit_exponent(
    tokens: list[float], budget: float | None = None, max_passes: float | None = None, min_entropy: float | None = None
) -> float:
    """The exponent between 0 and 1 that meets the target, by bisection.

    With ``max_passes``, the flattest mixture that reads no source more often; with ``min_entropy`` (in
    nats), the one closest to the corpus whose weights have that entropy. A target that no exponent
    meets gives the end of the range that comes closest.
    """
    def too_flat(exponent: float) -> bool:
        if max_passes is not None:
            return max(passes(tokens, exponent, budget)) > max_passes
        return min_entropy is not None and entropy(weights(tokens, exponent)) > min_entropy

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mix_sources(
    docs: DataFrame, tokens: Column, budget: float | None = None, max_passes: float | None = 2.0,
    min_entropy: float | None = None, seed: int = 0, id_col: str = "doc_id", source_col: str = "source",
    pass_col: str | None = None,
) -> DataFrame:
    """The rows as often as the mixture reads them, with all their columns.

    ``tokens`` measures a row. ``budget`` is the size of the mixture in tokens; without one, every row is
    read at least once. ``pass_col`` names a column for the number of the pass, from 1. Rows with a null
    source form a source of their own; a source without tokens is read once. Each source's totals, one
    row, reach the driver.
    """
    name = unused_name(docs)
    # rows fall into blocks at random, and the order of block numbers is the order of the partial pass
    block = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(BLOCKS))
    sized = docs.select(F.col(source_col).alias("source"), block.alias("block"), F.coalesce(tokens, F.lit(0)).alias("tokens"))
    blocks = stable(sized.groupBy("source", "block").agg(F.sum("tokens").cast("double").alias("tokens")))
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").collect()
    if not totals or not any(r["tokens"] for r in totals):
        return docs if pass_col is None else docs.withColumn(pass_col, F.lit(1))
    counts = [r["tokens"] for r in totals]
    read = passes(counts, fit_exponent(counts, budget, max_passes, min_entropy), budget)
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], int(p + 1e-9), max(0.0, p - int(p + 1e-9)) * r["tokens"]) for r, p in zip(totals, read)],
        StructType([StructField("mixed", docs.schema[source_col].dataType), StructField("whole", IntegerType()), StructField("rest", DoubleType())]),
    )
    so_far = F.sum("tokens").over(Window.partitionBy("source").orderBy("block")) - F.col("tokens") / 2
    in_rest = blocks.withColumn("middle", so_far).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("mixed")))
    cut = in_rest.where("middle < rest").groupBy("mixed").agg(F.max("block").alias("cut"))
    cut = cut.select(F.col("mixed").alias("source"), "cut")
    plan = plan.join(cut, F.col("mixed").eqNullSafe(F.col("source")), "left").select(
        F.struct("mixed", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")).alias(name))
    times = F.col(name)["whole"] + F.when(block <= F.col(name)["cut"], 1).otherwise(0)
    # one row for each source
    both = docs.join(F.broadcast(plan), F.col(source_col).eqNullSafe(F.col(name)["mixed"])).withColumn(name, times).where(F.col(name) > 0)
    repeated = both.withColumn(name, F.explode(F.sequence(F.lit(1), F.col(name))))
    return repeated.drop(name) if pass_col is None else repeated.withColumnRenamed(name, pass_col)
