"""Ordered running sums without moving a whole group into one task.

Ranks, fold positions, first-appearance codes, time folds and threshold sweeps all need "how much
weight comes before this row in some order", either within a group or over the whole table. A
window ``partitionBy(group).orderBy(...)`` puts every row of a group (or of the whole table) into a
single task, which does not survive a hot key holding a third of the rows.

``running_sum`` computes the same value in two passes:

1. range-partition the rows on ``(group, order)`` so every range holds a similar number of rows
   even when one group dominates, and store the ranges (cutting lineage, so range numbers stay
   fixed if an executor is lost);
2. sum within each (range, group) slice, total each slice, turn the slice totals into per-group
   offsets with a window over at most ``ranges`` rows per group, and add the offsets back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurefold.session import stable

RANGE_COL = "_ff_range"


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    weight: str | Column | Sequence[str | Column],
    out: str | Sequence[str],
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over rows of the same ``group`` strictly before the row.

    ``weight`` and ``out`` may be lists, to carry several sums through one pass. ``order`` must be
    a total order within each group (add a unique column as a tie-breaker); rows equal in the
    whole order are counted in an arbitrary but fixed sequence. Null group values form groups of
    their own. Weights must be non-null.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    order_cols = _cols(order)
    weights = list(weight) if isinstance(weight, (list, tuple)) else [weight]
    outs = list(out) if isinstance(out, (list, tuple)) else [out]
    wcols = {f"_ff_w{i}": (F.col(w) if isinstance(w, str) else w) for i, w in enumerate(weights)}
    ranged = (
        df.withColumns(wcols)
        .repartitionByRange(ranges, *[F.col(g) for g in group], *order_cols)
        .withColumn(RANGE_COL, F.spark_partition_id())
    )
    ranged = stable(ranged)

    inside = Window.partitionBy(RANGE_COL, *group).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumns({f"_ff_local{i}": F.coalesce(F.sum(w).over(inside), F.lit(0)) for i, w in enumerate(wcols)})

    before = Window.partitionBy(*group).orderBy(RANGE_COL).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(RANGE_COL, *group).agg(*[F.sum(w).alias(f"_ff_total{i}") for i, w in enumerate(wcols)])
    offsets = totals.select(
        RANGE_COL, *group,
        *[F.coalesce(F.sum(f"_ff_total{i}").over(before), F.lit(0)).alias(f"_ff_offset{i}") for i in range(len(wcols))],
    )
    o = offsets.alias("_ff_o")
    lo = local.alias("_ff_l")
    cond = [F.col(f"_ff_l.{RANGE_COL}") == F.col(f"_ff_o.{RANGE_COL}")]
    cond += [F.col(f"_ff_l.{g}").eqNullSafe(F.col(f"_ff_o.{g}")) for g in group]
    joined = lo.join(o, cond, "left")
    keep = [F.col(f"_ff_l.{c}") for c in df.columns]
    sums = [
        (F.col(f"_ff_l._ff_local{i}") + F.coalesce(F.col(f"_ff_o._ff_offset{i}"), F.lit(0))).alias(name)
        for i, name in enumerate(outs)
    ]
    return joined.select(*keep, *sums)


def positions(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], out: str = "position") -> DataFrame:
    """Zero-based row position within ``group`` in ``order`` (a total order)."""
    return running_sum(df, group, order, F.lit(1).cast("bigint"), out)


def descending_rank(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Rank of ``value`` within ``group``: 1 + number of rows of the group with a larger value.

    Equal values share the lowest rank, so ranks may skip. A null value or a null group key gives
    a null rank, and null values are never counted as larger. Rows are first reduced to distinct
    (group, value) pairs with their counts, so the running sum sees at most one row per pair.
    """
    group = list(group)
    present = F.col(value).isNotNull()
    for g in group:
        present = present & F.col(g).isNotNull()
    pairs = df.where(present).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_ff_n"))
    ranked = running_sum(pairs, group, [F.col(value).desc()], "_ff_n", "_ff_greater")
    lookup = ranked.select(*group, value, (F.col("_ff_greater") + 1).cast("int").alias(out))
    return df.join(lookup, [*group, value], "left").select(*df.columns, out)
