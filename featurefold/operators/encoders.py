"""Categorical encoders: first-appearance codes, frequencies, one-hot indicators, target means.

Missing is a category of its own for the ordinal, count and one-hot encoders, so they join with
null-safe equality. Several columns are encoded from one unpivoted table, so the fit is a single
aggregation (one shuffle) whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefold.operators.groups import unique_names
from featurefold.operators.positions import positions
from featurefold.session import stable


def _long(df: DataFrame, cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (row, column): the column's name and its value as text."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in cols
    ])
    return df.select(*extra, F.inline(entries))


def _attach(rows: DataFrame, lookup: DataFrame, cols: Sequence[str], prefix: str, default) -> DataFrame:
    """Join each column's codes (``name``, ``value``, ``code``) to the rows, null-safe on value."""
    out = rows
    lookup = stable(lookup)  # fitted once, not once for each column
    for c in cols:
        lk = lookup.where(F.col("name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{prefix}{c}"))
        out = out.join(lk, out[c].cast("string").eqNullSafe(lk[f"_v_{c}"]), "left").drop(f"_v_{c}")
        if default is not None:
            out = out.withColumn(f"{prefix}{c}", F.coalesce(F.col(f"{prefix}{c}"), F.lit(default)))
    return out


def fit_count_encoder(fit_on: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(name, value, code)``: how many rows hold each value of each column (null included)."""
    return _long(fit_on, cols).groupBy("name", "value").agg(F.count(F.lit(1)).alias("code"))


def count_encode(rows: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """``CE_{col}``: frequency of the row's value in the fitted rows; unseen values get 0."""
    lookup = fit_count_encoder(fit_on if fit_on is not None else rows, cols)
    return _attach(rows, lookup, cols, "CE_", 0)


def fit_ordinal_encoder(fit_on: DataFrame, cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``(name, value, code)``: codes 1..K by first appearance in ``order`` (a total order)."""
    first = F.min(F.struct(*[F.col(o) for o in order])).alias("first")
    values = _long(fit_on, cols, order).groupBy("name", "value").agg(first)
    ranked = positions(values, ["name"], [F.col("first")], "pos")
    return ranked.select("name", "value", (F.col("pos") + 1).cast("int").alias("code"))


def ordinal_encode(rows: DataFrame, cols: Sequence[str], fit_on: DataFrame, order: Sequence[str]) -> DataFrame:
    """``OE_{col}``: first-appearance code of the row's value; values never fitted get -1."""
    return _attach(rows, fit_ordinal_encoder(fit_on, cols, order), cols, "OE_", -1)


def one_hot_values(fit_on: DataFrame, col: str, null_text: str = "nan") -> list[str]:
    """The distinct values of ``col`` (null read as ``null_text``), sorted.

    The category list is model state: it is bounded by the column's domain, not by the rows.
    """
    vals = fit_on.select(F.coalesce(F.col(col).cast("string"), F.lit(null_text)).alias("v")).distinct()
    return sorted(r.v for r in vals.collect())


def one_hot_wide(rows: DataFrame, col: str, values: Sequence[str], null_text: str = "nan", prefix: str | None = None) -> DataFrame:
    """``OHE_{col}_{value}`` indicators (0 or 1) for each fitted value; unseen values give zeros."""
    prefix = prefix if prefix is not None else f"OHE_{col}_"
    v = F.coalesce(F.col(col).cast("string"), F.lit(null_text))
    # values differing only in case (``NO`` and ``no``) get distinct names
    names = unique_names([f"{prefix}{x}" for x in values])
    return rows.withColumns({n: (v == F.lit(x)).cast("int") for n, x in zip(names, values)})


def one_hot_long(rows: DataFrame, keys: Sequence[str], col: str, values: Sequence[str], null_text: str = "nan") -> DataFrame:
    """The indicators in long form: one row per (row, fitted value)."""
    v = F.coalesce(F.col(col).cast("string"), F.lit(null_text))
    entries = F.array(*[
        F.struct(F.lit(x).alias("value"), (v == F.lit(x)).cast("int").alias("indicator")) for x in values
    ])
    return rows.select(*keys, F.inline(entries))


def target_encode(
    rows: DataFrame,
    col: str,
    labelled: DataFrame,
    label: str = "state",
    fold: str = "fold",
    folds: Sequence[int] = (0, 1, 2, 3, 4),
    out: str | None = None,
) -> DataFrame:
    """Out-of-fold target mean of ``col``.

    ``labelled`` holds ``id``, ``col``, ``label`` and ``fold`` for the training rows. The encoder of
    fold f for value v is the mean label of labelled rows of v outside fold f (null if none),
    computed as (S - S_f) / (N - N_f) from one aggregation by (value, fold). A labelled row gets
    the encoder of its own fold, so its own label never enters its encoding; every other row
    gets the mean of the value's non-null encoders over all folds. Null values get null.
    """
    out = out or f"target_encoded_{col}"
    lab = labelled.where(F.col(col).isNotNull() & F.col(label).isNotNull() & F.col(fold).isNotNull())
    per_fold = lab.groupBy(col, fold).agg(F.sum(label).alias("_fold_sum"), F.count(F.lit(1)).alias("_fold_n"))
    w_tot = per_fold.groupBy(col).agg(F.sum("_fold_sum").alias("_all_sum"), F.sum("_fold_n").alias("_all_n"))
    grid = w_tot.select(col, "_all_sum", "_all_n", F.explode(F.array(*[F.lit(f) for f in folds])).alias(fold))
    enc = (
        grid.join(per_fold, [col, fold], "left")
        .select(col, fold, F.try_divide(
            (F.col("_all_sum") - F.coalesce("_fold_sum", F.lit(0))).cast("double"),
            (F.col("_all_n") - F.coalesce("_fold_n", F.lit(0))).cast("double")).alias("_enc"))
    )
    mean_enc = enc.groupBy(col).agg(F.avg("_enc").alias("_mean_enc"))
    own = lab.select("id", fold)
    joined = (
        rows.join(own, "id", "left")
        .join(enc, [col, fold], "left")
        .join(mean_enc, col, "left")
    )
    return joined.select(
        *rows.columns,
        F.when(F.col(fold).isNotNull(), F.col("_enc")).otherwise(F.col("_mean_enc")).alias(out),
    )
