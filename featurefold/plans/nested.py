"""How good labels are on campaigns that nobody tuned on: features, threshold and model are learned without them.

A ridge regression needs only sums over its rows. One pass over the campaigns adds up each fold's products of features, and
every fit of the nested validation, on any set of folds, follows from these small tables without reading the campaigns again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.operators import boosting as B
from featurefold.operators import evaluation as V
from featurefold.plans.features import L16, PAGE, recipe_rows_of
from featurefold.session import stored
from featurefold.sources import campaigns as S

LEFT_OUT = ("html__num_as", "goal_min", "ratio_goalMin_duration", "prod_goalMin_duration")  # they repeat other features
FEATURES = [c for c in L16 if c not in LEFT_OUT]
SEED = 2020
KEPT = 6


def fold_sums(rows: DataFrame, width: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each fold the products of ``[features, which are known, 1, label]``, and every feature's least and greatest value.

    ``rows`` has ``fold``, ``label`` and ``features``, an array of ``width`` doubles. A task hands back a row for each fold.
    """
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {}
        for batch in batches:
            for fold, some in batch.groupby("fold"):
                x = np.array([np.asarray(f, float) for f in some["features"]]).reshape(len(some), width)
                known = ~np.isnan(x)
                both = np.column_stack([np.where(known, x, 0), known, np.ones(len(x)), some["label"]])
                ends = np.stack([np.where(known, x, np.inf).min(axis=0), np.where(known, x, -np.inf).max(axis=0)])
                sums, before = found.get(fold, (0, ends))
                found[fold] = sums + both.T @ both, _wider(before, ends)
        for fold, (sums, ends) in found.items():
            yield pd.DataFrame([(fold, sums.ravel(), ends.ravel())], columns=["fold", "sums", "ends"])

    parts = rows.select("fold", "label", "features").mapInPandas(summed, "fold int, sums array<double>, ends array<double>")
    cells = parts.select("fold", F.posexplode("sums").alias("at", "x")).groupBy("fold", "at").agg(F.sum("x").alias("x"))
    ends = parts.select("fold", F.posexplode("ends").alias("at", "x")).groupBy("fold", "at").agg(F.min("x").alias("least"), F.max("x").alias("most"))
    size = 2 * width + 2
    out = {}
    for fold, some in cells.toPandas().groupby("fold"):
        out[int(fold)] = [some.sort_values("at")["x"].to_numpy().reshape(size, size)]
    for fold, some in ends.toPandas().groupby("fold"):
        some = some.sort_values("at")
        out[int(fold)].append(np.stack([some["least"].to_numpy()[:width], some["most"].to_numpy()[width:]]))
    return {fold: tuple(found) for fold, found in out.items()}


def _wider(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.stack([np.minimum(one[0], other[0]), np.maximum(one[1], other[1])])


def fit(sums: dict, folds: Sequence[int], columns: Sequence[int]) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """``(start, means, deviations, weights)`` of the ridge regression over some folds, on some columns.

    Features are centred and scaled by their known values; unknown values and constant features count as 0.
    """
    total = sum(sums[f][0] for f in folds)
    width = len(total) // 2 - 1
    ends = np.stack([np.min([sums[f][1][0] for f in folds], axis=0), np.max([sums[f][1][1] for f in folds], axis=0)])[:, columns]
    x, known = np.asarray(columns), np.asarray(columns) + width
    n = np.maximum(total[known, known], 1)
    means = total[x, known] / n
    products = total[np.ix_(x, x)] - means[:, None] * total[np.ix_(known, x)] - total[np.ix_(x, known)] * means + np.outer(means, means) * total[np.ix_(known, known)]
    varies = ends[0] < ends[1]
    deviations = np.where(varies, np.sqrt(np.maximum(np.diag(products), 0) / n), 1.0)
    mean_label = total[-1, -2] / total[-2, -2]
    scaled = np.where(np.outer(varies, varies), products / np.outer(deviations, deviations), 0)
    against = np.where(varies, (total[x, -1] - means * total[known, -1] - mean_label * (total[x, -2] - means * total[known, -2])) / deviations, 0)
    return mean_label, means, deviations, np.linalg.solve(scaled + np.eye(len(x)), against)


def nested_models(sums: dict, names: Sequence[str], kept: int) -> list[tuple]:
    """``(judged, fold, start, terms, features)``: for each judged fold, the model that scores each fold.

    No model has seen the fold it scores, and none but the last of a judged fold's models scores that fold.
    """
    out = []
    for judged in sums:
        others = [f for f in sums if f != judged]
        weights = fit(sums, others, range(len(names)))[3]
        chosen = np.argsort(-np.abs(weights), kind="stable")[:kept]
        for fold in sums:
            start, means, deviations, found = fit(sums, [f for f in others if f != fold], chosen)
            terms = [(int(c), float(m), float(w / d)) for c, m, d, w in zip(chosen, means, deviations, found)]
            out.append((judged, fold, float(start), terms, [names[c] for c in chosen]))
    return out


def validate_nested(rows: DataFrame, names: Sequence[str], kept: int = KEPT) -> DataFrame:
    """``(fold, features, threshold, f1, tuned_f1)`` of ``rows`` with ``fold``, ``label`` and ``features`` in the order of ``names``.

    ``tuned_f1`` is what the best threshold for the fold itself would give: the gap to ``f1`` is what tuning on it feigns.
    At least three folds are needed, otherwise a ValueError is raised.
    """
    sums = fold_sums(rows, len(names))
    if len(sums) < 3:
        raise ValueError(f"nested validation needs at least three folds, not {len(sums)}")
    models = rows.sparkSession.createDataFrame(
        nested_models(sums, names, kept),
        "judged int, fold int, start double, terms array<struct<column int, mean double, slope double>>, chosen array<string>")
    # one small row for each pair of folds
    scored = rows.select("fold", "label", "features").join(F.broadcast(models.drop("chosen")), "fold")
    term = lambda total, t: total + F.coalesce((F.get("features", t["column"]) - t["mean"]) * t["slope"], F.lit(0.0))
    scored = stored(scored.select("judged", "fold", "label", F.aggregate("terms", F.col("start"), term).alias("score")), "nested_scores")

    own = scored.where("fold = judged")
    thresholds = V.best_thresholds(scored.where("fold != judged"), ["judged"]).select("judged", "threshold")
    tuned = V.best_thresholds(own, ["judged"]).select("judged", F.col("f1").alias("tuned_f1"))
    reached = own.join(F.broadcast(thresholds), "judged").groupBy("judged", "threshold").agg(
        F.coalesce(V.f1_at(F.col("label"), (F.col("score") >= F.col("threshold")).cast("int")), F.lit(0.0)).alias("f1"))
    chosen = models.where("fold = judged").select("judged", F.col("chosen").alias("features"))
    return chosen.join(reached, "judged").join(tuned, "judged").select(F.col("judged").alias("fold"), "features", "threshold", "f1", "tuned_f1")


def nested_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Nested validation of labelled campaigns over the folds of their stored scores."""
    read = S.read_train(spark, folder).where("state is not null").select("id", "goal", "duration", "country", "category1", "category2", PAGE, "state")
    rows = recipe_rows_of(read).select("id", F.col("state").cast("double").alias("label"), B.feature_array(FEATURES).alias("features"))
    folds = S.read_oof_scores(spark, folder).where(F.col("seed") == SEED).select("id", F.col("fold").cast("int").alias("fold"))
    return validate_nested(stored(rows.dropDuplicates(["id"]).join(folds, "id"), "nested_rows"), FEATURES)
