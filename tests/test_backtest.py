"""Backtests in time order and stacked scores, against direct computations in numpy."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from featurefold.plans import backtest
from featurefold.plans.models import RIDGE_FEATURES, ridge_rows
from featurefold.sources import campaigns as S


def highest_f1(scores, labels):
    return max(2 * labels[scores >= t].sum() / ((scores >= t).sum() + labels.sum()) for t in scores)


def test_backtest_matches_ridge_in_numpy(spark, sf):
    train = S.train_campaigns(spark, sf, ["launched_at", "goal", "duration", "state"]).withColumn("split", F.lit("train"))
    data = ridge_rows(train).join(train.select("id", "launched_at"), "id").orderBy("launched_at", "id").toPandas()
    n, size, pooled = len(data), len(data) // 6, []
    found = {r.fold: r for r in backtest.time_backtest(spark, sf).collect()}
    for fold in range(5):
        start = n - (5 - fold) * size
        a, b = data[:start].dropna(), data[start : start + size].dropna()
        x, y = a[list(RIDGE_FEATURES)].to_numpy(), a["label"].to_numpy()
        centred = x - x.mean(axis=0)
        w = np.linalg.solve(centred.T @ centred + np.eye(2), centred.T @ (y - y.mean()))
        scores = np.round((b[list(RIDGE_FEATURES)].to_numpy() - x.mean(axis=0)) @ w + y.mean(), 12)
        pooled.append((scores, b["label"].to_numpy()))
        assert (found[fold].n_train, found[fold].n_valid) == (len(a), len(b))
        assert math.isclose(found[fold].score, highest_f1(*pooled[-1]), abs_tol=1e-9)
    scores, labels = map(np.concatenate, zip(*pooled))
    assert found[None].n_train is None and found[None].n_valid == len(labels)
    assert math.isclose(found[None].score, highest_f1(scores, labels), abs_tol=1e-9)


def test_user_supplied_metric_and_splitter(spark, tiny):
    halves = lambda rows: rows.select("id", F.lit(0).alias("fold"), F.when(F.col("id") % 2 == 0, "train").otherwise("valid").alias("role"))
    error = lambda scored, group: scored.groupBy(*group).agg(F.avg((F.col("score") - F.col("label")) ** 2).alias("value"))
    one, pooled = sorted(backtest.time_backtest(spark, tiny, splitter=halves, metric=error).collect(), key=lambda r: r.fold is None)
    assert one.fold == 0 and one.n_valid == pooled.n_valid and 0 < one.score == pooled.score < 1


def test_stacked_scores_minimise_the_penalised_loss(spark, sf):
    oof = S.read_oof_scores(spark, sf).toPandas().pivot(index="id", columns="seed", values="score").dropna()
    labels = S.labelled_train(spark, sf).toPandas().set_index("id")["state"]
    oof = oof.join(labels, how="inner")
    x, y = np.column_stack([oof.drop(columns="state"), np.ones(len(oof))]), oof["state"].to_numpy()
    w, penalty = np.zeros(x.shape[1]), np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    test = S.read_test_scores(spark, sf).toPandas().pivot_table(index="id", columns="seed", values="score").dropna()
    expected = dict(zip(test.index, 1 / (1 + np.exp(-(test.to_numpy() @ w[:-1] + w[-1])))))
    found = {r.id: r.score for r in backtest.stacked_scores(spark, sf).collect()}
    assert expected and all(math.isclose(found[i], s, abs_tol=1e-5) for i, s in expected.items())
