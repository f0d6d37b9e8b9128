"""Nested validation against plain fits on the rows themselves."""

from __future__ import annotations

import numpy as np
import pytest

from featurefold.plans import nested

NAMES = ["a", "b", "constant", "gaps", "noise"]


def made_up(n=160, folds=4):
    """Rows made up for the test: two features tell the label, one is constant, one has gaps."""
    rng = np.random.default_rng(5)
    y = rng.integers(0, 2, n).astype(float)
    x = np.column_stack([y * 900 + rng.normal(5000, 800, n), rng.normal(size=n) - y, np.full(n, 7.0), y + rng.normal(size=n), rng.normal(size=n)])
    x[rng.random(n) < 0.3, 3] = np.nan
    return x, y, np.arange(n) % folds


def plain_scores(x, y, train, test):
    mean, deviation = np.nanmean(x[train], axis=0), np.nanstd(x[train], axis=0)
    scale = lambda v: np.nan_to_num((v - mean) / np.where(deviation > 0, deviation, np.inf))
    inputs = scale(x[train])
    w = np.linalg.solve(inputs.T @ inputs + np.eye(x.shape[1]), inputs.T @ (y[train] - y[train].mean()))
    return scale(x[test]) @ w + y[train].mean(), w


def f1(scores, y, threshold):
    hit = scores >= threshold
    return 2 * (hit & (y == 1)).sum() / (hit.sum() + y.sum())


def table(spark, x, y, fold):
    rows = [(int(f), float(label), [None if np.isnan(v) else float(v) for v in row]) for row, label, f in zip(x, y, fold)]
    return spark.createDataFrame(rows, "fold int, label double, features array<double>")


def test_against_plain_fits(spark):
    x, y, fold = made_up()
    found = {r.fold: r for r in nested.validate_nested(table(spark, x, y, fold), NAMES, 3).collect()}
    assert set(found) == {0, 1, 2, 3}
    for judged, r in found.items():
        others = fold != judged
        chosen = np.argsort(-np.abs(plain_scores(x, y, others, others)[1]), kind="stable")[:3]
        assert r.features == [NAMES[c] for c in chosen]
        inner = np.full(len(y), np.nan)
        for f in set(fold) - {judged}:
            inner[fold == f] = plain_scores(x[:, chosen], y, others & (fold != f), fold == f)[0]
        best, threshold = max((f1(inner[others], y[others], t), t) for t in inner[others])
        assert r.threshold == pytest.approx(threshold)
        own = plain_scores(x[:, chosen], y, others, ~others)[0]
        assert r.f1 == pytest.approx(f1(own, y[~others], threshold), abs=0.03)  # a score at the threshold may round either way
        assert r.tuned_f1 == pytest.approx(max(f1(own, y[~others], t) for t in own)) and r.f1 <= r.tuned_f1


def test_a_folds_labels_stay_out_of_its_features_and_threshold(spark):
    x, y, fold = made_up()
    before, after = ({r.fold: r for r in nested.validate_nested(table(spark, x, labels, fold), NAMES, 3).collect()}
                     for labels in (y, np.where(fold == 2, 1 - y, y)))
    assert before[2].features == after[2].features and before[2].threshold == pytest.approx(after[2].threshold)
    assert before[2].f1 != after[2].f1


def test_two_folds_are_too_few(spark):
    x, y, fold = made_up(20, 2)
    with pytest.raises(ValueError):
        nested.validate_nested(table(spark, x, y, fold), NAMES)
