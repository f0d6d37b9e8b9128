"""Models judged on later campaigns, and models that learn from other models' scores."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.operators import evaluation as V
from featurefold.operators import folds as K
from featurefold.operators import models as M
from featurefold.plans.folds import TIME_K
from featurefold.plans.models import RIDGE_FEATURES, fit_ridge, ridge_rows
from featurefold.session import stable
from featurefold.sources import campaigns as S

#: From ``(id, launched_at)`` to ``(id, fold, role)``, the role being ``train`` or ``valid``.
Splitter = Callable[[DataFrame], DataFrame]
#: From labelled rows to a model that adds ``prediction``.
Learner = Callable[[DataFrame], Model]
#: From ``(fold, score, label)`` and the grouping columns to one ``value`` for each group.
Metric = Callable[[DataFrame, Sequence[str]], DataFrame]


def expanding_folds(rows: DataFrame) -> DataFrame:
    return K.time_folds(rows, TIME_K, ["launched_at", "id"])


def highest_f1(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    return V.best_thresholds(scored, group).select(*group, F.col("f1").alias("value"))


def backtest(rows: DataFrame, folds: DataFrame, learner: Learner, metric: Metric) -> DataFrame:
    """``(fold, n_train, n_valid, score)``: each fold's model on its validation rows, then all of them pooled.

    The pooled row has a null fold. A fold without training rows scores none of its validation rows.
    """
    spark = rows.sparkSession
    base = stable(rows.join(folds, "id"))
    sizes = base.groupBy("fold").agg(*[F.count_if(F.col("role") == r).alias(r) for r in ("train", "valid")]).orderBy("fold").collect()
    scored = spark.createDataFrame([], "fold int, score double, label double")
    for size in sizes:
        if size.train and size.valid:
            of_fold = base.where(F.col("fold") == size.fold)
            model = learner(of_fold.where("role = 'train'"))
            scored = scored.union(model.transform(of_fold.where("role = 'valid'")).select("fold", "prediction", "label"))
    scored = stable(scored)
    pooled = scored.withColumn("fold", F.lit(None).cast("int"))
    values = metric(scored.union(pooled), ["fold"]).withColumnRenamed("fold", "of")
    counts = [(s.fold, s.train, s.valid) for s in sizes] + [(None, None, sum(s.valid for s in sizes))]
    report = spark.createDataFrame(counts, "fold int, n_train long, n_valid long")
    return report.join(values, F.col("fold").eqNullSafe(F.col("of")), "left").select("fold", "n_train", "n_valid", F.col("value").alias("score"))


def time_backtest(spark: SparkSession, folder: str, splitter: Splitter = expanding_folds, learner: Learner = fit_ridge,
                  metric: Metric = highest_f1) -> DataFrame:
    """How a user's learner does on later campaigns, by the user's metric (by default: ridge, highest F1).

    Folds are cut over all campaigns; those without a label or a feature then take no part.
    """
    train = S.train_campaigns(spark, folder, ["launched_at", "goal", "duration", "state"])
    rows = ridge_rows(train.withColumn("split", F.lit("train"))).drop("split").dropna(subset=["label", *RIDGE_FEATURES])
    return backtest(rows, splitter(train.select("id", "launched_at")), learner, metric)


def stacked_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Test scores by a logistic model over the seeds' scores, learned from out-of-fold scores.

    A campaign that lacks the score of a seed has a null score.
    """
    oof = S.read_oof_scores(spark, folder)
    seeds = sorted(r.seed for r in oof.select("seed").distinct().collect())  # one for each stored run
    cols = [f"seed_{s}" for s in seeds]

    def by_seed(scores: DataFrame) -> DataFrame:
        return scores.groupBy("id").agg(*[F.avg(F.when(F.col("seed") == s, F.col("score"))).alias(c) for s, c in zip(seeds, cols)])

    labels = S.labelled_train(spark, folder).select("id", F.col("state").cast("double").alias("label"))
    train = stable(by_seed(oof).dropna().join(labels, "id"))
    model = M.feature_pipeline(cols, M.logistic(train.count()), impute=False).fit(train)
    test = by_seed(S.read_test_scores(spark, folder))
    return test.select("id").join(M.score_with(model, test.dropna()), "id", "left")
