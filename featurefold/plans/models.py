"""Campaign model jobs: classifiers, regressors, scaling, cross-validation, saved models, importances."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.functions import columns as C
from featurefold.functions import text as T
from featurefold.operators import boosting as B
from featurefold.operators import crossval as X
from featurefold.operators import encoders as E
from featurefold.operators import folds as K
from featurefold.operators import models as M
from featurefold.session import scratch_path, spread, stored
from featurefold.sources import campaigns as S

MODEL_FEATURES = ["goal_min", "goal_max", "duration", "CE_country", "CE_category1",
                  "html_content_num_chars", "html__num_imgs"]


def model_table(spark: SparkSession, folder: str, extra_text_stats: bool = False, bins: bool = False) -> DataFrame:
    """Distinct campaigns of both splits with the model features, ``label`` = state.

    Count encodings are fitted over both splits together. Features are doubles, nulls kept. Pages are measured where they
    are read, so that only their statistics are shuffled.
    """
    stats = {**T.text_stat_columns(F.col(PAGE), f"{PAGE}_"), **T.html_stat_columns(F.col(PAGE))}
    feats = feature_names(extra_text_stats, bins)
    measured = [stats[name].alias(name) for name in feats if name in stats]
    rows = S.campaigns(spark, folder, ["goal", "duration", "country", "category1", "state", *measured])
    rows = C.with_range_features(rows)
    enc_cols = ["country", "category1"]
    if bins:
        rows = C.with_bins(rows)
        enc_cols += ["bins_duration", "bins_goal"]
    rows = E.count_encode(rows, enc_cols)
    return M.as_doubles(rows.select("id", "split", F.col("state").cast("double").alias("label"), *feats), feats)


PAGE = "html_content"
MODEL_SEED = 2021


def feature_names(extra_text_stats: bool = False, bins: bool = False) -> list[str]:
    names = list(MODEL_FEATURES)
    if extra_text_stats or bins:
        names.insert(2, "goal_mean")
    if bins:
        names += ["CE_bins_duration", "CE_bins_goal"]
    if extra_text_stats:
        names.remove("html_content_num_chars")
        names += [f"{PAGE}_{s}" for s in T.TEXT_STAT_NAMES]
    return names


def _split(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    train = table.where((F.col("split") == "train") & F.col("label").isNotNull())
    test = table.where(F.col("split") == "test")
    return train, test


def _with_holdout(train: DataFrame, seed: int = 2021) -> DataFrame:
    return train.withColumn("is_valid", M.holdout_flag("id", seed))


# ---------------------------------------------------------------- single models


def boosting_rows(table: DataFrame, cols: Sequence[str] = tuple(MODEL_FEATURES)) -> DataFrame:
    """``id, label, folds, features``; campaigns whose id is divisible by 5 are in fold 0, the held-out one."""
    fold = F.array((F.pmod("id", F.lit(5)) > 0).cast("int"))
    return table.select("id", "label", fold.alias("folds"), B.feature_array(cols).alias("features"))


def boosted_trees(rows: DataFrame, squared: bool = False) -> B.Booster:
    """Trees of the campaigns outside the held-out fold, up to the lowest loss there within 100 rounds."""
    return B.fit_boosters(rows, len(MODEL_FEATURES), [(0, 0)], [MODEL_SEED], B.Settings(squared=squared))[0]


def _boosted_scores(spark: SparkSession, folder: str, squared: bool) -> DataFrame:
    train, test = _split(model_table(spark, folder))
    model = boosted_trees(boosting_rows(train), squared)
    return B.with_scores(spread(boosting_rows(test), "id"), [model]).select("id", F.col("scores")[0].alias("prediction" if squared else "score"))


def gbt_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Success probability per test id, by boosted trees that stop after 100 rounds without gain."""
    return _boosted_scores(spark, folder, squared=False)


def gbt_regress(spark: SparkSession, folder: str) -> DataFrame:
    """The label as a number, predicted per test id by boosted trees with squared loss."""
    return _boosted_scores(spark, folder, squared=True)


def tree_table(spark: SparkSession, model: B.Booster, cols: Sequence[str]) -> DataFrame:
    """One row per node. Tree 0 is a single leaf, where every prediction starts."""
    rows = [(0, 0, None, None, None, None, None, None, int(model.trees[0].sums[0][2]) if model.trees else None, model.start)]
    for number, tree in enumerate(model.trees, 1):
        for node, (_, _, n) in enumerate(tree.sums):
            if node in tree.children:
                split = tree.splits[node]
                rows.append((number, node, *tree.children[node], cols[split.column], float(model.thresholds[split.column][split.bin]),
                             split.missing_left, split.gain, int(n), None))
            else:
                rows.append((number, node, None, None, None, None, None, None, int(n), float(tree.values[node])))
    return spark.createDataFrame(rows, "tree int, node int, left int, right int, feature string, threshold double, "
                                       "missing_left boolean, gain double, rows bigint, value double")


def leafwise_trees(spark: SparkSession, folder: str) -> DataFrame:
    """The trees behind :func:`gbt_classify`, to read why a campaign is scored as it is."""
    train, _ = _split(model_table(spark, folder))
    return tree_table(spark, boosted_trees(boosting_rows(train)), MODEL_FEATURES)


LOGISTIC_FEATURES = {"goal_min_k": ("goal_min", 1000.0), "goal_max_k": ("goal_max", 1000.0), "duration_m": ("duration", 30.0)}


def _scaled_inputs(table: DataFrame) -> DataFrame:
    return table.withColumns({n: F.col(c) / F.lit(d) for n, (c, d) in LOGISTIC_FEATURES.items()})


def logistic_classify(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic regression (C = 1) on goal bounds in thousands and duration in months."""
    table = _scaled_inputs(model_table(spark, folder))
    cols = list(LOGISTIC_FEATURES)
    train, test = _split(table)
    train = train.dropna(subset=cols).cache()
    model = M.feature_pipeline(cols, M.logistic(train.count()), impute=False).fit(train)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    scored = M.score_with(model, test.where(complete))
    return test.select("id").join(scored, "id", "left")


RIDGE_FEATURES = {"goal_mean_k": ("goal_mean", 1000.0), "duration_d": ("duration", 1.0)}


def ridge_rows(rows: DataFrame) -> DataFrame:
    """``(id, split, label)`` and the features of the ridge regression, from campaigns with their goal."""
    return C.with_range_features(rows).select(
        "id", "split", F.col("state").cast("double").alias("label"),
        *[(F.col(c).cast("double") / F.lit(d)).alias(n) for n, (c, d) in RIDGE_FEATURES.items()])


def fit_ridge(train: DataFrame) -> PipelineModel:
    """The ridge regression (alpha = 1) of complete, labelled rows."""
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("label").alias("sd")).first()
    return M.feature_pipeline(list(RIDGE_FEATURES), M.ridge(stats["n"], stats["sd"]), impute=False).fit(train)


def ridge_regress(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge regression (alpha = 1) of the label on goal midpoint in thousands and duration."""
    cols = list(RIDGE_FEATURES)
    train, test = _split(ridge_rows(S.campaigns(spark, folder, ["goal", "duration", "state"])))
    model = fit_ridge(train.dropna(subset=cols).cache())
    complete = F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull()
    scored = M.score_with(model, test.where(complete), kind="prediction")
    return test.select("id").join(scored, "id", "left").withColumnRenamed("score", "prediction")


RIDGE_REGRESS_SQL = """
WITH tr AS (SELECT DISTINCT * FROM campaign_train),
te AS (SELECT DISTINCT * FROM campaign_test),
p AS (
  SELECT state::DOUBLE AS y,
    CASE WHEN trim(goal) = '100000+' THEN 100.0
         WHEN regexp_full_match(trim(goal), '[0-9]+-[0-9]+')
         THEN (TRY_CAST(split_part(trim(goal), '-', 1) AS BIGINT)::DOUBLE + TRY_CAST(split_part(trim(goal), '-', 2) AS BIGINT)::DOUBLE) / 2000 END AS x1,
    duration::DOUBLE AS x2
  FROM tr WHERE state IS NOT NULL
),
d AS (SELECT * FROM p WHERE x1 IS NOT NULL AND x2 IS NOT NULL),
m AS (SELECT avg(y) my, avg(x1) m1, avg(x2) m2 FROM d),
s AS (SELECT sum((x1-m1)*(x1-m1)) + 1 AS a11, sum((x1-m1)*(x2-m2)) AS a12, sum((x2-m2)*(x2-m2)) + 1 AS a22,
             sum((x1-m1)*(y-my)) AS b1, sum((x2-m2)*(y-my)) AS b2 FROM d, m),
w AS (SELECT (a22*b1 - a12*b2) / (a11*a22 - a12*a12) AS w1, (a11*b2 - a12*b1) / (a11*a22 - a12*a12) AS w2 FROM s),
b AS (SELECT my - w1*m1 - w2*m2 AS b0, w1, w2 FROM m, w),
t AS (
  SELECT id,
    CASE WHEN trim(goal) = '100000+' THEN 100.0
         WHEN regexp_full_match(trim(goal), '[0-9]+-[0-9]+')
         THEN (TRY_CAST(split_part(trim(goal), '-', 1) AS BIGINT)::DOUBLE + TRY_CAST(split_part(trim(goal), '-', 2) AS BIGINT)::DOUBLE) / 2000 END AS x1,
    duration::DOUBLE AS x2
  FROM te
)
SELECT id, b0 + w1 * x1 + w2 * x2 AS prediction FROM t, b
"""


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Training-row mean and population deviation applied to both splits."""
    cols = ["goal_min", "goal_max", "duration"]
    rows = C.with_range_features(S.campaigns(spark, folder, ["goal", "duration"]))
    stats = M.fit_scaler(rows.where(F.col("split") == "train"), cols)
    return M.apply_scaler(rows, stats).select("id", "split", *[f"{c}_scaled" for c in cols])


STANDARD_SCALE_SQL = """
WITH c AS (
  SELECT DISTINCT id, 'train' AS split, goal, duration FROM campaign_train
  UNION ALL SELECT DISTINCT id, 'test', goal, duration FROM campaign_test
),
r AS (
  SELECT id, split, duration::DOUBLE AS duration,
    CASE WHEN trim(goal) = '100000+' THEN 100000.0
         WHEN regexp_full_match(trim(goal), '[0-9]+-[0-9]+') AND TRY_CAST(split_part(trim(goal), '-', 2) AS BIGINT) IS NOT NULL
         THEN TRY_CAST(split_part(trim(goal), '-', 1) AS BIGINT)::DOUBLE END AS goal_min,
    CASE WHEN trim(goal) = '100000+' THEN 100000.0
         WHEN regexp_full_match(trim(goal), '[0-9]+-[0-9]+') AND TRY_CAST(split_part(trim(goal), '-', 1) AS BIGINT) IS NOT NULL
         THEN TRY_CAST(split_part(trim(goal), '-', 2) AS BIGINT)::DOUBLE END AS goal_max
  FROM c
),
s AS (SELECT avg(goal_min) m1, stddev_pop(goal_min) s1, avg(goal_max) m2, stddev_pop(goal_max) s2,
             avg(duration) m3, stddev_pop(duration) s3 FROM r WHERE split = 'train')
SELECT id, split,
  CASE WHEN s1 = 0 THEN CASE WHEN goal_min IS NOT NULL THEN 0.0 END ELSE (goal_min - m1) / s1 END,
  CASE WHEN s2 = 0 THEN CASE WHEN goal_max IS NOT NULL THEN 0.0 END ELSE (goal_max - m2) / s2 END,
  CASE WHEN s3 = 0 THEN CASE WHEN duration IS NOT NULL THEN 0.0 END ELSE (duration - m3) / s3 END
FROM r, s
"""


def mlp_table(spark: SparkSession, folder: str) -> DataFrame:
    """Model features standardised with training statistics, missing values at the training mean."""
    table = model_table(spark, folder)
    stats = M.fit_scaler(table.where(F.col("split") == "train"), MODEL_FEATURES)
    scaled = M.apply_scaler(table, stats)
    names = [f"{c}_scaled" for c in MODEL_FEATURES]
    return scaled.select("id", "split", "label", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names])


def mlp_classify(spark: SparkSession, folder: str) -> DataFrame:
    """A feed-forward network on standardised features, trained on all but a held-out fifth."""
    table = mlp_table(spark, folder)
    names = [f"{c}_scaled" for c in MODEL_FEATURES]
    train, test = _split(table)
    fit_rows = _with_holdout(train).where(~F.col("is_valid"))
    model = M.feature_pipeline(names, M.mlp(len(names)), impute=False).fit(fit_rows)
    return M.score_with(model, test)


# ---------------------------------------------------------------- cross-validation

OOF_SEEDS, OOF_K = [2020, 2021], 5


def stratified_folds(train: DataFrame, seeds, k: int) -> DataFrame:
    lab = train.select("id", F.col("label").alias("state"))
    return K.stratified_kfold(lab, k, seeds).select("id", "seed", "fold")


def out_of_fold(spark: SparkSession, folder: str, out_dir: str | None = None, rounds: int = 100) -> DataFrame:
    """Out-of-fold scores of ``rounds`` boosted trees for 2 seeds by 5 stratified folds; all stored.

    The models are stored as a table with their ``seed`` and ``fold``. The scores are written partitioned by seed and
    fold and read back, so the returned table is the stored one.
    """
    train, _ = _split(model_table(spark, folder))
    out_dir = out_dir or scratch_path(spark, "out_of_fold")
    scores, models = X.out_of_fold_scores(train, MODEL_FEATURES, OOF_SEEDS, OOF_K, B.Settings(rounds=rounds, patience=None, rate=0.05))
    models.write.parquet(os.path.join(out_dir, "models"))
    path = os.path.join(out_dir, "scores")
    scores.write.partitionBy("seed", "fold").parquet(path)
    return spark.read.parquet(path).select("id", F.col("seed").cast("int"), F.col("fold").cast("int"), "score")


def saved_model_scoring(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One logistic model per seed and fold, saved with its imputer and scaler, reloaded to score."""
    cols = ["goal_min", "goal_max", "duration", "CE_country", "CE_category1"]
    table = model_table(spark, folder)
    train, test = _split(table)
    train, test = stored(train.select("id", "label", *cols), "labelled"), stored(test.select("id", *cols), "unlabelled")
    n = train.count()
    base = M.fitting_rows(train.join(stratified_folds(train, OOF_SEEDS, OOF_K), "id"))
    out_dir = out_dir or scratch_path(spark, "saved_models")
    parts = []
    for seed in OOF_SEEDS:
        for f in range(OOF_K):
            fit_rows = base.where((F.col("seed") == seed) & (F.col("fold") != f))
            model = M.feature_pipeline(cols, M.logistic(n), scale=True).fit(fit_rows)
            path = os.path.join(out_dir, f"seed={seed}", f"fold={f}")
            model.write().overwrite().save(path)
            reloaded = M.load_in_new_session(spark, path)
            parts.append(M.score_with(reloaded, test).select(
                "id", F.lit(seed).cast("int").alias("seed"), F.lit(f).cast("int").alias("fold"), "score"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- importances

IMPORTANCE_K, PERMUTATION_K, PERMUTATION_REPEATS = 10, 5, 5
IMPORTANCE_SETTINGS = B.Settings(rounds=100, patience=None, rate=0.05)


def importance_table(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Labelled campaigns with the model features, bins and all page statistics, and the feature names."""
    train, _ = _split(model_table(spark, folder, extra_text_stats=True, bins=True))
    return train, feature_names(True, True)


def tree_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fold gain importance of every feature over 10 folds: the total gain of its splits."""
    found = X.fold_importance(*importance_table(spark, folder), IMPORTANCE_K, MODEL_SEED, IMPORTANCE_SETTINGS)
    return found.select(F.col("feature").alias("column"), "fold", F.col("importance").alias("feature_importance"))


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Drop in each fold's F1 (threshold 0.5) when one feature is shuffled among its rows, over 5 shuffles."""
    found = X.shuffle_importance(*importance_table(spark, folder), PERMUTATION_K, PERMUTATION_REPEATS, MODEL_SEED, IMPORTANCE_SETTINGS)
    return found.withColumnRenamed("feature", "column")


def custom_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validation with a user's own splitter (creator groups), learner and metric (log loss)."""
    cols = ["goal_min", "goal_max", "duration"]
    table = model_table(spark, folder)
    train, _ = _split(table)
    creators = S.train_campaigns(spark, folder, ["creator_id"])
    data = train.join(creators, "id")
    folds = K.group_kfold(data.select("id", "creator_id"), 4, 42, "creator_id").select(
        "id", F.lit(42).alias("seed"), "fold")
    n = data.count()
    scores = M.cross_validate(data, cols, lambda s, f: M.logistic(n), folds, [42], 4, scale=True)
    p = F.least(F.greatest(F.col("score"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return scores.join(train.select("id", "label"), "id").groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"))
