"""Campaign jobs that assign cross-validation folds and select a fold's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.operators import folds as K
from featurefold.sources import campaigns as S

KFOLD_K, KFOLD_SEED = 5, 2020
STRATIFIED_K, STRATIFIED_SEEDS = 10, list(range(2020, 2027))
GROUP_K, GROUP_SEED = 4, 42
TIME_K = 5


def _hash_sql(seed: str, key: str) -> str:
    return f"('0x' || substr(md5(CAST({seed} AS VARCHAR) || ':' || CAST({key} AS VARCHAR)), 1, 15))::BIGINT"


def kfold(spark: SparkSession, folder: str) -> DataFrame:
    train = S.train_campaigns(spark, folder, [])
    return K.kfold(train, KFOLD_K, KFOLD_SEED).select("id", "fold")


KFOLD_SQL = f"""
WITH t AS (SELECT DISTINCT id FROM campaign_train)
SELECT id, ((row_number() OVER (ORDER BY {_hash_sql('2020', 'id')}, id) - 1) % 5)::INTEGER AS fold FROM t
"""


def stratified_kfold(spark: SparkSession, folder: str) -> DataFrame:
    labelled = S.labelled_train(spark, folder)
    return K.stratified_kfold(labelled, STRATIFIED_K, STRATIFIED_SEEDS).select("id", "seed", "fold")


STRATIFIED_KFOLD_SQL = f"""
WITH t AS (SELECT DISTINCT id, state FROM campaign_train WHERE state IS NOT NULL),
s AS (SELECT t.*, seed FROM t, range(2020, 2027) r(seed))
SELECT id, seed::INTEGER AS seed,
  ((row_number() OVER (PARTITION BY seed, state ORDER BY {_hash_sql('seed', 'id')}, id) - 1) % 10)::INTEGER AS fold
FROM s
"""


def group_kfold(spark: SparkSession, folder: str) -> DataFrame:
    train = S.train_campaigns(spark, folder, ["creator_id"])
    return K.group_kfold(train, GROUP_K, GROUP_SEED, "creator_id").select("id", "creator_id", "fold")


GROUP_KFOLD_SQL = f"""
WITH t AS (SELECT DISTINCT id, creator_id FROM campaign_train),
g AS (SELECT creator_id, ((row_number() OVER (ORDER BY {_hash_sql('42', 'creator_id')}, creator_id) - 1) % 4)::INTEGER AS fold
      FROM (SELECT DISTINCT creator_id FROM t))
SELECT t.id, t.creator_id, g.fold FROM t JOIN g USING (creator_id)
"""


def time_folds_expanding(spark: SparkSession, folder: str) -> DataFrame:
    train = S.train_campaigns(spark, folder, ["launched_at"])
    return K.time_folds(train, TIME_K, ["launched_at", "id"], sliding=False)


def time_folds_sliding(spark: SparkSession, folder: str) -> DataFrame:
    train = S.train_campaigns(spark, folder, ["launched_at"])
    return K.time_folds(train, TIME_K, ["launched_at", "id"], sliding=True)


def _time_sql(sliding: bool) -> str:
    lower = "AND p >= s - (n - 5 * t)" if sliding else ""
    return f"""
WITH t0 AS (SELECT DISTINCT id, launched_at FROM campaign_train),
pp AS (SELECT id, row_number() OVER (ORDER BY launched_at, id) - 1 AS p, count(*) OVER () AS n FROM t0),
f AS (SELECT pp.*, fold, n // 6 AS t, n - (5 - fold) * (n // 6) AS s FROM pp, range(0, 5) r(fold))
SELECT id, fold::INTEGER AS fold,
  CASE WHEN p >= s AND p < s + t THEN 'valid' WHEN p < s {lower} THEN 'train' END AS role
FROM f
WHERE (p >= s AND p < s + t) OR (p < s {lower})
"""


TIME_FOLDS_EXPANDING_SQL = _time_sql(False)
TIME_FOLDS_SLIDING_SQL = _time_sql(True)

FOLD_ROWS_SEED, FOLD_ROWS_FOLD = 2021, 2


def fold_rows(spark: SparkSession, folder: str, seed: int = FOLD_ROWS_SEED, fold: int = FOLD_ROWS_FOLD) -> DataFrame:
    """Training and validation rows of one fold of a stored assignment."""
    assigned = S.read_oof_scores(spark, folder).where(F.col("seed") == seed).select("id", "fold")
    role = F.when(F.col("fold") == fold, F.lit("valid")).otherwise(F.lit("train"))
    return assigned.select("id", role.alias("role"))


FOLD_ROWS_SQL = """
SELECT DISTINCT id, CASE WHEN fold = 2 THEN 'valid' ELSE 'train' END AS role
FROM oof_scores WHERE seed = 2021
"""
