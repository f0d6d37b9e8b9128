"""Campaign jobs that encode categories: first appearance, frequency, one-hot and target mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.operators import encoders as E
from featurefold.plans.sql import DISTINCT_CAMPAIGNS, with_ctes
from featurefold.sources import campaigns as S


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Codes by first appearance in training campaigns ordered by launch time, then id."""
    cols = ["country", "category1"]
    train = S.train_campaigns(spark, folder, ["launched_at", *cols])
    rows = S.campaigns(spark, folder, cols)
    out = E.ordinal_encode(rows, cols, train, ["launched_at", "id"])
    return out.select("id", "split", "OE_country", "OE_category1")


ORDINAL_ENCODE_SQL = with_ctes(DISTINCT_CAMPAIGNS) + """,
tr AS (SELECT *, row_number() OVER (ORDER BY launched_at, id) AS rn FROM camp WHERE split = 'train'),
fc AS (SELECT country, row_number() OVER (ORDER BY min(rn)) AS code FROM tr GROUP BY country),
f1 AS (SELECT category1, row_number() OVER (ORDER BY min(rn)) AS code FROM tr GROUP BY category1)
SELECT c.id, c.split, coalesce(fc.code, -1)::INTEGER AS OE_country, coalesce(f1.code, -1)::INTEGER AS OE_category1
FROM camp c
LEFT JOIN fc ON c.country IS NOT DISTINCT FROM fc.country
LEFT JOIN f1 ON c.category1 IS NOT DISTINCT FROM f1.category1
"""


def count_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each category over both splits together."""
    cols = ["country", "category1", "category2"]
    rows = S.campaigns(spark, folder, cols)
    return E.count_encode(rows, cols).select("id", "split", *[f"CE_{c}" for c in cols])


COUNT_ENCODE_SQL = with_ctes(DISTINCT_CAMPAIGNS) + """
SELECT id, split,
  count(*) OVER (PARTITION BY country) AS CE_country,
  count(*) OVER (PARTITION BY category1) AS CE_category1,
  count(*) OVER (PARTITION BY category2) AS CE_category2
FROM camp
"""


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Country indicators fitted on training campaigns, in long form."""
    train = S.train_campaigns(spark, folder, ["country"])
    values = E.one_hot_values(train, "country")
    rows = S.campaigns(spark, folder, ["country"])
    return E.one_hot_long(rows, ["id", "split"], "country", values)


ONE_HOT_ENCODE_SQL = with_ctes(DISTINCT_CAMPAIGNS) + """,
vals AS (SELECT DISTINCT coalesce(country, 'nan') AS value FROM camp WHERE split = 'train')
SELECT c.id, c.split, v.value, (coalesce(c.country, 'nan') = v.value)::INTEGER AS indicator
FROM camp c, vals v
"""


def target_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold success rate of category1, using the seed-2020 folds of the stored scores."""
    folds = S.read_oof_scores(spark, folder).where(F.col("seed") == 2020).select("id", "fold")
    train = S.train_campaigns(spark, folder, ["category1", "state"])
    labelled = train.join(folds, "id", "inner")
    rows = S.campaigns(spark, folder, ["category1", "state"])
    out = E.target_encode(rows, "category1", labelled, "state", "fold")
    masked = F.when((F.col("split") == "train") & F.col("state").isNull(), F.lit(None).cast("double")).otherwise(
        F.col("target_encoded_category1"))
    return out.select("id", "split", masked.alias("target_encoded_category1"))


TARGET_ENCODE_SQL = with_ctes(DISTINCT_CAMPAIGNS) + """,
folds AS (SELECT DISTINCT id, fold FROM oof_scores WHERE seed = 2020),
lab AS (SELECT c.id, c.category1, c.state, f.fold FROM camp c JOIN folds f USING (id)
        WHERE c.split = 'train' AND c.state IS NOT NULL AND c.category1 IS NOT NULL),
fl AS (SELECT * FROM (VALUES (0), (1), (2), (3), (4)) t(fold)),
vals AS (SELECT DISTINCT category1 FROM lab),
enc AS (
  SELECT v.category1, fl.fold,
    (SELECT avg(l.state) FROM lab l WHERE l.category1 = v.category1 AND l.fold <> fl.fold) AS e
  FROM vals v, fl
),
menc AS (SELECT category1, avg(e) AS m FROM enc GROUP BY category1)
SELECT c.id, c.split,
  CASE WHEN c.category1 IS NULL THEN NULL
       WHEN c.split = 'train' AND c.state IS NULL THEN NULL
       WHEN lf.fold IS NOT NULL THEN enc.e
       ELSE menc.m END AS target_encoded_category1
FROM camp c
LEFT JOIN lab lf ON lf.id = c.id AND c.split = 'train'
LEFT JOIN enc ON enc.category1 = c.category1 AND enc.fold = lf.fold
LEFT JOIN menc ON menc.category1 = c.category1
"""
