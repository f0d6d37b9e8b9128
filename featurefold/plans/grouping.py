"""Campaign jobs that attach per-group statistics, ranks and category embeddings to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.functions import columns as C
from featurefold.operators import groups as G
from featurefold.operators.decompose import pca_components
from featurefold.operators.positions import descending_rank
from featurefold.plans.sql import DISTINCT_CAMPAIGNS, GOAL_BOUNDS, with_ctes
from featurefold.sources import campaigns as S

STAT_METHODS = ["min", "max", "mean", "std", "count"]


def _ranged_rows(spark: SparkSession, folder: str, cols) -> DataFrame:
    return C.with_range_features(S.campaigns(spark, folder, ["goal", *cols]))


def group_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-country min, max, mean, std and count of goal upper bound and duration."""
    rows = _ranged_rows(spark, folder, ["country", "duration"]).select("id", "split", "country", "goal_max", "duration")
    out = G.group_stats(rows, "country", ["goal_max", "duration"], STAT_METHODS)
    return out.drop("country", "goal_max", "duration")


GROUP_STATS_SQL = with_ctes(DISTINCT_CAMPAIGNS, GOAL_BOUNDS) + """,
g AS (
  SELECT country,
    min(goal_max) AS a1, max(goal_max) AS a2, avg(goal_max) AS a3, stddev_samp(goal_max) AS a4, count(goal_max) AS a5,
    min(duration) AS b1, max(duration) AS b2, avg(duration) AS b3, stddev_samp(duration) AS b4, count(duration) AS b5
  FROM ranged WHERE country IS NOT NULL GROUP BY country
)
SELECT r.id, r.split, a1, a2, a3, a4, a5, b1, b2, b3, b4, b5
FROM ranged r LEFT JOIN g ON r.country = g.country
"""


def group_spreads(spark: SparkSession, folder: str) -> DataFrame:
    """Per-category2 spreads of duration attached to every row."""
    rows = S.campaigns(spark, folder, ["category2", "duration"])
    out = G.group_stats(rows, "category2", ["duration"], ["max_min", "min_mean", "max_mean"])
    return out.drop("category2", "duration")


GROUP_SPREADS_SQL = with_ctes(DISTINCT_CAMPAIGNS) + """,
g AS (
  SELECT category2, (max(duration) - min(duration))::DOUBLE AS s1, min(duration) - avg(duration) AS s2,
         max(duration) - avg(duration) AS s3
  FROM camp WHERE category2 IS NOT NULL GROUP BY category2
)
SELECT c.id, c.split, s1, s2, s3 FROM camp c LEFT JOIN g ON c.category2 = g.category2
"""


def group_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Deviation from the country mean and country z-score of goal lower bound and duration."""
    rows = _ranged_rows(spark, folder, ["country", "duration"]).select("id", "split", "country", "goal_min", "duration")
    out = G.group_stats(rows, "country", ["goal_min", "duration"], ["val_mean", "z_score"])
    return out.drop("country", "goal_min", "duration")


GROUP_DEVIATIONS_SQL = with_ctes(DISTINCT_CAMPAIGNS, GOAL_BOUNDS) + """,
g AS (
  SELECT country, avg(goal_min) AS m1, stddev_samp(goal_min) AS s1, avg(duration) AS m2, stddev_samp(duration) AS s2
  FROM ranged WHERE country IS NOT NULL GROUP BY country
)
SELECT r.id, r.split, goal_min - m1, (goal_min - m1) / (s1 + 0.001), duration - m2, (duration - m2) / (s2 + 0.001)
FROM ranged r LEFT JOIN g ON r.country = g.country
"""


def group_nunique(spark: SparkSession, folder: str) -> DataFrame:
    rows = S.campaigns(spark, folder, ["country", "category2"])
    return G.group_nunique(rows, "country", "category2").drop("country", "category2")


GROUP_NUNIQUE_SQL = with_ctes(DISTINCT_CAMPAIGNS) + """,
g AS (SELECT country, count(DISTINCT category2) AS n FROM camp WHERE country IS NOT NULL GROUP BY country)
SELECT c.id, c.split, g.n FROM camp c LEFT JOIN g ON c.country = g.country
"""


def group_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Descending ranks of goal upper bound by category1 and of duration by country, in one pass."""
    rows = _ranged_rows(spark, folder, ["category1", "country", "duration"]).select(
        "id", "split", "category1", "country", "goal_max", "duration")
    out = G.group_ranks(rows, ["split", "id"], [("category1", "goal_max"), ("country", "duration")])
    return out.select("id", "split", "ranking_goal_max_grpby_category1", "ranking_duration_grpby_country")


GROUP_RANK_SQL = with_ctes(DISTINCT_CAMPAIGNS, GOAL_BOUNDS) + """
SELECT id, split,
  CASE WHEN category1 IS NOT NULL AND goal_max IS NOT NULL THEN
    (rank() OVER (PARTITION BY category1, goal_max IS NULL ORDER BY goal_max DESC))::INTEGER END,
  CASE WHEN country IS NOT NULL AND duration IS NOT NULL THEN
    (rank() OVER (PARTITION BY country, duration IS NULL ORDER BY duration DESC))::INTEGER END
FROM ranged
"""


def goal_unusualness(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each campaign's goal is within its main category: statistics, deviation, rank.

    One aggregation per category1 gives mean, sample deviation and count of the upper goal
    bound; a left join attaches them; the rank comes from the distributed running sum over
    distinct (category, goal) pairs, so a dominant category never sits in one task.
    """
    rows = _ranged_rows(spark, folder, ["category1"]).select("id", "split", "category1", "goal_max")
    lookup = rows.where(F.col("category1").isNotNull()).groupBy("category1").agg(
        F.avg("goal_max").alias("mean"), F.stddev_samp("goal_max").alias("std"), F.count("goal_max").alias("count"))
    stats = rows.join(lookup, "category1", "left")
    x = F.col("goal_max").cast("double")
    stats = stats.withColumns({
        "val_mean": x - F.col("mean"),
        "z_score": (x - F.col("mean")) / (F.col("std") + F.lit(G.Z_SCORE_EPSILON)),
    })
    ranked = descending_rank(stats, ["category1"], "goal_max", "rank")
    return ranked.select("id", "split", "goal_max", "mean", "std", "count", "val_mean", "z_score", "rank")


GOAL_UNUSUALNESS_SQL = with_ctes(DISTINCT_CAMPAIGNS, GOAL_BOUNDS) + """,
g AS (SELECT category1, avg(goal_max) AS mean, stddev_samp(goal_max) AS std, count(goal_max) AS cnt
      FROM ranged WHERE category1 IS NOT NULL GROUP BY category1)
SELECT r.id, r.split, r.goal_max, g.mean, g.std, g.cnt, r.goal_max - g.mean, (r.goal_max - g.mean) / (g.std + 0.001),
  CASE WHEN r.category1 IS NOT NULL AND r.goal_max IS NOT NULL THEN
    (rank() OVER (PARTITION BY r.category1, r.goal_max IS NULL ORDER BY r.goal_max DESC))::INTEGER END
FROM ranged r LEFT JOIN g ON r.category1 = g.category1
"""


def pivot_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each main category within each country, over the full grid (zeros included)."""
    rows = S.campaigns(spark, folder, ["country", "category1"])
    return G.pivot_share_long(rows, "country", "category1")


PIVOT_SHARE_SQL = with_ctes(DISTINCT_CAMPAIGNS) + """,
k AS (SELECT coalesce(country, 'nan') AS country, coalesce(category1, 'nan') AS category1 FROM camp),
ci AS (SELECT DISTINCT country FROM k), cj AS (SELECT DISTINCT category1 FROM k),
n AS (SELECT country, count(*) AS n FROM k GROUP BY country),
nij AS (SELECT country, category1, count(*) AS c FROM k GROUP BY country, category1)
SELECT ci.country, cj.category1, coalesce(nij.c, 0)::DOUBLE / n.n AS share
FROM ci CROSS JOIN cj
JOIN n ON n.country = ci.country
LEFT JOIN nij ON nij.country = ci.country AND nij.category1 = cj.category1
"""

PCA_COMPONENTS = 8


def pivot_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Each country embedded by the principal components of its category1 share profile."""
    rows = S.campaigns(spark, folder, ["country", "category1"])
    wide = G.pivot_share_wide(rows, "country", "category1")
    cats = [c for c in wide.columns if c != "country"]
    emb = pca_components(wide, "country", cats, PCA_COMPONENTS, "pivot_country_category1_pca_")
    keyed = rows.select("id", "split", G.as_text_key("country").alias("country"))
    return keyed.join(emb, "country", "left").drop("country")


def custom_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """A user-supplied aggregate used among the group statistics.

    The example aggregate is the interquartile range of duration per country, passed as a plain
    ``Column -> Column`` function next to the built-in mean.
    """
    def iqr(c):
        return F.percentile(c, 0.75) - F.percentile(c, 0.25)

    rows = S.campaigns(spark, folder, ["country", "duration"])
    out = G.group_stats(rows, "country", ["duration"], ["mean", "iqr"], custom={"iqr": iqr})
    return out.drop("country", "duration")


CUSTOM_AGGREGATE_SQL = with_ctes(DISTINCT_CAMPAIGNS) + """,
g AS (SELECT country, avg(duration) AS m,
        quantile_cont(duration, 0.75) - quantile_cont(duration, 0.25) AS iqr
      FROM camp WHERE country IS NOT NULL GROUP BY country)
SELECT c.id, c.split, g.m, g.iqr FROM camp c LEFT JOIN g ON c.country = g.country
"""
