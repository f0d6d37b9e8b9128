"""Stored page features and category statistics that follow edits of the pages.

The store holds one row per campaign with its category and page features, but no page. Edited pages are the only ones
read when edits come in; everything else is carried over from the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.functions import text as T
from featurefold.plans.features import L16, PAGE
from featurefold.session import stored
from featurefold.sources import campaigns as S

PAGE_FEATURES = [name for name in L16 if name.startswith("html_")]


def page_features(page: str = PAGE) -> list[Column]:
    """The main numeric features of a page, as whole numbers."""
    found = {**T.text_stat_columns(F.col(page), f"{PAGE}_"), **T.html_stat_columns(F.col(page))}
    return [found[name].cast("bigint").alias(name) for name in PAGE_FEATURES]


def first_store(campaigns: DataFrame) -> DataFrame:
    """``(split, id, category1, features..., reread)`` of every distinct campaign, all pages read. Rows may repeat."""
    return S.distinct_rows(campaigns.select("split", "id", "category1", *page_features(), F.lit(False).alias("reread")))


def take_in(store: DataFrame, edits: DataFrame) -> DataFrame:
    """The store after ``edits`` ``(id, html_content)`` of training campaigns; ``reread`` marks the campaigns edited.

    An edit of an unknown campaign changes nothing, nor does taking in the same edits again.
    """
    again = edits.select("id", F.struct(*page_features()).alias("now")).dropDuplicates(["id"]).withColumn("split", F.lit("train"))
    edited = F.col("now").isNotNull()
    return store.join(again, ["split", "id"], "left").select(
        "split", "id", "category1", *[F.when(edited, F.col(f"now.{c}")).otherwise(F.col(c)).alias(c) for c in PAGE_FEATURES],
        edited.alias("reread"))


def against_category(store: DataFrame) -> DataFrame:
    """One row per campaign and feature: its value, and how far it is from the mean of its main category.

    A campaign without a category has no mean; one alone in its category has no deviation.
    """
    stats = store.where("category1 is not null").groupBy("category1").agg(
        *[F.struct(F.avg(c).alias("mean"), F.stddev_samp(c).alias("std")).alias(f"_{c}") for c in PAGE_FEATURES])
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), F.col(f"_{c}.mean").alias("mean"),
                                 F.col(f"_{c}.std").alias("std")) for c in PAGE_FEATURES])
    rows = store.join(stats, "category1", "left").select("split", "id", "reread", F.inline(entries))
    z_score = (F.col("value") - F.col("mean")) / (F.col("std") + 0.001)
    return rows.select("split", "id", "feature", "value", "mean", "std", z_score.alias("z_score"), "reread")


def page_edit_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the features of all pages, take in the edited pages, store the result for the next edits and compare it."""
    store = stored(first_store(S.stacked_campaigns(spark, folder)), "page_features")
    return against_category(stored(take_in(store, S.read_table(spark, folder, "page_edits")), "page_features"))
