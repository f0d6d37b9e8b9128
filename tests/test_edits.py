"""Page features that follow edits. The campaigns and pages of the first test are made up."""

import statistics

import pytest
from pyspark.sql import functions as F

from featurefold.plans import edits
from featurefold.session import stored
from featurefold.sources import campaigns as S


def test_edits_change_pages_and_their_category(spark):
    rows = spark.createDataFrame(
        [("train", 1, "art", "<p>a</p>"), ("train", 1, "art", "<p>a</p>"), ("train", 2, "art", "<p>b</p><p>!</p>"), ("test", 1, "art", None),
         ("train", 3, "games", "<p>c"), ("train", 4, None, "<p>d")], "split string, id long, category1 string, html_content string")
    changes = spark.createDataFrame([(1, "<p>" * 5), (4, ""), (99, "<p>")], "id long, html_content string")
    store = edits.take_in(edits.first_store(rows), changes)
    found = {(r.split, r.id): r for r in edits.against_category(store).where("feature = 'html__num_ps'").collect()}
    assert {k: (r.value, r.reread) for k, r in found.items()} == {
        ("train", 1): (5, True), ("train", 2): (2, False), ("test", 1): (0, False), ("train", 3): (1, False), ("train", 4): (0, True)}
    art, deviation = found["train", 1], statistics.stdev([5, 2, 0])
    assert (art.mean, art.std, art.z_score) == pytest.approx((7 / 3, deviation, (5 - 7 / 3) / (deviation + 0.001)))
    assert (found["train", 3].mean, found["train", 3].std, found["train", 3].z_score) == (1.0, None, None)
    assert found["train", 4].mean is None


def test_taking_in_edits_equals_a_first_build(spark, sf):
    rows = S.stacked_campaigns(spark, sf).select("split", "id", "category1", "html_content")
    changes = S.read_table(spark, sf, "page_edits")
    latest = changes.select("id", F.lit("train").alias("split"), F.col("html_content").alias("latest"))
    edited = rows.join(latest, ["split", "id"], "left").withColumn("html_content", F.coalesce("latest", "html_content"))

    def values(store):
        return {(r.split, r.id, r.feature): (r.value, r.mean, r.std, r.z_score) for r in edits.against_category(store).collect()}

    once = stored(edits.take_in(stored(edits.first_store(rows), "first"), changes), "edited")
    built, found = values(edits.first_store(edited)), values(once)
    assert found.keys() == built.keys()
    assert all(found[k] == pytest.approx(built[k]) for k in built)
    assert set(edits.take_in(once, changes).collect()) == set(once.collect())
    known = rows.where("split = 'train'").select("id").distinct()
    assert once.where("reread").count() == changes.join(known, "id", "left_semi").count() > 0
