"""Creator histories, differences between the splits, elements of pages, rank groups and markup terms."""

from __future__ import annotations

import math
import os
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from featurefold.plans import insight, text
from tests.conftest import assert_matches_sql


def test_creator_history_matches_pairwise_comparison(spark, sf):
    assert_matches_sql(insight.creator_history(spark, sf), insight.CREATOR_HISTORY_SQL, sf)


def test_history_counts_only_what_was_known_at_launch(spark):
    rows = spark.sql("""
        SELECT * FROM VALUES
          (1, 'train', 7, timestamp '2020-01-01 00:00:00', 10, 1), (2, 'train', 7, timestamp '2020-01-11 00:00:00', 0, 0),
          (3, 'train', 7, timestamp '2020-01-11 00:00:00', -1, 1), (4, 'test', 7, timestamp '2020-01-12 00:00:00', 5, null),
          (5, 'train', 7, timestamp '2020-03-01 00:00:00', null, 1), (6, 'train', 8, timestamp '2020-03-01 00:00:00', 3, 1)
        AS t(id, split, creator_id, launched_at, duration, state)""")
    found = {r.id: tuple(r)[2:] for r in insight.track_record(rows).collect()}
    assert found == {1: (0, 0, None), 2: (1, 1, 1.0), 3: (1, 1, 1.0), 4: (3, 3, 2 / 3), 5: (4, 3, 2 / 3), 6: (0, 0, None)}


def test_distance_between_splits(spark):
    rows = spark.createDataFrame(
        [("train", 1, 1, None), ("train", 2, 2, None), ("train", 3, None, None), ("test", 2, 5, 1), ("test", 3, 6, 1), ("test", 4, 7, 1)],
        "split string, near int, apart int, missing int")
    found = {r.feature: tuple(r)[1:] for r in insight.distribution_distances(rows, ["near", "apart", "missing"]).collect()}
    assert math.isclose(found["near"][2], 1 / 3)
    assert found["apart"] == (1 / 3, 0.0, 1.0)
    assert found["missing"] == (1.0, 0.0, None)


def test_elements_of_pages(spark):
    pages = ['<p>a</p><P/><pre><script>"<li>"</script>', "<!-- <b> --><i class='x'>1 < 2</i><STYLE>a<b></Style ><br/><!-- <u>", None, "<script><a>"]
    rows = spark.createDataFrame([(i, i % 2, p) for i, p in enumerate(pages)], "id int, state int, page string")
    rows = rows.withColumn("elements", insight.elements(F.col("page")))
    assert [r.elements for r in rows.orderBy("id").collect()] == [["p", "p", "pre"], ["i", "br"], None, []]
    found = {r.element: tuple(r)[1:] for r in insight.success_by_element(rows).collect()}
    assert found["p"] == (1, 2, 0.0, 2 / 3) and found["br"] == (1, 1, 1.0, 1 / 3)


def test_latest_edit_of_a_page_counts(spark, sf):
    found = insight.element_success(spark, sf).collect()
    labelled = spark.read.parquet(os.path.join(sf, "campaign_train.parquet")).where("state is not null").select("id").distinct().count()
    assert found and all(0 < r.pages <= min(labelled, r.occurrences) for r in found)


def test_markup_terms(spark, tiny):
    rows = text.cleaner_term_vectors(spark, tiny).collect()
    norms = defaultdict(float)
    for r in rows:
        norms[r.split, r.id] += r.weight**2
    assert norms and all(math.isclose(n, 1) for n in norms.values())
    by_word = text.cleaner_term_vectors(spark, tiny, cleaner=lambda page: F.regexp_replace(page, "(?s).+", "One two ONE"))
    assert {(r.term, r["count"]) for r in by_word.collect()} == {("one", 2), ("two", 1)}
