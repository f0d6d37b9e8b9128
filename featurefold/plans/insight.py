"""Questions about the campaigns themselves: who launched them, what their pages hold, how splits differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.operators.positions import running_sum
from featurefold.plans.features import L16, recipe_rows
from featurefold.plans.sql import DISTINCT_CAMPAIGNS, with_ctes
from featurefold.sources import campaigns as S

DAY = 86_400_000_000  # microseconds


def track_record(rows: DataFrame) -> DataFrame:
    """``(id, split, earlier_campaigns, finished_campaigns, funded_share)`` at each campaign's launch.

    Every campaign counts as started one microsecond after its launch, and as finished when its days are
    over if its label is known. Sums over a creator's instants up to a launch then tell what was known,
    without a window over all campaigns of a busy creator in one task.
    """
    launch = F.unix_micros("launched_at")
    over = F.when(F.col("state").isNotNull() & F.col("duration").isNotNull(),
                  F.greatest(launch + 1, launch + F.col("duration").cast("long") * DAY))

    def instant(at: Column, started: int, finished: int, funded: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(started).alias("started"), F.lit(finished).alias("finished"),
                        funded.cast("int").alias("funded"))

    instants = F.array(instant(launch, 0, 0, F.lit(0)), instant(launch + 1, 1, 0, F.lit(0)), instant(over, 0, 1, F.coalesce("state", F.lit(0))))
    sums = ["started", "finished", "funded"]
    known = rows.select("creator_id", F.inline(instants)).where("at is not null").groupBy("creator_id", "at").agg(*[F.sum(s).alias(s) for s in sums])
    known = running_sum(known, ["creator_id"], ["at"], sums, [f"{s}_before" for s in sums])
    known = known.select("creator_id", "at", *[(F.col(s) + F.col(f"{s}_before")).alias(s) for s in sums])
    return rows.select("id", "split", "creator_id", launch.alias("at")).join(known, ["creator_id", "at"]).select(
        "id", "split", F.col("started").alias("earlier_campaigns"), F.col("finished").alias("finished_campaigns"),
        F.try_divide(F.col("funded").cast("double"), F.col("finished")).alias("funded_share"))


def creator_history(spark: SparkSession, folder: str) -> DataFrame:
    """What a creator's earlier campaigns, and those of them already over, told at each launch."""
    return track_record(S.campaigns(spark, folder, ["creator_id", "launched_at", "duration", "state"]))


CREATOR_HISTORY_SQL = with_ctes(DISTINCT_CAMPAIGNS) + """,
pairs AS (
  SELECT c.id, c.split, e.id AS earlier, e.state,
    e.state IS NOT NULL AND e.launched_at + to_days(e.duration) <= c.launched_at AS finished
  FROM camp c LEFT JOIN camp e ON e.creator_id = c.creator_id AND e.launched_at < c.launched_at
)
SELECT id, split, count(earlier), count(*) FILTER (finished), avg(state) FILTER (finished) FROM pairs GROUP BY id, split
"""


def distribution_distances(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, train_null_share, test_null_share, distance)`` between the splits of the rows.

    The distance is the largest gap between the two cumulative distributions (Kolmogorov-Smirnov), null
    if a split has no value. Rows are first counted by value.
    """
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    splits = ["train", "test"]
    counts = rows.select("split", F.inline(entries)).groupBy("feature", "value").agg(
        *[F.count_if(F.col("split") == s).alias(s) for s in splits])
    totals = counts.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in splits],
        *[F.sum(F.when(F.col("value").isNotNull(), F.col(s)).otherwise(0)).alias(f"{s}_values") for s in splits])
    below = running_sum(counts.where("value is not null"), ["feature"], ["value"], splits, [f"{s}_below" for s in splits])
    # one row for each feature
    shares = below.join(F.broadcast(totals), "feature").select(
        "feature", *[F.try_divide((F.col(s) + F.col(f"{s}_below")).cast("double"), F.col(f"{s}_values")).alias(s) for s in splits])
    gaps = shares.groupBy("feature").agg(F.max(F.abs(F.col("train") - F.col("test"))).alias("distance"))
    null_shares = [F.try_divide((F.col(f"{s}_rows") - F.col(f"{s}_values")).cast("double"), F.col(f"{s}_rows")).alias(f"{s}_null_share") for s in splits]
    return totals.join(gaps, "feature", "left").select("feature", *null_shares, "distance")


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the test campaigns' main numeric features are from those of the training campaigns."""
    return distribution_distances(recipe_rows(spark, folder), L16)


#: Comments and whole script and style elements are passed over; the second group is an element's name.
ELEMENT = (r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>])[^>]*>.*?(?:</\1(?=[\s/>])[^>]*>|\z)"
           r"|<([a-z][^\s/>]*)[^>]*>")


def elements(page: Column) -> Column:
    """The lower-case name of every element that a page opens, in order."""
    return F.filter(F.transform(F.regexp_extract_all(page, F.lit(ELEMENT), F.lit(2)), F.lower), lambda name: name != "")


def success_by_element(pages: DataFrame) -> DataFrame:
    """``(element, pages, occurrences, funded_share, other_share)`` from ``(id, state, elements)``."""
    total = pages.agg(F.count("state").alias("pages"), F.sum("state").alias("funded")).first()
    by_page = pages.select("id", "state", F.explode("elements").alias("element")).groupBy("element", "id", "state").count()
    found = by_page.groupBy("element").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("count").alias("occurrences"), F.sum("state").alias("funded"))
    others = F.try_divide((F.lit(total.funded) - F.col("funded")).cast("double"), F.lit(total.pages) - F.col("pages"))
    return found.select("element", "pages", "occurrences", (F.col("funded").cast("double") / F.col("pages")).alias("funded_share"),
                        others.alias("other_share"))


def element_success(spark: SparkSession, folder: str) -> DataFrame:
    """How campaigns did whose page, in its latest edit, uses an HTML element, and how all others did.

    Pages are reduced to their elements before rows are matched, so no page text is shuffled.
    """
    found = elements(F.col("html_content"))
    launched = S.read_train(spark, folder).where("state is not null").select("id", "state", found.alias("first")).dropDuplicates(["id"])
    edited = S.read_table(spark, folder, "page_edits").select("id", found.alias("edited"))
    return success_by_element(launched.join(edited, "id", "left").select("id", "state", F.coalesce("edited", "first").alias("elements")))
