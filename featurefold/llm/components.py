"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefold.session import stable


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every end of a link ``(a, b)``; a component is named by its least node.

    Alternates two rewirings until nothing moves: every node's larger neighbours, then its smaller
    ones, are linked to its least neighbour. Both keep the components, and links turn into stars
    around their least nodes within a number of steps that grows with the logarithm of their length.
    """
    links = stable(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = larger.distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        smaller = stars.join(least, "a")
        after = stable(
            smaller.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
            .select("l.*").where("a <> b").distinct()
        )
        if after.count() == links.count() and after.exceptAll(links).isEmpty():
            break
        links = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
