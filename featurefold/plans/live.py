"""Labels for campaigns as they arrive: a saved model scores every new campaign of a stream once.

The model is saved with all it needs: its trees, the threshold, and how many training campaigns share a country or
category. The stream remembers the ids it has labelled and which files it has read in its checkpoint, and the label
table takes each batch whole or not at all. So a stopped stream goes on where it was, and repeated or late rows change nothing.
"""

from __future__ import annotations

import os
import pickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.functions import columns as C
from featurefold.operators import boosting as B
from featurefold.operators import evaluation as V
from featurefold.session import scratch_path, stable, stored
from featurefold.sources import campaigns as S

COUNTED = ["country", "category1"]
INPUTS = ["id", "goal", "duration", *COUNTED]
FEATURES = ["goal_min", "goal_max", "duration", *[f"{c}_campaigns" for c in COUNTED]]
FOLDS = 5
SETTINGS = B.Settings(rounds=60, patience=None, rate=0.05)


def with_features(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` with the model's ``features``. Values that no training campaign has count 0, a null is a value."""
    rows = C.with_range_features(rows)
    for column in COUNTED:
        known = counts.where(F.col("column") == column).select(F.col("value").alias("_value"), F.col("n").alias(f"{column}_campaigns"))
        rows = rows.join(known, F.col(column).eqNullSafe(F.col("_value")), "left").drop("_value")
    rows = rows.fillna(0, [f"{c}_campaigns" for c in COUNTED])
    return rows.withColumn("features", B.feature_array(FEATURES))


def save_model(train: DataFrame, path: str, settings: B.Settings = SETTINGS) -> DataFrame:
    """Fit on distinct training campaigns and save model, counts and threshold; returns the out-of-fold scores.

    The threshold gives the best F1 on scores of campaigns that their model has not seen.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in COUNTED])).alias("pair")
    counts = train.select(pairs).groupBy("pair.column", "pair.value").agg(F.count("*").alias("n"))
    counts.write.parquet(os.path.join(path, "counts"))
    counts = train.sparkSession.read.parquet(os.path.join(path, "counts"))

    labelled = with_features(train.where("state is not null"), counts)
    fold = F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int")
    rows = stable(labelled.select("id", F.col("state").cast("double").alias("label"), F.array(fold).alias("folds"), "features"))
    parts = [(0, f) for f in [*range(FOLDS), -1]]  # no row is in fold -1: the last model learns from all
    *judges, model = B.fit_boosters(rows, len(FEATURES), parts, [0] * len(parts), settings)
    scores = B.with_scores(rows, judges).select("id", F.get("scores", F.col("folds")[0]).alias("score"), F.col("label").cast("int").alias("label"))
    scores = stored(scores, "fold_scores")
    threshold = V.best_thresholds(scores, []).first()["threshold"]
    saved = train.sparkSession.createDataFrame([(bytearray(pickle.dumps(model)), float(threshold))], "model binary, threshold double")
    saved.write.parquet(os.path.join(path, "model"))
    return scores


def label_campaigns(campaigns: DataFrame, path: str) -> DataFrame:
    """``id, score, threshold, state`` of campaigns, at rest or streaming, by the model saved at ``path``."""
    spark = campaigns.sparkSession
    saved = spark.read.parquet(os.path.join(path, "model")).first()
    rows = with_features(campaigns.select(INPUTS), spark.read.parquet(os.path.join(path, "counts")))
    scored = B.with_scores(rows, [pickle.loads(saved.model)]).select("id", F.col("scores")[0].alias("score"))
    return scored.withColumn("threshold", F.lit(saved.threshold)).withColumn("state", (F.col("score") >= saved.threshold).cast("int"))


def label_arrivals(spark: SparkSession, source: str, model: str, out: str, files_per_batch: int = 1000) -> DataFrame:
    """Label all campaigns that have arrived at ``source`` since the last call, and return the whole table of labels."""
    arriving = spark.readStream.schema(S.TEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    labels = label_campaigns(arriving.dropDuplicates(["id"]), model)
    query = (labels.writeStream.format("parquet").option("checkpointLocation", os.path.join(out, "progress"))
             .trigger(availableNow=True).start(os.path.join(out, "labels")))
    query.awaitTermination()
    return spark.read.schema(labels.schema).parquet(os.path.join(out, "labels"))


def live_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Save a model of the training campaigns, then label the test campaigns as a stream."""
    path = scratch_path(spark, "live_labels")
    save_model(stable(S.train_campaigns(spark, folder, [*INPUTS, "state"])), path)
    # a pattern, because Spark streams from a folder or a pattern, but not from a single file
    return label_arrivals(spark, S.table_path(folder, "campaign_test") + "*", path, path)
