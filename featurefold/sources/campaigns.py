"""Campaign tables: explicit schemas, stacking of the splits and removal of repeated rows.

Both splits share one schema; the test split has no label. Repeated rows are exact copies of one
campaign, so one row per ``(split, id)`` is kept. Callers select the columns they need *before*
removing repeats, so the shuffle that removes them carries only those columns.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CAMPAIGN_FIELDS = [
    StructField("id", LongType(), False),
    StructField("goal", StringType()),
    StructField("country", StringType()),
    StructField("duration", IntegerType()),
    StructField("category1", StringType()),
    StructField("category2", StringType()),
    StructField("html_content", StringType()),
    StructField("launched_at", TimestampType()),
    StructField("creator_id", LongType()),
]
TRAIN_SCHEMA = StructType(CAMPAIGN_FIELDS + [StructField("state", IntegerType())])
TEST_SCHEMA = StructType(CAMPAIGN_FIELDS)
STACKED_COLUMNS = [
    "id", "split", "goal", "country", "duration", "category1", "category2",
    "html_content", "launched_at", "creator_id", "state",
]

OOF_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("seed", IntegerType(), False),
    StructField("fold", IntegerType(), False),
    StructField("score", DoubleType(), False),
])
IMPORTANCE_SCHEMA = StructType([
    StructField("feature", StringType(), False),
    StructField("fold", IntegerType(), False),
    StructField("importance", DoubleType(), False),
])
TEMPLATE_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("state", IntegerType(), False),
])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table; with a schema, columns are read and cast to it by name."""
    df = spark.read.parquet(table_path(folder, name))
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_train(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "campaign_train", TRAIN_SCHEMA)


def read_test(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "campaign_test", TEST_SCHEMA)


def stack_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """UNION ALL by column name with a ``split`` marker; test rows get a null label.

    Repeated rows stay repeated and no value is touched.
    """
    left = train.withColumn("split", F.lit("train"))
    right = test.withColumn("split", F.lit("test"))
    return left.unionByName(right, allowMissingColumns=True).select(STACKED_COLUMNS)


def stacked_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Both splits stacked, repeated rows kept."""
    return stack_splits(read_train(spark, folder), read_test(spark, folder))


def distinct_rows(df: DataFrame, keys: Sequence[str] = ("split", "id")) -> DataFrame:
    """One row per key. Repeated campaign rows are exact copies, so any copy will do."""
    return df.dropDuplicates(list(keys))


def campaigns(spark: SparkSession, folder: str, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """Distinct campaigns of both splits, restricted to ``columns`` (``id`` and ``split`` always kept)."""
    df = stacked_campaigns(spark, folder)
    if columns is not None:
        extra = [c for c in columns if not (isinstance(c, str) and c in ("id", "split"))]
        df = df.select("id", "split", *extra)
    return distinct_rows(df)


def train_campaigns(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct training campaigns (one row per id)."""
    df = read_train(spark, folder)
    if columns is not None:
        df = df.select("id", *[c for c in columns if c != "id"])
    return df.dropDuplicates(["id"])


def labelled_train(spark: SparkSession, folder: str, columns: Sequence[str] = ()) -> DataFrame:
    """Distinct training campaigns with a known label."""
    cols = ["id", "state", *[c for c in columns if c not in ("id", "state")]]
    return train_campaigns(spark, folder, cols).where(F.col("state").isNotNull())


def read_oof_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold scores, one row per (id, seed); repeated rows are exact copies."""
    return read_table(spark, folder, "oof_scores", OOF_SCHEMA).dropDuplicates(["id", "seed"])


def read_test_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "test_scores", OOF_SCHEMA).dropDuplicates(["id", "seed", "fold"])


def read_fold_importance(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fold_importance", IMPORTANCE_SCHEMA).dropDuplicates(["feature", "fold"])


def read_template(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "submit_template", TEMPLATE_SCHEMA)


def load_campaigns(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Read both splits with the fixed schemas, drop repeated rows, stack and store as Parquet.

    Returns a per-split report: rows read, rows dropped and rows written. The stored table is
    the deduplicated stack, with every value as read.
    """
    stacked = stacked_campaigns(spark, folder)
    dedup = distinct_rows(stacked)
    dedup.write.mode("overwrite").parquet(out_path)
    stored = spark.read.parquet(out_path)
    read_counts = stacked.groupBy("split").agg(F.count(F.lit(1)).alias("rows_read"))
    kept = stored.groupBy("split").agg(F.count(F.lit(1)).alias("rows_written"))
    return (
        read_counts.join(kept, "split", "full")
        .select(
            "split",
            F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
            (F.coalesce("rows_read", F.lit(0)) - F.coalesce("rows_written", F.lit(0))).alias("rows_dropped"),
            F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
        )
    )


# ---------------------------------------------------------------- CSV files

# Launch times keep their microseconds and offset when written as text.
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# How files written here mark a missing value, so that an empty text stays an empty text.
NULL_MARK = "\\N"


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True,
             null_value: str = "") -> DataFrame:
    """Read campaign CSV files with a fixed schema.

    Story pages hold commas, quotes and line breaks inside quoted cells, so records may span lines
    (``multiLine``) and quotes are escaped by doubling them. Cells equal to ``null_value`` are
    missing; with the default (empty cells are missing) an empty text cannot be told apart from a
    missing one, so files written by :func:`write_csv` mark missing values with ``NULL_MARK``.
    """
    return (spark.read.schema(schema)
            .option("header", header).option("multiLine", True).option("escape", '"')
            .option("mode", "FAILFAST").option("nullValue", null_value).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", CSV_TIMESTAMP)
            .csv(path))


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a table as CSV that :func:`read_csv` with ``null_value=NULL_MARK`` reads back value
    for value."""
    (df.write.mode("overwrite").option("header", header).option("escape", '"')
     .option("nullValue", NULL_MARK).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", CSV_TIMESTAMP)
     .csv(path))


def read_train_csv(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    return read_csv(spark, path, TRAIN_SCHEMA, null_value=null_value)


def read_test_csv(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    return read_csv(spark, path, TEST_SCHEMA, null_value=null_value)


def read_template_csv(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """The submission template has no header: its columns are id and a placeholder label."""
    return read_csv(spark, path, TEMPLATE_SCHEMA, header=False, null_value=null_value)


#: Columns of the delivered CSV files by kind, in file order, and whether they begin with a header.
DELIVERED = {
    "train": ("id goal country duration category1 category2 html_content state", True),
    "test": ("id goal country duration category1 category2 html_content", True),
    "template": ("id state", False),
}


def write_delivered_files(files: DataFrame, path: str) -> None:
    """Write each row's ``content`` to a CSV file of its own below ``path``, by ``kind`` and ``file_id``.

    Files end with a line break; one is added where a text has none.
    """
    body = F.when(F.endswith("content", F.lit("\n")), F.expr("left(content, length(content) - 1)")).otherwise(F.col("content"))
    files.select("kind", "file_id", body.alias("value")).write.partitionBy("kind", "file_id").text(path)


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the files, with the ``kind`` of its file and nulls for columns that kind lacks."""
    types = {f.name: f for f in TRAIN_SCHEMA}
    keys = [StructField("kind", StringType()), StructField("file_id", LongType())]
    every = DELIVERED["train"][0].split()
    parts = []
    for kind, (names, header) in DELIVERED.items():
        schema = StructType([types[n] for n in names.split()] + keys)
        parts.append(read_csv(spark, path, schema, header=header).where(F.col("kind") == kind))
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return stacked.select("kind", *every)
