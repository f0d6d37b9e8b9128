"""Session-level helpers: where intermediate tables live and how lineage is cut."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins at runtime
# (broadcast of lookups whose measured size is small, skew splitting for hot keys,
# coalescing of small partitions).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext).

    On a cluster this is a folder every executor can reach; jobs store intermediate tables
    there to cut lineage, so a lost executor never forces a long recomputation.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            # a single-machine session without the setting: a fresh folder of this run is shared
            # by every task, because every task runs on this machine
            root = tempfile.mkdtemp(prefix="run-")
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder for a table written by this run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "featurefold", f"{name}-{uuid.uuid4().hex}")


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a DataFrame reading it back.

    Used where later steps depend on how rows were placed (range numbers, sampled bounds) and
    must see the same placement even if part of the job is recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read back: later reads take only the columns they need."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt out by ``key`` to all cores, for rows that are small but take long to work on."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def bucketed(df: DataFrame, name: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """As :func:`stored`, in ``buckets`` sorted buckets by ``keys``: tables stored alike join without a shuffle."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    table = f"featurefold_{name}_{uuid.uuid4().hex}"
    (df.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(table))
    return spark.table(table)


def side_by_side(jobs: Mapping[str, Callable[[], object]], parallelism: int = 8) -> dict[str, object]:
    """The results of independent jobs by name, submitted together so that small ones share the cluster."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        running = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: job.result() for name, job in running.items()}
