"""Shared work folders for written intermediate tables and job outputs.

Intermediate tables and outputs that a job writes for itself go under the folder the
cluster names in `spark.checkpoint.dir`, which must be shared storage on a cluster,
so a lost executor never takes a job's only copy of a result with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise MissingCheckpointDir("set spark.checkpoint.dir to a shared folder before running this job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path, unique to this run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/georisk/{label}-{uuid.uuid4().hex[:16]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet to a fresh run folder and read it back.

    Used where a plan would otherwise be computed twice (an aggregate that is also
    scanned for its maximum) and to cut lineage of iterative or long jobs."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
