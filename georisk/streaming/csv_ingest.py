"""Ingest delivered CSV files as they land, each file once, bad files quarantined.

The stream tracks landed files (their paths only; file contents are not read by the
stream source) and the checkpoint records which were taken, so each file is read
once, also across restarts. Every micro-batch reads its new files in parallel splits
with line numbers, applies the same selection, header check and field mapping as the
batch ingest, appends accepted rows to the raw party table and lists rejected files
with their reason. Output goes to a folder per batch id, so a replayed batch
overwrites its own output instead of duplicating it; a file is taken whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from georisk.config import DEFAULT, RiskConfig
from georisk.sources.delivery import ingest_lines, read_lines, rejected_files


def start_csv_ingest(
    spark: SparkSession,
    watch_dir: str,
    folder_name: str,
    checkpoint_dir: str,
    output_dir: str,
    cfg: RiskConfig = DEFAULT,
    files_per_batch: int = 16,
) -> StreamingQuery:
    """Watch `watch_dir` (named `folder_name` in file names, e.g. `inbox`)."""
    landed = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(watch_dir)
        .select("path")
    )
    out = output_dir.rstrip("/")
    jvm = spark.sparkContext._jvm
    watched = jvm.org.apache.hadoop.fs.Path(watch_dir)
    fs = watched.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    watched = fs.makeQualified(watched).toString().rstrip("/")

    def directly_inside(path: str) -> bool:
        rest = path[len(watched) + 1:] if path.startswith(watched + "/") else None
        return rest is not None and "/" not in rest

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # Paths of the files landed in this batch: one short string per file.
        paths = [p for p in (r["path"] for r in batch.select("path").collect()) if directly_inside(p)]
        if not paths:
            return
        lines = read_lines(spark, paths, folder_name)
        rejected_files(lines, folder_name, cfg).write.mode("overwrite").parquet(
            f"{out}/rejected_files/batch_id={batch_id}"
        )
        ingest_lines(lines, folder_name, cfg).write.mode("overwrite").parquet(f"{out}/party_rows/batch_id={batch_id}")

    return (
        landed.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(ingest)
        .trigger(availableNow=True)
        .start()
    )


def ingested_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir.rstrip('/')}/party_rows").drop("batch_id")


def quarantined_files(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir.rstrip('/')}/rejected_files").drop("batch_id")
