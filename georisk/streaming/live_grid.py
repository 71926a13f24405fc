"""Live risk grid: keep the published grid current while deliveries stream in.

Party rows arrive as files in a landing folder. The cleaning operators are applied
to the stream unchanged, cell totals are a streaming aggregation whose state lives in
the checkpoint (state store plus offsets), and every micro-batch republishes the whole
scored grid. Scores are relative to the worst cell so far, so any new row can move
every score; complete output mode hands each batch the full cell table, which is
bounded by the number of cells, not by the rows. A restart resumes from the
checkpoint without losing or double-counting rows, and republishing is an overwrite,
so replaying a batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from georisk.config import DEFAULT, RiskConfig
from georisk.operators.clean import accident_rows
from georisk.operators.grid import GRID_COLUMNS, aggregate_cells, months_text, score_cells, with_centres
from georisk.sources.sinks import write_parquet


def grid_path(publish_dir: str) -> str:
    return f"{publish_dir.rstrip('/')}/risk_grid_parquet"


def _publisher(publish_dir: str, cfg: RiskConfig):
    def publish(cells: DataFrame, batch_id: int) -> None:
        # The batch is read twice (worst cell, then every cell): keep it once.
        cells = cells.persist()
        scored = score_cells(cells, cfg).withColumn("active_months_str", months_text(F.col("active_months")))
        write_parquet(with_centres(scored, cfg).select(*GRID_COLUMNS), grid_path(publish_dir))
        cells.unpersist()

    return publish


def start_live_grid(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    publish_dir: str,
    cfg: RiskConfig = DEFAULT,
    files_per_batch: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with `available_now` it stops once every landed file is read."""
    rows = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    cells = aggregate_cells(accident_rows(rows, cfg), cfg)
    writer = (
        cells.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publisher(publish_dir, cfg))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
