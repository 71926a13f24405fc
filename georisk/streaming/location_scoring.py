"""Score location requests as they arrive against the published grid.

Each micro-batch of requests goes through the batch location scorer (the tiled
radius join) against the static grid and is written to its own batch folder of the
output table. A replayed batch after a restart carries the same id and the same
requests and overwrites its own folder, so no probe is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from georisk.config import DEFAULT, RiskConfig
from georisk.operators.spatial import location_risk


def grid_cells_from_published(grid: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Recover the integer cell indexes of a published grid from its centres."""
    cpd = cfg.cells_per_degree
    return grid.withColumns(
        {
            "lat_idx": F.round(F.col("grid_lat") * cpd).cast("long"),
            "lng_idx": F.round(F.col("grid_lng") * cpd).cast("long"),
        }
    )


def start_location_scoring(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    grid_parquet: str,
    checkpoint_dir: str,
    output_dir: str,
    cfg: RiskConfig = DEFAULT,
    files_per_batch: int = 4,
) -> StreamingQuery:
    cells = grid_cells_from_published(spark.read.parquet(grid_parquet), cfg)
    requests = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)

    def score(batch: DataFrame, batch_id: int) -> None:
        scored = location_risk(batch, cells, cfg)
        scored.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch_id={batch_id}")

    return (
        requests.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(score)
        .trigger(availableNow=True)
        .start()
    )


def scored_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """All scored rows written so far."""
    return spark.read.parquet(output_dir).drop("batch_id")
