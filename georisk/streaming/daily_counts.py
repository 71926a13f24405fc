"""Daily accident counts from a stream, with an allowed lateness per day.

A row is on time when it is loaded before the start of its occurrence day plus the
allowed lateness (46 days by default: 45 days after the day ends); later rows are
counted as late and kept out of the day's accidents. A day closes with the first row of
any kind that is loaded at or after its deadline: from then on only its late rows can grow.
Both are decided from the rows' own timestamps, so the final table does not depend on how
rows are batched. Each batch replaces the published table, in which closed days carry the
moment of their closing. Progress and per-day state live in the checkpoint, so a restart
neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from georisk.config import DEFAULT, RiskConfig
from georisk.operators.clean import typed_party_rows
from georisk.sources.sinks import write_parquet

ALLOWED_DAYS = 46


def occurrence_day():
    text = F.col("occur_date")
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def daily_totals(raw: DataFrame, cfg: RiskConfig = DEFAULT, allowed_days: int = ALLOWED_DAYS) -> DataFrame:
    """Per calendar day: on-time accidents, their deaths and late rows of the accidents that
    occurred on it, and first_load, the first moment at which any row was loaded on it.

    Every row counts for two days, so one grouping keeps both; its state has one row per day."""
    accident = F.col("first_party") & F.col("in_box")
    loaded = F.col("loaded_at").cast("timestamp_ntz")
    rows = typed_party_rows(raw, cfg).select(F.when(accident, occurrence_day()).alias("day"), loaded.alias("loaded"), "deaths")
    on_time = F.col("loaded") < F.date_add("day", allowed_days).cast("timestamp_ntz")
    occurred = F.struct("day", on_time.alias("on_time"), "deaths", F.lit(None).cast("timestamp_ntz").alias("loaded"))
    arrived = F.struct(
        F.col("loaded").cast("date").alias("day"), F.lit(None).cast("boolean").alias("on_time"), F.lit(0).alias("deaths"), "loaded"
    )
    entries = rows.select(F.explode(F.array(occurred, arrived)).alias("e")).select("e.*").filter("day IS NOT NULL")
    return entries.groupBy(F.col("day").alias("occur_date")).agg(
        F.count_if("on_time").alias("accidents"),
        F.coalesce(F.sum(F.when(F.col("on_time"), F.col("deaths"))), F.lit(0)).cast("long").alias("deaths"),
        F.count_if(~F.col("on_time")).alias("late_rows"),
        F.min("loaded").alias("first_load"),
    )


def with_closing(days: DataFrame, allowed_days: int = ALLOWED_DAYS) -> DataFrame:
    """The days with accidents, each with closed and closed_at, from the result of `daily_totals`.

    A deadline is the start of a day, so the first load at or after it is the first one of
    some day. The window runs over one row per calendar day, however many rows were loaded."""
    later = Window.orderBy(F.unix_date("occur_date")).rangeBetween(allowed_days, Window.unboundedFollowing)
    closing = days.withColumn("closed_at", F.min("first_load").over(later)).filter("accidents + late_rows > 0")
    return closing.select("occur_date", "accidents", "deaths", "late_rows", F.col("closed_at").isNotNull().alias("closed"), "closed_at")


def table_path(publish_dir: str) -> str:
    return f"{publish_dir.rstrip('/')}/daily_counts_parquet"


def _publisher(publish_dir: str, allowed_days: int):
    def publish(days: DataFrame, batch_id: int) -> None:
        write_parquet(with_closing(days, allowed_days), table_path(publish_dir))

    return publish


def start_daily_counts(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    publish_dir: str,
    cfg: RiskConfig = DEFAULT,
    allowed_days: int = ALLOWED_DAYS,
    files_per_batch: int = 8,
) -> StreamingQuery:
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    days = daily_totals(rows, cfg, allowed_days)
    return (
        days.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publisher(publish_dir, allowed_days))
        .trigger(availableNow=True)
        .start()
    )
