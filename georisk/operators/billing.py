"""Monthly usage of the location service per client account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from georisk.config import DEFAULT, RiskConfig
from georisk.operators.spatial import validate_probes

REPEAT_SECONDS = 120


def billable_requests(locations: DataFrame, cfg: RiskConfig = DEFAULT, within: int = REPEAT_SECONDS) -> DataFrame:
    """Requests per account and month: all, refused, repeated and billable.

    A request without usable coordinates is refused. A valid one is a repeat, and free, if an
    equal one was made at most `within` seconds before it; equal means the same account,
    reference, place and effective radius, where NULL equals NULL.

    A client may send one request over and over, so equal requests are ordered within each
    day only. Those made shortly before midnight also show up in the next day, uncounted,
    for the first ones there to be compared with."""
    asked = validate_probes(locations, cfg).withColumn("_at", F.col("requested_at").cast("timestamp_ntz"))
    day, reach = F.to_date("_at"), F.to_date(F.col("_at") + F.make_dt_interval(secs=F.lit(within)))
    days = F.when(F.col("is_valid") & (reach > day), F.array(day, reach)).otherwise(F.array(day))
    placed = asked.select("*", F.explode(days).alias("_day"))
    equal = Window.partitionBy("account_id", "client_ref", "lat", "lng", "radius_km", "_day").orderBy("_at", "probe_id")
    # Refused requests need no order; only valid ones enter the window.
    before = F.lag("_at").over(equal)
    valid = placed.filter("is_valid").withColumn(
        "_repeat", F.coalesce(F.col("_at") <= before + F.make_dt_interval(secs=F.lit(within)), F.lit(False))
    )
    refused = placed.filter("not is_valid").withColumn("_repeat", F.lit(False))
    counted = valid.unionByName(refused).filter(F.col("_day") == F.to_date("_at"))
    times = lambda condition: F.count(F.when(condition, F.lit(1)))
    return counted.groupBy("account_id", F.trunc("_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        times(~F.col("is_valid")).alias("refused"),
        times(F.col("_repeat")).alias("repeats"),
        times(F.col("is_valid") & ~F.col("_repeat")).alias("billable"),
    )
