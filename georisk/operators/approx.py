"""Approximate aggregates: one pass, bounded state per group, mergeable partials.

Each estimate is a Spark sketch aggregate (quantile summary, HyperLogLog++, frequent
items), so memory per group stays fixed however many rows a group holds and partial
sketches merge after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georisk.operators.stats import with_city

# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation.
DISTINCT_RSD = 0.01
# Frequent-items sketch capacity for the top-cause estimate.
TOP_K_TRACKED = 10_000


def speed_quantiles(accidents: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile speed limit per city (values from the data)."""
    rows = with_city(accidents).filter(F.col("speed_limit").isNotNull())
    q = F.percentile_approx("speed_limit", [0.5, 0.9], QUANTILE_ACCURACY)
    out = rows.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("city", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def distinct_cells(accidents: DataFrame) -> DataFrame:
    """Exact accidents and approximate distinct cells per city."""
    # One long per cell: indexes stay far below a million cells per degree of longitude.
    cell = F.col("lat_idx") * F.lit(1_000_000) + F.col("lng_idx")
    return with_city(accidents).groupBy("city").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.approx_count_distinct(cell, DISTINCT_RSD).alias("cells"),
    )


def risk_percentiles(grid: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile cell scores and the exact cell count."""
    q = F.percentile_approx("risk_score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = grid.agg(F.count(F.lit(1)).alias("cells"), q.alias("_q"))
    return out.select("cells", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def top_causes(accidents: DataFrame, k: int = 10) -> DataFrame:
    """Approximate k most frequent non-NULL causes with estimated counts, one pass."""
    rows = accidents.filter(F.col("cause").isNotNull())
    sketch = rows.agg(F.expr(f"approx_top_k(cause, {int(k)}, {TOP_K_TRACKED})").alias("_top"))
    return sketch.select(F.explode("_top").alias("_e")).select(
        F.col("_e.item").alias("cause"), F.col("_e.count").cast("long").alias("est_count")
    )
