"""Getis-Ord Gi* local hot-spot statistic over the grid.

Neighbourhood sums are computed without a self-join: each cell sends its value to
the nine cells of its 3x3 block (itself included), a `groupBy` on the receiving cell
adds them up, and an inner join keeps the cells that exist. Global moments come from
a one-row aggregate joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OFFSETS = [(di, dj) for di in (-1, 0, 1) for dj in (-1, 0, 1)]


def gi_star(cells: DataFrame, value: str = "risk_score_raw") -> DataFrame:
    """Gi* of each cell's `value` over the existing cells of its 3x3 block.

    Gi* = (Σ_j x_j − x̄·W) / (S·√((n·W − W²)/(n − 1))), with x̄ and S the population
    mean and standard deviation over all n cells and W the number of neighbours.
    NULL when n < 2 or the divisor is 0."""
    base = cells.select("lat_idx", "lng_idx", "grid_lat", "grid_lng", F.col(value).cast("long").alias("_x"))
    offsets = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di, dj in OFFSETS])
    sent = base.select(F.explode(offsets).alias("_o"), "lat_idx", "lng_idx", "_x").select(
        (F.col("lat_idx") + F.col("_o.di")).alias("lat_idx"),
        (F.col("lng_idx") + F.col("_o.dj")).alias("lng_idx"),
        "_x",
    )
    received = sent.groupBy("lat_idx", "lng_idx").agg(
        F.sum("_x").alias("_sx"), F.count(F.lit(1)).alias("neighbours")
    )
    moments = base.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_x").alias("_s1"),
        F.sum(F.col("_x").cast("decimal(18,0)") * F.col("_x").cast("decimal(18,0)")).alias("_s2"),
    )
    joined = base.join(received, ["lat_idx", "lng_idx"]).crossJoin(F.broadcast(moments))
    n = F.col("_n").cast("double")
    mean = F.col("_s1") / n
    sd = F.sqrt(F.col("_s2") / n - mean * mean)
    w = F.col("neighbours").cast("double")
    divisor = sd * F.sqrt(F.try_divide(n * w - w * w, n - 1))
    gi = F.when((F.col("_n") >= 2) & (divisor != 0) & ~F.isnan(divisor), (F.col("_sx") - mean * w) / divisor)
    return joined.select("grid_lat", "grid_lng", F.col("neighbours").cast("long").alias("neighbours"), gi.alias("gi_star"))
