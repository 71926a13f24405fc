"""Connected hotspot areas: adjacent HIGH and MEDIUM cells grouped into clusters.

Connected components are found by turning edges into stars. In every round each node hands
its larger neighbours, then its smaller ones, over to the smallest node among its neighbours
and itself. Edges that become equal fall together, so there are never more of them than at
the start, and a dense component soon has about as many edges as nodes. At the end each node
has one edge, to the smallest of its component. Lineage is cut every round with a reliable
checkpoint in the session's shared checkpoint folder, so a lost executor never replays
earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from georisk.config import DEFAULT, RiskConfig
from georisk.functions import centre
from georisk.workspace import checkpoint_root

HOT_LEVELS = ("HIGH", "MEDIUM")
_SHIFT = 1 << 32
_OFFSET = 1 << 31


def node_id(lat_idx: Column, lng_idx: Column) -> Column:
    """A long that orders cells by latitude index, then longitude index."""
    return lat_idx * F.lit(_SHIFT) + (lng_idx + F.lit(_OFFSET))


def _lat_of(node: Column) -> Column:
    return F.floor(node / F.lit(_SHIFT)).cast("long")


def _lng_of(node: Column) -> Column:
    return (F.pmod(node, F.lit(_SHIFT)) - F.lit(_OFFSET)).cast("long")


def connected_labels(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node of each node's component.

    `nodes` has a `node` column; `edges` has `src`, `dst` in both directions, both among the
    nodes. Neighbours are grouped, not joined, so nothing is gathered in the driver."""
    checkpoint_root(spark)
    smallest = F.least("src", F.min("dst").over(Window.partitionBy("src")))
    both = edges.select("src", "dst").filter("src != dst")
    while True:
        larger = both.withColumn("low", smallest).filter("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        met = larger.withColumn("low", smallest)
        moved = met.filter("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        stars = moved.union(met.select("src", F.col("low").alias("dst"))).distinct().checkpoint()
        both = stars.union(stars.select("dst", "src"))
        ends = stars.select(F.col("src").alias("node"), F.lit(1).alias("up")).union(stars.select("dst", F.lit(0)).distinct())
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("up").alias("n")).filter("up > 0 and n > 1").isEmpty():
            own = nodes.select("node", F.col("node").alias("label"))
            return own.union(stars).groupBy("node").agg(F.min("label").alias("label"))


def hotspot_clusters(spark: SparkSession, cells: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """One row per HIGH or MEDIUM cell with its cluster: the cluster's first cell
    (smallest grid_lat, then grid_lng), its number of cells and accidents. Cells
    touch when both indexes differ by at most 1 (corners count)."""
    hot = cells.filter(F.col("risk_level").isin(*HOT_LEVELS)).select(
        "lat_idx", "lng_idx", "grid_lat", "grid_lng", "total_accidents",
        node_id(F.col("lat_idx"), F.col("lng_idx")).alias("node"),
    )
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    probes = hot.select("node", F.explode(offsets).alias("o"), "lat_idx", "lng_idx").select(
        F.col("node").alias("src"),
        node_id(F.col("lat_idx") + F.col("o.a"), F.col("lng_idx") + F.col("o.b")).alias("dst"),
    )
    edges = probes.join(hot.select(F.col("node").alias("dst")), "dst")
    labels = connected_labels(spark, hot.select("node"), edges)
    members = hot.join(labels, "node")
    sizes = members.groupBy("label").agg(
        F.count(F.lit(1)).alias("cluster_cells"), F.sum("total_accidents").cast("long").alias("cluster_accidents")
    )
    cpd = cfg.cells_per_degree
    return members.join(sizes, "label").select(
        "grid_lat",
        "grid_lng",
        centre(_lat_of(F.col("label")), cpd, cfg.centre_decimals).alias("cluster_lat"),
        centre(_lng_of(F.col("label")), cpd, cfg.centre_decimals).alias("cluster_lng"),
        "cluster_cells",
        "cluster_accidents",
    )
