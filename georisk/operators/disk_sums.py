"""Exact sums over every cell within a radius, by descending a tile pyramid.

For a probe with a wide search range, visiting every cell of its circle costs work
in proportion to the circle's area. Here the cells are summed once per tile of a
pyramid (level L tiles are 2^L x 2^L cells), and each probe descends it:

* a tile whose farthest cell-centre corner lies within the radius is inside: its
  precomputed sums are taken whole,
* a tile whose nearest point lies clearly beyond the radius is dropped,
* any other tile is split into its four children one level down; at level 0 a
  tile is one cell and its exact centre distance decides.

Only tiles along the rim are ever split, so the work per probe grows with the
circle's perimeter, not its area. Each level is one equi-join of the probe frontier
with the pyramid level, broadcast whenever the box bounds that level's tile count
(every level at 0.01°, all but the three finest at 0.001°), so the frontier is never
shuffled there; a level's frontier is the probes starting there plus the
children split off the level above, so the plan grows linearly with the levels.
Each level's classified frontier is written to the shared checkpoint folder, which
keeps every level's plan short and lets a restart resume from the last level.

Over a box spanning at most a few degrees of longitude the largest distance from a
point is reached at a corner, so "inside" is exact; "beyond" keeps a safety margin,
and anything uncertain is split, so the sums equal a cell-by-cell count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georisk.config import DEFAULT, RiskConfig
from georisk.functions import haversine_km, tenths
from georisk.workspace import stage

SUMS = ("_n", "_t", "_max", "_acc", "_deaths", "_inj")
# "Inside" must hold with this much to spare, in km.
INSIDE_MARGIN_KM = 1e-9
# "Beyond" must hold by this share of the radius plus an absolute slack, in km.
BEYOND_SHARE = 0.01
BEYOND_SLACK_KM = 1e-6
# Above this radius, in km, boxes are never called inside or beyond; they are split.
PYRAMID_MAX_RADIUS_KM = 1000.0
# A pyramid level is broadcast when the box bounds its tile count below this.
BROADCAST_TILES = 500_000


def level_bound(cfg: RiskConfig, level: int) -> int:
    """Largest possible number of tiles at `level` inside the configured box."""
    cpd, box = cfg.cells_per_degree, cfg.box
    size = 2**level
    rows = (int((box.lat_max - box.lat_min) * cpd) + 3) // size + 2
    cols = (int((box.lng_max - box.lng_min) * cpd) + 3) // size + 2
    return rows * cols


def tile_pyramid(cells: DataFrame, levels: int) -> DataFrame:
    """Sums per tile at levels 0..levels: cell count, score tenths, max score, totals.

    Level 0 keeps each cell's own centre (_glat, _glng) for the exact test."""
    lv = F.explode(F.sequence(F.lit(0), F.lit(levels)))
    tiled = cells.withColumn("_level", lv)
    size = F.pow(F.lit(2.0), F.col("_level"))
    tiled = tiled.withColumns(
        {"_ti": F.floor(F.col("lat_idx") / size).cast("long"), "_tj": F.floor(F.col("lng_idx") / size).cast("long")}
    )
    return tiled.groupBy("_level", "_ti", "_tj").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(tenths(F.col("risk_score"))).alias("_t"),
        F.max("risk_score").alias("_max"),
        F.sum("total_accidents").cast("long").alias("_acc"),
        F.sum("total_deaths").cast("long").alias("_deaths"),
        F.sum("total_injuries").cast("long").alias("_inj"),
        F.min("grid_lat").alias("_glat"),
        F.min("grid_lng").alias("_glng"),
    )


def _classify(df: DataFrame, cfg: RiskConfig) -> DataFrame:
    """Mark each (probe, tile) row in, out or split. Intermediate values are columns
    of their own so no distance expression is repeated inside another."""
    size = F.pow(F.lit(2.0), F.col("_level"))
    step = 1.0 / cfg.cells_per_degree
    R = cfg.earth_radius_km
    lat, lng, r = F.col("lat"), F.col("lng"), F.col("radius_km")
    df = df.withColumns(
        {
            "_la0": F.col("_ti") * size * step,
            "_la1": (F.col("_ti") * size + size - 1) * step,
            "_lo0": F.col("_tj") * size * step,
            "_lo1": (F.col("_tj") * size + size - 1) * step,
        }
    )
    df = df.withColumns(
        {
            "_cla": F.least(F.greatest(lat, F.col("_la0")), F.col("_la1")),
            "_clo": F.least(F.greatest(lng, F.col("_lo0")), F.col("_lo1")),
            "_fla": F.when(F.abs(lat - F.col("_la0")) >= F.abs(lat - F.col("_la1")), F.col("_la0")).otherwise(F.col("_la1")),
            "_flo": F.when(F.abs(lng - F.col("_lo0")) >= F.abs(lng - F.col("_lo1")), F.col("_lo0")).otherwise(F.col("_lo1")),
        }
    )
    df = df.withColumns(
        {
            "_far_a": haversine_km(lat, lng, F.col("_la0"), F.col("_flo"), R),
            "_far_b": haversine_km(lat, lng, F.col("_la1"), F.col("_flo"), R),
            "_near": haversine_km(lat, lng, F.col("_cla"), F.col("_clo"), R),
            "_exact": haversine_km(lat, lng, F.col("_glat"), F.col("_glng"), R),
        }
    )
    level0 = F.col("_level") == 0
    trusted = r <= PYRAMID_MAX_RADIUS_KM
    far = F.greatest(F.col("_far_a"), F.col("_far_b"))
    inside = F.when(level0, F.col("_exact") <= r).otherwise(trusted & (far <= r - INSIDE_MARGIN_KM))
    beyond = F.when(level0, F.col("_exact") > r).otherwise(
        trusted & (F.col("_near") > r * (1 + BEYOND_SHARE) + BEYOND_SLACK_KM)
    )
    state = F.when(inside, F.lit("in")).when(beyond, F.lit("out")).otherwise(F.lit("split"))
    return df.withColumn("_state", state)


def radius_sums(frontier: DataFrame, cells: DataFrame, keys: list[str], levels: int, cfg: RiskConfig = DEFAULT):
    """Per probe key: count, score tenths, max score and totals of the cells within
    its radius. `frontier` holds keys, lat, lng, radius_km and each probe's starting
    tiles (_level, _ti, _tj)."""
    pyramid = stage(tile_pyramid(cells, levels), "pyramid")
    probe_cols = [*keys, "lat", "lng", "radius_km"]
    start = stage(frontier.select(*probe_cols, "_level", "_ti", "_tj"), "frontier")
    kids = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(c).alias("c")) for a in (0, 1) for c in (0, 1)])
    taken, children = [], None
    for level in range(levels, -1, -1):
        here = start.filter(F.col("_level") == level)
        if children is not None:
            here = here.unionByName(children)
        tiles = pyramid.filter(F.col("_level") == level)
        if level_bound(cfg, level) <= BROADCAST_TILES:
            # Size proven by the box: the frontier flows through without a shuffle.
            tiles = F.broadcast(tiles)
        classified = _classify(here.join(tiles, ["_level", "_ti", "_tj"]), cfg)
        seen = stage(classified.select(*probe_cols, "_ti", "_tj", "_state", *SUMS), "frontier")
        taken.append(seen.filter(F.col("_state") == "in").select(*keys, *SUMS))
        children = (
            seen.filter(F.col("_state") == "split")
            .select(*probe_cols, F.explode(kids).alias("_k"), "_ti", "_tj")
            .select(
                *probe_cols,
                F.lit(level - 1).alias("_level"),
                (F.col("_ti") * 2 + F.col("_k.a")).alias("_ti"),
                (F.col("_tj") * 2 + F.col("_k.c")).alias("_tj"),
            )
        )
    parts = taken[0]
    for p in taken[1:]:
        parts = parts.unionByName(p)
    sums = parts.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("_n"),
        F.sum("_t").cast("long").alias("_t"),
        F.max("_max").alias("_max"),
        F.sum("_acc").cast("long").alias("_acc"),
        F.sum("_deaths").cast("long").alias("_deaths"),
        F.sum("_inj").cast("long").alias("_inj"),
    )
    return stage(sums, "radius-sums")
