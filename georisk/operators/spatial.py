"""Location scoring: a distributed radius join between probes and grid cells.

A distance-only join would be a nested loop. Instead each probe derives the range of
cell indexes its circle can touch, and both sides meet on equi-join keys:

* every cell is listed once per tile level L (tile = index // 2^L, levels 0..Lmax),
* every probe picks the smallest level whose tiles are at least a quarter of its
  index range wide, so it explodes to at most about 5 x 5 tiles whatever its radius,
* the equi-join on (level, tile) yields candidates, and the exact great-circle
  distance keeps the cells within the radius.

Candidates per probe stay proportional to the cells its circle covers, so very large
radii no longer explode into millions of rows. The cell side grows with the number
of non-empty cells (bounded by the box at a given resolution), not with the accident
rows, and adaptive execution broadcasts it when it is small and keeps a shuffle join
with skew splitting when it is not.

Where the nearest cell itself is not asked for, sums by grid row (`row_sums`) replace the
pairs, so the cost of a probe does not grow as its circle fills with cells.

Probes with a very wide search range (see WIDE_CELLS) skip the pairs altogether:
their sums come from a tile pyramid descended along the circle's rim
(`disk_sums`), and their nearest cell from searches that widen from a few cells
until one is found, so their cost follows the rim, not the area.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georisk.config import DEFAULT, RiskConfig
from georisk.functions import exact_mean, haversine_km, risk_level, snap_index, tenths
from georisk.functions.geo import centre, lat_reach_deg, lng_reach_deg
from georisk.operators.row_sums import row_sums
from georisk.workspace import stage

PROBE_COLUMNS = ("probe_id", "lat", "lng", "radius_km", "is_valid")

LOCATION_RISK_COLUMNS = (
    "probe_id",
    "lat",
    "lng",
    "radius_km",
    "is_valid",
    "risk_score",
    "max_risk_score",
    "risk_level",
    "total_accidents",
    "total_deaths",
    "total_injuries",
    "cells_in_radius",
    "nearest_lat",
    "nearest_lng",
    "nearest_distance_km",
    "nearest_accidents",
    "nearest_risk_score",
)

NO_DATA = "NO_DATA"

# Probes whose index range is at least this many cells wide use the tile pyramid.
# Each pyramid level is one more join, so narrower probes are cheaper as plain pairs.
WIDE_CELLS = 1024


def validate_probes(locations: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Effective radius (NULL means the default) and validity of each request.

    A probe is valid when lat and lng are non-NULL and not NaN. Radius and coordinates
    are not range checked; a negative or NaN radius simply matches no cell."""
    lat, lng = F.col("lat"), F.col("lng")
    valid = lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)
    return locations.withColumns(
        {
            "radius_km": F.coalesce(F.col("radius_km"), F.lit(cfg.default_radius_km)),
            "is_valid": valid,
        }
    )


def _extent(cfg: RiskConfig) -> tuple[int, int, int, int]:
    cpd, box = cfg.cells_per_degree, cfg.box
    return (
        math.floor(box.lat_min * cpd) - 1,
        math.ceil(box.lat_max * cpd) + 1,
        math.floor(box.lng_min * cpd) - 1,
        math.ceil(box.lng_max * cpd) + 1,
    )


def _max_level(cfg: RiskConfig) -> int:
    lat_lo, lat_hi, lng_lo, lng_hi = _extent(cfg)
    widest = max(lat_hi - lat_lo + 1, lng_hi - lng_lo + 1)
    return max(0, math.ceil(math.log2(widest / 4.0)))


def _clip(c: Column, lo: int, hi: int) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def _tile(idx: Column, level: Column) -> Column:
    return F.floor(idx / F.pow(F.lit(2.0), level)).cast("long")


def cell_tiles(cells: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Each cell once per tile level, keyed by (_level, _ti, _tj)."""
    levels = F.sequence(F.lit(0), F.lit(_max_level(cfg)))
    tiled = cells.withColumn("_level", F.explode(levels))
    return tiled.withColumns(
        {"_ti": _tile(F.col("lat_idx"), F.col("_level")), "_tj": _tile(F.col("lng_idx"), F.col("_level"))}
    )


def probe_ranges(probes: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Searchable probes with the cell index range their circle can touch (clipped to
    the box), the range's width in cells, the tile level of their search and whether the
    circle may reach around a pole or the antimeridian."""
    cpd, lmax = cfg.cells_per_degree, _max_level(cfg)
    lat_lo, lat_hi, lng_lo, lng_hi = _extent(cfg)
    r = F.col("radius_km")
    searchable = F.col("is_valid") & r.isNotNull() & ~F.isnan(r) & (r >= 0)
    dlat = lat_reach_deg(r, cfg.earth_radius_km)
    dlng = lng_reach_deg(F.col("lat"), r, cfg.earth_radius_km)
    lat = F.col("lat")
    lng = F.col("lng")
    # Infinite and huge values are brought near the box before they become whole numbers.
    index = lambda degrees, lo, hi: F.greatest(F.least(degrees * cpd, F.lit(hi + 3.0)), F.lit(lo - 3.0))
    # Past a pole or the antimeridian a circle comes back elsewhere: search the whole box there.
    over_pole = F.abs(lat) > 90
    around = dlng.isNull() | over_pole | (lng - dlng < -180) | (lng + dlng > 180)
    lo_i = F.when(over_pole, F.lit(lat_lo)).otherwise(_clip(F.floor(index(lat - dlat, lat_lo, lat_hi)) - 1, lat_lo, lat_hi))
    hi_i = F.when(over_pole, F.lit(lat_hi)).otherwise(_clip(F.ceil(index(lat + dlat, lat_lo, lat_hi)) + 1, lat_lo, lat_hi))
    lo_j = F.when(around, F.lit(lng_lo)).otherwise(_clip(F.floor(index(lng - dlng, lng_lo, lng_hi)) - 1, lng_lo, lng_hi))
    hi_j = F.when(around, F.lit(lng_hi)).otherwise(_clip(F.ceil(index(lng + dlng, lng_lo, lng_hi)) + 1, lng_lo, lng_hi))
    ranged = probes.filter(searchable).withColumns(
        {"_lo_i": lo_i.cast("long"), "_hi_i": hi_i.cast("long"), "_lo_j": lo_j.cast("long"), "_hi_j": hi_j.cast("long")}
    )
    # A probe whose reach misses the box entirely clips to an empty or one-sided range;
    # the exact distance test removes anything left.
    ranged = ranged.filter(
        (F.col("_lo_i") <= F.col("_hi_i"))
        & (F.col("_lo_j") <= F.col("_hi_j"))
        & (over_pole | ((lat + dlat) * cpd >= lat_lo) & ((lat - dlat) * cpd <= lat_hi))
    )
    width = F.greatest(F.col("_hi_i") - F.col("_lo_i") + 1, F.col("_hi_j") - F.col("_lo_j") + 1)
    level = F.least(F.greatest(F.ceil(F.log2(width / F.lit(4.0))), F.lit(0)), F.lit(lmax)).cast("int")
    return ranged.withColumns({"_width": width, "_level": level, "_around": around | over_pole})


def explode_tiles(ranged: DataFrame) -> DataFrame:
    """Each ranged probe once per tile of its level that its index range touches."""
    lv = F.col("_level")
    ti = F.sequence(_tile(F.col("_lo_i"), lv), _tile(F.col("_hi_i"), lv))
    tj = F.sequence(_tile(F.col("_lo_j"), lv), _tile(F.col("_hi_j"), lv))
    return ranged.withColumn("_ti", F.explode(ti)).withColumn("_tj", F.explode(tj))


def probe_tiles(probes: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Each searchable probe once per candidate tile, with its index range."""
    return explode_tiles(probe_ranges(probes, cfg)).drop("_width", "_around")


def radius_pairs(probes: DataFrame, cells: DataFrame, cfg: RiskConfig = DEFAULT, shared: tuple[str, ...] = ()) -> DataFrame:
    """All (probe, cell) pairs with the cell centre within the probe's radius.

    `probes` needs lat, lng, radius_km and is_valid (see validate_probes) plus any key
    columns; `cells` needs lat_idx, lng_idx, grid_lat, grid_lng plus any payload.
    Column names of the two sides must not clash, except for `shared` ones, which must be
    equal in both rows of a pair. Adds distance_km, unrounded."""
    pt = probe_tiles(probes, cfg)
    ct = cell_tiles(cells, cfg)
    joined = pt.join(ct, [*shared, "_level", "_ti", "_tj"], "inner")
    in_range = (
        F.col("lat_idx").between(F.col("_lo_i"), F.col("_hi_i"))
        & F.col("lng_idx").between(F.col("_lo_j"), F.col("_hi_j"))
    )
    dist = haversine_km(F.col("lat"), F.col("lng"), F.col("grid_lat"), F.col("grid_lng"), cfg.earth_radius_km)
    pairs = joined.filter(in_range).withColumn("distance_km", dist).filter(F.col("distance_km") <= F.col("radius_km"))
    return pairs.drop("_level", "_ti", "_tj", "_lo_i", "_hi_i", "_lo_j", "_hi_j")


def grid_cells_for_join(grid_cells: DataFrame) -> DataFrame:
    """The columns of a scored grid that location scoring needs."""
    return grid_cells.select(
        "lat_idx", "lng_idx", "grid_lat", "grid_lng", "total_accidents", "total_deaths", "total_injuries", "risk_score"
    )


def nearest_key(cfg: RiskConfig = DEFAULT) -> Column:
    """An exact decimal that orders pairs by distance, then by cell (grid_lat, then
    grid_lng): 1 km more than the distance, to 18 decimals, followed by a 14-digit cell number.
    A number from 1 on is never written with an exponent.

    Its minimum is a plain hash aggregate, where the minimum of a (distance, cell)
    struct would need a sort of every pair. Distances equal to 1e-18 km count as a tie."""
    cpd = cfg.cells_per_degree
    cell = (F.col("lat_idx") + F.lit(90 * cpd)) * F.lit(10**7) + (F.col("lng_idx") + F.lit(180 * cpd))
    dist = (F.col("distance_km").try_cast("decimal(23,18)") + F.lit(1).cast("decimal(1,0)")).cast("string")
    return F.concat(dist, F.lpad(cell.cast("string"), 14, "0")).try_cast("decimal(38,32)")


def attach_nearest(summary: DataFrame, cells: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Turn `_nk`/`_nd` (minimum key and distance) into the `_nearest` struct by
    looking the chosen cell up in `cells` (one equi-join row per probe)."""
    cpd = cfg.cells_per_degree
    digits = F.substring(F.col("_nk").cast("string"), -14, 14).cast("long")
    keyed = summary.withColumns(
        {
            "_nlat": (F.floor(digits / F.lit(10**7)) - F.lit(90 * cpd)).cast("long"),
            "_nlng": (F.pmod(digits, F.lit(10**7)) - F.lit(180 * cpd)).cast("long"),
        }
    )
    lookup = cells.select(
        F.col("lat_idx").alias("_nlat"),
        F.col("lng_idx").alias("_nlng"),
        F.col("grid_lat").alias("_glat"),
        F.col("grid_lng").alias("_glng"),
        F.col("total_accidents").alias("_gacc"),
        F.col("risk_score").alias("_gscore"),
    )
    joined = keyed.join(lookup, ["_nlat", "_nlng"], "left")
    nearest = F.when(
        F.col("_nk").isNotNull(),
        F.struct(
            F.col("_nd").alias("d"),
            F.col("_glat").alias("glat"),
            F.col("_glng").alias("glng"),
            F.col("_gacc").alias("acc"),
            F.col("_gscore").alias("score"),
        ),
    )
    return joined.withColumn("_nearest", nearest).drop("_nk", "_nd", "_nlat", "_nlng", "_glat", "_glng", "_gacc", "_gscore")


def summarise_pairs(pairs: DataFrame, keys: list[str], cells: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per probe key: cell count, exact score tenths, maximum score, totals and the
    nearest cell (smallest distance, ties by grid_lat then grid_lng), in one hash
    aggregation; the nearest cell's figures are then looked up in `cells`."""
    out = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(tenths(F.col("risk_score"))).alias("_t"),
        F.max("risk_score").alias("_max"),
        F.sum("total_accidents").cast("long").alias("_acc"),
        F.sum("total_deaths").cast("long").alias("_deaths"),
        F.sum("total_injuries").cast("long").alias("_inj"),
        F.min("distance_km").alias("_nd"),
        F.min(nearest_key(cfg)).alias("_nk"),
    )
    return attach_nearest(out, cells, cfg)


def summarise_rows(ranged: DataFrame, cells: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """As `summarise_pairs`, from sums by grid row; of the nearest cell only the distance is known."""
    empty = F.lit(None)
    nearest = F.struct(
        F.col("_nd").alias("d"),
        empty.cast("double").alias("glat"),
        empty.cast("double").alias("glng"),
        empty.cast("long").alias("acc"),
        empty.cast("double").alias("score"),
    )
    sums = row_sums(ranged, cells, cfg).withColumn("_nearest", nearest)
    return sums.select("probe_id", "_n", "_t", "_max", "_acc", "_deaths", "_inj", "_nearest")


def wide_nearest(wide: DataFrame, cells: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Nearest cell in range for wide probes known to have one, by widening rounds.

    Round k searches within min(radius, r0·4^k), r0 being four cell widths. A cell
    found within a round's radius is the true nearest, so each probe leaves as soon as
    one is found; search work follows the distance to the nearest cell, not the radius."""
    r0 = 4 * math.pi * cfg.earth_radius_km / 180.0 / cfg.cells_per_degree
    remaining = wide.persist()
    cached = [remaining]
    found = []
    k = 0
    while remaining.limit(1).count() > 0:
        reach = r0 * 4**k
        probe = remaining.withColumn("radius_km", F.least(F.col("radius_km"), F.lit(reach)))
        pairs = radius_pairs(probe.select(*PROBE_COLUMNS), cells, cfg)
        near = pairs.groupBy("probe_id").agg(
            F.min(nearest_key(cfg)).alias("_nk"), F.min("distance_km").alias("_nd")
        ).persist()
        found.append(near)
        remaining = remaining.join(near.select("probe_id"), "probe_id", "left_anti").persist()
        cached += [near, remaining]
        k += 1
    if not found:
        schema = "probe_id long, _nk decimal(38,32), _nd double"
        out = wide.sparkSession.createDataFrame([], schema)
    else:
        out = found[0]
        for f in found[1:]:
            out = out.unionByName(f)
    written = stage(attach_nearest(out, cells, cfg), "nearest")
    for df in cached:
        df.unpersist()
    return written


def summarise_locations(
    probes: DataFrame,
    cells: DataFrame,
    cfg: RiskConfig = DEFAULT,
    wide_cells: int = WIDE_CELLS,
    nearest_cell: bool = True,
) -> DataFrame:
    """Per probe with a cell in range: count, score tenths, maximum, totals, nearest.

    Narrow probes (an index range under `wide_cells`) go through the tiled pair join, or
    through sums by grid row if `nearest_cell` is False and the nearest distance is enough;
    wide ones sum whole tiles of a pyramid and find their nearest cell by widening
    rounds, so their cost follows the circle's rim rather than its area."""
    from georisk.operators.disk_sums import radius_sums

    ranged = probe_ranges(probes, cfg)
    is_wide = F.col("_width") >= wide_cells
    narrow = ranged.filter(~is_wide)
    if nearest_cell:
        pairs = radius_pairs(narrow.select(*PROBE_COLUMNS), cells, cfg)
        narrow_summary = summarise_pairs(pairs, ["probe_id"], cells, cfg)
    else:
        narrow_summary = summarise_rows(narrow, cells, cfg)
    wide = ranged.filter(is_wide)
    if wide.limit(1).count() == 0:
        return narrow_summary
    sums =radius_sums(explode_tiles(wide), cells, ["probe_id"], _max_level(cfg), cfg)
    hit = wide.select(*PROBE_COLUMNS).join(sums.filter(F.col("_n") > 0).select("probe_id"), "probe_id")
    nearest = wide_nearest(hit, cells, cfg)
    wide_summary = sums.filter(F.col("_n") > 0).join(nearest, "probe_id", "left")
    return narrow_summary.unionByName(wide_summary)


def location_risk(
    locations: DataFrame,
    grid_cells: DataFrame,
    cfg: RiskConfig = DEFAULT,
    wide_cells: int = WIDE_CELLS,
    nearest_cell: bool = True,
) -> DataFrame:
    """One scored row per location: mean and maximum score of the cells in its
    radius, band of the rounded mean, totals, cell count and the nearest cell.

    Valid locations with no cell in range score 0.0 with level NO_DATA and zero
    counts; invalid locations get NULL results."""
    probes = validate_probes(locations, cfg).select(*PROBE_COLUMNS)
    summary = summarise_locations(probes, grid_cells_for_join(grid_cells), cfg, wide_cells, nearest_cell)
    out = probes.join(summary, "probe_id", "left")
    valid, found = F.col("is_valid"), F.col("_n").isNotNull()
    mean = exact_mean(F.col("_t"), F.col("_n"), 1, 1)

    def pick(hit: Column, miss: Column) -> Column:
        return F.when(valid & found, hit).when(valid, miss)

    return out.select(
        "probe_id",
        "lat",
        "lng",
        "radius_km",
        "is_valid",
        pick(mean, F.lit(0.0)).alias("risk_score"),
        pick(F.round("_max", 1), F.lit(None).cast("double")).alias("max_risk_score"),
        pick(risk_level(mean, cfg), F.lit(NO_DATA)).alias("risk_level"),
        pick(F.col("_acc"), F.lit(0).cast("long")).alias("total_accidents"),
        pick(F.col("_deaths"), F.lit(0).cast("long")).alias("total_deaths"),
        pick(F.col("_inj"), F.lit(0).cast("long")).alias("total_injuries"),
        pick(F.col("_n"), F.lit(0).cast("long")).alias("cells_in_radius"),
        F.round("_nearest.glat", 4).alias("nearest_lat"),
        F.round("_nearest.glng", 4).alias("nearest_lng"),
        F.round("_nearest.d", 3).alias("nearest_distance_km"),
        F.col("_nearest.acc").cast("long").alias("nearest_accidents"),
        F.round("_nearest.score", 1).alias("nearest_risk_score"),
    )


def location_pairs(locations: DataFrame, grid_cells: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """(probe_id, grid_lat, grid_lng, distance_km) for every location and cell in range."""
    probes = validate_probes(locations, cfg).select(*PROBE_COLUMNS)
    cells = grid_cells.select("lat_idx", "lng_idx", "grid_lat", "grid_lng")
    return radius_pairs(probes, cells, cfg).select("probe_id", "grid_lat", "grid_lng", "distance_km")


def nearest_cells(locations: DataFrame, grid_cells: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """For each location with a cell in range, the closest such cell."""
    probes = validate_probes(locations, cfg).select(*PROBE_COLUMNS)
    cells = grid_cells_for_join(grid_cells)
    best = summarise_locations(probes, cells, cfg)
    return best.select(
        "probe_id",
        F.round("_nearest.glat", 4).alias("grid_lat"),
        F.round("_nearest.glng", 4).alias("grid_lng"),
        F.round("_nearest.d", 3).alias("distance_km"),
        F.col("_nearest.acc").cast("long").alias("accidents"),
        F.col("_nearest.score").alias("risk_score"),
    )


def probes_without_cells(locations: DataFrame, grid_cells: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Valid locations with no grid cell within their radius (an anti join)."""
    probes = validate_probes(locations, cfg).select(*PROBE_COLUMNS)
    hits = location_pairs(locations, grid_cells, cfg).select("probe_id").distinct()
    return probes.filter("is_valid").join(hits, "probe_id", "left_anti").select("probe_id", "lat", "lng", "radius_km")


def point_cell_lookup(locations: DataFrame, grid_cells: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Snap each valid location to its cell (an equi-join on the cell indexes) and
    return the cell's figures; a cell without accidents gives 0, 0.0 and NO_DATA."""
    cpd = cfg.cells_per_degree
    probes = validate_probes(locations, cfg).filter("is_valid")
    snapped = probes.select(
        "probe_id",
        "lat",
        "lng",
        snap_index(F.col("lat"), cpd).alias("lat_idx"),
        snap_index(F.col("lng"), cpd).alias("lng_idx"),
    ).withColumns(
        {
            "grid_lat": centre(F.col("lat_idx"), cpd, cfg.centre_decimals),
            "grid_lng": centre(F.col("lng_idx"), cpd, cfg.centre_decimals),
        }
    )
    cells = grid_cells.select(
        "lat_idx", "lng_idx", F.col("total_accidents").alias("_acc"), F.col("risk_score").alias("_score"),
        F.col("risk_level").alias("_level"),
    )
    joined = snapped.join(cells, ["lat_idx", "lng_idx"], "left")
    return joined.select(
        "probe_id",
        "grid_lat",
        "grid_lng",
        haversine_km(F.col("lat"), F.col("lng"), F.col("grid_lat"), F.col("grid_lng"), cfg.earth_radius_km).alias(
            "distance_km"
        ),
        F.coalesce(F.col("_acc"), F.lit(0).cast("long")).alias("total_accidents"),
        F.coalesce(F.col("_score"), F.lit(0.0)).alias("risk_score"),
        F.coalesce(F.col("_level"), F.lit(NO_DATA)).alias("risk_level"),
    )


def account_exposure(locations: DataFrame, scored: DataFrame) -> DataFrame:
    """Per client account: requests, valid and scored requests, the exact mean score
    over valid requests (NO_DATA counts as 0.0) and HIGH requests. Map-side partial
    aggregation absorbs the few accounts that send a large share of requests."""
    rows = locations.select("probe_id", "account_id").join(scored, "probe_id")
    valid = F.col("is_valid")
    return rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(valid, F.lit(1))).alias("valid_requests"),
        F.count(F.when(valid & (F.col("cells_in_radius") > 0), F.lit(1))).alias("scored"),
        exact_mean(
            F.sum(F.when(valid, tenths(F.col("risk_score")))), F.count(F.when(valid, F.lit(1))), 1, 2
        ).alias("mean_risk_score"),
        F.count(F.when(F.col("risk_level") == "HIGH", F.lit(1))).alias("high_requests"),
    )


def cell_neighbourhood_risk(grid_cells: DataFrame, cfg: RiskConfig = DEFAULT, radius_km: float = 1.0) -> DataFrame:
    """For every cell, the cells whose centre lies within `radius_km` of its centre
    (itself included): count, exact mean score to 1 dp, maximum score, accidents."""
    probes = grid_cells.select(
        F.col("lat_idx").alias("p_lat_idx"),
        F.col("lng_idx").alias("p_lng_idx"),
        F.col("grid_lat").alias("lat"),
        F.col("grid_lng").alias("lng"),
        F.lit(float(radius_km)).alias("radius_km"),
        F.lit(True).alias("is_valid"),
    )
    pairs = radius_pairs(probes, grid_cells_for_join(grid_cells), cfg)
    out = pairs.groupBy("p_lat_idx", "p_lng_idx", "lat", "lng").agg(
        F.count(F.lit(1)).alias("neighbour_cells"),
        exact_mean(F.sum(tenths(F.col("risk_score"))), F.count(F.lit(1)), 1, 1).alias("mean_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
        F.sum("total_accidents").cast("long").alias("total_accidents"),
    )
    return out.select(
        F.col("lat").alias("grid_lat"),
        F.col("lng").alias("grid_lng"),
        "neighbour_cells",
        "mean_risk_score",
        "max_risk_score",
        "total_accidents",
    )
