"""The nearest grid cells of any location, however far away.

Locations in the same small square share a search, so its cost follows the squares that have
locations, not the locations. Tiles of cells are searched from coarse to fine. The distance from
the square's middle to the tile's, less or plus the reach of both, bounds the distance of each
location in the one to each cell in the other. Once tiles with enough cells are surely nearer, a
tile is dropped; the others are split. So a square follows a few tiles down to the cells that can
be among the nearest of its locations. Each location then ranks these few by itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georisk.config import DEFAULT, RiskConfig
from georisk.functions import haversine_km

SPLIT = 4  # a tile has SPLIT x SPLIT tiles of the next finer level
# Rounding moves distances by less than this, in km, even at the other end of the earth.
SLACK_KM = 1e-3
# A level of so many possible tiles is sent to every task; finer ones are joined by shuffling.
MOST_SENT = 500_000


def nearest_any_distance(locations: DataFrame, cells: DataFrame, count: int = 5, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The `count` nearest cells of every location with finite coordinates, ranked from 1.

    Distances are ranked to 6 decimals, ties by grid_lat, then grid_lng. `cells` is read once
    for each level, so pass a written table."""
    cpd, box, radius = cfg.cells_per_degree, cfg.box, cfg.earth_radius_km
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    # Values beyond any turn of the globe are too coarse to share a square.
    middle_of = lambda c: F.when(F.abs(c) <= 720, (F.floor(F.col(c) * cpd) + 0.5) / cpd).otherwise(F.col(c))
    probes = locations.filter(finite("lat") & finite("lng")).select(
        "probe_id", "lat", "lng", middle_of("lat").alias("mid_lat"), middle_of("lng").alias("mid_lng")
    )
    square = ["mid_lat", "mid_lng"]
    rows, columns = (math.ceil((high - low) * cpd) + 2 for low, high in ((box.lat_min, box.lat_max), (box.lng_min, box.lng_max)))
    size = SPLIT ** math.ceil(math.log(max(rows, columns) / 2, SPLIT))
    tiles_of = lambda low, high: F.explode(F.sequence(F.lit(math.floor((low * cpd - 1) / size)), F.lit(math.floor((high * cpd + 1) / size))))
    found = probes.select(*square).distinct().withColumn("ti", tiles_of(box.lat_min, box.lat_max)).withColumn("tj", tiles_of(box.lng_min, box.lng_max))
    of_square = Window.partitionBy(*square)
    inner = F.explode(F.sequence(F.lit(0), F.lit(SPLIT - 1)))
    while True:
        tiles = cells.groupBy(F.floor(F.col("lat_idx") / size).alias("ti"), F.floor(F.col("lng_idx") / size).alias("tj")).agg(F.count(F.lit(1)).alias("n"))
        tiles = F.broadcast(tiles) if (rows / size + 2) * (columns / size + 2) <= MOST_SENT else tiles
        middle = lambda tile: (F.col(tile) * size + (size - 1) / 2) / cpd
        # Nothing in a tile or square is farther from its middle than half its diagonal on a plane.
        reach = math.radians(size / 2 / cpd) * math.sqrt(2) * radius + SLACK_KM
        near = found.join(tiles, ["ti", "tj"]).withColumn("d", haversine_km(F.col("mid_lat"), F.col("mid_lng"), middle("ti"), middle("tj"), radius))
        enough = F.when(F.sum("n").over(of_square.orderBy("d")) >= count, F.col("d"))
        near = near.withColumn("enough", enough).withColumn("bound", F.min("enough").over(of_square))
        found = near.filter(F.col("bound").isNull() | (F.col("d") - reach <= F.col("bound") + reach)).select(*square, "ti", "tj")
        if size == 1:
            break
        found = found.withColumn("i", inner).withColumn("j", inner).select(
            *square, (F.col("ti") * SPLIT + F.col("i")).alias("ti"), (F.col("tj") * SPLIT + F.col("j")).alias("tj")
        )
        size //= SPLIT
    place = F.struct("grid_lat", "grid_lng", "total_accidents", "risk_score")
    places = cells.select(F.col("lat_idx").alias("ti"), F.col("lng_idx").alias("tj"), place.alias("place"))
    near = found.join(places, ["ti", "tj"]).groupBy(*square).agg(F.collect_list("place").alias("places"))

    def ranked(place: Column) -> Column:
        distance = haversine_km(F.col("lat"), F.col("lng"), place["grid_lat"], place["grid_lng"], radius)
        own = lambda *names: [place[name].alias(name) for name in names]
        order = [F.round(distance, 6).alias("order"), *own("grid_lat", "grid_lng")]
        return F.struct(*order, distance.alias("distance_km"), *own("total_accidents", "risk_score"))

    nearest = F.slice(F.array_sort(F.transform("places", ranked)), 1, count)
    return probes.join(near, square).select("probe_id", F.posexplode(nearest).alias("before", "cell")).select(
        "probe_id", (F.col("before") + 1).alias("rank"), "cell.grid_lat", "cell.grid_lng", "cell.distance_km", "cell.total_accidents", "cell.risk_score"
    )
