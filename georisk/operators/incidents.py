"""Whole accidents rebuilt from their parties, and how accidents and parties relate.

The parties of an accident share its date, time and place; there is no accident id. Copies of a
record count once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georisk.config import DEFAULT, RiskConfig
from georisk.functions import haversine_km
from georisk.operators.clean import accident_rows, typed_party_rows

SHARED = ("occur_date", "time_hhmmss", "location_text")
# Groups of accidents are so many searches long and wide.
SEARCHES_LONG = 48
TILES_WIDE = 25
PAIRS_AT_ONCE = 1 << 19
TIME_OF_DAY = r"^([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$"


def padded_time() -> Column:
    """The time text with leading zeros up to six characters; longer text stays."""
    time = F.col("time_hhmmss")
    return F.when(F.length(time) < 6, F.lpad(time, 6, "0")).otherwise(time)


def accident_parties(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The distinct party rows; `alone` tells rows apart that lack a field accidents are matched by."""
    typed = typed_party_rows(raw, cfg).withColumn("time_hhmmss", padded_time())
    incomplete = F.greatest(*[F.col(c).isNull() for c in SHARED])
    return typed.select(
        "record_id", *SHARED, F.when(incomplete, F.col("record_id")).alias("alone"),
        "party_type", "first_party", "deaths", "injuries", "in_box",
    ).distinct()


def accidents_by_type(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """One row per accident; `types` lists its (party_type, parties) in order.

    Parties are counted by type first, so only an accident's few types are ever gathered."""
    found = accident_parties(raw, cfg).groupBy(*SHARED, "alone", "party_type").agg(
        F.min("record_id").alias("record_id"), F.count(F.lit(1)).alias("n"), F.count_if("first_party").alias("firsts"),
        F.max("deaths").alias("deaths"), F.max("injuries").alias("injuries"), F.max("in_box").alias("in_box"),
    )
    typed = F.when(F.col("party_type").isNotNull(), F.struct("party_type", "n"))
    return found.groupBy(*SHARED, "alone").agg(
        F.min("record_id").alias("accident_id"), F.sum("n").alias("parties"), F.sum("firsts").alias("first_parties"),
        F.array_sort(F.collect_list(typed)).alias("types"),
        F.max("deaths").alias("deaths"), F.max("injuries").alias("injuries"), F.max("in_box").alias("in_box"),
    )


def whole_accidents(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Accidents with their number of parties, also those without or with two first parties."""
    return accidents_by_type(raw, cfg).select(
        "accident_id", *SHARED, "parties", "first_parties", F.array_join("types.party_type", "+").alias("party_types"),
        "deaths", "injuries", "in_box",
    )


def collision_matrix(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Accidents, fatal ones, deaths and injuries for every two types of road user that met.

    A type meets itself only where two parties carry it; a lone party has no second type."""
    pair = lambda a, b: F.struct(a["party_type"].alias("type_a"), b.alias("type_b"))

    def partners(a: Column) -> Column:
        same = lambda b: (b["party_type"] == a["party_type"]) & (b["n"] > 1)
        others = F.filter("types", lambda b: (b["party_type"] > a["party_type"]) | same(b))
        return F.transform(others, lambda b: pair(a, b["party_type"]))

    alone = F.transform("types", lambda a: pair(a, F.lit(None).cast("string")))
    met = F.when(F.col("parties") == 1, alone).otherwise(F.flatten(F.transform("types", partners)))
    pairs = accidents_by_type(raw, cfg).filter("in_box").select(F.explode(met).alias("pair"), "deaths", "injuries")
    return pairs.groupBy("pair.type_a", "pair.type_b").agg(
        F.count(F.lit(1)).alias("accidents"), F.count_if(F.col("deaths") > 0).alias("fatal_accidents"),
        F.sum("deaths").alias("deaths"), F.sum("injuries").alias("injuries"),
    )


def repaired_rows(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """First-party rows outside the box, with `method`, `donor_id` and, where found, better coordinates.

    Swapped fields are exchanged; otherwise the first other party of the accident that lies in
    the box lends its own. All raw columns stay, so the repaired rows can be cleaned again."""
    box, columns = cfg.box, [c for c in raw.columns if c not in ("lat", "lng")]
    typed = typed_party_rows(raw, cfg).withColumn("padded", padded_time())
    donors = typed.filter("in_box").groupBy("occur_date", "padded", "location_text").agg(
        F.min(F.struct("record_id", "lat_text", "lng_text")).alias("donor")
    )
    swapped = F.col("coords_parse") & F.col("lng").between(box.lat_min, box.lat_max) & F.col("lat").between(box.lng_min, box.lng_max)
    method = F.when(swapped, "swapped").when(F.col("donor").isNotNull(), "party").otherwise("none")
    typed = typed.filter(F.col("first_party") & ~F.col("in_box")).withColumn("swapped", F.coalesce(swapped, F.lit(False)))
    place = lambda own, other: F.when(F.col("swapped"), F.col(other)).otherwise(F.col(f"donor.{own}"))
    lent = F.when(~F.col("swapped"), F.col("donor.record_id"))
    raw_texts = [F.col(f"{c}_text").alias(c) if f"{c}_text" in typed.columns else F.col(c) for c in columns]
    return typed.join(donors, ["occur_date", "padded", "location_text"], "left").select(
        *raw_texts, place("lat_text", "lng_text").alias("lat"), place("lng_text", "lat_text").alias("lng"),
        method.alias("method"), lent.alias("donor_id"),
    ).distinct()


def earlier_nearby(rows: pd.DataFrame, asked: np.ndarray, radius_km: float, seconds: int, earth_km: float) -> pd.DataFrame:
    """For the `asked` rows that have some: the number of earlier rows nearby, and the latest of those.

    Rows are put in order by tile and moment, latest record first. So what happened in a tile in
    the `seconds` before a row is one stretch, and its last row in range the latest."""
    stride = int(rows["tj"].max() - rows["tj"].min()) + 3
    tile = ((rows["ti"] - rows["ti"].min() + 1) * stride + rows["tj"] - rows["tj"].min() + 1).to_numpy(np.int64)
    moment = (rows["moment"] - rows["moment"].min()).to_numpy(np.int64)
    order = np.lexsort((-rows["record_id"].to_numpy(np.int64), moment, tile))
    rows, asked, tile, moment = rows.iloc[order], asked[order], tile[order], moment[order]
    span = int(moment.max()) + seconds + 1
    places, ids = tile * span + moment, rows["record_id"].to_numpy(np.int64)
    lat, lng = np.radians(rows["lat"].to_numpy()), np.radians(rows["lng"].to_numpy())
    farthest = math.sin(min(radius_km / earth_km, math.pi) / 2) ** 2
    own = np.flatnonzero(asked)
    number, latest = np.zeros(len(rows), np.int64), np.full(len(rows), -1)
    for step in [i * stride + j for i in (-1, 0, 1) for j in (-1, 0, 1)]:
        there = (tile[own] + step) * span
        start = np.searchsorted(places, there + np.maximum(moment[own] - seconds, 0))
        sizes = np.searchsorted(places, there + moment[own]) - start
        until = np.cumsum(sizes)
        for part in np.split(np.arange(len(own)), np.flatnonzero(np.diff(until // PAIRS_AT_ONCE)) + 1):
            size = sizes[part]
            a = np.repeat(own[part], size)
            b = np.arange(len(a)) + np.repeat(start[part] - np.cumsum(size) + size, size)
            half = np.sin((lat[b] - lat[a]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat[b]) * np.sin((lng[b] - lng[a]) / 2) ** 2
            a, b = a[half <= farthest], b[half <= farthest]
            number += np.bincount(a, minlength=len(rows)) if len(a) else 0
            last = np.flatnonzero(np.append(a[1:] != a[:-1], True)[: len(a)])
            a, b = a[last], b[last]
            old = latest[a]
            later = (old < 0) | (moment[b] > moment[old]) | ((moment[b] == moment[old]) & (ids[b] < ids[old]))
            latest[a[later]] = b[later]
    found = np.flatnonzero(number)
    columns = ["record_id", "moment", "lat", "lng"]
    primary = rows[columns].iloc[latest[found]].add_prefix("e_").reset_index(drop=True)
    return rows[columns].iloc[found].reset_index(drop=True).assign(earlier_accidents=number[found]).join(primary)


def secondary_accidents(raw: DataFrame, cfg: RiskConfig = DEFAULT, radius_km: float = 2.0, seconds: int = 7200) -> DataFrame:
    """Accidents with others at most `radius_km` away in the `seconds` before, and the latest of those.

    Accidents are grouped by areas and stretches of time much wider than the search; those near a
    border also go to the neighbours. So each is shuffled about once and finds all earlier ones in
    its own group, and pairs, which grow with the density of accidents, never leave a task."""
    box = cfg.box
    time, date = padded_time(), F.try_to_timestamp("occur_date", F.lit("yyyyMMdd")).cast("date")
    whole = F.col("occur_date").rlike("^[0-9]{8}$") & time.rlike(TIME_OF_DAY)
    part = lambda start: F.substring(time, start, 2).cast("long")
    moment = F.when(whole, F.datediff(date, F.lit("1970-01-01").cast("date")) * 86400 + part(1) * 3600 + part(3) * 60 + part(5))
    degrees = math.degrees(radius_km / cfg.earth_radius_km) * 1.01
    farthest = max(abs(box.lat_min), abs(box.lat_max))
    tile = lambda c, width: F.floor(F.col(c) / width)
    rows = accident_rows(raw, cfg).select("record_id", "lat", "lng", moment.alias("moment")).distinct().filter("moment is not null").select(
        "record_id", "moment", "lat", "lng", tile("lat", degrees).alias("ti"), tile("lng", degrees / math.cos(math.radians(farthest))).alias("tj"),
    )
    length = SEARCHES_LONG * seconds
    groups = lambda c, width, *steps: F.explode(F.array_distinct(F.array(*[F.floor((F.col(c) + s) / width) for s in steps])))
    sent = rows.withColumn("time_group", groups("moment", length, 0, seconds))
    sent = sent.withColumn("i_group", groups("ti", TILES_WIDE, -1, 0, 1)).withColumn("j_group", groups("tj", TILES_WIDE, -1, 0, 1))

    def of_group(rows: pd.DataFrame) -> pd.DataFrame:
        own = (rows["moment"] // length == rows["time_group"]) & (rows["ti"] // TILES_WIDE == rows["i_group"]) & (rows["tj"] // TILES_WIDE == rows["j_group"])
        return earlier_nearby(rows, own.to_numpy(), radius_km, seconds, cfg.earth_radius_km)

    found = sent.groupBy("time_group", "i_group", "j_group").applyInPandas(
        of_group, "record_id long, moment long, lat double, lng double, earlier_accidents long, e_record_id long, e_moment long, e_lat double, e_lng double"
    )
    return found.select(
        "record_id", "earlier_accidents", F.col("e_record_id").alias("primary_record_id"),
        F.floor((F.col("moment") - F.col("e_moment")) / 60).cast("int").alias("minutes_after"),
        haversine_km(F.col("lat"), F.col("lng"), F.col("e_lat"), F.col("e_lng"), cfg.earth_radius_km).alias("distance_km"),
    )
