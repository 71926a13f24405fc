"""Sums over every cell within a radius, by rows of the grid.

A circle covers one stretch of each grid row it crosses. Running totals along the row give the
sums of a stretch from its two ends, so the work follows the circle's height and not the number
of cells in it, which grows as the grid fills.

Locations and cells meet by square tile. A tile with many locations is dealt to several groups,
each with all cells of the tile.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georisk.config import DEFAULT, RiskConfig
from georisk.functions import tenths

SIDE = 256  # rows and columns of a tile
GROUP_STRETCHES = 2_000_000  # stretches of one group, about
BATCH_STRETCHES = 200_000  # stretches measured at once
# Stretches are first taken this much longer at both ends, in cells; whether a cell so near to
# an end is in range is settled by its distance.
NEAR = 1e-3
TOTALS = ("_n", "_t", "_acc", "_deaths", "_inj")


def _distance_km(lat, lng, to_lat, to_lng, earth_km: float):
    """`haversine_km` for arrays."""
    h = np.sin(np.radians(to_lat - lat) / 2) ** 2
    h = h + np.cos(np.radians(lat)) * np.cos(np.radians(to_lat)) * np.sin(np.radians(to_lng - lng) / 2) ** 2
    h = np.where(h < 0, 0.0, np.where(h <= 1, h, 1.0))
    return 2.0 * earth_km * np.arctan2(np.sqrt(h), np.sqrt(1.0 - h))


class _Tile:
    """Running totals, highest scores and next cells along the rows of one tile."""

    def __init__(self, top: int, left: int, cells: pd.DataFrame, cfg: RiskConfig):
        self.top, self.left, self.cfg = top, left, cfg
        at = cells["lat_idx"].to_numpy() - top, cells["lng_idx"].to_numpy() - left
        self.totals = np.zeros((len(TOTALS), SIDE, SIDE + 1), "int64")
        for total, name in zip(self.totals, TOTALS):
            np.add.at(total, (at[0], at[1] + 1), cells[name].to_numpy())
        self.totals.cumsum(axis=2, out=self.totals)
        highest = np.full((SIDE, SIDE), -np.inf)
        np.maximum.at(highest, at, cells["_max"].to_numpy())
        filled = np.zeros((SIDE, SIDE), bool)
        filled[at] = True
        self.cells = np.nonzero(filled)
        # Level k holds the highest score of 2^k cells from each column on.
        levels = [highest]
        while (reach := 2 ** (len(levels) - 1)) < SIDE:
            longer = levels[-1].copy()
            np.maximum(longer[:, :-reach], levels[-1][:, reach:], out=longer[:, :-reach])
            levels.append(longer)
        self.highest = np.stack(levels)
        columns = np.arange(SIDE)
        self.before = np.maximum.accumulate(np.where(filled, columns, -1), axis=1)
        after = np.minimum.accumulate(np.where(filled, columns, SIDE)[:, ::-1], axis=1)[:, ::-1]
        self.after = np.pad(after, ((0, 0), (0, 1)), constant_values=SIDE)

    def centre(self, index):
        return np.round(index / self.cfg.cells_per_degree, self.cfg.centre_decimals)

    def ends(self, p: dict, row):
        """First and last column, in the whole grid, of the stretch within the radius."""
        earth, cpd = self.cfg.earth_radius_km, self.cfg.cells_per_degree
        row_lat = self.centre(row + self.top)
        left_over = np.sin(p["radius_km"] / (2 * earth)) ** 2 - np.sin(np.radians(row_lat - p["lat"]) / 2) ** 2
        share = left_over / (np.cos(np.radians(p["lat"])) * np.cos(np.radians(row_lat)))
        half = np.degrees(2 * np.arcsin(np.sqrt(np.clip(share, 0.0, 1.0))))
        found = []
        for side, whole in ((-1, np.ceil), (1, np.floor)):
            exact = (p["lng"] + side * half) * cpd
            column = whole(exact + side * NEAR)
            near = np.flatnonzero(np.abs(exact - column) <= 2 * NEAR)
            distance = _distance_km(p["lat"][near], p["lng"][near], row_lat[near], self.centre(column[near]), earth)
            column[near] -= side * (distance > p["radius_km"][near])
            found.append(column.astype("int64"))
        return found

    def sums(self, p: dict, probe, nth) -> pd.DataFrame | None:
        """Sums of each probe's stretches, if any has a cell. `p` has the probe's values for every stretch, `probe` its
        number and `nth` the stretch's place among those of the probe."""
        row = np.maximum(p["_lo_i"], self.top) - self.top + nth
        first, last = np.empty_like(row), np.empty_like(row)
        plain = ~p["_around"]
        first[plain], last[plain] = self.ends({name: v[plain] for name, v in p.items()}, row[plain])
        if not plain.all():
            # Around a pole or the antimeridian every cell is a stretch of its own.
            q = {name: v[~plain] for name, v in p.items()}
            row[~plain], column = self.cells[0][nth[~plain]], self.cells[1][nth[~plain]] + self.left
            distance = _distance_km(
                q["lat"], q["lng"], self.centre(row[~plain] + self.top), self.centre(column), self.cfg.earth_radius_km
            )
            first[~plain], last[~plain] = column, column - (distance > q["radius_km"])
        first = np.maximum(np.maximum(first, p["_lo_j"]), self.left) - self.left
        last = np.minimum(np.minimum(last, p["_hi_j"]), self.left + SIDE - 1) - self.left
        some = np.flatnonzero(first <= last)
        some = some[self.totals[0][row[some], last[some] + 1] > self.totals[0][row[some], first[some]]]
        if not len(some):
            return None
        row, first, last, probe = row[some], first[some], last[some], probe[some]
        lat, lng = p["lat"][some], p["lng"][some]
        starts = np.flatnonzero(np.diff(probe, prepend=-1))
        out = {"probe": probe[starts]}
        for total, name in zip(self.totals, TOTALS):
            out[name] = np.add.reduceat(total[row, last + 1] - total[row, first], starts)
        level = np.frexp(last - first + 1)[1] - 1
        highest = np.maximum(self.highest[level, row, first], self.highest[level, row, last + 1 - 2**level])
        out["_max"] = np.maximum.reduceat(highest, starts)
        # The nearest cell of a stretch is the last one up to the probe's column or the first one after it.
        here = np.clip(np.floor(np.clip(lng, -1e6, 1e6) * self.cfg.cells_per_degree) - self.left, first, last).astype("int64")
        before, after = self.before[row, here], self.after[row, here + 1]
        away = lambda column, inside: np.where(inside, np.abs(self.centre(column + self.left) - lng), np.inf)
        nearest = np.where(away(before, before >= first) <= away(after, after <= last), before, after)
        distance = _distance_km(
            lat, lng, self.centre(row + self.top), self.centre(nearest + self.left), self.cfg.earth_radius_km
        )
        out["_nd"] = np.minimum.reduceat(distance, starts)
        return pd.DataFrame(out)


def _tile_summary(cfg: RiskConfig) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    names = ["probe_id", *TOTALS, "_max", "_nd"]

    def summary(key: tuple, probes: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        if probes.empty or cells.empty:
            return pd.DataFrame(columns=names)
        tile = _Tile(int(key[0]) * SIDE, int(key[1]) * SIDE, cells, cfg)
        ids = probes["probe_id"].to_numpy()
        values = {name: probes[name].to_numpy() for name in probes.columns if name != "probe_id"}
        rows = np.minimum(values["_hi_i"], tile.top + SIDE - 1) - np.maximum(values["_lo_i"], tile.top) + 1
        stretches = np.where(values["_around"], len(tile.cells[0]), rows)
        ends = np.cumsum(stretches)
        found, start = [], 0
        while start < len(ids):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + BATCH_STRETCHES, "right")))
            probe = np.repeat(np.arange(start, stop), stretches[start:stop])
            nth = np.arange(done, ends[stop - 1]) - (ends - stretches)[probe]
            with np.errstate(invalid="ignore"):
                sums = tile.sums({name: v[probe] for name, v in values.items()}, probe, nth)
            if sums is not None:
                found.append(sums)
            start = stop
        if not found:
            return pd.DataFrame(columns=names)
        out = pd.concat(found, ignore_index=True)
        out["probe_id"] = ids[out["probe"].to_numpy()]
        return out[names]

    return summary


def row_sums(ranged: DataFrame, cells: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per probe_id with a cell in range: count, score tenths, maximum score, totals and the
    smallest distance. `ranged` holds probes with their index ranges (see `probe_ranges`)."""
    touched = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / SIDE), F.floor(F.col(high) / SIDE)))
    # Sums without an id belong to no location.
    asked = (
        ranged.filter(F.col("probe_id").isNotNull())
        .select("probe_id", "lat", "lng", "radius_km", "_lo_i", "_hi_i", "_lo_j", "_hi_j", "_around")
        .withColumn("_ti", touched("_lo_i", "_hi_i"))
        .withColumn("_tj", touched("_lo_j", "_hi_j"))
    )
    rows = F.least("_hi_i", F.col("_ti") * SIDE + SIDE - 1) - F.greatest("_lo_i", F.col("_ti") * SIDE) + 1
    stretches = F.when(F.col("_around"), F.lit(SIDE * SIDE)).otherwise(rows)
    # One row for each tile of the box.
    parts = F.broadcast(asked.groupBy("_ti", "_tj").agg(F.ceil(F.sum(stretches) / GROUP_STRETCHES).alias("_parts")))
    placed = cells.select(
        "lat_idx",
        "lng_idx",
        F.lit(1).cast("long").alias("_n"),
        tenths(F.col("risk_score")).alias("_t"),
        F.col("total_accidents").alias("_acc"),
        F.col("total_deaths").alias("_deaths"),
        F.col("total_injuries").alias("_inj"),
        F.col("risk_score").alias("_max"),
        F.floor(F.col("lat_idx") / SIDE).alias("_ti"),
        F.floor(F.col("lng_idx") / SIDE).alias("_tj"),
    )
    group = ["_ti", "_tj", "_part"]
    asked = asked.join(parts, ["_ti", "_tj"]).withColumn("_part", F.pmod(F.xxhash64("probe_id"), F.col("_parts")))
    placed = placed.join(parts, ["_ti", "_tj"]).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    id_type = ranged.schema["probe_id"].dataType.simpleString()
    schema = f"probe_id {id_type}, {', '.join(f'{name} long' for name in TOTALS)}, _max double, _nd double"
    by_tile = (
        asked.drop("_parts").groupBy(*group).cogroup(placed.drop("_parts").groupBy(*group)).applyInPandas(_tile_summary(cfg), schema)
    )
    sums = [F.sum(name).cast("long").alias(name) for name in TOTALS]
    return by_tile.groupBy("probe_id").agg(*sums, F.max("_max").alias("_max"), F.min("_nd").alias("_nd"))
