"""The risk grid as it stood at earlier moments.

A cell's totals only grow when accidents are loaded. So its history is a version for every load
that brought it some, valid until the next; and a grid's largest raw score is the largest of any
version so far. A request is scored from the versions valid at its moment, and no earlier grid is
ever rebuilt. Loads are cut into periods, and versions are listed by the periods they were valid in,
so that a request doesn't meet the whole history of the cells around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from georisk.config import DEFAULT, RiskConfig
from georisk.functions import exact_mean, normalised_score, raw_score, risk_level, tenths
from georisk.operators.grid import CELL_KEYS, with_centres
from georisk.operators.spatial import NO_DATA, PROBE_COLUMNS, radius_pairs, validate_probes
from georisk.workspace import stage

PERIODS = 128  # with no more loads than that, each has its own period

LEVELS = ("HIGH", "MEDIUM", "LOW", NO_DATA)


def cell_versions(accidents: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Every cell's raw score from valid_from (a load) until valid_to (NULL: still valid)."""
    loads = accidents.groupBy(*CELL_KEYS, "loaded_at").agg(
        F.count(F.lit(1)).alias("accidents"), F.sum("deaths").alias("deaths"), F.sum("injuries").alias("injuries")
    )
    order = Window.partitionBy(*CELL_KEYS).orderBy("loaded_at")
    so_far = lambda c: F.sum(c).over(order)
    return loads.select(
        *CELL_KEYS, F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(order).alias("valid_to"),
        raw_score(so_far("deaths"), so_far("injuries"), so_far("accidents"), cfg).alias("raw"),
    )


def load_peaks(versions: DataFrame) -> DataFrame:
    """Every load with the largest raw score so far, valid from peak_from until peak_to, and its period.

    There is one row for each load, a few a month, so they are put in order together."""
    order = Window.orderBy("peak_from")
    loads = versions.groupBy(F.col("valid_from").alias("peak_from")).agg(F.max("raw").alias("raw"))
    return loads.select(
        "peak_from", F.lead("peak_from").over(order).alias("peak_to"), F.max("raw").over(order).alias("peak"),
        F.ntile(PERIODS).over(order).alias("period"),
    )


def by_day(peaks: DataFrame, until: DataFrame) -> DataFrame:
    """`peaks`, once for every `day` they were valid on.

    `until` has one row with the last day needed, as `last_day`."""
    first = F.to_date("peak_from")
    last = F.greatest(first, F.coalesce(F.to_date("peak_to"), F.col("last_day")))
    return peaks.crossJoin(F.broadcast(until)).select(*peaks.columns, F.explode(F.sequence(first, last)).alias("day"))


def by_period(versions: DataFrame, peaks: DataFrame) -> DataFrame:
    """`versions`, once for every `period` they were valid in."""
    begun = peaks.select(F.col("peak_from").alias("valid_from"), F.col("period").alias("first"))
    ended = peaks.filter("peak_to is not null").select(F.col("peak_to").alias("valid_to"), F.col("period").alias("last"))
    listed = versions.join(begun, "valid_from").join(ended, "valid_to", "left")
    latest = F.broadcast(peaks.agg(F.max("period").alias("latest")))
    periods = F.sequence("first", F.coalesce("last", "latest"))
    return listed.crossJoin(latest).select(*versions.columns, F.explode(periods).alias("period"))


def replayed(locations: DataFrame, versions: DataFrame, scored: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Score, level and cells of every location when it was requested, and its `scored` ones now."""
    probes = validate_probes(locations, cfg).select(*PROBE_COLUMNS, "requested_at", F.to_date("requested_at").alias("day"))
    peaks = stage(load_peaks(versions), "load-peaks")
    days = by_day(peaks, locations.agg(F.max(F.to_date("requested_at")).alias("last_day")))
    within = lambda start, end: (F.col("requested_at") >= F.col(start)) & (F.col(end).isNull() | (F.col("requested_at") < F.col(end)))
    known = probes.join(days, "day").filter(within("peak_from", "peak_to")).drop("day", "peak_from", "peak_to")
    states = by_period(with_centres(versions, cfg), peaks)
    pairs = radius_pairs(known, states, cfg, shared=("period",)).filter(within("valid_from", "valid_to"))
    sums = pairs.groupBy("probe_id").agg(
        F.count(F.lit(1)).alias("cells"), F.sum(tenths(normalised_score(F.col("raw"), F.col("peak")))).alias("tenths")
    )
    valid, mean = F.col("is_valid"), exact_mean(F.col("tenths"), F.col("cells"), 1, 1)
    level = F.when(F.col("cells").isNotNull(), risk_level(mean, cfg)).otherwise(NO_DATA)
    now = scored.select("probe_id", "is_valid", F.col("risk_score").alias("score_now"), F.col("risk_level").alias("level_now"))
    return now.join(sums, "probe_id", "left").select(
        "probe_id",
        F.when(valid, F.coalesce(mean, F.lit(0.0))).alias("score_then"),
        F.when(valid, level).alias("level_then"),
        F.when(valid, F.coalesce("cells", F.lit(0))).cast("long").alias("cells_then"),
        "score_now",
        "level_now",
        F.when(valid, level != F.col("level_now")).alias("level_changed"),
    )


def backtest(before: DataFrame, accidents: DataFrame) -> DataFrame:
    """Cells of each level of the grid `before`, and the later `accidents` that fell into them.

    Accidents in cells that the grid lacks count under NO_DATA. Every level has a row."""
    later = accidents.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("accidents"), F.sum("deaths").alias("deaths"), F.sum("injuries").alias("injuries")
    )
    graded = before.select(*CELL_KEYS, "risk_level").join(later, [*CELL_KEYS], "full_outer")
    by_level = graded.groupBy(F.coalesce("risk_level", F.lit(NO_DATA)).alias("risk_level")).agg(
        F.count(F.lit(1)).alias("cells"), *[F.sum(c).alias(c) for c in ("accidents", "deaths", "injuries")]
    )
    levels = accidents.sparkSession.createDataFrame([(level,) for level in LEVELS], "risk_level string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    rows = levels.join(by_level, "risk_level", "left").select(
        "risk_level", count("cells").alias("cells"), *[count(c).alias(f"later_{c}") for c in ("accidents", "deaths", "injuries")]
    )
    ratio = lambda n, of: F.when(of > 0, n / of)
    every = F.sum("later_accidents").over(Window.partitionBy())
    return rows.withColumns(
        {
            "accident_share": ratio(F.col("later_accidents"), every),
            "accidents_per_cell": ratio(F.col("later_accidents"), F.col("cells")),
        }
    )
