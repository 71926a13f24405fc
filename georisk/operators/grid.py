"""Risk grid: accidents aggregated per cell and scored against the worst cell.

All cell measures are computed in one `groupBy` on the integer cell indexes, so the
whole grid costs one shuffle after map-side partial aggregation; a hot cell holding
a large share of all accidents is combined in each task before it is shuffled. The
largest raw score is a one-row aggregate joined back by broadcast, which keeps the
grid distributed (no unpartitioned window).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georisk.config import DEFAULT, FATAL_CLASS, INJURY_CLASS, INTERSECTION_ROAD, RAIN_WEATHER, RiskConfig
from georisk.functions import centre, normalised_score, raw_score, risk_level

CELL_KEYS = ("lat_idx", "lng_idx")

GRID_COLUMNS = (
    "grid_lat",
    "grid_lng",
    "total_accidents",
    "total_deaths",
    "total_injuries",
    "a1_fatal_count",
    "a2_injury_count",
    "morning_count",
    "afternoon_count",
    "evening_count",
    "night_count",
    "rainy_count",
    "intersection_count",
    "sample_cause",
    "avg_speed_limit",
    "risk_score_raw",
    "risk_score",
    "risk_level",
    "active_months_str",
)

# Half-open hour bands [lo, hi) of the day.
DAYPARTS = (("night", 0, 6), ("morning", 6, 12), ("afternoon", 12, 18), ("evening", 18, 24))


def _count_when(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _hour_in(lo: int, hi: int) -> Column:
    return (F.col("hour") >= lo) & (F.col("hour") < hi)


def additive_measures() -> list[Column]:
    """Cell measures that add up across parts of the data (counts and sums)."""
    bands = {name: _count_when(_hour_in(lo, hi)).alias(f"{name}_count") for name, lo, hi in DAYPARTS}
    return [
        F.count(F.lit(1)).alias("total_accidents"),
        F.sum("deaths").cast("long").alias("total_deaths"),
        F.sum("injuries").cast("long").alias("total_injuries"),
        _count_when(F.col("severity") == FATAL_CLASS).alias("a1_fatal_count"),
        _count_when(F.col("severity") == INJURY_CLASS).alias("a2_injury_count"),
        bands["morning"],
        bands["afternoon"],
        bands["evening"],
        bands["night"],
        _count_when(F.col("weather") == RAIN_WEATHER).alias("rainy_count"),
        _count_when(F.col("road_type") == INTERSECTION_ROAD).alias("intersection_count"),
    ]


def cell_measures() -> list[Column]:
    """The per-cell measures of the published grid, as one list of aggregates."""
    return [
        *additive_measures(),
        F.min("cause").alias("sample_cause"),
        F.avg("speed_limit").alias("avg_speed_limit"),
        F.collect_set("month").alias("active_months"),
    ]


def aggregate_cells(accidents: DataFrame, cfg: RiskConfig = DEFAULT, keys: Sequence[str] = ()) -> DataFrame:
    """Unscored cells: one row per (keys, cell) with accidents, plus the raw score."""
    group = [*keys, *CELL_KEYS]
    cells = accidents.groupBy(*group).agg(*cell_measures())
    return cells.withColumn(
        "risk_score_raw",
        raw_score(F.col("total_deaths"), F.col("total_injuries"), F.col("total_accidents"), cfg),
    )


def score_cells(cells: DataFrame, cfg: RiskConfig = DEFAULT, scope: Sequence[str] = ()) -> DataFrame:
    """Add risk_score and risk_level, each cell scored against the largest raw score
    of its scope (the whole grid when `scope` is empty)."""
    if scope:
        peak = cells.groupBy(*scope).agg(F.max("risk_score_raw").alias("_max_raw"))
        joined = cells.join(peak, list(scope), "inner")
    else:
        peak = cells.agg(F.max("risk_score_raw").alias("_max_raw"))
        joined = cells.crossJoin(F.broadcast(peak))
    scored = joined.withColumn("risk_score", normalised_score(F.col("risk_score_raw"), F.col("_max_raw")))
    return scored.withColumn("risk_level", risk_level(F.col("risk_score"), cfg)).drop("_max_raw")


def with_centres(df: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Add grid_lat, grid_lng: the cell centres, index times the resolution to 6 dp."""
    return df.withColumns(
        {
            "grid_lat": centre(F.col("lat_idx"), cfg.cells_per_degree, cfg.centre_decimals),
            "grid_lng": centre(F.col("lng_idx"), cfg.cells_per_degree, cfg.centre_decimals),
        }
    )


def cell_places(accidents: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The non-empty cells with their centres and no measures."""
    return with_centres(accidents.select(*CELL_KEYS).distinct(), cfg)


def score_trend(monthly: DataFrame) -> DataFrame:
    """Change of every cell's score from one calendar month to the next.

    `monthly` has month, cell indexes, centres and risk_score. Months 1 to 12 are compared
    with the month before, where both have cells; a cell absent from one of them scores 0.0
    there. Every score is sent to its own month and the next, so one grouping pairs them."""
    scores = monthly.filter(F.col("month").between(1, 12))
    months = scores.select("month").distinct()
    compared = months.join(months.select((F.col("month") + 1).alias("month")), "month")
    roles = F.array(
        F.struct(F.col("month").alias("month"), F.lit(None).cast("double").alias("before"), F.col("risk_score").alias("now")),
        F.struct((F.col("month") + 1).alias("month"), F.col("risk_score").alias("before"), F.lit(None).cast("double").alias("now")),
    )
    sent = scores.select(*CELL_KEYS, "grid_lat", "grid_lng", F.explode(roles).alias("r")).select(
        *CELL_KEYS, "grid_lat", "grid_lng", "r.*"
    )
    paired = sent.join(F.broadcast(compared), "month", "left_semi").groupBy("month", *CELL_KEYS, "grid_lat", "grid_lng").agg(
        F.coalesce(F.max("before"), F.lit(0.0)).alias("previous_score"), F.coalesce(F.max("now"), F.lit(0.0)).alias("score")
    )
    change = F.round(F.col("score") - F.col("previous_score"), 1)
    return paired.select(
        "grid_lat", "grid_lng", "month", "previous_score", "score", change.alias("change"), (change > 0).alias("worse")
    )


def months_text(months: Column) -> Column:
    """Distinct months ascending, comma-joined; an empty set gives ""."""
    return F.array_join(F.array_sort(months), ",")


def finish_cells(cells: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Score aggregated cells and add month text and centres.

    The worst cell is read from `cells` a second time; pass a written (staged) table
    when `cells` is expensive, so the aggregation is not planned twice."""
    scored = score_cells(cells, cfg)
    scored = scored.withColumn("active_months_str", months_text(F.col("active_months"))).drop("active_months")
    return with_centres(scored, cfg)


def scored_cells(accidents: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The scored grid keeping the integer cell indexes, for joins and neighbourhoods."""
    return finish_cells(aggregate_cells(accidents, cfg), cfg)


def risk_grid(accidents: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The published risk grid: one row per non-empty cell, in the published column order."""
    return scored_cells(accidents, cfg).select(*GRID_COLUMNS)


def simple_grid(accidents: DataFrame, cfg: RiskConfig = DEFAULT, scope: Sequence[str] = ()) -> DataFrame:
    """A lighter grid (accidents, deaths, injuries, counts by severity, raw and normalised score,
    band) per (scope, cell), each scope scored against its own worst cell."""
    return with_centres(score_cells(simple_cells(accidents, cfg, scope), cfg, scope), cfg)


def simple_cells(
    accidents: DataFrame, cfg: RiskConfig = DEFAULT, scope: Sequence[str] = (), by_severity: bool = True
) -> DataFrame:
    """Unscored cells of the lighter grid, with their raw score.

    Without `by_severity` the severity column is not read and its counts are absent."""
    severity = [
        _count_when(F.col("severity") == FATAL_CLASS).alias("a1_fatal_count"),
        _count_when(F.col("severity") == INJURY_CLASS).alias("a2_injury_count"),
    ]
    cells = accidents.groupBy(*scope, *CELL_KEYS).agg(
        F.count(F.lit(1)).alias("total_accidents"),
        F.sum("deaths").cast("long").alias("total_deaths"),
        F.sum("injuries").cast("long").alias("total_injuries"),
        *(severity if by_severity else []),
    )
    return cells.withColumn(
        "risk_score_raw",
        raw_score(F.col("total_deaths"), F.col("total_injuries"), F.col("total_accidents"), cfg),
    )
