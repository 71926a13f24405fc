"""Statistics tables over the accidents and the grid.

Every table is a `groupBy` with map-side partial aggregation, so a skewed group (one
police unit carries a tenth of all rows) is combined before the shuffle. Published
orders carry a full tie-break so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georisk.config import DEFAULT, FATAL_CLASS, RiskConfig
from georisk.functions import exact_mean, tenths
from georisk.operators.clean import typed_party_rows
from georisk.operators.grid import DAYPARTS

CITY_COLUMNS = ("city", "total_accidents", "total_deaths", "total_injuries", "avg_speed_limit")


def _sum_long(c: str) -> Column:
    return F.sum(c).cast("long")


def _count_when(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def with_city(accidents: DataFrame) -> DataFrame:
    """Accidents whose police unit names a city; the others are left out."""
    return accidents.filter(F.col("city") != "")


def city_stats(accidents: DataFrame) -> DataFrame:
    """Totals and mean speed limit per city, descending accidents, ties by city."""
    out = with_city(accidents).groupBy("city").agg(
        F.count(F.lit(1)).alias("total_accidents"),
        _sum_long("deaths").alias("total_deaths"),
        _sum_long("injuries").alias("total_injuries"),
        F.avg("speed_limit").alias("avg_speed_limit"),
    )
    return out.orderBy(F.desc("total_accidents"), F.asc("city"))


def hourly_stats(accidents: DataFrame) -> DataFrame:
    """Accidents, deaths and injuries per hour value, NULL hour first."""
    out = accidents.groupBy("hour").agg(
        F.count(F.lit(1)).alias("accident_count"),
        _sum_long("deaths").alias("deaths"),
        _sum_long("injuries").alias("injuries"),
    )
    return out.orderBy(F.asc_nulls_first("hour"))


def cause_counts(accidents: DataFrame) -> DataFrame:
    """Accidents and deaths per exact cause text, NULL one group."""
    return accidents.groupBy("cause").agg(
        F.count(F.lit(1)).alias("count"),
        _sum_long("deaths").alias("deaths"),
    )


def cause_stats(accidents: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The most frequent causes (30 by default), ties by cause with NULL last."""
    ordered = cause_counts(accidents).orderBy(F.desc("count"), F.asc_nulls_last("cause"))
    return ordered.limit(max(cfg.top_causes, 0))


def top_cities(city_table: DataFrame, n: int = 10) -> DataFrame:
    """The first n cities of the city table in published order, with a 1-based rank."""
    top = city_table.orderBy(F.desc("total_accidents"), F.asc("city")).limit(max(n, 0))
    # The window runs over at most n rows left by the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("total_accidents"), F.asc("city")))
    return top.select(rank.cast("int").alias("rank"), *CITY_COLUMNS)


def run_totals(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Build report: raw rows, accidents, grid cells and total deaths and injuries.

    One scan: rows are counted per cell, those that are no accidents together in a group without one."""
    accident = F.col("first_party") & F.col("in_box")
    of_accidents = lambda c: F.when(accident, F.col(c))
    per_cell = typed_party_rows(raw, cfg).groupBy(of_accidents("lat_idx").alias("lat_idx"), of_accidents("lng_idx").alias("lng_idx")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(accident).alias("accidents"),
        F.sum(of_accidents("deaths")).alias("deaths"),
        F.sum(of_accidents("injuries")).alias("injuries"),
    )
    return per_cell.agg(
        F.coalesce(_sum_long("raw_rows"), F.lit(0)).alias("raw_rows"),
        F.coalesce(_sum_long("accidents"), F.lit(0)).alias("accidents"),
        F.count("lat_idx").alias("grid_cells"),
        _sum_long("deaths").alias("total_deaths"),
        _sum_long("injuries").alias("total_injuries"),
    )


def riskiest_cells(grid: DataFrame, n: int = 10) -> DataFrame:
    """The n highest-scoring cells, ties by grid_lat then grid_lng."""
    return (
        grid.orderBy(F.desc("risk_score"), F.asc("grid_lat"), F.asc("grid_lng"))
        .limit(max(n, 0))
        .select("grid_lat", "grid_lng", "total_accidents", "total_deaths", "total_injuries", "risk_score", "risk_level")
    )


def hotspots(grid: DataFrame, top: int | None = None, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The top cells by rounded risk score, shaped for the hotspot answer.

    `top` defaults to 20 and is clamped to [0, 100]; ties by grid_lat then grid_lng. A grid
    without bands or without counts by severity answers N/A and 0.
    """
    found = lambda name, absent: F.coalesce(F.col(name), F.lit(absent)) if name in grid.columns else F.lit(absent)
    n = cfg.hotspot_default if top is None else top
    n = min(max(n, 0), cfg.hotspot_cap)
    shaped = grid.select(
        F.round("grid_lat", 4).alias("grid_lat"),
        F.round("grid_lng", 4).alias("grid_lng"),
        F.round("risk_score", 1).alias("risk_score"),
        found("risk_level", "N/A").alias("risk_level"),
        "total_accidents",
        "total_deaths",
        "total_injuries",
        found("a1_fatal_count", 0).cast("long").alias("a1_fatal_count"),
        found("a2_injury_count", 0).cast("long").alias("a2_injury_count"),
    )
    return shaped.orderBy(F.desc("risk_score"), F.asc("grid_lat"), F.asc("grid_lng")).limit(n)


def _summary_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_grid_cells"),
        _sum_long("total_accidents").alias("total_accidents"),
        _sum_long("total_deaths").alias("total_deaths"),
        _sum_long("total_injuries").alias("total_injuries"),
        _sum_long("a1_fatal_count").alias("a1_fatal_accidents"),
        _sum_long("a2_injury_count").alias("a2_injury_accidents"),
    ]


def _distribution_measures(cfg: RiskConfig) -> list[Column]:
    score = F.col("risk_score")
    return [
        _count_when(score >= cfg.high_band).alias("high_risk_cells"),
        _count_when((score >= cfg.medium_band) & (score < cfg.high_band)).alias("medium_risk_cells"),
        _count_when(score < cfg.medium_band).alias("low_risk_cells"),
        exact_mean(F.sum(tenths(score)), F.count(score), 1, 2).alias("avg_risk_score"),
        F.round(F.max(score), 1).alias("max_risk_score"),
    ]


def dataset_summary(grid: DataFrame) -> DataFrame:
    """Grid cell count and grand totals."""
    return grid.agg(*_summary_measures())


def risk_distribution(grid: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Cells per band, exact mean score to 2 dp and maximum score."""
    return grid.agg(*_distribution_measures(cfg))


def overview_report(grid: DataFrame, city_table: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """One row: summary totals, band distribution and the top cities as an array."""
    totals = grid.agg(*_summary_measures(), *_distribution_measures(cfg))
    top = city_table.orderBy(F.desc("total_accidents"), F.asc("city")).limit(max(cfg.top_cities, 0))
    # Sort key first so the collected array keeps the published order.
    entry = F.struct(
        (-F.col("total_accidents")).alias("k1"),
        F.col("city").alias("k2"),
        F.struct(*CITY_COLUMNS).alias("v"),
    )
    cities = top.agg(F.array_sort(F.collect_list(entry)).alias("_entries")).select(
        F.when(F.size("_entries") > 0, F.transform("_entries", lambda e: e["v"])).alias("top_cities")
    )
    return totals.crossJoin(cities)


def measures_by(accidents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Accidents, deaths, injuries and A1 accidents per key combination, NULL a value."""
    return accidents.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("accidents"),
        _sum_long("deaths").alias("deaths"),
        _sum_long("injuries").alias("injuries"),
        _count_when(F.col("severity") == FATAL_CLASS).alias("a1_accidents"),
    )


def monthly_stats(accidents: DataFrame) -> DataFrame:
    return measures_by(accidents, ["month"])


def daypart_of() -> Column:
    expr = F.lit("unknown")
    for name, lo, hi in reversed(DAYPARTS):
        expr = F.when((F.col("hour") >= lo) & (F.col("hour") < hi), F.lit(name)).otherwise(expr)
    return expr


def daypart_stats(accidents: DataFrame) -> DataFrame:
    """Accidents per daypart; NULL and out-of-range hours are `unknown`."""
    return measures_by(accidents.withColumn("daypart", daypart_of()), ["daypart"]).drop("a1_accidents")


def party_type_stats(in_box: DataFrame) -> DataFrame:
    """Parties per road-user class over in-box rows of any party order."""
    return in_box.groupBy("party_type").agg(
        F.count(F.lit(1)).alias("parties"),
        _count_when(F.col("first_party")).alias("first_parties"),
        F.sum(F.when(F.col("first_party"), F.col("deaths")).otherwise(F.lit(0))).cast("long").alias("first_party_deaths"),
    )


def party_age_stats(in_box: DataFrame) -> DataFrame:
    """Parties per ten-year age band; NULL and negative ages form the NULL band."""
    age = F.col("party_age")
    band = F.when(age >= 0, (F.floor(age / 10) * 10).cast("int"))
    return in_box.withColumn("age_band", band).groupBy("age_band").agg(
        F.count(F.lit(1)).alias("parties"),
        _count_when(F.col("first_party")).alias("first_parties"),
    )


def city_hourly_matrix(accidents: DataFrame) -> DataFrame:
    return with_city(accidents).groupBy("city", "hour").agg(
        F.count(F.lit(1)).alias("accidents"), _sum_long("deaths").alias("deaths")
    )


def city_top_cause(accidents: DataFrame) -> DataFrame:
    """Most frequent non-NULL cause per city, ties by smallest text, with city totals.

    Two aggregations, no window: (city, cause) counts, then per city the minimum of
    (-count, cause) picks the winner."""
    per_cause = with_city(accidents).groupBy("city", "cause").agg(F.count(F.lit(1)).alias("n"))
    pick = F.min(F.when(F.col("cause").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("cause").alias("c"))))
    out = per_cause.groupBy("city").agg(pick.alias("top"), F.sum("n").cast("long").alias("city_accidents"))
    return out.filter(F.col("top").isNotNull()).select(
        "city",
        F.col("top.c").alias("top_cause"),
        (-F.col("top.neg")).cast("long").alias("cause_accidents"),
        "city_accidents",
    )


def cell_hour_counts(accidents: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    from georisk.operators.grid import with_centres

    counts = accidents.filter(F.col("hour").isNotNull()).groupBy("lat_idx", "lng_idx", "hour").agg(
        F.count(F.lit(1)).alias("accidents"),
        _sum_long("deaths").alias("deaths"),
        _sum_long("injuries").alias("injuries"),
    )
    return with_centres(counts, cfg).select("grid_lat", "grid_lng", "hour", "accidents", "deaths", "injuries")


def city_monthly_trend(accidents: DataFrame) -> DataFrame:
    """Accidents per (city, month) with the running total through the year.

    The window is partitioned by city over the small aggregated table."""
    per_month = (
        with_city(accidents)
        .filter(F.col("month").isNotNull())
        .groupBy("city", "month")
        .agg(F.count(F.lit(1)).alias("accidents"), _sum_long("deaths").alias("deaths"))
    )
    running = Window.partitionBy("city").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("cumulative_accidents", F.sum("accidents").over(running).cast("long"))


def fatal_cells(grid: DataFrame) -> DataFrame:
    """Cells with a fatal accident ranked by deaths, then accidents; ties share a rank.

    The rank is computed over distinct (deaths, accidents) pairs, a table far smaller
    than the grid, then joined back; the cells themselves stay distributed."""
    fatal = grid.filter(F.col("a1_fatal_count") >= 1)
    pairs = fatal.groupBy("total_deaths", "total_accidents").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(F.desc("total_deaths"), F.desc("total_accidents")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = pairs.withColumn("rank", (F.coalesce(F.sum("_n").over(order), F.lit(0)) + 1).cast("int")).drop("_n")
    return fatal.join(ranks, ["total_deaths", "total_accidents"]).select(
        "grid_lat", "grid_lng", "a1_fatal_count", "total_deaths", "total_accidents", "risk_score", "rank"
    )
