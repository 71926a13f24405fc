"""Runnable jobs over a data folder.

Each job takes a Spark session and a folder holding the input tables as Parquet
(`party_records`, `locations`, `source_lines`) and returns the result DataFrame,
lazily, except where a job must write (publishing, quarantine, exports): those write
into a fresh folder under the session's shared checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.config import DEFAULT, FINE, RiskConfig
from georisk.functions import to_double
from georisk.operators import approx, billing, clean, clusters, grid, history, hotspot_stats, incidents, models, nearest, quality, spatial, stats
from georisk.plans.build import publish
from georisk.schemas import PUBLISHED
from georisk.sources import delivery, sinks, tables
from georisk.workspace import new_run_dir, stage

INBOX = "inbox"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.party_records(spark, data_dir)


def _accidents(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return clean.accident_rows(_raw(spark, data_dir), cfg)


def _simple_grid(
    spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT, scope=(), accidents=None, by_severity: bool = True
) -> DataFrame:
    """The lighter scored grid with cell indexes. The cell aggregates are staged once, so the
    raw rows are scanned and shuffled once although scoring reads the cells twice."""
    acc = _accidents(spark, data_dir, cfg) if accidents is None else accidents
    cells = stage(grid.simple_cells(acc, cfg, scope, by_severity), "cells")
    return grid.with_centres(grid.score_cells(cells, cfg, scope), cfg)


def _scored_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored grid without counts by severity, for jobs that need totals and scores alone."""
    return _simple_grid(spark, data_dir, by_severity=False)


# Cleaning ------------------------------------------------------------------------


def clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, in-box, first-party accident rows, one per record, with cell indexes."""
    return clean.clean_accidents(_raw(spark, data_dir))


def casualty_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths and injuries parsed from the casualty text of every record."""
    return clean.casualty_parse(_raw(spark, data_dir))


def city_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every police unit with the city it names."""
    return clean.city_extraction(_raw(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dropped raw rows with their reason to a quarantine table; return
    one (record_id, reason) row per dropped record, read back from it."""
    path = new_run_dir(spark, "quarantine")
    clean.rejected_party_rows(_raw(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select("record_id", "reason").distinct()


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows affected by each kind of defect, with their share of all rows."""
    return quality.data_quality_report(_raw(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return quality.duplicate_rows(_raw(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence month: records loaded late and the largest delay."""
    return quality.late_rows(_raw(spark, data_dir))


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, distinct records, accidents kept and load time range."""
    return quality.file_row_counts(_raw(spark, data_dir))


# Grid ----------------------------------------------------------------------------


def risk_grid_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole build, published to a fresh folder; returns the grid as published."""
    out = publish(spark, _raw(spark, data_dir), new_run_dir(spark, "published"))
    return spark.read.parquet(out.grid_parquet)


def risk_grid_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk grid at 0.001 degree, scored within that grid."""
    cells = _simple_grid(spark, data_dir, FINE)
    return cells.select(
        "grid_lat", "grid_lng", "total_accidents", "total_deaths", "total_injuries", "a1_fatal_count",
        "risk_score_raw", "risk_score", "risk_level",
    )


def monthly_risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """A grid per month, each month scored against its own worst cell."""
    acc = _accidents(spark, data_dir).filter(F.col("month").isNotNull())
    cells = _simple_grid(spark, data_dir, DEFAULT, ["month"], acc)
    return cells.select(
        "month", "grid_lat", "grid_lng",
        F.col("total_accidents").alias("accidents"),
        F.col("total_deaths").alias("deaths"),
        F.col("total_injuries").alias("injuries"),
        "risk_score_raw", "risk_score", "risk_level",
    )


def cell_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose monthly score rose or fell against the month before."""
    acc = _accidents(spark, data_dir).filter(F.col("month").between(1, 12))
    return grid.score_trend(stage(_simple_grid(spark, data_dir, DEFAULT, ["month"], acc, False), "monthly-scores"))


def score_shift(spark: SparkSession, data_dir: str, cutoff: str = "2025-07-01 00:00:00") -> DataFrame:
    """Cell scores and bands from rows loaded before the cutoff against the full grid."""
    raw = _raw(spark, data_dir)
    early = clean.accident_rows(raw.filter(F.col("loaded_at") < F.lit(cutoff).cast("timestamp")))
    before = _simple_grid(spark, data_dir, accidents=early, by_severity=False)
    after = _scored_places(spark, data_dir)
    b = before.select(
        "grid_lat", "grid_lng", F.col("risk_score").alias("score_before"),
        F.col("risk_level").alias("level_before"), F.col("total_accidents").alias("_acc_before"),
    )
    a = after.select(
        "grid_lat", "grid_lng", F.col("risk_score").alias("score_after"),
        F.col("risk_level").alias("level_after"), F.col("total_accidents").alias("_acc_after"),
    )
    both = a.join(b, ["grid_lat", "grid_lng"], "full_outer")
    added = F.coalesce(F.col("_acc_after"), F.lit(0)) - F.coalesce(F.col("_acc_before"), F.lit(0))
    return both.select(
        "grid_lat", "grid_lng", "score_before", "score_after", "level_before", "level_after",
        added.cast("long").alias("accidents_added"),
    )


def delivery_merge_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery into stored cell totals in load order, then rescore."""
    from georisk.plans.merge import merge_deliveries

    return merge_deliveries(spark, _raw(spark, data_dir), new_run_dir(spark, "merged-grid"))


def gi_star_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Getis-Ord Gi* of each cell's raw score over its 3x3 neighbourhood."""
    return hotspot_stats.gi_star(_scored_places(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected areas of adjacent HIGH and MEDIUM cells."""
    return clusters.hotspot_clusters(spark, _scored_places(spark, data_dir))


def fatal_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with fatal accidents, ranked by deaths then accidents."""
    return stats.fatal_cells(_simple_grid(spark, data_dir))


def cell_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per cell and hour of day."""
    return stats.cell_hour_counts(_accidents(spark, data_dir))


def cell_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's accidents per cell from a per-cell linear trend."""
    return models.cell_count_forecast(_accidents(spark, data_dir))


# Statistics ----------------------------------------------------------------------


def city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.city_stats(_accidents(spark, data_dir))


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.hourly_stats(_accidents(spark, data_dir))


def cause_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.cause_stats(_accidents(spark, data_dir))


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.run_totals(_raw(spark, data_dir))


def riskiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.riskiest_cells(_simple_grid(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_cities(stats.city_stats(_accidents(spark, data_dir)), DEFAULT.top_cities)


def hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.hotspots(_simple_grid(spark, data_dir))


def hotspots_older_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotspot answer from a grid published before it had bands and counts by severity."""
    return stats.hotspots(_scored_places(spark, data_dir).drop("risk_level"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.dataset_summary(_simple_grid(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.risk_distribution(_simple_grid(spark, data_dir))


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.overview_report(_simple_grid(spark, data_dir), stats.city_stats(_accidents(spark, data_dir)))


def party_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.party_type_stats(clean.in_box_rows(_raw(spark, data_dir)))


def party_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.party_age_stats(clean.in_box_rows(_raw(spark, data_dir)))


def city_hourly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.city_hourly_matrix(_accidents(spark, data_dir))


def city_top_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.city_top_cause(_accidents(spark, data_dir))


def city_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.city_monthly_trend(_accidents(spark, data_dir))


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.measures_by(_accidents(spark, data_dir), ["month"])


def severity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.measures_by(_accidents(spark, data_dir), ["severity"])


def weather_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.measures_by(_accidents(spark, data_dir), ["weather"])


def road_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.measures_by(_accidents(spark, data_dir), ["road_type"])


def speed_limit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.measures_by(_accidents(spark, data_dir), ["speed_limit"])


def weather_road_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.measures_by(_accidents(spark, data_dir), ["weather", "road_type"])


def daypart_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.daypart_stats(_accidents(spark, data_dir))


# Approximate and learned ---------------------------------------------------------


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.speed_quantiles(_accidents(spark, data_dir))


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_cells(_accidents(spark, data_dir))


def approx_risk_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.risk_percentiles(_scored_places(spark, data_dir))


def approx_top_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_causes(_accidents(spark, data_dir))


def accident_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.accident_kmeans(clean.clean_accidents(_raw(spark, data_dir)))


def severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.severity_model(_accidents(spark, data_dir).dropDuplicates(["record_id"]))


# Published tables ----------------------------------------------------------------


def _published(spark: SparkSession, data_dir: str):
    return publish(spark, _raw(spark, data_dir), new_run_dir(spark, "published"))


def grid_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid's CSV copy read back with the grid's declared types."""
    out = _published(spark, data_dir)
    return sinks.read_csv(spark, out.grid_csv, PUBLISHED["risk_grid"])


def stats_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly, cause and city tables as JSON-lines folders; return the records."""
    out = _published(spark, data_dir)
    loaded = sinks.load_results(spark, out.out_dir)
    parts = []
    for name in ("hourly_stats", "cause_stats", "city_stats"):
        path = f"{out.out_dir}/{name}_json"
        sinks.write_json_lines(loaded[name], path)
        parts.append(spark.read.text(path).select(F.lit(name).alias("table_name"), F.col("value").alias("record")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def results_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four published tables as reloaded by the query side."""
    out = _published(spark, data_dir)
    loaded = sinks.load_results(spark, out.out_dir)
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in loaded.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# Delivered files -----------------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.source_lines(spark, data_dir)


def scan_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which delivered files are read; fails when none is selected."""
    selection = delivery.file_selection(_lines(spark, data_dir), INBOX)
    delivery.require_selection(selection, INBOX)
    return selection


def header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.header_validation(_lines(spark, data_dir), INBOX)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the accepted files into raw party rows; write the rejected-file list and
    the raw party table to a fresh folder and return the rows read back."""
    lines = _lines(spark, data_dir)
    delivery.require_selection(delivery.file_selection(lines, INBOX), INBOX)
    run = new_run_dir(spark, "ingest")
    delivery.rejected_files(lines, INBOX).write.parquet(f"{run}/rejected_files")
    delivery.ingest_lines(lines, INBOX).write.parquet(f"{run}/party_rows")
    return spark.read.parquet(f"{run}/party_rows")


def risk_grid_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole build from the delivered files: select, check headers, read by
    header name, clean, grid, score and publish; returns the grid as published."""
    lines = _lines(spark, data_dir)
    delivery.require_selection(delivery.file_selection(lines, INBOX), INBOX)
    run = new_run_dir(spark, "from-files")
    delivery.rejected_files(lines, INBOX).write.parquet(f"{run}/rejected_files")
    raw = delivery.ingest_lines(lines, INBOX)
    out = publish(spark, raw, f"{run}/published")
    return spark.read.parquet(out.grid_parquet)


# Whole accidents and their relations -----------------------------------------------


def accident_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole accidents rebuilt from party rows by their date, time and place."""
    return incidents.whole_accidents(_raw(spark, data_dir))


def collision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which road users collide with which, and how deadly that is."""
    return incidents.collision_matrix(_raw(spark, data_dir))


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents that followed another one nearby within two hours."""
    return incidents.secondary_accidents(_raw(spark, data_dir))


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accidents recovered from bad coordinates, ready for the grid; return how each row fared."""
    repaired = stage(incidents.repaired_rows(_raw(spark, data_dir)), "repaired-rows")
    clean.clean_accidents(repaired.filter("method != 'none'")).write.parquet(new_run_dir(spark, "recovered-accidents"))
    return repaired.select("record_id", "method", to_double("lat").alias("lat"), to_double("lng").alias("lng"), "donor_id")


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accidents of the second half-year fell into cells of each earlier risk level."""
    accidents = _accidents(spark, data_dir).filter(F.col("month").between(1, 12))
    before = _simple_grid(spark, data_dir, accidents=accidents.filter("month <= 6"), by_severity=False)
    return history.backtest(before, accidents.filter("month > 6"))


# Location scoring ----------------------------------------------------------------


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.locations(spark, data_dir)


def probe_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.validate_probes(_locations(spark, data_dir)).select(*spatial.PROBE_COLUMNS)


def location_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.location_risk(_locations(spark, data_dir), _scored_places(spark, data_dir))


def location_risk_fine_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = _simple_grid(spark, data_dir, FINE, by_severity=False)
    scored = spatial.location_risk(_locations(spark, data_dir), cells, FINE, nearest_cell=False)
    return scored.select(
        "probe_id", "lat", "lng", "radius_km", "is_valid", "risk_score", "max_risk_score", "risk_level",
        "total_accidents", "total_deaths", "total_injuries", "cells_in_radius", "nearest_distance_km",
    )


def radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.location_pairs(_locations(spark, data_dir), grid.cell_places(_accidents(spark, data_dir)))


def nearest_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.nearest_cells(_locations(spark, data_dir), _scored_places(spark, data_dir))


def nearest_cells_any_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest cells of every location, however far."""
    cells = stage(_scored_places(spark, data_dir), "scored-cells")
    return nearest.nearest_any_distance(_locations(spark, data_dir), cells)


def location_risk_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request scored against the grid as it stood then, beside its score of today."""
    scored = spatial.location_risk(_locations(spark, data_dir), _scored_places(spark, data_dir), nearest_cell=False)
    versions = stage(history.cell_versions(_accidents(spark, data_dir)), "cell-versions")
    return history.replayed(_locations(spark, data_dir), versions, scored)


def probes_without_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.probes_without_cells(_locations(spark, data_dir), grid.cell_places(_accidents(spark, data_dir)))


def point_cell_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.point_cell_lookup(_locations(spark, data_dir), _scored_places(spark, data_dir))


def account_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    locs = _locations(spark, data_dir)
    scored = spatial.location_risk(locs, _scored_places(spark, data_dir))
    return spatial.account_exposure(locs, scored)


def cell_neighbourhood_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.cell_neighbourhood_risk(_scored_places(spark, data_dir))


def billable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage per account, with double submissions charged once."""
    return billing.billable_requests(_locations(spark, data_dir))
