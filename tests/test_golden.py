"""Hand-checked results on the 13-row fixture, with ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from georisk.operators import clean, grid, spatial, stats
from tests.golden import (
    EXPECTED_CAUSES,
    EXPECTED_CITY_STATS,
    EXPECTED_DISTRIBUTION,
    EXPECTED_GRID,
    EXPECTED_HOURLY,
    EXPECTED_LOCATION,
    EXPECTED_SUMMARY,
    PROBE_POINT,
    golden_frame,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_clean_keeps_first_party_in_box_rows(spark, ansi):
    acc = clean.clean_accidents(golden_frame(spark)).orderBy("record_id").collect()
    assert [r.record_id for r in acc] == [1, 3, 4, 5, 6, 7, 8, 9]
    by_id = {r.record_id: r for r in acc}
    assert by_id[6].hour == 83 and by_id[6].deaths == 0 and by_id[6].injuries == 0
    assert by_id[5].speed_limit == 50
    assert by_id[7].speed_limit is None and by_id[7].lat_idx == 2503
    assert by_id[8].hour is None and by_id[8].month is None
    assert by_id[9].deaths == 0 and by_id[9].injuries == 0


def test_grid_matches_hand_derived_cells(spark, ansi):
    rows = grid.risk_grid(clean.accident_rows(golden_frame(spark))).collect()
    got = {(r.grid_lat, r.grid_lng): tuple(r)[2:] for r in rows}
    assert got == EXPECTED_GRID


def test_statistics(spark, ansi):
    acc = clean.accident_rows(golden_frame(spark))
    assert [tuple(r) for r in stats.city_stats(acc).collect()] == EXPECTED_CITY_STATS
    assert [tuple(r) for r in stats.hourly_stats(acc).collect()] == EXPECTED_HOURLY
    assert [tuple(r) for r in stats.cause_stats(acc).collect()] == EXPECTED_CAUSES
    g = grid.risk_grid(acc)
    assert tuple(stats.dataset_summary(g).first()) == EXPECTED_SUMMARY
    assert tuple(stats.risk_distribution(g).first()) == EXPECTED_DISTRIBUTION


def test_reports(spark, ansi):
    raw = golden_frame(spark)
    acc = clean.accident_rows(raw)
    g, cities = grid.risk_grid(acc), stats.city_stats(acc)
    assert tuple(stats.run_totals(raw).first()) == (13, 8, 5, 3, 17)
    assert tuple(stats.run_totals(raw.limit(0)).first())[:3] == (0, 0, 0)
    worst = [(r.grid_lat, r.grid_lng, r.risk_score) for r in stats.riskiest_cells(g, 3).collect()]
    assert worst == [(25.05, 121.52, 100.0), (25.05, 121.51, 70.0), (25.03, 121.52, 40.0)]
    assert [tuple(r) for r in stats.top_cities(cities, 2).collect()] == [(1, *EXPECTED_CITY_STATS[0]), (2, *EXPECTED_CITY_STATS[1])]
    report = tuple(stats.overview_report(g, cities).first())
    assert report[:-1] == EXPECTED_SUMMARY + EXPECTED_DISTRIBUTION
    assert [tuple(c) for c in report[-1]] == EXPECTED_CITY_STATS


def test_location_risk_on_band_edges_and_misses(spark, ansi):
    cells = grid.scored_cells(clean.accident_rows(golden_frame(spark)))
    radii = list(EXPECTED_LOCATION)
    probes = spark.createDataFrame(
        [(i, PROBE_POINT[0], PROBE_POINT[1], r) for i, r in enumerate(radii)],
        "probe_id long, lat double, lng double, radius_km double",
    )
    out = {r.probe_id: r for r in spatial.location_risk(probes, cells).collect()}
    for i, r in enumerate(radii):
        row = out[i]
        got = (row.cells_in_radius, row.risk_score, row.max_risk_score, row.risk_level,
               row.total_accidents, row.total_deaths, row.total_injuries)
        assert got == EXPECTED_LOCATION[r], r
        if row.cells_in_radius:
            assert (row.nearest_lat, row.nearest_lng, row.nearest_distance_km) == (25.05, 121.52, 0.389)
        else:
            assert row.nearest_lat is None


def test_invalid_probes_get_null_results(spark):
    cells = grid.scored_cells(clean.accident_rows(golden_frame(spark)))
    probes = spark.createDataFrame(
        [(1, None, 121.5, 1.0), (2, float("nan"), 121.5, 1.0), (3, 25.0478, 121.517, float("nan"))],
        "probe_id long, lat double, lng double, radius_km double",
    )
    out = {r.probe_id: r for r in spatial.location_risk(probes, cells).collect()}
    assert out[1].is_valid is False and out[1].risk_score is None and out[1].risk_level is None
    assert out[2].is_valid is False
    assert out[3].is_valid is True and out[3].risk_level == "NO_DATA"


def test_repartitioning_changes_nothing(spark):
    raw = golden_frame(spark)
    a = sorted(tuple(r) for r in grid.risk_grid(clean.accident_rows(raw)).collect())
    b = sorted(tuple(r) for r in grid.risk_grid(clean.accident_rows(raw.repartition(7))).collect())
    assert a == b


def test_empty_grid_scores_nothing(spark):
    raw = golden_frame(spark).filter(F.lit(False))
    g = grid.risk_grid(clean.accident_rows(raw))
    assert g.count() == 0
    assert tuple(stats.dataset_summary(g).first()) == (0, None, None, None, None, None)
