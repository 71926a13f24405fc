"""Monthly score trend, billing and the hotspot answer on small rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from georisk.operators import stats
from georisk.operators.billing import billable_requests
from georisk.operators.grid import score_trend


def test_score_trend_compares_neighbouring_months_only(spark):
    scores = [(1, 1, 50.0), (1, 2, 100.0), (2, 1, 80.5), (2, 3, 100.0), (4, 1, 100.0), (13, 1, 9.0)]
    rows = [(month, cell, 0, cell / 100, 0.0, score) for month, cell, score in scores]
    monthly = spark.createDataFrame(
        rows, "month int, lat_idx long, lng_idx long, grid_lat double, grid_lng double, risk_score double"
    )
    got = {(r.month, r.grid_lat): (r.previous_score, r.score, r.change, r.worse) for r in score_trend(monthly).collect()}
    assert got == {
        (2, 0.01): (50.0, 80.5, 30.5, True),
        (2, 0.02): (100.0, 0.0, -100.0, False),
        (2, 0.03): (0.0, 100.0, 100.0, True),
    }


def test_repeated_requests_are_charged_once(spark):
    at = lambda day, h, m, s: datetime(2025, 1, day, h, m, s)
    # Made-up requests: (id, reference, latitude, radius, time).
    rows = [
        (1, None, 25.0, None, at(31, 23, 58, 30)),
        (2, None, 25.0, 1.0, at(31, 23, 59, 30)),  # equals 1: no radius means 1 km
        (3, None, 25.0, 1.0, datetime(2025, 2, 1, 0, 1, 30)),  # 120 s after 2, in the next month
        (4, None, 25.0, 1.0, datetime(2025, 2, 1, 0, 3, 31)),  # 121 s after 3
        (5, "x", 25.0, 1.0, at(31, 23, 59, 30)),  # another reference
        (6, "x", None, 1.0, at(31, 23, 59, 31)),
        (7, "x", None, 1.0, at(31, 23, 59, 31)),  # refused requests never count as repeats
        (8, "n", 25.0, float("nan"), at(5, 1, 0, 0)),
        (9, "n", 25.0, float("nan"), at(5, 1, 0, 0)),
    ]
    locations = spark.createDataFrame(
        [(i, 7, ref, lat, 121.0, radius, when) for i, ref, lat, radius, when in rows],
        "probe_id long, account_id long, client_ref string, lat double, lng double, radius_km double, requested_at timestamp_ntz",
    )
    got = {r.month: (r.requests, r.refused, r.repeats, r.billable) for r in billable_requests(locations).collect()}
    assert got == {date(2025, 1, 1): (7, 2, 2, 3), date(2025, 2, 1): (2, 0, 1, 1)}


def test_hotspots_of_a_grid_without_bands(spark):
    rows = [(25.0 + i / 100, 121.0, float(i), 1, 0, 0) for i in range(120)]
    columns = "grid_lat double, grid_lng double, risk_score double, total_accidents long, total_deaths long, total_injuries long"
    grid = spark.createDataFrame(rows, columns)
    first = stats.hotspots(grid).first()
    assert (first.risk_score, first.risk_level, first.a1_fatal_count, first.a2_injury_count) == (119.0, "N/A", 0, 0)
    assert [stats.hotspots(grid, n).count() for n in (-5, 0, 7, 500)] == [0, 0, 7, 100]
