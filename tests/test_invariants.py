"""Totals that must agree across tables, on the tables with nulls, repeats and
repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from georisk.operators import clean, grid, quality, spatial, stats
from georisk.sources import tables


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_tables_add_up(spark, odd):
    raw = tables.party_records(spark, odd)
    acc = clean.accident_rows(raw)
    n = acc.count()
    g = grid.risk_grid(acc)
    assert g.agg(F.sum("total_accidents")).first()[0] == n
    assert stats.hourly_stats(acc).agg(F.sum("accident_count")).first()[0] == n
    assert stats.cause_counts(acc).agg(F.sum("count")).first()[0] == n
    assert stats.city_stats(acc).agg(F.sum("total_accidents")).first()[0] <= n
    dist = stats.risk_distribution(g).first()
    assert dist.high_risk_cells + dist.medium_risk_cells + dist.low_risk_cells == g.count()
    assert dist.max_risk_score == 100.0
    parts = g.agg(*[F.sum(c) for c in ("night_count", "morning_count", "afternoon_count", "evening_count")]).first()
    assert sum(parts) <= n


def test_kept_and_rejected_records_cover_all(spark, odd):
    raw = tables.party_records(spark, odd)
    kept = clean.clean_accidents(raw).select("record_id")
    dropped = clean.rejected_party_rows(raw).select("record_id").distinct()
    assert kept.join(dropped, "record_id").count() == 0
    assert kept.count() + dropped.count() == raw.select("record_id").distinct().count()


def test_one_scored_row_per_location(spark, odd):
    raw = tables.party_records(spark, odd)
    locs = tables.locations(spark, odd)
    scored = spatial.location_risk(locs, grid.scored_cells(clean.accident_rows(raw)))
    assert scored.count() == locs.count() == scored.select("probe_id").distinct().count()
    nearest = spatial.nearest_cells(locs, grid.scored_cells(clean.accident_rows(raw))).count()
    missing = spatial.probes_without_cells(locs, grid.scored_cells(clean.accident_rows(raw))).count()
    valid = spatial.validate_probes(locs).filter("is_valid").count()
    assert nearest + missing == valid


def test_quality_report_lists_every_check(spark, odd):
    report = {r.check: r for r in quality.data_quality_report(tables.party_records(spark, odd)).collect()}
    assert set(report) == set(quality.CHECKS)
    assert all(0.0 <= r.share <= 1.0 for r in report.values())
