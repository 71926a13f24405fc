"""The tiled radius join equals comparing every probe with every cell."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from georisk.config import DEFAULT
from georisk.operators import row_sums, spatial
from georisk.operators.grid import with_centres


def _haversine(lat1, lng1, lat2, lng2, r=6371.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    h = min(1.0, max(0.0, h))
    return 2 * r * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def _cells(spark, rng, n=400):
    idx = {(rng.randint(2150, 2650), rng.randint(11900, 12250)) for _ in range(n)}
    # A dense block, so small radii see several cells.
    idx |= {(2500 + a, 12150 + b) for a in range(-4, 5) for b in range(-4, 5)}
    rows = [(i, j) for i, j in sorted(idx)]
    df = spark.createDataFrame(rows, "lat_idx long, lng_idx long")
    return with_centres(df, DEFAULT)


def _probes(spark, rng, n=150):
    radii = [None, 0.0, -1.0, float("nan"), 0.5, 1.0, 3.0, 12.0, 50.0, 400.0]
    rows = []
    for i in range(n):
        lat = rng.uniform(21.0, 27.0)
        lng = rng.uniform(118.5, 123.0)
        if i % 5 == 0:
            lat, lng = 25.0 + rng.uniform(-0.05, 0.05), 121.5 + rng.uniform(-0.05, 0.05)
        rows.append((i, lat, lng, radii[i % len(radii)]))
    rows.append((n, 25.0, 121.5, 1.0))
    rows.append((n + 1, 25.0, 121.5, 1.0))  # same place, separate probe
    rows.append((n + 2, 60.0, 121.5, 5000.0))  # far away, huge radius
    return spark.createDataFrame(rows, "probe_id long, lat double, lng double, radius_km double")


def test_radius_pairs_equal_brute_force(spark):
    rng = random.Random(11)
    cells = _cells(spark, rng)
    probes = spatial.validate_probes(_probes(spark, rng)).select(*spatial.PROBE_COLUMNS)
    got = {
        (r.probe_id, r.grid_lat, r.grid_lng)
        for r in spatial.radius_pairs(probes, cells).select("probe_id", "grid_lat", "grid_lng").collect()
    }
    cell_rows = cells.collect()
    expected, borderline = set(), set()
    for p in probes.collect():
        r = p.radius_km
        if not p.is_valid or r is None or math.isnan(r) or r < 0:
            continue
        for c in cell_rows:
            d = _haversine(p.lat, p.lng, c.grid_lat, c.grid_lng)
            key = (p.probe_id, c.grid_lat, c.grid_lng)
            if abs(d - r) <= 1e-9:
                borderline.add(key)
            elif d <= r:
                expected.add(key)
    assert expected - got == set()
    assert got - expected - borderline == set()
    assert any(k[0] == 152 for k in got)


def test_plan_is_an_equi_join_without_python(spark):
    rng = random.Random(3)
    cells = _cells(spark, rng, 50)
    probes = spatial.validate_probes(_probes(spark, rng, 20)).select(*spatial.PROBE_COLUMNS)
    plan = spatial.radius_pairs(probes, cells)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pyramid_path_equals_pair_path(spark):
    """Wide probes summed over whole tiles give the same scores as cell-by-cell pairs."""
    rng = random.Random(23)
    base = _cells(spark, rng, 600)
    cells = base.withColumns(
        {
            "total_accidents": (F.col("lat_idx") % 7 + 1).cast("long"),
            "total_deaths": (F.col("lng_idx") % 2).cast("long"),
            "total_injuries": (F.col("lat_idx") % 3).cast("long"),
            "risk_score": ((F.col("lat_idx") * 7 + F.col("lng_idx")) % 1000 / 10.0),
        }
    )
    probes = _probes(spark, rng, 60)
    by_pairs = {r.probe_id: tuple(r) for r in spatial.location_risk(probes, cells).collect()}
    by_tiles = {r.probe_id: tuple(r) for r in spatial.location_risk(probes, cells, wide_cells=8).collect()}

    def same(a, b):
        return all((x == y) or (x != x and y != y) for x, y in zip(a, b))

    assert by_pairs.keys() == by_tiles.keys()
    assert all(same(by_pairs[k], by_tiles[k]) for k in by_pairs)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_odd_probes_equal_brute_force(spark, ansi):
    """Made-up probes near the antimeridian, past a pole, on a centre, and with endless values."""
    cells = _cells(spark, random.Random(8), 60)
    on = cells.first()
    inf = float("inf")
    places = [(24.0, -179.0, 7000.0), (24.0, 179.5, 9000.0), (95.0, 120.0, 8000.0), (24.0, 121.0, inf), (inf, 121.0, 5.0),
              (24.0, 121.0, 1e20), (on.grid_lat, on.grid_lng, 0.5)]
    schema = "probe_id long, lat double, lng double, radius_km double"
    probes = spatial.validate_probes(spark.createDataFrame([(i, *p) for i, p in enumerate(places)], schema))
    probes = probes.select(*spatial.PROBE_COLUMNS)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = {(r.probe_id, r.grid_lat, r.grid_lng) for r in spatial.radius_pairs(probes, cells).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    expected = {
        (i, c.grid_lat, c.grid_lng) for i, (lat, lng, r) in enumerate(places) if lat != inf
        for c in cells.collect() if _haversine(lat, lng, c.grid_lat, c.grid_lng) <= r
    }
    assert got == expected


def _filled(spark, rng, lat_from, lng_from, side, share=1.0):
    """A square of cells with made-up figures, a `share` of them present."""
    rows = [
        (lat_from + a, lng_from + b, rng.randint(1, 9), rng.randint(0, 2), rng.randint(0, 5), rng.randint(0, 1000) / 10.0)
        for a in range(side) for b in range(side) if rng.random() < share
    ]
    schema = "lat_idx long, lng_idx long, total_accidents long, total_deaths long, total_injuries long, risk_score double"
    return with_centres(spark.createDataFrame(rows, schema), DEFAULT)


def test_row_sums_equal_pairs(spark, monkeypatch):
    """Made-up probes over a block of cells that four tiles share, each dealt to several groups."""
    monkeypatch.setattr(row_sums, "GROUP_STRETCHES", 500)
    rng = random.Random(5)
    cells = _filled(spark, rng, 2545, 12017, 30, 0.6).cache()
    radii = [None, 0.0, -1.0, float("nan"), 0.5, 1.0, 2.0, 5.0, 12.0, 50.0]
    # On a centre, a hair beside it, and anywhere.
    off = [lambda: 0.0, lambda: 1e-5, lambda: -1e-5, lambda: rng.uniform(-0.005, 0.005)]
    places = [
        (rng.randint(2540, 2580) / 100 + rng.choice(off)(), rng.randint(12010, 12050) / 100 + rng.choice(off)(), rng.choice(radii))
        for _ in range(400)
    ]
    inf = float("inf")
    places += [(24.0, -179.0, 7000.0), (24.0, 179.5, 9000.0), (95.0, 120.0, 8000.0), (154.4, -59.7, 9.0), (25.6, 120.3, inf),
               (inf, 120.3, 5.0), (25.6, 120.3, 1e20), (-25.6, -59.7, 20010.0), (None, 120.3, 1.0)]
    schema = "probe_id long, lat double, lng double, radius_km double"
    probes = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], schema)
    columns = [c for c in spatial.LOCATION_RISK_COLUMNS if not c.startswith("nearest_") or c == "nearest_distance_km"]
    rows = lambda df: sorted(map(str, df.select(*columns).collect()))
    got = rows(spatial.location_risk(probes, cells, nearest_cell=False))
    assert got == rows(spatial.location_risk(probes, cells))
    assert sum("NO_DATA" not in r for r in got) > 100


def _joined_rows(df):
    """Rows that the joins of an executed plan gave."""
    def walk(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return walk(node.plan())
        own = node.metrics().apply("numOutputRows").value() if name.endswith("JoinExec") else 0
        return own + sum(walk(node.children().apply(i)) for i in range(node.children().size()))

    return walk(df._jdf.queryExecution().executedPlan())


def test_scores_without_nearest_cell_build_no_pairs(spark):
    """On a full grid the joins give far fewer rows than there are cells in the circles."""
    cells = _filled(spark, random.Random(2), 2400, 12050, 60)
    probes = spark.range(100).selectExpr("id AS probe_id", "24.3D AS lat", "120.8D + id / 1000D AS lng", "20D AS radius_km")
    scored = spatial.location_risk(probes, cells, nearest_cell=False)
    pairs = sum(r.cells_in_radius for r in scored.collect())
    assert pairs > 90_000
    assert 0 < _joined_rows(scored) < pairs / 10
