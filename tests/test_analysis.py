"""Clusters, approximations and models checked against brute force or exact values."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from georisk.config import DEFAULT
from georisk.operators import approx, clean, clusters, grid, stats
from georisk.operators.grid import with_centres
from georisk.sources import tables


def _components(cells: set[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for i, j in cells:
        for a in (-1, 0, 1):
            for b in (-1, 0, 1):
                n = (i + a, j + b)
                if n in cells:
                    ra, rb = find((i, j)), find(n)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    return {c: min((d for d in cells if find(d) == find(c))) for c in cells}


def test_hotspot_clusters_equal_union_find(spark):
    rng = random.Random(5)
    hot = {(2500 + rng.randint(0, 30), 12100 + rng.randint(0, 30)) for _ in range(220)}
    # A long snake, so propagation needs more than a few rounds.
    hot |= {(2460, 12100 + k) for k in range(60)}
    cold = {(2400 + rng.randint(0, 30), 12000 + rng.randint(0, 30)) for _ in range(50)} - hot
    rows = [(i, j, "HIGH" if (i + j) % 2 else "MEDIUM", 1) for i, j in hot] + [(i, j, "LOW", 1) for i, j in cold]
    df = with_centres(
        spark.createDataFrame(rows, "lat_idx long, lng_idx long, risk_level string, total_accidents long"), DEFAULT
    )
    out = clusters.hotspot_clusters(spark, df).collect()
    expected = _components(hot)
    sizes: dict = {}
    for c, root in expected.items():
        sizes[root] = sizes.get(root, 0) + 1
    assert len(out) == len(hot)
    for r in out:
        cell = (round(r.grid_lat * 100), round(r.grid_lng * 100))
        root = expected[cell]
        assert (round(r.cluster_lat * 100), round(r.cluster_lng * 100)) == root
        assert r.cluster_cells == sizes[root] == r.cluster_accidents


def _accidents(spark, sf_mid):
    return clean.accident_rows(tables.party_records(spark, sf_mid))


def test_approximations_stay_within_their_bounds(spark, sf_mid):
    acc = _accidents(spark, sf_mid)
    exact_cells = {
        r.city: r.n
        for r in stats.with_city(acc).groupBy("city").agg(F.countDistinct("lat_idx", "lng_idx").alias("n")).collect()
    }
    for r in approx.distinct_cells(acc).collect():
        assert abs(r.cells - exact_cells[r.city]) <= max(1, 0.05 * exact_cells[r.city])

    speeds = {}
    for r in stats.with_city(acc).filter(F.col("speed_limit").isNotNull()).select("city", "speed_limit").collect():
        speeds.setdefault(r.city, []).append(r.speed_limit)
    for r in approx.speed_quantiles(acc).collect():
        values = sorted(speeds[r.city])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1

    counts = {r.cause: r["count"] for r in stats.cause_counts(acc.filter(F.col("cause").isNotNull())).collect()}
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    top = {r.cause: r.est_count for r in approx.top_causes(acc).collect()}
    assert len(top) == 10
    for cause, est in top.items():
        assert abs(est - counts[cause]) <= 0.001 * total
        assert counts[cause] >= tenth - 0.002 * total
    for cause, n in counts.items():
        if n > tenth + 0.002 * total:
            assert cause in top


def test_risk_percentiles_pick_scores_near_the_exact_rank(spark, sf_mid):
    g = grid.risk_grid(_accidents(spark, sf_mid))
    scores = sorted(r.risk_score for r in g.select("risk_score").collect())
    n = len(scores)
    row = approx.risk_percentiles(g).first()
    assert row.cells == n
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = [i + 1 for i, v in enumerate(scores) if v == got]
        assert min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.005 * n + 1
