"""Accidents rebuilt from parties, searches in space and time, and earlier grids, against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from georisk.config import DEFAULT
from georisk.operators import clean, grid, history, incidents, nearest, spatial
from tests.test_radius_join import _cells, _haversine

COLUMNS = (
    "record_id long, source_file string, loaded_at timestamp, occur_date string, time_hhmmss string, month string, severity string, "
    "casualties string, party_seq string, party_type string, party_age string, speed_limit string, lat string, lng string, "
    "weather string, road_type string, cause string, police_unit string, location_text string"
)


def party(i, date="20250301", time="120000", place="x", seq="1", kind="car", lat="25.03", lng="121.50", hurt="死亡0;受傷1", loaded=1):
    # A made-up party row.
    return (i, "f", dt.datetime(2025, 4, loaded), date, time, "3", "A2", hurt, seq, kind, "30", "50", lat, lng, None, None, None, None, place)


def parties(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


ACCIDENTS = [
    party(1, time="83000", kind="car"), party(2, time="083000", kind="car", seq="2"), party(3, time="83000", kind="bus", seq="3", hurt="死亡2;受傷0"),
    party(4, place="y", kind="car", seq="2"), party(4, place="y", kind="car", seq="2"),
    party(5, place=None, kind=None), party(6, place=None, kind="bus", lat="0"),
    party(7, place="z", kind="bus", lat="121.5", lng="25.03"), party(8, place="z", kind="car", seq="2", lat="24.5"),
    party(9, place="v", kind="car", lat=None), party(10, place="v", kind="foot", seq="2", lat="24.25"), party(11, place="v", kind="foot", seq="3", lat="24.75"),
]


def test_accidents_are_rebuilt_from_their_parties(spark):
    got = {r.accident_id: r for r in incidents.whole_accidents(parties(spark, ACCIDENTS)).collect()}
    brief = {i: (r.time_hhmmss, r.parties, r.first_parties, r.party_types, r.deaths, r.injuries, r.in_box) for i, r in got.items()}
    assert brief == {
        1: ("083000", 3, 1, "bus+car", 2, 1, True), 4: ("120000", 1, 0, "car", 0, 1, True), 5: ("120000", 1, 1, "", 0, 1, True),
        6: ("120000", 1, 1, "bus", 0, 1, False), 7: ("120000", 2, 1, "bus+car", 0, 1, True), 9: ("120000", 3, 1, "car+foot", 0, 1, True),
    }


def test_a_type_meets_itself_only_with_two_parties(spark):
    got = {(r.type_a, r.type_b): (r.accidents, r.fatal_accidents, r.deaths, r.injuries) for r in incidents.collision_matrix(parties(spark, ACCIDENTS)).collect()}
    assert got == {
        ("bus", "car"): (2, 1, 2, 2), ("car", "car"): (1, 1, 2, 1), ("car", None): (1, 0, 0, 1), ("car", "foot"): (1, 0, 0, 1), ("foot", "foot"): (1, 0, 0, 1),
    }


def test_bad_coordinates_are_repaired(spark):
    rows = incidents.repaired_rows(parties(spark, ACCIDENTS))
    assert {(r.record_id, r.method, r.lat, r.lng, r.donor_id) for r in rows.collect()} == {
        (6, "none", None, None, None), (7, "swapped", "25.03", "121.5", None), (9, "party", "24.25", "121.50", 10),
    }
    recovered = clean.clean_accidents(rows.filter("method != 'none'")).collect()
    assert {(r.record_id, r.lat, r.lng) for r in recovered} == {(7, 25.03, 121.5), (9, 24.25, 121.5)}


@pytest.mark.parametrize("length, width", [(incidents.SEARCHES_LONG, incidents.TILES_WIDE), (1, 2)])
def test_secondary_accidents_equal_all_pairs(spark, monkeypatch, length, width):
    monkeypatch.setattr(incidents, "SEARCHES_LONG", length)
    monkeypatch.setattr(incidents, "TILES_WIDE", width)
    chance, rows = random.Random(4), []
    for i in range(400):
        moment = dt.datetime(2025, 3, 1, 20) + dt.timedelta(seconds=chance.randrange(0, 40_000, 60))
        lat, lng = round(25 + chance.random() / 9, 4), round(121 + chance.random() / 9, 4)
        rows.append((i, moment, lat, lng))
    table = [party(i, f"{m:%Y%m%d}", f"{m:%H%M%S}".lstrip("0"), lat=str(a), lng=str(b)) for i, m, a, b in rows]
    table += [party(900, "20250230"), party(901, time="250000"), party(902, time=None)]
    want = {}
    for i, m, a, b in rows:
        found = [((m - n).seconds, j, _haversine(a, b, c, d)) for j, n, c, d in rows if 0 < (m - n).total_seconds() <= 7200]
        if found := [f for f in found if f[2] <= 2]:
            since, j, far = min(found)
            want[i] = (len(found), j, since // 60, pytest.approx(far, abs=1e-9))
    got = {r.record_id: tuple(r)[1:] for r in incidents.secondary_accidents(parties(spark, table)).collect()}
    assert got == want and len(want) > 50


def test_pairs_of_accidents_are_neither_joined_nor_shuffled(spark, capsys):
    incidents.secondary_accidents(parties(spark, ACCIDENTS)).explain()
    plan = capsys.readouterr().out
    assert "FlatMapGroupsInPandas" in plan and "Join" not in plan


def test_many_pairs_are_compared_in_parts(monkeypatch):
    rows = pd.DataFrame({"record_id": range(50), "moment": range(50), "lat": 25.0, "lng": 121.0, "ti": 7, "tj": 9})
    monkeypatch.setattr(incidents, "PAIRS_AT_ONCE", 16)
    found = incidents.earlier_nearby(rows, np.arange(50) % 2 == 1, 1.0, 30, DEFAULT.earth_radius_km)
    assert [(r.record_id, r.earlier_accidents, r.e_record_id) for r in found.itertuples()] == [(i, min(i, 30), i - 1) for i in range(1, 50, 2)]


PLACES = [(155.0, -59.0), (-205.0, 301.0), (25.0, 121.5 + 360), (0.0, 0.0), (-24.0, -59.0), (121.5, 25.0), (90.0, 0.0), (-270.0, 10.0), (270.0, 3.0), (24.9, 121.4)]


def test_nearest_cells_equal_all_distances(spark):
    chance = random.Random(9)
    cells = _cells(spark, chance).withColumns({"total_accidents": F.lit(1), "risk_score": F.lit(2.0)}).cache()
    places = PLACES + [(chance.uniform(21, 27), chance.uniform(118, 123)) for _ in range(60)] + [(float("nan"), 1.0), (None, 1.0), (float("inf"), 1.0)]
    probes = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "probe_id long, lat double, lng double")
    got = defaultdict(list)
    for r in sorted(nearest.nearest_any_distance(probes, cells).collect(), key=lambda r: r["rank"]):
        got[r.probe_id].append((r.grid_lat, r.grid_lng))
    known = [(r.grid_lat, r.grid_lng) for r in cells.collect()]
    want = {i: [c[1:] for c in sorted((round(_haversine(*p, *c), 6), *c) for c in known)[:5]] for i, p in enumerate(places[:-3])}
    far = lambda i, cs: [pytest.approx(_haversine(*places[i], *c), abs=2e-4) for c in cs]
    assert got.keys() == want.keys()
    for i in want:  # the other end of the earth is too blunt for an exact order
        assert got[i] == want[i] or [_haversine(*places[i], *c) for c in got[i]] == far(i, want[i]), places[i]


def test_locations_of_one_square_share_their_search(spark, capsys):
    cells = _cells(spark, random.Random(9)).withColumns({"total_accidents": F.lit(1), "risk_score": F.lit(2.0)})
    probes = spark.createDataFrame([(1, 25.001, 121.5)], "probe_id long, lat double, lng double")
    nearest.nearest_any_distance(probes, cells).explain()
    windows = [line for line in capsys.readouterr().out.splitlines() if "Window" in line]
    assert windows and not any("probe_id" in line for line in windows)


def test_radius_join_is_exact_beyond_the_poles(spark):
    cells = _cells(spark, random.Random(2)).cache()
    probes = spark.createDataFrame([(i, *p, 60.0) for i, p in enumerate(PLACES)], "probe_id long, lat double, lng double, radius_km double")
    pairs = spatial.radius_pairs(spatial.validate_probes(probes).select(*spatial.PROBE_COLUMNS), cells)
    want = {(i, c.lat_idx, c.lng_idx) for i, p in enumerate(PLACES) for c in cells.collect() if _haversine(*p, c.grid_lat, c.grid_lng) <= 60}
    assert {(r.probe_id, r.lat_idx, r.lng_idx) for r in pairs.collect()} == want and {i for i, *_ in want} >= {0, 1, 2, 9}


def test_replay_equals_the_grid_rebuilt_at_each_moment(spark):
    chance = random.Random(6)
    rows = [
        party(i, lat=f"{25 + chance.randrange(6) / 100:.2f}", lng=f"{121 + chance.randrange(6) / 100:.2f}", hurt=f"死亡{chance.randrange(2)};受傷{i % 3}", loaded=chance.choice([3, 9, 20]))
        for i in range(120)
    ]
    accidents = clean.accident_rows(parties(spark, rows)).cache()
    moments = [dt.datetime(2025, 4, d) for d in (1, 3, 5, 9, 19, 20, 28)]
    asked = [(i, 25.02 if i % 5 else None, 121.03, 1.5 * (i % 3), m) for i, m in enumerate(moments * 3)]
    locations = spark.createDataFrame(asked, "probe_id long, lat double, lng double, radius_km double, requested_at timestamp")
    score = lambda known, places: spatial.location_risk(places, grid.simple_grid(known), nearest_cell=False)
    got = {r.probe_id: r for r in history.replayed(locations, history.cell_versions(accidents), score(accidents, locations)).collect()}
    assert len(got) == len(asked)
    for moment in moments:
        then = score(accidents.filter(F.col("loaded_at") <= F.lit(moment)), locations.filter(F.col("requested_at") == F.lit(moment)))
        for r in then.collect():
            own = got[r.probe_id]
            assert (own.score_then, own.level_then, own.cells_then) == (r.risk_score, r.risk_level, r.cells_in_radius)
            assert own.level_changed == (None if own.level_now is None else own.level_now != own.level_then)
            assert moment < moments[-2] or own.score_then == own.score_now


@pytest.mark.parametrize("periods, listed", [(128, {1: [1], 2: [2, 3, 4], 3: [3, 4]}), (2, {1: [1], 2: [1, 2], 3: [2]})])
def test_versions_are_listed_by_the_periods_they_were_valid_in(spark, monkeypatch, periods, listed):
    monkeypatch.setattr(history, "PERIODS", periods)
    # Four loads; the version of the first ends with the second.
    day = lambda d: d and dt.datetime(2025, 4, d)
    rows = [(1, day(1), day(2)), (2, day(2), None), (3, day(3), None), (4, day(4), None)]
    versions = spark.createDataFrame(rows, "raw long, valid_from timestamp, valid_to timestamp")
    found = defaultdict(list)
    for r in history.by_period(versions, history.load_peaks(versions)).collect():
        found[r.raw].append(r.period)
    assert {raw: sorted(set(found[raw])) for raw in listed} == listed


def test_backtest_counts_later_accidents_by_earlier_level(spark):
    cell = lambda i: f"25.{i:02d}"
    before = [party(i, lat=cell(1)) for i in range(10)] + [party(20, lat=cell(2))]
    after = [party(30 + i, lat=cell(c)) for i, c in enumerate((1, 1, 2, 3))]
    earlier, later = (clean.accident_rows(parties(spark, rows)) for rows in (before, after))
    got = {r.risk_level: tuple(r)[1:] for r in history.backtest(grid.simple_grid(earlier), later).collect()}
    assert got == {"HIGH": (1, 2, 0, 2, 0.5, 2.0), "MEDIUM": (0, 0, 0, 0, 0.0, None), "LOW": (1, 1, 0, 1, 0.25, 1.0), "NO_DATA": (1, 1, 0, 1, 0.25, 1.0)}
