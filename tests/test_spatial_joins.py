"""Grid-keyed spatial joins against brute force over every pair.

The brute force decodes the same tables, then tests every point against
every piece in plain Python, so a pair the cell cover misses shows up.
"""

import math
import os

import pytest
from pyspark.sql import functions as F
from floodline.plans import exposure as exp
from floodline.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def seg_distance(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    length2 = dx * dx + dy * dy
    t = 0.0 if length2 == 0 else ((px - ax) * dx + (py - ay) * dy) / length2
    t = max(0.0, min(1.0, t))
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy))


def ring_edges(ring):
    n = len(ring)
    return [(ring[i], ring[(i + 1) % n]) for i in range(n)]


def contains(px, py, rings):
    crossings = 0
    for ring in rings:
        for a, b in ring_edges(ring):
            ax, ay, bx, by = a["x"], a["y"], b["x"], b["y"]
            cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
            if cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                return True
            if (ay > py) != (by > py):
                lhs, rhs = (px - ax) * (by - ay), (bx - ax) * (py - ay)
                if (by > ay and lhs < rhs) or (by < ay and lhs > rhs):
                    crossings += 1
    return crossings % 2 == 1


def test_river_distance_matches_brute_force(spark, folder):
    places, water = read_table(spark, folder, "places"), read_table(spark, folder, "water")
    got = {r["id"]: r["distance_m"] for r in exp.property_river_distance(places, water).collect()}
    pts = exp.portfolio_points(places).where(F.col("px").isNotNull()).select("pid", "px", "py").collect()
    river = exp.decoded_water(exp.river_selection(water), ["river"])
    segments, polygons = exp.feature_pieces(river, ["river"])
    segs = segments.select("ax", "ay", "bx", "by").collect()
    polys = [r["rings"] for r in polygons.select("rings").collect()]
    if not segs:
        assert got == {}
        return
    assert set(got) == {p["pid"] for p in pts}
    for p in pts:
        want = min(seg_distance(p["px"], p["py"], *s) for s in segs)
        if any(contains(p["px"], p["py"], rings) for rings in polys):
            want = 0.0
        assert got[p["pid"]] == pytest.approx(want, abs=1e-6), p["pid"]


def test_river_exposure_is_the_radius_cut_of_the_distances(spark, folder):
    places, water = read_table(spark, folder, "places"), read_table(spark, folder, "water")
    far = {r["id"]: r["distance_m"] for r in exp.property_river_distance(places, water).collect()}
    near = exp.river_exposure(places, water, radius=50_000.0).collect()
    assert {r["id"] for r in near} == {k for k, d in far.items() if d <= 50_000.0}
    keys = [(r["distance_km"], r["id"]) for r in near]
    assert keys == sorted(keys)


def test_building_exposure_by_river_matches_each_river_alone(spark, data_root):
    # a wide radius so the small portfolio of the odd tables reaches several rivers
    folder = os.path.join(data_root, "odd")
    radius = 50_000.0
    places = read_table(spark, folder, "places")
    water = read_table(spark, folder, "water")
    buildings = read_table(spark, folder, "buildings")
    rivers = water.where((F.col("subtype") == "river") & F.col("names.primary").isNotNull())
    names = sorted(r[0] for r in rivers.select("names.primary").distinct().collect())
    together = exp.building_exposure_by_river(places, water, buildings, radius=radius)
    got = sorted(tuple(r) for r in together.collect())
    want = []
    for name in names:
        alone = exp.building_exposure(places, rivers, buildings, name=name, radius=radius)
        want += [(name, *r) for r in alone.collect()]
    assert together.columns[0] == "river"
    assert len({r[0] for r in got}) > 1
    assert got == sorted(want)
