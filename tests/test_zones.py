"""Flood zones against distances to the nearest water."""

import math

import numpy as np
from pyspark.sql import functions as F

from floodline.functions.projection import with_projection
from floodline.plans.zones import flood_zones, reached_by_banks
from floodline.sources.wkb import decode_geometry
from tests.conftest import wkb_line, wkb_point, wkb_polygon
from tests.test_spatial_joins import contains, seg_distance
from tests.test_waters import water_rows

RING = [(12.50, 41.90), (12.60, 41.90), (12.61, 41.97), (12.50, 41.96)]
ISLAND = [(12.53, 41.92), (12.57, 41.92), (12.57, 41.95), (12.53, 41.95)]
BEND = [(12.40, 41.90), (12.43, 41.90), (12.43, 41.93), (12.47, 41.91)]


def test_zones_hold_what_is_near_and_nothing_else(spark):
    shapes = {"Lago": [wkb_polygon([RING, ISLAND]), wkb_polygon([RING, ISLAND])], "Fosso": [wkb_line(BEND), wkb_line(BEND[:1])],
              "Fonte": [wkb_point(12.3, 41.8, big_endian=True), None], "Perduto": [None, wkb_line(BEND)[:30]]}
    zones = flood_zones(water_rows(spark, [(name, wkb) for name, all_ in shapes.items() for wkb in all_]), (500, 900))
    found = {(r.name, r.radius_m): r for r in decode_geometry(zones, "zone").collect()}
    assert set(found) == {(n, r) for n in ("Lago", "Fosso", "Fonte") for r in (500, 900)}

    places = spark.createDataFrame(RING + ISLAND + BEND + [(12.3, 41.8)], "lon double, lat double")
    metres = [(r.x, r.y) for r in with_projection(places, "lon", "lat", "x", "y").collect()]
    ring, island, bend, spring = metres[:4], metres[4:8], metres[8:12], metres[12:]
    sides = {"Lago": list(zip(ring, ring[1:] + ring[:1])) + list(zip(island, island[1:] + island[:1])),
             "Fosso": list(zip(bend, bend[1:])), "Fonte": [(spring[0], spring[0])]}
    lake = [[{"x": x, "y": y} for x, y in corners] for corners in (ring, island)]
    rng = np.random.default_rng(5)
    for (name, radius), zone in found.items():
        boxes = np.array([[f(v[c] for v in p["rings"][0]) for c in "xy" for f in (min, max)] for p in zone.geom.parts])
        assert math.isclose(((boxes[:, 1] - boxes[:, 0]) * (boxes[:, 3] - boxes[:, 2])).sum() / 1e6, zone.area_km2, rel_tol=1e-6)
        low, high = boxes.min(0)[[0, 2]] - 50, boxes.max(0)[[1, 3]] + 50
        for x, y in rng.uniform(low, high, (1500, 2)):
            gap = min(seg_distance(x, y, *a, *b) for a, b in sides[name])
            if name == "Lago" and contains(x, y, lake):
                gap = 0.0
            held = int(((boxes[:, 0] <= x) & (x <= boxes[:, 1]) & (boxes[:, 2] <= y) & (y <= boxes[:, 3])).sum())
            assert held == 1 if gap <= 0.995 * radius else held <= 1
            assert not held or gap <= 1.005 * radius
    assert math.isclose(found["Fonte", 900].area_km2, math.pi * 0.81, rel_tol=1e-3)


def test_no_water_has_no_zone(spark):
    assert flood_zones(water_rows(spark, [])).where(F.col("name").isNotNull()).count() == 0


def test_near_segments_of_a_water_are_measured_together(spark):
    sides = spark.range(300).selectExpr("'Fosso' AS name", "10D * id AS ax", "0D AS ay", "10D * (id + 1) AS bx", "0D AS by")
    found = reached_by_banks(sides.coalesce(1), (2_000,))
    assert found.count() == found.select("row").distinct().count() == 250
    middle = found.where("row = 0").first()
    assert math.isclose(middle.x1 - middle.x0, 3_000 + 4_000, rel_tol=1e-3)
