"""Merged waters, connected waters and accumulation against plain versions over all positions, pairs and circles."""

import itertools
import math
import os

import numpy as np
import pytest

from floodline.operators.overlay import dissolved
from floodline.plans import exposure as exp
from floodline.plans.accumulation import portfolio_accumulation
from floodline.sources.tables import WATER_SCHEMA, read_table
from tests.test_spatial_joins import contains, seg_distance


def edges_of(polygons):
    """Rows x0, y0, x1, y1, polygon of all rings, closed where they are not."""
    return np.array([(*a, *b, k) for k, rings in enumerate(polygons) for ring in rings
                     for a, b in zip(ring, ring[1:] + ring[:1], strict=True)], float)


def odd_crossings(x, y, rings):
    """Which positions have an odd number of ring crossings to their right."""
    count = np.zeros(len(x), int)
    for ring in rings:
        for (x0, y0), (x1, y1) in zip(ring, ring[1:] + ring[:1], strict=True):
            if y0 != y1:
                count += ((y0 > y) != (y1 > y)) & (x < x0 + (y - y0) * (x1 - x0) / (y1 - y0))
    return count % 2 == 1


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]


@pytest.mark.parametrize("polygons,area,members", [
    ([[square(0, 0, 2)]], 4, 1),
    ([[square(0, 0, 2)], [square(1, 1, 2)]], 7, None),
    ([[square(0, 0, 2)], [square(2, 0, 2)]], 8, 1),  # a shared border leaves no seam
    ([[square(0, 0, 2)]] * 3, 4, 1),
    ([[square(0, 0, 6), square(1, 1, 2)]], 32, None),  # a hole
    ([[square(0, 0, 6), square(1, 1, 2)], [square(2, 2, 1)]], 33, None),  # an island in the hole
    ([[[(0, 0), (4, 4), (4, 0), (0, 4)]]], 8, 2),  # a bow tie
    ([[[(0, 0), (4, 4), (8, 8)]]], 0, 0),  # no surface
    ([[square(-50, -50, 200)]], 10_000, 1),  # larger than the tile
])
def test_dissolved_area(polygons, area, members):
    shapes, found = dissolved(edges_of(polygons), (-10, 90, -10, 90))
    assert found == pytest.approx(area, abs=1e-6)
    assert members is None or len(shapes) == members


def test_dissolved_shapes_cover_what_the_polygons_cover():
    random = np.random.default_rng(5)
    x, y = random.uniform(0, 100, (2, 3000))
    for _ in range(15):
        polygons = [[[tuple(p) for p in random.uniform(-20, 120, 2) + random.normal(0, 25, (random.integers(3, 9), 2))]
                     for _ in range(random.integers(1, 3))] for _ in range(random.integers(1, 60))]
        shapes, area = dissolved(edges_of(polygons), (0, 100, 0, 100))
        covered = np.any([odd_crossings(x, y, rings) for rings in polygons], axis=0)
        times = np.sum([odd_crossings(x, y, [list(map(tuple, ring[:-1]))]) for ring in shapes], axis=0)
        assert (times == covered).all()
        assert area == pytest.approx(10_000 * covered.mean(), abs=400)


def water_rows(spark, rows):
    """Water rows of (name, geometry)."""
    blank = {f.name: None for f in WATER_SCHEMA}
    return spark.createDataFrame(
        [tuple((blank | {"id": f"w{i}", "names": (name,), "geometry": wkb}).values()) for i, (name, wkb) in enumerate(rows)], WATER_SCHEMA)


def segment_gap(a, b):
    """Distance between two segments (x0, y0, x1, y1)."""
    def side(s, x, y):
        return (s[2] - s[0]) * (y - s[1]) - (s[3] - s[1]) * (x - s[0])
    if side(a, *b[:2]) * side(a, *b[2:]) < 0 and side(b, *a[:2]) * side(b, *a[2:]) < 0:
        return 0.0
    return min(seg_distance(*p, *s) for s, t in ((a, b), (b, a)) for p in (t[:2], t[2:]))


@pytest.mark.parametrize("radius", [1_000.0, 20_000.0])
def test_accumulation_matches_every_circle_through_two_properties(spark, data_root, radius):
    places = read_table(spark, os.path.join(data_root, "odd"), "places")
    points = exp.portfolio_points(places).where("px is not null").select("pid", "px", "py").collect()
    at = np.array([(p["px"], p["py"]) for p in points])
    centres = list(at)
    for a, b in itertools.combinations(at, 2):
        apart = math.dist(a, b)
        if 0 < apart <= 2 * radius:
            across = np.array([a[1] - b[1], b[0] - a[0]]) * math.sqrt(radius ** 2 - apart ** 2 / 4) / apart
            centres += [(a + b) / 2 + across, (a + b) / 2 - across]
    peak = np.ones(len(at), int)
    for centre in centres:
        inside = np.hypot(*(at - centre).T) <= radius + 1e-6
        peak[inside] = np.maximum(peak[inside], inside.sum())
    assert peak.max() > 1
    found = sorted((r["id"], r["peak"]) for r in portfolio_accumulation(places, radius).collect())
    assert found == sorted((p["pid"], int(n)) for p, n in zip(points, peak, strict=True))
