"""Map tiles against plain geometry at sampled positions."""

import math

import numpy as np
import pytest

from floodline.operators.tiles import tiles_of
from floodline.plans.maps import map_tiles
from floodline.sources.tables import BUILDINGS_SCHEMA, WATER_SCHEMA
from floodline.sources.wkb import LINE_KIND, POINT_KIND, POLYGON_KIND, _decode_batch
from tests.conftest import wkb_line, wkb_polygon

ZOOM = 8


def degrees(points):
    """Longitude and latitude of positions given in tiles at the zoom level."""
    x, y = np.array(points, float).T / 2**ZOOM
    return np.column_stack([x * 360 - 180, np.degrees(np.arctan(np.sinh(np.pi * (1 - 2 * y))))])


def parts_of(wkb):
    decoded = _decode_batch([wkb]).to_pylist()[0]
    assert decoded["status"] == "ok"
    return [(p["kind"], [np.array([(v["x"], v["y"]) for v in ring]) for ring in p["rings"]]) for p in decoded["parts"]]


def gap(parts, point):
    """Distance from a position to a geometry, 0 inside its polygons."""
    nearest = math.inf
    for kind, rings in parts:
        odd = False
        for ring in rings:
            a = ring if kind == POLYGON_KIND or len(ring) == 1 else ring[:-1]
            b = np.roll(ring, -1, axis=0)[:len(a)]
            way, to = b - a, point - a
            along = np.clip((way * to).sum(1) / np.maximum((way * way).sum(1), 1e-300), 0, 1)
            nearest = min(nearest, np.hypot(*(to - along[:, None] * way).T).min())
            crossed = (a[:, 1] > point[1]) != (b[:, 1] > point[1])
            at = a[crossed, 0] + (point[1] - a[crossed, 1]) / way[crossed, 1] * way[crossed, 0]
            odd ^= bool((at > point[0]).sum() % 2)
        if kind == POLYGON_KIND and odd:
            return 0.0
    return nearest


def wavy_ring(rng, centre, radius, corners):
    angles = np.sort(rng.uniform(0, 2 * np.pi, corners))
    reach = radius * rng.uniform(0.5, 1, corners)
    return np.array(centre) + np.column_stack([np.cos(angles), np.sin(angles)]) * reach[:, None]


@pytest.mark.parametrize("seed", range(6))
def test_tiles_show_the_feature_within_a_pixel_and_join_without_gaps(seed):
    rng = np.random.default_rng(seed)
    centre = rng.uniform(100, 101, 2)
    if seed % 3 == 0:
        shape = [(LINE_KIND, [centre + np.cumsum(rng.normal(0, 0.02, (400, 2)), axis=0)])]
    else:
        shape = [(POLYGON_KIND, [wavy_ring(rng, centre, 2.5, 500), wavy_ring(rng, centre, 1.2, 60)])]
    found = {(x, y): parts_of(wkb) for x, y, wkb in tiles_of([(k, [degrees(r) for r in rings]) for k, rings in shape], ZOOM)}
    pixels = [(k, [r * 256 for r in rings]) for k, rings in shape]
    for x in range(96, 105):
        for y in range(96, 105):
            corner = np.array([x, y]) * 256
            inside = [p for p in corner + rng.uniform(0, 256, (60, 2)) if gap(pixels, p) == 0]
            vertices = np.vstack([r for _, rings in pixels for r in rings])
            inside += list(vertices[((vertices >= corner) & (vertices <= corner + 256)).all(1)])
            if (x, y) not in found:
                assert not inside
                continue
            assert all(gap(found[x, y], p - corner) <= 1 for p in inside)
            shown = np.vstack([r for _, rings in found[x, y] for r in rings])
            assert (shown >= 0).all() and (shown <= 256).all()
            assert all(gap(pixels, p + corner) <= 1 for p in shown)
            for p in rng.uniform(0, 256, (60, 2)):
                if gap(found[x, y], p) == 0:
                    assert gap(pixels, p + corner) <= 1
            for other, here, there in (((x + 1, y), (256, None), (0, None)), ((x, y + 1), (None, 256), (None, 0))):
                for at in rng.uniform(0, 256, 40):
                    a, b = (np.array([at if v is None else v for v in side], float) for side in (here, there))
                    reach = [gap(found[t], p) if t in found else math.inf for t, p in (((x, y), a), (other, b))]
                    assert (reach[0] < 1e-6) == (reach[1] < 1e-6)


def test_what_ends_on_a_border_is_in_both_tiles():
    def tiles(kind, points):
        # exact positions: longitudes of tile borders have no rounding at this zoom
        return {(x, y): parts_of(wkb) for x, y, wkb in tiles_of([(kind, [np.array(points, float)])], 2)}

    assert set(tiles(POINT_KIND, [(0, 10)])) == {(1, 1), (2, 1)}
    touching = tiles(POLYGON_KIND, [(0, 10), (0, 20), (10, 20), (10, 10)])
    assert set(touching) == {(1, 1), (2, 1)}
    assert touching[1, 1][0][0] == LINE_KIND and touching[2, 1][0][0] == POLYGON_KIND
    assert (touching[1, 1][0][1][0][:, 0] == 256).all()


def test_tiles_inside_a_hole_are_empty_and_bad_rows_drop_out(spark):
    ring = [tuple(p) for p in degrees([(100.5, 100.5), (103.5, 100.5), (103.5, 103.5), (100.5, 103.5)])]
    hole = [tuple(p) for p in degrees([(100.9, 100.9), (102.1, 100.9), (102.1, 102.1), (100.9, 102.1)])]

    def rows(schema, shapes):
        return spark.createDataFrame([tuple({"id": n, "geometry": g}.get(f.name) for f in schema.fields)
                                      for n, g in shapes], schema)

    water = rows(WATER_SCHEMA, [("lake", wkb_polygon([ring, hole])), ("none", None), ("short", wkb_line(ring)[:20])])
    buildings = rows(BUILDINGS_SCHEMA, [("house", wkb_polygon([ring[:3]], big_endian=True)), ("empty", wkb_polygon([]))])
    found = map_tiles(water, buildings, (ZOOM,)).collect()
    lake = {(r.x, r.y) for r in found if r.id == "lake"}
    assert lake == {(x, y) for x in range(100, 104) for y in range(100, 104)} - {(101, 101)}
    assert {(r.layer, r.id) for r in found} == {("water", "lake"), ("buildings", "house")}
