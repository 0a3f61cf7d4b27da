"""Cutting shapes into web map tiles, simplified to what a screen can show.

A shape is halved along tile borders until each part lies in one tile, so the
work follows the tiles that the shape meets.  Both halves of a cut get the same
crossings, and simplifying never moves a vertex on a border or adds one, so
neighbouring tiles join without gaps.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floodline.session import ship_package
from floodline.sources.wkb import POLYGON_KIND

PIXELS = 256.0
#: Furthest that simplifying moves an outline, in pixels.
TOLERANCE = 0.5
#: Rows in one Arrow batch of the result.
ROWS = 2_000

Polygon = tuple[list[np.ndarray], list[np.ndarray]]  # outlines and holes, without a repeated last vertex


def on_map(lon_lat: np.ndarray) -> np.ndarray:
    """Positions on the square web map, whose sides are 1 long."""
    lon, lat = lon_lat.T
    return np.column_stack([(lon + 180) / 360, (1 - np.arcsinh(np.tan(np.radians(lat))) / np.pi) / 2])


def crossing(a: np.ndarray, b: np.ndarray, axis: int, at: float) -> np.ndarray:
    """Where the edge from ``a`` to ``b`` meets the line on which coordinate ``axis`` is ``at``."""
    if a[axis] == at:
        return a
    if b[axis] == at:
        return b
    point = a + (at - a[axis]) / (b[axis] - a[axis]) * (b - a)
    point[axis] = at
    return point


def runs_inside(points: np.ndarray, inside: np.ndarray, closed: bool, axis: int, at: float) -> list[np.ndarray]:
    """The stretches of a line or ring on one side of a cut, each with its crossings at both ends."""
    if closed:  # begin outside, so that no stretch spans the ends of the array
        turn = -int(np.argmin(inside))
        points, inside = np.roll(points, turn, axis=0), np.roll(inside, turn)
        points, inside = np.vstack([points, points[:1]]), np.append(inside, inside[0])
    steps = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    runs = []
    for first, end in zip(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)):
        run = [points[first:end]]
        if first > 0:
            run.insert(0, crossing(points[first - 1], points[first], axis, at)[None])
        if end < len(points):
            run.append(crossing(points[end - 1], points[end], axis, at)[None])
        runs.append(np.vstack(run))
    return runs


def half_line(line: np.ndarray, axis: int, at: float, side: int) -> list[np.ndarray]:
    """The parts of a line at or below (``side`` 1) or at or above (-1) a cut."""
    inside = side * (line[:, axis] - at) <= 0
    return [line] if inside.all() else runs_inside(line, inside, False, axis, at)


def half_polygon(polygon: Polygon, axis: int, at: float, side: int) -> Polygon:
    """The part of a polygon on one side of a cut, with the cut itself.

    The cut runs inside the polygon from its first crossing to its second, from the third to
    the fourth and so on, which joins the stretches of outline into rings.  A hole that
    is cut becomes part of the outline.
    """
    outlines, holes, runs = [], [], []
    for rings, whole in ((polygon[0], outlines), (polygon[1], holes)):
        for ring in rings:
            inside = side * (ring[:, axis] - at) <= 0
            if inside.all():
                whole.append(ring)
            elif inside.any():
                runs += runs_inside(ring, inside, True, axis, at)
    ends = sorted((run[-last][1 - axis], k, last) for k, run in enumerate(runs) for last in (0, 1))
    partner = {}
    for (_, *one), (_, *other) in zip(ends[::2], ends[1::2]):
        partner[tuple(one)], partner[tuple(other)] = tuple(other), tuple(one)
    left = dict.fromkeys(range(len(runs)))
    while left:
        start = next(iter(left))
        k, entered, ring = start, 0, []
        while k in left:
            del left[k]
            ring.append(runs[k][::-1] if entered else runs[k])
            k, entered = partner[k, 1 - entered]
        outlines.append(np.vstack(ring))
    return outlines, holes if outlines else []


def cut_into_tiles(polygons: list[Polygon], lines: list[np.ndarray], columns: tuple[int, int],
                   rows: tuple[int, int]) -> Iterator[tuple[int, int, list[Polygon], list[np.ndarray]]]:
    """Each tile in a range of columns and rows that the shapes meet, with their parts in it."""
    if not polygons and not lines:
        return
    spans = [columns, rows]
    axis = int(rows[1] - rows[0] > columns[1] - columns[0])
    low, high = spans[axis]
    if low == high:
        yield columns[0], rows[0], polygons, lines
        return
    middle = (low + high) // 2
    for side, span in ((1, (low, middle)), (-1, (middle + 1, high))):
        parts = [half_polygon(p, axis, middle + 1, side) for p in polygons]
        spans[axis] = span
        yield from cut_into_tiles([p for p in parts if p[0]],
                                  [part for line in lines for part in half_line(line, axis, middle + 1, side)], *spans)


def simplified(points: np.ndarray, closed: bool) -> np.ndarray:
    """Fewer vertices of a line or ring in a tile, all on a border kept; a ring keeps three at least.

    Each stretch between kept vertices keeps its furthest one while that is more than the tolerance away,
    or if the straight way would run along the border of the tile.
    """
    points = points[np.append(True, (np.diff(points, axis=0) != 0).any(1))]
    if closed and len(points) > 1 and (points[0] == points[-1]).all():
        points = points[:-1]
    if len(points) < (4 if closed else 3):
        return points
    borders = np.column_stack([points == 0, points == PIXELS])
    if closed:
        turn = int(np.argmax(borders.any(1)))
        points, borders = (np.concatenate([a[turn:], a[:turn + 1]]) for a in (points, borders))
    kept = borders.any(1)
    kept[[0, -1]] = True

    @cache
    def furthest(i: int, j: int) -> tuple[float, int]:
        way, to = points[j] - points[i], points[i + 1:j] - points[i]
        along = np.minimum(np.maximum(to @ way / max(way @ way, 1e-300), 0), 1)
        gaps = np.hypot(*(to - along[:, None] * way).T)
        return float(gaps.max()), i + 1 + int(gaps.argmax())

    def refine(stretches: list[tuple[int, int]]) -> None:
        while stretches:
            i, j = stretches.pop()
            if j - i < 2:
                continue
            gap, k = furthest(i, j)
            if gap > TOLERANCE or (borders[i] & borders[j]).any():
                kept[k] = True
                stretches += [(i, k), (k, j)]

    corners = np.flatnonzero(kept).tolist()
    refine(list(zip(corners, corners[1:])))
    while closed and kept.sum() < 4:
        corners = np.flatnonzero(kept).tolist()
        kept[max(furthest(i, j) for i, j in zip(corners, corners[1:]) if j - i > 1)[1]] = True
    return points[kept][:-1] if closed else points[kept]


def holds(ring: np.ndarray, point: np.ndarray) -> bool:
    """True if a ring surrounds a position."""
    (x0, y0), (x1, y1) = ring.T, np.roll(ring, -1, axis=0).T
    crossed = (y0 > point[1]) != (y1 > point[1])
    at = x0[crossed] + (point[1] - y0[crossed]) / (y1 - y0)[crossed] * (x1 - x0)[crossed]
    return bool((at > point[0]).sum() % 2)


def line_wkb(points: np.ndarray) -> tuple[int, bytes]:
    """Type code and little-endian WKB of a line, or of a point if it has one vertex."""
    body = np.ascontiguousarray(points, "<f8").tobytes()
    return (1, struct.pack("<BI", 1, 1) + body) if len(points) == 1 else (2, struct.pack("<BII", 1, 2, len(points)) + body)


def tile_wkb(polygons: list[Polygon], lines: list[np.ndarray], corner: tuple[int, int]) -> bytes:
    """The simplified geometry of a tile in pixels; what only touches the tile becomes a line or point."""
    members = [line_wkb(simplified((line - corner) * PIXELS, False)) for line in lines]
    for outlines, holes in polygons:
        inner = [[] for _ in outlines]
        for hole in holes:
            owner = next((k for k, ring in enumerate(outlines) if holds(ring, hole[0])), 0) if len(outlines) > 1 else 0
            pixels = (hole - corner) * PIXELS
            if np.ptp(pixels, axis=0).max() > TOLERANCE or ((pixels == 0) | (pixels == PIXELS)).any():
                inner[owner].append(simplified(pixels, True))
        for outline, around in zip(outlines, inner):
            ring = simplified((outline - corner) * PIXELS, True)
            if len(ring) < 3 or not np.ptp(ring, axis=0).all():
                members.append(line_wkb(ring))
                continue
            rings = [np.vstack([r, r[:1]]) for r in [ring, *around] if len(r) > 2]
            members.append((3, struct.pack("<BII", 1, 3, len(rings)) + b"".join(
                struct.pack("<I", len(r)) + r.astype("<f8").tobytes() for r in rings)))
    if len(members) == 1:
        return members[0][1]
    kinds = {kind for kind, _ in members}
    return struct.pack("<BII", 1, kinds.pop() + 3 if len(kinds) == 1 else 7, len(members)) + b"".join(w for _, w in members)


def shapes_of(parts: pa.ListArray) -> Iterator[list[tuple[int, list[np.ndarray]]]]:
    """The parts of each row's geometry: kind and rings of positions."""
    rows, members = parts.offsets.to_numpy(), parts.values
    kinds, rings = members.field("kind").to_numpy(), members.field("rings")
    of_part, of_ring = rings.offsets.to_numpy(), rings.values.offsets.to_numpy()
    vertices = rings.values.values
    points = np.column_stack([vertices.field("x").to_numpy(), vertices.field("y").to_numpy()])
    for first, end in zip(rows, rows[1:]):
        yield [(int(kinds[p]), [points[of_ring[r]:of_ring[r + 1]] for r in range(of_part[p], of_part[p + 1])])
               for p in range(first, end)]


def tiles_of(shape: list[tuple[int, list[np.ndarray]]], zoom: int) -> Iterator[tuple[int, int, bytes]]:
    """Column, row and geometry of every tile that one feature meets."""
    tiles = 2**zoom
    polygons, lines = [], []
    for kind, rings in shape:
        rings = [on_map(ring) * tiles for ring in rings if len(ring)]
        if kind == POLYGON_KIND and rings:
            polygons.append((rings[:1], rings[1:]))
        else:
            lines += rings
    points = np.vstack([*lines, *(p[0][0] for p in polygons)])
    low, high = points.min(0), points.max(0)
    if not np.isfinite([low, high]).all():
        return
    # A tile holds its borders, so a shape that ends on one also meets the tile beyond it.
    first, last = np.ceil(low) - 1, np.floor(high)
    for axis in (0, 1):  # what lies beyond the map is cut off
        for at, side, outside in ((0, -1, low[axis] < 0), (tiles, 1, high[axis] > tiles)):
            if outside:
                polygons = [p for p in (half_polygon(p, axis, at, side) for p in polygons) if p[0]]
                lines = [part for line in lines for part in half_line(line, axis, at, side)]
    (x0, y0), (x1, y1) = np.clip(first, 0, tiles - 1).astype(int), np.clip(last, 0, tiles - 1).astype(int)
    for x, y, areas, ways in cut_into_tiles(polygons, lines, (int(x0), int(x1)), (int(y0), int(y1))):
        yield x, y, tile_wkb(areas, ways, (x, y))


def map_tile_rows(features: DataFrame, zooms: tuple[int, ...]) -> DataFrame:
    """One row per zoom, feature and tile: ``zoom, layer, id, x, y, geometry``.

    ``features`` has ``layer``, ``id`` and decoded ``parts`` in degrees.
    """
    ship_package(features.sparkSession)
    names = ["zoom", "layer", "id", "x", "y", "geometry"]
    kinds = [pa.int32(), pa.string(), pa.string(), pa.int32(), pa.int32(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for layer, name, shape in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), shapes_of(batch.column(2))):
                for zoom in zooms:
                    for x, y, geometry in tiles_of(shape, zoom):
                        rows.append((zoom, layer, name, x, y, geometry))
                        if len(rows) == ROWS:
                            yield batch_of(rows)
                            rows = []
        if rows:
            yield batch_of(rows)

    return features.select("layer", "id", "parts").mapInArrow(
        run, "zoom int, layer string, id string, x int, y int, geometry binary")
