"""Union of many polygons, cut into tiles so that no task needs a whole shape.

A tile sees every edge of a polygon that lies at its height.  Edges to its left
or right are moved onto its border, which keeps the number of crossings to the
left of any position in the tile, so no polygon has to be clipped.  Within a
tile the edges are cut at every height where one begins, ends or crosses
another.  Between two such heights nothing crosses, and one pass from left to
right finds what at least one polygon covers.  Stacked strips are joined where
their corners meet, so a plain lake comes out as few polygons, not as strips.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodline.functions.geometry import segment_pairs
from floodline.operators.spatial_join import cell_of
from floodline.sources.wkb import POLYGON_KIND

TILE_M = 8_000.0
#: Corners closer than this count as one.
SNAP_M = 1e-5
#: A tile with more edges is halved before its crossings are searched, pair by pair.
EDGES = 400


def edges_in_tile(edges: np.ndarray, box: tuple[float, float, float, float]) -> np.ndarray:
    """Edges (x0, y0, x1, y1, polygon) cut to a tile's height, with what lies beside the tile moved to its border."""
    left, right, bottom, top = box
    lower, upper = np.minimum(edges[:, 1], edges[:, 3]), np.maximum(edges[:, 1], edges[:, 3])
    edges = edges[(lower < upper) & (lower < top) & (upper > bottom)]
    down = edges[:, 1] > edges[:, 3]
    edges[down] = edges[down][:, [2, 3, 0, 1, 4]]
    x0, y0, x1, y1, polygon = edges.T
    slope = (x1 - x0) / (y1 - y0)
    with np.errstate(divide="ignore", invalid="ignore"):
        at_left, at_right = (np.nan_to_num(y0 + (x - x0) / slope, nan=bottom) for x in (left, right))
    low, high = np.maximum(y0, bottom), np.minimum(y1, top)
    cuts = np.sort(np.stack([low, np.clip(at_left, low, high), np.clip(at_right, low, high), high]), axis=0)
    x = np.where(cuts == y0, x0, np.where(cuts == y1, x1, x0 + (cuts - y0) * slope)).clip(left, right)
    parts = [np.stack([x[k], cuts[k], x[k + 1], cuts[k + 1], polygon], axis=1) for k in range(3)]
    found = np.concatenate(parts)
    return found[found[:, 1] < found[:, 3]]


def _x_at(edges: np.ndarray, y: np.ndarray) -> np.ndarray:
    x0, y0, x1, y1 = edges[..., 0], edges[..., 1], edges[..., 2], edges[..., 3]
    return np.where(y == y0, x0, np.where(y == y1, x1, x0 + (y - y0) * ((x1 - x0) / (y1 - y0))))


def _crossing_heights(edges: np.ndarray) -> np.ndarray:
    one, other = edges[:, None], edges[None]
    low = np.maximum(one[..., 1], other[..., 1])
    high = np.minimum(one[..., 3], other[..., 3])
    i, j = np.nonzero(np.triu(low < high, 1))
    low, high = low[i, j], high[i, j]
    below = _x_at(edges[i], low) - _x_at(edges[j], low)
    above = _x_at(edges[i], high) - _x_at(edges[j], high)
    cross = below * above < 0
    return (low + (high - low) * below / np.where(cross, below - above, 1))[cross]


def covered_strips(edges: np.ndarray) -> np.ndarray:
    """What the polygons of a tile cover: rows of left edge, right edge, y0, y1, and the four x at the corners."""
    heights = np.unique(np.concatenate([edges[:, 1], edges[:, 3], _crossing_heights(edges)]))
    y0, y1 = heights[:-1], heights[1:]
    strip, edge = np.nonzero((edges[:, 1] <= y0[:, None]) & (edges[:, 3] >= y1[:, None]))
    middle = _x_at(edges[edge], (y0[strip] + y1[strip]) / 2)
    order = np.lexsort((middle, strip))
    strip, edge, middle = strip[order], edge[order], middle[order]
    # A polygon's first, third, ... edge from the left opens it, the others close it.
    polygon = edges[edge, 4]
    order = np.lexsort((np.arange(len(strip)), polygon, strip))
    same = (np.diff(strip[order], prepend=-1) == 0) & (np.diff(polygon[order], prepend=-1) == 0)
    place = np.arange(len(strip))
    place = place - np.maximum.accumulate(np.where(same, 0, place))
    step = np.empty(len(strip), np.int64)
    step[order] = np.where(place % 2 == 0, 1, -1)
    depth = np.cumsum(step)
    first, last = np.flatnonzero((depth == 1) & (step == 1)), np.flatnonzero(depth == 0)
    # Neighbours that share a border are one.
    gap = (strip[first[1:]] != strip[last[:-1]]) | (middle[first[1:]] > middle[last[:-1]] + SNAP_M)
    first, last = first[np.append(True, gap)[:len(first)]], last[np.append(gap, True)[-len(last):]]
    s = strip[first]
    left, right = edge[first], edge[last]
    strips = np.column_stack([left, right, y0[s], y1[s], _x_at(edges[left], y0[s]), _x_at(edges[right], y0[s]),
                              _x_at(edges[left], y1[s]), _x_at(edges[right], y1[s])])
    return strips[np.maximum(strips[:, 5] - strips[:, 4], strips[:, 7] - strips[:, 6]) > SNAP_M]


def joined_strips(strips: np.ndarray) -> list[np.ndarray]:
    """Polygons of stacked strips whose corners meet, each a closed ring, counter-clockwise."""
    finished, tops = [], {}
    for left, right, y0, y1, xl0, xr0, xl1, xr1 in strips.tolist():
        shape = tops.pop((y0, round(xl0 / SNAP_M), round(xr0 / SNAP_M)), None)
        if shape is None:
            shape = {"left": [(xl0, y0)], "right": [(xr0, y0)], "edges": (None, None)}
            finished.append(shape)
        for side, edge, before, corner in (("left", left, shape["edges"][0], (xl1, y1)),
                                           ("right", right, shape["edges"][1], (xr1, y1))):
            if edge == before:
                shape[side][-1] = corner
            else:
                shape[side].append(corner)
        shape["edges"] = (left, right)
        tops[(y1, round(xl1 / SNAP_M), round(xr1 / SNAP_M))] = shape
    rings = []
    for shape in finished:
        ring = np.array(shape["right"] + shape["left"][::-1])
        ring = ring[np.append(True, (np.diff(ring, axis=0) != 0).any(1))]
        rings.append(np.vstack([ring, ring[:1]]) if (ring[0] != ring[-1]).any() else ring)
    return [ring for ring in rings if len(ring) > 3]


def dissolved(edges: np.ndarray, box: tuple[float, float, float, float]) -> tuple[list[np.ndarray], float]:
    """Polygons without common area that cover what the given ones cover in a tile, and their area."""
    inside = edges_in_tile(edges, box)
    if not len(inside):
        return [], 0.0
    left, right, bottom, top = box
    middle = float(np.median(inside[:, [1, 3]]))
    if len(inside) > EDGES and bottom < middle < top:
        parts = [(left, right, bottom, middle), (left, right, middle, top)]
        if all(((inside[:, 3] > b) & (inside[:, 1] < t)).sum() < 0.9 * len(inside) for _, _, b, t in parts):
            (one, a), (other, b) = (dissolved(inside.copy(), part) for part in parts)
            return one + other, a + b
    strips = covered_strips(inside)
    area = (strips[:, 3] - strips[:, 2]) * (strips[:, 5] - strips[:, 4] + strips[:, 7] - strips[:, 6]) / 2
    return joined_strips(strips), float(area.sum())


def polygon_bytes(ring: np.ndarray) -> bytes:
    """A polygon of one ring as little-endian WKB."""
    return struct.pack("<BIII", 1, 3, 1, len(ring)) + ring.astype("<f8").tobytes()


def dissolve_polygons(polygons: DataFrame, key: str, tile: float = TILE_M) -> DataFrame:
    """The union of all polygons of each ``key``, in pieces: ``key, shapes, members, area``.

    ``polygons`` has ``rings`` in metres and their box (see ``feature_polygons``).  Each
    row of the result covers one tile: ``shapes`` is the WKB of ``members`` polygons, one after the other.
    """
    def span(low: Column, high: Column) -> Column:
        return F.sequence(cell_of(low, tile), cell_of(high, tile))

    numbered = polygons.select(key, "rings", "min_x", "max_x", F.monotonically_increasing_id().alias("polygon"))
    rings = numbered.select(key, "polygon", span(F.col("min_x"), F.col("max_x")).alias("columns"),
                            F.explode("rings").alias("ring")).where(F.size("ring") > 2)
    sides = rings.select(key, "polygon", "columns", F.explode(segment_pairs(F.lit(POLYGON_KIND), F.col("ring"))).alias("s"))
    a, b = F.col("s")["0"], F.col("s")["1"]
    edges = sides.where(a["y"] != b["y"]).select(
        key, "polygon", a["x"].alias("x0"), a["y"].alias("y0"), b["x"].alias("x1"), b["y"].alias("y1"), "columns",
        F.explode(span(F.least(a["y"], b["y"]), F.greatest(a["y"], b["y"]))).alias("row"))
    edges = edges.withColumn("column", F.explode("columns")).drop("columns")

    def merged(group, rows):
        name, column, row = (k.as_py() for k in group)
        table = np.column_stack([rows.column(c).to_numpy() for c in ("x0", "y0", "x1", "y1", "polygon")]).astype(float)
        table[:, 4] = np.unique(table[:, 4], return_inverse=True)[1]
        shapes, area = dissolved(table, (column * tile, (column + 1) * tile, row * tile, (row + 1) * tile))
        return pa.table({key: pa.array([name], pa.string()), "shapes": [b"".join(map(polygon_bytes, shapes))],
                         "members": [len(shapes)], "area": [area]})

    return edges.groupBy(key, "column", "row").applyInArrow(
        merged, f"{key} string, shapes binary, members bigint, area double")


def collection(shapes: Column, members: Column, kind: int = 7) -> Column:
    """The WKB of a collection of ``members`` shapes, given as their WKB one after the other.

    ``kind`` is its type code: 7 for any shapes, 6 for polygons only.
    """
    count = F.lpad(F.hex(members), 8, "0")
    return F.concat(F.unhex(F.concat(F.lit(f"010{kind}000000"), *[F.substring(count, at, 2) for at in (7, 5, 3, 1)])), shapes)
