"""Planar geometry as Spark column expressions.

Geometry arrives as the decoded ``parts`` array (see ``sources.wkb``): one
struct per member with its ``kind`` (0 point, 1 line, 2 polygon) and rings
of ``struct<x, y>`` vertices.  Boundary rules follow the OGC Simple
Features conventions: a polygon contains the points of its boundary, the
inside of a hole is outside, rings close implicitly, and a multipolygon
contains a point when any member does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodline.sources.wkb import POLYGON_KIND


def segment_pairs(kind: Column, ring: Column) -> Column:
    """Consecutive vertex pairs of a ring as ``array<struct<0: vertex, 1: vertex>>``.

    Polygon rings get their closing edge (degenerate when the ring is
    already closed); a line or point of one vertex becomes one zero-length
    segment, so it still measures as its vertex.
    """
    n = F.size(ring)
    polygon_pairs = F.arrays_zip(F.slice(ring, 1, n), F.concat(F.slice(ring, 2, n - 1), F.slice(ring, 1, 1)))
    open_len = F.greatest(n - 1, F.lit(1))
    line_pairs = F.arrays_zip(F.slice(ring, 1, open_len), F.slice(ring, F.least(F.lit(2), n), open_len))
    return F.when(kind == POLYGON_KIND, polygon_pairs).otherwise(line_pairs)


def nearest_on_segment(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> tuple[Column, Column]:
    """The point of segment ab (a point when a == b) that is nearest to p."""
    dx = bx - ax
    dy = by - ay
    length2 = dx * dx + dy * dy
    t = F.coalesce(F.try_divide((px - ax) * dx + (py - ay) * dy, length2), F.lit(0.0))
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))
    return ax + t * dx, ay + t * dy


def point_segment_distance(px: Column, py: Column, ax: Column, ay: Column,
                           bx: Column, by: Column) -> Column:
    """Shortest planar distance from point p to segment ab (a point when a == b)."""
    nx, ny = nearest_on_segment(px, py, ax, ay, bx, by)
    x, y = px - nx, py - ny
    return F.sqrt(x * x + y * y)  # several times faster than hypot, which guards against overflow


def _on_edge(px, py, e) -> Column:
    """Is p on the edge?  The ranges come first, since most edges lie wholly above or below p."""
    ax, ay, bx, by = e["ax"], e["ay"], e["bx"], e["by"]
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return (((ay <= py) & (py <= by)) | ((by <= py) & (py <= ay))) & (
        ((ax <= px) & (px <= bx)) | ((bx <= px) & (px <= ax))) & (cross == 0)


def _crosses(px, py, e) -> Column:
    """Half-open ray test: does the ray from p towards +x cross the edge?"""
    ax, ay, bx, by = e["ax"], e["ay"], e["bx"], e["by"]
    straddles = (ay > py) != (by > py)
    lhs = (px - ax) * (by - ay)
    rhs = (bx - ax) * (py - ay)
    return straddles & (((by > ay) & (lhs < rhs)) | ((by < ay) & (lhs > rhs)))


def _ring_edges(ring: Column, fn) -> Column:
    """Apply ``fn(a, b)`` to every edge of a ring, closing it implicitly; an empty ring has none."""
    n = F.size(ring)
    return F.transform(F.slice(F.sequence(F.lit(0), n), F.lit(1), n),
                       lambda i: fn(F.get(ring, i), F.get(ring, (i + 1) % n)))


def ring_edges(rings: Column) -> Column:
    """Every edge of the rings as ``array<struct<ax, ay, bx, by>>``."""
    return F.flatten(F.transform(rings, lambda r: _ring_edges(r, lambda a, b: F.struct(
        a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")))))


def edges_contain(px: Column, py: Column, edges: Column) -> Column:
    """True when the polygon with these edges (of shell and holes) contains p, boundary included.

    Edges wholly above, below or left of p may be missing.
    """
    return (F.size(F.filter(edges, lambda e: _crosses(px, py, e))) % 2 == 1) | F.exists(edges, lambda e: _on_edge(px, py, e))


def polygon_contains(px: Column, py: Column, rings: Column) -> Column:
    """True when the polygon (shell and holes) contains p, boundary included."""
    return edges_contain(px, py, ring_edges(rings))


def parts_contain(px: Column, py: Column, parts: Column) -> Column:
    """True when any polygon member of ``parts`` contains the point."""
    return F.exists(parts, lambda p: (p["kind"] == POLYGON_KIND) & polygon_contains(px, py, p["rings"]))


def project_parts(parts: Column, srid: int = 7794) -> Column:
    """Project every vertex of a ``parts`` array from degrees to metres."""
    from floodline.functions.projection import project_struct
    return F.transform(parts, lambda p: F.struct(
        p["kind"].alias("kind"),
        F.transform(p["rings"], lambda r: F.transform(r, lambda v: project_struct(v, srid))).alias("rings"),
    ))


def ring_area(ring: Column) -> Column:
    """Unsigned shoelace area of one ring, closing it implicitly."""
    twice = F.aggregate(_ring_edges(ring, lambda a, b: a["x"] * b["y"] - b["x"] * a["y"]),
                        F.lit(0.0), lambda acc, v: acc + v)
    return F.abs(twice) / 2.0


def polygon_area(rings: Column) -> Column:
    """Shell area minus hole areas for one polygon."""
    areas = F.transform(rings, ring_area)
    return F.coalesce(F.get(areas, 0), F.lit(0.0)) - F.aggregate(
        F.slice(F.concat(areas, F.array(F.lit(0.0))), 2, F.size(areas)), F.lit(0.0), lambda a, v: a + v)


def height_band(height: Column, threshold: float = 10.0) -> Column:
    """'less than 10m' below the threshold, 'more than 10m' at or above it, 'unknown' for NULL."""
    return (F.when(height < F.lit(threshold), F.lit("less than 10m"))
            .when(height >= F.lit(threshold), F.lit("more than 10m"))
            .otherwise(F.lit("unknown")))
