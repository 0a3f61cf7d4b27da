"""Spatial joins as grid-keyed equi-joins.

A spatial predicate alone would plan as a nested-loop join.  Here both
sides get integer grid-cell keys, the join is an equi-join on the cell (a
hash or sort-merge join that Catalyst and adaptive execution handle as any
other), and the exact predicate runs only on the candidate pairs of a cell.
This follows the partition-based spatial-merge join of Patel and DeWitt
(SIGMOD 1996): a point lives in exactly one cell per level, and each feature
is replicated into every cell it can reach, so no pair is produced twice for
one feature piece and nothing outside the radius is ever compared.

Distances are searched cell by cell first: for the cell of a point, only those
cells of a feature remain that can hold its nearest piece.  How many cells
there are depends on the ground that the map covers, not on the number of rows.
Each cell has a landmark, a point of the feature; no point looks beyond its nearest one.

Skew: a hot cell (a dense town) is a skewed join key.  Adaptive execution
splits skewed partitions, and broadcasts a side that it has measured to be small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodline.functions.fence import fenced
from floodline.functions.geometry import (
    edges_contain, nearest_on_segment, point_segment_distance, project_parts, ring_edges, segment_pairs,
)
from floodline.functions.projection import with_projection
from floodline.session import checkpoint_dir
from floodline.sources.wkb import POLYGON_KIND

#: Least width of the cells in which distances are searched: about the length of a river's segments.
PIECE_CELL_M = 250.0


def cell_of(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(float(cell))).cast("bigint")


# ---------------------------------------------------------------------------
# feature pieces
# ---------------------------------------------------------------------------

def feature_segments(decoded: DataFrame, keep: list[str], geom: str = "geom",
                     srid: int | None = 7794) -> DataFrame:
    """One row per segment of every line, polygon ring and point of the features.

    Points and one-vertex lines become zero-length segments.  Coordinates
    are projected to ``srid`` metres (or left in degrees when ``srid`` is
    None) as ``ax, ay, bx, by``.
    """
    parts = decoded.select(*keep, F.explode(F.col(geom)["parts"]).alias("_p"))
    rings = parts.select(*keep, F.col("_p.kind").alias("_kind"),
                         F.explode("_p.rings").alias("_ring")).where(F.size("_ring") > 0)
    segs = rings.select(*keep, F.explode(segment_pairs(F.col("_kind"), F.col("_ring"))).alias("_s"))
    a, b = F.col("_s")["0"], F.col("_s")["1"]
    segs = segs.select(*keep, a["x"].alias("ax"), a["y"].alias("ay"),
                       b["x"].alias("bx"), b["y"].alias("by"))
    if srid is None:
        return segs
    segs = with_projection(segs, "ax", "ay", "_max", "_may", srid)
    segs = with_projection(segs, "bx", "by", "_mbx", "_mby", srid)
    return segs.select(*keep, F.col("_max").alias("ax"), F.col("_may").alias("ay"),
                       F.col("_mbx").alias("bx"), F.col("_mby").alias("by"))


def feature_polygons(decoded: DataFrame, keep: list[str], geom: str = "geom",
                     srid: int | None = 7794) -> DataFrame:
    """One row per polygon member, with its rings (projected when ``srid`` is set) and box."""
    parts = decoded.select(*keep, F.explode(F.col(geom)["parts"]).alias("_p")) \
        .where(F.col("_p.kind") == POLYGON_KIND)
    if srid is not None:
        parts = parts.select(*keep, F.get(project_parts(F.array(F.col("_p")), srid), 0).alias("_p"))
    verts = F.flatten(F.col("_p.rings"))
    return parts.select(
        *keep, F.col("_p.rings").alias("rings"),
        F.array_min(F.transform(verts, lambda v: v["x"])).alias("min_x"),
        F.array_max(F.transform(verts, lambda v: v["x"])).alias("max_x"),
        F.array_min(F.transform(verts, lambda v: v["y"])).alias("min_y"),
        F.array_max(F.transform(verts, lambda v: v["y"])).alias("max_y"),
    ).where(F.size("rings") > 0)


# ---------------------------------------------------------------------------
# cell covers
# ---------------------------------------------------------------------------

def default_cell(radius: float) -> float:
    """A quarter of the radius: a point then meets features within about 1.35 radii."""
    return max(radius / 4.0, 1.0)


def segment_cells(segments: DataFrame, keys: list[str], radius: float, cell: float) -> DataFrame:
    """Every cell whose square lies within ``radius`` of a segment, once per segment.

    Long segments are cut into pieces no longer than a cell before their
    boxes are expanded, so a diagonal river reach covers a band of cells
    rather than its whole bounding box.  The distance later uses the
    original segment, so the cut changes no result.
    """
    c = float(cell)
    r = float(radius)
    length = F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))
    k = F.greatest(F.lit(1), F.ceil(length / F.lit(c)).cast("int"))
    # explode_outer: the sequences are never empty, and the outer form keeps
    # the optimizer from inferring size() filters that would re-evaluate them
    pieces = segments.withColumn("_k", k).select(
        *keys, "ax", "ay", "bx", "by", "_k",
        F.explode_outer(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_j"))
    f0 = F.col("_j") / F.col("_k")
    f1 = (F.col("_j") + 1) / F.col("_k")
    sx0 = F.col("ax") + (F.col("bx") - F.col("ax")) * f0
    sx1 = F.col("ax") + (F.col("bx") - F.col("ax")) * f1
    sy0 = F.col("ay") + (F.col("by") - F.col("ay")) * f0
    sy1 = F.col("ay") + (F.col("by") - F.col("ay")) * f1
    pieces = pieces.select(*keys, "ax", "ay", "bx", "by",
                           sx0.alias("_x0"), sy0.alias("_y0"), sx1.alias("_x1"), sy1.alias("_y1"))
    cells = pieces.select(
        *keys, "ax", "ay", "bx", "by", "_x0", "_y0", "_x1", "_y1",
        F.explode_outer(F.sequence(cell_of(F.least("_x0", "_x1") - r, c),
                             cell_of(F.greatest("_x0", "_x1") + r, c))).alias("cx"),
        F.sequence(cell_of(F.least("_y0", "_y1") - r, c),
                   cell_of(F.greatest("_y0", "_y1") + r, c)).alias("_ys"),
    ).select(*keys, "ax", "ay", "bx", "by", "_x0", "_y0", "_x1", "_y1", "cx",
             F.explode_outer("_ys").alias("cy"))
    centre_x = (F.col("cx") + 0.5) * c
    centre_y = (F.col("cy") + 0.5) * c
    slack = c * math.sqrt(2.0) / 2.0 + 1e-6 * max(c, 1.0)
    near = point_segment_distance(centre_x, centre_y, F.col("_x0"), F.col("_y0"),
                                  F.col("_x1"), F.col("_y1")) <= F.lit(r + slack)
    return cells.where(near).select(*keys, "ax", "ay", "bx", "by", "cx", "cy") \
        .dropDuplicates(keys + ["ax", "ay", "bx", "by", "cx", "cy"])


def box_level(box: tuple[str, ...], cell: float, levels: int, fanout: int, target: int) -> Column:
    """The grid level on which about ``target`` cells cover a box (see ``box_cells``)."""
    x0, x1, y0, y1 = (F.col(b) for b in box)
    if levels == 1:
        return F.lit(0)
    extent = F.greatest(x1 - x0, y1 - y0)
    need = F.log(F.greatest(extent / F.lit(cell * math.sqrt(target)), F.lit(1.0))) / math.log(fanout)
    return F.least(F.lit(levels - 1), F.ceil(need).cast("int"))


BOX = ("min_x", "max_x", "min_y", "max_y")


def box_cells(df: DataFrame, cell: float, levels: int = 1, fanout: int = 8,
              target: int = 64, box: tuple[str, ...] = BOX) -> DataFrame:
    """Cover each box with cells of one grid level, chosen so about ``target`` cells suffice.

    Level L has cells ``cell * fanout**L`` wide; small boxes use level 0 and
    a large lake moves to a coarser level instead of exploding into
    millions of fine cells.  Adds ``lvl, cx, cy``.
    """
    x0, x1, y0, y1 = (F.col(b) for b in box)
    lvl = box_level(box, cell, levels, fanout, target)
    size = F.lit(float(cell)) * F.pow(F.lit(float(fanout)), lvl.cast("double"))
    with_lvl = df.withColumn("lvl", lvl).withColumn("_size", size)

    def ix(v):
        return F.floor(v / F.col("_size")).cast("bigint")

    return with_lvl.withColumn("cx", F.explode_outer(F.sequence(ix(x0), ix(x1)))) \
        .withColumn("cy", F.explode_outer(F.sequence(ix(y0), ix(y1)))).drop("_size")


def used_levels(shapes: DataFrame, cell: float, levels: int, fanout: int = 8) -> DataFrame:
    """The grid levels that shapes use (see ``edges_by_cell``) in each cell of the top level: ``tx, ty, lvl``.

    The number of rows depends on the ground covered, not on the number of shapes: the whole earth has
    about 250,000 cells of half a degree.
    """
    top = float(cell) * fanout ** (levels - 1)
    boxes = shapes.select(box_level(BOX, cell, levels, fanout, CELLS_OF_A_SHAPE).alias("lvl"), *BOX)
    columns = boxes.select("lvl", "min_y", "max_y", F.explode(F.sequence(cell_of(F.col("min_x"), top), cell_of(F.col("max_x"), top))).alias("tx"))
    return columns.select("tx", F.explode(F.sequence(cell_of(F.col("min_y"), top), cell_of(F.col("max_y"), top))).alias("ty"), "lvl").distinct()


def point_cells(df: DataFrame, x: str, y: str, cell: float, levels: int = 1,
                fanout: int = 8, used: DataFrame | None = None) -> DataFrame:
    """The cell of each point on every grid level (one row per level), or on those ``used`` around it (see ``used_levels``)."""
    if levels == 1:
        return df.withColumn("lvl", F.lit(0)).withColumn("cx", cell_of(F.col(x), cell)) \
            .withColumn("cy", cell_of(F.col(y), cell))
    if used is None:
        out = df.withColumn("lvl", F.explode_outer(F.sequence(F.lit(0), F.lit(levels - 1))))
    else:
        top = float(cell) * fanout ** (levels - 1)
        out = df.withColumns({"tx": cell_of(F.col(x), top), "ty": cell_of(F.col(y), top)}).join(
            F.broadcast(used), ["tx", "ty"]).drop("tx", "ty")
    size = F.lit(float(cell)) * F.pow(F.lit(float(fanout)), F.col("lvl").cast("double"))
    return out.withColumn("cx", F.floor(F.col(x) / size).cast("bigint")) \
        .withColumn("cy", F.floor(F.col(y) / size).cast("bigint"))


# ---------------------------------------------------------------------------
# joins
# ---------------------------------------------------------------------------

POLYGON_LEVELS = 4
#: About how many cells a large shape is split into; most of them need no look at its edges.
CELLS_OF_A_SHAPE = 256


def edges_by_cell(shapes: DataFrame, rings: Column, cell: float, levels: int, fanout: int = 8) -> DataFrame:
    """The cells that a shape covers, and the edges that decide there: ``lvl, cx, cy, whole, edges``.

    ``rings`` holds the rings of each polygon of a shape, and ``edges`` the edges of each.  A cell that no edge
    enters lies inside as a ``whole`` or is left out.  In the others, edges above, below or left
    of the cell are left out, since no ray from the cell towards +x meets them.  Edges are looked through once
    for each row of cells, and for a cell only those of its row.
    """
    size = F.col("_size")

    def at(v):
        return F.floor(v / size).cast("bigint")

    leveled = shapes.withColumns({"_edges": F.transform(rings, ring_edges),
                                  "lvl": box_level(BOX, cell, levels, fanout, CELLS_OF_A_SHAPE)})
    sized = leveled.withColumn("_size", fenced(F.lit(float(cell)) * F.pow(F.lit(float(fanout)), F.col("lvl").cast("double"))))
    rows = sized.withColumn("cy", F.explode_outer(F.sequence(at(F.col("min_y")), at(F.col("max_y")))))
    of_row = F.transform("_edges", lambda edges: F.filter(edges, lambda e: (
        (at(F.greatest(e["ay"], e["by"])) >= F.col("cy")) & (at(F.least(e["ay"], e["by"])) <= F.col("cy")))))
    cells = rows.withColumn("_edges", fenced(of_row)).withColumn(
        "cx", F.explode_outer(F.sequence(at(F.col("min_x")), at(F.col("max_x")))))
    near = F.transform("_edges", lambda edges: F.filter(edges, lambda e: at(F.greatest(e["ax"], e["bx"])) >= F.col("cx")))
    cells = cells.withColumn("edges", fenced(F.filter(near, lambda edges: F.size(edges) > 0))).drop("_edges")
    entered = F.exists("edges", lambda edges: F.exists(edges, lambda e: at(F.least(e["ax"], e["bx"])) <= F.col("cx")))
    middle = [(F.col(c) + 0.5) * size for c in ("cx", "cy")]
    cells = cells.withColumn("whole", fenced(F.when(~entered, F.exists("edges", lambda edges: edges_contain(*middle, edges)))))
    return cells.where(F.coalesce("whole", F.lit(True))).withColumns({
        "edges": F.when(F.col("whole").isNull(), F.col("edges")), "whole": F.col("whole").isNotNull()}).drop("_size")


def covers(x: Column, y: Column, whole: Column, edges: Column) -> Column:
    """True when a shape contains a point of one of its cells (see ``edges_by_cell``)."""
    return whole | F.exists(edges, lambda polygon: edges_contain(x, y, polygon))


def points_in_polygons(points: DataFrame, polygons: DataFrame, x: str, y: str, cell: float, levels: int) -> DataFrame:
    """Pairs of a point and a polygon (from ``feature_polygons``) that contains it, with all columns of both but ``rings``."""
    return point_cells(points, x, y, cell, levels=levels).join(
        edges_by_cell(polygons, F.array("rings"), cell, levels).drop("rings"), ["lvl", "cx", "cy"]).where(
        F.col(x).between(F.col("min_x"), F.col("max_x")) & F.col(y).between(F.col("min_y"), F.col("max_y"))
        & covers(F.col(x), F.col(y), F.col("whole"), F.col("edges"))).drop("whole", "edges")


def within(pairs: DataFrame, columns: list[str], distance: Column, radius: float) -> DataFrame:
    """The pairs whose ``distance`` is within ``radius``: ``columns`` and ``distance``.

    The partition's number keeps the filter behind the projection.  As part of the join's condition,
    the distance would be computed once more for each place where the expression repeats a term.
    """
    measured = pairs.select(*columns, distance.alias("distance"), F.spark_partition_id().alias("_task"))
    return measured.where((F.col("distance") <= F.lit(float(radius))) & (F.col("_task") >= 0)).drop("_task")


def landmarks(pieces: DataFrame, keys: list[str], cell: float) -> DataFrame:
    """The cells that ``pieces`` occupy for each of the ``keys`` (see ``piece_cells``), with the point ``x, y`` of them nearest to the middle."""
    middle = [(F.col(c) + 0.5) * cell for c in ("cx", "cy")]
    segment = [F.col(c) for c in ("ax", "ay", "bx", "by")]
    x, y = nearest_on_segment(*middle, *segment)
    mark = F.struct(point_segment_distance(*middle, *segment).alias("off"), x.alias("x"), y.alias("y"))
    return pieces.groupBy(*keys, "cx", "cy").agg(F.min(mark).alias("_m")).select(*keys, "cx", "cy", "_m.x", "_m.y")


def near_cells(homes: DataFrame, occupied: DataFrame, feature: str, radius: float, cell: float,
               slack: float = 0.51) -> DataFrame:
    """The cells that can hold a feature's nearest piece, seen from each home cell: ``hx, hy`` and the columns of ``occupied``.

    ``homes`` has ``hx, hy`` and ``occupied`` has the feature's cells (see ``landmarks``), both without duplicates.
    A piece lies at most half a cell outside a cell that lists it; ``slack`` is that distance, in
    cells, for all pieces that are measured.
    """
    # Cells within the radius are in the same block of cells or in one beside it.
    block = math.ceil(radius / cell) + 1
    beside = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    around = occupied.select("*", F.explode(beside).alias("o")).select(
        *occupied.columns, (F.floor(F.col("cx") / block) + F.col("o.i")).alias("_bx"),
        (F.floor(F.col("cy") / block) + F.col("o.j")).alias("_by"))
    pairs = homes.select("hx", "hy", F.floor(F.col("hx") / block).alias("_bx"), F.floor(F.col("hy") / block).alias("_by")) \
        .join(around, ["_bx", "_by"])
    dx, dy = F.abs(F.col("hx") - F.col("cx")), F.abs(F.col("hy") - F.col("cy"))
    low = F.hypot(F.greatest(dx - 1, F.lit(0)), F.greatest(dy - 1, F.lit(0))) * cell
    high = (F.hypot(dx + 1, dy + 1) + slack) * cell
    bounded = pairs.select("hx", "hy", *occupied.columns, low.alias("_low"), high.alias("_high")).where(F.col("_low") <= radius)
    reach = F.min("_high").over(Window.partitionBy("hx", "hy", feature))
    return bounded.withColumn("_reach", reach).where(F.col("_low") <= F.col("_reach")).select("hx", "hy", *occupied.columns)


def with_nearest_cells(rows: DataFrame, cells: DataFrame, keys: list[str], x: Column, y: Column, cell: float,
                       half: Column | None = None) -> DataFrame:
    """Each row with the few cells that can hold the piece nearest to it, for each of the ``keys``: ``<keys>, cx, cy``.

    ``rows`` has its home cell ``hx, hy``, and ``cells`` lists the cells seen from there with their landmarks.  No feature is farther than its
    nearest landmark, so cells beyond that are left out.  A row is a point, or an edge with the middle ``x, y`` and
    half the length ``half``.
    """
    seen = cells.groupBy("hx", "hy", *keys).agg(F.collect_list(F.struct("cx", "cy", "x", "y")).alias("cells"))
    half = F.lit(0.0) if half is None else half
    placed = rows.withColumns({"_x": fenced(x), "_y": fenced(y), "_half": fenced(half)}).join(seen, ["hx", "hy"])
    squares = F.transform("cells", lambda c: (F.col("_x") - c["x"]) * (F.col("_x") - c["x"])
                          + (F.col("_y") - c["y"]) * (F.col("_y") - c["y"]))
    # A centimetre is more than all rounding of coordinates.
    reached = placed.withColumn("_reach", fenced(F.sqrt(F.array_min(squares)) + F.col("_half") + 0.01))

    def gap(at: str, index: Column) -> Column:
        return F.greatest(index * F.lit(cell) - F.col(at), F.col(at) - (index + 1) * F.lit(cell), F.lit(0.0))

    kept = F.filter("cells", lambda c: gap("_x", c["cx"]) * gap("_x", c["cx"]) + gap("_y", c["cy"]) * gap("_y", c["cy"])
                    <= F.col("_reach") * F.col("_reach"))
    return reached.withColumn("_c", F.explode(kept)).select("*", "_c.cx", "_c.cy").drop(
        "_c", "cells", "_x", "_y", "_half", "_reach", "hx", "hy")


def distance_join(points: DataFrame, segments: DataFrame, polygons: DataFrame | None,
                  radius: float, point_key: str, feature_keys: list[str],
                  x: str = "px", y: str = "py", cell: float | None = None) -> DataFrame:
    """Pairs (point, feature) within ``radius`` metres, with the shortest distance.

    ``points`` has ``point_key`` and planar ``x``/``y``; other point columns
    are carried through unchanged.  ``segments`` (from ``feature_segments``)
    and ``polygons`` (from ``feature_polygons``) carry ``feature_keys``.
    The distance to a feature is the minimum over its pieces, and 0 for a
    point inside or on one of its polygons.  Output: every points column,
    the feature keys and ``distance``.
    """
    checkpoint_dir(points.sparkSession)
    r = float(radius)
    cell = float(cell or max(r / 16.0, PIECE_CELL_M))
    payload = [c for c in points.columns if c not in (point_key,)]
    points = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).checkpoint()
    # One column for all keys, whose equality holds for missing names too.
    feature = F.struct(*feature_keys).alias("_feature")
    pieces = piece_cells(segments.select(feature, "ax", "ay", "bx", "by"), ["_feature"], cell).checkpoint()

    placed = points.withColumns({"hx": cell_of(F.col(x), cell), "hy": cell_of(F.col(y), cell)})
    cells = near_cells(placed.select("hx", "hy").distinct(), landmarks(pieces, ["_feature"], cell), "_feature", r, cell)
    candidates = within(with_nearest_cells(placed, cells, ["_feature"], F.col(x), F.col(y), cell).join(pieces, ["_feature", "cx", "cy"]),
                        [point_key, *payload, "_feature"],
                        point_segment_distance(*map(F.col, (x, y, "ax", "ay", "bx", "by"))), r)

    if polygons is not None:
        inside = points_in_polygons(points, polygons.select(feature, "rings", "min_x", "max_x", "min_y", "max_y"), x, y,
                                    default_cell(r), POLYGON_LEVELS)
        candidates = candidates.unionByName(inside.select(point_key, *payload, "_feature", F.lit(0.0).alias("distance")))

    # payload columns depend on the point key alone, so grouping by them too
    # keeps the aggregate a hash aggregate with a fixed-width buffer
    return candidates.groupBy(point_key, *payload, "_feature").agg(
        F.min("distance").alias("distance"),
    ).select(point_key, *payload, *[F.col("_feature")[k].alias(k) for k in feature_keys], "distance")


def piece_cells(segments: DataFrame, keys: list[str], cell: float, once: bool = True) -> DataFrame:
    """Each segment once per grid cell that one of its cell-long pieces touches (no radius buffer).

    Without ``once``, segments that are stored twice or touch a cell with two pieces are listed twice, and
    nothing is shuffled.
    """
    c = float(cell)
    length = F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))
    k = F.greatest(F.lit(1), F.ceil(length / F.lit(c)).cast("int"))
    pieces = segments.withColumn("_k", k).select(
        *keys, "ax", "ay", "bx", "by", "_k",
        F.explode_outer(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_j"))
    f0, f1 = F.col("_j") / F.col("_k"), (F.col("_j") + 1) / F.col("_k")
    x0 = F.col("ax") + (F.col("bx") - F.col("ax")) * f0
    x1 = F.col("ax") + (F.col("bx") - F.col("ax")) * f1
    y0 = F.col("ay") + (F.col("by") - F.col("ay")) * f0
    y1 = F.col("ay") + (F.col("by") - F.col("ay")) * f1
    cells = pieces.select(
        *keys, "ax", "ay", "bx", "by",
        F.explode_outer(F.sequence(cell_of(F.least(x0, x1), c), cell_of(F.greatest(x0, x1), c))).alias("cx"),
        F.sequence(cell_of(F.least(y0, y1), c), cell_of(F.greatest(y0, y1), c)).alias("_ys"),
    ).select(*keys, "ax", "ay", "bx", "by", "cx", F.explode_outer("_ys").alias("cy"))
    return cells.dropDuplicates(keys + ["ax", "ay", "bx", "by", "cx", "cy"]) if once else cells


FOOTPRINT_CELL_DEG = 0.001


def footprint_join(points: DataFrame, footprints: DataFrame, point_key: str,
                   x: str = "lon", y: str = "lat", how: str = "inner",
                   cell: float = FOOTPRINT_CELL_DEG, parts: str = "parts", levels: int = 1,
                   used: DataFrame | None = None) -> DataFrame:
    """Pair each point with every footprint containing it (boundary included, holes excluded).

    The result has all columns of both but ``parts``.  ``footprints`` has ``parts`` and a box ``min_x, max_x, min_y, max_y`` in
    the points' units.  With ``how="left"`` an unmatched point appears once
    with NULL footprint columns: each point has exactly one cell, and the
    box and containment tests sit in the join condition, so the outer join
    neither loses nor repeats a point.  ``levels > 1`` (inner joins only)
    lets large polygons such as lakes use coarser cells.  With the ``used_levels`` of the
    footprints, points are listed on those levels alone.
    """
    if levels > 1 and how != "inner":
        raise ValueError("multi-level footprint joins are inner joins")
    polygons = F.filter(parts, lambda p: p["kind"] == POLYGON_KIND)
    fp = edges_by_cell(footprints, F.transform(polygons, lambda p: p["rings"]), cell, levels).drop(parts)
    pts = point_cells(points, x, y, cell, levels=levels, used=used)
    fpa = fp.alias("_f")
    pa_ = pts.alias("_p")
    px, py = F.col(f"_p.{x}"), F.col(f"_p.{y}")
    cond = ((F.col("_p.lvl") == F.col("_f.lvl"))
            & (F.col("_p.cx") == F.col("_f.cx")) & (F.col("_p.cy") == F.col("_f.cy"))
            & (px >= F.col("_f.min_x")) & (px <= F.col("_f.max_x"))
            & (py >= F.col("_f.min_y")) & (py <= F.col("_f.max_y"))
            & covers(px, py, F.col("_f.whole"), F.col("_f.edges")))
    joined = pa_.join(fpa, cond, how)
    point_cols = [F.col(f"_p.{c}").alias(c) for c in points.columns]
    foot_cols = [F.col(f"_f.{c}").alias(c) for c in footprints.columns
                 if c not in (*points.columns, parts)]
    return joined.select(*point_cols, *foot_cols)
