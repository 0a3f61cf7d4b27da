"""Flood zones: the ground within a distance of each named water, as polygons.

Ground is measured in thin rows.  Within a row, each stretch of bank reaches one
interval, whose ends follow from its circles and parallels; the zone is the
union of all intervals.  No shape is ever held as a whole, and a long river
spreads over as many groups as it has rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodline.functions.geometry import segment_pairs
from floodline.operators.overlay import collection
from floodline.plans.exposure import feature_pieces
from floodline.plans.waters import named_water
from floodline.sources.wkb import POLYGON_KIND

#: Height of a row, as a share of the radius; half of it is the furthest that a zone's edge can be off.
ROW_SHARE = 0.008
ZONE = ["name", "radius_m", "row"]
#: Width of the ground whose segments are measured together, and how many of them at most.
BLOCK_M = 5_000.0
SEGMENTS = 1_000


def rows_between(low: Column, high: Column) -> Column:
    """Numbers of the rows whose middle line lies from ``low`` up to, but not at, ``high``."""
    first, end = (F.ceil(y / F.col("height") - 0.5).cast("long") for y in (low, high))
    return F.when(first < end, F.sequence(first, end - 1))


def merged_intervals(row: np.ndarray, x0: np.ndarray, x1: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intervals of each row without overlaps."""
    order = np.lexsort((x0, row))
    row, x0, x1 = row[order], x0[order], x1[order]
    # Shifted row by row, no interval reaches into the next row, and one running maximum serves them all.
    shift = np.cumsum(np.diff(row, prepend=row[:1]) != 0) * (x1.max(initial=0) - x0.min(initial=0) + 1)
    reach = np.maximum.accumulate(x1 + shift)
    first = np.flatnonzero(np.append(True, x0[1:] + shift[1:] > reach[:-1])[:len(row)])
    return row[first], x0[first], np.maximum.reduceat(x1, first) if len(first) else x1


def intervals_near(sides: np.ndarray, radius: float, height: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What lies within ``radius`` of segments (ax, ay, bx, by, length), as intervals of rows: row, x0, x1."""
    low, high = np.minimum(sides[:, 1], sides[:, 3]) - radius, np.maximum(sides[:, 1], sides[:, 3]) + radius
    first = np.ceil(low / height - 0.5).astype(np.int64)
    count = np.ceil(high / height - 0.5).astype(np.int64) - first
    row = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    ax, ay, bx, by, length = np.repeat(sides, count, axis=0).T
    y = (row + 0.5) * height
    dx, dy = bx - ax, by - ay
    x0, x1 = np.full(len(row), np.inf), np.full(len(row), -np.inf)
    with np.errstate(divide="ignore", invalid="ignore"):
        for cx, cy in ((ax, ay), (bx, by)):
            half = np.sqrt(radius * radius - (y - cy) * (y - cy))  # not a number beyond the circle
            x0, x1 = np.fmin(x0, cx - half), np.fmax(x1, cx + half)
        for side in (-1, 1):
            along = (y - (ay + side * radius * dx / length)) / dy
            edge = np.where((along >= 0) & (along <= 1), ax - side * radius * dy / length + along * dx, np.nan)
            x0, x1 = np.fmin(x0, edge), np.fmax(x1, edge)
    met = x0 <= x1
    return row[met], x0[met], x1[met]


def reached_by_banks(segments: DataFrame, radii: tuple[int, ...]) -> DataFrame:
    """The intervals of each row within each radius of the segments: ``name, radius_m, row, height, x0, x1``.

    Segments of one water that lie near each other are taken together, since most of what they reach is the same.
    """
    block = [F.floor(F.col(c) / BLOCK_M).alias(f"block_{c}") for c in ("ay", "ax")]
    length = F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")).alias("length")
    placed = segments.select("name", "ax", "ay", "bx", "by", length, *block)
    keys = ["name", "block_ay", "block_ax"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("name").dictionary_encode()
            sides = np.column_stack([batch.column(c).to_numpy() for c in ("ax", "ay", "bx", "by", "length")])
            ends = np.flatnonzero(np.diff(names.indices.to_numpy(), append=-1)) + 1
            for first, end in zip([0, *ends[:-1]], ends):
                for at in range(first, end, SEGMENTS):
                    for radius in radii:
                        height = radius * ROW_SHARE
                        row, x0, x1 = merged_intervals(*intervals_near(sides[at:min(at + SEGMENTS, end)], radius, height))
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(batch.column("name")[first], len(row)), pa.array(np.full(len(row), radius, np.int32)),
                             pa.array(row), pa.array(np.full(len(row), height)), pa.array(x0), pa.array(x1)],
                            [*ZONE, "height", "x0", "x1"])

    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        run, "name string, radius_m int, row long, height double, x0 double, x1 double")


def inside_polygons(polygons: DataFrame) -> DataFrame:
    """The intervals of each row inside each polygon, between its odd and even crossings."""
    numbered = polygons.select("name", "radius_m", "height", "rings", F.monotonically_increasing_id().alias("polygon"))
    rings = numbered.select("name", "radius_m", "height", "polygon", F.explode("rings").alias("ring")).where(F.size("ring") > 2)
    sides = rings.select("name", "radius_m", "height", "polygon",
                         F.explode(segment_pairs(F.lit(POLYGON_KIND), F.col("ring"))).alias("s"))
    a, b = F.col("s")["0"], F.col("s")["1"]
    rows = sides.where(a["y"] != b["y"]).select("*", F.explode(
        rows_between(F.least(a["y"], b["y"]), F.greatest(a["y"], b["y"]))).alias("row"))
    y = (F.col("row") + 0.5) * F.col("height")
    crossings = rows.select(*ZONE, "height", "polygon",
                            (a["x"] + (y - a["y"]) / (b["y"] - a["y"]) * (b["x"] - a["x"])).alias("x"))
    order = F.row_number().over(Window.partitionBy(*ZONE, "height", "polygon").orderBy("x"))
    pairs = crossings.withColumn("pair", F.floor((order - 1) / 2)).groupBy(*ZONE, "height", "polygon", "pair")
    return pairs.agg(F.min("x").alias("x0"), F.max("x").alias("x1")).select(*ZONE, "height", "x0", "x1")


def united(intervals: DataFrame) -> DataFrame:
    """Intervals of each row without overlaps.

    Intervals that begin in the same quarter of a radius and are longer than that overlap, so
    they are joined before any row is shuffled.
    """
    quarter = F.col("radius_m") / 4
    long = F.col("x1") - F.col("x0") >= quarter
    fewer = intervals.groupBy(*ZONE, "height", F.floor(F.col("x0") / quarter).alias("at"), F.when(~long, F.col("x0")).alias("short")) \
        .agg(F.min("x0").alias("x0"), F.max("x1").alias("x1"))
    row = Window.partitionBy(*ZONE, "height").orderBy("x0", "x1")
    before = F.max("x1").over(row.rowsBetween(Window.unboundedPreceding, -1))
    begins = fewer.withColumn("begins", F.when(F.col("x0") <= before, 0).otherwise(1))
    islands = begins.withColumn("island", F.sum("begins").over(row.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*ZONE, "height", "island").agg(F.min("x0").alias("x0"), F.max("x1").alias("x1"))


def _rectangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The WKB of one rectangle for each interval."""
    kind = np.dtype([("order", "u1"), ("type", "<u4"), ("rings", "<u4"), ("corners", "<u4"), ("at", "<f8", (5, 2))])
    for batch in batches:
        row, height, x0, x1 = (batch.column(c).to_numpy() for c in ("row", "height", "x0", "x1"))
        shapes = np.zeros(batch.num_rows, kind)
        shapes["order"], shapes["type"], shapes["rings"], shapes["corners"] = 1, 3, 1, 5
        shapes["at"][:, :, 0] = np.column_stack([x0, x1, x1, x0, x0])
        shapes["at"][:, :, 1] = np.column_stack([row, row, row + 1, row + 1, row]) * height[:, None]
        size = kind.itemsize
        offsets = pa.array(np.arange(batch.num_rows + 1) * size, pa.int32())
        wkb = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, offsets.buffers()[1], pa.py_buffer(shapes.tobytes())])
        yield pa.RecordBatch.from_arrays([batch.column("name"), batch.column("radius_m"), wkb, pa.array((x1 - x0) * height)],
                                         ["name", "radius_m", "shape", "area"])


def flood_zones(water: DataFrame, radii: tuple[int, ...] = (2_000, 10_000)) -> DataFrame:
    """The ground within each radius of every named water: ``name, radius_m, zone, area_km2``.

    Rows that share a name, exactly as stored, are one water.  ``zone`` is a WKB multipolygon in
    EPSG:7794 metres whose members share no area; its edge is right to 0.4 % of the radius.  Names
    without usable geometry have no zone.
    """
    sizes = F.explode(F.array(*[F.struct(F.lit(int(r)).alias("radius_m"), F.lit(r * ROW_SHARE).alias("height")) for r in radii]))
    segments, polygons = feature_pieces(named_water(water), ["name"])
    banks = reached_by_banks(segments.distinct(), radii)
    areas = inside_polygons(polygons.select("name", "rings").distinct().select("*", sizes.alias("size")).select("*", "size.*"))
    shapes = united(banks.unionByName(areas)).select("name", "radius_m", "row", "height", "x0", "x1").mapInArrow(
        _rectangles, "name string, radius_m int, shape binary, area double")
    zones = shapes.groupBy("name", "radius_m").agg(
        F.expr("listagg(shape) WITHIN GROUP (ORDER BY shape)").alias("shapes"),
        F.count(F.lit(1)).alias("members"), F.sum("area").alias("area"))
    return zones.select("name", "radius_m", collection(F.col("shapes"), F.col("members"), 6).alias("zone"),
                        (F.col("area") / 1e6).alias("area_km2"))
