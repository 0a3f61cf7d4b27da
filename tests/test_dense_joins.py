"""Joins of many pieces on little ground, on made-up lines."""

import random

import pytest
from pyspark.sql import functions as F

from floodline.operators import spatial_join
from floodline.operators.spatial_join import distance_join, near_cells, with_nearest_cells
from floodline.session import ship_package
from test_spatial_joins import seg_distance


@pytest.fixture(scope="module")
def lines():
    draw = random.Random(5)
    found = []
    for k in range(120):
        x, y = draw.uniform(0, 3000), draw.uniform(0, 3000)
        found.append(([None, "a", "b"][k % 3], x, y, x + draw.uniform(-400, 400), y + draw.uniform(-400, 400)))
    return found


@pytest.fixture(scope="module")
def points():
    draw = random.Random(6)
    return [(str(k), draw.uniform(-1500, 4500), draw.uniform(-1500, 4500)) for k in range(80)] + [("none", None, None)]


def joined(spark, lines, points, radius):
    ship_package(spark)
    segments = spark.createDataFrame(lines, "name string, ax double, ay double, bx double, by double")
    return distance_join(spark.createDataFrame(points, "pid string, px double, py double"), segments, None, radius, "pid", ["name"])


def test_nearest_piece_of_each_name_is_found(spark, lines, points):
    got = {(r["pid"], r["name"]): r["distance"] for r in joined(spark, lines, points, 700.0).collect()}
    want = {}
    for pid, x, y in points[:-1]:
        for name in (None, "a", "b"):
            nearest = min(seg_distance(x, y, *line[1:]) for line in lines if line[0] == name)
            if nearest <= 700.0:
                want[pid, name] = pytest.approx(nearest, abs=1e-6)
    assert got == want


def test_no_side_is_broadcast_before_it_is_measured(spark, lines, points):
    plan = joined(spark, lines, points, 700.0)._jdf.queryExecution().sparkPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan


def test_far_cells_of_a_feature_are_left_out(spark):
    homes = spark.createDataFrame([(0, 0)], "hx long, hy long")
    occupied = spark.range(1, 16).select(F.lit("a").alias("f"), F.col("id").alias("cx"), F.lit(0).cast("long").alias("cy"))
    assert {r["cx"] for r in near_cells(homes, occupied, "f", 1600.0, 100.0).collect()} == {1, 2, 3}


def test_no_cell_beyond_the_nearest_landmark_is_searched(spark):
    cells = spark.range(1, 4).select(F.lit(0).alias("hx"), F.lit(0).alias("hy"), F.col("id").alias("cx"), F.lit(0).alias("cy"),
                                     (F.col("id") * 100 + 50.0).alias("x"), F.lit(50.0).alias("y"))
    point = spark.createDataFrame([("p", 0, 0, 90.0, 50.0)], "pid string, hx int, hy int, px double, py double")
    assert {r["cx"] for r in with_nearest_cells(point, cells, [], F.col("px"), F.col("py"), 100.0).collect()} == {1}
    edge = with_nearest_cells(point, cells, [], F.col("px"), F.col("py"), 100.0, F.lit(60.0))
    assert {r["cx"] for r in edge.collect()} == {1, 2}


def test_short_radii_leave_rivers_in_long_pieces(spark, monkeypatch):
    pieces, cut = [], spatial_join.piece_cells
    monkeypatch.setattr(spatial_join, "piece_cells", lambda *a: pieces.append(cut(*a)) or pieces[-1])
    points = spark.createDataFrame([("near", 50_000.0, 60.0), ("far", 50_000.0, 260.0)], "pid string, px double, py double")
    river = spark.createDataFrame([("Tevere", 0.0, 10.0, 100_000.0, 10.0)], "river string, ax double, ay double, bx double, by double")
    found = spatial_join.distance_join(points, river, None, 100.0, "pid", ["river"]).collect()
    assert [(r.pid, r.distance) for r in found] == [("near", 50.0)]
    assert pieces[0].count() < 1_000
