"""Cells of polygons, on made-up squares."""

from pyspark.sql import functions as F

from floodline.operators.spatial_join import edges_by_cell, footprint_join, point_cells, points_in_polygons, used_levels


def test_only_cells_on_the_edge_of_a_polygon_carry_edges(spark):
    def ring(low, high):
        return [(low, low), (high, low), (high, high), (low, high), (low, low)]

    polygon = spark.createDataFrame([("a", [ring(0.0, 8.0), ring(3.0, 5.0)], 0.0, 8.0, 0.0, 8.0)],
                                    "f string, rings array<array<struct<x: double, y: double>>>, "
                                    "min_x double, max_x double, min_y double, max_y double")
    cells = edges_by_cell(polygon, F.array("rings"), 1.0, 1)
    whole = {(r["cx"], r["cy"]) for r in cells.where("whole").collect()}
    assert whole == {(x, y) for x in range(1, 8) for y in range(1, 8) if not (3 <= x <= 5 and 3 <= y <= 5)}

    grid = [(x / 2, y / 2) for x in range(-1, 18) for y in range(-1, 18)]
    points = spark.createDataFrame(grid, "px double, py double")
    inside = {(r["px"], r["py"]) for r in points_in_polygons(points, polygon, "px", "py", 1.0, 1).collect()}
    assert inside == {(x, y) for x, y in grid if 0 <= x <= 8 and 0 <= y <= 8 and not (3 < x < 5 and 3 < y < 5)}


def test_points_are_listed_only_on_levels_that_shapes_use_around_them(spark):
    def square(name, low, high):
        ring = [(low, low), (high, low), (high, high), (low, high)]
        return name, [(2, [ring])], low, high, low, high

    shapes = spark.createDataFrame([square("pond", 1.0, 3.0), square("pond", 1.0, 3.0), square("lake", 600.0, 900.0)],
                                   "f string, parts array<struct<kind: int, rings: array<array<struct<x: double, y: double>>>>>, "
                                   "min_x double, max_x double, min_y double, max_y double")
    used = used_levels(shapes, 1.0, 4)
    # Cells of the top level are 512 wide.
    assert sorted(used.collect()) == [(0, 0, 0), (1, 1, 2)]

    points = spark.createDataFrame([("pond", 2.0, 2.0), ("shore", 3.0, 1.0), ("lake", 700.0, 899.0), ("dry", 5.0, 5.0), ("far", -9.0, 2.0),
                                    ("none", None, None)], "p string, px double, py double")
    listed = point_cells(points, "px", "py", 1.0, 4, used=used)
    assert sorted((r["p"], r["lvl"]) for r in listed.collect()) == [("dry", 0), ("lake", 2), ("pond", 0), ("shore", 0)]
    found = footprint_join(points, shapes, "p", "px", "py", cell=1.0, levels=4, used=used)
    assert sorted((r["p"], r["f"]) for r in found.collect()) == [("lake", "lake")] + 2 * [("pond", "pond")] + 2 * [("shore", "pond")]
