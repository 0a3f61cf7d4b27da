"""Area summaries and polygon tests on rows whose result is worked out by hand or by brute force."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from floodline.functions.geometry import POLYGON_KIND, parts_contain
from floodline.plans.portfolio import select_portfolio
from floodline.plans.summaries import coverage_area
from floodline.sources.tables import read_table


def test_coverage_area_counts_properties_without_locality(spark, data_root):
    places = read_table(spark, os.path.join(data_root, "odd"), "places")
    radius, cell = 500.0, 100.0
    cells, properties = defaultdict(set), defaultdict(int)
    for r in select_portfolio(places).where("x_7794 is not null").collect():
        properties[r["locality"]] += 1
        x, y = r["x_7794"], r["y_7794"]
        for i in range(math.floor((x - radius) / cell), math.floor((x + radius) / cell) + 1):
            for j in range(math.floor((y - radius) / cell), math.floor((y + radius) / cell) + 1):
                if math.hypot((i + 0.5) * cell - x, (j + 0.5) * cell - y) <= radius:
                    cells[r["locality"]].add((i, j))
    got = {r["locality"]: (r["properties"], r["cells"]) for r in coverage_area(places, radius, cell).collect()}
    assert None in got
    assert got == {k: (n, len(cells[k])) for k, n in properties.items()}


def test_polygon_with_an_empty_ring_still_contains_its_points(spark):
    square = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
    row = spark.createDataFrame(
        [(1.0, 1.0, [(POLYGON_KIND, [square, []])]), (5.0, 1.0, [(POLYGON_KIND, [square, []])]), (1.0, 1.0, [(POLYGON_KIND, [[]])])],
        "x double, y double, parts array<struct<kind:int,rings:array<array<struct<x:double,y:double>>>>>")
    got = row.select(parts_contain(F.col("x"), F.col("y"), F.col("parts")).alias("inside")).collect()
    assert [r["inside"] for r in got] == [True, False, False]
