import math

from pyspark.sql import types as T

from floodline.sources.wkb import decode_geometry, with_point
from tests.conftest import wkb_line, wkb_multipolygon, wkb_point, wkb_polygon

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("geometry", T.BinaryType())])


def test_point_decoding_statuses(spark):
    rows = [
        ("le", wkb_point(12.5, 41.9)),
        ("be", wkb_point(12.5, 41.9, big_endian=True)),
        ("trunc", wkb_point(12.5, 41.9)[:15]),
        ("empty", wkb_point(float("nan"), float("nan"))),
        ("line", wkb_line([(0.0, 0.0), (1.0, 1.0)])),
        ("null", None),
    ]
    out = {r["id"]: r for r in with_point(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (out["le"]["status"], out["le"]["lon"], out["le"]["lat"]) == ("ok", 12.5, 41.9)
    assert (out["be"]["status"], out["be"]["lon"], out["be"]["lat"]) == ("ok", 12.5, 41.9)
    assert out["le"]["byte_order"] != out["be"]["byte_order"]
    assert out["trunc"]["status"] == "truncated" and out["trunc"]["lon"] is None
    assert out["empty"]["status"] == "empty" and out["empty"]["lon"] is None
    assert out["line"]["status"] == "not_point"
    assert out["null"]["status"] == "null"


def test_polygon_and_multipolygon_decoding(spark):
    shell = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]
    hole = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 1.0)]
    open_ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0)]
    rows = [
        ("holed", wkb_polygon([shell, hole])),
        ("multi", wkb_multipolygon([[shell], [hole]])),
        ("open", wkb_polygon([open_ring])),
        ("be", wkb_polygon([shell], big_endian=True)),
        ("cut", wkb_polygon([shell])[:30]),
    ]
    out = {r["id"]: r["geom"] for r in decode_geometry(spark.createDataFrame(rows, SCHEMA)).collect()}
    holed = out["holed"]
    assert holed["status"] == "ok" and holed["geom_type"] == "Polygon"
    assert (holed["polygons"], holed["rings"], holed["vertices"]) == (1, 2, 9)
    assert (holed["min_x"], holed["max_x"], holed["min_y"], holed["max_y"]) == (0.0, 4.0, 0.0, 4.0)
    assert out["multi"]["geom_type"] == "MultiPolygon" and out["multi"]["polygons"] == 2
    assert out["open"]["unclosed_rings"] == 1
    assert out["be"]["status"] == "ok" and out["be"]["max_x"] == 4.0
    assert out["cut"]["status"] == "truncated"
    ring = holed["parts"][0]["rings"][0]
    assert [(v["x"], v["y"]) for v in ring] == shell
    assert not math.isnan(holed["min_x"])
