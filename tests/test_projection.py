import math

from floodline.functions.projection import with_projection

# GRS80 meridian arc from the equator to 45 degrees north, in metres.
MERIDIAN_ARC_45 = 4984944.378


def _project(spark, points):
    df = spark.createDataFrame(points, "lon double, lat double")
    return [(r["x"], r["y"]) for r in with_projection(df, "lon", "lat", "x", "y", 7794).collect()]


def test_central_meridian(spark):
    (x0, y0), (x45, y45) = _project(spark, [(12.0, 0.0), (12.0, 45.0)])
    assert abs(x0 - 7_000_000.0) < 1e-6 and abs(y0) < 1e-6
    assert abs(x45 - 7_000_000.0) < 1e-6
    assert abs(y45 - 0.9985 * MERIDIAN_ARC_45) < 0.01


def test_symmetry_about_the_meridian(spark):
    (xe, ye), (xw, yw) = _project(spark, [(13.5, 42.0), (10.5, 42.0)])
    assert abs((xe - 7_000_000.0) + (xw - 7_000_000.0)) < 1e-6
    assert abs(ye - yw) < 1e-6


def test_short_distances_scale(spark):
    # one arc-second of latitude near 42N is about 30.86 m on GRS80
    (_, y1), (_, y2) = _project(spark, [(12.0, 42.0), (12.0, 42.0 + 1 / 3600)])
    assert abs((y2 - y1) / 0.9985 - 30.86) < 0.01


def test_null_in_null_out(spark):
    df = spark.createDataFrame([(None, 41.0)], "lon double, lat double")
    row = with_projection(df, "lon", "lat", "x", "y").collect()[0]
    assert row["x"] is None and row["y"] is None
    assert not math.isnan(_project(spark, [(12.0, 41.0)])[0][1])
