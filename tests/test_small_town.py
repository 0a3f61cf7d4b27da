"""Map queries on a made-up town whose answers follow from its plan.

The river runs north along the meridian 12 E, which the projection maps to a
straight line, so a place some degrees further east is that arc times 0.9985 away from it.
"""

import datetime as dt
import json
import math

import pytest
from floodline.plans import exposure as exp
from floodline.plans import feed, maps
from floodline.plans import portfolio as pf
from floodline.sources.tables import BUILDINGS_SCHEMA, PLACES_SCHEMA, REVISIONS_SCHEMA, WATER_SCHEMA, write_by_region
from tests.conftest import wkb_line, wkb_multipolygon, wkb_point, wkb_polygon

LAT = 42.0


def east(degrees, lat=LAT):
    """Metres on the map between two points on a parallel near the meridian 12 E."""
    radius = 6378137.0 / math.sqrt(1 - 0.00669438002290 * math.sin(math.radians(lat)) ** 2)
    return 0.9985 * radius * math.cos(math.radians(lat)) * math.radians(degrees)


def north(degrees, lat=LAT):
    """Metres on the map between two points on the meridian 12 E around a latitude."""
    e2 = 0.00669438002290
    return 0.9985 * 6378137.0 * (1 - e2) / (1 - e2 * math.sin(math.radians(lat)) ** 2) ** 1.5 * math.radians(degrees)


def close(value, rel=2e-5):
    return pytest.approx(value, rel=rel, abs=1e-9)


def table(spark, schema, rows):
    blank = dict.fromkeys(schema.names)
    return spark.createDataFrame([tuple((blank | row).values()) for row in rows], schema)


def square(lon, lat, half):
    return [(lon - half, lat - half), (lon + half, lat - half), (lon + half, lat + half), (lon - half, lat + half), (lon - half, lat - half)]


def place(id_, name, lon, category="fast_food_restaurant", country="IT", locality="Riva", status="open", lat=LAT, **more):
    return {"id": id_, "names": (name,), "categories": (category, None), "operating_status": status, "version": 1,
            "addresses": [("Via 1", locality, "00100", "RM", country), ("Elsewhere", "X", "1", "Y", "FR")],
            "geometry": None if lon is None else wkb_point(lon, lat)} | more


@pytest.fixture(scope="module")
def places(spark):
    return table(spark, PLACES_SCHEMA, [
        place("a", "Burgerama", 12.01), place("b", "BURGERAMA Due", 12.02, locality=None, status=None),
        place("c", "Hamburgeramania", 12.1, locality="Monte"), place("d", "Burgerama", 12.13, locality="Monte"), place("e", "burgerama", None),
        place("f", "Burgerama", 12.0, category="bar"), place("g", "Burgerama", 12.01, country="it"), place("h", None, 12.01),
        place("i", " Burgeràma ", 12.0101, category="bar", status="closed"), place("j", "Burgerama", 12.01, addresses=[])])


@pytest.fixture(scope="module")
def water(spark):
    return table(spark, WATER_SCHEMA, [
        {"id": "r1", "names": ("Tevere",), "class": "river", "subtype": "river", "geometry": wkb_line([(12.0, 41.9), (12.0, 42.0)])},
        {"id": "r2", "names": ("Tevere",), "class": "river", "subtype": "river", "geometry": wkb_line([(12.0, 42.0), (12.0, 42.1)], big_endian=True)},
        {"id": "r3", "names": ("Tevere",), "class": "river", "subtype": "river", "geometry": wkb_line([(12.0, 43.0)])},
        {"id": "r4", "names": ("Tevere",), "class": "river", "geometry": b"\x01\x02"},
        {"id": "s1", "names": ("tevere",), "class": "stream", "geometry": wkb_line([(12.03, 41.9), (12.03, 42.1)])},
        {"id": "l1", "names": (None,), "class": "lake", "geometry": wkb_polygon([square(12.1, LAT, 0.004), square(12.1, LAT, 0.001)])},
        {"id": "l2", "names": ("Lago",), "class": "lake", "geometry": wkb_polygon([square(12.0101, LAT, 0.0001)])}])


@pytest.fixture(scope="module")
def buildings(spark):
    return table(spark, BUILDINGS_SCHEMA, [
        {"id": "k1", "class": "shop", "height": 9.99, "num_floors": 3, "geometry": wkb_polygon([square(12.01, LAT, 0.001)])},
        {"id": "k2", "class": "shop", "height": 10.0, "geometry": wkb_polygon([square(12.0095, LAT, 0.0005)[:-1]], big_endian=True)},
        {"id": "k3", "class": "shop", "height": 999.0, "geometry": wkb_polygon([square(12.02, LAT, 0.001), square(12.02, LAT, 0.0005)])},
        {"id": "k4", "geometry": wkb_multipolygon([[square(12.004, LAT, 0.001)], [square(12.3, LAT, 0.001)]])},
        {"id": "k5", "class": "barn", "height": 5.0, "geometry": wkb_polygon([square(12.02, LAT, 0.0001)])},
        {"id": "k6", "class": "barn", "height": 7.0, "geometry": None}])


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_portfolio_and_its_points(spark, places, tmp_path):
    built = pf.build_portfolio(places, "small_town.portfolio", str(tmp_path / "portfolio"))
    for _ in range(2):
        assert rows(built, "id", "locality", "region", "postcode", "country", "operating_status", "version") == [
            (i, where, "RM", "00100", "IT", status, 1) for i, where, status in (
                ("a", "Riva", "open"), ("b", None, None), ("c", "Monte", "open"), ("d", "Monte", "open"), ("e", "Riva", "open"))]
        built = pf.build_portfolio(places, "small_town.portfolio", str(tmp_path / "portfolio"))
    listed = {r["id"]: r for r in pf.list_properties_projected(places).collect()}
    assert (listed["a"]["lon"], listed["a"]["lat"]) == (12.01, LAT)
    assert [listed[i]["x_7794"] - 7_000_000 for i in "abd"] == [close(east(d)) for d in (0.01, 0.02, 0.13)]
    assert tuple(listed["e"])[3:] == (None,) * 4
    spark.sql("DROP TABLE small_town.portfolio")


def test_map_tables(places, tmp_path):
    exported = {r["id"]: r for r in maps.export_properties_wkb(places).collect()}
    assert {i: r["wkb_hex"] for i, r in exported.items()} == {
        i: lon and wkb_point(lon, LAT).hex().upper() for i, lon in zip("abcde", (12.01, 12.02, 12.1, 12.13, None), strict=True)}
    assert tuple(exported["b"])[1:4] == ("BURGERAMA Due", "fast_food_restaurant", None)
    features = {r["id"]: json.loads(r["feature"]) for r in maps.map_features(places, str(tmp_path / "features")).collect()}
    assert features.keys() == set("abcd")
    assert features["c"] == {"type": "Feature", "id": "c", "geometry": {"type": "Point", "coordinates": [12.1, LAT]}, "properties": {
        "name": "Hamburgeramania", "category": "fast_food_restaurant", "color": "red", "radius": 6}}
    assert rows(maps.map_extent(places)) == sorted([
        ("all", None, 4, 12.01, 12.13, LAT, LAT, close(12.07), LAT), ("locality", None, 1, 12.02, 12.02, LAT, LAT, 12.02, LAT),
        ("locality", "Monte", 2, 12.1, 12.13, LAT, LAT, close(12.115), LAT), ("locality", "Riva", 1, 12.01, 12.01, LAT, LAT, 12.01, LAT)], key=repr)
    bins = {(r["cell_x"], r["cell_y"]): tuple(r)[2:] for r in maps.map_bins(places, cell=0.0625).collect()}
    assert bins == {(192, 672): (7, close((12.01 * 4 + 12.02 + 12.0 + 12.0101) / 7), LAT), (193, 672): (1, 12.1, LAT), (194, 672): (1, 12.13, LAT)}


def test_river_exposure_in_all_groupings(places, water):
    near = [("a", 0.01), ("b", 0.02), ("c", 0.1)]
    assert [tuple(r)[::5] for r in exp.river_exposure(places, water).collect()] == [(i, close(round(east(d) / 1000, 2))) for i, d in near]
    assert rows(exp.exposure_by_distance_band(places, water)) == [
        (int(east(d) / 1000), 1, close(east(d)), close(east(d))) for _, d in near]
    assert rows(exp.exposure_by_locality(places, water)) == sorted(
        [(w, 1, round(east(d) / 1000, 2)) for w, (_, d) in zip(("Riva", None, "Monte"), near, strict=True)], key=repr)
    assert rows(exp.exposure_per_river(places, water)) == [("Tevere", 3, round(east(0.01) / 1000, 2)), ("tevere", 4, round(east(0.01) / 1000, 2))]
    assert rows(exp.river_exposure_by_category(places, water)) == [
        ("bar", 2, 1, 0.0), ("fast_food_restaurant", 4, 4, close(east(0.01)))]
    assert rows(exp.properties_near_water(places, water)) == sorted([
        ("a", "l2", "Lago", "lake", 0.0), ("a", "r1", "Tevere", "river", close(east(0.01))), ("a", "r2", "Tevere", "river", close(east(0.01))),
        ("b", "s1", "tevere", "stream", close(east(0.01))), ("b", "l2", "Lago", "lake", close(east(0.0098), 1e-4)),
        ("c", "l1", None, "lake", close(east(0.001), 1e-3))], key=lambda r: r[:2])
    assert [r[:2] for r in rows(exp.nearest_water_per_place(places, water))] == [
        ("a", "l2"), ("b", "l2"), ("c", "l1"), ("d", "l1"), ("f", "r1"), ("g", "l2"), ("h", "l2"), ("i", "l2"), ("j", "l2")]


def test_distances_are_rounded_half_up(spark):
    metres = spark.createDataFrame([(m,) for m in (0.0, 4.999, 5.0, 125.0, 9994.999, 9995.0)], "m double")
    assert [r[0] for r in metres.select(exp.distance_km(metres["m"])).collect()] == [0.0, 0.0, 0.01, 0.13, 9.99, 10.0]


def test_building_exposure_with_and_without_unmatched(places, water, buildings):
    km = round(east(0.01) / 1000, 2)
    inside = [("a", "Burgerama", "Via 1", "Riva", km, "k1", None, 3, 9.99, "less than 10m"),
              ("a", "Burgerama", "Via 1", "Riva", km, "k2", None, None, 10.0, "more than 10m"),
              ("b", "BURGERAMA Due", "Via 1", None, round(east(0.02) / 1000, 2), "k5", None, None, 5.0, "less than 10m")]
    assert rows(exp.building_exposure(places, water, buildings)) == inside
    some = buildings.where("id != 'k5'")
    assert rows(exp.building_exposure(places, water, some, keep_unmatched=True)) == [
        *inside[:2], (*inside[2][:5], None, None, None, None, "unknown")]
    assert rows(exp.building_exposure_by_band(places, water, buildings)) == [("less than 10m", 2, 2, 2), ("more than 10m", 1, 1, 1)]
    assert rows(exp.property_building_summary(places, water, some)) == [("a", 2, 10.0, 0), ("b", 0, None, 0)]


def test_places_by_region(places, tmp_path):
    assert rows(write_by_region(places, str(tmp_path / "regions"))) == sorted([("IT", "RM", 9), (None, None, 1)], key=repr)


def test_changes_between_versions(spark):
    def revision(n, version, lon, name="Bar", change="data_changed", **more):
        moment = dt.datetime(2024, 1, 1 + version, tzinfo=dt.timezone.utc)
        return {"revision_id": n, "place_id": "p", "version": version, "change_type": change, "valid_from": moment, "ingested_at": moment,
                "primary_name": name, "geometry": None if lon is None else wkb_point(lon, LAT)} | more
    revisions = table(spark, REVISIONS_SCHEMA, [
        revision(3, 2, 12.001, name="bar"), revision(1, 0, 12.0), revision(2, 1, 12.0001, operating_status="open"),
        revision(2, 1, 12.0001, operating_status="open"), revision(4, 3, None, name=None, change="removed")])
    assert rows(feed.version_changes(revisions)) == sorted([
        ("p", 1, "operating_status", None, "open"), ("p", 1, "position", "12.0 42.0", "12.0001 42.0"),
        ("p", 2, "operating_status", "open", None), ("p", 2, "position", "12.0001 42.0", "12.001 42.0"), ("p", 2, "primary_name", "Bar", "bar"),
        ("p", 3, "position", "12.001 42.0", None), ("p", 3, "primary_name", "bar", None)], key=repr)
    assert rows(feed.moved_places(revisions)) == [("p", 1, 2, 3, close(east(0.0009), 1e-4))]
