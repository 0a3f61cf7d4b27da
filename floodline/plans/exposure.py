"""River exposure: which properties lie near a river, and how near.

A river is every water row sharing one exact name, of any shape.  Its
pieces are split into segments (lines, polygon rings, points) and polygon
interiors, projected to EPSG:7794 metres, and joined to the properties on a
grid (``operators.spatial_join``).  The distance to the river is the
minimum over its pieces, which is the distance to their union without ever
building the union as one huge value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodline.functions.geometry import height_band
from floodline.operators.nearest import nearest_features
from floodline.operators.spatial_join import (
    distance_join, feature_polygons, feature_segments, footprint_join,
)
from floodline.plans.portfolio import select_portfolio
from floodline.session import checkpoint_dir
from floodline.sources.wkb import decode_geometry, usable

RIVER_NAME = "Tevere"
RIVER_RADIUS_M = 10_000.0
BUILDING_RADIUS_M = 2_000.0


def distance_km(metres) -> F.Column:
    """Metres to kilometres, rounded half up to two decimals."""
    return F.round(metres / F.lit(1000.0), 2)


def decoded_water(water: DataFrame, keep: list[str]) -> DataFrame:
    """Water rows with usable decoded geometry, carrying ``keep`` columns.

    A water table is a small file with much work in it, so its rows are shared out among all cores first.
    """
    rows = water.select(*keep, "geometry").repartition(water.sparkSession.sparkContext.defaultParallelism)
    return decode_geometry(rows).where(usable(F.col("geom")))


def river_selection(water: DataFrame, name: str = RIVER_NAME) -> DataFrame:
    """The pieces of one river: rows whose primary name equals ``name`` exactly."""
    return water.where(F.col("names.primary") == F.lit(name)) \
        .select(F.col("names.primary").alias("river"), "geometry")


def feature_pieces(decoded: DataFrame, keys: list[str]):
    """Projected segments and polygon members of decoded features."""
    return feature_segments(decoded, keys), feature_polygons(decoded, keys)


def river_distances(points: DataFrame, water: DataFrame, radius: float,
                    name: str = RIVER_NAME) -> DataFrame:
    """Points within ``radius`` metres of the named river, with ``distance`` in metres.

    ``points`` has ``pid, px, py`` plus any payload columns.
    """
    river = decoded_water(river_selection(water, name), ["river"])
    segments, polygons = feature_pieces(river, ["river"])
    return distance_join(points, segments, polygons, radius, "pid", ["river"])


def portfolio_points(places: DataFrame) -> DataFrame:
    return select_portfolio(places).withColumnRenamed("id", "pid") \
        .withColumn("px", F.col("x_7794")).withColumn("py", F.col("y_7794"))


def properties_near_river(portfolio: DataFrame, water: DataFrame, name: str = RIVER_NAME,
                          radius: float = RIVER_RADIUS_M) -> DataFrame:
    """Properties of a portfolio, selected or saved earlier, within ``radius`` metres of the river."""
    pts = portfolio.select(F.col("id").alias("pid"), F.col("x_7794").alias("px"), F.col("y_7794").alias("py"),
                           "primary_name", "building_street", "locality", "postcode")
    return river_distances(pts, water, radius, name).select(
        F.col("pid").alias("id"), "primary_name", "building_street", "locality", "postcode",
        distance_km(F.col("distance")).alias("distance_km"))


def river_exposure(places: DataFrame, water: DataFrame, name: str = RIVER_NAME,
                   radius: float = RIVER_RADIUS_M) -> DataFrame:
    """Portfolio properties within ``radius`` metres of the river, nearest first."""
    return properties_near_river(select_portfolio(places), water, name, radius).orderBy("distance_km", "id")


def buildings_for_join(buildings: DataFrame) -> DataFrame:
    """Buildings with usable footprints: decoded parts and their degree box."""
    dec = decode_geometry(buildings.select(
        F.col("id").alias("building_id"), "num_floors_underground", "num_floors", "height",
        "geometry"))
    return dec.where(usable(F.col("geom"))).select(
        "building_id", "num_floors_underground", "num_floors", "height",
        F.col("geom.parts").alias("parts"),
        F.col("geom.min_x").alias("min_x"), F.col("geom.max_x").alias("max_x"),
        F.col("geom.min_y").alias("min_y"), F.col("geom.max_y").alias("max_y"),
    )


def properties_in_buildings(portfolio: DataFrame, water: DataFrame, buildings: DataFrame,
                            name: str = RIVER_NAME, radius: float = BUILDING_RADIUS_M,
                            how: str = "inner") -> DataFrame:
    """Properties of a portfolio within ``radius`` of the river, with the footprints that contain them."""
    pts = portfolio.select(F.col("id").alias("pid"), F.col("x_7794").alias("px"), F.col("y_7794").alias("py"),
                           "lon", "lat", "primary_name", "building_street", "locality", "postcode")
    at_risk = river_distances(pts, water, radius, name).drop("river")
    return footprint_join(at_risk, buildings_for_join(buildings), "pid", how=how)


def building_matches(places: DataFrame, water: DataFrame, buildings: DataFrame,
                     name: str = RIVER_NAME, radius: float = BUILDING_RADIUS_M,
                     how: str = "inner") -> DataFrame:
    """Properties within ``radius`` of the river paired with the footprints containing them."""
    return properties_in_buildings(select_portfolio(places), water, buildings, name, radius, how)


def labelled_buildings(pairs: DataFrame, *more: str) -> DataFrame:
    """Pairs of property and building with the columns that readers of the exposure see."""
    return pairs.select(
        F.col("pid").alias("property_id"),
        F.col("primary_name").alias("property_name"),
        "building_street", "locality",
        distance_km(F.col("distance")).alias("distance_km"),
        "building_id", "num_floors_underground", "num_floors", "height",
        height_band(F.col("height")).alias("height_less_than_10m"), *more,
    )


def building_exposure(places: DataFrame, water: DataFrame, buildings: DataFrame,
                      name: str = RIVER_NAME, radius: float = BUILDING_RADIUS_M,
                      keep_unmatched: bool = False) -> DataFrame:
    """One row per (property near the river, containing building), labelled by height.

    With ``keep_unmatched`` a property that no footprint contains appears
    once with NULL building columns and the label 'unknown'.
    """
    return labelled_buildings(building_matches(places, water, buildings, name, radius,
                                               how="left" if keep_unmatched else "inner"))


def saved_portfolio_exposure(portfolio: DataFrame, water: DataFrame, buildings: DataFrame, name: str = RIVER_NAME,
                             river_radius: float = RIVER_RADIUS_M,
                             building_radius: float = BUILDING_RADIUS_M) -> DataFrame:
    """Both exposure questions answered from a saved portfolio table, for any river and radii.

    ``question`` is 'river' for a property within ``river_radius``, and 'building'
    for a property within ``building_radius`` and a footprint that contains it.
    """
    river = properties_near_river(portfolio, water, name, river_radius).withColumnRenamed("id", "property_id")
    pairs = properties_in_buildings(portfolio, water, buildings, name, building_radius)
    inside = labelled_buildings(pairs, "postcode").withColumnRenamed("property_name", "primary_name")
    columns = ["question", "property_id", "primary_name", "building_street", "locality", "postcode", "distance_km",
               "building_id", "num_floors_underground", "num_floors", "height", "height_less_than_10m"]
    return inside.withColumn("question", F.lit("building")).select(columns).unionByName(
        river.withColumn("question", F.lit("river")), allowMissingColumns=True).select(columns)


def named_rivers(water: DataFrame) -> DataFrame:
    """Pieces of every named river: water rows of subtype 'river' with a primary name."""
    return water.where((F.col("subtype") == "river") & F.col("names.primary").isNotNull()) \
        .select(F.col("names.primary").alias("river"), "geometry")


def building_exposure_by_river(places: DataFrame, water: DataFrame, buildings: DataFrame,
                               radius: float = BUILDING_RADIUS_M) -> DataFrame:
    """Building exposure for every named river in one pass.

    Pieces sharing a name form one river.  One row per (river, property
    within ``radius`` of it, footprint containing the property); a property
    near several rivers appears under each, with its distance to that river.
    The grid distance join keys pairs by (property, river), so the rivers
    share one scan of the portfolio and one footprint join.
    """
    pts = portfolio_points(places).select("pid", "px", "py", "lon", "lat", "primary_name",
                                          "building_street", "locality")
    segments, polygons = feature_pieces(decoded_water(named_rivers(water), ["river"]), ["river"])
    near = distance_join(pts, segments, polygons, radius, "pid", ["river"])
    pairs = footprint_join(near, buildings_for_join(buildings), "pid")
    return pairs.select(
        "river",
        F.col("pid").alias("property_id"),
        F.col("primary_name").alias("property_name"),
        "building_street", "locality",
        distance_km(F.col("distance")).alias("distance_km"),
        "building_id", "num_floors_underground", "num_floors", "height",
        height_band(F.col("height")).alias("height_less_than_10m"),
    )


def building_exposure_by_band(places, water, buildings, name=RIVER_NAME,
                              radius=BUILDING_RADIUS_M) -> DataFrame:
    """Property-building matches near the river counted per height label."""
    pairs = building_matches(places, water, buildings, name, radius)
    return pairs.groupBy(height_band(F.col("height")).alias("height_band")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("pid").alias("properties"),
        F.countDistinct("building_id").alias("buildings"),
    )


def property_building_summary(places, water, buildings, name=RIVER_NAME,
                              radius=BUILDING_RADIUS_M) -> DataFrame:
    """Per property near the river: containing buildings, tallest height, buildings without height."""
    pairs = building_matches(places, water, buildings, name, radius, how="left")
    return pairs.groupBy(F.col("pid").alias("property_id")).agg(
        F.count("building_id").alias("buildings"),
        F.max("height").alias("max_height"),
        F.count(F.when(F.col("building_id").isNotNull() & F.col("height").isNull(), 1))
        .alias("unknown_height"),
    )


def property_river_distance(places: DataFrame, water: DataFrame, name: str = RIVER_NAME) -> DataFrame:
    """Every portfolio property with a point and its distance to the river, without a limit."""
    checkpoint_dir(places.sparkSession)
    river = decoded_water(river_selection(water, name), ["river"]).checkpoint()
    near = nearest_features(portfolio_points(places), *feature_pieces(river, ["river"]), "river")
    return near.select(F.col("pid").alias("id"), F.col("distance").alias("distance_m"),
                       (F.col("distance") == 0).alias("inside"))


def exposure_by_distance_band(places, water, name=RIVER_NAME, radius=RIVER_RADIUS_M,
                              band_m: float = 1000.0) -> DataFrame:
    """Properties near the river counted per one-kilometre band (the radius itself in the last band)."""
    pts = portfolio_points(places).select("pid", "px", "py")
    near = river_distances(pts, water, radius, name)
    last = int(radius // band_m) - 1
    band = F.least(F.floor(F.col("distance") / F.lit(band_m)), F.lit(last)).cast("int")
    return near.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("properties"),
        F.min("distance").alias("min_m"), F.max("distance").alias("max_m"))


def exposure_by_locality(places, water, name=RIVER_NAME, radius=RIVER_RADIUS_M) -> DataFrame:
    """Per first-address locality: properties near the river and the nearest distance."""
    pts = portfolio_points(places).select("pid", "px", "py", "locality")
    near = river_distances(pts, water, radius, name)
    return near.groupBy("locality").agg(
        F.count(F.lit(1)).alias("properties"),
        distance_km(F.min("distance")).alias("nearest_km"))


def exposure_per_river(places, water, radius=RIVER_RADIUS_M,
                       classes=("river", "stream")) -> DataFrame:
    """For every named river or stream: properties within ``radius`` and the nearest distance."""
    pts = portfolio_points(places).select("pid", "px", "py")
    rivers = water.where(F.col("class").isin(*classes) & F.col("names.primary").isNotNull()) \
        .select(F.col("names.primary").alias("river_name"), "geometry")
    dec = decoded_water(rivers, ["river_name"])
    segments, polygons = feature_pieces(dec, ["river_name"])
    near = distance_join(pts, segments, polygons, radius, "pid", ["river_name"])
    return near.groupBy("river_name").agg(
        F.count(F.lit(1)).alias("properties"),
        distance_km(F.min("distance")).alias("nearest_km"))


def water_features(water: DataFrame) -> DataFrame:
    return decoded_water(water.select(
        F.col("id").alias("water_id"), F.col("names.primary").alias("water_name"),
        F.col("class").alias("water_class"), "geometry"), ["water_id", "water_name", "water_class"])


def properties_near_water(places, water, radius: float = 1000.0) -> DataFrame:
    """Every (portfolio property, water feature) pair within ``radius`` metres."""
    pts = portfolio_points(places).select("pid", "px", "py")
    keys = ["water_id", "water_name", "water_class"]
    segments, polygons = feature_pieces(water_features(water), keys)
    near = distance_join(pts, segments, polygons, radius, "pid", keys)
    return near.select(F.col("pid").alias("property_id"), *keys, F.col("distance").alias("distance_m"))


def all_place_points(places: DataFrame) -> DataFrame:
    from floodline.plans.portfolio import with_coordinates
    return with_coordinates(places.select(F.col("id").alias("pid"), "geometry", *[
        c for c in ("categories", "operating_status") if c in places.columns])) \
        .withColumn("px", F.col("x_7794")).withColumn("py", F.col("y_7794")).drop("geometry")


def nearest_water_per_place(places, water, radius: float = 5000.0) -> DataFrame:
    """For every place, the nearest water feature within ``radius`` (ties to the smallest id)."""
    checkpoint_dir(places.sparkSession)
    features = water_features(water).checkpoint()
    near = nearest_features(all_place_points(places), *feature_pieces(features, ["water_id"]), "water_id", radius=radius)
    classes = features.select("water_id", "water_class")
    return near.join(classes, "water_id").select(
        F.col("pid").alias("place_id"), "water_id", "water_class", F.col("distance").alias("distance_m"))


def river_exposure_by_category(places, water, name=RIVER_NAME, radius: float = 1000.0) -> DataFrame:
    """All places within ``radius`` of the river, counted per primary category."""
    pts = all_place_points(places).select(
        "pid", "px", "py", F.col("categories.primary").alias("category"), "operating_status")
    near = river_distances(pts, water, radius, name)
    return near.groupBy("category").agg(
        F.count(F.lit(1)).alias("places"),
        F.count(F.when(F.col("operating_status") == "open", 1)).alias("open_places"),
        F.min("distance").alias("nearest_m"))
