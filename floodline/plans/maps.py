"""Map-ready tables: features, extents, density bins, map tiles and WKB export.

Nothing is collected: each job returns a DataFrame a map client can read
(or writes newline-delimited files), so a layer of any size is prepared on
the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodline.operators.tiles import map_tile_rows
from floodline.plans.portfolio import portfolio_filter, select_portfolio, with_coordinates
from floodline.sources.wkb import decode_geometry, point_wkb_hex, usable


def _portfolio_with_category(places: DataFrame) -> DataFrame:
    chosen = places.where(portfolio_filter()).select(
        "id", F.col("names.primary").alias("primary_name"),
        F.col("categories.primary").alias("category"), "operating_status", "geometry")
    return with_coordinates(chosen).drop("x_7794", "y_7794")


def export_properties_wkb(places: DataFrame) -> DataFrame:
    """Portfolio rows with the point re-encoded as little-endian WKB hex (NULL when missing)."""
    p = _portfolio_with_category(places)
    return p.select("id", "primary_name", "category", "operating_status",
                    point_wkb_hex(F.col("lon"), F.col("lat")).alias("wkb_hex"))


def map_features(places: DataFrame, out_path: str | None = None, color: str = "red",
                 radius: int = 6) -> DataFrame:
    """One GeoJSON point feature per portfolio property with a usable point.

    When ``out_path`` is given the features are also written there as
    newline-delimited text, replacing earlier output.
    """
    p = _portfolio_with_category(places).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col("id").alias("id"),
        F.struct(F.lit("Point").alias("type"),
                 F.array(F.col("lon"), F.col("lat")).alias("coordinates")).alias("geometry"),
        F.struct(F.col("primary_name").alias("name"), F.col("category").alias("category"),
                 F.lit(color).alias("color"), F.lit(radius).alias("radius")).alias("properties"),
    )
    out = p.select("id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))
    if out_path is not None:
        out.select("feature").write.mode("overwrite").text(out_path)
        out = out.sparkSession.read.text(out_path).select(
            F.get_json_object("value", "$.id").alias("id"), F.col("value").alias("feature"))
    return out


def map_extent(places: DataFrame) -> DataFrame:
    """Bounds, centre and count of the portfolio per locality and overall."""
    p = select_portfolio(places).where(F.col("lon").isNotNull()).select("locality", "lon", "lat")
    ext = p.rollup("locality").agg(
        F.grouping("locality").alias("_g"),
        F.count(F.lit(1)).alias("properties"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"))
    return ext.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit("locality")).alias("scope"),
        "locality", "properties", "min_lon", "max_lon", "min_lat", "max_lat",
        ((F.col("min_lon") + F.col("max_lon")) / 2).alias("centre_lon"),
        ((F.col("min_lat") + F.col("max_lat")) / 2).alias("centre_lat"))


def map_bins(places: DataFrame, cell: float = 0.01) -> DataFrame:
    """Count and mean position of all places per square cell of ``cell`` degrees."""
    p = with_coordinates(places.select("geometry")).where(F.col("lon").isNotNull()) \
        .select("lon", "lat")
    return p.groupBy(F.floor(F.col("lon") / F.lit(cell)).cast("bigint").alias("cell_x"),
                     F.floor(F.col("lat") / F.lit(cell)).cast("bigint").alias("cell_y")).agg(
        F.count(F.lit(1)).alias("places"), F.avg("lon").alias("mean_lon"), F.avg("lat").alias("mean_lat"))


def map_tiles(water: DataFrame, buildings: DataFrame, zooms: tuple[int, ...] = (6, 10, 14)) -> DataFrame:
    """Waters and building footprints cut into web map tiles of 256 pixels, simplified by up to half a pixel.

    One row per zoom, feature and tile that the feature meets; ``geometry`` is WKB in the tile's
    pixels, counted from its north-western corner.  Rows without usable geometry have no tile.
    """
    layers = water.select(F.lit("water").alias("layer"), "id", "geometry").unionAll(
        buildings.select(F.lit("buildings"), "id", "geometry"))
    features = decode_geometry(layers).where(usable(F.col("geom"))).select("layer", "id", "geom.parts")
    return map_tile_rows(features, zooms)
