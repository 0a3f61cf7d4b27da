"""The property portfolio and the place-level projections built on it.

The portfolio is the set of places standing in for insured properties:
places whose lower-cased name contains a brand text, whose primary
category equals a given code, and whose first address is in a given
country.  Every filter is a native predicate, so the struct equalities reach
the Parquet reader and the scan reads only the columns a query selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodline.functions.projection import with_projection
from floodline.functions.text import contains_lower
from floodline.sources.tables import materialize_table
from floodline.sources.wkb import with_point

BRAND_TEXT = "burgerama"
CATEGORY = "fast_food_restaurant"
COUNTRY = "IT"
TARGET_SRID = 7794


def first_address(field: str) -> Column:
    """A field of the first address; NULL for a NULL or empty list (never an error)."""
    return F.get(F.col("addresses"), 0).getField(field)


def portfolio_filter(text: str = BRAND_TEXT, category: str = CATEGORY,
                     country: str = COUNTRY) -> Column:
    return (contains_lower(F.col("names.primary"), text)
            & (F.col("categories.primary") == F.lit(category))
            & (first_address("country") == F.lit(country)))


def with_coordinates(df: DataFrame, wkb: str = "geometry", srid: int = TARGET_SRID) -> DataFrame:
    """Add decoded ``lon, lat`` and projected ``x_7794, y_7794`` (NULL when the point is missing)."""
    df = with_point(df, wkb, prefix="_pt_")
    df = df.withColumnRenamed("_pt_lon", "lon").withColumnRenamed("_pt_lat", "lat") \
        .drop("_pt_status", "_pt_byte_order")
    return with_projection(df, "lon", "lat", "x_7794", "y_7794", srid)


PORTFOLIO_COLUMNS = ["id", "building_street", "locality", "region", "postcode", "country",
                     "primary_name", "operating_status", "basic_category", "version",
                     "lon", "lat", "x_7794", "y_7794"]


def select_portfolio(places: DataFrame, text: str = BRAND_TEXT, category: str = CATEGORY,
                     country: str = COUNTRY, srid: int = TARGET_SRID) -> DataFrame:
    """Portfolio rows: flattened first address, name, status, category, version and the point twice."""
    chosen = places.where(portfolio_filter(text, category, country)).select(
        "id",
        first_address("freeform").alias("building_street"),
        first_address("locality").alias("locality"),
        first_address("region").alias("region"),
        first_address("postcode").alias("postcode"),
        first_address("country").alias("country"),
        F.col("names.primary").alias("primary_name"),
        "operating_status", "basic_category", "version", "geometry",
    )
    return with_coordinates(chosen, srid=srid).select(*PORTFOLIO_COLUMNS)


def build_portfolio(places: DataFrame, table: str, path: str | None = None,
                    text: str = BRAND_TEXT, category: str = CATEGORY,
                    country: str = COUNTRY) -> DataFrame:
    """Select the portfolio and replace ``table`` with it (creating its namespace); safe to rerun."""
    return materialize_table(select_portfolio(places, text, category, country), table, path)


def scan_places(places: DataFrame) -> DataFrame:
    """Every place with its nested name and category fields lifted to plain columns."""
    return places.select(
        "id",
        F.col("names.primary").alias("primary_name"),
        F.col("categories.primary").alias("category"),
        F.coalesce(F.array_size(F.col("categories.alternate")), F.lit(0)).cast("int").alias("alternate_count"),
        "basic_category", "operating_status", "confidence", "version",
    )


def flatten_place_addresses(places: DataFrame) -> DataFrame:
    """Street, locality, region, postcode and country of the first address of every place."""
    return places.select(
        "id",
        first_address("freeform").alias("building_street"),
        first_address("locality").alias("locality"),
        first_address("region").alias("region"),
        first_address("postcode").alias("postcode"),
        first_address("country").alias("country"),
        F.coalesce(F.array_size("addresses"), F.lit(0)).cast("int").alias("address_count"),
    )


def filter_places_by_name(places: DataFrame, text: str = BRAND_TEXT) -> DataFrame:
    """Places whose lower-cased primary name contains ``text``."""
    return places.where(contains_lower(F.col("names.primary"), text)) \
        .select("id", F.col("names.primary").alias("primary_name"))


def filter_places_by_category_country(places: DataFrame, category: str = CATEGORY,
                                      country: str = COUNTRY) -> DataFrame:
    """Places with an exact primary category and first-address country."""
    return places.where((F.col("categories.primary") == F.lit(category))
                        & (first_address("country") == F.lit(country))).select(
        "id", F.col("categories.primary").alias("category"),
        first_address("country").alias("country"), first_address("locality").alias("locality"))


def list_properties_projected(places: DataFrame) -> DataFrame:
    """Every portfolio property with its point in degrees and in EPSG:7794 metres."""
    return select_portfolio(places).select("id", "primary_name", "locality",
                                           "lon", "lat", "x_7794", "y_7794")


# Reference SQL (DuckDB dialect, lists 1-based) over a view named ``places``.

PLACES_MATCHING_NAME_SQL = """
SELECT id, names.primary AS primary_name
FROM places
WHERE contains(lower(names.primary), 'burgerama')
"""

PLACES_BY_CATEGORY_COUNTRY_SQL = """
SELECT id, categories.primary AS category, addresses[1].country AS country,
       addresses[1].locality AS locality
FROM places
WHERE categories.primary = 'fast_food_restaurant' AND addresses[1].country = 'IT'
"""

PLACE_FIELDS_SQL = """
SELECT id, names.primary AS primary_name, categories.primary AS category,
       CAST(coalesce(len(categories.alternate), 0) AS INTEGER) AS alternate_count,
       basic_category, operating_status, confidence, version
FROM places
"""

FIRST_ADDRESS_FIELDS_SQL = """
SELECT id, addresses[1].freeform AS building_street, addresses[1].locality AS locality,
       addresses[1].region AS region, addresses[1].postcode AS postcode,
       addresses[1].country AS country,
       CAST(coalesce(len(addresses), 0) AS INTEGER) AS address_count
FROM places
"""
