"""Portfolio and table summaries: rollups, dictionaries, profiles, name audits.

All are single-pass aggregations with map-side partial aggregation, so a
hot group (one town holding a large share of the rows) is pre-aggregated in
every task before the shuffle.  Distinct counts are computed as two grouping
levels rather than by collecting values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodline.functions.geometry import height_band
from floodline.functions.text import contains_lower, match_kind, normalise_name
from floodline.plans.portfolio import BRAND_TEXT, first_address, select_portfolio, with_coordinates


AREA_LEVELS = ("country", "region", "locality", "postcode")


def distribution_by_levels(places: DataFrame, levels: tuple[str, ...] = AREA_LEVELS) -> DataFrame:
    """Portfolio counts by the area levels chosen, in their order, with subtotals and a grand total.

    ``level`` says how many of them a row is counted by; the columns of other
    levels are NULL.  A missing value within those counts as a value.
    """
    if len(set(levels)) != len(levels) or not set(levels) <= set(AREA_LEVELS):
        raise ValueError(f"levels must be a choice of {AREA_LEVELS} without repeats, not {levels}")
    rolled = select_portfolio(places).select(*levels).rollup(*levels).agg(
        F.count(F.lit(1)).alias("properties"),
        *[F.grouping(c).alias(f"all_{c}") for c in levels])
    level = sum((1 - F.col(f"all_{c}") for c in levels), F.lit(0)).cast("int")
    return rolled.select(*[F.col(c) if c in levels else F.lit(None).cast("string").alias(c) for c in AREA_LEVELS],
                         level.alias("level"), "properties")


def distribution_by_area(places: DataFrame) -> DataFrame:
    """Portfolio counts per (country, region, locality) with subtotals and a grand total."""
    return distribution_by_levels(places, ("country", "region", "locality")).drop("postcode")


def status_by_category(places: DataFrame) -> DataFrame:
    """Portfolio counts per (status, basic category), per status, per category and overall."""
    p = select_portfolio(places).select("operating_status", "basic_category")
    return p.cube("operating_status", "basic_category").agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.count(F.lit(1)).alias("properties"),
    ).select("operating_status", "basic_category", "grouping", "properties")


def coverage_area(places: DataFrame, radius: float = 1000.0, cell: float = 100.0) -> DataFrame:
    """Per locality: area of the EPSG:7794 grid cells whose centre lies within ``radius`` of a property."""
    p = select_portfolio(places).select("locality", "x_7794", "y_7794") \
        .where(F.col("x_7794").isNotNull() & F.col("y_7794").isNotNull())
    r, c = float(radius), float(cell)
    props = p.groupBy("locality").agg(F.count(F.lit(1)).alias("properties"))
    ix = F.sequence(F.floor((F.col("x_7794") - r) / c).cast("bigint"),
                    F.floor((F.col("x_7794") + r) / c).cast("bigint"))
    iy = F.sequence(F.floor((F.col("y_7794") - r) / c).cast("bigint"),
                    F.floor((F.col("y_7794") + r) / c).cast("bigint"))
    cells = p.select("locality", "x_7794", "y_7794", F.explode_outer(ix).alias("i"), iy.alias("_iy")) \
        .select("locality", "x_7794", "y_7794", "i", F.explode_outer("_iy").alias("j"))
    near = F.hypot((F.col("i") + 0.5) * c - F.col("x_7794"), (F.col("j") + 0.5) * c - F.col("y_7794")) <= r
    covered = cells.where(near).select("locality", "i", "j").distinct() \
        .groupBy("locality").agg(F.count(F.lit(1)).alias("cells"))
    same = props["locality"].eqNullSafe(covered["locality"])  # properties without a locality are a group
    return props.join(covered, same, "left").select(
        props["locality"], "properties", F.coalesce("cells", F.lit(0)).alias("cells"),
        (F.coalesce("cells", F.lit(0)) * (c * c) / 1e6).alias("area_km2"))


def value_dictionary(df: DataFrame, columns: list[str], count_name: str) -> DataFrame:
    """Distinct non-NULL values of ``columns`` with the number of rows holding each."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value") \
        .agg(F.count(F.lit(1)).alias(count_name))


BUILDING_MATCH_COLUMNS = ["class", "subtype", "facade_color", "facade_material", "roof_color",
                          "roof_material", "roof_orientation", "roof_shape"]


def building_value_dictionary(buildings: DataFrame) -> DataFrame:
    return value_dictionary(buildings, BUILDING_MATCH_COLUMNS, "buildings")


def water_value_dictionary(water: DataFrame) -> DataFrame:
    return value_dictionary(water, ["class", "subtype"], "features")


BUILDING_NUMERIC_COLUMNS = ["height", "min_height", "roof_height", "roof_direction", "level",
                            "min_floor", "num_floors", "num_floors_underground", "version",
                            "xmin", "xmax", "ymin", "ymax"]


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum (as double) for each column.

    Two grouping levels: (column, value) first, then per column, so no
    distinct set is ever held in one place.  NaN is one distinct value and
    sorts above every number, as in Spark's ordering.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).select("column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
             "distinct_values", "min_value", "max_value")


def building_column_profile(buildings: DataFrame) -> DataFrame:
    return column_profile(buildings, BUILDING_NUMERIC_COLUMNS)


def name_match_audit(places: DataFrame, text: str = BRAND_TEXT) -> DataFrame:
    """Names containing ``text`` classified as exact, whole-word or substring matches."""
    name = F.col("names.primary")
    hits = places.where(contains_lower(name, text)).select(name.alias("primary_name"))
    return hits.groupBy("primary_name").agg(F.count(F.lit(1)).alias("places")) \
        .select("primary_name", match_kind(F.col("primary_name"), text).alias("match_kind"), "places")


def category_distribution(places: DataFrame) -> DataFrame:
    """Per category code: places using it as primary, and places listing it among alternates."""
    primary = places.select(F.col("categories.primary").alias("category"),
                            F.lit(1).alias("p"), F.lit(0).alias("a"))
    alternate = places.select(F.explode(F.array_distinct(F.col("categories.alternate"))).alias("category"),
                              F.lit(0).alias("p"), F.lit(1).alias("a"))
    both = primary.unionByName(alternate).where(F.col("category").isNotNull())
    return both.groupBy("category").agg(F.sum("p").cast("bigint").alias("as_primary"),
                                        F.sum("a").cast("bigint").alias("as_alternate"))


def locality_counts_normalised(places: DataFrame) -> DataFrame:
    """Places per trimmed, lower-cased first-address locality, with the spellings merged."""
    loc = first_address("locality")
    p = places.select(loc.alias("locality")).where(F.col("locality").isNotNull())
    per = p.groupBy(F.lower(F.trim("locality")).alias("locality_key"), "locality") \
        .agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("locality_key").agg(F.sum("n").cast("bigint").alias("places"),
                                           F.count(F.lit(1)).alias("spellings"))


def normalised_names(places: DataFrame) -> DataFrame:
    """``id``, stored ``name`` and its folded ``normalised_name`` (NULL names dropped)."""
    named = places.select("id", F.col("names.primary").alias("name")).where(F.col("name").isNotNull())
    return named.withColumn("normalised_name", normalise_name(F.col("name")))


def brand_name_variants(places: DataFrame) -> DataFrame:
    """Folded names held by two or more stored spellings, with the most common spelling."""
    per = normalised_names(places).groupBy("normalised_name", "name").agg(F.count(F.lit(1)).alias("n"))
    grouped = per.groupBy("normalised_name").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").cast("bigint").alias("places"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("name").alias("name"))).alias("best"),
    )
    return grouped.where(F.col("spellings") >= 2).select(
        "normalised_name", "spellings", "places", F.col("best.name").alias("most_common"))


def frequent_place_names(places: DataFrame, share: float = 0.005) -> DataFrame:
    """Folded names held by at least ``share`` of the named places, with their counts.

    Counts are exact (a partial-aggregated group-by), which meets any
    error bound; only the one-row total N comes back to the driver.
    """
    names = normalised_names(places).where(F.col("normalised_name") != "")
    counts = names.groupBy(F.col("normalised_name").alias("name")).agg(F.count(F.lit(1)).alias("est_count"))
    total = names.count()
    return counts.where(F.col("est_count") >= F.lit(share * total))


def source_provenance(places: DataFrame, buildings: DataFrame, water: DataFrame) -> DataFrame:
    """Per table and source dataset: entries, records, distinct properties and newest update text."""
    def entries(df, name):
        return df.select("id", F.explode("sources").alias("s")).select(
            F.lit(name).alias("table_name"), "id", F.col("s.dataset").alias("dataset"),
            F.col("s.property").alias("property"), F.col("s.update_time").alias("update_time"))
    allrows = entries(places, "places").unionByName(entries(buildings, "buildings")) \
        .unionByName(entries(water, "water"))
    return allrows.groupBy("table_name", "dataset").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("id").alias("records"),
        F.countDistinct("property").alias("properties"),
        F.max("update_time").alias("newest_update"))


def approx_distinct_names_by_region(places: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per first-address region: exact place count and a HyperLogLog++ estimate of distinct names."""
    p = places.select(first_address("region").alias("region"), F.col("names.primary").alias("name"))
    return p.groupBy("region").agg(F.count(F.lit(1)).alias("places"),
                                   F.approx_count_distinct("name", rsd).alias("distinct_names"))


def approx_height_quantiles(buildings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per building class: count of heights and approximate median and 90th percentile."""
    b = buildings.where(F.col("height").isNotNull()).select("class", "height")
    q = F.percentile_approx("height", [0.5, 0.9], accuracy)
    return b.groupBy("class").agg(F.count(F.lit(1)).alias("buildings"), q.alias("_q")).select(
        "class", "buildings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


ITALY_BOX = (6.0, 19.0, 35.0, 48.0)


def swapped_coordinates(places: DataFrame, box=ITALY_BOX) -> DataFrame:
    """Points outside the box whose swapped pair (y, x) falls inside it."""
    x0, x1, y0, y1 = box
    p = with_coordinates(places.select("id", "geometry")).select("id", "lon", "lat") \
        .where(F.col("lon").isNotNull())

    def inside(x, y):
        return (x >= x0) & (x <= x1) & (y >= y0) & (y <= y1)

    return p.where(~inside(F.col("lon"), F.col("lat")) & inside(F.col("lat"), F.col("lon"))).select(
        "id", "lon", "lat", F.col("lat").alias("fixed_lon"), F.col("lon").alias("fixed_lat"))


def building_height_band(buildings: DataFrame, threshold: float = 10.0) -> DataFrame:
    return buildings.select("id", "height", height_band(F.col("height"), threshold).alias("height_band"))


# Reference SQL (DuckDB dialect, lists 1-based) over views named like the tables.

_PORTFOLIO_SQL = """
SELECT addresses[1].country AS country, addresses[1].region AS region,
       addresses[1].locality AS locality, operating_status, basic_category
FROM places
WHERE contains(lower(names.primary), 'burgerama')
  AND categories.primary = 'fast_food_restaurant'
  AND addresses[1].country = 'IT'
"""

PORTFOLIO_COUNTS_BY_AREA_SQL = f"""
WITH p AS ({_PORTFOLIO_SQL})
SELECT country, region, locality,
       CAST(3 - grouping(country) - grouping(region) - grouping(locality) AS INTEGER) AS level,
       count(*) AS properties
FROM p
GROUP BY ROLLUP (country, region, locality)
"""

PORTFOLIO_COUNTS_BY_STATUS_CATEGORY_SQL = f"""
WITH p AS ({_PORTFOLIO_SQL})
SELECT operating_status, basic_category,
       CAST(grouping(operating_status, basic_category) AS INTEGER) AS grouping,
       count(*) AS properties
FROM p
GROUP BY CUBE (operating_status, basic_category)
"""

CATEGORY_USE_COUNTS_SQL = """
WITH prim AS (
  SELECT categories.primary AS category, count(*) AS n
  FROM places WHERE categories.primary IS NOT NULL GROUP BY 1),
alt AS (
  SELECT category, count(*) AS n
  FROM (SELECT DISTINCT id, unnest(categories.alternate) AS category FROM places)
  WHERE category IS NOT NULL GROUP BY 1)
SELECT coalesce(prim.category, alt.category) AS category,
       coalesce(prim.n, 0) AS as_primary, coalesce(alt.n, 0) AS as_alternate
FROM prim FULL OUTER JOIN alt ON prim.category = alt.category
"""

LOCALITY_SPELLINGS_SQL = """
SELECT lower(trim(addresses[1].locality, ' ')) AS locality_key, count(*) AS places,
       count(DISTINCT addresses[1].locality) AS spellings
FROM places
WHERE addresses[1].locality IS NOT NULL
GROUP BY 1
"""


def _dictionary_sql(table: str, columns: list[str], count_name: str) -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {table}" for c in columns]
    return (f"SELECT column_name, value, count(*) AS {count_name} FROM ("
            + " UNION ALL ".join(parts) + ") WHERE value IS NOT NULL GROUP BY column_name, value")


BUILDING_VALUE_COUNTS_SQL = _dictionary_sql("buildings", BUILDING_MATCH_COLUMNS, "buildings")

WATER_VALUE_COUNTS_SQL = _dictionary_sql("water", ["class", "subtype"], "features")

BUILDING_HEIGHT_LABELS_SQL = """
SELECT id, height,
       CASE WHEN height IS NULL THEN 'unknown'
            WHEN height < 10.0 THEN 'less than 10m'
            ELSE 'more than 10m' END AS height_band
FROM buildings
"""

BUILDING_NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT CAST({c} AS DOUBLE)) AS distinct_values, min(CAST({c} AS DOUBLE)) AS min_value, "
    f"max(CAST({c} AS DOUBLE)) AS max_value FROM buildings"
    for c in BUILDING_NUMERIC_COLUMNS)

SOURCE_PROVENANCE_SQL = """
WITH e AS (
  SELECT 'places' AS table_name, id, unnest(sources) AS s FROM places
  UNION ALL SELECT 'buildings', id, unnest(sources) FROM buildings
  UNION ALL SELECT 'water', id, unnest(sources) FROM water)
SELECT table_name, s.dataset AS dataset, count(*) AS entries, count(DISTINCT id) AS records,
       count(DISTINCT s.property) AS properties, max(s.update_time) AS newest_update
FROM e
GROUP BY table_name, s.dataset
"""
