"""Reading the map tables and writing results.

The four inputs are read with declared schemas, so a scan never infers types
and a file with a drifting schema fails loudly instead of silently changing a
query.  Writers replace whole tables or single partitions and are safe to
rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_I = T.IntegerType()
_B = T.BooleanType()

NAMES = T.StructType([T.StructField("primary", _S)])

SOURCES = T.ArrayType(T.StructType([
    T.StructField("property", _S),
    T.StructField("dataset", _S),
    T.StructField("record_id", _S),
    T.StructField("update_time", _S),
    T.StructField("confidence", _D),
]))

ADDRESSES = T.ArrayType(T.StructType([
    T.StructField("freeform", _S),
    T.StructField("locality", _S),
    T.StructField("postcode", _S),
    T.StructField("region", _S),
    T.StructField("country", _S),
]))

PLACES_SCHEMA = T.StructType([
    T.StructField("id", _S),
    T.StructField("names", NAMES),
    T.StructField("categories", T.StructType([
        T.StructField("primary", _S),
        T.StructField("alternate", T.ArrayType(_S)),
    ])),
    T.StructField("basic_category", _S),
    T.StructField("operating_status", _S),
    T.StructField("confidence", _D),
    T.StructField("websites", T.ArrayType(_S)),
    T.StructField("phones", T.ArrayType(_S)),
    T.StructField("addresses", ADDRESSES),
    T.StructField("sources", SOURCES),
    T.StructField("version", _I),
    T.StructField("bbox", T.StructType([
        T.StructField("xmin", _D), T.StructField("xmax", _D),
        T.StructField("ymin", _D), T.StructField("ymax", _D),
    ])),
    T.StructField("geometry", T.BinaryType()),
])

_BOX = [T.StructField(c, _D) for c in ("xmin", "xmax", "ymin", "ymax")]

BUILDINGS_SCHEMA = T.StructType([
    T.StructField("id", _S),
    T.StructField("names", NAMES),
    T.StructField("class", _S),
    T.StructField("subtype", _S),
    T.StructField("has_parts", _B),
    T.StructField("is_underground", _B),
    T.StructField("level", _I),
    T.StructField("height", _D),
    T.StructField("min_height", _D),
    T.StructField("num_floors", _I),
    T.StructField("num_floors_underground", _I),
    T.StructField("min_floor", _I),
    T.StructField("facade_color", _S),
    T.StructField("facade_material", _S),
    T.StructField("roof_color", _S),
    T.StructField("roof_material", _S),
    T.StructField("roof_shape", _S),
    T.StructField("roof_orientation", _S),
    T.StructField("roof_direction", _D),
    T.StructField("roof_height", _D),
    T.StructField("sources", SOURCES),
    T.StructField("version", _I),
    *_BOX,
    T.StructField("geometry", T.BinaryType()),
])

WATER_SCHEMA = T.StructType([
    T.StructField("id", _S),
    T.StructField("names", NAMES),
    T.StructField("class", _S),
    T.StructField("subtype", _S),
    T.StructField("is_intermittent", _B),
    T.StructField("is_salt", _B),
    T.StructField("level", _I),
    T.StructField("wikidata", _S),
    T.StructField("source_tags", T.MapType(_S, _S)),
    T.StructField("sources", SOURCES),
    T.StructField("version", _I),
    *_BOX,
    T.StructField("geometry", T.BinaryType()),
])

REVISIONS_SCHEMA = T.StructType([
    T.StructField("revision_id", T.LongType()),
    T.StructField("place_id", _S),
    T.StructField("version", _I),
    T.StructField("change_type", _S),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("primary_name", _S),
    T.StructField("operating_status", _S),
    T.StructField("category", _S),
    T.StructField("addresses", ADDRESSES),
    T.StructField("geometry", T.BinaryType()),
])

SCHEMAS = {
    "places": PLACES_SCHEMA,
    "buildings": BUILDINGS_SCHEMA,
    "water": WATER_SCHEMA,
    "place_revisions": REVISIONS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    sep = "" if folder.endswith("/") else "/"
    return f"{folder}{sep}{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the map tables from ``folder/<name>.parquet`` with its declared schema."""
    from floodline.session import ship_package
    ship_package(spark)
    path = table_path(folder, name)
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan_table(spark: SparkSession, name: str, folder: str | None = None) -> DataFrame:
    """All rows and columns of a table, from the session catalog or from a folder."""
    if folder is None:
        return spark.table(name)
    return read_table(spark, folder, name)


def materialize_table(df: DataFrame, table: str, path: str | None = None,
                      partition_by: list[str] | None = None) -> DataFrame:
    """Create the table's namespace if missing and replace the table with ``df``.

    With ``path`` the table is external at that location, so a rerun in a new
    session (whose catalog has forgotten the table) still overwrites cleanly.
    Returns the table as read back from the catalog.
    """
    spark = df.sparkSession
    if "." in table:
        namespace = table.rsplit(".", 1)[0]
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return spark.table(table)


def repoint_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Make ``table`` an external Parquet table over files already written at ``path``.

    Used to publish a set of freshly written folders together: the data is
    written first, and only then do the catalog entries move, so a failed run
    leaves the previous folders and entries whole.
    """
    if "." in table:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.table(table)


def write_by_region(places: DataFrame, path: str) -> DataFrame:
    """Write every place, unchanged, into folders partitioned by country and region.

    The partition values come from the first address: the country upper-cased
    and trimmed, the region trimmed, each NULL when missing or blank.  Rows
    are clustered by the partition values before the write, so each task
    writes few files per partition; a busy region is split across tasks by
    the row's hash rather than forced into one.  Rerunning replaces the
    partitions written.  Returns the row count per written partition, read
    back from the files.
    """
    from pyspark.sql import functions as F

    first = F.get(F.col("addresses"), 0)
    country = F.upper(F.trim(first.getField("country")))
    region = F.trim(first.getField("region"))
    keyed = places.withColumn("country", F.when(country != "", country)) \
        .withColumn("region", F.when(region != "", region))
    (keyed.repartitionByRange("country", "region", F.xxhash64("id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("country", "region").parquet(path))
    spark = places.sparkSession
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")  # partition values stay text ('01' is not 1)
    try:
        written = spark.read.parquet(path)
    finally:
        spark.conf.set(key, before)
    return written.groupBy("country", "region").agg(F.count(F.lit(1)).alias("places"))
