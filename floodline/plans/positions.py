"""Repair of unusable place positions from what the data itself supports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodline.session import checkpoint_dir
from floodline.sources.wkb import point_wkb_hex, with_point

#: Longitudes and latitudes that a good position lies in: Italy and its seas.
LONGITUDES, LATITUDES = (6.0, 19.0), (35.0, 48.0)
#: Width in degrees of the bins in which a median is first looked for.
BIN = 0.001


def on_the_map(lon: str, lat: str) -> Column:
    return F.coalesce(F.col(lon).between(*LONGITUDES) & F.col(lat).between(*LATITUDES), F.lit(False))


def exact_medians(values: DataFrame, keys: list[str], value: str = "value", bin_width: float = BIN) -> DataFrame:
    """The median of ``value`` for each combination of ``keys``: the mean of the middle two if their number is even.

    Equal values are counted first.  Bins tell where the middle lies, and only values of that
    bin are then ordered, so a key with very many rows is no burden for one task.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "bin", F.floor(F.col(value) / bin_width))

    def with_ranks(rows: DataFrame, by: list[str], order: str) -> DataFrame:
        return rows.withColumn("last", F.sum("n").over(Window.partitionBy(*by).orderBy(order)))

    bins = with_ranks(counts.groupBy(*keys, "bin").agg(F.sum("n").alias("n")), keys, "bin").withColumn(
        "total", F.sum("n").over(Window.partitionBy(*keys)))
    middle = F.expr("(total + 1) div 2"), F.expr("(total + 2) div 2")
    bins = bins.where((F.col("last") >= middle[0]) & (F.col("last") - F.col("n") < middle[1])).select(
        *keys, "bin", "total", (F.col("last") - F.col("n")).alias("before"))
    ranked = with_ranks(counts.join(bins, [*keys, "bin"]), [*keys, "bin"], value).withColumn("last", F.col("last") + F.col("before"))
    holds = [(F.col("last") >= m) & (F.col("last") - F.col("n") < m) for m in middle]
    return ranked.groupBy(*keys).agg(((F.max(F.when(holds[0], F.col(value))) + F.max(F.when(holds[1], F.col(value)))) / 2).alias(value))


def place_repairs(places: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every place without a good position, with the best one there is: ``id, method, lon, lat``.

    A good position is a point within ``LONGITUDES`` and ``LATITUDES``.  ``method`` names the first source that has one:
    'swapped' (longitude and latitude exchanged), 'history' (the place's newest good
    revision), 'town' (the medians over good positions with the same locality and region) or 'none'.
    Repaired positions are never a source for others.
    """
    checkpoint_dir(places.sparkSession)
    town = F.get("addresses", 0)
    points = with_point(places.select("id", F.lower(F.trim(town["locality"])).alias("locality"), town["region"].alias("region"),
                                      "geometry")).withColumn("good", on_the_map("lon", "lat"))
    points = points.select("id", "locality", "region", "lon", "lat", "good").checkpoint()
    broken = points.where(~F.col("good"))
    past = with_point(revisions.select("place_id", "valid_from", "version", "revision_id", "geometry").join(
        broken.select(F.col("id").alias("place_id")), "place_id", "left_semi")).where(on_the_map("lon", "lat"))
    past = past.groupBy(F.col("place_id").alias("id")).agg(
        F.max(F.struct("valid_from", "version", "revision_id", "lon", "lat")).alias("past"))
    found = broken.join(past, "id", "left").withColumn(
        "method", F.when(on_the_map("lat", "lon"), "swapped").when(F.col("past").isNotNull(), "history")).checkpoint()
    towns = found.where("method is null").select("locality", "region").distinct()
    around = points.where("good").join(towns, ["locality", "region"], "left_semi")
    axes = around.select("locality", "region", F.explode(F.create_map(
        F.lit("lon"), "lon", F.lit("lat"), "lat")).alias("axis", "value"))
    medians = exact_medians(axes, ["locality", "region", "axis"]).groupBy("locality", "region").agg(*[
        F.max(F.when(F.col("axis") == axis, F.col("value"))).alias(f"town_{axis}") for axis in ("lon", "lat")])
    method = F.coalesce("method", F.when(F.col("town_lon").isNotNull(), "town"), F.lit("none"))

    def best(axis: str, other: str) -> Column:
        return F.when(F.col("method") == "swapped", F.col(other)).when(
            F.col("method") == "history", F.col("past")[axis]).otherwise(F.col(f"town_{axis}")).alias(axis)

    return found.join(medians, ["locality", "region"], "left").select(
        "id", method.alias("method"), best("lon", "lat"), best("lat", "lon"))


def repair_place_positions(places: DataFrame, revisions: DataFrame, path: str) -> DataFrame:
    """Write all places to ``path`` with repaired positions, and return the repairs (see ``place_repairs``).

    Good positions and everything else about a place stay as they are; a place without any
    position to be found keeps its stored one.
    """
    repairs = place_repairs(places, revisions).checkpoint()
    points = repairs.where("method != 'none'").select("id", F.unhex(point_wkb_hex("lon", "lat")).alias("repaired"))
    places.join(points, "id", "left").withColumn("geometry", F.coalesce("repaired", "geometry")).select(
        places.columns).write.mode("overwrite").parquet(path)
    return repairs
