"""The place change feed read as a stream, kept as Parquet state tables.

Each micro-batch is reduced to one revision per place, the one with the
greatest (version, valid_from, revision_id), and written to a folder of its
own; removals stay as tombstones, so a late copy of an older version can never
resurrect or overwrite a newer state.  The state is the greatest revision per
place over all finished folders.  That choice does not depend on the order or
number of batches, so a batch replayed after a stop changes nothing.

Nothing is ever rewritten in place: a crash leaves at most an unfinished
folder, which readers pass over.  From time to time the merged state is
written as a whole, and earlier folders are no longer read, so the cost of
reading follows the table and the batches since.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodline.functions.text import utc_date
from floodline.sources.tables import REVISIONS_SCHEMA

#: Bytes of feed files that a batch takes; a larger file has a batch of its own.
BATCH_BYTES = 512 * 2**20
#: Batches after which the merged state is written as a whole.
MERGE_EVERY = 50
ORDER = ["version", "valid_from", "revision_id"]


def read_feed_stream(spark: SparkSession, feed_path: str, files_per_batch: int | None = 1) -> DataFrame:
    """The feed files under ``feed_path`` as a streaming DataFrame.

    A batch takes ``files_per_batch`` files, or with None as many as ``BATCH_BYTES`` allow.  Every batch
    has a fixed cost, which a feed of many small files would otherwise pay for each of them.
    ``feed_path`` is a folder that new files land in; a single file is read
    as its folder filtered to that file's name, since a file stream always
    watches a folder.
    """
    reader = spark.readStream.schema(REVISIONS_SCHEMA)
    reader = reader.option("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else \
        reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(feed_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(feed_path)


def finished_folders(spark: SparkSession, state_path: str) -> tuple[list[str], int, int]:
    """The folders that make up the state, the last batch in them, and the batches since a whole state."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(state_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return [], -1, 0
    found = []
    for status in fs.listStatus(path):
        folder = status.getPath()
        if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
            kind, batch, _ = folder.getName().split("-", 2)
            found.append((int(batch), kind, folder.toString()))
    whole = max((f for f in found if f[1] == "whole"), default=None)
    since = [f for f in found if f[1] == "batch" and (whole is None or f[0] > whole[0])]
    used = since + ([whole] if whole else [])
    return [f[2] for f in used], max((f[0] for f in used), default=-1), len(since)


def write_folder(rows: DataFrame, state_path: str, kind: str, batch_id: int) -> None:
    """Write rows as a new folder of the state (kind ``batch``), or as all of it (``whole``)."""
    rows.write.parquet(f"{state_path.rstrip('/')}/{kind}-{batch_id}-{uuid.uuid4().hex}")


def _newest(rows: DataFrame) -> DataFrame:
    """The greatest revision of each place, with all columns."""
    rest = [c for c in rows.columns if c not in [*ORDER, "place_id"]]
    best = rows.groupBy("place_id").agg(F.max(F.struct(*ORDER, *rest)).alias("r"))
    return best.select("place_id", *[F.col(f"r.{c}").alias(c) for c in ORDER + rest])


def read_state(spark: SparkSession, state_path: str) -> DataFrame | None:
    """The newest revision of every place seen so far, or None before the first batch."""
    folders, _, _ = finished_folders(spark, state_path)
    return _newest(spark.read.parquet(*folders)) if folders else None


def run_merge_stream(spark: SparkSession, feed_path: str, state_path: str, checkpoint_path: str,
                     payload: list[str], files_per_batch: int | None = 1,
                     prepare: Callable[[DataFrame], DataFrame] | None = None,
                     enrich: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Process every available feed file into ``state_path`` and stop (restartable).

    ``payload`` names the columns kept beside the key; ``enrich`` may add
    columns to a batch's newest revisions before they are written.
    """
    stream = read_feed_stream(spark, feed_path, files_per_batch)
    if prepare is not None:
        stream = prepare(stream)

    def each(batch: DataFrame, batch_id: int) -> None:
        newest = _newest(batch.select("place_id", *ORDER, "change_type", *payload))
        write_folder(newest if enrich is None else enrich(newest), state_path, "batch", batch_id)
        _, last, since = finished_folders(spark, state_path)
        if since >= MERGE_EVERY:
            write_folder(read_state(spark, state_path), state_path, "whole", last)

    q = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_path)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def current_places_from_revisions(spark: SparkSession, feed_path: str, state_path: str,
                                  checkpoint_path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Current-state table of places maintained from the feed stream, removals applied."""
    def prepare(s):
        return s.withColumn("locality", F.get(F.col("addresses"), 0).getField("locality"))
    run_merge_stream(spark, feed_path, state_path, checkpoint_path,
                     ["primary_name", "operating_status", "category", "locality"], files_per_batch, prepare)
    st = read_state(spark, state_path)
    if st is None:
        return spark.createDataFrame([], "place_id string, version int, primary_name string, "
                                         "operating_status string, category string, locality string, "
                                         "valid_from timestamp")
    return st.where(F.col("change_type") != "removed").select(
        "place_id", "version", "primary_name", "operating_status", "category", "locality", "valid_from")


def _portfolio_columns(s: DataFrame) -> DataFrame:
    first = F.get(F.col("addresses"), 0)
    return s.withColumn("locality", first.getField("locality")) \
        .withColumn("postcode", first.getField("postcode")) \
        .withColumn("country", first.getField("country"))


def _matches() -> F.Column:
    from floodline.functions.text import contains_lower
    from floodline.plans.portfolio import BRAND_TEXT, CATEGORY, COUNTRY
    return ((F.col("change_type") != "removed") & contains_lower(F.col("primary_name"), BRAND_TEXT)
            & (F.col("category") == F.lit(CATEGORY)) & (F.col("country") == F.lit(COUNTRY)))


def incremental_portfolio(spark: SparkSession, feed_path: str, state_path: str, checkpoint_path: str,
                          files_per_batch: int | None = 1) -> DataFrame:
    """The portfolio kept current from the feed: places enter, change and leave per revision."""
    run_merge_stream(spark, feed_path, state_path, checkpoint_path,
                     ["primary_name", "operating_status", "category", "locality", "postcode", "country"],
                     files_per_batch, _portfolio_columns)
    st = read_state(spark, state_path)
    if st is None:
        return spark.createDataFrame([], "place_id string, primary_name string, operating_status string, "
                                         "locality string, postcode string, version int")
    return st.where(_matches()).select("place_id", "primary_name", "operating_status", "locality",
                                       "postcode", "version")


def stream_river_exposure(spark: SparkSession, feed_path: str, water: DataFrame, state_path: str,
                          checkpoint_path: str, files_per_batch: int | None = 1, name: str = "Tevere",
                          radius: float = 10_000.0) -> DataFrame:
    """Current portfolio-matching places within ``radius`` of the river, maintained from the feed.

    The distance is computed once, when a revision becomes a place's state,
    and stored with it; later batches only touch the places they change.
    """
    from floodline.functions.projection import with_projection
    from floodline.plans.exposure import river_distances
    from floodline.sources.wkb import with_point

    def enrich(newest: DataFrame) -> DataFrame:
        cand = newest.where(_matches())
        pts = with_projection(with_point(cand.select("place_id", "geometry"), "geometry"),
                              "lon", "lat", "px", "py").select(F.col("place_id").alias("pid"), "px", "py")
        near = river_distances(pts, water, radius, name).select(
            F.col("pid").alias("place_id"), F.col("distance").alias("distance_m"))
        return newest.join(near, "place_id", "left").drop("geometry")

    run_merge_stream(spark, feed_path, state_path, checkpoint_path,
                     ["primary_name", "category", "country", "geometry"], files_per_batch,
                     _portfolio_columns, enrich)
    st = read_state(spark, state_path)
    if st is None:
        return spark.createDataFrame([], "place_id string, version int, primary_name string, distance_km double")
    return st.where(_matches() & F.col("distance_m").isNotNull()).select(
        "place_id", "version", "primary_name", F.round(F.col("distance_m") / 1000.0, 2).alias("distance_km"))


def daily_change_counts(spark: SparkSession, feed_path: str, state_path: str, checkpoint_path: str,
                        files_per_batch: int | None = 1) -> DataFrame:
    """Changes and distinct places per UTC day of ``valid_from`` and change type, from the stream.

    Each batch writes the revisions it brings.  Copies fall together when the
    days are counted, so a revision counts once however late it or its copy
    arrives.
    """
    stream = read_feed_stream(spark, feed_path, files_per_batch)

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(utc_date("valid_from").alias("day"), "change_type", "revision_id", "place_id")
        write_folder(rows.distinct(), state_path, "batch", batch_id)

    q = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_path)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    folders, _, _ = finished_folders(spark, state_path)
    if not folders:
        return spark.createDataFrame([], "day date, change_type string, changes bigint, places bigint")
    return spark.read.parquet(*folders).groupBy("day", "change_type").agg(
        F.countDistinct("revision_id").alias("changes"), F.countDistinct("place_id").alias("places"))


# Reference SQL (DuckDB dialect, lists 1-based) for the final state over the whole
# feed, over a view named ``place_revisions``.

_LATEST_REVISION_SQL = """
WITH r AS (
  SELECT DISTINCT revision_id, place_id, version, change_type, primary_name, operating_status,
         category, addresses[1].locality AS locality, addresses[1].postcode AS postcode,
         addresses[1].country AS country, valid_from
  FROM place_revisions),
l AS (
  SELECT *, row_number() OVER (PARTITION BY place_id
                               ORDER BY version DESC, valid_from DESC, revision_id DESC) AS rn
  FROM r)
"""

CURRENT_PLACES_SQL = _LATEST_REVISION_SQL + """
SELECT place_id, version, primary_name, operating_status, category, locality, valid_from
FROM l
WHERE rn = 1 AND change_type <> 'removed'
"""

CURRENT_PORTFOLIO_SQL = _LATEST_REVISION_SQL + """
SELECT place_id, primary_name, operating_status, locality, postcode, version
FROM l
WHERE rn = 1 AND change_type <> 'removed' AND contains(lower(primary_name), 'burgerama')
  AND category = 'fast_food_restaurant' AND country = 'IT'
"""

DAILY_CHANGE_COUNTS_SQL = """
SELECT CAST(valid_from AS DATE) AS day, change_type, count(DISTINCT revision_id) AS changes,
       count(DISTINCT place_id) AS places
FROM place_revisions
GROUP BY 1, 2
"""
