"""Change-feed jobs: idempotent table writes and streams that resume after a stop."""

import os
import tempfile

import duckdb
import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from floodline.plans import feed
from floodline.sources.tables import read_table
from floodline.streaming import feed_stream


def _revisions(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "place_revisions")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_of_deduplicated_feed_adds_no_duplicates(spark, data_root):
    revisions = _revisions(spark, data_root)
    path = os.path.join(tempfile.mkdtemp(prefix="dedup-"), "t")
    feed.write_deduplicated_feed(revisions, "feed_test_dedup", path)
    again = feed.write_deduplicated_feed(revisions, "feed_test_dedup", path)
    distinct_ids = revisions.select("revision_id").distinct().count()
    assert again.count() == distinct_ids
    assert again.agg(F.sum("deliveries")).first()[0] == revisions.count()


def _split_feed(revisions, parts=3):
    """The feed cut into ``parts`` arrival-ordered pieces, copies kept."""
    ranked = revisions.withColumn("_part", F.ntile(parts).over(Window.orderBy("ingested_at", "revision_id")))
    return [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(parts)]


def test_current_places_resume_equals_batch_result(spark, data_root):
    revisions = _revisions(spark, data_root)
    expected = _rows(feed.current_places(revisions))
    base = tempfile.mkdtemp(prefix="stream-")
    feed_dir, state, ckpt = (os.path.join(base, n) for n in ("feed", "state", "ckpt"))
    batches = _split_feed(revisions)
    for part in batches[:2]:
        part.coalesce(1).write.mode("append").parquet(feed_dir)
    feed_stream.current_places_from_revisions(spark, feed_dir, state, ckpt)
    # the stream stopped; more files arrive and it resumes from its checkpoint
    batches[2].coalesce(1).write.mode("append").parquet(feed_dir)
    resumed = feed_stream.current_places_from_revisions(spark, feed_dir, state, ckpt)
    assert _rows(resumed) == expected
    # running again with nothing new changes nothing
    assert _rows(feed_stream.current_places_from_revisions(spark, feed_dir, state, ckpt)) == expected


def test_incremental_portfolio_is_independent_of_batch_split(spark, data_root):
    revisions = _revisions(spark, data_root)
    results = []
    for files_per_batch in (1, 3):
        base = tempfile.mkdtemp(prefix="portfolio-")
        feed_dir = os.path.join(base, "feed")
        for part in _split_feed(revisions):
            part.coalesce(1).write.mode("append").parquet(feed_dir)
        out = feed_stream.incremental_portfolio(spark, feed_dir, os.path.join(base, "state"),
                                                os.path.join(base, "ckpt"), files_per_batch)
        results.append(_rows(out))
    assert results[0] == results[1]


def test_unfinished_batches_and_replays_change_nothing(spark, data_root):
    revisions = _revisions(spark, data_root)
    base = tempfile.mkdtemp(prefix="crash-")
    feed_dir, state, ckpt = (os.path.join(base, n) for n in ("feed", "state", "ckpt"))
    revisions.coalesce(1).write.parquet(feed_dir)
    expected = _rows(feed_stream.current_places_from_revisions(spark, feed_dir, state, ckpt))
    # a stop while a batch was being written leaves a folder without its mark
    left = os.path.join(state, "batch-7-0")
    feed_stream.read_state(spark, state).withColumn("version", F.lit(99)).write.parquet(left)
    os.remove(os.path.join(left, "_SUCCESS"))
    # a new checkpoint makes the stream bring the whole feed again
    again = feed_stream.current_places_from_revisions(spark, feed_dir, state, ckpt + "2")
    assert _rows(again) == expected == _rows(feed.current_places(revisions))


def test_merged_state_replaces_earlier_batches(spark, data_root, monkeypatch):
    monkeypatch.setattr(feed_stream, "MERGE_EVERY", 2)
    revisions = _revisions(spark, data_root)
    base = tempfile.mkdtemp(prefix="merge-")
    feed_dir, state = os.path.join(base, "feed"), os.path.join(base, "state")
    for part in _split_feed(revisions, 5):
        part.coalesce(1).write.mode("append").parquet(feed_dir)
    got = feed_stream.current_places_from_revisions(spark, feed_dir, state, os.path.join(base, "ckpt"))
    assert _rows(got) == _rows(feed.current_places(revisions))
    folders, last, since = feed_stream.finished_folders(spark, state)
    assert (len(folders), last, since) == (2, 4, 1)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_daily_counts_keep_late_files_in_any_time_zone(spark, data_root, zone):
    revisions = _revisions(spark, data_root)
    base = tempfile.mkdtemp(prefix="late-")
    feed_dir = os.path.join(base, "feed")
    for part in reversed(_split_feed(revisions)):  # the newest arrive first
        part.coalesce(1).write.mode("append").parquet(feed_dir)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = _rows(feed_stream.daily_change_counts(spark, feed_dir, os.path.join(base, "state"),
                                                    os.path.join(base, "ckpt")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW place_revisions AS SELECT * FROM read_parquet('{feed_dir}/*.parquet')")
    assert got == sorted(con.execute(feed_stream.DAILY_CHANGE_COUNTS_SQL).fetchall())


def test_portfolio_comparison_reads_removed_places_as_gone(spark, data_root):
    """A removed portfolio place is missing from the feed's portfolio, even if an older revision matched."""
    folder = os.path.join(data_root, "odd")
    places, revisions = read_table(spark, folder, "places"), _revisions(spark, data_root)
    inside = feed.latest_revisions(revisions).where((F.col("change_type") != "removed") & feed.revision_filter())
    known = places.select(F.col("id").alias("place_id"))
    gone = inside.join(known, "place_id", "left_semi").orderBy("place_id").limit(1)
    removal = gone.withColumns({"version": F.col("version") + 1, "revision_id": F.lit(10**12),
                                "change_type": F.lit("removed")}).select(*revisions.columns)
    place = gone.first()["place_id"]
    before = {r["id"] for r in feed.compare_portfolio_to_feed(places, revisions).where("side = 'missing'").collect()}
    after = {r["id"] for r in feed.compare_portfolio_to_feed(places, revisions.union(removal))
             .where("side = 'missing'").collect()}
    assert after - before == {place}


@pytest.mark.parametrize("job,sql", [
    (feed_stream.current_places_from_revisions, feed_stream.CURRENT_PLACES_SQL),
    (feed_stream.incremental_portfolio, feed_stream.CURRENT_PORTFOLIO_SQL),
    (feed_stream.daily_change_counts, feed_stream.DAILY_CHANGE_COUNTS_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streamed_state_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = os.path.join(data_root, scale)
    base = tempfile.mkdtemp(prefix="state-")
    feed_file = os.path.join(folder, "place_revisions.parquet")
    got = _rows(job(spark, feed_file, os.path.join(base, "state"), os.path.join(base, "ckpt")))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW place_revisions AS SELECT * FROM read_parquet('{feed_file}')")
    want = sorted(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r)
                  for r in con.execute(sql).fetchall())
    assert got == want


def test_small_feed_files_share_a_batch(spark, data_root):
    base = tempfile.mkdtemp(prefix="small-files-")
    feed, state = os.path.join(base, "feed"), os.path.join(base, "state")
    read_table(spark, os.path.join(data_root, "sf0.001"), "place_revisions").repartition(6).write.parquet(feed)
    feed_stream.current_places_from_revisions(spark, feed, state, os.path.join(base, "ckpt"), files_per_batch=None)
    assert len(feed_stream.finished_folders(spark, state)[0]) == 1
