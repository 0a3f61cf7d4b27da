"""Batch jobs over the place change feed.

The feed delivers some revisions twice and some days late, so every job
starts from ``deduplicated`` (copies collapsed by a keys-only hash
aggregate) and orders a place's revisions by (version, valid_from,
revision_id), never by arrival.  "Latest" is a ``max`` over a struct of
that key, a partial aggregate that stays cheap even when one place has a
very long history; consecutive-version comparisons use ``lag`` over a
window partitioned by place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodline.functions.projection import with_projection
from floodline.functions.text import contains_lower, utc_date
from floodline.plans.portfolio import BRAND_TEXT, CATEGORY, COUNTRY, portfolio_filter, select_portfolio
from floodline.sources.tables import materialize_table
from floodline.sources.wkb import with_point

ORDER = ["version", "valid_from", "revision_id"]


def deduplicated(revisions: DataFrame) -> DataFrame:
    """One row per revision; repeated deliveries are identical rows."""
    return revisions.distinct()


def by_place() -> Window:
    return Window.partitionBy("place_id").orderBy(*ORDER)


def dedupe_place_revisions(revisions: DataFrame) -> DataFrame:
    """Each revision once, with the number of times it was delivered."""
    keys = ["revision_id", "place_id", "version", "change_type", "valid_from", "ingested_at"]
    return revisions.groupBy(*keys).agg(F.count(F.lit(1)).alias("deliveries"))


def write_deduplicated_feed(revisions: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Replace ``table`` with the deduplicated feed; a rerun rewrites it, never appends."""
    return materialize_table(dedupe_place_revisions(revisions), table, path)


def latest_revisions(revisions: DataFrame, exclude_removed: bool = False) -> DataFrame:
    """The newest revision of every place, with all its columns."""
    dd = deduplicated(revisions)
    if exclude_removed:
        dd = dd.where(F.col("change_type") != "removed")
    payload = [c for c in dd.columns if c not in ORDER + ["place_id"]]
    best = dd.groupBy("place_id").agg(F.max(F.struct(*ORDER, *payload)).alias("r"))
    return best.select("place_id", *[F.col(f"r.{c}").alias(c) for c in ORDER + payload])


def revision_filter(text: str = BRAND_TEXT, category: str = CATEGORY, country: str = COUNTRY):
    """The portfolio test applied to a revision's flat columns."""
    return (contains_lower(F.col("primary_name"), text) & (F.col("category") == F.lit(category))
            & (F.get(F.col("addresses"), 0).getField("country") == F.lit(country)))


def current_places(revisions: DataFrame) -> DataFrame:
    """Current state: latest revision per place unless that revision removed it."""
    latest = latest_revisions(revisions).where(F.col("change_type") != "removed")
    return latest.select("place_id", "version", "primary_name", "operating_status", "category",
                         F.get(F.col("addresses"), 0).getField("locality").alias("locality"),
                         "valid_from")


def place_history_intervals(revisions: DataFrame) -> DataFrame:
    """Validity interval of every non-removed revision (slowly changing dimension, type 2)."""
    dd = deduplicated(revisions).select("revision_id", "place_id", "version", "change_type",
                                        "primary_name", "operating_status", "valid_from")
    withnext = dd.withColumn("valid_to", F.lead("valid_from").over(by_place()))
    return withnext.where(F.col("change_type") != "removed").select(
        "revision_id", "place_id", "version", "primary_name", "operating_status", "valid_from",
        "valid_to", F.col("valid_to").isNull().alias("is_current"))


def write_history(revisions: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Replace ``table`` with the validity intervals; a rerun rewrites the whole history."""
    return materialize_table(place_history_intervals(revisions), table, path)


def median_second(revisions: DataFrame, accuracy: int = 1_000_000) -> dt.datetime | None:
    """Median ``valid_from`` of the deduplicated feed, rounded down to the second.

    Exact without gathering the column: an approximate quantile brackets
    the middle ranks, the rows below the bracket are counted, and only the
    distinct values inside the bracket (with their counts) reach the
    driver.
    """
    us = deduplicated(revisions).select(F.unix_micros("valid_from").alias("t")).where(F.col("t").isNotNull())
    n = us.count()
    if n == 0:
        return None
    eps = 2.0 / accuracy
    lo, hi = us.agg(F.percentile_approx("t", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy)
                    .alias("q")).first()["q"]
    below = us.where(F.col("t") < lo).count()
    window = us.where((F.col("t") >= lo) & (F.col("t") <= hi)).groupBy("t").count().orderBy("t").collect()
    ranks = [(n - 1) // 2 - below, n // 2 - below]
    values = []
    for k in ranks:
        seen = 0
        for row in window:
            seen += row["count"]
            if k < seen:
                values.append(row["t"])
                break
    mid = (values[0] + values[1]) / 2.0
    seconds = int(mid // 1_000_000)
    return dt.datetime.fromtimestamp(seconds, tz=dt.timezone.utc)


def places_as_of(revisions: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Each place's state at ``as_of``: its last revision by (valid_from, version, revision_id).

    A moment without a time zone is in UTC.  The default is the feed's median second.
    """
    if as_of is None:
        as_of = median_second(revisions)
    elif as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    micros = None if as_of is None else (as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    dd = deduplicated(revisions).where(F.unix_micros("valid_from") <= F.lit(micros).cast("long"))
    best = dd.groupBy("place_id").agg(F.max(F.struct(
        "valid_from", "version", "revision_id", "change_type", "primary_name",
        "operating_status", "category")).alias("r"))
    return best.where(F.col("r.change_type") != "removed").select(
        "place_id", F.col("r.version").alias("version"), F.col("r.primary_name").alias("primary_name"),
        F.col("r.operating_status").alias("operating_status"), F.col("r.category").alias("category"))


def _position_text() -> F.Column:
    return F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(),
                  F.concat_ws(" ", F.col("lon").cast("string"), F.col("lat").cast("string")))


COMPARED_FIELDS = ["primary_name", "operating_status", "category", "locality", "postcode", "position"]


def version_changes(revisions: DataFrame) -> DataFrame:
    """Fields that changed between consecutive revisions of a place, with old and new text."""
    dd = deduplicated(revisions)
    dd = with_point(dd.select("revision_id", "place_id", "version", "valid_from", "primary_name",
                              "operating_status", "category", "addresses", "geometry"),
                    "geometry", prefix="")
    cur = dd.select("place_id", *ORDER[:2], "revision_id", "primary_name", "operating_status", "category",
                    F.get(F.col("addresses"), 0).getField("locality").alias("locality"),
                    F.get(F.col("addresses"), 0).getField("postcode").alias("postcode"),
                    _position_text().alias("position"))
    w = by_place()
    lagged = cur.select("place_id", "version", F.row_number().over(w).alias("_rn"),
                        *[F.col(f).alias(f"new_{f}") for f in COMPARED_FIELDS],
                        *[F.lag(f).over(w).alias(f"old_{f}") for f in COMPARED_FIELDS])
    stacked = lagged.where(F.col("_rn") > 1).select(
        "place_id", "version",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"old_{f}").alias("old_value"),
                                     F.col(f"new_{f}").alias("new_value")) for f in COMPARED_FIELDS])
                  ).alias("c"))
    return stacked.where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value"))).select(
        "place_id", "version", "c.field", "c.old_value", "c.new_value")


def late_revisions(revisions: DataFrame, allowed: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Revisions ingested more than ``allowed`` after taking effect, flagged when overtaken."""
    dd = deduplicated(revisions).select("revision_id", "place_id", "version", "valid_from", "ingested_at")
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("valid_from")
    higher = Window.partitionBy("place_id").orderBy("version").rangeBetween(1, Window.unboundedFollowing)
    flagged = dd.withColumn("_first_higher", F.min("ingested_at").over(higher))
    return flagged.where(delay_us > F.lit(int(allowed.total_seconds() * 1_000_000))).select(
        "revision_id", "place_id", "version", (delay_us / F.lit(3.6e9)).alias("delay_hours"),
        F.coalesce(F.col("_first_higher") <= F.col("ingested_at"), F.lit(False)).alias("out_of_order"))


def status_transitions(revisions: DataFrame) -> DataFrame:
    """Counts of operating-status changes between consecutive revisions ('removed' as NULL)."""
    dd = deduplicated(revisions)
    status = F.when(F.col("change_type") == "removed", F.lit(None).cast("string")) \
        .otherwise(F.col("operating_status"))
    w = by_place()
    seq = dd.select("place_id", status.alias("to_status"), F.lag(status).over(w).alias("from_status"),
                    F.row_number().over(w).alias("_rn"))
    changed = seq.where((F.col("_rn") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("place_id").alias("places"))


def revisions_reconcile_places(revisions: DataFrame, places: DataFrame) -> DataFrame:
    """Places whose newest feed revision disagrees with the places table."""
    latest = latest_revisions(revisions).select("place_id", "change_type", "primary_name",
                                                "operating_status", "category")
    p = places.select(F.col("id").alias("place_id"), F.lit(True).alias("_present"),
                      F.col("names.primary").alias("p_name"),
                      F.col("operating_status").alias("p_status"),
                      F.col("categories.primary").alias("p_category"))
    j = latest.join(p, "place_id", "left")
    removed = F.col("change_type") == "removed"
    present = F.col("_present").isNotNull()
    differs = ~(F.col("primary_name").eqNullSafe(F.col("p_name"))
                & F.col("operating_status").eqNullSafe(F.col("p_status"))
                & F.col("category").eqNullSafe(F.col("p_category")))
    outcome = (F.when(~removed & ~present, F.lit("missing"))
               .when(removed & present, F.lit("not_removed"))
               .when(~removed & present & differs, F.lit("differs")))
    return j.select("place_id", outcome.alias("outcome")).where(F.col("outcome").isNotNull())


def compare_portfolio_to_feed(places: DataFrame, revisions: DataFrame) -> DataFrame:
    """Rows of the portfolio from places missing from, or extra to, the one rebuilt from the feed."""
    from floodline.operators.compare import compare_results
    feed_ids = deduplicated(revisions).select(F.col("place_id").alias("id")).distinct()
    expected = select_portfolio(places).select("id", "primary_name", "locality", "postcode") \
        .join(feed_ids, "id", "left_semi")
    latest = latest_revisions(revisions).where((F.col("change_type") != "removed") & revision_filter())
    actual = latest.select(F.col("place_id").alias("id"), "primary_name",
                           F.get(F.col("addresses"), 0).getField("locality").alias("locality"),
                           F.get(F.col("addresses"), 0).getField("postcode").alias("postcode"))
    return compare_results(actual, expected)


def moved_places(revisions: DataFrame, threshold_m: float = 50.0) -> DataFrame:
    """Revisions whose point moved more than ``threshold_m`` metres from the previous revision."""
    dd = deduplicated(revisions).select("revision_id", "place_id", "version", "valid_from",
                                        "change_type", "geometry")
    dd = with_point(dd, "geometry")
    dd = with_projection(dd, "lon", "lat", "mx", "my")
    w = by_place()
    seq = dd.select("revision_id", "place_id", "version", "change_type", "mx", "my",
                    F.lag("version").over(w).alias("from_version"),
                    F.lag("change_type").over(w).alias("prev_type"),
                    F.lag("mx").over(w).alias("pmx"), F.lag("my").over(w).alias("pmy"))
    comparable = seq.where((F.col("change_type") != "removed") & F.col("prev_type").isNotNull()
                           & (F.col("prev_type") != "removed")
                           & F.col("mx").isNotNull() & F.col("pmx").isNotNull())
    moved = comparable.withColumn("moved_m", F.hypot(F.col("mx") - F.col("pmx"), F.col("my") - F.col("pmy")))
    return moved.where(F.col("moved_m") > threshold_m).select(
        "place_id", "from_version", F.col("version").alias("to_version"), "revision_id", "moved_m")


def _months_held(revisions: DataFrame, water: DataFrame, name: str, radius: float):
    """Portfolio-matching places at every month's end, whether near the river, and the feed's months.

    Each revision holds from its valid_from until the next revision of the
    place (in (valid_from, version, revision_id) order); it counts in every
    month whose end instant falls inside that span.  The distance is computed
    once per matching revision, not once per month.
    """
    from floodline.plans.exposure import river_distances
    dd = deduplicated(revisions)
    key = Window.partitionBy("place_id").orderBy("valid_from", "version", "revision_id")
    spans = dd.withColumn("_next", F.lead("valid_from").over(key))
    matching = spans.where((F.col("change_type") != "removed") & revision_filter()) \
        .select("revision_id", "place_id", "valid_from", "_next", "geometry")
    pts = with_projection(with_point(matching, "geometry"), "lon", "lat", "px", "py") \
        .select(F.col("revision_id").alias("pid"), "place_id", "px", "py", "valid_from", "_next")
    near = river_distances(pts.select("pid", "px", "py"), water, radius, name) \
        .select("pid", F.lit(1).alias("near"))
    tagged = pts.join(near, "pid", "left")
    # month m is held when its end, the first instant of month m+1, lies in
    # (valid_from, next]: from the month of valid_from to the month before next
    bounds = dd.select(utc_date("valid_from").alias("day")).agg(
        F.trunc(F.min("day"), "month").alias("m0"), F.trunc(F.max("day"), "month").alias("m1")).first()
    last = F.lit(bounds["m1"]).cast("date")
    first_month = F.trunc(utc_date("valid_from"), "month")
    last_month = F.least(last, F.coalesce(F.add_months(F.trunc(utc_date("_next"), "month"), -1), last))
    held = tagged.select("place_id", "near", F.explode(F.when(
        last_month >= first_month,
        F.sequence(first_month, last_month, F.expr("interval 1 month")))).alias("month"))
    return held, bounds["m0"], bounds["m1"]


def monthly_exposure_counts(revisions: DataFrame, water: DataFrame, name: str = "Tevere",
                            radius: float = 10_000.0) -> DataFrame:
    """Portfolio-matching places, and those near the river, at the end of every feed month."""
    held, first, last = _months_held(revisions, water, name, radius)
    if first is None:
        return revisions.sparkSession.createDataFrame([], "month date, portfolio bigint, exposed bigint")
    months = revisions.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month"))
    counts = held.groupBy("month").agg(F.count(F.lit(1)).alias("portfolio"), F.count("near").alias("exposed"))
    return months.join(counts, "month", "left").select(
        "month", F.coalesce("portfolio", F.lit(0)).cast("bigint").alias("portfolio"),
        F.coalesce("exposed", F.lit(0)).cast("bigint").alias("exposed"))


def exposure_history_by_month(revisions: DataFrame, water: DataFrame, name: str = "Tevere",
                              radius: float = 10_000.0) -> DataFrame:
    """Places that came within ``radius`` of the river, or ceased to be, since the end of the month before."""
    held, _, last = _months_held(revisions, water, name, radius)
    by_month = Window.partitionBy("place_id").orderBy("month")
    exposed = held.where("near is not null").select(
        "place_id", "month", F.add_months("month", 1).alias("following"),
        F.lag("month").over(by_month).alias("before"), F.lead("month").over(by_month).alias("after"))
    entered = exposed.where(~F.col("before").eqNullSafe(F.add_months("month", -1))) \
        .select("month", "place_id", F.lit("entered").alias("movement"))
    left = exposed.where(~F.col("after").eqNullSafe(F.col("following")) & (F.col("following") <= F.lit(last).cast("date")))
    return entered.unionByName(left.select(F.col("following").alias("month"), "place_id", F.lit("left").alias("movement")))


# Reference SQL (DuckDB dialect) over a view named ``place_revisions``.

REVISION_DELIVERY_COUNTS_SQL = """
SELECT revision_id, any_value(place_id) AS place_id, any_value(version) AS version,
       any_value(change_type) AS change_type, any_value(valid_from) AS valid_from,
       any_value(ingested_at) AS ingested_at, count(*) AS deliveries
FROM place_revisions
GROUP BY revision_id
"""

LATE_REVISIONS_SQL = """
WITH r AS (SELECT DISTINCT revision_id, place_id, version, valid_from, ingested_at FROM place_revisions)
SELECT a.revision_id, a.place_id, a.version,
       epoch_us(a.ingested_at - a.valid_from) / 3600e6 AS delay_hours,
       EXISTS (SELECT 1 FROM r b WHERE b.place_id = a.place_id AND b.version > a.version
                                   AND b.ingested_at <= a.ingested_at) AS out_of_order
FROM r a
WHERE a.ingested_at - a.valid_from > INTERVAL 1 DAY
"""

STATUS_TRANSITIONS_SQL = """
WITH r AS (
  SELECT DISTINCT revision_id, place_id, version, valid_from,
         CASE WHEN change_type = 'removed' THEN NULL ELSE operating_status END AS status
  FROM place_revisions),
s AS (
  SELECT place_id, status AS to_status, lag(status) OVER w AS from_status, row_number() OVER w AS rn
  FROM r WINDOW w AS (PARTITION BY place_id ORDER BY version, valid_from, revision_id))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT place_id) AS places
FROM s
WHERE rn > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
"""

HISTORY_INTERVALS_SQL = """
WITH r AS (
  SELECT DISTINCT revision_id, place_id, version, change_type, primary_name, operating_status, valid_from
  FROM place_revisions),
w AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY place_id ORDER BY version, valid_from, revision_id) AS valid_to
  FROM r)
SELECT revision_id, place_id, version, primary_name, operating_status, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM w
WHERE change_type <> 'removed'
"""

AS_OF_MEDIAN_SQL = """
WITH r AS (
  SELECT DISTINCT revision_id, place_id, version, change_type, primary_name, operating_status, category, valid_from
  FROM place_revisions),
h AS (
  SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY valid_from DESC, version DESC, revision_id DESC) AS rn
  FROM r
  WHERE valid_from <= (SELECT date_trunc('second', median(valid_from)) FROM r))
SELECT place_id, version, primary_name, operating_status, category
FROM h
WHERE rn = 1 AND change_type <> 'removed'
"""

RECONCILE_SQL = """
WITH r AS (
  SELECT DISTINCT revision_id, place_id, version, change_type, primary_name, operating_status, category, valid_from
  FROM place_revisions),
l AS (
  SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY version DESC, valid_from DESC, revision_id DESC) AS rn
  FROM r),
p AS (
  SELECT id, names.primary AS p_name, operating_status AS p_status, categories.primary AS p_category
  FROM places),
j AS (
  SELECT l.place_id, l.change_type = 'removed' AS removed, p.id IS NOT NULL AS present,
         l.primary_name IS NOT DISTINCT FROM p.p_name
           AND l.operating_status IS NOT DISTINCT FROM p.p_status
           AND l.category IS NOT DISTINCT FROM p.p_category AS same
  FROM l LEFT JOIN p ON l.place_id = p.id
  WHERE l.rn = 1)
SELECT place_id,
       CASE WHEN NOT removed AND NOT present THEN 'missing'
            WHEN removed AND present THEN 'not_removed'
            WHEN NOT removed AND present AND NOT same THEN 'differs' END AS outcome
FROM j
WHERE (NOT removed AND NOT present) OR (removed AND present) OR (NOT removed AND present AND NOT same)
"""

PORTFOLIO_VS_FEED_SQL = """
WITH r AS (
  SELECT DISTINCT revision_id, place_id, version, change_type, primary_name, category,
         addresses[1].locality AS locality, addresses[1].postcode AS postcode,
         addresses[1].country AS country, valid_from
  FROM place_revisions),
l AS (
  SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY version DESC, valid_from DESC, revision_id DESC) AS rn
  FROM r),
e AS (
  SELECT id, names.primary AS primary_name, addresses[1].locality AS locality, addresses[1].postcode AS postcode
  FROM places
  WHERE contains(lower(names.primary), 'burgerama') AND categories.primary = 'fast_food_restaurant'
    AND addresses[1].country = 'IT' AND id IN (SELECT place_id FROM place_revisions)),
a AS (
  SELECT place_id AS id, primary_name, locality, postcode
  FROM l
  WHERE rn = 1 AND change_type <> 'removed' AND contains(lower(primary_name), 'burgerama')
    AND category = 'fast_food_restaurant' AND country = 'IT'),
c AS (
  SELECT id, primary_name, locality, postcode, sum(n) AS d
  FROM (SELECT *, 1 AS n FROM e UNION ALL SELECT *, -1 AS n FROM a)
  GROUP BY id, primary_name, locality, postcode)
SELECT CASE WHEN d > 0 THEN 'missing' ELSE 'extra' END AS side, id, primary_name, locality, postcode,
       CAST(abs(d) AS BIGINT) AS copies
FROM c
WHERE d <> 0
"""
