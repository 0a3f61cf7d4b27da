"""Each query against its reference SQL run by DuckDB over the same Parquet files.

Both the regular small tables and the odd copy (NULLs, repeated rows and
repeated keys) are compared, as multisets of rows.
"""

import math
import os

import duckdb
import pytest

from floodline.plans import feed, portfolio, summaries
from floodline.sources.tables import read_table

TABLES = ["places", "buildings", "water", "place_revisions"]

CASES = {
    "places_matching_name": (portfolio.filter_places_by_name, "places",
                             portfolio.PLACES_MATCHING_NAME_SQL),
    "places_by_category_country": (portfolio.filter_places_by_category_country, "places",
                                   portfolio.PLACES_BY_CATEGORY_COUNTRY_SQL),
    "portfolio_counts_by_area": (summaries.distribution_by_area, "places",
                                 summaries.PORTFOLIO_COUNTS_BY_AREA_SQL),
    "portfolio_counts_by_status_category": (summaries.status_by_category, "places",
                                            summaries.PORTFOLIO_COUNTS_BY_STATUS_CATEGORY_SQL),
    "category_use_counts": (summaries.category_distribution, "places", summaries.CATEGORY_USE_COUNTS_SQL),
    "locality_spellings": (summaries.locality_counts_normalised, "places", summaries.LOCALITY_SPELLINGS_SQL),
    "building_value_counts": (summaries.building_value_dictionary, "buildings",
                              summaries.BUILDING_VALUE_COUNTS_SQL),
    "water_value_counts": (summaries.water_value_dictionary, "water", summaries.WATER_VALUE_COUNTS_SQL),
    "building_height_labels": (summaries.building_height_band, "buildings",
                               summaries.BUILDING_HEIGHT_LABELS_SQL),
    "revision_delivery_counts": (feed.dedupe_place_revisions, "place_revisions",
                                 feed.REVISION_DELIVERY_COUNTS_SQL),
    "late_revisions": (feed.late_revisions, "place_revisions", feed.LATE_REVISIONS_SQL),
    "place_fields": (portfolio.scan_places, "places", portfolio.PLACE_FIELDS_SQL),
    "first_address_fields": (portfolio.flatten_place_addresses, "places", portfolio.FIRST_ADDRESS_FIELDS_SQL),
    "building_numeric_profile": (summaries.building_column_profile, "buildings",
                                 summaries.BUILDING_NUMERIC_PROFILE_SQL),
    "status_transitions": (feed.status_transitions, "place_revisions", feed.STATUS_TRANSITIONS_SQL),
    "history_intervals": (feed.place_history_intervals, "place_revisions", feed.HISTORY_INTERVALS_SQL),
    "state_at_median_time": (feed.places_as_of, "place_revisions", feed.AS_OF_MEDIAN_SQL),
    "feed_reconciled_with_places": (feed.revisions_reconcile_places, ("place_revisions", "places"),
                                    feed.RECONCILE_SQL),
    "portfolio_vs_feed": (feed.compare_portfolio_to_feed, ("places", "place_revisions"),
                          feed.PORTFOLIO_VS_FEED_SQL),
    "source_provenance": (summaries.source_provenance, ("places", "buildings", "water"),
                          summaries.SOURCE_PROVENANCE_SQL),
}


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if hasattr(value, "replace") and hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("case", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, case):
    job, tables, sql = CASES[case]
    tables = (tables,) if isinstance(tables, str) else tables
    df = job(*[read_table(spark, folder, t) for t in tables])
    actual = _rows(df.collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    result = con.execute(sql)
    expected_cols = [d[0] for d in result.description]
    expected = _rows(result.fetchall())
    assert expected_cols == df.columns
    assert actual == expected


def test_portfolio_vs_feed_reports_edited_names(spark, data_root):
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    # made-up edits for the test: the feed renames every other place, so the
    # portfolio rebuilt from it disagrees with the one built from places
    src = os.path.join(data_root, "odd")
    edited_dir = tempfile.mkdtemp(prefix="edited-feed-")
    rev = pq.read_table(os.path.join(src, "place_revisions.parquet"))
    names = rev.column("primary_name").to_pylist()
    ids = rev.column("place_id").to_pylist()
    renamed = [n + " Due" if n is not None and i is not None and sum(map(ord, i)) % 2 == 0 else n
               for n, i in zip(names, ids)]
    rev = rev.set_column(rev.schema.get_field_index("primary_name"), "primary_name",
                         pa.array(renamed, pa.string()))
    pq.write_table(rev, os.path.join(edited_dir, "place_revisions.parquet"))

    df = feed.compare_portfolio_to_feed(read_table(spark, src, "places"),
                                        read_table(spark, edited_dir, "place_revisions"))
    actual = _rows(df.collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW places AS SELECT * FROM read_parquet('{src}/places.parquet')")
    con.execute(f"CREATE VIEW place_revisions AS SELECT * FROM "
                f"read_parquet('{edited_dir}/place_revisions.parquet')")
    expected = _rows(con.execute(feed.PORTFOLIO_VS_FEED_SQL).fetchall())
    assert {r[0] for r in actual} == {"missing", "extra"}
    assert actual == expected
