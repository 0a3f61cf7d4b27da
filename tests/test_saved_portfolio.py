"""Exposure read from a saved portfolio, its monthly history, and counts by chosen levels."""

import os
from collections import Counter

import pytest

from floodline.plans import exposure, feed, summaries
from floodline.plans.portfolio import select_portfolio
from floodline.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return {t: read_table(spark, os.path.join(data_root, "odd"), t)
            for t in ("places", "water", "buildings", "place_revisions")}


def test_deleted_properties_are_gone_from_both_questions(tables):
    portfolio = select_portfolio(tables["places"])
    ask = lambda rows: {(r["question"], r["property_id"]) for r in exposure.saved_portfolio_exposure(
        rows, tables["water"], tables["buildings"], river_radius=50_000.0, building_radius=50_000.0).collect()}
    everything = ask(portfolio)
    victim = next(p for q, p in sorted(everything) if q == "building")
    assert ("river", victim) in everything
    assert ask(portfolio.where(portfolio["id"] != victim)) == {x for x in everything if x[1] != victim}


def test_history_adds_up_to_the_monthly_counts(tables):
    revisions, water = tables["place_revisions"], tables["water"]
    moves = Counter()
    for r in feed.exposure_history_by_month(revisions, water, radius=50_000.0).collect():
        moves[r["month"]] += 1 if r["movement"] == "entered" else -1
    exposed = 0
    months = feed.monthly_exposure_counts(revisions, water, radius=50_000.0).orderBy("month").collect()
    assert any(r["exposed"] for r in months)
    for r in months:
        exposed += moves[r["month"]]
        assert exposed == r["exposed"]


def test_counts_by_chosen_levels(tables):
    rows = [r.asDict() for r in select_portfolio(tables["places"]).select("country", "region", "locality", "postcode").collect()]
    for levels in (("postcode",), ("region", "postcode"), summaries.AREA_LEVELS):
        want = Counter()
        for r in rows:
            for k in range(len(levels) + 1):
                want[(*(r[c] if c in levels[:k] else None for c in summaries.AREA_LEVELS), k)] += 1
        got = {tuple(r)[:5]: r["properties"] for r in summaries.distribution_by_levels(tables["places"], levels).collect()}
        assert got == want
    with pytest.raises(ValueError):
        summaries.distribution_by_levels(tables["places"], ("region", "region"))
