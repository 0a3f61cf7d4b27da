"""Repaired positions and chains against plain versions on the odd tables."""

import os
import statistics

import pytest
from pyspark.sql import functions as F

from floodline.functions.text import fold_name
from floodline.plans.chains import chain_portfolios, whole_word_parts
from floodline.plans.positions import exact_medians, repair_place_positions
from floodline.sources.tables import read_table
from floodline.sources.wkb import with_point
from tests.conftest import wkb_point


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def good(lon, lat):
    return lon is not None and 6 <= lon <= 19 and 35 <= lat <= 48


def test_repairs_match_plain_version_and_keep_good_positions(spark, odd, tmp_path):
    places, revisions = read_table(spark, odd, "places"), read_table(spark, odd, "place_revisions")
    some = with_point(places.where("id < '1'")).where("lon is not null").select("id", "lon", "lat").collect()
    exchanged = spark.createDataFrame([(r["id"], wkb_point(r["lat"], r["lon"])) for r in some], "id string, exchanged binary")
    places = places.join(exchanged, "id", "left").withColumn("geometry", F.coalesce("exchanged", "geometry")).drop("exchanged")
    path = str(tmp_path / "places")
    found = {r["id"]: tuple(r)[1:] for r in repair_place_positions(places, revisions, path).collect()}
    past, towns, want = {}, {}, {}
    for r in with_point(revisions).collect():
        if good(r["lon"], r["lat"]):
            key = (r["valid_from"], r["version"], r["revision_id"])
            past.setdefault(r["place_id"], []).append((key, r["lon"], r["lat"]))
    rows = with_point(places).collect()

    def town(r):
        first = (r["addresses"] or [None])[0]
        if first and first["locality"] is not None and first["region"] is not None:
            return first["locality"].strip(" ").lower(), first["region"]

    for r in rows:
        if good(r["lon"], r["lat"]) and town(r):
            towns.setdefault(town(r), []).append((r["lon"], r["lat"]))
    for r in rows:
        if good(r["lon"], r["lat"]):
            continue
        if good(r["lat"], r["lon"]):
            want[r["id"]] = ("swapped", r["lat"], r["lon"])
        elif r["id"] in past:
            want[r["id"]] = ("history", *max(past[r["id"]])[1:])
        elif town(r) in towns:
            want[r["id"]] = ("town", *map(statistics.median, zip(*towns[town(r)], strict=True)))
        else:
            want[r["id"]] = ("none", None, None)
    assert {m for m, *_ in want.values()} >= {"swapped", "history", "town"}
    assert found == want
    written = {r["id"]: r for r in with_point(spark.read.parquet(path), prefix="new_").collect()}
    assert written.keys() == {r["id"] for r in rows}
    for r in rows:
        new = written[r["id"]]
        if r["id"] in found and found[r["id"]][0] != "none":
            assert (new["new_lon"], new["new_lat"]) == found[r["id"]][1:]
        else:
            assert new["geometry"] == r["geometry"]
        assert new["names"] == r["names"] and new["addresses"] == r["addresses"]


def test_exact_medians(spark):
    groups = {"odd": [3.0, 1.0, 2.0], "even": [1.0, 2.0, 4.0, 9.0], "same": [5.0] * 4, "far": [0.0, 0.0, 100.0, 100.0], "one": [-7.5]}
    table = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, value double")
    assert dict(map(tuple, exact_medians(table, ["k"]).collect())) == {k: statistics.median(v) for k, v in groups.items()}


def test_whole_word_parts_end_at_letters_and_digits():
    lengths = list(range(1, 30))
    parts = whole_word_parts("bar (n.2)", lengths)
    assert {"bar", "bar (n", "n", "2", "(n.2)", "n.2", "bar (n.2)"} <= parts
    assert not {"b", "ba", "ar", "r (n.2)"} & parts
    assert whole_word_parts("hamburgeramania", [9]) == set()


def test_chains_match_every_pair_of_names(spark, odd):
    places = read_table(spark, odd, "places").where(F.length("names.primary") < 200)
    names = {r["id"]: fold_name(r["n"]) for r in places.select("id", F.col("names.primary").alias("n")).collect() if fold_name(r["n"])}
    held = list(names.values())
    chains = {n for n in held if held.count(n) >= 3}
    want = set()
    for place, name in names.items():
        for chain in chains:
            at = name.find(chain)
            while at >= 0:
                end = at + len(chain)
                if (at == 0 or not name[at - 1].isalnum()) and (end == len(name) or not name[end].isalnum()):
                    want.add((chain, place, chain == name))
                at = name.find(chain, at + 1)
    found = [tuple(r) for r in chain_portfolios(places, min_places=3).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert {exact for *_, exact in want} == {True, False}
