"""Chains of places: every name that several places share, with all places trading under it."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodline.functions.text import normalise_name
from floodline.session import checkpoint_dir


def whole_word_parts(name: str, lengths: list[int]) -> set[str]:
    """The parts of ``name`` of the given lengths with a word border at both ends.

    A border is an end of the name, or a neighbour outside the part that is neither letter nor digit.
    """
    starts = [i for i in range(len(name)) if not i or not name[i - 1].isalnum()]
    ends = {i for i in range(1, len(name) + 1) if i == len(name) or not name[i].isalnum()}
    return {name[i:i + n] for i in starts for n in lengths if i + n in ends}


def chain_portfolios(places: DataFrame, min_places: int = 2) -> DataFrame:
    """Every chain with the places that belong to it: ``chain, place_id, exact``.

    A chain is a normalised name that at least ``min_places`` places hold; a place belongs to
    it if its own normalised name contains the chain's as whole words.  ``exact`` is
    true where the names are equal.  All chains are looked up at once: each different name is cut into its
    parts between word borders, and the parts are joined with the chains' names.
    """
    checkpoint_dir(places.sparkSession)
    named = places.select(F.col("id").alias("place_id"), normalise_name("names.primary").alias("name")).where(
        F.length("name") > 0).checkpoint()
    names = named.groupBy("name").agg(F.count("place_id").alias("n")).checkpoint()
    chains = names.where(F.col("n") >= min_places).select(F.col("name").alias("chain"))
    # There are no more different lengths than the longest name has letters.
    lengths = sorted(r[0] for r in chains.select(F.length("chain")).distinct().collect())

    def cut(batches):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                parts = list(whole_word_parts(name, lengths))
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(parts), pa.string()), pa.array(parts, pa.string())],
                                                 ["name", "chain"])

    members = names.select("name").mapInArrow(cut, "name string, chain string").join(chains, "chain")
    return members.join(named, "name").select("chain", "place_id", (F.col("chain") == F.col("name")).alias("exact"))
