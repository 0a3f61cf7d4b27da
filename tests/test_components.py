"""Connected components of long chains, all made up for the tests."""

import random

from floodline.operators.components import connected_components


def test_a_long_chain_needs_few_rounds(spark, monkeypatch):
    names = [f"{k:04d}" for k in range(1000)]
    random.Random(3).shuffle(names)
    rounds = []
    frame = type(spark.range(1))
    ended = frame.isEmpty
    monkeypatch.setattr(frame, "isEmpty", lambda rows: rounds.append(1) or ended(rows))
    nodes = spark.createDataFrame([(n,) for n in [*names, "alone"]], "node string")
    found = connected_components(nodes, spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string"))
    assert {tuple(r) for r in found.collect()} == {(n, "0000") for n in names} | {("alone", "alone")}
    assert 0 < len(rounds) <= 12
