"""Connected components of an edge list, as iterative DataFrame joins.

Min-label propagation with hooking and pointer jumping: every node starts with
its own id as label; each round gives the smallest label among a node's
neighbours to the node and to the node that its label names, so that whole
groups join at once, and then replaces each label by its label's label.  A long
terrace of touching buildings needs few rounds rather than one per link.  Every round is checkpointed to
the session's checkpoint folder, which cuts the lineage and lets a lost
executor recompute from the last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodline.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``
    (either direction is enough).  Returns ``node, component``.  Labels only
    ever fall, so the rounds end by themselves, and they run until a round
    changes nothing.
    """
    checkpoint_dir(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"),
                                                               F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        met = both.join(labels.withColumnRenamed("node", "dst"), "dst") \
            .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("nl"))
        offers = labels.join(met, "node", "left").select("node", F.inline(F.array(
            F.struct(F.col("node").alias("to"), F.col("label").alias("before"), F.least("label", "nl").alias("label")),
            F.struct(F.col("label").alias("to"), F.lit(None).alias("before"), F.least("label", "nl").alias("label")))))
        step = offers.groupBy(F.col("to").alias("node")).agg(F.max("before").alias("before"), F.min("label").alias("label"))
        jumped = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left") \
            .select(F.col("a.node").alias("node"), F.col("a.before").alias("before"),
                    F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        jumped = jumped.checkpoint()
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("before")).isEmpty():
            return labels.select("node", F.col("label").alias("component"))
