"""A Merkle manifest of a dataset: one digest that vouches for every row, with proofs for single rows.

Every row is a leaf.  The leaves of a group (a source, say) are ordered by id, and
every three nodes in a row become one of the next level, which ends in the
group's root; the groups' roots, ordered by group, are joined in the same way.
To check a row, its siblings on the way up are enough.

No task sees a whole group.  The tree is cut into aligned subtrees of eight
levels, each built by one task and stored as one array of digests in van Emde
Boas order: the upper half of the levels comes first, then the subtrees below
it from left to right, each laid out in the same way.  A path through a subtree
thus stays within few memory pages, whatever their size, and places follow from
arithmetic alone.  The subtrees' roots are the leaves of the next tier.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodline.llm.tables import prepare, written

FANOUT = 3
LEVELS = 8
LEAVES = FANOUT ** LEVELS
BLOCK = "grp string, block bigint, size bigint, nodes binary, top string"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of some columns of a row.  Each enters with its length, so moved borders between values show."""
    def field(c):
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def tree_size(levels: int) -> int:
    """Nodes of a complete tree of that many levels."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of a depth (0: the root) lie in van Emde Boas order."""
    at = np.zeros(len(index), np.int64)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        depth -= upper
        levels -= upper
        tree, index = np.divmod(index, FANOUT ** depth)
        at += tree_size(upper) + tree * tree_size(levels)
    return at


def height(size: int) -> int:
    """Levels above ``size`` nodes until one is left, within one subtree."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size = -(-size // FANOUT)
        levels += 1
    return levels


def build(leaves: list[str], levels: int) -> np.ndarray:
    """The digests of a subtree with ``levels`` levels above its leaves, in van Emde Boas order."""
    nodes = np.zeros((tree_size(levels + 1), 32), np.uint8)
    for depth in range(levels, -1, -1):
        nodes[address(levels + 1, depth, np.arange(len(leaves)))] = np.frombuffer(
            bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, 32)
        leaves = [sha256("".join(leaves[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(leaves), FANOUT)]
    return nodes


def siblings(nodes: bytes, count: int, levels: int) -> list[list[str]]:
    """For each level above ``count`` leaves, each node's siblings: those to its left, ``|``, those to its right."""
    nodes = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    found = []
    for depth in range(levels, 0, -1):
        text = nodes[address(levels + 1, depth, np.arange(count))].tobytes().hex()
        found.append([text[64 * (i - i % FANOUT):64 * i] + "|" + text[64 * (i + 1):64 * (i - i % FANOUT + FANOUT)]
                      for i in range(count)])
        count = -(-count // FANOUT)
    return found


def paths(nodes: bytes, block: int, size: int, above: list[str]) -> list[list[str]]:
    """The siblings of each leaf of a subtree on its way to the root of the whole tree."""
    count = min(LEAVES, size - block * LEAVES)
    levels = siblings(nodes, count, height(size))
    return [[level[i // FANOUT ** k] for k, level in enumerate(levels)] + above for i in range(count)]


def fold(digest: str, path: list[str]) -> str:
    """The root that follows from a leaf's digest and its siblings."""
    for level in path:
        left, right = level.split("|")
        digest = sha256((left + digest + right).encode()).hexdigest()
    return digest


def placed(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's ``place`` in its group ``grp``, in the order of ``id``, and the group's ``size``."""
    order = ["grp", "id", "leaf"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = written(rows.withColumn("at", F.monotonically_increasing_id()), "ordered_leaves")
    rows = rows.withColumn("part", F.shiftright("at", 33))  # the partition's number is in the upper bits
    parts = rows.groupBy("grp", "part").agg(F.min("at").alias("first"), F.count("at").alias("n"))
    whole = Window.partitionBy("grp")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("grp", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(whole).alias("size"))
    return rows.join(parts, ["grp", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def subtrees(leaves: DataFrame) -> list[DataFrame]:
    """All subtrees over placed leaves, one table for each tier: ``grp, block, size, nodes, top``."""
    def grown(key, rows):
        grp, block = (k.as_py() for k in key)
        rows = rows.sort_by("place")
        size = rows.column("size")[0].as_py()
        levels = height(size)
        nodes = build(rows.column("leaf").to_pylist(), levels)
        return pa.table({"grp": [grp], "block": [block], "size": [size], "nodes": [nodes.tobytes()],
                         "top": [nodes[0].tobytes().hex()]})

    tiers = []
    while True:
        keyed = leaves.select("grp", F.expr(f"place div {LEAVES}").alias("block"), "size", "place", "leaf")
        tiers.append(written(keyed.groupBy("grp", "block").applyInArrow(grown, BLOCK), "subtrees"))
        unfinished = tiers[-1].where(F.col("size") > LEAVES)
        if unfinished.isEmpty():
            return tiers
        leaves = unfinished.select("grp", F.col("block").alias("place"), F.col("top").alias("leaf"),
                                   F.ceil(F.col("size") / LEAVES).alias("size"))


def roots(tiers: list[DataFrame]) -> DataFrame:
    """The root of each group: ``grp, root``."""
    found = [t.where(F.col("size") <= LEAVES).select("grp", F.col("top").alias("root")) for t in tiers]
    for more in found[1:]:
        found[0] = found[0].unionAll(more)
    return found[0]


def leaf_paths(blocks: DataFrame) -> DataFrame:
    """The way up from every leaf of some subtrees whose own way up is ``path``: ``grp, place, path``."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = paths(row["nodes"], row["block"], row["size"], row["path"])
                first = row["block"] * LEAVES
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["grp"]] * len(found), pa.string()),
                     pa.array(range(first, first + len(found)), pa.int64()),
                     pa.array(found, pa.list_(pa.string()))], ["grp", "place", "path"])
    return blocks.select("grp", "block", "size", "nodes", "path").mapInArrow(
        run, "grp string, place bigint, path array<string>")


def with_paths(tiers: list[DataFrame], crowns: DataFrame) -> DataFrame:
    """The lowest subtrees with the way up from their roots; ``crowns`` has that of each group's root: ``grp, path``."""
    below = None
    for tier in reversed(tiers):
        found = tier.where(F.col("size") <= LEAVES).join(crowns, "grp")
        if below is not None:
            found = found.unionByName(tier.where(F.col("size") > LEAVES).join(
                leaf_paths(below).withColumnRenamed("place", "block"), ["grp", "block"]))
        below = found
    return below


def audit(leaves: DataFrame, id_col: str, group_col: str) -> DataFrame:
    """The manifest's digests for every row, and whether the row as it is now still fits it.

    ``leaves`` has an id, a group, the row's digest ``leaf`` (see ``row_digest``) and
    ``claim``, the digest of the row as received or read again; NULL stands for a lost row and
    never fits.  Rows with a NULL group form the first group, those with a NULL id come first
    in theirs, and rows that share an id are ordered by digest.  Returns the id, the group, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256`` (of all siblings on the way up), ``folded_root``
    (from the claim and the siblings) and ``verified``.
    """
    prepare(leaves.sparkSession)
    # Group keys are never NULL and keep the order of the groups.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = written(placed(leaves.select(F.col(id_col).alias("id"), group.alias("grp"), "leaf", "claim")), "placed_leaves")
    tiers = subtrees(rows)
    subroots = roots(tiers)
    groups = written(placed(subroots.select(F.lit("").alias("grp"), F.col("grp").alias("id"), F.col("root").alias("leaf"))),
                     "placed_groups")
    top_tiers = subtrees(groups)
    no_path = F.array().cast("array<string>").alias("path")
    top_paths = leaf_paths(with_paths(top_tiers, roots(top_tiers).select("grp", no_path)))
    crowns = groups.select("place", F.col("id").alias("grp"), F.col("leaf").alias("subroot")).join(
        top_paths.select("place", "path"), "place").drop("place")
    whole = roots(top_tiers).first()
    blocks = with_paths(tiers, crowns.select("grp", "path")).join(crowns.select("grp", "subroot"), "grp").withColumn(
        "root", F.lit(whole["root"] if whole else None).cast("string"))

    id_type = leaves.schema[id_col].dataType.simpleString()
    schema = (f"id {id_type}, grp string, leaf string, subroot string, root string, proof_sha256 string, "
              "folded_root string, verified boolean")

    def checked(rows, block):
        rows, block = rows.sort_by("place"), block.to_pylist()[0]
        found = paths(block["nodes"], block["block"], block["size"], block["path"])
        claims = rows.column("claim").to_pylist()
        folded = [c and fold(c, path) for c, path in zip(claims, found, strict=True)]
        n = len(found)
        return pa.table({
            "id": rows.column("id"), "grp": rows.column("grp"), "leaf": rows.column("leaf"),
            "subroot": pa.array([block["subroot"]] * n), "root": pa.array([block["root"]] * n),
            "proof_sha256": [sha256("".join(path).replace("|", "").encode()).hexdigest() for path in found],
            "folded_root": pa.array(folded, pa.string()), "verified": [f == block["root"] for f in folded]})

    keyed = rows.withColumn("block", F.expr(f"place div {LEAVES}"))
    result = keyed.groupBy("grp", "block").cogroup(written(blocks, "subtree_paths").groupBy("grp", "block")).applyInArrow(
        checked, schema)
    back = F.when(F.col("grp") != "", F.substring("grp", 2, 2**31 - 1)).cast(leaves.schema[group_col].dataType)
    return result.withColumn("grp", back).withColumnsRenamed({"id": id_col, "grp": group_col})
