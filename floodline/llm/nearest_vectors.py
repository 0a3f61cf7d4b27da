"""Approximate nearest neighbours by inner product, with a navigable small-world graph per shard.

Vectors are dealt to shards.  Each shard keeps a hierarchy of graphs: the lowest
holds all its vectors, each higher one one in 32 of those below.  A search
starts among the few vectors at the top, walks towards the query, and goes down
a level from the best places found.  Links lead to near vectors in different
directions, so no two of them do the same work, and each vector also keeps a way
back from those that chose it.  A shard is one row of flat arrays.  Every query
visits every shard, and the results are merged.

Nearness by inner product also depends on length.  Each vector therefore gets one
more coordinate that brings all of a shard to the same length; the query's is 0,
so inner products stay as they are, and near vectors in the graph are near for queries too.

Links are chosen among the exact neighbours within the shard, found by products
of blocks: for shards of this size that costs less than searching the graph while it grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodline.llm.tables import prepare, written

#: Vectors in a shard, on average.
SHARD_VECTORS = 1 << 15
#: Queries that one task puts to a shard.
SLICE_QUERIES = 1 << 14
#: Links that a vector chooses; with the ways back it keeps twice as many.
LINKS = 32
CANDIDATES = 64
#: Places that a search keeps in view, and how many of them it visits at a time.
BEAM, STRIDE = 96, 16
ROWS = 512


def pair_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products row by row."""
    return np.einsum("ij,ij->i", one, other)


def neighbours(points: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """The ``count`` nearest other points of each point, nearest first, in blocks."""
    for at in range(0, len(points), ROWS):
        near = points[at:at + ROWS] @ points.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        best = np.argpartition(near, -count, axis=1)[:, -count:]
        order = np.argsort(-np.take_along_axis(near, best, 1), axis=1)
        yield at, np.take_along_axis(best, order, 1)


def spread_out(points: np.ndarray, near: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Marks the neighbours that each point links to, ``LINKS`` at most.

    The nearest ones are among them; each of the others is closer to the point than to those marked before it.
    """
    vectors = found[near]
    own = np.einsum("id,ijd->ij", points, vectors)
    between = vectors @ vectors.transpose(0, 2, 1)
    marked = np.zeros(near.shape, bool)
    for j in range(near.shape[1]):
        closest = np.where(marked[:, :j], between[:, j, :j], -np.inf).max(1, initial=-np.inf)
        marked[:, j] = (own[:, j] >= closest) & (marked.sum(1) < LINKS)
        marked[:, j] |= j < LINKS // 2
    return marked


def graph(points: np.ndarray) -> np.ndarray:
    """The links of every point, a row each; unused places hold the number of points."""
    n = len(points)
    links = np.full((n + 1, 2 * LINKS), n, np.int32)
    if n < 2:
        return links
    ends = []
    for at, near in neighbours(points, min(CANDIDATES, n - 1)):
        source, place = np.nonzero(spread_out(points[at:at + len(near)], near, points))
        ends.append(np.stack([source + at, near[source, place]]))
    source, target = np.concatenate(ends, axis=1)
    source, target = np.divmod(np.unique(np.concatenate([source * n + target, target * n + source])), n)
    order = np.lexsort((-pair_products(points[source], points[target]), source))
    source, target = source[order], target[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    kept = place < 2 * LINKS
    links[source[kept], place[kept]] = target[kept]
    return links


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The nearest points that each query finds from its starts, nearest first; the number of points fills gaps.

    All queries of a block take their steps together.
    """
    n, rows = len(links) - 1, np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True
    places = np.full((len(queries), 0), n)
    scores, visited = np.zeros(places.shape, np.float32), np.ones(places.shape, bool)
    fresh = starts
    while True:
        query, column = np.nonzero(~seen[rows, fresh])
        query, node = np.divmod(np.unique(query * (n + 1) + fresh[query, column]), n + 1)
        seen[query, node] = True
        column = np.arange(len(query)) - np.searchsorted(query, query)
        more = np.full((len(queries), max(column.max(initial=0) + 1, BEAM - places.shape[1])), n)
        near = np.full(more.shape, -np.inf, np.float32)
        more[query, column], near[query, column] = node, pair_products(queries[query], points[node])
        places, scores = np.hstack([places, more]), np.hstack([scores, near])
        visited = np.hstack([visited, near == -np.inf])
        best = np.argpartition(scores, -BEAM, axis=1)[:, -BEAM:]
        places, scores, visited = (np.take_along_axis(a, best, 1) for a in (places, scores, visited))
        open_scores = np.where(visited, -np.inf, scores)
        best = np.argpartition(open_scores, -STRIDE, axis=1)[:, -STRIDE:]
        ahead = np.where(np.take_along_axis(visited, best, 1), n, np.take_along_axis(places, best, 1))
        if (ahead == n).all():
            return np.take_along_axis(places, np.argsort(-scores, axis=1), 1)
        np.put_along_axis(visited, best, True, 1)
        fresh = links[ahead].reshape(len(queries), -1)


def level_sizes(n: int) -> list[int]:
    """How many of a shard's vectors each level holds, the lowest first."""
    sizes = [n]
    while sizes[-1] > BEAM:
        sizes.append(sizes[-1] // LINKS)
    return sizes


def unit_points(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled by the longest one's length, with a coordinate that brings each to length 1."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max()
    scaled /= np.sqrt(pair_products(scaled, scaled).max())
    rest = np.sqrt(np.maximum(0, 1 - pair_products(scaled, scaled)))
    return np.column_stack([scaled, rest]).astype(np.float32)


def find(points: np.ndarray, levels: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The nearest points of each query, from the top level down."""
    queries = queries / np.abs(queries).max(1, keepdims=True)
    queries = queries / np.sqrt(pair_products(queries, queries))[:, None]
    queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
    starts = np.tile(np.arange(len(levels[-1]) - 1), (len(queries), 1))
    for links in reversed(levels):
        found = walk(points, links, queries, starts)
        starts = np.where(found[:, :LINKS] < len(links) - 1, found[:, :LINKS], found[:, :1])
    return found


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def vector_index(vectors: DataFrame, id_col: str, vector_col: str, copies: int) -> DataFrame:
    """An index of all vectors, one row per shard.

    Equal vectors are one node, which keeps its ``copies`` smallest ids: no search for fewer
    results can need more.  Vectors of different widths lie in different shards.
    """
    by_vector = Window.partitionBy("vector").orderBy("id")
    nodes = usable_vectors(vectors, id_col, vector_col).distinct().withColumn("copy", F.row_number().over(by_vector))
    nodes = nodes.where(F.col("copy") <= copies).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    nodes = written(nodes.withColumn("spread", F.xxhash64("vector")), "distinct_vectors")
    shards = -(-nodes.count() // SHARD_VECTORS) or 1

    def built(key, rows):
        width, shard = (k.as_py() for k in key)
        rows = rows.sort_by("spread")  # a random order that a repeated run shares: each level is a beginning of it
        own = _matrix(rows.column("vector"), width)
        points = unit_points(own)
        levels = [graph(points[:size]).tobytes() for size in level_sizes(len(points))]
        return pa.table({"width": [width], "shard": [shard], "vectors": [own.astype(np.float64).tobytes()],
                         "ids": pa.array([rows.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
                         "levels": pa.array([levels], pa.list_(pa.binary()))})

    dealt = nodes.withColumns({"width": F.size("vector").cast("long"), "shard": F.pmod("spread", F.lit(shards))})
    return written(dealt.groupBy("width", "shard").applyInArrow(
        built, "width bigint, shard bigint, vectors binary, ids array<array<bigint>>, levels array<binary>"), "vector_index")


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of all rows whose vector can be compared."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by largest inner product.

    Returns ``query_id``, ``rank`` from 1, the found row's id and ``score``, the product in double
    precision; ties go to the smaller id.  A row is not its own result.  ``k`` can be up to 90.  Rows without
    an id, and vectors that are NULL, zero or hold a NULL or non-finite number, take no part; a query meets only
    vectors of its own width.  Rows that share an id count as one, with the larger product.
    """
    prepare(queries.sparkSession)
    index = vector_index(vectors, id_col, vector_col, k + 1)
    asked = written(usable_vectors(queries, id_col, vector_col).distinct().withColumn("width", F.size("vector").cast("long")), "queries")
    slices = -(-asked.count() // SLICE_QUERIES) or 1
    shards = index.select("width", F.col("shard").alias("shard"))
    asked = asked.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int")).join(shards, "width")
    index = index.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))

    def searched(shard, rows):
        found = {"query_id": [], "id": [], "score": []}
        if len(shard) and len(rows):
            shard = {name: shard.column(name)[0] for name in ("width", "vectors", "ids", "levels")}
            width = shard["width"].as_py()
            own = np.frombuffer(shard["vectors"].as_buffer(), np.float64).reshape(-1, width)
            points = unit_points(own)
            levels = [np.frombuffer(x.as_buffer(), np.int32).reshape(-1, 2 * LINKS) for x in shard["levels"]]
            ids = shard["ids"].as_py()
            asked_ids = rows.column("id").to_numpy()
            asked_vectors = _matrix(rows.column("vector"), width).astype(np.float64)
            for at in range(0, len(rows), ROWS // 4):
                block = asked_vectors[at:at + ROWS // 4]
                nodes = find(points, levels, block)
                for query, vector, near in zip(asked_ids[at:], block, nodes, strict=False):
                    near = near[near < len(own)]
                    scores = (own[near] * vector).sum(1)
                    best = sorted((-s, i) for s, node in zip(scores.tolist(), near.tolist(), strict=True)
                                  for i in ids[node] if i != query)[:k]
                    found["query_id"] += [query] * len(best)
                    found["score"] += [-s for s, _ in best]
                    found["id"] += [i for _, i in best]
        return pa.table({"query_id": pa.array(found["query_id"], pa.int64()), "id": pa.array(found["id"], pa.int64()),
                         "score": pa.array(found["score"], pa.float64())})

    keys = ["width", "shard", "slice"]
    results = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        searched, "query_id bigint, id bigint, score double")
    results = results.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
