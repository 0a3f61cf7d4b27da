"""Finding benchmark passages in documents by greedy string tiling.

Runs of five words that a document shares with the benchmark are the seeds.
A document with seeds is compared with the items they come from: the longest
run of words common to both is marked in both, then the longest run among the
words still free, until none of five words is left.  The share of an item's
words that ends up marked does not depend on the order of its parts, so a
passage counts even if its sentences were rearranged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodline.llm.tables import prepare
from floodline.llm.words import PUNCTUATION, mix, runs, word_hashes

SEED_WORDS = 5
COVERAGE = 0.5
#: Text of benchmark items held by the tasks at a time; a larger benchmark takes several passes.
BLOCK_CHARS = 32 << 20
_FILTER_BITS = 22
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _windows(words: np.ndarray, free: np.ndarray, size: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and running hashes of all windows of ``size`` free words.

    Each hash is moved to the same place, ``reach``, so equal windows are equal
    wherever they start.
    """
    used = np.concatenate([[0], np.cumsum(~free)])
    start = np.flatnonzero(used[size:] == used[:-size])
    place = np.cumprod(np.full(reach + 1, _BASE), dtype=np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * place[:len(words)], dtype=np.uint64)])
    return start, (total[start + size] - total[start]) * place[reach - start]


def tile(doc: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in ``doc``, start in ``item``, words) of at least ``least`` words, longest first."""
    doc_free, item_free = np.ones(len(doc), bool), np.ones(len(item), bool)
    tiles: list[tuple[int, int, int]] = []
    longest = min(len(doc), len(item))
    reach = max(len(doc), len(item))

    def common(size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts in both of the free windows of ``size`` words that they share."""
        at_doc, in_doc = _windows(doc, doc_free, size, reach)
        at_item, in_item = _windows(item, item_free, size, reach)
        _, a, b = np.intersect1d(in_doc, in_item, return_indices=True)
        return at_doc[a], at_item[b]

    while longest >= least:
        low, high = least - 1, longest
        while low < high:  # a common run of some length contains shorter ones
            middle = (low + high + 1) // 2
            if len(common(middle)[0]):
                low = middle
            else:
                high = middle - 1
        longest = low
        if longest < least:
            break
        for a, b in zip(*common(longest), strict=True):
            if doc_free[a:a + longest].all() and item_free[b:b + longest].all():
                doc_free[a:a + longest] = item_free[b:b + longest] = False
                tiles.append((int(a), int(b), longest))
    return tiles


class Benchmark:
    """A block of benchmark items with an index of their seeds."""

    def __init__(self, ids: list, texts: list[str | None]):
        words, limits = word_hashes(pa.array(texts, pa.string()), PUNCTUATION)
        self.ids = ids
        self.items = [words[a:b] for a, b in zip(limits[:-1], limits[1:], strict=True)]
        seeds = [runs(item, SEED_WORDS) for item in self.items]
        owner = np.repeat(np.arange(len(ids)), [len(s) for s in seeds])
        seeds = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner = seeds[order], owner[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def found_in(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float, int]]:
        """(row, item, covered share, number of tiles) wherever enough of an item is in a text."""
        words, limits = word_hashes(texts, PUNCTUATION)
        seeds = runs(words, SEED_WORDS)
        at = np.flatnonzero(self.maybe[seeds >> np.uint64(64 - _FILTER_BITS)])
        row = np.searchsorted(limits, at, "right") - 1
        low, high = (np.searchsorted(self.seeds, seeds[at], side) for side in ("left", "right"))
        inside = (high > low) & (at + SEED_WORDS <= limits[row + 1])
        at, row, low, high = at[inside], row[inside], low[inside], high[inside]
        for k in np.unique(row):
            own = np.flatnonzero(row == k)
            met: dict[int, list[int]] = {}
            for start, a, b in zip(at[own].tolist(), low[own].tolist(), high[own].tolist(), strict=True):
                for item in set(self.owner[a:b].tolist()):
                    met.setdefault(item, []).append(start)
            for item, starts in sorted(met.items()):
                shared = self._shared(words, np.array(starts))
                tiles = tile(shared, self.items[item])
                share = sum(n for _, _, n in tiles) / len(self.items[item])
                if share >= coverage:
                    yield int(k), item, share, len(tiles)

    @staticmethod
    def _shared(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The document's words that lie in seeds, with a word that is in no text where others were left out."""
        covered = np.unique((starts[:, None] + np.arange(SEED_WORDS)).ravel())
        gaps = np.flatnonzero(np.diff(covered) > 1) + 1
        return np.insert(words[covered], gaps, mix(gaps.astype(np.uint64) + _BASE))


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size, read one after the other."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.select(id_col, text_col).toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield Benchmark(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Benchmark(ids, texts)


def _report(block, coverage: float, item_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(block.value.found_in(batch.column(1), coverage))
            rows, items, shares, tiles = zip(*found, strict=True) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 pa.array([block.value.ids[k] for k in items], item_type),
                 pa.array(shares, pa.float64()), pa.array(tiles, pa.int32())], ["id", "item", "coverage", "tiles"])
    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item's words.

    Returns one row per document and item found in it: ``id_col``, ``item_col``,
    ``coverage`` (0 to 1) and ``tiles``, the number of separate runs.  Case and
    punctuation do not count.  NULL or empty texts and items of fewer than five
    words match nothing; repeated rows are reported each.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    spark = docs.sparkSession
    prepare(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind, item_kind = rows.schema["id"].dataType, benchmark.schema[item_col].dataType
    schema = f"id {kind.simpleString()}, item {item_kind.simpleString()}, coverage double, tiles int"
    found = spark.createDataFrame([], schema)
    for block in _blocks(benchmark, item_col, item_text_col):
        work = _report(spark.sparkContext.broadcast(block), coverage, to_arrow_type(item_kind))
        found = found.unionByName(rows.mapInArrow(work, schema))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def _clean(block, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            clean[[row for row, *_ in block.value.found_in(batch.column(1), coverage)]] = False
            yield batch.filter(pa.array(clean))
    return run


def drop_benchmark_passages(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text") -> DataFrame:
    """Keep the documents, with all columns, that hold less than ``coverage`` of every benchmark item."""
    spark = docs.sparkSession
    prepare(spark)
    rows = docs.select(F.struct("*").alias("document"), F.col(text_col).alias("text"))
    for block in _blocks(benchmark, item_col, item_text_col):
        rows = rows.mapInArrow(_clean(spark.sparkContext.broadcast(block), coverage), rows.schema)
    return rows.select("document.*")
