"""Near-duplicate groups by one-permutation MinHash.

Each text becomes the set of its distinct word shingles.  Texts with equal
sets collapse to one class first, so thousands of exact copies cost one row
from there on.  A single hash function splits its range into bins and keeps
the smallest shingle of each bin; an empty bin borrows from a bin that a fixed
random probe order names (optimal densification), so short texts get complete
signatures as well.  Bands of bins are the bucket keys.

A bucket's members are first compared with one centre, the class that meets
most others over all its buckets: the unedited original of a family of copies
has that place, so most families are joined after a number of comparisons that
is linear in the bucket.  Pairs whose signatures differ far too much are
dropped, all others are confirmed on the full shingle sets.

A family whose original is missing may hang together only by links between
copies.  Buckets that still hold several groups are therefore compared in full:
those with common members form a family, and the shingles that any two texts of
a family share are counted by matrix products.  Large families are cut into
chunks, and each pair of chunks is a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodline.llm.tables import prepare, written
from floodline.llm.words import PLACE, mix, shingle_sets
from floodline.operators.components import connected_components

SHINGLE_WORDS = 5
BANDS = 30
BAND_BINS = 5
#: Limits of a chunk of a family: texts, and characters unless a single text has more.
CHUNK_TEXTS = 1000
CHUNK_CHARS = 16 << 20
#: Shingles counted in one matrix product.
COLUMNS = 4096
#: A pair is dropped unread if its signatures agree in so many percent of the bins less than a link needs.
#: That is more than five standard deviations of the estimate.
SLACK = 20


def _probe_order(bins: int) -> np.ndarray:
    """For each bin, the order in which it looks for a filled bin to borrow from."""
    rng = np.random.Generator(np.random.PCG64(11))
    return np.argsort(rng.random((bins, bins)), axis=1)


def signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` minima per non-empty shingle set."""
    edges = np.array([(k << 64) // bins for k in range(bins)], dtype=np.uint64)
    out = np.zeros((len(sets), bins), np.uint64)
    filled = np.zeros((len(sets), bins), bool)
    for row, values in enumerate(sets):
        first = np.searchsorted(values, edges)
        filled[row] = first < np.append(first[1:], len(values))
        out[row] = values[np.minimum(first, len(values) - 1)]
    rows, cols = np.nonzero(~filled)
    order, step = _probe_order(bins), 0
    while len(rows):
        source = order[cols, step]
        found = filled[rows, source]
        out[rows[found], cols[found]] = out[rows[found], source[found]]
        rows, cols, step = rows[~found], cols[~found], step + 1
    return out


def _set_key(values: np.ndarray) -> bytes:
    """The name of a shingle set."""
    return np.array([mix(values).sum(dtype=np.uint64), mix(values ^ PLACE[9]).sum(dtype=np.uint64)], np.uint64).tobytes()


def _sketch(size: int, bands: int, band_bins: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size))
            some = [k for k, s in enumerate(sets) if len(s)]
            minima = signatures([sets[k] for k in some], bands * band_bins)
            keys = np.zeros((len(some), bands), np.uint64)
            for k in range(band_bins):
                keys += minima[:, k::band_bins] * PLACE[k]
            keys = mix(keys + np.arange(bands, dtype=np.uint64) * PLACE[band_bins]).view(np.int64)
            set_keys, buckets, marks = ([None] * len(sets) for _ in range(3))
            for row, k in enumerate(some):
                set_keys[k] = _set_key(sets[k])
                buckets[k] = keys[row]
                marks[k] = minima[row].astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(set_keys, pa.binary()), pa.array(buckets, pa.list_(pa.int64())),
                 pa.array(marks, pa.binary())],
                ["id", "n_shingles", "set_key", "buckets", "marks"])
    return run


def _confirm(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centre = None, None
        for batch in batches:
            hit = []
            names = batch.column(1).to_pylist()
            texts = batch.column(3)
            for row, members in enumerate(shingle_sets(batch.column(2), size)):
                if names[row] != last:  # rows come sorted by centre
                    last, centre = names[row], next(shingle_sets(texts.slice(row, 1), size))
                common = len(np.intersect1d(members, centre, assume_unique=True))
                hit.append(100 * common >= percent * (len(members) + len(centre) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["src", "dst"]).filter(pa.array(hit))
    return run


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((len(sets), len(sets)))
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - first)), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        out += has @ has.T
    return out.astype(np.int64)


def _linked_groups(size: int, percent: int):
    """The pairs of groups that any two texts of a piece of work link."""
    def run(table: pa.Table) -> pa.Table:
        keys, names = table["set_key"].to_pylist(), table["group"].to_pylist()
        # An id may have several texts; only the one with this class's set counts.
        some = {keys[k]: (names[k], x) for k, x in enumerate(shingle_sets(table["text"], size)) if len(x) and _set_key(x) == keys[k]}
        found = []
        if len({name for name, _ in some.values()}) > 1:
            order = {name: k for k, name in enumerate(sorted({name for name, _ in some.values()}))}
            group = np.array([order[name] for name, _ in some.values()])
            sets = [x for _, x in some.values()]
            common, length = common_shingles(sets), np.array([len(x) for x in sets])
            src, dst = np.nonzero((100 * common >= percent * (length[:, None] + length - common)) & (group[:, None] < group))
            called = list(order)
            found = [(called[a], called[b]) for a, b in set(zip(group[src].tolist(), group[dst].tolist()))]
        return pa.table({"src": pa.array([a for a, _ in found], pa.binary()), "dst": pa.array([b for _, b in found], pa.binary())})
    return run


def _alike(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = (np.array(batch.column(k).to_pylist(), f"V{BANDS * BAND_BINS}").view(np.uint8)
                        .reshape(batch.num_rows, BANDS * BAND_BINS) for k in (2, 3))
            yield batch.select([0, 1]).filter(pa.array(100 * (src == dst).sum(axis=1) >= least * BANDS * BAND_BINS))
    return run


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """The members (``set_key``) of every bucket that has several, with their number ``met``."""
    spread = classes.select("set_key", F.explode("buckets").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("met")).where("met > 1")
    return spread.join(shared, "bucket")


def first_pairs(members: DataFrame) -> DataFrame:
    """Pairs (``src``, ``dst``) of each bucket's members with the one that meets most others."""
    reach = members.groupBy("set_key").agg(F.sum("met").alias("reach"))
    ranked = members.join(reach, "set_key")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("reach", "set_key")).alias("top"))
    return (members.join(centres.select("bucket", F.col("top.set_key").alias("dst")), "bucket")
            .select(F.col("set_key").alias("src"), "dst").where("src <> dst").distinct())


def _links(pairs: DataFrame, classes: DataFrame, rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` that are similar enough, by signature first and then by the whole texts in ``rows``."""
    marks = classes.select("set_key", "marks")
    likely = written(
        pairs.join(marks.toDF("src", "src_marks"), "src").join(marks.toDF("dst", "dst_marks"), "dst")
        .select("src", "dst", "src_marks", "dst_marks")
        .mapInArrow(_alike(percent - SLACK), "src binary, dst binary"), "near_duplicate_likely")
    if likely.isEmpty():
        return likely
    wanted = likely.select(F.col("src").alias("set_key")).union(likely.select("dst")).distinct()
    named = classes.join(wanted, "set_key").select("id", "set_key")
    # An id may have several texts; only the one with this class's set counts.
    texts = written(
        rows.join(named, "id").groupBy("set_key", "id").agg(F.collect_set("text").alias("texts"))
        .select("set_key", F.explode("texts").alias("text")), "near_duplicate_texts")
    both = (likely.join(texts.toDF("src", "src_text"), "src").join(texts.toDF("dst", "dst_text"), "dst")
            .select("src", "dst", "src_text", "dst_text"))
    return written(both.mapInArrow(_confirm(shingle_words, percent), "src binary, dst binary"), "near_duplicate_links")


def remaining_links(members: DataFrame, groups: DataFrame, classes: DataFrame, rows: DataFrame,
                    shingle_words: int, percent: int) -> DataFrame:
    """Pairs (``src``, ``dst``) of groups with a link between their texts, from all buckets that hold several groups."""
    grouped = members.select("bucket", "set_key").join(groups, "set_key")
    several = (grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min("set_key").alias("dst"))
               .where("low <> high").select("bucket", "dst"))
    edges = written(members.join(several, "bucket").select(F.col("set_key").alias("src"), "dst").where("src <> dst").distinct(),
                    "near_duplicate_meetings")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    families = connected_components(nodes, edges).toDF("set_key", "family")
    named = families.join(groups, "set_key").join(classes.select("set_key", "id"), "set_key")
    texts = written(rows.join(named, "id").select("family", "set_key", "group", "text").distinct(), "near_duplicate_families")
    parts = texts.groupBy("family").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / CHUNK_TEXTS), F.ceil(F.sum(F.length("text")) / CHUNK_CHARS)).cast("int").alias("parts"))
    chunk, other = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int"), F.col("other")
    work = (texts.join(parts, "family").withColumn("chunk", chunk)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("family", F.least("chunk", other).alias("one"), F.greatest("chunk", other).alias("two"), "set_key", "group", "text"))
    return written(work.groupBy("family", "one", "two").applyInArrow(
        _linked_groups(shingle_words, percent), "src binary, dst binary").distinct(), "near_duplicate_group_links")


def _joined(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """``groups`` after joining those that ``edges`` connect."""
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    whole = connected_components(nodes, edges).withColumnRenamed("node", "group")
    return written(groups.join(whole, "group", "left").select("set_key", F.coalesce("component", "group").alias("group")),
                   "near_duplicate_groups")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``id_col``, ``n_shingles`` and
    ``component_id``, the smallest id that a chain of links reaches.  Words are
    split at ASCII white space, with A-Z lower-cased; a text of fewer than
    ``shingle_words`` words is one shingle.  NULL, empty and blank texts have
    no shingles and are linked with nothing.  Rows that repeat an id each get
    the group of their own text.  A NULL id is never a group's name unless the
    group has no other.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    sketches = written(rows.mapInArrow(
        _sketch(shingle_words, BANDS, BAND_BINS),
        f"id {id_type}, n_shingles long, set_key binary, buckets array<long>, marks binary"), "near_duplicate_sketches")
    classes = written(
        sketches.where("set_key is not null").groupBy("set_key")
        .agg(F.min("id").alias("id"), F.first("buckets").alias("buckets"), F.first("marks").alias("marks")),
        "near_duplicate_classes")
    members = written(_shared_buckets(classes), "near_duplicate_buckets")
    groups = classes.select("set_key", F.col("set_key").alias("group"))
    links = _links(written(first_pairs(members), "near_duplicate_pairs"), classes, rows, shingle_words, percent)
    groups = _joined(groups, links)
    groups = _joined(groups, remaining_links(members, groups, classes, rows, shingle_words, percent))

    named = groups.join(classes.select("set_key", "id"), "set_key")
    smallest = named.groupBy("group").agg(F.min("id").alias("component_id"))
    named_groups = named.join(smallest, "group").select("set_key", "component_id")
    return (sketches.select("id", "n_shingles", "set_key").join(named_groups, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id"))
                    .alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 80) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    All columns stay.  Texts without words are kept.  A row is known by its id and text
    together, so texts that share an id are judged each by itself; rows that repeat both are
    kept once.  Rows without an id cannot be told apart and are all kept.
    """
    row = F.struct(F.col(id_col).isNull().alias("unknown"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"))
    marked = docs.withColumn("near_duplicate_row", row)
    groups = near_duplicates(marked, "near_duplicate_row", text_col, percent)
    kept = groups.where(F.col("near_duplicate_row") == F.col("component_id")).select("near_duplicate_row").distinct()
    known = marked.where(F.col(id_col).isNotNull()).join(kept, "near_duplicate_row", "left_semi")
    return (known.dropDuplicates(["near_duplicate_row"]).drop("near_duplicate_row")
            .unionByName(docs.where(F.col(id_col).isNull())))
