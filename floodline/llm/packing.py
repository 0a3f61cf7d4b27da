"""Packing tokenized documents into sequences of a fixed number of tokens.

Tokenizing happens where the texts are.  Only the number of pieces per length
reaches the planner, at most one number per token of capacity.  The plan then
goes back to the pieces: a piece's rank among those of its length names its
sequence and its place there, so no piece passes through the driver and no
task sees all pieces of a common length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodline.llm.bin_completion import plan_sequences
from floodline.llm.tables import prepare, written
from floodline.llm.token_ids import TokenIds

CAPACITY = 4096
END_ID = 1

#: Kept between the tasks of a worker, by the tokenizer's definition.
_READY: dict[str, TokenIds] = {}


def _tokenize(definition: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition not in _READY:
            _READY[definition] = TokenIds(definition)
        words = _READY[definition]
        for batch in batches:
            rows, pieces, codes = [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = words.of(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    codes.append(ids[at:at + 4 * capacity])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array([p * capacity for p in pieces], pa.int64()),
                 pa.array([len(c) // 4 for c in codes], pa.int64()), pa.array(codes, pa.binary())],
                ["id", "piece", "start", "length", "ids"])
    return run


def tokenize(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, followed by ``end_id``, cut into pieces of ``capacity``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (the document's ids before
    the piece), ``length`` and ``ids``, the piece's ids as little-endian unsigned
    32-bit numbers.  A NULL or empty text is ``end_id`` alone.  The tokenizer
    must treat white space as a limit between tokens and drop it; its file is
    read on the driver, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    prepare(docs.sparkSession)
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_tokenize(definition, capacity, end_id),
                           f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def _places(lengths: dict[int, int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of equal places: its first (length, rank) key, first sequence and offset there."""
    seen = dict.fromkeys(lengths, 0)
    keys, firsts, offsets = [], [], []
    sequence = 0
    for held, times in plan_sequences(lengths, capacity):
        offset = 0
        for length in held:
            keys.append((length << 48) + seen[length])
            firsts.append(sequence)
            offsets.append(offset)
            seen[length] += times
            offset += length
        sequence += times
    order = np.argsort(np.array(keys, np.int64))
    return tuple(np.array(x, np.int64)[order] for x in (keys, firsts, offsets))


def _place(plan: tuple[np.ndarray, np.ndarray, np.ndarray]):
    keys, firsts, offsets = plan

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = (batch["length"].to_numpy() << 48) + batch["length_rank"].to_numpy(zero_copy_only=False)
            at = np.searchsorted(keys, key, "right") - 1
            columns = [c for c in batch.schema.names if c != "length_rank"]
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in columns] + [pa.array(firsts[at] + key - keys[at]), pa.array(offsets[at])],
                [*columns, "sequence_id", "offset"])
    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence and its place there; sequences hold at most ``capacity`` tokens.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns stay.
    Adds ``sequence_id`` (from 0) and ``offset``, gapless from 0.  Equal rows are
    pieces of their own.  An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    own = pieces.columns
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = written(pieces.withColumn("part", F.pmod(F.xxhash64(*own), F.lit(parts)).cast("int")), "pieces")
    sizes = rows.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    lengths = {r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    within = Window.partitionBy("length", "part").orderBy(*own)
    ranked = (rows.withColumn("row_in_part", F.row_number().over(within))
              .join(sizes.drop("n"), ["length", "part"])
              .select(*own, (F.col("earlier") + F.col("row_in_part") - 1).alias("length_rank")))
    schema = pieces.withColumns({c: F.lit(0).cast("long") for c in ("sequence_id", "offset")}).schema
    return ranked.mapInArrow(_place(_places(lengths, capacity)), schema)


def pack_tokens(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pack`` for wide pieces: only their lengths are sorted and placed, and all columns come back with the places."""
    rows = written(pieces.withColumn("piece_row", F.monotonically_increasing_id()), "tokens")
    places = pack(rows.select("piece_row", "length"), capacity).drop("length")
    return rows.join(places, "piece_row").drop("piece_row")
