"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph is hashed to a wide vector of counters, and a text's
fingerprint is their sum modulo powers of two.  The order of paragraphs does
not matter, and a paragraph is added or taken away by adding or subtracting
its vector, without the rest of the text.

The vector has two parts.  Its first numbers are hashes of the whole
paragraph; they tell texts apart.  The others count, for many random yes-or-no
questions, the paragraph's four-word pieces that answer yes.  Every run of four
words is a piece, so an inserted word changes only the pieces around it; a
shorter line is one piece.  Pieces that two texts share answer alike, so the correlation of these counts estimates the
share of common pieces.  Everything is built-in expressions and sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodline.llm.tables import prepare, written

#: A paragraph comes with the line break before it, which marks it as one.
PARAGRAPH = r"\n[^\n]+"
#: Looks ahead from each word, so pieces overlap.
PIECE = r"(?=(\S++(?:[^\S\n]++\S++){3}))\S++"
SHORT_LINE = r"(?dm)^[^\S\n]*+(\S++(?:[^\S\n]++\S++){0,2}+)[^\S\n]*+$"
PARAGRAPH_HASHES = 2
PIECE_HASHES = 2
#: Two counters of 31 bits share a number: no text that Spark can hold has more words than they count.
WIDTH, PACKED = 31, 2
#: Numbers that a piece's hash adds to, each asking other questions.
SHIFTS = 21
_ONES = sum(1 << WIDTH * k for k in range(PACKED))
_HALF = (1 << 32) - 1
_MOST = (1 << 62) - 1


def fingerprints(rows: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """The fingerprint of every text, an array of numbers: one row for each value of ``keys``.

    Rows with equal keys are taken as parts of one text.  NULL and empty texts
    have a fingerprint of zeros.
    """
    text = F.coalesce(text_col, F.lit(""))
    units = F.concat(F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(PARAGRAPH), F.lit(0)),
                     F.regexp_extract_all(text, F.lit(PIECE), F.lit(1)),
                     F.regexp_extract_all(text, F.lit(SHORT_LINE), F.lit(1)))
    spread = rows.select(*keys, F.explode_outer(units).alias("unit"))
    whole = F.startswith("unit", F.lit("\n"))
    hashes = {f"whole{k}": F.when(whole, F.xxhash64(F.lit(k), "unit")) for k in range(PARAGRAPH_HASHES)}
    hashes |= {f"piece{k}": F.when(~whole, F.xxhash64(F.lit(-k), "unit")) for k in range(PIECE_HASHES)}
    sums = [F.count("piece0")]
    for k in range(PARAGRAPH_HASHES):
        sums += [F.sum(F.col(f"whole{k}").bitwiseAND(F.lit(_HALF))), F.sum(F.shiftrightunsigned(f"whole{k}", 32))]
    for k in range(PIECE_HASHES):
        sums += [F.try_sum(F.shiftrightunsigned(f"piece{k}", by).bitwiseAND(F.lit(_ONES))) for by in range(SHIFTS)]
    return spread.select(*keys, *[h.alias(name) for name, h in hashes.items()]).groupBy(*keys).agg(
        F.array(*[F.coalesce(x, F.lit(0)).bitwiseAND(F.lit(_MOST)) for x in sums]).alias("fingerprint"))


def joined(one: Column, other: Column) -> Column:
    """The fingerprint of two texts' paragraphs together."""
    return F.zip_with(one, other, lambda a, b: (a + b).bitwiseAND(F.lit(_MOST)))


def without(whole: Column, part: Column) -> Column:
    """The fingerprint that is left when ``part``'s paragraphs are taken away."""
    return F.zip_with(whole, part, lambda a, b: (a - b).bitwiseAND(F.lit(_MOST)))


def _answers(print_: Column) -> Column:
    """For each question, by how much yes outweighs no among the pieces."""
    packed = F.slice(print_, 2 + 2 * PARAGRAPH_HASHES, SHIFTS * PIECE_HASHES)
    most = F.lit((1 << WIDTH) - 1)
    return F.flatten(F.transform(packed, lambda x: F.array(*[
        (F.shiftrightunsigned(x, WIDTH * k).bitwiseAND(most) * 2 - print_[0]).cast("double") for k in range(PACKED)])))


def likeness(one: Column, other: Column) -> Column:
    """About the share of four-word pieces that two fingerprints have in common, from 0 to 1."""
    def compared(both: Column) -> Column:
        def product(a: str, b: str) -> Column:
            return F.aggregate(F.zip_with(both[a], both[b], lambda x, y: x * y), F.lit(0.0), lambda t, x: t + x)
        size = F.sqrt(product("a", "a") * product("b", "b"))
        return F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), product("a", "b") / size))).otherwise(0.0)
    both = F.array(F.struct(_answers(one).alias("a"), _answers(other).alias("b")))
    return F.when(one == other, 1.0).otherwise(F.transform(both, compared)[0])


def as_text(print_: Column) -> Column:
    """A fingerprint in hexadecimal."""
    return F.array_join(F.transform(print_, lambda x: F.lower(F.hex(x))), "-")


def next_ids(docs: DataFrame, id_col: str) -> DataFrame:
    """Each id with the next larger one, and the largest with the smallest: ``id``, ``next_id``."""
    ids = docs.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    ranges = written(ids.repartitionByRange("id").withColumn("part", F.spark_partition_id()), "ordered_ids")
    # One row per range of ids is all that has to be in one place.
    firsts = ranges.groupBy("part").agg(F.min("id").alias("first"))
    firsts = firsts.select("part", F.coalesce(
        F.lead("first").over(Window.orderBy("part")),
        F.min("first").over(Window.partitionBy())).alias("next_first"))
    follow = F.lead("id").over(Window.partitionBy("part").orderBy("id"))
    return (ranges.withColumn("follow", follow).join(firsts, "part")
            .select("id", F.coalesce("follow", "next_first").alias("next_id")))


def edited_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text with an edited copy, whose second half comes from the next document.

    In the copy, the last half of the characters (rounded down) gives way to as
    many from the start of the next document in the order of ``id_col``; the
    first follows the last.  Returns one row per input row: ``id``, ``place``
    (1, 2, ... among the rows that share an id, by text), ``next_id``, ``text``
    and ``edited``.  NULL texts are empty.  The next id's first text counts; a
    row without an id has an empty one.  Whole texts are shuffled once; of the
    next document only the part that the copy needs travels.
    """
    prepare(docs.sparkSession)
    half = F.floor(F.length("text") / 2).cast("int")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    most = rows.groupBy("id").agg(F.max(half).alias("most"))
    needs = written(next_ids(docs, id_col).join(most, "id"), "next_ids")
    by_text = Window.partitionBy("id").orderBy("text")
    rows = rows.withColumns({"place": F.row_number().over(by_text), "before": F.lag(F.lit(1)).over(by_text)})
    starts = (rows.where("before is null").withColumnRenamed("id", "next_id").join(needs, "next_id")
              .select("id", "next_id", F.substr("text", F.lit(1), F.col("most")).alias("next_start")))
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half),
                      F.substr(F.coalesce("next_start", F.lit("")), F.lit(1), half))
    return rows.join(starts, "id", "left").select("id", "place", "next_id", "text", edited.alias("edited"))
