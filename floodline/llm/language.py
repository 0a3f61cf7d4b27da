"""Language identification by prediction by partial matching.

Each language has a context tree over letter classes: counts of what follows
the last two, one or no classes.  A class that a context has not seen costs an
escape to the next shorter context, whose codes leave out what the longer one
would have coded.  Counts are gathered over all training texts and then
frozen, so the code length of every (context, class) is a table, and a text's
score is the exact number of bits that each language needs for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodline.llm.tables import prepare
from floodline.llm.words import BLOCK, text_bytes

CLASSES = 64
UNKNOWN = "und"

#: Class 0 is everything between words, 1 to 26 the letters a to z, and the rest
#: the bytes of other letters, whose 128 values share 37 classes.
_CLASS = np.zeros(256, np.int32)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = 27 + np.arange(128) % 37


def contexts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of the texts as codes of three classes in a row: (codes, texts in the block, their first codes).

    Repeated gaps carry no language and are left out.
    """
    data, limits = text_bytes(pc.utf8_lower(texts))
    symbols = _CLASS[data] if len(data) <= BLOCK else None
    for start in range(0, len(data), BLOCK):
        end = min(len(data), start + BLOCK)
        back = min(2, start)
        now = symbols if symbols is not None else _CLASS[data[start - back:end]]
        one, two = np.zeros_like(now), np.zeros_like(now)
        one[1:], two[2:] = now[:-1], now[:-2]
        a, b = np.searchsorted(limits, [start - back, end])
        first = limits[a:b] - (start - back)
        first = first[first < len(now)]
        one[first] = two[first] = 0
        two[first[first + 1 < len(now)] + 1] = 0
        codes = ((two * CLASSES + one) * CLASSES + now)[back:]
        kept = np.flatnonzero((now[back:] > 0) | (one[back:] > 0))
        if not len(kept):
            continue
        owner = np.searchsorted(limits, kept + start, "right") - 1
        change = np.flatnonzero(np.diff(owner, prepend=-1))
        yield codes[kept], owner[change], change


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        names = batch.column(0)
        for name in names.unique().to_pylist():
            total = totals.setdefault(name, np.zeros(CLASSES**3, np.int64))
            for codes, _, _ in contexts(batch.column(1).filter(pc.equal(names, name))):
                total += np.bincount(codes, minlength=CLASSES**3)
    for name, total in totals.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["lang", "code", "n"])


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each (context of two classes, class), from counts of the same shape."""
    shape = (CLASSES, CLASSES, CLASSES)
    chance = np.full(CLASSES, 1 / CLASSES)
    levels = [counts.reshape(shape).sum((0, 1)), counts.reshape(shape).sum(0), counts.reshape(shape)]
    for n in levels:
        lower = np.broadcast_to(chance, n.shape)
        total, kinds = n.sum(-1, keepdims=True), (n > 0).sum(-1, keepdims=True)
        unseen = np.where(n > 0, 0, lower)
        left = unseen.sum(-1, keepdims=True)
        escape = np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0)
        escape = np.where(total == 0, 1, escape)
        known = n * (1 - escape) / np.maximum(total, 1)
        chance = known + escape * unseen / np.where(left > 0, left, 1)
    return -np.log2(chance).astype(np.float32).reshape(-1)


class Languages:
    """Frozen code lengths of every language that the training texts name."""

    def __init__(self, names: list[str], bits: np.ndarray):
        self.names = names
        self.bits = bits  # one row per (context, class), one column per language


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> Languages:
    """Count the contexts of all texts that name a language.

    The counts that reach the driver are bounded by the number of classes and
    languages.  Without any labelled text nothing can be recognised.
    """
    prepare(docs.sparkSession)
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null")
    found = (labelled.mapInArrow(_count, "lang string, code long, n long")
             .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(found["lang"].unique())
    bits = np.zeros((CLASSES**3, len(names)), np.float32)
    for k, name in enumerate(names):
        own = found[found["lang"] == name]
        counts = np.zeros(CLASSES**3)
        counts[own["code"]] = own["n"]
        bits[:, k] = code_lengths(counts)
    return Languages(names, bits)


def _score(model: Languages):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = model.value.bits
        names = np.array([*model.value.names, UNKNOWN], object)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            total = np.zeros((len(texts), bits.shape[1]))
            letters = np.zeros(len(texts), np.int64)
            for codes, owner, first in contexts(texts):
                total[owner] += np.add.reduceat(bits[codes], first, axis=0, dtype=np.float64)
                letters[owner] += np.diff(first, append=len(codes))
            spoken = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            if not bits.shape[1]:
                best, score, each = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
            else:
                best = np.where(spoken, total.argmin(1), -1)
                least = total.min(1, keepdims=True)
                score = np.where(spoken, 1 / np.exp2(np.maximum(least - total, -1000)).sum(1), 0.0)
                each = np.where(spoken, least[:, 0] / np.maximum(letters, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score), pa.array(each)],
                [*batch.schema.names[:-1], "lang_pred", "score", "bits_per_letter"])
    return run


def identify_languages(docs: DataFrame, model: Languages, text_col: str = "text",
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole text.

    Returns the columns ``keep`` with ``lang_pred``, ``score`` (the probability
    of that language among those learned) and ``bits_per_letter``.  A text that
    is NULL or has no letter, and any text when no language was learned, is
    ``und`` with score 0.  Of languages with equal code lengths, the first name wins.
    """
    prepare(docs.sparkSession)
    rows = docs.select(*keep, F.col(text_col).alias("text to score"))
    schema = rows.drop("text to score").schema
    for name, kind in (("lang_pred", "string"), ("score", "double"), ("bits_per_letter", "double")):
        schema = schema.add(name, kind)
    return rows.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), schema)


def keep_known_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Drop documents in none of the languages that the corpus itself names.

    A document goes if it has no letter, or if every learned language needs
    more bits per letter than a code that knows nothing would.  All columns stay.
    """
    model = learn_languages(docs, lang_col, text_col)
    whole = docs.select(F.struct("*").alias("document"), F.col(text_col).alias("text"))
    judged = identify_languages(whole, model, keep=("document",))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("bits_per_letter") <= float(np.log2(CLASSES)))
    return judged.where(known).select("document.*")
