"""Grouping spelling variants: each word with the frequent word that it probably stands for.

Words one edit apart are found through an index of grams of variable length.
A gram starts with two letters and takes in more while it is frequent among
the words, so common beginnings don't fill long lists.  One edit changes only
the grams near it.  Each word has a bound on how many that can be, and one more
than the bound of its rarest grams are enough to meet every near word in a
list; the longer lists need no merging.  What lies beyond an unchanged gram,
seen from the edit, is unchanged too, so lists are kept by the gram together
with that side of the word.  Every pair that meets is then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodline.llm.tables import prepare, written

#: A letter: A-Z and the range of Western accented letters, with the two signs between them.
LETTER = "A-Za-zÀ-ÿ"
RUN = re.compile(f"[{LETTER}]+")
GAP = re.compile(f"[^{LETTER}]")
PART = 1 << 20
#: A task keeps this many different words before it hands their counts on.
COUNTED = 200_000
#: A gram is frequent if more than one of this many positions in words holds it.
FREQUENT_SHARE = 5_000


def text_parts(text: str) -> Iterator[str]:
    """The text in pieces of about a million characters that cut no word."""
    at = 0
    while at < len(text):
        gap = GAP.search(text, min(len(text), at + PART))
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 6) -> DataFrame:
    """How often each word of at least ``min_length`` letters occurs: ``word``, ``n``.

    A word is a run of letters, as long as possible, with A-Z lower-cased.  NULL
    and empty texts have none.
    """
    prepare(docs.sparkSession)

    def count(batches):
        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                for part in text_parts(text.as_py() or ""):
                    found.update(w for w in RUN.findall(part.encode().lower().decode()) if len(w) >= min_length)
                    if len(found) > COUNTED:
                        yield rows(found)
                        found.clear()
        yield rows(found)

    def rows(found):
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counts = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """Grams of 2 to ``longest`` letters that many words hold, with their counts.

    For each length at most ``FREQUENT_SHARE`` grams can be that frequent, whatever the number of words.
    """
    marked = words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("word"))
    positions = marked.agg(F.sum(F.length("word"))).first()[0] or 0
    starts = marked.select("word", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("at"))
    grams = starts.select(F.explode(F.array(*[
        F.when(F.col("at") + size - 1 <= F.length("word"), F.substr("word", F.col("at"), F.lit(size)))
        for size in range(2, longest + 1)])).alias("gram"))
    counts = grams.where("gram is not null").groupBy("gram").count()
    return dict(map(tuple, counts.where(F.col("count") > positions / FREQUENT_SHARE).collect()))


def lists_of(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The lists of the index in which ``word`` meets every word one edit away."""
    text = f"^{word}$"
    grams, reach = [], 0
    for start in range(len(text) - 1):
        end = start + 2
        while end < len(text) and end - start < longest and text[start:end] in frequent:
            end += 1
        if end > reach:  # otherwise an earlier gram holds this one
            grams.append((start, end))
            reach = end
    # An edit of letter i can change the grams that end from i + 1 to i + longest.
    affected, last = 0, 0
    for first, (_, end) in enumerate(grams):
        while last < len(grams) and grams[last][1] < end + longest:
            last += 1
        affected = max(affected, last - first)
    rarest = sorted(grams, key=lambda g: (frequent.get(text[g[0]:g[1]], 0), text[g[0]:g[1]], g[0]))[:affected + 1]
    return [text[:end] for _, end in rarest if end < len(text)] + [text[start:] for start, _ in rarest if start]


def near_words(counts: DataFrame, min_length: int = 6) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    ``counts`` has distinct words of at least ``min_length`` letters (2 or more) and their
    counts ``n``.  Returns ``word``, ``near`` and ``near_n``.
    """
    # Two words one edit apart share a gram if the longest gram is at most half of the shortest word with its marks.
    longest = (min_length + 2) // 2
    frequent = frequent_grams(counts, longest)

    def spread(batches):
        for batch in batches:
            found = [lists_of(word, frequent, longest) for word in batch.column(0).to_pylist()]
            rows = pa.array([i for i, lists in enumerate(found) for _ in lists], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([name for lists in found for name in lists], pa.string()),
                 *[batch.column(c).take(rows) for c in range(2)]], ["list", "word", "n"])

    index = written(counts.select("word", "n").mapInArrow(spread, "list string, word string, n bigint"), "gram_index")
    other = index.select("list", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = index.join(other, "list").where(
        (F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1)
        & (F.levenshtein("word", "near", 1) == 1)).drop("list").distinct()
    pairs = written(pairs, "near_words")
    return pairs.select("word", "near", "near_n").unionAll(
        pairs.select(F.col("near"), F.col("word"), F.col("n")))


def spelling_groups(counts: DataFrame, min_count: int = 5, times: int = 5, min_length: int = 6) -> DataFrame:
    """Each word with the word that it is probably a variant of.

    ``counts`` has a row per distinct ``word`` with its count ``n``; words that are shorter
    than ``min_length``, rarer than ``min_count`` or NULL are left out.  A word's ``form`` is the most
    frequent word one edit away (ties: the first in code-point order) if it is at least
    ``times`` as frequent, else NULL.  ``root`` is the word at the end of the chain of forms;
    ``n_near`` counts the words one edit away and ``form_n`` is the form's count.
    """
    prepare(counts.sparkSession)
    words = written(counts.where((F.col("n") >= min_count) & (F.length("word") >= min_length)), "words")
    best = near_words(words, min_length).groupBy("word").agg(
        F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    strong = -F.col("best.less") >= times * F.col("n")
    found = written(words.join(best, "word", "left").select(
        "word", F.when(strong, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(strong, -F.col("best.less")).alias("form_n")), "word_forms")
    # Counts grow along a chain, so it ends; every pass doubles the part of it that is followed.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
