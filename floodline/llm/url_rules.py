"""Allow and block rules for addresses, applied by a sort-merge range join.

A host's labels are reversed, so a domain and all its subdomains are one
interval of keys.  Addresses and rules are dealt into key ranges, a rule to
every range that its interval meets, and sorted there.  One pass over a range
keeps a stack of the rules whose interval is open, which are nested, and an
address is judged by the longest of them whose path fits.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodline.llm.tables import prepare

#: Rows per key range that are looked at to place the limits; they affect balance only.
SAMPLE_PER_RANGE = 50
_AFTER_LABEL = "!"  # sorts before letters, digits and the signs of host names
_AFTER_ALL = '"'


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What stands after the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The labels of a host in reverse, each followed by a sign that sorts first."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), _AFTER_LABEL), F.lit(_AFTER_LABEL))


def _limits(keyed: DataFrame, ranges: int) -> list[tuple[str, int]]:
    """Limits between key ranges of about equal size; a busy host is split by the row's salt."""
    total = keyed.count()
    share = min(1.0, SAMPLE_PER_RANGE * ranges / max(1, total))
    seen = sorted((r["key"], r["salt"]) for r in keyed.select("key", "salt").sample(share, seed=7).collect())
    return sorted({seen[len(seen) * k // ranges] for k in range(1, ranges)}) if seen else []


def _deal(limits: list[tuple[str, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [], []
            keys, salts, are_rules = (batch[c].to_pylist() for c in ("key", "salt", "is_rule"))
            for row, (key, salt, is_rule) in enumerate(zip(keys, salts, are_rules, strict=True)):
                first = bisect_right(limits, (key, salt))
                last = bisect_left(limits, (key[:-1] + _AFTER_ALL, 0)) if is_rule else first
                rows += [row] * (last - first + 1)
                parts += range(first, last + 1)
            dealt = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*dealt.columns, pa.array(parts, pa.int32())],
                                             [*batch.schema.names, "part"])
    return run


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, active = None, []  # (host key, path, rule, verdict), the widest interval first
    for batch in batches:
        rows, rules, verdicts = [], [], []
        columns = [batch[c].to_pylist() for c in ("part", "key", "is_rule", "path", "rule", "verdict")]
        for row, (now, key, is_rule, path, rule, verdict) in enumerate(zip(*columns, strict=True)):
            if now != part:
                part, active = now, []
            while active and not key.startswith(active[-1][0]):
                active.pop()
            if is_rule:
                active.append((key, path, rule, verdict))
                continue
            fits = max((r for r in active if path.startswith(r[1])), key=lambda r: (len(r[2]), r[3], r[2]),
                       default=(None, None, None, None))
            rows.append(row)
            rules.append(fits[2])
            verdicts.append(fits[3])
        yield pa.RecordBatch.from_arrays(
            [batch["row"].take(pa.array(rows, pa.int64())), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
            ["row", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url",
               keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Judge every address by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the address's path starts with the rule's.  Of equally
    long rules the later verdict in alphabetical order wins, so ``block`` does.
    Returns the columns ``keep`` with ``host``, ``path``, ``rule`` (its host and
    path, or NULL) and ``verdict`` (``default`` without a rule).  An address that
    is NULL or has no ``://`` has an empty host and path and fits no rule.
    """
    spark = pages.sparkSession
    prepare(spark)
    rows = pages.select(F.struct(*keep, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
                        .alias("row"))
    keyed = rows.select("row", host_key(F.col("row.host")).alias("key"), F.xxhash64("row").alias("salt"),
                        F.lit(False).alias("is_rule"), F.col("row.path").alias("path"),
                        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    lowest = F.lit(-(1 << 63)).cast("long")
    bounds = rules.where("host is not null").select(
        F.lit(None).cast(keyed.schema["row"].dataType).alias("row"), host_key(F.lower("host")).alias("key"),
        lowest.alias("salt"), F.lit(True).alias("is_rule"), F.coalesce("path", F.lit("")).alias("path"),
        F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"), F.col("verdict"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = keyed.unionByName(bounds)
    dealt = both.mapInArrow(_deal(_limits(keyed, ranges)), both.withColumn("part", F.lit(0)).schema)
    judged = (dealt.repartition("part").sortWithinPartitions("part", "key", F.desc("is_rule"))
              .mapInArrow(_sweep, both.select("row", "rule", "verdict").schema))
    return judged.select("row.*", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
