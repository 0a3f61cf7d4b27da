"""Comparing a result with an expected answer, duplicates included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_results(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows that differ between two results, as a multiset difference.

    One row per distinct differing row: ``side`` is 'missing' (more copies
    expected than present) or 'extra' (more present than expected), and
    ``copies`` the surplus.  NULLs compare equal.  Both sides are tagged
    and aggregated in one shuffle instead of two ``exceptAll`` passes.
    """
    cols = expected.columns
    tagged = expected.select(*cols, F.lit(1).alias("_e"), F.lit(0).alias("_a")).unionByName(
        actual.select(*cols, F.lit(0).alias("_e"), F.lit(1).alias("_a")))
    counts = tagged.groupBy(*cols).agg(F.sum("_e").alias("_ne"), F.sum("_a").alias("_na"))
    diff = F.col("_ne") - F.col("_na")
    return counts.where(diff != 0).select(
        F.when(diff > 0, F.lit("missing")).otherwise(F.lit("extra")).alias("side"),
        *cols, F.abs(diff).cast("bigint").alias("copies"))
