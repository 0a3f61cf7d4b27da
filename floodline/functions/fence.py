"""An optimizer fence for computed columns.

Filters on a computed column are normally pushed below the projection
that computes it, with the column's expression substituted in.  For the
staged WKB decode and the projection series that substitution repeats
every intermediate once per reference, and the inlined expression grows
exponentially with the number of stages.  Wrapping a stage's outputs in a
guard on ``spark_partition_id()`` (cheap, always true, but not
deterministic to the optimizer) stops filters at that projection, so each
intermediate is still computed exactly once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fenced(value: Column) -> Column:
    return F.when(F.spark_partition_id() >= 0, value)
