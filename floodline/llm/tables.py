"""Reading corpus tables and cutting lineage with tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodline.session import scratch_path, ship_package
from floodline.sources.tables import read_table

#: Upper limit of one Arrow batch, so that a run of very long texts does not fill a Python worker.
BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> None:
    """Ship this package to the executors and bound the batches that Python workers get."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder``, ready for the operations of this package."""
    prepare(spark)
    return read_table(spark, folder, name)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs only the step
    that it ran, and values that depend on task order stay as written.
    """
    path = scratch_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
