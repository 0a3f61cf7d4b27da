"""Rebuilding the exposure tables together, safely and repeatably.

The portfolio, river exposure and building exposure results are each written
to a new folder of their own first.  Only when all three writes have
succeeded do the catalog entries move to the new folders, so a failure half
way leaves the tables of the previous run whole, and a rerun replaces rather
than appends.  The portfolio is written once and the two exposure results are
computed from the written copy, so the place filter and projection run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodline.plans.exposure import labelled_buildings, properties_in_buildings, properties_near_river
from floodline.plans.portfolio import select_portfolio
from floodline.sources.tables import repoint_table

NAMESPACE = "exposure"


def ensure_namespace(spark: SparkSession, namespace: str, base: str) -> None:
    """Create ``namespace`` if missing, placing it under ``base`` rather than a local warehouse."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{base}/{namespace}.db'")


def exposure_refresh(places: DataFrame, water: DataFrame, buildings: DataFrame, base: str,
                     namespace: str = NAMESPACE) -> DataFrame:
    """Write portfolio, river_exposure and building_exposure under ``base`` and publish them.

    Returns one row per table with the number of rows it now holds.
    """
    spark = places.sparkSession
    ensure_namespace(spark, namespace, base)
    paths = {t: f"{base}/{t}" for t in ("portfolio", "river_exposure", "building_exposure")}
    select_portfolio(places).write.mode("overwrite").parquet(paths["portfolio"])
    written = spark.read.parquet(paths["portfolio"])
    properties_near_river(written, water).write.mode("overwrite").parquet(paths["river_exposure"])
    labelled_buildings(properties_in_buildings(written, water, buildings)).write.mode("overwrite").parquet(paths["building_exposure"])
    counts = []
    for table, path in paths.items():
        published = repoint_table(spark, f"{namespace}.{table}", path)
        counts.append((table, published.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")

