"""Imputing missing building heights with a model trained on Spark.

A gradient-boosted tree regressor (Spark ML, trained and applied on the
executors) learns height from floor counts, class and roof attributes on
buildings whose stored height is plausible, and predicts it for those
without one.  Categorical attributes are indexed with an explicit bucket
for unseen or NULL values, so scoring never fails on a new spelling.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["class", "subtype", "roof_shape", "roof_material"]
NUMERIC = ["num_floors", "num_floors_underground", "min_floor", "min_height", "roof_height", "level"]
PLAUSIBLE = (0.5, 500.0)


def _features(buildings: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in NUMERIC]
    cats = [F.coalesce(F.lower(F.trim(F.col(c))), F.lit("(none)")).alias(c) for c in CATEGORICAL]
    return buildings.select("id", "height", *cols, *cats)


def height_model(seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_ix" for c in CATEGORICAL], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="height", maxIter=30, maxDepth=5,
                       maxBins=64, seed=seed)
    return Pipeline(stages=indexers + [assembler, gbt])


def training_rows(buildings: DataFrame) -> DataFrame:
    lo, hi = PLAUSIBLE
    return _features(buildings).where(F.col("height").between(lo, hi))


def impute_building_height(buildings: DataFrame) -> DataFrame:
    """Every building with its stored height, a predicted height and whether the prediction is used."""
    model = height_model().fit(training_rows(buildings))
    scored = model.transform(_features(buildings))
    return scored.select(
        "id", F.col("height").alias("stored_height"),
        F.col("prediction").alias("predicted_height"),
        F.coalesce(F.col("height"), F.col("prediction")).alias("height"),
        F.col("height").isNull().alias("imputed"))
