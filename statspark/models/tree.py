"""Classification trees grown with entropy impurity.

MLlib grows trees level by level with one distributed histogram aggregate
per level.  Thresholds come from up to ``max_bins`` candidate splits per
feature and depth is capped at 30 by the engine; otherwise growth stops only
when leaves are pure or no split gains information.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_DEPTH = 30


def _vectors(df: DataFrame, features: Sequence[str]):
    return array_to_vector(F.array(*[F.col(c).cast("double") for c in features]))


def tree_fit(df: DataFrame, features: Sequence[str], label: str, max_depth: int = MAX_DEPTH,
             max_bins: int = 128, seed: int = 123) -> DecisionTreeClassificationModel:
    """Fit an entropy classification tree on 0/1 ``label``."""
    data = df.select(_vectors(df, features).alias("__x"), F.col(label).cast("double").alias("__y"))
    est = DecisionTreeClassifier(featuresCol="__x", labelCol="__y", impurity="entropy",
                                 maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=1,
                                 minInfoGain=0.0, cacheNodeIds=True, checkpointInterval=10,
                                 maxMemoryInMB=512, seed=seed)
    return est.fit(data)


def tree_predict(df: DataFrame, features: Sequence[str], model: DecisionTreeClassificationModel,
                 prediction: str = "prediction") -> DataFrame:
    """Add the tree's 0/1 class."""
    data = df.withColumn("__x", _vectors(df, features))
    scored = model.setFeaturesCol("__x").setPredictionCol("__pred").setRawPredictionCol(
        "__raw").setProbabilityCol("__prob").transform(data)
    return scored.withColumn(prediction, F.col("__pred").cast("int")).drop("__x", "__pred", "__raw", "__prob")
