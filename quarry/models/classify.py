"""Classifiers and their evaluation.

Metrics are exact aggregates over ``(label, prediction)`` rows, so they can be checked with
SQL apart from any model, and they match MulticlassClassificationEvaluator's definitions.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LinearSVC,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def decision_tree(train: DataFrame, features: str = "features", label: str = "label",
                  max_depth: int = 5, max_bins: int = 32, seed: int = 1) -> DecisionTreeClassificationModel:
    """Gini tree, depth at most 5, 32 bins."""
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed).fit(train)


def random_forest(train: DataFrame, features: str = "features", label: str = "label",
                  trees: int = 10, max_depth: int = 5, max_bins: int = 32, seed: int = 1):
    """Bagged Gini trees."""
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees,
                                  impurity="gini", maxDepth=max_depth, maxBins=max_bins,
                                  seed=seed).fit(train)


def linear_svm(train: DataFrame, features: str = "features", label: str = "label",
               iterations: int = 100, l2: float = 0.01):
    """Hinge loss plus ``l2`` x ||w||^2, no intercept, no standardisation.

    LinearSVC's penalty is regParam / 2 x ||w||^2, hence regParam = 2 x l2.
    """
    clean = train.withMetadata(label, {})  # a label filtered from 3 classes to 2 keeps stale metadata
    return LinearSVC(featuresCol=features, labelCol=label, maxIter=iterations, regParam=2 * l2,
                     fitIntercept=False, standardization=False).fit(clean)


def classification_metrics(scored: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """One row: rows, accuracy, weighted_precision and error_rate.

    weighted_precision = sum over true classes c of share(c) x precision(c), with precision 0
    for a class never predicted. Computed from the confusion counts (classes^2 rows).
    """
    conf = scored.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    per_class = (conf.select(F.col("l").alias("c"), F.col("n").alias("actual"), F.lit(0).cast("bigint").alias("pred"),
                             F.when(F.col("l") == F.col("p"), F.col("n")).otherwise(0).alias("tp"))
                 .unionByName(conf.select(F.col("p").alias("c"), F.lit(0).cast("bigint").alias("actual"),
                                          F.col("n").alias("pred"), F.lit(0).cast("bigint").alias("tp")))
                 .groupBy("c").agg(F.sum("actual").alias("actual"), F.sum("pred").alias("pred"),
                                   F.sum("tp").alias("tp")))
    # per_class has one row per class, so this window never sees the input table
    with_total = per_class.withColumn("total", F.sum("actual").over(Window.partitionBy()))
    out = with_total.agg(
        F.sum("actual").alias("rows"),
        (F.sum("tp") / F.sum("actual")).alias("accuracy"),
        F.sum(F.when(F.col("pred") > 0, F.col("actual") / F.col("total") * F.col("tp") / F.col("pred"))
              .otherwise(F.lit(0.0))).alias("weighted_precision"))
    return out.withColumn("error_rate", F.lit(1.0) - F.col("accuracy"))


def tree_explanation(model, feature_names: list[str]) -> list[tuple]:
    """(position, feature, importance, depth, nodes) per feature, from the fitted tree."""
    imp = model.featureImportances.toArray()
    return [(i + 1, name, float(imp[i]), int(model.depth), int(model.numNodes))
            for i, name in enumerate(feature_names)]
