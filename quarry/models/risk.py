"""Probability of a rare outcome: a forest over numbers and categories, gaps included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _without_gaps(df: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """Each number as ``<name>_value``; a missing one lies below all others, where trees can split it off."""
    return df.withColumns({f"{c}_value": F.nanvl(F.coalesce(F.col(c).cast("double"), F.lit(-1e9)), F.lit(-1e9)) for c in numbers})


def fit_risk(df: DataFrame, label: str, numbers: Sequence[str], texts: Sequence[str], trees: int = 60,
             depth: int = 6, seed: int = 17) -> PipelineModel | None:
    """Fit on the rows of ``df`` with a ``label`` (0 or 1); None when there are none.

    Leaves keep the true share of cases (classes are not reweighted), so the probabilities add up to
    about the number of cases. Unknown and missing categories are a category of their own. A fit
    reads the rows once per level of the trees.
    """
    rows = _without_gaps(df.where(F.col(label).isNotNull()), numbers)
    if rows.isEmpty():
        return None
    indexed = [f"{c}_index" for c in texts]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(texts), outputCols=indexed, handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_value" for c in numbers] + indexed, outputCol="features"),
        RandomForestClassifier(labelCol=label, numTrees=trees, maxDepth=depth, minInstancesPerNode=10, seed=seed),
    ]).fit(rows)


def risk_of(model: PipelineModel | None, df: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """Add ``risk``, the probability of the outcome; 0.5 without a model."""
    if model is None:
        return df.withColumn("risk", F.lit(0.5))
    shares = vector_to_array("probability")
    return model.transform(_without_gaps(df, numbers)).withColumn("risk", F.coalesce(F.get(shares, F.lit(1)), F.lit(0.0)))
