"""Dimensionality reduction of embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.features import principal_components
from quarry.sources.tables import read_table


def embedding_components(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Each vector projected onto the two leading principal components.

    The covariance matrix (d x d) is accumulated by a distributed tree aggregation; only it
    and the k components reach the driver, never the vectors.
    """
    emb = read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull())
    projected, _ = principal_components(emb, "embedding", k)
    return projected.select("vec_id", "label", *[F.col(f"pc{j + 1}").cast("double") for j in range(k)])
