"""Feature preparation: category indexes, deterministic splits, scaling and PCA."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import PCA, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import hash_split
from quarry.operators.stats import long_values


def category_indexes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number each column's distinct non-NULL values by count descending, ties by value
    ascending (the order StringIndexer uses). Returns ``(column_name, value, rows,
    value_index)``. One scan for all columns; the window runs over the distinct values of
    each column, a set bounded by its number of categories."""
    counts = (long_values(df, cols, value_type="string").where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    order = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.withColumn("value_index", (F.row_number().over(order) - 1).cast("double"))


def index_label(df: DataFrame, col: str, out: str = "label_index") -> DataFrame:
    """Add the index of ``col`` (most frequent value 0, ties alphabetical); NULLs dropped."""
    indexer = StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc",
                            handleInvalid="skip")
    return indexer.fit(df).transform(df)


def index_categories(df: DataFrame, cols: Sequence[str], suffix: str = "_index") -> DataFrame:
    """Index several categorical columns at once; the outputs keep nominal metadata, so a
    tree treats them as categories."""
    indexer = StringIndexer(inputCols=list(cols), outputCols=[c + suffix for c in cols],
                            stringOrderType="frequencyDesc", handleInvalid="skip")
    return indexer.fit(df).transform(df)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns to one vector column, in the given order (rows with NULLs skipped)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip").transform(df)


def split_by_hash(df: DataFrame, key: Column, train_share: float, name: str = "split") -> DataFrame:
    """Tag rows 'train' or 'test' by a hash of ``key``; equal keys share a side."""
    return df.withColumn(name, hash_split(key, train_share))


def scale_min_max(df: DataFrame, cols: Sequence[str], source: DataFrame | None = None) -> DataFrame:
    """(x - lo) / (hi - lo) per column, 0.5 for a constant column; lo and hi come from
    ``source`` (default ``df``) as scalar subqueries, so fitting is one aggregation."""
    src = source if source is not None else df
    bounds = src.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols])
    out = {}
    for c in cols:
        lo = bounds.select(f"lo_{c}").scalar()
        hi = bounds.select(f"hi_{c}").scalar()
        out[c] = F.when(hi == lo, F.lit(0.5)).otherwise((F.col(c) - lo) / (hi - lo))
    return df.withColumns(out)


def principal_components(df: DataFrame, vector_col: str, k: int = 2) -> tuple[DataFrame, list[list[float]]]:
    """Project rows onto the top-k eigenvectors of the sample covariance of ``vector_col``
    (an array or vector column). Each component is signed so that its largest-magnitude
    entry is positive; projections use the raw, uncentred vectors.

    Returns the frame with ``pc1..pck`` added and the components (k x d, small).
    """
    vec = df.withColumn("__vec", array_to_vector(F.col(vector_col)) if
                        df.schema[vector_col].dataType.typeName() == "array" else F.col(vector_col))
    model = PCA(k=k, inputCol="__vec", outputCol="__pcs").fit(vec)
    pc = model.pc.toArray()  # d x k, the model itself
    signs = []
    comps = []
    for j in range(k):
        column = pc[:, j]
        big = max(range(len(column)), key=lambda i: abs(column[i]))
        s = 1.0 if column[big] >= 0 else -1.0
        signs.append(s)
        comps.append([float(s * x) for x in column])
    projected = model.transform(vec).withColumn("__arr", vector_to_array("__pcs"))
    return (projected.withColumns({f"pc{j + 1}": F.col("__arr")[j] * F.lit(signs[j]) for j in range(k)})
            .drop("__vec", "__pcs", "__arr"), comps)
