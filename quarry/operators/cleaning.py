"""Cleaning operators: missing values and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN, for floating columns) in any of ``cols`` (default: all)."""
    return df.na.drop(how="any", subset=list(cols) if cols else None)


def fill_constant(df: DataFrame, mapping: dict[str, object]) -> DataFrame:
    """Replace NULLs per column with a constant, keeping each column's type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in mapping.items()})


def fill_mean(df: DataFrame, col: str, source: DataFrame | None = None,
              source_col: str | None = None) -> DataFrame:
    """Fill NULLs in ``col`` with floor(mean) taken from ``source`` (default: ``df`` itself).

    The mean is a one-row aggregate used as a scalar subquery: Spark runs it once and
    substitutes the value into the projection, so no value goes through Python.
    """
    src = source if source is not None else df
    fill = src.agg(F.floor(F.avg(source_col or col))).scalar()
    dtype = df.schema[col].dataType
    return df.withColumn(col, F.coalesce(F.col(col), fill.cast(dtype)))


def deduplicate(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove repeated rows (or rows repeated in ``cols``); NULLs compare equal."""
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))
