"""Generic stream operators: lineage columns, watermarks and running aggregates.

They are ordinary DataFrame transforms, so each also works on a batch frame; on a stream,
the aggregates keep one state row per key in the state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_lineage(df: DataFrame, file_col: str = "input_file_name", time_col: str = "processed_time") -> DataFrame:
    """Add the source file of each row and the time it is processed."""
    return df.withColumns({file_col: F.col("_metadata.file_path"), time_col: F.current_timestamp()})


def with_watermark(df: DataFrame, col: str, delay: str = "1 minute") -> DataFrame:
    """Declare how late rows may arrive on ``col`` (state older than that may be evicted)."""
    return df.withWatermark(col, delay)


def stream_count_where(df: DataFrame, predicate: Column, name: str = "rows") -> DataFrame:
    """Running count of rows where ``predicate`` is true (NULL counts as false)."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def stream_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """Running total of rows."""
    return df.groupBy().agg(F.count(F.lit(1)).alias(name))


def stream_mean_by(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Running mean of ``col`` per key (NULL values skipped, NULL keys one group)."""
    return df.groupBy(*keys).agg(F.avg(col).alias(name or f"mean_{col}"))


def stream_distinct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each distinct combination of ``cols`` once, emitted when first seen (append mode)."""
    return df.select(*cols).dropDuplicates(list(cols))
