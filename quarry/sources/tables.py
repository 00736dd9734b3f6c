"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan through Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def content_key(df: DataFrame) -> tuple:
    """A key of the rows of ``df`` within this session, whatever their order.

    It changes when the table does, so results kept under it (fitted models, staged files) are
    never those of older rows. One scan with a partial sum per task.
    """
    digest = F.xxhash64(*df.columns).cast("decimal(20,0)")
    rows, total = df.agg(F.count(F.lit(1)), F.sum(digest)).first()
    return df.sparkSession.sparkContext.applicationId, rows, total
