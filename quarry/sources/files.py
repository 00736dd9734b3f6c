"""Row-format sources (text, CSV, JSON), literal tables, generated tables and text sinks.

Every reader accepts a declared schema: inference costs an extra pass over the input and
is unstable across files, so production jobs should always pass one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_text(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """One ``value`` row per line of the text files under ``path``.

    Lines end at line feeds and carriage returns alike, or only at ``line_end`` if given.
    """
    return (spark.read.option("lineSep", line_end) if line_end else spark.read).text(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             sep: str = ",") -> DataFrame:
    """CSV with a header row. Types are inferred only when no schema is given."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def scan_csv_positional(spark: SparkSession, path: str, names: Sequence[str],
                        sep: str = ",", schema: T.StructType | str | None = None) -> DataFrame:
    """Headerless CSV whose columns are named by position; quotes inside quoted fields are doubled.

    A field without any character is NULL, a quoted one (``""``) the empty text.
    """
    reader = spark.read.options(header=False, sep=sep, escape='"', nullValue="\0")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path).toDF(*names)


def scan_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with an inferred schema."""
    return spark.read.json(path)


def scan_json_typed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON lines with a declared schema; absent fields read as NULL."""
    return spark.read.schema(schema).json(path)


RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])


def scan_ratings(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Tab-separated ratings: user, item, rating; the fourth field is read but never used."""
    return spark.read.schema(RATINGS_SCHEMA).option("sep", sep).csv(path)


def from_rows(spark: SparkSession, rows, schema: T.StructType | str) -> DataFrame:
    """A small lookup table from literal rows (any iterable of tuples) or a pandas frame."""
    if hasattr(rows, "to_records") or isinstance(rows, list):
        return spark.createDataFrame(rows, schema)
    return spark.createDataFrame(list(rows), schema)


def unit_uniform(col: Column) -> Column:
    """A deterministic uniform value in [0, 1) from the MD5 of ``col`` (first 8 hex digits)."""
    return F.conv(F.substring(F.md5(col.cast("string")), 1, 8), 16, 10).cast("double") / F.lit(2.0 ** 32)


def random_table(spark: SparkSession, n: int, seeds: Sequence[int] = (10, 27),
                 num_partitions: int | None = None) -> DataFrame:
    """Ids 0..n-1 with one uniform [0, 1) column per seed.

    Values come from a hash of (seed, id), so they do not depend on the partition count the
    way ``rand(seed)`` does; the table is generated in parallel by ``spark.range``.
    """
    df = spark.range(0, n, numPartitions=num_partitions)
    return df.select("id", *[
        unit_uniform(F.concat_ws("_", F.lit(seed), F.col("id"))).alias(f"uniform_{seed}")
        for seed in seeds
    ])


def random_number_lines(spark: SparkSession, lines: int, per_line: int = 10, lo: int = 0,
                        hi: int = 10, seed: int = 0) -> DataFrame:
    """Lines of space-separated uniform integers in [lo, hi], bounds inclusive.

    Each draw is a hash of (seed, line, position), so the text is reproducible and the job
    scales by adding partitions to ``spark.range``.
    """
    span = hi - lo + 1
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(per_line - 1)),
        lambda pos: (F.floor(unit_uniform(F.concat_ws("_", F.lit(seed), F.col("id"), pos)) * span)
                     + lo).cast("string"),
    )
    return spark.range(0, lines).select(F.col("id").alias("line_id"), F.array_join(draws, " ").alias("value"))


def write_text(df: DataFrame, path: str, col: str = "value", mode: str = "errorifexists") -> None:
    """Save one string column as a folder of UTF-8 text files, one line per row."""
    df.select(F.col(col).cast("string").alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def sql_over(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames registered under the given view names."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)
