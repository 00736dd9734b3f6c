"""Text operators over a string column: word counts, prefixes, lengths and numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import tokens_by_space, tokens_by_whitespace


def word_count(df: DataFrame, col: str, also_line_feed: bool = False) -> DataFrame:
    """Occurrences of each single-space token (empty tokens, case and punctuation kept)."""
    words = df.select(F.explode(tokens_by_space(F.col(col), also_line_feed)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def tokens_with_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Whitespace-separated tokens starting with ``prefix`` (case-sensitive), one per row."""
    words = df.select(F.explode(tokens_by_whitespace(F.col(col))).alias("word"))
    return words.where(F.col("word").startswith(F.lit(prefix)))


def line_lengths(df: DataFrame, col: str) -> DataFrame:
    """Each value with its length in characters (code points)."""
    return df.withColumn("chars", F.char_length(col).cast("int"))


def even_number_count(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each even integer among the whitespace-separated tokens of ``col``.

    Tokens that are not integers are skipped (``try_cast``), never failing the job.
    """
    tokens = df.select(F.explode(tokens_by_whitespace(F.col(col))).alias("token"))
    numbers = tokens.select(F.col("token").try_cast("bigint").alias("number")).where(F.col("number").isNotNull())
    return numbers.where(F.col("number") % 2 == 0).groupBy("number").agg(F.count(F.lit(1)).alias("count"))
