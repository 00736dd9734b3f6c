"""Deterministic hash-based sampling.

``rand(seed)`` depends on partitioning, so a split made with it changes when the cluster or
the input layout changes. A hash of a key does not: the same key always lands on the same
side, on any engine, at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(key: Column) -> Column:
    """The first 8 hex digits of MD5(key as text), read as an integer and divided by 2^32."""
    return F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def hash_split(key: Column, train_share: float) -> Column:
    """'train' when the key's unit hash is below ``train_share``, else 'test'."""
    return F.when(unit_hash(key) < F.lit(float(train_share)), F.lit("train")).otherwise(F.lit("test"))
