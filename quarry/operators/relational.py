"""Relational operators: counting, grouping, ranking, joins and set operations.

Each operator is one declarative plan, so Catalyst prunes columns, pushes filters into the
scan and plans partial (map-side) aggregation before every shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_rows(df: DataFrame, where: Column | None = None, name: str = "rows") -> DataFrame:
    """One row: the number of rows, or of rows where ``where`` is true."""
    if where is not None:
        df = df.where(where)
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys: Sequence[str], where: Column | None = None,
             name: str = "count") -> DataFrame:
    """Row frequency per key combination; NULL keys form their own group."""
    if where is not None:
        df = df.where(where)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ranked_counts(df: DataFrame, keys: Sequence[str], ascending: bool, name: str = "count",
                  where: Column | None = None) -> DataFrame:
    """Frequencies ordered by count (ascending or descending), ties by the keys ascending."""
    counts = count_by(df, keys, where, name)
    order = F.col(name).asc() if ascending else F.col(name).desc()
    return counts.orderBy(order, *[F.col(k).asc_nulls_first() for k in keys])


def mean_by(df: DataFrame, keys: Sequence[str], cols: dict[str, str]) -> DataFrame:
    """Group means; ``cols`` maps output names to input columns. NULL inputs are skipped."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(out) for out, c in cols.items()])


def sum_by(df: DataFrame, keys: Sequence[str], col: str, name: str = "total") -> DataFrame:
    """Group totals over non-NULL values; groups whose values are all NULL get NULL."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name))


def global_stats(df: DataFrame, col: str, prefix: str | None = None) -> DataFrame:
    """Ungrouped row count with the mean, minimum and maximum of ``col``."""
    p = prefix or col
    return df.agg(F.count(F.lit(1)).alias("lines"), F.avg(col).alias(f"mean_{p}"),
                  F.min(col).alias(f"min_{p}"), F.max(col).alias(f"max_{p}"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` in ascending code-point order, NULL first."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_first())


def count_distinct(df: DataFrame, col: ColumnLike, where: Column | None = None,
                   name: str = "distinct") -> DataFrame:
    """Exact number of distinct non-NULL values, optionally among rows matching ``where``."""
    if where is not None:
        df = df.where(where)
    return df.agg(F.count_distinct(_col(col)).alias(name))


def predicate_share(df: DataFrame, predicate: Column, name: str = "pct") -> DataFrame:
    """100 x true / (true + false) in one pass; NULL outcomes count on neither side."""
    return df.agg((F.avg(predicate.cast("int")) * F.lit(100.0)).alias(name))


def count_keys_with_prefix(df: DataFrame, key: str, prefix: str, name: str = "keys") -> DataFrame:
    """Number of distinct keys starting with ``prefix`` (case-sensitive, exact)."""
    return count_distinct(df, key, F.col(key).startswith(F.lit(prefix)), name)


def with_rank(df: DataFrame, order: Sequence[Column], k: int | None, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows in ``order`` and number them from 1.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each task keeps only
    its best k rows, so nothing is fully sorted. The row number is then taken over those k
    rows only.
    """
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    # the window runs over at most k rows, never over the input table
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_groups(df: DataFrame, keys: Sequence[str], measure: Column, k: int = 5,
               ascending: bool = False, name: str = "measure") -> DataFrame:
    """Groups with the largest (or smallest) aggregate, ties by keys ascending, with rank.

    Groups whose measure is NULL rank after every number.
    """
    agg = df.groupBy(*keys).agg(measure.alias(name))
    m = F.col(name).asc_nulls_last() if ascending else F.col(name).desc_nulls_last()
    ranked = with_rank(agg, [m, *[F.col(c).asc_nulls_first() for c in keys]], k)
    return ranked.select("rank", *keys, name)


def bottom_groups(df: DataFrame, keys: Sequence[str], measure: Column, k: int = 5,
                  name: str = "measure") -> DataFrame:
    """Groups with the smallest aggregate, ties by keys ascending, with rank."""
    return top_groups(df, keys, measure, k, ascending=True, name=name)


def top_rows(df: DataFrame, by: Column, k: int, tie_breakers: Sequence[Column] = (),
             name: str = "rank") -> DataFrame:
    """The k rows with the largest ``by`` (NULLs last), numbered from 1."""
    return with_rank(df.where(by.isNotNull()), [by.desc(), *tie_breakers], k, name)


def head(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """The first n rows, in ``order`` when given (a top-n, not a full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)


def sort_by_key(df: DataFrame, keys: Sequence[str], ascending: bool = True) -> DataFrame:
    """Rows in key order (a distributed range-partitioned sort)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() if ascending else F.col(k).desc_nulls_last() for k in keys])


def rows_at_max(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Every row attaining the maximum of ``expr``, ties and repeats kept.

    The maximum is a scalar subquery over the same filtered input, evaluated once.
    """
    scored = df.withColumn(name, expr).where(F.col(name).isNotNull())
    return scored.where(F.col(name) == scored.agg(F.max(name)).scalar())


def join_on_key(a: DataFrame, b: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner equi-join; repeated keys multiply and NULL keys never match."""
    return a.join(b, key, "inner")


def consolidate(base: DataFrame, base_key: str, others: Sequence[tuple[DataFrame, str]],
                cols: Sequence[ColumnLike]) -> DataFrame:
    """Chain inner joins of ``base`` with tables keyed by differently named columns."""
    out = base
    for other, key in others:
        out = out.join(other, F.col(base_key) == F.col(key), "inner")
    return out.select(*[_col(c) for c in cols])


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenate by column name; duplicates stay."""
    return a.unionByName(b)


def intersection(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows present in both inputs, once each."""
    return a.intersect(b)


def distinct_by_length(df: DataFrame, col: str, lengths: Sequence[int],
                       name: str = "tickers") -> DataFrame:
    """Distinct non-NULL values per character length, one row per wanted length (0 if none).

    One scan and one aggregation, instead of a union of one query per length.
    """
    spark = df.sparkSession
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(F.length(col).alias("__len"))
              .agg(F.count_distinct(col).alias(name)))
    wanted = spark.createDataFrame([(int(n),) for n in lengths], "name_length int")
    return (wanted.join(counts, wanted.name_length == counts["__len"], "left")
            .select("name_length", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))
            .orderBy("name_length"))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number every row 1..n in ``order`` without moving the table into one task.

    The frame is range-partitioned on the order (a distributed sort) and checkpointed, so
    both reads below see the same partitions; each partition's row count gives the offset of
    the next partition (a table of one row per partition), and a
    row number inside each partition plus its offset is the global position. Ties beyond
    ``order`` must be broken by the caller for a deterministic numbering.
    """
    ordered = reliable_checkpoint(df.repartitionByRange(*order)).withColumn("__part", F.spark_partition_id())
    within = Window.partitionBy("__part").orderBy(*order)
    numbered = ordered.withColumn("__pos", F.row_number().over(within))
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    # one row per partition; the window runs over partition sizes only
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (numbered.join(F.broadcast(offsets.select("__part", "__offset")), "__part", "inner")
            .withColumn(name, F.col("__pos") + F.col("__offset"))
            .drop("__part", "__pos", "__offset"))


def parse_numbers(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to numeric types; text that is not a number becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def pack_struct(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Combine columns into one struct value (for counting combinations as one key)."""
    return df.withColumn(name, F.struct(*[F.col(c) for c in cols]))


def reduce_column(df: DataFrame, col: str, agg: str = "sum") -> DataFrame:
    """Fold a column to one value with a built-in aggregate (sum, min, max, avg, count)."""
    return df.agg(getattr(F, agg)(F.col(col)).alias(f"{agg}_{col}"))


def join_on_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on a composite key (for example actual and predicted ratings by user and item)."""
    return a.join(b, list(keys), "inner")
