"""Statistics and profiling operators.

Every profile is computed in one pass over the input: the columns to describe are turned
into ``(column_name, value)`` rows with one ``explode`` of an array of structs, and then a
single grouped aggregation computes all statistics. Exact quantiles use a distributed
sort-and-prefix-sum, so no task ever holds a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.stats import safe_corr
from quarry.operators.cleaning import is_floating
from quarry.session import reliable_checkpoint


def long_values(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
                value_type: str = "double") -> DataFrame:
    """Unpivot ``cols`` into ``(*keys, column_name, value)`` rows in one projection."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
                      for c in cols])
    return (df.select(*keys, F.inline(pairs)))


def _every_column(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per name in ``cols``, also for a table without rows."""
    return df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")


def _column_order(cols: Sequence[str]) -> Column:
    """Position of column_name in ``cols``, for presenting rows in the caller's order."""
    return F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))


def _describe_groups(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    long = long_values(df, cols, keys)
    return (long.groupBy(*keys, "column_name")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
                 F.max("value").alias("max")))


def describe(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """n, mean, sample standard deviation, min and max per column over its non-NULL values.

    stddev is NULL when n < 2; the rest are NULL when n is 0. Values are doubles.
    """
    found = _describe_groups(df, cols, keys)
    if not keys:
        found = _every_column(df, cols).join(found, "column_name", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return found.orderBy(*keys, _column_order(cols))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: dict[str, float],
                    keys: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles per (keys, column): at share p, the smallest v with at least p of the
    non-NULL values <= v (the r-th smallest value, r = ceil(p * n)).

    Distributed selection, with no task holding a whole column:
      1. count each distinct value (a partial-aggregated shuffle);
      2. range-partition those counts, so each partition holds a contiguous value range, and
         checkpoint them so every later read sees the same partitions;
      3. sum counts per sort partition (a table of partitions x groups), and take the
         running total of the preceding partitions as each partition's offset;
      4. a running sum inside each sort partition plus its offset is each value's global
         cumulative count; the wanted value is where that count first reaches r.
    Returns ``(*keys, column_name, <one double column per entry of probs>)``.
    """
    group = [*keys, "column_name"]
    long = long_values(df, cols, keys).where(F.col("value").isNotNull())
    counts = long.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("cnt"))
    ranged = reliable_checkpoint(counts.repartitionByRange(*[F.col(g) for g in group], F.col("value")))
    ordered = ranged.withColumn("__part", F.spark_partition_id())
    in_part = Window.partitionBy("__part", *group).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cumulated = ordered.withColumn("__cum", F.sum("cnt").over(in_part))
    part_totals = ordered.groupBy(*group, "__part").agg(F.sum("cnt").alias("__ptotal"))
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (part_totals
               .withColumn("__offset", F.coalesce(F.sum("__ptotal").over(before), F.lit(0)))
               .withColumn("__n", F.sum("__ptotal").over(Window.partitionBy(*group))))
    # both branches read the same checkpointed partitions, so __part agrees
    ranked = (_null_safe_join(cumulated, offsets.drop("__ptotal"), [*group, "__part"], "inner")
              .withColumn("__cum", F.col("__cum") + F.col("__offset")))
    picks = []
    for name, p in probs.items():
        r = F.greatest(F.ceil(F.col("__n") * F.lit(float(p))), F.lit(1))
        hit = (F.col("__cum") >= r) & (F.col("__cum") - F.col("cnt") < r)
        picks.append(F.max(F.when(hit, F.col("value"))).alias(name))
    return ranked.groupBy(*group).agg(*picks)


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def summarize(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``describe`` plus exact quartiles q1, median and q3."""
    group = [*keys, "column_name"]
    joined = _null_safe_join(describe(df, cols, keys),
                             exact_quantiles(df, cols, QUARTILES, keys), group)
    return (joined.select(*keys, "column_name", "n", "mean", "stddev", "min", "q1", "median", "q3", "max")
            .orderBy(*keys, _column_order(cols)))


def _null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join on columns where NULL keys (a NULL group) must match each other."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in on]
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in on])


def correlation(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson correlation over complete pairs, with the number of pairs used."""
    return df.agg(F.count(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), 1)).alias("pairs"),
                  safe_corr(F.col(a).cast("double"), F.col(b).cast("double")).alias("corr"))


def correlation_by(df: DataFrame, keys: Sequence[str], a: str, b: str) -> DataFrame:
    """Pearson correlation within each group, all groups in one aggregation."""
    return df.groupBy(*keys).agg(
        F.count(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), 1)).alias("pairs"),
        safe_corr(F.col(a).cast("double"), F.col(b).cast("double")).alias("corr"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every ordered pair of ``cols`` (self-pairs included) with pairs and corr, one scan."""
    stats = []
    for a in cols:
        for b in cols:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            stats.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.count(F.when(both, 1)).alias("pairs"),
                                  safe_corr(F.col(a).cast("double"), F.col(b).cast("double")).alias("corr")))
    return df.agg(F.array(*stats).alias("m")).select(F.inline("m"))


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Contingency counts for every (row value, col value) pair, NULL a value on both sides,
    absent pairs shown as 0.

    The distinct ``col`` values are one list inside the plan (a scalar subquery over the grouped
    counts). Every row value contributes a zero for each of them, and zeros and counts are summed.
    """
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("rows"))
    domain = df.select(F.struct(F.col(col).alias("v")).alias("c")).distinct().agg(F.collect_list("c")).scalar()
    zeros = df.select(row).distinct().select(row, F.explode(domain).alias("c")).select(row, F.col("c.v").alias(col), F.lit(0).alias("rows"))
    return counts.unionByName(zeros).groupBy(row, col).agg(F.sum("rows").alias("rows"))


def frequent_items(df: DataFrame, cols: Sequence[str], support: float = 0.4) -> DataFrame:
    """Values (as text) found in more than ``support`` of all rows, per column, exact counts.

    One scan: columns are unpivoted, counted with map-side partial aggregation, and compared
    with the table's row count, a scalar subquery.
    """
    long = long_values(df, cols, value_type="string").where(F.col("value").isNotNull())
    total = df.agg(F.count(F.lit(1))).scalar()
    return (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > total * F.lit(float(support))))


def frequent_combinations(df: DataFrame, cols: Sequence[str], support: float = 0.4) -> DataFrame:
    """Combinations of ``cols`` (all non-NULL) found in more than ``support`` of all rows."""
    total = df.agg(F.count(F.lit(1))).scalar()
    kept = df.where(F.lit(True) if not cols else
                    F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    return (kept.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > total * F.lit(float(support))))


def table_profile(df: DataFrame, with_missing: bool = False) -> DataFrame:
    """One row per column, in table order: position, name, Spark SQL type, and the table's
    row and column counts; with ``with_missing``, NULL and NaN counts too (one scan)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    entries = []
    for i, f in enumerate(fields):
        col = F.col(f"`{f.name}`")
        if with_missing:
            aggs.append(F.count_if(col.isNull()).alias(f"__null_{i}"))
            aggs.append((F.count_if(F.isnan(col)) if is_floating(f.dataType) else F.lit(0).cast("bigint"))
                        .alias(f"__nan_{i}"))
        entry = [F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type")]
        if with_missing:
            entry += [F.col(f"__null_{i}").alias("nulls"), F.col(f"__nan_{i}").alias("nans")]
        entries.append(F.struct(*entry))
    one = df.agg(*aggs)
    return (one.select(F.inline(F.array(*entries)), "rows")
            .withColumn("columns", F.lit(len(fields))))


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact quartiles, IQR, 1.5 x IQR fences and the count of values beyond them."""
    quart = exact_quantiles(df, cols, QUARTILES)
    fences = (quart.withColumn("iqr", F.col("q3") - F.col("q1"))
              .withColumn("lower_fence", F.col("q1") - F.lit(1.5) * F.col("iqr"))
              .withColumn("upper_fence", F.col("q3") + F.lit(1.5) * F.col("iqr")))
    long = long_values(df, cols).where(F.col("value").isNotNull())
    # fences has one row per column: a broadcast of a size fixed by the column list
    flagged = long.join(F.broadcast(fences.select("column_name", "lower_fence", "upper_fence")),
                        "column_name", "inner")
    outliers = flagged.groupBy("column_name").agg(F.count_if(
        (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))).alias("outliers"))
    names = _every_column(df, cols)
    return (names.join(fences, "column_name", "left").join(outliers, "column_name", "left")
            .select("column_name", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
                    F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))
            .orderBy(_column_order(cols)))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histograms: bin b covers [lo + (b-1)w, lo + bw), the maximum falls in the
    last bin, a constant column puts every value in bin 1 (w = 0). Every bin is listed."""
    long = long_values(df, cols).where(F.col("value").isNotNull())
    bounds = (long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
              .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))))
    # bounds has one row per column: a broadcast of a size fixed by the column list
    binned = long.join(F.broadcast(bounds), "column_name").select(
        "column_name",
        F.when(F.col("w") == 0, F.lit(1))
         .otherwise(F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)))
         .cast("int").alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = _every_column(df, cols).join(bounds, "column_name", "left").select("column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
            .orderBy(_column_order(cols), "bin"))


def distribution_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group and column: n, mean, exact median, sample deviation, min and max."""
    base = _describe_groups(df, cols, keys)
    med = exact_quantiles(df, cols, {"median": 0.5}, keys)
    return (_null_safe_join(base, med, [*keys, "column_name"])
            .select(*keys, "column_name", "n", "mean", "median", "stddev", "min", "max")
            .orderBy(*[F.col(k).asc_nulls_first() for k in keys], _column_order(cols)))


def missing_counts(df: DataFrame) -> DataFrame:
    """NULL and NaN counts per column, the table shape repeated on each row."""
    return table_profile(df, with_missing=True)



def covariance_stats(df: DataFrame, a: str, b: str) -> DataFrame:
    """Complete pairs of (a, b) with the sample variances, sample covariance and Pearson
    correlation, in one aggregation. Incomplete pairs are skipped, not read as 0."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
    return df.agg(F.count(F.when(both, 1)).alias("pairs"), F.var_samp(x).alias(f"var_{a}"),
                  F.var_samp(y).alias(f"var_{b}"), F.covar_samp(x, y).alias(f"cov_{a}_{b}"),
                  safe_corr(x, y).alias(f"corr_{a}_{b}"))
