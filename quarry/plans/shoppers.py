"""Mall customers: profile, distributions, correlations and five spending segments.

Input is the ``shoppers`` table (customer_id, genre, age, annual_income_k, spending_score).
Charts are replaced by the numbers behind them: box-plot figures,
equal-width histograms and per-genre distributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.cluster import compare_segmentations, in_segments, kmeans_segments, segment_profile
from quarry.operators import stats
from quarry.plans.patients import _quartile_sql
from quarry.session import scratch_path
from quarry.sources.tables import read_table

NUMERIC = ["age", "annual_income_k", "spending_score"]
SEGMENT_FEATURES = ["spending_score", "annual_income_k"]


def load_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def shopper_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's position, type, NULL and NaN counts, with the table shape (one scan)."""
    return (stats.missing_counts(load_shoppers(spark, data_dir))
            .select(F.col("position").cast("int"), "column_name", "data_type", "nulls", "nans", "rows",
                    F.col("columns").cast("int")))


SHOPPER_PROFILE_SQL = """
SELECT * FROM (VALUES
  (1, 'customer_id', 'bigint', (SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM shoppers)),
  (2, 'genre', 'string', (SELECT count(*) FILTER (WHERE genre IS NULL) FROM shoppers)),
  (3, 'age', 'int', (SELECT count(*) FILTER (WHERE age IS NULL) FROM shoppers)),
  (4, 'annual_income_k', 'int', (SELECT count(*) FILTER (WHERE annual_income_k IS NULL) FROM shoppers)),
  (5, 'spending_score', 'int', (SELECT count(*) FILTER (WHERE spending_score IS NULL) FROM shoppers)))
  AS t(position, column_name, data_type, nulls),
LATERAL (SELECT CAST(0 AS BIGINT) AS nans, (SELECT count(*) FROM shoppers) AS rows, 5 AS columns)
"""


def shopper_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample deviation, min and max of the numeric columns (doubles)."""
    return stats.describe(load_shoppers(spark, data_dir), NUMERIC)


def _describe_sql(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
        f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM {table}" for c in cols)


SHOPPER_DESCRIBE_SQL = _describe_sql("shoppers", NUMERIC)


def shopper_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, IQR, 1.5 x IQR fences and outlier counts per numeric column."""
    return stats.box_stats(load_shoppers(spark, data_dir), NUMERIC)


SHOPPER_BOX_STATS_SQL = f"""
WITH {_quartile_sql('shoppers', NUMERIC)},
f AS (SELECT column_name, q1, median, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
             q3 + 1.5 * (q3 - q1) AS upper_fence FROM quart)
SELECT f.column_name, q1, median, q3, iqr, lower_fence, upper_fence,
       CAST(count(*) FILTER (WHERE l.value < lower_fence OR l.value > upper_fence) AS BIGINT) AS outliers
FROM f JOIN long l USING (column_name)
GROUP BY ALL
"""


def shopper_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histograms of age, income and spending score, every bin listed."""
    return stats.histogram(load_shoppers(spark, data_dir), NUMERIC, bins)


SHOPPER_HISTOGRAMS_SQL = """
WITH long AS (
  SELECT 'age' AS column_name, CAST(age AS DOUBLE) AS value FROM shoppers WHERE age IS NOT NULL
  UNION ALL SELECT 'annual_income_k', annual_income_k FROM shoppers WHERE annual_income_k IS NOT NULL
  UNION ALL SELECT 'spending_score', spending_score FROM shoppers WHERE spending_score IS NOT NULL),
b AS (SELECT column_name, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 10.0 AS w
      FROM long GROUP BY column_name),
binned AS (SELECT l.column_name,
                  CAST(CASE WHEN w = 0 THEN 1 ELSE least(floor((value - lo) / w) + 1, 10) END AS INTEGER) AS bin
           FROM long l JOIN b USING (column_name)),
grid AS (SELECT column_name, lo, w, CAST(g.bin AS INTEGER) AS bin FROM b, range(1, 11) AS g(bin))
SELECT g.column_name, g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       CAST(count(x.bin) AS BIGINT) AS rows
FROM grid g LEFT JOIN binned x ON x.column_name = g.column_name AND x.bin = g.bin
GROUP BY ALL
"""


def shopper_distribution_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and column: n, mean, exact median, sample deviation, min and max."""
    return stats.distribution_by(load_shoppers(spark, data_dir), ["genre"], NUMERIC)


SHOPPER_DISTRIBUTION_BY_GENRE_SQL = f"""
WITH {_quartile_sql('shoppers', NUMERIC, ['genre'])},
d AS (SELECT genre, column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
             min(value) AS min, max(value) AS max FROM long GROUP BY ALL)
SELECT d.genre, d.column_name, n, mean, median, stddev, min, max
FROM d JOIN quart q ON d.genre IS NOT DISTINCT FROM q.genre AND d.column_name = q.column_name
"""


def shopper_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns (nine rows, one scan)."""
    return stats.correlation_matrix(load_shoppers(spark, data_dir), NUMERIC)


SHOPPER_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS pairs, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS corr FROM shoppers"
    for a in NUMERIC for b in NUMERIC)


def shopper_correlation_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of age and spending score within each genre (one aggregation)."""
    return stats.correlation_by(load_shoppers(spark, data_dir), ["genre"], "age", "spending_score")


SHOPPER_CORRELATION_BY_GENRE_SQL = """
SELECT genre, count(*) FILTER (WHERE age IS NOT NULL AND spending_score IS NOT NULL) AS pairs,
       CASE WHEN regr_count(spending_score, age) >= 2 AND regr_sxx(spending_score, age) > 0
                 AND regr_syy(spending_score, age) > 0
            THEN regr_sxy(spending_score, age) / sqrt(regr_sxx(spending_score, age) * regr_syy(spending_score, age))
       END AS corr
FROM shoppers GROUP BY genre
"""


def _segmented(spark: SparkSession, data_dir: str, k: int, seed: int) -> DataFrame:
    return kmeans_segments(load_shoppers(spark, data_dir), SEGMENT_FEATURES, k=k, seed=seed)


def shopper_segments(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """k-means segment (0..k-1) per shopper on (spending score, income), unscaled."""
    return _segmented(spark, data_dir, k, seed).select("customer_id", "segment")


def shopper_segment_profile(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Size, centre and spread of spending score and income per segment."""
    seg = _segmented(spark, data_dir, k, seed)
    return segment_profile(seg, "segment", {"score": "spending_score", "income": "annual_income_k"}).select(
        "segment", "rows", "mean_score", "mean_income", "sd_score", "sd_income")


def shopper_segment_choice(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Cost and silhouette of 2 to 10 segments; the best segmentation is saved per shopper.

    The segments go to ``target``, by default a new folder below the session's checkpoint root.
    """
    shoppers = load_shoppers(spark, data_dir)
    report, best = compare_segmentations(shoppers, SEGMENT_FEATURES, range(2, 11))
    if best:
        in_segments(shoppers, SEGMENT_FEATURES, best).select("customer_id", "segment").write.parquet(target or scratch_path(spark, "segments"))
    return report


def shopper_segmentation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole customer job in one run: one row per step, its result as JSON text."""
    answers = [
        ("profile", shopper_profile(spark, data_dir)),
        ("describe", shopper_describe(spark, data_dir)),
        ("box stats", shopper_box_stats(spark, data_dir)),
        ("histograms", shopper_histograms(spark, data_dir)),
        ("distribution by genre", shopper_distribution_by_genre(spark, data_dir)),
        ("correlations", shopper_correlations(spark, data_dir)),
        ("correlation by genre", shopper_correlation_by_genre(spark, data_dir)),
        ("segment profile", shopper_segment_profile(spark, data_dir)),
    ]
    frames = [df.agg(F.to_json(F.collect_list(F.struct(*df.columns))).alias("answer"))
              .select(F.lit(i + 1).alias("step"), F.lit(topic).alias("topic"), "answer")
              for i, (topic, df) in enumerate(answers)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
