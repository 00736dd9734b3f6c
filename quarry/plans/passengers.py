"""Ship manifest: profile, counts, cleaning and families over the ``passengers`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.operators import stats
from quarry.operators.cleaning import fill_constant
from quarry.plans.shoppers import _describe_sql
from quarry.sources.tables import read_table


def load_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def passenger_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample deviation, min and max of age and fare."""
    return stats.describe(load_passengers(spark, data_dir), ["age", "fare"])


PASSENGER_DESCRIBE_SQL = _describe_sql("passengers", ["age", "fare"])


def passenger_survival_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (sex, survived)."""
    return rel.count_by(load_passengers(spark, data_dir), ["sex", "survived"], name="passengers")


PASSENGER_SURVIVAL_BY_SEX_SQL = "SELECT sex, survived, count(*) AS passengers FROM passengers GROUP BY ALL"


def passenger_embarked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per port of embarkation, NULL counted apart."""
    return rel.count_by(load_passengers(spark, data_dir), ["embarked"], name="passengers")


PASSENGER_EMBARKED_COUNTS_SQL = "SELECT embarked, count(*) AS passengers FROM passengers GROUP BY embarked"


def with_family_size(df: DataFrame) -> DataFrame:
    """family_size = sibsp + parch (NULL when either is NULL)."""
    return df.withColumn("family_size", (F.col("sibsp") + F.col("parch")).cast("int"))


def passenger_cleaned(spark: SparkSession, data_dir: str, port: str = "S") -> DataFrame:
    """Missing ports filled with ``port``, cabin dropped, family size added."""
    p = load_passengers(spark, data_dir)
    return with_family_size(fill_constant(p, {"embarked": port}).drop("cabin"))


PASSENGER_CLEANED_SQL = """
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare,
       coalesce(embarked, 'S') AS embarked, CAST(sibsp + parch AS INTEGER) AS family_size
FROM passengers
"""


def largest_families(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k passengers with the largest family size, ties by passenger id."""
    p = with_family_size(load_passengers(spark, data_dir)).where(F.col("family_size").isNotNull())
    return rel.with_rank(p, [F.col("family_size").desc(), F.col("passenger_id").asc()], k).select(
        "rank", "passenger_id", "name", "family_size")


LARGEST_FAMILIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY family_size DESC, passenger_id) AS INTEGER) AS rank,
       passenger_id, name, family_size
FROM (SELECT passenger_id, name, CAST(sibsp + parch AS INTEGER) AS family_size FROM passengers
      WHERE sibsp + parch IS NOT NULL)
ORDER BY rank LIMIT 20
"""


def passenger_age_fare_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of age and fare over complete pairs."""
    return stats.correlation(load_passengers(spark, data_dir), "age", "fare")


PASSENGER_AGE_FARE_CORRELATION_SQL = """
SELECT count(*) FILTER (WHERE age IS NOT NULL AND fare IS NOT NULL) AS pairs,
       CASE WHEN regr_count(fare, age) >= 2 AND regr_sxx(fare, age) > 0 AND regr_syy(fare, age) > 0
            THEN regr_sxy(fare, age) / sqrt(regr_sxx(fare, age) * regr_syy(fare, age)) END AS corr
FROM passengers
"""


def mean_fare_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers and mean fare per class."""
    return (load_passengers(spark, data_dir).groupBy("pclass")
            .agg(F.count(F.lit(1)).alias("passengers"), F.avg("fare").alias("mean_fare")))


MEAN_FARE_BY_CLASS_SQL = "SELECT pclass, count(*) AS passengers, avg(fare) AS mean_fare FROM passengers GROUP BY pclass"


def passenger_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passenger exploration end to end, one row per step with its result as JSON text:
    profile with quartiles, survival by sex, ports, the cleaned manifest's size, the largest
    families, the age-fare correlation and the mean fare per class."""
    p = load_passengers(spark, data_dir)
    cleaned = passenger_cleaned(spark, data_dir)
    steps = [
        ("summary", stats.summarize(p, ["age", "fare", "sibsp", "parch"])),
        ("survival by sex", passenger_survival_by_sex(spark, data_dir)),
        ("ports", passenger_embarked_counts(spark, data_dir)),
        ("cleaned", cleaned.agg(F.count(F.lit(1)).alias("rows"),
                                F.count_if(F.col("embarked").isNull()).alias("missing_ports"))),
        ("largest families", largest_families(spark, data_dir, 5)),
        ("top fares", rel.top_rows(p, F.col("fare"), 5, [F.col("passenger_id").asc()])
         .select("rank", "passenger_id", "name", "fare")),
        ("age and fare", passenger_age_fare_correlation(spark, data_dir)),
        ("mean fare by class", mean_fare_by_class(spark, data_dir)),
    ]
    frames = [df.agg(F.to_json(F.collect_list(F.struct(*df.columns))).alias("answer"))
              .select(F.lit(i + 1).alias("step"), F.lit(topic).alias("topic"), "answer")
              for i, (topic, df) in enumerate(steps)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
