"""Film ratings: deterministic split, matrix-factorisation recommender and its outputs.

The split hashes the (user, item) pair, so a pair re-rated later never lands on both
sides. The recommender is fitted on train rows only; each query refits it, or reuses the
model fitted earlier in the same session for the same ratings and settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import hash_split
from quarry.models import recommend
from quarry.operators.overlap import common_members
from quarry.operators.relational import join_on_keys
from quarry.sources.files import scan_ratings
from quarry.sources.tables import content_key, read_table

_MODELS: dict[tuple, object] = {}


def pair_key(df: DataFrame):
    return F.concat_ws("_", F.col("user_id").cast("string"), F.col("item_id").cast("string"))


def split_ratings(ratings: DataFrame, train_share: float = 0.7) -> DataFrame:
    """Tag each rating 'train' or 'test' by the MD5 of 'user_item'."""
    return ratings.withColumn("split", hash_split(pair_key(ratings), train_share))


def rating_split(spark: SparkSession, data_dir: str, train_share: float = 0.7) -> DataFrame:
    """Every rating with its side of the 70/30 pair-hash split."""
    r = read_table(spark, data_dir, "ratings")
    return split_ratings(r, train_share).select("user_id", "item_id", "rating", "split")


RATING_SPLIT_SQL = """
SELECT user_id, item_id, rating,
       CASE WHEN CAST(('0x' || substr(md5(CAST(user_id AS VARCHAR) || '_' || CAST(item_id AS VARCHAR)), 1, 8)) AS UBIGINT)
                 / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split
FROM ratings
"""


def _fitted(spark: SparkSession, data_dir: str, rank: int, iterations: int, train_share: float):
    split = rating_split(spark, data_dir, train_share)
    key = (content_key(split), rank, iterations)
    if key not in _MODELS:
        train = split.where(F.col("split") == "train").persist()
        try:
            _MODELS[key] = recommend.fit_recommender(train, rank=rank, iterations=iterations)
        finally:
            train.unpersist()
    return _MODELS[key], split


def _scored_test(model, split: DataFrame) -> DataFrame:
    test = split.where(F.col("split") == "test").select("user_id", "item_id", "rating")
    return recommend.predict_ratings(model, test)


def recommender_mse(spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 50,
                    train_share: float = 0.7) -> DataFrame:
    """Train/test sizes, scored test rows and their mean squared error."""
    model, split = _fitted(spark, data_dir, rank, iterations, train_share)
    scored = _scored_test(model, split)
    sizes = split.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                      F.count_if(F.col("split") == "test").alias("test_rows"))
    err = scored.agg(F.count(F.lit(1)).alias("scored_rows"),
                     F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"))
    return sizes.select("train_rows", "test_rows", err.select("scored_rows").scalar().alias("scored_rows"),
                        err.select("mse").scalar().alias("mse"))


def predict_test_ratings(spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 50,
                         train_share: float = 0.7) -> DataFrame:
    """Prediction for every test rating whose user and item were seen in training."""
    model, split = _fitted(spark, data_dir, rank, iterations, train_share)
    return _scored_test(model, split).select("user_id", "item_id", "rating", "prediction")


def top_items_per_user(spark: SparkSession, data_dir: str, k: int = 5, rank: int = 10,
                       iterations: int = 50, train_share: float = 0.7) -> DataFrame:
    """The k highest-scoring items for every training user."""
    model, _ = _fitted(spark, data_dir, rank, iterations, train_share)
    return recommend.recommend_items(model, k)


def top_users_per_item(spark: SparkSession, data_dir: str, k: int = 5, rank: int = 10,
                       iterations: int = 50, train_share: float = 0.7) -> DataFrame:
    """The k users scoring each training item highest."""
    model, _ = _fitted(spark, data_dir, rank, iterations, train_share)
    return recommend.recommend_users(model, k)


def latent_factors(spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 50,
                   train_share: float = 0.7) -> DataFrame:
    """The fitted user and item factor vectors."""
    model, _ = _fitted(spark, data_dir, rank, iterations, train_share)
    return recommend.latent_factors(model)


def film_recommendation_report(spark: SparkSession, path: str, target: str, k: int = 5, rank: int = 10, iterations: int = 50,
                               train_share: float = 0.7) -> DataFrame:
    """The whole film job over tab-separated rating files: one fit, its test and what it recommends.

    Saves ``items_per_user``, ``users_per_item``, ``user_factors`` and ``item_factors`` as tables below
    ``target``, which must not exist yet. Each test line is compared with the prediction for its user and
    item; lines whose user or item is not in the training part have none.
    """
    split = split_ratings(scan_ratings(spark, path), train_share)
    train, test = (split.where(F.col("split") == side).select("user_id", "item_id", "rating") for side in ("train", "test"))
    model = recommend.fit_recommender(train, rank=rank, iterations=iterations)
    tables = {"items_per_user": recommend.recommend_items(model, k), "users_per_item": recommend.recommend_users(model, k),
              "user_factors": model.users, "item_factors": model.items}
    saved = {}
    for name, table in tables.items():
        table.write.parquet(f"{target}/{name}")
        saved[name] = spark.read.parquet(f"{target}/{name}").agg(F.count(F.lit(1))).scalar()
    predicted = recommend.predict_ratings(model, test.select("user_id", "item_id").distinct())
    errors = join_on_keys(test, predicted, ["user_id", "item_id"]).agg(
        F.count(F.lit(1)).alias("scored_rows"), F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"))
    sizes = split.agg(F.count(F.lit(1)).alias("ratings"), F.count_if(F.col("split") == "train").alias("train_rows"),
                      F.count_if(F.col("split") == "test").alias("test_rows"))
    return sizes.select("*", saved["user_factors"].alias("users"), saved["item_factors"].alias("items"),
                        errors.select("scored_rows").scalar().alias("scored_rows"), errors.select("mse").scalar().alias("mse"),
                        saved["items_per_user"].alias("user_picks"), saved["users_per_item"].alias("item_picks"))


def film_neighbours(spark: SparkSession, data_dir: str, k: int = 10, min_common: int = 5, liked_from: float = 4.0) -> DataFrame:
    """For every film, the ``k`` films most often liked by the same people.

    A user's latest rating of a film counts (the highest of several at that moment). Similarity is the
    number of users who like both films over those who like at least one. Pairs with fewer than
    ``min_common`` common users are left out, and so are films that too few users like to have any.
    """
    rated = read_table(spark, data_dir, "ratings").where(~F.isnan("rating"))
    latest = rated.groupBy("user_id", "item_id").agg(F.max(F.struct("rated_at", "rating"))["rating"].alias("rating"))
    likes = latest.where(F.col("rating") >= liked_from).select("user_id", "item_id")
    fans = likes.groupBy("item_id").agg(F.count(F.lit(1)).alias("fans")).where(F.col("fans") >= min_common)
    pairs = common_members(likes.join(fans, "item_id"), "user_id", "item_id", min_common=min_common, nearest=k)
    ways = pairs.select(F.inline(F.array(F.struct(F.col("left_id").alias("item_id"), F.col("right_id").alias("neighbour_id"), "common"),
                                         F.struct(F.col("right_id").alias("item_id"), F.col("left_id").alias("neighbour_id"), "common"))))
    either = F.col("fans") + F.col("neighbour_fans") - F.col("common")
    scored = (ways.join(fans, "item_id").join(fans.toDF("neighbour_id", "neighbour_fans"), "neighbour_id")
              .withColumn("similarity", F.col("common") / either))
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.desc("common"), "neighbour_id")
    return scored.select("item_id", F.row_number().over(best).alias("rank"), "neighbour_id", "common", "similarity").where(F.col("rank") <= k)


FILM_NEIGHBOURS_SQL = """
WITH latest AS (SELECT user_id, item_id, rating FROM ratings WHERE NOT isnan(rating)
                QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1),
likes AS (SELECT user_id, item_id FROM latest WHERE rating >= 4),
fans AS (SELECT item_id, count(*) AS n FROM likes GROUP BY item_id),
pairs AS (SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS common
          FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL HAVING count(*) >= 5),
scored AS (SELECT p.*, common / (f.n + g.n - common) AS similarity
           FROM pairs p JOIN fans f ON f.item_id = p.item_id JOIN fans g ON g.item_id = p.neighbour_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, common DESC, neighbour_id) AS INTEGER) AS rank,
       neighbour_id, common, similarity
FROM scored QUALIFY rank <= 10
"""
