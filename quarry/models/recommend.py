"""Explicit-feedback matrix factorisation (ALS) and what it is used for."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import global_row_number
from quarry.session import checkpoint_root, scratch_path


@dataclass
class Recommender:
    """Factor vectors of all users and items seen in training: ``id`` and ``features`` each."""

    users: DataFrame
    items: DataFrame


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _dense_ids(ratings: DataFrame, user: str, item: str) -> DataFrame:
    """Consecutive integers for the ids of both sides, numbered over range partitions."""
    sides = F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(c).alias("id")) for s, c in (("user", user), ("item", item))]))
    numbered = global_row_number(ratings.select(sides).distinct(), [F.col("side"), F.col("id")], "dense")
    return _written(numbered.withColumn("dense", F.col("dense").cast("int")), "rating-ids")


def fit_recommender(ratings: DataFrame, rank: int = 10, iterations: int = 50, reg: float = 0.01,
                    user: str = "user_id", item: str = "item_id", rating: str = "rating",
                    seed: int = 1, blocks: int | None = None) -> Recommender:
    """Alternating least squares on (user, item, rating) rows with ids of any size.

    The solver takes 32-bit ids, so it works on consecutive numbers; its factors are written below
    the checkpoint root under the original ids. Users and items are split into ``blocks`` blocks each
    (default: the cluster's default parallelism, so every core works on each half-iteration). The
    solver checkpoints its factors every 10 iterations, which keeps the lineage of 50 iterations short.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    ids = _dense_ids(ratings, user, item)

    def side(name, column):
        return ids.where(F.col("side") == name).select(F.col("id").alias(column), F.col("dense").alias(f"{name}_number"))

    rows = ratings.select(F.col(user).alias("u"), F.col(item).alias("i"), F.col(rating).cast("float").alias("rating"))
    rows = rows.join(side("user", "u"), "u").join(side("item", "i"), "i").select("user_number", "item_number", "rating")
    n_blocks = blocks or max(1, spark.sparkContext.defaultParallelism)
    model = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="user_number", itemCol="item_number", ratingCol="rating",
                nonnegative=False, implicitPrefs=False, seed=seed, checkpointInterval=10, numUserBlocks=n_blocks,
                numItemBlocks=n_blocks).fit(rows)

    def factors(found, name):
        given = found.withColumnRenamed("id", f"{name}_number").join(side(name, "id"), f"{name}_number")
        return _written(given.select("id", F.col("features").cast("array<double>").alias("features")), f"{name}-factors")

    return Recommender(factors(model.userFactors, "user"), factors(model.itemFactors, "item"))


def predict_ratings(model: Recommender, pairs: DataFrame, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """Add the ``prediction`` of each (user, item) pair; pairs with an id unseen in training are dropped."""
    users, items = (side.select(F.col("id").alias(c), F.col("features").alias(f"__{c}")) for side, c in ((model.users, user), (model.items, item)))
    dot = F.aggregate(F.zip_with(f"__{user}", f"__{item}", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    return pairs.join(users, user).join(items, item).select(*pairs.columns, dot.alias("prediction"))


# Factor rows in a block: a task holds the score matrix of two blocks (32 MB).
BLOCK_ROWS = 2_000
# Blocks are sent to tasks in spans: each side has about PIECES of them, however many rows it has, until a
# span holds SPAN blocks. A row is sent once for each span of the other side that it meets.
PIECES, SPAN = 16, 25


def _best(ids: np.ndarray, features: np.ndarray, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best candidates of each query, by score, then by id (``ids`` ascend)."""
    scores = asked @ features.T
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return ids[best], np.take_along_axis(scores, best, axis=1)


def _best_of_blocks(ids: np.ndarray, features: np.ndarray, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for any number of candidates, of which ``BLOCK_ROWS`` are scored at a time."""
    found, scores = _best(ids[:BLOCK_ROWS], features[:BLOCK_ROWS], asked, k)
    for start in range(BLOCK_ROWS, len(ids), BLOCK_ROWS):
        more = _best(ids[start:start + BLOCK_ROWS], features[start:start + BLOCK_ROWS], asked, k)
        found, scores = np.hstack([found, more[0]]), np.hstack([scores, more[1]])
        kept = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        found, scores = np.take_along_axis(found, kept, axis=1), np.take_along_axis(scores, kept, axis=1)
    return found, scores


def _span(rows: int, block_rows: int) -> int:
    """Number of blocks in a span of a side with so many rows."""
    return max(1, min(SPAN, rows // (PIECES * block_rows)))


def first_matches(queries: DataFrame, placed: DataFrame, k: int) -> DataFrame:
    """Each query's k best candidates in block 0, and the number of further blocks that may hold better ones.

    No score exceeds the product of both vectors' lengths. Blocks hold ever shorter vectors, so from the
    first block whose longest vector cannot reach the k-th score on, none can. The driver sends block 0
    and one length per block.
    """
    longest = np.array([r[0] for r in placed.groupBy("block").agg(F.max("length").alias("length")).orderBy("block").select("length").collect()])
    top = placed.where("block = 0").orderBy("id").select("id", "features").toPandas()
    ids, features = top["id"].to_numpy(), np.stack(top["features"])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), BLOCK_ROWS):
                part = frame[start:start + BLOCK_ROWS]
                asked = np.stack(part["features"])
                found, scores = _best(ids, features, asked, k)
                enough = scores[:, -1] if scores.shape[1] == k else np.full(len(part), -np.inf)
                reach = np.linalg.norm(asked, axis=1)[:, None] * longest[None, 1:] * (1 + 1e-9)
                yield part.assign(more=(reach >= enough[:, None]).sum(axis=1), found=list(found), scores=list(scores))

    return queries.select("id", "features").mapInPandas(
        search, "id long, features array<double>, more long, found array<long>, scores array<double>")


def by_length(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Candidates in numbered blocks of ``block_rows``, longest vectors first."""
    square = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    sized = candidates.select("id", "features", F.sqrt(square).alias("length"))
    numbered = global_row_number(sized, [F.desc("length"), F.col("id")], "place")
    return _written(numbered.withColumn("block", F.expr(f"(place - 1) div {block_rows}")).drop("place"), "candidates")


def top_k_by_dot_product(queries: DataFrame, candidates: DataFrame, k: int, query_col: str,
                         cand_col: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every query row, the k candidates with the largest factor dot product, ranked
    1..k (score descending, ties by candidate id).

    The result is that of comparing all pairs, but a query only meets the blocks that can still hold one
    of its k best. Queries that need further blocks are grouped with these on the executors, a
    span of blocks of either side at a time.
    """
    if queries.isEmpty() or candidates.isEmpty():
        return queries.sparkSession.createDataFrame([], f"{query_col} long, {cand_col} long, score double, rank int")
    placed = by_length(candidates, block_rows)
    first = _written(first_matches(queries, placed, k), "matches")
    asking, span = first.where("more > 0").count(), _span(placed.count(), block_rows)
    groups = max(1, math.ceil(asking / (block_rows * _span(asking, block_rows))))
    open_queries = first.where("more > 0").select("id", "features", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"),
                                                  F.explode(F.expr(f"sequence(0L, (more - 1) div {span})")).alias("span"))
    meetings = open_queries.select(F.col("group").alias("g"), F.col("span").alias("s")).distinct()
    spans = placed.where("block > 0").withColumn("span", F.expr(f"(block - 1) div {span}"))
    wanted = spans.join(meetings, F.col("span") == F.col("s")).select("id", "features", "g", "s")

    def score(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        offered = offered.sort_values("id")
        ids, features, queries = offered["id"].to_numpy(), np.stack(offered["features"]), np.stack(asked["features"])
        parts = [_best_of_blocks(ids, features, queries[start:start + BLOCK_ROWS], k) for start in range(0, len(asked), BLOCK_ROWS)]
        found, scores = (np.concatenate(side) for side in zip(*parts))
        return pd.DataFrame({"id": np.repeat(asked["id"].to_numpy(), found.shape[1]), "found": found.ravel(), "score": scores.ravel()})

    later = open_queries.groupBy("group", "span").cogroup(wanted.groupBy("g", "s")).applyInPandas(score, "id long, found long, score double")
    pairs = first.select("id", F.inline(F.arrays_zip("found", F.col("scores").alias("score")))).union(later)
    w = Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("found").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.withColumnsRenamed({"id": query_col, "found": cand_col})


def recommend_items(model: Recommender, k: int = 5, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """The k best items for every training user (rated items are not excluded)."""
    return top_k_by_dot_product(model.users, model.items, k, user, item).select(user, "rank", item, "score")


def recommend_users(model: Recommender, k: int = 5, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """The k users scoring each training item highest."""
    return top_k_by_dot_product(model.items, model.users, k, item, user).select(item, "rank", user, "score")


def latent_factors(model: Recommender) -> DataFrame:
    """User and item factor vectors as ``(side, id, factors array<double>)`` rows."""
    users, items = (rows.select(F.lit(side).alias("side"), F.col("id").cast("bigint").alias("id"), F.col("features").alias("factors"))
                    for side, rows in (("user", model.users), ("item", model.items)))
    return users.unionByName(items)
