"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage is a function of (spark, docs, data_dir). It works on all that its predecessor kept and
returns the columns it was given; the last one returns token ids. ``run`` chains the stages over a
data folder, writing what each one keeps below the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from quarry.llm import bpe, decontaminate, exact, neardup, quality
from quarry.llm.frames import add_columns, stored
from quarry.llm.queries import VOCABULARY, training_labels
from quarry.sources.tables import read_table

GOOD_ENOUGH = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    model = quality.train_quality_model(docs, training_labels(spark, data_dir))
    scored = add_columns(docs, "text", StructType().add("quality_score", "double"), quality.quality_scorer(model))
    return scored.where(F.col("quality_score") >= GOOD_ENOUGH).select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per distinct text."""
    return exact.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per group connected by similarities of 0.8 or more over five-word shingles."""
    return neardup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    found = decontaminate.find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("overlaps") == 0).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    load = bpe.share_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

    def start():
        encode = load().encoder()
        return lambda texts: [encode(texts)]

    tokens = add_columns(docs, "text", StructType().add("token_ids", ArrayType(IntegerType())), start, ["doc_id"])
    return tokens.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
