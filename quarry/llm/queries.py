"""Corpus jobs over the ``documents`` and ``pages`` tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, credentials, decontaminate, exact, language, likelihood, neardup, quality, toxicity, urls, warc
from quarry.llm.frames import add_columns, fold
from quarry.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the pattern findings, all spans."""
    docs = read_table(spark, data_dir, "documents")
    model = credentials.train_secret_model(credentials.labelled_findings(docs))
    return add_columns(docs, "text", credentials.FINDING_FIELDS, credentials.finding_digests(model), ["doc_id"])


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    model = language.train_language_model(docs.where(~F.col("held_out")))
    return add_columns(docs, "text", language.LANGUAGE_FIELDS, language.language_scorer(model), ["doc_id", "held_out"])


def tokenize(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    load = bpe.share_tokenizer(spark, path)
    docs = read_table(spark, data_dir, "documents")
    return add_columns(docs, "text", bpe.DIGEST_FIELDS, lambda: load().digester(), ["doc_id"])


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels of all documents but the held-out fifth."""
    return read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    model = quality.train_quality_model(docs, training_labels(spark, data_dir))
    scored = add_columns(docs, "text", quality.QUALITY_FIELDS, quality.quality_scorer(model), ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    model = toxicity.train_toxicity_model(docs, training_labels(spark, data_dir))
    scored = add_columns(docs, "text", toxicity.TOXICITY_FIELDS, model.scorer, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the URL of every page, by rule or by the character language models."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"))


def mark_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return exact.mark_duplicates(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark passage, with the item and the place."""
    docs = read_table(spark, data_dir, "documents")
    found = decontaminate.find_overlaps(docs, read_table(spark, data_dir, "benchmark"), carry=["doc_id"])
    return found.select("doc_id", F.inline("overlaps"))


def mark_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the smallest document it is connected with over near-equal texts."""
    groups = neardup.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"),
                         (F.col("place") == F.col("first")).alias("kept"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as written to and read back from web archives."""
    return warc.archive_pages(read_table(spark, data_dir, "pages"))


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 10) != 0).alias("training"))
    scored = likelihood.score_texts(docs, "training").withColumn("held_out", ~F.col("training"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
