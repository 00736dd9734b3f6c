"""Feed-message streams: running word counts, the word ranking, sliding-window word counts
and running sentiment counts.

Word counts extract and split texts with column expressions and keep one count per key in the
state store. Sentiment is scored per micro-batch and added to the totals that the batch before left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import tokens_by_space
from quarry.operators import sentiment as S
from quarry.operators.relational import global_row_number
from quarry.streaming.sources import stream_parquet

FEED_SCHEMA = "msg_id bigint, received_at timestamp, payload string"


def feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Relayed messages arriving as Parquet files (msg_id, received_at, payload), in any
    subfolder of ``path``."""
    return stream_parquet(spark, path, FEED_SCHEMA, files_per_trigger, recursive=True)


def words(messages: DataFrame) -> DataFrame:
    """One row per single-space token of each valid message (empty tokens kept)."""
    texts = S.message_text(messages)
    return texts.select("received_at", F.explode(tokens_by_space(F.col("text"))).alias("word"))


def word_counts(messages: DataFrame) -> DataFrame:
    """Running count per word; run in update mode to emit only changed words."""
    return words(messages).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def rank_words(counts: DataFrame) -> DataFrame:
    """The count table ranked by count descending, ties by word (applied per micro-batch,
    where the full table is a static frame; numbering is distributed)."""
    return global_row_number(counts, [F.col("count").desc(), F.col("word").asc()], "rank").select(
        F.col("rank").cast("bigint"), "word", "count")


def windowed_word_counts(messages: DataFrame, size: str = "10 minutes", slide: str = "5 minutes",
                         lateness: str | None = None) -> DataFrame:
    """Counts per word in sliding windows of arrival time.

    By default nothing is dropped for lateness and every window stays in state; ``lateness``
    declares a watermark on the arrival time so old windows are evicted.
    """
    timed = words(messages)
    if lateness:
        timed = timed.withWatermark("received_at", lateness)
    return (timed.groupBy(F.window("received_at", size, slide).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"))


def sentiment_totals(previous: DataFrame | None, messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Messages and summed polarity per sentiment label up to and including one micro-batch.

    ``changed`` marks the labels whose totals the batch changed: those are what the trigger has to
    publish. Scoring joins with the lexicon and regroups each message, so it runs on the static frame
    of a micro-batch: pass it, with the lexicon filled in, as the ``advance`` of ``sink_running``.
    """
    texts = S.message_text(messages)
    scored = S.score_messages(S.translate_terms(texts, lexicon), lexicon)
    news = scored.select("label", F.lit(1).cast("long").alias("messages"), "polarity", F.lit(True).alias("changed"))
    if previous is not None:
        news = news.unionByName(previous.withColumn("changed", F.lit(False)))
    return news.groupBy("label").agg(F.sum("messages").alias("messages"), F.sum("polarity").alias("polarity"),
                                     F.bool_or("changed").alias("changed"))


def sentiment_summary(totals: DataFrame) -> DataFrame:
    """Messages and mean polarity per label."""
    return totals.select("label", "messages", (F.col("polarity") / F.col("messages")).alias("mean_polarity"))
